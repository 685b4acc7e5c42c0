"""Lloyd's k-means: each iteration is a single pass that returns only a count and a sum per centroid."""

from collections.abc import Callable, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, expr

from txn_analytics.functions.scalars import number
from txn_analytics.functions.vectors import as_array
from txn_analytics.operators.blocks import Blocks, list_array_to_matrix
from txn_analytics.operators.sampling import StratifiedSampler

MAX_ITERATIONS = 100
TOLERANCE = 1e-4
# Up to this many coordinates across all centroids, distances use generated SQL expressions instead of a UDF.
_MAX_SQL_COORDINATES = 128


class Centroids(NamedTuple):
    """Fitted centroid coordinates, one row per cluster, and the number of iterations run."""

    coordinates: np.ndarray
    rounds: int


def sample_points(
    df: DataFrame, columns: Sequence[str], num_points: int, seed: int
) -> np.ndarray:
    """Return the coordinates of ``num_points`` rows sampled without replacement, or all rows if there are fewer."""
    sampled_rows = (
        StratifiedSampler(df, seed)
        .draw(num_points)
        .selectExpr("source_row_id", as_array(columns))
        .collect()
    )
    return np.array([point for _, point in sorted(sampled_rows)], dtype=float).reshape(
        -1, len(columns)
    )


def _find_nearest_centroid(
    points: np.ndarray, centroids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the nearest centroid's index (first on ties) and squared distance for each column of ``points``."""
    nearest = np.zeros(points.shape[1], dtype=np.int32)
    min_distances = np.full(points.shape[1], np.inf)
    for index, centroid in enumerate(centroids):
        distances = np.square(points - centroid[:, None]).sum(axis=0)
        nearest[distances < min_distances] = index
        min_distances = np.minimum(min_distances, distances)
    return nearest, min_distances


def fit_centroids(
    points: Blocks,
    initial_centroids: np.ndarray,
    max_iterations: int = MAX_ITERATIONS,
    assign_fn: Callable[
        [np.ndarray, np.ndarray], np.ndarray
    ] = lambda block, centroids: _find_nearest_centroid(block, centroids)[0],
) -> Centroids:
    """Update centroids to their cluster means until convergence. Empty clusters keep their previous centroid."""
    centroids, num_clusters = np.array(initial_centroids, dtype=float), len(
        initial_centroids
    )

    def compute_cluster_sums(block: np.ndarray) -> np.ndarray:
        coordinates = block[: centroids.shape[1]]
        assignments = assign_fn(coordinates, centroids)
        return np.array(
            [
                np.bincount(assignments, weights, num_clusters)
                for weights in (None, *coordinates)
            ],
            dtype=float,
        ).T

    iterations = 0
    while num_clusters and iterations < max_iterations:
        iterations += 1
        sums = points.reduce(compute_cluster_sums)
        if sums is None:
            break
        prev_centroids, centroids = centroids, np.where(
            sums[:, :1] > 0, sums[:, 1:] / np.maximum(sums[:, :1], 1), centroids
        )
        if np.linalg.norm(centroids - prev_centroids) <= TOLERANCE:
            break
    return Centroids(centroids, iterations)


def assign_clusters(
    df: DataFrame, columns: Sequence[str], centroids: np.ndarray
) -> DataFrame:
    """Add the columns ``cluster`` (index of the nearest centroid, first on ties) and ``squared_distance``."""
    if not len(centroids):
        return df.filter("false").selectExpr(
            "*", "0 as cluster", "0D as squared_distance"
        )
    if centroids.size > _MAX_SQL_COORDINATES:

        @arrow_udf("cluster int, squared_distance double")
        def nearest_centroid_udf(vectors: pa.Array) -> pa.Array:
            result = _find_nearest_centroid(
                list_array_to_matrix(vectors, len(columns)).T, centroids
            )
            return pa.StructArray.from_arrays(
                result, names=["cluster", "squared_distance"]
            )

        return (
            df.withColumn("found", nearest_centroid_udf(expr(as_array(columns))))
            .select("*", "found.*")
            .drop("found")
        )

    diff_exprs = (
        [f"({name} - {number(value)})" for name, value in zip(columns, centroid)]
        for centroid in centroids
    )
    distances_sql = ", ".join(
        " + ".join(f"{diff} * {diff}" for diff in diffs) for diffs in diff_exprs
    )
    return (
        df.selectExpr("*", f"array({distances_sql}) as distances")
        .selectExpr(
            "*",
            "int(array_position(distances, array_min(distances)) - 1) as cluster",
            "array_min(distances) as squared_distance",
        )
        .drop("distances")
    )
