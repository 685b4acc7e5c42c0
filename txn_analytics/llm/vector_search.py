"""Approximate maximum inner product search (MIPS) using learned partitions.

A small classifier assigns each vector to its most likely partition. A query probes its most likely partitions, and
their vectors are ranked by exact score. The number of probes is calibrated by answering a sample of queries by brute
force and choosing the smallest number that reaches the target recall on that sample.

Small partitions are packed into bins (the ``shelf`` column), so a query is shuffled once per bin, no matter how many
of the bin's partitions it probes.
"""

import math
from collections.abc import Mapping
from dataclasses import asdict, dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, desc, expr, lit, row_number

from txn_analytics.functions.scalars import integers, is_finite
from txn_analytics.llm.learning import MlpClassifier, bounded_sample
from txn_analytics.llm.partitions import l2_normalize, fit_router
from txn_analytics.llm.texts import sizes_to_offsets
from txn_analytics.operators.blocks import Batches
from txn_analytics.runtime import materialize
from txn_analytics.sources.files import VersionedJsonStore

# Maximum vector components, and likewise query components, per task at a time. Approximate, as tiles are hash-assigned.
TILE_COMPONENTS = 1 << 21
_SCORE_BATCH_SIZE = 1 << 21
_SAMPLE_ROWS_PER_PART = 32
_CANDIDATE_SCHEMA = "query_id long, vec_id long, part int, score double"


class SearchResult(NamedTuple):
    """The neighbors (query_id, 1-based rank, vec_id, score), the probes per query, and the measured recall."""

    neighbors: DataFrame
    probes: int
    recall: float


def filter_valid_vectors(embeddings: DataFrame) -> DataFrame:
    """Return vec_id and embedding for the rows that are valid for search.

    Drops rows with a null id, and vectors that are null, all zero, or contain a null or non-finite component.
    Deduplicates by id, keeping the lexicographically smallest vector.
    """
    is_valid = (
        f"forall(embedding, x -> {is_finite('x')}) and exists(embedding, x -> x != 0)"
    )
    rows = embeddings.selectExpr("bigint(vec_id) as vec_id", "embedding").filter(
        f"vec_id is not null and {is_valid}"
    )
    return rows.groupBy("vec_id").agg(F.min("embedding").alias("embedding"))


@dataclass(frozen=True)
class VectorIndex:
    """Indexed ``rows`` (vec_id, embedding, part) of dimension ``width``, with the partition sizes and the router."""

    rows: DataFrame
    width: int
    sizes: np.ndarray
    router: MlpClassifier | None

    def save(self, folder: str) -> None:
        """Save the rows and the router as the next version in ``folder``, to be read by ``load_index``."""
        store = VersionedJsonStore(self.rows.sparkSession, folder)
        router = self.router and {
            name: values.tolist() for name, values in asdict(self.router).items()
        }
        table = store.attach(self.rows)
        store.add(
            {
                "table": table,
                "width": self.width,
                "sizes": self.sizes.tolist(),
                "router": router,
            }
        )

    def extended(self, embeddings: DataFrame) -> "VectorIndex":
        """Return a new index with ``embeddings`` upserted by id into the existing partitions.

        Invalid rows and vectors of a different dimension are dropped. An empty index is rebuilt from the new rows.
        """
        if not self.router:
            return build_index(embeddings)
        updates = materialize(
            _assign_partitions(
                filter_valid_vectors(embeddings).filter(
                    F.size("embedding") == self.width
                ),
                self.router,
            )
        )
        rows = materialize(
            self.rows.join(updates, "vec_id", "left_anti").unionByName(updates)
        )
        return VectorIndex(
            rows, self.width, _partition_sizes(rows, len(self.sizes)), self.router
        )

    def search(
        self,
        queries: DataFrame,
        k: int,
        recall: float = 0.95,
        calibration_size: int = 256,
        tile_rows: int | None = None,
        seed: int = 42,
    ) -> SearchResult:
        """Find the approximate ``k`` nearest rows for each query (vec_id, embedding), or all rows if there are fewer.

        A query's own id is excluded. Scores are exact inner products in double precision, and ties go to the smaller
        id. Invalid queries, queries of a different dimension and searches of an empty index return no neighbors.
        ``tile_rows`` bounds per-task memory without affecting the result; its default shrinks as the dimension grows.
        """
        tile_rows = tile_rows or TILE_COMPONENTS // max(self.width, 1)
        queries = materialize(
            filter_valid_vectors(queries).filter(F.size("embedding") == self.width)
        )
        sample = (
            bounded_sample(queries, calibration_size, seed).toArrow().sort_by("vec_id")
        )
        probes, measured_recall = self._least_probes(sample, k, recall)

        router, sizes = self.router, self.sizes

        def route(embeddings: pa.Array) -> pa.Array:
            ranked = _rank_partitions(router, embeddings)
            is_probed = (np.arange(len(sizes)) < probes) | (
                np.cumsum(sizes[ranked], axis=1) - sizes[ranked] <= k
            )
            return pa.ListArray.from_arrays(
                sizes_to_offsets(is_probed.sum(axis=1)), ranked[is_probed]
            )

        routed = queries.withColumn(
            "route", arrow_udf(route, "array<int>")("embedding")
        )
        # The top partition sets a score threshold that keeps nearly all other candidates out of the shuffle.
        primary = routed.selectExpr(
            "vec_id",
            "embedding",
            "slice(route, 1, 1) as parts",
            "double('-inf') as floor",
        )
        initial_top_k = materialize(
            _select_top_k(self._rerank(primary, k, tile_rows), k)
        )
        thresholds = initial_top_k.filter(col("rank") == k).selectExpr(
            "query_id as vec_id", "score"
        )
        secondary = routed.join(thresholds, "vec_id", "left").selectExpr(
            "vec_id",
            "embedding",
            "slice(route, 2, size(route)) as parts",
            "coalesce(score, double('-inf')) as floor",
        )
        top_k = _select_top_k(
            initial_top_k.drop("rank").unionByName(
                self._rerank(secondary, k, tile_rows)
            ),
            k,
        )
        return SearchResult(
            top_k.select("query_id", "rank", "vec_id", "score"), probes, measured_recall
        )

    def _least_probes(
        self, sample: pa.Table, k: int, recall: float
    ) -> tuple[int, float]:
        """Return the minimum number of probes that reaches ``recall`` on the query sample, and the recall achieved."""
        sample = sample.append_column("floor", pa.array(np.full(len(sample), -np.inf)))

        def search_brute_force(batches: Batches) -> Batches:
            for batch in batches:
                yield from _find_nearest(sample, pa.table(batch), k).to_batches()

        ground_truth = _select_top_k(
            self.rows.mapInArrow(search_brute_force, _CANDIDATE_SCHEMA), k
        ).toArrow()
        if not ground_truth.num_rows:
            return 1, 1.0
        partition_ranks = _rank_partitions(
            self.router, sample["embedding"].combine_chunks()
        ).argsort(axis=1)
        probe_ranks = partition_ranks[
            np.searchsorted(sample["vec_id"], ground_truth["query_id"]),
            ground_truth["part"],
        ]
        recall_curve = np.cumsum(np.bincount(probe_ranks)) / len(probe_ranks)
        probes = min(int(np.searchsorted(recall_curve, recall)) + 1, len(recall_curve))
        return probes, float(recall_curve[probes - 1])

    def _rerank(self, routed: DataFrame, k: int, tile_rows: int) -> DataFrame:
        """Return the top candidates in each query's ``parts``. Bins with many rows or queries are split into tiles."""
        rows_per_core = (
            int(self.sizes.sum())
            // self.rows.sparkSession.sparkContext.defaultParallelism
        )
        bins = _bin_pack_partitions(self.sizes, min(tile_rows, rows_per_core))
        bin_expr = f"{integers(bins)}[part]"
        probes = routed.selectExpr(
            "*",
            f"explode(array_distinct(transform(parts, part -> {bin_expr}))) as shelf",
        )
        probes = probes.withColumn(
            "parts", expr(f"filter(parts, part -> {bin_expr} = shelf)")
        )

        def build_tile_count_expr(sizes: Mapping[int, float]) -> str:
            return f"{integers(int(sizes.get(bin_id, 0)) // tile_rows + 1 for bin_id in range(bins[-1] + 1))}[shelf]"

        row_tiles = build_tile_count_expr(
            dict(enumerate(np.bincount(bins, self.sizes)))
        )
        query_tiles = build_tile_count_expr(
            dict(probes.groupBy("shelf").count().collect())
        )
        salt = "pmod(xxhash64(vec_id), {}) as {}".format
        replicate = "explode(sequence(0, {} - 1)) as {}".format
        left = probes.selectExpr(
            "*", salt(query_tiles, "query_tile"), replicate(row_tiles, "row_tile")
        )
        binned_rows = self.rows.withColumn("shelf", expr(bin_expr))
        right = binned_rows.selectExpr(
            "*", salt(row_tiles, "row_tile"), replicate(query_tiles, "query_tile")
        )
        tile_keys = ("shelf", "query_tile", "row_tile")
        return (
            left.groupBy(*tile_keys)
            .cogroup(right.groupBy(*tile_keys))
            .applyInArrow(
                lambda queries, rows: _search_partition_group(queries, rows, k),
                _CANDIDATE_SCHEMA,
            )
        )


def build_index(
    embeddings: DataFrame,
    parts: int | None = None,
    sample_rows: int = 16_384,
    degree: int = 10,
    hidden_units: int = 128,
    seed: int = 42,
) -> VectorIndex:
    """Learn partitions from at most ``sample_rows`` vectors, and index every valid row (vec_id, embedding).

    ``parts`` defaults to half the square root of the row count and is capped according to the sample size.
    If dimensions vary, only vectors of the most common dimension are indexed. The index is empty if no rows are valid.
    Other columns are ignored, regardless of name.
    """
    vectors = materialize(filter_valid_vectors(embeddings))
    width_counts = vectors.groupBy(F.size("embedding").alias("width")).count()
    width, num_vectors = width_counts.orderBy(desc("count"), "width").first() or (0, 0)
    if not num_vectors:
        return VectorIndex(
            vectors.withColumn("part", lit(0)), width, np.zeros(1, np.int64), None
        )
    vectors = vectors.filter(F.size("embedding") == width)
    sample = _to_matrix(
        bounded_sample(vectors, sample_rows, seed)
        .toArrow()
        .sort_by("draw")["embedding"]
        .combine_chunks()
    )
    parts = max(
        min(
            parts or round(math.sqrt(num_vectors) / 2),
            len(sample) // _SAMPLE_ROWS_PER_PART,
        ),
        1,
    )
    router = fit_router(sample, parts, degree, hidden_units, seed)
    rows = materialize(_assign_partitions(vectors, router))
    return VectorIndex(rows, width, _partition_sizes(rows, parts), router)


def load_index(
    spark: SparkSession, folder: str, version: int | None = None
) -> VectorIndex:
    """Load a saved index, defaulting to the latest version."""
    store = VersionedJsonStore(spark, folder)
    saved = store.read(version)
    router = saved["router"] and MlpClassifier(
        **{name: np.array(values) for name, values in saved["router"].items()}
    )
    return VectorIndex(
        store.attachment(saved["table"]),
        saved["width"],
        np.array(saved["sizes"]),
        router,
    )


def _assign_partitions(vectors: DataFrame, router: MlpClassifier) -> DataFrame:
    def predict_partition(batch: pa.Array) -> pa.Array:
        return pa.array(
            router.logits(l2_normalize(_to_matrix(batch))).argmax(axis=1), pa.int32()
        )

    return vectors.withColumn("part", arrow_udf(predict_partition, "int")("embedding"))


def _partition_sizes(rows: DataFrame, parts: int) -> np.ndarray:
    sizes = dict(rows.groupBy("part").count().collect())
    return np.array([sizes.get(part, 0) for part in range(parts)])


def _bin_pack_partitions(sizes: np.ndarray, capacity: int) -> list[int]:
    """Return each partition's bin id using next-fit packing. A partition over ``capacity`` rows gets its own bin."""
    bins, bin_id, bin_size = [], 0, 0
    for size in sizes.tolist():
        if bin_size and bin_size + size > capacity:
            bin_id, bin_size = bin_id + 1, 0
        bins.append(bin_id)
        bin_size += size
    return bins


def _to_matrix(embeddings: pa.ListArray) -> np.ndarray:
    return (
        embeddings.flatten().to_numpy().reshape(len(embeddings), -1).astype(np.float64)
    )


def _rank_partitions(router: MlpClassifier, embeddings: pa.ListArray) -> np.ndarray:
    return np.argsort(
        -router.logits(l2_normalize(_to_matrix(embeddings))), axis=1, kind="stable"
    ).astype(np.int32)


def _select_top_k(candidates: DataFrame, k: int) -> DataFrame:
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return candidates.withColumn("rank", rank).filter(col("rank") <= k)


def _search_partition_group(queries: pa.Table, rows: pa.Table, k: int) -> pa.Table:
    """Return candidates that include each query's ``k`` nearest rows within its ``parts``."""
    probe_lists = queries["parts"].combine_chunks()
    row_parts = rows["part"].to_numpy()
    query_idx = probe_lists.value_parent_indices().to_numpy()
    probed_parts = probe_lists.flatten().to_numpy()
    results = _find_nearest(queries[:0], rows[:0], k)
    for part in np.intersect1d(probed_parts, row_parts):
        nearest = _find_nearest(
            queries.take(query_idx[probed_parts == part]),
            rows.filter(row_parts == part),
            k,
        )
        results = pa.concat_tables([results, nearest])
        if len(results) > 2 * k * len(queries):
            results = results.sort_by(
                [
                    ("query_id", "ascending"),
                    ("score", "descending"),
                    ("vec_id", "ascending"),
                ]
            )
            results = results.take(
                _top_k_per_group(
                    results["query_id"].to_numpy(), np.arange(len(results)), k
                )
            )
    return results


def _find_nearest(queries: pa.Table, rows: pa.Table, k: int) -> pa.Table:
    """Return each query's ``k`` nearest rows among those that may reach its score threshold, ``floor``."""
    results = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
    rows = rows.sort_by("vec_id")
    query_ids = queries["vec_id"].to_numpy()
    ids = rows["vec_id"].to_numpy()
    if len(queries) and len(rows):
        query_vecs, vectors = (
            _to_matrix(table["embedding"].combine_chunks()) for table in (queries, rows)
        )
        # Only the first k + 1 copies of a duplicated vector can be in the top k.
        group_ids = np.unique(
            vectors.view(f"V{vectors[0].nbytes}")[:, 0], return_inverse=True
        )[1]
        eligible = _top_k_per_group(
            group_ids, np.argsort(group_ids, kind="stable"), k + 1
        )
        # A matrix product rounds differently from a plain sum, so use it only to shortlist candidates, with a margin.
        margins = np.abs(query_vecs).sum(axis=1) * np.abs(vectors).max() * 1e-12
        thresholds = queries["floor"].to_numpy()
        vectors_t = vectors[eligible].T
        kth = max(len(eligible) - k, 0)
        for batch in np.array_split(
            np.arange(len(query_vecs)),
            len(query_vecs) * len(eligible) // _SCORE_BATCH_SIZE + 1,
        ):
            is_not_self = query_ids[batch, None] != ids[eligible]
            approx_scores = np.where(
                is_not_self, query_vecs[batch] @ vectors_t, -np.inf
            )
            cutoffs = (
                np.maximum(
                    np.partition(approx_scores, kth, axis=1)[:, kth], thresholds[batch]
                )
                - margins[batch]
            )
            query_idx, row_idx = np.nonzero(
                is_not_self & (approx_scores >= cutoffs[:, None])
            )
            query_idx, row_idx = batch[query_idx], eligible[row_idx]
            scores = sum(
                query_vecs[query_idx, dim] * vectors[row_idx, dim]
                for dim in range(query_vecs.shape[1])
            )
            top_k = _top_k_per_group(
                query_idx, np.lexsort((row_idx, -scores, query_idx)), k
            )
            results.append((query_idx[top_k], row_idx[top_k], scores[top_k]))
    query_idx, row_idx, scores = map(np.concatenate, zip(*results))
    parts = rows["part"].to_numpy()
    return pa.table(
        {
            "query_id": query_ids[query_idx],
            "vec_id": ids[row_idx],
            "part": parts[row_idx],
            "score": scores,
        }
    )


def _top_k_per_group(groups: np.ndarray, order: np.ndarray, k: int) -> np.ndarray:
    """Return the first ``k`` indices of each group in ``order``, which must sort ``groups``."""
    return order[
        np.arange(len(order)) - np.searchsorted(groups[order], groups[order]) < k
    ]
