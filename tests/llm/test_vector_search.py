import math

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.documents import read_sample_table, with_conflicting_columns
from txn_analytics.llm import queries
from txn_analytics.llm.partitions import (
    balanced_partition,
    l2_normalize,
    build_knn_graph,
)
from txn_analytics.llm.vector_search import build_index, load_index


def embeddings(spark, rows):
    schema = pa.schema({"vec_id": pa.int64(), "embedding": pa.list_(pa.float64())})
    return spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    )


def brute_force_neighbors(
    ids: np.ndarray, vectors: np.ndarray, query_mask: np.ndarray, k: int
) -> list[tuple]:
    neighbors = []
    for query_id, query in zip(ids[query_mask].tolist(), vectors[query_mask]):
        scores = (vectors * query).cumsum(axis=1)[:, -1]
        top_k = [i for i in np.lexsort((ids, -scores)) if ids[i] != query_id][:k]
        neighbors += [
            (query_id, rank, int(ids[i]), float(scores[i]))
            for rank, i in enumerate(top_k, start=1)
        ]
    return sorted(neighbors)


def recall(actual: list, expected: list) -> float:
    """Return the fraction of true neighbors retrieved with exactly matching scores."""
    assert [row[:2] for row in sorted(actual)] == [row[:2] for row in expected]
    return len(
        {(row[0], *row[2:4]) for row in actual}
        & {(row[0], *row[2:]) for row in expected}
    ) / len(expected)


def make_clustered_vectors(count: int) -> np.ndarray:
    rng = np.random.default_rng(1)
    points = rng.normal(size=(30, 16))[np.arange(count) % 30] + rng.normal(
        0, 0.3, (count, 16)
    )
    return l2_normalize(points) * rng.uniform(0.9, 1.1, (count, 1))


def test_embedding_neighbors_reaches_90_percent_recall(spark, sample_dir):
    table = read_sample_table(sample_dir, "embeddings")
    ids = table.vec_id.to_numpy()
    vectors = np.stack(table.embedding).astype(float)
    actual = queries.embedding_neighbors(spark, sample_dir).collect()
    assert (
        0.9
        <= recall(actual, brute_force_neighbors(ids, vectors, ids % 20 == 0, 20))
        == pytest.approx(actual[0].measured_recall)
    )


def test_graph_partitions_are_balanced_with_low_edge_cut():
    vectors = make_clustered_vectors(1500)
    neighbors = build_knn_graph(vectors, 10)
    labels = balanced_partition(neighbors, l2_normalize(vectors), 10, seed=1)
    assert (
        np.bincount(labels).max() <= 158
        and (labels[neighbors] != labels[:, None]).mean() < 0.15
    )


def test_clustered_vectors_need_few_probes_and_unsampled_rows_are_indexed(spark):
    vectors = make_clustered_vectors(6000)
    ids = np.arange(6000)
    df = embeddings(spark, enumerate(vectors))
    index = build_index(df, sample_rows=1500)
    result = index.search(df.filter("vec_id % 7 = 0"), 10)
    assert index.sizes.sum() == 6000 and result.probes <= len(index.sizes) / 5
    assert (
        recall(
            result.neighbors.collect(),
            brute_force_neighbors(ids, vectors, ids % 7 == 0, 10),
        )
        >= 0.9
    )


def test_saved_index_supports_upserts(spark, tmp_path):
    vectors = make_clustered_vectors(1500)
    ids = np.arange(1500)
    index_dir = str(tmp_path)
    df = embeddings(spark, enumerate(vectors))
    stale_df = embeddings(spark, zip(range(900, 950), vectors[:50] * 9))
    build_index(df.limit(0)).save(index_dir)
    built = (
        load_index(spark, index_dir)
        .extended(df.filter("vec_id < 900"))
        .extended(stale_df)
    )
    built.save(index_dir)

    loaded = load_index(spark, index_dir)
    assert np.array_equal(loaded.router.logits(vectors), built.router.logits(vectors))
    index = loaded.extended(
        df.filter("vec_id >= 900").union(embeddings(spark, [(3, [1.0]), (4, None)]))
    )
    assert [
        snapshot.sizes.sum()
        for snapshot in (load_index(spark, index_dir, 1), loaded, index)
    ] == [0, 950, 1500]
    actual = index.search(df.filter("vec_id % 7 = 0"), 10).neighbors.collect()
    assert recall(actual, brute_force_neighbors(ids, vectors, ids % 7 == 0, 10)) >= 0.9


def test_oversized_partition_is_tiled_and_ties_break_by_lowest_id(
    spark, many_partitions
):
    vectors = np.random.default_rng(2).integers(1, 4, (600, 3)) / 10
    ids = np.arange(600)
    vectors[::3] = 0.3
    df = embeddings(spark, enumerate(vectors))
    result = build_index(df, parts=1).search(
        df.filter("vec_id % 4 = 0"), 5, tile_rows=70
    )
    assert sorted(result.neighbors.collect()) == brute_force_neighbors(
        ids, vectors, ids % 4 == 0, 5
    )


def test_grouping_partitions_does_not_change_results(spark):
    vectors = np.random.default_rng(3).normal(size=(2400, 24))
    ids = np.arange(2400)
    df = embeddings(spark, enumerate(vectors))
    index = build_index(df, parts=64)
    query_df = df.filter("vec_id % 30 = 0")
    grouped, ungrouped = (
        sorted(index.search(query_df, 5, tile_rows=size).neighbors.collect())
        for size in (None, 30)
    )
    assert grouped == ungrouped
    assert recall(grouped, brute_force_neighbors(ids, vectors, ids % 30 == 0, 5)) >= 0.9


def test_skips_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(spark):
    valid_rows = [(1, [1.0, 0.0]), (2, [-1.0, 2.0]), (3, [1e-30, 0.0])]
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
        [1.0, 2.0, 3.0],
    ]
    edge_case_rows = [
        *enumerate(invalid_vectors, start=4),
        valid_rows[0],
        (2, [5.0, 5.0]),
        (None, [1.0, 1.0]),
    ]
    df = with_conflicting_columns(
        embeddings(spark, valid_rows + edge_case_rows), "part", "score", "floor", "rank"
    )
    ids, vectors = map(np.array, zip(*valid_rows))
    assert sorted(
        build_index(df).search(df, 20).neighbors.collect()
    ) == brute_force_neighbors(ids, vectors, ids > 0, 20)


@pytest.mark.parametrize("rows", [[], [(0, [1.0])]], ids=["no rows", "only the query"])
def test_search_without_candidates_returns_no_neighbors(spark, rows):
    assert (
        build_index(embeddings(spark, rows))
        .search(embeddings(spark, [(0, [1.0])]), 3)
        .neighbors.collect()
        == []
    )
