"""Bounds on shuffle volume, driver collects and memory use for model fitting and neighbor search at any table size."""

import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import length

from tests import brute_force
from tests.builders import make_model_matrix
from tests.comparison import to_pandas
from txn_analytics.models import neighbors, scoring
from txn_analytics.models.linear import LinearSvm
from txn_analytics.models.neighbors import NeighborIndex
from txn_analytics.models.shards import PAIRS_SCHEMA
from txn_analytics.models.store import NeighborVote
from txn_analytics.operators import blocks, quantiles
from txn_analytics.operators.splits import expanding_folds


@pytest.fixture(scope="module")
def points():
    return np.random.default_rng(11).normal(size=(600, 45))


@pytest.fixture(scope="module")
def matrix(spark, points):
    return make_model_matrix(spark, points, points[:, 0] > 1)


@pytest.fixture
def dealt_bytes(matrix, monkeypatch):
    """Reduce the shard size and record the bytes of serialized rows in each shuffle to the shards."""
    df_class = type(matrix.split.frame)
    shuffle_sizes = []
    original_repartition = df_class.repartitionById

    def spy_repartition(df, *args):
        (binary_col,) = (name for name, dtype in df.dtypes if dtype == "binary")
        shuffle_sizes.append(df.agg(F.sum(length(binary_col))).first()[0])
        return original_repartition(df, *args)

    monkeypatch.setattr(neighbors, "SHARD_ROWS", 100)
    monkeypatch.setattr(df_class, "repartitionById", spy_repartition)
    return shuffle_sizes


def test_multi_fold_search_shuffles_each_row_once_per_side(matrix, points, dealt_bytes):
    folds = [*expanding_folds(matrix.split.train_rows), matrix.split.holdout]
    assert NeighborIndex(matrix).exact(folds).count() == 7 * 480
    assert points.nbytes < sum(dealt_bytes) < 2 * points.nbytes


def test_knn_classifier_shuffles_each_query_row_once(matrix, points, dealt_bytes):
    model = NeighborVote(matrix.split.train, matrix.split.train_rows)
    assert (
        model.score(matrix.split.test.select(*matrix.features), matrix.scaler).count()
        == 120
    )
    assert points.nbytes < sum(dealt_bytes) < 1.4 * points.nbytes


def test_knn_classifier_handles_empty_input(matrix):
    model = NeighborVote(matrix.split.train, matrix.split.train_rows)
    assert (
        model.score(
            matrix.split.test.select(*matrix.features).limit(0), matrix.scaler
        ).count()
        == 0
    )


def test_knn_classifier_sends_query_rows_to_each_task_once(matrix, points, monkeypatch):
    df_class = type(matrix.split.frame)
    payload_sizes = []
    original_map_in_arrow = df_class.mapInArrow

    def spy_map_in_arrow(df, func, schema):
        if schema == PAIRS_SCHEMA:
            payload_sizes.append(df.agg(F.sum(length("party"))).first()[0])
        return original_map_in_arrow(df, func, schema)

    monkeypatch.setattr(neighbors, "SHARD_ROWS", 60)
    monkeypatch.setattr(df_class, "mapInArrow", spy_map_in_arrow)
    model = NeighborVote(matrix.split.train, 480)
    query_df = matrix.split.test.select("source_row_id", *matrix.features)
    scored = to_pandas(model.score(query_df, matrix.scaler), "source_row_id")[::-1]
    indices, _ = brute_force.neighbors(points[:480], np.arange(480), points[480:])
    assert scored.score.tolist() == pytest.approx((points[indices, 0] > 1).mean(axis=1))
    assert points[480:].nbytes < sum(payload_sizes) < 3 * points[480:].nbytes


def test_candidate_count_does_not_grow_with_shard_count(matrix, points, monkeypatch):
    df_class = type(matrix.split.frame)
    candidate_counts = []
    original_map_in_arrow = df_class.mapInArrow

    def spy_map_in_arrow(df, func, schema):
        result_df = original_map_in_arrow(df, func, schema)
        if schema == PAIRS_SCHEMA:
            candidate_counts.append(result_df.count())
        return result_df

    monkeypatch.setattr(neighbors, "SHARD_ROWS", 24)
    monkeypatch.setattr(df_class, "mapInArrow", spy_map_in_arrow)
    actual = to_pandas(
        NeighborIndex(matrix).exact([matrix.split.holdout]), "row_no", "place"
    )
    _, distances = brute_force.neighbors(points[:480], np.arange(480), points[480:])
    assert actual.distance.tolist() == pytest.approx(distances.ravel())
    assert candidate_counts == [3 * len(actual)]


def test_gradient_descent_over_many_partitions_collects_one_summary_per_pass(
    matrix, monkeypatch
):
    df_class = type(matrix.split.frame)
    collected = []
    svm = LinearSvm(steps=3)
    original_collect = df_class.collect
    with matrix.examples() as examples:
        (expected,) = svm.fit(examples, [480])
        repartitioned = blocks.Blocks(
            examples.blocks.frame.repartition(8), 8, packed=True
        )
        monkeypatch.setattr(
            df_class,
            "collect",
            lambda df: collected.append(original_collect(df)) or collected[-1],
        )
        (fitted,) = svm.fit(examples._replace(blocks=repartitioned), [480])
    assert {len(summaries) for summaries in collected} == {1}
    assert fitted.weights == pytest.approx(expected.weights, abs=1e-12)


def test_approximate_search_shuffles_each_row_once(matrix, points, dealt_bytes):
    assert NeighborIndex(matrix).approximate().count() == 7 * 120
    assert points.nbytes < sum(dealt_bytes) < 1.4 * points.nbytes


def test_examples_are_serialized_once_before_fitting(spark, matrix, monkeypatch):
    serialize = blocks._packed
    serialized_rows = spark.sparkContext.accumulator(0)
    monkeypatch.setattr(
        blocks,
        "_packed",
        lambda block: serialized_rows.add(block.shape[1]) or serialize(block),
    )
    with matrix.examples() as examples:
        assert serialized_rows.value == 480
        assert (
            examples.blocks.reduce(lambda block: block.shape[1])
            == serialized_rows.value
            == 480
        )


@pytest.mark.parametrize("shift", [1, 30, 50, 63])
def test_bucket_filter_selects_exactly_the_keys_in_its_buckets(points, shift):
    keys = quantiles._flip_sortable_bits(points.ravel().view(np.int64))
    buckets = keys[:20] >> shift
    assert (
        quantiles._BucketFilter(buckets, shift).pick(keys).tolist()
        == keys[np.isin(keys >> shift, buckets)].tolist()
    )


def test_iter_rows_does_not_copy_entire_batch_at_once():
    batch = pa.record_batch({"number": range(200), "array": [bytes(100_000)] * 200})
    tracemalloc.start()
    try:
        numbers = [number for number, _ in blocks.iter_rows([batch.slice(0, 0), batch])]
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert numbers == list(range(200)) and peak_bytes < batch.nbytes / 5


def test_shallow_trees_predict_without_partitioning_rows_by_node(monkeypatch):
    split_nodes = {
        1: scoring.Node(0.0, feature=0, threshold=1.0),
        3: scoring.Node(0.0, feature=1, threshold=0.0),
    }
    tree = split_nodes | {
        node_no: scoring.Node(float(node_no)) for node_no in (2, 6, 7)
    }
    model = scoring.TreeEnsemble(
        features=["a", "b"], trees=[tree, {1: scoring.Node(10.0)}]
    )
    monkeypatch.setattr(
        scoring, "route", lambda *args: pytest.fail("the rows were divided")
    )
    assert model.predict(
        np.array([[1.0, 2.0, 2.0, np.nan], [5.0, 0.0, np.nan, -1.0]])
    ).tolist() == [12, 16, 17, 16]
