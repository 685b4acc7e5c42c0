import numpy as np
import pytest

from tests import brute_force
from tests.builders import make_edge_case_examples, make_model_matrix
from tests.comparison import assert_same_rows, to_pandas
from txn_analytics.models import neighbors
from txn_analytics.models.neighbors import NeighborIndex, predict_by_majority_vote
from txn_analytics.operators.splits import expanding_folds


def assert_exact_neighbors(matrix, x, y, folds):
    ids = np.arange(len(x))[::-1] * 2
    actual = to_pandas(NeighborIndex(matrix).exact(folds), "row_no", "place")
    for train_size, end in folds:
        indices, distances = brute_force.neighbors(
            x[:train_size], ids[:train_size], x[train_size:end]
        )
        fold_pdf = actual[actual.row_no.between(train_size, end - 1)]
        assert fold_pdf.neighbor_row_id.tolist() == ids[indices].ravel().tolist()
        assert fold_pdf.neighbor_label.tolist() == y[indices].ravel().tolist()
        assert fold_pdf.distance.tolist() == pytest.approx(distances.ravel())


def test_each_fold_finds_exact_neighbors_in_its_training_window(spark):
    x, y, _ = make_edge_case_examples(900)
    x[-1], x[-2] = 1e25, x[0]
    matrix = make_model_matrix(spark, x, y)
    assert_exact_neighbors(
        matrix, x, y, [*expanding_folds(matrix.split.train_rows), matrix.split.holdout]
    )


def test_duplicate_points_span_shards_and_ties_break_by_lowest_id(spark, monkeypatch):
    monkeypatch.setattr(neighbors, "SHARD_ROWS", 50)
    rng = np.random.default_rng(8)
    x = rng.integers(0, 12, (900, 2)) + 1000.0
    y = rng.integers(0, 2, 900)
    x[::3] = 1005.0
    matrix = make_model_matrix(spark, x, y)
    assert_exact_neighbors(matrix, x, y, [matrix.split.holdout])


def test_uses_all_training_rows_when_fewer_than_k(spark):
    matrix = make_model_matrix(
        spark, np.array([[0.0], [1.0], [2.0], [9.0], [5.0]]), np.array([1, 1, 0, 0, 1])
    )
    index = NeighborIndex(matrix)
    (prediction,) = predict_by_majority_vote(
        index.exact([matrix.split.holdout])
    ).collect()
    assert (
        prediction.score,
        prediction.predicted_class,
        prediction.farthest_distance,
    ) == (0.5, 1, 5.0)
    assert to_pandas(index.approximate(), "place").distance.tolist() == [3, 4, 4, 5]


def test_approximate_search_is_deterministic_and_reaches_90_percent_recall(spark):
    x = np.random.default_rng(9).standard_t(5, (3000, 30))
    matrix = make_model_matrix(spark, x, x[:, 0] > 1)
    first_result = NeighborIndex(matrix).approximate().toArrow()
    assert_same_rows(NeighborIndex(matrix).approximate(), first_result, tolerance=0)

    actual = to_pandas(first_result, "row_no", "place")
    assert actual.place.tolist() == list(range(1, 8)) * 600
    true_distances = np.linalg.norm(
        x[actual.row_no] - x[len(x) - 1 - actual.neighbor_row_id // 2], axis=1
    )
    assert actual.distance.tolist() == pytest.approx(true_distances)
    radii = brute_force.neighbors(x[:2400], np.arange(2400), x[2400:])[1][:, -1]
    assert (actual.distance <= radii.repeat(7) + 1e-12).mean() >= 0.9


def test_approximate_search_respects_fold_training_windows_across_shards(
    spark, monkeypatch
):
    monkeypatch.setattr(neighbors, "SHARD_ROWS", 250)
    x = np.random.default_rng(10).normal(size=(1500, 8))
    folds = expanding_folds(len(x), 2)
    actual = to_pandas(
        NeighborIndex(make_model_matrix(spark, x, x[:, 0] > 1)).search(
            folds, recall=0.93
        ),
        "row_no",
        "place",
    )
    for train_size, end in folds:
        fold_pdf = actual[actual.row_no.between(train_size, end - 1)]
        radii = brute_force.neighbors(
            x[:train_size], np.arange(train_size), x[train_size:end]
        )[1][:, -1]
        assert (len(x) - 1 - fold_pdf.neighbor_row_id // 2 < train_size).all()
        assert (fold_pdf.distance <= radii.repeat(7) + 1e-12).mean() >= 0.9
