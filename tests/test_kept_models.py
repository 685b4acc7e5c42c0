"""Check scoring of incoming transactions with persisted models, and threshold selection, against reference results."""

import numpy as np
import pytest

from tests import brute_force
from tests.builders import append_input_files, make_transaction
from tests.comparison import run_sql, to_pandas
from txn_analytics.models.store import load_scaler
from txn_analytics.queries import common, datasets, models
from txn_analytics.schemas import CLASSIFICATION_FEATURES
from txn_analytics.sources.warehouse import Warehouse


@pytest.fixture(scope="module")
def train(odd_dir):
    features = to_pandas(
        run_sql(common.FEATURES_SQL, odd_dir), "time_seconds", "source_row_id"
    )
    return features[: len(features) * 4 // 5]


def standardize(pdf, train_pdf, features) -> np.ndarray:
    train_features = train_pdf[list(features)]
    return (
        (
            (pdf[list(features)] - train_features.mean())
            / train_features.std(ddof=0).replace(0, 1)
        )
        .fillna(0)
        .to_numpy(float)
    )


def test_threshold_maximizes_out_of_fold_f1_unless_overridden(spark, odd_dir):
    matrix = to_pandas(run_sql(datasets.CLASSIFICATION_MATRIX_SQL, odd_dir), "row_no")
    x = matrix[list(CLASSIFICATION_FEATURES)].to_numpy()
    y = matrix.label.to_numpy()
    train_size = len(matrix) * 4 // 5

    def fit_and_score(start: int, end: int) -> np.ndarray:
        return brute_force.classify(
            "logistic_regression", x[:start], y[:start], None, x[start:end]
        )[0]

    fold_size = train_size // 4
    oof_scores = np.concatenate(
        [fit_and_score(fold * fold_size, (fold + 1) * fold_size) for fold in (1, 2, 3)]
    )
    _, best_threshold = max(
        (
            brute_force.f1(y[fold_size : 4 * fold_size], oof_scores >= candidate),
            candidate,
        )
        for candidate in oof_scores
    )
    test_pdf = (
        matrix[train_size:]
        .assign(score=fit_and_score(train_size, len(y)))
        .sort_values("source_row_id")
    )
    for override, threshold in ((None, best_threshold), (0.05, 0.05)):
        actual = to_pandas(
            models.chosen_threshold_verdicts(spark, odd_dir, override), "source_row_id"
        )
        expected = test_pdf.assign(
            threshold=threshold,
            predicted_class=(test_pdf.score >= threshold).astype(int),
        )
        assert list(actual) == [
            "source_row_id",
            "label",
            "score",
            "threshold",
            "predicted_class",
        ]
        np.testing.assert_allclose(actual, expected[list(actual)], atol=1e-9)


@pytest.mark.parametrize("rows", [3, 20], ids=["no folds", "no fraud"])
def test_threshold_defaults_to_half_without_fraud_in_validation_data(
    spark, tmp_path, rows
):
    data_dir = append_input_files(
        tmp_path, raw_transactions=[make_transaction(i, float(i)) for i in range(rows)]
    )
    assert {
        row.threshold
        for row in models.chosen_threshold_verdicts(spark, data_dir).collect()
    } == {0.5}


def test_regression_matrix_saves_scaler_to_given_warehouse(
    spark, odd_dir, warehouse, train
):
    datasets.regression_matrix(spark, odd_dir, warehouse)
    scaler = load_scaler(Warehouse(spark, warehouse.root), "log_amount")
    np.testing.assert_allclose(scaler.means, train[scaler.features].mean(), atol=1e-12)
