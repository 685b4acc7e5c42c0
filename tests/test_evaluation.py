import math

import pytest

from txn_analytics.operators.evaluation import (
    ThresholdSweep,
    compute_classifier_metrics,
    unpivot_confusion_matrix,
    compute_regression_metrics,
    compute_prediction_metrics,
)
from txn_analytics.runtime import create_local_frame


def verdicts(spark, actual, predicted, scores=None):
    rows = [
        ("screen", *row)
        for row in zip(actual, predicted, map(float, scores or predicted))
    ]
    return create_local_frame(
        spark,
        rows,
        "model_name string, actual_class int, predicted_class int, score double",
    )


def test_confusion_matrix_has_one_cell_per_class_pair(spark):
    cells = unpivot_confusion_matrix(
        compute_prediction_metrics(verdicts(spark, [0, 0, 1, 1], [0, 1, 0, 1]))
    ).drop("model_name")
    assert sorted(cells.collect()) == [(0, 0, 1), (0, 1, 1), (1, 0, 1), (1, 1, 1)]


def test_false_negative_lowers_recall_but_not_precision(spark):
    metrics = compute_classifier_metrics(
        verdicts(spark, [0, 1, 1, 0, 1], [0, 1, 0, 0, 1])
    ).first()
    assert metrics[-5:] == pytest.approx((0.8, 1.0, 2 / 3, 0.8, 5 / 6))


def test_roc_has_one_point_per_distinct_score_and_f1_ties_use_higher_threshold(spark):
    sweep = ThresholdSweep(
        verdicts(spark, [1, 0, 0, 1], [0] * 4, [2.0, 1.0, 0.0, -0.0])
    )
    assert sorted(sweep.roc_points().drop("model_name").collect()) == [
        (0, None, 0.0, 0.0),
        (1, 2.0, 0.0, 0.5),
        (2, 1.0, 0.5, 0.5),
        (3, 0.0, 1.0, 1.0),
        (4, None, 1.0, 1.0),
    ]
    assert sweep.areas().first().roc_auc_value == 0.625
    assert sweep.best_thresholds().first().threshold == 2.0


def test_regression_metrics_handle_nulls_and_constant_targets(spark):
    rows = [
        ("near", 1.0, 1.0),
        ("near", 2.0, 2.0),
        ("near", 3.0, 3.5),
        ("near", 9.0, None),
        ("lost", None, 1.0),
    ]
    rows += [("level", 0.1, float(i)) for i in range(7)]
    metrics_df = compute_regression_metrics(
        create_local_frame(
            spark, rows, "model_name string, target double, estimate double"
        )
    )
    metrics_by_model = {row.model_name: row[1:] for row in metrics_df.collect()}
    assert metrics_by_model["near"] == pytest.approx(
        (3, 1, 1 / 12, math.sqrt(1 / 12), 1 / 6, 0.875)
    )
    assert metrics_by_model["lost"] == (0, 1, None, None, None, None)
    assert metrics_by_model["level"][-1] == 0
