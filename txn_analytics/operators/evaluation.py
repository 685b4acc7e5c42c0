"""Model evaluation metrics. Every function evaluates multiple models at once, grouped by key columns.

Classifier predictions have ``actual_class``, ``predicted_class`` and ``score``, where a higher score means
fraud is more likely. Regression predictions have ``target`` and ``estimate``.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    col,
    count,
    desc,
    desc_nulls_last,
    expr,
    max_by,
    row_number,
    struct,
)

from txn_analytics.functions.scalars import finite_or_null, is_finite, share
from txn_analytics.operators.ordering import add_running_totals
from txn_analytics.runtime import materialize

MODEL_KEYS = ("model_name",)

# The cells of the confusion matrix, as (actual, predicted).
CONFUSION_CELLS = {"tn": (0, 0), "fp": (0, 1), "fn": (1, 0), "tp": (1, 1)}
RATE_EXPRESSIONS = (
    f"{share('tp', 'tp + fp')} as precision_value",
    f"{share('tp', 'tp + fn')} as recall_value",
    f"{share('2 * tp', '2 * tp + fp + fn')} as f1_value",
)

_VALID_SCORE_FILTER = f"actual_class in (0, 1) and {is_finite('score')}"
# Each class's score distribution is approximated by this many evenly spaced quantiles.
_STAND_INS, _STAND_IN_ACCURACY = 1000, 10_000


def confusion_count_columns() -> list[Column]:
    """Return aggregates for the confusion matrix counts. Rows with a null or invalid class are not counted."""
    return [
        expr(
            f"count_if(actual_class = {actual} and predicted_class = {predicted}) as {name}"
        )
        for name, (actual, predicted) in CONFUSION_CELLS.items()
    ]


def compute_prediction_metrics(
    predictions_df: DataFrame, keys: Sequence[str] = MODEL_KEYS
) -> DataFrame:
    """Compute confusion counts, accuracy, precision, recall and F1. A rate with a zero denominator is 0."""
    is_correct = "actual_class = predicted_class"
    accuracy = expr(
        f"{share(f'count_if({is_correct})', f'count({is_correct})')} as accuracy"
    )
    return (
        predictions_df.groupBy(*keys)
        .agg(*confusion_count_columns(), accuracy)
        .selectExpr("*", *RATE_EXPRESSIONS)
    )


def unpivot_confusion_matrix(
    metrics_df: DataFrame, keys: Sequence[str] = MODEL_KEYS
) -> DataFrame:
    """Unpivot the confusion counts in each row of ``metrics_df`` into four rows."""
    cells = ", ".join(
        f"{actual}, {predicted}, {name}"
        for name, (actual, predicted) in CONFUSION_CELLS.items()
    )
    return metrics_df.selectExpr(
        *keys,
        f"stack({len(CONFUSION_CELLS)}, {cells}) as (actual_class, predicted_class, row_count)",
    )


def _count_classes_per_score(
    predictions_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    return predictions_df.groupBy(*keys, "score").agg(
        expr("count_if(actual_class = 1) as fraud"),
        expr("count_if(actual_class = 0) as honest"),
    )


class ThresholdSweep:
    """Cumulative class counts with each distinct score used as the decision threshold.

    Rows are first counted per score, so ties add no cost; a distributed running total then sums the counts in
    descending score order. The ROC curve, exact AUC and best threshold are all derived from this table.
    """

    def __init__(
        self, predictions_df: DataFrame, keys: Sequence[str] = MODEL_KEYS
    ) -> None:
        self._keys = list(keys)
        sum_exprs = {"fraud": "fraud", "honest": "honest", "points": "1"}
        self._steps = add_running_totals(
            _count_classes_per_score(predictions_df.filter(_VALID_SCORE_FILTER), keys),
            keys,
            desc("score"),
            sum_exprs,
        )

    def roc_points(self) -> DataFrame:
        """Return one ROC point per distinct score, plus the all-negative and all-positive endpoints."""
        rates = f"{share('running_honest', 'total_honest')} as fpr, {share('running_fraud', 'total_fraud')} as tpr"
        points = f"""array(
            if(running_points = 1, struct(0L as point_no, double(null) as threshold, 0D as fpr, 0D as tpr), null),
            struct(running_points as point_no, score as threshold, {rates}),
            if(running_points = total_points,
               struct(total_points + 1 as point_no, double(null) as threshold, {rates}), null))"""
        return self._steps.selectExpr(*self._keys, f"inline({points})").filter(
            "point_no is not null"
        )

    def areas(self) -> DataFrame:
        """Compute ``roc_auc_value``: the fraction of (fraud, non-fraud) pairs ranked correctly, ties counting half."""
        concordant_pairs = "sum(honest * (running_fraud - fraud / 2))"
        return self._steps.groupBy(*self._keys).agg(
            expr(
                f"{share(concordant_pairs, 'double(sum(fraud)) * sum(honest)')} as roc_auc_value"
            )
        )

    def best_thresholds(self) -> DataFrame:
        """Return the threshold that maximizes F1 (the highest one on ties), with its confusion counts and rates."""
        candidates_df = self._steps.selectExpr(
            *self._keys,
            "score as threshold",
            "total_honest - running_honest as tn",
            "running_honest as fp",
            "total_fraud - running_fraud as fn",
            "running_fraud as tp",
        ).selectExpr("*", *RATE_EXPRESSIONS)
        metrics = struct(*candidates_df.columns[len(self._keys) :])
        best = max_by(metrics, struct("f1_value", "threshold")).alias("best")
        return (
            candidates_df.groupBy(*self._keys).agg(best).select(*self._keys, "best.*")
        )


def compute_classifier_metrics(
    predictions_df: DataFrame, keys: Sequence[str] = MODEL_KEYS
) -> DataFrame:
    """Return ``compute_prediction_metrics`` plus the exact ROC AUC, which is 0 unless both classes have scores."""
    predictions_df = materialize(
        predictions_df.select(*keys, "actual_class", "predicted_class", "score")
    )
    auc_df = ThresholdSweep(predictions_df, keys).areas()
    return (
        compute_prediction_metrics(predictions_df, keys)
        .join(auc_df, list(keys), "left")
        .fillna(0.0, ["roc_auc_value"])
    )


def estimate_roc_auc(
    predictions_df: DataFrame, keys: Sequence[str] = MODEL_KEYS
) -> DataFrame:
    """Estimate ROC AUC to within 0.002, using one aggregation and no sort of the scores.

    Replacing a class's scores with 1,000 approximate quantiles shifts its CDF, and hence
    the AUC, by at most 0.0005 + 0.0001. This bound holds regardless of score range or ties.
    """
    levels = ", ".join(f"{(index + 0.5) / _STAND_INS}D" for index in range(_STAND_INS))
    # Invalid rows are nulled rather than dropped, so that a model with no valid rows still appears in the output.
    masked_columns = (
        f"if({_VALID_SCORE_FILTER}, {name}, null) as {name}"
        for name in ("actual_class", "score")
    )
    sketches_df = (
        predictions_df.selectExpr(*keys, *masked_columns)
        .groupBy(*keys, "actual_class")
        .agg(
            count("score").alias("class_rows"),
            expr(
                f"percentile_approx(score, array({levels}), {_STAND_IN_ACCURACY}) as stand_ins"
            ),
        )
    )
    quantiles_df = sketches_df.selectExpr(
        *keys, "actual_class", "class_rows", "explode_outer(stand_ins) as score"
    )
    # A model has at most 2,000 quantiles, so these window partitions are small.
    fraud_count = expr("count_if(actual_class = 1)")
    fraud_at_or_above = fraud_count.over(
        Window.partitionBy(*keys).orderBy(desc("score"))
    )
    fraud_tied = fraud_count.over(Window.partitionBy(*keys, "score"))
    return (
        quantiles_df.withColumn("beaten_by", fraud_at_or_above - fraud_tied / 2)
        .groupBy(*keys)
        .agg(
            expr("max(if(actual_class = 1, class_rows, 0)) as fraud_rows"),
            expr("max(if(actual_class = 0, class_rows, 0)) as normal_rows"),
            expr(
                f"sum(if(actual_class = 0, beaten_by, 0)) / {_STAND_INS**2} as roc_auc_estimate"
            ),
        )
    )


def compute_regression_metrics(
    predictions_df: DataFrame, keys: Sequence[str] = MODEL_KEYS
) -> DataFrame:
    """Compute MSE, RMSE, MAE and R2 (0 for a constant target). Rows with a null target or estimate count as skipped."""
    errors_df = predictions_df.selectExpr(
        *keys,
        "target - estimate as error",
        "if(estimate is null, null, target) as target",
    )
    mse = "avg(error * error)"
    return errors_df.groupBy(*keys).agg(
        expr("count(error) as judged_rows"),
        expr("count(*) - count(error) as skipped_rows"),
        expr(f"{mse} as mse_value"),
        expr(f"sqrt({mse}) as rmse_value"),
        expr("avg(abs(error)) as mae_value"),
        expr(
            f"if(min(target) = max(target), 0D, 1 - try_divide({mse}, var_pop(target))) as r2_value"
        ),
    )


def rank_recorded_models(history_df: DataFrame) -> DataFrame:
    """Rank each training run's classifiers by F1 and regressors by R2, and flag the best models and the latest run."""
    latest_path = history_df.agg(max_by("artifacts_path", "model_run_id")).scalar()
    metric = finite_or_null("if(task_type = 'classification', f1_value, r2_value)")
    window = Window.partitionBy("artifacts_path", "task_type").orderBy(
        desc_nulls_last("metric_value"), "model_run_id"
    )
    return (
        history_df.filter("task_type in ('classification', 'regression')")
        .selectExpr(
            "model_run_id",
            "artifacts_path",
            "task_type",
            "model_name",
            f"{metric} as metric_value",
        )
        .withColumn("place", row_number().over(window))
        .withColumn("is_best", expr("place = 1 and metric_value is not null"))
        .withColumn("is_latest", col("artifacts_path") == latest_path)
    )
