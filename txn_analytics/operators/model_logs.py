"""Join prediction logs from external models to their transactions.

Log rows with the same id are redelivered duplicates. A transaction may be logged many times, so to avoid
skew its log rows are either aggregated before the join or salted.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txn_analytics.functions.scalars import (
    clip_at_zero,
    finite_or_null,
    raw_hour_bucket,
)
from txn_analytics.operators.evaluation import (
    CONFUSION_CELLS,
    RATE_EXPRESSIONS,
    confusion_count_columns,
)
from txn_analytics.operators.joins import look_up


def deduplicate_log(log: DataFrame, id_column: str, *columns: str) -> DataFrame:
    """Return distinct rows of ``id_column``, ``model_name`` and ``columns``. Only these columns are shuffled."""
    return log.select(id_column, "model_name", *columns).distinct()


def get_classifier_predictions(scores: DataFrame) -> DataFrame:
    return deduplicate_log(
        scores, "score_id", "actual_class", "predicted_class", "score"
    )


def get_regression_predictions(estimates: DataFrame, raw: DataFrame) -> DataFrame:
    """Return each estimate with its ``target``: the transaction's log amount, or null if unknown."""
    targets = raw.selectExpr(
        "source_row_id", f"log1p({clip_at_zero(finite_or_null('amount'))}) as target"
    )
    entries = deduplicate_log(estimates, "estimate_id", "source_row_id", "estimate")
    joined = look_up(
        entries, targets, "source_row_id", spread_by="estimate_id", how="left"
    )
    return joined.selectExpr(
        "model_name", "target", f"{finite_or_null('estimate')} as estimate"
    )


def compute_metrics_by_hour(scores: DataFrame, raw: DataFrame) -> DataFrame:
    """Compute confusion matrix counts and rates per model and transaction hour of day (-1 if unknown)."""
    per_transaction = (
        deduplicate_log(
            scores, "score_id", "source_row_id", "actual_class", "predicted_class"
        )
        .filter("actual_class in (0, 1) and predicted_class in (0, 1)")
        .groupBy("model_name", "source_row_id")
        .agg(*confusion_count_columns())
    )
    hours = raw.selectExpr(
        "source_row_id", f"{raw_hour_bucket('time_seconds')} as hour_bucket"
    )
    return (
        per_transaction.join(hours, "source_row_id", "left")
        .fillna(-1, ["hour_bucket"])
        .groupBy("model_name", "hour_bucket")
        .agg(*(F.sum(cell).alias(cell) for cell in CONFUSION_CELLS))
        .selectExpr("*", *RATE_EXPRESSIONS)
    )
