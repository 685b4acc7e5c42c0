"""Batch scoring with saved models, and backtesting to select the best classifier."""

from collections.abc import Iterable

from pyspark.sql import DataFrame

from txn_analytics.models.saved import SavedModels
from txn_analytics.operators.cleaning import normalize
from txn_analytics.operators.evaluation import compute_classifier_metrics
from txn_analytics.operators.splits import get_holdout_rows
from txn_analytics.runtime import create_local_frame, ensure_min_partitions
from txn_analytics.schemas import (
    BOOLEAN,
    CONFUSION_COUNTS,
    DETECTION_RATES,
    DOUBLE,
    INT,
    LONG,
    STRING,
    doubles,
    struct,
)
from txn_analytics.settings import DEFAULTS
from txn_analytics.sources.tables import TableSpec
from txn_analytics.sources.warehouse import Warehouse

SAVED_MODEL_SCORES = TableSpec(
    struct(
        model_name=STRING,
        source_row_id=LONG,
        margin=DOUBLE,
        score=DOUBLE,
        predicted_class=INT,
    )
)
_METRICS = struct(
    CONFUSION_COUNTS, doubles("accuracy"), DETECTION_RATES, doubles("roc_auc_value")
)
BACKTEST_RESULTS = struct(
    struct(model_name=STRING, test_rows=LONG), _METRICS, is_best=BOOLEAN
)


def store_scores(
    warehouse: Warehouse, model_groups: Iterable[SavedModels], raw_df: DataFrame
) -> DataFrame:
    """Overwrite ``saved_model_scores`` with each model's score for every transaction, in one scan per model group."""
    table = warehouse.table("saved_model_scores", SAVED_MODEL_SCORES)
    for i, group in enumerate(model_groups):
        write = table.append if i else table.replace
        write(group.score(ensure_min_partitions(raw_df), ["source_row_id"]))
    return table.read()


def backtest(
    model_groups: Iterable[SavedModels],
    raw_df: DataFrame,
    test_share: float = DEFAULTS.test_share,
) -> DataFrame:
    """Evaluate each model on the latest transactions and flag the best by F1, breaking ties alphabetically."""
    holdout_df, metrics = get_holdout_rows(normalize(raw_df), test_share), {}
    for group in model_groups:
        # Round so that scores differing only by floating-point summation order count as ties.
        predictions_df = group.score(holdout_df, ["class"], among=raw_df).selectExpr(
            "model_name",
            "int(class > 0) as actual_class",
            "predicted_class",
            "round(score, 12) as score",
        )
        metrics |= dict.fromkeys(group.models, dict.fromkeys(_METRICS.names, 0))
        metrics |= {
            row.model_name: row
            for row in compute_classifier_metrics(predictions_df).collect()
        }
    best_model_name = max(
        sorted(metrics), key=lambda name: metrics[name]["f1_value"], default=None
    )
    rows = []
    for name, model_metrics in metrics.items():
        test_rows = sum(model_metrics[column] for column in CONFUSION_COUNTS.names)
        rows.append(
            (
                name,
                test_rows,
                *(model_metrics[column] for column in _METRICS.names),
                name == best_model_name,
            )
        )
    return create_local_frame(raw_df.sparkSession, rows, BACKTEST_RESULTS)
