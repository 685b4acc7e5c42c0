"""Streaming monitors: deduplication, running totals, data quality windows, fraud alerts and model metrics."""

from collections.abc import Iterable, Sequence
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, window
from pyspark.sql.streaming import StreamingQuery

from txn_analytics.functions.scalars import clip_at_zero, null_count, raw_hour_bucket
from txn_analytics.models.saved import PROBABILITY_KINDS, SavedModels
from txn_analytics.operators.blocks import Batches
from txn_analytics.operators.cleaning import normalize
from txn_analytics.operators.evaluation import (
    CONFUSION_CELLS,
    RATE_EXPRESSIONS,
    confusion_count_columns,
)
from txn_analytics.operators.keys import overwrite_by_key
from txn_analytics.operators.quality import BINARY_TARGET, NON_NEGATIVE_AMOUNTS
from txn_analytics.schemas import (
    BOOLEAN,
    CONFUSION_COUNTS,
    DATE,
    DETECTION_RATES,
    DOUBLE,
    INT,
    LONG,
    NUMERIC_COLUMNS,
    STRING,
    TIMESTAMP,
    TRANSACTIONS,
    VALUE_COLUMNS,
    struct,
)
from txn_analytics.sources.tables import MicroBatch, TableSpec
from txn_analytics.sources.warehouse import Warehouse
from txn_analytics.streaming.runner import start_stream

# Each stream writes to the table of the same name. Tables that grow over time are partitioned by day.
MONITOR_TABLES = {
    "first_sightings": TableSpec(TRANSACTIONS),
    "hourly_totals": TableSpec(
        struct(
            hour_bucket=INT,
            transactions=LONG,
            fraud_transactions=LONG,
            avg_amount=DOUBLE,
        )
    ),
    "arrival_quality": TableSpec(
        struct(
            window_start=TIMESTAMP,
            source_name=STRING,
            row_count=LONG,
            missing_value_count=LONG,
            fraud_count=LONG,
            non_negative_amounts=BOOLEAN,
            binary_target=BOOLEAN,
        ),
        partition="pmod(unix_date(date(window_start)), 1024)",
    ),
    "fraud_alerts": TableSpec(
        struct(
            model_name=STRING,
            source_row_id=LONG,
            score=DOUBLE,
            amount=DOUBLE,
            ingested_at=TIMESTAMP,
        )
    ),
    "daily_model_metrics": TableSpec(
        struct(
            struct(model_name=STRING, score_date=DATE),
            CONFUSION_COUNTS,
            struct(unjudged_rows=LONG),
            DETECTION_RATES,
        ),
        partition="pmod(unix_date(score_date), 1024)",
    ),
}


def _deduplicate_stream(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep the first row for each key over the entire history of the stream.

    Streaming deduplication has no map-side combine, so all copies of a hot key would be shuffled to
    one task. Deduplicating each Arrow batch first leaves about one copy in ten thousand.
    """

    def deduplicate_batches(batches: Batches) -> Batches:
        for batch in batches:
            indexed_keys = (
                pa.table(batch)
                .select(keys)
                .append_column("place", pa.array(np.arange(batch.num_rows)))
            )
            first_indices = indexed_keys.group_by(keys, use_threads=False).aggregate(
                [("place", "min")]
            )
            yield batch.take(first_indices["place_min"].combine_chunks())

    return df.mapInArrow(deduplicate_batches, df.schema).dropDuplicates(list(keys))


def _distinct_transactions(transactions: DataFrame) -> DataFrame:
    # The state store compares keys as bytes; adding 0 normalizes -0.0 to 0.0.
    value_exprs = (f"{name} + 0 as {name}" for name in VALUE_COLUMNS)
    return _deduplicate_stream(
        normalize(transactions).selectExpr("source_row_id", *value_exprs), VALUE_COLUMNS
    )


def _start_monitor_stream(
    stream_df: DataFrame,
    warehouse: Warehouse,
    name: str,
    every_minutes: float | None,
    output_mode: str,
    keys: Sequence[str] = (),
) -> StreamingQuery:
    """Write a stream to its monitor table by append, upsert or overwrite, depending on ``output_mode``."""
    table = warehouse.table(name, MONITOR_TABLES[name])

    def process_batch(batch_df: DataFrame, batch: MicroBatch) -> None:
        if table.has_taken(batch):
            # A replayed batch must still be computed to advance the state store, although its output is discarded.
            batch_df.write.format("noop").mode("append").save()
        elif output_mode == "append":
            table.append(batch_df, batch)
        elif output_mode == "update":
            table.merge(batch_df, partial(overwrite_by_key, keys=keys), batch)
        else:
            table.replace(batch_df, batch)

    return start_stream(
        stream_df, warehouse, name, process_batch, every_minutes, output_mode
    )


def pass_on_once(
    transactions: DataFrame, warehouse: Warehouse, every_minutes: float | None = None
) -> StreamingQuery:
    """Append distinct transactions to ``first_sightings``, dropping duplicates no matter how late they arrive."""
    return _start_monitor_stream(
        _distinct_transactions(transactions),
        warehouse,
        "first_sightings",
        every_minutes,
        "append",
    )


def total_by_hour(
    transactions: DataFrame, warehouse: Warehouse, every_minutes: float | None = None
) -> StreamingQuery:
    """Aggregate distinct transactions into ``hourly_totals``. Nothing is imputed, so missing times map to hour -1."""
    totals_df = (
        _distinct_transactions(transactions)
        .groupBy(expr(f"{raw_hour_bucket('time_seconds')} as hour_bucket"))
        .agg(
            count("*").alias("transactions"),
            F.sum("class").alias("fraud_transactions"),
            expr(f"avg({clip_at_zero('amount')}) as avg_amount"),
        )
    )
    return _start_monitor_stream(
        totals_df, warehouse, "hourly_totals", every_minutes, "complete"
    )


def watch_quality(
    transactions: DataFrame, warehouse: Warehouse, every_minutes: float | None = None
) -> StreamingQuery:
    """Upsert data quality counts and checks into ``arrival_quality``, per source and 30-minute ingestion window."""
    quality_df = (
        normalize(transactions)
        .groupBy(window("ingested_at", "30 minutes"), "source_name")
        .agg(
            count("*").alias("row_count"),
            expr(f"sum({null_count(NUMERIC_COLUMNS)}) as missing_value_count"),
            F.sum("class").alias("fraud_count"),
            expr(f"{NON_NEGATIVE_AMOUNTS} as non_negative_amounts"),
            expr(f"{BINARY_TARGET} as binary_target"),
        )
        .withColumn("window_start", col("window.start"))
        .drop("window")
    )
    return _start_monitor_stream(
        quality_df,
        warehouse,
        "arrival_quality",
        every_minutes,
        "update",
        ["window_start", "source_name"],
    )


def raise_alerts(
    transactions: DataFrame,
    groups: Iterable[SavedModels],
    warehouse: Warehouse,
    every_minutes: float | None = None,
) -> StreamingQuery:
    """Append each fraud prediction from the saved probabilistic classifiers to ``fraud_alerts``. Stateless."""
    groups, alerts_table = list(groups), warehouse.table(
        "fraud_alerts", MONITOR_TABLES["fraud_alerts"]
    )
    if unsupported_kinds := {
        kind for group in groups for kind in group.kinds.values()
    } - set(PROBABILITY_KINDS):
        raise ValueError(
            f"models of kind {sorted(unsupported_kinds)} give no probability of fraud"
        )

    def process_batch(batch_df: DataFrame, batch: MicroBatch) -> None:
        scored_dfs = (
            group.score(batch_df, ["source_row_id", "amount", "ingested_at"])
            for group in groups
        )
        alerts_table.append(
            reduce(DataFrame.union, scored_dfs).filter("predicted_class = 1"), batch
        )

    return start_stream(
        transactions, warehouse, "fraud_alerts", process_batch, every_minutes
    )


def track_classifiers(
    scores: DataFrame, warehouse: Warehouse, every_minutes: float | None = None
) -> StreamingQuery:
    """Update ``daily_model_metrics`` from a prediction log. Late predictions count toward the day they were scored."""
    keys = ["model_name", "score_date"]
    predictions_df = scores.selectExpr(
        "score_id",
        "model_name",
        "date(scored_at) as score_date",
        "actual_class",
        "predicted_class",
    )
    metrics_df = (
        _deduplicate_stream(predictions_df, ["score_id"])
        .groupBy(*keys)
        .agg(*confusion_count_columns(), count("*").alias("verdicts"))
        .selectExpr(
            *keys,
            *CONFUSION_CELLS,
            f"verdicts - ({' + '.join(CONFUSION_CELLS)}) as unjudged_rows",
            *RATE_EXPRESSIONS,
        )
    )
    return _start_monitor_stream(
        metrics_df, warehouse, "daily_model_metrics", every_minutes, "update", keys
    )
