"""Rolling amount features that remain correct when transactions arrive out of order.

The series is partitioned into time slices. A new row affects only the next 49 rows and depends only on
the previous 49, so a batch reads three columns from its own partitions and the neighbouring
ones. It writes only the new rows, plus amendments for the existing rows they affect.
"""

from collections.abc import Callable, Iterable
from functools import cache

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from txn_analytics.operators.cleaning import nullify_non_finite, clip_negatives
from txn_analytics.operators.keys import apply_last_amendments
from txn_analytics.operators.ordering import number_rows, time_order
from txn_analytics.operators.rolling import (
    ROLLING_FEATURES,
    WARM_UP_ROWS,
    WINDOW_ROWS,
    add_rolling_features,
)
from txn_analytics.runtime import run_concurrently, materialize
from txn_analytics.schemas import TRANSACTIONS, doubles, struct
from txn_analytics.sources.tables import MicroBatch, StoredTable, TableSpec
from txn_analytics.sources.warehouse import Warehouse
from txn_analytics.streaming.runner import start_stream

_SLICE_SECONDS, _LAST_SLICE = 6 * 3600, 1 << 18

SKIPPED_ROWS_TABLE = TableSpec(TRANSACTIONS[:3])
ROLLING_TABLE = TableSpec(
    struct(SKIPPED_ROWS_TABLE.schema, doubles(*ROLLING_FEATURES)),
    partition=f"int(least(time_seconds / {_SLICE_SECONDS}, {_LAST_SLICE}))",
    apply_amendments=apply_last_amendments,
)


def maintain_rolling_features(
    transactions: DataFrame, warehouse: Warehouse, every_minutes: float | None = None
) -> StreamingQuery:
    """Incrementally update ``rolling_features``. Rows missing a time or amount go to ``rolling_set_aside``."""
    series_table = warehouse.table("rolling_features", ROLLING_TABLE)
    skipped_table = warehouse.table("rolling_set_aside", SKIPPED_ROWS_TABLE)
    valid_condition = "time_seconds is not null and amount is not null"

    def process_batch(batch_df: DataFrame, batch: MicroBatch) -> None:
        run_concurrently(
            warehouse.spark,
            lambda: skipped_table.append(
                batch_df.filter(f"not ({valid_condition})"), batch
            ),
            lambda: merge_into_series(
                series_table, clip_negatives(batch_df.filter(valid_condition)), batch
            ),
        )

    stream_df = nullify_non_finite(
        transactions.select(*SKIPPED_ROWS_TABLE.schema.names)
    )
    return start_stream(
        stream_df, warehouse, "rolling_features", process_batch, every_minutes
    )


def merge_into_series(
    series_table: StoredTable, batch_df: DataFrame, batch: MicroBatch | None = None
) -> None:
    """Insert new rows into the series and recompute the rolling features of the rows they affect."""
    if series_table.has_taken(batch):
        return
    batch_slices = series_table.partitions_of(batch_df)
    if not batch_slices:
        return
    slices = sorted(series_table.partitions() | batch_slices)
    count_rows = cache(lambda slice_id: series_table.read_unamended([slice_id]).count())
    slices_to_read = (
        batch_slices
        | _find_affected_slices(batch_slices, slices, count_rows)
        | _find_affected_slices(batch_slices, reversed(slices), count_rows)
    )
    # Amendments never change times or amounts, so they do not need to be applied here.
    existing_df = series_table.read_unamended(slices_to_read).selectExpr(
        *batch_df.columns, "false as is_new"
    )
    numbered_df = number_rows(
        existing_df.unionByName(batch_df.selectExpr("*", "true as is_new")),
        time_order(),
    )

    # Warm-up rows are backfilled with a later row's mean, which this batch may have changed.
    warm_up_condition = (
        f"row_no < {WARM_UP_ROWS - 1 if slices[0] in slices_to_read else 0}"
    )
    recomputed_df = add_rolling_features(
        numbered_df, {"follows_new": "bool_or(is_new)"}
    )
    changed_df = materialize(
        recomputed_df.filter(f"follows_new or {warm_up_condition}")
    )
    series_table.amend(
        changed_df.filter("not is_new"), batch, added=changed_df.filter("is_new")
    )


def _find_affected_slices(
    batch_slices: set[int], slices: Iterable[int], count_rows: Callable[[int], int]
) -> set[int]:
    """Return the slices outside the batch that hold any of the 49 rows after a batch slice, in ``slices`` order."""
    affected_slices, remaining_rows = set(), 0
    for slice_id in slices:
        if slice_id in batch_slices:
            remaining_rows = WINDOW_ROWS - 1
        elif remaining_rows > 0:
            affected_slices.add(slice_id)
            remaining_rows -= count_rows(slice_id)
    return affected_slices
