"""Global row numbers and running totals.

A window without a partition key would pull every row into one task. Instead, rows are range-partitioned
by their full sort key, so ties in one column spread over many tasks, and each partition is offset by the
total of the preceding ones. The sorted rows are materialized to pin the range boundaries that Spark samples.
"""

from collections.abc import Mapping, Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, asc_nulls_last, coalesce, col, lit

from txn_analytics.functions.scalars import integers
from txn_analytics.runtime import materialize

# monotonically_increasing_id stores the row position in this many low bits and the partition id above them.
_POSITION_BITS = 33
# SQL predicate that is true for the first row of each partition.
IS_FIRST_ROW = f"(monotonically_increasing_id() & {(1 << _POSITION_BITS) - 1}) = 0"


class NumberedFrame(NamedTuple):
    """A DataFrame and its row count, with ``row_no`` running from 0 to ``rows - 1``."""

    frame: DataFrame
    rows: int


def time_order() -> list[Column]:
    """Return the canonical transaction sort order: by time, nulls last, with ties broken by id."""
    return [asc_nulls_last("time_seconds"), asc("source_row_id")]


def number_rows(frame: DataFrame, order_by: Sequence[Column | str]) -> NumberedFrame:
    """Add a zero-based ``row_no`` following ``order_by``, which must be a unique sort key or empty to skip the sort."""
    ordered = frame.orderBy(*order_by) if order_by else frame
    with_ids = materialize(
        ordered.selectExpr("*", "monotonically_increasing_id() as _slot")
    )
    partition_id = f"int(shiftright(_slot, {_POSITION_BITS}))"
    sizes = dict(with_ids.groupBy(F.expr(partition_id)).count().collect())
    offsets = list(
        accumulate(
            (sizes.get(index, 0) for index in range(max(sizes, default=0) + 1)),
            initial=0,
        )
    )
    row_no = (
        f"{integers(offsets)}[{partition_id}] + (_slot & {(1 << _POSITION_BITS) - 1})"
    )
    return NumberedFrame(
        with_ids.withColumn("row_no", F.expr(row_no)).drop("_slot"), offsets[-1]
    )


def add_running_totals(
    frame: DataFrame, keys: Sequence[str], order_by: Column, exprs: Mapping[str, str]
) -> DataFrame:
    """Add the cumulative sum ``running_<name>`` and group total ``total_<name>`` of each named SQL expression.

    Rows are grouped by ``keys``, which must be non-null, and ordered by ``order_by``. Groups may be of any size.
    """
    partitioned = materialize(
        frame.repartitionByRange(*keys, order_by).selectExpr(
            "*", "spark_partition_id() as _range"
        )
    )
    partition_sums = partitioned.groupBy(*keys, "_range").agg(
        *(F.expr(f"sum({expr}) as {name}") for name, expr in exprs.items())
    )
    group_window = Window.partitionBy(*keys)
    preceding_window = group_window.orderBy("_range").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = partition_sums.select(
        *keys,
        "_range",
        *(
            coalesce(F.sum(name).over(preceding_window), lit(0)).alias(
                f"running_{name}"
            )
            for name in exprs
        ),
        *(F.sum(name).over(group_window).alias(f"total_{name}") for name in exprs),
    )
    running_window = (
        Window.partitionBy(*keys, "_range")
        .orderBy(order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_totals = {
        f"running_{name}": col(f"running_{name}")
        + F.sum(F.expr(expr)).over(running_window)
        for name, expr in exprs.items()
    }
    return (
        partitioned.join(offsets, [*keys, "_range"])
        .withColumns(running_totals)
        .drop("_range")
    )
