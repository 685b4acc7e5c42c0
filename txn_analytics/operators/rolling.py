"""Rolling amount features over one series that spans the whole table."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from txn_analytics.operators.ordering import NumberedFrame

WINDOW_ROWS = 50
# Until the window has this many rows, the mean is backfilled from the first valid one and the standard deviation is 0.
WARM_UP_ROWS = 5

ROLLING_FEATURES = (
    "amount_rolling_mean_50",
    "amount_rolling_std_50",
    "amount_velocity",
    "time_delta",
)

_SHORTEST_RUN, _LONGEST_RUN = 512, 65_536


def add_rolling_features(
    series: NumberedFrame, extra_aggs: Mapping[str, str] | None = None
) -> DataFrame:
    """Add the rolling mean and standard deviation of the amount, and row-to-row deltas in amount and time.

    The series is split into equal-sized chunks by ``row_no``, regardless of timestamps. The last rows of each
    chunk are replicated to the next one, so every window is complete within its own partition. ``extra_aggs``
    maps output column names to additional SQL aggregates over the same window.
    """
    frame, row_count = series
    target_chunks = 64 * frame.sparkSession.sparkContext.defaultParallelism
    chunk_size = min(max(row_count // target_chunks, _SHORTEST_RUN), _LONGEST_RUN)
    chunk = f"(row_no div {chunk_size})"
    chunks = f"if(row_no % {chunk_size} > {chunk_size - WINDOW_ROWS}, array({chunk}, {chunk} + 1), array({chunk}))"

    window_spec = "partition by _run order by row_no"
    rolling_window = (
        f"over ({window_spec} rows between {WINDOW_ROWS - 1} preceding and current row)"
    )
    chunk_window = (
        f"over ({window_spec} rows between unbounded preceding and unbounded following)"
    )
    first_mean = (
        f"avg(if(row_no < {WARM_UP_ROWS}, amount, null)) {chunk_window}"
        if row_count >= WARM_UP_ROWS
        else "null"
    )
    has_min_rows = f"row_no >= {WARM_UP_ROWS - 1}"
    return (
        frame.selectExpr("*", f"explode({chunks}) as _run")
        .selectExpr(
            "*",
            f"if({has_min_rows}, avg(amount) {rolling_window}, {first_mean}) as amount_rolling_mean_50",
            f"if({has_min_rows}, stddev_pop(amount) {rolling_window}, 0D) as amount_rolling_std_50",
            f"if(row_no = 0, 0D, amount - lag(amount) over ({window_spec})) as amount_velocity",
            f"if(row_no = 0, 0D, time_seconds - lag(time_seconds) over ({window_spec})) as time_delta",
            *(
                f"{aggregate} {rolling_window} as {name}"
                for name, aggregate in (extra_aggs or {}).items()
            ),
        )
        .filter(f"_run = {chunk}")
        .drop("_run")
    )
