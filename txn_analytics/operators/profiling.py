"""Numeric column profiling: moments, distinct counts, quantiles, histograms and outliers.

Wide tables are unpivoted to (column number, value) pairs. One small aggregate then handles any number
of columns within whole-stage codegen, and map-side aggregation collapses the extra rows before the shuffle.
"""

from collections.abc import Mapping, Sequence
from fractions import Fraction
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, expr, lit, percentile_approx

from txn_analytics.functions.scalars import (
    clip_upper,
    finite_or_null,
    is_finite,
    null_count,
    number,
    standardize,
    stable_mean,
    string_array_literal,
)
from txn_analytics.functions.vectors import as_array
from txn_analytics.operators.cleaning import fill_nulls
from txn_analytics.operators.features import CAP_QUANTILE
from txn_analytics.operators.quantiles import compute_column_quantiles
from txn_analytics.runtime import run_concurrently, create_local_frame
from txn_analytics.schemas import NUMERIC_COLUMNS, VALUE_COLUMNS

QUANTILES_PER_MILLE = (100, 500, 900, 995)
HISTOGRAM_BINS = 80

# The relative rank error of an approximate quantile is at most 1 / accuracy.
_SKETCH_ACCURACY = 4000
# 2^16 HyperLogLog registers give distinct counts a standard error of 0.4 percent.
_REGISTER_BITS = 16


def _cells(
    frame: DataFrame, columns: Sequence[str], keys: Sequence[str] = ()
) -> DataFrame:
    unpivoted = frame.selectExpr(
        *keys, f"posexplode({as_array(columns)}) as (column_no, value)"
    )
    return unpivoted.selectExpr(
        *keys, "column_no", f"{finite_or_null('value')} as value"
    )


def _reindex_by_columns(
    stats: DataFrame, columns: Sequence[str], count_columns: Sequence[str]
) -> DataFrame:
    """Return one named row per column, filling missing ``count_columns`` with 0, even if the table is empty."""
    names = create_local_frame(
        stats.sparkSession, enumerate(columns), "column_no int, column_name string"
    )
    return (
        names.join(stats, "column_no", "left")
        .fillna(0, list(count_columns))
        .drop("column_no")
    )


def compute_column_moments(
    frame: DataFrame, columns: Sequence[str], keys: Sequence[str] = ()
) -> DataFrame:
    """Compute summary statistics grouped by ``keys`` and ``column_no``.

    Null and non-finite values count as missing. Count, min, max, mean and population standard deviation
    cover the remaining values.
    """
    return (
        _cells(frame, columns, keys)
        .groupBy(*keys, "column_no")
        .agg(
            expr("count(*) - count(value) as missing_count"),
            expr("count(value) as value_count"),
            expr("min(value) as min_value"),
            expr("max(value) as max_value"),
            expr(f"{stable_mean('value')} as mean_value"),
            expr("if(min(value) = max(value), 0D, stddev_pop(value)) as std_value"),
        )
    )


def count_distinct_values(frame: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count distinct finite values as ``distinct_count`` for each ``column_no`` that has any."""
    values = _cells(frame, columns).filter("value is not null").distinct()
    return values.groupBy("column_no").agg(count("*").alias("distinct_count"))


def profile_columns(frame: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute each column's summary statistics and exact distinct count."""
    stats = compute_column_moments(frame, columns).join(
        count_distinct_values(frame, columns), "column_no", "left"
    )
    count_columns = ("missing_count", "value_count", "distinct_count")
    return _reindex_by_columns(stats, columns, count_columns).select(
        "column_name",
        *count_columns,
        "min_value",
        "max_value",
        "mean_value",
        "std_value",
    )


def profile_by_class(features: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the count, mean and standard deviation of each feature per class."""
    return compute_column_moments(features, columns, ["class"]).selectExpr(
        "class",
        f"{string_array_literal(columns)}[column_no] as feature_name",
        "value_count",
        "mean_value",
        "std_value",
    )


def compute_exact_quantiles(
    frame: DataFrame,
    columns: Sequence[str],
    per_milles: Sequence[int] = QUANTILES_PER_MILLE,
) -> DataFrame:
    """Compute exact interpolated quantiles of the finite values, with one row per column and level."""
    quantiles = compute_column_quantiles(
        frame, columns, [Fraction(per_mille, 1000) for per_mille in per_milles]
    )
    rows = [
        (
            name,
            per_mille,
            int(quantiles.counts[column_no]),
            quantiles.at(column_no, level_no),
        )
        for column_no, name in enumerate(columns)
        for level_no, per_mille in enumerate(per_milles)
    ]
    schema = (
        "column_name string, per_mille int, value_count long, quantile_value double"
    )
    return create_local_frame(frame.sparkSession, rows, schema)


def compute_approx_quantiles(
    frame: DataFrame,
    columns: Sequence[str],
    per_milles: Sequence[int] = QUANTILES_PER_MILLE,
) -> DataFrame:
    """Approximate ``compute_exact_quantiles`` in a single pass, with a relative rank error below 0.001."""
    quantiles = percentile_approx(
        "value", [level / 1000 for level in per_milles], _SKETCH_ACCURACY
    ).alias("found")
    stats = (
        _cells(frame, columns)
        .groupBy("column_no")
        .agg(count("value").alias("value_count"), quantiles)
    )
    return (
        _reindex_by_columns(stats, columns, ["value_count"])
        .selectExpr(
            "*",
            f"posexplode(array({', '.join(map(str, per_milles))})) as (level_no, per_mille)",
        )
        .selectExpr(
            "column_name",
            "per_mille",
            "value_count",
            "get(found, level_no) as quantile_value",
        )
    )


def impute_approx_medians(
    normalized: DataFrame,
) -> tuple[DataFrame, dict[str, float | None]]:
    """Impute nulls with approximate medians, counting them in ``filled_cells``. Return the rows and the medians."""
    medians = dict(
        compute_approx_quantiles(normalized, NUMERIC_COLUMNS, [500])
        .select("column_name", "quantile_value")
        .collect()
    )
    counted = normalized.selectExpr(
        "source_row_id",
        *VALUE_COLUMNS,
        f"{null_count(NUMERIC_COLUMNS)} as filled_cells",
    )
    return fill_nulls(counted, medians), medians


def estimate_distinct_counts(transactions: DataFrame) -> DataFrame:
    """Estimate distinct counts of each transaction column and of whole rows in one pass, using HyperLogLog."""
    # Spark's hash skips nulls, so (null, 1) and (1, null) would collide. Use NaN as a null sentinel.
    row = ", ".join(
        [
            "coalesce(class, 0)",
            *(f"coalesce({name}, double('nan'))" for name in NUMERIC_COLUMNS),
        ]
    )
    hashes = ", ".join(
        [
            *(f"if({name} is null, null, xxhash64({name}))" for name in VALUE_COLUMNS),
            f"xxhash64({row})",
        ]
    )
    estimate = f"hll_sketch_estimate(hll_sketch_agg(hash, {_REGISTER_BITS}))"
    stats = (
        transactions.selectExpr(f"posexplode(array({hashes})) as (column_no, hash)")
        .groupBy("column_no")
        .agg(
            expr("count(hash) as value_count"),
            expr(f"least({estimate}, count(hash)) as distinct_estimate"),
        )
    )
    return _reindex_by_columns(
        stats, [*VALUE_COLUMNS, "whole_row"], ["value_count", "distinct_estimate"]
    )


def _summarize_amounts(
    frame: DataFrame,
) -> tuple[float | None, dict[str, float | None]]:
    """Return the cap (the value at ``CAP_QUANTILE``) and summary statistics of the finite amounts."""
    cap, moments = run_concurrently(
        frame.sparkSession,
        lambda: compute_column_quantiles(frame, ["amount"], [CAP_QUANTILE]).at(0),
        compute_column_moments(frame, ["amount"]).collect,
    )
    return cap, moments[0].asDict() if moments else {}


def find_amounts_above_cap(normalized: DataFrame) -> DataFrame:
    """Return transactions whose amount exceeds the cap, along with the cap and the amount's z-score."""
    cap, moments = _summarize_amounts(normalized)
    zscore = standardize("amount", moments.get("mean_value"), moments.get("std_value"))
    return normalized.filter(f"amount > {number(cap)}").selectExpr(
        "source_row_id",
        "amount",
        "class",
        f"{number(cap)} as amount_cap",
        f"{zscore} as amount_zscore",
    )


def compute_capped_amount_histogram(
    stages: Mapping[str, DataFrame], bins: int = HISTOGRAM_BINS
) -> DataFrame:
    """Count each stage's amounts in shared equal-width bins, after capping at that stage's ``CAP_QUANTILE``."""
    spark = next(iter(stages.values())).sparkSession
    summaries = dict(
        zip(
            stages,
            run_concurrently(
                spark,
                *(partial(_summarize_amounts, frame) for frame in stages.values()),
            ),
        )
    )
    ranges = {
        stage: (moments["min_value"], cap)
        for stage, (cap, moments) in summaries.items()
        if cap is not None
    }
    grid_schema = "stage string, bin_no int, bin_low double, bin_high double"
    if not ranges:
        return create_local_frame(spark, [], f"{grid_schema}, row_count long")

    low = min(stage_min for stage_min, _ in ranges.values())
    width = max(cap for _, cap in ranges.values()) - low
    binned = [
        stages[stage]
        .filter(is_finite("amount"))
        .selectExpr(
            f"try_divide({bins} * ({clip_upper('amount', cap)} - {number(low)}), {number(width)}) as place"
        )
        .select(
            lit(stage).alias("stage"),
            expr(f"least(int(floor(coalesce(place, 0))), {bins - 1}) as bin_no"),
        )
        for stage, (_, cap) in ranges.items()
    ]
    counts = (
        reduce(DataFrame.union, binned)
        .groupBy("stage", "bin_no")
        .agg(count("*").alias("row_count"))
    )
    edges = [low + index * width / bins for index in range(bins + 1)]
    grid = [
        (stage, index, edges[index], edges[index + 1])
        for stage in stages
        for index in range(bins)
    ]
    return (
        create_local_frame(spark, grid, grid_schema)
        .join(counts, ["stage", "bin_no"], "left")
        .fillna(0, ["row_count"])
    )
