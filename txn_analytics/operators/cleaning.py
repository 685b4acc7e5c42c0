"""Clean raw transactions: normalize missing values, deduplicate, impute nulls and clip negative times and amounts."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txn_analytics.functions.scalars import clip_at_zero, finite_or_null, number
from txn_analytics.operators.ordering import NumberedFrame, number_rows, time_order
from txn_analytics.operators.quantiles import MEDIAN, compute_column_quantiles
from txn_analytics.runtime import materialize
from txn_analytics.schemas import NUMERIC_COLUMNS, VALUE_COLUMNS


def _replace_columns(df: DataFrame, replacements: Mapping[str, str]) -> DataFrame:
    """Replace columns with SQL expressions, preserving column order. Names not in ``df`` are ignored."""
    columns = (
        f"{replacements[name]} as {name}" if name in replacements else f"`{name}`"
        for name in df.columns
    )
    return df.selectExpr(*columns)


def nullify_non_finite(df: DataFrame) -> DataFrame:
    """Replace NaN and infinite values in the numeric columns with null."""
    return _replace_columns(
        df, {name: finite_or_null(name) for name in NUMERIC_COLUMNS}
    )


def normalize(df: DataFrame) -> DataFrame:
    """Replace non-finite values with null, and default a missing class to 0 (non-fraud)."""
    return _replace_columns(
        df,
        {
            "class": "coalesce(class, 0)",
            **{name: finite_or_null(name) for name in NUMERIC_COLUMNS},
        },
    )


def deduplicate_transactions(normalized_df: DataFrame) -> DataFrame:
    """Deduplicate transactions, keeping the lowest id of each group.

    Using an aggregation combines heavily duplicated records on the map side, before the shuffle.
    """
    return normalized_df.groupBy(*VALUE_COLUMNS).agg(
        F.min("source_row_id").alias("source_row_id")
    )


def fill_nulls(df: DataFrame, fill_values: Mapping[str, float | None]) -> DataFrame:
    """Replace nulls with each column's fill value."""
    return _replace_columns(
        df,
        {
            name: f"coalesce({name}, {number(value)})"
            for name, value in fill_values.items()
        },
    )


def clip_negatives(df: DataFrame) -> DataFrame:
    """Clip negative times and amounts to 0."""
    return _replace_columns(
        df, {name: clip_at_zero(name) for name in ("time_seconds", "amount")}
    )


@dataclass(frozen=True)
class CleanedTransactions:
    """Cleaned transactions, with ids from 0 to ``rows - 1``, and the statistics computed during cleaning.

    Attributes:
        timed_rows: Number of rows with a non-null time before imputation. The others have the highest ids.
        medians: The value used to impute each column's nulls.
    """

    frame: DataFrame
    rows: int
    timed_rows: int
    medians: Mapping[str, float | None]

    def in_time_order(self) -> NumberedFrame:
        """Add ``row_no``, the position by cleaned time and id, without sorting again.

        Ids are already in time order, except that rows imputed with the median time come last.
        These are moved as one contiguous range to just after the last row at or before the median.
        """
        imputed_rows = self.rows - self.timed_rows
        row_no = "source_row_id"
        if imputed_rows and self.timed_rows:
            median = number(max(self.medians["time_seconds"], 0.0))
            rows_before = self.frame.filter(
                f"source_row_id < {self.timed_rows} and time_seconds <= {median}"
            ).count()
            row_no = f"""source_row_id + case
                when source_row_id < {rows_before} then 0
                when source_row_id < {self.timed_rows} then {imputed_rows}
                else {rows_before - self.timed_rows} end"""
        return NumberedFrame(
            self.frame.selectExpr("*", f"{row_no} as row_no"), self.rows
        )


def clean(raw_df: DataFrame) -> CleanedTransactions:
    """Deduplicate, renumber by time, impute nulls with exact medians and clip negative times and amounts to 0.

    Deduplication runs first, so that duplicates do not bias the medians and rows made equal by imputation are kept.
    """
    deduplicated_df, row_count = number_rows(
        deduplicate_transactions(normalize(raw_df)), time_order()
    )
    quantiles = compute_column_quantiles(
        deduplicated_df, NUMERIC_COLUMNS, [MEDIAN], row_count
    )
    medians = {name: quantiles.at(index) for index, name in enumerate(NUMERIC_COLUMNS)}
    renumbered_df = deduplicated_df.selectExpr(
        "row_no as source_row_id", *VALUE_COLUMNS
    )
    timed_rows = int(quantiles.counts[NUMERIC_COLUMNS.index("time_seconds")])
    return CleanedTransactions(
        clip_negatives(fill_nulls(renumbered_df, medians)),
        row_count,
        timed_rows,
        medians,
    )


def clean_amounts(raw_df: DataFrame) -> DataFrame:
    """Return the ``amount`` column of ``clean(raw_df)``, skipping the sort and the other columns' medians."""
    amounts_df = materialize(
        deduplicate_transactions(normalize(raw_df)).select("amount")
    )
    return clip_negatives(
        fill_nulls(
            amounts_df,
            {
                "amount": compute_column_quantiles(amounts_df, ["amount"], [MEDIAN]).at(
                    0
                )
            },
        )
    )
