"""Amount, time, rolling and vector features used by all models."""

import math
from collections.abc import Mapping
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import var_pop

from txn_analytics.functions import vectors
from txn_analytics.functions.scalars import (
    clip_upper,
    hour_bucket,
    hour_of_day,
    number,
    standardize,
    stable_mean,
)
from txn_analytics.operators.cleaning import (
    CleanedTransactions,
    fill_nulls,
    clip_negatives,
)
from txn_analytics.operators.ordering import NumberedFrame
from txn_analytics.operators.quantiles import MEDIAN, compute_column_quantiles
from txn_analytics.operators.rolling import add_rolling_features
from txn_analytics.operators.splits import Split
from txn_analytics.runtime import run_concurrently
from txn_analytics.schemas import FEATURES, V_COLUMNS

# Amounts are capped at this quantile.
CAP_QUANTILE = Fraction(995, 1000)
# Keeps the ratio to an hour's mean amount finite when that mean is 0.
_RATIO_EPSILON = 1e-6

_HOUR_ANGLE = f"2 * pi() * {hour_of_day('time_seconds')} / 24"
_ROW_FEATURES = {
    "log_amount": "log1p(amount)",
    "hour_of_day": hour_of_day("time_seconds"),
    "hour_sin": f"sin({_HOUR_ANGLE})",
    "hour_cos": f"cos({_HOUR_ANGLE})",
}


@dataclass(frozen=True)
class AmountStatistics:
    """Fitted statistics used to derive the amount features."""

    mean: float | None
    deviation: float | None
    cap: float | None
    hourly_means: Mapping[int, float]

    @classmethod
    def fit(cls, cleaned_df: DataFrame, row_count: int) -> "AmountStatistics":
        by_hour = cleaned_df.filter("amount is not null").groupBy(
            F.expr(hour_bucket("time_seconds")).alias("hour")
        )
        moments_df = by_hour.agg(
            F.count("*").alias("n"),
            F.expr(stable_mean("amount")).alias("mean"),
            var_pop("amount").alias("var"),
        )
        hourly_stats, cap = run_concurrently(
            cleaned_df.sparkSession,
            moments_df.collect,
            lambda: compute_column_quantiles(
                cleaned_df, ["amount"], [CAP_QUANTILE], row_count
            ).at(0),
        )
        if not hourly_stats:
            return cls(None, None, None, {})
        # Shift by one hour's mean, so that constant amounts give a standard deviation of exactly 0.
        count = sum(row.n for row in hourly_stats)
        shift = hourly_stats[0].mean
        mean = (
            shift
            + math.fsum(row.n * (row.mean - shift) for row in hourly_stats) / count
        )
        variance = (
            sum(
                row.n * (row.var + (row.mean - mean) * (row.mean - mean))
                for row in hourly_stats
            )
            / count
        )
        return cls(
            mean, math.sqrt(variance), cap, {row.hour: row.mean for row in hourly_stats}
        )

    def features(self) -> dict[str, str]:
        """Return the SQL expression for each feature. Hours not seen during fitting fall back to the overall mean."""
        hour = hour_bucket("time_seconds")
        means = ", ".join(
            number(self.hourly_means.get(bucket, self.mean)) for bucket in range(24)
        )
        return {
            "amount_zscore": standardize("amount", self.mean, self.deviation),
            "amount_clipped": clip_upper("amount", self.cap),
            "hour_bucket": hour,
            "amount_hour_mean_ratio": f"amount / (array({means})[{hour}] + {number(_RATIO_EPSILON)})",
        }


def derive_features(cleaned: CleanedTransactions) -> NumberedFrame:
    """Compute the feature store columns and the time-ordered ``row_no`` for every cleaned transaction."""
    numbered, statistics = run_concurrently(
        cleaned.frame.sparkSession,
        cleaned.in_time_order,
        lambda: AmountStatistics.fit(cleaned.frame, cleaned.rows),
    )
    rolling_df = add_rolling_features(numbered)
    # After cleaning, nulls remain only in columns that are entirely null.
    non_null_columns = [name for name in V_COLUMNS if cleaned.medians[name] is not None]
    feature_exprs = {
        **_ROW_FEATURES,
        **statistics.features(),
        "v_magnitude": vectors.magnitude(non_null_columns),
        "pca_abs_mean": vectors.mean_absolute(non_null_columns),
        "pca_positive_share": f"{vectors.positive_count(non_null_columns)} / {len(V_COLUMNS)}",
    }
    columns = (f"{feature_exprs.get(name, name)} as {name}" for name in FEATURES.names)
    return NumberedFrame(rolling_df.selectExpr(*columns, "row_no"), cleaned.rows)


def derive_train_fitted_features(split: Split) -> DataFrame:
    """Impute nulls and derive the amount features using statistics from the training period only.

    The feature store fits its statistics on all rows, which leaks test data into the training
    features. Here a test row affects no other row. Missing values must already be null.
    """
    columns = ["time_seconds", "amount"]
    medians = compute_column_quantiles(split.train, columns, [MEDIAN], split.train_rows)
    fill_values = {name: medians.at(index) or 0.0 for index, name in enumerate(columns)}
    imputed_split = split._replace(
        frame=clip_negatives(fill_nulls(split.frame, fill_values))
    )
    feature_exprs = AmountStatistics.fit(
        imputed_split.train, split.train_rows
    ).features()
    return imputed_split.frame.selectExpr(
        "source_row_id",
        "split",
        *columns,
        *(f"{expr} as {name}" for name, expr in feature_exprs.items()),
    )
