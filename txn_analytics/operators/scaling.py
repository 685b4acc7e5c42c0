"""Standardization by mean and population standard deviation.

MLlib's scaler divides by the sample standard deviation and zeroes a column that is constant in training,
which would hide any later variation. This scaler divides such a column by 1 instead.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from txn_analytics.functions.scalars import standardize
from txn_analytics.operators.profiling import compute_column_moments


@dataclass(frozen=True)
class Scaler:
    """A standard scaler holding the fitted mean and standard deviation of each feature."""

    features: Sequence[str]
    means: Sequence[float]
    deviations: Sequence[float]

    @classmethod
    def fit(cls, frame: DataFrame, features: Sequence[str]) -> "Scaler":
        means = [0.0] * len(features)
        stddevs = [1.0] * len(features)
        for stats in (
            compute_column_moments(frame, features).filter("value_count > 0").collect()
        ):
            means[stats.column_no], stddevs[stats.column_no] = (
                stats.mean_value,
                stats.std_value or 1.0,
            )
        return cls(list(features), means, stddevs)

    def expressions(self) -> list[str]:
        """Return a SQL expression for each standardized feature. Nulls become 0, the standardized mean."""
        return [
            f"coalesce({standardize(*args)}, 0D)"
            for args in zip(self.features, self.means, self.deviations)
        ]

    def transform(self, frame: DataFrame) -> DataFrame:
        """Return the non-feature columns followed by the standardized features under their original names."""
        passthrough = (
            f"`{name}`" for name in frame.columns if name not in self.features
        )
        scaled = (
            f"{expr} as {name}" for expr, name in zip(self.expressions(), self.features)
        )
        return frame.selectExpr(*passthrough, *scaled)
