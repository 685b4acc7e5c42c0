"""Scalar SQL expressions for null handling, clipping, time of day and ratios."""

from collections.abc import Iterable

UTC_NOW = "convert_timezone(current_timezone(), 'UTC', localtimestamp())"


def number(value: float | None) -> str:
    """Build a double literal that preserves the full precision of ``value``."""
    return "double(null)" if value is None else f"double('{float(value)!r}')"


def integers(values: Iterable[int]) -> str:
    """Build a bigint array literal from a single JSON string, which parses quickly even with a million elements."""
    return f"from_json('{list(values)}', 'array<bigint>')"


def string_array_literal(names: Iterable[str]) -> str:
    """Build an array literal from strings that need no escaping, such as column names."""
    return "array(" + ", ".join(f"'{name}'" for name in names) + ")"


def is_finite(value: str) -> str:
    """Check that ``value`` is neither infinite nor NaN (which Spark sorts above infinity)."""
    return f"abs({value}) < double('inf')"


def finite_or_null(value: str) -> str:
    """Replace NaN and infinities with null so that missing values have a single representation."""
    return f"if({is_finite(value)}, {value}, null)"


def null_count(columns: Iterable[str]) -> str:
    """Count the nulls across ``columns`` in each row."""
    return "(" + " + ".join(f"int({column} is null)" for column in columns) + ")"


def clip_at_zero(value: str) -> str:
    """Clip negative values to 0. Unlike ``greatest``, this preserves nulls."""
    return f"if({value} < 0, 0D, {value})"


def clip_upper(value: str, upper_bound: float | None) -> str:
    """Clip ``value`` to at most ``upper_bound``, preserving nulls."""
    return f"if({value} > {number(upper_bound)}, {number(upper_bound)}, {value})"


def standardize(value: str, mean: float | None, stddev: float | None) -> str:
    """Compute the z-score of ``value``, treating a standard deviation of 0 as 1."""
    return f"(({value} - {number(mean)}) / {number(stddev or 1.0)})"


def stable_mean(value: str) -> str:
    """Aggregate with ``avg``, but return the exact value when all inputs are equal to avoid rounding error."""
    return f"if(min({value}) = max({value}), min({value}), avg({value}))"


def hour_of_day(seconds: str) -> str:
    """Convert a non-negative time in seconds to a fractional hour of day in [0, 24)."""
    return f"({seconds} / 3600D % 24D)"


def hour_bucket(seconds: str) -> str:
    """Convert a non-negative time in seconds to an integer hour of day, 0 to 23."""
    return f"int(floor({hour_of_day(seconds)}))"


def raw_hour_bucket(seconds: str) -> str:
    """Convert a raw time to an integer hour of day: 0 if negative, -1 if null or non-finite."""
    return f"coalesce({hour_bucket(clip_at_zero(finite_or_null(seconds)))}, -1)"


def sigmoid(margin: str) -> str:
    """Apply the logistic function, clipping its argument to prevent overflow."""
    return f"(1D / (1D + exp(-least(greatest({margin}, -500D), 500D))))"


def share(numerator: str, denominator: str) -> str:
    """Compute ``numerator / denominator``, or 0 if the denominator is 0 or either operand is null."""
    return f"coalesce(try_divide(double({numerator}), double({denominator})), 0D)"
