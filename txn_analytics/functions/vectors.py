"""Expressions that treat several columns of a row as one vector."""

from collections.abc import Sequence


def as_array(columns: Sequence[str]) -> str:
    """Combine the columns into an array of doubles."""
    return "array(" + ", ".join(f"double({column})" for column in columns) + ")"


def _sum_terms(template: str, columns: Sequence[str]) -> str:
    return (
        "(" + " + ".join(["0D", *(template.format(column) for column in columns)]) + ")"
    )


def magnitude(columns: Sequence[str]) -> str:
    """Compute the Euclidean (L2) norm."""
    return f"sqrt{_sum_terms('{0} * {0}', columns)}"


def mean_absolute(columns: Sequence[str]) -> str:
    """Compute the mean absolute value, or null if there are no columns."""
    return f"try_divide({_sum_terms('abs({0})', columns)}, {len(columns)})"


def positive_count(columns: Sequence[str]) -> str:
    """Count the elements greater than 0."""
    return _sum_terms("double({0} > 0)", columns)
