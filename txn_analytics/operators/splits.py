"""Time-based splits: train/test holdout, expanding-window folds and selection of the earliest rows."""

import math
from fractions import Fraction
from typing import NamedTuple

from pyspark.sql import DataFrame

from txn_analytics.functions.scalars import number
from txn_analytics.operators.ordering import NumberedFrame, number_rows, time_order
from txn_analytics.settings import DEFAULTS

_RANK_ERROR = 1e-4


class Fold(NamedTuple):
    """Row boundaries of a fold: train on ``[0, train_rows)`` and evaluate on ``[train_rows, end)``."""

    train_rows: int
    end: int

    @property
    def judged(self) -> str:
        """The SQL predicate that selects the evaluation rows."""
        return f"row_no >= {self.train_rows} and row_no < {self.end}"


class Split(NamedTuple):
    """Numbered rows with a ``split`` column: the first ``train_rows`` are 'train', the rest 'test'."""

    frame: DataFrame
    rows: int
    train_rows: int

    @property
    def holdout(self) -> Fold:
        return Fold(self.train_rows, self.rows)

    @property
    def train(self) -> DataFrame:
        return self.frame.filter(f"row_no < {self.train_rows}")

    @property
    def test(self) -> DataFrame:
        return self.frame.filter(self.holdout.judged)


def split_by_time(
    series: NumberedFrame, test_share: float = DEFAULTS.test_share
) -> Split:
    """Hold out the latest ``test_share`` of the rows, leaving at least one to train on."""
    if not 0 < test_share < 1:
        raise ValueError(f"test_share must lie between 0 and 1, got {test_share}")
    # Use an exact fraction (0.2 becomes 1/5); floating-point error could move the split point by one row.
    train_rows = min(
        max(math.floor(series.rows * (1 - Fraction(str(test_share)))), 1), series.rows
    )
    with_split = series.frame.selectExpr(
        "*", f"if(row_no < {train_rows}, 'train', 'test') as split"
    )
    return Split(with_split, series.rows, train_rows)


def expanding_folds(row_count: int, folds: int = DEFAULTS.folds) -> list[Fold]:
    """Return expanding-window cross-validation folds, or an empty list if there are too few rows."""
    if folds < 2:
        raise ValueError(f"cross-validation needs at least two folds, got {folds}")
    step = row_count // (folds + 1)
    return (
        [Fold(start, start + step) for start in range(step, step * folds + 1, step)]
        if step
        else []
    )


def assign_folds(series: NumberedFrame, folds: int = DEFAULTS.folds) -> DataFrame:
    """Emit each row once per ``fold`` it belongs to, with a ``role`` of 'train' or 'validate'."""
    bounds = expanding_folds(series.rows, folds)
    block_size, end = (bounds[0].train_rows, bounds[-1].end) if bounds else (1, 0)
    block_no = f"int(row_no div {block_size})"
    return (
        series.frame.filter(f"row_no < {end}")
        .selectExpr(f"explode(sequence(greatest({block_no}, 1), {folds})) as fold", "*")
        .selectExpr("*", f"if(fold = {block_no}, 'validate', 'train') as role")
    )


def get_earliest_rows(normalized: DataFrame, count: int) -> DataFrame:
    """Return the first ``count`` transactions in time order, with their ``row_no``.

    An approximate quantile gives an upper bound on the cutoff time, so only rows up to that bound are sorted.
    """
    non_null_count = normalized.filter("time_seconds is not null").count()
    if non_null_count > count:
        level = min(count / non_null_count + 2 * _RANK_ERROR, 1.0)
        (upper_bound,) = normalized.approxQuantile("time_seconds", [level], _RANK_ERROR)
        candidates = number_rows(
            normalized.filter(f"time_seconds <= {number(upper_bound)}"), time_order()
        )
        if candidates.rows >= count:
            return candidates.frame.filter(f"row_no < {count}")
    return number_rows(normalized, time_order()).frame.filter(f"row_no < {count}")


def get_holdout_rows(
    normalized: DataFrame, test_share: float = DEFAULTS.test_share
) -> DataFrame:
    """Return the transactions in the test set of a time-based split.

    Only times and ids are sorted to find the first test row; the wide rows are then filtered without sorting.
    """
    split = split_by_time(
        number_rows(normalized.select("time_seconds", "source_row_id"), time_order()),
        test_share,
    )
    boundary = split.frame.filter(f"row_no = {split.train_rows}").collect()
    if not boundary:
        return normalized.filter("false")
    cutoff_time = number(boundary[0].time_seconds)
    cutoff_id = boundary[0].source_row_id
    after_cutoff = f"time_seconds > {cutoff_time} or (time_seconds is null and {cutoff_time} is not null)"
    return normalized.filter(
        f"{after_cutoff} or (time_seconds <=> {cutoff_time} and source_row_id >= {cutoff_id})"
    )
