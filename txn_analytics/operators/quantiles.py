"""Exact quantiles of many groups of values, without sorting the table or holding a group in memory.

Spark's exact ``percentile`` keeps every distinct value of a group in one task. This module uses radix
selection instead. Doubles are mapped to order-preserving integer keys, and each pass builds a histogram
on the longest bit prefix that fits a fixed number of buckets (``cells``). The counts are exact, so they
identify the bucket containing each target rank, and the next pass refines only those buckets. Equal
values share a bucket, so a value that makes up a third of the table costs no more than any other. Small
groups need one pass; the median of a hundred billion values needs about three.
"""

import math
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from fractions import Fraction
from functools import cache
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from txn_analytics.operators.blocks import (
    Batches,
    Blocks,
    list_array_to_matrix,
    iter_rows,
)

MEDIAN = Fraction(1, 2)

# A group with at most this many remaining candidates gets one bucket per distinct value.
EXACT_CELLS = 65_536
# Larger groups share a per-task bucket budget, subject to a per-group minimum and maximum.
TASK_CELLS = 1 << 20
FEWEST_CELLS = 256
MOST_CELLS = 4096

_INITIAL_SHIFT = 64
_FILTER_SLOTS = 1024
_HISTOGRAM_SCHEMA = (
    "group_no long, origin long, shift long, cells binary, counts binary"
)
_SEARCH_RESULT_SCHEMA = "group_no long, total long, remaining long, shift long, cells array<long>, ranks array<long>, few array<double>"

# Yields (group number, values) pairs for one block. The values must not contain NaN.
GroupExtractor = Callable[[np.ndarray], Iterable[tuple[int, np.ndarray]]]


class Quantiles(NamedTuple):
    """Per-group value counts and quantiles (NaN if empty). ``few`` holds distinct values of low-cardinality groups."""

    counts: np.ndarray
    values: np.ndarray
    few: dict[int, list[float]]

    def at(self, group: int, level: int = 0) -> float | None:
        return float(self.values[group, level]) if self.counts[group] else None


def compute_column_quantiles(
    frame: DataFrame,
    columns: Sequence[str],
    levels: Sequence[Fraction],
    rows: int | None = None,
    few: int = 0,
) -> Quantiles:
    """Compute exact quantiles of each column's finite values.

    Pass the row count, or an upper bound on it, as ``rows`` to avoid a ``count()``.
    """
    sizes = np.full(len(columns), frame.count() if rows is None else rows)
    return compute_group_quantiles(
        Blocks.of(frame, columns), _finite_columns, sizes, levels, few
    )


def _finite_columns(block: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    return ((index, column[np.isfinite(column)]) for index, column in enumerate(block))


def compute_group_quantiles(
    blocks: Blocks,
    extract_groups: GroupExtractor,
    sizes: np.ndarray,
    levels: Sequence[Fraction],
    few: int = 0,
) -> Quantiles:
    """Compute linearly interpolated quantiles at ``levels`` for each group.

    ``sizes`` gives an upper bound on each group's size; it only affects the resolution of the first pass.
    Distinct values are also returned for groups that have at most ``few`` of them.
    """
    denominator = math.lcm(*(level.denominator for level in levels))
    ranks_shape = (len(sizes), 2 * len(levels))
    search = _QuantileSearch(
        numerators=np.array([int(level * denominator) for level in levels]),
        denominator=denominator,
        few=few,
        remaining=np.array(sizes, dtype=np.int64),
        shifts=np.full(len(sizes), _INITIAL_SHIFT),
        cells=np.zeros(ranks_shape, dtype=np.int64),
        ranks=np.zeros(ranks_shape, dtype=np.int64),
    )
    first_pass = _refine_search(blocks, extract_groups, search)
    while search.shifts.any():
        _refine_search(blocks, extract_groups, search)

    counts = np.zeros(len(sizes), dtype=np.int64)
    counts[first_pass["group_no"].to_numpy()] = first_pass["total"].to_numpy()
    lower, upper = np.split(
        _flip_sortable_bits(search.cells).view(np.float64), 2, axis=1
    )
    fractions = (counts[:, None] - 1) * search.numerators % denominator / denominator
    values = np.where(counts[:, None] > 0, lower + (upper - lower) * fractions, np.nan)
    distinct_by_group = zip(
        first_pass["group_no"].to_pylist(), first_pass["few"].to_pylist()
    )
    return Quantiles(
        counts,
        values,
        {group: distinct for group, distinct in distinct_by_group if distinct},
    )


def _flip_sortable_bits(bits: np.ndarray) -> np.ndarray:
    """Map the bit patterns of doubles to order-preserving integers. The mapping is its own inverse."""
    return bits ^ ((bits >> 63) & 0x7FFF_FFFF_FFFF_FFFF)


class _Histogram(NamedTuple):
    """Key counts bucketed by ``key >> shift``. If ``counts`` is empty, ``cells`` holds raw keys instead."""

    shift: int
    cells: np.ndarray
    counts: np.ndarray = np.zeros(0, dtype=np.int64)

    def pack(self) -> tuple[int, bytes, bytes]:
        """Serialize for the shuffle. Aggregated buckets are delta-encoded to keep them small, like the counts."""
        if not len(self.counts):
            return self.shift, self.cells.tobytes(), b""
        return (
            self.shift,
            _to_byte_planes(np.diff(self.cells, prepend=0)),
            _to_byte_planes(self.counts),
        )

    @classmethod
    def unpack(cls, shift: int, cells: bytes, counts: bytes) -> "_Histogram":
        if not counts:
            return cls(shift, np.frombuffer(cells, np.int64))
        return cls(shift, _from_byte_planes(cells).cumsum(), _from_byte_planes(counts))


def _to_byte_planes(values: np.ndarray) -> bytes:
    """Apply byte stream split encoding, so small integers produce long runs of zeros that compress well."""
    return values.view(np.uint8).reshape(-1, 8).T.tobytes()


def _from_byte_planes(planes: bytes) -> np.ndarray:
    return np.frombuffer(planes, np.uint8).reshape(8, -1).T.flatten().view(np.int64)


def _merge_histograms(parts: Sequence[_Histogram], limit: int) -> _Histogram:
    """Merge ``parts`` into the highest-resolution histogram with at most ``limit`` buckets."""
    aggregated = [part for part in parts if len(part.counts)]
    shift = max((part.shift for part in aggregated), default=0)
    if len(aggregated) < len(parts):
        keys = np.concatenate([part.cells for part in parts if not len(part.counts)])
        keys >>= shift
        keys.sort()
        bounds = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1], [True])))
        aggregated.append(
            _Histogram(shift, keys[bounds[:-1]], bounds[1:] - bounds[:-1])
        )
    merged = aggregated[0]
    if len(aggregated) > 1:
        cells = np.concatenate(
            [part.cells >> (shift - part.shift) for part in aggregated]
        )
        order = np.argsort(cells, kind="stable")
        merged = _sum_counts_by_bucket(
            shift,
            cells[order],
            np.concatenate([part.counts for part in aggregated])[order],
        )
    if len(merged.cells) <= limit:
        return merged
    # Adjacent buckets remain distinct as long as their highest differing bit is kept.
    differing_bits = (merged.cells[1:] ^ merged.cells[:-1]).view(np.uint64)
    extra_shift = int(np.partition(differing_bits, -limit)[-limit]).bit_length()
    return _sum_counts_by_bucket(
        merged.shift + extra_shift, merged.cells >> extra_shift, merged.counts
    )


def _sum_counts_by_bucket(
    shift: int, cells: np.ndarray, counts: np.ndarray
) -> _Histogram:
    starts = np.flatnonzero(np.concatenate(([True], cells[1:] != cells[:-1])))
    return _Histogram(shift, cells[starts], np.add.reduceat(counts, starts))


class _BucketFilter:
    """Select the keys that fall in the given buckets, without sorting the keys.

    A lookup table on the buckets' low bits rejects most keys before the exact membership check.
    """

    def __init__(self, cells: np.ndarray, shift: int) -> None:
        self._cells = np.sort(cells)
        self._shift = shift
        self._slots = np.zeros(_FILTER_SLOTS, bool)
        self._slots[cells & (_FILTER_SLOTS - 1)] = True

    def pick(self, keys: np.ndarray) -> np.ndarray:
        keys = keys.compress(
            self._slots.take((keys >> self._shift) & (_FILTER_SLOTS - 1))
        )
        cells = keys >> self._shift
        return keys.compress(
            self._cells.take(self._cells.searchsorted(cells), mode="clip") == cells
        )


@dataclass
class _QuantileSearch:
    """Per-group search state: the buckets containing the target ranks, and the ranks relative to those buckets."""

    numerators: np.ndarray
    denominator: int
    few: int
    remaining: np.ndarray
    shifts: np.ndarray
    cells: np.ndarray
    ranks: np.ndarray

    def limits(self) -> list[int]:
        """Return each group's bucket limit for the next pass."""
        is_large = self.remaining > EXACT_CELLS
        budget = min(
            max(TASK_CELLS // max(is_large.sum(), 1), FEWEST_CELLS), MOST_CELLS
        )
        return np.maximum(
            np.where(is_large, budget, EXACT_CELLS),
            max(2 * self.cells.shape[1], self.few),
        ).tolist()

    def count(
        self, blocks: Iterable[np.ndarray], extract_groups: GroupExtractor
    ) -> Batches:
        """Map side: build partial histograms of the remaining candidate values."""
        limits = self.limits()
        shifts = self.shifts.tolist()
        origin = TaskContext.get().partitionId()
        is_small = (self.remaining <= EXACT_CELLS).tolist()
        get_bucket_filter = cache(
            lambda group: _BucketFilter(self.cells[group], shifts[group])
        )
        pending: dict[int, list[_Histogram]] = defaultdict(list)
        for block in blocks:
            ready = []
            for group, values in extract_groups(block):
                if not shifts[group] or not len(values):
                    continue
                keys = _flip_sortable_bits((values + 0.0).view(np.int64))
                if shifts[group] != _INITIAL_SHIFT:
                    keys = get_bucket_filter(group).pick(keys)
                if not len(keys):
                    continue
                if is_small[group]:
                    ready.append((group, origin, _Histogram(0, keys)))
                    continue
                pending[group].append(_Histogram(0, keys))
                if sum(len(part.cells) for part in pending[group]) > 8 * limits[group]:
                    pending[group] = [_merge_histograms(pending[group], limits[group])]
            yield from _encode_histograms(ready)
        yield from _encode_histograms(
            [
                (group, origin, _merge_histograms(parts, limits[group]))
                for group, parts in pending.items()
            ]
        )

    def merge(self, batches: Batches) -> Iterator[tuple[int, int, _Histogram]]:
        """Reduce side: merge consecutive rows with the same group and origin into one histogram."""
        limits = self.limits()
        for (group, origin), rows in groupby(
            iter_rows(batches), key=lambda row: row[:2]
        ):
            yield group, origin, _merge_histograms(
                [_Histogram.unpack(*row[2:]) for row in rows], limits[group]
            )

    def locate(self, batches: Batches) -> Batches:
        """Reduce side: find the buckets containing the target ranks in each group's fully merged histogram."""
        results = []
        for group, _, (shift, cells, counts) in self.merge(batches):
            cum_counts = counts.cumsum()
            ranks = self.ranks[group]
            if self.shifts[group] == _INITIAL_SHIFT:
                lower, remainder = np.divmod(
                    (cum_counts[-1] - 1) * self.numerators, self.denominator
                )
                ranks = np.concatenate((lower, lower + (remainder > 0)))
            target_indices = cum_counts.searchsorted(ranks, side="right")
            unique_indices, inverse = np.unique(target_indices, return_inverse=True)
            target_cum_counts = counts[unique_indices].cumsum()
            ranks = ranks - cum_counts[target_indices] + target_cum_counts[inverse]
            distinct = _flip_sortable_bits(
                cells if not shift and len(cells) <= self.few else cells[:0]
            ).view(np.float64)
            results.append(
                (
                    group,
                    cum_counts[-1],
                    target_cum_counts[-1],
                    shift,
                    cells[target_indices],
                    ranks,
                    distinct,
                )
            )
        if results:
            yield _to_record_batch(results, _SEARCH_RESULT_SCHEMA)


def _to_record_batch(rows: Sequence[tuple], schema: str) -> pa.RecordBatch:
    names = [column.split()[0] for column in schema.split(",")]
    return pa.record_batch([list(column) for column in zip(*rows)], names=names)


def _encode_histograms(histograms: Iterable[tuple[int, int, _Histogram]]) -> Batches:
    rows = [(*key, *part.pack()) for *key, part in histograms]
    if rows:
        yield _to_record_batch(rows, _HISTOGRAM_SCHEMA)


def _shuffle_histograms(histograms: DataFrame, num_origins: int) -> DataFrame:
    """Repartition and sort histograms by group and origin, with at most ``num_origins`` origins per group."""
    keyed = histograms.selectExpr(
        "group_no", f"origin % {num_origins} as origin", "shift", "cells", "counts"
    )
    return keyed.repartition("group_no", "origin").sortWithinPartitions(
        "group_no", "origin"
    )


def _refine_search(
    blocks: Blocks, extract_groups: GroupExtractor, search: _QuantileSearch
) -> pa.Table:
    """Run one pass over the data and narrow the buckets of ``search`` in place."""
    histograms = blocks.map(
        lambda partition: search.count(partition, extract_groups), _HISTOGRAM_SCHEMA
    )
    for num_origins in blocks.merge_levels():
        histograms = _shuffle_histograms(histograms, num_origins).mapInArrow(
            lambda batches: _encode_histograms(search.merge(batches)), _HISTOGRAM_SCHEMA
        )
    located = _shuffle_histograms(histograms, 1).mapInArrow(
        lambda batches: search.locate(batches), _SEARCH_RESULT_SCHEMA
    )
    results = located.toArrow()
    # A training run makes dozens of passes, whose shuffle files would accumulate until the next garbage collection.
    located.rdd.cleanShuffleDependencies()

    group_ids = results["group_no"].to_numpy()
    search.shifts[:] = search.remaining[:] = 0
    search.shifts[group_ids] = results["shift"].to_numpy()
    search.remaining[group_ids] = results["remaining"].to_numpy()
    search.cells[group_ids] = list_array_to_matrix(
        results["cells"], search.cells.shape[1]
    )
    search.ranks[group_ids] = list_array_to_matrix(
        results["ranks"], search.ranks.shape[1]
    )
    return results
