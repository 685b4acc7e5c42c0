"""Executor-side neighbour search: assigning rows to shards and searching shards for a batch of queries."""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from txn_analytics.models.screening import DistancePrefilter, principal_axes
from txn_analytics.operators.blocks import uniform_hash

# These columns follow the features in both training and query blocks, in the field order of ``Rows``.
ROW_COLUMNS = ("source_row_id", "row_no", "label")
PAIRS_SCHEMA = "source_row_id long, row_no long, label int, neighbor_row_id long, neighbor_label int, distance double"

_TILE_CELLS, _MEASURED_AT_ONCE = 1 << 19, 1024
_CHUNK_ROWS = 1024


class Rows(NamedTuple):
    """Rows held by a task as parallel NumPy arrays."""

    points: np.ndarray
    ids: np.ndarray
    row_nos: np.ndarray
    labels: np.ndarray

    @classmethod
    def of(cls, block: np.ndarray) -> "Rows":
        return cls(block[: -len(ROW_COLUMNS)].T, *block[-len(ROW_COLUMNS) :])

    def take(self, indices: np.ndarray | slice) -> "Rows":
        return Rows(*(column[indices] for column in self))


def squared_distances(points: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Compute pairwise squared distances with one matrix product; fast, but subject to rounding error."""
    return (
        np.square(points).sum(axis=1)[:, None]
        - 2 * points @ others.T
        + np.square(others).sum(axis=1)
    )


def assign_cells(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Return the index of each point's nearest centre."""
    return nearest_cells(points, centres, 1)[:, 0]


def nearest_cells(points: np.ndarray, centres: np.ndarray, k: int) -> np.ndarray:
    """Return the indices of each point's ``k`` nearest centres, in no particular order."""
    # A point's norm is the same for all centres, so ranking them needs only one matrix product with a bias term.
    augmented = np.column_stack((points, np.ones(len(points))))
    coefficients = np.vstack((-2 * centres.T, np.square(centres).sum(axis=1)))
    nearest = np.empty((len(points), k), np.int32)
    for tile in tile_slices(len(points), len(centres)):
        scores = augmented[tile] @ coefficients
        nearest[tile] = (
            scores.argmin(axis=1, keepdims=True)
            if k == 1
            else scores.argpartition(k - 1)[:, :k]
        )
    return nearest


def tile_slices(rows: int, columns: int) -> Iterator[slice]:
    """Return row slices that split a rows-by-columns matrix into tiles that fit in the CPU cache."""
    step = max(_TILE_CELLS // columns, 32)
    return (slice(start, start + step) for start in range(0, rows, step))


def _exact_distances(points: np.ndarray, others: np.ndarray) -> np.ndarray:
    return np.sqrt(np.square(points - others).sum(axis=-1))


def _argsort_neighbors(
    query_idx: np.ndarray, distances: np.ndarray, ids: np.ndarray
) -> np.ndarray:
    """Return indices that sort by query, distance and id. A three-key sort is slow, so it is only used for ties."""
    order = np.argsort(distances)
    order = order[
        np.argsort(
            query_idx[order].astype(np.min_scalar_type(query_idx.max(initial=0))),
            kind="stable",
        )
    ]
    is_tie = (query_idx[order[1:]] == query_idx[order[:-1]]) & (
        distances[order[1:]] == distances[order[:-1]]
    )
    tie_positions = np.flatnonzero(np.append(is_tie, False) | np.append(False, is_tie))
    tied = order[tie_positions]
    order[tie_positions] = tied[
        np.lexsort((ids[tied], distances[tied], query_idx[tied]))
    ]
    return order


@dataclass(frozen=True)
class ShardLayout:
    """Contiguous cells partitioned into shards; cell c covers the offsets from ``starts[c]`` to ``starts[c + 1]``.

    Each query row searches its ``probes`` nearest cells.
    """

    centres: np.ndarray
    starts: np.ndarray
    shard_rows: int
    probes: int = 1

    @property
    def shards(self) -> int:
        return -(-int(self.starts[-1]) // self.shard_rows)

    def place(self, training: Rows) -> tuple[np.ndarray, np.ndarray]:
        """Return the shard and cell of each training row.

        A single cell is partitioned by time, so that early folds can skip shards of later rows. The latest rows come
        first: they tend to be the nearest, so they shrink the search radii soonest.
        """
        if len(self.centres) == 1:
            time_buckets = training.row_nos.astype(np.int64) // self.shard_rows
            return self.shards - 1 - time_buckets, np.zeros(len(training.ids), np.int32)
        cells = assign_cells(training.points, self.centres)
        offsets = self.starts[cells] + (
            uniform_hash(training.row_nos) * np.diff(self.starts)[cells]
        ).astype(np.int64)
        return offsets // self.shard_rows, cells

    def askers(self, points: np.ndarray) -> list[np.ndarray]:
        """Return, for each cell, the indices of the query points that probe it."""
        cells = (
            nearest_cells(points, self.centres, self.probes)
            .ravel()
            .astype(np.min_scalar_type(len(self.centres)))
        )
        ends = np.bincount(cells, minlength=len(self.centres)).cumsum()
        order = np.argsort(cells, kind="stable")
        order //= self.probes
        return np.split(order.astype(np.int32), ends[:-1])


class Shard(NamedTuple):
    """One shard's training rows, ordered by cell and time."""

    rows: Rows
    cells: np.ndarray


class QueryBatch:
    """Query rows and their nearest neighbours so far, among training rows numbered below ``train_rows``.

    Candidate pairs are prefiltered first; exact distances are computed for those that pass.
    """

    def __init__(
        self, rows: Rows, train_rows: int, layout: ShardLayout, k: int
    ) -> None:
        points = rows.points
        self._rows = rows
        self._visible = train_rows
        self._count = k
        self._askers = layout.askers(points)
        # Projecting the batch onto each shard's principal axes only pays off if every query scans the whole shard.
        self._screen = DistancePrefilter(points) if len(layout.centres) > 1 else None
        self._radii = np.full(len(points), np.inf)
        # Each entry holds query indices, and the ids, labels and distances of their candidates.
        self._found = [(np.zeros(0, int), np.zeros(0), np.zeros(0), np.zeros(0))]
        self._pending = 0

    def visit(self, shard: Shard) -> None:
        """Record the shard's rows that lie within a query's search radius as candidates."""
        points, radii = self._rows.points, self._radii
        prefilter = self._screen or DistancePrefilter(
            points, principal_axes(points, shard.rows.points)
        )
        for cell_queries, chunk_slice in self._encounters(shard):
            chunk = shard.rows.take(chunk_slice)
            if len(chunk.ids) > self._count:
                self._bound(cell_queries[np.isinf(radii[cell_queries])], chunk.points)
            for query_idx, candidate_idx in prefilter.passing(
                cell_queries, radii[cell_queries], chunk.points
            ):
                # With duplicate rows a whole tile passes the prefilter, so compute exact distances in small batches.
                for start in range(0, len(query_idx), _MEASURED_AT_ONCE):
                    batch = slice(start, start + _MEASURED_AT_ONCE)
                    self._note(query_idx[batch], chunk.take(candidate_idx[batch]))

    def pairs(self) -> pa.RecordBatch:
        """Return the nearest neighbours found so far for each query."""
        query_idx, ids, labels, distances = self._keep_nearest()
        return pa.record_batch(
            {
                "source_row_id": self._rows.ids[query_idx].astype(np.int64),
                "row_no": self._rows.row_nos[query_idx].astype(np.int64),
                "label": self._rows.labels[query_idx].astype(np.int32),
                "neighbor_row_id": ids.astype(np.int64),
                "neighbor_label": labels.astype(np.int32),
                "distance": distances,
            }
        )

    def _encounters(self, shard: Shard) -> Iterator[tuple[np.ndarray, slice]]:
        """Yield the indices of the queries that probe a cell, paired with each chunk of its eligible training rows."""
        cell_starts = np.flatnonzero(np.diff(shard.cells, prepend=-1)).tolist()
        for start, end in pairwise([*cell_starts, len(shard.cells)]):
            cell_queries = self._askers[shard.cells[start]]
            end = start + int(shard.rows.row_nos[start:end].searchsorted(self._visible))
            # Chunks are interleaved, so the first spans the full time range and shrinks the radius for the rest.
            num_chunks = -((start - end) // _CHUNK_ROWS) if len(cell_queries) else 0
            yield from (
                (cell_queries, slice(start + offset, end, num_chunks))
                for offset in range(num_chunks)
            )

    def _bound(self, query_idx: np.ndarray, others: np.ndarray) -> None:
        """Initialize each query's search radius so that it contains at least k of ``others``."""
        for tile in tile_slices(len(query_idx), len(others)):
            points = self._rows.points[query_idx[tile]]
            candidates = others[nearest_cells(points, others, self._count)]
            self._radii[query_idx[tile]] = _exact_distances(
                points[:, None], candidates
            ).max(axis=1)

    def _note(self, query_idx: np.ndarray, candidates: Rows) -> None:
        distances = _exact_distances(self._rows.points[query_idx], candidates.points)
        within = np.flatnonzero(distances <= self._radii[query_idx])
        self._found.append(
            (
                query_idx[within],
                candidates.ids[within],
                candidates.labels[within],
                distances[within],
            )
        )
        self._pending += len(within)
        if self._pending > self._count * len(self._radii):
            self._keep_nearest()

    def _keep_nearest(self) -> tuple[np.ndarray, ...]:
        """Prune the candidates to each query's k nearest, and shrink the search radii."""
        query_idx, ids, labels, distances = map(np.concatenate, zip(*self._found))
        order = _argsort_neighbors(query_idx, distances, ids)
        ranks = np.arange(len(order)) - query_idx[order].searchsorted(query_idx[order])
        kth = order[ranks == self._count - 1]
        top_k = order[ranks < self._count]
        self._radii[query_idx[kth]] = distances[kth]
        self._found, self._pending = [
            (query_idx[top_k], ids[top_k], labels[top_k], distances[top_k])
        ], 0
        return self._found[0]
