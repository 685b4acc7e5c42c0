"""Prune distant row pairs within a task, so that only a few need an exact distance computation.

A pair's squared distance minus the squared radius is computed as a single float32 dot product over the principal
axes. Dropping axes can only reduce a distance, and a tolerance covers rounding error, so no pair within the
radius is ever pruned.
"""

import math
from collections.abc import Iterator

import numpy as np

# Matrix multiplication with narrow panels needs no repacking, and each output tile fits in the CPU cache.
_PANEL_ROWS = 64
_TILE_PAIRS = 1 << 16
_CACHE_LINE = 64
_BATCH_WORDS = 4096
_AXES_SAMPLE, _SPREAD_LEFT_OUT = 1024, 0.01
# Rows with a squared norm of _LONGEST or more could overflow, so they get a sentinel that always passes the filter.
# Padding rows get one that never passes.
_LONGEST, _ALWAYS, _NEVER = 1e30, -1e37, 1e38


def principal_axes(points: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """Return orthonormal column vectors that capture nearly all of the squared distance between the two sets."""
    point_sample, candidate_sample = (
        rows[np.linspace(0, len(rows) - 1, _AXES_SAMPLE).astype(int)]
        for rows in (points, candidates)
    )
    differences = point_sample - candidate_sample
    norms = np.linalg.norm(differences, axis=1)
    valid_mask = (norms > 0) & np.isfinite(norms)
    # Normalize to unit vectors so that a few outliers cannot dominate.
    directions = differences[valid_mask] / norms[valid_mask, None]
    eigenvalues, axes = np.linalg.eigh(directions.T @ directions)
    return axes[:, eigenvalues.cumsum() >= _SPREAD_LEFT_OUT * eigenvalues.sum()]


class DistancePrefilter:
    """Filters candidates by distance to query points, along the orthonormal ``axes`` or else in all dimensions."""

    def __init__(self, points: np.ndarray, axes: np.ndarray | None = None) -> None:
        self._axes = axes
        self._margin = 4 * (points.shape[1] + 2) * float(np.finfo(np.float32).eps)
        self._terms, self._norms = self._project(points, len(points) + 1)
        self._terms[:, -2] = 1
        self._products = _allocate_aligned(_TILE_PAIRS)

    def passing(
        self, query_idx: np.ndarray, radii: np.ndarray, candidates: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the query and candidate indices of pairs that may lie within the queries' ``radii``.

        The candidates must fit in one tile. Pairs are yielded in batches of bounded size, even if all of them pass.
        """
        panels = self._panels(candidates)
        num_tiles = math.ceil(
            len(query_idx) / (_TILE_PAIRS // (len(panels) * _PANEL_ROWS))
        )
        tile_rows = math.ceil(len(query_idx) / num_tiles)
        terms = self._terms.take(
            np.append(query_idx, np.full(num_tiles * tile_rows - len(query_idx), -1)),
            axis=0,
        )
        terms[: len(query_idx), -1] = np.fmax(
            self._norms[query_idx] - np.square(radii) * (1 + self._margin), _ALWAYS
        )
        terms[len(query_idx) :, -1] = _NEVER
        products = self._products[: len(panels) * tile_rows * _PANEL_ROWS].reshape(
            len(panels), tile_rows, _PANEL_ROWS
        )
        # Use one 64-bit mask per query and panel, so that the few passing pairs are quick to find.
        bitmasks = np.empty((num_tiles, len(panels), tile_rows), np.uint64)
        for tile, bits in zip(
            terms.reshape(num_tiles, tile_rows, -1),
            bitmasks.reshape(num_tiles, -1).view(np.uint8),
        ):
            bits[:] = np.packbits(
                np.matmul(tile, panels, out=products) <= 0, bitorder="little"
            )
        nonzero_idx = np.flatnonzero(bitmasks != 0)
        for start in range(0, len(nonzero_idx), _BATCH_WORDS):
            batch = nonzero_idx[start : start + _BATCH_WORDS]
            tile_no, panel_no, row = np.unravel_index(batch, bitmasks.shape)
            passed = np.unpackbits(
                bitmasks.take(batch).view(np.uint8), bitorder="little"
            ).view(bool)
            mask_idx, column = np.divmod(np.flatnonzero(passed), _PANEL_ROWS)
            yield query_idx[tile_no * tile_rows + row][mask_idx], panel_no[
                mask_idx
            ] * _PANEL_ROWS + column

    def _panels(self, candidates: np.ndarray) -> np.ndarray:
        terms, norms = self._project(
            candidates, math.ceil(len(candidates) / _PANEL_ROWS) * _PANEL_ROWS
        )
        terms *= -2
        terms[: len(candidates), -2], terms[len(candidates) :, -2], terms[:, -1] = (
            norms,
            _NEVER,
            1,
        )
        panels = _allocate_aligned(terms.size).reshape(-1, terms.shape[1], _PANEL_ROWS)
        panels[:] = terms.reshape(len(panels), _PANEL_ROWS, -1).swapaxes(1, 2)
        return panels

    def _project(
        self, points: np.ndarray, num_rows: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return projected points, padded to ``num_rows`` rows and by two columns, and squared norms minus the tolerance."""
        squared_norms = np.einsum("ij,ij->i", points, points)
        if not (in_range := squared_norms < _LONGEST).all():
            points = np.where(in_range[:, None], points, 0)
        projected = points if self._axes is None else points @ self._axes
        terms = np.zeros((num_rows, projected.shape[1] + 2), np.float32)
        terms[: len(points), :-2] = projected
        adjusted_norms = (
            np.einsum("ij,ij->i", projected, projected)
            - self._margin * squared_norms
            - 1 / _LONGEST
        )
        return terms, np.where(in_range, adjusted_norms, _ALWAYS)


def _allocate_aligned(size: int) -> np.ndarray:
    """Allocate an uninitialized float32 array aligned to a cache line."""
    buffer = np.empty(size + _CACHE_LINE, np.float32)
    return buffer[-buffer.ctypes.data % _CACHE_LINE // buffer.itemsize :][:size]
