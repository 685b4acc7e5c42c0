"""Bit-sliced Hamming distance search over 64-bit fingerprints, processing 64 fingerprints per instruction.

Fingerprints are transposed into bit planes: word ``b`` of plane ``p`` holds bit ``p`` of the 64 fingerprints in block
``b``, one per lane. A probe is compared with a block plane by plane, and mismatches accumulate in bit-sliced
counters. Most blocks are pruned after a few planes, once every lane has exceeded the radius.
"""

import numpy as np

from txn_analytics.llm.texts import sizes_to_offsets, batch_slices

_LANES = 64
_ALL_LANES = ~np.uint64(0)
_COMPARISON_BATCH_SIZE = 1 << 16
_PLANES_BETWEEN_CHECKS = 8


def to_bit_planes(fingerprints: np.ndarray) -> np.ndarray:
    """Transpose unsigned fingerprints into 64 bit planes, zero-padding the last block."""
    padded = np.pad(fingerprints, (0, -len(fingerprints) % _LANES))
    return _packed(
        np.unpackbits(padded.view(np.uint8), bitorder="little").reshape(-1, 64).T
    )


def match_lanes_within_radius(
    planes: np.ndarray,
    probes: np.ndarray,
    blocks: np.ndarray,
    lane_masks: np.ndarray,
    radius: int,
) -> np.ndarray:
    """For each probe, block and lane mask, return the mask of candidate lanes within ``radius`` of the probe."""
    counter_bits = max(radius.bit_length(), 1)
    # Initialize the counters so they overflow exactly when the distance exceeds the radius.
    initial_count = (1 << counter_bits) - 1 - radius
    counters = [
        np.full(len(probes), _ALL_LANES * (initial_count >> bit & 1))
        for bit in range(counter_bits)
    ]
    matches, active = np.zeros_like(lane_masks), np.arange(len(probes))
    # Candidates tend to match on contiguous runs of bits, so stride each batch of planes across the word.
    for batch in np.arange(64).reshape(_PLANES_BETWEEN_CHECKS, -1).T:
        for pair in batch.reshape(-1, 2).tolist():
            diff_a, diff_b = (
                planes[plane][blocks] ^ -(probes >> plane & 1) for plane in pair
            )
            # A carry-save adder sums two planes at once and propagates a single carry to the higher bits.
            parity = diff_a ^ diff_b
            carry, counters[0] = (
                diff_a & diff_b | parity & counters[0],
                parity ^ counters[0],
            )
            for bit in range(1, counter_bits):
                carry, counters[bit] = carry & counters[bit], carry ^ counters[bit]
            lane_masks = lane_masks & ~carry
        remaining = np.flatnonzero(lane_masks)
        active, probes, blocks, lane_masks, *counters = (
            values[remaining]
            for values in (active, probes, blocks, lane_masks, *counters)
        )
    matches[active] = lane_masks
    return matches


def find_component_roots(
    fingerprints: np.ndarray, bucket_sizes: np.ndarray, radius: int
) -> np.ndarray:
    """Return the smallest index in each fingerprint's connected component, linking only within contiguous buckets."""
    planes = to_bit_planes(fingerprints)
    positions = np.arange(len(fingerprints))
    roots = np.arange(planes.shape[1] * _LANES)
    bucket_ends = np.repeat(np.cumsum(bucket_sizes), bucket_sizes)
    block_counts = (bucket_ends - 1) // _LANES - positions // _LANES + 1
    for batch in batch_slices(block_counts, _COMPARISON_BATCH_SIZE):
        probes = np.repeat(positions[batch], block_counts[batch])
        blocks = (
            probes // _LANES
            + np.arange(len(probes))
            - sizes_to_offsets(block_counts[batch])[probes - batch.start]
        )
        candidate_masks = _lane_mask_from(
            probes + 1 - blocks * _LANES
        ) & ~_lane_mask_from(bucket_ends[probes] - blocks * _LANES)
        lane_masks = match_lanes_within_radius(
            planes, fingerprints[probes], blocks, candidate_masks, radius
        )
        # One union covers all lanes in the same component, which avoids enumerating every pair of near-duplicates.
        while lane_masks.any():
            probes, blocks, lane_masks = (
                values[lane_masks > 0] for values in (probes, blocks, lane_masks)
            )
            neighbors = blocks * _LANES + np.bitwise_count(
                (lane_masks & -lane_masks) - 1
            )
            _union_pairs(roots, probes, neighbors)
            neighbors, inverse = np.unique(neighbors, return_inverse=True)
            lane_masks &= ~_packed(
                roots.reshape(-1, _LANES)[neighbors // _LANES] == roots[neighbors, None]
            )[inverse, 0]
    return roots[: len(fingerprints)]


def _packed(bits: np.ndarray) -> np.ndarray:
    return np.packbits(np.ascontiguousarray(bits), axis=1, bitorder="little").view(
        np.uint64
    )


def _lane_mask_from(first_lane: np.ndarray) -> np.ndarray:
    return np.where(
        first_lane < _LANES,
        _ALL_LANES << first_lane.clip(0, _LANES - 1).astype(np.uint64),
        0,
    )


def _union_pairs(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Union each pair's components in place, compressing paths so every entry is its component's smallest index."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while ((grandparents := roots[roots]) != roots).any():
            roots[:] = grandparents
