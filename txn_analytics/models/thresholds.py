"""Candidate split thresholds for trees and stumps, and histograms over the bins they define."""

from collections.abc import Sequence
from fractions import Fraction

import numpy as np
from pyspark.sql import DataFrame

from txn_analytics.operators.quantiles import Quantiles, compute_column_quantiles
from txn_analytics.runtime import create_local_frame

NUM_CANDIDATES = 10
# Values this close to a threshold count as equal to it, so that rounding error cannot separate equal values.
THRESHOLD_TOLERANCE = 1e-9
# Values per tile, sized to stay in the CPU cache while they are compared with each bin edge.
_TILE_VALUES = 1 << 15


def candidate_levels(count: int) -> list[Fraction]:
    """Return ``count`` evenly spaced quantile levels from 0.1 to 0.9."""
    return [
        Fraction(1, 10) + Fraction(8 * index, 10 * (count - 1))
        for index in range(count)
    ]


def select_candidate_thresholds(quantiles: Quantiles) -> np.ndarray:
    """Return each group's thresholds in ascending order, padded with infinity.

    Low-cardinality groups use their distinct values; the others use their distinct quantiles.
    """
    thresholds = np.where(np.isnan(quantiles.values), np.inf, quantiles.values)
    for group, values in quantiles.few.items():
        thresholds[group] = values + [np.inf] * (thresholds.shape[1] - len(values))
    thresholds[:, 1:][thresholds[:, 1:] == thresholds[:, :-1]] = np.inf
    return np.sort(thresholds, axis=1)


def candidate_table(
    df: DataFrame, columns: Sequence[str], count: int = NUM_CANDIDATES
) -> DataFrame:
    """Return up to ``count`` candidate thresholds per column, numbered from 1."""
    thresholds = select_candidate_thresholds(
        compute_column_quantiles(df, columns, candidate_levels(count), few=count)
    )
    rows = [
        (columns[column_idx], threshold_idx + 1, float(threshold))
        for (column_idx, threshold_idx), threshold in np.ndenumerate(thresholds)
        if threshold < np.inf
    ]
    return create_local_frame(
        df.sparkSession, rows, "column_name string, threshold_no int, threshold double"
    )


def bin_sums(
    values: np.ndarray, edges: np.ndarray, *weights: np.ndarray | None
) -> list[np.ndarray]:
    """Sum each of ``weights`` per feature and bin. A weight of None counts rows.

    ``values`` and the ascending ``edges`` have one row per feature. Bin b holds the values that exceed exactly b edges.
    """
    num_features = edges.shape[0]
    num_bins = edges.shape[1] + 1
    bin_idx = np.zeros(values.shape, dtype=np.uint8)
    step = max(_TILE_VALUES // max(values.shape[1], 1), 1)
    for tile in (slice(start, start + step) for start in range(0, num_features, step)):
        (values[tile] > edges[tile].T[:, :, None]).view(np.uint8).sum(
            axis=0, dtype=np.uint8, out=bin_idx[tile]
        )
    return [
        np.array([np.bincount(bins, weight, num_bins) for bins in bin_idx]).reshape(
            num_features, num_bins
        )
        for weight in weights
    ]
