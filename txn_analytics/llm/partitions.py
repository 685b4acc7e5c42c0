"""Learned vector space partitioning (Dong et al., 2020).

The k-NN graph of a sample is split into balanced partitions with a small edge cut. A small MLP is then trained to
predict how any vector's neighbors are distributed across those partitions.
"""

import math

import numpy as np

from txn_analytics.llm.learning import MlpClassifier, fit_mlp

_BATCH_ROWS = 256
_MAX_IMBALANCE = 1.05
_SEEDING_ROUNDS, _REFINING_ROUNDS = 8, 8


def l2_normalize(vectors: np.ndarray) -> np.ndarray:
    """Scale non-zero vectors to unit length. A vector's norm does not affect which others are nearest to it."""
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def fit_router(
    sample: np.ndarray, num_partitions: int, k: int, units: int, seed: int
) -> MlpClassifier:
    """Train an MLP whose logits rank the partitions by their fraction of a unit vector's neighbors."""
    neighbors = build_knn_graph(sample, k)
    labels = balanced_partition(neighbors, l2_normalize(sample), num_partitions, seed)
    votes = (
        _count_label_votes(
            np.arange(len(sample))[:, None], labels[neighbors], num_partitions
        )
        + np.eye(num_partitions)[labels]
    )
    return fit_mlp(
        l2_normalize(sample),
        votes / votes.sum(axis=1, keepdims=True),
        units,
        seed,
        decay=1e-3,
    )


def build_knn_graph(vectors: np.ndarray, k: int) -> np.ndarray:
    """Return the indices of up to ``k`` nearest neighbors of each vector by inner product, excluding itself."""
    scaled = (vectors / np.abs(vectors).max()).astype(np.float32)
    k = min(k, len(vectors) - 1)
    neighbors = np.empty((len(vectors), k), np.int64)
    for start in range(0, len(vectors), _BATCH_ROWS):
        distances = -scaled[start : start + _BATCH_ROWS] @ scaled.T
        np.fill_diagonal(distances[:, start:], np.inf)
        neighbors[start : start + _BATCH_ROWS] = distances.argpartition(k, axis=1)[
            :, :k
        ]
    return neighbors


def balanced_partition(
    neighbors: np.ndarray, points: np.ndarray, num_partitions: int, seed: int
) -> np.ndarray:
    """Assign each node to a partition so that no partition is much larger than average.

    Balanced k-means gives the initial assignment. Nodes then move, subject to capacity, to the partition they share
    the most edges with. The assignment with the smallest edge cut is returned.
    """
    nodes = np.arange(len(points))
    centroids = points[
        np.random.default_rng(seed).choice(nodes, num_partitions, replace=False)
    ]
    for _ in range(_SEEDING_ROUNDS):
        similarity = points @ centroids.T
        labels = _assign_with_capacity(similarity)
        centroids = np.eye(num_partitions)[labels].T @ points
        centroids /= np.linalg.norm(centroids, axis=1, keepdims=True) + 1e-12
    assignments = [labels]
    for _ in range(_REFINING_ROUNDS):
        edge_counts = _count_label_votes(
            nodes[:, None], labels[neighbors], num_partitions
        ) + _count_label_votes(neighbors, labels[:, None], num_partitions)
        labels = _assign_with_capacity(
            edge_counts + np.eye(num_partitions)[labels] + similarity
        )
        assignments.append(labels)
    return min(
        assignments,
        key=lambda assignment: (assignment[neighbors] != assignment[:, None]).sum(),
    )


def _count_label_votes(
    nodes: np.ndarray, labels: np.ndarray, num_partitions: int
) -> np.ndarray:
    """Count the occurrences of each (node, label) pair. Both arrays have one row per node."""
    return np.bincount(
        (nodes * num_partitions + labels).ravel(), minlength=len(nodes) * num_partitions
    ).reshape(-1, num_partitions)


def _assign_with_capacity(affinity: np.ndarray) -> np.ndarray:
    """Assign rows in rounds to their best partition with spare capacity, giving priority to higher-affinity rows."""
    num_rows, num_partitions = affinity.shape
    labels = np.full(num_rows, -1)
    capacity = np.full(
        num_partitions, math.ceil(_MAX_IMBALANCE * num_rows / num_partitions)
    )
    while len(unassigned := np.flatnonzero(labels < 0)):
        preferred = np.where(capacity > 0, affinity[unassigned], -np.inf).argmax(axis=1)
        order = np.lexsort((-affinity[unassigned, preferred], preferred))
        unassigned = unassigned[order]
        preferred = preferred[order]
        accepted = (
            np.arange(len(preferred)) - np.searchsorted(preferred, preferred)
            < capacity[preferred]
        )
        labels[unassigned[accepted]] = preferred[accepted]
        capacity -= np.bincount(preferred[accepted], minlength=num_partitions)
    return labels
