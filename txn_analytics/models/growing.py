"""Level-wise training of multiple decision trees at once.

Each level processes the open nodes of all trees in two steps: a distributed selection finds each node's exact
quantiles, then one pass aggregates row counts and target sums per bin. There is no row shuffle or per-row state.
Tasks derive each row's node, bootstrap count and residual from the current trees, so they are safe to retry
and a node that holds most of the table stays distributed across all partitions without causing skew.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field
from fractions import Fraction
from itertools import product
from typing import NamedTuple

import numpy as np

from txn_analytics.models.matrix import TrainingSet, unpack
from txn_analytics.models.scoring import Node, Tree, TreeEnsemble, route
from txn_analytics.models.thresholds import (
    NUM_CANDIDATES,
    THRESHOLD_TOLERANCE,
    bin_sums,
    candidate_levels,
    select_candidate_thresholds,
)
from txn_analytics.operators.blocks import uniform_hash
from txn_analytics.operators.quantiles import Quantiles, compute_group_quantiles

_MIN_GAIN = 1e-12
# CDF of the Poisson(1) distribution, which determines how many times a bootstrap sample draws each row.
_POISSON_CDF = np.cumsum([math.exp(-1) / math.factorial(k) for k in range(16)])
# Sampled thresholds lie just below and above each standard quantile level, and in the tails.
_SAMPLED_LEVELS = sorted(
    [
        level + Fraction(offset, 90)
        for level in candidate_levels(NUM_CANDIDATES)
        for offset in (-1, 1)
    ]
    + [Fraction(numerator, 90) for numerator in (1, 4, 86, 89)]
)
# With sampled thresholds, a split retains at least this fraction of the gain that exact quantiles would give.
RETAINED_GAIN_RATIO = 0.9


@dataclass(frozen=True)
class TreeParams:
    """Hyperparameters that control node splitting.

    Attributes:
        gini: Measure gain as the decrease in Gini impurity of 0/1 labels instead of the sum of squared errors.
        min_rows: The minimum number of rows required to split a node.
        features_per_node: If set, the number of randomly selected features that each node considers.
        threshold_sample: If set, larger nodes compute thresholds from a sample of about this many rows,
            which needs just one pass. Gains are computed on all rows; if they do not guarantee that
            ``RETAINED_GAIN_RATIO`` is met, the node's exact quantiles are evaluated as well.
    """

    gini: bool
    max_depth: int
    min_rows: int
    features_per_node: int | None = None
    threshold_sample: int | None = None

    def __post_init__(self) -> None:
        if self.threshold_sample and not self.gini:
            raise ValueError("only classifiers can take their thresholds from a sample")

    def first_best(self, gains: np.ndarray) -> int:
        """Return the flat index of the first gain within tolerance of the maximum."""
        max_gain = gains.max()
        return int(
            np.argmax(
                gains >= max_gain - (1e-12 if self.gini else 1e-9 * abs(max_gain))
            )
        )


@dataclass
class TreeState:
    """The state of a tree being trained on the first ``train_rows`` rows.

    Attributes:
        seed: If set, enables bootstrap sampling and seeds the tree's random draws.
        prior: If set, the tree is fitted to this model's residuals.
    """

    train_rows: int
    seed: int | None = None
    prior: TreeEnsemble | None = None
    nodes: Tree = field(default_factory=lambda: {1: Node(math.nan)})

    def own_rows(self, row_ids: np.ndarray) -> np.ndarray:
        """Return the indices of the tree's training rows within a block, repeated by bootstrap count."""
        row_indices = np.flatnonzero(row_ids < self.train_rows)
        if self.seed is None:
            return row_indices
        draw_counts = _POISSON_CDF.searchsorted(
            uniform_hash(row_ids[row_indices], self.seed)
        )
        # Always include one row so the bootstrap sample is never empty, even for a tiny table.
        return row_indices.repeat(
            np.maximum(draw_counts, row_ids[row_indices] == self.seed % self.train_rows)
        )

    def region(self, node_id: int) -> tuple:
        """Return a cache key of everything that determines which rows reach a node."""
        ancestors = (
            self.nodes[node_id >> shift] for shift in range(1, node_id.bit_length())
        )
        return (
            self.train_rows,
            self.seed,
            node_id,
            *((node.feature, node.threshold) for node in ancestors),
        )


class SplitCandidates(NamedTuple):
    """A node's totals and the left-child statistics for each candidate feature and threshold."""

    rows: int
    total: float
    targets_alike: bool
    features: np.ndarray
    thresholds: np.ndarray
    left_rows: np.ndarray
    left_totals: np.ndarray

    def gains(self, gini: bool) -> np.ndarray:
        """Return each candidate's gain, or negative infinity if either child would be empty."""
        left_rows = self.left_rows
        right_rows = self.rows - self.left_rows
        mean_diff = self.left_totals / np.maximum(left_rows, 1) - (
            self.total - self.left_totals
        ) / np.maximum(right_rows, 1)
        # A split removes the between-group sum of squares; Gini impurity is twice the variance.
        sse_reduction = mean_diff * mean_diff * left_rows * right_rows / self.rows
        return np.where(
            (left_rows > 0) & (right_rows > 0),
            2 * sse_reduction / self.rows if gini else sse_reduction,
            -np.inf,
        )

    def gini_ceiling(self) -> float:
        """Return an upper bound on the Gini gain of any split at an exact candidate quantile.

        The counts identify the two thresholds that bracket each quantile. Its split sends some of the rows
        between them left, and since the gain is convex, it is maximized by sending all or none of each class.
        """
        ranks = np.array(
            [level * (self.rows - 1) for level in candidate_levels(NUM_CANDIDATES)]
        )
        vertices = []
        for left_counts, left_sums in zip(self.left_rows, self.left_totals):
            cum_rows, cum_fraud = (
                np.r_[0, left_counts, self.rows],
                np.r_[0, left_sums, self.total],
            )
            lower = cum_rows.searchsorted(ranks.astype(int), "right") - 1
            upper = cum_rows.searchsorted(ranks.astype(float) + 1)
            bound_pairs = product((lower, upper), repeat=2)
            vertices += [
                (
                    (cum_rows - cum_fraud)[legit_idx] + cum_fraud[fraud_idx],
                    cum_fraud[fraud_idx],
                )
                for legit_idx, fraud_idx in bound_pairs
            ]
        left_rows, left_totals = np.array(vertices).swapaxes(0, 1)
        return (
            self._replace(left_rows=left_rows, left_totals=left_totals)
            .gains(gini=True)
            .max()
        )


@dataclass
class _Level:
    """The open nodes of all trees, as (tree index, node id), and each node's candidate features."""

    saplings: Sequence[TreeState]
    nodes: Sequence[tuple[int, int]]
    features: np.ndarray

    def part(self, slots: Sequence[int]) -> "_Level":
        return _Level(
            self.saplings, [self.nodes[slot] for slot in slots], self.features[slots]
        )

    def sizes(self) -> np.ndarray:
        """Return each node's row count, or the expected count for the root of a bootstrapped tree."""
        tree_nodes = [
            (self.saplings[tree_idx], node_id) for tree_idx, node_id in self.nodes
        ]
        return np.array(
            [
                state.nodes[node_id].rows or state.train_rows
                for state, node_id in tree_nodes
            ]
        )

    def members(self, block: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """Yield the slot (index into ``nodes``) and row indices of each open node that has rows in the block."""
        features, _, row_ids = unpack(block)
        slot_by_node = {node: slot for slot, node in enumerate(self.nodes)}
        for tree_idx in sorted({tree_idx for tree_idx, _ in self.nodes}):
            state = self.saplings[tree_idx]
            for node_id, row_indices in route(
                state.nodes, features, state.own_rows(row_ids), THRESHOLD_TOLERANCE
            ):
                if (tree_idx, node_id) in slot_by_node:
                    yield slot_by_node[tree_idx, node_id], row_indices

    def values(
        self, block: np.ndarray, slot: int, row_indices: np.ndarray
    ) -> np.ndarray:
        values = np.empty((self.features.shape[1], len(row_indices)))
        for feature, feature_values in zip(self.features[slot], values):
            # The indices are all in range; mode="clip" only avoids an extra copy in NumPy.
            block[feature].take(row_indices, out=feature_values, mode="clip")
        return values

    def quantiles(
        self, training_set: TrainingSet, sample_size: int | None = None
    ) -> Quantiles:
        """Compute candidate quantiles per node and feature: exact, or at nearby levels from ``sample_size`` rows."""
        num_features = self.features.shape[1]
        node_sizes = self.sizes()
        sample_fractions = np.minimum((sample_size or np.inf) / node_sizes, 1.0)

        def iter_groups(block: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
            for slot, row_indices in self.members(block):
                if sample_fractions[slot] < 1:
                    row_indices = row_indices[
                        uniform_hash(block[-1][row_indices], slot)
                        < sample_fractions[slot]
                    ]
                yield from enumerate(
                    self.values(block, slot, row_indices), start=slot * num_features
                )

        levels = _SAMPLED_LEVELS if sample_size else candidate_levels(NUM_CANDIDATES)
        return compute_group_quantiles(
            training_set.blocks,
            iter_groups,
            (node_sizes * sample_fractions).repeat(num_features),
            levels,
            few=NUM_CANDIDATES,
        )

    def thresholds(self, quantiles: Quantiles) -> np.ndarray:
        """Return candidate thresholds with shape (nodes, features, candidates)."""
        return select_candidate_thresholds(quantiles).reshape(*self.features.shape, -1)

    def tally(
        self, training_set: TrainingSet, thresholds: np.ndarray
    ) -> list[SplitCandidates]:
        """Aggregate split statistics for every candidate of every open node in one pass."""

        def compute_histograms(block: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            features, targets, row_ids = unpack(block)
            histograms = np.zeros((2, *thresholds.shape[:2], thresholds.shape[2] + 1))
            # Per node: the lowest row id, that row's target, the minimum target and the negated maximum.
            extrema = np.full((len(self.nodes), 4), np.inf)
            residuals = {}
            for slot, row_indices in self.members(block):
                tree_idx = self.nodes[slot][0]
                if tree_idx not in residuals:
                    prior = self.saplings[tree_idx].prior
                    residuals[tree_idx] = (
                        targets - prior.predict(features) if prior else targets
                    )
                node_targets = residuals[tree_idx].take(row_indices)
                node_row_ids = row_ids.take(row_indices)
                histograms[:, slot] = bin_sums(
                    self.values(block, slot, row_indices),
                    thresholds[slot] + THRESHOLD_TOLERANCE,
                    None,
                    node_targets,
                )
                extrema[slot] = (
                    node_row_ids.min(),
                    node_targets[node_row_ids.argmin()],
                    node_targets.min(),
                    -node_targets.max(),
                )
            return histograms, extrema

        histograms, extrema = training_set.blocks.reduce(
            compute_histograms, _merge_histograms
        )
        cum_rows, cum_totals = histograms.cumsum(axis=3)
        _, first_target, min_target, neg_max_target = extrema.T
        constant_mask = np.maximum(
            first_target - min_target, -neg_max_target - first_target
        ) <= 1e-8 + 1e-5 * np.abs(first_target)
        return [
            SplitCandidates(
                int(counts[0, -1]),
                float(totals[0, -1]),
                is_constant,
                features,
                edges,
                counts[:, :-1],
                totals[:, :-1],
            )
            for counts, totals, is_constant, features, edges in zip(
                cum_rows, cum_totals, constant_mask.tolist(), self.features, thresholds
            )
        ]


def _merge_histograms(left: tuple, right: tuple) -> tuple[np.ndarray, np.ndarray]:
    extrema = np.minimum(left[1], right[1])
    extrema[:, 1] = np.where(
        left[1][:, 0] <= right[1][:, 0], left[1][:, 1], right[1][:, 1]
    )
    return left[0] + right[0], extrema


class TreeGrower:
    """Grows decision trees on a single training set.

    Thresholds do not depend on the target, so they are cached by region. Boosting revisits the same
    regions repeatedly and only needs to compute each region's quantiles once.
    """

    def __init__(self, training_set: TrainingSet, rules: TreeParams) -> None:
        self._examples, self._rules = training_set, rules
        self._thresholds: dict[tuple, np.ndarray] = {}

    def grow(self, tree_states: Sequence[TreeState]) -> list[Tree]:
        params = self._rules
        open_nodes = [(tree_idx, 1) for tree_idx in range(len(tree_states))]
        while open_nodes:
            node_candidates = zip(open_nodes, self.candidates(tree_states, open_nodes))
            open_nodes = []
            for (tree_idx, node_id), candidates in node_candidates:
                nodes = tree_states[tree_idx].nodes
                nodes.update(self._split(node_id, candidates))
                for child_id in {2 * node_id, 2 * node_id + 1} & nodes.keys():
                    child = nodes[child_id]
                    if self._may_split(child_id, child.rows) and not (
                        params.gini and child.value in (0, 1)
                    ):
                        open_nodes.append((tree_idx, child_id))
        return [state.nodes for state in tree_states]

    def candidates(
        self, tree_states: Sequence[TreeState], nodes: Sequence[tuple[int, int]]
    ) -> list[SplitCandidates]:
        """Return the candidate splits of the given leaves, each identified by (tree index, node id)."""
        level = _Level(
            tree_states,
            nodes,
            np.array(
                [
                    self._features(tree_states[tree_idx], node_id)
                    for tree_idx, node_id in nodes
                ]
            ),
        )
        if self._rules.threshold_sample:
            return self._nearly_best_candidates(level)
        regions = [tree_states[tree_idx].region(node_id) for tree_idx, node_id in nodes]
        if uncached_slots := [
            slot
            for slot, region in enumerate(regions)
            if region not in self._thresholds
        ]:
            subset = level.part(uncached_slots)
            thresholds = subset.thresholds(subset.quantiles(self._examples))
            self._thresholds.update(
                zip((regions[slot] for slot in uncached_slots), thresholds)
            )
        return level.tally(
            self._examples, np.array([self._thresholds[region] for region in regions])
        )

    def _nearly_best_candidates(self, level: _Level) -> list[SplitCandidates]:
        sampled_quantiles = level.quantiles(
            self._examples, self._rules.threshold_sample
        )
        thresholds = level.thresholds(sampled_quantiles)
        node_candidates = level.tally(self._examples, thresholds)
        # Every value of a low-cardinality feature is a candidate, and the sample may have missed a rare one.
        low_cardinality_slots = {
            group // level.features.shape[1] for group in sampled_quantiles.few
        }
        fallback_slots = [
            slot
            for slot, candidates in enumerate(node_candidates)
            if slot in low_cardinality_slots
            or candidates.gains(gini=True).max()
            < RETAINED_GAIN_RATIO * candidates.gini_ceiling()
        ]
        if fallback_slots:
            subset = level.part(fallback_slots)
            combined_thresholds = np.concatenate(
                (
                    thresholds[fallback_slots],
                    subset.thresholds(subset.quantiles(self._examples)),
                ),
                axis=2,
            )
            for slot, candidates in zip(
                fallback_slots,
                subset.tally(self._examples, np.sort(combined_thresholds)),
            ):
                node_candidates[slot] = candidates
        return node_candidates

    def _features(self, state: TreeState, node_id: int) -> np.ndarray:
        num_features = len(self._examples.features)
        subset_size = self._rules.features_per_node
        if subset_size is None:
            return np.arange(num_features)
        return np.sort(
            np.random.default_rng([state.seed or 0, node_id]).permutation(num_features)[
                :subset_size
            ]
        )

    def _may_split(self, node_id: int, num_rows: int) -> bool:
        return (
            node_id.bit_length() <= self._rules.max_depth
            and num_rows >= self._rules.min_rows
        )

    def _split(self, node_id: int, candidates: SplitCandidates) -> Tree:
        """Return the node with its best split and two children, or as a leaf if no split qualifies."""
        num_rows = candidates.rows
        total = candidates.total
        leaf = Node(total / num_rows, num_rows)
        gains = candidates.gains(self._rules.gini)
        if (
            not self._may_split(node_id, num_rows)
            or candidates.targets_alike
            or not gains.max() > _MIN_GAIN
        ):
            return {node_id: leaf}
        best_idx = np.unravel_index(self._rules.first_best(gains), gains.shape)
        left_rows = int(candidates.left_rows[best_idx])
        left_total = float(candidates.left_totals[best_idx])
        feature = int(candidates.features[best_idx[0]])
        threshold = float(candidates.thresholds[best_idx])
        return {
            node_id: leaf._replace(
                feature=feature, threshold=threshold, gain=float(gains[best_idx])
            ),
            2 * node_id: Node(left_total / left_rows, left_rows),
            2 * node_id
            + 1: Node(
                (total - left_total) / (num_rows - left_rows), num_rows - left_rows
            ),
        }
