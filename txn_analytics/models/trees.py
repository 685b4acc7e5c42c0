"""Decision trees, random forests and gradient-boosted trees.

MLlib's trees bin each feature once for the whole table and weight importances by node size; these
recompute quantiles at every node, which keeps deep splits precise on the rare fraud class.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace

import numpy as np

from txn_analytics.models.growing import TreeGrower, TreeParams, TreeState
from txn_analytics.models.matrix import TrainingSet, slice_training_data
from txn_analytics.models.scoring import Tree, TreeEnsemble
from txn_analytics.models.thresholds import THRESHOLD_TOLERANCE
from txn_analytics.settings import DEFAULTS

# At this sample size the quantile rank error is about 0.003, far less than the spacing between candidates.
THRESHOLD_SAMPLE_SIZE = 25_000


def _build_averaged_ensemble(
    training_set: TrainingSet, trees: Sequence[Tree], is_classifier: bool
) -> TreeEnsemble:
    cutoff = 0.5 if is_classifier else None
    return TreeEnsemble(
        features=training_set.features,
        trees=list(trees),
        averaged=True,
        slack=THRESHOLD_TOLERANCE,
        cutoff=cutoff,
    )


@dataclass(frozen=True)
class DecisionTree:
    """A single tree: a 0/1 classifier if ``classifies`` is set, otherwise a regressor; see ``TreeParams``."""

    classifies: bool
    max_depth: int = 5
    min_rows: int = 20
    features_per_node: int | None = None
    threshold_sample: int | None = None

    def fit(
        self, training_set: TrainingSet, train_sizes: Sequence[int]
    ) -> list[TreeEnsemble]:
        params = TreeParams(
            self.classifies,
            self.max_depth,
            self.min_rows,
            self.features_per_node,
            self.threshold_sample,
        )
        trees = TreeGrower(training_set, params).grow(
            [TreeState(size) for size in train_sizes]
        )
        return [
            _build_averaged_ensemble(training_set, [tree], self.classifies)
            for tree in trees
        ]


@dataclass(frozen=True)
class RandomForest:
    """An average of trees, each trained on its own bootstrap sample with a feature subset at every node.

    Attributes:
        features_per_node: Defaults to the square root of the number of features.
    """

    classifies: bool
    trees: int
    max_depth: int
    min_rows: int
    features_per_node: int | None = None
    seed: int = DEFAULTS.seed

    def fit(
        self, training_set: TrainingSet, train_sizes: Sequence[int]
    ) -> list[TreeEnsemble]:
        features_per_node = self.features_per_node or math.isqrt(
            len(training_set.features)
        )
        params = TreeParams(
            self.classifies, self.max_depth, self.min_rows, features_per_node
        )
        seeds = (
            np.random.SeedSequence(self.seed % 2**64)
            .generate_state(self.trees, np.uint64)
            .tolist()
        )
        trees = TreeGrower(training_set, params).grow(
            [TreeState(size, seed) for size in train_sizes for seed in seeds]
        )
        forests = (
            trees[start : start + self.trees]
            for start in range(0, len(trees), self.trees)
        )
        return [
            _build_averaged_ensemble(training_set, forest, self.classifies)
            for forest in forests
        ]


@dataclass(frozen=True)
class GradientBoosting:
    """Starts from the target mean and adds shallow trees fitted to the residuals, scaled by the learning rate."""

    trees: int = 20
    rate: float = 0.05
    max_depth: int = 2
    min_rows: int = 20

    def fit(
        self, training_set: TrainingSet, train_sizes: Sequence[int]
    ) -> list[TreeEnsemble]:
        target_sums = training_set.blocks.reduce(
            lambda block: [
                slice_training_data(block[-2:], size)[1].sum() for size in train_sizes
            ]
        )
        models = [
            TreeEnsemble(
                features=training_set.features,
                trees=[],
                base=float(total / size),
                rate=self.rate,
                slack=THRESHOLD_TOLERANCE,
            )
            for total, size in zip(target_sums, train_sizes)
        ]
        grower = TreeGrower(
            training_set,
            TreeParams(gini=False, max_depth=self.max_depth, min_rows=self.min_rows),
        )
        for _ in range(self.trees):
            new_trees = grower.grow(
                [
                    TreeState(size, prior=model)
                    for size, model in zip(train_sizes, models)
                ]
            )
            models = [
                replace(model, trees=[*model.trees, tree])
                for model, tree in zip(models, new_trees)
            ]
        return models


def best_single_splits(training_set: TrainingSet, train_rows: int) -> list[tuple]:
    """Return each feature's best split as (name, threshold, Gini gain, left row count, left fraud count).

    All values except the name are None if the feature has no valid split.
    """
    params = TreeParams(gini=True, max_depth=1, min_rows=2)
    (root,) = TreeGrower(training_set, params).candidates(
        [TreeState(train_rows)], [(0, 1)]
    )
    best_splits = []
    for name, gains, thresholds, left_rows, left_fraud in zip(
        training_set.features,
        root.gains(gini=True),
        root.thresholds,
        root.left_rows,
        root.left_totals,
    ):
        best = params.first_best(gains)
        split = (
            float(thresholds[best]),
            float(gains[best]),
            int(left_rows[best]),
            int(left_fraud[best]),
        )
        best_splits.append(
            (name, *(split if gains[best] >= 0 else [None] * len(split)))
        )
    return best_splits
