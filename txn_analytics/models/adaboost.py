"""AdaBoost over decision stumps.

Sample weights are a function of the stumps fitted so far, so they are recomputed instead of stored. Candidate
thresholds are selected once; each boosting round then evaluates all of them in a single pass.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import expr

from txn_analytics.functions.scalars import number
from txn_analytics.models.matrix import TrainingSet, slice_training_data
from txn_analytics.models.scoring import Model
from txn_analytics.models.thresholds import (
    THRESHOLD_TOLERANCE,
    bin_sums,
    candidate_levels,
    select_candidate_thresholds,
)
from txn_analytics.operators.quantiles import compute_group_quantiles

_ERROR_TIE_TOLERANCE = 1e-9
_MIN_ERROR = 1e-10


class Stump(NamedTuple):
    """Decision stump with weight ``alpha``: predicts ``polarity`` at or above ``threshold``, else ``-polarity``."""

    feature: int
    threshold: float
    polarity: int
    weighted_error: float
    alpha: float


@dataclass(frozen=True, kw_only=True)
class BoostedStumps(Model):
    """Ensemble whose margin is the weighted sum of its stumps' votes."""

    stumps: Sequence[Stump]
    link: str = "half_log_odds"
    cutoff: float | None = 0.0

    def margin(self) -> Column:
        votes = (
            f"if({self.features[feature]} >= {number(threshold - THRESHOLD_TOLERANCE)}, 1, -1) * {number(polarity * alpha)}"
            for feature, threshold, polarity, _, alpha in self.stumps
        )
        return expr(" + ".join(["0D", *votes]))


@dataclass(frozen=True)
class AdaBoost:
    """Estimator that runs ``stumps`` boosting rounds, each adding the stump with the lowest weighted error."""

    stumps: int = 20
    candidates: int = 8

    def fit(
        self, training_set: TrainingSet, train_sizes: Sequence[int]
    ) -> list[BoostedStumps]:
        thresholds = self._thresholds(training_set, train_sizes)
        ensembles: list[list[Stump]] = [[] for _ in train_sizes]

        def compute_histograms(block: np.ndarray) -> list:
            model_states = zip(train_sizes, thresholds, ensembles)
            return [
                _compute_weight_histograms(
                    *slice_training_data(block, size), edges, stumps
                )
                for size, edges, stumps in model_states
            ]

        for _ in range(self.stumps):
            for stumps, edges, histograms in zip(
                ensembles, thresholds, training_set.blocks.reduce(compute_histograms)
            ):
                stumps.append(_find_best_stump(edges, *histograms))
        return [
            BoostedStumps(features=training_set.features, stumps=stumps)
            for stumps in ensembles
        ]

    def _thresholds(
        self, training_set: TrainingSet, train_sizes: Sequence[int]
    ) -> np.ndarray:
        num_features = len(training_set.features)

        def iter_groups(block: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
            for model_idx, size in enumerate(train_sizes):
                yield from enumerate(
                    slice_training_data(block, size)[0], start=model_idx * num_features
                )

        levels = candidate_levels(self.candidates)
        quantiles = compute_group_quantiles(
            training_set.blocks,
            iter_groups,
            np.repeat(train_sizes, num_features),
            levels,
            few=self.candidates,
        )
        return select_candidate_thresholds(quantiles).reshape(
            len(train_sizes), num_features, -1
        )


def _compute_weight_histograms(
    features: np.ndarray,
    labels: np.ndarray,
    thresholds: np.ndarray,
    stumps: Sequence[Stump],
) -> list:
    """Return a block's total fraud weight, total legitimate weight, and their difference per feature and bin."""
    signs = 2 * labels - 1
    margins = np.zeros(len(labels))
    for feature, threshold, polarity, _, alpha in stumps:
        margins += np.where(
            features[feature] >= threshold - THRESHOLD_TOLERANCE,
            polarity * alpha,
            -polarity * alpha,
        )
    weights = np.exp(-signs * margins)
    (net_weights,) = bin_sums(
        features,
        np.nextafter(thresholds - THRESHOLD_TOLERANCE, -np.inf),
        signs * weights,
    )
    return [weights @ labels, weights @ (1 - labels), net_weights]


def _find_best_stump(
    thresholds: np.ndarray,
    fraud_weight: float,
    legit_weight: float,
    net_weights: np.ndarray,
) -> Stump:
    # A positive-polarity stump misclassifies fraud below the threshold and legitimate rows at or above it.
    positive_errors = (legit_weight + net_weights.cumsum(axis=1)[:, :-1]) / (
        fraud_weight + legit_weight
    )
    errors = np.where(
        np.isfinite(thresholds)[..., None],
        np.stack((positive_errors, 1 - positive_errors), axis=2),
        np.inf,
    )
    feature, threshold_idx, flipped = np.unravel_index(
        np.argmax(errors <= errors.min() + _ERROR_TIE_TOLERANCE), errors.shape
    )
    error = max(float(errors[feature, threshold_idx, flipped]), _MIN_ERROR)
    alpha = math.log((1 - error) / error) / 2
    return Stump(
        int(feature),
        float(thresholds[feature, threshold_idx]),
        -1 if flipped else 1,
        error,
        alpha,
    )
