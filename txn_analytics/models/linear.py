"""Linear regression, logistic regression and the linear support vector classifier."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import ClassVar

import numpy as np

from txn_analytics.models.descent import (
    GradientDescent,
    logistic_negative_gradient,
    signed_rows,
)
from txn_analytics.models.matrix import TrainingSet, slice_training_data, unpack
from txn_analytics.models.scoring import LinearModel
from txn_analytics.settings import DEFAULTS

# Newton's method stops once the expected decrease in the objective is below this tolerance.
_NEWTON_TOLERANCE = 1e-7
_MAX_NEWTON_PASSES = 200


@dataclass(frozen=True)
class LinearRegression:
    """Linear regression fitted by gradient descent on the squared error.

    The gradient depends on the data only through X^T X and X^T y, so a single pass is enough for all steps.
    """

    rate: float = 0.01
    steps: int = 600
    penalty: float = 0.0001

    def fit(
        self, training_set: TrainingSet, train_sizes: Sequence[int]
    ) -> list[LinearModel]:
        def compute_moments(block: np.ndarray, size: int) -> np.ndarray:
            features, targets = slice_training_data(block, size)
            columns = np.vstack((features, np.ones(len(targets)), targets))
            return columns[:-1] @ columns.T / size

        fold_moments = training_set.blocks.reduce(
            lambda block: [compute_moments(block, size) for size in train_sizes]
        )
        return [
            self._descend(training_set.features, moments[:, :-1], moments[:, -1])
            for moments in fold_moments
        ]

    def _descend(
        self, features: Sequence[str], gram: np.ndarray, cross_moments: np.ndarray
    ) -> LinearModel:
        regularized_gram = gram + np.diag([self.penalty] * len(features) + [0.0])
        weights = np.zeros(len(regularized_gram))
        for _ in range(self.steps):
            weights = weights + self.rate * (cross_moments - regularized_gram @ weights)
        return LinearModel(
            features=features, weights=weights[:-1].tolist(), bias=float(weights[-1])
        )


@dataclass(frozen=True, kw_only=True)
class _LinearClassifier:
    """Base classifier that minimizes the mean loss, with fraud rows weighted by ``fraud_weight``, plus an L2 penalty."""

    rate: float
    steps: int
    penalty: float
    fraud_weight: float = DEFAULTS.fraud_weight

    hinge: ClassVar[bool]
    link: ClassVar[str]
    # Both losses are t * ln(1 + exp((offset - margin) / t)): logistic loss at t = 1, hinge loss as t approaches 0.
    temperatures: ClassVar[tuple[float, ...]]

    def fit(
        self, training_set: TrainingSet, train_sizes: Sequence[int]
    ) -> list[LinearModel]:
        """Fit one model per training size, using exactly ``steps`` gradient descent steps."""
        optimizer = GradientDescent(
            self.hinge, self.rate, self.steps, self.penalty, self.fraud_weight
        )
        return [
            self._model(training_set, weights)
            for weights in optimizer.run(training_set, train_sizes)
        ]

    def fit_to_optimum(self, training_set: TrainingSet) -> tuple[LinearModel, float]:
        """Fit to convergence with damped Newton steps, one pass each, and return the model and its objective."""
        weights = np.zeros(len(training_set.features) + 1)
        for temperature in self.temperatures:
            objective, smoothed_objective, step, expected_decrease = self._probe(
                training_set, weights, temperature
            )
            for _ in range(_MAX_NEWTON_PASSES):
                if expected_decrease < _NEWTON_TOLERANCE:
                    break
                trial = self._probe(training_set, weights + step, temperature)
                if trial[1] < smoothed_objective:
                    weights = weights + step
                    objective, smoothed_objective, step, expected_decrease = trial
                else:
                    step = step / 4
                    expected_decrease = expected_decrease / 4
        return self._model(training_set, weights), objective

    def _probe(
        self, training_set: TrainingSet, weights: np.ndarray, temperature: float
    ) -> tuple[float, float, np.ndarray, float]:
        """Return the objective, smoothed objective, Newton step and expected decrease at ``weights``."""
        hinge = self.hinge
        fraud_weight = self.fraud_weight

        def compute_partial_sums(block: np.ndarray) -> list:
            features, labels, _ = unpack(block)
            rows = signed_rows(features, labels)
            costs = np.where(labels > 0, fraud_weight, 1.0)
            margin_violations = float(hinge) - rows @ weights
            smoothed_losses = temperature * np.logaddexp(
                0, margin_violations / temperature
            )
            neg_grads = logistic_negative_gradient(-margin_violations / temperature)
            curvatures = costs * neg_grads * (1 - neg_grads) / temperature
            losses = np.maximum(margin_violations, 0) if hinge else smoothed_losses
            return [
                len(rows),
                costs @ losses,
                costs @ smoothed_losses,
                (costs * neg_grads) @ rows,
                (rows.T * curvatures) @ rows,
            ]

        count, loss, smoothed_loss, neg_grad_sum, hessian = training_set.blocks.reduce(
            compute_partial_sums
        )
        penalties = np.append(np.full(len(weights) - 1, self.penalty), 0.0)
        neg_grad = neg_grad_sum / count - penalties * weights
        step = np.linalg.solve(hessian / count + np.diag(penalties + 1e-9), neg_grad)
        l2_term = penalties @ weights**2 / 2
        return (
            float(loss / count + l2_term),
            float(smoothed_loss / count + l2_term),
            step,
            float(neg_grad @ step / 2),
        )

    def _model(self, training_set: TrainingSet, weights: np.ndarray) -> LinearModel:
        *coefficients, bias = weights.tolist()
        return LinearModel(
            features=training_set.features,
            weights=coefficients,
            bias=bias,
            link=self.link,
            cutoff=0.0,
        )


@dataclass(frozen=True, kw_only=True)
class LogisticRegression(_LinearClassifier):
    """A classifier whose score is a probability of fraud."""

    rate: float = 0.03
    steps: int = 650
    penalty: float = 0.0005

    hinge = False
    link = "log_odds"
    temperatures = (1.0,)


@dataclass(frozen=True, kw_only=True)
class LinearSvm(_LinearClassifier):
    """A classifier whose score is the signed margin."""

    rate: float = 0.001
    steps: int = 500
    penalty: float = 0.01

    hinge = True
    link = "identity"
    temperatures = (0.5, 0.1, 0.02, 0.005)
