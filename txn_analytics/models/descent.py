"""Full-batch gradient descent that runs hundreds of steps in about a dozen passes over the data.

Running 650 steps sequentially would scan the training data 650 times. Instead, the whole weight
trajectory is estimated, and a single pass evaluates the gradient at every point on it, using one
matrix product per block. The steps are then replayed with those gradients, applying a Hessian
correction for the distance from the estimate, to produce the next estimate. By induction over the
steps, a fixed point of this iteration is the trajectory of standard gradient descent; the Hessian only
affects the convergence rate. This is the parallel-in-time (parareal) iteration of Lions, Maday and Turinici.

The worst case is one pass per step. Hinge loss approaches it when fraud is common, because the
weights then oscillate unpredictably between steps.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from txn_analytics.models.matrix import TrainingSet, slice_training_data

# A step has converged once a replay changes its weights by at most this tolerance. With hinge loss, a larger
# change could still move a row across the hinge point.
_SETTLED, _SETTLED_AT_HINGE = 1e-9, 1e-12
# While replays change the weights by more than this, the estimate is coarse and gradients are evaluated only at knots.
_ROUGH, _ROUGH_PASSES = 1e-2, 8
_FEW_KNOTS, _KNOTS = 8, 24
# A trajectory that has not converged after this many passes is unstable, e.g. when many rows are near the hinge
# point. A long lookahead is then wasted, so it is limited to a small multiple of the previous pass's progress.
_FULL_PASSES, _SHORTEST_LOOK = 24, 12
# Above this row count, the Hessian is estimated from a strided sample. Gradients always use all rows.
_CURVATURE_ROWS, _LONGEST_STRIDE = 2_000_000, 16
# Half-width of the margin interval over which the hinge is smoothed to give it a second derivative.
_HINGE_SMOOTHING_WIDTH = 0.1
# The gradient is discontinuous at the hinge point, so a replay recomputes it exactly for this many rows.
_TRACKED_ROWS = 128
_TILE_ROWS = 256
# Above this count, merge summaries on the executors: each can take megabytes and there can be hundreds of passes.
_MAX_COLLECTED_SUMMARIES = 5


def signed_rows(features: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Return the design matrix with a bias column, negating label-0 rows so a positive margin means correct."""
    return (
        np.column_stack((features.T, np.ones(len(labels)))) * (2 * labels - 1)[:, None]
    )


def logistic_negative_gradient(margins: np.ndarray) -> np.ndarray:
    """Return the negative gradient of the logistic loss, i.e. the predicted probability of the wrong class."""
    with np.errstate(over="ignore"):
        return 1 / (1 + np.exp(margins))


@dataclass(frozen=True)
class GradientDescent:
    """Minimizes the mean class-weighted loss plus an L2 penalty, taking a fixed number of steps from zero weights."""

    hinge: bool
    rate: float
    steps: int
    penalty: float
    fraud_weight: float

    def run(
        self, training_set: TrainingSet, train_sizes: Sequence[int]
    ) -> list[np.ndarray]:
        """Return the final weights, with the bias last, for each training size."""
        trajectories = [
            _WeightTrajectory(
                self, size, np.zeros((self.steps + 1, len(training_set.features) + 1))
            )
            for size in train_sizes
        ]
        while unconverged := [
            trajectory for trajectory in trajectories if trajectory.settled < self.steps
        ]:
            probes = [trajectory.next_probe() for trajectory in unconverged]
            for trajectory, probe, summary in zip(
                unconverged, probes, _evaluate_probes(training_set, probes)
            ):
                trajectory.replay(probe, *summary)
        return [trajectory.weights[-1] for trajectory in trajectories]

    def pull(self, margins: np.ndarray) -> np.ndarray:
        """Return the negative derivative of each row's loss with respect to its margin."""
        return (
            (margins < 1).astype(float)
            if self.hinge
            else logistic_negative_gradient(margins)
        )

    def curvature(self, margins: np.ndarray) -> np.ndarray:
        if self.hinge:
            return (
                np.maximum(1 - np.abs(margins - 1) / _HINGE_SMOOTHING_WIDTH, 0)
                / _HINGE_SMOOTHING_WIDTH
            )
        neg_grad = logistic_negative_gradient(margins)
        return neg_grad * (1 - neg_grad)


@dataclass(frozen=True)
class _GradientProbe:
    """One model's evaluation points for a pass: negative gradients at ``steps`` and Hessians at ``knots``.

    Attributes:
        doubt: The estimated error of these weights relative to the true trajectory.
    """

    descent: GradientDescent
    rows: int
    steps: np.ndarray
    at_steps: np.ndarray
    knots: np.ndarray
    at_knots: np.ndarray
    doubt: float

    def measure(self, block: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return a block's negative gradients, Hessians, and top rows as (influence, sample weight, signed row)."""
        features, labels = slice_training_data(block, self.rows)
        rows = signed_rows(features, labels)
        sample_weights = np.where(labels > 0, self.descent.fraud_weight, 1.0)
        neg_grads, influence = self.pulls(rows, sample_weights)
        influential_rows = np.column_stack(
            [column[influence > 0] for column in (influence, sample_weights, rows)]
        )
        return (
            neg_grads,
            self.curvatures(rows, sample_weights),
            _most_influential_rows(influential_rows),
        )

    def pulls(
        self, rows: np.ndarray, sample_weights: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the signed rows' summed negative gradient at each step and each row's influence on the trajectory."""
        optimizer = self.descent
        neg_grads = np.zeros_like(self.at_steps)
        influence = np.zeros(len(rows))
        for start in range(0, len(rows), _TILE_ROWS):
            tile = slice(start, start + _TILE_ROWS)
            margins = self.at_steps @ rows[tile].T
            neg_grads += optimizer.pull(margins) @ (
                rows[tile] * sample_weights[tile, None]
            )
            if optimizer.hinge:
                # Influence grows with a row's gradient magnitude and the number of steps it is near the hinge point.
                norms = np.linalg.norm(rows[tile], axis=1)
                radius = norms * (
                    4 * optimizer.rate * sample_weights[tile] * norms / self.rows
                    + self.doubt
                )
                steps_near_hinge = (
                    (margins > 1 - radius) & (margins < 1 + radius)
                ).sum(axis=0, dtype=np.int32)
                influence[tile] = (
                    sample_weights[tile] * norms**2 * (steps_near_hinge + 0.01)
                )
        return neg_grads, influence

    def curvatures(self, rows: np.ndarray, sample_weights: np.ndarray) -> np.ndarray:
        """Estimate the rows' summed Hessian at each knot. It only affects convergence speed, so need not be exact."""
        hessians = np.zeros((len(self.knots), rows.shape[1], rows.shape[1]))
        stride = min(self.rows // _CURVATURE_ROWS + 1, _LONGEST_STRIDE)
        rows = rows[::stride].astype(np.float32)
        sample_weights = stride * sample_weights[::stride].astype(np.float32)
        for hessian, second_derivs in zip(
            hessians, self.descent.curvature(self.at_knots.astype(np.float32) @ rows.T)
        ):
            nonzero = np.flatnonzero(second_derivs)
            scaled = (
                rows.take(nonzero, axis=0)
                * np.sqrt(second_derivs[nonzero] * sample_weights[nonzero])[:, None]
            )
            hessian += scaled.T @ scaled
        return hessians


@dataclass
class _WeightTrajectory:
    """The estimated weights before each step, converged up to step ``settled``."""

    descent: GradientDescent
    rows: int
    weights: np.ndarray
    curvatures: np.ndarray | None = None
    settled: int = 0
    gained: int = 0
    passes: int = 0
    moved: float = np.inf
    rough: bool = True

    def horizon(self) -> int:
        """Return the exclusive upper bound of the steps covered by the next pass."""
        lookahead = (
            self.descent.steps
            if self.passes < _FULL_PASSES
            else max(4 * self.gained, _SHORTEST_LOOK)
        )
        return min(self.settled + lookahead, self.descent.steps)

    def next_probe(self) -> _GradientProbe:
        # Knots are denser at the start, where the weights change fastest. Once the estimate
        # stabilizes, the previous Hessians are accurate enough to reuse.
        span = self.horizon() - 1 - self.settled
        num_knots = (
            1
            if not self.passes
            else min(_FEW_KNOTS if self.moved > 10 * _ROUGH else _KNOTS, span // 16 + 1)
        )
        knots = self.settled + np.unique(
            np.rint(span * np.linspace(0, 1, num_knots) ** 2)
        ).astype(int)
        steps = knots if self.rough else np.arange(self.settled, self.horizon())
        knots = knots if self.moved > _ROUGH / 10 else knots[:0]
        uncertainty = min(self.moved, _ROUGH)
        return _GradientProbe(
            self.descent,
            self.rows,
            steps,
            self.weights[steps],
            knots,
            self.weights[knots],
            uncertainty,
        )

    def replay(
        self,
        probe: _GradientProbe,
        neg_grads: np.ndarray,
        hessians: np.ndarray,
        tracked_rows: np.ndarray,
    ) -> None:
        """Replay the unconverged steps from a pass's results, recomputing the tracked rows' gradients exactly."""
        optimizer = self.descent
        sample_weights = tracked_rows[:, 1]
        rows = tracked_rows[:, 2:]

        def compute_tracked_neg_grad(weights: np.ndarray) -> np.ndarray | float:
            return (
                (optimizer.pull(rows @ weights) * sample_weights) @ rows
                if len(rows)
                else 0.0
            )

        untracked_neg_grads = np.array(
            [
                neg_grad - compute_tracked_neg_grad(weights)
                for neg_grad, weights in zip(neg_grads, probe.at_steps)
            ]
        )
        neg_grads, probe_weights = (
            _interpolate(values, probe.steps, optimizer.steps)
            for values in (untracked_neg_grads, probe.at_steps)
        )
        if len(probe.knots):
            self.curvatures = _interpolate(
                hessians - probe.curvatures(rows, sample_weights),
                probe.knots,
                optimizer.steps,
            )
        # Tiny updates move almost no rows across the hinge point, so the evaluated gradients need no correction.
        apply_correction = (
            not optimizer.hinge
            or self.rough
            or self.moved > 100 * optimizer.rate / self.rows
        )
        decay = 1 - optimizer.rate * np.append(
            np.full(rows.shape[1] - 1, optimizer.penalty), 0.0
        )

        weights = self.weights.copy()
        for step in range(self.settled, self.horizon()):
            neg_grad = neg_grads[step] + compute_tracked_neg_grad(weights[step])
            if apply_correction:
                # tanh is near-identity for small distances and keeps the replay finite when the estimate is far off.
                neg_grad -= self.curvatures[step] @ np.tanh(
                    weights[step] - probe_weights[step]
                )
            weights[step + 1] = (
                decay * weights[step] + optimizer.rate / self.rows * neg_grad
            )
        self._adopt(weights)

    def _adopt(self, weights: np.ndarray) -> None:
        deltas = np.abs(weights - self.weights).max(axis=1)
        horizon = self.horizon()
        self.weights, self.moved, self.passes = weights, deltas.max(), self.passes + 1
        if self.rough:
            self.rough = self.moved > _ROUGH and self.passes < _ROUGH_PASSES
            return
        # The first changed step was computed from a converged one, so it is correct too and every pass makes progress.
        changed_steps = np.flatnonzero(
            deltas > (_SETTLED_AT_HINGE if self.descent.hinge else _SETTLED)
        )
        self.gained = (
            int(changed_steps[0]) if len(changed_steps) else horizon
        ) - self.settled
        self.settled += self.gained


def _evaluate_probes(
    training_set: TrainingSet, probes: Sequence[_GradientProbe]
) -> list[tuple[np.ndarray, ...]]:
    def merge_summaries(left: list, right: list) -> list:
        return [
            (a[0] + b[0], a[1] + b[1], _most_influential_rows(np.vstack((a[2], b[2]))))
            for a, b in zip(left, right)
        ]

    return training_set.blocks.reduce(
        lambda block: [probe.measure(block) for probe in probes],
        merge_summaries,
        _MAX_COLLECTED_SUMMARIES,
    )


def _most_influential_rows(rows: np.ndarray) -> np.ndarray:
    return rows[np.argsort(-rows[:, 0])[:_TRACKED_ROWS]]


def _interpolate(
    values: np.ndarray, known_steps: np.ndarray, num_steps: int
) -> np.ndarray:
    """Linearly interpolate ``values`` from ``known_steps`` to all steps."""
    positions = np.interp(
        np.arange(num_steps), known_steps, np.arange(len(known_steps))
    )
    lower = np.floor(positions).astype(int)
    upper = np.ceil(positions).astype(int)
    fractions = (positions - lower).reshape(-1, *[1] * (values.ndim - 1))
    return values[lower] + fractions * (values[upper] - values[lower])
