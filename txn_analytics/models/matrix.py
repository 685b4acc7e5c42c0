"""Standardized training and test sets for model fitting."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from txn_analytics.operators.blocks import Blocks
from txn_analytics.operators.ordering import NumberedFrame, number_rows
from txn_analytics.operators.sampling import undersample_majority
from txn_analytics.operators.scaling import Scaler
from txn_analytics.operators.splits import Split, split_by_time
from txn_analytics.schemas import CLASSIFICATION_FEATURES, REGRESSION_FEATURES
from txn_analytics.settings import DEFAULTS, TrainingSettings


class TrainingSet(NamedTuple):
    """Cached training rows. Each block contains the features, the target and ``row_no``, in that order.

    Each fold trains on the rows whose ``row_no`` is below its training size. Estimators therefore take a list
    of training sizes and fit all folds in the same passes over the data.
    """

    blocks: Blocks
    features: Sequence[str]


def unpack(block: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Split a block into features (one row per feature), targets and row numbers."""
    return block[:-2], block[-2], block[-1]


def slice_training_data(
    block: np.ndarray, train_rows: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the features and targets of the examples whose ``row_no`` is below ``train_rows``."""
    train_mask = block[-1] < train_rows
    return unpack(block if train_mask.all() else block.compress(train_mask, axis=1))[:2]


@dataclass(frozen=True)
class ModelMatrix:
    """A time-based split with features standardized using training set statistics."""

    split: Split
    scaler: Scaler
    target: str

    @classmethod
    def of(cls, split: Split, features: Sequence[str], target: str) -> "ModelMatrix":
        scaler = Scaler.fit(split.train, features)
        scaled_df = scaler.transform(
            split.frame.selectExpr(
                "source_row_id", "row_no", "split", target, *features
            )
        )
        return cls(split._replace(frame=scaled_df), scaler, target)

    @property
    def features(self) -> Sequence[str]:
        return self.scaler.features

    def require_training_rows(self) -> None:
        if not self.split.train_rows:
            raise ValueError("there are no transactions to train on")

    @contextmanager
    def examples(self) -> Iterator[TrainingSet]:
        """Yield the training set, cached until the context exits."""
        self.require_training_rows()
        with Blocks.of(
            self.split.train, [*self.features, self.target, "row_no"]
        ).cached() as blocks:
            yield TrainingSet(blocks, self.features)


def fraud_matrix(
    features: NumberedFrame, settings: TrainingSettings = DEFAULTS
) -> ModelMatrix:
    """Build the classification matrix, with ``label`` set to 1 for any class above 0."""
    labelled = features._replace(
        frame=features.frame.selectExpr("*", "int(class > 0) as label")
    )
    split = split_by_time(labelled, settings.test_share)
    if settings.majority_limit is not None:
        split = _undersample(split, settings)
    return ModelMatrix.of(split, CLASSIFICATION_FEATURES, "label")


def amount_matrix(
    features: NumberedFrame, settings: TrainingSettings = DEFAULTS
) -> ModelMatrix:
    """Build the regression matrix, with ``log_amount`` as the target."""
    return ModelMatrix.of(
        split_by_time(features, settings.test_share), REGRESSION_FEATURES, "log_amount"
    )


def _undersample(split: Split, settings: TrainingSettings) -> Split:
    """Undersample non-fraud training rows and renumber ``row_no`` contiguously. All test rows are retained."""
    train_df = split.train
    sampled_df = undersample_majority(train_df, settings.majority_limit, settings.seed)
    if sampled_df is train_df:
        return split
    renumbered = number_rows(sampled_df, ["row_no"])
    num_dropped = split.train_rows - renumbered.rows
    test_df = split.test.withColumn("row_no", split.frame["row_no"] - num_dropped)
    return Split(
        renumbered.frame.unionByName(test_df), split.rows - num_dropped, renumbered.rows
    )
