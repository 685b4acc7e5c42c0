"""User-configurable settings for training runs."""

from dataclasses import dataclass

# Models to compare, in tie-breaking order.
CLASSIFIERS = (
    "logistic_regression",
    "decision_tree_classifier",
    "random_forest_classifier",
    "linear_svm",
    "knn_classifier",
    "adaboost_classifier",
)
REGRESSORS = (
    "linear_regression",
    "decision_tree_regressor",
    "random_forest_regressor",
    "gradient_boosting_regressor",
)

# Typical row limits for the undersampled majority class and for the window used in quick regression experiments.
MAJORITY_LIMIT = 12_000
REGRESSION_ROWS = 40_000

REFRESH_MINUTES = 30


@dataclass(frozen=True)
class TrainingSettings:
    """Settings shared by the experiments. By default every model trains on the full training set.

    Attributes:
        seed: Random seed for reproducible sampling, bootstrapping and k-means initialization.
        test_share: Fraction of the transactions held out as the test set, taken from the most recent.
        folds: Number of expanding-window cross-validation folds.
        fraud_weight: Class weight of fraud rows relative to non-fraud rows in the linear classifiers.
        cluster_sample: Number of transactions sampled for the scatter plot.
        majority_limit: If set, classifiers train on all fraud rows and at most this many non-fraud rows.
        neighbor_recall: If set, the k-NN classifier uses approximate nearest neighbor search with this target
            recall. The exact search compares every held-out row with every training row.
    """

    seed: int = 42
    test_share: float = 0.2
    folds: int = 3
    fraud_weight: float = 35.0
    cluster_sample: int = 300
    majority_limit: int | None = None
    neighbor_recall: float | None = None

    def __post_init__(self) -> None:
        if not 0 < self.test_share < 1:
            raise ValueError(
                f"test_share must lie between 0 and 1, got {self.test_share}"
            )
        if self.folds < 2:
            raise ValueError(
                f"cross-validation needs at least two folds, got {self.folds}"
            )
        for name in ("fraud_weight", "cluster_sample", "majority_limit"):
            value = getattr(self, name)
            if value is not None and value <= 0:
                raise ValueError(f"{name} must be positive, got {value}")
        if self.neighbor_recall is not None and not 0 < self.neighbor_recall < 1:
            raise ValueError(
                f"neighbor_recall must lie between 0 and 1, got {self.neighbor_recall}"
            )


DEFAULTS = TrainingSettings()
