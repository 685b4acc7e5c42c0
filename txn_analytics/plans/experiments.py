"""Model comparison using time-series cross-validation and a holdout set of the latest transactions.

The training set is cached once. All estimators are fitted concurrently, and each fits its per-fold models and its
final model in the same passes. A single scan then scores each fold's validation rows with that fold's models.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from statistics import fmean
from typing import Any, Protocol

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from txn_analytics.models.adaboost import AdaBoost
from txn_analytics.models.linear import LinearRegression, LinearSvm, LogisticRegression
from txn_analytics.models.matrix import (
    TrainingSet,
    ModelMatrix,
    amount_matrix,
    fraud_matrix,
)
from txn_analytics.models.neighbors import NeighborIndex, predict_by_majority_vote
from txn_analytics.models.scoring import Model, score_rows
from txn_analytics.models.store import NeighborVote, TrainedModel
from txn_analytics.models.trees import DecisionTree, GradientBoosting, RandomForest
from txn_analytics.operators.evaluation import (
    ThresholdSweep,
    compute_regression_metrics,
    compute_prediction_metrics,
)
from txn_analytics.operators.ordering import NumberedFrame
from txn_analytics.operators.splits import Fold, expanding_folds
from txn_analytics.runtime import run_concurrently, materialize, create_local_frame
from txn_analytics.schemas import (
    BOOLEAN,
    CONFUSION_COUNTS,
    DETECTION_RATES,
    DOUBLE,
    INT,
    LONG,
    STRING,
    doubles,
    struct,
)
from txn_analytics.settings import CLASSIFIERS, DEFAULTS, REGRESSORS, TrainingSettings
from txn_analytics.sources.warehouse import Warehouse

# KNN has no parameters to fit: its model is the training set.
KNN_MODEL_NAME = "knn_classifier"

_SIZES = struct(model_name=STRING, train_rows=LONG, test_rows=LONG)
_PREDICTION_METRICS = struct(CONFUSION_COUNTS, doubles("accuracy"), DETECTION_RATES)
_REGRESSION_METRICS = doubles("mse_value", "rmse_value", "mae_value", "r2_value")
CLASSIFIER_RESULTS = struct(
    _SIZES,
    doubles("cv_f1"),
    _PREDICTION_METRICS,
    doubles("roc_auc_value"),
    is_best=BOOLEAN,
)
REGRESSOR_RESULTS = struct(_SIZES, doubles("cv_r2"), _REGRESSION_METRICS)
FOLD_RESULTS = struct(
    model_name=STRING,
    fold=INT,
    train_rows=LONG,
    validation_rows=LONG,
    metric_name=STRING,
    metric_value=DOUBLE,
)

_FOLD_KEYS = ("model_name", "train_rows")


class Estimator(Protocol):
    def fit(self, examples: TrainingSet, sizes: Sequence[int]) -> Sequence[Model]:
        """Fit one model on the earliest ``n`` examples for each ``n`` in ``sizes``."""


def build_estimators(settings: TrainingSettings = DEFAULTS) -> dict[str, Estimator]:
    """Return the estimators by name, configured with the hyperparameters used for comparison."""
    return {
        "logistic_regression": LogisticRegression(fraud_weight=settings.fraud_weight),
        "decision_tree_classifier": DecisionTree(classifies=True),
        "random_forest_classifier": RandomForest(
            True, trees=15, max_depth=6, min_rows=20, seed=settings.seed
        ),
        "linear_svm": LinearSvm(fraud_weight=settings.fraud_weight),
        "adaboost_classifier": AdaBoost(),
        "linear_regression": LinearRegression(),
        "decision_tree_regressor": DecisionTree(classifies=False),
        "random_forest_regressor": RandomForest(
            False, trees=12, max_depth=5, min_rows=25, seed=settings.seed
        ),
        "gradient_boosting_regressor": GradientBoosting(),
    }


def fit_models(
    matrix: ModelMatrix,
    chosen: Mapping[str, Estimator],
    sizes: Sequence[int] | None = None,
) -> list[dict[str, Model]]:
    """Return the fitted models by name for each training size. Defaults to the full training set."""
    sizes = sizes or [matrix.split.train_rows]
    with matrix.examples() as examples:
        fit_tasks = (
            partial(estimator.fit, examples, sizes) for estimator in chosen.values()
        )
        fitted_models = run_concurrently(matrix.split.frame.sparkSession, *fit_tasks)
    return [
        {name: models[i] for name, models in zip(chosen, fitted_models)}
        for i in range(len(sizes))
    ]


def _build_knn_classifier(
    matrix: ModelMatrix, settings: TrainingSettings
) -> NeighborVote:
    return NeighborVote(
        matrix.split.train, matrix.split.train_rows, settings.neighbor_recall
    )


def fit_and_save(
    warehouse: Warehouse,
    matrix: ModelMatrix,
    model_names: Sequence[str],
    settings: TrainingSettings = DEFAULTS,
) -> None:
    """Fit the named models on the full training set and save them with their scaler, skipping evaluation."""
    estimators = {
        name: estimator
        for name, estimator in build_estimators(settings).items()
        if name in model_names
    }
    models = fit_models(matrix, estimators)[0] if estimators else {}
    if KNN_MODEL_NAME in model_names:
        models[KNN_MODEL_NAME] = _build_knn_classifier(matrix, settings)
    for name, model in models.items():
        TrainedModel(name, matrix.scaler, model).save(warehouse)


def save_and_score(
    warehouse: Warehouse, matrix: ModelMatrix, name: str, model: Model
) -> DataFrame:
    """Save a model, then write and return its test set scores."""
    TrainedModel(name, matrix.scaler, model).save(warehouse)
    scores_df = score_rows(
        matrix.split.test, {name: model}, ["source_row_id", matrix.target]
    )
    return warehouse.store(f"{name}_test_scores", scores_df).read()


def _score_folds(
    matrix: ModelMatrix,
    model_names: Sequence[str],
    folds: Sequence[Fold],
    settings: TrainingSettings,
) -> tuple[DataFrame, dict[str, Model | NeighborVote]]:
    """Fit the models on each fold and return their validation scores along with the last fold's models."""
    all_estimators = build_estimators(settings)
    recall = settings.neighbor_recall
    estimators = {
        name: all_estimators[name] for name in model_names if name != KNN_MODEL_NAME
    }
    tasks = [
        partial(fit_models, matrix, estimators, [fold.train_rows for fold in folds])
    ]
    if KNN_MODEL_NAME in model_names:
        tasks.append(
            lambda: materialize(
                predict_by_majority_vote(
                    NeighborIndex(matrix, seed=settings.seed).search(folds, recall)
                )
            )
        )
    fold_models, *knn_dfs = run_concurrently(matrix.split.frame.sparkSession, *tasks)

    passthrough_columns = ["row_no", matrix.target]
    score_dfs = [
        score_rows(matrix.split.frame.filter(fold.judged), models, passthrough_columns)
        for fold, models in zip(folds, fold_models)
    ]
    score_dfs += [df.withColumn("model_name", lit(KNN_MODEL_NAME)) for df in knn_dfs]
    when_clauses = " ".join(
        f"when {fold.judged} then {fold.train_rows}L" for fold in folds
    )
    columns = (
        "model_name",
        f"case {when_clauses} end as train_rows",
        matrix.target,
        "score",
        "predicted_class",
    )
    final_models = fold_models[-1] | (
        {KNN_MODEL_NAME: _build_knn_classifier(matrix, settings)} if knn_dfs else {}
    )
    return (
        reduce(DataFrame.union, (df.selectExpr(*columns) for df in score_dfs)),
        final_models,
    )


def _compute_fold_metrics(
    scores_df: DataFrame, target: str
) -> dict[tuple[str, int], dict[str, Any]]:
    """Compute classification or regression metrics for ``target``, keyed by model name and fold training size."""
    if target == "label":
        metrics_df = compute_prediction_metrics(
            scores_df.withColumnRenamed(target, "actual_class"), _FOLD_KEYS
        )
    else:
        metrics_df = compute_regression_metrics(
            scores_df.withColumnsRenamed({target: "target", "score": "estimate"}),
            _FOLD_KEYS,
        )
    return {
        (row.model_name, row.train_rows): row.asDict() for row in metrics_df.collect()
    }


def _mean_or_zero(values: Sequence[float | None]) -> float | None:
    return None if None in values else fmean(values or [0.0])


@dataclass(frozen=True)
class ModelComparison:
    """An experiment's per-model metrics and the models fitted on the full training set.

    Attributes:
        roc_points: Each model's ROC curve on the test set (classifiers only).
    """

    results: Sequence[Mapping[str, Any]]
    table: DataFrame
    models: Mapping[str, TrainedModel]
    roc_points: DataFrame | None = None

    def keep(self, warehouse: Warehouse) -> dict[str, str]:
        """Save the models, the tree models' feature importances and the ROC curves, and return their paths."""
        write_tasks = {
            name: partial(model.save, warehouse) for name, model in self.models.items()
        }
        if self.roc_points is not None:
            write_tasks["roc_points"] = lambda: warehouse.store(
                "roc_points", self.roc_points
            ).folders()[0]
        return dict(
            zip(write_tasks, run_concurrently(warehouse.spark, *write_tasks.values()))
        )


def _build_comparison(
    matrix: ModelMatrix, models: Mapping[str, Model], results: list[dict], **kwargs: Any
) -> ModelComparison:
    split = matrix.split
    schema = CLASSIFIER_RESULTS if matrix.target == "label" else REGRESSOR_RESULTS
    row_counts = {
        "train_rows": split.train_rows,
        "test_rows": split.rows - split.train_rows,
    }
    results = [
        {name: (result | row_counts).get(name) for name in schema.names}
        for result in results
    ]
    results_df = create_local_frame(
        split.frame.sparkSession, (result.values() for result in results), schema
    )
    trained_models = {
        name: TrainedModel(name, matrix.scaler, model) for name, model in models.items()
    }
    return ModelComparison(results, results_df, trained_models, **kwargs)


def compare_classifiers(
    features: NumberedFrame, settings: TrainingSettings = DEFAULTS
) -> ModelComparison:
    """Evaluate the six fraud classifiers and flag the best by test F1. Ties go to the first model listed."""
    matrix = fraud_matrix(features, settings)
    folds = expanding_folds(matrix.split.train_rows, settings.folds)
    holdout = matrix.split.holdout
    scores_df, models = _score_folds(matrix, CLASSIFIERS, [*folds, holdout], settings)
    scores_df = materialize(scores_df)
    # Round so that scores differing only by floating-point summation order count as ties.
    test_scores_df = scores_df.filter(f"train_rows = {holdout.train_rows}").selectExpr(
        "model_name", "label as actual_class", "round(score, 12) as score"
    )
    metrics, sweep = run_concurrently(
        scores_df.sparkSession,
        lambda: _compute_fold_metrics(scores_df, "label"),
        lambda: ThresholdSweep(test_scores_df),
    )
    auc_by_model = dict(sweep.areas().collect())
    results = [
        {
            **metrics.get(
                (name, holdout.train_rows), dict.fromkeys(_PREDICTION_METRICS.names, 0)
            ),
            "model_name": name,
            "cv_f1": _mean_or_zero(
                [metrics[name, fold.train_rows]["f1_value"] for fold in folds]
            ),
            "roc_auc_value": auc_by_model.get(name, 0.0),
            "is_best": False,
        }
        for name in CLASSIFIERS
    ]
    max(results, key=lambda result: result["f1_value"])["is_best"] = True
    return _build_comparison(matrix, models, results, roc_points=sweep.roc_points())


def compare_regressors(
    features: NumberedFrame, settings: TrainingSettings = DEFAULTS
) -> ModelComparison:
    """Evaluate the four log-amount regressors."""
    matrix = amount_matrix(features, settings)
    folds = expanding_folds(matrix.split.train_rows, settings.folds)
    holdout = matrix.split.holdout
    scores_df, models = _score_folds(matrix, REGRESSORS, [*folds, holdout], settings)
    metrics = _compute_fold_metrics(scores_df, matrix.target)
    results = [
        {
            **metrics.get((name, holdout.train_rows), {}),
            "model_name": name,
            "cv_r2": _mean_or_zero(
                [metrics[name, fold.train_rows]["r2_value"] for fold in folds]
            ),
        }
        for name in REGRESSORS
    ]
    return _build_comparison(matrix, models, results)


def cross_validate_models(
    matrix: ModelMatrix,
    model_names: Sequence[str],
    settings: TrainingSettings = DEFAULTS,
) -> DataFrame:
    """Return each named model's F1 (classifiers) or R2 (regressors) for every cross-validation fold."""
    folds = expanding_folds(matrix.split.train_rows, settings.folds)
    rows = []
    if folds:
        metrics = _compute_fold_metrics(
            _score_folds(matrix, model_names, folds, settings)[0], matrix.target
        )
        metric = "f1" if matrix.target == "label" else "r2"
        rows = [
            (
                name,
                fold_no,
                train_size,
                validation_end - train_size,
                metric,
                metrics[name, train_size][f"{metric}_value"],
            )
            for name in model_names
            for fold_no, (train_size, validation_end) in enumerate(folds, start=1)
        ]
    return create_local_frame(matrix.split.frame.sparkSession, rows, FOLD_RESULTS)
