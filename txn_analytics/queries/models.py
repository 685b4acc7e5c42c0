"""Queries that fit individual models on the full training set, save them, and score the test set."""

from pyspark.sql import DataFrame, SparkSession

from txn_analytics.models.linear import LinearSvm, LogisticRegression
from txn_analytics.models.matrix import amount_matrix, fraud_matrix
from txn_analytics.models.neighbors import NeighborIndex, predict_by_majority_vote
from txn_analytics.models.scoring import LinearModel, Model, TreeEnsemble, top_features
from txn_analytics.models.thresholds import candidate_table
from txn_analytics.models.trees import (
    THRESHOLD_SAMPLE_SIZE,
    DecisionTree,
    best_single_splits,
)
from txn_analytics.plans.experiments import (
    KNN_MODEL_NAME,
    Estimator,
    build_estimators,
    fit_and_save,
    fit_models,
    save_and_score,
)
from txn_analytics.plans.scoring import verdicts_at_threshold
from txn_analytics.queries.common import unpivot_sql, feature_rows, raw_rows
from txn_analytics.queries.datasets import CLASSIFICATION_MATRIX_SQL
from txn_analytics.runtime import scratch_scope, create_local_frame
from txn_analytics.schemas import CLASSIFICATION_FEATURES, VALUE_COLUMNS
from txn_analytics.settings import REGRESSORS
from txn_analytics.sources.warehouse import Warehouse


@scratch_scope()
def _train(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None,
    name: str,
    estimator: Estimator | None = None,
) -> tuple[Model, DataFrame]:
    """Fit ``estimator``, or the default one for ``name``, save the model and return it with its test scores."""
    matrix = (amount_matrix if name in REGRESSORS else fraud_matrix)(
        feature_rows(spark, data_dir)
    )
    (fitted,) = fit_models(matrix, {name: estimator or build_estimators()[name]})
    return fitted[name], save_and_score(
        warehouse or Warehouse.scratch(spark), matrix, name, fitted[name]
    )


def _weights_to_frame(spark: SparkSession, model: LinearModel) -> DataFrame:
    return create_local_frame(spark, model.terms(), "term string, weight double")


def _tree_nodes_to_frame(spark: SparkSession, model: TreeEnsemble) -> DataFrame:
    (tree,) = model.trees
    rows = [
        (
            node_no,
            None if feature is None else model.features[feature],
            threshold,
            gain,
            row_count,
            value,
        )
        for node_no, (value, row_count, feature, threshold, gain) in sorted(
            tree.items()
        )
    ]
    schema = "node_no long, feature_name string, threshold double, gain double, row_count long, node_value double"
    return create_local_frame(spark, rows, schema)


def _select_regression_predictions(scores: DataFrame) -> DataFrame:
    return scores.selectExpr("source_row_id", "log_amount", "score as prediction")


def _thresholds_sql(unpivoted_sql: str) -> str:
    return f"""
    with sorted as (select column_name, list(x order by x) as xs from ({unpivoted_sql}) where x is not null group by all),
    places as (select *, [(len(xs) - 1) * level for level in range(9, 82, 8)] as ninetieths from sorted)
    select distinct column_name, unnest(if(list_unique(xs) <= 10, list_distinct(xs), [
        xs[p // 90 + 1] + (xs[(p + 89) // 90 + 1] - xs[p // 90 + 1]) * (p % 90 / 90) for p in ninetieths
    ])) as threshold
    from places
    """


def candidate_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return up to ten candidate tree split thresholds for each numeric raw column."""
    return candidate_table(raw_rows(spark, data_dir), VALUE_COLUMNS)


CANDIDATE_THRESHOLDS_SQL = f"""
select column_name, (row_number() over (partition by column_name order by threshold))::int as threshold_no, threshold
from ({_thresholds_sql(unpivot_sql("from raw_transactions", VALUE_COLUMNS))})
"""


@scratch_scope()
def feature_split_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each feature's best single split and its Gini gain on the fraud training set."""
    matrix = fraud_matrix(feature_rows(spark, data_dir))
    with matrix.examples() as examples:
        splits = best_single_splits(examples, matrix.split.train_rows)
    schema = "feature_name string, threshold double, gain double, left_rows long, left_fraud_rows long"
    return create_local_frame(spark, splits, schema)


BEST_SINGLE_SPLITS_SQL = f"""
with cells as (
    from ({unpivot_sql(CLASSIFICATION_MATRIX_SQL, CLASSIFICATION_FEATURES, "label, split,")}) where split = 'train'
),
sides as (
    select column_name, threshold, count(*) as n, avg(label) as p,
           count(*) filter (x <= threshold + 1e-9) as left_rows,
           count(*) filter (x <= threshold + 1e-9 and label = 1) as left_fraud_rows,
           avg(label) filter (x <= threshold + 1e-9) as l, avg(label) filter (x > threshold + 1e-9) as r
    from cells join ({_thresholds_sql("from cells")}) using (column_name) group by column_name, threshold
),
gains as (
    select *, 2 * p * (1 - p) - (left_rows * 2 * l * (1 - l) + (n - left_rows) * 2 * r * (1 - r)) / n as gain
    from sides qualify gain >= max(gain) over (partition by column_name) - 1e-12
)
select column_name as feature_name, threshold, gain, left_rows, left_fraud_rows
from (select distinct column_name from cells) left join gains using (column_name)
qualify row_number() over (partition by column_name order by threshold) = 1
"""


def linear_regression(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Fit a linear regression on the log amount with 600 gradient steps and return its weights."""
    return _weights_to_frame(
        spark, _train(spark, data_dir, warehouse, "linear_regression")[0]
    )


def logistic_regression(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Fit a class-weighted logistic regression with 650 gradient steps and return its weights."""
    return _weights_to_frame(
        spark, _train(spark, data_dir, warehouse, "logistic_regression")[0]
    )


def chosen_threshold_verdicts(
    spark: SparkSession, data_dir: str, threshold: float | None = None
) -> DataFrame:
    """Return logistic regression test predictions at ``threshold``, by default the best validation threshold."""
    return verdicts_at_threshold(fraud_matrix(feature_rows(spark, data_dir)), threshold)


def linear_svm(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Fit a class-weighted linear SVM with 500 subgradient steps and return its weights."""
    return _weights_to_frame(spark, _train(spark, data_dir, warehouse, "linear_svm")[0])


@scratch_scope()
def _fit_to_convergence(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None,
    name: str,
    estimator: LogisticRegression | LinearSvm,
) -> DataFrame:
    matrix = fraud_matrix(feature_rows(spark, data_dir))
    with matrix.examples() as examples:
        model, objective = estimator.fit_to_optimum(examples)
    save_and_score(warehouse or Warehouse.scratch(spark), matrix, name, model)
    rows = [(*term, objective) for term in model.terms()]
    return create_local_frame(
        spark, rows, "term string, weight double, objective double"
    )


def logistic_regression_converged(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Fit a logistic regression to convergence and return its weights and objective value."""
    return _fit_to_convergence(
        spark,
        data_dir,
        warehouse,
        "logistic_regression_converged",
        LogisticRegression(),
    )


def linear_svm_converged(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Fit a linear SVM to approximate convergence and return its weights and objective value."""
    return _fit_to_convergence(
        spark, data_dir, warehouse, "linear_svm_converged", LinearSvm()
    )


def knn_classifier(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Classify each test transaction by majority vote of its seven exact nearest neighbors in the training set."""
    matrix = fraud_matrix(feature_rows(spark, data_dir))
    fit_and_save(warehouse or Warehouse.scratch(spark), matrix, [KNN_MODEL_NAME])
    predictions = predict_by_majority_vote(
        NeighborIndex(matrix).exact([matrix.split.holdout])
    )
    return predictions.select(
        "source_row_id", "label", "score", "predicted_class", "farthest_distance"
    )


def approx_nearest_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find seven approximate nearest training neighbors per test transaction, with a recall of at least 90%."""
    neighbors = NeighborIndex(fraud_matrix(feature_rows(spark, data_dir))).approximate()
    return neighbors.select(
        "source_row_id", "place", "neighbor_row_id", "neighbor_label", "distance"
    )


def decision_tree_classifier(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Fit a fraud classification tree of depth five using Gini impurity and return its nodes."""
    return _tree_nodes_to_frame(
        spark, _train(spark, data_dir, warehouse, "decision_tree_classifier")[0]
    )


def approx_decision_tree(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Fit a fraud classification tree with sampled thresholds and return its nodes.

    Each split is guaranteed to achieve at least 90% of the exact gain.
    """
    estimator = DecisionTree(classifies=True, threshold_sample=THRESHOLD_SAMPLE_SIZE)
    return _tree_nodes_to_frame(
        spark, _train(spark, data_dir, warehouse, "approx_decision_tree", estimator)[0]
    )


def decision_tree_regressor(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Fit a regression tree of depth five on the log amount and return its nodes."""
    return _tree_nodes_to_frame(
        spark, _train(spark, data_dir, warehouse, "decision_tree_regressor")[0]
    )


def random_forest_classifier(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Score the test transactions for fraud with a random forest of 15 trees."""
    _, scores = _train(spark, data_dir, warehouse, "random_forest_classifier")
    return scores.select("source_row_id", "label", "score", "predicted_class")


def random_forest_regressor(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Predict the log amount of each test transaction with a random forest of 12 trees."""
    return _select_regression_predictions(
        _train(spark, data_dir, warehouse, "random_forest_regressor")[1]
    )


def adaboost_classifier(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Fit an AdaBoost fraud classifier and return its 20 stumps in order, with their errors and weights."""
    model, _ = _train(spark, data_dir, warehouse, "adaboost_classifier")
    rows = [
        (number, model.features[stump.feature], *stump[1:])
        for number, stump in enumerate(model.stumps, start=1)
    ]
    schema = "round_no int, feature_name string, threshold double, polarity int, weighted_error double, alpha double"
    return create_local_frame(spark, rows, schema)


def gradient_boosting_regressor(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Predict the log amount of each test transaction with 20 gradient-boosted trees of depth two."""
    return _select_regression_predictions(
        _train(spark, data_dir, warehouse, "gradient_boosting_regressor")[1]
    )


@scratch_scope()
def feature_importance_top15(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 15 most important features for each of the decision tree and random forest classifiers."""
    estimators = {
        name: build_estimators()[name]
        for name in ("decision_tree_classifier", "random_forest_classifier")
    }
    (fitted,) = fit_models(fraud_matrix(feature_rows(spark, data_dir)), estimators)
    rows = [
        (name, rank, *feature)
        for name, model in fitted.items()
        for rank, feature in enumerate(top_features(model.importances()), start=1)
    ]
    return create_local_frame(
        spark,
        rows,
        "model_name string, place int, feature_name string, importance double",
    )
