"""Check single-model queries on the sample tables against reference implementations run on SQL-built matrices."""

from typing import NamedTuple

import numpy as np
import pytest

from tests import brute_force
from tests.comparison import run_sql, to_pandas
from txn_analytics.queries import datasets, models
from txn_analytics.schemas import CLASSIFICATION_FEATURES, REGRESSION_FEATURES


class DataSplit(NamedTuple):
    x: np.ndarray
    y: np.ndarray
    ids: np.ndarray


def parts(sql, data_dir, features, target) -> list[DataSplit]:
    matrix = to_pandas(run_sql(sql, data_dir), "row_no")
    train = matrix[matrix.split == "train"]
    test = matrix[matrix.split == "test"].sort_values("source_row_id")
    columns = list(features), target, "source_row_id"
    return [
        DataSplit(*(pdf[names].to_numpy() for names in columns))
        for pdf in (train, test)
    ]


@pytest.fixture(scope="module")
def fraud(sample_dir):
    return parts(
        datasets.CLASSIFICATION_MATRIX_SQL, sample_dir, CLASSIFICATION_FEATURES, "label"
    )


@pytest.fixture(scope="module")
def amounts(sample_dir):
    return parts(
        datasets.REGRESSION_MATRIX_SQL, sample_dir, REGRESSION_FEATURES, "log_amount"
    )


@pytest.fixture(scope="module")
def fraud_tree(fraud):
    return brute_force.fit_tree(fraud[0].x, fraud[0].y, gini=True)


@pytest.fixture(scope="module")
def amount_tree(amounts):
    return brute_force.fit_tree(amounts[0].x, amounts[0].y, gini=False)


@pytest.fixture(scope="module")
def true_neighbors(fraud):
    return brute_force.neighbors(fraud[0].x, fraud[0].ids, fraud[1].x)


def extract_weights(result_df, features) -> np.ndarray:
    return to_pandas(result_df).set_index("term").weight[[*features, "bias"]].to_numpy()


def assert_nodes(result_df, expected, features):
    actual = to_pandas(result_df, "node_no")
    actual["feature"] = actual.feature_name.map(features.index, na_action="ignore")
    assert actual.node_no.tolist() == sorted(expected)
    expected_values = np.array(
        [expected[node_no] for node_no in sorted(expected)], float
    )
    actual_values = actual[
        ["node_value", "row_count", "feature", "threshold", "gain"]
    ].to_numpy(float)
    np.testing.assert_allclose(actual_values, expected_values, rtol=1e-9, atol=1e-11)


def test_linear_regression(spark, sample_dir, amounts):
    actual = extract_weights(
        models.linear_regression(spark, sample_dir), REGRESSION_FEATURES
    )
    assert actual == pytest.approx(
        brute_force.fit_least_squares(*amounts[0][:2]), abs=1e-10
    )


@pytest.mark.parametrize(
    ("query", "stepwise"),
    [
        (models.logistic_regression, brute_force.logistic),
        (models.linear_svm, brute_force.hinge),
    ],
)
def test_linear_classifiers(spark, sample_dir, fraud, query, stepwise):
    actual = extract_weights(query(spark, sample_dir), CLASSIFICATION_FEATURES)
    assert actual == pytest.approx(stepwise(*fraud[0][:2]), abs=1e-10)


def test_converged_logistic_regression_has_near_zero_gradient(spark, sample_dir, fraud):
    x, y, _ = fraud[0]
    weights = extract_weights(
        models.logistic_regression_converged(spark, sample_dir), CLASSIFICATION_FEATURES
    )
    weighted_residuals = (
        (1 + np.tanh((x @ weights[:-1] + weights[-1]) / 2)) / 2 - y
    ) * (1 + 34 * y)
    assert np.abs(weighted_residuals @ x / len(y) + 0.0005 * weights[:-1]).max() < 5e-4


def test_converged_svm_is_within_one_percent_of_dual_bound(spark, sample_dir, fraud):
    x, y, _ = fraud[0]
    result_df = models.linear_svm_converged(spark, sample_dir)
    signs = 2 * y - 1
    costs = (1 + 34 * y) / len(y)
    *weights, bias = extract_weights(result_df, CLASSIFICATION_FEATURES)
    margin_violations = 1 - signs * (x @ weights + bias)
    objective = (
        costs @ np.maximum(margin_violations, 0) + 0.005 * np.square(weights).sum()
    )
    assert result_df.first().objective == pytest.approx(objective)

    # By weak duality, any multipliers in [0, cost] with equal sums per class give a lower bound on the objective.
    multipliers = costs * (1 + np.tanh(margin_violations / 0.01)) / 2
    class_sums = np.bincount(y, multipliers)
    multipliers *= (class_sums.min() / class_sums)[y]
    lower_bound = multipliers.sum() - np.square(multipliers * signs @ x).sum() / 0.02
    assert objective <= max(1.01 * lower_bound, lower_bound + 0.001)


def test_exact_neighbors(spark, sample_dir, fraud, true_neighbors):
    actual, (indices, distances) = (
        to_pandas(models.knn_classifier(spark, sample_dir), "source_row_id"),
        true_neighbors,
    )
    scores = fraud[0].y[indices].mean(axis=1)
    expected = fraud[1].ids, fraud[1].y, scores, scores >= 0.5, distances[:, -1]
    np.testing.assert_allclose(actual, np.column_stack(expected))


def test_approximate_neighbors(spark, sample_dir, fraud, true_neighbors):
    actual = to_pandas(
        models.approx_nearest_neighbors(spark, sample_dir), "source_row_id", "place"
    )
    assert actual.source_row_id.tolist() == fraud[1].ids.repeat(7).tolist()
    assert (actual.distance <= true_neighbors[1][:, -1].repeat(7) + 1e-9).mean() >= 0.9


def test_decision_trees(spark, sample_dir, fraud_tree, amount_tree):
    assert_nodes(
        models.decision_tree_classifier(spark, sample_dir),
        fraud_tree,
        CLASSIFICATION_FEATURES,
    )
    assert_nodes(
        models.decision_tree_regressor(spark, sample_dir),
        amount_tree,
        REGRESSION_FEATURES,
    )


def test_approximate_tree_splits_reach_90_percent_of_best_gain(
    spark, sample_dir, fraud
):
    (x, y, _), indices_by_node = fraud[0], {1: np.arange(len(fraud[0].y))}
    for node_no, feature_name, threshold, gain, row_count, _ in sorted(
        models.approx_decision_tree(spark, sample_dir).collect()
    ):
        indices = indices_by_node[node_no]
        assert row_count == len(indices)
        if node_no < 32 and row_count >= 20:
            assert (gain or 0) >= 0.9 * max(
                brute_force.candidate_splits(x[indices], y[indices], gini=True),
                default=[0],
            )[0] - 1e-5
        if feature_name:
            left_mask = (
                x[indices, CLASSIFICATION_FEATURES.index(feature_name)]
                <= threshold + 1e-9
            )
            indices_by_node |= {
                2 * node_no: indices[left_mask],
                2 * node_no + 1: indices[~left_mask],
            }


def test_random_forest_classifier_holdout_auc_is_comparable_to_single_tree(
    spark, sample_dir, fraud, fraud_tree
):
    actual = to_pandas(
        models.random_forest_classifier(spark, sample_dir), "source_row_id"
    )
    test = fraud[1]
    assert actual.source_row_id.tolist() == test.ids.tolist()
    tree_auc = brute_force.roc_auc(test.y, brute_force.leaf_values(fraud_tree, test.x))
    assert brute_force.roc_auc(test.y, actual.score.to_numpy()) >= tree_auc - 0.1


def test_random_forest_regressor_holdout_r2_is_comparable_to_single_tree(
    spark, sample_dir, amounts, amount_tree
):
    actual = to_pandas(
        models.random_forest_regressor(spark, sample_dir), "source_row_id"
    )
    test = amounts[1]
    tree_r2 = brute_force.r2(test.y, brute_force.leaf_values(amount_tree, test.x))
    assert brute_force.r2(test.y, actual.prediction.to_numpy()) >= tree_r2 - 0.1


def test_adaboost(spark, sample_dir, fraud):
    actual = to_pandas(
        models.adaboost_classifier(spark, sample_dir), "round_no"
    ).set_index("round_no")
    actual["feature_name"] = actual.feature_name.map(CLASSIFICATION_FEATURES.index)
    np.testing.assert_allclose(
        actual, brute_force.stumps(*fraud[0][:2]), rtol=1e-9, atol=1e-11
    )


def test_gradient_boosting(spark, sample_dir, amounts):
    actual = to_pandas(
        models.gradient_boosting_regressor(spark, sample_dir), "source_row_id"
    )
    expected = brute_force.boosted_predictions(*amounts[0][:2], amounts[1].x)
    np.testing.assert_allclose(actual.prediction, expected, rtol=1e-10)


def test_top_feature_importances(spark, sample_dir, fraud_tree):
    actual = to_pandas(
        models.feature_importance_top15(spark, sample_dir), "model_name", "place"
    )
    split_nodes = [node for node in fraud_tree.values() if node[2] is not None]
    gains = np.bincount(
        [node[2] for node in split_nodes],
        [node[4] for node in split_nodes],
        len(CLASSIFICATION_FEATURES),
    )
    ranking = np.argsort(-gains.round(13), kind="stable")[:15]
    assert actual.place.tolist() == [*range(1, 16)] * 2
    assert actual.feature_name[:15].tolist() == [
        CLASSIFICATION_FEATURES[feature] for feature in ranking
    ]
    np.testing.assert_allclose(actual.importance[:15], gains[ranking] / gains.sum())
    assert (
        actual.importance[15:].is_monotonic_decreasing
        and actual.feature_name[15:].is_unique
    )
