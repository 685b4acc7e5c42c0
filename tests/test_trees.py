import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests import brute_force
from tests.builders import make_edge_case_examples, make_model_matrix
from tests.comparison import to_pandas
from txn_analytics.models.adaboost import AdaBoost
from txn_analytics.models.growing import (
    SplitCandidates,
    TreeGrower,
    TreeParams,
    TreeState,
)
from txn_analytics.models.matrix import TrainingSet
from txn_analytics.models.scoring import Node, TreeEnsemble, score_rows, top_features
from txn_analytics.models.trees import (
    THRESHOLD_SAMPLE_SIZE,
    DecisionTree,
    GradientBoosting,
    RandomForest,
)
from txn_analytics.operators import blocks, quantiles
from txn_analytics.runtime import materialize

X, LABELS, TARGETS = make_edge_case_examples(1500)
TRAIN_ROWS = 1200


@pytest.fixture(scope="module")
def matrices(spark):
    return {
        True: make_model_matrix(spark, X, LABELS),
        False: make_model_matrix(spark, X, TARGETS, "log_amount"),
    }


def assert_same_tree(actual, expected):
    assert actual.keys() == expected.keys()
    for node_id, node in expected.items():
        np.testing.assert_allclose(
            np.array(actual[node_id], float),
            np.array(node, float),
            rtol=1e-9,
            atol=1e-11,
        )


def held_out_scores(matrix, model):
    return to_pandas(
        score_rows(matrix.split.test, {"model": model}, ["row_no"]), "row_no"
    )


@pytest.mark.parametrize("classifies", [True, False])
def test_decision_trees_match_brute_force_for_all_folds(matrices, classifies):
    y = LABELS if classifies else TARGETS
    sizes = [1, 19, 150, 500, TRAIN_ROWS]
    with matrices[classifies].examples() as examples:
        models = DecisionTree(classifies).fit(examples, sizes)
    for size, model in zip(sizes, models):
        assert_same_tree(
            model.trees[0], brute_force.fit_tree(X[:size], y[:size], classifies)
        )
    expected = brute_force.leaf_values(
        brute_force.fit_tree(X[:TRAIN_ROWS], y[:TRAIN_ROWS], classifies), X[TRAIN_ROWS:]
    )
    assert held_out_scores(
        matrices[classifies], models[-1]
    ).score.tolist() == pytest.approx(expected)


def test_multi_pass_split_search_matches_brute_force(matrices, monkeypatch):
    monkeypatch.setattr(quantiles, "EXACT_CELLS", 150)
    monkeypatch.setattr(quantiles, "MOST_CELLS", 100)
    monkeypatch.setattr(blocks, "FAN_IN", 2)
    with matrices[False].examples() as examples:
        (model,) = DecisionTree(classifies=False, max_depth=2).fit(
            examples, [TRAIN_ROWS]
        )
    assert_same_tree(
        model.trees[0],
        brute_force.fit_tree(X[:TRAIN_ROWS], TARGETS[:TRAIN_ROWS], gini=False, depth=2),
    )


def test_near_constant_targets_are_not_split(spark):
    with make_model_matrix(
        spark, X, 1000 + 1e-3 * LABELS, "log_amount"
    ).examples() as examples:
        (model,) = DecisionTree(classifies=False).fit(examples, [TRAIN_ROWS])
    assert list(model.trees[0]) == [1]
    assert set(model.importances().values()) == {0.0}


def test_bootstrap_tree_matches_brute_force_on_same_sample(matrices):
    tree_state = TreeState(TRAIN_ROWS, seed=123456789)
    rows = tree_state.own_rows(np.arange(len(X), dtype=float))
    assert len(rows) == pytest.approx(TRAIN_ROWS, rel=0.1) and rows.max() < TRAIN_ROWS
    assert len(set(rows)) == pytest.approx(0.632 * TRAIN_ROWS, rel=0.1)
    with matrices[True].examples() as examples:
        (tree,) = TreeGrower(
            examples, TreeParams(gini=True, max_depth=4, min_rows=20)
        ).grow([tree_state])
    assert_same_tree(
        tree, brute_force.fit_tree(X[rows], LABELS[rows], gini=True, depth=4)
    )


def test_random_forest_is_deterministic_diverse_and_accurate_on_test_set(matrices):
    forest = RandomForest(classifies=True, trees=15, max_depth=6, min_rows=20)
    with matrices[True].examples() as examples:
        (model,), (_, refit_model) = forest.fit(examples, [TRAIN_ROWS]), forest.fit(
            examples, [1, TRAIN_ROWS]
        )
    assert model == refit_model
    assert len({tree[1].feature for tree in model.trees}) > 2
    assert sum(model.importances().values()) == pytest.approx(1)
    scored = held_out_scores(matrices[True], model)
    assert scored.score.between(0, 1).all()
    assert (scored.predicted_class == (scored.score >= 0.5)).all()
    assert brute_force.roc_auc(LABELS[TRAIN_ROWS:], scored.score.to_numpy()) > 0.93


def test_sampled_thresholds_give_exact_node_stats_and_near_optimal_gains(matrices):
    with matrices[True].examples() as examples:
        (model,) = DecisionTree(classifies=True, threshold_sample=600).fit(
            examples, [TRAIN_ROWS]
        )
    rows_by_node = {1: np.arange(TRAIN_ROWS)}
    for node_id, node in sorted(model.trees[0].items()):
        rows = rows_by_node[node_id]
        assert (node.rows, node.value) == (
            len(rows),
            pytest.approx(LABELS[rows].mean()),
        )
        if node_id < 32 and len(rows) >= 20:
            best_gain = max(
                (
                    gain
                    for gain, _, _ in brute_force.candidate_splits(
                        X[rows], LABELS[rows], gini=True
                    )
                ),
                default=0,
            )
            assert (node.gain or 0) >= 0.9 * best_gain - 1e-5
        if node.feature is not None:
            left_mask = X[rows, node.feature] <= node.threshold + 1e-9
            rows_by_node |= {
                2 * node_id: rows[left_mask],
                2 * node_id + 1: rows[~left_mask],
            }


def test_sampled_thresholds_meet_gain_bound_at_price_spike_in_any_row_order(spark):
    ranks = np.arange(100_000.0)
    is_spike = (ranks >= 9_995) & (ranks <= 10_994)
    x = np.where(is_spike, 9_995, ranks)[:, None]
    y = is_spike.astype(float)
    exact_gain, _, _ = max(brute_force.candidate_splits(x, y, gini=True))
    df = materialize(
        spark.createDataFrame(pa.table({"x": x[:, 0], "label": y, "rank": ranks}))
    )
    for permutation in range(20):
        row_no = f"(rank * {7919 + 10 * permutation} + {permutation}) % {len(ranks)}"
        examples = TrainingSet(blocks.Blocks.of(df, ["x", "label", row_no]), ["x"])
        (model,) = DecisionTree(
            True, max_depth=1, threshold_sample=THRESHOLD_SAMPLE_SIZE
        ).fit(examples, [len(ranks)])
        assert model.trees[0][1].gain >= 0.9 * exact_gain


@given(
    seed=st.integers(0, 10**6), rows=st.integers(30, 300), thresholds=st.integers(1, 40)
)
@settings(max_examples=200, deadline=None, database=None)
def test_gini_ceiling_bounds_exact_gain_for_any_thresholds(seed, rows, thresholds):
    rng = np.random.default_rng(seed)
    x = np.append(np.arange(11.0), rng.integers(0, 25, rows))
    y = (rng.random(len(x)) < rng.random(25)[x.astype(int)] ** 3).astype(float)
    edges = np.sort(rng.uniform(-1, 25, (1, thresholds)))
    left_mask = x <= edges[..., None]
    candidates = SplitCandidates(
        len(x),
        y.sum(),
        False,
        np.array([0]),
        edges,
        left_mask.sum(axis=2),
        left_mask @ y,
    )
    assert (
        candidates.gini_ceiling()
        >= max(brute_force.candidate_splits(x[:, None], y, gini=True))[0] - 1e-12
    )


def test_gradient_boosting_matches_brute_force(matrices):
    with matrices[False].examples() as examples:
        models = GradientBoosting(trees=8).fit(examples, [300, TRAIN_ROWS])
    for size, model in zip([300, TRAIN_ROWS], models):
        expected = brute_force.boosted_predictions(
            X[:size], TARGETS[:size], X[TRAIN_ROWS:], trees=8
        )
        assert held_out_scores(matrices[False], model).score.tolist() == pytest.approx(
            expected, abs=1e-10
        )


def test_adaboost_matches_brute_force(matrices):
    sizes = [1, 400, TRAIN_ROWS]
    with matrices[True].examples() as examples:
        models = AdaBoost().fit(examples, sizes)
    for size, model in zip(sizes, models):
        expected = brute_force.stumps(X[:size], LABELS[:size])
        assert np.array(model.stumps) == pytest.approx(np.array(expected), abs=1e-9)
    margins = brute_force.stump_margins(expected, X[TRAIN_ROWS:])
    scored = held_out_scores(matrices[True], model)
    assert scored.score.tolist() == pytest.approx(1 / (1 + np.exp(-2 * margins)))
    assert scored.predicted_class.tolist() == (margins >= 0).tolist()


def test_importances_are_normalized_unweighted_gains_and_ties_keep_feature_order():
    leaf = Node(0.0, 1)
    tree = {
        1: Node(0.0, 100, 2, 0.0, 0.1),
        2: Node(0.0, 2, 1, 0.0, 0.3),
        3: leaf,
        4: leaf,
        5: leaf,
    }
    importances = TreeEnsemble(
        features=["a", "b", "c", "d"], trees=[tree, {1: leaf}]
    ).importances()
    assert importances == pytest.approx({"a": 0, "b": 0.375, "c": 0.125, "d": 0})
    assert [name for name, _ in top_features(importances, 3)] == ["b", "c", "a"]
    assert top_features({"a": 0.5, "b": 0.5 + 1e-13}) == [("a", 0.5), ("b", 0.5)]
