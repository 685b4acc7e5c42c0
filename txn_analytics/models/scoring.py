"""Fitted model classes and row scoring, shared by trained models and those loaded from parameter tables."""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, lit

from txn_analytics.functions.scalars import number, sigmoid, standardize
from txn_analytics.functions.vectors import as_array
from txn_analytics.operators.blocks import list_array_to_matrix

# SQL templates that convert a model's margin into its score.
LINK_FUNCTIONS = {
    "identity": "{margin}",
    "log_odds": sigmoid("{margin}"),
    "half_log_odds": sigmoid("2 * {margin}"),
}
# Maximum number of stumps to inline as a SQL expression.
_MAX_SQL_STUMPS = 2000
# Up to this depth, evaluating every split on all rows is cheaper than partitioning the rows at each node.
_SHALLOW_DEPTH = 3


@dataclass(frozen=True, kw_only=True)
class Model:
    """Base class for models that map a row's features to a margin.

    Attributes:
        link: Key in ``LINK_FUNCTIONS`` of the function that converts the margin into the score.
        cutoff: Decision threshold. A classifier predicts fraud at or above this margin. ``None`` for regressors.
    """

    features: Sequence[str]
    link: str = "identity"
    cutoff: float | None = None

    def margin(self) -> Column:
        raise NotImplementedError


@dataclass(frozen=True, kw_only=True)
class LinearModel(Model):
    """A model whose margin is ``bias`` plus the weighted sum of the features.

    Attributes:
        scaling: Mean and standard deviation per term, for a model that reads unstandardized values.
            When set, missing values contribute 0 to the margin.
    """

    weights: Sequence[float]
    bias: float
    scaling: Sequence[Sequence[float]] | None = None

    def margin(self) -> Column:
        feature_exprs = self.features
        if self.scaling is not None:
            feature_exprs = [
                f"coalesce({standardize(name, *stats)}, 0D)"
                for name, stats in zip(feature_exprs, self.scaling)
            ]
        terms = (
            f"{number(weight)} * {expr}"
            for weight, expr in zip(self.weights, feature_exprs)
        )
        return F.expr(" + ".join([number(self.bias), *terms]))

    def terms(self) -> list[tuple[str, float]]:
        return [*zip(self.features, self.weights), ("bias", self.bias)]


class Node(NamedTuple):
    """A tree node. For split nodes, ``feature`` is the feature index and values <= ``threshold`` go left."""

    value: float
    rows: int | None = None
    feature: int | None = None
    threshold: float | None = None
    gain: float | None = None


# Nodes keyed by number: the root is 1 and node n has children 2n and 2n + 1.
Tree = dict[int, Node]


def route(
    tree: Tree, features: np.ndarray, rows: np.ndarray, slack: float
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield the node number and row indices of each leaf that ``rows`` reach. Missing values always go right."""
    stack = [(1, rows)]
    while stack:
        node_no, rows = stack.pop()
        if not len(rows):
            continue
        node = tree[node_no]
        if node.feature is None:
            yield node_no, rows
        else:
            left_mask = features[node.feature].take(rows) <= node.threshold + slack
            stack += [
                (2 * node_no, rows.compress(left_mask)),
                (2 * node_no + 1, rows.compress(~left_mask)),
            ]


def _leaf_values(tree: Tree, features: np.ndarray, slack: float) -> np.ndarray:
    """Return the value of the leaf that each row reaches."""
    if max(tree).bit_length() > _SHALLOW_DEPTH + 1:
        values = np.empty(features.shape[1])
        for leaf_no, rows in route(tree, features, np.arange(len(values)), slack):
            values[rows] = tree[leaf_no].value
        return values
    current_nodes = np.ones(features.shape[1], np.uint8)
    values = np.zeros(max(tree) + 1)
    for node_no, node in sorted(tree.items()):
        if node.feature is None:
            values[node_no] = node.value
        else:
            left_mask = features[node.feature] <= node.threshold + slack
            current_nodes += (current_nodes == node_no) * (
                np.uint8(node_no + 1) - left_mask
            )
    return values.take(current_nodes)


@dataclass(frozen=True, kw_only=True)
class TreeEnsemble(Model):
    """A model whose margin is ``base`` plus ``rate`` times the sum, or the mean, of the trees' leaf values.

    Attributes:
        slack: Tolerance added to every threshold, so that rounding error cannot route equal values differently.
        decimals: If set, the margin is rounded, so that votes which cancel out give exactly 0.
    """

    trees: Sequence[Tree]
    base: float = 0.0
    rate: float = 1.0
    averaged: bool = False
    slack: float = 0.0
    decimals: int | None = None

    def predict(self, features: np.ndarray) -> np.ndarray:
        """Compute margins for a matrix with one row per feature."""
        total = np.zeros(features.shape[1])
        for tree in self.trees:
            total += _leaf_values(tree, features, self.slack)
        return self.base + self.rate * (
            total / max(len(self.trees), 1) if self.averaged else total
        )

    def margin(self) -> Column:
        return self.margin_of(self.leaf_total(), len(self.trees))

    def margin_of(self, leaf_total: Column, trees: int) -> Column:
        """Compute the margin from the sum of the leaf values and the number of trees."""
        margin = self.base + self.rate * (
            leaf_total / max(trees, 1) if self.averaged else leaf_total
        )
        return margin if self.decimals is None else F.round(margin, self.decimals)

    def leaf_total(self) -> Column:
        """Return a column that sums each row's leaf values across all trees."""
        all_stumps = all(
            len(tree) == 3 and tree[1].feature is not None for tree in self.trees
        )
        if all_stumps and len(self.trees) <= _MAX_SQL_STUMPS:
            return F.expr(self._stumps_sql(self.trees))
        return self._forest_total()

    def _stumps_sql(self, stumps: Sequence[Tree]) -> str:
        """Build SQL that sums the decision stumps pairwise, to keep the expression tree shallow."""
        if len(stumps) != 1:
            mid = len(stumps) // 2
            return (
                f"({self._stumps_sql(stumps[:mid])} + {self._stumps_sql(stumps[mid:])})"
                if stumps
                else "0D"
            )
        root, left, right = (stumps[0][node_no] for node_no in (1, 2, 3))
        split_condition = (
            f"{self.features[root.feature]} <= {number(root.threshold + self.slack)}"
        )
        return f"if({split_condition}, {number(left.value)}, {number(right.value)})"

    def _forest_total(self) -> Column:
        """Sum leaf values in a UDF over broadcast trees, since inline SQL would exceed the JVM method size limit."""
        broadcast_trees = SparkSession.active().sparkContext.broadcast(
            [_flatten_tree(tree, self.slack) for tree in self.trees]
        )
        num_features = len(self.features)

        @arrow_udf("double")
        def leaf_total(vectors: pa.Array) -> pa.Array:
            flat_matrix = list_array_to_matrix(vectors, num_features).ravel()
            row_offsets = np.arange(len(vectors)) * num_features
            total = np.zeros(len(vectors))
            for (
                depth,
                features,
                thresholds,
                right_children,
                values,
            ) in broadcast_trees.value:
                node_idx = np.zeros(len(vectors), np.int64)
                for _ in range(depth):
                    node_idx = right_children[node_idx] - (
                        flat_matrix[row_offsets + features[node_idx]]
                        <= thresholds[node_idx]
                    )
                total += values[node_idx]
            return pa.array(total)

        return leaf_total(F.expr(as_array(self.features)))

    def importances(self) -> dict[str, float]:
        """Return feature importances: split gains normalized per tree, then averaged across trees."""
        gains = np.zeros((max(len(self.trees), 1), len(self.features)))
        for tree_gains, tree in zip(gains, self.trees):
            for node in tree.values():
                if node.gain is not None:
                    tree_gains[node.feature] += node.gain
        totals = gains.sum(axis=1, keepdims=True)
        return dict(
            zip(
                self.features,
                (gains / np.where(totals > 0, totals, 1)).mean(axis=0).tolist(),
            )
        )


def _flatten_tree(tree: Tree, slack: float) -> tuple:
    """Return a tree's depth and arrays of its nodes' features, thresholds, right children and values.

    A left child is stored just before its sibling. A leaf is its own right child and has a NaN threshold,
    so traversal stays on it.
    """
    node_nos, nodes = [1], []
    for index, node_no in enumerate(node_nos):
        node = tree[node_no]
        if node.feature is None:
            nodes.append((0, np.nan, index, node.value))
        else:
            node_nos += [2 * node_no, 2 * node_no + 1]
            nodes.append((node.feature, node.threshold + slack, len(node_nos) - 1, 0.0))
    return node_nos[-1].bit_length() - 1, *map(np.array, zip(*nodes))


def top_features(
    importances: Mapping[str, float], limit: int = 15
) -> list[tuple[str, float]]:
    """Return the most important features. Importances within 1e-12 are tied and keep their input order."""
    remaining, ranked = dict(importances), []
    while remaining and len(ranked) < limit:
        max_importance = max(remaining.values())
        name = next(
            name
            for name, importance in remaining.items()
            if importance >= max_importance - 1e-12
        )
        ranked.append(
            (
                name,
                min(remaining.pop(name), ranked[-1][1] if ranked else max_importance),
            )
        )
    return ranked


def score_rows(
    frame: DataFrame, models: Mapping[str, Model], keep_cols: Sequence[str]
) -> DataFrame:
    """Score every row with every model, returning one row per input row and model.

    The output columns are ``model_name``, those in ``keep_cols``, ``margin``, ``score`` and ``predicted_class``.
    All models are evaluated in a single scan, without a join, so this also works on streaming DataFrames.
    """
    if not models:
        null_cols = (
            "double(null) as margin",
            "double(null) as score",
            "int(null) as predicted_class",
        )
        return frame.filter("false").selectExpr(
            "string(null) as model_name", *keep_cols, *null_cols
        )
    margins, stack_args = [], []
    for index, (name, model) in enumerate(models.items()):
        margin = f"margin_{index}"
        score = LINK_FUNCTIONS[model.link].format(margin=margin)
        prediction = f"int({margin} >= {number(model.cutoff)})"
        margins.append(model.margin().alias(margin))
        stack_args += [lit(name), col(margin), F.expr(score), F.expr(prediction)]
    result_cols = ("margin", "score", "predicted_class")
    stacked = F.stack(lit(len(models)), *stack_args).alias("model_name", *result_cols)
    return (
        frame.select(*keep_cols, *margins)
        .select(*keep_cols, stacked)
        .select("model_name", *keep_cols, *result_cols)
    )
