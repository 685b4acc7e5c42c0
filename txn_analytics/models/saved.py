"""Load externally trained models from parameter tables and use them to score raw transactions."""

import math
from collections import defaultdict
from collections.abc import Callable, Collection, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, when

from txn_analytics.functions.scalars import finite_or_null, number
from txn_analytics.models.scoring import (
    LinearModel,
    Model,
    Node,
    Tree,
    TreeEnsemble,
    score_rows,
)
from txn_analytics.runtime import collect_at_most, materialize
from txn_analytics.schemas import V_COLUMNS
from txn_analytics.sources.inputs import read_input

# Columns that a saved model may reference. Any other feature is treated as a missing value.
SUPPORTED_FEATURES = ("amount", *V_COLUMNS)

LINEAR_KINDS = ("logistic", "svm", "linear")
TREE_KINDS = ("forest_classifier", "forest_regressor", "boosted_regressor")
STUMP_KINDS = ("stumps",)
PROBABILITY_KINDS = ("logistic", "forest_classifier", "stumps")
CLASSIFIER_KINDS = (*PROBABILITY_KINDS, "svm")

# Model parameters are sent to every task, so models are applied in groups bounded by these limits.
MAX_MODELS_PER_GROUP = 32
MAX_NODES_PER_GROUP = 1_000_000
MAX_MODELS = 100_000

# The smallest mean vote that rounds to 0.5 at 12 decimal places.
_PROBABILITY_CUTOFF = 0.4999999999995
_SPAN_EPSILON = 1e-9
_LEAF_TOTAL = "leaf_total"


@dataclass(frozen=True)
class SavedModels:
    """A group of saved models evaluated in a single scan. Models and their kinds are keyed by model name.

    Attributes:
        tree_groups: Set for a single model that is too large to broadcast and is therefore built without its trees.
            Loads the trees one group at a time, and their leaf values are summed with one scan per group.
    """

    models: Mapping[str, Model]
    kinds: Mapping[str, str]
    tree_groups: Callable[[], Iterable[TreeEnsemble]] | None = None

    @classmethod
    def of(
        cls, headers: Sequence[Row], weights: Sequence[Row], nodes: Sequence[Row]
    ) -> "SavedModels":
        terms = defaultdict(list)
        trees = defaultdict(lambda: defaultdict(dict))
        for term in sorted(weights, key=lambda term: term.feature_name):
            terms[term.model_name].append(term)
        for node in sorted(nodes, key=lambda node: node.tree_no):
            trees[node.model_name][node.tree_no][node.node_no] = node
        models = {
            header.model_name: (
                _build_linear_model(header, terms[header.model_name])
                if header.kind in LINEAR_KINDS
                else _build_ensemble(header, list(trees[header.model_name].values()))
            )
            for header in sorted(headers)
        }
        return cls(models, {header.model_name: header.kind for header in headers})

    def score(
        self,
        transactions: DataFrame,
        keep_cols: Sequence[str],
        among: DataFrame | None = None,
    ) -> DataFrame:
        """Score every transaction with every model; see ``score_rows``.

        An SVM does not output a probability, so its score is the margin, min-max scaled over the reference
        DataFrame ``among`` (``transactions`` by default). This requires an extra pass.
        """
        if self.tree_groups:
            return self._score_in_parts(
                _select_features(transactions, keep_cols), keep_cols
            )
        scored_df = score_rows(
            _select_features(transactions, keep_cols), self.models, keep_cols
        )
        svm_names = [name for name in self.models if self.kinds[name] == "svm"]
        if not svm_names:
            return scored_df
        margins_df = score_rows(
            _select_features(among or transactions, []),
            {name: self.models[name] for name in svm_names},
            [],
        )
        score = col("score")
        for name, min_margin, max_margin in (
            margins_df.groupBy("model_name")
            .agg(F.min("margin"), F.max("margin"))
            .collect()
        ):
            scaled_margin = expr(
                f"(margin - {number(min_margin)}) / {number(max_margin - min_margin + _SPAN_EPSILON)}"
            )
            score = when(col("model_name") == name, scaled_margin).otherwise(score)
        return scored_df.withColumn("score", score)

    def _score_in_parts(self, df: DataFrame, keep_cols: Sequence[str]) -> DataFrame:
        df = df.withColumn(_LEAF_TOTAL, lit(0.0))
        num_trees = 0
        for group in self.tree_groups():
            num_trees += len(group.trees)
            df = materialize(
                df.withColumn(_LEAF_TOTAL, col(_LEAF_TOTAL) + group.leaf_total())
            )
        ((name, model),) = self.models.items()
        output_model = LinearModel(
            features=[_LEAF_TOTAL],
            weights=[1.0],
            bias=0.0,
            link=model.link,
            cutoff=model.cutoff,
        )
        margins_df = df.withColumn(
            _LEAF_TOTAL, model.margin_of(col(_LEAF_TOTAL), num_trees)
        )
        return score_rows(margins_df, {name: output_model}, keep_cols)


def read_model_groups(
    spark: SparkSession, data_dir: str, kinds: Collection[str]
) -> Iterator[SavedModels]:
    """Yield saved models of the given kinds in at least one group. Groups with too many nodes are split in half."""

    def read_parameters(table: str, headers: Sequence[Row]) -> DataFrame:
        return read_input(spark, data_dir, table).filter(
            col("model_name").isin([row.model_name for row in headers])
        )

    def load_tree_groups(header: Row) -> Iterator[TreeEnsemble]:
        nodes_df = read_parameters("saved_nodes", [header])
        num_groups = nodes_df.count() // MAX_NODES_PER_GROUP + 1
        for group_no in range(num_groups):
            group_nodes = nodes_df.filter(
                f"pmod(xxhash64(tree_no), {num_groups}) = {group_no}"
            ).collect()
            yield SavedModels.of([header], [], group_nodes).models[header.model_name]

    def load_models(headers: Sequence[Row]) -> Iterator[SavedModels]:
        linear_headers = [header for header in headers if header.kind in LINEAR_KINDS]
        tree_headers = [header for header in headers if header.kind not in LINEAR_KINDS]
        is_supported = col("feature_name").isin(*SUPPORTED_FEATURES)
        weights = (
            read_parameters("saved_weights", linear_headers)
            .filter(is_supported)
            .collect()
            if linear_headers
            else []
        )
        nodes = (
            read_parameters("saved_nodes", tree_headers)
            .limit(MAX_NODES_PER_GROUP + 1)
            .collect()
            if tree_headers
            else []
        )
        if len(nodes) <= MAX_NODES_PER_GROUP:
            yield SavedModels.of(headers, weights, nodes)
        elif len(headers) > 1:
            yield from load_models(headers[::2])
            yield from load_models(headers[1::2])
        else:
            yield replace(
                SavedModels.of(headers, [], []),
                tree_groups=partial(load_tree_groups, headers[0]),
            )

    headers_df = read_input(spark, data_dir, "saved_models").filter(
        col("kind").isin(list(kinds))
    )
    all_headers = sorted(
        collect_at_most(headers_df, MAX_MODELS, "the list of saved models")
    )
    for start in range(0, len(all_headers) or 1, MAX_MODELS_PER_GROUP):
        yield from load_models(all_headers[start : start + MAX_MODELS_PER_GROUP])


def _select_features(transactions: DataFrame, keep_cols: Sequence[str]) -> DataFrame:
    non_feature_cols = (name for name in keep_cols if name not in SUPPORTED_FEATURES)
    return transactions.selectExpr(
        *non_feature_cols,
        *(f"{finite_or_null(name)} as {name}" for name in SUPPORTED_FEATURES),
    )


def _build_linear_model(header: Row, terms: Sequence[Row]) -> LinearModel:
    return LinearModel(
        features=[term.feature_name for term in terms],
        weights=[term.weight for term in terms],
        scaling=[(term.feature_mean, term.feature_std) for term in terms],
        bias=header.bias,
        link="log_odds" if header.kind == "logistic" else "identity",
        cutoff=None if header.kind == "linear" else 0.0,
    )


def _build_ensemble(
    header: Row, node_maps: Sequence[Mapping[int, Row]]
) -> TreeEnsemble:
    if header.kind == "stumps":
        stumps = [
            _build_stump(nodes) for nodes in node_maps if _is_split_node(nodes, 1)
        ]
        return TreeEnsemble(
            features=SUPPORTED_FEATURES,
            trees=stumps,
            decimals=12,
            link="half_log_odds",
            cutoff=0.0,
        )
    trees = [_build_tree(nodes) for nodes in node_maps if 1 in nodes]
    if header.kind == "boosted_regressor":
        return TreeEnsemble(
            features=SUPPORTED_FEATURES,
            trees=trees,
            base=header.bias,
            rate=header.learning_rate,
        )
    cutoff = _PROBABILITY_CUTOFF if header.kind == "forest_classifier" else None
    return TreeEnsemble(
        features=SUPPORTED_FEATURES, trees=trees, averaged=True, cutoff=cutoff
    )


def _is_split_node(nodes: Mapping[int, Row], node_no: int) -> bool:
    """Return whether the node has a feature, a threshold and both children. Any other node is a leaf."""
    if not {node_no, 2 * node_no, 2 * node_no + 1} <= nodes.keys():
        return False
    return (
        nodes[node_no].feature_name is not None and nodes[node_no].threshold is not None
    )


def _build_split_node(feature_name: str, threshold: float) -> Node:
    if feature_name in SUPPORTED_FEATURES:
        return Node(
            0.0, feature=SUPPORTED_FEATURES.index(feature_name), threshold=threshold
        )
    return Node(0.0, feature=0, threshold=-math.inf)


def _build_leaf(node: Row) -> Node:
    return Node(node.node_value or 0.0)


def _build_tree(nodes: Mapping[int, Row]) -> Tree:
    return {
        node_no: (
            _build_split_node(node.feature_name, node.threshold)
            if _is_split_node(nodes, node_no)
            else _build_leaf(node)
        )
        for node_no, node in nodes.items()
    }


def _build_stump(nodes: Mapping[int, Row]) -> Tree:
    """Build a decision stump. Unlike a tree, it routes values equal to the threshold to the right child."""
    root = _build_split_node(
        nodes[1].feature_name, math.nextafter(nodes[1].threshold, -math.inf)
    )
    return {1: root, 2: _build_leaf(nodes[2]), 3: _build_leaf(nodes[3])}
