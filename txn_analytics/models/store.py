"""Save and load fitted models as JSON documents, so that a later job can score new rows with them."""

from collections.abc import Sequence
from dataclasses import asdict, dataclass
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, struct, when

from txn_analytics.models.adaboost import BoostedStumps, Stump
from txn_analytics.models.matrix import ModelMatrix
from txn_analytics.models.neighbors import NeighborIndex, predict_by_majority_vote
from txn_analytics.models.pca import Projection
from txn_analytics.models.scoring import (
    LinearModel,
    Model,
    Node,
    TreeEnsemble,
    score_rows,
)
from txn_analytics.operators.ordering import number_rows
from txn_analytics.operators.scaling import Scaler
from txn_analytics.operators.splits import Split
from txn_analytics.sources.warehouse import Warehouse

_MODEL_TYPES = {
    model_cls.__name__: model_cls
    for model_cls in (LinearModel, TreeEnsemble, BoostedStumps)
}


@dataclass(frozen=True)
class NeighborVote:
    """A k-NN classifier backed by its standardized training rows. Setting ``recall`` makes the search approximate."""

    rows: DataFrame
    train_rows: int
    recall: float | None = None

    def score(self, scaled_df: DataFrame, scaler: Scaler) -> DataFrame:
        """Add ``margin`` and ``score``, both the fraud rate among a row's neighbours, and ``predicted_class``."""
        numbered_df, row_count = number_rows(scaled_df, [])
        numbered_df = numbered_df.withColumn("row_no", col("row_no") + self.train_rows)
        query_df = numbered_df.selectExpr(
            "0L as source_row_id", "row_no", "0 as label", *scaler.features
        )
        split = Split(
            self.rows.select(*query_df.columns).union(query_df),
            self.train_rows + row_count,
            self.train_rows,
        )
        votes_df = predict_by_majority_vote(
            NeighborIndex(ModelMatrix(split, scaler, "label")).search(
                [split.holdout], self.recall
            )
        )
        return numbered_df.join(
            votes_df.selectExpr(
                "row_no", "score as margin", "score", "predicted_class"
            ),
            "row_no",
        )


@dataclass(frozen=True)
class TrainedModel:
    """A model together with the scaler it was trained with."""

    name: str
    scaler: Scaler
    model: Model | NeighborVote

    def score(
        self,
        features_df: DataFrame,
        keep_columns: Sequence[str] = ("source_row_id",),
        threshold: float | None = None,
    ) -> DataFrame:
        """Score rows that have the feature store's columns; see ``score_rows``.

        A ``threshold`` overrides a classifier's default cutoff: scores at or above it are predicted as fraud.
        """
        scaled_df = self.scaler.transform(
            features_df.select(
                struct(*keep_columns).alias("kept"), *self.scaler.features
            )
        )
        if isinstance(self.model, NeighborVote):
            scored_df = self.model.score(scaled_df, self.scaler).withColumn(
                "model_name", lit(self.name)
            )
        else:
            scored_df = score_rows(scaled_df, {self.name: self.model}, ["kept"])
        prediction = col("predicted_class")
        if threshold is not None:
            prediction = when(
                prediction.isNotNull(), (col("score") >= threshold).cast("int")
            )
        return scored_df.select(
            "model_name",
            "kept.*",
            "margin",
            "score",
            prediction.alias("predicted_class"),
        )

    def importances(self) -> dict[str, float]:
        """Return feature importances for a ``TreeEnsemble``, or an empty dict for other models."""
        return self.model.importances() if isinstance(self.model, TreeEnsemble) else {}

    def save(self, warehouse: Warehouse) -> str:
        """Store a new version under the model's name and return its path."""
        model = self.model
        versions = warehouse.model(self.name)
        if isinstance(model, NeighborVote):
            fields = {
                "rows": versions.attach(model.rows),
                "train_rows": model.train_rows,
                "recall": model.recall,
            }
        else:
            fields = asdict(model)
        document = {
            "type": type(model).__name__,
            "scaler": asdict(self.scaler),
            "model": fields,
        }
        return versions.add(document | {"importances": self.importances()})

    @classmethod
    def load(
        cls, warehouse: Warehouse, name: str, version: int | None = None
    ) -> "TrainedModel":
        """Load a model by name, defaulting to its latest version."""
        versions = warehouse.model(name)
        document = versions.read(version)
        scaler = Scaler(**document["scaler"])
        fields = document["model"]
        if "rows" in fields:
            return cls(
                name,
                scaler,
                NeighborVote(**fields | {"rows": versions.attachment(fields["rows"])}),
            )
        if "trees" in fields:
            fields["trees"] = [
                {int(node_id): Node(*node) for node_id, node in tree.items()}
                for tree in fields["trees"]
            ]
        if "stumps" in fields:
            fields["stumps"] = [Stump(*stump) for stump in fields["stumps"]]
        return cls(name, scaler, _MODEL_TYPES[document["type"]](**fields))


def save_scaler(warehouse: Warehouse, matrix: ModelMatrix) -> str:
    return warehouse.model(f"{matrix.target}_scaler").add(asdict(matrix.scaler))


def load_scaler(warehouse: Warehouse, target: str) -> Scaler:
    """Load the scaler of the model matrix for ``target``, either ``label`` or ``log_amount``."""
    return Scaler(**warehouse.model(f"{target}_scaler").read())


def save_projection(warehouse: Warehouse, projection: Projection) -> str:
    return warehouse.model("pca").add(asdict(projection))


def load_projection(warehouse: Warehouse) -> Projection:
    return projection_from_dict(warehouse.model("pca").read())


def projection_from_dict(fields: dict[str, Any]) -> Projection:
    return Projection(**{**fields, "scaler": Scaler(**fields["scaler"])})
