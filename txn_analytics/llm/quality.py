"""Document quality classifier using pooled word vectors, a two-layer MLP and temperature scaling."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col

from txn_analytics.llm.learning import (
    MlpClassifier,
    bounded_sample,
    fit_mlp,
    fit_temperature,
    softmax,
)
from txn_analytics.llm.texts import matrix_to_list_array, make_text_udf
from txn_analytics.llm.word_vectors import WordVectors, fit_word_vectors
from txn_analytics.runtime import materialize

_CALIBRATION_STRIDE = 5


@dataclass(frozen=True)
class QualityModel:
    """A fitted quality classifier. ``network`` is None if there were no training examples."""

    vectors: WordVectors
    network: MlpClassifier | None = None
    temperature: float = 1.0

    def score(self, text: Column | str = "text") -> Column:
        """Return the probability that a document is high quality, based only on its text.

        Null, empty or blank text scores 0, and long text is pooled without truncation. A model without a network
        returns 0.5 for any text that contains words.
        """
        return make_text_udf(self._scores, "double")(text)

    def keep_good(self, docs: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Filter to rows that score at least ``threshold``, preserving all columns and duplicates."""
        return docs.filter(self.score() >= threshold)

    def _scores(self, texts: pa.LargeBinaryArray) -> pa.Array:
        pooled = self.vectors.pool(texts)
        probabilities = (
            softmax(self.network.logits(pooled) / self.temperature)[:, 1]
            if self.network
            else 0.5
        )
        return pa.array(np.where(pooled.any(axis=1), probabilities, 0.0))


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 20_000,
    units: int = 32,
    seed: int = 42,
) -> QualityModel:
    """Fit word vectors on all ``docs`` and train the classifier on at most ``max_examples`` labeled documents.

    ``labels`` has columns doc_id and quality. Every fifth example of each class is held out to fit the temperature.
    Labels are ignored if they are not 0 or 1, have a null id, or have no matching non-blank text. Duplicate labels
    count once and conflicting labels are both kept. If several texts share an id, one is chosen deterministically.
    Empty input gives a model without a network. Other columns are ignored, regardless of name.
    """
    vectors = fit_word_vectors(docs, seed=seed)
    valid_labels = (
        labels.filter("quality in (0, 1)")
        .selectExpr("doc_id", "int(quality) as quality")
        .distinct()
    )
    matched_labels = materialize(
        valid_labels.join(docs.select("doc_id").distinct(), "doc_id")
    )
    pool_udf = make_text_udf(
        lambda texts: matrix_to_list_array(vectors.pool(texts)), "array<double>"
    )
    examples = (
        docs.select("doc_id", "text")
        .join(broadcast(bounded_sample(matched_labels, max_examples, seed)), "doc_id")
        .filter(col("text").rlike(r"\S"))
        .select("quality", "draw", pool_udf("text").alias("pooled"))
        .groupBy("quality", "draw")
        .agg(F.min("pooled").alias("pooled"))
        .toArrow()
        .sort_by([("quality", "ascending"), ("draw", "ascending")])
    )
    if not examples.num_rows:
        return QualityModel(vectors)
    pooled = np.stack(examples["pooled"].to_numpy())
    classes = examples["quality"].to_numpy()
    rank_in_class = np.arange(1, len(classes) + 1) - np.searchsorted(classes, classes)
    is_holdout = rank_in_class % _CALIBRATION_STRIDE == 0
    network = fit_mlp(pooled[~is_holdout], np.eye(2)[classes[~is_holdout]], units, seed)
    return QualityModel(
        vectors,
        network,
        fit_temperature(network.logits(pooled[is_holdout]), classes[is_holdout]),
    )
