"""Mix sources to target weights using Efraimidis-Spirakis sampling.

Each source first contributes as many full epochs as fit its target. The remainder is filled by weighted sampling
without replacement: documents are ordered by an exponential key divided by their quality and selected until their
cumulative size reaches the remainder. A plan stores only each source's cutoff key, so texts are never sorted.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    count,
    expr,
    greatest,
    least,
    length,
    lit,
    log,
    max_by,
    nanvl,
    regexp_count,
    struct,
    try_divide,
    when,
)

from txn_analytics.llm.learning import uniform
from txn_analytics.llm.repeats import number_duplicates
from txn_analytics.operators.joins import look_up
from txn_analytics.operators.ordering import number_rows, add_running_totals
from txn_analytics.runtime import materialize

_MIN_QUALITY = 1e-12


def word_count() -> Column:
    """Count the words in ``text``, delimited by ASCII whitespace. Null text counts as 0."""
    return coalesce(regexp_count("text", lit(r"[^\x20\x09-\x0D]+")), lit(0)).cast(
        "long"
    )


def prose_ratio() -> Column:
    """Return the fraction of ``text`` that is neither ASCII punctuation nor digits, as a cheap quality weight."""
    return 1 - try_divide(regexp_count("text", lit(r"[!-@\[-`{-~]")), length("text"))


def cyclic_weights(docs: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Return (source, weight) rows, assigning ``weights`` round-robin to sources in code point order, nulls last."""
    sources = number_rows(
        docs.select("source").distinct(), [asc_nulls_last("source")]
    ).frame
    weight_idx = (col("row_no") % len(weights)).cast("int")
    return sources.select(
        "source", lit([float(weight) for weight in weights])[weight_idx].alias("weight")
    )


@dataclass(frozen=True)
class MixPlan:
    """Per-document copy counts for a mix. ``splits_repeats`` is true if a cutoff falls within a group of duplicates."""

    lots: DataFrame
    quotas: DataFrame
    sources: int
    key: Column
    splits_repeats: bool

    def decisions(self) -> DataFrame:
        """Return one row per document: doc_id, size, source_size, target, taken (size * copies), copies, source."""
        taken_expr = "size * copies as taken"
        return self._with_copies(self.lots).selectExpr(
            "doc_id",
            "size",
            "source_size",
            "target",
            taken_expr,
            "copies",
            "origin.source",
        )

    def apply(self, docs: DataFrame) -> DataFrame:
        """Return the mixed corpus, with the planned number of unmodified copies of each document."""
        df = self._with_copies(
            docs.select(
                struct("*").alias("row"), _null_safe_source_key(), self.key.alias("key")
            )
        )
        return df.selectExpr("row", "explode(array_repeat(true, copies))").select(
            "row.*"
        )

    def _with_copies(self, df: DataFrame) -> DataFrame:
        with_quotas = look_up(df, self.quotas, "origin", "key", self.sources)
        is_sampled = "key <= last_key"
        if self.splits_repeats:
            with_quotas = number_duplicates(
                with_quotas,
                expr("if(key = last_key and repeats_taken > 0, origin, null)"),
            )
            is_sampled += " and (repeats_taken is null or repeat_no < repeats_taken)"
        return with_quotas.withColumn(
            "copies", expr(f"epochs + if({is_sampled}, 1, 0)")
        )


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    *,
    size: Column | None = None,
    quality: Column | None = None,
    budget: float | None = None,
    max_epochs: float = 3,
    seed: int = 42,
) -> MixPlan:
    """Allocate ``budget``, by default the total corpus size, across sources according to ``weights`` (source, weight).

    Each target is capped at ``max_epochs`` times the source's size, and the excess is redistributed by weight.
    Documents are never split, so a source can miss its target by up to half a document. ``size`` defaults to the
    word count and ``quality`` to 1.

    A null source is treated as a regular source, and sources without a positive weight contribute nothing. Null or
    empty text has size 0, and long text is not truncated. Documents with null, NaN or non-positive quality are
    sampled last. Rows with the same id (including null) and text share a sampling key, and only as many as fit are
    selected. Empty input gives an empty mix. Other columns are ignored, regardless of name.
    """
    size = greatest((word_count() if size is None else size).cast("long"), lit(0))
    quality = lit(1.0) if quality is None else nanvl(quality.cast("double"), lit(0.0))
    key = -log(uniform(lit(seed), "doc_id", "text")) / greatest(
        quality, lit(_MIN_QUALITY)
    )
    keyed_docs = materialize(
        docs.select(
            "doc_id", _null_safe_source_key(), size.alias("size"), key.alias("key")
        )
    )

    source_sizes = keyed_docs.groupBy("origin").agg(F.sum("size").alias("source_size"))
    valid_weights = (
        weights.filter("weight > 0 and not isnan(weight)")
        .groupBy(_null_safe_source_key())
        .agg(F.max("weight").alias("weight"))
    )
    sources = materialize(
        source_sizes.join(valid_weights, "origin", "left").fillna({"weight": 0})
    )
    num_sources, total_size = sources.agg(count("*"), F.sum("source_size")).first()
    target = _capped_target_size(
        sources, (total_size or 0) if budget is None else budget, max_epochs
    )
    epochs = expr("int(coalesce(floor(try_divide(target, source_size)), 0))")
    targets = sources.select(
        "origin", "source_size", target.alias("target")
    ).withColumn("epochs", epochs)

    key_totals = keyed_docs.groupBy("origin", "key").agg(
        F.sum("size").alias("size"), count("*").alias("repeats")
    )
    running_totals = add_running_totals(
        key_totals, ["origin"], col("key"), {"size": "size"}
    )
    cutoffs = _compute_sampling_cutoffs(
        look_up(running_totals, targets, "origin", "key", num_sources)
    )
    quotas = materialize(targets.join(cutoffs, "origin", "left"))
    return MixPlan(
        keyed_docs,
        quotas,
        num_sources,
        key,
        not quotas.filter("repeats_taken > 0").isEmpty(),
    )


def _compute_sampling_cutoffs(running_totals: DataFrame) -> DataFrame:
    """Return each source's cutoff ``last_key`` and, if only some rows with that key fit, their count ``repeats_taken``.

    A row fits if more than half of its size falls within the target remaining after the full epochs.
    """
    remaining = "target - epochs * source_size - (running_size - size)"
    num_fitting = f"ceil(try_divide(({remaining}) * repeats, size) - 0.5D)"
    return (
        running_totals.filter(f"size / repeats / 2 < {remaining}")
        .selectExpr(
            "origin",
            "key",
            f"if({num_fitting} < repeats, greatest({num_fitting}, 1), null) as repeats_taken",
        )
        .groupBy("origin")
        .agg(
            F.max("key").alias("last_key"),
            max_by("repeats_taken", "key").alias("repeats_taken"),
        )
    )


def _null_safe_source_key() -> Column:
    """Wrap ``source`` in a struct to make it a null-safe join key."""
    return struct("source").alias("origin")


def _capped_target_size(sources: DataFrame, budget: float, max_epochs: float) -> Column:
    """Compute each source's target by water-filling: scale up the weights until the capped targets fill the budget."""
    cap = col("source_size") * float(max_epochs)
    scale = 0.0
    while True:
        allocation = col("weight") * scale
        is_capped = allocation >= cap
        capped_size, uncapped_weight = sources.agg(
            F.sum(when(is_capped, cap)), F.sum(when(~is_capped, col("weight")))
        ).first()
        next_scale = (
            (budget - (capped_size or 0)) / uncapped_weight
            if uncapped_weight
            else scale
        )
        if next_scale <= scale * (1 + 1e-12):
            return least(allocation, cap)
        scale = next_scale
