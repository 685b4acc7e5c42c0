"""Queries that run each operator with production settings on the full tables of a corpus directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, to_json

from txn_analytics.llm.corpus import (
    held_out,
    read_documents,
    read_embeddings,
    read_labels,
)
from txn_analytics.llm.encoding import encode
from txn_analytics.llm.language import LanguageModel, fit_language_model
from txn_analytics.llm.licenses import scan_licenses
from txn_analytics.llm.mixing import MixPlan, cyclic_weights, plan_mix, prose_ratio
from txn_analytics.llm.quality import QualityModel, fit_quality
from txn_analytics.llm.sharding import assign_shards
from txn_analytics.llm.simhash import near_duplicate_groups
from txn_analytics.llm.token_counts import count_tokens
from txn_analytics.llm.vector_search import build_index
from txn_analytics.llm.vocabulary import load_vocabulary
from txn_analytics.runtime import new_scratch_dir

SOURCE_WEIGHTS = (5, 2, 1)
NUM_SHARDS = 40
QUERY_EVERY, NEIGHBORS = 20, 20


def language_model(spark: SparkSession, data_dir: str) -> LanguageModel:
    """Fit the language identification model on a corpus, excluding held-out documents."""
    return fit_language_model(read_documents(spark, data_dir).filter(~held_out()))


def quality_model(spark: SparkSession, data_dir: str) -> QualityModel:
    """Fit the quality model on a corpus, excluding the labels of held-out documents."""
    return fit_quality(
        read_documents(spark, data_dir),
        read_labels(spark, data_dir).filter(~held_out()),
    )


def plan_standard_mix(docs: DataFrame) -> MixPlan:
    """Plan a prose-weighted mix with the corpus's word count, cyclic source weights 5, 2, 1 and up to three epochs."""
    return plan_mix(docs, cyclic_weights(docs, SOURCE_WEIGHTS), quality=prose_ratio())


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the standard mix, with its source's size and target."""
    return plan_standard_mix(read_documents(spark, data_dir)).decisions()


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and log probability, for planning training budgets."""
    return count_tokens(
        read_documents(spark, data_dir).select("doc_id", "text"), load_vocabulary()
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being high quality, flagging documents whose labels were held out."""
    score = quality_model(spark, data_dir).score().alias("score")
    scored = read_documents(spark, data_dir).select(
        "doc_id", held_out().alias("held_out"), score
    )
    return scored.withColumn("predicted", expr("int(score >= 0.5)"))


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the minimum id in its connected component of near duplicates."""
    groups = near_duplicate_groups(read_documents(spark, data_dir))
    return groups.withColumn(
        "fingerprint", expr("lower(lpad(hex(fingerprint), 16, '0'))")
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licenses that each document names or quotes, with the matching blocks as JSON."""
    return scan_licenses(read_documents(spark, data_dir)).withColumn(
        "matches", to_json("matches")
    )


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, flagging documents that were held out from training."""
    prediction = language_model(spark, data_dir).predict()
    return read_documents(spark, data_dir).select(
        "doc_id",
        held_out().alias("held_out"),
        prediction["lang"].alias("lang_pred"),
        prediction["score"].alias("score"),
    )


def shard_assignment(
    spark: SparkSession, data_dir: str, slot_map_dir: str | None = None
) -> DataFrame:
    """Assign each document to one of 40 shards of similar byte size, with its position (``slot``) in that shard.

    The slot map is stored in ``slot_map_dir``, which defaults to a new directory under ``spark.checkpoint.dir``.
    """
    slot_map_dir = slot_map_dir or new_scratch_dir(spark, "slot-map").path
    sharding = assign_shards(read_documents(spark, data_dir), NUM_SHARDS, slot_map_dir)
    return sharding.manifest.selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' as law",
        "shard",
        "position as slot",
        "int(null) as grown_shard",
        "virtual_slot",
        f"{sharding.version} as map_version",
    )


def embedding_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 nearest neighbors of every 20th vector, with the partition and probe counts and measured recall."""
    embeddings = read_embeddings(spark, data_dir)
    index = build_index(embeddings)
    result = index.search(
        embeddings.filter(col("vec_id") % QUERY_EVERY == 0), NEIGHBORS
    )
    metrics = {
        "parts": len(index.sizes),
        "probes": result.probes,
        "measured_recall": result.recall,
    }
    return result.neighbors.withColumns(
        {name: lit(value) for name, value in metrics.items()}
    )


def sentencepiece_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece ids and whether they round-trip to the original text."""
    return encode(
        read_documents(spark, data_dir).select("doc_id", "text"), load_vocabulary()
    )
