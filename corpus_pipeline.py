"""Convert a raw corpus to token ids: filter by language and quality, drop near duplicates, mix sources, encode.

Each stage consumes the output of the previous one. The two classifiers are trained on the labelled tables in the
corpus directory, so a document's prediction does not depend on which other documents reach that stage.

All stages process full texts, pass extra columns through, accept nulls in every column, and return empty output for
empty input. Null and empty texts are dropped in the first stage, and duplicate rows in the third.
"""

import argparse
from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession

from txn_analytics.llm.corpus import read_documents
from txn_analytics.llm.encoding import encode
from txn_analytics.llm.queries import language_model, quality_model, plan_standard_mix
from txn_analytics.llm.simhash import drop_near_duplicates
from txn_analytics.llm.vocabulary import load_vocabulary
from txn_analytics.runtime import materialize, scratch_scope, staged
from txn_analytics.session import build_session
from txn_analytics.sources.files import VersionedJsonStore


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that have no letters, or no language with a predicted probability above 0.5."""
    return language_model(spark, sf_dir).keep_identified(docs)


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose predicted probability of being low quality is above 0.5."""
    return quality_model(spark, sf_dir).keep_good(docs)


def keep_one_of_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest id in each near-duplicate cluster (SimHash of four-word shingles, Hamming distance <= 4)."""
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target share of words, emitting one row per sampled copy."""
    return plan_standard_mix(docs).apply(docs)


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text with its SentencePiece ids, and check that they decode to the original text."""
    return encode(docs, load_vocabulary())


PIPELINE_STAGES = [
    ("language_id", keep_known_languages),
    ("quality_classifier", keep_good_quality),
    ("simhash_near_dedup", keep_one_of_near_duplicates),
    ("source_mixing", mix_sources),
    ("sentencepiece_encoding", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in a corpus directory, staging intermediate results as Parquet.

    A stage's input and scratch tables are deleted once its output is written, so at most two results exist at a time.
    """
    *upstream_stages, final_stage = (stage for _, stage in PIPELINE_STAGES)
    docs = read_documents(spark, sf_dir)
    staging_stack = ExitStack()
    for stage in upstream_stages:
        with staging_stack.pop_all(), scratch_scope():
            docs = staging_stack.enter_context(
                staged(stage(spark, docs, sf_dir), spark)
            )
    with staging_stack:
        return materialize(final_stage(spark, docs, sf_dir))


def run_with_checkpoints(spark: SparkSession, sf_dir: str, work_dir: str) -> DataFrame:
    """Like ``run``, but checkpoint every stage in ``work_dir`` and resume after the last completed stage.

    A stage is complete once its versioned JSON checkpoint exists, which records its output table and row count.
    """
    store = VersionedJsonStore(spark, work_dir)
    corpus_dir = sf_dir.rstrip("/")
    checkpoints = [store.read(index + 1) for index in range(store.version())]
    if any(
        (entry["corpus"], entry["stage"]) != (corpus_dir, name)
        for entry, (name, _) in zip(checkpoints, PIPELINE_STAGES)
    ):
        raise ValueError(
            f"{work_dir} holds the work of another corpus or of other stages"
        )
    docs = (
        store.attachment(checkpoints[-1]["table"])
        if checkpoints
        else read_documents(spark, sf_dir)
    )
    for name, stage in PIPELINE_STAGES[len(checkpoints) :]:
        with scratch_scope():
            table = store.attach(stage(spark, docs, sf_dir))
        docs = store.attachment(table)
        store.add(
            {"corpus": corpus_dir, "stage": name, "table": table, "rows": docs.count()}
        )
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description="Turn a raw corpus into token ids.")
    parser.add_argument(
        "corpus", help="a folder with the Parquet tables documents and labels"
    )
    parser.add_argument("output", help="a new folder for the encoded documents")
    parser.add_argument(
        "--work",
        help="a shared folder that keeps every stage's result, so that a rerun resumes",
    )
    args, spark = parser.parse_args(), build_session()
    encoded_df = (
        run_with_checkpoints(spark, args.corpus, args.work)
        if args.work
        else run(spark, args.corpus)
    )
    encoded_df.write.parquet(args.output)


if __name__ == "__main__":
    main()
