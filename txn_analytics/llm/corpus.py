"""Readers for the corpus tables, and the holdout split whose labels must not be used for training."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr

from txn_analytics.sources.inputs import input_path


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table (doc_id, text, lang, source, n_chars)."""
    return spark.read.parquet(input_path(data_dir, "documents"))


def read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the labels table (doc_id, quality, toxic), which covers a subset of the documents."""
    return spark.read.parquet(input_path(data_dir, "labels"))


def read_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the embeddings table (vec_id, embedding, label)."""
    return spark.read.parquet(input_path(data_dir, "embeddings"))


def held_out() -> Column:
    """Return a predicate selecting the third of document ids held out for evaluation; false for a null id."""
    return expr("crc32(cast(string(doc_id) as binary)) % 3 <=> 1")
