"""Builders for small corpora. All texts, including the low-quality and malformed ones, are synthetic test data."""

import random
from collections.abc import Iterable, Sequence

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from txn_analytics.runtime import create_local_frame

SYLLABLES = {
    "ka": ["ka", "ri", "to", "mi", "su"],
    "öl": ["öl", "ßen", "dür", "äch"],
    "жи": ["жи", "во", "да", "ным"],
}
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "x",
    "Ünï \N{GRINNING FACE} 漢字\x00  ▁K İ",
    "one two",
    "ONE\x0btwo",
]


def prose(words: int, seed: int, lang: str = "ka") -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        + "." * (rng.random() < 0.1)
        for _ in range(words)
    )


def documents(
    spark: SparkSession, rows: Iterable[Sequence], extra_schema: str = ""
) -> DataFrame:
    """Create a multi-partition DataFrame with ``doc_id``, ``text`` and any extra columns."""
    return create_local_frame(
        spark, rows, f"doc_id long, text string {extra_schema}"
    ).repartition(3)


def with_conflicting_columns(docs: DataFrame, *names: str) -> DataFrame:
    """Add the named columns, plus columns that collide with common internal names, all set to 'extra'."""
    conflicting_names = ("row", "key", "count", "draw", "_salt", "odd.name", *names)
    return docs.select("*", *(lit("extra").alias(name) for name in conflicting_names))


def read_sample_table(sample_dir: str, name: str = "documents") -> pd.DataFrame:
    return pd.read_parquet(f"{sample_dir}/{name}.parquet")


def sort_rows(rows: Iterable[Sequence]) -> list[tuple]:
    """Return the rows as tuples in a deterministic, null-safe order."""
    return sorted(map(tuple, rows), key=repr)
