"""Primary key validation and upserts, since Parquet does not enforce key constraints."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import desc, desc_nulls_last, lit, max_by, row_number, struct

from txn_analytics.operators.joins import look_up
from txn_analytics.runtime import materialize


def check_constraints(
    frame: DataFrame, key: str, required_columns: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``frame`` into valid rows and rejected rows, adding a ``reason`` column to the latter.

    A row is rejected if its key or a required column is null. Among the remaining rows, all rows with a
    duplicate key are rejected, since there is no way to tell which one is correct.
    """
    null_cases = " ".join(
        f"when {column} is null then 'missing_{column}'"
        for column in (key, *required_columns)
    )
    checked = frame.selectExpr("*", f"case {null_cases} end as reason")
    complete = checked.filter("reason is null").drop("reason")
    duplicate_keys = materialize(
        complete.groupBy(key).count().filter("count > 1").select(key)
    )
    join_duplicates = partial(
        look_up,
        complete,
        duplicate_keys,
        key,
        spread_by="*",
        lookup_rows=duplicate_keys.count(),
    )
    duplicates = join_duplicates(how="left_semi").withColumn(
        "reason", lit("repeated_key")
    )
    return join_duplicates(how="left_anti"), checked.filter(
        "reason is not null"
    ).unionByName(duplicates)


def get_latest_versions(versions: DataFrame) -> DataFrame:
    """Return the latest version of each transaction by ``ingested_at``, then ``update_id`` (null for originals).

    Spark also applies the rank limit before the shuffle, so a hot key shuffles only one row per task.
    """
    newest_first = Window.partitionBy("source_row_id").orderBy(
        desc("ingested_at"), desc_nulls_last("update_id")
    )
    return (
        versions.withColumn("_rank", row_number().over(newest_first))
        .filter("_rank = 1")
        .drop("_rank")
    )


def merge_versions(stored: DataFrame, changes: DataFrame) -> DataFrame:
    """Upsert ``changes`` into ``stored``, keeping the latest version of each transaction.

    Versions are compared on ids and timestamps only, so the wide stored rows are read once and only filtered.
    """
    version_columns = ["source_row_id", "ingested_at", "update_id"]
    matched = stored.select(*version_columns).join(
        changes.select("source_row_id").distinct(), "source_row_id", "left_semi"
    )
    candidates = matched.unionByName(
        changes.withColumn("_is_change", lit(True)), allowMissingColumns=True
    )
    latest_changes = (
        get_latest_versions(candidates).filter("_is_change").select(*stored.columns)
    )
    return overwrite_by_key(stored, latest_changes, ["source_row_id"])


def overwrite_by_key(
    stored: DataFrame, changes: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Upsert ``changes`` into ``stored``: replace rows that match on ``keys`` and insert the rest."""
    return stored.join(changes.select(*keys), list(keys), "left_anti").unionByName(
        changes
    )


def apply_last_amendments(stored: DataFrame, amendments: DataFrame) -> DataFrame:
    """Upsert the most recently written amendment of each transaction into ``stored``."""
    latest = max_by(struct(*stored.columns), "amended_in").alias("last")
    return overwrite_by_key(
        stored,
        amendments.groupBy("source_row_id").agg(latest).select("last.*"),
        ["source_row_id"],
    )
