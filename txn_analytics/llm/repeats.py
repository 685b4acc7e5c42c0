"""Sequence numbers for duplicate rows, which share an id and text and so cannot be distinguished by hashing."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, monotonically_increasing_id, struct

from txn_analytics.operators.ordering import add_running_totals
from txn_analytics.runtime import materialize


def number_duplicates(df: DataFrame, group_key: Column) -> DataFrame:
    """Add ``repeat_no``, a consecutive zero-based row number within each ``group_key``, or 0 if the key is null.

    Only rows with a non-null key are shuffled, and large groups are split across tasks. Rows are ordered by a hash
    of all their columns, so the result does not depend on the partitioning.
    """
    keyed = df.select(struct("*").alias("row"), group_key.alias("group"))
    duplicates = materialize(
        keyed.filter("group is not null").withColumn(
            "arrival", monotonically_increasing_id()
        )
    )
    order = expr("struct(xxhash64(string(row)), arrival)")
    numbered = add_running_totals(
        duplicates, ["group"], order, {"rows": "1"}
    ).selectExpr("row", "running_rows - 1")
    ungrouped = keyed.filter("group is null").selectExpr("row", "0L as repeat_no")
    return ungrouped.union(numbered).select("row.*", "repeat_no")
