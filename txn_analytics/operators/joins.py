"""Lookup joins that handle skewed join keys."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

BROADCAST_ROWS = 100_000
SALT_BUCKETS = 4096


def look_up(
    rows: DataFrame,
    lookup: DataFrame,
    key: str,
    spread_by: str,
    lookup_rows: int | None = None,
    how: str = "inner",
) -> DataFrame:
    """Join ``rows`` to a narrow ``lookup`` that has one row per key; ``how`` must be inner or a left join variant.

    The lookup is broadcast if ``lookup_rows`` shows it is small. Otherwise the join key is salted with a hash of
    the ``spread_by`` columns, and lookup rows are replicated only for the salts that occur. This spreads a hot
    key over thousands of tasks, while a key with one row is still looked up once.
    """
    if lookup_rows is not None and lookup_rows <= BROADCAST_ROWS:
        return rows.join(broadcast(lookup), key, how)
    salted_df = rows.selectExpr(
        "*", f"pmod(hash({spread_by}), {SALT_BUCKETS}) as _salt"
    )
    salted_lookup_df = salted_df.select(key, "_salt").distinct().join(lookup, key)
    return salted_df.join(salted_lookup_df, [key, "_salt"], how).drop("_salt")
