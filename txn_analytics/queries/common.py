"""Input readers shared by most queries, and their DuckDB reference SQL."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from txn_analytics.operators.cleaning import clean, normalize
from txn_analytics.operators.features import derive_features
from txn_analytics.operators.ordering import NumberedFrame
from txn_analytics.runtime import materialize
from txn_analytics.schemas import (
    CLASSIFICATION_FEATURES,
    V_COLUMNS,
    NUMERIC_COLUMNS,
    TRANSACTIONS,
    VALUE_COLUMNS,
)
from txn_analytics.sources.inputs import read_input


def raw_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "raw_transactions")


def read_normalized_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read raw transaction IDs and values, replacing non-finite values with null and a missing class with 0."""
    return normalize(raw_rows(spark, data_dir).selectExpr(*TRANSACTIONS.names))


def feature_rows(
    spark: SparkSession,
    data_dir: str,
    feature_columns: Iterable[str] = CLASSIFICATION_FEATURES,
) -> NumberedFrame:
    """Return the ID, class and ``feature_columns`` of the cleaned transactions, materialized for reuse."""
    features = derive_features(clean(raw_rows(spark, data_dir)))
    return features._replace(
        frame=materialize(
            features.frame.selectExpr(
                "source_row_id", "row_no", "class", *feature_columns
            )
        )
    )


def format_each(template: str, names: Iterable[str], separator: str = ", ") -> str:
    """Format ``template`` with each name as ``{0}`` and join the results with ``separator``."""
    return separator.join(template.format(name) for name in names)


FINITE_OR_NULL_TEMPLATE = "if(isfinite({0}), {0}, null) as {0}"
VALUE_LIST = ", ".join(VALUE_COLUMNS)
MEASURE_LIST = ", ".join(V_COLUMNS)
NULL_COUNT_SQL = format_each("({0} is null)::int", NUMERIC_COLUMNS, " + ")

NORMALIZED_SQL = f"""
select * replace (coalesce(class, 0) as class, {format_each(FINITE_OR_NULL_TEMPLATE, NUMERIC_COLUMNS)}) from raw_transactions
"""

TIME_ORDERED_SQL = f"""
select *, if(row_no < greatest(4 * count(*) over () // 5, 1), 'train', 'test') as split
from (
    select *, row_number() over (order by time_seconds nulls last, source_row_id) - 1 as row_no
    from ({NORMALIZED_SQL})
)
"""


def cleaned_sql(normalized_query: str) -> str:
    """Build SQL that deduplicates ``normalized_query``, imputes medians and clamps negative times and amounts to 0."""
    return f"""
    with kept as (select min(source_row_id) as first_id, {VALUE_LIST} from ({normalized_query}) group by all),
    filled as (
        select row_number() over (order by time_seconds nulls last, first_id) - 1 as source_row_id, class,
               {format_each("coalesce({0}, median({0}) over ()) as {0}", NUMERIC_COLUMNS)}
        from kept
    )
    select source_row_id, {format_each("if({0} < 0, 0, {0}) as {0}", NUMERIC_COLUMNS[:2])}, class, {MEASURE_LIST} from filled
    """


def features_sql(cleaned_query: str) -> str:
    """Build SQL that derives features from the rows of ``cleaned_query``."""
    return f"""
    with series as (
        select *, fmod(time_seconds / 3600, 24) as hour, [{MEASURE_LIST}] as measures, row_number() over along as place
        from ({cleaned_query}) window along as (order by time_seconds, source_row_id)
    )
    select source_row_id, time_seconds, amount, class,
           ln(1 + amount) as log_amount,
           (amount - avg(amount) over ()) / coalesce(nullif(stddev_pop(amount) over (), 0), 1) as amount_zscore,
           least(amount, quantile_cont(amount, 0.995) over ()) as amount_clipped,
           hour as hour_of_day, floor(hour)::int as hour_bucket,
           sin(2 * pi() * hour / 24) as hour_sin, cos(2 * pi() * hour / 24) as hour_cos,
           amount / (avg(amount) over (partition by floor(hour)) + 1e-6) as amount_hour_mean_ratio,
           if(place >= 5, avg(amount) over recent,
              (select avg(amount) from series where place <= 5 having count(*) = 5)) as amount_rolling_mean_50,
           if(place >= 5, stddev_pop(amount) over recent, 0) as amount_rolling_std_50,
           if(place > 1, amount - lag(amount) over recent, 0) as amount_velocity,
           if(place > 1, time_seconds - lag(time_seconds) over recent, 0) as time_delta,
           sqrt(coalesce(list_sum([x * x for x in measures]), 0)) as v_magnitude,
           list_avg([abs(x) for x in measures]) as pca_abs_mean,
           len([x for x in measures if x > 0]) / 28 as pca_positive_share,
           {MEASURE_LIST}
    from series window recent as (order by place rows 49 preceding)
    """


CLEANED_SQL = cleaned_sql(NORMALIZED_SQL)
FEATURES_SQL = features_sql(CLEANED_SQL)


def unpivot_sql(source_query: str, columns: Iterable[str], keys: str = "") -> str:
    """Build SQL that unpivots ``columns`` into (``column_name``, ``x``) rows, with non-finite values as null."""
    names = format_each("'{0}'", columns)
    values = format_each("if(isfinite({0}::double), {0}::double + 0, null)", columns)
    return f"select {keys} unnest([{names}]) as column_name, unnest([{values}]) as x from ({source_query})"
