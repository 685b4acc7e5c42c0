"""Data profiling queries: duplicates, missing values, distributions and covariances."""

from pyspark.sql import DataFrame, SparkSession

from txn_analytics.operators.cleaning import (
    clean,
    clean_amounts,
    nullify_non_finite,
    normalize,
)
from txn_analytics.operators.covariance import covariance_table
from txn_analytics.operators.features import derive_features
from txn_analytics.operators.profiling import (
    find_amounts_above_cap,
    compute_capped_amount_histogram,
    estimate_distinct_counts,
    compute_exact_quantiles,
    impute_approx_medians,
    profile_by_class,
    profile_columns,
    compute_approx_quantiles,
)
from txn_analytics.operators.quality import copy_groups, quality_by_source
from txn_analytics.queries.common import (
    CLEANED_SQL,
    FEATURES_SQL,
    NULL_COUNT_SQL,
    NORMALIZED_SQL,
    VALUE_LIST,
    unpivot_sql,
    read_normalized_rows,
    raw_rows,
)
from txn_analytics.schemas import (
    CLASSIFICATION_FEATURES,
    V_COLUMNS,
    NUMERIC_COLUMNS,
    VALUE_COLUMNS,
)
from txn_analytics.sources.warehouse import Warehouse

_COVARIANCE_COLUMNS = ("amount", *V_COLUMNS)


def duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the groups of duplicate transactions, keyed by the row ID that deduplication keeps."""
    return copy_groups(normalize(raw_rows(spark, data_dir)))


DUPLICATE_GROUPS_SQL = f"""
select min(source_row_id) as kept_row_id, max(source_row_id) as last_row_id, count(*) - 1 as removed_rows,
       count(distinct source_name) as source_count
from ({NORMALIZED_SQL}) group by {VALUE_LIST} having count(*) > 1
"""


def source_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute data quality metrics per source to show where duplicates and missing values come from."""
    return quality_by_source(normalize(raw_rows(spark, data_dir)))


SOURCE_QUALITY_SQL = f"""
select source_name, count(*) as raw_rows, count(*) filter (removed) as duplicate_rows_removed,
       count(*) filter (not removed) as cleaned_rows, sum({NULL_COUNT_SQL})::bigint as missing_value_count,
       avg(class) filter (not removed) as fraud_rate
from (select *, source_row_id > min(source_row_id) over (partition by {VALUE_LIST}) as removed from ({NORMALIZED_SQL}))
group by source_name
"""


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each numeric raw column: missing count, exact distinct count, range, mean and standard deviation."""
    return profile_columns(raw_rows(spark, data_dir), VALUE_COLUMNS)


COLUMN_PROFILE_SQL = f"""
select column_name, count(*) - count(x) as missing_count, count(x) as value_count, count(distinct x) as distinct_count,
       min(x) as min_value, max(x) as max_value, avg(x) as mean_value, stddev_pop(x) as std_value
from ({unpivot_sql("from raw_transactions", VALUE_COLUMNS)}) group by column_name
"""


def column_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact medians and tail quantiles of the time, amount and V columns."""
    return compute_exact_quantiles(raw_rows(spark, data_dir), NUMERIC_COLUMNS)


COLUMN_QUANTILES_SQL = f"""
select column_name, unnest([100, 500, 900, 995]) as per_mille, count(x) as value_count,
       unnest(quantile_cont(x, [0.1, 0.5, 0.9, 0.995])) as quantile_value
from ({unpivot_sql("from raw_transactions", NUMERIC_COLUMNS)}) group by column_name
"""


def amount_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw transactions whose amount exceeds the amount cap (the 0.995 quantile)."""
    return find_amounts_above_cap(read_normalized_rows(spark, data_dir))


AMOUNT_OUTLIERS_SQL = f"""
select source_row_id, amount, class, quantile_cont(amount, 0.995) over () as amount_cap,
       (amount - avg(amount) over ()) / stddev_pop(amount) over () as amount_zscore
from ({NORMALIZED_SQL}) qualify amount > amount_cap
"""


def amount_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute histograms of the capped amounts before and after cleaning, using the same 80 bins."""
    raw = raw_rows(spark, data_dir)
    return compute_capped_amount_histogram({"raw": raw, "cleaned": clean_amounts(raw)})


AMOUNT_HISTOGRAM_SQL = f"""
with capped as (
    select stage, least(amount, quantile_cont(amount, 0.995) over (partition by stage)) as x
    from (select 'raw' as stage, amount from ({NORMALIZED_SQL}) union all select 'cleaned', amount from ({CLEANED_SQL}))
    where amount is not null
),
binned as (
    select stage, if(hi = lo, 0, least(floor(80 * (x - lo) / (hi - lo)), 79))::int as bin_no, x
    from (select *, min(x) over () as lo, max(x) over () as hi from capped)
),
bins as (
    select *, unnest(range(80))::int as bin_no
    from (select unnest(['raw', 'cleaned']) as stage, min(x) as lo, max(x) as hi from capped having count(*) > 0)
)
select stage, bin_no, lo + bin_no * (hi - lo) / 80 as bin_low, lo + (bin_no + 1) * (hi - lo) / 80 as bin_high,
       count(x) as row_count
from bins left join binned using (stage, bin_no) group by all
"""


def feature_covariance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise covariances of the amount and V columns, using the rows where both values are present."""
    return covariance_table(raw_rows(spark, data_dir), _COVARIANCE_COLUMNS)


COVARIANCE_SQL = f"""
with cells as ({unpivot_sql("from raw_transactions", _COVARIANCE_COLUMNS, "source_row_id,")})
select a.column_name as column_a, b.column_name as column_b, count(a.x + b.x) as pair_rows,
       covar_samp(a.x, b.x) as covariance
from cells a join cells b using (source_row_id) group by all
"""


def class_feature_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean and standard deviation of each model feature per class to show how fraud differs."""
    return profile_by_class(
        derive_features(clean(raw_rows(spark, data_dir))).frame, CLASSIFICATION_FEATURES
    )


CLASS_FEATURE_PROFILE_SQL = f"""
select class, column_name as feature_name, count(x) as value_count, avg(x) as mean_value, stddev_pop(x) as std_value
from ({unpivot_sql(FEATURES_SQL, CLASSIFICATION_FEATURES, "class,")}) group by all
"""


def approx_column_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate medians and tail quantiles in a single pass, with a relative rank error below 0.001."""
    return compute_approx_quantiles(raw_rows(spark, data_dir), NUMERIC_COLUMNS)


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct values per column and distinct transactions, within 3%, to size a load before cleaning."""
    return estimate_distinct_counts(nullify_non_finite(raw_rows(spark, data_dir)))


def approx_median_imputation(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Impute missing values in the raw transactions with approximate medians, and save the medians for reuse."""
    imputed, fill_values = impute_approx_medians(read_normalized_rows(spark, data_dir))
    (warehouse or Warehouse.scratch(spark)).model("fill_values").add(fill_values)
    return imputed
