"""Queries for cleaning, the feature store, validation, summary views and ad hoc SQL over the stored tables."""

from pyspark.sql import DataFrame, SparkSession

from txn_analytics.operators.cleaning import clean
from txn_analytics.operators.features import derive_features
from txn_analytics.operators.quality import measure_load, validate
from txn_analytics.plans.history import adopt_histories, record_load
from txn_analytics.plans.preparation import load_input, rebuild_tables, run_preparation
from txn_analytics.queries.common import (
    CLEANED_SQL,
    FEATURES_SQL,
    NULL_COUNT_SQL,
    NORMALIZED_SQL,
    VALUE_LIST,
    cleaned_sql,
    format_each,
    features_sql,
    read_normalized_rows,
    raw_rows,
)
from txn_analytics.queries.loading import INGESTED_ROWS_SQL
from txn_analytics.runtime import run_concurrently, scratch_scope, create_local_frame
from txn_analytics.schemas import CLASSIFICATION_FEATURES, FEATURES, TRANSACTIONS
from txn_analytics.sources.warehouse import Warehouse

# Columns of the flattened validation report: (column name, data type, JSON section, JSON key).
_REPORT_COLUMNS = (
    ("raw_rows", "long", "raw", "rows"),
    ("raw_fraud_count", "long", "raw", "fraud_count"),
    ("raw_null_values", "long", "raw", "null_values"),
    ("cleaned_rows", "long", "cleaned", "rows"),
    ("cleaned_duplicate_rows", "long", "cleaned", "duplicate_rows"),
    ("cleaned_equal_rows", "long", "cleaned", "equal_rows"),
    ("cleaned_null_values", "long", "cleaned", "null_values"),
    ("amount_min", "double", "cleaned", "amount_min"),
    ("amount_max", "double", "cleaned", "amount_max"),
    ("feature_rows", "long", "features", "rows"),
    ("feature_null_values", "long", "features", "null_values"),
    ("fraud_rate", "double", "features", "fraud_rate"),
    ("non_negative_amounts", "boolean", "checks", "non_negative_amounts"),
    ("binary_target", "boolean", "checks", "binary_target"),
    ("no_feature_nulls", "boolean", "checks", "no_feature_nulls"),
)


def data_preparation_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full preparation job on the deliveries and return the stored feature table."""
    prepared = run_preparation(
        spark, data_dir, Warehouse.scratch(spark).root, form="deliveries"
    )
    return prepared.features.frame.selectExpr(*FEATURES.names)


DELIVERED_FEATURES_SQL = features_sql(cleaned_sql(INGESTED_ROWS_SQL))


@scratch_scope()
def clean_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the cleaned transactions: no duplicates, nulls or negative values, numbered in time order."""
    table = Warehouse.scratch(spark).table("cleaned_transactions")
    table.replace(clean(raw_rows(spark, data_dir)).frame)
    return table.read().selectExpr(*TRANSACTIONS.names)


@scratch_scope()
def _build_feature_warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    warehouse = Warehouse.scratch(spark)
    warehouse.table("feature_store").replace(
        derive_features(clean(raw_rows(spark, data_dir))).frame
    )
    return warehouse


def feature_store_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the cleaned transactions with their 15 amount, time, rolling and vector features."""
    return (
        _build_feature_warehouse(spark, data_dir)
        .table("feature_store")
        .read()
        .selectExpr(*FEATURES.names)
    )


@scratch_scope()
def validation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the raw, cleaned and feature stages, write the report as JSON, and return it as one row."""
    cleaned = clean(raw_rows(spark, data_dir))
    report = validate(
        read_normalized_rows(spark, data_dir),
        cleaned.frame,
        derive_features(cleaned).frame,
    )
    Warehouse.scratch(spark).report("validation").add(report)
    row = [report[section][key] for _, _, section, key in _REPORT_COLUMNS]
    return create_local_frame(
        spark,
        [row],
        ", ".join(f"{name} {dtype}" for name, dtype, _, _ in _REPORT_COLUMNS),
    )


VALIDATION_METRICS_SQL = f"""
with raw as (
    select count(*) as raw_rows, sum(class)::bigint as raw_fraud_count, sum({NULL_COUNT_SQL})::bigint as raw_null_values
    from ({NORMALIZED_SQL})
),
cleaned as (
    select count(*) as cleaned_rows, count(*) - count(distinct (source_row_id, {VALUE_LIST})) as cleaned_duplicate_rows,
           count(*) - count(distinct ({VALUE_LIST})) as cleaned_equal_rows,
           sum({NULL_COUNT_SQL})::bigint as cleaned_null_values, min(amount) as amount_min, max(amount) as amount_max,
           bool_and(coalesce(amount >= 0, false)) as non_negative_amounts
    from ({CLEANED_SQL})
),
features as (
    select count(*) as feature_rows,
           sum({format_each("({0} is null)::int", CLASSIFICATION_FEATURES, " + ")})::bigint as feature_null_values,
           avg(class) as fraud_rate, bool_and(class in (0, 1)) as binary_target,
           feature_null_values = 0 as no_feature_nulls
    from ({FEATURES_SQL})
)
select {", ".join(column[0] for column in _REPORT_COLUMNS)} from raw positional join cleaned positional join features
"""


def class_distribution_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the feature table and query the view of row count and share per class."""
    return _build_feature_warehouse(spark, data_dir).sql(
        "select * from class_distribution_summary"
    )


CLASS_BALANCE_SQL = f"""
select class, count(*) as row_count,
       ((2000000 * count(*) // sum(count(*)) over () + 1) // 2)::double / 1000000 as class_share
from ({CLEANED_SQL}) group by class
"""


def hourly_fraud_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the feature table and query the view of transaction and fraud counts and mean amount by hour of day."""
    return _build_feature_warehouse(spark, data_dir).sql(
        "select * from hourly_fraud_summary"
    )


FRAUD_BY_HOUR_SQL = f"""
select floor(fmod(time_seconds / 3600, 24))::int as hour_bucket, count(*) as transactions,
       sum(class)::bigint as fraud_transactions, round(avg(amount)::decimal(38, 9), 2)::double as avg_amount
from ({CLEANED_SQL}) group by all
"""

# Example ad hoc query that reads every stored table and both views.
RISKY_HOURS_STATEMENT = """
with exposure as (
    select hour_bucket, sum(if(cleaned.class = 1, cleaned.amount, 0)) as fraud_amount,
           count(if(amount_clipped < cleaned.amount, 1, null)) as capped_rows
    from feature_store join cleaned_transactions as cleaned using (source_row_id)
    group by hour_bucket
)
select hour_bucket, transactions, fraud_amount, capped_rows,
       transactions / (select count(*) from raw_transactions) as share_of_load,
       fraud_transactions / transactions as fraud_rate,
       (select max(class_share) from class_distribution_summary where class = 1) as overall_fraud_share,
       (select max_by(fraud_rate, run_id) from load_runs) as last_recorded_fraud_rate,
       (select max_by(model_name, model_run_id) from model_runs where task_type = 'classification') as last_classifier
from hourly_fraud_summary join exposure using (hour_bucket)
"""


def adhoc_sql(
    spark: SparkSession, data_dir: str, statement: str = RISKY_HOURS_STATEMENT
) -> DataFrame:
    """Write the raw, cleaned, feature and history tables, and run an ad hoc SQL statement against them."""
    warehouse = Warehouse.scratch(spark)
    run_concurrently(
        spark,
        lambda: adopt_histories(warehouse, data_dir),
        lambda: load_input(warehouse, data_dir, "transactions"),
    )
    rebuild_tables(warehouse)
    return warehouse.sql(statement)


RISKY_HOURS_SQL = f"""
with cleaned_transactions as ({CLEANED_SQL}), feature_store as ({FEATURES_SQL}),
class_distribution_summary as ({CLASS_BALANCE_SQL}), hourly_fraud_summary as ({FRAUD_BY_HOUR_SQL})
select * from ({RISKY_HOURS_STATEMENT})
"""


def load_history_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the raw table's data quality metrics to a stored copy of the load history and return the history."""
    warehouse = Warehouse.scratch(spark)
    metrics, _ = run_concurrently(
        spark,
        lambda: measure_load(read_normalized_rows(spark, data_dir)),
        lambda: adopt_histories(warehouse, data_dir, ["load_runs"]),
    )
    record_load(
        warehouse,
        "raw_transactions",
        metrics,
        warehouse.report("load_quality").add(metrics),
    )
    return (
        warehouse.table("load_runs")
        .read()
        .drop("validation_report_path", "completed_at")
    )


EXTENDED_LOAD_HISTORY_SQL = f"""
select * exclude (validation_report_path, completed_at) from load_runs
union all
select (select coalesce(max(run_id), 0) + 1 from load_runs), 'raw_transactions', loaded, kept, kept, loaded - kept,
       gaps, fraud_rate
from (select count(*) as loaded, sum({NULL_COUNT_SQL})::bigint as gaps from ({NORMALIZED_SQL}))
positional join (select count(*) as kept, avg(class) as fraud_rate from ({CLEANED_SQL}))
"""
