"""Data preparation job that builds the raw, cleaned and feature tables from delivered files."""

from dataclasses import dataclass
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from txn_analytics.operators.cleaning import clean, normalize
from txn_analytics.operators.features import derive_features
from txn_analytics.operators.ordering import NumberedFrame
from txn_analytics.operators.quality import validate
from txn_analytics.plans.history import adopt_histories, record_load
from txn_analytics.plans.loading import ingest_deliveries, load_transactions
from txn_analytics.runtime import (
    run_concurrently,
    defaulting_to,
    materialize,
    scratch_scope,
)
from txn_analytics.schemas import FEATURES, TRANSACTIONS
from txn_analytics.sources.csv_files import find_candidate_files, read_candidate_files
from txn_analytics.sources.deliveries import Deliveries
from txn_analytics.sources.inputs import read_input
from txn_analytics.sources.warehouse import Warehouse

# Supported input formats: CSV files, the two delivery tables, or the raw_transactions table.
INPUT_FORMATS = ("csv", "deliveries", "transactions")

# A rebuild shuffles the full table four times. By default, Spark keeps the shuffle files until the next GC.
_SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


@dataclass(frozen=True)
class PreparationResult:
    """The stored raw (normalized on read), cleaned and feature tables, with their validation report."""

    raw: DataFrame
    cleaned: DataFrame
    features: NumberedFrame
    report: dict[str, Any]
    report_path: str


def _read_deliveries(spark: SparkSession, location: str, form: str) -> Deliveries:
    if form not in INPUT_FORMATS:
        raise ValueError(f"the input form must be one of {INPUT_FORMATS}, got {form!r}")
    if form == "csv":
        return read_candidate_files(spark, find_candidate_files(spark, location))
    return Deliveries.from_tables(spark, location)


def load_input(warehouse: Warehouse, location: str, form: str) -> str:
    """Overwrite the raw table with the input at ``location`` and return the source name."""
    if form == "transactions":
        load_transactions(
            warehouse, read_input(warehouse.spark, location, "raw_transactions")
        )
        return "raw_transactions"
    with scratch_scope():
        return ingest_deliveries(
            warehouse, _read_deliveries(warehouse.spark, location, form)
        )


def derive_input_features(spark: SparkSession, location: str, form: str) -> DataFrame:
    """Clean the input at ``location`` and derive its features without reading or writing a warehouse."""
    if form == "transactions":
        raw_df = read_input(spark, location, "raw_transactions")
    else:
        raw_df = _read_deliveries(spark, location, form).transactions()
    return materialize(derive_features(clean(raw_df)).frame)


def rebuild_tables(warehouse: Warehouse) -> PreparationResult:
    """Rebuild the cleaned table, feature store, views and validation report from the raw table."""
    raw_table = warehouse.table("raw_transactions")
    if raw_table.is_amended():
        raw_table.compact()
    raw_df = raw_table.read()
    cleaned_table = warehouse.table("cleaned_transactions")
    feature_table = warehouse.table("feature_store")
    with scratch_scope(), defaulting_to(warehouse.spark, _SHUFFLE_CLEANUP_SETTINGS):
        cleaned = clean(raw_df)
        run_concurrently(
            warehouse.spark,
            lambda: cleaned_table.replace(cleaned.frame),
            lambda: feature_table.replace(derive_features(cleaned).frame),
        )
        stage_dfs = normalize(raw_df), cleaned_table.read(), feature_table.read()
        report, _ = run_concurrently(
            warehouse.spark, lambda: validate(*stage_dfs), warehouse.register_views
        )
    report_path = warehouse.report("validation").add(report)
    return PreparationResult(
        stage_dfs[0],
        stage_dfs[1],
        NumberedFrame(stage_dfs[2], cleaned.rows),
        report,
        report_path,
    )


def export_stages(warehouse: Warehouse, result: PreparationResult) -> dict[str, str]:
    """Export the raw, cleaned and feature tables as CSV and return their output directories."""
    exports = {
        "raw_transactions": result.raw.selectExpr(*TRANSACTIONS.names),
        "cleaned_transactions": result.cleaned.selectExpr(*TRANSACTIONS.names),
        "feature_store": result.features.frame.selectExpr(*FEATURES.names),
    }
    write_tasks = (
        partial(warehouse.snapshot, name, df) for name, df in exports.items()
    )
    return {
        name: export.path
        for name, export in zip(
            exports, run_concurrently(warehouse.spark, *write_tasks)
        )
    }


def run_preparation(
    spark: SparkSession, input_location: str, output_location: str, form: str = "csv"
) -> PreparationResult:
    """Load, clean, derive features, validate, export and record the load. Failed checks do not abort the job.

    Rerunning on the same input produces the same rows and appends one record to the load history.
    """
    warehouse = Warehouse(spark, output_location)
    warehouse.declare()
    if form != "csv":
        adopt_histories(warehouse, input_location, ["load_runs"])
    source_name = load_input(warehouse, input_location, form)
    result = rebuild_tables(warehouse)
    export_stages(warehouse, result)
    record_load(warehouse, source_name, result.report["quality"], result.report_path)
    return result
