"""The warehouse directory that stores all job outputs: tables, snapshots, reports and models."""

from collections.abc import Mapping
from threading import RLock
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from txn_analytics.functions.scalars import UTC_NOW
from txn_analytics.operators.keys import merge_versions
from txn_analytics.runtime import new_scratch_dir
from txn_analytics.schemas import (
    FEATURES,
    LOAD_RUNS,
    LONG,
    MODEL_RUNS,
    RAW_TRANSACTIONS,
    TIMESTAMP,
    TRANSACTIONS,
    struct,
)
from txn_analytics.sources.exports import CsvExport
from txn_analytics.sources.files import VersionedJsonStore
from txn_analytics.sources.tables import StoredTable, TableSpec

# update_id records which update wrote a row, so that an older, late-arriving update cannot overwrite it.
RAW_TABLE = TableSpec(
    struct(RAW_TRANSACTIONS, update_id=LONG),
    defaults={"ingested_at": UTC_NOW, "update_id": "null"},
    apply_amendments=merge_versions,
)

DECLARED_TABLES = {
    "raw_transactions": RAW_TABLE,
    "cleaned_transactions": TableSpec(
        struct(TRANSACTIONS, cleaned_at=TIMESTAMP), {"cleaned_at": UTC_NOW}
    ),
    # row_no is the row number in time order. It lets training build splits and folds without re-sorting.
    "feature_store": TableSpec(
        struct(FEATURES, row_no=LONG, feature_created_at=TIMESTAMP),
        {"feature_created_at": UTC_NOW},
    ),
    "load_runs": TableSpec(LOAD_RUNS, {"completed_at": UTC_NOW}),
    "model_runs": TableSpec(MODEL_RUNS, {"created_at": UTC_NOW}),
}

SUMMARY_VIEWS = {
    "class_distribution_summary": """
        with classes as (select class, count(*) as row_count from feature_store group by all)
        select *, round(row_count / (select sum(row_count) from classes), 6) as class_share from classes
    """,
    # The inner round() keeps a mean on a half-cent boundary from depending on floating-point summation order.
    "hourly_fraud_summary": """
        select hour_bucket, count(*) as transactions, sum(class) as fraud_transactions,
               round(round(avg(amount), 9), 2) as avg_amount
        from feature_store group by all order by hour_bucket
    """,
}

# Warehouses in a session share temp view names, so a query must be resolved before another warehouse replaces them.
_TEMP_VIEW_LOCK = RLock()


class Warehouse:
    """Named outputs under one root directory on any Hadoop-compatible file system."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = str(root).rstrip("/")
        self._tables: dict[str, StoredTable] = {}
        self._exports: dict[str, CsvExport] = {}

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty warehouse in the cluster's shared scratch space. It is deleted on application exit."""
        scratch_dir = new_scratch_dir(spark, "warehouse")
        scratch_dir.make_folder()
        scratch_dir.remove_at_exit()
        return cls(spark, scratch_dir.path)

    def table(self, name: str, spec: TableSpec | None = None) -> StoredTable:
        """Return a table by name. Pass ``spec`` for a table that is not in ``DECLARED_TABLES``."""
        if name not in self._tables:
            self._tables[name] = StoredTable(
                self.spark, f"{self.root}/tables/{name}", spec or DECLARED_TABLES[name]
            )
        return self._tables[name]

    def store(self, name: str, df: DataFrame) -> StoredTable:
        """Overwrite a result table with ``df``, using the DataFrame's schema."""
        table = self.table(name, TableSpec(df.schema))
        table.replace(df)
        return table

    def snapshot(self, name: str, df: DataFrame) -> CsvExport:
        """Overwrite the CSV export in ``snapshots/<name>``."""
        export = self._exports.setdefault(
            name, CsvExport(self.spark, f"{self.root}/snapshots/{name}", df.schema)
        )
        export.replace(df)
        return export

    def report(self, name: str) -> VersionedJsonStore:
        return VersionedJsonStore(self.spark, f"{self.root}/reports/{name}")

    def model(self, name: str) -> VersionedJsonStore:
        return VersionedJsonStore(self.spark, f"{self.root}/models/{name}")

    def stream_folder(self, name: str) -> str:
        """Return a stream's checkpoint location. It is kept with the tables because they record its batch IDs."""
        return f"{self.root}/streams/{name}"

    def declare(self) -> None:
        """Create any missing declared tables and register the views. Idempotent."""
        for name in DECLARED_TABLES:
            self.table(name).declare()
        self.register_views()

    def register_views(self) -> None:
        """Create or refresh the session's temp views for the declared tables and summaries."""
        with _TEMP_VIEW_LOCK:
            for name in DECLARED_TABLES:
                self.table(name).read().createOrReplaceTempView(name)
            for name, query in SUMMARY_VIEWS.items():
                self.spark.sql(f"create or replace temporary view {name} as {query}")

    def sql(self, query: str, parameters: Mapping[str, Any] | None = None) -> DataFrame:
        """Run a SQL query against the declared tables and summary views. Use ``:name`` for named parameters."""
        with _TEMP_VIEW_LOCK:
            self.register_views()
            return self.spark.sql(query, dict(parameters or {}))
