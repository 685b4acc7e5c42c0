"""Helpers for running multi-step jobs: shared scratch space, bounded collects and parallel actions."""

import tempfile
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from typing import Any

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.types import StructType

from txn_analytics.sources.files import OwnLocation

_scratch_owner: ContextVar[list[OwnLocation] | None] = ContextVar(
    "scratch_owner", default=None
)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory (``spark.checkpoint.dir``), which must be accessible to all executors.

    It may be left unset only in local mode, where it defaults to a temporary directory.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="txn-analytics-"))
    return sc.getCheckpointDir()


def new_scratch_dir(spark: SparkSession, purpose: str) -> OwnLocation:
    """Return a unique scratch location under the checkpoint directory."""
    return OwnLocation.new(
        spark, f"{get_checkpoint_dir(spark)}/txn-analytics/{purpose}"
    )


def materialize(frame: DataFrame) -> DataFrame:
    """Write ``frame`` to a scratch directory and return a DataFrame that reads it back.

    This truncates the lineage, so losing an executor causes a re-read instead of a recomputation. Parquet is
    used rather than a row-based checkpoint because most later passes need only a few of the columns.
    The files are deleted when the enclosing ``scratch_scope`` exits, or at application exit if there is none.
    """
    scratch_dir = new_scratch_dir(frame.sparkSession, "stage")
    scope_dirs = _scratch_owner.get()
    try:
        return _write_and_read(frame, scratch_dir, frame.sparkSession)
    finally:
        if scope_dirs is None:
            scratch_dir.remove_at_exit()
        else:
            scope_dirs.append(scratch_dir)


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the data materialized within a block or decorated function when it exits.

    Results needed outside the scope must be written or collected before then.
    """
    scope_dirs: list[OwnLocation] = []
    token = _scratch_owner.set(scope_dirs)
    try:
        yield
    finally:
        _scratch_owner.reset(token)
        for scratch_dir in scope_dirs:
            scratch_dir.remove()


@contextmanager
def staged(frame: DataFrame, spark: SparkSession) -> Iterator[DataFrame]:
    """Materialize ``frame`` for the duration of the block and read it back through ``spark``.

    A micro-batch is bound to its stream's private session; staging makes it available to the job's session.
    """
    scratch_dir = new_scratch_dir(spark, "stage")
    try:
        yield _write_and_read(frame, scratch_dir, spark)
    finally:
        scratch_dir.remove()


def _write_and_read(
    frame: DataFrame, scratch_dir: OwnLocation, spark: SparkSession
) -> DataFrame:
    frame.write.option("parquet.enable.dictionary", "false").parquet(scratch_dir.path)
    return spark.read.schema(frame.schema).parquet(scratch_dir.path)


@contextmanager
def defaulting_to(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Apply ``settings`` for the duration of the block, skipping any already set on the session."""
    defaults = {
        name: value
        for name, value in settings.items()
        if spark.conf.get(name, None) is None
    }
    for name, value in defaults.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name in defaults:
            spark.conf.unset(name)


def ensure_min_partitions(frame: DataFrame) -> DataFrame:
    """Repartition ``frame`` if it has fewer partitions than cores, so expensive per-row work uses them all."""
    cores = frame.sparkSession.sparkContext.defaultParallelism
    return frame.repartition(cores) if frame.rdd.getNumPartitions() < cores else frame


def collect_at_most(frame: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect all rows, raising ``ValueError`` above ``limit`` rather than truncating or exhausting driver memory."""
    rows = frame.limit(limit + 1).collect()
    if len(rows) > limit:
        raise ValueError(f"{description} has more than {limit:,} rows")
    return rows


def create_local_frame(
    spark: SparkSession, rows: Iterable[Sequence[Any]], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame from a few driver-side rows, such as fitted parameters. NaN is converted to null."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    columns = list(zip(*rows)) or [()] * len(struct_type)
    table = pa.table(
        [pa.array(list(column), from_pandas=True) for column in columns],
        names=struct_type.names,
    )
    return spark.createDataFrame(table, struct_type)


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in order."""
    with ThreadPoolExecutor(max_workers=max(len(actions), 1)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
        return [future.result() for future in futures]
