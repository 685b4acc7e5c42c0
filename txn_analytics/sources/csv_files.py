"""Read deliveries from plain or compressed CSV files."""

from collections.abc import Sequence
from functools import cache
from itertools import islice
from posixpath import basename, dirname
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, lit, regexp_replace

from txn_analytics.operators.joins import look_up
from txn_analytics.runtime import materialize, create_local_frame
from txn_analytics.sources.deliveries import SOURCES, Deliveries, choose_files
from txn_analytics.sources.files import Location

_CSV_GLOB = "*.csv*"
_ONE_FILE_PER_TASK = {
    "spark.sql.files.maxPartitionBytes": "1p",
    "spark.sql.files.openCostInBytes": "1p",
}


class CandidateFile(NamedTuple):
    """A candidate file for a delivery from a single source."""

    delivery_id: int
    source_name: str
    path: str


def find_candidate_files(spark: SparkSession, location: str) -> list[CandidateFile]:
    """List the candidate files at ``location``, which is a single CSV file or a directory.

    A directory has one subdirectory per source; top-level files belong to the local source. Files with
    the same name belong to the same delivery, and delivery IDs are assigned in name order.
    """
    root = Location(spark, location)
    if root.is_file():
        return [CandidateFile(1, SOURCES[0], root.path)]
    source_dirs = [(SOURCES[0], root), *((source, root / source) for source in SOURCES)]
    csv_files = [
        (name.rpartition(".csv")[0], source, f"{directory.path}/{name}")
        for source, directory in source_dirs
        for name in directory.names(_CSV_GLOB)
        if not name.startswith((".", "_"))
    ]
    delivery_ids = {
        name: index
        for index, name in enumerate(
            sorted({name for name, _, _ in csv_files}), start=1
        )
    }
    return sorted(
        CandidateFile(delivery_ids[name], source, path)
        for name, source, path in csv_files
    )


def read_candidate_files(
    spark: SparkSession, candidates: Sequence[CandidateFile]
) -> Deliveries:
    """Read the header of every candidate, then read only the selected files in parallel splits.

    Missing or empty files have no header and are never selected. ``file_id`` is the position in
    ``candidates`` and ``line_id`` is the line number, both 1-based.
    """
    locations = [Location(spark, candidate.path) for candidate in candidates]
    candidates_df = create_local_frame(
        spark,
        [
            (file_id, *file, loc.uri())
            for file_id, (file, loc) in enumerate(zip(candidates, locations), start=1)
        ],
        "file_id long, delivery_id long, source_name string, file_name string, uri string",
    )
    files_df = materialize(
        candidates_df.join(
            _read_headers(spark, _list_existing_paths(spark, candidates)), "uri", "left"
        )
    )
    selected_df = files_df.join(choose_files(files_df), "file_id", "left_semi")
    paths = [row.file_name for row in selected_df.select("file_name").collect()]
    if not paths:
        raise FileNotFoundError(
            f"none of {len(candidates)} offered CSV files has the columns V1 to V28, Amount and Class"
        )
    numbered_df = _read_numbered_lines(spark, sorted(set(paths)))
    lines_df = look_up(
        numbered_df,
        selected_df.select("uri", "file_id"),
        "uri",
        spread_by="line_id",
        lookup_rows=len(paths),
    )
    return Deliveries(
        files_df.drop("uri"),
        lines_df.filter("line_id > 1").select("line_id", "file_id", "line_text"),
    )


def _list_existing_paths(
    spark: SparkSession, candidates: Sequence[CandidateFile]
) -> list[str]:
    """Return the candidate paths that exist, listing each parent directory only once."""
    list_dir = cache(lambda directory: set(Location(spark, directory or ".").names()))
    return sorted(
        {
            file.path
            for file in candidates
            if basename(file.path) in list_dir(dirname(file.path))
        }
    )


def _read_headers(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Return the ``uri`` and ``header_line`` of each non-empty file. Each task reads one file's first line."""
    header_session = spark.newSession()
    fs_conf = {
        key: value for key, value in spark.conf.getAll.items() if key.startswith("fs.")
    }
    for key, value in (fs_conf | _ONE_FILE_PER_TASK).items():
        header_session.conf.set(key, value)
    line_without_bom = regexp_replace("value", "^\N{BYTE ORDER MARK}", "")
    lines_df = header_session.read.text(paths).select(
        "_metadata.file_path", line_without_bom
    )
    headers_rdd = lines_df.rdd.mapPartitions(lambda rows: islice(rows, 1))
    return spark.createDataFrame(headers_rdd, "uri string, header_line string")


def _read_numbered_lines(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Read each line with its file URI and line number, using cumulative split offsets to avoid sorting lines."""
    lines_df = materialize(
        spark.read.text(paths).selectExpr(
            "value as line_text",
            "_metadata.file_path as uri",
            "_metadata.file_block_start as split_start",
            "monotonically_increasing_id() as slot",
        )
    )
    prior_splits = (
        Window.partitionBy("uri")
        .orderBy("split_start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    splits_df = lines_df.groupBy("uri", "split_start").agg(
        count("*").alias("lines"), F.min("slot").alias("first_slot")
    )
    offsets_df = splits_df.withColumn(
        "shift",
        coalesce(F.sum("lines").over(prior_splits), lit(0)) + 1 - col("first_slot"),
    )
    return lines_df.join(offsets_df, ["uri", "split_start"]).withColumn(
        "line_id", expr("slot + shift")
    )
