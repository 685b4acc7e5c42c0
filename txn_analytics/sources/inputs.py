"""Read Parquet tables from an input directory using their declared schemas."""

from pyspark.sql import DataFrame, SparkSession

from txn_analytics.schemas import INPUT_SCHEMAS
from txn_analytics.sources.files import Location


def input_path(data_dir: str, name: str) -> str:
    """Return the path of an input table, which may be a single file or a directory."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def has_input(spark: SparkSession, data_dir: str, name: str) -> bool:
    return Location(spark, input_path(data_dir, name)).exists()


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.schema(INPUT_SCHEMAS[name]).parquet(input_path(data_dir, name))


def stream_input(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read an input table as a streaming DataFrame that picks up new files."""
    reader = spark.readStream.schema(INPUT_SCHEMAS[name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # By default, Spark ignores files modified more than a week before the newest file.
    reader = reader.option("maxFileAge", "36500d")
    path = input_path(data_dir, name)
    if Location(spark, path).is_file():
        # The streaming file source requires a directory or a glob, so match a single file with a glob.
        parent_dir, _, file_name = path.rpartition("/")
        path = f"{parent_dir}/{{{file_name}}}"
    return reader.parquet(path)
