"""CSV exports for external tools that cannot read table manifests and need a stable path."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from txn_analytics.sources.files import Location, OwnLocation

_OPTIONS = {"header": "true", "escape": '"', "mode": "FAILFAST"}


class CsvExport:
    """A directory containing only the latest export, as CSV files with headers.

    Exports are written in parallel to a staging directory and renamed into place, so a failed write has no effect.
    The previous export is archived in the sibling ``_earlier`` directory, except for files this instance wrote.
    """

    def __init__(self, spark: SparkSession, path: str, schema: StructType) -> None:
        self._spark = spark
        self._schema = schema
        self._folder = Location(spark, path)
        self._own_files: list[OwnLocation] = []
        self.path = self._folder.path

    def replace(self, df: DataFrame) -> None:
        parent, _, name = self.path.rpartition("/")
        staging_dir = OwnLocation.new(self._spark, f"{parent}/_drafts/{name}")
        try:
            df.select(*self._schema.names).write.options(**_OPTIONS).csv(
                staging_dir.path
            )
            new_files = [
                OwnLocation(self._spark, f"{self.path}/{part}")
                for part in staging_dir.names("part-*")
            ]
            for old_file in self._own_files:
                old_file.remove()
            if self._folder.exists():
                self._folder.rename(
                    OwnLocation.new(self._spark, f"{parent}/_earlier/{name}")
                )
            staging_dir.rename(self._folder)
            self._own_files = new_files
        finally:
            staging_dir.remove()

    def read(self) -> DataFrame:
        return self._spark.read.options(**_OPTIONS).csv(self.path, self._schema)
