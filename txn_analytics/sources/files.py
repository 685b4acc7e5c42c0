"""Small-file I/O and directory listing for any Hadoop-compatible file system."""

import json
import math
import uuid
from typing import Any, Self

from pyspark.sql import DataFrame, SparkSession


class Location:
    """A path on a Hadoop-compatible file system."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self.path = path.rstrip("/")
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        self._system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> Self:
        return type(self)(self._spark, f"{self.path}/{name}")

    def uri(self) -> str:
        """Return the fully qualified, percent-encoded URI, as reported by Spark's file sources."""
        return (
            Location(self._spark, self._system.makeQualified(self._path).toString())
            ._path.toUri()
            .toString()
        )

    def exists(self) -> bool:
        return self._system.exists(self._path)

    def is_file(self) -> bool:
        return self._system.isFile(self._path)

    def names(self, pattern: str = "*") -> list[str]:
        """Return the sorted entry names matching a glob, or an empty list if the directory does not exist."""
        return [status.getPath().getName() for status in self._matches(pattern)]

    def last_name(self, pattern: str) -> str | None:
        """Return the last entry of ``names(pattern)`` without fetching the others from the JVM."""
        matches = self._matches(pattern)
        return matches[len(matches) - 1].getPath().getName() if matches else None

    def _matches(self, pattern: str) -> Any:
        return self._system.globStatus((self / pattern)._path) or []

    def read_text(self) -> str:
        stream = self._system.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def rename(self, target: "Location") -> None:
        """Move this file or directory to ``target``, which must not already exist."""
        self._system.mkdirs(target._path.getParent())
        if target.exists() or not self._system.rename(self._path, target._path):
            raise FileExistsError(f"{target.path} was written by another job")

    def create_text(self, text: str) -> "OwnLocation":
        """Create a text file atomically. An existing file is never overwritten."""
        temp_file = OwnLocation.new(self._spark, f"{self.path}.draft")
        stream = self._system.create(temp_file._path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        try:
            temp_file.rename(self)
        finally:
            temp_file.remove()
        return OwnLocation(self._spark, self.path)


class OwnLocation(Location):
    """A file or directory created by the current run. Only these paths are ever deleted."""

    @classmethod
    def new(cls, spark: SparkSession, prefix: str) -> Self:
        return cls(spark, f"{prefix}-{uuid.uuid4().hex}")

    def make_folder(self) -> None:
        self._system.mkdirs(self._path)

    def remove(self) -> None:
        self._system.delete(self._path, True)

    def remove_at_exit(self) -> None:
        self._system.deleteOnExit(self._path)


class VersionedJsonStore:
    """A directory of versioned JSON documents, where the highest version is current.

    Documents are immutable, so a path recorded in a run history keeps pointing to that run's report.
    ``keep_own`` limits how many of the documents written by this instance are retained.
    """

    def __init__(
        self, spark: SparkSession, path: str, keep_own: float = math.inf
    ) -> None:
        self._spark = spark
        self._folder = Location(spark, path)
        self._keep_own = keep_own
        self._added: list[OwnLocation] = []

    def version(self) -> int:
        """Return the latest version number, or 0 if the store is empty."""
        name = self._folder.last_name("[0-9]*.json")
        return int(name.removesuffix(".json")) if name else 0

    def read(self, version: int | None = None) -> dict[str, Any]:
        """Read the document at ``version``, defaulting to the latest."""
        version = version or self.version()
        if not version:
            raise FileNotFoundError(f"nothing has been stored in {self._folder.path}")
        return json.loads(self._file(version).read_text())

    def add(self, document: dict[str, Any], version: int | None = None) -> str:
        """Write a new version and return its path. JSON does not support NaN or infinity, so they become null."""
        target = self._file(version or self.version() + 1)
        self._added.append(
            target.create_text(
                json.dumps(_replace_non_finite(document), indent=1, allow_nan=False)
                + "\n"
            )
        )
        if len(self._added) > self._keep_own:
            self._added.pop(0).remove()
        return target.path

    def attach(self, df: DataFrame) -> str:
        """Write a DataFrame too large to embed in a document as a Parquet sidecar, and return its name."""
        name = f"rows-{uuid.uuid4().hex}"
        df.write.parquet(f"{self._folder.path}/{name}")
        return name

    def attachment(self, name: str) -> DataFrame:
        return self._spark.read.parquet(f"{self._folder.path}/{name}")

    def _file(self, version: int) -> Location:
        return self._folder / f"{version:08d}.json"


def _replace_non_finite(node: Any) -> Any:
    match node:
        case dict():
            return {key: _replace_non_finite(child) for key, child in node.items()}
        case list() | tuple():
            return [_replace_non_finite(child) for child in node]
        case float() if not math.isfinite(node):
            return None
    return node
