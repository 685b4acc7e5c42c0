"""Parquet tables with atomic commits.

Spark's overwrite mode deletes the old files before the new ones are committed, and its append mode duplicates
a replayed batch. Here every write goes to a new directory, and a small JSON manifest then lists the directories
that make up the table. A table supports a single writer and any number of concurrent readers.

Updates are written to separate delta files, called amendments, and merged on read. The cost of an upsert
therefore depends only on the batch size, and ``compact`` can merge the amendments into the base files later.
"""

from collections import Counter
from collections.abc import Callable, Collection, Mapping
from dataclasses import dataclass, field
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from txn_analytics.runtime import create_local_frame, staged
from txn_analytics.schemas import LONG, struct
from txn_analytics.sources.files import VersionedJsonStore, Location, OwnLocation

# Maps each data directory, relative to the table root, to its partition.
Folders = dict[str, int | None]


class MicroBatch(NamedTuple):
    """Identifies a streaming micro-batch. A table commits each batch once, even if it is replayed."""

    stream: str
    number: int


@dataclass(frozen=True)
class TableSpec:
    """The definition of a stored table.

    Attributes:
        schema: Names, order and types of the stored columns.
        defaults: Default SQL expressions for columns that a write may omit, such as audit timestamps.
        partition: SQL expression for an integer partition key with a bounded range. A write
            rewrites only the partitions it affects.
        apply_amendments: Merges the base rows with their amendments. Amendments have an extra
            ``amended_in`` column holding the table version that added them.
    """

    schema: StructType
    defaults: Mapping[str, str] = field(default_factory=dict)
    partition: str | None = None
    apply_amendments: Callable[[DataFrame, DataFrame], DataFrame] | None = None


class _Manifest(NamedTuple):
    version: int
    folders: Folders
    amendments: Folders
    batches: dict[str, int]


class StoredTable:
    """A manifest-backed Parquet table defined by a ``TableSpec``."""

    def __init__(self, spark: SparkSession, path: str, spec: TableSpec) -> None:
        self.spark = spark
        self.spec = spec
        self._root = Location(spark, path)
        self._manifests = VersionedJsonStore(
            spark, f"{self._root.path}/_manifests", keep_own=10
        )
        self._written: dict[str, OwnLocation] = {}

    def declare(self) -> None:
        """Create an empty table if it does not exist."""
        manifest = self._manifest()
        if not manifest.version:
            self._publish(manifest, {}, {}, None)

    def read(self, partitions: Collection[int] | None = None) -> DataFrame:
        """Read the table with amendments applied, optionally limited to the given partitions."""
        manifest = self._manifest()
        base_df = self._scan(
            self._paths(manifest.folders, partitions), self.spec.schema
        )
        if not (amendment_paths := self._paths(manifest.amendments, partitions)):
            return base_df
        amendments_df = self._scan(
            amendment_paths, struct(self.spec.schema, amended_in=LONG)
        )
        return self.spec.apply_amendments(base_df, amendments_df).select(
            *self.spec.schema.names
        )

    def read_unamended(self, partitions: Collection[int] | None = None) -> DataFrame:
        """Scan the base rows, as inserted or last compacted, without applying amendments."""
        return self._scan(self.folders(partitions), self.spec.schema)

    def folders(self, partitions: Collection[int] | None = None) -> list[str]:
        """Return the current base data directories, excluding amendments."""
        return self._paths(self._manifest().folders, partitions)

    def stale_folders(self) -> list[str]:
        """Return directories orphaned by overwrites or failed writes. Safe to delete while no job is running."""
        manifest, names = self._manifest(), self._root.names("[0-9]*")
        active = manifest.folders | manifest.amendments
        parents = {name.partition("/")[0] for name in active if "/" in name}
        names += [
            f"{name}/{part}"
            for name in parents
            for part in (self._root / name).names("part=*")
        ]
        return [
            f"{self._root.path}/{name}"
            for name in sorted(names)
            if name not in active and name not in parents
        ]

    def has_taken(self, batch: MicroBatch | None) -> bool:
        """Return whether ``batch`` is already committed. Only the latest can be replayed, so an older one raises."""
        if batch is None:
            return False
        last_batch_id = self._manifest().batches.get(batch.stream, -1)
        if last_batch_id > batch.number:
            raise RuntimeError(
                f"{self._root.path} is ahead of the stream {batch.stream}; was its progress lost?"
            )
        return last_batch_id == batch.number

    def replace(self, df: DataFrame, batch: MicroBatch | None = None) -> None:
        """Overwrite the table with ``df``, which may be derived from the table itself."""
        self._change(df, batch, replaced=None)

    def append(self, df: DataFrame, batch: MicroBatch | None = None) -> None:
        self._change(df, batch, replaced=())

    def amend(
        self,
        versions: DataFrame,
        batch: MicroBatch | None = None,
        added: DataFrame | None = None,
    ) -> None:
        """Write updates (``versions``) and inserts (``added``) in one commit, without rewriting existing files."""
        if not self.spec.apply_amendments:
            raise ValueError(f"{self._root.path} does not say how amendments apply")
        self._change(added, batch, replaced=(), versions=versions)

    def is_amended(self) -> bool:
        return bool(self._manifest().amendments)

    def compact(self) -> None:
        """Rewrite partitions that have amendments or span multiple directories. The data is unchanged."""
        manifest = self._manifest()
        dir_counts = Counter(manifest.folders.values())
        if fragmented := {
            part for part, count in dir_counts.items() if count > 1
        } | set(manifest.amendments.values()):
            self.replace_partitions(self.read(fragmented), fragmented)

    def replace_partitions(
        self,
        df: DataFrame,
        partitions: Collection[int],
        batch: MicroBatch | None = None,
    ) -> None:
        """Overwrite the given partitions with ``df``, leaving the others unchanged."""
        self._change(df, batch, replaced=set(partitions))

    def merge(
        self,
        updates_df: DataFrame,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
        batch: MicroBatch | None = None,
    ) -> None:
        """Overwrite the partitions affected by ``updates_df`` with ``merge_fn(existing_df, updates_df)``."""
        if self.has_taken(batch):
            return
        with staged(updates_df, self.spark) as updates_df:
            partitions = self.partitions_of(updates_df)
            self.replace_partitions(
                merge_fn(self.read(partitions), updates_df), partitions, batch
            )

    def partitions(self) -> set[int]:
        """Return the non-empty partitions."""
        return set(self._manifest().folders.values())

    def partitions_of(self, df: DataFrame) -> set[int]:
        """Return the distinct partition values of the rows in ``df``."""
        return {
            part for (part,) in df.selectExpr(self.spec.partition).distinct().collect()
        }

    def _paths(self, folders: Folders, partitions: Collection[int] | None) -> list[str]:
        selected_dirs = (
            name
            for name, part in folders.items()
            if partitions is None or part in partitions
        )
        return [f"{self._root.path}/{name}" for name in selected_dirs]

    def _scan(self, paths: list[str], schema: StructType) -> DataFrame:
        if not paths:
            return create_local_frame(self.spark, [], schema)
        return self.spark.read.schema(schema).parquet(*paths, recursiveFileLookup=True)

    def _change(
        self,
        df: DataFrame | None,
        batch: MicroBatch | None,
        replaced: Collection[int] | None,
        versions: DataFrame | None = None,
    ) -> None:
        if self.has_taken(batch):
            return
        previous = self._manifest()
        version = previous.version + 1
        previously_written = set(self._written)
        folders, amendments = (
            {
                name: part
                for name, part in entries.items()
                if replaced is not None and part not in replaced
            }
            for entries in (previous.folders, previous.amendments)
        )
        if df is not None:
            folders |= self._write(self._conform(df), version)
        if versions is not None:
            amendments |= self._write(
                self._conform(versions).selectExpr("*", f"{version}L as amended_in"),
                version,
            )
        self._publish(previous, folders, amendments, batch)
        # Delete stale data so that a stream does not fill the disk. Only directories written by this instance
        # are deleted, and only once they are two versions old, so that in-flight reads can finish.
        for name in (
            previously_written - previous.folders.keys() - previous.amendments.keys()
        ):
            self._written.pop(name).remove()

    def _conform(self, df: DataFrame) -> DataFrame:
        """Select and cast columns to match the table schema, using defaults for missing columns."""
        defaults = {
            name: default
            for name, default in self.spec.defaults.items()
            if name not in df.columns
        }
        return df.selectExpr(
            *(
                f"cast({defaults.get(column.name, column.name)} as {column.dataType.simpleString()}) as {column.name}"
                for column in self.spec.schema
            )
        )

    def _write(self, df: DataFrame, version: int) -> Folders:
        """Write ``df`` to new directories and return their manifest entries."""
        target = OwnLocation.new(self.spark, f"{self._root.path}/{version:08d}")
        name = target.path.rpartition("/")[2]
        if not self.spec.partition:
            df.write.parquet(target.path)
            self._written[name] = target
            return {name: None}
        # Without rebalancing, every task would write a file to every partition. Large partitions are still split.
        rebalanced_df = df.selectExpr("*", f"{self.spec.partition} as part").hint(
            "rebalance", "part"
        )
        rebalanced_df.write.parquet(target.path, partitionBy="part")
        partition_dirs = target.names("part=*")
        self._written |= {f"{name}/{part}": target / part for part in partition_dirs}
        return {
            f"{name}/{part}": int(part.removeprefix("part=")) for part in partition_dirs
        }

    def _manifest(self) -> _Manifest:
        version = self._manifests.version()
        if not version:
            return _Manifest(0, {}, {}, {})
        document = self._manifests.read(version)
        if document["schema"] != self.spec.schema.simpleString():
            raise ValueError(
                f"{self._root.path} holds a table with other columns: {document['schema']}"
            )
        return _Manifest(
            version,
            document["folders"],
            document.get("amendments", {}),
            document["batches"],
        )

    def _publish(
        self,
        previous: _Manifest,
        folders: Folders,
        amendments: Folders,
        batch: MicroBatch | None,
    ) -> None:
        batches = previous.batches | ({batch.stream: batch.number} if batch else {})
        contents = {"folders": folders, "amendments": amendments, "batches": batches}
        self._manifests.add(
            {"schema": self.spec.schema.simpleString(), **contents},
            previous.version + 1,
        )
