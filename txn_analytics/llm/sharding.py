"""Sharding with a fixed set of virtual slots, implemented in pure Spark SQL.

Records are hashed into thousands of slots, and a small persisted map assigns each slot to a shard. When the data or
the number of shards changes, the map is updated by moving only the slots needed to balance shard sizes in bytes.

Identical texts hash to the same slot, and therefore the same shard. Duplicates that would fill more than half a shard
are salted by id instead. If that many also share an id, they are assigned to slots round-robin.
"""

import heapq
from collections.abc import Mapping
from dataclasses import asdict, dataclass, field, replace
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, pmod, struct, when, xxhash64

from txn_analytics.functions.scalars import integers
from txn_analytics.llm.repeats import number_duplicates
from txn_analytics.operators.ordering import add_running_totals
from txn_analytics.runtime import materialize
from txn_analytics.sources.files import VersionedJsonStore

RECORD_OVERHEAD = 16


@dataclass(frozen=True)
class SlotMap:
    """Slot-to-shard mapping, plus the hashes of skewed texts and records that must be spread across slots."""

    shards: int
    owners: list[int]
    spread_texts: list[int] = field(default_factory=list)
    spread_records: list[int] = field(default_factory=list)

    def slotted(self, records: DataFrame) -> DataFrame:
        """Add ``virtual_slot`` to rows with ``doc_id`` and ``text_hash``."""
        num_slots = len(self.owners)
        text_hash = col("text_hash")
        record_hash = _record_hash()
        slot = pmod(
            when(text_hash.isin(self.spread_texts), record_hash).otherwise(text_hash),
            lit(num_slots),
        )
        if self.spread_records:
            records = number_duplicates(
                records, when(record_hash.isin(self.spread_records), record_hash)
            )
            slot = (slot + col("repeat_no")) % num_slots
        return records.withColumn("virtual_slot", slot.cast("int"))

    def shard(self, slot: Column) -> Column:
        return expr(integers(self.owners))[slot].cast("int")

    def route(self, docs: DataFrame) -> DataFrame:
        """Add ``virtual_slot`` and ``shard`` to existing or new documents. Only skewed records are shuffled."""
        records = self.slotted(
            docs.select(
                struct("*").alias("row"), "doc_id", xxhash64("text").alias("text_hash")
            )
        )
        slot = col("virtual_slot")
        routed = (
            col("row")
            .withField("virtual_slot", slot)
            .withField("shard", self.shard(slot))
        )
        return records.select(routed.alias("row")).select("row.*")

    def rebalanced(
        self, slot_bytes: Mapping[int, int], num_shards: int, tolerance: float
    ) -> "SlotMap":
        """Return a map that balances bytes across ``num_shards`` shards while minimizing slot movement.

        Each shard retains, largest first, the slots that fit within ``tolerance`` above the mean shard size. The
        remaining slots, including those of removed shards, go to the least-loaded shard, also largest first.
        Unassigned empty slots are distributed round-robin so that future records spread evenly.
        """
        capacity = (1 + tolerance) * sum(slot_bytes.values()) / num_shards
        loads = [0] * num_shards
        unassigned = []
        retained_shards = range(min(num_shards, self.shards))
        owners = [
            owner if owner in retained_shards else slot % num_shards
            for slot, owner in enumerate(self.owners)
        ]
        for slot, size in sorted(
            slot_bytes.items(), key=lambda item: (-item[1], item[0])
        ):
            owner = self.owners[slot]
            if owner in retained_shards and (
                not loads[owner] or loads[owner] + size <= capacity
            ):
                loads[owner] += size
            else:
                unassigned.append(slot)
        load_heap = sorted((load, shard) for shard, load in enumerate(loads))
        for slot in unassigned:
            load, owners[slot] = load_heap[0]
            heapq.heapreplace(load_heap, (load + slot_bytes[slot], owners[slot]))
        return replace(self, shards=num_shards, owners=owners)


class ShardAssignment(NamedTuple):
    """A persisted slot map, its version, and a manifest with one row per record.

    The manifest has doc_id, size, text_crc32, virtual_slot, shard, and position (consecutive from 0 in each shard).
    """

    slot_map: SlotMap
    version: int
    manifest: DataFrame


def load_slot_map(
    spark: SparkSession, map_folder: str, version: int | None = None
) -> SlotMap:
    """Load a persisted slot map, defaulting to the latest version."""
    return SlotMap(**VersionedJsonStore(spark, map_folder).read(version))


def assign_shards(
    docs: DataFrame,
    num_shards: int,
    map_folder: str,
    num_slots: int = 8192,
    tolerance: float = 0.001,
) -> ShardAssignment:
    """Assign documents to shards of similar byte size, starting from the latest map in ``map_folder``, if any.

    If the map changes, it is saved there as the next version; the first version fixes ``num_slots``. A record's size
    is its text's UTF-8 length plus ``RECORD_OVERHEAD``; a null text has zero length and a null checksum. Every row
    gets its own position, including duplicates and rows with a null id, and records are never split. Ties between
    equally loaded shards go to the lowest shard number. Empty input returns a map and an empty manifest. Other
    columns are ignored, regardless of name.
    """
    store = VersionedJsonStore(docs.sparkSession, map_folder)
    version = store.version()
    stored_map = (
        SlotMap(**store.read(version)) if version else SlotMap(0, [0] * num_slots)
    )
    if not 0 < num_shards <= len(stored_map.owners):
        raise ValueError(f"there must be from 1 to {len(stored_map.owners)} shards")
    records = materialize(
        docs.selectExpr(
            "doc_id",
            f"coalesce(octet_length(text), 0) + {RECORD_OVERHEAD}L as size",
            "crc32(cast(text as binary)) as text_crc32",
            "xxhash64(text) as text_hash",
            "monotonically_increasing_id() as row_id",
        )
    )
    slot_map = _with_skewed_keys(stored_map, records, 2 * num_shards)
    slotted = slot_map.slotted(records)
    slot_map = slot_map.rebalanced(
        dict(slotted.groupBy("virtual_slot").sum("size").collect()),
        num_shards,
        tolerance,
    )
    if slot_map != stored_map:
        version += 1
        store.add(asdict(slot_map), version)

    assigned = slotted.withColumn("shard", slot_map.shard(col("virtual_slot")))
    order = struct("virtual_slot", "text_hash", "doc_id", "row_id")
    manifest = add_running_totals(assigned, ["shard"], order, {"rows": "1"}).selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "virtual_slot",
        "shard",
        "running_rows - 1 as position",
    )
    return ShardAssignment(slot_map, version, manifest)


def write_shards(docs: DataFrame, slot_map: SlotMap, path: str) -> None:
    """Write documents to a new directory as Parquet, partitioned by shard and sorted by position.

    The sort range-partitions the data, so a large shard is written by many tasks and each task opens few files.
    """
    slot_map.route(docs).orderBy(
        "shard", "virtual_slot", xxhash64("text"), "doc_id"
    ).write.parquet(path, partitionBy="shard")


def _record_hash() -> Column:
    return xxhash64("text_hash", "doc_id")


def _with_skewed_keys(slot_map: SlotMap, records: DataFrame, divisor: int) -> SlotMap:
    """Add duplicated texts and records exceeding ``1 / divisor`` of total bytes or rows (under 2 * divisor of each)."""
    num_rows, total_bytes = records.agg(count("*"), F.sum("size")).first()

    def find_skewed_keys(key: Column) -> set[int]:
        groups = records.groupBy(key.alias("key")).agg(
            count("*").alias("rows"), F.sum("size").alias("size")
        )
        skewed = groups.filter(
            f"rows > 1 and (rows > {num_rows // divisor} or size > {(total_bytes or 0) // divisor})"
        )
        return {group.key for group in skewed.collect()}

    skewed_texts = find_skewed_keys(col("text_hash"))
    skewed_records = find_skewed_keys(_record_hash()) if skewed_texts else set()
    return replace(
        slot_map,
        spread_texts=sorted(skewed_texts.union(slot_map.spread_texts)),
        spread_records=sorted(skewed_records.union(slot_map.spread_records)),
    )
