"""Near-duplicate detection with SimHash: documents match if their fingerprints are within a small Hamming distance.

Fingerprints are deduplicated first. Their bits are then split into more blocks than the maximum distance, so any two
matching fingerprints agree on some combination of blocks and share that combination's bucket (Manku et al., 2007).
Oversized buckets are split recursively on their remaining bits. Comparisons within a bucket are bit-sliced, and each
bucket emits only a spanning forest of its matches. No match is missed.
"""

from functools import reduce
from itertools import combinations, pairwise, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    expr,
    isnull,
    lit,
    nvl,
    sort_array,
    struct,
    xxhash64,
)

from txn_analytics.functions.scalars import integers
from txn_analytics.llm.bit_slices import find_component_roots
from txn_analytics.llm.components import connected_components
from txn_analytics.llm.texts import batch_slices, make_text_udf
from txn_analytics.operators.blocks import Batches
from txn_analytics.operators.joins import look_up
from txn_analytics.runtime import materialize

SHINGLE_WORDS, MAX_DISTANCE = 4, 4
# Buckets with more fingerprints than this are split.
MAX_BUCKET_ROWS = 8192
_HASH_SEED = 42
_TARGET_BUCKET_ROWS = 512
_BATCH_ROWS = 1 << 16


def simhash(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute a text's SimHash as a long. A bit is set if it is set in over half of the shingles' XXH64 hashes.

    Words are split on ASCII whitespace, and A-Z is lowercased. Every occurrence of a shingle counts. A text with
    too few words is treated as a single shingle, and a null, empty or blank text has fingerprint 0.
    """

    def hash_block(texts: pa.LargeBinaryArray) -> pa.Array:
        return pa.array(
            [
                _compute_fingerprint(text.lower().split(), shingle_words)
                for text in texts.to_pylist()
            ],
            pa.int64(),
        )

    return make_text_udf(hash_block, "long")(text)


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return doc_id, fingerprint and component_id (the smallest id in the connected component) for each input row.

    Texts without words are matched like any others. Each row is matched on its own text, even if its id is duplicated
    or null; component_id is null if every id in the component is null. Empty input returns no rows. Other columns
    are ignored.
    """
    fingerprints = docs.select(
        "doc_id", simhash("text", shingle_words).alias("fingerprint")
    )
    grouped = _with_component_min(fingerprints, "doc_id", max_distance)
    return grouped.selectExpr("doc_id", "fingerprint", "first as component_id")


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one unmodified row from each near-duplicate group, choosing the smallest id.

    Null ids sort last, and ties are broken by the text hash, then by a hash of the whole row. Null and empty texts
    form one group. All columns are preserved, regardless of name. Empty input returns no rows.
    """
    keys = {
        "unnamed": isnull("doc_id"),
        "number": nvl("doc_id", lit(0)),
        "text_hash": xxhash64("text"),
    }
    key_cols = [key.alias(name) for name, key in keys.items()]
    hashed = docs.select(
        struct(*key_cols).alias("identity"),
        simhash("text", shingle_words).alias("fingerprint"),
    )
    keys_to_keep = (
        _with_component_min(hashed, "identity", max_distance)
        .filter("identity = first")
        .select("identity.*")
    )
    # The deduplication and the semi join use the same keys, so the texts are shuffled only once.
    keyed = docs.select(*key_cols, struct("*").alias("row"))
    deduplicated = keyed.groupBy(*keys).agg(
        expr("min_by(row, xxhash64(string(row))) as row")
    )
    return deduplicated.join(keys_to_keep.distinct(), list(keys), "left_semi").select(
        "row.*"
    )


def hamming_edges(
    fingerprints: DataFrame, max_distance: int, bucket_rows: int = MAX_BUCKET_ROWS
) -> DataFrame:
    """Return edges (one, other) between distinct fingerprints that give the same components as all matching pairs."""
    entries = hamming_buckets(fingerprints, max_distance, bucket_rows)
    members = (
        entries.groupBy("bucket")
        .agg(collect_list("fingerprint").alias("members"))
        .filter("size(members) > 1")
    )

    def build_spanning_forests(batches: Batches) -> Batches:
        for (buckets,) in batches:
            sizes = buckets.value_lengths().to_numpy()
            for chunk in batch_slices(sizes, _BATCH_ROWS):
                values = buckets[chunk].flatten().to_numpy()
                roots = values[
                    find_component_roots(
                        values.view(np.uint64), sizes[chunk], max_distance
                    )
                ]
                yield pa.record_batch(
                    {"one": values[values != roots], "other": roots[values != roots]}
                )

    return members.select(sort_array("members")).mapInArrow(
        build_spanning_forests, "one long, other long"
    )


def hamming_buckets(
    fingerprints: DataFrame, max_distance: int, bucket_rows: int = MAX_BUCKET_ROWS
) -> DataFrame:
    """Return (bucket, fingerprint) rows, at most ``bucket_rows`` per bucket. Every matching pair shares a bucket."""
    if not 0 <= max_distance < bucket_rows.bit_length():
        raise ValueError(
            f"the distance must be from 0 to {bucket_rows.bit_length() - 1} bits"
        )
    masks = integers(_bucket_masks(fingerprints.count(), max_distance))
    pending = fingerprints.selectExpr(
        "fingerprint", "0L as bucket", f"{masks} as masks"
    )
    finished = []
    # Split an oversized bucket by distributing the bits outside its mask round-robin over max_distance + 1 masks.
    free_bits = "filter(transform(sequence(0, 63), place -> shiftleft(1L, place)), bit -> (mask & bit) = 0)"
    new_bits = f"filter({free_bits}, (bit, no) -> no % {max_distance + 1} = turn)"
    widened = f"transform(sequence(0, {max_distance}), turn -> aggregate({new_bits}, mask, (wide, bit) -> wide | bit))"
    while True:
        entries = pending.selectExpr(
            "fingerprint", "bucket", "explode(masks) as mask"
        ).withColumn("bucket", expr("xxhash64(bucket, mask, fingerprint & mask)"))
        sizes = entries.groupBy("bucket", "mask").count()
        oversized = materialize(
            sizes.filter(col("count") > bucket_rows).selectExpr(
                "bucket", f"{widened} as masks"
            )
        )
        if not (num_oversized := oversized.count()):
            return reduce(
                DataFrame.union,
                (df.select("bucket", "fingerprint") for df in (*finished, entries)),
            )
        joined = look_up(
            entries, oversized, "bucket", "fingerprint", num_oversized, "left"
        )
        finished.append(joined.filter("masks is null"))
        pending = materialize(joined.filter("masks is not null"))


def _with_component_min(df: DataFrame, column: str, max_distance: int) -> DataFrame:
    """Add ``first``, the minimum of ``column`` over the connected component of each row's fingerprint."""
    df = materialize(df)
    groups = materialize(
        df.groupBy("fingerprint").agg(
            F.min(column).alias("first"), F.count("*").alias("rows")
        )
    )
    roots = connected_components(
        hamming_edges(groups.select("fingerprint"), max_distance)
    )
    components = roots.union(roots.select("root", "root").distinct()).toDF(
        "fingerprint", "root"
    )
    joined = groups.join(components, "fingerprint", "left")
    matched = materialize(
        joined.filter("rows > 1 or root is not null").withColumn(
            "root", nvl("root", "fingerprint")
        )
    )
    count = matched.count()
    minimums = matched.groupBy("root").agg(F.min("first").alias("first"))
    mapping = look_up(
        matched.select("fingerprint", "root"), minimums, "root", "fingerprint", count
    ).drop("root")
    return look_up(df, mapping, "fingerprint", column, count, "left").withColumn(
        "first", coalesce("first", column)
    )


def _bucket_masks(num_fingerprints: int, max_distance: int) -> list[int]:
    """Return signed bit masks such that any matching pair agrees under at least one. Larger inputs get wider masks."""
    key_blocks = 1
    while (
        num_fingerprints >> 64 * key_blocks // (key_blocks + max_distance)
        > _TARGET_BUCKET_ROWS
    ):
        key_blocks += 1
    bounds = [
        64 * i // (key_blocks + max_distance)
        for i in range(key_blocks + max_distance + 1)
    ]
    block_masks = [(1 << stop) - (1 << start) for start, stop in pairwise(bounds)]
    return (
        np.array(
            [sum(combo) for combo in combinations(block_masks, key_blocks)], np.uint64
        )
        .view(np.int64)
        .tolist()
    )


def _compute_fingerprint(words: list[bytes], shingle_words: int) -> int:
    width = min(shingle_words, len(words))
    num_shingles = len(words) - width + 1
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, num_shingles, _BATCH_ROWS):
        shifted = (
            words[offset : offset + _BATCH_ROWS]
            for offset in range(start, start + width)
        )
        hashes = np.fromiter(
            map(
                xxhash.xxh64_intdigest,
                map(b" ".join, zip(*shifted)),
                repeat(_HASH_SEED),
            ),
            np.uint64,
        )
        bit_counts += (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.int32)
        )
    return np.packbits(2 * bit_counts > num_shingles).view(np.int64).item()
