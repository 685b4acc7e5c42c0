from itertools import combinations

import numpy as np
import pytest
import xxhash

from tests.comparison import to_pandas
from tests.llm.documents import (
    EDGE_CASE_TEXTS,
    documents,
    sort_rows,
    prose,
    read_sample_table,
    with_conflicting_columns,
)
from txn_analytics.llm import queries, simhash
from txn_analytics.llm.bit_slices import find_component_roots
from txn_analytics.llm.components import connected_components
from txn_analytics.llm.simhash import (
    drop_near_duplicates,
    hamming_buckets,
    hamming_edges,
    near_duplicate_groups,
)
from txn_analytics.runtime import create_local_frame


def reference_simhash(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    starts = range(max(len(words) - 3, 1) if words else 0)
    hashes = np.array(
        [xxhash.xxh64_intdigest(b" ".join(words[i : i + 4]), 42) for i in starts],
        np.uint64,
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def reference_component_roots(fingerprints, radius: int = 4) -> list[int]:
    values = np.array(fingerprints, np.uint64)
    adjacency = np.bitwise_count(values[:, None] ^ values) <= radius
    roots = np.arange(len(values))
    while (
        (min_neighbor_roots := np.where(adjacency, roots, len(values)).min(axis=1))
        != roots
    ).any():
        roots = min_neighbor_roots[min_neighbor_roots]
    return roots.tolist()


def make_near_duplicate_fingerprints(
    count: int, seed: int, most_flips: int = 7, free_bits: int = 64
) -> np.ndarray:
    """Generate distinct fingerprints, most within a small Hamming distance of another."""
    rng = np.random.default_rng(seed)
    values = rng.integers(0, 2**64, 3, np.uint64).tolist()
    while len(values) < count:
        flipped_bits = rng.choice(
            free_bits, rng.integers(1, most_flips + 1), replace=False
        ).tolist()
        values.append(
            values[rng.integers(len(values))] ^ sum(1 << bit for bit in flipped_bits)
        )
    return rng.permutation(np.unique(np.array(values, np.uint64)))


@pytest.mark.parametrize("radius", [0, 1, 3, 4, 7, 8, 30])
def test_bit_sliced_component_roots_match_reference(radius):
    buckets = [
        make_near_duplicate_fingerprints(size, size, most_flips=radius + 3)[:size]
        for size in (1, 2, 61, 64, 65, 700, 3)
    ]
    offsets = np.cumsum([0, *map(len, buckets)])
    expected = [
        offset + root
        for offset, bucket in zip(offsets, buckets)
        for root in reference_component_roots(bucket, radius)
    ]
    assert (
        find_component_roots(np.concatenate(buckets), np.diff(offsets), radius).tolist()
        == expected
    )


@pytest.mark.parametrize(("rows", "tables"), [(10**5, 5), (10**8, 15), (10**10, 35)])
def test_four_bit_flips_preserve_at_least_one_bucket_key(rows, tables):
    masks = np.array(simhash._bucket_masks(rows, 4)).view(np.uint64)
    flips = np.array(
        [sum(bits) for bits in combinations([1 << bit for bit in range(0, 64, 3)], 4)],
        np.uint64,
    )
    assert len(masks) == tables and (flips[:, None] & masks == 0).any(axis=1).all()


def test_splitting_oversized_buckets_preserves_components(spark, many_partitions):
    values = np.unique(
        np.append(
            make_near_duplicate_fingerprints(700, 1),
            make_near_duplicate_fingerprints(900, 2, free_bits=24),
        ).view(np.int64)
    )
    fingerprints = create_local_frame(spark, zip(values.tolist()), "fingerprint long")
    entries = to_pandas(hamming_buckets(fingerprints, 4, bucket_rows=64))
    assert len(entries) > 10 * len(values) and entries.bucket.value_counts().max() <= 64
    roots = dict(
        connected_components(hamming_edges(fingerprints, 4, bucket_rows=64)).collect()
    )
    assert [roots.get(value, value) for value in values] == values[
        reference_component_roots(values.view(np.uint64))
    ].tolist()


def test_connected_components_on_chain_and_star_graphs(spark, monkeypatch):
    monkeypatch.setattr("txn_analytics.operators.joins.BROADCAST_ROWS", 0)
    chain = np.random.default_rng(3).permutation(200).tolist()
    edges = [
        *zip(chain, chain[1:]),
        *((5000, leaf) for leaf in range(1000, 3000)),
        (7000, 7000),
    ]
    roots = dict(
        connected_components(
            create_local_frame(spark, edges, "one long, other long")
        ).collect()
    )
    assert roots == dict.fromkeys(range(1, 200), 0) | dict.fromkeys(
        [*range(1001, 3000), 5000], 1000
    )


def test_simhash_groups_match_brute_force(spark, sample_dir):
    docs = read_sample_table(sample_dir).sort_values("doc_id", ignore_index=True)
    fingerprints = [reference_simhash(text) for text in docs.text]
    result = to_pandas(queries.simhash_groups(spark, sample_dir), "doc_id")
    assert result.fingerprint.tolist() == [f"{value:016x}" for value in fingerprints]
    assert (
        result.component_id.tolist()
        == docs.doc_id[reference_component_roots(fingerprints)].tolist()
    )


def test_edge_case_rows_are_grouped_by_text_and_deduplicated(spark):
    long_text = prose(150_000, 1)
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, long_text + " tail" * 5, long_text, "a b c d e"])
    ]
    rows += [
        (20, "twice"),
        (20, "twice"),
        (20, "same id"),
        (None, "one two"),
        (None, "no id"),
        (None, "No id"),
    ]
    docs = with_conflicting_columns(
        documents(spark, rows), "fingerprint", "identity", "first", "component_id"
    )
    fingerprints = [reference_simhash(text) for _, text in rows]
    roots = reference_component_roots(fingerprints)
    assert roots[:3] == [0, 0, 0] and roots[8] == 7

    actual = [
        (doc_id, value % 2**64, root_id)
        for doc_id, value, root_id in near_duplicate_groups(docs).collect()
    ]
    expected = [
        (row[0], value, rows[root][0])
        for row, value, root in zip(rows, fingerprints, roots)
    ]
    assert sort_rows(actual) == sort_rows(expected)
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert sort_rows(deduped_df.select("doc_id", "first").collect()) == sort_rows(
        (rows[root][0], "extra") for root in set(roots)
    )


def test_empty_input_returns_no_rows(spark):
    docs = documents(spark, [])
    assert (
        near_duplicate_groups(docs).count() == drop_near_duplicates(docs).count() == 0
    )
