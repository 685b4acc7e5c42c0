from collections import Counter

import pytest
from pyspark.sql.functions import xxhash64

from tests.llm.documents import (
    EDGE_CASE_TEXTS,
    documents,
    prose,
    with_conflicting_columns,
)
from txn_analytics.llm.fingerprints import as_hex, fingerprint, estimate_similarity


def generalised_jaccard(left_text: str, right_text: str) -> float:
    left, right = (
        Counter(text.encode().lower().split()) for text in (left_text, right_text)
    )
    return (left & right).total() / (left | right).total()


def test_collision_rate_approximates_generalised_jaccard_similarity(spark):
    base = prose(400, 1)
    pairs = [
        ("a", "a a a a"),
        ("a " * 900 + "b", "a " * 300 + "b " * 300),
        (base, f"{base} {base}"),
        (base, base[:1500] + prose(150, 2)),
        (base, prose(400, 3)),
        (base, prose(400, 3, "жи")),
        (base, " ".join(reversed(base.upper().split()))),
    ]
    docs = documents(
        spark, [(doc_id, *pair) for doc_id, pair in enumerate(pairs)], ", other string"
    )
    similarity_df = docs.select(
        "doc_id",
        estimate_similarity(fingerprint("text", 4096), fingerprint("other", 4096)),
    )
    expected = [generalised_jaccard(*pair) for pair in pairs]
    assert [row[1] for row in sorted(similarity_df.collect())] == pytest.approx(
        expected, abs=0.025
    )


def test_fingerprint_depends_only_on_full_document_text(spark):
    long_text = prose(900_000, 4)
    texts = [*EDGE_CASE_TEXTS, long_text, long_text + " tail" * 900_000]
    docs = with_conflicting_columns(
        documents(spark, [(None, text) for text in texts * 2]), "fingerprint"
    )
    fingerprints_df = docs.select(
        xxhash64("text").alias("of"), fingerprint("text").alias("fingerprint")
    )
    assert fingerprints_df.count() == 2 * len(
        texts
    ) and fingerprints_df.distinct().count() == len(texts)

    hex_df = documents(spark, enumerate(texts)).select(
        "doc_id", as_hex(fingerprint("text"))
    )
    digests = [row[1] for row in sorted(hex_df.collect())]
    assert digests[:3] == ["0" * 256] * 3 and digests[5] == digests[6]
    assert len(set(digests)) == len(texts) - 3 and all(
        bytes.fromhex(digest).hex() == digest for digest in digests
    )


@pytest.mark.parametrize("rows", [[], [(1, None)]], ids=["no rows", "no words"])
def test_fingerprint_handles_empty_input_and_null_text(spark, rows):
    assert documents(spark, rows).select(fingerprint("text", 2)).collect() == [
        ([0, 0],)
    ] * len(rows)
