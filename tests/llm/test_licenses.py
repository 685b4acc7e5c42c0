"""Test license scanning against a brute-force reference that compares every block with every template."""

import random
import re

import pytest

from tests.llm.documents import (
    EDGE_CASE_TEXTS,
    documents,
    sort_rows,
    prose,
    read_sample_table,
    with_conflicting_columns,
)
from txn_analytics.llm import queries
from txn_analytics.llm.licenses import (
    LICENSE_NAMES,
    LICENSE_NOTICES,
    WORD_PATTERN,
    LicenseTemplate,
    scan_licenses,
)


def reference_license_scan(doc_id, text, threshold=0.85) -> tuple:
    words = re.findall(WORD_PATTERN, (text or "").encode().lower().decode())
    phrases = [(name.label, name.words) for name in LICENSE_NAMES]
    templates = [(notice.label, set(notice.words)) for notice in LICENSE_NOTICES]
    name_matches = [
        (pos, label)
        for label, name in phrases
        for pos in range(len(words))
        if words[pos : pos + len(name)] == name
    ]
    blocks = (
        (start, set(words[start : start + 64]))
        for start in range(0, max(len(words) - 32, 1), 32)
    )
    candidates = (
        (start, label, len(block & template) / len(template))
        for start, block in blocks
        for label, template in templates
    )
    matches = sorted(candidate for candidate in candidates if candidate[2] >= threshold)
    starts = [pos for pos, _ in name_matches]
    name_labels = {label for _, label in name_matches}
    labels = ",".join(sorted(name_labels)), ",".join(
        sorted(name_labels | {label for _, label, _ in matches})
    )
    score = (
        1.0
        if name_matches
        else max((containment for _, _, containment in matches), default=0.0)
    )
    first_pos = min(starts, default=None)
    last_pos = max(starts, default=None)
    return (
        doc_id,
        len(words),
        len(name_matches),
        first_pos,
        last_pos,
        *labels,
        score,
        matches,
    )


def collect_license_scan(docs, **options) -> list[tuple]:
    return sort_rows(
        (*row[:-1], [*map(tuple, row.matches)])
        for row in scan_licenses(docs, **options).collect()
    )


def test_query_matches_reference_scan(spark, sample_dir, without_python):
    docs = read_sample_table(sample_dir)
    expected = [
        reference_license_scan(*row)[:-1] for row in zip(docs.doc_id, docs.text)
    ]
    assert sort_rows(
        queries.license_scan(spark, sample_dir).drop("matches").collect()
    ) == sort_rows(expected)


@pytest.mark.parametrize("threshold", [0.5, 0.85, 1.0])
def test_filters_have_no_false_negatives_on_corrupted_notices(spark, threshold):
    rng, rows = random.Random(1), []
    for doc_id in range(300):
        # Build synthetic notices by dropping and shuffling words.
        words = [
            word
            for notice in rng.sample(LICENSE_NOTICES, 2)
            for word in notice.text.split()
            if rng.random() < 0.85
        ]
        rows.append(
            (
                doc_id,
                "\n".join(
                    [
                        prose(doc_id % 70, doc_id),
                        *rng.sample(words, len(words)),
                        prose(40, -doc_id),
                    ]
                ),
            )
        )
    expected = [reference_license_scan(*row, threshold) for row in rows]
    assert sum(bool(row[-1]) for row in expected) > 100
    assert collect_license_scan(
        documents(spark, rows), threshold=threshold
    ) == sort_rows(expected)


def test_scans_edge_case_rows_independently(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "cc CC-by cc_by\nby MIT",
        "mit licenseé MİT license mit license",
        "apache\n\nLICENSE",
    ]
    rows = [(None, text) for text in texts * 2] + [
        (1, f"MIT license {prose(200_000, 1)} all rights reserved")
    ]
    docs = with_conflicting_columns(
        documents(spark, rows), "words", "row_id", "label", "matches", "score"
    )
    assert collect_license_scan(docs) == sort_rows(
        reference_license_scan(*row) for row in rows
    )


def test_long_template_matches_at_any_offset_and_short_templates_use_short_blocks(
    spark,
):
    # A synthetic license with 200 distinct words.
    terms = " ".join(f"term{index}" for index in range(200))
    templates = [
        LicenseTemplate("long", terms),
        LicenseTemplate("short", "for our eyes"),
    ]
    rows = [
        (offset, f"for {prose(offset, offset)} {terms} our {prose(300, -offset)} eyes")
        for offset in range(0, 300, 7)
    ]
    rows += [(-1, terms[: len(terms) // 2]), (-2, f"{terms} for our eyes")]
    results = {
        row.doc_id: row
        for row in scan_licenses(
            documents(spark, rows), templates, threshold=1.0
        ).collect()
    }
    assert (results.pop(-1).labels, results.pop(-2).labels) == ("", "long,short")
    assert {row.labels for row in results.values()} == {"long"}
    assert all(
        0 <= offset + 1 - match.first_word <= 512 - 200
        for offset, row in results.items()
        for match in row.matches
    )


def test_handles_empty_input_and_custom_templates(spark):
    assert collect_license_scan(documents(spark, [])) == []
    docs = documents(spark, [(1, "For our eyes only. MIT License")])
    custom_templates = [LicenseTemplate("secret", "only for our eyes")]
    assert scan_licenses(docs, custom_templates).first().labels == "mit,secret"
    assert scan_licenses(docs, custom_templates, names=[]).first().labels == "secret"
    assert scan_licenses(docs, []).first().labels == "mit"
    with pytest.raises(ValueError, match="need words"):
        scan_licenses(docs, [LicenseTemplate("blank", "...")])
