import math

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from tests.comparison import assert_same_rows, to_pandas
from tests.llm.documents import (
    EDGE_CASE_TEXTS,
    documents,
    sort_rows,
    prose,
    read_sample_table,
    with_conflicting_columns,
)
from txn_analytics.llm import queries
from txn_analytics.llm.mixing import cyclic_weights, plan_mix
from txn_analytics.runtime import create_local_frame


def make_docs_with_source(spark, rows):
    return documents(spark, rows, ", source string")


def weights(spark, weight_by_source):
    return create_local_frame(
        spark, weight_by_source.items(), "source string, weight double"
    )


def test_source_mix_meets_targets_within_half_a_document(spark, sample_dir):
    docs = read_sample_table(sample_dir).sort_values("doc_id", ignore_index=True)
    result = to_pandas(queries.source_mix(spark, sample_dir), "doc_id")
    assert result["size"].tolist() == [len(text.encode().split()) for text in docs.text]
    weight_by_source = {
        source: (5, 2, 1)[i % 3] for i, source in enumerate(sorted(set(docs.source)))
    }
    for source, rows in result.groupby("source"):
        target = (
            result["size"].sum()
            * weight_by_source[source]
            / sum(weight_by_source.values())
        )
        assert rows.target.tolist() == pytest.approx([target] * len(rows))
        assert set(rows.source_size) == {rows["size"].sum()}
        assert abs(rows.taken.sum() - target) <= rows["size"].max() / 2
        assert set(rows.copies - target // rows["size"].sum()) <= {0, 1}


def test_excess_budget_is_redistributed_until_targets_fit_caps(spark):
    counts = {"B": 2, "a": 12, "é": 66, None: 20}
    rows = [
        (f"{source} w", source)
        for source, count in counts.items()
        for _ in range(count)
    ]
    docs = make_docs_with_source(
        spark, [(doc_id, *row) for doc_id, row in enumerate(rows)]
    )
    weights_df = cyclic_weights(docs, (5, 2, 1))
    assert dict(weights_df.collect()) == {"B": 5, "a": 2, "é": 1, None: 5}
    result = (
        plan_mix(docs, weights_df, budget=300)
        .decisions()
        .groupBy("source")
        .agg(F.max("target"), F.sum("taken"))
    )
    assert set(result.collect()) == {
        ("B", 12, 12),
        ("a", 72, 72),
        ("é", 96, 96),
        (None, 120, 120),
    }


def test_sampling_selects_lowest_keys_weights_by_quality_and_ignores_partitioning(
    spark, many_partitions
):
    docs = make_docs_with_source(
        spark,
        [(i, "word " * (1 + i % 7), "hot" if i % 4 else "cold") for i in range(6000)],
    )
    options = {"quality": expr("if(doc_id % 3 = 0, 4, 1)"), "budget": 4000}
    mix = plan_mix(docs, weights(spark, {"hot": 3, "cold": 1}), **options)
    result = to_pandas(
        mix.decisions().join(docs.select("doc_id", mix.key.alias("key")), "doc_id"),
        "key",
    )
    for _, rows in result.groupby("source"):
        assert (
            rows.copies.tolist()
            == (rows["size"].cumsum() - rows["size"] / 2 < rows.target).tolist()
        )
    rates = result.groupby(result.doc_id % 3 == 0).copies.mean()
    assert math.log(1 - rates[True]) / math.log(1 - rates[False]) == pytest.approx(
        4, rel=0.2
    )
    repartitioned_mix = plan_mix(
        docs.repartition(7), weights(spark, {"hot": 3, "cold": 1}), **options
    )
    assert_same_rows(repartitioned_mix.decisions(), mix.decisions())


def test_edge_case_rows_are_replicated_as_planned(spark):
    rows = [(doc_id, text, None) for doc_id, text in enumerate(EDGE_CASE_TEXTS)]
    rows += [
        (None, "no id", "a"),
        (20, "twice", "a"),
        (20, "twice", "a"),
        (21, prose(200_000, 1), "long"),
    ]
    docs = with_conflicting_columns(
        make_docs_with_source(spark, [*rows, (22, "unweighted", "b")]),
        "size",
        "origin",
        "epochs",
        "copies",
    )
    mix = plan_mix(docs, weights(spark, {None: 1, "a": 1, "long": 1, "b": None}))
    decisions = mix.decisions().collect()
    assert len(decisions) == len(rows) + 1 and all(
        row.taken == row.size * row.copies for row in decisions
    )
    assert {row.source: row.copies for row in decisions} == {
        None: 3,
        "a": 3,
        "long": 1,
        "b": 0,
    }
    assert [row.size for row in decisions if row.doc_id in (0, 1, 2)] == [0, 0, 0]
    mixed_df = mix.apply(docs)
    assert mixed_df.columns == docs.columns
    expected = [(row.doc_id, "extra") for row in decisions for _ in range(row.copies)]
    assert sort_rows(mixed_df.select("doc_id", "copies").collect()) == sort_rows(
        expected
    )


def test_heavily_duplicated_row_is_sampled_within_budget(spark, many_partitions):
    rows = [
        (i, "two words") if i % 3 else (7, "the same row again") for i in range(900)
    ]
    docs = with_conflicting_columns(
        make_docs_with_source(
            spark, [(*row, source) for row in rows for source in ("a", None)]
        ),
        "repeat_no",
    )
    mix = plan_mix(
        docs,
        weights(spark, {"a": 1, None: 4}),
        quality=expr("if(text like 'the%', 1e9, 1)"),
        budget=3500,
    )
    decisions = mix.decisions()
    assert decisions.count() == 1800
    assert dict(decisions.groupBy("source").sum("taken").collect()) == {
        "a": 700,
        None: 2800,
    }
    mixed_df = mix.apply(docs.repartition(5))
    assert mixed_df.columns == docs.columns
    expected = (
        decisions.where("copies > 0")
        .groupBy("source", "doc_id")
        .agg(F.sum("copies").alias("count"))
    )
    assert_same_rows(mixed_df.groupBy("source", "doc_id").count(), expected)


def test_documents_with_invalid_quality_are_sampled_last(spark):
    docs = make_docs_with_source(spark, [(doc_id, "word", "a") for doc_id in range(12)])
    quality = expr("get(array(null, double('nan'), 0, -1, 1, 1), int(doc_id % 6))")
    sampled_df = plan_mix(
        docs, weights(spark, {"a": 1}), quality=quality, budget=4
    ).apply(docs)
    assert sorted(row.doc_id for row in sampled_df.collect()) == [4, 5, 10, 11]


@pytest.mark.parametrize("rows", [[], [(1, None, None)]], ids=["no rows", "no words"])
def test_empty_corpus_produces_empty_mix(spark, rows):
    docs = make_docs_with_source(spark, rows)
    mix = queries.plan_standard_mix(docs)
    assert [row.taken for row in mix.decisions().collect()] == [0] * len(
        rows
    ) and mix.apply(docs).count() == 0
