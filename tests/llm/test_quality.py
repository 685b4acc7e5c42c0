import numpy as np
import pyarrow as pa
import pytest
import xxhash

from tests.comparison import to_pandas
from tests.llm.documents import (
    EDGE_CASE_TEXTS,
    documents,
    prose,
    read_sample_table,
    with_conflicting_columns,
)
from txn_analytics.llm import queries
from txn_analytics.llm.quality import fit_quality
from txn_analytics.llm.word_vectors import fit_word_vectors
from txn_analytics.runtime import create_local_frame


def junk(words: int, seed: int) -> str:
    """Generate synthetic spam: uppercase text with exclamation marks, or a single repeated word."""
    text = prose(words, seed)
    return (
        text.upper().replace(" ", "!! ") if seed % 2 else f"{text.split()[0]} " * words
    )


def labels(spark, rows):
    return create_local_frame(spark, rows, "doc_id long, quality int")


@pytest.fixture(scope="module")
def model(spark):
    rows = [(i, (prose if i % 3 else junk)(20 + i, i)) for i in range(240)]
    label_rows = [(i, int(i % 3 > 0)) for i in range(240)]
    edge_case_rows = [
        rows[1],
        (1, "another text"),
        (None, "no id"),
        (300, None),
        (301, " "),
    ]
    edge_case_labels = [
        label_rows[1],
        (2, 0),
        (None, 0),
        (4, None),
        (5, 7),
        (300, 1),
        (301, 1),
        (999, 0),
    ]
    docs = with_conflicting_columns(
        documents(spark, rows + edge_case_rows), "quality", "pooled"
    )
    return fit_quality(
        docs,
        with_conflicting_columns(labels(spark, label_rows + edge_case_labels), "text"),
        max_examples=200,
    )


def test_held_out_predictions_are_accurate_without_label_leakage(
    spark, sample_dir, tmp_path
):
    result = to_pandas(queries.quality_scores(spark, sample_dir), "doc_id")
    labels_df = read_sample_table(sample_dir, "labels")
    assert (
        len(result) == len(read_sample_table(sample_dir))
        and (result.predicted == (result.score >= 0.5)).all()
    )
    holdout = result[result.held_out].merge(labels_df)
    assert (holdout.predicted == holdout.quality).mean() > 0.97 and (
        (holdout.score - holdout.quality) ** 2
    ).mean() < 0.02

    labels_df.loc[labels_df.doc_id.isin(holdout.doc_id), "quality"] = 0
    labels_df.to_parquet(tmp_path / "labels.parquet")
    read_sample_table(sample_dir).assign(lang="xx", source="other")[::-1].to_parquet(
        tmp_path / "documents.parquet"
    )
    rerun_result = to_pandas(queries.quality_scores(spark, str(tmp_path)), "doc_id")
    np.testing.assert_allclose(rerun_result.score, result.score, atol=1e-9)


def test_word_vector_is_index_vector_plus_context_from_same_document(spark):
    texts = ["a b c d", "b $$ a", None, "d"]
    num_buckets = 1024
    index_vectors = fit_word_vectors(documents(spark, []), num_buckets).table
    fitted = fit_word_vectors(documents(spark, enumerate(texts)), num_buckets)
    buckets = {
        word: xxhash.xxh64_intdigest(word.encode()) % num_buckets
        for word in ("a", "b", "c", "d", "$$")
    }
    for word, neighbors in {"a": "b c b $$", "d": "b c", "$$": "a b"}.items():
        context = sum(
            index_vectors[buckets[neighbor]] for neighbor in neighbors.split()
        )
        np.testing.assert_allclose(
            fitted.table[buckets[word]],
            index_vectors[buckets[word]] + context / np.linalg.norm(context),
            1e-6,
        )
    (pooled,) = fitted.pool(pa.array([b"a$$ a d"], pa.large_binary()))
    np.testing.assert_allclose(
        pooled[:-3],
        fitted.table[[buckets[word] for word in ("a", "$$", "a", "d")]].mean(0),
        0,
        1e-6,
    )


def test_scores_edge_case_and_long_texts_without_truncation(spark, model):
    texts = [
        prose(300, 1000),
        prose(300, 1000),
        prose(800_000, 7),
        prose(3000, 8) + " " + junk(90_000, 9),
        *EDGE_CASE_TEXTS,
    ]
    docs = with_conflicting_columns(documents(spark, enumerate(texts)), "score")
    scores = [row[1] for row in sorted(docs.select("doc_id", model.score()).collect())]
    assert scores[0] == pytest.approx(scores[1]) and min(scores[:3]) > 0.5 > scores[3]
    assert scores[4:7] == [0, 0, 0] and all(0 <= score <= 1 for score in scores)
    filtered_df = model.keep_good(docs)
    assert filtered_df.columns == docs.columns
    assert sorted(row.doc_id for row in filtered_df.collect()) == [
        i for i, score in enumerate(scores) if score >= 0.5
    ]


def test_handles_empty_input_and_single_class_labels(spark, model):
    docs = documents(spark, [(1, "some words"), (2, None)])
    assert model.keep_good(documents(spark, [])).count() == 0
    untrained_model = fit_quality(documents(spark, []), labels(spark, []))
    assert sorted(row[0] for row in docs.select(untrained_model.score()).collect()) == [
        0,
        0.5,
    ]
    assert [
        row.doc_id
        for row in fit_quality(docs, labels(spark, [(1, 1)])).keep_good(docs).collect()
    ] == [1]
