import numpy as np
import pyarrow as pa
import pytest

from tests.comparison import to_pandas
from tests.llm.documents import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    documents,
    prose,
    read_sample_table,
    with_conflicting_columns,
)
from txn_analytics.llm import queries
from txn_analytics.llm.language import NgramHasher, fit_language_model

LANGUAGES = sorted(SYLLABLES)


def make_labelled_docs(spark, rows):
    return documents(spark, rows, ", lang string")


def examples(count: int, num_words: int) -> list[tuple]:
    return [
        (doc_id, prose(num_words, doc_id, LANGUAGES[doc_id % 3]), LANGUAGES[doc_id % 3])
        for doc_id in range(count)
    ]


def to_binary_array(texts) -> pa.Array:
    return pa.array([text.encode() for text in texts], pa.large_binary())


def cosine_kernel(left_texts, right_texts) -> np.ndarray:
    def extract_ngrams(text):
        padded = f" {text.lower().replace('.', ' ')} "
        return {
            padded[start : start + length]
            for length in range(1, 5)
            for start in range(len(padded))
        }

    left_ngrams = [*map(extract_ngrams, left_texts)]
    right_ngrams = [*map(extract_ngrams, right_texts)]
    return np.array(
        [
            [len(a & b) / (len(a) * len(b)) ** 0.5 for b in right_ngrams]
            for a in left_ngrams
        ]
    )


@pytest.fixture(scope="module")
def model(spark):
    edge_cases = [
        (None, prose(30, 1), "ka"),
        (1, None, "xx"),
        (2, "123", "yy"),
        (3, prose(30, 3), None),
    ]
    return fit_language_model(
        with_conflicting_columns(
            make_labelled_docs(spark, examples(150, 30) * 2 + edge_cases),
            "class",
            "stratum",
        ),
        landmarks=30,
    )


def test_identifies_held_out_documents_without_label_leakage(
    spark, sample_dir, tmp_path
):
    docs = read_sample_table(sample_dir).sort_values("doc_id", ignore_index=True)
    result = to_pandas(queries.language_id(spark, sample_dir), "doc_id")
    assert (result.lang_pred == docs.lang)[
        result.held_out
    ].mean() > 0.99 and result.score.between(0, 1).all()

    docs.assign(lang=docs.lang.mask(result.held_out, "xx"), source="other").to_parquet(
        tmp_path / "documents.parquet"
    )
    masked = to_pandas(queries.language_id(spark, str(tmp_path)), "doc_id")
    assert masked.lang_pred.equals(
        result.lang_pred
    ) and masked.score.tolist() == pytest.approx(result.score.tolist())


def test_matches_kernel_ridge_regression_when_all_examples_are_landmarks(spark):
    rows = examples(12, 6)
    test_texts = [prose(8, 50 + index, lang) for index, lang in enumerate(LANGUAGES)]
    texts = [text for _, text, _ in rows]
    hasher = NgramHasher(hash_bits=20)
    fitted_model = fit_language_model(
        make_labelled_docs(spark, rows), ridge=0.1, spectrum=hasher
    )
    coefficients = np.linalg.solve(
        cosine_kernel(texts, texts) + 0.1 * np.eye(12),
        np.tile(np.eye(3), (4, 1)) - 1 / 3,
    )
    actual = hasher.products(to_binary_array(test_texts), fitted_model.weights)
    np.testing.assert_allclose(
        actual, cosine_kernel(test_texts, texts) @ coefficients, atol=2e-3
    )


def test_counts_each_ngram_once_in_long_text():
    long_features, short_features = NgramHasher().presence(
        to_binary_array(["a" * 65_533 + "bcde" + "a" * 200_000 + "z", "aaaabcdeaaaaz"])
    )
    assert long_features.tolist() == short_features.tolist()


def test_handles_edge_case_texts(spark, model):
    texts = [
        prose(30, 999, "жи").upper(),
        prose(400_000, 7, "öl"),
        "完全に別の文字",
        "12 + 3 = 15 \N{OTTER}",
        *EDGE_CASE_TEXTS[:3],
    ]
    docs = with_conflicting_columns(
        documents(spark, [*enumerate(texts), (0, texts[0])]), "lang", "score"
    )
    predictions = [
        row[1] for row in sorted(docs.select("doc_id", model.predict()).collect())
    ]
    assert model.languages == LANGUAGES and predictions[0] == predictions[1]
    assert [prediction.lang for prediction in predictions[1:3]] == [
        "жи",
        "öl",
    ] and predictions[3].score < 0.5
    assert predictions[4:] == [("und", 0.0)] * 4
    assert sorted(row.doc_id for row in model.keep_identified(docs).collect()) == [
        0,
        0,
        1,
    ]
    assert model.keep_identified(docs, ["öl"]).select("doc_id", "lang").collect() == [
        (1, "extra")
    ]


def test_handles_empty_input_and_single_language(spark, model):
    docs = make_labelled_docs(spark, [(1, "some words", "ka")])
    assert model.keep_identified(documents(spark, [])).count() == 0
    empty_model = fit_language_model(make_labelled_docs(spark, []))
    assert (
        docs.select(empty_model.predict()).first()[0] == ("und", 0)
        and empty_model.keep_identified(docs).count() == 0
    )
    assert docs.select(fit_language_model(docs).predict()).first()[0] == ("ka", 1)
