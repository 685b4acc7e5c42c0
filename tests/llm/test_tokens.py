"""Test token counting, encoding and decoding against a reference Viterbi implementation and SentencePiece."""

from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from tests.comparison import to_pandas
from tests.llm.documents import (
    EDGE_CASE_TEXTS,
    documents,
    sort_rows,
    prose,
    read_sample_table,
    with_conflicting_columns,
)
from txn_analytics.llm import queries
from txn_analytics.llm.encoding import decode, encode
from txn_analytics.llm.max_plus import (
    find_boundary_states,
    compute_transfer_matrix,
    regular_pieces,
)
from txn_analytics.llm.token_counts import count_tokens
from txn_analytics.llm.trie import Trie
from txn_analytics.llm.vocabulary import SCORE_UNIT, load_vocabulary

FRAGMENTS = [
    "inter",
    "nation",
    "al",
    "a",
    " ",
    "    ",
    "-",
    "====",
    "\n",
    "ство",
    "é",
    "漢",
    "\N{OTTER}",
]
TEXTS = st.lists(st.sampled_from(FRAGMENTS), min_size=1, max_size=30).map("".join)
AWKWARD = [
    "a" * 300,
    " " * 99,
    "internationalization" * 12,
    "\N{OTTER}a" * 70,
    "x" * 31,
    "y" * 32,
    "<s> </s> <0x41>",
]


@pytest.fixture(scope="module")
def unconstrained():
    return load_vocabulary(follow_merges=False)


@pytest.fixture(scope="module")
def viterbi(vocabulary):
    """Provide a reference Viterbi search that returns the score and token IDs of the most likely segmentation."""
    piece_ids = {
        surface: piece_id
        for piece_id, surface in enumerate(vocabulary.surfaces.to_pylist())
        if piece_id
    }
    max_piece_len = max(map(len, piece_ids))

    def segment(text: str) -> tuple[int, list[int]]:
        data, best = text.encode(), [(0, [])]
        for end in range(1, len(data) + 1):
            suffixes = (
                (start, piece_ids.get(data[start:end]))
                for start in range(max(end - max_piece_len, 0), end)
            )
            candidates = (
                (best[i][0] + vocabulary.scores[piece_id], [*best[i][1], piece_id])
                for i, piece_id in suffixes
                if piece_id
            )
            best.append(max(candidates, key=lambda candidate: candidate[0]))
        return best[-1]

    return segment


def build_trie(words, vocabulary) -> Trie:
    return Trie(
        pa.array([word.encode() for word in words], pa.large_binary()), vocabulary
    )


def split_into_spans(text: str, chunk_chars: int, vocabulary) -> list[str]:
    padded = " " * vocabulary.reach + text
    starts = range(0, len(text), chunk_chars)
    piece_ids = regular_pieces(vocabulary)
    chunks = [
        padded[start : start + chunk_chars + 2 * vocabulary.reach] for start in starts
    ]
    transfers = [
        compute_transfer_matrix(chunk, i == 0, chunk_chars, vocabulary, piece_ids)
        for i, chunk in enumerate(chunks)
    ]
    states = find_boundary_states([transfer.scores for transfer in transfers])
    boundaries = [
        start - transfer.leads[state]
        for start, transfer, state in zip(starts, transfers, states)
    ]
    return [text[start:stop] for start, stop in pairwise([*boundaries, len(text)])]


@settings(max_examples=60, deadline=None, database=None)
@given(words=st.lists(TEXTS | st.just(""), max_size=8))
def test_trie_matches_viterbi_with_one_node_per_prefix(unconstrained, viterbi, words):
    trie = build_trie(words, unconstrained)
    encoded = [word.encode() for word in words]
    assert list(zip(trie.scores[trie.terminals], trie.pieces().to_pylist())) == [
        viterbi(word) for word in words
    ]
    assert len(trie.scores) == len(
        {b"", *(word[: end + 1] for word in encoded for end in range(len(word)))}
    )


def test_trie_with_merge_order_matches_sentencepiece(vocabulary, library_model):
    pieces = list(regular_pieces(vocabulary))
    words = [
        "".join(triple)
        for triple in np.random.default_rng(1).choice(
            np.array(pieces, object), (30_000, 3)
        )
    ]
    actual = build_trie([f" {word}" for word in words + pieces], vocabulary).pieces()
    assert actual.to_pylist() == library_model.encode(words + pieces)


@settings(max_examples=60, deadline=None, database=None)
@given(
    text=st.lists(TEXTS, min_size=4, max_size=4).map("".join), size=st.integers(32, 40)
)
def test_scan_splits_text_at_token_boundaries(
    unconstrained, viterbi, vocabulary, library_model, text, size
):
    assert (
        sum(viterbi(span)[0] for span in split_into_spans(text, size, unconstrained))
        == viterbi(text)[0]
    )
    token_ids = (
        build_trie(split_into_spans(f" {text}", size, vocabulary), vocabulary)
        .pieces()
        .flatten()
    )
    assert token_ids.to_pylist() == library_model.encode(text)


@pytest.mark.parametrize("count", range(1, 8))
def test_max_plus_tree_reduction_finds_optimal_path(count):
    matrices = np.random.default_rng(count).normal(size=(count, 3, 3))
    paths = ((0, *inner, 0) for inner in product(range(3), repeat=count - 1))
    best_path = max(
        paths, key=lambda path: matrices[range(count), path[:-1], path[1:]].sum()
    )
    assert tuple(find_boundary_states(matrices)) == best_path


@pytest.mark.parametrize("chunk_chars", [32, 32_768], ids=["chunked", "whole"])
def test_unigram_ids_and_counts_match_sentencepiece(spark, unigram_file, chunk_chars):
    texts = [
        prose(25, 1, "öl"),
        prose(25, 2, "жи"),
        "  The quick\tbrown fox's \N{OTTER} understandings,\n123 ",
    ]
    expected = SentencePieceProcessor(model_file=unigram_file).encode(texts)
    unigram = load_vocabulary(unigram_file)
    docs = documents(spark, enumerate(texts))
    assert [
        row.ids for row in sorted(encode(docs, unigram, chunk_chars).collect())
    ] == expected
    assert [
        row.n_tokens
        for row in sorted(count_tokens(docs, unigram, chunk_chars).collect())
    ] == [*map(len, expected)]


@pytest.mark.parametrize("chunk_chars", [32, 32_768], ids=["chunked", "whole"])
def test_edge_case_rows_are_counted_encoded_and_decoded_independently(
    spark, vocabulary, library_model, chunk_chars
):
    rows = [(None, text, text or "") for text in (EDGE_CASE_TEXTS + AWKWARD) * 2]
    docs = with_conflicting_columns(
        documents(spark, rows, ", original string"),
        "ids",
        "n_tokens",
        "giant",
        "chunk",
        "result",
    )

    encoded = (
        encode(docs, vocabulary, chunk_chars)
        .withColumn("decoded", decode("ids", vocabulary))
        .collect()
    )
    assert len(encoded) == len(rows)
    for row in encoded:
        assert (
            row.decoded == library_model.decode(row.ids) == row.original
            and row.round_trip
        )
        assert "▁" in row.original or row.ids == library_model.encode(row.original)
        assert row.giant == row.result == row["odd.name"] == "extra"

    counts_df = count_tokens(docs, vocabulary, chunk_chars).select(
        "original", "n_tokens", "log_probability"
    )
    expected = [
        (
            row.original,
            len(row.ids),
            float(vocabulary.scores[row.ids].sum() * SCORE_UNIT),
        )
        for row in encoded
    ]
    assert sort_rows(counts_df.collect()) == sort_rows(expected)


def test_large_documents_match_sentencepiece_and_round_trip(
    spark, vocabulary, library_model
):
    texts = [
        prose(300_000, 5),
        "a" * 70_001,
        " " * 40_003,
        "\N{OTTER}a" * 40_000,
        "漢" * 12_000,
    ]
    docs = documents(spark, enumerate(texts))
    encoded = sorted(
        encode(docs, vocabulary).select("*", decode("ids", vocabulary)).collect()
    )
    assert [row.ids for row in encoded] == library_model.encode(texts) and [
        row[-1] for row in encoded
    ] == texts


def test_decode_accepts_sentencepiece_ids_and_skips_control_and_invalid_ids(
    spark, vocabulary, library_model
):
    text = "  Grüße,\n\N{OTTER} world "
    id_lists = [
        [1, *library_model.encode(text), 2],
        None,
        [],
        [None, -1, 32_000],
        [library_model.piece_to_id("<0xFF>")],
    ]
    docs = documents(
        spark,
        [(doc_id, None, ids) for doc_id, ids in enumerate(id_lists)],
        ", ids array<int>",
    )
    decoded = sorted(docs.select("doc_id", decode("ids", vocabulary)).collect())
    assert [row[1] for row in decoded] == [
        text,
        "",
        "",
        "",
        "\N{REPLACEMENT CHARACTER}",
    ]


def test_empty_input_returns_no_rows_and_undersized_chunks_raise(spark, vocabulary):
    docs = documents(spark, [])
    assert (
        encode(docs, vocabulary).collect()
        == count_tokens(docs, vocabulary).collect()
        == []
    )
    with pytest.raises(ValueError, match="longest piece"):
        encode(docs, vocabulary, chunk_chars=3)


def test_query_ids_and_counts_match_sentencepiece(spark, sample_dir, library_model):
    expected = library_model.encode(
        read_sample_table(sample_dir).sort_values("doc_id").text.tolist()
    )
    encoded = to_pandas(queries.sentencepiece_ids(spark, sample_dir), "doc_id")
    assert [
        ids.tolist() for ids in encoded.ids
    ] == expected and encoded.round_trip.all()
    counts_df = to_pandas(queries.token_counts(spark, sample_dir), "doc_id")
    assert (
        counts_df.n_tokens.tolist()
        == encoded.n_tokens.tolist()
        == [len(ids) for ids in expected]
    )
