"""Split oversized documents at token boundaries of their most likely segmentation, using a max-plus scan.

A document is split into fixed-length chunks, mid-word if necessary. The state at a boundary is the piece that covers
the first character after it. A chunk's transfer matrix holds the best score from each left state to each right state.
Matrix multiplication is associative in the (max, +) algebra, so a tree reduction finds the best state at every
boundary. Each chunk can then be backtracked independently, in any task.
"""

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    collect_list,
    concat,
    expr,
    first,
    lit,
    monotonically_increasing_id,
    octet_length,
    posexplode,
    regexp_extract_all,
    sort_array,
    struct,
)

from txn_analytics.llm.texts import find_token_boundaries
from txn_analytics.llm.trie import Trie
from txn_analytics.llm.vocabulary import NO_PIECE, Vocabulary
from txn_analytics.runtime import materialize

CHUNK_CHARS = 32_768
_SENTINEL_BYTE = b"\xff"


def map_spans(
    docs: DataFrame,
    vocabulary: Vocabulary,
    map_fn: Callable[[Column], Column],
    merge_fn: Callable[[Column], Column],
    chunk_chars: int,
) -> DataFrame:
    """Replace ``text`` with the fields of a struct computed from its most likely segmentation.

    ``map_fn`` computes the struct for a span of whole pieces, and ``merge_fn`` merges an array of these structs.
    Each text is prefixed with the space that SentencePiece models expect. A text that fits in one chunk is processed
    as a single span without a shuffle. Longer texts are distributed across tasks, and only their transfer matrices
    and results are aggregated per document.
    """
    if chunk_chars < 2 * vocabulary.reach:
        raise ValueError(
            f"a chunk must hold twice the longest piece, which has {vocabulary.reach} characters"
        )
    rows = docs.select(struct("*").withField("text", lit("")).alias("row"), "text")
    prefixed_text = expr("if(text != '', ' ' || text, '')")
    is_long = coalesce(octet_length("text"), lit(0)) >= chunk_chars
    short_results = rows.filter(~is_long).select(
        "row", map_fn(prefixed_text).alias("result")
    )

    # Adjacent chunks overlap by the maximum piece length on each side of their boundary.
    max_piece_len = vocabulary.reach
    pattern = f"(?s)(?=(.{{{max_piece_len + 1},{chunk_chars + 2 * max_piece_len}}}+)).{{1,{chunk_chars}}}+"
    padded = concat(lit(" " * max_piece_len), prefixed_text)
    long_docs = rows.filter(is_long).withColumn("giant", monotonically_increasing_id())
    exploded_chunks = posexplode(regexp_extract_all(padded, lit(pattern))).alias(
        "chunk_no", "chunk"
    )
    row_if_first_chunk = expr("if(chunk_no = 0, row, null)")
    chunks = materialize(
        long_docs.select("giant", "row", exploded_chunks).withColumn(
            "row", row_if_first_chunk
        )
    )

    partial_result = struct("chunk_no", map_fn(col("span")).alias("result")).alias(
        "part"
    )
    by_doc = (
        _with_spans(chunks, vocabulary, chunk_chars)
        .select("giant", "row", partial_result)
        .groupBy("giant")
    )
    aggregated = by_doc.agg(
        first("row", True).alias("row"), sort_array(collect_list("part")).alias("parts")
    )
    results = short_results.unionByName(
        aggregated.select("row", merge_fn(col("parts.result")).alias("result"))
    )

    row = col("row")
    for name in results.schema["result"].dataType.names:
        row = row.withField(name, col("result")[name])
    return results.select(row.alias("row")).select("row.*").drop("text")


def _with_spans(
    chunks: DataFrame, vocabulary: Vocabulary, chunk_chars: int
) -> DataFrame:
    """Add ``span``: each chunk's text from the start of its left boundary piece to the start of its right one."""

    def compute_matrices(texts: pa.Array, chunk_numbers: pa.Array) -> pa.Array:
        piece_ids = regular_pieces(vocabulary)
        numbered = zip(texts.to_pylist(), chunk_numbers.to_pylist())
        results = (
            compute_transfer_matrix(text, i == 0, chunk_chars, vocabulary, piece_ids)
            for text, i in numbered
        )
        return pa.array(
            [
                {"scores": scores.tobytes(), "leads": offsets}
                for scores, offsets in results
            ]
        )

    def find_boundary_offsets(doc_matrices: list[dict]) -> list[int]:
        states = find_boundary_states(
            [
                np.frombuffer(m["scores"]).reshape(len(m["leads"]), -1)
                for m in doc_matrices
            ]
        )
        return [m["leads"][state] for m, state in zip(doc_matrices, states)]

    def scan(documents: pa.Array) -> pa.Array:
        return pa.array(
            map(find_boundary_offsets, documents.to_pylist()), pa.list_(pa.int32())
        )

    chunks = chunks.repartition("giant", "chunk_no")
    matrix = arrow_udf(compute_matrices, "scores binary, leads array<long>")(
        "chunk", "chunk_no"
    )
    matrices = chunks.select(
        "giant", struct("chunk_no", matrix.alias("matrix")).alias("numbered")
    )
    matrices_by_doc = matrices.groupBy("giant").agg(
        sort_array(collect_list("numbered")).alias("stack")
    )
    scanned = matrices_by_doc.select(
        "giant", arrow_udf(scan, "array<int>")("stack.matrix").alias("leads")
    )
    offset_pairs = "zip_with(leads, slice(leads, 2, size(leads)), (own, next) -> struct(own, coalesce(next, 0) as next))"
    offsets = materialize(
        scanned.selectExpr("giant", f"posexplode({offset_pairs}) as (chunk_no, lead)")
    )
    span = f"substring(chunk, {vocabulary.reach + 1} - lead.own, {chunk_chars} + lead.own - lead.next)"
    return chunks.join(offsets, ["giant", "chunk_no"]).withColumn("span", expr(span))


class TransferMatrix(NamedTuple):
    """A chunk's scores, up to an additive constant, and how many characters before the chunk each left state starts."""

    scores: np.ndarray
    leads: list[int]


def regular_pieces(vocabulary: Vocabulary) -> dict[str, int]:
    """Map piece text to id for all pieces usable in a segmentation, excluding byte fallback pieces."""
    usable_ids = vocabulary.piece_at[
        (vocabulary.piece_at >= 0) & ~vocabulary.is_fallback[vocabulary.piece_at]
    ]
    return dict(
        zip(
            vocabulary.surfaces.take(usable_ids).cast(pa.string()).to_pylist(),
            usable_ids.tolist(),
        )
    )


def compute_transfer_matrix(
    chunk: str,
    is_first: bool,
    chunk_chars: int,
    vocabulary: Vocabulary,
    piece_ids: Mapping[str, int],
) -> TransferMatrix:
    """Compute the best score from each piece covering a chunk's left boundary up to each one covering its right.

    ``chunk`` starts with the ``vocabulary.reach`` characters before its left boundary (padding in the first chunk).
    """
    max_len = vocabulary.reach
    left_states = (
        [(max_len, max_len, NO_PIECE)]
        if is_first
        else _find_covering_pieces(chunk, max_len, max_len, piece_ids)
    )
    right_states = _find_covering_pieces(
        chunk, min(max_len + chunk_chars, len(chunk)), max_len, piece_ids
    )
    prefix_bytes = np.array([len(chunk[:end].encode()) for _, end, _ in left_states])
    suffix_bytes = np.array(
        [len(chunk[start:].encode()) for start, _, _ in right_states]
    )

    # All paths agree between two boundaries that no piece crosses, so that range only adds a constant and is skipped.
    text = chunk.encode()
    boundaries = (
        np.flatnonzero(
            find_token_boundaries(np.frombuffer(text, np.uint8), vocabulary.joins)
        )
        + 1
    )
    boundaries = boundaries[
        (boundaries >= prefix_bytes.max())
        & (boundaries <= len(text) - suffix_bytes.max())
    ]
    if len(boundaries):
        text = text[: boundaries[0]] + _SENTINEL_BYTE + text[boundaries[-1] :]

    starts, word_idx = np.unique(prefix_bytes, return_inverse=True)
    trie = Trie(
        pa.array([text[start:] for start in starts], pa.large_binary()), vocabulary
    )
    span_nodes = trie.nodes(
        word_idx[:, None], len(text) - np.add.outer(prefix_bytes, suffix_bytes)
    )
    left_ids = np.array(left_states)[:, 2:]
    right_ids = np.array(right_states)[:, 2]
    scores = trie.scores[span_nodes] + np.where(
        left_ids == NO_PIECE, 0, vocabulary.scores[left_ids]
    )
    valid = vocabulary.may_follow(left_ids, trie.first_pieces[span_nodes])
    valid &= vocabulary.may_follow(trie.last_pieces[span_nodes], right_ids)
    return TransferMatrix(
        np.where(valid, scores - scores.max(), -np.inf),
        [max_len - start for start, _, _ in left_states],
    )


def _find_covering_pieces(
    text: str, pos: int, max_len: int, piece_ids: Mapping[str, int]
) -> list[tuple[int, int, int]]:
    """Return (start, end, id) for each piece covering the character at ``pos``, or one empty piece if none does."""
    starts = range(pos - max_len + 1, pos + 1)
    spans = (
        (start, end)
        for start in starts
        for end in range(pos + 1, min(start + max_len, len(text)) + 1)
    )
    pieces = [
        (start, end, piece_ids[text[start:end]])
        for start, end in spans
        if text[start:end] in piece_ids
    ]
    return pieces or [(pos, pos, NO_PIECE)]


def find_boundary_states(matrices: Sequence[np.ndarray]) -> list[int]:
    """Return the states of a best path through the transfer matrices, starting and ending in state 0."""
    if len(matrices) == 1:
        return [0, 0]
    pairs = list(zip(matrices[::2], matrices[1::2]))
    products = [(left[:, :, None] + right).max(axis=1) for left, right in pairs]
    outer_states = find_boundary_states([*products, *matrices[2 * len(pairs) :]])
    states = []
    for (left, right), start_state, end_state in zip(
        pairs, outer_states, outer_states[1:]
    ):
        states += [start_state, int((left[start_state] + right[:, end_state]).argmax())]
    return states + outer_states[len(pairs) :]
