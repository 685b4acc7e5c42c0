"""Encode text as SentencePiece token ids using the most likely segmentation, and decode ids back to text."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_min,
    arrow_udf,
    flatten,
    make_valid_utf8,
    regexp_replace,
    size,
    struct,
)

from txn_analytics.llm.max_plus import CHUNK_CHARS, map_spans
from txn_analytics.llm.texts import (
    BLOCK_BYTES,
    get_bytes_and_offsets,
    cut,
    sizes_to_offsets,
    batch_slices,
    make_text_udf,
    tokenize,
)
from txn_analytics.llm.trie import Trie
from txn_analytics.llm.vocabulary import Vocabulary


def encode(
    docs: DataFrame, vocabulary: Vocabulary, chunk_chars: int = CHUNK_CHARS
) -> DataFrame:
    """Replace ``text`` with token ``ids``, their count ``n_tokens``, and a ``round_trip`` flag.

    ``round_trip`` is true if the ids decode to the original text, which always holds for models with byte fallback.
    Returns one row per input row, including duplicates and rows with nulls; empty input gives empty output. Other
    columns pass through unless they share a name with an output column. Null or empty text produces no ids.
    Text longer than ``chunk_chars`` is encoded across multiple tasks (see ``max_plus``). The ids match single-pass
    encoding, except that exact ties between unigram segmentations may be broken differently.
    """

    def encode_block(texts: pa.LargeBinaryArray) -> pa.Array:
        pre_tokens = tokenize(texts, vocabulary.joins, keep_spaces=True)
        pieces = Trie(pre_tokens.distinct, vocabulary).pieces().take(pre_tokens.codes)
        ids = pa.ListArray.from_arrays(
            pieces.offsets.to_numpy()[pre_tokens.bounds], pieces.values
        )
        return pa.StructArray.from_arrays(
            [ids, pc.equal(_decode_token_ids(ids, vocabulary), texts)],
            ["ids", "round_trip"],
        )

    def merge_spans(spans: Column) -> Column:
        return struct(
            flatten(spans["ids"]).alias("ids"),
            array_min(spans["round_trip"]).alias("round_trip"),
        )

    encode_udf = make_text_udf(encode_block, "ids array<int>, round_trip boolean")
    encoded_df = map_spans(docs, vocabulary, encode_udf, merge_spans, chunk_chars)
    return encoded_df.withColumn("n_tokens", size("ids").cast("long"))


def decode(ids: Column | str, vocabulary: Vocabulary) -> Column:
    """Decode an array of token ids produced by any encoder that uses this vocabulary.

    A null or empty array decodes to an empty string. Control ids, nulls and out-of-vocabulary ids are skipped, and
    invalid UTF-8 bytes become the replacement character.
    """

    def decode_batch(id_lists: pa.Array) -> pa.Array:
        chunks = batch_slices(
            pc.list_value_length(id_lists).fill_null(0).to_numpy(), BLOCK_BYTES
        )
        return pa.concat_arrays(
            [
                _decode_token_ids(id_lists[chunk], vocabulary).cast(pa.binary())
                for chunk in chunks
            ]
        )

    return regexp_replace(
        make_valid_utf8(arrow_udf(decode_batch, "binary")(ids).cast("string")),
        r"\A ",
        "",
    )


def _decode_token_ids(
    id_lists: pa.ListArray, vocabulary: Vocabulary
) -> pa.LargeBinaryArray:
    ids = id_lists.flatten().fill_null(-1).to_numpy()
    valid_ids = pa.array(
        ids, mask=np.logical_or(ids < 0, ids >= len(vocabulary.surfaces))
    )
    data, offsets = get_bytes_and_offsets(vocabulary.surfaces.take(valid_ids))
    return cut(
        data,
        offsets[
            sizes_to_offsets(pc.list_value_length(id_lists).fill_null(0).to_numpy())
        ],
    )
