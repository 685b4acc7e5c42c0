"""Executor-side helpers for processing text columns as blocks of UTF-8 bytes, with vectorized tokenization."""

from collections.abc import Callable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

BLOCK_BYTES = 2 << 20
_BATCH_BYTES_OPTION = "spark.sql.execution.arrow.maxBytesPerBatch"
IS_SPACE = np.array([bytes([byte]).isspace() for byte in range(256)])


def batch_slices(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield slices of consecutive items whose total size, excluding each slice's first item, is under ``limit``."""
    split_points = (
        np.flatnonzero(np.diff(np.cumsum(sizes, dtype=np.int64) // limit)) + 1
    )
    return (
        slice(start, stop)
        for start, stop in pairwise([0, *split_points.tolist(), len(sizes)])
    )


def blocks(texts: pa.Array) -> Iterator[pa.LargeBinaryArray]:
    """Yield binary blocks of about ``BLOCK_BYTES`` without splitting any text. Null texts become empty."""
    encoded = texts.cast(pa.large_binary()).fill_null(b"")
    return (
        encoded[chunk]
        for chunk in batch_slices(pc.binary_length(encoded).to_numpy(), BLOCK_BYTES)
    )


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit the Arrow batches sent to Python to a few blocks, unless the session already sets a size.

    Spark's default suits short rows. With long texts it keeps hundreds of megabytes in flight per task.
    """
    if spark.conf.get(_BATCH_BYTES_OPTION, None) is None:
        spark.conf.set(_BATCH_BYTES_OPTION, 4 * BLOCK_BYTES)


def make_text_udf(
    block_fn: Callable[[pa.LargeBinaryArray], pa.Array], result_type: str
) -> Callable[..., Column]:
    """Create an Arrow UDF that applies ``block_fn`` to each block. ``block_fn`` must return one value per text."""

    def apply(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([block_fn(block) for block in blocks(texts)])

    limit_arrow_batch_size(SparkSession.active())
    return arrow_udf(apply, result_type)


def get_bytes_and_offsets(texts: pa.LargeBinaryArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts, and their start offsets followed by the final end offset."""
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, texts.offset * 8)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def cut(data: np.ndarray, offsets: np.ndarray) -> pa.LargeBinaryArray:
    """Split ``data`` into a binary array with one element between each pair of adjacent offsets."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert item sizes to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def matrix_to_list_array(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow list array with one list per row."""
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1) * matrix.shape[1], matrix.ravel()
    )


class Tokens(NamedTuple):
    """A block's dictionary-encoded tokens. The tokens of text ``i`` are ``distinct[codes[bounds[i]:bounds[i + 1]]]``."""

    distinct: pa.LargeBinaryArray
    codes: np.ndarray
    bounds: np.ndarray

    def hashes(self, seed: int = 0) -> np.ndarray:
        """Return a 64-bit hash of each distinct token."""
        return np.array(
            [
                xxhash.xxh64_intdigest(token, seed)
                for token in self.distinct.to_pylist()
            ],
            np.uint64,
        )

    def text_numbers(self) -> np.ndarray:
        """Return the index of the text that each token belongs to."""
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))

    def bags(self, term_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Given a term id per token, return each text's bag of words as (distinct ids, counts, per-text offsets)."""
        pairs, counts = np.unique(
            self.text_numbers() << 32 | term_ids, return_counts=True
        )
        return (
            pairs & 0xFFFFFFFF,
            counts,
            np.searchsorted(pairs >> 32, np.arange(len(self.bounds))),
        )

    def totals(self, values: np.ndarray) -> np.ndarray:
        """Given an integer value per distinct token, return the sum over each text's tokens."""
        return np.diff(sizes_to_offsets(values[self.codes])[self.bounds])


def find_token_boundaries(data: np.ndarray, can_merge: np.ndarray) -> np.ndarray:
    """Flag each pair of adjacent bytes for which the 256 x 256 lookup table ``can_merge`` is false."""
    return (~can_merge).take(data[:-1].astype(np.uint16) << 8 | data[1:])


def tokenize(
    texts: pa.LargeBinaryArray, can_merge: np.ndarray, keep_spaces: bool = False
) -> Tokens:
    """Split texts between all adjacent bytes ``a`` and ``b`` for which ``can_merge[a, b]`` is false."""
    data, offsets = get_bytes_and_offsets(texts)
    is_boundary = np.empty(len(data) + 1, bool)
    is_boundary[1:-1], is_boundary[offsets] = (
        find_token_boundaries(data, can_merge),
        True,
    )
    boundaries = np.flatnonzero(is_boundary)
    tokens = cut(data, boundaries)
    starts = boundaries[:-1]
    if not keep_spaces:
        is_non_space = ~IS_SPACE[data[starts]]
        tokens = tokens.filter(is_non_space)
        starts = starts[is_non_space]
    encoded = tokens.dictionary_encode()
    return Tokens(
        encoded.dictionary, encoded.indices.to_numpy(), np.searchsorted(starts, offsets)
    )
