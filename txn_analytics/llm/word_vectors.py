"""Word vectors built by random indexing (Kanerva, 2000), pooled into document embeddings.

Each word has a fixed, sparse index vector with a few +1 and -1 entries. Its context vector is the sum of its
neighbors' index vectors across the corpus. Words are hashed into a fixed number of buckets to bound the table size.
"""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from txn_analytics.llm.learning import sum_over_rows
from txn_analytics.llm.texts import (
    IS_SPACE,
    Tokens,
    blocks,
    limit_arrow_batch_size,
    tokenize,
)

_IS_WORD_BYTE = np.array([bytes([byte]).isalnum() or byte > 127 for byte in range(256)])
_IS_SYMBOL = ~_IS_WORD_BYTE & ~IS_SPACE
# Runs of symbols count as words and case is preserved, since both are strong quality signals.
_WORD_JOIN_TABLE = np.outer(_IS_WORD_BYTE, _IS_WORD_BYTE) | np.outer(
    _IS_SYMBOL, _IS_SYMBOL
)
_INDEX_SIGNS = (1.0, 1.0, -1.0, -1.0)


@dataclass(frozen=True)
class WordVectors:
    """Embedding table holding the sum of each hash bucket's L2-normalized index and context vectors."""

    table: np.ndarray

    def pool(self, texts: pa.LargeBinaryArray) -> np.ndarray:
        """Return one feature vector per text, all zeros if the text has no words.

        The features are the mean word vector, the total variance around it, the distinct word ratio and the
        log word count. The last three distinguish repetitive texts from short ones.
        """
        tokens, bucket_ids = _tokenize_and_hash(texts, len(self.table))
        bucket_ids, counts, offsets = tokens.bags(bucket_ids)
        pooled = np.zeros((len(texts), self.table.shape[1] + 3))
        for text_idx, (start, stop) in enumerate(pairwise(offsets.tolist())):
            if start < stop:
                vectors = self.table.take(bucket_ids[start:stop], axis=0)
                total = counts[start:stop].sum()
                weights = (counts[start:stop] / total).astype(np.float32)
                mean = weights @ vectors
                variance = (
                    weights @ np.einsum("ij,ij->i", vectors, vectors) - mean @ mean
                )
                pooled[text_idx, :-3], pooled[text_idx, -3:] = mean, (
                    variance,
                    (stop - start) / total,
                    np.log1p(total),
                )
        return pooled


def fit_word_vectors(
    docs: DataFrame,
    num_buckets: int = 1 << 15,
    vector_size: int = 64,
    window_size: int = 2,
    seed: int = 42,
) -> WordVectors:
    """Fit word vectors in one pass over the full texts, using ``window_size`` context words on each side."""
    nonzero_dims = (
        np.random.default_rng(seed)
        .random((num_buckets, vector_size))
        .argsort(axis=1)[:, : len(_INDEX_SIGNS)]
        .T.copy()
    )

    def accumulate_contexts(contexts: np.ndarray, batch: pa.RecordBatch) -> None:
        for texts in blocks(batch["text"]):
            tokens, bucket_ids = _tokenize_and_hash(texts, num_buckets)
            text_indices = tokens.text_numbers()
            for offset in range(1, window_size + 1):
                same_text = text_indices[offset:] == text_indices[:-offset]
                left_ids = bucket_ids[:-offset][same_text]
                right_ids = bucket_ids[offset:][same_text]
                for row_starts, neighbors in (
                    (left_ids * vector_size, right_ids),
                    (right_ids * vector_size, left_ids),
                ):
                    for dims, sign in zip(nonzero_dims, _INDEX_SIGNS):
                        np.add.at(contexts.ravel(), row_starts + dims[neighbors], sign)

    limit_arrow_batch_size(docs.sparkSession)
    table = sum_over_rows(
        docs.select("text"), accumulate_contexts, (num_buckets, vector_size)
    )
    table /= np.maximum(np.linalg.norm(table, axis=1, keepdims=True), 1)
    for dims, sign in zip(nonzero_dims, _INDEX_SIGNS):
        table[np.arange(num_buckets), dims] += sign / np.linalg.norm(_INDEX_SIGNS)
    return WordVectors(table.astype(np.float32))


def _tokenize_and_hash(
    texts: pa.LargeBinaryArray, num_buckets: int
) -> tuple[Tokens, np.ndarray]:
    tokens = tokenize(texts, _WORD_JOIN_TABLE)
    return tokens, (tokens.hashes() % num_buckets).astype(np.int64)[tokens.codes]
