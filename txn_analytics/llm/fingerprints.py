"""Weighted MinHash document fingerprints using consistent weighted sampling (Ioffe, 2010).

Each text is treated as a bag of ASCII-lowercased words weighted by term frequency. The probability that two
fingerprints match on a given sample equals the weighted Jaccard similarity of their bags: the sum of the per-term
minimum weights divided by the sum of the per-term maximum weights.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_remove,
    lower,
    lpad,
    size,
    transform,
    zip_with,
)

from txn_analytics.llm.texts import (
    IS_SPACE,
    matrix_to_list_array,
    make_text_udf,
    tokenize,
)

_WORD_JOIN_TABLE = np.outer(~IS_SPACE, ~IS_SPACE)
# The increment and the two multipliers of the SplitMix64 generator.
_STEP, _FIRST_MIX, _SECOND_MIX = map(
    np.uint64, (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB)
)


def fingerprint(text: Column | str, num_samples: int = 64, seed: int = 42) -> Column:
    """Compute the fingerprint of the full text as an array of ``num_samples`` 16-bit integers.

    The result depends only on the text, regardless of length, so duplicate rows match, other columns are ignored
    and no shuffle is needed. Null, empty and blank texts get an all-zero fingerprint. Sampling ties are broken by
    word hash. Empty input gives empty output.
    """
    return make_text_udf(
        lambda texts: _compute_signatures(texts, num_samples, seed), "array<smallint>"
    )(text)


def estimate_similarity(signature_a: Column | str, signature_b: Column | str) -> Column:
    """Return the fraction of matching samples in two fingerprints (standard error <= 0.5 / sqrt(num_samples))."""
    matches = zip_with(signature_a, signature_b, lambda left, right: left == right)
    return size(array_remove(matches, False)) / size(signature_a)


def as_hex(signature: Column | str) -> Column:
    """Format a fingerprint as a lowercase hex string with four digits per sample."""
    digits = transform(
        signature, lambda sample: lpad(F.hex(sample.bitwiseAND(0xFFFF)), 4, "0")
    )
    return lower(array_join(digits, ""))


def _compute_signatures(
    texts: pa.LargeBinaryArray, num_samples: int, seed: int
) -> pa.ListArray:
    words = tokenize(
        pc.ascii_lower(texts.view(pa.large_string())).view(pa.large_binary()),
        _WORD_JOIN_TABLE,
    )
    terms, weights, offsets = words.bags(words.codes)
    # Deduplicate (term, weight) pairs so each is sampled once and reused across texts.
    unique_pairs, inverse = np.unique(terms << 32 | weights, return_inverse=True)
    states = words.hashes(seed)[unique_pairs >> 32]
    log_weights = np.log(unique_pairs & 0xFFFFFFFF, dtype=np.float32)
    non_empty_rows = np.flatnonzero(np.diff(offsets))
    signatures = np.zeros((len(texts), num_samples), np.int16)
    for sample in range(num_samples):
        states += _STEP
        min_hashes = np.minimum.reduceat(
            _draw_weighted_samples(states, log_weights).take(inverse),
            offsets[non_empty_rows],
        )
        signatures[non_empty_rows, sample] = min_hashes.astype(np.int16)
    return matrix_to_list_array(signatures)


def _draw_weighted_samples(states: np.ndarray, log_weights: np.ndarray) -> np.ndarray:
    """Draw one MinHash candidate per weighted term; the low 16 bits hash the term and its quantized weight."""
    bits = _mix_bits(states)
    extra_bits = _mix_bits(bits)
    uniforms = (
        bits.view(np.uint16).reshape(-1, 4).T.astype(np.float32, order="C") + 0.5
    ) * 2.0**-16
    # The negative log of the product of two uniform variables follows a Gamma(2, 1) distribution.
    stride = -np.log(uniforms[0] * uniforms[1])
    scale = -np.log(uniforms[2] * uniforms[3])
    phase = extra_bits.astype(np.uint16).astype(np.float32) * 2.0**-16
    step = np.floor(log_weights / stride + phase)
    rank = scale * np.exp(stride * (phase - step - 1))
    sample_hash = (extra_bits + step.view(np.uint32) * _STEP) >> 48
    return rank.view(np.uint32).astype(np.uint64) << 16 | sample_hash


def _mix_bits(states: np.ndarray) -> np.ndarray:
    bits = (states ^ states >> 30) * _FIRST_MIX
    bits ^= bits >> 27
    bits *= _SECOND_MIX
    bits ^= bits >> 31
    return bits
