"""Language identification using a string kernel.

The kernel counts the distinct character n-grams, up to a maximum length, that two texts share (a blended spectrum
kernel over presence bits), normalized so that self-similarity is 1. A one-vs-rest ridge regression is fitted for
each language using a Nystrom approximation over a small set of landmark texts. N-grams are hashed into a fixed-size
bit vector, so a batch of texts of any length forms a single matrix.
"""

import math
from collections.abc import Collection
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_position, col, expr, lit, rlike, struct, when

from txn_analytics.llm.learning import (
    bounded_sample,
    fit_temperature,
    softmax,
    sum_over_rows,
)
from txn_analytics.llm.texts import blocks, matrix_to_list_array, make_text_udf
from txn_analytics.runtime import materialize

UNDETERMINED = "und"
_LETTER = r"\p{L}"
_ASCII_SYMBOLS_TO_SPACES = bytes(
    byte if bytes([byte]).isalpha() or byte > 127 else 32 for byte in range(256)
)
# Multiplier for 32-bit Fibonacci hashing.
_HASH_FACTOR = np.uint32(0x9E3779B1)
_BATCH_TEXTS, _WINDOW_CHARS = 32, 1 << 16
_CALIBRATE_EVERY, _CALIBRATION_TEXTS = 5, 4000


@dataclass(frozen=True)
class NgramHasher:
    """Hashes character n-grams of length 1 to ``longest`` into ``2 ** hash_bits`` presence bits.

    Text is lowercased, and ASCII digits and punctuation are treated as spaces.
    """

    longest: int = 4
    hash_bits: int = 15

    def presence(self, texts: pa.LargeBinaryArray) -> np.ndarray:
        """Return a binary n-gram presence matrix with one row per text."""
        bits = np.zeros((len(texts), 1 << self.hash_bits), np.float32)
        for row, text in zip(bits, texts.to_pylist()):
            normalized = f" {text.translate(_ASCII_SYMBOLS_TO_SPACES).decode(errors='replace').lower()} "
            for start in range(0, len(normalized), _WINDOW_CHARS):
                window = normalized[start : start + _WINDOW_CHARS + self.longest - 1]
                code_points = np.frombuffer(window.encode("utf-32-le"), np.uint32)
                hashes = np.ones(len(code_points) + 1, np.uint32)
                for length in range(self.longest):
                    hashes = (hashes[:-1] + code_points[length:]) * _HASH_FACTOR
                    row[(hashes >> 32 - self.hash_bits).astype(np.intp)] = 1
        return bits

    def products(self, texts: pa.LargeBinaryArray, matrix: np.ndarray) -> np.ndarray:
        """Multiply each text's L2-normalized presence vector by ``matrix``."""
        products = np.empty((len(texts), matrix.shape[1]))
        for start in range(0, len(texts), _BATCH_TEXTS):
            bits = self.presence(texts[start : start + _BATCH_TEXTS])
            products[start : start + _BATCH_TEXTS] = (
                bits @ matrix / np.sqrt(np.vecdot(bits, bits))[:, None]
            )
        return products


@dataclass(frozen=True)
class LanguageModel:
    """A fitted classifier. ``weights`` is the landmark matrix times the coefficients, one column per language."""

    spectrum: NgramHasher
    languages: list[str]
    weights: np.ndarray | None = None
    temperature: float = 1.0

    def predict(self, text: Column | str = "text") -> Column:
        """Return a struct of the most likely language (``lang``) and its probability (``score``).

        Accepts text of any length. Ties go to the language that sorts first. Returns ``und`` with score 0 if the
        text is null or contains no letters, or if the model had no training data.
        """
        undetermined = struct(lit(UNDETERMINED).alias("lang"), lit(0.0).alias("score"))
        if not self.languages:
            return undetermined
        prediction = make_text_udf(self._guesses, "lang string, score double")(text)
        return when(rlike(text, lit(_LETTER)), prediction).otherwise(undetermined)

    def keep_identified(
        self,
        docs: DataFrame,
        languages: Collection[str] | None = None,
        threshold: float = 0.5,
    ) -> DataFrame:
        """Filter to rows predicted as one of ``languages`` (default: all known) with a score >= ``threshold``."""
        prediction = self.predict()
        allowed_languages = set(self.languages if languages is None else languages) - {
            UNDETERMINED
        }
        return docs.filter(
            prediction["lang"].isin(sorted(allowed_languages))
            & (prediction["score"] >= threshold)
        )

    def _guesses(self, texts: pa.LargeBinaryArray) -> pa.Array:
        probabilities = softmax(
            self.spectrum.products(texts, self.weights) / self.temperature
        )
        predicted_languages = pa.array(self.languages).take(
            probabilities.argmax(axis=1)
        )
        return pa.StructArray.from_arrays(
            [predicted_languages, probabilities.max(axis=1)], ["lang", "score"]
        )


def fit_language_model(
    docs: DataFrame,
    examples_per_language: int = 2000,
    landmarks: int = 256,
    ridge: float = 0.01,
    spectrum: NgramHasher = NgramHasher(),
    seed: int = 42,
) -> LanguageModel:
    """Fit a ``lang`` classifier on the full ``text`` of at most ``examples_per_language`` documents per language.

    Landmarks are split evenly across languages, and up to a fifth of the examples are held out for probability
    calibration. Rows with a null language or no letters are dropped, and duplicate rows count once. Empty input
    gives a model with no languages; more than 1,000 languages raises an error. Other columns are ignored.
    """
    labelled_df = docs.select("lang", "text").filter(
        col("lang").isNotNull() & col("text").rlike(_LETTER)
    )
    examples_df = materialize(
        bounded_sample(labelled_df, examples_per_language, seed, per="lang")
    )
    languages = sorted(
        row.lang for row in examples_df.filter("draw = 1").select("lang").collect()
    )
    if not languages:
        return LanguageModel(spectrum, languages)
    examples_df = examples_df.withColumn(
        "class", array_position(lit(languages), col("lang")) - 1
    )
    max_calibration_draw = _CALIBRATE_EVERY * _CALIBRATION_TEXTS // len(languages)
    is_calibration = expr(
        f"draw % {_CALIBRATE_EVERY} = 0 and draw <= {max_calibration_draw}"
    )

    train_df = examples_df.filter(~is_calibration)
    landmark_bits = _build_presence_matrix(
        train_df.filter(col("draw") <= math.ceil(landmarks / len(languages))), spectrum
    )
    weights = _quantize_weights(
        _solve_kernel_ridge(train_df, landmark_bits, spectrum, len(languages), ridge)
    )

    logits_udf = make_text_udf(
        lambda texts: matrix_to_list_array(spectrum.products(texts, weights)),
        "array<double>",
    )
    calibration_rows = sorted(
        examples_df.filter(is_calibration).select("class", logits_udf("text")).collect()
    )
    logits = np.array([row[1] for row in calibration_rows]).reshape(-1, len(languages))
    return LanguageModel(
        spectrum,
        languages,
        weights,
        fit_temperature(logits, np.array([row[0] for row in calibration_rows])),
    )


def _build_presence_matrix(landmarks: DataFrame, spectrum: NgramHasher) -> np.ndarray:
    """Collect the presence bits of a small set of landmark texts into a matrix with one column per text."""

    def pack_presence_bits(texts: pa.LargeBinaryArray) -> pa.Array:
        return pa.array(
            [np.packbits(row > 0).tobytes() for row in spectrum.presence(texts)],
            pa.binary(),
        )

    rows = sorted(
        bytes(row[0])
        for row in landmarks.select(
            make_text_udf(pack_presence_bits, "binary")("text")
        ).collect()
    )
    return (
        np.unpackbits(np.frombuffer(b"".join(rows), np.uint8))
        .reshape(len(rows), -1)
        .T.astype(np.float32)
    )


def _solve_kernel_ridge(
    train_df: DataFrame,
    landmark_bits: np.ndarray,
    spectrum: NgramHasher,
    num_classes: int,
    ridge: float,
) -> np.ndarray:
    """Fit landmark kernel ridge regression by summing normal equations across tasks, and return per-bit weights."""
    gram = (landmark_bits.T @ landmark_bits).astype(np.float64)
    scales = gram.diagonal() ** -0.5
    num_landmarks = len(gram)

    def accumulate_equations(acc: np.ndarray, batch: pa.RecordBatch) -> None:
        kernel = (
            np.concatenate(
                [
                    spectrum.products(texts, landmark_bits)
                    for texts in blocks(batch["text"])
                ]
            )
            * scales
        )
        acc += kernel.T @ np.hstack(
            [kernel, np.eye(num_classes)[batch["class"].to_numpy()] - 1 / num_classes]
        )

    equations = sum_over_rows(
        train_df.select("class", "text"),
        accumulate_equations,
        (num_landmarks, num_landmarks + num_classes),
    )
    penalty = ridge * (gram * np.outer(scales, scales) + 1e-3 * np.eye(num_landmarks))
    coefficients = np.linalg.solve(
        equations[:, :num_landmarks] + penalty, equations[:, num_landmarks:]
    )
    return landmark_bits @ (coefficients * scales[:, None]).astype(np.float32)


def _quantize_weights(weights: np.ndarray) -> np.ndarray:
    """Quantize the weights so that float32 sums are exact and scores do not depend on batching."""
    step = np.spacing(np.abs(weights).sum(axis=0).max() + 1) * 2
    return np.rint(weights / step) * step
