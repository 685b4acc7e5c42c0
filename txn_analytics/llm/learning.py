"""Shared utilities for the learned operators: bounded sampling, distributed array sums and a small MLP."""

import math
from collections import defaultdict
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    approx_count_distinct,
    col,
    create_map,
    lit,
    row_number,
    shiftrightunsigned,
    xxhash64,
)

from txn_analytics.operators.blocks import Batches, iter_rows, coalesce_scan
from txn_analytics.runtime import collect_at_most

MAX_CLASSES = 1000
_SLICE_CELLS = 4096
_BATCH_ROWS = 256


def uniform(*columns: Column | str) -> Column:
    """Hash the columns to a deterministic pseudo-random number in the open interval (0, 1)."""
    return (shiftrightunsigned(xxhash64(*columns), 12) + 0.5) / 2.0**52


def bounded_sample(
    df: DataFrame, limit: int, seed: int, per: str | None = None
) -> DataFrame:
    """Sample up to ``limit`` distinct rows, overall or for each value of ``per``, numbered from 1 in ``draw``.

    The sample depends only on row values, so duplicates do not affect it. Rows are pre-filtered by hash, so only
    about twice the sample size is shuffled and ranked, regardless of table size or class skew.
    """
    keyed = df.withColumns(
        {
            "draw": uniform(lit(seed), *df.columns),
            "stratum": col(per) if per else lit(0),
        }
    )
    distinct_counts = keyed.groupBy("stratum").agg(approx_count_distinct("draw"))
    sizes = collect_at_most(distinct_counts, MAX_CLASSES, f"the list of {per} values")
    fractions = create_map(
        *(
            lit(entry)
            for stratum, size in sizes
            for entry in (stratum, 2 * (limit + 16) / size)
        )
    )
    sampled = keyed.filter(
        col("draw") < (fractions[col("stratum")] if sizes else 0)
    ).distinct()
    ranked = sampled.withColumn(
        "draw", row_number().over(Window.partitionBy("stratum").orderBy("draw"))
    )
    return ranked.filter(col("draw") <= limit).drop("stratum")


def sum_over_rows(
    df: DataFrame,
    accumulate: Callable[[np.ndarray, pa.RecordBatch], None],
    shape: tuple,
) -> np.ndarray:
    """Aggregate all rows into a fixed-shape array, using ``accumulate`` to add each batch in place.

    Each task computes a partial sum, covering several input splits if there are many. The partial sums are shuffled
    in slices and merged as they stream in.
    """
    num_slices = math.ceil(math.prod(shape) / _SLICE_CELLS)

    def to_batches(sums: dict[int, np.ndarray]) -> Batches:
        if sums:
            yield pa.record_batch(
                {
                    "slice": list(sums),
                    "cells": [cells.tobytes() for cells in sums.values()],
                }
            )

    def sum_partition(batches: Batches) -> Batches:
        total = np.zeros(shape)
        for batch in batches:
            accumulate(total, batch)
        return to_batches(
            {
                i: cells
                for i, cells in enumerate(np.array_split(total.ravel(), num_slices))
                if cells.any()
            }
        )

    def merge(batches: Batches) -> Batches:
        sums = defaultdict(float)
        for i, cells in iter_rows(batches):
            sums[i] += np.frombuffer(cells)
        return to_batches(sums)

    schema = "slice long, cells binary"
    result = np.zeros(shape)
    result_slices = np.array_split(result.ravel(), num_slices)
    scan, _ = coalesce_scan(df)
    for i, cells in (
        scan.mapInArrow(sum_partition, schema)
        .repartition("slice")
        .mapInArrow(merge, schema)
        .collect()
    ):
        result_slices[i][:] = np.frombuffer(cells)
    return result


def softmax(logits: np.ndarray) -> np.ndarray:
    """Convert each row of logits to probabilities."""
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Return the softmax temperature that maximizes the likelihood of the labels, or 1 for empty input.

    Labels are smoothed with one uniform pseudo-observation so that a perfectly accurate model is not overconfident.
    """
    num_rows, num_classes = logits.shape
    if not num_rows:
        return 1.0
    targets = (np.eye(num_classes)[labels] * num_rows + 1 / num_classes) / (
        num_rows + 1
    )
    return min(
        np.geomspace(0.01, 100, 161).tolist(),
        key=lambda temperature: -(
            targets * np.log(softmax(logits / temperature) + 1e-300)
        ).sum(),
    )


@dataclass(frozen=True)
class MlpClassifier:
    """A two-layer classifier with a ReLU hidden layer and one output logit per class."""

    hidden_weights: np.ndarray
    hidden_bias: np.ndarray
    output_weights: np.ndarray
    output_bias: np.ndarray

    def hidden(self, inputs: np.ndarray) -> np.ndarray:
        return np.maximum(inputs @ self.hidden_weights + self.hidden_bias, 0)

    def logits(self, inputs: np.ndarray) -> np.ndarray:
        return self.hidden(inputs) @ self.output_weights + self.output_bias


def fit_mlp(
    inputs: np.ndarray,
    targets: np.ndarray,
    units: int,
    seed: int,
    steps: int = 1500,
    decay: float = 1e-4,
) -> MlpClassifier:
    """Train an MLP with Adam on standardized inputs, minimizing cross-entropy against the target probabilities."""
    rng = np.random.default_rng(seed)
    mean = inputs.mean(axis=0)
    std = np.maximum(inputs.std(axis=0), 1e-3)
    scaled = (inputs - mean) / std
    num_features = inputs.shape[1]
    num_classes = targets.shape[1]
    initial_weights = rng.normal(0, num_features**-0.5, (num_features, units))
    parameters = [
        initial_weights,
        np.zeros(units),
        np.zeros((units, num_classes)),
        np.zeros(num_classes),
    ]
    network = MlpClassifier(*parameters)
    moments = [np.zeros((2, *parameter.shape)) for parameter in parameters]
    for step in range(1, steps + 1):
        batch_idx = rng.integers(len(scaled), size=_BATCH_ROWS)
        hidden = network.hidden(scaled[batch_idx])
        error = (
            softmax(hidden @ network.output_weights + network.output_bias)
            - targets[batch_idx]
        ) / _BATCH_ROWS
        hidden_error = error @ network.output_weights.T * (hidden > 0)
        gradients = [
            scaled[batch_idx].T @ hidden_error,
            hidden_error.sum(axis=0),
            hidden.T @ error,
            error.sum(axis=0),
        ]
        learning_rate = (
            0.01 * (1 - step / steps) * math.sqrt(1 - 0.999**step) / (1 - 0.9**step)
        )
        for parameter, gradient, (first_moment, second_moment) in zip(
            parameters, gradients, moments
        ):
            gradient += decay * parameter
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.001 * (gradient**2 - second_moment)
            parameter -= learning_rate * first_moment / (np.sqrt(second_moment) + 1e-8)
    weights = network.hidden_weights / std[:, None]
    return MlpClassifier(
        weights,
        network.hidden_bias - mean @ weights,
        network.output_weights,
        network.output_bias,
    )
