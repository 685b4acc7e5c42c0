"""Expose numeric columns to Spark tasks as NumPy matrices.

Gradients, histograms and covariances over dozens of columns are matrix operations, which are awkward
to express as SQL aggregates. Tasks aggregate their own rows block by block, and Spark merges the partial
results, whose size depends on the model and never on the table.
"""

import gc
import math
import pickle
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import reduce
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

BLOCK_ROWS = 30_000
# Maximum number of partial results merged by one process. More partitions add a level of merge tasks.
FAN_IN = 64
# Every task emits a partial result, so input splits are coalesced when they far outnumber the cores.
_SPLITS_PER_TASK, _TASKS_PER_CORE = 8, 4
_COPY_CHUNK_BYTES = 1 << 20

Batches = Iterator[pa.RecordBatch]


def add(left: Any, right: Any) -> Any:
    """Add two arrays, or two identically nested lists of arrays, element-wise."""
    if isinstance(left, (list, tuple)):
        return [add(x, y) for x, y in zip(left, right)]
    return left + right


def list_array_to_matrix(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Convert an Arrow column of equal-length arrays to a matrix with one row per array. Nulls become NaN."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def uniform_hash(values: np.ndarray, seed: int = 0) -> np.ndarray:
    """Hash each integer to a pseudorandom float in [0, 1), deterministic for a given seed (SplitMix64)."""
    state = values.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) + np.uint64(seed)
    state = (state ^ (state >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    state = (state ^ (state >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return (state >> np.uint64(11)) / 2.0**53


def iter_rows(batches: Batches) -> Iterator[tuple]:
    """Yield the rows of Arrow batches as tuples; intended for rows that each hold a whole array.

    Rows are copied in small chunks, so that a large batch is not held in memory twice.
    """
    for batch in batches:
        step = max(batch.num_rows * _COPY_CHUNK_BYTES // max(batch.nbytes, 1), 1)
        for start in range(0, batch.num_rows, step):
            yield from zip(
                *(column.to_pylist() for column in batch.slice(start, step).columns)
            )


def coalesce_scan(frame: DataFrame) -> tuple[DataFrame, int]:
    """Coalesce input splits while keeping all cores busy, and return the DataFrame and its partition count."""
    num_splits = frame.rdd.getNumPartitions()
    num_cores = frame.sparkSession.sparkContext.defaultParallelism
    num_tasks = max(num_splits // _SPLITS_PER_TASK, _TASKS_PER_CORE * num_cores)
    return (
        (frame.coalesce(num_tasks), num_tasks)
        if num_tasks < num_splits
        else (frame, num_splits)
    )


@dataclass(frozen=True)
class Blocks:
    """A DataFrame whose partitions are passed to tasks as matrices of shape (columns, rows), with NaN for null."""

    frame: DataFrame
    partitions: int
    packed: bool = False

    @classmethod
    def of(cls, frame: DataFrame, columns: Sequence[str]) -> "Blocks":
        """Create blocks from columns or SQL expressions of ``frame``, which should be cheap to rescan."""
        numeric_df = frame.selectExpr(
            *(f"double({column}) as c{index}" for index, column in enumerate(columns))
        )
        return cls(*coalesce_scan(numeric_df))

    @contextmanager
    def cached(self) -> Iterator["Blocks"]:
        """Cache the blocks on the executors for the duration of the context, for iterative algorithms.

        Each row is cached as one binary value, which the JVM passes through without per-field conversion.
        """
        packed_df = self.map(
            lambda blocks: map(_packed, blocks), "packed binary"
        ).persist()
        try:
            # Materialize the cache first; otherwise concurrent passes would each populate it on their own executors.
            packed_df.count()
            yield Blocks(packed_df, self.partitions, packed=True)
        finally:
            packed_df.unpersist()

    def map(
        self, func: Callable[[Iterator[np.ndarray]], Batches], schema: str
    ) -> DataFrame:
        """Apply ``func`` to the blocks of each partition."""
        decode = _block_from_packed if self.packed else _block_from_columns

        def process_partition(batches: Batches) -> Batches:
            # A reused Python worker runs garbage collection after every task, which takes longer than a short pass.
            # Freezing once excludes the imported libraries and makes that cost negligible.
            if not gc.get_freeze_count():
                gc.freeze()
            return func(_joined(decode(batch) for batch in batches if batch.num_rows))

        return self.frame.mapInArrow(process_partition, schema)

    def merge_levels(self, max_partials: int | None = None) -> Iterator[int]:
        """Yield the partition count of each merge level, down to at most ``max_partials`` (default ``FAN_IN``)."""
        num_partitions = self.partitions
        while num_partitions > (max_partials or FAN_IN):
            num_partitions = math.ceil(num_partitions / FAN_IN)
            yield num_partitions

    def reduce(
        self,
        summarize: Callable[[np.ndarray], Any],
        merge: Callable[[Any, Any], Any] = add,
        max_partials: int | None = None,
    ) -> Any:
        """Summarize every block and merge the results with a tree reduction. Return None if there are no rows.

        Merging runs on the executors until at most ``max_partials`` results (default ``FAN_IN``) remain to collect.
        """
        partials_df = self.map(
            lambda blocks: _merge_summaries(map(summarize, blocks), merge),
            "partial binary",
        )
        for num_partitions in self.merge_levels(max_partials):
            partials_df = partials_df.repartition(num_partitions).mapInArrow(
                lambda batches: _merge_summaries(_unpickle_batches(batches), merge),
                "partial binary",
            )
        summaries = [pickle.loads(row.partial) for row in partials_df.collect()]
        return reduce(merge, summaries) if summaries else None


def _block_from_columns(batch: pa.RecordBatch) -> np.ndarray:
    return np.stack([column.to_numpy(zero_copy_only=False) for column in batch.columns])


def _packed(block: np.ndarray) -> pa.RecordBatch:
    row_type = pa.binary(block.itemsize * len(block))
    buffers = [None, pa.py_buffer(block.T.copy())]
    return pa.record_batch(
        {
            "packed": pa.Array.from_buffers(row_type, block.shape[1], buffers).cast(
                pa.binary()
            )
        }
    )


def _block_from_packed(batch: pa.RecordBatch) -> np.ndarray:
    (packed,) = batch.columns
    return (
        np.frombuffer(packed.buffers()[2][: packed.total_values_length])
        .reshape(len(packed), -1)
        .T
    )


def _joined(matrices: Iterable[np.ndarray]) -> Iterator[np.ndarray]:
    """Concatenate matrices into blocks of about ``BLOCK_ROWS`` rows, with each column's values contiguous."""
    buffer, num_rows = [], 0
    for matrix in matrices:
        buffer.append(matrix)
        num_rows += matrix.shape[1]
        if num_rows >= BLOCK_ROWS:
            yield np.concatenate(buffer, axis=1, out=np.empty((len(matrix), num_rows)))
            buffer, num_rows = [], 0
    if buffer:
        yield np.concatenate(buffer, axis=1, out=np.empty((len(buffer[0]), num_rows)))


def _merge_summaries(
    summaries: Iterator[Any], merge: Callable[[Any, Any], Any]
) -> Batches:
    first = next(summaries, None)
    if first is not None:
        yield pa.record_batch(
            {"partial": [pickle.dumps(reduce(merge, summaries, first))]}
        )


def _unpickle_batches(batches: Batches) -> Iterator[Any]:
    return (
        pickle.loads(partial.as_buffer())
        for batch in batches
        for partial in batch.column(0)
    )
