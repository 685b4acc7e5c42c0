"""Nearest training rows of held-out rows, exactly or nearly.

Training rows are packed into shards and held-out rows into parties, both of bounded size. Each is shuffled and
cached once, however many of the other there are. A task takes one party, streams a stripe of the shards past
it and keeps each row's nearest few: pairs are compared inside tasks and never become rows. Neither side is
broadcast, disk grows in step with the rows, and a task works on one party and one shard at a time.

In the exact search every row meets every earlier shard, since in dozens of noisy dimensions no bound rules
out enough to pay for itself. The approximate search divides the training rows into cells around
k-means centres, a crowded cell spanning several shards, and a row looks only into its nearest cells.
"""

import math
import pickle
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from functools import partial, reduce
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, expr, row_number

from txn_analytics.models.kmeans import fit_centroids, sample_points
from txn_analytics.models.matrix import ModelMatrix
from txn_analytics.models.shards import (
    PAIRS_SCHEMA,
    ROW_COLUMNS,
    ShardLayout,
    QueryBatch,
    Rows,
    Shard,
    assign_cells,
    squared_distances,
    tile_slices,
)
from txn_analytics.operators.blocks import Batches, Blocks, iter_rows
from txn_analytics.operators.ordering import IS_FIRST_ROW
from txn_analytics.operators.splits import Fold, Split
from txn_analytics.runtime import run_concurrently, materialize
from txn_analytics.settings import DEFAULTS

NUM_NEIGHBORS = 7
# A shard, and a party, holds at most about this many rows.
SHARD_ROWS = 32_768
TARGET_RECALL = 0.93

_CENTRE_ROUNDS, _ROWS_PER_CENTRE = 4, 64
_CALIBRATION_ROWS = 1000
# Every stripe reports its own nearest rows, so their number must not grow with the table.
_MOST_STRIPES, _SHARDS_PER_STRIPE = 3, 8
_TASKS_PER_CORE = 2


class NeighborIndex:
    """The training rows of a fraud matrix, to be searched.

    A search returns one row per neighbour: the held-out row's ``source_row_id``, ``row_no`` and ``label``,
    then ``neighbor_row_id``, ``neighbor_label``, their true ``distance``, and ``place``, from 1. Each
    fold's judged rows are searched for among that fold's training rows. Equal distances go to the lower id.
    """

    def __init__(
        self, matrix: ModelMatrix, count: int = NUM_NEIGHBORS, seed: int = DEFAULTS.seed
    ) -> None:
        matrix.require_training_rows()
        self._features = matrix.features
        self._count = count
        self._seed = seed
        self._split = matrix.split

    def exact(self, folds: Sequence[Fold]) -> DataFrame:
        """The true nearest neighbours."""
        layout = ShardLayout(
            np.zeros((1, len(self._features))),
            np.array([0, self._split.train_rows]),
            SHARD_ROWS,
        )
        return self._search(self._split.train, folds, layout)

    def approximate(
        self, recall: float = TARGET_RECALL, fold: Fold | None = None
    ) -> DataFrame:
        """Near neighbours in one fold, by default the test, of which about the share ``recall`` are the true ones."""
        fold = fold or self._split.holdout
        split = self._split._replace(train_rows=fold.train_rows, rows=fold.end)
        centres, sizes = self._cells(split)
        # Even the smallest cells that a row may pick must hold enough rows between them.
        enough = min(
            int(np.sort(sizes).cumsum().searchsorted(self._count)) + 1, len(centres)
        )
        probes = max(self._cells_for(split, centres, recall), enough)
        return self._search(
            split.train,
            [fold],
            ShardLayout(centres, np.append(0, sizes.cumsum()), SHARD_ROWS, probes),
        )

    def search(self, folds: Sequence[Fold], recall: float | None = None) -> DataFrame:
        """The exact search, or with a ``recall`` the approximate one."""
        if recall is None:
            return self.exact(folds)
        searches = (partial(self.approximate, recall, fold) for fold in folds)
        return reduce(
            DataFrame.union, run_concurrently(self._split.frame.sparkSession, *searches)
        )

    def _blocks(self, rows: DataFrame) -> Blocks:
        return Blocks.of(rows, [*self._features, *ROW_COLUMNS])

    def _cells(self, split: Split) -> tuple[np.ndarray, np.ndarray]:
        """Centres and sizes of as many cells as the root of the training rows, fitted on a few dozen rows each."""
        cells = math.isqrt(split.train_rows)
        some = split.train.filter(
            f"pmod(xxhash64(row_no), {max(cells // _ROWS_PER_CENTRE, 1)}) = 0"
        )
        start = sample_points(some, self._features, cells, self._seed)
        with self._blocks(some).cached() as blocks:
            fitted = fit_centroids(
                blocks,
                start,
                _CENTRE_ROUNDS,
                lambda columns, at: assign_cells(columns.T, at),
            )
        # Rounding hides the order in which partial sums were added, so that equal inputs give equal cells.
        centres = _order_by_locality(fitted.coordinates.round(6))
        sizes = self._blocks(split.train).reduce(
            lambda block: np.bincount(
                assign_cells(Rows.of(block).points, centres), minlength=len(centres)
            )
        )
        return centres[sizes > 0], sizes[sizes > 0]

    def _cells_for(self, split: Split, centres: np.ndarray, recall: float) -> int:
        """How many of its nearest cells a test row must look into, judged by a sample's true neighbours."""
        count = self._count
        sample = sample_points(
            split.test, self._features, _CALIBRATION_ROWS, self._seed
        )
        if not len(sample):
            return 1

        def keep_nearest(distances: np.ndarray, cells: np.ndarray) -> list[np.ndarray]:
            kept = np.argpartition(
                distances, min(count, distances.shape[1]) - 1, axis=1
            )[:, :count]
            return [
                np.take_along_axis(part, kept, axis=1)
                for part in np.broadcast_arrays(distances, cells)
            ]

        def merge(*parts: list[np.ndarray]) -> list[np.ndarray]:
            return keep_nearest(*map(np.hstack, zip(*parts)))

        def summarize(block: np.ndarray) -> list[np.ndarray]:
            parts = (
                Rows.of(block).points[tile]
                for tile in tile_slices(block.shape[1], len(sample))
            )
            return merge(
                *(
                    keep_nearest(
                        squared_distances(sample, part), assign_cells(part, centres)
                    )
                    for part in parts
                )
            )

        _, cells = self._blocks(split.train).reduce(summarize, merge)
        cell_ranks = squared_distances(sample, centres).argsort(axis=1).argsort(axis=1)
        return (
            int(
                np.quantile(
                    np.take_along_axis(cell_ranks, cells, axis=1),
                    recall,
                    method="higher",
                )
            )
            + 1
        )

    def _search(
        self, training: DataFrame, folds: Sequence[Fold], layout: ShardLayout
    ) -> DataFrame:
        """Let every party meet the shards that it can see, and rank what the stripes found."""
        count = self._count
        cores = training.sparkSession.sparkContext.defaultParallelism
        stripes = min(math.ceil(layout.shards / _SHARDS_PER_STRIPE), _MOST_STRIPES)
        starts, visible = _query_batch_bounds(
            folds, math.ceil(_TASKS_PER_CORE * cores / stripes)
        )
        held_out = self._split.frame.filter(" or ".join(fold.judged for fold in folds))

        def place_held_out(rows: Rows) -> tuple[np.ndarray, np.ndarray]:
            parties = starts.searchsorted(rows.row_nos, side="right") - 1
            return parties, visible[parties]

        with (
            self._packed(training, layout.shards, layout.place) as shards,
            self._packed(held_out, len(starts), place_held_out) as parties,
        ):
            striped = shards.coalesce(stripes).selectExpr(
                "first_row", "contents as shard", f"{IS_FIRST_ROW} as opens"
            )
            visitors = parties.selectExpr(
                "pack_no", "least_tag as visible", "contents as party"
            )
            # This kind of join reads both sides where they are cached, and writes no copy of either.
            joined = striped.hint("shuffle_replicate_nl").join(
                visitors, expr("opens or first_row < visible")
            )
            meetings = joined.selectExpr(
                "pack_no", "if(opens, party, null) as party", "shard"
            )
            pairs = meetings.mapInArrow(
                lambda batches: _search_shards(batches, layout, count), PAIRS_SCHEMA
            )
            nearest_first = Window.partitionBy("row_no").orderBy(
                "distance", "neighbor_row_id"
            )
            return materialize(
                pairs.withColumn("place", row_number().over(nearest_first)).filter(
                    f"place <= {count}"
                )
            )

    @contextmanager
    def _packed(
        self,
        frame: DataFrame,
        packs: int,
        place: Callable[[Rows], tuple[np.ndarray, np.ndarray]],
    ) -> Iterator[DataFrame]:
        """The rows, cached as one pack per partition. ``place`` gives each row its pack and a tag to carry along."""

        def deal(blocks: Iterator[np.ndarray]) -> Batches:
            for rows in map(Rows.of, blocks):
                numbers, tags = place(rows)
                order = np.argsort(numbers)
                reached, firsts = np.unique(numbers[order], return_index=True)
                pieces = [
                    pickle.dumps((*rows.take(own), tags[own]))
                    for own in np.split(order, firsts[1:])
                ]
                yield pa.record_batch(
                    {"pack_no": reached.astype(np.int32), "piece": pieces}
                )

        dealt = (
            self._blocks(frame)
            .map(deal, "pack_no int, piece binary")
            .repartitionById(max(packs, 1), "pack_no")
        )
        packed = dealt.mapInArrow(
            _pack, "pack_no int, first_row long, least_tag long, contents binary"
        ).persist()
        try:
            packed.count()
            yield packed
        finally:
            packed.unpersist()


def predict_by_majority_vote(neighbors: DataFrame) -> DataFrame:
    """For each held-out row, the share of fraud among its neighbours as ``score``, and their verdict."""
    return (
        neighbors.groupBy("source_row_id", "row_no", "label")
        .agg(
            avg("neighbor_label").alias("score"),
            F.max("distance").alias("farthest_distance"),
        )
        .selectExpr("*", "int(score >= 0.5) as predicted_class")
    )


def _query_batch_bounds(
    folds: Sequence[Fold], wanted: int
) -> tuple[np.ndarray, np.ndarray]:
    """The first ``row_no`` of about ``wanted`` parties, or of more if these were too large, and the rows each sees."""
    rows = min(
        sum(fold.end - fold.train_rows for fold in folds) // wanted + 1, SHARD_ROWS
    )
    bounds = [
        (start, fold.train_rows)
        for fold in sorted(folds)
        for start in range(fold.train_rows, fold.end, rows)
    ]
    return tuple(np.array(bounds, np.int64).reshape(-1, 2).T)


def _pack(batches: Batches) -> Batches:
    """Join the pieces of a pack, ordered by tag and time."""
    for pack_no, run in groupby(iter_rows(batches), key=lambda row: row[0]):
        *columns, tags = map(
            np.concatenate, zip(*(pickle.loads(piece) for _, piece in run))
        )
        rows = Rows(*columns)
        order = np.lexsort((rows.row_nos, tags))
        bounds = {
            "first_row": [int(rows.row_nos.min())],
            "least_tag": [int(tags.min())],
        }
        contents = pickle.dumps((*rows.take(order), tags[order]))
        yield pa.record_batch(
            {
                "pack_no": pa.array([pack_no], pa.int32()),
                **bounds,
                "contents": [contents],
            }
        )


def _unpack(contents: bytes) -> tuple[Rows, np.ndarray]:
    *columns, tags = pickle.loads(contents)
    return Rows(*columns), tags


def _search_shards(meetings: Batches, layout: ShardLayout, count: int) -> Batches:
    """Stream shards past a party, which comes with the first of them, and report its nearest rows among them all."""
    for _, run in groupby(iter_rows(meetings), key=lambda row: row[0]):
        party = None
        for _, visitors, shard in run:
            if party is None:
                rows, visible = _unpack(visitors)
                party = QueryBatch(rows, visible[0], layout, count)
            party.visit(Shard(*_unpack(shard)))
        yield party.pairs()


def _order_by_locality(centres: np.ndarray) -> np.ndarray:
    """The centres, reordered by repeated halving so that close ones tend to share a shard."""
    if len(centres) <= 2:
        return centres
    ordered = centres[
        np.argsort(centres[:, centres.var(axis=0).argmax()], kind="stable")
    ]
    return np.vstack([_order_by_locality(half) for half in np.array_split(ordered, 2)])
