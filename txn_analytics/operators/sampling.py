"""Exact-size sampling that does not depend on the table's physical layout.

Each row is hashed on the seed and its id, and a sample takes the rows with the lowest hashes.
"""

from bisect import bisect_right
from collections import Counter, defaultdict
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from txn_analytics.operators.ordering import NumberedFrame, number_rows, time_order
from txn_analytics.settings import DEFAULTS, MAJORITY_LIMIT


class StratifiedSampler:
    """Uniform sampling without replacement from the strata of a table.

    One pass counts each stratum's hashes in narrow log-scale buckets. Sampling selects the lowest buckets with a
    filter and sorts only the boundary bucket, which holds about 1% of the sample.
    """

    def __init__(self, frame: DataFrame, seed: int, stratum: str = "0") -> None:
        """``stratum`` is a SQL expression that evaluates to a low-cardinality integer."""
        self._frame, self._stratum = frame, stratum
        self._lot = f"shiftrightunsigned(xxhash64({int(seed)}L, source_row_id), 1)"
        self._magnitude = f"int(64 * log2({self._lot} + 1D))"
        self._counts: dict[int, Counter] = defaultdict(Counter)
        bucketed = frame.selectExpr(
            f"{stratum} as stratum", f"{self._magnitude} as magnitude"
        )
        for stratum_value, bucket, count in (
            bucketed.groupBy("stratum", "magnitude").count().collect()
        ):
            self._counts[stratum_value][bucket] = count

    def size(self, stratum: int = 0) -> int:
        return self._counts[stratum].total()

    def draw(self, count: int, stratum: int = 0) -> DataFrame:
        """Sample ``count`` rows from the stratum, or return all of its rows if it has no more than that."""
        rows = self._frame.filter(f"{self._stratum} = {stratum}")
        if self.size(stratum) <= count:
            return rows
        buckets, sizes = zip(*sorted(self._counts[stratum].items()))
        offsets = list(accumulate(sizes, initial=0))
        boundary = bisect_right(offsets, count) - 1
        ranked = rows.filter(f"{self._magnitude} = {buckets[boundary]}").orderBy(
            expr(self._lot), "source_row_id"
        )
        return rows.filter(f"{self._magnitude} < {buckets[boundary]}").union(
            ranked.limit(count - offsets[boundary])
        )


def _build_class_sampler(frame: DataFrame, seed: int) -> StratifiedSampler:
    return StratifiedSampler(frame.filter("class in (0, 1)"), seed, "class")


def undersample_majority(
    frame: DataFrame, limit: int = MAJORITY_LIMIT, seed: int = DEFAULTS.seed
) -> DataFrame:
    """Keep all fraud rows and sample ``limit`` non-fraud rows. Return ``frame`` as is if already within the limit."""
    sampler = _build_class_sampler(frame, seed)
    if sampler.size(0) <= limit:
        return frame
    return frame.filter("class = 1").unionByName(sampler.draw(limit, 0))


def sample_fraud_enriched(
    frame: DataFrame, size: int = DEFAULTS.cluster_sample, seed: int = DEFAULTS.seed
) -> NumberedFrame:
    """Sample up to ``size`` rows, a third of them fraud if available, and number them in time order."""
    sampler = _build_class_sampler(frame, seed)
    fraud_count = min(sampler.size(1), size // 3 or 1)
    return number_rows(
        sampler.draw(fraud_count, 1).unionByName(sampler.draw(size - fraud_count, 0)),
        time_order(),
    )
