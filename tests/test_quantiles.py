from fractions import Fraction

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests import brute_force
from txn_analytics.operators import blocks, quantiles
from txn_analytics.operators.quantiles import compute_column_quantiles
from txn_analytics.runtime import materialize

QUANTILE_LEVELS = [
    Fraction(0),
    Fraction(1, 7),
    Fraction(1, 2),
    Fraction(995, 1000),
    Fraction(1),
]
NUM_ROWS = 6000


@pytest.fixture(scope="module")
def columns() -> dict[str, np.ndarray]:
    rng = np.random.default_rng(6)
    return {
        "bell": rng.normal(size=NUM_ROWS),
        "crowded": np.where(rng.random(NUM_ROWS) < 0.4, 0.3, rng.normal(size=NUM_ROWS)),
        "adjacent": 1e9 + np.spacing(1e9) * rng.integers(0, 3000, NUM_ROWS),
        "vast": rng.choice([-1, 1], NUM_ROWS)
        * 10.0 ** rng.uniform(-300, 300, NUM_ROWS),
        "zeros": rng.choice([0.0, -0.0, 2.0], NUM_ROWS),
        "gappy": rng.choice([np.nan, np.inf, -np.inf, 1.0], NUM_ROWS)
        * rng.random(NUM_ROWS),
        "single": np.where(np.arange(NUM_ROWS) == 5, -4.0, np.nan),
        "void": np.full(NUM_ROWS, np.nan),
    }


@pytest.fixture(scope="module")
def table(spark, columns):
    return materialize(spark.createDataFrame(pa.table(columns)).repartition(7))


@pytest.mark.parametrize("cramped", [False, True], ids=["one_pass", "many_passes"])
def test_quantiles_are_exact(table, columns, monkeypatch, cramped):
    if cramped:
        monkeypatch.setattr(quantiles, "EXACT_CELLS", 40)
        monkeypatch.setattr(quantiles, "MOST_CELLS", 40)
        monkeypatch.setattr(blocks, "FAN_IN", 2)
    actual = compute_column_quantiles(table, list(columns), QUANTILE_LEVELS, few=3)
    for index, column in enumerate(columns.values()):
        values = column[np.isfinite(column)]
        assert actual.counts[index] == len(values)
        expected = [
            brute_force.quantile(values, level) if len(values) else None
            for level in QUANTILE_LEVELS
        ]
        assert [
            actual.at(index, level) for level in range(len(QUANTILE_LEVELS))
        ] == expected
    assert actual.few == {4: [0.0, 2.0], 6: [-4.0]}


def test_empty_table_has_no_quantiles(table):
    assert (
        compute_column_quantiles(table.filter("false"), ["bell"], QUANTILE_LEVELS).at(0)
        is None
    )


@given(
    st.lists(st.lists(st.floats(allow_nan=False), min_size=1), min_size=1),
    st.integers(2, 9),
)
def test_merged_histograms_are_bounded_and_independent_of_partitioning(
    partitions, max_buckets
):
    histograms = [
        quantiles._Histogram(
            0, quantiles._flip_sortable_bits(np.array(values).view(np.int64))
        )
        for values in partitions
    ]
    single_stage = quantiles._merge_histograms(histograms, max_buckets)
    two_stage = quantiles._merge_histograms(
        [quantiles._merge_histograms([hist], max_buckets) for hist in histograms],
        max_buckets,
    )
    assert len(single_stage.cells) <= max_buckets and single_stage.counts.sum() == sum(
        map(len, partitions)
    )
    np.testing.assert_equal(tuple(two_stage), tuple(single_stage))
