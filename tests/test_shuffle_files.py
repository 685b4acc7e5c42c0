"""Check the shuffle size of training steps and the cleanup of shuffle files on executor disks."""

import time
from pathlib import Path

import numpy as np
import pyarrow as pa

from tests.builders import frame, transactions
from txn_analytics.operators import quantiles


def list_shuffle_files(spark) -> set[Path]:
    local_dirs = (
        spark.sparkContext._jsc.sc()
        .env()
        .blockManager()
        .diskBlockManager()
        .localDirsString()
    )
    return {
        path
        for local_dir in local_dirs
        for path in Path(local_dir).glob("*/shuffle_*.data")
    }


def remaining_shuffle_files(spark, existing_files: set[Path]) -> set[Path]:
    """Return new shuffle files still present after a short wait, since Spark removes them asynchronously."""
    deadline = time.monotonic() + 10
    while (
        remaining := list_shuffle_files(spark) - existing_files
    ) and time.monotonic() < deadline:
        time.sleep(0.1)
    return remaining


def test_quantile_pass_cleans_up_shuffle_files_and_keeps_input_readable(spark):
    df = spark.range(1001).repartition(3)
    existing_files = list_shuffle_files(spark)
    assert (
        quantiles.compute_column_quantiles(
            spark.range(1001), ["id"], [quantiles.MEDIAN], 1001
        ).at(0)
        == 500
    )
    assert not remaining_shuffle_files(spark, existing_files)
    assert (
        quantiles.compute_column_quantiles(df, ["id"], [quantiles.MEDIAN], 1001).at(0)
        == 500
    )
    assert len(df.collect()) == 1001


def test_encoded_histogram_compresses_to_under_three_bytes_per_bucket():
    keys = quantiles._flip_sortable_bits(
        np.random.default_rng(6).normal(size=50_000).view(np.int64)
    )
    keys[:2] = np.iinfo(np.int64).min, np.iinfo(np.int64).max
    merged = quantiles._merge_histograms([quantiles._Histogram(0, keys)], 4096)
    (batch,) = quantiles._encode_histograms([(0, 0, merged)])
    assert len(
        pa.compress(batch["cells"][0].as_py() + batch["counts"][0].as_py(), "lz4")
    ) < 3 * len(merged.cells)
    for histogram in (
        merged,
        quantiles._Histogram(0, keys),
        quantiles._Histogram(0, keys[:2], np.array([1, 2**40])),
    ):
        np.testing.assert_equal(
            quantiles._Histogram.unpack(*histogram.pack()), histogram
        )
