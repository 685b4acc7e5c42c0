import zlib

import numpy as np
import pytest

from tests.comparison import assert_same_rows, to_pandas
from tests.llm.documents import documents
from txn_analytics.llm.corpus import held_out
from txn_analytics.llm.learning import (
    bounded_sample,
    fit_mlp,
    fit_temperature,
    softmax,
    sum_over_rows,
)


def test_sample_is_bounded_per_class_and_independent_of_partitioning(spark):
    df = spark.range(30_000).selectExpr(
        "if(id < 7, 'rare', 'common') as kind", "if(id % 3 = 1, 1, id) as id"
    )
    sample_df = bounded_sample(df, 50, seed=1, per="kind")
    assert to_pandas(sample_df, "kind", "draw").draw.tolist() == [
        *range(1, 51),
        *range(1, 7),
    ]
    assert_same_rows(
        bounded_sample(df.repartition(5), 50, seed=1, per="kind"), sample_df
    )


def test_sample_is_unaffected_by_duplicate_rows(spark):
    df = spark.range(200_000).selectExpr(
        "if(id % 2 = 0, 'copied', 'mixed') as kind", "if(id < 200, id, 1) as id"
    )
    df = df.where("kind = 'mixed' or id = 1")
    sample_df = bounded_sample(df, 50, seed=1, per="kind")
    assert dict(sample_df.groupBy("kind").count().collect()) == {
        "copied": 1,
        "mixed": 50,
    }
    assert_same_rows(bounded_sample(df.distinct(), 50, seed=1, per="kind"), sample_df)


def test_sum_over_rows_shares_accumulators_across_partitions(spark):
    def add_batch(acc, batch):
        acc[:] = acc[0] + batch["id"].to_numpy().sum(), 1

    num_partitions = 8 * spark.sparkContext.defaultParallelism
    total, num_accumulators = sum_over_rows(
        spark.range(0, 10_000, numPartitions=num_partitions), add_batch, (2,)
    )
    assert total == sum(range(10_000)) and num_accumulators == num_partitions / 2


def test_mlp_learns_xor():
    features = np.random.default_rng(1).normal(100, 9, (800, 2))
    labels = ((features[:, 0] > 100) ^ (features[:, 1] > 100)).astype(int)
    network = fit_mlp(features[:600], np.eye(2)[labels[:600]], units=16, seed=1)
    assert (network.logits(features[600:]).argmax(axis=1) == labels[600:]).mean() > 0.95


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(2)
    logits = rng.normal(size=(20_000, 2))
    labels = (rng.random(len(logits)) < softmax(logits)[:, 1]).astype(int)
    assert fit_temperature(4 * logits, labels) == pytest.approx(4, rel=0.1)


def test_holds_out_one_third_of_ids_by_checksum(spark):
    ids = [None, -5, *range(30)]
    actual = dict(
        documents(spark, [(doc_id, "") for doc_id in ids])
        .select("doc_id", held_out())
        .collect()
    )
    assert actual == {
        doc_id: doc_id is not None and zlib.crc32(str(doc_id).encode()) % 3 == 1
        for doc_id in ids
    }
