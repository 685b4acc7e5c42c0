"""Check physical plans for scalability problems that would not show up on small tables."""

import re

import numpy as np
import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F
from pyspark.sql.functions import count, spark_partition_id

from tests.builders import make_edge_case_examples, make_model_matrix
from tests.comparison import assert_same_rows
from txn_analytics.models.saved import STUMP_KINDS, read_model_groups
from txn_analytics.models.trees import RandomForest
from txn_analytics.operators import blocks
from txn_analytics.operators.cleaning import clean
from txn_analytics.operators.features import derive_features
from txn_analytics.operators.joins import look_up
from txn_analytics.operators.keys import get_latest_versions
from txn_analytics.operators.profiling import count_distinct_values
from txn_analytics.queries import datasets, evaluation, loading, profiling
from txn_analytics.sources.inputs import read_input


def get_physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "query",
    [
        profiling.class_feature_profile,
        profiling.amount_histogram,
        datasets.expanding_folds,
        datasets.stratified_sample,
        evaluation.roc_curve,
        evaluation.regression_metrics,
        loading.csv_cell_audit,
    ],
    ids=lambda query: query.__name__,
)
def test_plans_avoid_cross_joins_single_partitions_and_python_udfs(
    spark, odd_dir, query
):
    assert not re.search(
        "Cartesian|NestedLoop|SinglePartition|BatchEvalPython",
        get_physical_plan(query(spark, odd_dir)),
    )


def test_scans_prune_unused_columns(spark, odd_dir):
    assert "struct<source_row_id:bigint,amount:double>" in get_physical_plan(
        evaluation.regression_metrics(spark, odd_dir)
    )
    assert "ReadSchema: struct<file_id:bigint>" in get_physical_plan(
        loading.source_resolution(spark, odd_dir)
    )


def test_versions_are_partially_deduplicated_before_shuffle(spark, odd_dir):
    plan = get_physical_plan(
        get_latest_versions(read_input(spark, odd_dir, "transaction_updates"))
    )
    assert re.search(r"Exchange hashpartitioning.*\n.*WindowGroupLimit.*Partial", plan)


def test_lookup_distributes_skewed_join_key_across_tasks(
    spark, settings, many_partitions
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    skewed_df = spark.range(24_000).selectExpr("if(id % 2 = 0, 7, id) as key", "id")
    lookup_df = spark.range(12_000).selectExpr("id as key", "-id as found")
    joined_df = look_up(skewed_df, lookup_df, "key", spread_by="id", how="left")
    assert_same_rows(joined_df, skewed_df.join(lookup_df, "key", "left"))
    partition_stats = (
        joined_df.groupBy(spark_partition_id())
        .agg(count("*").alias("rows"), F.sum("found"))
        .collect()
    )
    assert max(stats.rows for stats in partition_stats) < 3600


def test_distinct_counts_span_partitions_and_treat_signed_zeros_as_equal(spark):
    columns = ["if(id % 3 = 0, 0, id)", "(id % 700 - 350) * 1D * (id % 2)", "null"]
    assert dict(
        count_distinct_values(spark.range(0, 3000, numPartitions=6), columns).collect()
    ) == {0: 2001, 1: 351}


def test_profiling_and_saved_stump_scoring_avoid_python_udfs(spark, odd_dir):
    (stumps,) = read_model_groups(spark, odd_dir, STUMP_KINDS)
    scores_df = stumps.score(
        read_input(spark, odd_dir, "raw_transactions"), ["source_row_id"]
    )
    assert not re.search(
        "Python|InArrow",
        get_physical_plan(scores_df)
        + get_physical_plan(profiling.column_profile(spark, odd_dir)),
    )


def test_feature_derivation_shuffles_once_after_cleaning(spark, odd_dir):
    features = derive_features(clean(read_input(spark, odd_dir, "raw_transactions")))
    assert get_physical_plan(features.frame).count("Exchange") == 1


def test_fit_is_deterministic_under_task_failures_and_cache_loss(spark, monkeypatch):
    original_joined = blocks._joined

    def fail_first_attempt(matrices):
        yield from original_joined(matrices)
        if (
            TaskContext.get().attemptNumber() == 0
            and TaskContext.get().partitionId() % 2
        ):
            raise RuntimeError("executor lost")

    x, labels, _ = make_edge_case_examples(600)
    matrix = make_model_matrix(spark, x, labels)
    forest = RandomForest(True, trees=3, max_depth=3, min_rows=20)
    with matrix.examples() as examples:
        (baseline,) = forest.fit(examples, [480])
        df_class = type(examples.blocks.frame)
        original_collect = df_class.collect
        monkeypatch.setattr(
            df_class,
            "collect",
            lambda df: spark.catalog.clearCache() or original_collect(df),
        )
        monkeypatch.setattr(blocks, "_joined", fail_first_attempt)
        (refitted,) = forest.fit(examples, [480])
    assert refitted == baseline and np.ptp(refitted.predict(x.T)) > 0
