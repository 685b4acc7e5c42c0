"""Test that single-pass approximations stay within their documented error bounds."""

import numpy as np
import pytest

from tests.comparison import run_sql, to_pandas
from txn_analytics.operators.evaluation import ThresholdSweep, estimate_roc_auc
from txn_analytics.operators.profiling import (
    estimate_distinct_counts,
    compute_approx_quantiles,
)
from txn_analytics.queries import common, evaluation, profiling
from txn_analytics.schemas import NUMERIC_COLUMNS

parametrize_data_dirs = pytest.mark.parametrize("folder", ["sample_dir", "odd_dir"])


def assert_rank_within_tolerance(values, estimate, per_mille):
    assert (values < estimate).sum() <= len(values) * (per_mille + 1) / 1000 + 1
    assert (values <= estimate).sum() >= len(values) * (per_mille - 1) / 1000 - 1


@parametrize_data_dirs
def test_approx_quantiles_are_within_rank_tolerance(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    raw = to_pandas(run_sql(common.NORMALIZED_SQL, data_dir))
    estimates = profiling.approx_column_quantiles(spark, data_dir).collect()
    assert len(estimates) == 120
    for name, per_mille, count, estimate in estimates:
        assert count == raw[name].count()
        assert_rank_within_tolerance(raw[name].dropna(), estimate, per_mille)


def test_merged_quantile_sketches_are_within_rank_tolerance(spark):
    ids = spark.range(0, 400_000, numPartitions=40)
    df = ids.selectExpr(
        "if(id % 3 = 0, 7D, exp(id / 9000)) as x", "double(null) as void"
    )
    values = to_pandas(df).x
    for name, per_mille, count, estimate in compute_approx_quantiles(
        df, ["x", "void"]
    ).collect():
        if name == "void":
            assert (count, estimate) == (0, None)
        else:
            assert_rank_within_tolerance(values, estimate, per_mille)


@parametrize_data_dirs
def test_approx_median_imputation_fills_only_missing_values(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    raw = to_pandas(run_sql(common.NORMALIZED_SQL, data_dir), "source_row_id")
    imputed = to_pandas(
        profiling.approx_median_imputation(spark, data_dir), "source_row_id"
    )
    assert (
        imputed.filled_cells.tolist()
        == raw[list(NUMERIC_COLUMNS)].isna().sum(axis=1).tolist()
    )
    for name in NUMERIC_COLUMNS:
        (fill_value,) = set(imputed[name][raw[name].isna()])
        assert imputed[name].equals(raw[name].fillna(fill_value))
        assert_rank_within_tolerance(raw[name].dropna(), fill_value, 500)


def test_distinct_row_estimate_accounts_for_null_positions(spark):
    exprs = (
        f"if(id % 30 = {i}, double(id div 30), null) as {name}"
        for i, name in enumerate(NUMERIC_COLUMNS)
    )
    df = spark.range(300_000).selectExpr("0 as class", *exprs)
    result = estimate_distinct_counts(df).where("column_name = 'whole_row'").first()
    assert result.distinct_estimate == pytest.approx(300_000, rel=0.02)


@parametrize_data_dirs
def test_approx_roc_auc_is_close_to_exact(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    exact = to_pandas(
        run_sql(evaluation.CLASSIFICATION_METRICS_SQL, data_dir), "model_name"
    )
    estimates = to_pandas(evaluation.approx_roc_auc(spark, data_dir), "model_name")
    assert estimates.roc_auc_estimate.tolist() == pytest.approx(
        exact.roc_auc_value.tolist(), abs=0.002
    )
    assert not estimates.roc_auc_estimate[estimates.fraud_rows == 0].any()
    scores = to_pandas(
        run_sql(
            f"from ({evaluation.DISTINCT_SCORES_SQL}) where isfinite(score)", data_dir
        )
    )
    for name, fraud_count, normal_count, _ in estimates.itertuples(index=False):
        assert [
            (scores.actual_class[scores.model_name == name] == label).sum()
            for label in (1, 0)
        ] == [fraud_count, normal_count]


def test_approx_roc_auc_handles_extreme_score_ranges_and_ties(spark):
    ids = spark.range(0, 150_000, numPartitions=12)
    margins = ids.selectExpr(
        "int(id % 20 = 0) as actual_class", "randn(1) + actual_class as m"
    )
    score_exprs = (
        "'vast', exp(100 * m), 'narrow', 1 + m / 1e9, 'tied', double(round(m))"
    )
    predictions = margins.selectExpr(
        "actual_class", f"stack(3, {score_exprs}) as (model_name, score)"
    )
    exact = dict(ThresholdSweep(predictions).areas().collect())
    assert exact["vast"] == pytest.approx(exact["narrow"], abs=1e-6)
    estimates = dict(
        estimate_roc_auc(predictions).select("model_name", "roc_auc_estimate").collect()
    )
    assert estimates == pytest.approx(exact, abs=0.002)
    assert np.isclose(exact["vast"], 0.76, atol=0.01)
