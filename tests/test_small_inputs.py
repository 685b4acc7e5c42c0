"""Tests for empty and single-row input tables."""

import pytest

from tests.builders import append_input_files
from txn_analytics.queries import clustering, models, preparation, profiling
from txn_analytics.schemas import INPUT_SCHEMAS


@pytest.fixture(scope="module")
def empty_dir(tmp_path_factory):
    return append_input_files(
        tmp_path_factory.mktemp("empty"), **dict.fromkeys(INPUT_SCHEMAS, ())
    )


@pytest.mark.parametrize(
    ("query", "rows"),
    [
        (preparation.validation_report, 1),
        (profiling.column_profile, 31),
        (profiling.column_quantiles, 120),
        (profiling.feature_covariance, 841),
        (profiling.amount_histogram, 0),
        (clustering.kmeans_clusters, 0),
        (clustering.cluster_fraud_profile, 0),
    ],
)
def test_reports_return_expected_row_count_on_empty_input(
    spark, empty_dir, query, rows
):
    assert len(query(spark, empty_dir).collect()) == rows


def test_training_on_empty_input_raises(spark, empty_dir):
    with pytest.raises(ValueError, match="no transactions"):
        models.logistic_regression(spark, empty_dir)
