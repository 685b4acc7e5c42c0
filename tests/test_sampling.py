from pathlib import Path

import numpy as np
import pytest

from tests.comparison import assert_same_rows, run_sql, to_pandas
from txn_analytics.operators.sampling import sample_fraud_enriched, undersample_majority
from txn_analytics.queries import common, datasets


def make_population(spark, num_rows: int):
    label_expr = "case when id % 50 = 0 then 1 when id % 500 = 1 then 2 else 0 end"
    return spark.range(num_rows).selectExpr(
        "id as source_row_id",
        "double(nullif(id % 7, 0)) as time_seconds",
        f"{label_expr} as class",
    )


def test_undersampling_is_exact_uniform_and_independent_of_partitioning(spark):
    df = make_population(spark, 100_000)
    sample = to_pandas(undersample_majority(df))
    assert (
        sample["class"].value_counts().to_dict() == {0: 12_000, 1: 2000}
        and sample.source_row_id.is_unique
    )
    decile_counts = np.bincount(sample.source_row_id[sample["class"] == 0] // 10_000)
    assert 1080 < decile_counts.min() and decile_counts.max() < 1320
    assert_same_rows(
        undersample_majority(df.repartition(3, "time_seconds")),
        undersample_majority(df),
    )
    assert set(to_pandas(undersample_majority(df, seed=1)).source_row_id) != set(
        sample.source_row_id
    )


def test_undersampling_keeps_all_rows_and_unknown_classes_when_within_limit(spark):
    df = make_population(spark, 1000)
    assert_same_rows(undersample_majority(df, limit=978), df)
    assert undersample_majority(df, limit=977).count() == 997


@pytest.mark.parametrize(
    ("rows", "honest", "fraud"),
    [(50_000, 200, 100), (1000, 280, 20), (100, 97, 2), (0, 0, 0)],
)
def test_enriched_sample_is_at_most_one_third_fraud(spark, rows, honest, fraud):
    sample = to_pandas(
        sample_fraud_enriched(make_population(spark, rows)).frame,
        "time_seconds",
        "source_row_id",
    )
    assert np.bincount(sample["class"], minlength=2).tolist() == [honest, fraud]
    assert sample.row_no.tolist() == list(range(honest + fraud))


def test_undersampling_query_preserves_all_fraud_rows_and_column_values(
    spark, sample_dir
):
    larger_dir = str(Path(sample_dir).with_name("sf0.1"))
    sample = datasets.majority_undersample(spark, larger_dir).toArrow()
    non_fraud_ids = to_pandas(sample).query("`class` == 0").source_row_id.tolist()
    predicate = f"class = 1 or source_row_id in (select unnest({non_fraud_ids}))"
    sql = f"select source_row_id, {common.VALUE_LIST} from ({common.NORMALIZED_SQL}) where {predicate}"
    assert len(non_fraud_ids) == 12_000
    assert_same_rows(sample, run_sql(sql, larger_dir))
