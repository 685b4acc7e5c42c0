import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, input_file_name

from tests.builders import frame, transactions
from tests.comparison import assert_same_rows, to_pandas
from txn_analytics.operators.cleaning import normalize
from txn_analytics.operators.ordering import (
    NumberedFrame,
    number_rows,
    add_running_totals,
    time_order,
)
from txn_analytics.operators.rolling import add_rolling_features
from txn_analytics.operators.splits import (
    assign_folds,
    get_earliest_rows,
    expanding_folds,
    get_holdout_rows,
    split_by_time,
)
from txn_analytics.settings import TrainingSettings

pytestmark = pytest.mark.usefixtures("many_partitions")


def numbered(spark, num_rows: int) -> NumberedFrame:
    df = spark.range(num_rows).selectExpr(
        "id as row_no", "pow(id % 17, 3) as amount", "id * 2D as time_seconds"
    )
    return NumberedFrame(df, num_rows)


def test_row_numbering_distributes_skewed_timestamp_across_tasks(spark):
    df = spark.range(9000).selectExpr(
        "id as source_row_id", "if(id % 2 = 0, 5D, nullif(id % 11, 0)) as time_seconds"
    )
    result = number_rows(df, time_order())
    assert result.rows == 9000
    row_number = F.row_number().over(Window.orderBy(*time_order())).cast("long")
    assert_same_rows(result.frame, df.withColumn("row_no", row_number - 1))
    assert (
        max(
            row["count"]
            for row in result.frame.groupBy(input_file_name()).count().collect()
        )
        < 2000
    )


def test_running_totals_match_window_aggregation(spark):
    df = spark.range(3000).selectExpr(
        "if(id % 9 = 0, id % 27, 1) as model", "id as score", "id % 5 as hits"
    )
    window = Window.partitionBy("model")
    expected = df.withColumns(
        {
            "running_n": F.sum("hits").over(window.orderBy(desc("score"))),
            "total_n": F.sum("hits").over(window),
        }
    )
    assert_same_rows(
        add_running_totals(df, ["model"], desc("score"), {"n": "hits"}), expected
    )


@pytest.mark.parametrize("rows", [1, 4, 5, 512, 513, 1600])
def test_rolling_windows_span_partition_boundaries(spark, rows):
    actual = to_pandas(add_rolling_features(numbered(spark, rows)), "row_no")
    amounts = actual.amount.to_numpy()
    windows = [amounts[max(end - 50, 0) : max(end, 5)] for end in range(1, rows + 1)]
    np.testing.assert_allclose(
        actual.amount_rolling_mean_50,
        [window.mean() if rows >= 5 else np.nan for window in windows],
    )
    np.testing.assert_allclose(
        actual.amount_rolling_std_50,
        [window.std() * (i >= 4) for i, window in enumerate(windows)],
    )
    np.testing.assert_allclose(
        actual.amount_velocity, np.diff(amounts, prepend=amounts[0])
    )
    assert actual.time_delta.tolist() == [0] + [2] * (rows - 1)


@pytest.mark.parametrize(
    ("rows", "share", "train_rows"),
    [(0, 0.2, 0), (1, 0.2, 1), (2, 0.9, 1), (90, 0.3, 63), (14, 0.2, 11)],
)
def test_split_sizes(spark, rows, share, train_rows):
    split = split_by_time(numbered(spark, rows), share)
    assert (
        split.train_rows == split.frame.where("split = 'train'").count() == train_rows
    )


def test_folds_train_on_earlier_rows_and_exclude_remainder(spark):
    assignments = to_pandas(assign_folds(numbered(spark, 8), folds=2), "fold", "row_no")
    assert list(zip(assignments.fold, assignments.row_no)) == [
        (1, i) for i in range(4)
    ] + [(2, i) for i in range(6)]
    assert "".join(assignments.role.str[0]) == "ttvv" + "ttttvv"
    assert expanding_folds(3) == [] and assign_folds(numbered(spark, 3)).count() == 0


def test_invalid_settings_raise_value_error(spark):
    for invalid_call in (
        lambda: expanding_folds(100, 1),
        lambda: split_by_time(numbered(spark, 5), 1.0),
        lambda: TrainingSettings(folds=1),
        lambda: TrainingSettings(majority_limit=0),
    ):
        with pytest.raises(ValueError):
            invalid_call()


@pytest.mark.parametrize("cut", [1, 180, 399])
def test_earliest_and_holdout_rows_split_within_tied_and_null_timestamps(spark, cut):
    df = normalize(frame(spark, "raw_transactions", transactions(400)))
    ordered_ids = [row.source_row_id for row in df.orderBy(*time_order()).collect()]
    assert (
        to_pandas(get_earliest_rows(df, cut), "row_no").source_row_id.tolist()
        == ordered_ids[:cut]
    )
    assert set(to_pandas(get_holdout_rows(df, (400 - cut) / 400)).source_row_id) == set(
        ordered_ids[cut:]
    )
