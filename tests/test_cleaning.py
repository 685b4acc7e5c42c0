import math

import pytest

from tests.builders import frame, make_transaction, transactions
from tests.comparison import assert_same_rows, to_pandas
from txn_analytics.operators.cleaning import clean, normalize
from txn_analytics.operators.features import (
    derive_features,
    derive_train_fitted_features,
)
from txn_analytics.operators.ordering import number_rows, time_order
from txn_analytics.operators.splits import split_by_time


def raw(spark, rows):
    return frame(spark, "raw_transactions", rows)


def test_removes_duplicates_with_higher_ids(spark):
    rows = transactions(200)
    rows_with_duplicates = rows + [
        rows[i % 3] | {"source_row_id": 10_000 + i} for i in range(100)
    ]
    assert_same_rows(
        clean(raw(spark, rows_with_duplicates)).frame,
        clean(raw(spark, rows)).frame,
        tolerance=0,
    )


@pytest.mark.parametrize(
    "times", [[None, -3.0, -2.0, 0.0, 7.0, -9.0, None], [None] * 3, [4.0, None, 1.0]]
)
def test_in_time_order_matches_explicit_sort(spark, times):
    cleaned = clean(
        raw(
            spark, [make_transaction(i, time, float(i)) for i, time in enumerate(times)]
        )
    )
    assert_same_rows(
        cleaned.in_time_order().frame, number_rows(cleaned.frame, time_order()).frame
    )


def test_constant_amounts_have_zero_zscore_despite_rounding(spark):
    cleaned = clean(
        raw(spark, [make_transaction(i, 500.0 * i, 0.1) for i in range(70)])
    )
    assert set(to_pandas(derive_features(cleaned).frame).amount_zscore) == {0.0}


def test_held_out_row_does_not_leak_into_features_of_other_rows(spark):
    def build_features(last_amount):
        rows = [make_transaction(i, 3600.0 * i, float(i) or None) for i in range(9)]
        series = number_rows(
            normalize(raw(spark, [*rows, make_transaction(9, 90000.0, last_amount)])),
            time_order(),
        )
        return derive_train_fitted_features(split_by_time(series)).where(
            "source_row_id < 9"
        )

    assert_same_rows(build_features(1.0), build_features(1e6), tolerance=0)
