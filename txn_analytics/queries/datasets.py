"""Train/test splits, cross-validation folds, samples and standardized feature matrices."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from txn_analytics.models.matrix import ModelMatrix, amount_matrix, fraud_matrix
from txn_analytics.models.store import save_scaler
from txn_analytics.operators.features import derive_train_fitted_features
from txn_analytics.operators.ordering import NumberedFrame, number_rows, time_order
from txn_analytics.operators.sampling import sample_fraud_enriched, undersample_majority
from txn_analytics.operators.splits import (
    assign_folds,
    get_earliest_rows,
    split_by_time,
)
from txn_analytics.queries.common import (
    FEATURES_SQL,
    TIME_ORDERED_SQL,
    VALUE_LIST,
    format_each,
    feature_rows,
    read_normalized_rows,
)
from txn_analytics.schemas import (
    CLASSIFICATION_FEATURES,
    NUMERIC_COLUMNS,
    REGRESSION_FEATURES,
)
from txn_analytics.settings import DEFAULTS, REGRESSION_ROWS
from txn_analytics.sources.warehouse import Warehouse


def read_raw_timeline(
    spark: SparkSession, data_dir: str, *columns: str
) -> NumberedFrame:
    """Read the raw transactions' ID, time and ``columns``, numbered in time order. No other columns are shuffled."""
    return number_rows(
        read_normalized_rows(spark, data_dir).select(
            "source_row_id", "time_seconds", *columns
        ),
        time_order(),
    )


def time_split(
    spark: SparkSession, data_dir: str, test_share: float = DEFAULTS.test_share
) -> DataFrame:
    """Return each raw transaction's chronological row number and split: train (earlier) or test (later)."""
    return split_by_time(read_raw_timeline(spark, data_dir), test_share).frame.drop(
        "time_seconds"
    )


TIME_SPLIT_SQL = f"select source_row_id, row_no, split from ({TIME_ORDERED_SQL})"


def expanding_folds(
    spark: SparkSession, data_dir: str, folds: int = DEFAULTS.folds
) -> DataFrame:
    """Assign raw transactions to expanding-window folds that train on earlier rows and validate on the next block."""
    return assign_folds(read_raw_timeline(spark, data_dir), folds).drop("time_seconds")


EXPANDING_FOLDS_SQL = f"""
select fold, source_row_id, row_no, if(row_no < fold * block, 'train', 'validate') as role
from (select *, unnest([1, 2, 3]) as fold from (select *, count(*) over () // 4 as block from ({TIME_ORDERED_SQL})))
where row_no < (fold + 1) * block
"""


def earliest_transactions(
    spark: SparkSession, data_dir: str, limit: int = REGRESSION_ROWS
) -> DataFrame:
    """Return the earliest ``limit`` raw transactions (40,000 by default) for quick regression experiments."""
    return get_earliest_rows(read_normalized_rows(spark, data_dir), limit)


EARLIEST_TRANSACTIONS_SQL = f"select source_row_id, {VALUE_LIST}, row_no from ({TIME_ORDERED_SQL}) where row_no < 40000"


def majority_undersample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all fraud rows and a random sample of 12,000 legitimate transactions to reduce class imbalance."""
    return undersample_majority(read_normalized_rows(spark, data_dir))


def stratified_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample 300 random transactions for inspection, up to a third of them fraudulent."""
    sample_df = sample_fraud_enriched(read_normalized_rows(spark, data_dir)).frame
    return sample_df.withColumn("row_no", sample_df["row_no"].cast("int"))


def _save_scaler(
    spark: SparkSession, warehouse: Warehouse | None, matrix: ModelMatrix
) -> DataFrame:
    save_scaler(warehouse or Warehouse.scratch(spark), matrix)
    return matrix.split.frame


def _matrix_sql(target: str, feature_columns: Sequence[str]) -> str:
    zscore_template = """coalesce(
        ({0} - avg({0}) filter (train) over ())
        / if(min({0}) filter (train) over () = max({0}) filter (train) over (),
             1, stddev_pop({0}) filter (train) over ()),
        0) as {0}"""
    return f"""
    select source_row_id, row_no, if(train, 'train', 'test') as split, {target}, {format_each(zscore_template, feature_columns)}
    from (
        select *, row_number() over (order by time_seconds, source_row_id) - 1 as row_no,
               row_no < greatest(4 * count(*) over () // 5, 1) as train
        from ({FEATURES_SQL})
    )
    """


def classification_matrix(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Return the fraud label and 45 features, standardized with training set statistics, and save the scaler."""
    return _save_scaler(spark, warehouse, fraud_matrix(feature_rows(spark, data_dir)))


CLASSIFICATION_MATRIX_SQL = _matrix_sql(
    "(class > 0)::int as label", CLASSIFICATION_FEATURES
)


def regression_matrix(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Return the log amount and the 37 features free of target leakage, standardized with training set statistics."""
    return _save_scaler(spark, warehouse, amount_matrix(feature_rows(spark, data_dir)))


REGRESSION_MATRIX_SQL = _matrix_sql("log_amount", REGRESSION_FEATURES)


def train_fitted_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing values and derive amount features using only training set statistics."""
    return derive_train_fitted_features(
        split_by_time(read_raw_timeline(spark, data_dir, "amount"))
    )


TRAIN_FITTED_FEATURES_SQL = f"""
with filled as (
    select source_row_id, split, split = 'train' as train,
           {format_each("greatest(coalesce({0}, median({0}) filter (train) over (), 0), 0) as {0}", NUMERIC_COLUMNS[:2])}
    from ({TIME_ORDERED_SQL})
),
hours as (
    select *, floor(fmod(time_seconds / 3600, 24))::int as hour_bucket, avg(amount) filter (train) over () as mean
    from filled
)
select source_row_id, split, time_seconds, amount,
       (amount - mean) / coalesce(nullif(stddev_pop(amount) filter (train) over (), 0), 1) as amount_zscore,
       least(amount, quantile_cont(amount, 0.995) filter (train) over ()) as amount_clipped,
       hour_bucket,
       amount / (coalesce(avg(amount) filter (train) over (partition by hour_bucket), mean) + 1e-6)
           as amount_hour_mean_ratio
from hours
"""
