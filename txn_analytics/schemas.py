"""Column lists and declared schemas of every input and stored table."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

BOOLEAN = BooleanType()
DATE = DateType()
DOUBLE = DoubleType()
INT = IntegerType()
LONG = LongType()
STRING = StringType()
TIMESTAMP = TimestampNTZType()


def struct(*bases: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of ``bases`` followed by the named ``columns``."""
    base_fields = [field for base in bases for field in base.fields]
    return StructType(
        base_fields + [StructField(name, dtype) for name, dtype in columns.items()]
    )


def doubles(*names: str) -> StructType:
    """Build a schema of double columns with the given names."""
    return struct(**dict.fromkeys(names, DOUBLE))


# Anonymized transaction features.
V_COLUMNS = tuple(f"v{number}" for number in range(1, 29))
# Columns that can have missing values.
NUMERIC_COLUMNS = ("time_seconds", "amount", *V_COLUMNS)
# Deduplication key: transactions that match on all of these columns are duplicates.
VALUE_COLUMNS = ("time_seconds", "amount", "class", *V_COLUMNS)

# The engineered columns of the feature store.
DERIVED_FEATURES = struct(
    log_amount=DOUBLE,
    amount_zscore=DOUBLE,
    amount_clipped=DOUBLE,
    hour_of_day=DOUBLE,
    hour_bucket=INT,
    hour_sin=DOUBLE,
    hour_cos=DOUBLE,
    amount_hour_mean_ratio=DOUBLE,
    amount_rolling_mean_50=DOUBLE,
    amount_rolling_std_50=DOUBLE,
    amount_velocity=DOUBLE,
    time_delta=DOUBLE,
    v_magnitude=DOUBLE,
    pca_abs_mean=DOUBLE,
    pca_positive_share=DOUBLE,
)

# Input features of each model family. Their order breaks ties between equally good features.
CLASSIFICATION_FEATURES = (
    "time_seconds",
    "amount",
    *DERIVED_FEATURES.names,
    *V_COLUMNS,
)
# The regressors predict the amount, so exclude features derived from it to avoid target leakage.
REGRESSION_FEATURES = tuple(
    name for name in CLASSIFICATION_FEATURES if "amount" not in name
)
CLUSTERING_FEATURES = (
    "log_amount",
    "amount_zscore",
    "hour_of_day",
    "amount_rolling_mean_50",
    "amount_rolling_std_50",
    "v_magnitude",
    "pca_abs_mean",
    "pca_positive_share",
    *V_COLUMNS[:8],
)
# Dimensions of the saved segment centroids.
SEGMENT_FEATURES = V_COLUMNS[:8]

_BASE_FIELDS = struct(
    source_row_id=LONG, time_seconds=DOUBLE, amount=DOUBLE, **{"class": INT}
)
TRANSACTIONS = struct(_BASE_FIELDS, doubles(*V_COLUMNS))
RAW_TRANSACTIONS = struct(TRANSACTIONS, source_name=STRING, ingested_at=TIMESTAMP)
FEATURES = struct(_BASE_FIELDS, DERIVED_FEATURES, doubles(*V_COLUMNS))

LOAD_METRICS = struct(
    source_name=STRING,
    raw_rows=LONG,
    cleaned_rows=LONG,
    feature_rows=LONG,
    duplicate_rows_removed=LONG,
    missing_value_count=LONG,
    fraud_rate=DOUBLE,
)
LOAD_RUNS = struct(
    struct(run_id=LONG),
    LOAD_METRICS,
    validation_report_path=STRING,
    completed_at=TIMESTAMP,
)

CONFUSION_COUNTS = struct(tn=LONG, fp=LONG, fn=LONG, tp=LONG)
DETECTION_RATES = doubles("precision_value", "recall_value", "f1_value")
MODEL_METRICS = struct(
    struct(experiment_name=STRING, model_name=STRING, task_type=STRING),
    doubles("cv_metric", "test_metric"),
    DETECTION_RATES,
    doubles("roc_auc_value", "rmse_value", "mae_value", "r2_value"),
)
MODEL_RUNS = struct(
    struct(model_run_id=LONG),
    MODEL_METRICS,
    artifacts_path=STRING,
    created_at=TIMESTAMP,
)

# Schemas of the Parquet tables in an input directory, keyed by table name.
INPUT_SCHEMAS = {
    "raw_transactions": RAW_TRANSACTIONS,
    "transaction_updates": struct(struct(update_id=LONG), RAW_TRANSACTIONS),
    "delivery_files": struct(
        file_id=LONG,
        delivery_id=LONG,
        source_name=STRING,
        file_name=STRING,
        header_line=STRING,
        offered_at=TIMESTAMP,
    ),
    "delivery_lines": struct(line_id=LONG, file_id=LONG, line_text=STRING),
    "classifier_scores": struct(
        score_id=LONG,
        model_name=STRING,
        source_row_id=LONG,
        actual_class=INT,
        predicted_class=INT,
        score=DOUBLE,
        scored_at=TIMESTAMP,
    ),
    "amount_estimates": struct(
        estimate_id=LONG,
        model_name=STRING,
        source_row_id=LONG,
        estimate=DOUBLE,
        scored_at=TIMESTAMP,
    ),
    "load_runs": LOAD_RUNS,
    "model_runs": MODEL_RUNS,
    "saved_models": struct(
        model_name=STRING, kind=STRING, bias=DOUBLE, learning_rate=DOUBLE
    ),
    "saved_weights": struct(
        model_name=STRING,
        feature_name=STRING,
        feature_mean=DOUBLE,
        feature_std=DOUBLE,
        weight=DOUBLE,
    ),
    "saved_nodes": struct(
        model_name=STRING,
        tree_no=LONG,
        node_no=LONG,
        feature_name=STRING,
        threshold=DOUBLE,
        node_value=DOUBLE,
    ),
    "saved_centroids": struct(struct(cluster_no=LONG), doubles(*SEGMENT_FEATURES)),
}
