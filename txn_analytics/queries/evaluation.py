"""Evaluation of external models from their prediction logs, and queries over the model run history."""

from pyspark.sql import DataFrame, SparkSession

from txn_analytics.operators.evaluation import (
    ThresholdSweep,
    compute_classifier_metrics,
    unpivot_confusion_matrix,
    compute_regression_metrics,
    estimate_roc_auc,
    rank_recorded_models,
    compute_prediction_metrics,
)
from txn_analytics.operators.model_logs import (
    get_regression_predictions,
    deduplicate_log,
    get_classifier_predictions,
    compute_metrics_by_hour,
)
from txn_analytics.plans.history import adopt_histories, record_logged_models
from txn_analytics.queries.common import NORMALIZED_SQL, raw_rows
from txn_analytics.runtime import scratch_scope
from txn_analytics.sources.inputs import read_input
from txn_analytics.sources.warehouse import Warehouse

DISTINCT_SCORES_SQL = "select distinct on (score_id) * from classifier_scores"
CONFUSION_COUNTS_SQL = """
count(*) filter (actual_class = 0 and predicted_class = 0) as tn,
count(*) filter (actual_class = 0 and predicted_class = 1) as fp,
count(*) filter (actual_class = 1 and predicted_class = 0) as fn,
count(*) filter (actual_class = 1 and predicted_class = 1) as tp
"""
RATE_COLUMNS_SQL = """
if(tp = 0, 0, tp / (tp + fp)) as precision_value, if(tp = 0, 0, tp / (tp + fn)) as recall_value,
if(tp = 0, 0, 2 * tp / (2 * tp + fp + fn)) as f1_value
"""
_FLAGGED_PER_THRESHOLD_SQL = f"""
select distinct model_name, score + 0 as threshold,
       count(*) filter (actual_class = 0) over downward as fp, count(*) filter (actual_class = 1) over downward as tp,
       count(*) filter (actual_class = 0) over model as honest, count(*) filter (actual_class = 1) over model as fraud
from ({DISTINCT_SCORES_SQL}) where actual_class in (0, 1) and isfinite(score)
window model as (partition by model_name), downward as (partition by model_name order by score desc)
"""


def _read_classifier_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return get_classifier_predictions(read_input(spark, data_dir, "classifier_scores"))


def _read_regression_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return get_regression_predictions(
        read_input(spark, data_dir, "amount_estimates"), raw_rows(spark, data_dir)
    )


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each logged classifier's predictions by actual and predicted class."""
    scores_df = read_input(spark, data_dir, "classifier_scores")
    return unpivot_confusion_matrix(
        compute_prediction_metrics(
            deduplicate_log(scores_df, "score_id", "actual_class", "predicted_class")
        )
    )


CONFUSION_MATRIX_SQL = f"""
select model_name, unnest([0, 0, 1, 1]) as actual_class, unnest([0, 1, 0, 1]) as predicted_class,
       unnest([tn, fp, fn, tp]) as row_count
from (select model_name, {CONFUSION_COUNTS_SQL} from ({DISTINCT_SCORES_SQL}) group by model_name)
"""


def classification_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute accuracy, precision, recall, F1 and exact ROC AUC for each logged classifier."""
    return compute_classifier_metrics(_read_classifier_predictions(spark, data_dir))


def classifier_metrics_sql(predictions_query: str) -> str:
    """Build SQL that computes classifier metrics from ``predictions_query``. ROC AUC uses the rank-sum formula."""
    return f"""
    with verdicts as ({predictions_query}),
    ranked as (
        select model_name, actual_class,
               (rank() over upward + count(*) over upward) / 2 as mid_rank
        from verdicts where actual_class in (0, 1) and isfinite(score)
        window upward as (partition by model_name order by score)
    ),
    areas as (
        select model_name, sum(actual_class) as fraud,
               (sum(mid_rank * actual_class) - fraud * (fraud + 1) / 2) / nullif(fraud * (count(*) - fraud), 0) as area
        from ranked group by model_name
    )
    select model_name, {CONFUSION_COUNTS_SQL}, coalesce(avg((actual_class = predicted_class)::int), 0) as accuracy,
           {RATE_COLUMNS_SQL}, coalesce(any_value(area), 0) as roc_auc_value
    from verdicts left join areas using (model_name) group by model_name
    """


CLASSIFICATION_METRICS_SQL = classifier_metrics_sql(DISTINCT_SCORES_SQL)


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all ROC curve points for each logged classifier."""
    return ThresholdSweep(_read_classifier_predictions(spark, data_dir)).roc_points()


ROC_POINTS_SQL = f"""
with points as (
    select model_name, row_number() over (partition by model_name order by threshold desc) as point_no, threshold,
           fp / greatest(honest, 1) as fpr, tp / greatest(fraud, 1) as tpr
    from ({_FLAGGED_PER_THRESHOLD_SQL})
)
select * from points
union all select distinct model_name, 0, null, 0, 0 from points
union all select model_name, count(*) + 1, null, max(fpr), max(tpr) from points group by model_name
"""


def threshold_tuning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the score threshold that maximizes F1 for each logged classifier."""
    return ThresholdSweep(
        _read_classifier_predictions(spark, data_dir)
    ).best_thresholds()


BEST_THRESHOLDS_SQL = f"""
select model_name, threshold, honest - fp as tn, fp, fraud - tp as fn, tp, {RATE_COLUMNS_SQL}
from ({_FLAGGED_PER_THRESHOLD_SQL})
qualify row_number() over (partition by model_name order by f1_value desc, threshold desc) = 1
"""


def approx_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each logged classifier's ROC AUC to within 0.002 without sorting its scores."""
    return estimate_roc_auc(_read_classifier_predictions(spark, data_dir))


def hourly_classifier_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each logged classifier's confusion counts, precision, recall and F1 by hour of day."""
    return compute_metrics_by_hour(
        read_input(spark, data_dir, "classifier_scores"), raw_rows(spark, data_dir)
    )


RAW_HOUR_SQL = "if(time_seconds is null, -1, floor(fmod(greatest(time_seconds, 0) / 3600, 24)))::int as hour_bucket"
METRICS_BY_HOUR_SQL = f"""
select model_name, {RAW_HOUR_SQL}, {CONFUSION_COUNTS_SQL}, {RATE_COLUMNS_SQL}
from ({DISTINCT_SCORES_SQL}) left join ({NORMALIZED_SQL}) using (source_row_id)
where actual_class in (0, 1) and predicted_class in (0, 1) group by model_name, hour_bucket
"""


def regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each logged regressor's error metrics against the actual log amounts."""
    return compute_regression_metrics(_read_regression_predictions(spark, data_dir))


REGRESSION_METRICS_SQL = f"""
select model_name, count(target) as judged_rows, count(*) - count(target) as skipped_rows,
       avg(pow(target - estimate, 2)) as mse_value, sqrt(mse_value) as rmse_value,
       avg(abs(target - estimate)) as mae_value,
       if(count(distinct target) = 1, 0, 1 - mse_value / var_pop(target)) as r2_value
from (
    select *, if(isfinite(estimate) and isfinite(amount), ln(1 + greatest(amount, 0)), null) as target
    from (select distinct on (estimate_id) * from amount_estimates) left join raw_transactions using (source_row_id)
)
group by model_name
"""


@scratch_scope()
def model_history_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the logged models, append the results to a stored copy of the model history and return that table."""
    warehouse = Warehouse.scratch(spark)
    adopt_histories(warehouse, data_dir, ["model_runs"])
    record_logged_models(
        warehouse,
        _read_classifier_predictions(spark, data_dir),
        _read_regression_predictions(spark, data_dir),
    )
    return warehouse.table("model_runs").read().drop("artifacts_path", "created_at")


EXTENDED_MODEL_HISTORY_SQL = f"""
with judged as (
    select 'fraud_detection' as experiment_name, model_name, 'classification' as task_type, accuracy as test_metric,
           precision_value, recall_value, f1_value, roc_auc_value
    from ({CLASSIFICATION_METRICS_SQL})
    union all by name
    select 'amount_regression' as experiment_name, model_name, 'regression' as task_type, r2_value as test_metric,
           rmse_value, mae_value, r2_value
    from ({REGRESSION_METRICS_SQL})
)
select * exclude (artifacts_path, created_at) from model_runs
union all by name
select (select coalesce(max(model_run_id), 0) from model_runs) + row_number() over (order by task_type, model_name)
       as model_run_id, *
from judged
"""


def model_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the recorded models within each training run and task type, and flag the best in each group."""
    return rank_recorded_models(read_input(spark, data_dir, "model_runs"))


LEADERBOARD_SQL = """
select model_run_id, artifacts_path, task_type, model_name, if(isfinite(metric), metric, null) as metric_value,
       (row_number() over (
           partition by artifacts_path, task_type order by metric_value desc nulls last, model_run_id
       ))::int as place,
       place = 1 and metric_value is not null as is_best,
       artifacts_path = (select arg_max(artifacts_path, model_run_id) from model_runs) as is_latest
from (select *, if(task_type = 'regression', r2_value, f1_value) as metric from model_runs)
where task_type in ('classification', 'regression')
"""
