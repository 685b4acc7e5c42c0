"""Command-line interface: ``python -m txn_analytics <command>``."""

import argparse
import json
from collections.abc import Callable, Sequence
from dataclasses import fields
from importlib import import_module
from inspect import signature

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from txn_analytics.models.saved import PROBABILITY_KINDS, read_model_groups
from txn_analytics.plans.clustering import place_on_kept_segments
from txn_analytics.plans.history import adopt_histories
from txn_analytics.plans.loading import (
    QUARANTINED_LINES,
    QUARANTINED_UPDATES,
    merge_updates,
)
from txn_analytics.plans.preparation import (
    INPUT_FORMATS,
    derive_input_features,
    rebuild_tables,
    run_preparation,
)
from txn_analytics.plans.scoring import score_with_kept_models
from txn_analytics.plans.training import run_training
from txn_analytics.session import build_session
from txn_analytics.settings import (
    CLASSIFIERS,
    DEFAULTS,
    REFRESH_MINUTES,
    REGRESSORS,
    TrainingSettings,
)
from txn_analytics.sources.inputs import read_input, stream_input
from txn_analytics.sources.warehouse import DECLARED_TABLES, Warehouse
from txn_analytics.streaming import loading, monitors, rolling

# Maps each streaming job name to its input table and job function.
STREAMING_JOBS: dict[str, tuple[str, Callable[..., StreamingQuery]]] = {
    "lines": ("delivery_lines", loading.ingest_lines),
    "updates": ("transaction_updates", loading.apply_updates),
    "features": ("raw_transactions", loading.refresh_features),
    "rolling": ("raw_transactions", rolling.maintain_rolling_features),
    "deduplicate": ("raw_transactions", monitors.pass_on_once),
    "hourly": ("raw_transactions", monitors.total_by_hour),
    "quality": ("raw_transactions", monitors.watch_quality),
    "alerts": ("raw_transactions", monitors.raise_alerts),
    "model-metrics": ("classifier_scores", monitors.track_classifiers),
}

# Tables that write a new directory for each batch.
INCREMENTAL_TABLES = {
    **DECLARED_TABLES,
    **monitors.MONITOR_TABLES,
    "raw_lines": loading.RAW_LINES,
    "rolling_features": rolling.ROLLING_TABLE,
    "rolling_set_aside": rolling.SKIPPED_ROWS_TABLE,
    "quarantined_lines": QUARANTINED_LINES,
    "quarantined_updates": QUARANTINED_UPDATES,
}


def _build_training_settings(options: argparse.Namespace) -> TrainingSettings:
    return TrainingSettings(
        **{
            field.name: getattr(options, field.name)
            for field in fields(TrainingSettings)
        }
    )


def _get_trigger_interval(options: argparse.Namespace) -> float | None:
    return None if options.once else options.every_minutes


def _prepare(spark: SparkSession, options: argparse.Namespace) -> None:
    result = run_preparation(spark, options.input, options.warehouse, options.form)
    summary = {section: result.report[section] for section in ("quality", "checks")}
    print(json.dumps({**summary, "report": result.report_path}, indent=1))


def _train(spark: SparkSession, options: argparse.Namespace) -> None:
    result = run_training(
        spark,
        options.input,
        options.warehouse,
        options.form,
        _build_training_settings(options),
    )
    best_classifier = result.summary["best_classifier"]
    print(
        json.dumps(
            {"best_classifier": best_classifier, "summary": result.summary_path},
            indent=1,
        )
    )


def _refresh(spark: SparkSession, options: argparse.Namespace) -> None:
    warehouse = Warehouse(spark, options.warehouse)
    adopt_histories(warehouse, options.input)
    stream_df = stream_input(spark, options.input, "raw_transactions")
    loading.refresh_dashboard(
        stream_df,
        warehouse,
        _get_trigger_interval(options),
        _build_training_settings(options),
    ).awaitTermination()


def _merge(spark: SparkSession, options: argparse.Namespace) -> None:
    warehouse = Warehouse(spark, options.warehouse)
    merge_updates(warehouse, read_input(spark, options.input, "transaction_updates"))
    print(json.dumps(rebuild_tables(warehouse).report["quality"], indent=1))


def _stream(spark: SparkSession, options: argparse.Namespace) -> None:
    table, job = STREAMING_JOBS[options.job]
    inputs: list = [stream_input(spark, options.input, table, options.files_per_batch)]
    if options.job == "lines":
        inputs.append(read_input(spark, options.input, "delivery_files"))
    if options.job == "alerts":
        inputs.append(read_model_groups(spark, options.input, PROBABILITY_KINDS))
    job(
        *inputs, Warehouse(spark, options.warehouse), _get_trigger_interval(options)
    ).awaitTermination()


def _read_scoring_input(warehouse: Warehouse, options: argparse.Namespace) -> DataFrame:
    if options.input:
        return derive_input_features(warehouse.spark, options.input, options.form)
    return warehouse.table("feature_store").read()


def _threshold(setting: str) -> tuple[str, float]:
    name, _, value = setting.partition("=")
    return name, float(value)


def _score(spark: SparkSession, options: argparse.Namespace) -> None:
    warehouse = Warehouse(spark, options.warehouse)
    model_names = options.models or (*CLASSIFIERS, *REGRESSORS)
    scores = score_with_kept_models(
        warehouse,
        _read_scoring_input(warehouse, options),
        model_names,
        dict(options.threshold),
    )
    print(*scores.folders())


def _place(spark: SparkSession, options: argparse.Namespace) -> None:
    warehouse = Warehouse(spark, options.warehouse)
    print(
        place_on_kept_segments(warehouse, _read_scoring_input(warehouse, options)).path
    )


def _compact(spark: SparkSession, options: argparse.Namespace) -> None:
    table = Warehouse(spark, options.warehouse).table(
        options.table, INCREMENTAL_TABLES[options.table]
    )
    table.compact()
    print(json.dumps({"no_longer_needed": table.stale_folders()}, indent=1))


def _named_query(name: str) -> Callable[[SparkSession, str], DataFrame]:
    module_name, _, function_name = name.partition(".")
    try:
        return getattr(
            import_module(f"txn_analytics.queries.{module_name}"), function_name
        )
    except (ModuleNotFoundError, AttributeError):
        raise argparse.ArgumentTypeError(f"there is no query {name}") from None


def _query(spark: SparkSession, options: argparse.Namespace) -> None:
    warehouse = Warehouse(spark, options.warehouse)
    query_kwargs = (
        {"warehouse": warehouse}
        if "warehouse" in signature(options.query).parameters
        else {}
    )
    result_df = options.query(spark, options.input, **query_kwargs)
    print(*warehouse.store(f"query_{options.query.__name__}", result_df).folders())


def _sql(spark: SparkSession, options: argparse.Namespace) -> None:
    result_df = Warehouse(spark, options.warehouse).sql(options.statement)
    if options.output:
        result_df.write.parquet(options.output)
    else:
        result_df.show(options.rows, truncate=False)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="txn-analytics", description="Card-transaction analytics on Spark."
    )
    parser.add_argument(
        "--master",
        help="Spark master; by default the one of spark-submit, or all local cores",
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable, help_text: str, requires_input: bool = True
    ) -> argparse.ArgumentParser:
        command_parser = subparsers.add_parser(
            name, help=help_text, description=help_text
        )
        command_parser.set_defaults(action=handler)
        if requires_input:
            command_parser.add_argument(
                "--input", required=True, help="the input file or folder"
            )
        command_parser.add_argument(
            "--warehouse",
            required=True,
            help="the folder of all tables, reports and models",
        )
        return command_parser

    prepare = add_command(
        "prepare", _prepare, "load, clean, derive features and validate"
    )
    train = add_command(
        "train",
        _train,
        "prepare, then compare ten models, cluster and write the reports",
    )
    refresh = add_command(
        "refresh", _refresh, "retrain whenever raw transactions have arrived"
    )
    add_command(
        "merge",
        _merge,
        "merge transaction updates into the raw table and rebuild the features",
    )
    stream = add_command("stream", _stream, "run one streaming job")
    score = add_command(
        "score", _score, "score transactions with kept models", requires_input=False
    )
    place = add_command(
        "place",
        _place,
        "place transactions on the kept projection and clusters",
        requires_input=False,
    )
    compact = add_command(
        "compact",
        _compact,
        "fold a table's batches and amendments together",
        requires_input=False,
    )
    query = add_command(
        "query",
        _query,
        "run one of the library's queries on an input folder and store its result",
    )
    sql = add_command(
        "sql",
        _sql,
        "answer a statement over the stored tables and views",
        requires_input=False,
    )

    for scoring_parser in (score, place):
        scoring_parser.add_argument(
            "--input", help="new transactions; by default those of the feature store"
        )
    for loading_parser in (prepare, train, score, place):
        loading_parser.add_argument(
            "--form", choices=INPUT_FORMATS, default="csv", help="what the input is"
        )
    for training_parser in (train, refresh):
        training_parser.add_argument("--seed", type=int, default=DEFAULTS.seed)
        training_parser.add_argument(
            "--test-share", type=float, default=DEFAULTS.test_share
        )
        training_parser.add_argument("--folds", type=int, default=DEFAULTS.folds)
        training_parser.add_argument(
            "--fraud-weight", type=float, default=DEFAULTS.fraud_weight
        )
        training_parser.add_argument(
            "--cluster-sample", type=int, default=DEFAULTS.cluster_sample
        )
        training_parser.add_argument(
            "--majority-limit",
            type=int,
            help="train classifiers on this many honest rows at most",
        )
        training_parser.add_argument(
            "--neighbor-recall",
            type=float,
            help="search neighbours approximately, such as 0.93",
        )
    for streaming_parser, default_minutes in ((refresh, REFRESH_MINUTES), (stream, 1)):
        streaming_parser.add_argument(
            "--once", action="store_true", help="catch up and stop"
        )
        streaming_parser.add_argument(
            "--every-minutes",
            type=float,
            default=default_minutes,
            help="default: %(default)s",
        )
    stream.add_argument("job", choices=STREAMING_JOBS)
    stream.add_argument(
        "--files-per-batch",
        type=int,
        help="work off a backlog in batches of this many files",
    )
    score.add_argument(
        "models",
        nargs="*",
        help="names such as knn_classifier; by default the ten compared models",
    )
    score.add_argument(
        "--threshold",
        type=_threshold,
        action="append",
        default=[],
        metavar="MODEL=SCORE",
    )
    compact.add_argument("table", choices=INCREMENTAL_TABLES)
    query.add_argument(
        "query",
        type=_named_query,
        help="module and function, such as profiling.column_profile",
    )
    sql.add_argument("statement")
    sql.add_argument("--rows", type=int, default=100, help="how many rows to print")
    sql.add_argument(
        "--output",
        help="a new folder to write the whole answer to, as Parquet, instead",
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    options = build_parser().parse_args(argv)
    options.action(build_session(options.master), options)
