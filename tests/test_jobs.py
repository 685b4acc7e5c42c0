"""End-to-end tests for the preparation and training jobs."""

import json
from pathlib import Path

import numpy as np
import pytest
from tests.builders import CSV_HEADER, csv_line
from tests.comparison import assert_same_rows, run_sql, to_pandas
from txn_analytics.cli import main
from txn_analytics.plans.preparation import run_preparation
from txn_analytics.queries import datasets, loading
from txn_analytics.settings import CLASSIFIERS

STAGE_TIMESTAMP_COLUMNS = {
    "raw_transactions": "ingested_at",
    "cleaned_transactions": "cleaned_at",
    "feature_store": "feature_created_at",
}


def test_preparation_is_idempotent_and_records_each_run(spark, odd_dir, warehouse):
    def run():
        prepared = run_preparation(spark, odd_dir, warehouse.root, form="deliveries")
        return prepared, [
            warehouse.table(name).read().drop(timestamp_col).toArrow()
            for name, timestamp_col in STAGE_TIMESTAMP_COLUMNS.items()
        ]

    (_, first_tables), (prepared, second_tables) = run(), run()
    for before, after in zip(first_tables, second_tables):
        assert_same_rows(after, before)
    statement = "select * from load_runs where source_name = :used"
    history = to_pandas(warehouse.sql(statement, {"used": "local,download,mirror"}))
    assert sorted(history.run_id) == [1, 2] and history.completed_at.notna().all()
    assert set(zip(history.raw_rows, history.cleaned_rows, history.feature_rows)) == {
        tuple(map(len, second_tables))
    }
    report = json.loads(Path(history.validation_report_path.max()).read_text())
    assert report == prepared.report and list(report) == [
        "raw",
        "cleaned",
        "features",
        "checks",
        "quality",
    ]
    for name, table in zip(STAGE_TIMESTAMP_COLUMNS, second_tables):
        assert spark.read.csv(
            f"{warehouse.root}/snapshots/{name}", header=True
        ).count() == len(table)


def test_cli_prepares_csv_and_runs_sql(spark, tmp_path, capsys):
    csv_path = tmp_path / "extract.csv"
    root = str(tmp_path / "warehouse")
    csv_path.write_text(
        "\n".join(
            [
                CSV_HEADER,
                *(csv_line(str(1800 * (i % 4)), label=str(i % 2)) for i in range(6)),
            ]
        )
    )
    main(["prepare", "--input", str(csv_path), "--warehouse", root])
    assert json.loads(capsys.readouterr().out)["quality"]["duplicate_rows_removed"] == 2
    main(
        [
            "sql",
            "--warehouse",
            root,
            "select sum(fraud_transactions) * 617 from hourly_fraud_summary",
        ]
    )
    assert "1234" in capsys.readouterr().out
    main(
        [
            "sql",
            "--warehouse",
            root,
            "--output",
            str(tmp_path / "answer"),
            "select * from raw_transactions",
        ]
    )
    assert spark.read.parquet(str(tmp_path / "answer")).count() == 6


def test_cli_writes_query_result_and_rejects_unknown_query(
    spark, odd_dir, warehouse, capsys
):
    command = ["query", "--input", odd_dir, "--warehouse", warehouse.root]
    main([*command, "datasets.time_split"])
    assert_same_rows(
        spark.read.parquet(capsys.readouterr().out.strip()),
        run_sql(datasets.TIME_SPLIT_SQL, odd_dir),
    )
    with pytest.raises(SystemExit):
        main([*command, "datasets.time_travel"])


def split_boundaries(matrix) -> list[tuple[int, int]]:
    """Return (training size, evaluation end offset) for the three validation folds and the test split."""
    train_rows = (matrix.split == "train").sum()
    fold_size = train_rows // 4
    return [
        (fold_size, 2 * fold_size),
        (2 * fold_size, 3 * fold_size),
        (3 * fold_size, 4 * fold_size),
        (train_rows, len(matrix)),
    ]


def test_cli_trains_scores_with_saved_models_and_merges_updates(
    spark, odd_dir, warehouse, capsys
):
    path_args = ["--input", odd_dir, "--warehouse", warehouse.root]
    main(
        [
            "train",
            *path_args,
            "--form",
            "transactions",
            "--folds",
            "2",
            "--neighbor-recall",
            "0.9",
        ]
    )
    assert (
        json.loads(capsys.readouterr().out)["best_classifier"]["model_name"]
        in CLASSIFIERS
    )
    assert warehouse.table("model_runs").read().count() == 40

    main(["query", *path_args, "models.logistic_regression_converged"])
    model_names = ["knn_classifier", "logistic_regression_converged"]
    main(
        [
            "score",
            *model_names,
            "--threshold",
            "knn_classifier=0.2",
            "--warehouse",
            warehouse.root,
        ]
    )
    scores = to_pandas(spark.read.parquet(capsys.readouterr().out.split()[-1]))
    assert set(scores.model_name.value_counts()[model_names]) == {
        warehouse.table("feature_store").read().count()
    }
    assert (
        scores.predicted_class
        == (scores.score >= np.where(scores.model_name == model_names[0], 0.2, 0.5))
    ).all()

    main(["stream", "updates", *path_args, "--once"])
    main(["merge", *path_args])
    assert json.loads(capsys.readouterr().out)["raw_rows"] == len(
        run_sql(loading.LATEST_VERSIONS_SQL, odd_dir)
    )
