"""Builders for small input tables. All transactions, feed names and corrupted values are synthetic test data."""

import math
from collections.abc import Mapping, Sequence
from datetime import datetime, timedelta
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from txn_analytics.models.matrix import ModelMatrix
from txn_analytics.operators.ordering import NumberedFrame
from txn_analytics.operators.scaling import Scaler
from txn_analytics.operators.splits import split_by_time
from txn_analytics.runtime import materialize
from txn_analytics.schemas import INPUT_SCHEMAS, V_COLUMNS, NUMERIC_COLUMNS

START_TIME = datetime(2025, 3, 3)
MISSING_VALUES = (None, math.nan, math.inf, -math.inf)
V_NAMES = ",".join(column.upper() for column in V_COLUMNS)
CSV_HEADER = f"Time,{V_NAMES},Amount,Class"

Rows = Sequence[Mapping | tuple]


def table(name: str, rows: Rows) -> pa.Table:
    """Build an Arrow table with the named input schema from tuples or dicts; omitted columns are null."""
    schema = to_arrow_schema(INPUT_SCHEMAS[name])
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, schema)


def frame(spark: SparkSession, name: str, rows: Rows) -> DataFrame:
    return spark.createDataFrame(table(name, rows), INPUT_SCHEMAS[name])


def append_input_files(data_dir: Path | str, **tables: Rows) -> str:
    """Append one Parquet part file to each named input table in ``data_dir``."""
    for name, rows in tables.items():
        table_dir = Path(data_dir, f"{name}.parquet")
        table_dir.mkdir(parents=True, exist_ok=True)
        pq.write_table(table(name, rows), table_dir / "_arriving")
        (table_dir / "_arriving").rename(
            table_dir / f"part-{len(list(table_dir.iterdir())):03d}.parquet"
        )
    return str(data_dir)


def make_transaction(
    row_id: int | None,
    time: float | None = 0.0,
    amount: float | None = 1.0,
    **overrides,
) -> dict:
    row = {
        "source_row_id": row_id,
        "time_seconds": time,
        "amount": amount,
        "class": overrides.pop("label", 0),
    }
    return {
        **row,
        **dict.fromkeys(V_COLUMNS, 0.5),
        "source_name": "feed",
        "ingested_at": START_TIME,
        **overrides,
    }


def transactions(count: int, seed: int = 1) -> list[dict]:
    """Generate learnable transactions with missing and negative values, invalid classes, time skew and duplicates."""
    rng = np.random.default_rng(seed)
    rows = []
    for index in range(count):
        features = rng.standard_t(5, len(V_COLUMNS)).round(4)
        label = int(features[0] - features[3] + rng.normal(0, 0.5) > 2)
        time = 252000.0 if rng.random() < 0.3 else float(rng.integers(-9000, 604800))
        amount = round(
            math.exp(3 + 0.4 * features[1] + 0.3 * features[6] + rng.normal(0, 0.3)), 2
        )
        row = make_transaction(
            0, time, amount, label=label, **dict(zip(V_COLUMNS, features.tolist()))
        )
        for name in NUMERIC_COLUMNS:
            if rng.random() < 0.02:
                row[name] = (*MISSING_VALUES, -row[name], -0.0)[rng.integers(6)]
        if rng.random() < 0.02:
            row["class"] = (None, 2, -1)[rng.integers(3)]
        if rng.random() < 0.01:
            row |= dict.fromkeys(V_COLUMNS)
        if rows and rng.random() < 0.12:
            row = {
                name: _equivalent_value(value)
                for name, value in rows[rng.choice([0, index // 2])].items()
            }
            row["class"] = row["class"] if isinstance(row["class"], int) else 0
        source_name = ("feed", "Feed", "feed ", "端末")[rng.integers(4)]
        ingested_at = START_TIME + timedelta(minutes=int(rng.integers(5000)))
        rows.append(
            row
            | {
                "source_row_id": 3 * index,
                "source_name": source_name,
                "ingested_at": ingested_at,
            }
        )
    return [rows[index] for index in rng.permutation(count)]


def _equivalent_value(value):
    """Return an equivalent representation: a different missing-value marker, or zero with the opposite sign."""
    if value is None:
        return math.nan
    if isinstance(value, float):
        return -value if value == 0 else value if math.isfinite(value) else None
    return value


def updates(existing_rows: Sequence[dict], count: int) -> list[dict]:
    """Generate updates with newer, older and tied timestamps, new ids, null ids, one hot key and duplicates."""
    rng = np.random.default_rng(2)
    rows = []
    for update_id, row in enumerate(transactions(count, seed=3)):
        target_row = (
            existing_rows[0]
            if update_id % 3 == 0
            else existing_rows[rng.integers(len(existing_rows))]
        )
        row_id = (target_row["source_row_id"], target_row["source_row_id"] + 1, None)[
            rng.choice(3, p=[0.7, 0.2, 0.1])
        ]
        ingested_at = target_row["ingested_at"] + timedelta(
            minutes=int(rng.integers(-1, 2))
        )
        rows.append(
            row
            | {
                "update_id": update_id,
                "source_row_id": row_id,
                "ingested_at": ingested_at,
            }
        )
    return rows + rows[::7]


def csv_line(
    first_field: str = "1", amount: str = "2.5", label: str = "0", v1: str = "0.1"
) -> str:
    return ",".join(
        [first_field, v1, *(str(number) for number in range(2, 29)), amount, label]
    )


def deliveries() -> tuple[list[tuple], list[tuple]]:
    """Return delivery file and line records covering CSV header variants and malformed lines."""
    file_specs = [
        (1, "mirror", f"{V_NAMES},Amount,Class"),
        (1, "local", '"' + CSV_HEADER.replace(",", '","') + '"'),
        (2, "local", None),
        (2, "download", CSV_HEADER.replace(",V28", "")),
        (2, "mirror", f"Memo,{V_NAMES},amount,class"),
        (0, "download", f"amount,{V_NAMES},Amount,Class,time_seconds,time"),
        (0, "download", CSV_HEADER),
        (4, "Local", CSV_HEADER),
        (4, "local", CSV_HEADER.upper()),
        (4, "local", CSV_HEADER + ',"Memo'),
        (4, "mirror", CSV_HEADER.replace("Amount", " Amount")),
        (5, "local", CSV_HEADER),
    ]
    files = [
        (file_id, *origin, f"{file_id}.csv", header, START_TIME)
        for file_id, (*origin, header) in enumerate(file_specs, 1)
    ]
    values = ["?", "nan", "1e999", "1d", '"12,50"', " 2.5 ", "１２", "+.5", "3.", "1E1"]
    values += ['" -7 "', '""', '"""5"""', "\t4", "."]
    labels = ["0.9", "-1.9", "yes", "", "2147483647.5", "2147483648", '"1"']
    texts = [
        *(csv_line(str(index), value, v1=value) for index, value in enumerate(values)),
        *(csv_line(label=label) for label in labels),
        *(
            None,
            "",
            "   ",
            ",",
            "5,6",
            CSV_HEADER,
            csv_line(),
            csv_line(),
            csv_line() + ",",
            csv_line() + ",9,8,7",
        ),
        *(
            csv_line(label='"0'),
            csv_line(amount='2"5'),
            csv_line(amount=' "2"'),
            csv_line(amount='"2" '),
        ),
        csv_line('"' + 'a, ""b"" ü' * 3000 + '"'),
    ]
    lines = [
        (1000 * index + file_id, file_id, text)
        for file_id in range(1, len(files))
        for index, text in enumerate(texts)
    ]
    return files, lines


def verdicts(existing_rows: Sequence[dict], count: int) -> list[tuple]:
    """Generate classifier scores (continuous, discrete, null, no-fraud) with missing values, orphans and duplicates."""
    rng = np.random.default_rng(4)
    rows = []
    for score_id in range(count):
        model_name = ("margin", "margin", "Margin", "votes", "rules", "quiet")[
            score_id % 6
        ]
        actual = (
            0 if model_name == "quiet" else (0, 0, 0, 1, 1, 2, None)[rng.integers(7)]
        )
        margin = float(rng.normal(actual or 0))
        score = {"votes": round(margin, 0), "rules": None}.get(model_name, margin)
        if rng.random() < 0.05:
            score = MISSING_VALUES[rng.integers(4)]
        predicted = None if rng.random() < 0.05 else int(margin > 0.5)
        row_id = existing_rows[rng.integers(len(existing_rows)) * (score_id % 3 > 0)][
            "source_row_id"
        ] + (score_id % 11 == 0)
        scored_at = START_TIME + timedelta(hours=int(rng.integers(70)))
        rows.append((score_id, model_name, row_id, actual, predicted, score, scored_at))
    return rows + rows[::9]


def saved_models() -> dict[str, list[tuple]]:
    """Build models with unknown features, zero standard deviation, missing nodes, no parameters and an unknown type."""
    model_types = [
        "logistic",
        "svm",
        "linear",
        "forest_classifier",
        "forest_regressor",
        "boosted_regressor",
        "stumps",
        "SVM",
    ]
    models = [
        (f"{prefix}{model_type}", model_type, -0.25, 0.1)
        for model_type in model_types
        for prefix in ("it's ", "bare ")
    ]
    terms = [
        ("v1", 0.1, 1.2, 1.5),
        ("v4", 0.0, 0.0, -1.0),
        ("amount", 20.0, 30.0, 0.2),
        ("V2", 0.0, 1.0, 9.0),
    ]
    nodes = [
        *[
            (0, 1, "v1", 0.0, 0.5),
            (0, 2, None, None, 0.1),
            (0, 3, "v4", -0.5, 0.7),
            (0, 6, None, None, 0.9),
        ],
        *[(0, 7, "v2", None, None), (0, 14, None, None, 5.0), (0, 15, None, None, 5.0)],
        *[
            (1, 1, "class", 9.0, None),
            (1, 2, None, None, -3.0),
            (1, 3, None, None, 0.2),
        ],
        *[(2, 1, "amount", 20.0, 0.4), (2, 2, None, None, 8.0)],
        *[(3, 2, None, None, 8.0), (3, 3, None, None, 8.0)],
        *[
            (4, 1, "amount", 20.0, None),
            (4, 2, None, None, -0.3),
            (4, 3, None, None, 0.5),
        ],
    ]
    models_with_params = [name for name, *_ in models if not name.startswith("bare")]
    return {
        "saved_models": models,
        "saved_weights": [
            (name, *term) for name in models_with_params for term in terms
        ],
        "saved_nodes": [(name, *node) for name in models_with_params for node in nodes],
    }


def write_edge_case_inputs(data_dir: Path) -> str:
    raw_rows = transactions(500)
    files, lines = deliveries()
    valid_id = next(
        row for row in raw_rows if row["amount"] and 1 < row["amount"] < 1000
    )["source_row_id"]
    estimates = [
        (
            index,
            "line",
            row["source_row_id"] + (index % 9 == 0),
            (*MISSING_VALUES, *[index / 50] * 20)[index % 24],
            START_TIME,
        )
        for index, row in enumerate(raw_rows[:200])
    ]
    estimates += [
        (900, "level", valid_id, 1.0, START_TIME),
        (901, "level", valid_id, 2.0, START_TIME),
        (902, "lost", -5, 1.0, START_TIME),
    ]
    model_runs = [
        {
            "model_run_id": 5 * index,
            "experiment_name": "old",
            "model_name": f"m{index % 3}",
            "created_at": START_TIME,
        }
        | {
            "task_type": ("classification", "regression", "Regression")[index % 3],
            "artifacts_path": f"p{index // 9}",
        }
        | dict.fromkeys(
            ("f1_value", "r2_value"), (*MISSING_VALUES, 0.5, 0.5, 0.25)[index % 7]
        )
        for index in range(30)
    ]
    for part in range(3):
        append_input_files(data_dir, raw_transactions=raw_rows[part::3])
    return append_input_files(
        data_dir,
        transaction_updates=updates(raw_rows, 120),
        delivery_files=files,
        delivery_lines=lines,
        classifier_scores=verdicts(raw_rows, 900),
        amount_estimates=estimates + estimates[::8],
        load_runs=[],
        model_runs=model_runs,
        saved_centroids=[
            (7, *[0.5] * 8),
            (2, *[-0.5] * 8),
            (9, *[-0.5] * 8),
            (4, *[900.0] * 8),
        ],
        **saved_models(),
    )


def make_model_matrix(
    spark: SparkSession, x: np.ndarray, y: np.ndarray, target: str = "label"
) -> ModelMatrix:
    """Build an unscaled, multi-partition model matrix from ``x`` and ``y``, treating row order as time order."""
    feature_cols = [f"x{index}" for index in range(x.shape[1])]
    row_numbers = np.arange(len(y))
    target_values = y.astype(np.int32) if target == "label" else y
    columns = {
        "source_row_id": row_numbers[::-1] * 2,
        "row_no": row_numbers,
        target: target_values,
    }
    df = materialize(
        spark.createDataFrame(
            pa.table(columns | dict(zip(feature_cols, x.T)))
        ).repartition(5, "row_no")
    )
    identity_scaler = Scaler(
        feature_cols, [0.0] * len(feature_cols), [1.0] * len(feature_cols)
    )
    return ModelMatrix(
        split_by_time(NumberedFrame(df, len(y))), identity_scaler, target
    )


def make_edge_case_examples(
    count: int, seed: int = 5
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return features, labels and targets with constant, duplicate and discrete columns, outliers and repeated rows."""
    rng = np.random.default_rng(seed)
    x = rng.standard_t(4, (count, 7))
    x[:, 2], x[:, 4], x[:, 5] = 0.0, x[:, 0], rng.integers(0, 3, count)
    x[rng.random(count) < 0.35, 6] = 0.25
    x[: count // 10] = x[0]
    labels = (x[:, 0] - x[:, 1] + x[:, 5] + rng.normal(0, 0.7, count) > 3).astype(float)
    return x, labels, 3 + x[:, 3] + np.abs(x[:, 1]) + rng.normal(0, 0.3, count)
