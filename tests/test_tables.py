import json
import math
from dataclasses import replace
from pathlib import Path
from types import SimpleNamespace

import pytest

from tests.builders import frame, transactions
from tests.comparison import assert_same_rows
from txn_analytics.operators import joins
from txn_analytics.runtime import (
    collect_at_most,
    materialize,
    scratch_scope,
    get_checkpoint_dir,
    create_local_frame,
)
from txn_analytics.schemas import LONG, STRING, struct
from txn_analytics.sources.files import VersionedJsonStore
from txn_analytics.sources.tables import MicroBatch, StoredTable, TableSpec
from txn_analytics.sources.warehouse import Warehouse

SPEC = TableSpec(struct(id=LONG, note=STRING), defaults={"note": "'none'"})


def ids(table: StoredTable) -> list[int]:
    return sorted(row.id for row in table.read().collect())


def test_failed_overwrite_preserves_existing_data(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path), SPEC)
    table.declare()
    assert ids(table) == []
    table.replace(spark.range(3))
    with pytest.raises(Exception, match="disk on fire"):
        table.replace(
            spark.range(50).selectExpr(
                "if(id = 40, raise_error('disk on fire'), id) as id"
            )
        )
    table.declare()
    assert sorted(table.read().collect()) == [(0, "none"), (1, "none"), (2, "none")]


def test_micro_batch_append_is_idempotent_across_restarts(spark, tmp_path):
    for batch_id, stream in [(0, "a"), (0, "a"), (1, "a"), (1, "a"), (0, "b")]:
        StoredTable(spark, str(tmp_path), SPEC).append(
            spark.range(batch_id, batch_id + 1), MicroBatch(stream, batch_id)
        )
    assert ids(StoredTable(spark, str(tmp_path), SPEC)) == [0, 0, 1]
    with pytest.raises(RuntimeError, match="progress lost"):
        StoredTable(spark, str(tmp_path), SPEC).append(
            spark.range(9), MicroBatch("a", 0)
        )


def test_cleanup_only_deletes_versions_written_by_same_instance(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("not ours")
    StoredTable(spark, str(tmp_path), SPEC).replace(spark.range(1))
    table = StoredTable(spark, str(tmp_path), SPEC)
    for num_rows in range(2, 6):
        table.replace(spark.range(num_rows))
    assert ids(table) == [0, 1, 2, 3, 4]
    assert [Path(directory).name[:8] for directory in table.stale_folders()] == [
        "00000001",
        "00000004",
    ]
    assert (tmp_path / "notes.txt").exists()


def test_read_raises_on_schema_mismatch(spark, tmp_path):
    StoredTable(spark, str(tmp_path), SPEC).declare()
    with pytest.raises(ValueError, match="other columns"):
        StoredTable(
            spark, str(tmp_path), replace(SPEC, schema=struct(id=STRING))
        ).read()


def test_documents_are_valid_json_and_never_overwritten(warehouse):
    store = warehouse.report("figures")
    first_path = store.add(
        {"area": math.nan, "points": (1.5, math.inf), "feed": "端末"}
    )
    store.add({"area": 1})
    assert json.loads(Path(first_path).read_text()) == {
        "area": None,
        "points": [1.5, None],
        "feed": "端末",
    }
    assert store.read() == {"area": 1}
    with pytest.raises(FileExistsError):
        store.add({}, version=1)


def test_retention_preserves_documents_from_previous_runs(spark, tmp_path):
    VersionedJsonStore(spark, str(tmp_path)).add({"run": "earlier"})
    store = VersionedJsonStore(spark, str(tmp_path), keep_own=2)
    for run_id in range(4):
        store.add({"run": run_id})
    assert [int(path.stem) for path in sorted(tmp_path.glob("*.json"))] == [1, 4, 5]


def test_snapshot_preserves_float_precision_and_replaces_previous(spark, warehouse):
    values = [0.1 + 0.2, 5e-324, 1.7976931348623157e308, -2e-3, 1e23, None]
    df = create_local_frame(
        spark, enumerate(values), "id long, value double"
    ).repartition(3)
    warehouse.snapshot("numbers", df.union(df))
    assert_same_rows(warehouse.snapshot("numbers", df).read(), df, tolerance=0)


def test_export_path_is_stable_and_externally_readable_across_runs(spark, warehouse):
    paths = {
        Warehouse(spark, warehouse.root).snapshot("ids", spark.range(num_rows)).path
        for num_rows in (5, 4, 3)
    }
    with pytest.raises(Exception, match="disk on fire"):
        warehouse.snapshot(
            "ids",
            spark.range(9).selectExpr(
                "if(id = 8, raise_error('disk on fire'), id) as id"
            ),
        )
    assert sorted(row.id for row in spark.read.csv(*paths, header=True).collect()) == [
        "0",
        "1",
        "2",
    ]
    assert len(list(Path(warehouse.root, "snapshots", "_earlier").iterdir())) == 2


def list_parquet_files(directory) -> set[Path]:
    return set(Path(directory).rglob("*.parquet"))


def test_append_and_compaction_write_one_file_per_partition(
    spark, tmp_path, many_partitions
):
    table = StoredTable(spark, str(tmp_path), replace(SPEC, partition="id % 16"))
    for _ in range(2):
        table.append(spark.range(0, 4000, numPartitions=16))
    assert len(list_parquet_files(tmp_path)) == 32
    table.compact()
    assert len(table.read().inputFiles()) == 16 and ids(table) == sorted(
        [*range(4000)] * 2
    )


def test_scratch_tables_use_checkpoint_dir_and_are_deleted_on_scope_exit(spark):
    with scratch_scope():
        staged_file = Path(
            materialize(spark.range(3)).inputFiles()[0].removeprefix("file://")
        )
        assert staged_file.exists() and staged_file.is_relative_to(
            get_checkpoint_dir(spark).removeprefix("file:")
        )
    assert not staged_file.exists()


def test_collect_at_most_raises_instead_of_truncating(spark):
    assert len(collect_at_most(spark.range(3), 3, "ids")) == 3
    with pytest.raises(ValueError, match="more than 3 rows"):
        collect_at_most(spark.range(4), 3, "ids")


def test_checkpoint_dir_is_required_except_in_local_mode():
    def make_fake_session(master):
        checkpoint_dirs = [None]
        context = SimpleNamespace(
            master=master,
            getCheckpointDir=lambda: checkpoint_dirs[-1],
            setCheckpointDir=checkpoint_dirs.append,
        )
        return SimpleNamespace(conf={}, sparkContext=context)

    assert Path(get_checkpoint_dir(make_fake_session("local[2]"))).is_dir()
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(make_fake_session("yarn"))
