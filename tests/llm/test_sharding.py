import zlib

import numpy as np
import pandas as pd
import pytest
from pyspark.errors import AnalysisException

from tests.comparison import assert_same_rows, to_pandas
from tests.llm.documents import (
    EDGE_CASE_TEXTS,
    documents,
    sort_rows,
    read_sample_table,
    with_conflicting_columns,
)
from txn_analytics.llm import queries
from txn_analytics.llm.sharding import assign_shards, load_slot_map, write_shards


def corpus(spark, num_rows: int):
    return spark.range(num_rows).selectExpr(
        "id as doc_id", "id || repeat('x', int(id % 97 * 9)) as text"
    )


def shard_imbalance(manifest: pd.DataFrame, position_col: str = "position") -> float:
    """Assert that positions are contiguous and return the fraction by which the largest shard exceeds the mean size."""
    for _, rows in manifest.groupby("shard"):
        assert sorted(rows[position_col]) == list(range(len(rows)))
    sizes = manifest.groupby("shard")["size"].sum()
    return sizes.max() / sizes.mean() - 1


def test_shard_assignment_balances_forty_shards_and_colocates_duplicates(
    spark, sample_dir, without_python
):
    texts = read_sample_table(sample_dir).sort_values("doc_id", ignore_index=True).text
    result = to_pandas(queries.shard_assignment(spark, sample_dir), "doc_id")
    assert result["size"].tolist() == [len(text.encode()) + 16 for text in texts]
    assert result.text_crc32.tolist() == [zlib.crc32(text.encode()) for text in texts]
    assert (
        set(result.shard) == set(range(40)) and shard_imbalance(result, "slot") < 0.01
    )
    groups = result.groupby(texts).agg({"shard": "nunique", "size": "sum"})
    assert set(groups.shard[groups["size"] <= result["size"].sum() / 80]) == {1}


def test_rebalancing_updates_slot_map_with_minimal_data_movement(spark, tmp_path):
    docs = corpus(spark, 20_000)
    map_dir = str(tmp_path)
    initial = assign_shards(docs, 10, map_dir)
    repartitioned = assign_shards(docs.repartition(5), 10, map_dir)
    assert (initial.version, repartitioned.version) == (1, 1)
    assert_same_rows(repartitioned.manifest, initial.manifest)

    scaled_up = assign_shards(docs, 11, map_dir)
    before = to_pandas(initial.manifest, "doc_id")
    after = to_pandas(scaled_up.manifest, "doc_id")
    assert (
        before.virtual_slot.equals(after.virtual_slot)
        and shard_imbalance(after) < 0.002
    )
    assert (
        after["size"][before.shard != after.shard].sum()
        <= 1.02 * after["size"].sum() / 11
    )

    scaled_down = assign_shards(corpus(spark, 25_000), 7, map_dir)
    assert (
        scaled_down.version == 3
        and shard_imbalance(to_pandas(scaled_down.manifest)) < 0.002
    )
    old_owners = np.array(scaled_up.slot_map.owners)
    new_owners = np.array(scaled_down.slot_map.owners)
    assert (
        set(new_owners) == set(range(7))
        and (new_owners == old_owners)[old_owners < 7].all()
    )
    assert (load_slot_map(spark, map_dir, 1), load_slot_map(spark, map_dir)) == (
        initial.slot_map,
        scaled_down.slot_map,
    )


def test_shards_stay_balanced_with_skewed_texts_and_ids(
    spark, tmp_path, many_partitions
):
    docs = corpus(spark, 12_000).selectExpr(
        "if(doc_id % 3 = 1, null, doc_id) as doc_id",
        "if(doc_id % 3 = 0, repeat('copy', 200), text) as text",
    )
    manifest = to_pandas(assign_shards(docs, 16, str(tmp_path)).manifest)
    assert (
        len(manifest) == 12_000
        and shard_imbalance(manifest) < 0.01
        and manifest.virtual_slot.value_counts().max() < 20
    )


@pytest.mark.parametrize("doc_id", ["7", "null"])
def test_heavily_duplicated_row_is_distributed_across_shards(
    spark, tmp_path, many_partitions, without_python, doc_id
):
    docs = corpus(spark, 12_000).selectExpr(
        f"if(doc_id % 3 = 0, {doc_id}, doc_id) as doc_id",
        "if(doc_id % 3 = 0, repeat('copy', 200), text) as text",
    )
    slot_map, _, manifest = assign_shards(docs, 16, str(tmp_path / "maps"))
    assert manifest.count() == 12_000 and shard_imbalance(to_pandas(manifest)) < 0.01
    assert load_slot_map(spark, str(tmp_path / "maps")) == slot_map

    write_shards(
        with_conflicting_columns(docs.repartition(5), "repeat_no"),
        slot_map,
        str(tmp_path / "shards"),
    )
    columns = ("doc_id", "virtual_slot", "shard")
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "shards")).select(*columns),
        manifest.select(*columns),
    )


def test_edge_case_rows_are_written_to_assigned_shards(spark, tmp_path):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, None),
        (9, "twice"),
        (9, "twice"),
        (10, "é" * 2_000_000),
    ]
    docs = with_conflicting_columns(
        documents(spark, rows), "size", "shard", "text_hash", "position"
    )
    slot_map, _, manifest = assign_shards(docs, 4, str(tmp_path / "maps"))
    encoded = [
        (doc_id, None if text is None else text.encode()) for doc_id, text in rows
    ]
    expected = [
        (doc_id, len(text or b"") + 16, None if text is None else zlib.crc32(text))
        for doc_id, text in encoded
    ]
    assert sort_rows(
        manifest.select("doc_id", "size", "text_crc32").collect()
    ) == sort_rows(expected)

    write_shards(docs, slot_map, str(tmp_path / "shards"))
    written_df = spark.read.parquet(str(tmp_path / "shards"))
    assert_same_rows(
        written_df.where("size = 'extra'").select("doc_id", "shard"),
        manifest.select("doc_id", "shard"),
    )
    with pytest.raises(AnalysisException, match="already exists"):
        write_shards(docs, slot_map, str(tmp_path / "shards"))


def test_empty_input_yields_uniform_slot_map_and_zero_shards_raises(spark, tmp_path):
    sharding = assign_shards(documents(spark, []), 4, str(tmp_path))
    assert (
        sharding.manifest.count() == 0
        and np.bincount(sharding.slot_map.owners).tolist() == [2048] * 4
    )
    with pytest.raises(ValueError, match="shards"):
        assign_shards(documents(spark, []), 0, str(tmp_path))
