"""Test that table sinks stay consistent across reruns, replayed batches and failed writes."""

from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from faultscope.sinks.batches import AppendTable, KeyedTable
from faultscope.sinks.folders import (
    LARGE_ROW_OPTIONS,
    SHARED_FOLDER_SETTING,
    materialize,
    get_shared_folder,
)
from faultscope.sinks.tables import read_partitions, replace_partitions, replace_table
from tests.support import assert_same_rows, collect_sorted_column, make_df, collect_rows

KEY_VALUE_SCHEMA = "key string, value bigint"


def inject_failure(df):
    return df.filter(F.assert_true(F.spark_partition_id() < 0, "stopped").isNull())


def test_materialize_writes_to_shared_folder(spark):
    assert all(
        spark.conf.get(SHARED_FOLDER_SETTING) in path
        for path in materialize(spark.range(3)).inputFiles()
    )


def test_large_rows_are_written_to_multiple_row_groups(spark):
    df = spark.range(12, numPartitions=1).selectExpr(
        "repeat(string(id), 2000000) AS content"
    )
    materialized_df = materialize(
        df, compression="none", **LARGE_ROW_OPTIONS, **{"parquet.block.size": "4000000"}
    )
    assert pq.ParquetFile(materialized_df.inputFiles()[0]).num_row_groups >= 6


def test_cluster_requires_shared_folder_setting():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=SHARED_FOLDER_SETTING):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_shared_folder_defaults_to_temp_dir_in_local_mode():
    session = SimpleNamespace(
        sparkContext=SimpleNamespace(master="local[2]", getCheckpointDir=lambda: None),
        conf={},
    )
    assert get_shared_folder(session) == get_shared_folder(session)
    assert Path(get_shared_folder(session).removeprefix("file://")).is_dir()


def test_rerun_overwrites_table(spark, tmp_path):
    path = str(tmp_path / "table")
    replace_table(
        make_df(spark, KEY_VALUE_SCHEMA, [("a", 1), ("b", 2)]),
        path,
        partition_by=["key"],
    )
    assert collect_rows(
        replace_table(
            make_df(spark, KEY_VALUE_SCHEMA, [("b", 3)]), path, partition_by=["key"]
        )
    ) == [("b", 3)]


def test_replace_table_does_not_overwrite_unrelated_directory(spark, tmp_path):
    (tmp_path / "table").mkdir()
    (tmp_path / "table" / "notes.txt").write_text("keep")
    with pytest.raises(FileExistsError):
        replace_table(spark.range(1), str(tmp_path / "table"))
    assert (tmp_path / "table" / "notes.txt").read_text() == "keep"


def test_overwrites_only_listed_partitions_even_with_empty_input(spark, tmp_path):
    path = str(tmp_path / "table")
    partition_schema = "date_end date, id string"
    day = date(2024, 3, 31)
    ids = ["007", "7", "", "east/west", "qualité", "a=b%20 c"]

    def publish(partition_ids, rows):
        partitions_df = make_df(
            spark, partition_schema, [(day, key) for key in partition_ids]
        )
        return replace_partitions(
            make_df(spark, f"{partition_schema}, value int", rows), partitions_df, path
        )

    publish(ids, [(day, key, 1) for key in ids])
    expected = [(day, "007", 2), *((day, key, 1) for key in ids[2:])]
    assert_same_rows(publish(["007", "7"], [(day, "007", 2)]), expected)
    assert_same_rows(
        read_partitions(spark, path, partition_schema).select(
            "date_end", "id", "value"
        ),
        expected,
    )
    assert collect_sorted_column(spark.read.parquet(path), "value") == [1, 1, 1, 1, 2]
    assert (
        collect_rows(publish(ids, [])) == collect_rows(spark.read.parquet(path)) == []
    )


def test_batch_append_is_atomic_and_idempotent(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path / "table"), KEY_VALUE_SCHEMA)
    batch_df = make_df(spark, KEY_VALUE_SCHEMA, [("a", 1)])
    with pytest.raises(Exception, match="stopped"):
        table.append(inject_failure(batch_df), -5)
    assert table.batches() == [] and collect_rows(table.read()) == []
    table.append(batch_df, -5)
    table.append(batch_df, -5)
    assert table.batches() == [-5] and collect_rows(table.read()) == [("a", 1)]


def test_deduplication_reads_only_batches_with_overlapping_key_ranges(spark, tmp_path):
    def append_unseen(batch_id: int, *bounds: int):
        return AppendTable(spark, str(tmp_path), "id bigint").append_unseen(
            spark.range(*bounds), batch_id, "id"
        )

    append_unseen(0, -20, -10)
    append_unseen(1, -10, 5)
    for file in tmp_path.glob("batch_0_*/*.parquet"):
        file.write_text("damaged on purpose, so that reading it would fail")
    assert collect_sorted_column(append_unseen(2, 0, 7), "id") == [5, 6]


@pytest.mark.parametrize("wanted", [0, 3, 500])
def test_lookup_returns_exactly_the_requested_keys(spark, tmp_path, wanted):
    table = KeyedTable(spark, str(tmp_path), "id bigint", ["id"])
    table.upsert(spark.range(5000), 0)
    assert collect_sorted_column(
        table.read(spark.range(wanted).selectExpr("int(id) AS id")), "id"
    ) == list(range(wanted))


def test_keyed_table_upsert_merge_delete_and_snapshot(spark, tmp_path):
    table = KeyedTable(
        spark, str(tmp_path / "table"), KEY_VALUE_SCHEMA, ["key"], snapshot_every=3
    )

    def sum_by_key(df):
        return df.groupBy("key").agg(F.sum("value").alias("value"))

    table.upsert(make_df(spark, KEY_VALUE_SCHEMA, [("a", 1), ("b", 2), ("c", 3)]), 0)
    for _ in range(2):
        table.merge(
            make_df(spark, KEY_VALUE_SCHEMA, [("a", 10), ("d", 4)]), 1, sum_by_key
        )
    table.upsert(
        make_df(spark, KEY_VALUE_SCHEMA, [("c", 3), ("e", None)]),
        5,
        replacing=table.read().filter("key IN ('b', 'c')"),
    )
    assert collect_rows(table.changed_by(5)) == [("e", None)]
    table.upsert(make_df(spark, KEY_VALUE_SCHEMA, [("d", 5)]), 6)

    assert_same_rows(table.read(), [("a", 11), ("c", 3), ("d", 5), ("e", None)])
    assert not any("changes/batch_0" in path for path in table.read().inputFiles())
    with pytest.raises(ValueError, match="after batch 6"):
        table.upsert(make_df(spark, KEY_VALUE_SCHEMA, []), 2)
