import zlib
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from faultscope.llm import jobs
from faultscope.llm.sharding import write_shards
from tests.llm.support import (
    assert_input_columns_preserved,
    documents,
    make_edge_case_rows,
    with_clashing_columns,
)
from tests.support import assert_same_rows, collect_rows, settings


def collect_in_shard_order(sharded, column="id") -> list:
    return [
        row[0] for row in collect_rows(sharded.orderBy("shard", "slot").select(column))
    ]


def assert_shards_balanced_and_contiguous(sharded, n_shards: int) -> None:
    positions = collect_rows(sharded.select("shard", "slot"))
    shard_sizes = Counter(shard for shard, _ in positions)
    assert sorted(positions) == [
        (shard, slot) for shard in range(n_shards) for slot in range(shard_sizes[shard])
    ]
    assert (
        max(shard_sizes.values()) - min(shard_sizes[shard] for shard in range(n_shards))
        <= 1
    )


def test_order_is_random_and_depends_only_on_records_and_seed(spark, tmp_path):
    def shuffle_and_collect(records, name: str, seed: int) -> list[int]:
        sharded = write_shards(
            records, str(tmp_path / name), shards=7, seed=seed, bucket_bytes=4000
        )
        assert_shards_balanced_and_contiguous(sharded, 7)
        return collect_in_shard_order(sharded)

    seed1_order = shuffle_and_collect(spark.range(5000), "first", 1)
    with settings(
        spark,
        {
            "spark.sql.shuffle.partitions": "3",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        },
    ):
        assert (
            shuffle_and_collect(spark.range(4999, -1, -1, 5), "again", 1) == seed1_order
        )
    seed2_order = shuffle_and_collect(spark.range(5000), "other", 2)
    assert sorted(seed1_order) == list(range(5000))
    assert (
        abs(
            np.corrcoef([np.argsort(seed1_order), np.argsort(seed2_order), range(5000)])
            - np.eye(3)
        ).max()
        < 0.05
    )


def test_single_bucket_order_depends_on_seed(spark, tmp_path):
    seed1_df, seed2_df = (
        write_shards(spark.range(50), f"{tmp_path}/{seed}", shards=1, seed=seed)
        for seed in (1, 2)
    )
    assert collect_in_shard_order(seed1_df) != collect_in_shard_order(seed2_df)


def test_duplicate_rows_are_distributed_across_all_shards(spark, tmp_path):
    records = spark.range(9000).select(
        F.when(F.col("id") >= 3000, F.col("id")).alias("id")
    )
    sharded = write_shards(
        records, str(tmp_path / "shards"), shards=10, bucket_bytes=4000
    )
    assert_shards_balanced_and_contiguous(sharded, 10)
    duplicate_counts = [
        count
        for _, count in collect_rows(
            sharded.filter("id IS NULL").groupBy("shard").count()
        )
    ]
    assert (
        sum(duplicate_counts) == 3000
        and len(duplicate_counts) == 10
        and max(duplicate_counts) < 360
    )


@pytest.mark.parametrize("shards", [3, 40])
def test_preserves_edge_case_rows_and_clashing_columns(spark, tmp_path, shards):
    sharded = write_shards(
        with_clashing_columns(documents(spark, make_edge_case_rows())),
        str(tmp_path / "shards"),
        shards=shards,
    )
    assert_input_columns_preserved(sharded, ["shard", "slot"])
    assert_same_rows(sharded.select("doc_id", "text"), make_edge_case_rows())
    assert_shards_balanced_and_contiguous(sharded, shards)


def test_nearly_identical_rows_remain_distinct(spark, tmp_path):
    records = spark.range(4).selectExpr(
        "timestamp_micros(id % 2) AS at", "map('k', id DIV 2) AS extra"
    )
    assert_same_rows(
        write_shards(records, str(tmp_path / "shards"), shards=2).select("at", "extra"),
        collect_rows(records),
    )


def test_empty_table(spark, tmp_path):
    sharded = write_shards(documents(spark, []), str(tmp_path / "shards"), shards=4)
    assert (sharded.columns, sharded.count()) == (
        ["doc_id", "text", "shard", "slot"],
        0,
    )


def test_sample_corpus_is_sharded_without_data_loss(spark, data_root):
    sharded = jobs.shuffled_shards(spark, data_root / "sf0.001")
    assert_shards_balanced_and_contiguous(sharded, 40)
    rows = pq.read_table(data_root / "sf0.001/documents.parquet").to_pylist()
    expected = [
        (
            row["doc_id"],
            len(row["text"].encode()) + 16,
            zlib.crc32(row["text"].encode()),
        )
        for row in rows
    ]
    assert_same_rows(sharded.select("doc_id", "size", "text_crc32"), expected)
