"""Out-of-core random shuffle that writes records to equal-sized shards.

The first pass distributes records into memory-sized buckets by a seeded hash. The second applies a Fisher-Yates
shuffle to each bucket and writes it. Concatenated, the buckets form a uniform permutation of all records (Sanders,
"Random permutations on distributed, external and hierarchical memory", 1998). All row processing runs in the JVM.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from faultscope.llm.columns import materialize_columns
from faultscope.operators.joins import broadcast_if_small, skew_join
from faultscope.session import get_shuffle_partitions
from faultscope.sinks.folders import materialize

BUCKET_BYTES = 1 << 24

_POSITION_COLUMNS = ("shard", "slot")
_LOSSLESS_JSON_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}
_COPIES_PER_BLOCK = 1024


def write_shards(
    records: DataFrame,
    output_dir: str,
    *,
    shards: int,
    seed: int = 0,
    bucket_bytes: int = BUCKET_BYTES,
) -> DataFrame:
    """Shuffle ``records`` into a new Parquet table partitioned by ``shard``, and return that table.

    Shard sizes differ by at most one row, and ``slot`` is the zero-based row index within a shard. The order depends
    only on the records and arguments, not on input partitioning. Each bucket holds about ``bucket_bytes``, and its
    task needs several times that in memory. ``records`` is scanned twice and must return the same rows both times.

    Values are preserved, including null, empty and long ones, but existing ``shard`` and ``slot`` columns are
    replaced. Duplicate rows are all kept and shuffled independently. An empty input produces an empty table.
    """
    if shards < 1:
        raise ValueError("there has to be at least one shard")
    packed = records.drop(*_POSITION_COLUMNS).select(F.struct("*").alias("record"))
    df = materialize_columns(
        packed, json=F.to_json("record", _LOSSLESS_JSON_OPTIONS | {"timeZone": "UTC"})
    )
    df = df.select(
        "record",
        F.unhex(F.md5("json")).alias("digest"),
        F.octet_length("json").alias("bytes"),
    )

    digest_stats = materialize(
        df.groupBy("digest").agg(
            F.count("*").alias("copies"), F.sum("bytes").alias("bytes")
        )
    )
    total_rows, total_bytes = (
        max(value or 0, 1)
        for value in digest_stats.agg(F.sum("copies"), F.sum("bytes")).first()
    )
    n_buckets = -(-total_bytes // bucket_bytes)
    bucket = (
        F.pmod(F.xxhash64(F.lit(seed), "digest", "copy"), F.lit(n_buckets))
        .cast("int")
        .alias("bucket")
    )

    duplicate_counts = digest_stats.filter("copies > 1").select("digest", "copies")
    bucket_counts = (
        _explode_copies(digest_stats.filter("copies = 1"), duplicate_counts)
        .groupBy(bucket)
        .count()
    )
    bucket_offsets = materialize(
        bucket_counts.select(
            "bucket",
            (F.sum("count").over(Window.orderBy("bucket")) - F.col("count")).alias(
                "start"
            ),
        )
    )

    duplicate_counts = broadcast_if_small(duplicate_counts)
    deduplicated = skew_join(df, duplicate_counts, "digest").dropDuplicates(["digest"])
    bucketed = _explode_copies(
        df.join(duplicate_counts, "digest", "left_anti"), deduplicated
    ).select("*", bucket)
    # Spark adds the partition index to the seed of F.shuffle, so each bucket gets its own partition.
    grouped = (
        bucketed.repartitionById(n_buckets, "bucket")
        .sortWithinPartitions("bucket", "digest", "copy")
        .groupBy("bucket")
        .agg(F.collect_list("record").alias("records"))
    )
    shuffled = grouped.select(
        "bucket", F.posexplode(F.shuffle("records", seed)).alias("within", "record")
    )
    sharded = (
        shuffled.join(broadcast_if_small(bucket_offsets), "bucket")
        .withColumn(
            "shard", F.expr(f"int((start + within) * {shards} DIV {total_rows})")
        )
        .withColumn(
            "slot",
            F.expr(
                f"start + within - (shard * {total_rows}L + {shards - 1}) DIV {shards}"
            ),
        )
        .select("record.*", *_POSITION_COLUMNS)
    )
    sharded.sortWithinPartitions(*_POSITION_COLUMNS).write.partitionBy("shard").parquet(
        output_dir, compression="zstd"
    )
    written = records.sparkSession.read.schema(sharded.schema).parquet(output_dir)
    return written.to(sharded.schema.toNullable())


def _explode_copies(singletons: DataFrame, duplicates: DataFrame) -> DataFrame:
    """Return one row per ``copy`` of each record. ``duplicates`` are exploded in blocks spread across tasks."""
    blocks = duplicates.withColumn(
        "first", F.explode(F.expr(f"sequence(0L, copies - 1, {_COPIES_PER_BLOCK})"))
    )
    repartitioned = blocks.repartition(
        get_shuffle_partitions(blocks.sparkSession), "digest", "first"
    )
    copy_index = F.explode(
        F.expr(f"sequence(first, least(first + {_COPIES_PER_BLOCK}, copies) - 1)")
    )
    return singletons.withColumn("copy", F.lit(0)).unionByName(
        repartitioned.withColumn("copy", copy_index), allowMissingColumns=True
    )
