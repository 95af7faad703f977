"""Join helpers for matching a small set of keys against a large table and for handling skewed keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faultscope.session import get_shuffle_partitions

_SAMPLE_ONE_IN = 1000
_MAX_HOT_KEYS = 4096
_MAX_BROADCAST_KEYS = 250_000


def broadcast_if_small(
    keys: DataFrame, *, bounded_by: DataFrame | None = None
) -> DataFrame:
    """Count ``keys`` and add a broadcast hint if the count is within the limit; otherwise return them unchanged.

    Adaptive query execution (AQE) would also broadcast them, but only after shuffling the large side of the join.
    ``bounded_by`` is counted instead if given; it should be cheaper to count and have at least as many rows.
    """
    df_to_count = keys if bounded_by is None else bounded_by
    return F.broadcast(keys) if df_to_count.count() <= _MAX_BROADCAST_KEYS else keys


def approx_semi_join(df: DataFrame, key: str, lookup_keys: DataFrame) -> DataFrame:
    """Keep the rows whose ``key`` is in the single column of ``lookup_keys``, allowing false positives.

    Use this to avoid shuffling large rows. The keys are broadcast as a fixed-size bitmap (a single-hash Bloom
    filter), so the false positive rate rises as the number of keys grows into the millions.
    """

    def get_bit_position(column: str) -> tuple[Column, Column]:
        hashed = F.xxhash64(F.col(column).cast("string"))
        return F.pmod(hashed, F.lit(_MAX_BROADCAST_KEYS)), F.shiftrightunsigned(
            hashed, 58
        ).cast("int")

    bucket, bit = get_bit_position("wanted")
    bitmask = F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), bit)).alias(
        "wanted_bits"
    )
    bitmap = (
        lookup_keys.toDF("wanted").groupBy(bucket.alias("wanted_cell")).agg(bitmask)
    )
    bucket, bit = get_bit_position(key)
    return df.join(
        F.broadcast(bitmap),
        (bucket == F.col("wanted_cell")) & (F.getbit("wanted_bits", bit) == 1),
        "semi",
    )


def skew_join(
    left: DataFrame, right: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform an inner or left equi-join that stays eligible for AQE skew handling and broadcasting.

    Spark splits a skewed join partition only if both inputs come directly from a shuffle and no
    downstream operator relies on their partitioning. An adjacent join or aggregation on the same key
    prevents that. Joining on ``greatest(key, key)``, which equals the key, forces dedicated shuffles
    for this join.
    """
    aliases = {key: f"right_{key}" for key in ([on] if isinstance(on, str) else on)}
    join_conditions = [
        F.greatest(key, key) == F.greatest(alias, alias)
        for key, alias in aliases.items()
    ]
    return left.join(right.withColumnsRenamed(aliases), join_conditions, how).drop(
        *aliases.values()
    )


def salted_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    how: str = "inner",
    *,
    like: DataFrame | None = None,
) -> DataFrame:
    """Perform a salted ``skew_join``, for unaggregated events or lines known to have a few hot keys.

    Hot keys are detected by sampling. Their rows are spread over several partitions, and the matching rows
    of ``right`` are replicated to each. ``like`` is a cheaper table to sample, with the same hot keys.
    The salt is a hash of the row, so exact duplicates share a partition and any skew from them is left to AQE.
    """
    sample_source = left if like is None else like
    # Hash-based sampling is deterministic, so both sides see the same hot keys. The limit caps the broadcast size.
    hot_keys = F.broadcast(
        sample_source.filter(F.xxhash64(*sample_source.columns) % _SAMPLE_ONE_IN == 0)
        .groupBy(F.xxhash64(key).alias("key_hash"))
        .count()
        .filter("count > 2")
        .orderBy(F.desc("count"), "key_hash")
        .limit(_MAX_HOT_KEYS)
        .select(
            "key_hash",
            F.least(
                "count", F.lit(4 * get_shuffle_partitions(left.sparkSession))
            ).alias("ways"),
        )
    )

    def add_salt(df: DataFrame, salt_expr: str) -> DataFrame:
        with_salt_counts = df.withColumn("key_hash", F.xxhash64(key)).join(
            hot_keys, "key_hash", "left"
        )
        return with_salt_counts.select(*df.columns, F.expr(salt_expr).alias("salt"))

    salted_left = add_salt(left, "pmod(hash(*), coalesce(ways, 1))")
    replicated_right = add_salt(right, "explode(sequence(0, coalesce(ways, 1) - 1))")
    return skew_join(salted_left, replicated_right, [key, "salt"], how).drop("salt")
