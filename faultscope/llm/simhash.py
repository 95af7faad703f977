"""Near-duplicate detection with SimHash (Charikar, 2002), matching fingerprints within a small Hamming distance."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faultscope.llm.columns import (
    WHITESPACE_TOKEN_PATTERN,
    add_derived_columns,
    ascii_lower,
    materialize_columns,
    limit_arrow_batch_size,
    find_all_matches,
    sanitized_text,
)
from faultscope.llm.hamming_trie import NODE_SIZE, hamming_self_join
from faultscope.llm.texts import (
    flatten_lists,
    offsets_to_parent_indices,
    iter_chunk_ranges,
)
from faultscope.operators.graphs import connected_components
from faultscope.operators.joins import broadcast_if_small, skew_join
from faultscope.sinks.folders import materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 2

_BITS_OF_BYTE = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
).astype(float)
_VOTE_BATCH_SIZE = 1 << 16


def with_fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Add a SimHash ``fingerprint`` column of type long, replacing any existing column of that name.

    Words are split on ASCII whitespace, and A to Z are lowercased. A bit is set if it is set in the XXH64 hash of
    more than half of the shingles, duplicates included. A text shorter than ``shingle_words`` words is treated as a
    single shingle. A text that is null or has no words gets fingerprint 0.
    """

    def hash_shingle(word: Column, position: Column) -> Column:
        next_words = (
            F.get("words", position + offset) for offset in range(1, shingle_words)
        )
        return F.xxhash64(F.concat_ws(" ", word, *next_words))

    def add_fingerprint(df: DataFrame) -> DataFrame:
        df = materialize_columns(
            df, words=find_all_matches(ascii_lower("text"), WHITESPACE_TOKEN_PATTERN)
        )
        first_words = F.slice(
            "words", 1, F.greatest(F.size("words") - shingle_words + 1, F.lit(1))
        )
        df = materialize_columns(df, hashes=F.transform(first_words, hash_shingle))
        return df.withColumn(
            "fingerprint", F.arrow_udf(_majority_bits, "long")("hashes")
        )

    limit_arrow_batch_size(docs)
    return add_derived_columns(docs, add_fingerprint, ["fingerprint"])


def find_near_duplicate_groups(
    docs: DataFrame,
    *,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    node_size: int = NODE_SIZE
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id``, the smallest id in its connected component.

    Fingerprints are connected if their Hamming distance is at most ``max_distance``. They are deduplicated before the
    search, so exact duplicates are never paired. Texts are never truncated, and null and empty texts form one group
    with fingerprint 0. Duplicate rows are preserved. Rows with a null id are matched like any other, and
    ``component_id`` is null only if every id in the group is null. Other columns are ignored. An empty input
    produces an empty output.
    """
    fingerprints = materialize(
        with_fingerprints(docs.select("doc_id", "text"), shingle_words).drop("text")
    )
    component_ids = _min_per_component(
        fingerprints, F.col("doc_id"), max_distance, node_size
    ).toDF("fingerprint", "component_id")
    return skew_join(fingerprints, component_ids, "fingerprint")


def drop_near_duplicates(
    docs: DataFrame,
    *,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    node_size: int = NODE_SIZE
) -> DataFrame:
    """Keep exactly one row per group from ``find_near_duplicate_groups``, preserving the input schema.

    The row with the smallest id is kept, with nulls ordered last. Ties are broken by a digest of the text, and
    arbitrarily among rows with the same id and text.
    """
    row_key = F.unhex(
        F.md5(
            F.concat_ws(
                ":",
                F.coalesce(F.col("doc_id").cast("string"), F.lit("")),
                sanitized_text(),
            )
        )
    )
    keyed = docs.select("doc_id", "text", row_key.alias("key"))
    fingerprints = materialize(with_fingerprints(keyed, shingle_words).drop("text"))
    sort_key = F.struct(F.col("doc_id").isNull().alias("has_no_id"), "doc_id", "key")
    representatives = _min_per_component(
        fingerprints, sort_key, max_distance, node_size
    )
    duplicate_keys = materialize(
        skew_join(
            fingerprints.groupBy("fingerprint", "key").count(),
            representatives,
            "fingerprint",
        )
        .select("key", "count", (F.col("key") == F.col("least.key")).alias("stays"))
        .filter("NOT stays OR count > 1")
    )

    # Most rows represent their own group and have a unique key, so they bypass the dropDuplicates aggregation.
    packed = docs.select(row_key.alias("key"), F.struct("*").alias("row"))
    unique_rows = packed.join(
        broadcast_if_small(duplicate_keys.select("key")), "key", "left_anti"
    )
    duplicate_rows = packed.join(
        broadcast_if_small(duplicate_keys.filter("stays").select("key")),
        "key",
        "left_semi",
    )
    return unique_rows.union(duplicate_rows.dropDuplicates(["key"])).select("row.*")


def _majority_bits(hashes: pa.Array) -> pa.Array:
    """Return the strict bitwise majority of each list of hashes. Bit counts are derived from byte histograms."""
    values, offsets = flatten_lists(hashes)
    fingerprints = np.zeros((len(hashes), 8), np.uint8)
    for start, end in iter_chunk_ranges(offsets, _VOTE_BATCH_SIZE):
        chunk_offsets = offsets[start : end + 1]
        histogram_offsets = 256 * offsets_to_parent_indices(chunk_offsets)
        for byte_index, byte_values in enumerate(
            values[chunk_offsets[0] : chunk_offsets[-1]].view(np.uint8).reshape(-1, 8).T
        ):
            histograms = np.bincount(
                histogram_offsets + byte_values, minlength=256 * (end - start)
            ).reshape(-1, 256)
            is_set = 2 * (histograms @ _BITS_OF_BYTE) > np.diff(chunk_offsets)[:, None]
            fingerprints[start:end, byte_index] = np.packbits(is_set, bitorder="little")
    return pa.array(fingerprints.view(np.int64).ravel())


def _min_per_component(
    fingerprints: DataFrame, value: Column, max_distance: int, node_size: int
) -> DataFrame:
    """Return each distinct ``fingerprint`` with ``least``, the minimum of ``value`` over its connected component."""
    fingerprint_mins = materialize(
        fingerprints.groupBy("fingerprint").agg(F.min(value).alias("own"))
    )
    edges = hamming_self_join(
        fingerprint_mins, max_distance, spanning=True, node_size=node_size
    )
    components = connected_components(edges).withColumnRenamed("node", "fingerprint")
    component_mins = (
        components.join(fingerprint_mins, "fingerprint")
        .groupBy("component")
        .agg(F.min("own").alias("least"))
    )
    joined = fingerprint_mins.join(
        skew_join(components, component_mins, "component"), "fingerprint", "left"
    )
    return joined.select("fingerprint", F.coalesce("least", "own").alias("least"))
