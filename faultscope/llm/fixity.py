"""Audit the fixity of two web archive replicas using Merkle trees.

Each file has one tree whose leaves are its records. An internal node hashes, in order, the children that start within
its offset range. Ranges are fixed, so both replicas' trees stay aligned even when records are missing. Files with
matching root hashes need no further checks; in the rest, only the children of mismatched nodes are compared.
"""

import hashlib
from collections.abc import Iterator
from itertools import batched, chain

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from faultscope.llm.files import open_buffered
from faultscope.llm.warc import list_archives, read_range, scan_spans
from faultscope.operators.joins import broadcast_if_small, skew_join
from faultscope.sinks.folders import materialize, qualify_path, create_scratch_folder

# A node at level n covers 2 ** _RANGE_BITS[n] byte offsets. Level 0 holds the leaves and the last level the roots.
_RANGE_BITS = (0, 16, 22, 30, 63)
ROOT_LEVEL = len(_RANGE_BITS) - 1

_NODE_SCHEMA = "file string, offset long, length long, n_records long, digest string"
_LEAF_SCHEMA = f"{_NODE_SCHEMA}, record_id string, target_uri string"
_LEAVES_PER_BATCH = 10_000
_NODE_KEYS = ["file", "offset"]
_SIDES = ("primary", "replica")


def audit_replicas(spark: SparkSession, primary: str, replica: str) -> DataFrame:
    """Build Merkle trees for two archive folders and compare them with ``compare_merkle_trees``."""
    scratch_folder = create_scratch_folder(spark)
    for side, archive_dir in zip(_SIDES, (primary, replica)):
        write_merkle_trees(spark, archive_dir, f"{scratch_folder}/{side}")
    return compare_merkle_trees(spark, *(f"{scratch_folder}/{side}" for side in _SIDES))


def write_merkle_trees(spark: SparkSession, archive_dir: str, folder: str) -> None:
    """Write the Merkle tree of every file under ``archive_dir`` to a new folder, partitioned by level.

    Byte ranges that are not valid records also become leaves, so every byte is hashed. Stored trees can be compared
    later, or at another site, without the archive.
    """
    archive_dir, schema = qualify_path(spark, archive_dir), to_arrow_schema(
        StructType.fromDDL(_LEAF_SCHEMA)
    )

    def hash_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for file_name in chain.from_iterable(
            batch["file"].to_pylist() for batch in batches
        ):
            for leaves in batched(
                _iter_leaf_nodes(archive_dir, file_name), _LEAVES_PER_BATCH
            ):
                yield pa.RecordBatch.from_pylist(list(leaves), schema)

    files = list_archives(spark, archive_dir)
    files.repartition(max(files.count(), 1)).mapInArrow(
        hash_files, _LEAF_SCHEMA
    ).write.parquet(f"{folder}/level=0")
    for level in range(1, ROOT_LEVEL + 1):
        child_digests = F.sort_array(F.collect_list(F.struct("offset", "digest")))[
            "digest"
        ]
        nodes = (
            read_tree_level(spark, folder, level - 1)
            .groupBy("file", _range_start(level).alias("start"))
            .agg(
                F.sum("length"),
                F.sum("n_records"),
                F.sha2(F.concat_ws(" ", F.lit("node"), child_digests), 256),
            )
        )
        nodes.toDF(*_NODE_KEYS, "length", "n_records", "digest").write.parquet(
            f"{folder}/level={level}"
        )


def read_tree_level(spark: SparkSession, folder: str, level: int) -> DataFrame:
    """Read the nodes at one level of the stored Merkle trees."""
    return spark.read.schema(_NODE_SCHEMA if level else _LEAF_SCHEMA).parquet(
        f"{folder}/level={level}"
    )


def compare_merkle_trees(spark: SparkSession, primary: str, replica: str) -> DataFrame:
    """Diff two folders of trees, returning one row per mismatched leaf and one (with null offset) per identical file.

    Each ``file`` gets a ``verdict``: ``identical``, ``different``, ``primary only`` or ``replica only``. A mismatch has
    an ``offset``, a ``length``, the ``record_id`` and ``target_uri`` from whichever side has them, and the statuses
    ``in_primary`` and ``in_replica``: ``sound`` (a valid record), ``unreadable``, or ``absent`` if no leaf starts at
    that offset. A mismatch between two valid records means one was rewritten. Inserted or deleted bytes shift
    subsequent records, which are then reported as mismatches too.

    Duplicate records are distinguished by offset. An empty file is treated as missing, and two empty or missing
    archives produce no rows.
    """

    def join_level(level: int, parents: DataFrame | None) -> DataFrame:
        side_dfs = []
        for side, folder in zip(_SIDES, (primary, replica)):
            nodes = read_tree_level(spark, folder, level).select(
                *_NODE_KEYS, F.struct("*").alias(side)
            )
            if parents is not None:
                nodes = nodes.withColumn("parent", _range_start(level + 1)).join(
                    parents, ["file", "parent"], "semi"
                )
            side_dfs.append(nodes.select(*_NODE_KEYS, side))
        return materialize(side_dfs[0].join(side_dfs[1], _NODE_KEYS, "full"))

    is_mismatch = ~F.col("primary.digest").eqNullSafe(F.col("replica.digest"))
    pairs = roots = join_level(ROOT_LEVEL, None)
    for level in reversed(range(ROOT_LEVEL)):
        pairs = join_level(
            level,
            broadcast_if_small(
                pairs.where(is_mismatch).select("file", F.col("offset").alias("parent"))
            ),
        )

    def get_record_status(side: str) -> Column:
        is_valid = F.col(f"{side}.n_records") == 1
        return (
            F.when(is_valid, "sound")
            .when(~is_valid, "unreadable")
            .otherwise("absent")
            .alias(f"in_{side}")
        )

    preferred_leaf = F.when(
        F.col("replica.n_records") > F.coalesce("primary.n_records", F.lit(-1)),
        F.col("replica"),
    )
    metadata_cols = (
        preferred_leaf.otherwise(F.col("primary"))[name].alias(name)
        for name in ("length", "record_id", "target_uri")
    )
    mismatches = pairs.where(is_mismatch).select(
        *_NODE_KEYS, *metadata_cols, *map(get_record_status, _SIDES)
    )
    verdict = (
        F.when(F.col("replica").isNull(), "primary only")
        .when(F.col("primary").isNull(), "replica only")
        .when(is_mismatch, "different")
        .otherwise("identical")
    )
    root_digests = (F.col(f"{side}.digest").alias(f"{side}_root") for side in _SIDES)
    return skew_join(
        roots.select("file", verdict.alias("verdict"), *root_digests),
        mismatches,
        "file",
        "left",
    )


def _range_start(level: int) -> Column:
    return F.shiftleft(F.shiftright("offset", _RANGE_BITS[level]), _RANGE_BITS[level])


def _iter_leaf_nodes(archive_dir: str, file_name: str) -> Iterator[dict]:
    with open_buffered(f"{archive_dir}/{file_name}") as file:
        for offset, length, headers in scan_spans(file):
            digest = hashlib.sha256(f"leaf {offset} {length} ".encode())
            for chunk in read_range(file, offset, length):
                digest.update(chunk)
            yield {
                "file": file_name,
                "offset": offset,
                "length": length,
                "n_records": int(headers is not None),
                "digest": digest.hexdigest(),
                "record_id": headers and headers.get("warc-record-id"),
                "target_uri": headers and headers.get("warc-target-uri"),
            }
