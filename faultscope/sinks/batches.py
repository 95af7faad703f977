"""Parquet tables that are updated incrementally in numbered batches.

Each batch attempt writes to a new folder, which is committed once Spark writes its success marker. Partial
batches are therefore invisible to readers, replayed batches are skipped, and nothing is deleted.
Each table has a single writer. The folder listing is cached, so reopen the table to see another process's writes.
"""

import logging
import re
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from functools import cached_property
from itertools import batched, chain, pairwise

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from faultscope.functions.text import any_of
from faultscope.operators.joins import broadcast_if_small
from faultscope.sinks.folders import (
    SUCCESS_MARKER_OPTIONS,
    list_child_names,
    is_complete,
)

_BATCH_FOLDER = re.compile(r"batch_(-?\d+)_[\w-]+")
_KEY_RANGE = re.compile(r"_keys_(-?\d+)_(-?\d+)$")
_BATCH = "batch_number"
_TOMBSTONE = "is_removed"
_BUCKET = "key_bucket"
_NUM_BUCKETS = 1 << 12
_MAX_BUCKET_RANGES = 32

_log = logging.getLogger(__name__)


@contextmanager
def held(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for reuse within a batch. This avoids scratch files, which a stream must not leave behind."""
    rows = rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


class AppendTable:
    """An append-only table with exactly-once batch writes. ``schema`` is a DDL string."""

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self.spark = spark
        self.path = path
        self.schema = schema

    @cached_property
    def _folders(self) -> dict[int, str]:
        """Mapping of committed batch IDs to their folders."""
        matches = filter(
            None,
            map(
                _BATCH_FOLDER.fullmatch, sorted(list_child_names(self.spark, self.path))
            ),
        )
        folders = ((int(match[1]), f"{self.path}/{match[0]}") for match in matches)
        return {
            batch_id: folder
            for batch_id, folder in folders
            if is_complete(self.spark, folder)
        }

    def batches(self) -> list[int]:
        """Return the committed batch IDs in ascending order."""
        return sorted(self._folders)

    def has(self, batch_id: int) -> bool:
        """Return whether the batch has been committed."""
        return batch_id in self._folders

    def append(self, rows: DataFrame, batch_id: int, suffix: str = "") -> DataFrame:
        """Write ``rows`` as a batch unless it is already committed, and return the stored batch."""
        if not self.has(batch_id):
            folder = f"{self.path}/batch_{batch_id}_{uuid.uuid4().hex}{suffix}"
            rows.write.options(**SUCCESS_MARKER_OPTIONS).parquet(folder)
            self._folders[batch_id] = folder
            _log.info("Stored batch %d of %s", batch_id, self.path)
        return self.read([batch_id])

    def append_unseen(self, rows: DataFrame, batch_id: int, key: str) -> DataFrame:
        """Append the distinct rows whose integer ``key`` is not already in the table.

        Rows are deduplicated against the table itself, so no state accumulates on the executors. Each batch's
        folder name includes its key range, so only recent batches are scanned when keys are mostly increasing.
        """
        min_key, max_key = rows.agg(F.min(key), F.max(key)).fillna(0).first()

        def may_overlap(folder: str) -> bool:
            key_range = _KEY_RANGE.search(folder)
            return not key_range or (
                int(key_range[1]) <= max_key and min_key <= int(key_range[2])
            )

        new_df = rows.distinct()
        candidate_ids = [
            stored_id
            for stored_id, folder in self._folders.items()
            if may_overlap(folder)
        ]
        if candidate_ids:
            existing_keys = (
                self.read(candidate_ids)
                .select(key)
                .filter(F.col(key).between(min_key, max_key))
            )
            new_df = new_df.join(
                existing_keys.join(
                    broadcast_if_small(rows.select(key)), key, "left_semi"
                ),
                key,
                "left_anti",
            )
        return self.append(new_df, batch_id, f"_keys_{min_key}_{max_key}")

    def read(self, batch_ids: Sequence[int] | None = None) -> DataFrame:
        """Read the given batches, or all committed batches by default."""
        folders = map(
            self._folders.get, self.batches() if batch_ids is None else batch_ids
        )
        return self.spark.read.schema(self.schema).parquet(*folders)


class KeyedTable:
    """A merge-on-read table with one row per key, updated by batches with increasing IDs.

    Each batch writes only its changed rows, and reads select the latest version of each key. A full
    snapshot is written every ``snapshot_every`` batches, which limits the number of batches a read
    has to scan. Rows are sorted by a hash bucket of the first key column, so a lookup of a few keys
    skips most Parquet pages.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        snapshot_every: int = 50,
    ):
        storage_schema = (
            f"{schema}, {_BATCH} bigint, {_TOMBSTONE} boolean, {_BUCKET} int"
        )
        self._changes = AppendTable(spark, f"{path}/changes", storage_schema)
        self._snapshots = AppendTable(spark, f"{path}/snapshots", storage_schema)
        self._keys = list(keys)
        self._snapshot_every = snapshot_every

    def has(self, batch_id: int) -> bool:
        """Return whether the batch has been applied."""
        return self._changes.has(batch_id)

    def last_batch(self) -> int | None:
        """Return the ID of the latest applied batch, if any."""
        return max(self._changes.batches(), default=None)

    def read(self, matching: DataFrame | None = None) -> DataFrame:
        """Read the current rows, optionally semi-joined with ``matching``, a DataFrame of one or more key columns."""
        df = self._versions()
        if matching is not None and self._keys[0] in matching.columns:
            buckets = (
                matching.select(self._bucket().alias(_BUCKET))
                .distinct()
                .toArrow()[_BUCKET]
            )
            df = df.filter(
                _build_range_predicate(F.col(_BUCKET), sorted(buckets.to_pylist()))
            )
        if matching is not None:
            df = df.join(
                broadcast_if_small(matching), matching.columns, "left_semi"
            ).select(*df.columns)
        if sum(map(len, self._parts())) > 1:
            newest_first = Window.partitionBy(*self._keys).orderBy(F.desc(_BATCH))
            df = (
                df.withColumn("age", F.row_number().over(newest_first))
                .filter("age = 1")
                .drop("age")
            )
        return df.filter(~F.col(_TOMBSTONE)).drop(_BATCH, _TOMBSTONE, _BUCKET)

    def read_where(self, condition: Column) -> DataFrame:
        """Read the current rows matching ``condition``. Keys with no matching version are pruned before the shuffle."""
        return self.read(
            matching=self._versions().filter(condition).select(*self._keys)
        ).filter(condition)

    def upsert(
        self, rows: DataFrame, batch_id: int, *, replacing: DataFrame | None = None
    ) -> None:
        """Insert or update ``rows``.

        ``replacing`` contains the current rows that ``rows`` supersedes. Those missing from ``rows`` are
        deleted, and unchanged rows are not rewritten.
        """
        if self.has(batch_id):
            return
        last_batch_id = self.last_batch()
        if last_batch_id is not None and batch_id < last_batch_id:
            raise ValueError(
                f"batch {batch_id} can't be applied after batch {last_batch_id}"
            )
        if replacing is None or last_batch_id is None:
            changes_df = rows.withColumn(_TOMBSTONE, F.lit(False))
        else:
            changes_df = self._difference(replacing, rows)
        metadata_columns = {
            _BATCH: F.lit(batch_id).cast("long"),
            _BUCKET: self._bucket(),
        }
        self._changes.append(
            changes_df.withColumns(metadata_columns).sortWithinPartitions(_BUCKET),
            batch_id,
        )
        if len(self._parts()[1]) >= self._snapshot_every:
            snapshot_df = self.read().withColumns(
                {**metadata_columns, _TOMBSTONE: F.lit(False)}
            )
            self._snapshots.append(snapshot_df.orderBy(_BUCKET, *self._keys), batch_id)

    def merge(
        self, rows: DataFrame, batch_id: int, combine: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Upsert ``rows`` (unique by key), using ``combine`` to reduce new and existing rows to one row per key."""
        if self.last_batch() is None or self.has(batch_id):
            self.upsert(rows, batch_id)
            return
        with held(rows) as new_df:
            self.upsert(
                combine(
                    new_df.unionByName(self.read(matching=new_df.select(*self._keys)))
                ),
                batch_id,
            )

    def changed_by(self, batch_id: int) -> DataFrame:
        """Return the rows inserted or updated by the batch."""
        return (
            self._changes.read([batch_id])
            .filter(~F.col(_TOMBSTONE))
            .drop(_BATCH, _TOMBSTONE, _BUCKET)
        )

    def _bucket(self) -> Column:
        return F.pmod(F.hash(F.col(self._keys[0]).cast("string")), F.lit(_NUM_BUCKETS))

    def _difference(self, old_df: DataFrame, new_df: DataFrame) -> DataFrame:
        row_struct = F.struct(*new_df.columns)
        return (
            new_df.select(*self._keys, row_struct.alias("new"))
            .join(
                old_df.select(*self._keys, row_struct.alias("old")), self._keys, "full"
            )
            .filter("new IS DISTINCT FROM old")
            .select(
                F.inline(F.array(F.coalesce("new", "old"))),
                F.col("new").isNull().alias(_TOMBSTONE),
            )
        )

    def _versions(self) -> DataFrame:
        snapshot_ids, change_batch_ids = self._parts()
        changes_df = self._changes.read(change_batch_ids)
        return (
            changes_df.union(self._snapshots.read(snapshot_ids))
            if snapshot_ids
            else changes_df
        )

    def _parts(self) -> tuple[list[int], list[int]]:
        """Return the latest snapshot ID, as a list of at most one element, and the IDs of all later batches."""
        snapshot_ids = self._snapshots.batches()[-1:]
        return snapshot_ids, [
            batch_id
            for batch_id in self._changes.batches()
            if not snapshot_ids or batch_id > snapshot_ids[0]
        ]


def _build_range_predicate(column: Column, values: list[int]) -> Column:
    """Build a predicate that covers the sorted ``values`` with a few ranges, excluding the widest gaps.

    Parquet can skip pages for each range, whereas a long IN list is only pushed down as its min and max.
    """
    gaps = sorted(
        (gap for gap in pairwise(values) if gap[1] - gap[0] > 1),
        key=lambda gap: gap[0] - gap[1],
    )
    bounds = [
        *values[:1],
        *chain(*sorted(gaps[: _MAX_BUCKET_RANGES - 1])),
        *values[-1:],
    ]
    return any_of([column.between(low, high) for low, high in batched(bounds, 2)])
