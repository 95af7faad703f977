"""Raw log file sources, backed by either a table of binary content or a directory tree."""

import re
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from datetime import UTC
from functools import reduce
from itertools import batched, chain
from os.path import abspath
from typing import NamedTuple, Protocol

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from faultscope.functions.lines import detect_encoding, decode_lines
from faultscope.operators.joins import broadcast_if_small, approx_semi_join
from faultscope.operators.log_files import (
    split_files_into_lines,
    split_chunks_into_lines,
)
from faultscope.session import get_shuffle_partitions
from faultscope.sinks.folders import LARGE_ROW_OPTIONS, materialize

_ENTRY_SCHEMA = pa.schema(
    {
        "file_path": pa.string(),
        "is_folder": pa.bool_(),
        "modified_at": pa.timestamp("us"),
        "size_bytes": pa.int64(),
    }
)
_ENTRIES_PER_BATCH = 10_000
_LINE_END = re.compile(rb"\r\n|\r|\n")
_SEARCH_BYTES = 8192


class ReadResult(NamedTuple):
    """The result of reading log files. Each file contributes either all of its lines or none.

    ``lines`` has the columns ``file_path``, ``pos``, ``line`` and ``encoding``. ``unreadable`` has ``file_path`` and
    ``modified_at``.
    """

    lines: DataFrame
    unreadable: DataFrame


class LogStore(Protocol):
    """Interface for listing and reading raw log files.

    Listings include ``file_path``, ``modified_at`` and ``size_bytes`` (null for files known to be unreadable).
    """

    def files(self, folders: DataFrame | None = None) -> DataFrame:
        """List all files or, if ``folders`` is given, at least those under its paths, recursively."""

    def named(self, paths: DataFrame) -> DataFrame:
        """List at least the files in ``paths``, a single-column DataFrame."""

    def probed(self, listing: DataFrame) -> DataFrame:
        """Return the listing with ``size_bytes`` set to null for files that can't be opened."""

    def read(self, listing: DataFrame) -> ReadResult:
        """Read the files in a listing, which may have been filtered."""


@dataclass(frozen=True)
class LogTable:
    """A log store backed by a table with a ``content`` column, which is null for unreadable files.

    Files are filtered during the scan to avoid shuffling their content.
    """

    table: DataFrame

    def files(self, folders: DataFrame | None = None) -> DataFrame:
        """Return the full table with ``size_bytes`` added."""
        return self.table.withColumn("size_bytes", F.length("content").cast("long"))

    def named(self, paths: DataFrame) -> DataFrame:
        """List the files in ``paths``, with occasional false positives."""
        return approx_semi_join(self.files(), "file_path", paths)

    def probed(self, listing: DataFrame) -> DataFrame:
        """Return the listing unchanged."""
        return listing

    def read(self, listing: DataFrame) -> ReadResult:
        """Split each file's content into lines."""
        return ReadResult(
            split_files_into_lines(listing),
            listing.where("content IS NULL").select("file_path", "modified_at"),
        )


@dataclass(frozen=True)
class LogTree:
    """A log store rooted at ``location``, a mounted share or object store URI accessible to all executors.

    ``shown_as`` is the root's display prefix in links and workspace lists, such as ``S:``. Spark's file
    sources skip names starting with ``_`` or ``.`` and keep the full listing on the driver, so the tree
    is listed and read in tasks instead. Large files are read in chunks of about ``piece_bytes``.
    """

    spark: SparkSession
    location: str
    shown_as: str | None = None
    piece_bytes: int = 32 * 2**20

    def files(self, folders: DataFrame | None = None) -> DataFrame:
        """List files using a breadth-first traversal.

        Missing folders are skipped. Any other listing error fails the job to avoid silently missing files.
        """
        frontier = (
            self.spark.range(1).select(F.lit(self._prefix))
            if folders is None
            else folders
        )
        listings = []
        while not listings or not frontier.isEmpty():
            entries = self._look_up(frontier, _list_folder_entries)
            listings.append(entries.where("NOT is_folder").drop("is_folder"))
            frontier = entries.where("is_folder").select("file_path")
        return reduce(DataFrame.union, listings).dropDuplicates(["file_path"])

    def named(self, paths: DataFrame) -> DataFrame:
        """List exactly the files in ``paths``, ignoring paths outside the root."""
        return self._look_up(paths, _stat_path).where("NOT is_folder").drop("is_folder")

    def probed(self, listing: DataFrame) -> DataFrame:
        """Check that each file can be opened, without loading its content."""
        probed_df = self._with_content(listing.withColumn("start", F.col("size_bytes")))
        return probed_df.withColumn(
            "size_bytes", F.expr("IF(content IS NULL, NULL, size_bytes)")
        ).select(*listing.columns)

    def read(self, listing: DataFrame) -> ReadResult:
        """Read each file once, up to its listed size, and materialize the chunks in shared storage.

        A file is unreadable if any chunk fails to read or if it has been truncated since it was listed.
        """
        files = listing.select("file_path", "modified_at", "size_bytes").distinct()
        chunk_offsets = F.sequence(
            F.lit(0),
            F.greatest(F.col("size_bytes") - 1, F.lit(0)),
            F.lit(self.piece_bytes),
        )
        content = F.col("content")
        file_window = Window.partitionBy("file_path")
        line_count = F.coalesce(
            F.array_size(decode_lines(content, detect_encoding(content))), F.lit(0)
        )
        chunks = files.withColumns(
            {"is_split": F.size(chunk_offsets) > 1, "start": F.explode(chunk_offsets)}
        )
        metadata_columns = {
            "encoding": detect_encoding(content),
            "lines": F.when(F.col("is_split"), line_count),
        }
        chunks = self._with_content(chunks).withColumns(
            {"is_read": content.isNotNull(), **metadata_columns}
        )
        chunks = materialize(chunks, **LARGE_ROW_OPTIONS)

        # If any chunk isn't UTF-8, the whole file uses Latin-1. min() works because "latin-1" sorts before "utf-8".
        chunk_metadata = chunks.where("is_split").select(
            "file_path",
            "start",
            F.bool_and("is_read").over(file_window).alias("is_whole"),
            F.min("encoding").over(file_window).alias("encoding"),
            (F.sum("lines").over(file_window.orderBy("start")) - F.col("lines")).alias(
                "lines_before"
            ),
        )
        enriched_chunks = chunks.drop("encoding").join(
            broadcast_if_small(chunk_metadata.where("is_whole")), ["file_path", "start"]
        )
        return ReadResult(
            split_chunks_into_lines(chunks.where("NOT is_split"), F.lit(0)).union(
                split_chunks_into_lines(enriched_chunks, F.col("lines_before"))
            ),
            chunks.where("NOT is_read").select("file_path", "modified_at").distinct(),
        )

    @property
    def _prefix(self) -> str:
        return str(self.location if self.shown_as is None else self.shown_as).rstrip(
            "/"
        )

    def _open(self) -> tuple[fs.FileSystem, str]:
        location = str(self.location)
        file_system, root = fs.FileSystem.from_uri(
            location if "://" in location else abspath(location)
        )
        return file_system, root.rstrip("/")

    def _spread(self, df: DataFrame) -> DataFrame:
        # These rows are small but expensive to process, so Spark must not coalesce their partitions.
        return df.repartition(get_shuffle_partitions(self.spark), *df.columns)

    def _look_up(
        self,
        paths: DataFrame,
        get_entries: Callable[[fs.FileSystem, str, str], Iterable[tuple]],
    ) -> DataFrame:
        """Return the listing entries for ``paths``, ignoring paths outside the root."""
        (file_system, root), prefix = self._open(), self._prefix

        def list_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            display_paths = chain.from_iterable(
                batch[0].to_pylist() for batch in batches
            )
            entries_per_path = (
                get_entries(file_system, root + path.removeprefix(prefix), path)
                for path in display_paths
            )
            for entries in batched(
                chain.from_iterable(entries_per_path), _ENTRIES_PER_BATCH
            ):
                yield pa.RecordBatch.from_pylist(
                    [dict(zip(_ENTRY_SCHEMA.names, entry)) for entry in entries],
                    _ENTRY_SCHEMA,
                )

        path_with_slash = F.concat("path", F.lit("/"))
        valid_paths = (
            paths.toDF("path")
            .where(
                path_with_slash.startswith(f"{prefix}/")
                & ~path_with_slash.contains("/../")
            )
            .distinct()
        )
        schema = from_arrow_schema(_ENTRY_SCHEMA, prefer_timestamp_ntz=True)
        return materialize(self._spread(valid_paths).mapInArrow(list_entries, schema))

    def _with_content(self, chunks: DataFrame) -> DataFrame:
        """Add ``content``: the bytes of the complete lines that start in each chunk, or null if the read fails."""
        (file_system, root), prefix, chunk_bytes = (
            self._open(),
            self._prefix,
            self.piece_bytes,
        )

        def find_next_line_start(file: pa.NativeFile, offset: int, size: int) -> int:
            if offset == 0:
                return 0
            for start in range(offset - 1, size, _SEARCH_BYTES):
                # Read one extra byte in case a CRLF spans the buffer boundary.
                line_end = _LINE_END.search(file.read_at(_SEARCH_BYTES + 1, start))
                if line_end and line_end.start() < _SEARCH_BYTES:
                    return min(start + line_end.end(), size)
            return size

        def read_chunk(path: str, start: int, size: int | None) -> bytes | None:
            try:
                with file_system.open_input_file(
                    root + path.removeprefix(prefix)
                ) as file:
                    if size is None or file.size() < size:
                        return None
                    aligned_start, aligned_end = (
                        find_next_line_start(file, offset, size)
                        for offset in (start, start + chunk_bytes)
                    )
                    return file.read_at(aligned_end - aligned_start, aligned_start)
            except (OSError, pa.ArrowInvalid):
                return None

        def read_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for index, chunk in enumerate(batch.to_pylist()):
                    content = read_chunk(
                        chunk["file_path"], chunk["start"], chunk["size_bytes"]
                    )
                    yield batch.slice(index, 1).append_column(
                        "content", pa.array([content], pa.binary())
                    )

        schema = chunks.withColumn("content", F.lit(None).cast("binary")).schema
        return self._spread(chunks).mapInArrow(read_chunks, schema)


def _to_listing_rows(entry: fs.FileInfo, shown: str) -> list[tuple]:
    """Return one listing row for a file or folder, and no rows for other entry types."""
    if entry.is_file:
        return [
            (shown, False, entry.mtime.astimezone(UTC).replace(tzinfo=None), entry.size)
        ]
    return [(shown, True)] if entry.type == fs.FileType.Directory else []


def _list_folder_entries(
    file_system: fs.FileSystem, folder: str, shown: str
) -> Iterator[tuple]:
    """Yield a folder's entries. Those with non-UTF-8 names can't be opened and are treated as unreadable files."""
    try:
        entries = file_system.get_file_info(fs.FileSelector(folder))
    except (FileNotFoundError, NotADirectoryError):
        return
    for entry in entries:
        try:
            yield from _to_listing_rows(entry, f"{shown}/{entry.base_name}")
        except UnicodeDecodeError as error:
            yield f"{shown}/{error.object.decode('latin-1')}", False


def _stat_path(file_system: fs.FileSystem, path: str, shown: str) -> list[tuple]:
    """Return the listing rows for ``path``, treating it as an unreadable file if the stat call fails."""
    try:
        return _to_listing_rows(file_system.get_file_info(path), shown)
    except (OSError, pa.ArrowInvalid):
        return [(shown, False)]
