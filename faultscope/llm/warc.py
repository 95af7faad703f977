"""Read and write WARC 1.1 web archives, with each record compressed as a separate gzip member."""

import base64
import gzip
import hashlib
import io
import re
import string
import uuid
import zlib
from collections.abc import Iterator
from itertools import chain
from typing import BinaryIO, NamedTuple
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faultscope.llm.files import create_file, resolve_output_folder
from faultscope.sinks.folders import list_child_names, materialize, qualify_path

_GZIP_MAGIC = b"\x1f\x8b\x08"
_BLANK_LINE = b"\r\n\r\n"
_READ_BYTES = 1 << 13
_MAX_HEADER_BYTES = 1 << 24


class Span(NamedTuple):
    """Byte range of one record or, if ``headers`` is ``None``, of corrupt data up to the next valid record."""

    offset: int
    length: int
    headers: dict[str, str] | None


def write_warc(pages: DataFrame, folder: str, *, crawled_at: str) -> DataFrame:
    """Write ``page_id``, ``url`` and ``html`` to a new folder, one archive per partition; return a row per ``file``.

    ``crawled_at`` is a timestamp such as ``2025-01-31T12:00:00Z``. Every row, including duplicates, becomes a resource
    record with no size limit. A null ``html`` becomes an empty block, and a null or empty ``url`` becomes
    ``about:blank``. Record ids are derived from all three values, even when null. Other columns are ignored, and
    empty input produces no files.
    """
    folder = resolve_output_folder(pages.sparkSession, folder)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = chain.from_iterable(batch.to_pylist() for batch in batches)
        first_row = next(rows, None)
        if first_row is None:
            return
        file_name = f"pages-{TaskContext.get().partitionId():08d}.warc.gz"
        with create_file(f"{folder}/{file_name}") as stream:
            for n_records, row in enumerate(chain([first_row], rows), 1):
                stream.write(
                    gzip.compress(
                        _serialize_record(**row, crawled_at=crawled_at),
                        compresslevel=4,
                        mtime=0,
                    )
                )
        yield pa.record_batch({"file": [file_name], "n_records": [n_records]})

    binary_pages = pages.select(
        "page_id", F.col("url").cast("binary"), F.col("html").cast("binary")
    )
    return materialize(
        binary_pages.mapInArrow(write_partition, "file string, n_records long")
    )


def list_archives(spark: SparkSession, folder: str) -> DataFrame:
    """List non-empty ``*.warc.gz`` files recursively, with each ``file`` path relative to ``folder``."""
    if not list_child_names(spark, folder):
        return spark.range(0).select(F.lit("").alias("file"))
    files = (
        spark.read.format("binaryFile")
        .options(recursiveFileLookup=True, pathGlobFilter="*.warc.gz")
        .load(folder)
    )
    return files.select(
        F.substr("path", F.length(F.lit(qualify_path(spark, folder))) + 2).alias("file")
    )


def scan_spans(file: BinaryIO) -> Iterator[Span]:
    """Yield spans covering the whole file, resuming at the next valid record after corrupt data."""
    offset = position = 0
    file_size = file.seek(0, io.SEEK_END)
    while position < file_size:
        record = _read_record(file, position, file_size)
        if not record:
            position = _find_next_gzip_member(file, position + 1, file_size)
            continue
        if position > offset:
            yield Span(offset, position - offset, None)
        yield record
        offset = position = position + record.length
    if file_size > offset:
        yield Span(offset, file_size - offset, None)


def read_range(file: BinaryIO, offset: int, length: int) -> Iterator[bytes]:
    """Yield a byte range of a file in small chunks."""
    for start in range(offset, offset + length, _READ_BYTES):
        file.seek(start)
        yield file.read(min(_READ_BYTES, offset + length - start))


def _serialize_record(
    page_id: int | None, url: bytes | None, html: bytes | None, crawled_at: str
) -> bytes:
    block = html or b""
    target_uri = quote(url or b"about:blank", safe=string.punctuation)
    digest = base64.b32encode(hashlib.sha1(block).digest()).decode()
    headers = {
        "WARC-Type": "resource",
        "WARC-Record-ID": f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{target_uri} {page_id} {digest}').urn}>",
        "WARC-Date": crawled_at,
        "WARC-Target-URI": target_uri,
        "WARC-Block-Digest": f"sha1:{digest}",
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(block),
    }
    header_text = "\r\n".join(
        ["WARC/1.1", *(f"{name}: {value}" for name, value in headers.items())]
    )
    return header_text.encode() + _BLANK_LINE + block + _BLANK_LINE


def _read_record(file: BinaryIO, offset: int, file_size: int) -> Span | None:
    """Return the record span at ``offset`` if its checksum and length are valid. The content block is streamed."""
    decompressor = zlib.decompressobj(16 + zlib.MAX_WBITS)
    raw_header = b""
    bytes_read = 0
    uncompressed_size = 0
    try:
        for chunk in read_range(file, offset, file_size - offset):
            data = decompressor.decompress(chunk)
            if _BLANK_LINE not in raw_header and len(raw_header) < _MAX_HEADER_BYTES:
                raw_header += data
            bytes_read, uncompressed_size = bytes_read + len(
                chunk
            ), uncompressed_size + len(data)
            if decompressor.eof:
                break
    except zlib.error:
        return None
    raw_header = raw_header.partition(_BLANK_LINE)[0]
    fields = re.findall(
        r"\r\n([^:\r]+):[ \t]*([^\r]*)", raw_header.decode(errors="replace")
    )
    headers = {name.lower(): value for name, value in fields}
    is_complete = decompressor.eof and headers.get("content-length") == str(
        uncompressed_size - len(raw_header) - 2 * len(_BLANK_LINE)
    )
    return (
        Span(offset, bytes_read - len(decompressor.unused_data), headers)
        if is_complete and raw_header.startswith(b"WARC/")
        else None
    )


def _find_next_gzip_member(file: BinaryIO, offset: int, file_size: int) -> int:
    """Return the position of the next gzip magic bytes at or after ``offset``, or ``file_size`` if there are none."""
    for start in range(offset, file_size, _READ_BYTES):
        file.seek(start)
        match_index = file.read(_READ_BYTES + len(_GZIP_MAGIC)).find(_GZIP_MAGIC)
        if match_index >= 0:
            return start + match_index
    return file_size
