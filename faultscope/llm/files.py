"""Binary file I/O on shared storage for Spark tasks."""

import io
import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import SparkSession

from faultscope.sinks.folders import list_child_names, qualify_path

_BUFFER_BYTES = 1 << 22


def resolve_output_folder(spark: SparkSession, folder: str) -> str:
    """Return the fully qualified path of ``folder`` for tasks to write to. Raise if the folder is not empty."""
    if list_child_names(spark, folder):
        raise FileExistsError(f"{folder} is not empty")
    return qualify_path(spark, folder)


def open_file(path: str) -> pa.NativeFile:
    """Open a file for random-access reads."""
    filesystem, fs_path = _resolve_filesystem(path)
    return filesystem.open_input_file(fs_path)


def open_buffered(path: str) -> BinaryIO:
    """Open a file with buffering, so small nearby reads don't each trigger an object store request."""
    return io.BufferedReader(open_file(path), _BUFFER_BYTES)


@contextmanager
def create_file(path: str) -> Iterator[pa.NativeFile]:
    """Write to a temporary file and move it to ``path`` on success, so partial output is never visible.

    A failed attempt leaves a hidden temporary file that readers ignore, and a retry writes to a new one.
    """
    filesystem, fs_path = _resolve_filesystem(path)
    folder, _, name = fs_path.rpartition("/")
    temp_path = f"{folder}/.{name}.{uuid.uuid4().hex}"
    filesystem.create_dir(folder)
    with filesystem.open_output_stream(
        temp_path, compression=None, buffer_size=_BUFFER_BYTES
    ) as stream:
        yield stream
    filesystem.move(temp_path, fs_path)


def _resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    if path.startswith(("/", "file:")):
        return fs.LocalFileSystem(), re.sub("^file:(//)?", "", path)
    return fs.FileSystem.from_uri(quote(re.sub("^s3a:", "s3:", path), safe="/:@"))
