"""Binary file writes and range reads from within tasks, for formats that have no Spark data source.

Files are opened through PyArrow, which needs its own access to the file system and its own credentials.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import quote, unquote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from wakeline.location import Location


def resolve_uri(uri: str) -> tuple[FileSystem, str]:
    """Resolve a URI as reported by Spark (not percent-encoded) to a PyArrow file system and path."""
    if uri.startswith("/"):
        return FileSystem.from_uri(uri)
    return FileSystem.from_uri(quote(re.sub("^s3a:", "s3:", uri), safe="/:@"))


def ensure_directory(directory: Location) -> str:
    """Create the directory and return its full URI. Fails fast if PyArrow does not support the file system."""
    directory.make_folder()
    uri = unquote(directory.uri()).rstrip("/")
    resolve_uri(uri)
    return uri


def list_files(spark: SparkSession, pattern: str) -> DataFrame:
    """List the ``path`` and ``length`` of files in a directory or matching a glob, without reading their contents."""
    return spark.read.format("binaryFile").load(pattern).select("path", "length")


def open_file(uri: str) -> pa.NativeFile:
    fs, path = resolve_uri(uri)
    return fs.open_input_file(path)


@contextmanager
def new_file(folder_address: str, suffix: str) -> Iterator[tuple[str, pa.NativeFile]]:
    """Yield the URI and output stream of a new file, which is moved into place only once fully written.

    The file name includes the task attempt ID, so retries never overwrite existing files. Readers use only the URIs
    returned by successful attempts, so they never see orphaned files from attempts that were lost after writing.
    """
    fs, directory = resolve_uri(folder_address)
    task_context = TaskContext.get()
    filename = (
        f"part-{task_context.partitionId():05d}-{task_context.taskAttemptId()}{suffix}"
    )
    with fs.open_output_stream(
        f"{directory}/_{filename}", compression=None, buffer_size=1 << 20
    ) as stream:
        yield f"{folder_address}/{filename}", stream
    fs.move(f"{directory}/_{filename}", f"{directory}/{filename}")
