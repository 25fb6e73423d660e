"""Paths on any file system that Spark can access."""

from __future__ import annotations

import json
import re
import uuid
from functools import cached_property
from typing import Any

from pyspark.sql import SparkSession


class Location:
    """A file or directory, accessed through the session's Hadoop configuration. Never deletes data."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.path}/{name}")

    def __repr__(self) -> str:
        return f"Location({self.path!r})"

    def _class(self, name: str):
        return getattr(self.spark._jvm, name)

    @cached_property
    def _handle(self):
        return self._class("org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _files(self):
        return self._handle.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def uri(self) -> str:
        """Return the fully qualified URI of an existing file or directory, with any mount points resolved."""
        return self._files.resolvePath(self._handle).toUri().toASCIIString()

    def mounted_path(self) -> str | None:
        """Return the local file system path, or None if the URI scheme is not ``file``."""
        uri = self._files.makeQualified(self._handle).toUri()
        return uri.getPath() if uri.getScheme() == "file" else None

    def exists(self) -> bool:
        return self._files.exists(self._handle)

    def is_file(self) -> bool:
        return self._files.isFile(self._handle)

    def size(self) -> int:
        """Return the size in bytes of the file, or of all files under the directory."""
        return self._files.getContentSummary(self._handle).getLength()

    def names(self) -> list[str]:
        """Return the names of the directory's direct children, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return self._relative(self._files.listStatus(self._handle), 1)

    def subfolders(self, depth: int) -> list[str]:
        """Return the relative paths of the ``name=value`` partition directories ``depth`` levels down."""
        pattern = re.sub(r"[*?\[\]{}\\]", r"\\\g<0>", self.path) + "/*=*" * depth
        return self._relative(
            self._files.globStatus(Location(self.spark, pattern)._handle), depth
        )

    def _relative(self, statuses: Any, depth: int) -> list[str]:
        paths = self._class("org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
        if not len(paths):
            return []
        # A stream's directory holds thousands of batches, so fetch all paths from the JVM as one string: {first,second}.
        listing = self._class("org.apache.commons.lang3.ArrayUtils").toString(paths)
        return sorted(
            f",{listing[1:-1]}".split(f",{paths[0].toString().rsplit('/', depth)[0]}/")[
                1:
            ]
        )

    def make_folder(self) -> None:
        self._files.mkdirs(self._handle)

    def draft(self) -> Location:
        """Return a unique staging path under this directory for incomplete output. Spark's readers ignore it."""
        return self / f"_draft-{uuid.uuid4().hex}"

    def publish_as(self, target: Location) -> None:
        """Commit staged output with a single rename. The target must not exist."""
        if target.exists():
            raise FileExistsError(f"{target.path} was written by another run")
        if not self._files.rename(self._handle, target._handle):
            raise OSError(f"could not rename {self.path} to {target.path}")

    def write_note(self, name: str, value: Any) -> None:
        """Atomically write a small JSON metadata file to this directory. The file must not already exist."""
        staging_file = self.draft()
        stream = self._files.create(staging_file._handle, False)
        try:
            stream.write(json.dumps(value).encode())
        finally:
            stream.close()
        staging_file.publish_as(self / f"_{name}.json")

    def read_note(self, name: str) -> Any:
        """Return the value stored by :meth:`write_note`, or None if the metadata file does not exist."""
        metadata_file = self / f"_{name}.json"
        if not metadata_file.exists():
            return None
        stream = self._files.open(metadata_file._handle)
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()
