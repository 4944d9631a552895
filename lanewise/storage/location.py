"""Paths on any file system available to the Spark session: local, HDFS or an object store."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Location:
    """A file or directory path. Use it for listings and small metadata files only; read and write data with Spark."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.path.rstrip('/')}/{name}")

    @property
    def name(self) -> str:
        """The final path component."""
        return self.path.rstrip("/").rpartition("/")[2]

    def fresh(self, prefix: str) -> Location:
        """Return a unique child path with the given prefix."""
        return self / f"{prefix}-{uuid.uuid4().hex}"

    def exists(self) -> bool:
        """Return whether this path exists."""
        return self._file_system.exists(self._hadoop_path)

    def names(self, pattern: str = "*") -> list[str]:
        """Return the sorted names of the children that match a glob pattern."""
        return [status.getPath().getName() for status in self._matches(pattern)]

    def matching(self, pattern: str) -> Iterator[Location]:
        """Iterate over the files and directories that match a glob pattern relative to this path."""
        return (
            Location(self.spark, status.getPath().toString())
            for status in self._matches(pattern)
        )

    def last_name(self, pattern: str = "*") -> str | None:
        """Return the last entry of :meth:`names` without fetching the others from the JVM."""
        matches = self._matches(pattern)
        return matches[len(matches) - 1].getPath().getName() if matches else None

    def read_text(self) -> str:
        """Read a small file as text."""
        stream = self._file_system.open(self._hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def add_file(self, name: str, text: str) -> None:
        """Atomically create a small file in this directory, failing if it already exists."""
        temp_file = self.fresh(".draft")
        stream = self._file_system.create(temp_file._hadoop_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        temp_file.move_to(self / name)

    def move_to(self, target: Location) -> None:
        """Move this file or directory to ``target``, which must not already exist."""
        self._file_system.mkdirs(target._hadoop_path.getParent())
        if target.exists() or not self._file_system.rename(
            self._hadoop_path, target._hadoop_path
        ):
            raise FileExistsError(target.path)

    @contextmanager
    def draft(self) -> Iterator[Location]:
        """Yield a temporary subdirectory that Spark readers ignore, and delete it on exit."""
        temp_dir = self.fresh("_draft")
        self._file_system.mkdirs(temp_dir._hadoop_path)
        try:
            yield temp_dir
        finally:
            self._file_system.delete(temp_dir._hadoop_path, True)

    def _matches(self, pattern: str):
        return self._file_system.globStatus((self / pattern)._hadoop_path) or []

    @cached_property
    def _hadoop_path(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _file_system(self):
        return self._hadoop_path.getFileSystem(self.spark._jsc.hadoopConfiguration())
