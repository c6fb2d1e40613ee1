"""File operations on any file system Spark supports: local disk, HDFS or an object store."""

from __future__ import annotations

import contextlib
import uuid
from collections.abc import Iterator

from pyspark.sql import SparkSession


class FileSystem:
    """A minimal wrapper around the Hadoop file system that contains ``location``."""

    def __init__(self, spark: SparkSession, location: str):
        self._jvm = spark._jvm
        self._path = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        self._fs = self._path(location).getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self, path: str) -> bool:
        return self._fs.exists(self._path(path))

    def size(self, path: str) -> int:
        """Return the total size of a file or directory in bytes."""
        return self._fs.getContentSummary(self._path(path)).getLength()

    def stamp(self, path: str) -> tuple[int, int]:
        """Return the length and modification time of a file or directory entry (not recursive)."""
        status = self._fs.getFileStatus(self._path(path))
        return status.getLen(), status.getModificationTime()

    def absolute(self, path: str) -> str:
        """Return the absolute path, without scheme and host."""
        return self._fs.makeQualified(self._path(path)).toUri().getPath()

    def qualified(self, path: str) -> str:
        """Return the fully qualified path, including scheme and host."""
        return self._fs.makeQualified(self._path(path)).toString()

    def matches(self, pattern: str) -> list[str]:
        """Return the sorted, fully qualified paths that match a glob pattern."""
        statuses = self._fs.globStatus(self._path(pattern)) or ()
        return [status.getPath().toString() for status in statuses]

    def count_matches(self, pattern: str) -> int:
        """Count the paths that match a glob pattern."""
        return len(self._fs.globStatus(self._path(pattern)) or ())

    def last_match(self, pattern: str) -> str | None:
        """Return the last path in sort order that matches a glob pattern, if any."""
        matches = self._fs.globStatus(self._path(pattern))
        return matches[len(matches) - 1].getPath().toString() if matches else None

    def read_text(self, path: str) -> str:
        stream = self._fs.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, path: str, text: str) -> None:
        """Create a new text file atomically."""
        if self.exists(path):
            raise FileExistsError(path)
        temp_path = self._path(f"{path}.{uuid.uuid4().hex}.draft")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if not self._fs.rename(temp_path, self._path(path)):
            raise FileExistsError(path)

    def move(self, source: str, destination: str) -> None:
        """Move a file or directory. The destination must not already exist."""
        target = self._path(destination)
        self._fs.mkdirs(target.getParent())
        if self.exists(destination) or not self._fs.rename(self._path(source), target):
            raise FileExistsError(destination)

    def remove(self, directory: str) -> None:
        """Delete a directory recursively. Use only on one that the caller created in this run."""
        self._fs.delete(self._path(directory), True)
        self._fs.cancelDeleteOnExit(self._path(directory))

    def create_temporary_folder(self, parent: str) -> str:
        """Create a temporary directory under ``parent`` that is deleted on application exit."""
        temp_dir = f"{parent}/temporary-{uuid.uuid4().hex}"
        self._fs.mkdirs(self._path(temp_dir))
        self._fs.deleteOnExit(self._path(temp_dir))
        return temp_dir

    @contextlib.contextmanager
    def working_folder(self, parent: str) -> Iterator[str]:
        """Yield a temporary directory under ``parent`` that is deleted when the context exits."""
        temp_dir = self.create_temporary_folder(parent)
        try:
            yield temp_dir
        finally:
            self.remove(temp_dir)
