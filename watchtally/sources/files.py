"""Hadoop file system operations that Spark has no API for."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


class Folder:
    """A directory on any Hadoop file system, identified by URI. All paths are relative to it."""

    def __init__(self, spark: SparkSession, uri: str):
        self._jvm = spark._jvm
        self._path_class = self._jvm.org.apache.hadoop.fs.Path
        self._fs = self._path_class(uri).getFileSystem(spark._jsc.hadoopConfiguration())
        self.uri = self._fs.makeQualified(self._path_class(uri)).toString()

    def path(self, relative_path: str) -> str:
        """Return the fully qualified URI of a relative path."""
        return f"{self.uri}/{relative_path}"

    def exists(self, relative_path: str) -> bool:
        """Return whether a file or directory exists at the path."""
        return self._fs.exists(self._hadoop(relative_path))

    def matching(self, pattern: str) -> list[str]:
        """Return the sorted relative paths that match a glob pattern."""
        depth = pattern.count("/") + 1
        uris = (status.getPath().toString() for status in self._matches(pattern))
        return ["/".join(uri.split("/")[-depth:]) for uri in uris]

    def last_name(self, pattern: str) -> str | None:
        """Return the name of the last glob match without fetching the others from the JVM."""
        matches = self._matches(pattern)
        return matches[len(matches) - 1].getPath().getName() if matches else None

    def size(self, relative_path: str) -> int:
        """Return the total size in bytes of all files at or below the path."""
        return self._fs.getContentSummary(self._hadoop(relative_path)).getLength()

    def read_text(self, relative_path: str) -> str:
        """Read a small UTF-8 file."""
        stream = self._fs.open(self._hadoop(relative_path))
        try:
            return self._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
        finally:
            stream.close()

    def write_text(self, relative_path: str, text: str) -> None:
        """Write a small UTF-8 file, failing if it already exists."""
        self.write_bytes(relative_path, text.encode())

    def write_bytes(self, relative_path: str, data: bytes) -> None:
        """Write a small binary file, failing if it already exists."""
        stream = self._fs.create(self._hadoop(relative_path), False)
        try:
            stream.write(data)
        finally:
            stream.close()

    def make(self, relative_path: str) -> None:
        """Create a subdirectory if it does not exist."""
        self._fs.mkdirs(self._hadoop(relative_path))

    @contextmanager
    def temporary(self, prefix: str) -> Iterator[str]:
        """Yield the URI of a new, randomly named subdirectory and delete it on exit."""
        temp_dir = f"{prefix}-{uuid.uuid4().hex}"
        self.make(temp_dir)
        try:
            yield self.path(temp_dir)
        finally:
            self._fs.delete(self._hadoop(temp_dir), True)

    def move(self, source: str, target: str) -> None:
        """Rename a subdirectory atomically.

        Raises ``FileExistsError`` if the target exists, including when a concurrent rename wins.
        """
        if self.exists(target):
            raise FileExistsError(self.path(target))
        try:
            moved = self._fs.rename(self._hadoop(source), self._hadoop(target))
        except Py4JJavaError:
            if not self.exists(target):
                raise
            moved = False
        # If the target was created concurrently, Hadoop moves the source *into* it.
        if moved and not self.exists(f"{target}/{source.rsplit('/', 1)[-1]}"):
            return
        if self.exists(target):
            raise FileExistsError(self.path(target))
        raise OSError(f"could not move {self.path(source)} to {self.path(target)}")

    def _matches(self, pattern: str):
        escaped_uri = "".join(
            "\\" + char if char in "*?[]{}" else char for char in self.uri
        )
        return self._fs.globStatus(self._path_class(f"{escaped_uri}/{pattern}")) or []

    def _hadoop(self, relative_path: str):
        return self._path_class(self.path(relative_path))
