"""Hadoop file system operations that Spark's readers and writers do not provide."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


class HadoopPath:
    """A file or directory, resolved with the session's Hadoop configuration and credentials."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
        self._fs = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def qualified(self) -> str:
        """Return the fully qualified path, including the scheme, as Spark reports it."""
        return self._fs.makeQualified(self._path).toString()

    def url(self) -> str:
        """Return the fully qualified, percent-encoded URL, for readers other than Spark."""
        return self._fs.makeQualified(self._path).toUri().toASCIIString()

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def size(self) -> int:
        """Return the total size in bytes of all files at or below the path."""
        return self._fs.getContentSummary(self._path).getLength()

    def matches(self) -> list[str]:
        """Expand this path as a glob pattern and return the matches, sorted by name."""
        return [
            match.getPath().toString()
            for match in self._fs.globStatus(self._path) or []
        ]

    def read_text(self) -> str:
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        """Create the file atomically by writing a temporary file and renaming it."""
        temp_path = self._path.suffix(f".{uuid.uuid4().hex}.draft")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        if not self._fs.rename(temp_path, self._path):
            raise OSError(f"could not create {self._path.toString()}")

    def move_folder(self, target: str) -> None:
        """Move this directory to `target`, creating it empty first if it does not exist."""
        target_path = HadoopPath(self._spark, target)._path
        self._fs.mkdirs(self._path)
        self._fs.mkdirs(target_path.getParent())
        if self._fs.exists(target_path) or not self._fs.rename(self._path, target_path):
            raise OSError(f"could not create {target}")

    def remove_at_exit(self) -> None:
        """Register a temporary directory created by this application for deletion on exit."""
        self._fs.deleteOnExit(self._path)

    def remove_early(self) -> None:
        """Delete the path now if it was registered with `remove_at_exit`; otherwise do nothing."""
        if self._fs.cancelDeleteOnExit(self._path):
            self._fs.delete(self._path, True)
