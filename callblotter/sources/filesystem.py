"""Hadoop FileSystem operations that Spark's readers and writers do not provide."""

from copy import copy
from typing import Self

from pyspark.sql import SparkSession


class Location:
    """A file or directory path, resolved with the same Hadoop configuration as the session's readers and writers."""

    def __init__(self, spark: SparkSession, path: str):
        self._new_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._path = self._new_path(path)
        self._fs = self._path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def child(self, path: str) -> Self:
        """Return a child location. This is much cheaper than resolving it from the session's configuration."""
        location = copy(self)
        location._path = self._new_path(self._path, path)
        return location

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def is_file(self) -> bool:
        return self._fs.isFile(self._path)

    def is_mounted(self) -> bool:
        """Return whether this path is on a local disk or mounted network share (the `file` scheme)."""
        return self._fs.getUri().getScheme() == "file"

    def total_bytes(self) -> int:
        return self._fs.getContentSummary(self._path).getLength()

    def make_folder(self) -> None:
        self._fs.mkdirs(self._path)

    def find(self, pattern: str) -> list[str]:
        """Return the sorted paths under this directory that match a glob pattern."""
        statuses = self._fs.globStatus(self._new_path(self._path, pattern)) or ()
        return sorted(status.getPath().toString() for status in statuses)

    def write_text(self, text: str) -> None:
        """Write `text` to a new file. Fails if the file already exists."""
        stream = self._fs.create(self._path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def rename(self, target: str) -> None:
        if not self._fs.rename(self._path, self._new_path(target)):
            raise OSError(f"Could not rename {self._path} to {target}.")

    def remove(self) -> None:
        """Delete this directory recursively. Use only on directories the caller created in the current run."""
        self._fs.delete(self._path, True)
