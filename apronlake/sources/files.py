"""File system utilities for any Hadoop-compatible storage that Spark can access."""

from collections.abc import Sequence
from copy import copy

from pyspark.sql import SparkSession


class Location:
    """A file or directory at a Hadoop-compatible path or URI. Use ``/`` to build child paths."""

    def __init__(self, spark: SparkSession, path: str):
        # Use the fully qualified class name to avoid a classpath lookup for each package segment.
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())
        self.path = path.rstrip("/")

    def __truediv__(self, name: str) -> "Location":
        child = copy(self)
        child._path, child.path = self._path.suffix(f"/{name}"), f"{self.path}/{name}"
        return child

    def uri(self) -> str:
        """Return the qualified URI, independent of working directory and default file system."""
        return self._files.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def modified(self) -> float:
        """Return the modification time in seconds since the epoch."""
        return self._files.getFileStatus(self._path).getModificationTime() / 1000

    def names(self, pattern: str) -> list[str]:
        """Return sorted entry names matching a glob, or an empty list if the folder is missing."""
        return [status.getPath().getName() for status in self._sorted_matches(pattern)]

    def last_name(self, pattern: str) -> str | None:
        """Return the last entry of ``names``, or None, without making JVM calls for each match."""
        statuses = self._sorted_matches(pattern)
        return statuses[-1].getPath().getName() if statuses else None

    def _sorted_matches(self, pattern: str) -> Sequence:
        return self._files.globStatus((self / pattern)._path) or []

    def make_folder(self) -> None:
        self._files.mkdirs(self._path)

    def read_text(self) -> str:
        stream = self._files.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, text: str) -> None:
        """Write ``text`` to a new file, failing if the file already exists."""
        stream = self._files.create(self._path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def move_to(self, target: "Location") -> None:
        """Rename this path to ``target``, which must not exist."""
        if target.exists():
            raise FileExistsError(target.path)
        if not self._files.rename(self._path, target._path):
            raise OSError(f"could not move {self.path} to {target.path}")

    def remove(self) -> None:
        """Delete recursively. Use only on paths that the caller created in this process."""
        self._files.delete(self._path, True)

    def remove_on_exit(self) -> None:
        """Like ``remove``, but deferred until the application exits."""
        self._files.deleteOnExit(self._path)
