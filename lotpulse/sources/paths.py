"""Hadoop file system operations that Spark's readers and writers don't expose."""

from __future__ import annotations

from contextlib import closing

from pyspark.sql import SparkSession


class StorePath:
    """A file or directory path on any file system configured for Spark."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark, self._text = spark, path
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
        self._system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __str__(self) -> str:
        return self._text

    def __truediv__(self, name: str) -> StorePath:
        return StorePath(self._spark, f"{self._text}/{name}")

    def exists(self) -> bool:
        """Return whether the path exists."""
        return self._system.exists(self._path)

    def names(self) -> set[str]:
        """Return the directory's entry names, or an empty set if it does not exist."""
        entries = self._system.listStatus(self._path) if self.exists() else []
        return {entry.getPath().getName() for entry in entries}

    def text(self) -> str:
        """Read the whole file as UTF-8 text. Intended for small files."""
        with closing(self._system.open(self._path)) as stream:
            return bytes(stream.readAllBytes()).decode()

    def make_folder(self) -> None:
        """Create this directory and its parents if they do not exist."""
        self._system.mkdirs(self._path)

    def rename(self, target: StorePath) -> None:
        """Rename this file or directory to `target`, which must not exist."""
        if target.exists() or not self._system.rename(self._path, target._path):
            raise OSError(f"Could not rename {self} to {target}")


class ScratchDirectory(StorePath):
    """A temporary directory created on construction. Only this path type supports deletion."""

    def __init__(self, parent: StorePath, name: str) -> None:
        super().__init__(parent._spark, f"{parent}/{name}")
        if self.exists():
            raise FileExistsError(str(self))
        self.make_folder()

    def remove(self) -> None:
        """Delete the directory recursively."""
        self._system.delete(self._path, True)

    def remove_at_exit(self) -> None:
        """Mark the directory for deletion when the application exits."""
        self._system.deleteOnExit(self._path)
