"""File utilities for any Hadoop-compatible file system accessible to the cluster."""

from __future__ import annotations

import re
import uuid
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession


class Location:
    """A file or directory, accessed using the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = str(path).rstrip("/")

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.path}/{name}")

    @cached_property
    def _path(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _files(self):
        return self._path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def uri(self) -> str:
        """Return the fully qualified URI, for libraries with a different default file system."""
        return self._files.makeQualified(self._path).toUri().toASCIIString()

    def exists(self) -> bool:
        """Return whether the path exists."""
        return self._files.exists(self._path)

    def size(self) -> int:
        """Return the size in bytes of the file, or of all files under the directory."""
        return self._files.getContentSummary(self._path).getLength()

    def make_folder(self) -> None:
        """Create the directory if it does not exist."""
        self._files.mkdirs(self._path)

    def names(self) -> list[str]:
        """List entry names in sorted order, excluding those that Spark treats as hidden."""
        if not self.exists():
            return []
        names = (
            status.getPath().getName() for status in self._files.listStatus(self._path)
        )
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def pending(self) -> Location:
        """Return a unique staging path in this directory, hidden from readers."""
        return self / f"_pending-{uuid.uuid4().hex}"

    def rename(self, target: Location) -> None:
        """Move this file or directory to ``target``, which must not exist."""
        if target.exists() or not self._files.rename(self._path, target._path):
            raise OSError(f"could not move {self.path} to {target.path}")

    def read_text(self) -> str:
        """Read a small text file into memory."""
        stream = self._files.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def add_text_file(self, name: str, text: str) -> CreatedPaths:
        """Atomically write a new text file to this directory."""
        staging_file = self.pending()
        stream = self._files.create(staging_file._path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        staging_file.rename(self / name)
        return CreatedPaths(self.spark, (self / name).path)

    def add_table(self, name: str, df: DataFrame) -> CreatedPaths:
        """Atomically write a new Parquet table to this directory."""
        staging_dir = self.pending()
        df.write.parquet(staging_dir.path)
        staging_dir.rename(self / name)
        return CreatedPaths(self.spark, (self / name).path)

    def write_table(self, name: str, df: DataFrame, *partition_by: str) -> CreatedPaths:
        """Write a new Parquet table to this directory without staging.

        The write is not atomic, so ``name`` must not yet be known to readers.
        """
        df.write.partitionBy(*partition_by).parquet(
            (self / name).path, mode="errorifexists"
        )
        return CreatedPaths(self.spark, (self / name).path)

    def watchable_path(self) -> str:
        """Return the path in a form that a streaming file source accepts.

        File streams only accept directories and globs, so a single file's path is converted to a
        glob that matches only that file.
        """
        if not self._files.isFile(self._path):
            return self.path
        return re.sub(r"([*?\[\]{}\\])", r"\\\1", self.path[:-1]) + f"[{self.path[-1]}]"


class CreatedPaths(Location):
    """A path created by this run, including its contents. Only these paths are ever deleted."""

    def __truediv__(self, name: str) -> CreatedPaths:
        return CreatedPaths(self.spark, f"{self.path}/{name}")

    def remove(self) -> None:
        """Recursively delete the file or directory if it exists."""
        self._files.delete(self._path, True)

    def date_by_name(self) -> None:
        """Set the entries' modification times so that a file stream reads them in name order."""
        for mtime_s, name in enumerate(self.names(), 1):
            entry_path = (self / name)._path
            self._files.setTimes(entry_path, mtime_s * 1000, -1)
            if (
                self._files.getFileStatus(entry_path).getModificationTime()
                != mtime_s * 1000
            ):
                raise OSError(
                    f"the file system of {self.path} cannot set modification times"
                )
