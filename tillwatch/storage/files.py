"""File utilities for any Hadoop-compatible file system that Spark reads and writes."""

from __future__ import annotations

import json
import uuid
from typing import Any

from pyspark.sql import SparkSession


class HadoopFileSystem:
    """Wraps the Hadoop FileSystem for `location`."""

    def __init__(self, spark: SparkSession, location: str):
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._system = self._path(location).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def exists(self, path: str) -> bool:
        return self._system.exists(self._path(path))

    def make_folder(self, path: str) -> None:
        self._system.mkdirs(self._path(path))

    def names_in(self, folder: str) -> list[str]:
        """Return the sorted entry names in a directory, excluding the hidden entries that Spark also ignores."""
        if not self.exists(folder):
            return []
        names = (
            status.getPath().getName()
            for status in self._system.listStatus(self._path(folder))
        )
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def data_file_sizes(self, folder: str) -> list[int]:
        """Return the size in bytes of each Parquet file in a directory (non-recursive)."""
        statuses = self._system.listStatus(self._path(folder))
        return [
            status.getLen()
            for status in statuses
            if status.getPath().getName().endswith(".parquet")
        ]

    def bytes_in(self, folder: str) -> int:
        """Return the total size in bytes of a directory (recursive), or 0 if it does not exist."""
        return (
            self._system.getContentSummary(self._path(folder)).getLength()
            if self.exists(folder)
            else 0
        )

    def set_time(self, path: str, modified_ms: int) -> None:
        self._system.setTimes(self._path(path), modified_ms, -1)

    def move(self, source: str, target: str) -> None:
        """Rename a file or directory. The target must not already exist."""
        if self.exists(target):
            raise FileExistsError(target)
        if not self._system.rename(self._path(source), self._path(target)):
            raise OSError(f"could not rename {source} to {target}")

    def read_json(self, path: str) -> Any:
        stream = self._system.open(self._path(path))
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def write_json(self, path: str, value: Any) -> None:
        """Create a JSON file atomically by writing a temporary file and renaming it."""
        temp_path = f"{path.rpartition('/')[0]}/_draft-{uuid.uuid4().hex}"
        stream = self._system.create(self._path(temp_path), False)
        try:
            stream.write(json.dumps(value).encode())
        finally:
            stream.close()
        self.move(temp_path, path)

    def new_folder(self, prefix: str) -> ManagedFolder:
        """Return a `ManagedFolder` with a unique path, `prefix` plus a random suffix, without creating it."""
        return ManagedFolder(self, f"{prefix}{uuid.uuid4().hex}")


class ManagedFolder:
    """A directory owned by the current run. Nothing outside a managed directory is ever deleted."""

    def __init__(self, files: HadoopFileSystem, path: str):
        self._files = files
        self.path = path

    def remove(self, subpath: str = "") -> None:
        """Recursively delete the directory, or only `subpath` within it."""
        self._files._system.delete(self._files._path(f"{self.path}/{subpath}"), True)

    def remove_at_exit(self) -> None:
        """Mark the directory for deletion when the Spark application exits."""
        self._files.make_folder(self.path)
        self._files._system.deleteOnExit(self._files._path(self.path))
