"""Directory listing and small text file I/O on any file system that Spark supports."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


class HadoopFileSystem:
    """Wrapper around the Hadoop ``FileSystem`` for ``location``."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._system = self._path(location).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def absolute(self, path: str) -> str:
        return self._system.makeQualified(self._path(path)).toString()

    def exists(self, path: str) -> bool:
        return self._system.exists(self._path(path))

    def names(self, folder: str) -> list[str]:
        """Return the sorted names of a directory's non-hidden entries, or an empty list if it does not exist."""
        if not self.exists(folder):
            return []
        names = (
            status.getPath().getName()
            for status in self._system.listStatus(self._path(folder))
        )
        return sorted(name for name in names if not name.startswith((".", "_")))

    def last_json(self, folder: str) -> str | None:
        """Return the path of the last JSON file in name order, if any, without fetching the other names."""
        statuses = self._system.globStatus(self._path(f"{folder}/*.json"))
        return statuses[len(statuses) - 1].getPath().toString() if statuses else None

    def move(self, source: str, target: str) -> None:
        """Move a file or directory, failing if the target already exists."""
        self._system.mkdirs(self._path(target).getParent())
        if self.exists(target) or not self._system.rename(
            self._path(source), self._path(target)
        ):
            raise OSError(f"Could not move {source} to {target}")

    def read_text(self, path: str) -> str:
        stream = self._system.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, path: str, text: str) -> None:
        """Create a text file atomically, failing if it already exists."""
        target = self._path(path)
        temp_path = self._path(target.getParent(), f".draft-{uuid.uuid4().hex}")
        stream = self._system.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self._system.exists(target) or not self._system.rename(temp_path, target):
            raise FileExistsError(f"{path} was created by another writer")


class TemporaryFolder(HadoopFileSystem):
    """A uniquely named temporary directory under ``parent``, deleted on application exit if not removed earlier."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str) -> None:
        super().__init__(spark, parent)
        self.location = self.absolute(f"{parent}/{prefix}-{uuid.uuid4().hex}")
        self._folder = self._path(self.location)
        self._system.mkdirs(self._folder)
        self._system.deleteOnExit(self._folder)

    def remove(self) -> None:
        self._system.delete(self._folder, True)
        self._system.cancelDeleteOnExit(self._folder)
