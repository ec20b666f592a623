"""File system helpers for metadata files stored alongside Spark outputs, using the session's Hadoop configuration."""

from __future__ import annotations

import json
import uuid
from typing import Any, ClassVar

from pyspark.sql import SparkSession


class Location:
    """A file or directory, identified by a local path or any URI that the cluster can access."""

    def __init__(self, spark: SparkSession, uri: str) -> None:
        self.spark = spark
        self.uri = uri.rstrip("/")
        self._path = spark._jvm.org.apache.hadoop.fs.Path(self.uri)
        self._system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.uri}/{name}")

    @property
    def name(self) -> str:
        """The final path component."""
        return self._path.getName()

    def exists(self) -> bool:
        """Return whether the path exists."""
        return self._system.exists(self._path)

    def absolute(self) -> str:
        """Return the fully qualified URI. The catalog would resolve a relative path against its own directory."""
        return self._system.makeQualified(self._path).toString()

    def names(self) -> list[str]:
        """List the non-hidden entries of this directory in sorted order. A missing directory yields an empty list."""
        if not self.exists():
            return []
        names = (
            status.getPath().getName() for status in self._system.listStatus(self._path)
        )
        return sorted(name for name in names if not name.startswith((".", "_")))

    def last_name(self, pattern: str) -> str | None:
        """Return the lexicographically last name matching a glob pattern, without fetching the others from the JVM."""
        matches = self._system.globStatus((self / pattern)._path)
        return matches[-1].getPath().getName() if matches else None

    def holds_files(self) -> bool:
        """Return whether this directory or any subdirectory contains a non-hidden file."""
        for status in self._system.listStatus(self._path):
            name = status.getPath().getName()
            if not name.startswith((".", "_")) and (
                status.isFile() or (self / name).holds_files()
            ):
                return True
        return False

    def read_json(self) -> Any:
        """Read and parse a small JSON file."""
        stream = self._system.open(self._path)
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def publish_json(self, name: str, content: Any) -> None:
        """Atomically write a JSON file to this directory. Existing files are never overwritten."""
        temp_file = self / f".{uuid.uuid4().hex}"
        stream = self._system.create(temp_file._path, False)
        try:
            stream.write(json.dumps(content, sort_keys=True).encode())
        finally:
            stream.close()
        temp_file.move_to(self / name)

    def move_to(self, target: Location) -> None:
        """Rename this path to `target`, which must not already exist."""
        if target.exists():
            raise FileExistsError(target.uri)
        self._system.mkdirs(target._path.getParent())
        if not self._system.rename(self._path, target._path):
            raise OSError(f"could not move {self.uri} to {target.uri}")


class NewFolder(Location):
    """A randomly named directory created by this process. The library never deletes any other directory."""

    _made: ClassVar[dict[str, NewFolder]] = {}

    def __init__(self, spark: SparkSession, parent: str, label: str) -> None:
        super().__init__(spark, f"{parent.rstrip('/')}/{label}-{uuid.uuid4().hex}")
        self._system.mkdirs(self._path)
        self._made[self.absolute()] = self

    @classmethod
    def made_at(cls, location: Location) -> NewFolder | None:
        """Return the directory at `location` if this process created it, otherwise None."""
        return cls._made.get(location.absolute())

    def discard(self) -> None:
        """Delete the directory immediately."""
        self._made.pop(self.absolute(), None)
        self._system.cancelDeleteOnExit(self._path)
        self._system.delete(self._path, True)


class TemporaryFolder(NewFolder):
    """A temporary directory that is deleted by `discard` or on application exit."""

    def __init__(self, spark: SparkSession, parent: str, label: str) -> None:
        super().__init__(spark, parent, label)
        self._system.deleteOnExit(self._path)
