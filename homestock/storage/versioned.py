"""Versioned Parquet tables with atomic partition-level updates.

Overwriting Parquet in place exposes readers to a mix of old and new files, and loses rows if the job
fails midway. Instead, an update writes the changed partitions to a new directory and then commits one
journal entry that maps every partition to its current directory. Existing files are never modified or deleted.
"""

from __future__ import annotations

import uuid
from collections.abc import Collection
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from homestock.session import transient_shuffles
from homestock.storage.files import Location
from homestock.storage.sinks import cluster_for_write, parquet_options


class Journal:
    """A single-writer commit log of numbered JSON entries. The latest entry is the current state."""

    def __init__(self, folder: Location) -> None:
        self._folder = folder

    def version(self) -> int:
        """Return the latest version number, or 0 if the journal is empty."""
        name = self._folder.last_name("[0-9]*.json")
        return int(name.removesuffix(".json")) if name else 0

    def entry(self, version: int | None = None) -> dict[str, Any]:
        """Return the entry for `version`, defaulting to the latest. Version 0 is an empty dict."""
        version = self.version() if version is None else version
        return (self._folder / f"{version:012d}.json").read_json() if version else {}

    def append(self, entry: dict[str, Any], after: int | None = None) -> None:
        """Append an entry. If `after` is given, fail if another entry has been committed since that version."""
        version = self.version() if after is None else after
        self._folder.publish_json(f"{version + 1:012d}.json", entry)


class VersionedTable:
    """A versioned table partitioned by a date or a short code. Partitions are identified by their string value."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        partition: str,
        order: Collection[str] = (),
    ) -> None:
        self._spark = spark
        self._data = Location(spark, folder) / "data"
        self._journal = Journal(Location(spark, folder) / "journal")
        self._partition = partition
        self._order = order

    def version(self) -> int:
        """Return the number of committed updates, or 0 if the table has never been written."""
        return self._journal.version()

    def note(self) -> dict[str, Any]:
        """Return the metadata recorded with the latest commit."""
        return self._journal.entry().get("note", {})

    def folders(self, version: int | None = None) -> dict[str, str]:
        """Map each partition to its directory as of `version`, defaulting to the latest."""
        return self._journal.entry(version).get("folders", {})

    def changed_since(self, version: int) -> set[str]:
        """Return the partitions added, replaced or removed since `version`."""
        return {
            name for name, _ in self.folders().items() ^ self.folders(version).items()
        }

    def partitions_of(self, df: DataFrame) -> set[str]:
        """Return the distinct partition values in `df`."""
        return {
            name
            for (name,) in df.selectExpr(f"string({self._partition})")
            .distinct()
            .collect()
        }

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the current snapshot, optionally limited to `partitions`. Later updates don't affect the result."""
        entry = self._journal.entry()
        if not entry:
            raise FileNotFoundError(f"no table has been stored at {self._data.uri}")
        schema = StructType.fromJson(entry["schema"])
        paths = [
            f"{self._data.uri}/{path}"
            for name, path in entry["folders"].items()
            if _is_partition_selected(name, partitions)
        ]
        if not paths:
            return self._spark.createDataFrame([], schema).limit(0)
        df = (
            self._spark.read.schema(schema)
            .option("basePath", self._data.uri)
            .parquet(*paths)
        )
        return df.select(*schema.names)

    def replace(
        self,
        df: DataFrame,
        partitions: Collection[str] | None = None,
        note: dict[str, Any] | None = None,
    ) -> None:
        """Overwrite the table, or only the given partitions, with `df`. Partitions left empty are dropped."""
        version = self.version()
        update_dir = f"update=u{uuid.uuid4().hex}"
        target = self._data / update_dir
        writer = cluster_for_write(df, self._partition, *self._order).write.partitionBy(
            self._partition
        )
        with transient_shuffles(df.sparkSession):
            writer.options(**parquet_options(df)).parquet(
                target.uri, compression="zstd"
            )
        written_paths = {
            name.partition("=")[2]: f"{update_dir}/{name}" for name in target.names()
        }
        if unexpected_partitions := sorted(
            name
            for name in written_paths
            if not _is_partition_selected(name, partitions)
        ):
            raise ValueError(
                f"rows fall outside the partitions being replaced: {unexpected_partitions}"
            )
        unchanged_paths = {
            name: path
            for name, path in self.folders(version).items()
            if not _is_partition_selected(name, partitions)
        }
        entry = {
            "schema": df.schema.toNullable().jsonValue(),
            "folders": unchanged_paths | written_paths,
            "note": note or {},
        }
        self._journal.append(entry, after=version)

    def superseded(self) -> list[str]:
        """List partition directories not referenced by the current version, for a retention policy to expire."""
        current_paths = set(self.folders().values())
        all_paths = (
            f"{update_dir}/{name}"
            for update_dir in self._data.names()
            for name in (self._data / update_dir).names()
        )
        return [
            f"{self._data.uri}/{path}"
            for path in all_paths
            if path not in current_paths
        ]


def _is_partition_selected(name: str, partitions: Collection[str] | None) -> bool:
    return partitions is None or name in partitions
