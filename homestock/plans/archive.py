"""Append-only archive of every reading as delivered, so that any past estimate can be reproduced.

Each export or delivery is one load, written to a new folder partitioned by indicator and month. A load is visible only
once it is committed to the journal, so an interrupted run exposes no partial data. Stored files are immutable.
"""

from __future__ import annotations

import calendar
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from datetime import date

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from homestock.errors import DataError, FeedError
from homestock.functions.dates import month_start
from homestock.functions.numbers import finite_or_null
from homestock.operators.changes import digest
from homestock.operators.skew import filter_by_keys
from homestock.plans.ingest import get_delivery_files
from homestock.sources.feeds import check_tables, fingerprint_files, read_feeds
from homestock.sources.headed_files import read_headed
from homestock.sources.observation_files import accepted_lines
from homestock.sources.reading_folders import read_readings, write_readings
from homestock.sources.schemas import FEED_SCHEMAS
from homestock.storage.files import Location, NewFolder
from homestock.storage.versioned import Journal
from homestock.storage.workspace import intermediates, materialize

_FEED_NAME = "observations"


class ReadingArchive:
    """The archive stored in `folder`. Supports a single writer: if two writes overlap, the second to commit fails."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark = spark
        self._home = Location(spark, folder)
        self._journal = Journal(self._home / "_journal")

    def exists(self) -> bool:
        """Return whether any load has been committed."""
        return self._journal.version() > 0

    def read(
        self,
        indicators: Sequence[str] | None = None,
        start: date | None = None,
        end: date | None = None,
    ) -> DataFrame:
        """Return rows with their `month`, optionally filtered by indicator and date. Only matching files are read."""
        folders = [
            f"{self._home.uri}/{load['folder']}/readings" for load in self._loads()
        ]
        df = read_readings(self._spark, folders, indicators, start, end).withColumn(
            "month", month_start("date")
        )
        return df.select(
            "indicator_id", "month", "region_id", "date", "value", "loaded_at"
        )

    def load_export(self, export: str, quoted_line_breaks: bool = False) -> bool:
        """Load a folder of CSV files whose headers list the five columns in any order; return whether it was new.

        Exports are deduplicated by row content, regardless of file layout. An empty folder, a header with a missing
        column or a malformed line raises `FeedError` and leaves the archive unchanged. Large files are split across
        tasks unless `quoted_line_breaks` is set.
        """
        if not Location(self._spark, export).exists():
            raise FeedError(_FEED_NAME, f"{export} is missing")
        df = read_headed(
            self._spark,
            _FEED_NAME,
            export,
            FEED_SCHEMAS[_FEED_NAME],
            multiLine=quoted_line_breaks,
        )
        version = self._journal.version()
        fingerprint = fingerprint_files(self._spark, [export])
        previous_exports = [load for load in self._loads(version) if "export" in load]
        if any(load["export"] == fingerprint for load in previous_exports):
            return False
        with self._new_load() as folder:
            try:
                _write_archive(df, folder)
            except (PySparkException, Py4JJavaError) as error:
                raise FeedError(
                    _FEED_NAME, f"the files in {export} could not be stored as declared"
                ) from error
            if any(
                self._same_rows(folder.name, load["folder"])
                for load in previous_exports
            ):
                folder.discard()
                return False
        self._commit(version, {"folder": folder.name, "export": fingerprint})
        return True

    @intermediates()
    def append_delivery(self, files: DataFrame) -> bool:
        """Append the valid lines of unseen files (file_id, landed_at, body); return whether any file was new."""
        version = self._journal.version()
        new_file_ids = files.select("file_id")
        manifests = [
            f"{self._home.uri}/{load['folder']}/files"
            for load in self._loads(version)
            if "export" not in load
        ]
        if manifests:
            new_file_ids = new_file_ids.join(
                self._spark.read.schema("file_id bigint").parquet(*manifests),
                "file_id",
                "left_anti",
            )
        new_file_ids = materialize(new_file_ids, "new-files")
        if new_file_ids.isEmpty():
            return False
        lines = accepted_lines(
            filter_by_keys(files.select("file_id", "landed_at", "body"), new_file_ids)
        )
        with self._new_load() as folder:
            _write_archive(lines.withColumnRenamed("landed_at", "loaded_at"), folder)
            new_file_ids.write.parquet(f"{folder.uri}/files")
        self._commit(version, {"folder": folder.name})
        return True

    def abandoned(self) -> list[str]:
        """Return the orphaned folders of interrupted loads. They are safe to delete while no load is running."""
        committed = {load["folder"] for load in self._loads()}
        orphaned = (
            name
            for name in self._home.names()
            if name.startswith("load-") and name not in committed
        )
        return [f"{self._home.uri}/{name}" for name in orphaned]

    def _loads(self, version: int | None = None) -> list[dict[str, str]]:
        return self._journal.entry(version).get("loads", [])

    @contextmanager
    def _new_load(self) -> Iterator[NewFolder]:
        folder = NewFolder(self._spark, self._home.uri, "load")
        try:
            yield folder
        except Exception:
            folder.discard()
            raise

    def _commit(self, version: int, load: dict[str, str]) -> None:
        self._journal.append({"loads": [*self._loads(version), load]}, after=version)

    def _same_rows(self, *folders: str) -> bool:
        left, right = (
            read_readings(self._spark, [f"{self._home.uri}/{folder}/readings"])
            for folder in folders
        )
        return left.count() == right.count() and digest(left) == digest(right)


def _write_archive(readings: DataFrame, folder: Location) -> None:
    df = readings.withColumn("value", finite_or_null(F.col("value"))).select(
        *FEED_SCHEMAS[_FEED_NAME]
    )
    write_readings(df, f"{folder.uri}/readings")


def load_archive(
    spark: SparkSession,
    store: str,
    export: str | None = None,
    delivery: str | None = None,
    quoted_line_breaks: bool = False,
) -> DataFrame:
    """Load a bulk CSV `export` and then a delivery into the archive in `store`, and return the full archive.

    `delivery` is the folder containing `feed_files`. Duplicates, restatements and rows without a region or date are
    kept; only NaN and infinite values become null. Reloading an export or a delivered file is a no-op.
    """
    archive = ReadingArchive(spark, store)
    if delivery:
        check_tables(spark, delivery, ["feed_files"])
    if export:
        archive.load_export(export, quoted_line_breaks)
    if delivery:
        archive.append_delivery(
            get_delivery_files(read_feeds(spark, delivery), _FEED_NAME)
        )
    return archive.read()


def read_archive(
    spark: SparkSession, store: str, indicator: str, month: date
) -> DataFrame:
    """Return one indicator's archived readings for the month containing `month`. Only matching files are read."""
    archive = ReadingArchive(spark, store)
    if not archive.exists():
        raise DataError(f"there is no archive in {store}")
    _, days_in_month = calendar.monthrange(month.year, month.month)
    return archive.read(
        [indicator], month.replace(day=1), month.replace(day=days_in_month)
    )
