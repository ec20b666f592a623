"""Loading, schema validation and fingerprinting of the input feeds."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from datetime import date

from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from homestock.errors import FeedError
from homestock.operators.changes import digest
from homestock.session import run_concurrently
from homestock.sources.reading_folders import (
    is_partitioned,
    filter_by_indicator_and_date,
    read_readings,
)
from homestock.sources.schemas import (
    ESTIMATE_FEEDS,
    FEED_SCHEMAS,
    to_ddl,
    find_schema_mismatches,
)
from homestock.storage.files import Location


class Feeds:
    """Feed lookup by name, e.g. `feeds["regions"]`. Feeds load lazily, so a job only requires the ones it uses."""

    def __init__(
        self,
        load_feed: Callable[[str], DataFrame],
        readings_location: Location | None = None,
    ) -> None:
        self._open_feed = load_feed
        self._stored_readings = readings_location
        self._opened: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._opened:
            self._opened[name] = self._open_feed(name)
        return self._opened[name]

    def readings(
        self,
        indicators: Sequence[str] | None = None,
        start: date | None = None,
        end: date | None = None,
    ) -> DataFrame:
        """Return observations filtered by indicator and date, pruning partitions if the table is partitioned."""
        location = self._stored_readings
        if location and is_partitioned(location.spark, location.uri):
            return read_readings(location.spark, [location.uri], indicators, start, end)
        return filter_by_indicator_and_date(
            self["observations"], indicators, start, end
        )

    def replacing(self, **overrides: DataFrame) -> Feeds:
        """Return a copy with the named feeds overridden by the given DataFrames."""
        readings_location = (
            None if "observations" in overrides else self._stored_readings
        )
        return Feeds(
            lambda name: overrides[name] if name in overrides else self[name],
            readings_location,
        )


def table_path(source: str, name: str) -> str:
    """Return the path of a feed's Parquet table under `source`. It may be a single file or a directory."""
    return f"{source.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, source: str, name: str) -> DataFrame:
    """Read one feed from a directory of Parquet tables using its declared schema."""
    try:
        return (
            spark.read.schema(to_ddl(FEED_SCHEMAS[name]))
            .parquet(table_path(source, name))
            .selectExpr(*FEED_SCHEMAS[name])
        )
    except AnalysisException as error:
        raise FeedError(
            name, f"nothing readable at {table_path(source, name)}"
        ) from error


def read_feeds(spark: SparkSession, source: str) -> Feeds:
    """Return the feeds backed by a directory of Parquet tables."""
    return Feeds(
        lambda name: read_table(spark, source, name),
        Location(spark, table_path(source, "observations")),
    )


def check_tables(
    spark: SparkSession, source: str, names: Iterable[str] = ESTIMATE_FEEDS
) -> None:
    """Raise `FeedError` if a stored table is unreadable or does not match its declared schema.

    Reading with an explicit schema would silently fill a renamed column with nulls.
    """

    def validate_schema(name: str) -> None:
        try:
            stored_df = spark.read.parquet(table_path(source, name))
        except (AnalysisException, Py4JJavaError) as error:
            raise FeedError(
                name, f"nothing readable at {table_path(source, name)}"
            ) from error
        if mismatches := find_schema_mismatches(
            FEED_SCHEMAS[name], dict(stored_df.dtypes)
        ):
            raise FeedError(name, "; ".join(mismatches))

    run_concurrently(validate_schema, names)


def fingerprint_tables(spark: SparkSession, source: str) -> str:
    """Validate the estimate's input feeds and return their fingerprint. Raise `FeedError` if any is invalid."""
    check_tables(spark, source)
    return fingerprint_files(
        spark, [table_path(source, name) for name in ESTIMATE_FEEDS]
    )


def fingerprint_files(spark: SparkSession, paths: list[str]) -> str:
    """Hash the path, size and modification time of every file under `paths`. Rewriting any file changes the hash."""
    files_df = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(paths)
    )
    return digest(files_df.select("path", "length", "modificationTime"))
