"""Incremental merges of a delivery into stored tables. Only the affected partitions are read and rewritten."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from homestock.functions.dates import month_start
from homestock.operators.winners import max_row_per_key
from homestock.plans.geography import get_dominant_areas
from homestock.plans.ingest import parse_crosswalk_files, parse_delivery_readings
from homestock.plans.series import SERIES_KEYS, get_latest_per_day, usable_readings
from homestock.sources.feeds import read_feeds
from homestock.sources.json_files import crosswalk_rows
from homestock.storage.versioned import VersionedTable
from homestock.storage.workspace import (
    intermediates,
    materialize,
    resolve_output_folder,
)

_READING_KEYS = [*SERIES_KEYS, "date"]
_ASSIGNMENT_KEYS = ["zip", "crosswalk_type"]


class CurrentObservations:
    """Table of the current value for each series and date, partitioned by month."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.table = VersionedTable(spark, folder, "month")

    def load(self, observations: DataFrame) -> None:
        """Overwrite the table with the latest raw reading for each series and date."""
        current = get_latest_per_day(usable_readings(observations)).withColumn(
            "month", month_start("date")
        )
        self.table.replace(
            current.selectExpr("*", "'kept' AS action", "0 AS merged_in")
        )

    @intermediates()
    def merge(self, readings: DataFrame) -> None:
        """Upsert the last delivered reading per key, unless the stored value was loaded more recently."""
        latest = max_row_per_key(
            readings,
            _READING_KEYS,
            ["landed_at", "file_id", "line_no", "value AS delivered"],
        )
        delivery = materialize(
            latest.withColumn("month", month_start("date")), "delivery"
        )
        affected_months = self.table.partitions_of(delivery)
        merged = (
            self.table.read(affected_months)
            .drop("action", "merged_in")
            .join(delivery, [*_READING_KEYS, "month"], "full")
            .selectExpr(
                "*",
                """CASE WHEN loaded_at IS NULL THEN 'inserted'
                        WHEN landed_at >= loaded_at AND NOT delivered <=> value THEN 'updated'
                        ELSE 'kept' END AS action""",
            )
            .selectExpr(
                *_READING_KEYS,
                "if(action = 'kept', value, delivered) AS value",
                "if(action = 'kept', loaded_at, landed_at) AS loaded_at",
                "month",
                "action",
                f"{self.table.version() + 1} AS merged_in",
            )
        )
        self.table.replace(merged, affected_months)

    def read(self) -> DataFrame:
        """Return all rows with the `action` that the most recent merge applied to each."""
        action_sql = f"if(merged_in = {self.table.version()}, action, 'kept') AS action"
        return self.table.read().selectExpr(
            *_READING_KEYS, "value", "loaded_at", action_sql
        )


class CrosswalkHistory:
    """SCD Type 2 history of each ZIP's dominant area. The current row has a null `valid_to`."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.table = VersionedTable(spark, folder, "crosswalk_type", order=["zip"])

    def load(self, crosswalk: DataFrame) -> None:
        """Initialize the history from a crosswalk whose release date is unknown."""
        null_validity = [
            f"CAST(NULL AS TIMESTAMP_NTZ) AS {name}"
            for name in ("valid_from", "valid_to")
        ]
        self.table.replace(
            get_dominant_areas(crosswalk).selectExpr(
                *_ASSIGNMENT_KEYS, "1 AS version", "geoid", *null_validity
            )
        )

    @intermediates()
    def merge(self, overlaps: DataFrame) -> None:
        """Expire changed assignments and insert new versions. Assignments missing from the release stay current."""
        dominant_areas = max_row_per_key(
            overlaps.dropna(subset=[*_ASSIGNMENT_KEYS, "geoid"]),
            _ASSIGNMENT_KEYS,
            ["landed_at", "file_id", "tot_ratio", "geoid"],
        )
        release = materialize(
            dominant_areas.selectExpr(
                *_ASSIGNMENT_KEYS, "geoid AS released", "landed_at"
            ),
            "release",
        )
        affected_types = self.table.partitions_of(release)
        history = self.table.read(affected_types)
        joined = (
            history.filter("valid_to IS NULL")
            .join(release, _ASSIGNMENT_KEYS, "full")
            .selectExpr(
                "*",
                "NOT released <=> geoid AND landed_at >= coalesce(valid_from, landed_at) AS moved",
            )
        )
        old_row_sql = (
            "struct(version, geoid, valid_from, if(moved, landed_at, NULL) AS valid_to)"
        )
        new_row_sql = "struct(coalesce(version, 0) + 1 AS version, released AS geoid, landed_at AS valid_from, valid_to)"
        versions = joined.selectExpr(
            *_ASSIGNMENT_KEYS,
            f"inline(array({old_row_sql}, if(moved, {new_row_sql}, NULL)))",
        )
        already_expired = history.filter("valid_to IS NOT NULL")
        self.table.replace(
            versions.filter("version IS NOT NULL").unionByName(already_expired),
            affected_types,
        )

    def read(self) -> DataFrame:
        """Return the full history, including expired versions."""
        return self.table.read()


def merge_observation_delivery(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Upsert the delivery into the current observations in `target`, initializing from the feed on the first run."""
    feeds = read_feeds(spark, source)
    current = CurrentObservations(
        spark, resolve_output_folder(spark, target, "current-observations")
    )
    if not current.table.version():
        current.load(feeds["observations"])
    current.merge(parse_delivery_readings(feeds))
    return current.read()


def merge_crosswalk_release(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Merge the delivered release into the history in `target`, initializing from the feed on the first run."""
    feeds = read_feeds(spark, source)
    history = CrosswalkHistory(
        spark, resolve_output_folder(spark, target, "crosswalk-history")
    )
    if not history.table.version():
        history.load(feeds["zip_crosswalk"])
    history.merge(crosswalk_rows(parse_crosswalk_files(feeds)))
    return history.read()
