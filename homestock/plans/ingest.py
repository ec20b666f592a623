"""Ingest a delivery: the `feed_files` table, which has one row per landed file.

Each job returns the records it could parse and quarantines the rest, so that a failed
download is noticed instead of causing silent data loss.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from homestock.functions.text import extract_partition_value, to_integer
from homestock.sources import json_files
from homestock.sources.delimited_files import CATALOGUES, LOOKUPS, combined_entries
from homestock.sources.feeds import Feeds, read_feeds
from homestock.sources.observation_files import (
    OK,
    READING_COLUMNS,
    accepted_lines,
    judge_lines,
)
from homestock.storage.sinks import replace_folder
from homestock.storage.workspace import materialize, resolve_output_folder


def get_delivery_files(feeds: Feeds, *feed_names: str) -> DataFrame:
    """Return the delivered files for the given feeds."""
    return feeds["feed_files"].filter(F.col("feed").isin(*feed_names))


def parse_delivery_readings(feeds: Feeds) -> DataFrame:
    """Return the delivery's valid readings with their source file_id, landed_at and line_no."""
    return accepted_lines(
        get_delivery_files(feeds, "observations").select("file_id", "landed_at", "body")
    )


def parse_crosswalk_files(feeds: Feeds) -> DataFrame:
    """Parse the delivered crosswalk files, taking crosswalk_type from the partition path."""
    files = get_delivery_files(feeds, "crosswalk").withColumn(
        "crosswalk_type", to_integer(_folder("type"))
    )
    return json_files.CROSSWALK.parse(files)


def parse_survey_files(feeds: Feeds) -> DataFrame:
    """Parse the delivered household survey files, taking geo_level and survey_year from the partition path."""
    partition_cols = {
        "geo_level": _folder("level"),
        "survey_year": to_integer(_folder("year")),
    }
    return json_files.SURVEY.parse(
        get_delivery_files(feeds, "acs").withColumns(partition_cols)
    )


def parse_price_index_files(feeds: Feeds) -> DataFrame:
    """Parse the delivered price-index files, taking series_id from the partition path."""
    files = get_delivery_files(feeds, "price_index").withColumn(
        "series_id", _folder("series")
    )
    return json_files.PRICE_INDEX.parse(files)


def _folder(partition_key: str) -> Column:
    return extract_partition_value("file_path", partition_key)


def _write_quarantine(files: DataFrame, reason: Column, folder: str | None) -> None:
    quarantine_df = files.select(
        "file_id", "feed", "file_path", "landed_at", reason.alias("reason")
    )
    replace_folder(
        quarantine_df, resolve_output_folder(files.sparkSession, folder, "quarantine")
    )


def _scan_delimited(
    feeds: Feeds, layout: Mapping[str, Sequence[str]], quarantine: str | None
) -> DataFrame:
    files = get_delivery_files(feeds, *layout)
    records = combined_entries(files, layout)
    files_without_records = files.join(
        records.select("file_id").distinct(), "file_id", "left_anti"
    )
    _write_quarantine(files_without_records, F.lit("no_records"), quarantine)
    return records


def ingest_observation_files(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Validate every line of the observation files, write the results and return each line's status.

    A single pass writes two partitions under `target`: `outcome=stored` holds the typed readings, and
    `outcome=quarantined` holds the remaining lines and the invalid files with their raw text.
    """
    target = resolve_output_folder(spark, target, "observation-lines")
    files = get_delivery_files(read_feeds(spark, source), "observations").select(
        "file_id", "landed_at", "body"
    )
    lines = judge_lines(files).withColumn(
        "outcome", F.expr(f"if(status = '{OK}', 'stored', 'quarantined')")
    )
    written_df = replace_folder(lines, target, partition="outcome")
    return written_df.select("file_id", "line_no", "status", *READING_COLUMNS)


def scan_crosswalk_files(
    spark: SparkSession, source: str, quarantine: str | None = None
) -> DataFrame:
    """Parse the crosswalk responses into typed ZIP-to-area rows."""
    files = materialize(parse_crosswalk_files(read_feeds(spark, source)), "crosswalks")
    _write_quarantine(json_files.unreadable(files), F.lit("unreadable"), quarantine)
    records = json_files.crosswalk_rows(files)
    return records.select(
        "file_id", "position", "crosswalk_type", "zip", "geoid", "state", "tot_ratio"
    )


def scan_acs_files(
    spark: SparkSession, source: str, quarantine: str | None = None
) -> DataFrame:
    """Parse the household survey responses into one estimate per geography and variable."""
    files = materialize(parse_survey_files(read_feeds(spark, source)), "surveys")
    _write_quarantine(json_files.unreadable(files), F.lit("unreadable"), quarantine)
    estimates = json_files.survey_estimates(files)
    return estimates.select(
        "file_id",
        "row_no",
        "variable",
        "geo_name",
        "geo_level",
        "survey_year",
        "estimate",
    )


def scan_price_index_files(
    spark: SparkSession, source: str, quarantine: str | None = None
) -> DataFrame:
    """Parse the price-index responses into records. A file is accepted only if all of its records are valid."""
    files = materialize(
        parse_price_index_files(read_feeds(spark, source)), "price-indexes"
    )
    rejected = json_files.price_index_entries(files).filter("accepted IS NOT TRUE")
    _write_quarantine(
        rejected,
        F.expr("if(accepted IS NULL, 'unreadable', 'bad_entries')"),
        quarantine,
    )
    records = json_files.price_index_rows(files)
    return records.select(
        "file_id", "position", "series_id", "date", "value", "accepted"
    )


def scan_catalogue_files(
    spark: SparkSession, source: str, quarantine: str | None = None
) -> DataFrame:
    """Parse the region and indicator catalogues, keeping their labels exactly as delivered."""
    return _scan_delimited(read_feeds(spark, source), CATALOGUES, quarantine)


def scan_lookup_files(
    spark: SparkSession, source: str, quarantine: str | None = None
) -> DataFrame:
    """Parse the metro-area, county, rural-urban and metro lists into a single typed lookup table."""
    return _scan_delimited(read_feeds(spark, source), LOOKUPS, quarantine)
