"""Storage for raw readings, partitioned by indicator and month to allow partition pruning.

    indicator_key=ZSFH/month_key=202504/part-....parquet

`indicator_id` and `date` stay in the data files because directory names are lossy: they can't distinguish null from
an empty string, are case-insensitive on some file systems, and have a length limit.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from homestock.sources.schemas import FEED_SCHEMAS, to_ddl
from homestock.storage.files import Location

INDICATOR_KEY, MONTH_KEY = FOLDER_KEYS = ("indicator_key", "month_key")

# IDs matching this pattern are used directly as partition values. All others are hashed.
_SAFE_ID_PATTERN = "[A-Z][A-Z0-9]{0,31}"


def write_readings(readings_df: DataFrame, path: str) -> None:
    """Write readings, including any extra columns, to a new partitioned directory.

    Large months are split across tasks. Files are sorted by region so Parquet statistics can skip other regions.
    """
    indicator = F.col("indicator_id")
    is_safe_id = indicator.rlike(rf"\A{_SAFE_ID_PATTERN}\z")
    partition_cols = {
        INDICATOR_KEY: F.when(is_safe_id, indicator).otherwise(
            F.concat(F.lit("x-"), F.md5(indicator))
        ),
        MONTH_KEY: 100 * F.year("date") + F.month("date"),
    }
    rebalanced_df = readings_df.withColumns(partition_cols).hint(
        "rebalance", *FOLDER_KEYS
    )
    rebalanced_df.sortWithinPartitions(*FOLDER_KEYS, "region_id").write.partitionBy(
        *FOLDER_KEYS
    ).parquet(path)
    if not is_partitioned(readings_df.sparkSession, path):
        # An empty partitioned write produces no data files, so write an empty one to preserve the schema.
        readings_df.limit(0).write.mode("append").parquet(path)


def is_partitioned(spark: SparkSession, path: str) -> bool:
    """Return whether a readings table uses this partition layout."""
    return Location(spark, path).last_name(f"{INDICATOR_KEY}=*") is not None


def filter_by_indicator_and_date(
    readings_df: DataFrame,
    indicators: Sequence[str] | None = None,
    start: date | None = None,
    end: date | None = None,
) -> DataFrame:
    """Filter readings by indicator and inclusive date range. None disables the corresponding filter."""
    if indicators is not None:
        readings_df = readings_df.filter(F.col("indicator_id").isin(*indicators))
    if start:
        readings_df = readings_df.filter(F.col("date") >= start)
    return readings_df.filter(F.col("date") <= end) if end else readings_df


def read_readings(
    spark: SparkSession,
    base_paths: Iterable[str],
    indicators: Sequence[str] | None = None,
    start: date | None = None,
    end: date | None = None,
) -> DataFrame:
    """Read `write_readings` output, filtered by indicator and date. Pruned files are never opened or listed."""
    selected_dirs = [Location(spark, directory) for directory in base_paths]
    if indicators is not None or start or end:
        requested = indicators and {
            f"{INDICATOR_KEY}={_indicator_key(name)}" for name in indicators
        }
        partitions = [
            (parent, name)
            for parent in selected_dirs
            for name in parent.names()
            if name.startswith(INDICATOR_KEY)
        ]
        selected_dirs = [
            parent / name
            for parent, name in partitions
            if requested is None or name in requested
        ]
    paths = [directory.uri for directory in selected_dirs]
    if start or end:
        paths = [
            f"{parent.uri}/{name}"
            for parent in selected_dirs
            for name in parent.names()
            if _month_overlaps_range(name, start, end)
        ]
    schema = to_ddl(FEED_SCHEMAS["observations"])
    if not paths:
        return spark.createDataFrame([], schema).limit(0)
    return filter_by_indicator_and_date(
        spark.read.schema(schema).parquet(*paths, recursiveFileLookup=True),
        indicators,
        start,
        end,
    )


def _indicator_key(indicator: str) -> str:
    if re.fullmatch(_SAFE_ID_PATTERN, indicator):
        return indicator
    return f"x-{hashlib.md5(indicator.encode(), usedforsecurity=False).hexdigest()}"


def _month_overlaps_range(
    partition_name: str, start: date | None, end: date | None
) -> bool:
    """Return whether a month partition overlaps the date range. The null-date partition never does."""
    if not (match := re.fullmatch(rf"{MONTH_KEY}=(-?\d+)", partition_name)):
        return False
    year_month = divmod(int(match[1]), 100)
    return (not start or (start.year, start.month) <= year_month) and (
        not end or year_month <= (end.year, end.month)
    )
