"""Market series: reduce duplicated and restated readings to one value per month, and compute growth rates."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from homestock.functions.dates import month_start, within
from homestock.functions.numbers import change, finite_or_null
from homestock.operators.growth import (
    HORIZONS,
    date_window,
    month_window,
    forward_fill,
    lag_months,
    row_growth,
)
from homestock.operators.sizing import estimate_num_partitions
from homestock.operators.skew import filter_by_keys
from homestock.operators.winners import max_row_per_key
from homestock.plans.geography import filter_regions_by_type
from homestock.settings import DEFAULT_SETTINGS
from homestock.sources.feeds import Feeds, read_feeds, read_table
from homestock.storage.workspace import materialize

SERIES_KEYS = ("indicator_id", "region_id")

# Deduplication order within a month: latest date, then latest load time, then highest value.
PRECEDENCE_COLUMNS = ("date", "loaded_at", "value")

READINGS_PER_TASK = 750_000

# A region is treated as skewed if its row count exceeds this fraction of READINGS_PER_TASK.
_SKEW_SHARE_THRESHOLD = 0.05
_MAX_LISTED_INDICATORS = 1000


def is_usable(start: date | None = None, end: date | None = None) -> Column:
    """Return a predicate for rows with a non-null region and a date within the inclusive range."""
    return F.col("region_id").isNotNull() & within(F.col("date"), start, end)


def usable_readings(
    observations: DataFrame,
    indicators: Sequence[str] | None = None,
    start: date | None = None,
    end: date | None = None,
) -> DataFrame:
    """Filter by indicator and date range, drop rows without a region or date, and set non-finite values to null."""
    filtered = observations.filter(is_usable(start, end))
    if indicators is not None:
        filtered = filtered.filter(F.col("indicator_id").isin(*indicators))
    return filtered.withColumn("value", finite_or_null(F.col("value")))


def get_latest_per_month(
    readings: DataFrame, precedence: Sequence[str] = PRECEDENCE_COLUMNS
) -> DataFrame:
    """Return the latest reading per series and `month`, preserving its date and its value, even if null.

    The aggregation is associative, so stored results can be deduplicated together with new readings. Put
    `loaded_at` first in `precedence` to rank by arrival order.
    """
    # Leading with the most selective key makes the sort behind the aggregate cheaper.
    keys = ["region_id", "indicator_id", "month"]
    return max_row_per_key(
        readings.withColumn("month", month_start("date")), keys, precedence
    )


def get_latest_per_month_by_region(readings: DataFrame) -> DataFrame:
    """Apply `get_latest_per_month`, partitioning by region with a partition count based on the input size.

    Downstream joins, aggregations and windows by region need no further shuffle and run in bounded memory. Rows are
    counted first so that skewed regions can be pre-aggregated before each is shuffled into a single partition.
    """
    readings = readings.select(*SERIES_KEYS, *PRECEDENCE_COLUMNS)
    region_counts = materialize(readings.groupBy("region_id").count(), "region-sizes")
    is_skewed = F.col("count") > _SKEW_SHARE_THRESHOLD * READINGS_PER_TASK
    total_rows, has_skew = region_counts.agg(
        F.sum("count"), F.bool_or(is_skewed)
    ).first()
    if has_skew:
        skewed_regions = region_counts.filter(is_skewed).select("region_id")
        pre_aggregated = get_latest_per_month(
            filter_by_keys(readings, skewed_regions)
        ).drop("month")
        readings = filter_by_keys(
            readings, skewed_regions, how="left_anti"
        ).unionByName(pre_aggregated)
    num_partitions = estimate_num_partitions(
        readings.sparkSession, total_rows or 0, READINGS_PER_TASK
    )
    return get_latest_per_month(readings.repartition(num_partitions, "region_id"))


def get_latest_per_day(readings: DataFrame) -> DataFrame:
    """Return the current value for each series and date, after all restatements."""
    return max_row_per_key(
        readings, ["region_id", "indicator_id", "date"], PRECEDENCE_COLUMNS[1:]
    )


def monthly_values(
    observations: DataFrame, indicators: Sequence[str] | None = None
) -> DataFrame:
    """Return one row per series and month: indicator_id, region_id, month, date, value."""
    return get_latest_per_month(usable_readings(observations, indicators)).select(
        *SERIES_KEYS, "month", "date", "value"
    )


def get_monthly_values_by_region(
    observations: DataFrame, indicators: Sequence[str]
) -> DataFrame:
    """Return `monthly_values` in bounded-size partitions keyed by region, for downstream per-region processing."""
    return get_latest_per_month_by_region(
        usable_readings(observations, indicators)
    ).select(*SERIES_KEYS, "month", "date", "value")


def get_zip_prices(feeds: Feeds, indicators: Sequence[str]) -> DataFrame:
    """Return the positive monthly values of the catalogue's ZIP regions."""
    zips = filter_regions_by_type(feeds["regions"], "zip").select("region_id")
    # Unlike a semi join, an inner join is not pushed below the aggregation, so it only sees deduplicated rows.
    return (
        get_monthly_values_by_region(feeds.readings(indicators), indicators)
        .filter("value > 0")
        .join(zips, "region_id")
    )


def pivot_indicators(monthly: DataFrame, **columns: str) -> DataFrame:
    """Pivot the given indicators into columns, with one row per region and month in which all are positive."""
    agg_exprs = [
        F.max(F.when(F.col("indicator_id") == indicator, F.col("value"))).alias(name)
        for name, indicator in columns.items()
    ]
    return (
        monthly.filter("value > 0")
        .groupBy("region_id", "month")
        .agg(*agg_exprs)
        .dropna(subset=list(columns))
    )


def filter_readings(
    feeds: Feeds,
    region_types: Sequence[str],
    categories: Sequence[str],
    start: date | None,
    end: date | None,
) -> DataFrame:
    """Return all raw readings for the given region types and indicator categories, with catalogue descriptions."""
    regions = feeds["regions"].filter(F.col("region_type").isin(*region_types))
    indicators = feeds["indicators"].filter(F.col("category").isin(*categories))
    # The catalogue has only a few dozen indicators. Listing their IDs lets the scan prune all other indicators' files.
    indicator_ids = [
        id_
        for (id_,) in indicators.select("indicator_id")
        .dropna()
        .limit(_MAX_LISTED_INDICATORS + 1)
        .collect()
    ]
    readings = feeds.readings(
        indicator_ids if len(indicator_ids) <= _MAX_LISTED_INDICATORS else None,
        start,
        end,
    )
    return (
        usable_readings(readings, start=start, end=end)
        .join(indicators, "indicator_id")
        .join(regions, "region_id")
        .select(
            "indicator_id",
            "indicator",
            "region_id",
            "region_type",
            "date",
            "value",
            "loaded_at",
        )
    )


def select_observations(
    spark: SparkSession,
    source: str,
    region_types: Sequence[str] = ("county", "metro", "state"),
    categories: Sequence[str] = ("Valuations", "Rents"),
) -> DataFrame:
    """Return an extract of the raw feed, by default the valuations and rents of counties, metros and states."""
    return filter_readings(
        read_feeds(spark, source),
        region_types,
        categories,
        DEFAULT_SETTINGS.start,
        DEFAULT_SETTINGS.end,
    )


def month_end_values(spark: SparkSession, source: str) -> DataFrame:
    """Return the last reading of each month for every series, whether monthly or weekly."""
    return monthly_values(read_table(spark, source, "observations"))


def value_growth(spark: SparkSession, source: str) -> DataFrame:
    """Compute each series' growth over 1, 3 and 12 rows, forward-filling null values."""
    window = date_window("region_id", "indicator_id")
    return (
        month_end_values(spark, source)
        .drop("month")
        .withColumn("filled", forward_fill("value", window))
        .withColumns(row_growth("filled", window))
    )


def calendar_growth(spark: SparkSession, source: str) -> DataFrame:
    """Compute each series' growth over 1, 3 and 12 calendar months and its five-year CAGR, without filling gaps."""
    window = month_window("region_id", "indicator_id")
    rates = [
        change("value", lag_months("value", window, months)).alias(name)
        for name, months in HORIZONS.items()
    ]
    five_year_ratio = F.try_divide("value", lag_months("value", window, 60))
    return (
        month_end_values(spark, source)
        .filter("value > 0")
        .select(
            *SERIES_KEYS,
            "month",
            "value",
            *rates,
            (F.pow(five_year_ratio, 1 / 5) - 1).alias("annual_5y"),
        )
    )
