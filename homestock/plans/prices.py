"""Inflation adjustment: convert nominal values to real dollars using the price index nearest in time."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from homestock.errors import FeedError
from homestock.functions.text import to_date, to_number
from homestock.operators.asof import build_nearest_date_lookup
from homestock.plans.series import SERIES_KEYS, monthly_values
from homestock.settings import DEFAULT_SETTINGS, HOME_VALUES
from homestock.sources.feeds import read_feeds

INDEX_BASE = 100


@dataclass(frozen=True)
class Deflator:
    """A validated price index, expanded into a daily lookup table from its first date to its last.

    Days are counted from 1970-01-01. The table has one narrow row per day and years have four digits,
    so its size is bounded and it can be broadcast, which avoids shuffling the rows being deflated.
    """

    calendar: DataFrame
    first_day: int
    last_day: int

    def deflate(self, df: DataFrame) -> DataFrame:
        """Add `chained_dollar_index` and `value_inf_adj` to a DataFrame with `date` and `value` columns."""
        clamped_day = F.expr(
            f"greatest({self.first_day}, least({self.last_day}, unix_date(date)))"
        )
        return (
            df.withColumn("index_day", clamped_day)
            .join(F.broadcast(self.calendar), "index_day", "left")
            .drop("index_day")
            .withColumn("value_inf_adj", F.try_divide("value", "chained_dollar_index"))
        )


def load_deflator(
    price_index: DataFrame, series_id: str = DEFAULT_SETTINGS.index_series
) -> Deflator:
    """Load one index series. Raise `FeedError` on any unparseable entry, since the index scales every result."""
    index_points = price_index.filter(F.col("series_id") == series_id).withColumns(
        {
            "index_day": F.unix_date(to_date(F.col("date"))),
            "chained_dollar_index": to_number(F.trim("value")) / INDEX_BASE,
        }
    )
    summary = index_points.selectExpr(
        "min(struct(date, value)) FILTER (WHERE index_day IS NULL OR chained_dollar_index IS NULL) AS unreadable",
        "coalesce(min(index_day), 0) AS first_day",
        "coalesce(max(index_day), 0) AS last_day",
    ).first()
    if invalid_row := summary.unreadable:
        raise FeedError(
            "price_index",
            f"{series_id} has an unreadable entry: {invalid_row.date!r}, {invalid_row.value!r}",
        )
    calendar = build_nearest_date_lookup(
        index_points, ["series_id"], "index_day"
    ).select("index_day", "chained_dollar_index")
    return Deflator(calendar, summary.first_day, summary.last_day)


def deflate_values(spark: SparkSession, source: str) -> DataFrame:
    """Return the monthly house and condo values of all regions in real dollars."""
    feeds = read_feeds(spark, source)
    deflated = load_deflator(feeds["price_index"]).deflate(
        monthly_values(feeds.readings(HOME_VALUES))
    )
    return deflated.select(
        *SERIES_KEYS, "date", "value", "chained_dollar_index", "value_inf_adj"
    )
