"""County and state estimates, computed from their own price series and survey counts rather than a ZIP rollup."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from homestock.functions.numbers import null_to_zero
from homestock.operators.skew import prefilter
from homestock.plans.geography import parse_county_regions, filter_regions_by_type
from homestock.plans.panel import applicable_units
from homestock.plans.prices import load_deflator
from homestock.plans.series import monthly_values
from homestock.plans.units import UNIT_COLUMNS, compute_survey_units
from homestock.settings import DEFAULT_SETTINGS, Settings
from homestock.sources.feeds import Feeds, read_feeds


def get_survey_geo_names(regions: DataFrame, level: str) -> DataFrame:
    """Map each county or state region_id to its geo_name, the join key for the household survey."""
    if level == "county":
        return parse_county_regions(regions).selectExpr(
            "region_id", "concat(county, ', ', state) AS geo_name"
        )
    if level == "state":
        return filter_regions_by_type(regions, "state").selectExpr(
            "region_id", "region AS geo_name"
        )
    raise ValueError(f"level must be 'county' or 'state', got {level!r}")


def compute_level_wealth(
    feeds: Feeds, level: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute monthly wealth at `level`: inflation-adjusted value times housing units in the last listed survey year.

    No date filter or gap filling is applied. Regions missing from the survey keep their rows with zero wealth.
    """
    units = compute_survey_units(
        feeds, settings.survey_years[-1:], settings.repair_shares
    ).filter(F.col("geo_level") == level)
    geo_names = get_survey_geo_names(feeds["regions"], level)
    monthly = monthly_values(
        prefilter(feeds["observations"], geo_names.select("region_id")),
        settings.indicators,
    )
    with_units = monthly.join(
        geo_names.join(units.select("geo_name", *UNIT_COLUMNS), "geo_name", "left"),
        "region_id",
    )
    wealth = null_to_zero(F.col("value_inf_adj") * applicable_units()).alias("wealth")
    return (
        load_deflator(feeds["price_index"], settings.index_series)
        .deflate(with_units)
        .select(
            "region_id",
            "indicator_id",
            "date",
            "geo_name",
            "value",
            "value_inf_adj",
            *UNIT_COLUMNS,
            wealth,
        )
    )


def county_level_wealth(
    spark: SparkSession, source: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute wealth per county from its published price series."""
    return compute_level_wealth(read_feeds(spark, source), "county", settings)


def state_level_wealth(
    spark: SparkSession, source: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute wealth per state from its published price series."""
    return compute_level_wealth(read_feeds(spark, source), "state", settings)
