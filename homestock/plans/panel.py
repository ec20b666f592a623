"""Build the ZIP panel of monthly values, geography and housing unit counts, and impute missing values.

Totals over a sparse panel would change whenever coverage does. Each ZIP therefore gets a value for
every date observed in any ZIP, imputed from its county mean with the state mean as a fallback.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from homestock.functions.states import census_division
from homestock.operators.asof import nearest_version_sql
from homestock.operators.growth import array_growth_exprs
from homestock.operators.impute import fill_histories, compute_group_means
from homestock.plans.geography import (
    PLACE_COLUMNS,
    build_catalogue_zips,
    build_crosswalk_zips,
)
from homestock.plans.series import (
    get_latest_per_month,
    get_latest_per_month_by_region,
    usable_readings,
)
from homestock.plans.units import UNIT_COLUMNS, collect_zip_surveys
from homestock.session import transient_shuffles
from homestock.settings import CONDO, DEFAULT_SETTINGS, HOUSE, Settings
from homestock.sources.feeds import Feeds, read_feeds
from homestock.storage.workspace import materialize

CELL_KEYS = ("date", "indicator_id")
GRAIN_KEYS = (*CELL_KEYS, "zip_code")
FILL_LEVELS = ("state", "county")
OBSERVED = "observed"
SOURCES = (OBSERVED, *reversed(FILL_LEVELS))


def applicable_units() -> Column:
    """Return the unit count for a row's indicator: single-family for houses, multi-family for condos."""
    return F.expr(
        f"CASE indicator_id WHEN '{HOUSE}' THEN units_sf WHEN '{CONDO}' THEN units_mf END"
    )


def select_monthly_readings(observations: DataFrame, settings: Settings) -> DataFrame:
    """Return the latest reading per series and month for the configured indicators and date range."""
    return get_latest_per_month(
        usable_readings(observations, settings.indicators, settings.start, settings.end)
    )


def _load_monthly_readings(feeds: Feeds, settings: Settings) -> DataFrame:
    return select_monthly_readings(
        feeds.readings(settings.indicators, settings.start, settings.end), settings
    )


def load_values_with_geography(
    feeds: Feeds, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Load the monthly values of regions mapped to a crosswalk ZIP, with their geography columns."""
    return _load_monthly_readings(feeds, settings).join(
        build_crosswalk_zips(feeds), "region_id"
    )


def build_surveyed_zips(feeds: Feeds, settings: Settings) -> DataFrame:
    """Return one row per surveyed ZIP that has a region_id, with geography, Census division (`region`) and `surveys`."""
    return (
        build_crosswalk_zips(feeds)
        .filter("region_id IS NOT NULL")
        .join(collect_zip_surveys(feeds, settings), "zip_code")
        .withColumn("region", census_division(F.col("state")))
    )


def _nearest_survey_sql(date_sql: str, settings: Settings) -> str:
    return nearest_version_sql(
        date_sql, "surveys", "vintage", len(settings.survey_years)
    )


def _has_homes_sql(survey_sql: str) -> str:
    return f"({survey_sql}.units_sf > 0 OR {survey_sql}.units_mf > 0)"


def _with_nearest_survey(df: DataFrame, date_sql: str, settings: Settings) -> DataFrame:
    """Replace `surveys` with the vintage and unit counts of the survey nearest to the date `date_sql`."""
    with_survey = df.withColumn(
        "survey", F.expr(_nearest_survey_sql(date_sql, settings))
    )
    return with_survey.selectExpr("*", "survey.*").drop("surveys", "survey")


def attach_units(monthly: DataFrame, zips: DataFrame, settings: Settings) -> DataFrame:
    """Add geography and the nearest survey's unit counts to monthly rows, keeping rows with a positive count."""
    return _with_nearest_survey(
        monthly.join(zips, "region_id"), "date", settings
    ).filter("units_sf > 0 OR units_mf > 0")


def build_sparse_panel(
    feeds: Feeds, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Build the panel before imputation, as a single lazy plan for jobs that read it only once."""
    return attach_units(
        _load_monthly_readings(feeds, settings),
        build_surveyed_zips(feeds, settings),
        settings,
    )


@dataclass(frozen=True)
class Panel:
    """The sparse panel, materialized with one row per ZIP and indicator because imputation takes several passes.

    Each row of `histories` holds the ZIP's geography, its surveys, its `latest_date` across all indicators, and
    `readings`: an array of (date, value) whose size is bounded because it has at most one entry per month.
    """

    histories: DataFrame
    settings: Settings

    def valued_cells(self, by_zip: bool = True) -> DataFrame:
        """Return one row per observed or imputed cell, with its `source`, `index` in the series and growth rates.

        Imputed cells use the unit counts of the ZIP's latest reading. The result is partitioned by ZIP; jobs that
        never group by ZIP can pass `by_zip=False` to skip that shuffle.
        """
        cells = (
            fill_histories(
                self.histories,
                "zip_code" if by_zip else None,
                "indicator_id",
                FILL_LEVELS,
            )
            # A non-outer explode would add an empty-array filter that evaluates the imputation a second time.
            .selectExpr("*", "posexplode_outer(cells) AS (position, cell)")
            .filter("position IS NOT NULL")
            .selectExpr(
                "* EXCEPT (cells, position, cell)",
                "cell.date",
                "cell.value",
                f"elt(cell.tier + 1, {', '.join(map(repr, SOURCES))}) AS source",
                "bigint(position) AS index",
                *array_growth_exprs("cells", "position"),
            )
        )
        return _with_nearest_survey(
            cells, f"if(source = '{OBSERVED}', date, latest_date)", self.settings
        )


def pack_panel(monthly: DataFrame, zips: DataFrame, settings: Settings) -> Panel:
    """Materialize the monthly rows that have housing units as a `Panel`. `zips` comes from `build_surveyed_zips`."""
    per_indicator = [
        F.collect_list(
            F.when(F.col("indicator_id") == indicator, F.expr("struct(date, value)"))
        )
        for indicator in settings.indicators
    ]
    filtered_readings_sql = f"filter(readings, reading -> {_has_homes_sql(_nearest_survey_sql('reading.date', settings))})"
    all_have_homes_sql = f"forall(surveys, survey -> {_has_homes_sql('survey')})"
    histories = (
        monthly.groupBy("region_id")
        .agg(
            F.array(*per_indicator).alias("series"),
            F.lit(list(settings.indicators)).alias("indicators"),
        )
        # The readings are already partitioned by region; the sort-merge hint prevents Spark from broadcasting them.
        .join(zips.hint("merge"), "region_id")
        .withColumn(
            "series",
            F.expr(
                f"if({all_have_homes_sql}, series, transform(series, readings -> {filtered_readings_sql}))"
            ),
        )
        .selectExpr("*", "array_max(flatten(series).date) AS latest_date")
        .selectExpr(
            "*", "inline(arrays_zip(indicators, series)) AS (indicator_id, readings)"
        )
        .drop("series", "indicators")
    )
    with transient_shuffles(monthly.sparkSession):
        return Panel(
            materialize(histories, "zip-histories").filter("latest_date IS NOT NULL"),
            settings,
        )


def load_panel(
    feeds: Feeds, settings: Settings = DEFAULT_SETTINGS, zips: DataFrame | None = None
) -> Panel:
    """Load the panel from raw feeds. `zips` may extend `build_surveyed_zips` with columns to include in each cell."""
    filter_args = settings.indicators, settings.start, settings.end
    monthly = get_latest_per_month_by_region(
        usable_readings(feeds.readings(*filter_args), *filter_args)
    )
    return pack_panel(
        monthly,
        build_surveyed_zips(feeds, settings) if zips is None else zips,
        settings,
    )


def monthly_observations(spark: SparkSession, source: str) -> DataFrame:
    """Return the monthly house and condo values of ZIP regions, with their geography."""
    feeds = read_feeds(spark, source)
    zips = build_catalogue_zips(feeds, build_crosswalk_zips(feeds))
    with_geography = _load_monthly_readings(feeds, DEFAULT_SETTINGS).join(
        zips, "region_id"
    )
    return with_geography.select(
        *CELL_KEYS, "region_id", "zip_code", "value", *PLACE_COLUMNS
    )


def attach_nearest_units(spark: SparkSession, source: str) -> DataFrame:
    """Return the monthly values of ZIPs that have housing units, with the counts from the survey nearest in time."""
    sparse_panel = build_sparse_panel(read_feeds(spark, source))
    return sparse_panel.select(
        *GRAIN_KEYS, "region_id", "value", *PLACE_COLUMNS, "vintage", *UNIT_COLUMNS
    )


def impute_panel(spark: SparkSession, source: str) -> DataFrame:
    """Return the date x indicator x ZIP grid, imputing gaps from the county mean or, failing that, the state mean."""
    cells = load_panel(read_feeds(spark, source)).valued_cells()
    return cells.select(
        *GRAIN_KEYS, "region_id", "value", "source", *PLACE_COLUMNS, *UNIT_COLUMNS
    )


def county_state_means(spark: SparkSession, source: str) -> DataFrame:
    """Return the county and state means used for imputation, with the number of ZIPs contributing to each."""
    means = compute_group_means(
        build_sparse_panel(read_feeds(spark, source)), CELL_KEYS, FILL_LEVELS
    )
    counties = (
        means["county"]
        .filter("mean_value IS NOT NULL")
        .withColumn("level", F.lit("county"))
    )
    states = means["state"].withColumn("level", F.lit("state"))
    return counties.unionByName(states, allowMissingColumns=True).selectExpr(
        "level", *CELL_KEYS, *FILL_LEVELS, "donor_count AS zip_count", "mean_value"
    )
