"""Revisions to the estimate as data arrives: point-in-time comparisons and the impact of the next delivery."""

from __future__ import annotations

from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from homestock.functions.numbers import change
from homestock.operators.winners import max_row_per_key
from homestock.plans.delivery import delivered_records, with_delivery
from homestock.plans.fact import build_fact_rows
from homestock.plans.units import PLACE_YEAR_KEYS, UNIT_COLUMNS, compute_survey_units
from homestock.session import run_concurrently
from homestock.settings import DEFAULT_SETTINGS, Settings
from homestock.sources.feeds import Feeds, read_feeds


def compare_estimates(**inputs: tuple[Feeds, Settings]) -> DataFrame:
    """Compare two named estimates' row counts and wealth per date and state. `ratio` is second wealth over first."""

    def build_estimate(name: str) -> DataFrame:
        return build_fact_rows(*inputs[name], by_zip=False).selectExpr(
            "date", "state", "avm_tot", f"'{name}' AS basis"
        )

    first, second = run_concurrently(build_estimate, inputs)
    return (
        first.unionByName(second)
        .groupBy("date", "state")
        .agg(
            *(F.expr(f"count_if(basis = '{name}') AS rows_{name}") for name in inputs),
            *(
                F.expr(f"sum(avm_tot) FILTER (WHERE basis = '{name}') AS wealth_{name}")
                for name in inputs
            ),
        )
        .withColumn(
            "ratio", F.try_divide(*(f"wealth_{name}" for name in reversed(inputs)))
        )
    )


def wealth_as_known(
    spark: SparkSession,
    source: str,
    as_of: date = date(2023, 1, 1),
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Compare state wealth before `as_of` as estimated from the readings loaded by then and from all readings."""
    feeds = read_feeds(spark, source)
    as_of_observations = feeds["observations"].filter(
        f"loaded_at < TIMESTAMP_NTZ '{as_of}'"
    )
    as_of_feeds = feeds.replacing(observations=as_of_observations)
    return compare_estimates(
        then=(as_of_feeds, settings), now=(feeds, settings)
    ).filter(F.col("date") < as_of)


def extend_settings_for_delivery(feeds: Feeds, settings: Settings) -> Settings:
    """Extend the settings to the delivery's latest reading and to survey years with both ACS tables delivered.

    A reading dated after its landing date is a data error and does not extend the end date.
    """
    readings = delivered_records(feeds, "observations").filter(
        F.col("indicator_id").isin(*settings.indicators)
    )
    (max_date,) = readings.filter("date <= date(landed_at)").agg(F.max("date")).first()
    vacancy, tenure = (
        delivered_records(feeds, name).select("survey_year")
        for name in ("acs_vacancy", "acs_tenure")
    )
    years = {
        year
        for (year,) in vacancy.intersect(tenure)
        .filter("survey_year BETWEEN 1 AND 9999")
        .collect()
    }
    survey_years = (
        *settings.survey_years,
        *sorted(years.difference(settings.survey_years)),
    )
    return replace(
        settings,
        end=settings.end and max(settings.end, max_date or date.min),
        survey_years=survey_years,
    )


def delivery_impact(
    spark: SparkSession, source: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compare state wealth before and after the full delivery: readings, survey, crosswalks, code lists, price index.

    Both estimates use the extended end date, so a new month appears with zero `rows_before`.
    """
    feeds = read_feeds(spark, source)
    extended_settings = extend_settings_for_delivery(feeds, settings)
    before = feeds, replace(settings, end=extended_settings.end)
    return compare_estimates(
        before=before, after=(with_delivery(feeds), extended_settings)
    )


def new_survey_units(spark: SparkSession, source: str) -> DataFrame:
    """Compute own-use units from the delivered survey, and their change since each place's latest stored survey."""
    feeds = read_feeds(spark, source)
    feeds_without_surveys = feeds.replacing(
        **{name: feeds[name].filter("false") for name in ("acs_tenure", "acs_vacancy")}
    )
    previous = max_row_per_key(
        compute_survey_units(feeds),
        ["geo_name"],
        ["survey_year AS previous_year", "units_sf + units_mf AS previous_units"],
    )
    return (
        compute_survey_units(with_delivery(feeds_without_surveys))
        .select(*PLACE_YEAR_KEYS, "geo_level", *UNIT_COLUMNS)
        .join(previous, "geo_name", "left")
        .withColumn("change", change(F.expr("units_sf + units_mf"), "previous_units"))
    )
