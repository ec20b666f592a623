"""Calibration of small-sample ZIP survey counts to more reliable county proportions by raking."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from homestock.kernels import calibration as kernel
from homestock.operators.skew import join_summary, split_by_group_size
from homestock.operators.winners import min_row_per_key
from homestock.plans.geography import COUNTY, get_dominant_areas
from homestock.plans.units import OCCUPIED_COLUMNS, PLACE_YEAR_KEYS, survey_counts
from homestock.sources.feeds import Feeds, read_feeds
from homestock.storage.workspace import materialize

NUM_ITERATIONS = 20
ZIPS_PER_TASK = 500_000

_COUNTY_YEAR_KEYS = ["county_code", "survey_year"]
_RAKED_SCHEMA = (
    "geo_name string, survey_year int, county_code string, counts array<double>"
)


def zips_with_county_mix(feeds: Feeds) -> DataFrame:
    """Return the four occupied-unit `counts` per inhabited ZIP and year, with its primary county's shares as `mix`."""
    columns_expr = ", ".join(OCCUPIED_COLUMNS)
    total_expr = " + ".join(OCCUPIED_COLUMNS)
    valid_counts = materialize(
        survey_counts(feeds).filter(f"least({columns_expr}) >= 0 AND {total_expr} > 0"),
        "survey-counts",
    )
    counties = valid_counts.filter(
        f"geo_level = 'county' AND least({columns_expr}) > 0"
    ).selectExpr(
        "geo_code AS county_code",
        *PLACE_YEAR_KEYS,
        f"transform(array({columns_expr}), n -> n / ({total_expr})) AS mix",
    )
    primary_counties = get_dominant_areas(
        feeds["zip_crosswalk"].filter(F.col("crosswalk_type") == COUNTY)
    )
    county_shares = min_row_per_key(
        counties, _COUNTY_YEAR_KEYS, ["geo_name", "mix"]
    ).drop("geo_name")
    return (
        valid_counts.filter("geo_level = 'zip'")
        .join(
            primary_counties.selectExpr("zip AS geo_code", "geoid AS county_code"),
            "geo_code",
        )
        .transform(join_summary, county_shares, _COUNTY_YEAR_KEYS)
        .selectExpr(
            *PLACE_YEAR_KEYS, "county_code", f"array({columns_expr}) AS counts", "mix"
        )
    )


def rake(
    zips: DataFrame,
    num_iterations: int = NUM_ITERATIONS,
    zips_per_task: int = ZIPS_PER_TASK,
) -> DataFrame:
    """Rake the output of `zips_with_county_mix`, fitting each county in one task, or across tasks if very large."""
    small_counties, large_counties = split_by_group_size(
        zips, _COUNTY_YEAR_KEYS, zips_per_task
    )
    raked = small_counties.groupBy(*_COUNTY_YEAR_KEYS).applyInArrow(
        lambda table: kernel.rake(num_iterations, table), _RAKED_SCHEMA
    )
    if large_counties is not None:
        raked = raked.unionByName(
            _rake_distributed(
                materialize(large_counties, "large-counties"), num_iterations
            )
        )
    return raked.selectExpr(
        *PLACE_YEAR_KEYS,
        "county_code",
        *(f"counts[{i}] AS {name}" for i, name in enumerate(OCCUPIED_COLUMNS)),
    )


def _rake_distributed(zips: DataFrame, num_iterations: int) -> DataFrame:
    """Rake across tasks. Fitted counts derive from four factors per county, so each iteration is one aggregation."""
    column_indices = range(len(OCCUPIED_COLUMNS))

    def build_sum_expr(array_col: str) -> str:
        return f"({' + '.join(f'{array_col}[{i}]' for i in column_indices)})"

    def apply_factors(df: DataFrame) -> DataFrame:
        scaled = df.selectExpr(
            "*",
            "zip_with(counts, factors, (count, factor) -> count * factor) AS scaled",
        )
        return scaled.selectExpr(
            "*",
            f"transform(scaled, n -> n * {build_sum_expr('counts')} / {build_sum_expr('scaled')}) AS fitted",
        )

    factor_updates = ", ".join(
        f"max(factors[{i}]) * coalesce(try_divide(sum(mix[{i}] * {build_sum_expr('counts')}), sum(fitted[{i}])), 1)"
        for i in column_indices
    )
    fitted = apply_factors(
        zips.withColumn("factors", F.lit([1.0] * len(column_indices)))
    )
    for _ in range(num_iterations):
        factors = materialize(
            fitted.groupBy(*_COUNTY_YEAR_KEYS).agg(
                F.expr(f"array({factor_updates}) AS factors")
            ),
            "factors",
        )
        fitted = apply_factors(zips.join(factors, _COUNTY_YEAR_KEYS))
    return fitted.selectExpr(*PLACE_YEAR_KEYS, "county_code", "fitted AS counts")


def rake_tenure_counts(spark: SparkSession, source: str) -> DataFrame:
    """Adjust ZIP counts of owned and rented houses and flats to county proportions, preserving each ZIP's total."""
    return rake(
        materialize(zips_with_county_mix(read_feeds(spark, source)), "zip-counts")
    )
