"""Totals, rankings and growth of home wealth."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from homestock.functions.labels import map_label
from homestock.operators.growth import date_window, month_window, lag_months, row_growth
from homestock.plans.fact import WEALTH_COLUMNS, build_fact_rows
from homestock.plans.panel import applicable_units
from homestock.sources.feeds import read_feeds
from homestock.storage.sinks import replace_folder
from homestock.storage.workspace import (
    intermediates,
    materialize,
    resolve_output_folder,
)

# County names are not unique across states, and metros cross state lines.
ROLLUP_LEVELS = {
    "county": ("state", "county"),
    "metro": ("metro",),
    "state": ("state",),
    "division": ("region",),
    "nation": (),
}

# Inclusive range of primary rural-urban commuting area (RUCA) codes for each class.
RUCA_CODE_RANGES = {
    "metropolitan": (1, 3),
    "micropolitan": (4, 6),
    "small_town": (7, 9),
    "rural": (10, 10),
}


def _sum_columns(*names: str) -> list[Column]:
    return [F.sum(name).alias(name) for name in names]


def aggregate_wealth_by_zip(fact: DataFrame, *geo_cols: str) -> DataFrame:
    """Sum the three wealth columns across indicators per date and ZIP, keeping the given geography columns."""
    return fact.groupBy("zip_code", "date", *geo_cols).agg(
        *_sum_columns(*WEALTH_COLUMNS)
    )


def zip_growth(fact: DataFrame, numerator: str | None = None) -> DataFrame:
    """Compute each ZIP's totals and nine growth rates. If set, `numerator` is the numerator column of every rate."""
    rates = {
        f"{horizon}_{wealth_col.removeprefix('avm_')}": rate
        for wealth_col in WEALTH_COLUMNS
        for horizon, rate in row_growth(
            wealth_col, date_window("zip_code"), numerator
        ).items()
    }
    return aggregate_wealth_by_zip(fact).withColumns(rates)


def roll_up(fact: DataFrame) -> DataFrame:
    """Aggregate wealth and ZIP counts per date at every level of `ROLLUP_LEVELS`."""
    geo_cols = ("region", "state", "county", "metro")
    # A ZIP is in one area per level, so ZIP counts are additive and the grouping sets expand only pre-aggregated rows.
    pre_aggregated = (
        aggregate_wealth_by_zip(fact, *geo_cols)
        .groupBy("date", *geo_cols)
        .agg(F.count("*").alias("zip_count"), *_sum_columns(*WEALTH_COLUMNS))
    )
    when_clauses = " ".join(
        f"WHEN grouping({keys[-1]}) = 0 THEN '{level}'"
        for level, keys in ROLLUP_LEVELS.items()
        if keys
    )
    return (
        pre_aggregated.groupingSets(
            [("date", *keys) for keys in ROLLUP_LEVELS.values()], "date", *geo_cols
        )
        .agg(
            F.expr(f"CASE {when_clauses} ELSE 'nation' END AS level"),
            *_sum_columns("zip_count", *WEALTH_COLUMNS),
        )
        .select("level", "date", *geo_cols, "zip_count", *WEALTH_COLUMNS)
    )


def state_growth(fact: DataFrame) -> DataFrame:
    """Compute wealth per state and date, its national share, and its growth over the dates present for that state."""
    return (
        fact.groupBy("state", "date")
        .agg(F.sum("avm_tot").alias("wealth"))
        .withColumn(
            "national_share",
            F.try_divide("wealth", F.sum("wealth").over(Window.partitionBy("date"))),
        )
        .withColumns(row_growth("wealth", date_window("state")))
    )


def latest_by_zip(fact: DataFrame) -> DataFrame:
    """Return each ZIP on the table's latest date, with a map label, its totals and growth over twelve periods."""
    geo_cols = ("state", "county", "city", "metro", "region")
    latest_rows = (
        aggregate_wealth_by_zip(fact, *geo_cols)
        .withColumn("yoy", row_growth("avm_tot", date_window("zip_code"))["yoy"])
        .withColumn("next_date", F.lead("date").over(date_window("zip_code")))
        .filter("next_date IS NULL")
        .select(
            "zip_code",
            "date",
            map_label("zip_code").alias("geo_label"),
            *geo_cols,
            *WEALTH_COLUMNS,
            "yoy",
        )
    )
    latest_rows = materialize(latest_rows, "last-rows")
    return latest_rows.filter(F.col("date") == latest_rows.agg(F.max("date")).scalar())


def wealthiest_zips(fact: DataFrame, count: int = 10) -> DataFrame:
    """Return the top `count` ZIPs by wealth per date and state, with their share of the state's positive ZIP wealth."""
    zips = aggregate_wealth_by_zip(
        fact.filter("state IS NOT NULL AND date IS NOT NULL"), "state"
    ).filter("avm_tot > 0")
    zips = materialize(
        zips.select("date", "state", "zip_code", "avm_tot"), "zip-wealth"
    )
    # Join the total rather than using a window, so that each task can keep only its local top N before the shuffle.
    totals = zips.groupBy("date", "state").agg(F.sum("avm_tot").alias("state_wealth"))
    rank = F.row_number().over(
        Window.partitionBy("date", "state").orderBy(F.desc("avm_tot"), "zip_code")
    )
    return (
        zips.withColumn("position", rank)
        .filter(F.col("position") <= count)
        .join(totals, ["date", "state"])
        .withColumn("state_share", F.expr("avm_tot / state_wealth"))
        .selectExpr(
            "date", "state", "position", "zip_code", "avm_tot AS wealth", "state_share"
        )
    )


def rank_metros(fact: DataFrame) -> DataFrame:
    """Rank the top metros by wealth on each 31 December, with the year-over-year change in rank."""
    prior_year_window = Window.partitionBy("metro").orderBy("year").rangeBetween(-1, -1)
    return (
        fact.filter("month(date) = 12 AND day(date) = 31 AND metro IS NOT NULL")
        .groupBy(F.year("date").alias("year"), "metro")
        .agg(
            F.sum("avm_tot").alias("wealth"),
            F.expr("sum(coalesce(units_sf, 0) + coalesce(units_mf, 0)) AS units"),
        )
        .withColumn("wealth_per_unit", F.try_divide("wealth", "units"))
        .withColumn(
            "position",
            F.row_number().over(
                Window.partitionBy("year").orderBy(F.desc("wealth"), "metro")
            ),
        )
        .withColumn(
            "places_gained",
            F.first("position").over(prior_year_window) - F.col("position"),
        )
    )


def wealth_by_rurality(fact: DataFrame) -> DataFrame:
    """Pivot wealth per date and Census division into one column per class of `RUCA_CODE_RANGES`, plus `uncoded`."""
    when_clauses = " ".join(
        f"WHEN ruca1 BETWEEN {low} AND {high} THEN '{name}'"
        for name, (low, high) in RUCA_CODE_RANGES.items()
    )
    class_sums = [
        F.expr(f"sum(if(rurality = '{name}', avm_tot, 0)) AS {name}")
        for name in (*RUCA_CODE_RANGES, "uncoded")
    ]
    return (
        fact.withColumn("rurality", F.expr(f"CASE {when_clauses} ELSE 'uncoded' END"))
        .groupBy("date", "region")
        .agg(*class_sums, F.sum("avm_tot").alias("total"))
        .withColumn("rural_share", F.try_divide("rural", "total"))
    )


def decompose_growth(fact: DataFrame) -> DataFrame:
    """Decompose each state's twelve-month change in real wealth into three additive effects.

    The effects are applied in order: nominal values, the price index, then housing units. Only ZIPs present at both
    month ends are included, so changes in coverage do not affect the result.
    """
    current = F.struct(
        F.col("value"),
        F.col("chained_dollar_index").alias("prices"),
        applicable_units().alias("homes"),
    )
    return (
        fact.withColumn("now", current)
        .filter("date = last_day(date) AND now.homes IS NOT NULL AND now.prices != 0")
        .withColumn(
            "past",
            lag_months("now", month_window("zip_code", "indicator_id", day="date"), 12),
        )
        .filter("past IS NOT NULL")
        .groupBy("date", "indicator_id", "state")
        .agg(
            F.count("*").alias("pairs"),
            F.expr(
                "sum((now.value - past.value) * past.homes / past.prices) AS price_effect"
            ),
            F.expr(
                "sum(now.value * past.homes * (1 / now.prices - 1 / past.prices)) AS inflation_effect"
            ),
            F.expr(
                "sum((now.homes - past.homes) * now.value / now.prices) AS units_effect"
            ),
        )
        .withColumn(
            "total_change", F.expr("price_effect + inflation_effect + units_effect")
        )
    )


def wealth_rollup(spark: SparkSession, source: str) -> DataFrame:
    """Roll up ZIP wealth to county, metro, state, Census division and nation for every date."""
    return roll_up(build_fact_rows(read_feeds(spark, source)))


def state_wealth_growth(spark: SparkSession, source: str) -> DataFrame:
    """Build the main report: real own-use home wealth per state and date, its national share and its growth."""
    return state_growth(build_fact_rows(read_feeds(spark, source)))


def zip_wealth_growth(spark: SparkSession, source: str) -> DataFrame:
    """Compute each ZIP's wealth per date and the core table's nine growth rates, without publishing any table."""
    return zip_growth(build_fact_rows(read_feeds(spark, source)))


def legacy_wealth_growth(spark: SparkSession, source: str) -> DataFrame:
    """Compute the nine ZIP growth rates with single-family wealth in every numerator, to reconcile legacy reports."""
    return zip_growth(build_fact_rows(read_feeds(spark, source)), numerator="avm_sf")


@intermediates()
def map_snapshot(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Write the dashboard map extract to `target`, ordered by ZIP, and return it."""
    extract = latest_by_zip(build_fact_rows(read_feeds(spark, source)))
    return replace_folder(
        extract.orderBy("zip_code"), resolve_output_folder(spark, target, "map")
    )


def top_zips(spark: SparkSession, source: str, count: int = 10) -> DataFrame:
    """Report the wealthiest ZIPs of each state on each date."""
    return wealthiest_zips(build_fact_rows(read_feeds(spark, source)), count)


def metro_ranking(spark: SparkSession, source: str) -> DataFrame:
    """Report the wealth ranking of the top metros at each year end."""
    return rank_metros(build_fact_rows(read_feeds(spark, source)))


def rural_urban_wealth(spark: SparkSession, source: str) -> DataFrame:
    """Report wealth by Census division and rural-urban class over time."""
    return wealth_by_rurality(build_fact_rows(read_feeds(spark, source)))


def growth_decomposition(spark: SparkSession, source: str) -> DataFrame:
    """Attribute each state's year-over-year change in wealth to home prices, inflation and housing units."""
    return decompose_growth(build_fact_rows(read_feeds(spark, source)))
