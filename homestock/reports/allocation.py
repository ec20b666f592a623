"""Allocation of ZIP-level measures to overlapping census tracts and counties."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from homestock.functions.numbers import finite_or_null
from homestock.operators.graph import connected_zones
from homestock.operators.packing import unzip_struct_array, zip_struct_array
from homestock.operators.sizing import estimate_num_partitions
from homestock.operators.skew import join_summary, split_by_group_size
from homestock.plans.fact import WEALTH_COLUMNS, build_fact_rows
from homestock.plans.geography import COUNTY, TRACT, get_tract_links
from homestock.plans.units import compute_survey_units
from homestock.reports.wealth import aggregate_wealth_by_zip
from homestock.sources.feeds import read_feeds, read_table
from homestock.storage.workspace import materialize

# Each ZIP-tract link row holds the ZIP's full history.
LINKS_PER_TASK = 8_000


def get_residential_overlaps(crosswalk: DataFrame, crosswalk_type: int) -> DataFrame:
    """Return the distinct overlaps with a positive residential address ratio: zip_code, geoid, res_ratio."""
    residential = crosswalk.filter(
        (F.col("crosswalk_type") == crosswalk_type)
        & (finite_or_null(F.col("res_ratio")) > 0)
    )
    return residential.selectExpr("zip AS zip_code", "geoid", "res_ratio").distinct()


def tract_shares(crosswalk: DataFrame) -> DataFrame:
    """Return each tract's share of each crosswalk ZIP, summing to 1 per ZIP. Unmatched ZIPs get a null tract."""
    overlaps = get_residential_overlaps(crosswalk, TRACT)
    totals = overlaps.groupBy("zip_code").agg(F.sum("res_ratio").alias("total"))
    matched = join_summary(overlaps, totals, "zip_code").selectExpr(
        "zip_code", "geoid AS tract", "res_ratio / total AS share"
    )
    unmatched = (
        crosswalk.selectExpr("zip AS zip_code")
        .distinct()
        .join(totals, "zip_code", "left_anti")
    )
    return matched.unionByName(
        unmatched.withColumn("share", F.lit(1.0)), allowMissingColumns=True
    )


def allocate_to_tracts(
    fact: DataFrame, crosswalk: DataFrame, links_per_task: int = LINKS_PER_TASK
) -> DataFrame:
    """Compute wealth per date and tract. `crosswalk` must be the one that the fact table was built with.

    A ZIP's history is shuffled as one row per tract and exploded only afterwards. The null tract, and skewed tracts
    with too many ZIPs for one task, skip that repartition and are partially aggregated in their ZIPs' partitions.
    """
    # Materializing gives Spark size statistics, and lets it split a ZIP with very many tracts in a skew join.
    shares = materialize(tract_shares(crosswalk), "tract-shares")
    history = F.expr("collect_list(struct(date, avm_sf, avm_mf)) AS history")
    histories = unzip_struct_array(
        aggregate_wealth_by_zip(fact).groupBy("zip_code").agg(history), "history"
    )
    regular, oversized = split_by_group_size(
        shares.filter("tract IS NOT NULL"), ["tract"], links_per_task // 4
    )
    unmatched = shares.filter("tract IS NULL")
    skewed = unmatched if oversized is None else unmatched.unionByName(oversized)
    num_partitions = estimate_num_partitions(
        fact.sparkSession, shares.count(), links_per_task
    )
    partitioned = join_summary(regular, histories, "zip_code").repartition(
        num_partitions, "tract"
    )
    return _aggregate_by_tract(partitioned).unionByName(
        _aggregate_by_tract(join_summary(skewed, histories, "zip_code"))
    )


def _aggregate_by_tract(links: DataFrame) -> DataFrame:
    return (
        zip_struct_array(links, "history")
        .selectExpr("tract", "share", "inline_outer(history)")
        .withColumn("avm_tot", F.expr("avm_sf + avm_mf"))
        .groupBy("date", "tract")
        .agg(
            F.count("*").alias("zip_count"),
            *(F.expr(f"sum({name} * share) AS {name}") for name in WEALTH_COLUMNS),
        )
    )


def tract_wealth(spark: SparkSession, source: str) -> DataFrame:
    """Allocate each ZIP's wealth to its census tracts by residential address ratio, preserving the national total."""
    feeds = read_feeds(spark, source)
    return allocate_to_tracts(build_fact_rows(feeds), feeds["zip_crosswalk"])


def apportion_units_to_counties(spark: SparkSession, source: str) -> DataFrame:
    """Apportion ZIP unit counts to counties by residential address ratio, and compare with county survey counts."""
    feeds = read_feeds(spark, source)
    places = (
        compute_survey_units(feeds)
        .withColumn("units", F.expr("units_sf + units_mf"))
        .filter("units IS NOT NULL")
    )
    places = materialize(
        places.select("geo_level", "geo_code", "zip_code", "survey_year", "units"),
        "place-units",
    )
    apportioned = places.join(
        get_residential_overlaps(feeds["zip_crosswalk"], COUNTY), "zip_code"
    ).selectExpr(
        "geoid AS county_code",
        "survey_year",
        "zip_code",
        "units * res_ratio AS apportioned",
    )
    counties = places.filter("geo_level = 'county'")
    surveyed = counties.selectExpr(
        "geo_code AS county_code", "survey_year", "units AS surveyed"
    )
    return (
        apportioned.unionByName(surveyed, allowMissingColumns=True)
        .groupBy("county_code", "survey_year")
        .agg(
            F.count_distinct("zip_code").alias("zip_count"),
            F.sum("apportioned").alias("apportioned"),
            F.sum("surveyed").alias("surveyed"),
        )
        .withColumn("ratio", F.try_divide("apportioned", "surveyed"))
    )


def crosswalk_zones(spark: SparkSession, source: str) -> DataFrame:
    """Group ZIPs into connected components by shared tract, so ZIP and tract totals compare without allocation."""
    links = get_tract_links(read_table(spark, source, "zip_crosswalk"))
    zones = connected_zones(links)
    zone_sizes = (
        join_summary(links, zones, "node")
        .groupBy("zone")
        .agg(
            F.count_distinct("node").alias("zone_zips"),
            F.count_distinct("group").alias("zone_tracts"),
        )
    )
    return join_summary(zones, zone_sizes, "zone").selectExpr(
        "node AS zip", "zone", "zone_zips", "zone_tracts"
    )
