"""The ZIP dimension: geographic attributes and area names for each catalogued ZIP.

The region catalogue provides the region id used by a ZIP's readings, and its city. All other attributes come
from the crosswalks, which are more reliable than the catalogue's delimited labels. Each lookup is deduplicated
on its join key first, so duplicate input rows cannot fan out and inflate wealth.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from homestock.functions import labels
from homestock.functions.text import to_list
from homestock.operators.skew import join_summary
from homestock.operators.winners import min_row_per_key
from homestock.sources.feeds import Feeds, read_feeds

# Values of crosswalk_type: the type of area that a ZIP overlaps.
TRACT, COUNTY, CBSA = 1, 2, 3
MAX_METRO_RANK = 100

# ZIP attributes, in fact table column order.
PLACE_COLUMNS = (
    "metro",
    "metro_state",
    "region_type",
    "size_rank",
    "state",
    "county",
    "city",
    "ruca1",
)
DIMENSION_COLUMNS = ("region_id", *PLACE_COLUMNS[:4], "zip_code", *PLACE_COLUMNS[4:])


def filter_regions_by_type(regions: DataFrame, region_type: str) -> DataFrame:
    """Return the catalogue rows of the given region type."""
    return regions.filter(F.col("region_type") == region_type)


def parse_regions(regions: DataFrame) -> DataFrame:
    """Parse ZIP, metro and state labels into columns. Other region types get nulls."""
    tokens = F.col("tokens")
    region_type = F.col("region_type")
    is_zip = (region_type == "zip") & tokens.isNotNull()
    is_metro = region_type == "metro"
    state = (
        F.when(is_zip, labels.extract_state(tokens))
        .when(region_type == "state", F.col("region"))
        .when(is_metro & (F.size(tokens) == 2), F.get(tokens, 1))
    )
    return regions.withColumn("tokens", labels.split_label("region")).select(
        "region_id",
        "region_type",
        F.when(is_zip, F.size(tokens)).alias("region_str_len"),
        F.when(is_zip, labels.label_zip("region")).alias("zip_code"),
        state.alias("state"),
        F.when(is_zip, labels.extract_county(tokens)).alias("county"),
        F.when(is_zip, labels.extract_city(tokens)).alias("city"),
        F.when(is_zip, labels.extract_metro(tokens))
        .when(is_metro, F.get(tokens, 0))
        .alias("metro"),
    )


def parse_zip_regions(regions: DataFrame) -> DataFrame:
    """Return the region_id, zip_code and city of each catalogued ZIP. The dimension uses no other label fields."""
    city = labels.extract_city(labels.split_label("region"))
    zip_code = labels.label_zip("region")
    return filter_regions_by_type(regions, "zip").select(
        "region_id", zip_code.alias("zip_code"), city.alias("city")
    )


def parse_county_regions(regions: DataFrame) -> DataFrame:
    """Return the region_id, county and state of each catalogued county, from its `name; state; metro` label."""
    tokens = labels.split_label("region")
    return filter_regions_by_type(regions, "county").select(
        "region_id", F.get(tokens, 0).alias("county"), F.get(tokens, 1).alias("state")
    )


def _largest_overlap(predicate: str = "true") -> Column:
    """Aggregate to the crosswalk row with the highest address share. Null and NaN rank last; highest geoid on ties."""
    return F.expr(
        f"max(struct(nanvl(tot_ratio, NULL) AS tot_ratio, geoid, state)) FILTER (WHERE {predicate})"
    )


def get_dominant_areas(crosswalk: DataFrame) -> DataFrame:
    """Return the area with the highest address share and the candidate count, per ZIP and area type."""
    return (
        crosswalk.groupBy("zip", "crosswalk_type")
        .agg(
            _largest_overlap().alias("area"),
            F.count_distinct("geoid").alias("candidates"),
        )
        .select(
            "zip",
            "crosswalk_type",
            "area.geoid",
            "area.state",
            "area.tot_ratio",
            "candidates",
        )
    )


def get_tract_links(crosswalk: DataFrame) -> DataFrame:
    """Return the distinct overlaps of ZIPs (`node`) and census tracts (`group`), which define ZIP adjacency."""
    return (
        crosswalk.filter(F.col("crosswalk_type") == TRACT)
        .selectExpr("zip AS node", "geoid AS group")
        .distinct()
    )


def get_area_names(feeds: Feeds) -> DataFrame:
    """Return each ZIP in the CBSA crosswalk with its state and the code and name of its dominant CBSA and county."""
    is_cbsa = f"crosswalk_type = {CBSA}"
    is_county = f"crosswalk_type = {COUNTY}"
    area_codes = (
        feeds["zip_crosswalk"]
        .filter(f"{is_cbsa} OR {is_county}")
        .groupBy("zip")
        .agg(
            _largest_overlap(is_cbsa).alias("cbsa"),
            _largest_overlap(is_county).alias("county"),
        )
        .filter("cbsa IS NOT NULL")
        .selectExpr(
            "zip AS zip_code",
            "cbsa.state",
            "cbsa.geoid AS cbsa_code",
            "county.geoid AS county_code",
        )
    )
    cbsa_titles = (
        feeds["cbsa_delineation"]
        .filter("central_outlying = 'Central'")
        .groupBy("cbsa_code")
        .agg(F.min("cbsa_title").alias("cbsa_title"))
    )
    counties = (
        feeds["county_fips"]
        .groupBy(F.concat("state_fp", "county_fp").alias("county_code"))
        .agg(F.min("county").alias("county"))
    )
    enriched = join_summary(
        join_summary(area_codes, cbsa_titles, "cbsa_code", "left"),
        counties,
        "county_code",
        "left",
    )
    return enriched.selectExpr(
        "zip_code", "state", "cbsa_code", "cbsa_title", "county_code", "county"
    )


def build_metro_keys(metro_map: DataFrame, max_rank: int = MAX_METRO_RANK) -> DataFrame:
    """Return the largest metro per principal city and state, among those ranked `max_rank` or better."""
    candidates = metro_map.filter(
        F.col("region_name").isNotNull() & (F.col("size_rank") <= max_rank)
    ).select(
        F.substring_index("region_name", ",", 1).alias("match_name"),
        F.explode_outer(to_list(F.col("msa_state_name"))).alias("state"),
        F.col("region_name").alias("metro"),
        F.col("state_name").alias("metro_state"),
        "size_rank",
    )
    order_by = ["size_rank", "metro", "metro_state IS NULL AS stateless", "metro_state"]
    return min_row_per_key(candidates, ["match_name", "state"], order_by).selectExpr(
        *candidates.columns
    )


def build_crosswalk_zips(feeds: Feeds) -> DataFrame:
    """Build the dimension rows that have a ZIP code. If several regions share a ZIP, the lowest region_id is kept."""
    zip_regions = min_row_per_key(
        parse_zip_regions(feeds["regions"]), ["zip_code"], ["region_id", "city"]
    )
    return (
        get_area_names(feeds)
        .withColumns(
            {
                "match_name": labels.leading_town("cbsa_title"),
                "region_type": F.lit("zip"),
            }
        )
        .transform(
            join_summary,
            build_metro_keys(feeds["metro_map"]),
            ["match_name", "state"],
            "left",
        )
        .join(zip_regions, "zip_code", "left")
        .join(feeds["ruca"].select("zip_code", "ruca1"), "zip_code", "left")
        .selectExpr(*DIMENSION_COLUMNS)
    )


def build_catalogue_zips(feeds: Feeds, crosswalk_zips: DataFrame) -> DataFrame:
    """Build the dimension rows that have a region id. Regions not in `crosswalk_zips` keep only their city."""
    zip_regions = parse_zip_regions(feeds["regions"]).selectExpr(
        "region_id", "'zip' AS region_type", "city"
    )
    return zip_regions.join(
        crosswalk_zips.drop("region_type", "city"), "region_id", "left"
    ).select(*DIMENSION_COLUMNS)


def build_zip_dimension(feeds: Feeds) -> DataFrame:
    """Union all catalogued ZIP regions, ZIPs found only in the crosswalks, and top metros with no matching ZIP."""
    crosswalk_zips = build_crosswalk_zips(feeds)
    join_keys = (
        get_area_names(feeds)
        .select(labels.leading_town("cbsa_title").alias("match_name"), "state")
        .distinct()
    )
    unmatched_metros = build_metro_keys(feeds["metro_map"]).join(
        join_keys, ["match_name", "state"], "left_anti"
    )
    return (
        build_catalogue_zips(feeds, crosswalk_zips)
        .unionByName(crosswalk_zips.filter("region_id IS NULL"))
        .unionByName(
            unmatched_metros.select("metro", "metro_state", "size_rank"),
            allowMissingColumns=True,
        )
    )


def parse_region_labels(spark: SparkSession, source: str) -> DataFrame:
    """Parse each catalogue label into ZIP code, state, county, city and metro."""
    return parse_regions(read_feeds(spark, source)["regions"])


def dominant_crosswalk(spark: SparkSession, source: str) -> DataFrame:
    """Return the tract, county and metro area with the highest share of each ZIP's addresses."""
    return get_dominant_areas(read_feeds(spark, source)["zip_crosswalk"])


def zip_area_names(spark: SparkSession, source: str) -> DataFrame:
    """Return each ZIP with its state and the names of its dominant metro area and county."""
    return get_area_names(read_feeds(spark, source))


def top_metro_keys(spark: SparkSession, source: str) -> DataFrame:
    """Return the join keys that match ZIPs to the 100 largest metros."""
    return build_metro_keys(read_feeds(spark, source)["metro_map"])


def zip_geography(spark: SparkSession, source: str) -> DataFrame:
    """Return the ten-column ZIP dimension, including unmatched rows from every input."""
    return build_zip_dimension(read_feeds(spark, source))
