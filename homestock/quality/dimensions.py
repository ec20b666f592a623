"""Data quality checks on the geography and household survey, where one bad row affects a ZIP's entire history."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from homestock.functions.numbers import finite_or_null
from homestock.operators.skew import join_summary
from homestock.operators.winners import min_row_per_key
from homestock.plans.geography import (
    get_area_names,
    build_crosswalk_zips,
    parse_regions,
    filter_regions_by_type,
)
from homestock.plans.series import usable_readings
from homestock.plans.units import PLACE_YEAR_KEYS, compute_survey_units, with_cells
from homestock.settings import DEFAULT_SETTINGS, Settings
from homestock.sources.feeds import read_feeds
from homestock.sources.schemas import TENURE_COLUMNS, VACANCY_COLUMNS

# Maps each rule name to the survey line holding a total and the component lines that should sum to it.
Rules = dict[str, tuple[int, Sequence[int]]]
VACANCY_RULES: Rules = {"vacant": (1, range(2, 9))}
TENURE_RULES: Rules = {
    "occupied": (1, (2, 13)),
    "owned": (2, range(3, 13)),
    "rented": (13, range(14, 24)),
}
ROUNDING_TOLERANCE = 0.5


def geography_audit(spark: SparkSession, source: str) -> DataFrame:
    """Return one row per mismatch between the region catalogue and crosswalks; each omits or misattributes wealth."""
    feeds = read_feeds(spark, source)
    zip_regions = parse_regions(filter_regions_by_type(feeds["regions"], "zip"))
    areas = get_area_names(feeds)
    regions_per_zip = zip_regions.groupBy("zip_code").agg(F.count("*").alias("claims"))
    crosswalk_areas = areas.selectExpr(
        "zip_code", "true AS mapped", "state AS mapped_state", "county AS mapped_county"
    )
    issues = (
        join_summary(
            zip_regions,
            regions_per_zip.join(crosswalk_areas, "zip_code", "left"),
            "zip_code",
            "left",
        )
        .selectExpr(
            "region_id",
            "zip_code",
            """stack(5,
                   'no_zip', zip_code IS NULL, NULL, NULL,
                   'shared_zip', claims > 1, NULL, NULL,
                   'not_in_crosswalk', zip_code IS NOT NULL AND mapped IS NULL, NULL, NULL,
                   'state_differs', state != mapped_state, state, mapped_state,
                   'county_differs', county != mapped_county, county, mapped_county
               ) AS (issue, found, label_value, crosswalk_value)""",
        )
        .filter("found")
        .select("issue", "region_id", "zip_code", "label_value", "crosswalk_value")
    )
    unmatched_zips = areas.join(regions_per_zip, "zip_code", "left_anti").selectExpr(
        "'not_in_catalogue' AS issue", "zip_code"
    )
    return issues.unionByName(unmatched_zips, allowMissingColumns=True)


def crosswalk_ratio_check(
    spark: SparkSession, source: str, tolerance: float = 0.01
) -> DataFrame:
    """Return the ZIPs whose address ratios for a crosswalk type are unknown or do not sum to 1.

    For these ZIPs the dominant area may be wrong, and apportioning overcounts or undercounts homes.
    """
    overlaps = read_feeds(spark, source)["zip_crosswalk"].select(
        "zip", "crosswalk_type", "geoid", "tot_ratio"
    )
    return (
        overlaps.distinct()
        .withColumn("tot_ratio", finite_or_null(F.col("tot_ratio")))
        .groupBy("zip", "crosswalk_type")
        .agg(
            F.count("*").alias("areas"),
            F.expr("count_if(tot_ratio IS NULL) AS unknown_ratios"),
            F.sum("tot_ratio").alias("ratio_sum"),
        )
        .filter(
            (F.col("unknown_ratios") > 0) | (F.abs(F.col("ratio_sum") - 1) > tolerance)
        )
    )


def uncovered_homes(
    spark: SparkSession, source: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Sum the own-use homes in the last configured survey year by state and ZIP coverage status.

    Imputation only applies to ZIPs with at least one reading. For the rest, `coverage` identifies the missing data
    and `home_share` shows how much the state's wealth is understated. If the estimate has no state for a ZIP, it
    is taken from any other crosswalk, falling back to the rural-urban (RUCA) codes.
    """
    feeds = read_feeds(spark, source)
    survey_homes = compute_survey_units(
        feeds, settings.survey_years[-1:], settings.repair_shares
    ).selectExpr("zip_code", "greatest(units_sf, 0) + greatest(units_mf, 0) AS homes")
    readings = usable_readings(
        feeds["observations"], settings.indicators, settings.start, settings.end
    )
    coverage = """CASE WHEN region_type IS NULL THEN 'not_in_crosswalk' WHEN region_id IS NULL THEN 'not_in_catalogue'
                       WHEN priced THEN 'covered' ELSE 'no_readings' END AS coverage"""
    fallback_states = feeds["zip_crosswalk"].selectExpr(
        "zip AS zip_code", "1 AS rank", "state AS claimed"
    )
    fallback_states = fallback_states.union(
        feeds["ruca"].selectExpr("zip_code", "2", "state")
    ).dropna()
    return (
        survey_homes.filter("zip_code IS NOT NULL AND homes > 0")
        .join(build_crosswalk_zips(feeds), "zip_code", "left")
        .join(
            min_row_per_key(fallback_states, ["zip_code"], ["rank", "claimed"]),
            "zip_code",
            "left",
        )
        .transform(
            join_summary,
            readings.selectExpr("region_id", "true AS priced").distinct(),
            "region_id",
            "left",
        )
        .groupBy(F.coalesce("state", "claimed").alias("state"), F.expr(coverage))
        .agg(F.count("*").alias("zip_count"), F.sum("homes").alias("homes"))
        .withColumn(
            "home_share", F.expr("homes / sum(homes) OVER (PARTITION BY state)")
        )
    )


def _find_rule_violations(
    df: DataFrame, columns: Sequence[str], rules: Rules
) -> DataFrame:
    def rule_row_sql(rule: str, total_line: int, component_lines: Sequence[int]) -> str:
        total = f"cells[{total_line - 1}]"
        components = [f"cells[{line - 1}]" for line in component_lines]
        return f"'{rule}', {total}, {' + '.join(components)}, least({total}, {', '.join(components)})"

    stack_args = ", ".join(rule_row_sql(rule, *lines) for rule, lines in rules.items())
    problem = f"""CASE WHEN stated IS NULL OR summed IS NULL THEN 'unreadable'
                       WHEN smallest < 0 THEN 'negative'
                       WHEN abs(stated - summed) > {ROUNDING_TOLERANCE} THEN 'mismatch' END AS problem"""
    return (
        with_cells(df, columns)
        .selectExpr(
            *PLACE_YEAR_KEYS,
            f"stack({len(rules)}, {stack_args}) AS (rule, stated, summed, smallest)",
        )
        .selectExpr(*PLACE_YEAR_KEYS, "rule", problem, "stated", "summed")
        .filter("problem IS NOT NULL")
    )


def acs_consistency_check(spark: SparkSession, source: str) -> DataFrame:
    """Return one row per geography, year and rule whose counts are unparseable, negative or don't sum to the total."""
    feeds = read_feeds(spark, source)
    vacancy_violations = _find_rule_violations(
        feeds["acs_vacancy"], VACANCY_COLUMNS, VACANCY_RULES
    )
    return vacancy_violations.unionByName(
        _find_rule_violations(feeds["acs_tenure"], TENURE_COLUMNS, TENURE_RULES)
    ).distinct()
