"""Data quality checks on the observation feed: coverage, duplicates, revisions, freshness and outliers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from homestock.functions.dates import month_number, month_start
from homestock.functions.numbers import finite_or_null
from homestock.operators.growth import date_window
from homestock.operators.skew import join_summary, split_by_group_size
from homestock.operators.versions import to_versions, to_versions_by_hour
from homestock.plans.series import SERIES_KEYS, monthly_values, usable_readings
from homestock.settings import HOME_VALUES
from homestock.sources.feeds import read_feeds, read_table
from homestock.storage.sinks import replace_folder
from homestock.storage.workspace import materialize, resolve_output_folder

# 2^14 registers give a relative standard error of 0.8%.
SKETCH_BITS = 14
ROWS_PER_TASK = 1_000_000

SPIKE_WINDOW_MONTHS = 3
SPIKE_FACTOR = 3
MIN_NEIGHBOURS = 3


def observation_profile(spark: SparkSession, source: str) -> DataFrame:
    """Profile row counts, date range, duplicates and invalid fields for each indicator in the feed or its catalogue."""
    feeds = read_feeds(spark, source)
    observations = feeds["observations"]
    conditions = {
        "row_count": "true",
        "null_keys": "region_id IS NULL OR date IS NULL",
        "missing_values": "value IS NULL",
        "nonpositive_values": "value <= 0",
    }
    per_region = (
        observations.groupBy(*observations.columns)
        .agg(F.count("*").alias("copies"))
        .withColumn("value", finite_or_null(F.col("value")))
        .groupBy(*SERIES_KEYS)
        .agg(
            *(
                F.expr(f"sum(if({condition}, copies, 0)) AS {name}")
                for name, condition in conditions.items()
            ),
            F.expr("sum(copies - 1) AS repeated_rows"),
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
        )
    )
    per_indicator = (
        per_region.join(
            feeds["regions"].selectExpr("region_id", "true AS known"),
            "region_id",
            "left",
        )
        .groupBy("indicator_id")
        .agg(
            *(F.sum(name).alias(name) for name in (*conditions, "repeated_rows")),
            F.count("region_id").alias("region_count"),
            F.expr(
                "sum(if(region_id IS NOT NULL AND known IS NULL, row_count, 0)) AS unknown_regions"
            ),
            F.min("first_date").alias("first_date"),
            F.max("last_date").alias("last_date"),
        )
    )
    size_cols = ("row_count", "repeated_rows", "region_count")
    count_cols = (
        *size_cols,
        "null_keys",
        "unknown_regions",
        "missing_values",
        "nonpositive_values",
    )
    return per_indicator.join(
        feeds["indicators"].withColumn("listed", F.lit(True)), "indicator_id", "full"
    ).selectExpr(
        "indicator_id",
        "listed IS NOT NULL AS catalogued",
        "category",
        *(f"coalesce({name}, 0) AS {name}" for name in count_cols),
        "first_date",
        "last_date",
    )


def coverage_sketches(observations: DataFrame) -> DataFrame:
    """Count non-null values and build a HyperLogLog sketch of their regions, per indicator and month."""
    return (
        usable_readings(observations)
        .filter("value IS NOT NULL")
        .groupBy("indicator_id", month_start("date").alias("month"))
        .agg(
            F.count("*").alias("row_count"),
            F.hll_sketch_agg(F.xxhash64("region_id"), SKETCH_BITS).alias("regions"),
        )
    )


def merge_coverage_sketches(sketches: DataFrame) -> DataFrame:
    """Merge sketches into row counts and approximate region counts per indicator by month, year and all time."""
    periods_expr = "stack(3, 'month', month, 'year', trunc(month, 'year'), 'all', NULL) AS (span, period)"
    return (
        sketches.selectExpr("indicator_id", "row_count", "regions", periods_expr)
        .groupBy("indicator_id", "span", "period")
        .agg(
            F.sum("row_count").alias("row_count"),
            F.hll_sketch_estimate(F.hll_union_agg("regions")).alias("region_count"),
        )
    )


def approx_region_coverage(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Estimate distinct regions per indicator. Monthly sketches are saved to `target`, mergeable over any period."""
    sketches = coverage_sketches(read_table(spark, source, "observations"))
    return merge_coverage_sketches(
        replace_folder(
            sketches, resolve_output_folder(spark, target, "coverage-sketches")
        )
    )


def heavy_regions(spark: SparkSession, source: str, percent: float = 1) -> DataFrame:
    """Return regions with at least `percent` of the feed's rows. Counts are exact, using map-side aggregation."""
    observations = read_table(spark, source, "observations").filter(
        "region_id IS NOT NULL"
    )
    return (
        observations.groupBy("region_id")
        .agg(F.count("*").alias("row_estimate"))
        .withColumn("total_rows", observations.agg(F.count("*")).scalar())
        .filter(F.col("row_estimate") * 100 >= F.col("total_rows") * percent)
    )


def revision_history(
    spark: SparkSession, source: str, rows_per_task: int = ROWS_PER_TASK
) -> DataFrame:
    """Return each reading's version history, with the validity interval and delivery count of each value.

    Skewed regions, those with more than `rows_per_task` rows, are partitioned by load hour.
    """
    reading_keys = [*SERIES_KEYS, "date"]

    def deduplicate_deliveries(df: DataFrame) -> DataFrame:
        return df.groupBy(*reading_keys, "loaded_at").agg(F.max("value").alias("value"))

    readings = usable_readings(read_table(spark, source, "observations"))
    regular_df, skewed_df = split_by_group_size(readings, ["region_id"], rows_per_task)
    versions = to_versions(
        deduplicate_deliveries(regular_df.repartition(*reading_keys)),
        reading_keys,
        "loaded_at",
    )
    if skewed_df is not None:
        versions = versions.unionByName(
            to_versions_by_hour(
                deduplicate_deliveries(skewed_df), reading_keys, "loaded_at"
            )
        )
    return versions.withColumnRenamed("statements", "deliveries")


def stale_series(spark: SparkSession, source: str, allowed_days: int = 62) -> DataFrame:
    """Return series that lag their indicator's latest date by over `allowed_days` (default: two monthly refreshes).

    Readings dated after their load date are ignored; otherwise one bad date would make every other series look stale.
    """
    series_latest = (
        usable_readings(read_table(spark, source, "observations"))
        .filter("value IS NOT NULL AND date <= date(loaded_at)")
        .groupBy(*SERIES_KEYS)
        .agg(
            F.max("date").alias("last_date"), F.max("loaded_at").alias("last_loaded_at")
        )
    )
    series_latest = materialize(series_latest, "series-ends")
    indicator_latest = series_latest.groupBy("indicator_id").agg(
        F.max("last_date").alias("indicator_date")
    )
    return (
        join_summary(series_latest, indicator_latest, "indicator_id")
        .withColumn("days_behind", F.datediff("indicator_date", "last_date"))
        .filter(F.col("days_behind") > allowed_days)
    )


def flag_spikes(monthly: DataFrame) -> DataFrame:
    """Return monthly values that are non-positive or are outliers relative to the median of neighbouring months."""
    series_window = date_window("region_id", "indicator_id")
    offsets = [
        offset
        for offset in range(-SPIKE_WINDOW_MONTHS, SPIKE_WINDOW_MONTHS + 1)
        if offset
    ]
    entry = F.struct(month_number("month").alias("month"), "value")
    df = monthly.filter("value IS NOT NULL").withColumn("entry", entry)
    df = df.withColumns(
        {
            f"near_{n}": F.lag("entry", offset).over(series_window)
            for n, offset in enumerate(offsets)
        }
    )
    neighbours = ", ".join(
        f"if(abs(near_{n}.month - entry.month) <= {SPIKE_WINDOW_MONTHS} AND near_{n}.value > 0, near_{n}.value, NULL)"
        for n in range(len(offsets))
    )
    # The median lies between the min and max, so filter on those first and sort neighbours only for the few rows left.
    is_candidate = f"value <= 0 OR value > {SPIKE_FACTOR} * least({neighbours}) OR {SPIKE_FACTOR} * value < greatest({neighbours})"
    return (
        df.filter(is_candidate)
        .selectExpr("*", f"sort_array(array_compact(array({neighbours}))) AS around")
        .selectExpr(
            *SERIES_KEYS,
            "date",
            "value",
            f"""if(size(around) >= {MIN_NEIGHBOURS},
                   (around[(size(around) - 1) DIV 2] + around[size(around) DIV 2]) / 2, NULL) AS typical""",
            f"""CASE WHEN value <= 0 THEN 'nonpositive'
                     WHEN value > {SPIKE_FACTOR} * typical THEN 'high'
                     WHEN {SPIKE_FACTOR} * value < typical THEN 'low' END AS flag""",
        )
        .filter("flag IS NOT NULL")
    )


def value_spikes(spark: SparkSession, source: str) -> DataFrame:
    """Return monthly home values that look like unit errors or placeholders and would distort means and totals."""
    return flag_spikes(
        monthly_values(read_table(spark, source, "observations"), HOME_VALUES)
    )
