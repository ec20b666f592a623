"""Reports on the market series: drawdowns, price-to-rent ratios, sale prices and matched-ZIP indexes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from homestock.operators.asof import join_nearest
from homestock.operators.growth import date_window, month_window, lag_months
from homestock.operators.skew import prefilter
from homestock.plans.panel import applicable_units, build_sparse_panel
from homestock.plans.prices import deflate_values
from homestock.plans.series import (
    SERIES_KEYS,
    get_latest_per_day,
    monthly_values,
    pivot_indicators,
    get_monthly_values_by_region,
    usable_readings,
)
from homestock.settings import HOUSE, RENT, SALE_PRICE
from homestock.sources.feeds import read_feeds, read_table
from homestock.storage.workspace import materialize

BASELINE_MONTHS = 36
MIN_BASELINE_MONTHS = 12


def compute_max_drawdowns(values: DataFrame) -> DataFrame:
    """Compute each series' maximum drawdown and its peak, trough and recovery dates. Values must be positive."""
    series_window = date_window("region_id", "indicator_id")
    cumulative_window = series_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    earliest_first = "-unix_date(date) AS recency"
    return (
        values.withColumn(
            "peak",
            F.expr(f"max(struct(value, {earliest_first}, date))").over(
                cumulative_window
            ),
        )
        .withColumn(
            "recovery_date",
            F.expr("lead(if(value >= peak.value, date, NULL)) IGNORE NULLS").over(
                series_window
            ),
        )
        .selectExpr(
            "*",
            "1 - value / peak.value AS fall",
            "peak.date AS peak_date",
            "date AS trough_date",
        )
        .groupBy(*SERIES_KEYS)
        .agg(
            F.expr(
                f"max(struct(fall, {earliest_first}, peak_date, trough_date, recovery_date)) AS worst"
            )
        )
        .selectExpr(
            *SERIES_KEYS,
            "worst.fall AS max_fall",
            "if(max_fall > 0, worst.peak_date, NULL) AS peak_date",
            "if(max_fall > 0, worst.trough_date, NULL) AS trough_date",
            "if(max_fall > 0, worst.recovery_date, NULL) AS recovery_date",
        )
    )


def compute_chained_index(sparse_panel: DataFrame) -> DataFrame:
    """Compute a base-100 chain-linked index per indicator and state, from ZIPs observed in consecutive months."""
    previous = lag_months(
        F.struct("value", "homes"), month_window("zip_code", "indicator_id"), 1
    )
    cumulative_window = Window.partitionBy("indicator_id", "state").orderBy("month")
    return (
        sparse_panel.withColumn("homes", applicable_units())
        .filter("state IS NOT NULL AND value > 0 AND homes > 0")
        .withColumn("previous", previous)
        .groupBy("indicator_id", "state", "month")
        .agg(
            F.count("previous").alias("matched"),
            F.expr(
                "coalesce(sum(value * previous.homes) / sum(previous.value * previous.homes), 1) AS link"
            ),
        )
        .withColumn("chained_index", 100 * F.product("link").over(cumulative_window))
    )


def drawdowns(spark: SparkSession, source: str) -> DataFrame:
    """Report each home-value series' maximum inflation-adjusted drawdown and its recovery date."""
    real_values = deflate_values(spark, source).selectExpr(
        *SERIES_KEYS, "date", "value_inf_adj AS value"
    )
    return compute_max_drawdowns(real_values.filter("value > 0"))


def price_to_rent(spark: SparkSession, source: str) -> DataFrame:
    """Compute each region's ratio of house value to annual rent, and compare it with its trailing three-year mean."""
    monthly = get_monthly_values_by_region(
        read_table(spark, source, "observations"), (HOUSE, RENT)
    )
    trailing = month_window("region_id").rangeBetween(-BASELINE_MONTHS, -1)
    return (
        pivot_indicators(monthly, house_value=HOUSE, rent=RENT)
        .withColumn("ratio", F.expr("house_value / (12 * rent)"))
        .withColumn(
            "norm",
            F.when(
                F.count("*").over(trailing) >= MIN_BASELINE_MONTHS,
                F.avg("ratio").over(trailing),
            ),
        )
        .withColumn("stretch", F.try_divide("ratio", "norm"))
    )


def nearest_sale_price(
    spark: SparkSession, source: str, tolerance_days: int = 14
) -> DataFrame:
    """Join each monthly house value to the weekly sale price nearest in date, for regions that report sales."""
    observations = read_table(spark, source, "observations")
    weekly = get_latest_per_day(usable_readings(observations, [SALE_PRICE]))
    sales = materialize(
        weekly.filter("value > 0").select("region_id", "date", "value"), "sale-prices"
    )
    regions = sales.select("region_id").distinct()
    monthly = monthly_values(prefilter(observations, regions), [HOUSE]).join(
        regions, "region_id"
    )
    values = monthly.filter("value > 0").select("region_id", "date", "value")
    return join_nearest(
        values, sales, ["region_id"], "date", tolerance_days
    ).selectExpr(
        *values.columns,
        "nearest.date AS sale_date",
        "nearest.value AS sale_price",
        "value / nearest.value AS ratio",
    )


def chained_state_index(spark: SparkSession, source: str) -> DataFrame:
    """Build a state price index from matched ZIPs, unaffected by imputed values or changes in coverage."""
    return compute_chained_index(build_sparse_panel(read_feeds(spark, source)))
