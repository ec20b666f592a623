"""Distribution statistics for home values and wealth: means, quantiles and concentration."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from homestock.functions.numbers import weighted_mean
from homestock.operators.ranks import compute_weighted_medians, compute_weighted_ranks
from homestock.plans.fact import build_fact_rows
from homestock.plans.panel import (
    CELL_KEYS,
    load_values_with_geography,
    applicable_units,
    build_sparse_panel,
)
from homestock.reports.wealth import aggregate_wealth_by_zip
from homestock.sources.feeds import read_feeds
from homestock.storage.workspace import materialize

QUANTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9}

# The quantile sketch's relative rank error is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 250


def concentration(fact: DataFrame) -> DataFrame:
    """Compute the exact Gini coefficient of ZIP wealth and the shares of the top 1% and 10% of ZIPs, per date."""
    zip_wealth = materialize(
        aggregate_wealth_by_zip(fact).filter("avm_tot > 0").select("date", "avm_tot"),
        "zip-wealth",
    )
    ranked = compute_weighted_ranks(zip_wealth, ["date"], "avm_tot")

    def compute_top_share(divisor: int) -> Column:
        cutoff_rank = f"total_weight - (total_weight + {divisor - 1}) DIV {divisor}"
        weight_above_cutoff = (
            f"greatest(0, least(weight, weight_below + weight - ({cutoff_rank})))"
        )
        return F.expr(f"sum({weight_above_cutoff} * value) / sum(weight * value)")

    return ranked.groupBy("date").agg(
        F.sum("weight").alias("zip_count"),
        F.expr("sum(weight * value) AS total"),
        F.expr(
            "sum(value * weight * (2 * weight_below + weight - total_weight)) / (sum(weight) * sum(weight * value))"
        ).alias("gini"),
        compute_top_share(100).alias("top_1_share"),
        compute_top_share(10).alias("top_10_share"),
    )


def median_home(fact: DataFrame) -> DataFrame:
    """Compute the number of own-use homes and their median inflation-adjusted value, per date."""
    homes = fact.withColumn("homes", applicable_units()).filter(
        "homes > 0 AND value_inf_adj IS NOT NULL"
    )
    homes = materialize(homes.select("date", "value_inf_adj", "homes"), "home-values")
    medians = compute_weighted_medians(homes, ["date"], "value_inf_adj", weight="homes")
    return medians.selectExpr("date", "total_weight AS units", "lower AS median_value")


def weighted_mean_value(spark: SparkSession, source: str) -> DataFrame:
    """Compute the mean observed value per state, weighting each ZIP by its housing units.

    `known_mean` skips rows with a null value or weight; `strict_mean` is null if there is any such row.
    """
    value, weight = F.col("value"), applicable_units()
    return (
        build_sparse_panel(read_feeds(spark, source))
        .groupBy(*CELL_KEYS, "state")
        .agg(
            F.count("*").alias("row_count"),
            F.count(value * weight).alias("complete_count"),
            weighted_mean(value, weight).alias("known_mean"),
            weighted_mean(value, weight, strict=True).alias("strict_mean"),
        )
    )


def wealth_concentration(spark: SparkSession, source: str) -> DataFrame:
    """Report the inequality of home wealth across all ZIPs on each date."""
    return concentration(build_fact_rows(read_feeds(spark, source)))


def approx_value_quantiles(spark: SparkSession, source: str) -> DataFrame:
    """Compute approximate p10, p50 and p90 ZIP values per date and state. National rows have a null state."""
    quantiles = F.percentile_approx(
        "value", list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    return (
        load_values_with_geography(read_feeds(spark, source))
        .filter("value IS NOT NULL AND state IS NOT NULL")
        .groupingSets([(*CELL_KEYS, "state"), CELL_KEYS], *CELL_KEYS, "state")
        .agg(F.count("*").alias("row_count"), quantiles.alias("quantiles"))
        .selectExpr(
            *CELL_KEYS,
            "state",
            "row_count",
            *(f"quantiles[{n}] AS {name}" for n, name in enumerate(QUANTILES)),
        )
    )


def approx_median_home(spark: SparkSession, source: str) -> DataFrame:
    """Estimate the national median real value of own-use homes, assigning each home its ZIP's typical value."""
    return median_home(build_fact_rows(read_feeds(spark, source)))
