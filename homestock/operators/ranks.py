"""Exact ranks and medians for groups too large for a single task.

Equal values are aggregated first. The distinct values are then bucketed into bands about 3% wide. A cumulative
sum over a group's bands, whose number is bounded by the range of a double, gives each band its offset, so only
values within the same band are ever sorted together.

The input must be materialized. It is read twice and shuffled by value, and a computed double may differ in
its last digit when a lost task is retried.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from homestock.functions.numbers import null_to_zero

# Monotonic in the value: the offset exceeds 32 times the absolute logarithm of any double.
_VALUE_BUCKET_SQL = "coalesce(signum(value) * (rint(32 * ln(abs(value))) + 32768), 0)"


def _preceding_weight(keys: Sequence[str], order_by: str) -> Column:
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy(order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return null_to_zero(F.sum("weight").over(preceding_window))


def compute_weighted_ranks(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    weight: str = "1",
    bands: str = "true",
) -> DataFrame:
    """Return one row per group and distinct `value`, with its `weight`, `weight_below` and the group's `total_weight`.

    Keys and values must not be null. `bands` is a SQL predicate on band_start, band_end and
    total_weight that limits the output to the matching bands.
    """
    bucketed = df.selectExpr(
        *keys, f"{value} AS value", f"{weight} AS weight"
    ).withColumn("band", F.expr(_VALUE_BUCKET_SQL))
    value_weights = bucketed.groupBy(*keys, "band", "value").agg(
        F.sum("weight").alias("weight")
    )
    offsets = (
        bucketed.groupBy(*keys, "band")
        .agg(F.sum("weight").alias("weight"))
        .withColumn("band_start", _preceding_weight(keys, "band"))
        .withColumn("band_end", F.expr("band_start + weight"))
        .withColumn("total_weight", F.max("band_end").over(Window.partitionBy(*keys)))
        .filter(bands)
        .drop("weight")
    )
    weight_below = (
        F.col("band_start") + _preceding_weight([*keys, "band"], "value")
    ).alias("weight_below")
    return value_weights.join(offsets, [*keys, "band"]).select(
        *keys, "value", "weight", weight_below, "total_weight"
    )


def compute_weighted_medians(
    df: DataFrame, keys: Sequence[str], value: str, weight: str = "1"
) -> DataFrame:
    """Return each group's `total_weight` and its `lower` and `upper` weighted median.

    The two medians differ when the weight splits exactly in half.
    """
    return (
        compute_weighted_ranks(
            df,
            keys,
            value,
            weight,
            bands="total_weight / 2 BETWEEN band_start AND band_end",
        )
        .groupBy(*keys)
        .agg(
            F.max("total_weight").alias("total_weight"),
            F.expr(
                "max(value) FILTER (WHERE weight_below < total_weight / 2) AS lower"
            ),
            F.expr(
                "max(value) FILTER (WHERE weight_below <= total_weight / 2) AS upper"
            ),
        )
    )
