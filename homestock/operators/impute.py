"""Hierarchical mean imputation: fill gaps with the mean of the most granular enclosing group that has donors."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from homestock.operators.fence import fenced
from homestock.operators.packing import unzip_struct_array, zip_struct_array
from homestock.operators.sizing import estimate_num_partitions

# A series expands to one cell per date, so its shuffle size is a poor estimate of the downstream work.
SERIES_PER_TASK = 6_000
# Aggregation streams over the series, so a single task can handle a group with this many.
LARGEST_GATHERED_GROUP = 60_000

_CELLS_SCHEMA = "array<struct<date: date, tier: int, value: double>>"


def compute_group_means(
    donors: DataFrame, cell: Sequence[str], levels: Sequence[str]
) -> dict[str, DataFrame]:
    """For each level, compute the `total`, `donor_count` and unweighted `mean_value` of `value` per cell and group.

    `levels` lists hierarchy columns from coarsest to finest, such as state and county. A donor with a null
    level contributes only to the coarser levels; its own group has a null mean. Coarser levels are
    rolled up from the finest, so the donors are scanned and shuffled once.
    """
    finest_sums = (
        donors.dropna(subset=["value", *cell, levels[0]])
        .groupBy(*cell, *levels)
        .agg(F.sum("value").alias("total"), F.count("*").alias("donor_count"))
    )
    means = {}
    for depth, level in enumerate(levels, start=1):
        keys = [*cell, *levels[:depth]]
        sums = finest_sums
        if depth < len(levels):
            sums = finest_sums.groupBy(*keys).agg(
                F.sum("total").alias("total"), F.sum("donor_count").alias("donor_count")
            )
        levels_not_null = " AND ".join(f"{name} IS NOT NULL" for name in levels[:depth])
        means[level] = sums.selectExpr(
            "*", f"if({levels_not_null}, total / donor_count, NULL) AS mean_value"
        )
    return means


def fill_histories(
    histories: DataFrame, entity_col: str | None, series_col: str, levels: Sequence[str]
) -> DataFrame:
    """Replace `readings`, an array of (date, value) per entity and series, with `cells`: the series with gaps imputed.

    `cells` is a date-ordered array of (date, tier, value). Tier 0 is an observed value, tier 1 the mean of the
    finest level, and so on. A gap can only be imputed on a date for which one of its groups has a mean, so the
    means define the date grid. They are joined as one array per group, so individual cells are never shuffled.
    The result is evenly partitioned by `entity_col` regardless of group skew. If `entity_col` is None, that shuffle
    is skipped and the result keeps the partitioning of the join.
    """
    group_cols = [series_col, *levels]
    num_series, max_group_size = (
        histories.groupBy(*group_cols)
        .count()
        .agg(F.sum("count"), F.max("count"))
        .first()
    )
    num_partitions = estimate_num_partitions(
        histories.sparkSession, num_series or 0, SERIES_PER_TASK
    )
    donors = histories.select(*group_cols, "readings")
    if (max_group_size or 0) <= LARGEST_GATHERED_GROUP:
        # Co-locate small groups; spread across tasks, they would shuffle nearly one partial aggregate per reading.
        donors = zip_struct_array(
            unzip_struct_array(donors, "readings").repartition(
                num_partitions, *group_cols
            ),
            "readings",
        )
    means = compute_group_means(
        donors.selectExpr(*group_cols, "inline(readings)"), ["date", series_col], levels
    )
    fallbacks = (
        histories.select(*group_cols)
        .distinct()
        .selectExpr("*", f"CAST(array() AS {_CELLS_SCHEMA}) AS fallback")
    )
    for depth, level in enumerate(levels):
        keys = group_cols[: depth + 2]
        mean_cells = F.expr(
            f"collect_list(struct(date, {len(levels) - depth} AS tier, mean_value AS value)) AS offers"
        )
        fallbacks = _coalesce_by_tier(
            _left_join_null_safe(
                fallbacks, means[level].groupBy(*keys).agg(mean_cells), keys
            )
        )
    observed_cells = "transform(readings, reading -> struct(reading.date AS date, 0 AS tier, reading.value AS value))"
    joined_df = _left_join_null_safe(
        unzip_struct_array(histories, "readings"),
        unzip_struct_array(fallbacks, "fallback"),
        group_cols,
    )
    joined_df = zip_struct_array(zip_struct_array(joined_df, "readings"), "fallback")
    imputed_df = _coalesce_by_tier(
        joined_df.selectExpr("* EXCEPT (readings)", f"{observed_cells} AS offers")
    )
    if entity_col:
        imputed_df = zip_struct_array(
            unzip_struct_array(imputed_df, "fallback").repartition(
                num_partitions, entity_col
            ),
            "fallback",
        )
    return imputed_df.withColumnRenamed("fallback", "cells")


def _coalesce_by_tier(df: DataFrame) -> DataFrame:
    """Merge the `offers` cells with non-null values into `fallback`, keeping the lowest tier for each date."""
    non_null_expr = (
        "coalesce(filter(offers, offer -> offer.value IS NOT NULL), array())"
    )
    ranked_expr = f"sort_array(concat(fallback, {non_null_expr})) AS ranked"
    dedup_expr = "filter(ranked, (cell, position) -> NOT cell.date <=> get(ranked, position - 1).date) AS fallback"
    return df.selectExpr("* EXCEPT (offers, fallback)", ranked_expr).selectExpr(
        "* EXCEPT (ranked)", dedup_expr
    )


def _left_join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Left join like `join_summary` with null-safe keys, so that an entity with a null level keeps the coarser means."""
    right_cols = [f"extra.{name}" for name in right.columns if name not in keys]
    join_condition = F.expr(
        " AND ".join(f"base.{name} <=> extra.{name}" for name in keys)
    )
    return (
        left.alias("base")
        .join(fenced(right).alias("extra"), join_condition, "left")
        .selectExpr("base.*", *right_cols)
    )
