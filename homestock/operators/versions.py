"""Collapse repeated records of a value into versions with validity intervals (SCD Type 2)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from homestock.storage.workspace import materialize

VERSION_COLUMNS = ("version", "value", "valid_from", "valid_to", "statements")


def to_versions(df: DataFrame, keys: Sequence[str], time_col: str) -> DataFrame:
    """Return one row per run of equal `value`, ordered by `time_col`. The input must have one row per key and time.

    All records for a key are sorted in a single task.
    """
    window = Window.partitionBy(*keys).orderBy(time_col)
    position = F.row_number().over(window).cast("bigint")
    run_starts = df.withColumns(
        {
            "position": position,
            "end": F.count("*").over(
                window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
            )
            + 1,
            "opens": (position == 1)
            | ~F.col("value").eqNullSafe(F.lag("value").over(window)),
        }
    ).filter("opens")
    return run_starts.select(
        *keys,
        position.alias("version"),
        "value",
        F.col(time_col).alias("valid_from"),
        F.lead(time_col).over(window).alias("valid_to"),
        (F.coalesce(F.lead("position").over(window), "end") - F.col("position")).alias(
            "statements"
        ),
    )


def to_versions_by_hour(df: DataFrame, keys: Sequence[str], time_col: str) -> DataFrame:
    """Return the same result as `to_versions`, for keys with too many records for a single task.

    Each key is versioned hour by hour. Only the first and last run of an hour can cross an hour boundary, so
    only those are merged; interior runs are numbered relative to the hour's first run.
    """
    hour = F.expr(f"unix_date(date({time_col})) * 24L + hour({time_col})")
    runs = to_versions(
        df.withColumn("hour", hour), [*keys, "hour"], time_col
    ).withColumnRenamed("version", "run")
    runs = materialize(runs, "hourly-runs")
    is_boundary = F.expr("run = 1 OR valid_to IS NULL")

    window = Window.partitionBy(*keys).orderBy("valid_from")
    is_continuation = (F.row_number().over(window) > 1) & F.col("value").eqNullSafe(
        F.lag("value").over(window)
    )
    boundary_runs = (
        runs.filter(is_boundary)
        .withColumns(
            {
                "step": F.when(F.col("run") > 1, F.col("run") - 1)
                .when(is_continuation, 0)
                .otherwise(1),
                "valid_to": F.coalesce("valid_to", F.lead("valid_from").over(window)),
            }
        )
        .withColumn("version", F.sum("step").over(window))
    )
    merged_runs = boundary_runs.groupBy(*keys, "version").agg(
        F.max("value").alias("value"),
        F.min("valid_from").alias("valid_from"),
        F.max_by("valid_to", "valid_from").alias("valid_to"),
        F.sum("statements").alias("statements"),
    )
    interior_runs = (
        runs.filter(~is_boundary)
        .join(
            boundary_runs.filter("run = 1").select(*keys, "hour", "version"),
            [*keys, "hour"],
        )
        .withColumn("version", F.expr("version + run - 1"))
    )
    return merged_runs.unionByName(interior_runs.select(*keys, *VERSION_COLUMNS))
