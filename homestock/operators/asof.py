"""Nearest-date (as-of) joins. A match may be earlier or later; ties resolve to the earlier date.

There are three variants, depending on the size of the right side: a few versions per key, a long
series per key, or one series shared by all rows. None of them joins every row to every candidate.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def nearest_version_sql(
    date_col: str, versions_col: str, date_field: str, max_versions: int
) -> str:
    """Build SQL for the struct nearest to `date_col` in an array of up to `max_versions`, sorted by `date_field`."""
    dates = [f"get({versions_col}, {i}).{date_field}" for i in range(max_versions)]
    index_expr = "0"
    for i in range(1, max_versions):
        past_midpoint = (
            f"datediff({date_col}, {dates[i - 1]}) > datediff({dates[i]}, {date_col})"
        )
        index_expr = f"if({past_midpoint}, {i}, {index_expr})"
    return f"get({versions_col}, {index_expr})"


def join_nearest(
    left: DataFrame,
    right: DataFrame,
    by: Sequence[str],
    on: str,
    tolerance_days: int | None = None,
) -> DataFrame:
    """Add `nearest` to each left row: a struct of the right row with the same key and the closest `on` date, or null.

    Both sides are unioned and sorted by date, and each left row compares the previous and next right rows, which
    costs one shuffle and one sort. Deduplicate both sides to one row per key and day first, so that the number of
    calendar days bounds the rows per key.
    """
    non_key_cols = [name for name in right.columns if name not in by]
    candidates = right.dropna(subset=[*by, on]).select(
        *by, on, F.struct(*non_key_cols).alias("candidate")
    )
    window = Window.partitionBy(*by).orderBy(on, F.col("candidate").isNull())
    combined_df = left.unionByName(candidates, allowMissingColumns=True).withColumns(
        {
            "before": F.expr("lag(candidate) IGNORE NULLS").over(window),
            "after": F.expr("lead(candidate) IGNORE NULLS").over(window),
        }
    )
    days_before = F.datediff(on, F.col("before")[on])
    days_after = F.datediff(F.col("after")[on], on)
    nearest = F.when(
        days_before <= F.coalesce(days_after, days_before), F.col("before")
    ).when(days_after.isNotNull(), F.col("after"))
    if tolerance_days is not None:
        nearest = F.when(F.least(days_before, days_after) <= tolerance_days, nearest)
    return combined_df.filter(F.col("candidate").isNull()).select(
        *left.columns, nearest.alias("nearest")
    )


def build_nearest_date_lookup(
    df: DataFrame, by: Sequence[str], day_number_col: str
) -> DataFrame:
    """Expand each row to every day for which it is the nearest match, between its key's first and last day.

    `day_number_col` must be an integer column. The result turns a nearest-date join into an equi-join
    against a lookup table with at most one row per key and day.
    """
    window = Window.partitionBy(*by).orderBy(day_number_col)
    day = F.col(day_number_col)
    spans = df.withColumns(
        {
            "span_start": F.coalesce(
                F.floor((F.lag(day).over(window) + day) / 2).cast("int") + 1, day
            ),
            "span_end": F.coalesce(
                F.floor((F.lead(day).over(window) + day) / 2).cast("int"), day
            ),
        }
    )
    return (
        spans.filter("span_start <= span_end")
        .withColumn(day_number_col, F.explode(F.sequence("span_start", "span_end")))
        .drop("span_start", "span_end")
    )
