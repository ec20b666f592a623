"""Gap detection in a date x series x entity grid, without materializing the grid.

The input has one row per entity and series, with a `readings` array of (date, value). Gaps are computed
as a set difference within that row, so populated cells are never generated, shuffled or joined.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def build_date_grid(histories: DataFrame, series_col: str) -> DataFrame:
    """Return one row per series id that has readings, with `grid_dates`: the sorted distinct dates across all series."""
    return (
        histories.selectExpr(series_col, "explode(readings.date) AS date")
        .selectExpr(
            f"collect_set({series_col}) AS series_ids",
            "sort_array(collect_set(date)) AS grid_dates",
        )
        .selectExpr(f"explode(series_ids) AS {series_col}", "grid_dates")
    )


def missing_dates(histories: DataFrame, series_col: str) -> DataFrame:
    """Join `histories` to the date grid and add `missing_dates`: the sorted dates with no reading or a null value.

    The date grid is safe to broadcast: it has one row per selected series, each bounded by the number of calendar days.
    """
    non_null_dates = "filter(readings, reading -> reading.value IS NOT NULL).date"
    joined_df = histories.join(
        F.broadcast(build_date_grid(histories, series_col)), series_col
    )
    return joined_df.selectExpr(
        "* EXCEPT (readings)",
        f"array_except(grid_dates, {non_null_dates}) AS missing_dates",
    )


def find_missing_runs(
    histories: DataFrame, entity_col: str, series_col: str
) -> DataFrame:
    """Return one row per run of missing cells on consecutive grid dates, with first_date, last_date, cells and kind.

    `kind` indicates whether the run covers the 'whole' series, its 'leading' or 'trailing' end, or an 'inner' range.
    """
    date_positions = build_date_grid(histories, series_col).selectExpr(
        series_col,
        "size(grid_dates) - 1 AS last_position",
        "posexplode(grid_dates) AS (position, date)",
    )
    return (
        missing_dates(histories, series_col)
        # A non-outer explode would add an empty-array filter that evaluates each set difference a second time.
        .selectExpr(
            series_col,
            entity_col,
            "posexplode_outer(missing_dates) AS (gap_number, date)",
        )
        .join(F.broadcast(date_positions), [series_col, "date"])
        # Gaps and islands: every missing cell in a run is preceded by the same number of populated cells.
        .groupBy(
            series_col, entity_col, F.expr("position - gap_number AS filled_before")
        )
        .agg(
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
            F.count("*").alias("cells"),
            F.expr(
                """CASE WHEN min(position) = 0 THEN if(any(position = last_position), 'whole', 'leading')
                        ELSE if(any(position = last_position), 'trailing', 'inner') END AS kind"""
            ),
        )
        .drop("filled_before")
    )
