"""Data quality checks on the panel: missing values, imputation accuracy and the share of results that is imputed."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from homestock.functions.numbers import weighted_mean
from homestock.operators.grid import missing_dates, find_missing_runs
from homestock.operators.impute import compute_group_means
from homestock.operators.ranks import compute_weighted_medians
from homestock.operators.skew import join_summary, prefilter
from homestock.plans.fact import build_fact_rows
from homestock.plans.geography import parse_county_regions
from homestock.plans.panel import (
    CELL_KEYS,
    FILL_LEVELS,
    OBSERVED,
    SOURCES,
    select_monthly_readings,
    load_panel,
    applicable_units,
    pack_panel,
    build_sparse_panel,
    build_surveyed_zips,
)
from homestock.plans.series import is_usable, monthly_values
from homestock.settings import DEFAULT_SETTINGS, HOME_VALUES, Settings
from homestock.sources.feeds import read_feeds
from homestock.storage.workspace import materialize

FUNNEL_STAGES = (
    "raw",
    "in_range",
    "monthly",
    "located",
    "with_units",
    "grid",
    *SOURCES,
    "no_state",
    "no_donor",
)


def missing_cell_runs(spark: SparkSession, source: str) -> DataFrame:
    """Return each run of consecutive grid dates on which a ZIP has no value, before imputation."""
    return find_missing_runs(
        load_panel(read_feeds(spark, source)).histories, "zip_code", "indicator_id"
    )


def row_funnel(
    spark: SparkSession, source: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Count rows per indicator at each stage from the raw feed to the grid, and grid cells by imputation outcome."""
    feeds = read_feeds(spark, source)
    raw = feeds["observations"].filter(F.col("indicator_id").isin(*settings.indicators))
    monthly = materialize(
        select_monthly_readings(raw, settings).select(*CELL_KEYS, "region_id", "value"),
        "monthly",
    )
    panel = pack_panel(monthly, build_surveyed_zips(feeds, settings), settings)
    gaps = missing_dates(panel.histories, "indicator_id")

    def count_stages(df: DataFrame, **stage_exprs: str) -> DataFrame:
        """Sum each stage's SQL expression per indicator, and unpivot to one row per indicator and stage."""
        sums = (
            F.expr(f"sum({expr}) AS {stage}") for stage, expr in stage_exprs.items()
        )
        return (
            df.groupBy("indicator_id")
            .agg(*sums)
            .unpivot("indicator_id", list(stage_exprs), "stage", "row_count")
        )

    source_exprs = {source: f"int(source = '{source}')" for source in SOURCES}
    all_indicators = spark.tvf.explode(F.lit(list(settings.indicators))).toDF(
        "indicator_id"
    )
    stage_counts = [
        count_stages(all_indicators, **dict.fromkeys(FUNNEL_STAGES, "0")),
        count_stages(
            raw.withColumn("usable", is_usable(settings.start, settings.end)),
            raw="1",
            in_range="int(usable)",
        ),
        count_stages(
            monthly.join(feeds["regions"], "region_id", "left"),
            monthly="1",
            located="int(region_type = 'zip')",
        ),
        count_stages(panel.histories, with_units="size(readings)"),
        count_stages(
            gaps,
            grid="size(grid_dates)",
            no_state="if(state IS NULL, size(missing_dates), 0)",
            no_donor="if(state IS NULL, 0, size(missing_dates))",
        ),
        # Every gap with a state was counted as no_donor above, so subtract those that were imputed.
        count_stages(
            panel.valued_cells(),
            **source_exprs,
            no_donor=f"-int(source != '{OBSERVED}')",
        ),
    ]
    grouped = reduce(DataFrame.unionByName, stage_counts).groupBy(
        "indicator_id", "stage"
    )
    return grouped.agg(F.sum("row_count").alias("row_count"))


def imputed_share(spark: SparkSession, source: str) -> DataFrame:
    """Report how many of each state's rows, and how much of its wealth, are imputed rather than observed."""
    return (
        build_fact_rows(read_feeds(spark, source))
        .groupBy(*CELL_KEYS, "state")
        .agg(
            *(
                F.expr(f"count_if(source = '{value_source}') AS {value_source}_rows")
                for value_source in SOURCES
            ),
            F.sum("avm_tot").alias("wealth"),
            F.expr(f"sum(if(source = '{OBSERVED}', 0, avm_tot)) AS filled_wealth"),
        )
        .withColumn("filled_share", F.try_divide("filled_wealth", "wealth"))
    )


def compute_leave_one_out_estimates(donors: DataFrame) -> DataFrame:
    """Return each positive observed value with the `estimate` and `tier` that imputation would give if it were missing.

    The leave-one-out mean subtracts the row's own value from the group sum, which avoids a self-join.
    """
    holdout_df = donors.filter("value > 0")
    for depth, (level, means) in enumerate(
        compute_group_means(donors, CELL_KEYS, FILL_LEVELS).items(), start=1
    ):
        holdout_df = (
            join_summary(holdout_df, means, [*CELL_KEYS, *FILL_LEVELS[:depth]], "left")
            .withColumn(
                f"{level}_mean", F.expr("try_divide(total - value, donor_count - 1)")
            )
            .drop("total", "donor_count", "mean_value")
        )
    tier = "CASE WHEN county_mean IS NOT NULL THEN 'county' WHEN state_mean IS NOT NULL THEN 'state' ELSE 'none' END"
    return holdout_df.selectExpr(
        *donors.columns,
        "coalesce(county_mean, state_mean) AS estimate",
        f"{tier} AS tier",
    )


def imputation_backtest(spark: SparkSession, source: str) -> DataFrame:
    """Measure the bias and exact median error of county and state imputation using leave-one-out validation."""
    donors = build_sparse_panel(read_feeds(spark, source)).filter(
        "value IS NOT NULL AND state IS NOT NULL"
    )
    group_keys = ["indicator_id", "state", "year", "tier"]
    errors = compute_leave_one_out_estimates(
        materialize(donors.select(*CELL_KEYS, *FILL_LEVELS, "value"), "donors")
    ).selectExpr(
        "indicator_id",
        "state",
        "year(date) AS year",
        "tier",
        "estimate / value AS ratio",
        "abs(estimate - value) / value AS error",
    )
    errors = materialize(errors, "fill-errors")
    return (
        errors.groupBy(*group_keys)
        .agg(F.count("*").alias("tested"), F.avg("ratio").alias("mean_ratio"))
        .join(
            compute_weighted_medians(
                errors.filter("error IS NOT NULL"), group_keys, "error"
            ),
            group_keys,
            "left",
        )
        .selectExpr(
            *group_keys, "tested", "mean_ratio", "(lower + upper) / 2 AS median_error"
        )
    )


def rollup_vs_published(spark: SparkSession, source: str) -> DataFrame:
    """Compare county means of ZIP values, weighted by housing units, with the feed's published county series."""
    feeds = read_feeds(spark, source)
    group_keys = [*CELL_KEYS, *FILL_LEVELS]
    county_means = (
        load_panel(feeds)
        .valued_cells()
        .filter(applicable_units() > 0)
        .groupBy(*group_keys)
        .agg(
            F.count("*").alias("zip_count"),
            weighted_mean(F.col("value"), applicable_units()).alias("zip_mean"),
        )
    )
    counties = parse_county_regions(feeds["regions"])
    published = monthly_values(
        prefilter(feeds["observations"], counties.select("region_id")), HOME_VALUES
    )
    return (
        published.filter("value > 0")
        .join(counties, "region_id")
        .join(county_means, group_keys)
        .selectExpr(
            *("region_id", "indicator_id", "date", *FILL_LEVELS),
            *(
                "zip_count",
                "zip_mean",
                "value AS published",
                "zip_mean / value AS ratio",
            ),
        )
    )
