"""Alternatives to county-mean imputation, which ignores how a ZIP differs from its county."""

from __future__ import annotations

from functools import partial

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from homestock.functions.dates import month_number
from homestock.kernels import factors
from homestock.operators.graph import fill_from_neighbours
from homestock.operators.iteration import MAX_ITERATIONS, warn_not_converged
from homestock.operators.statistics import sum_statistic
from homestock.plans.geography import get_tract_links
from homestock.plans.panel import CELL_KEYS, load_values_with_geography
from homestock.plans.series import get_zip_prices
from homestock.settings import HOUSE
from homestock.sources.feeds import read_feeds
from homestock.storage.workspace import materialize

RANK = 5

# The fit has converged when an iteration reduces the loss by less than this fraction.
TOLERANCE = 1e-4

# Hold out one in ten observed cells, staggered across regions, to evaluate the fit.
_HOLDOUT_CONDITION = "(ascii(right(region_id, 1)) + position) % 10 = 0"


def fit_low_rank_factors(
    regions: DataFrame, num_months: int, rank: int = RANK, tolerance: float = TOLERANCE
) -> np.ndarray:
    """Fit each month's intercept and latent factors. Each iteration scans the regions once without shuffling them."""
    month_factors = factors.init_patterns(num_months, rank)
    shape = (num_months, (rank + 1) * (rank + 2) + 1)
    loss = np.inf
    for _ in range(MAX_ITERATIONS):
        equations = sum_statistic(
            regions, partial(factors.month_equations, month_factors), shape
        )
        previous_loss, loss = loss, equations[:, -1].sum()
        if previous_loss - loss <= tolerance * (1 + loss):
            return month_factors
        month_factors = factors.update_patterns(month_factors, equations)
    warn_not_converged("the price patterns")
    return month_factors


def impute_from_factors(
    prices: DataFrame, first_year: int, last_year: int, tolerance: float = TOLERANCE
) -> DataFrame:
    """Predict a value for every region and month with training data, alongside the `actual` value and its `split`."""
    cells = (
        prices.filter(F.year("month").between(first_year, last_year))
        .withColumn("position", month_number("month") - first_year * 12)
        .withColumn("training", F.expr(f"if({_HOLDOUT_CONDITION}, NULL, ln(value))"))
    )
    regions = cells.groupBy("region_id").agg(
        F.expr("collect_list(struct(position, value, training)) AS cells")
    )
    regions = materialize(
        regions.filter("array_max(cells.training) IS NOT NULL"), "price-histories"
    )
    month_factors = fit_low_rank_factors(
        regions.select("cells"), (last_year - first_year + 1) * 12, tolerance=tolerance
    )
    training_months = (
        regions.selectExpr("inline(cells)")
        .filter("training IS NOT NULL")
        .select("position")
        .distinct()
    )
    predictions = regions.mapInArrow(
        partial(factors.reconstruct, month_factors),
        "region_id string, actual array<double>, predicted array<double>",
    )
    return (
        predictions.selectExpr(
            "region_id", "actual", "posexplode(predicted) AS (position, predicted)"
        )
        .join(F.broadcast(training_months), "position")
        .selectExpr(
            "region_id",
            f"add_months(make_date({first_year:d}, 1, 1), position) AS month",
            f"if(actual[position] IS NULL, 'missing', if({_HOLDOUT_CONDITION}, 'test', 'train')) AS split",
            "actual[position] AS actual",
            "predicted",
        )
    )


def low_rank_fill(
    spark: SparkSession,
    source: str,
    first_year: int = 2014,
    last_year: int = 2024,
    tolerance: float = TOLERANCE,
) -> DataFrame:
    """Impute house values from a few latent price factors shared by ZIP regions, with an intercept per region."""
    return impute_from_factors(
        get_zip_prices(read_feeds(spark, source), [HOUSE]),
        first_year,
        last_year,
        tolerance,
    )


def neighbour_fill(spark: SparkSession, source: str) -> DataFrame:
    """Impute missing ZIP values from ZIPs that share a census tract, propagating outwards from observed values."""
    feeds = read_feeds(spark, source)
    observed = (
        load_values_with_geography(feeds)
        .filter("value IS NOT NULL")
        .selectExpr(*CELL_KEYS, "zip_code AS node", "value")
    )
    filled = fill_from_neighbours(get_tract_links(feeds["zip_crosswalk"]), observed)
    return filled.selectExpr(
        *CELL_KEYS, "node AS zip_code", "value", "step AS fill_round", "donors"
    )
