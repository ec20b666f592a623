"""Detection of boom, calm and bust regimes in inflation-adjusted metro wealth."""

from __future__ import annotations

from functools import partial

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from homestock.functions.dates import month_number
from homestock.kernels import regimes as kernel
from homestock.operators.growth import date_window, month_window, lag_months
from homestock.operators.iteration import find_fixed_point
from homestock.operators.statistics import sum_statistic
from homestock.plans.fact import build_fact_rows
from homestock.plans.panel import OBSERVED
from homestock.sources.feeds import read_feeds
from homestock.storage.workspace import materialize

REGIMES = ("bust", "calm", "boom")

# EM converges when no parameter changes by more than this in one iteration. Means are scaled by the spread of growth.
TOLERANCE = 1e-5

# A larger monthly change in a ZIP's real value is treated as a data error.
MAX_MONTHLY_CHANGE = 0.2


def metro_growth(
    fact: DataFrame, largest_change: float = MAX_MONTHLY_CHANGE
) -> DataFrame:
    """Compute each metro's month-end `wealth` and like-for-like month-on-month log `growth`.

    Total wealth also jumps when the survey vintage changes or an imputed value replaces an observed one. Growth
    therefore uses only ZIPs observed in both months, holding their home counts fixed. A ZIP that changes by
    `largest_change` or more is treated as an outlier and counts towards wealth only. `fact` must have a `source` column.
    """
    observed_value = F.when(F.col("source") == OBSERVED, F.col("value_inf_adj"))
    previous_value = lag_months(
        observed_value, month_window("zip_code", "indicator_id", day="date"), 1
    )
    is_comparable = f"avm_tot > 0 AND abs(factor - 1) < double('{largest_change}')"
    return (
        fact.filter("metro IS NOT NULL AND date = last_day(date)")
        .withColumn("factor", F.try_divide(observed_value, previous_value))
        .groupBy("metro", "date")
        .agg(
            F.sum("avm_tot").alias("wealth"),
            F.expr(
                f"ln(sum(if({is_comparable}, avm_tot, NULL)) / sum(if({is_comparable}, avm_tot / factor, NULL))) AS growth"
            ),
        )
    )


def _fit_regime_model(
    series: DataFrame,
    num_months: int,
    initial_model: kernel.RegimeModel,
    tolerance: float,
) -> kernel.RegimeModel:
    """Run EM until convergence. Each iteration scans the series once without shuffling them."""
    num_states = len(REGIMES)
    scale = np.sqrt(initial_model.variance)

    def run_em_step(params: np.ndarray) -> np.ndarray:
        model = kernel.from_vector(params, scale, num_states)
        counts = sum_statistic(
            series,
            partial(kernel.expected_counts, model, num_months),
            (num_states, num_states + 3),
        )
        return kernel.to_vector(kernel.run_m_step(model, counts), scale)

    return kernel.from_vector(
        find_fixed_point(
            run_em_step, kernel.to_vector(initial_model, scale), tolerance
        ),
        scale,
        num_states,
    )


def label_regimes(growth_df: DataFrame, tolerance: float = TOLERANCE) -> DataFrame:
    """Add `regime`, its `probability`, its `phase_start` date and a `turning_point` flag to `metro_growth` rows.

    A single three-state model is fitted across all metros so that regimes are comparable between them.
    """
    growth_df = materialize(
        growth_df.withColumn("month", month_number("date")), "metro-growth"
    )
    first_month, last_month, quantiles, variance = growth_df.selectExpr(
        "coalesce(min(month), 0)",
        "coalesce(max(month), 0)",
        "percentile_approx(growth, array(0.1, 0.5, 0.9))",
        "var_pop(growth)",
    ).first()
    num_months = last_month - first_month + 1
    cells = F.expr(
        f"collect_list(struct(month - {first_month} AS position, growth AS value)) AS cells"
    )
    series = materialize(growth_df.groupBy("metro").agg(cells), "metro-series")
    model = kernel.init_model(
        quantiles or [0.0] * len(REGIMES), (variance or 0) / len(REGIMES)
    )
    if quantiles:
        model = _fit_regime_model(series, num_months, model, tolerance)
    state_paths = series.mapInArrow(
        partial(kernel.decode, model, num_months),
        "metro string, states array<bigint>, chances array<double>",
    )
    decoded_df = state_paths.selectExpr(
        "metro", "chances", "posexplode(states) AS (position, state)"
    ).selectExpr(
        "metro",
        f"position + {first_month} AS month",
        f"array{REGIMES}[state] AS regime",
        "chances[position] AS probability",
    )
    window = date_window("metro")
    phase_start = F.when(
        F.col("turning_point") | (F.row_number().over(window) == 1), F.col("date")
    )
    return (
        growth_df.join(decoded_df, ["metro", "month"])
        .withColumn(
            "turning_point",
            F.coalesce(F.col("regime") != F.lag("regime").over(window), F.lit(False)),
        )
        .withColumn("phase_start", phase_start)
        .withColumn(
            "phase_start",
            F.max("phase_start").over(window.rowsBetween(Window.unboundedPreceding, 0)),
        )
        .drop("month")
    )


def boom_bust_regimes(
    spark: SparkSession,
    source: str,
    largest_change: float = MAX_MONTHLY_CHANGE,
    tolerance: float = TOLERANCE,
) -> DataFrame:
    """Label each metro's months as boom, calm or bust, and flag the turning points between regimes."""
    return label_regimes(
        metro_growth(build_fact_rows(read_feeds(spark, source)), largest_change),
        tolerance,
    )
