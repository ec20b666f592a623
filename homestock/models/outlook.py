"""Home value forecasts. Local prices move smoothly, so recent growth is a strong predictor of next year's growth."""

from __future__ import annotations

from datetime import date

from pyspark.ml import Estimator, Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from homestock.functions.dates import month_number
from homestock.models.fitting import (
    build_constant_pipeline,
    fit_and_save,
    robust_weight,
)
from homestock.operators.growth import lag_months
from homestock.operators.iteration import MAX_ITERATIONS, warn_not_converged
from homestock.plans.series import SERIES_KEYS, get_zip_prices
from homestock.settings import HOME_VALUES, HOUSE
from homestock.sources.feeds import read_feeds
from homestock.storage.workspace import materialize

LAST_TRAINING_MONTH = date(2023, 12, 1)
FORECAST_HORIZON_MONTHS = 12

# Feature name -> number of readings over which mean monthly log growth is computed.
MOMENTUM_WINDOWS = {"pace_3": 3, "pace_12": 12, "pace_24": 24}

# A monthly log change beyond this threshold is treated as a data error rather than a market movement.
MAX_MONTHLY_CHANGE = 0.2
# Training examples with a larger yearly log change may also be data errors, so they are down-weighted.
TYPICAL_YEARLY_CHANGE = 0.7

_SERIES_ORDER = ("region_id", "indicator_id")


def with_momentum(
    prices: DataFrame, largest_change: float = MAX_MONTHLY_CHANGE
) -> DataFrame:
    """Add the `MOMENTUM_WINDOWS` features, an outlier-corrected `level` and `value_ahead` to positive monthly prices.

    No rows are dropped, but log changes of `largest_change` or more are excluded from the features.
    Only `value_ahead`, the value one year later, uses future data.
    """
    # Order by a column so that the windows share one sort; ordering by an expression would re-sort for each window.
    prices = prices.withColumn("month_number", month_number("month"))
    window = Window.partitionBy(*_SERIES_ORDER).orderBy("month_number")
    month = F.col("month_number")
    lag_1 = F.lag("value").over(window)
    lag_2 = F.lag("value", 2).over(window)
    log_change = F.log(F.col("value") / lag_1)
    is_plausible = F.abs(log_change) < largest_change
    is_outlier = ~is_plausible & (F.abs(F.log(lag_1 / lag_2)) < largest_change)
    # With cumulative sums, momentum over any span can be computed from the difference between two rows.
    cumulative_df = prices.withColumns(
        {
            "growth": F.when(is_plausible, log_change).otherwise(0),
            "elapsed": F.when(
                is_plausible, month - F.lag(month).over(window)
            ).otherwise(0),
            "level": F.when(is_outlier, lag_1).otherwise(F.col("value")),
            "value_ahead": lag_months("value", window, -FORECAST_HORIZON_MONTHS),
        }
    ).withColumns({name: F.sum(name).over(window) for name in ("growth", "elapsed")})

    def compute_momentum(periods: int) -> Column:
        growth, elapsed = (
            F.col(name) - F.lag(name, periods, 0).over(window)
            for name in ("growth", "elapsed")
        )
        return F.coalesce(F.try_divide(growth, elapsed), F.lit(0.0))

    momentum_cols = [
        compute_momentum(periods).alias(name)
        for name, periods in MOMENTUM_WINDOWS.items()
    ]
    return cumulative_df.select(
        *SERIES_KEYS, "month", "value", "level", "value_ahead", *momentum_cols
    )


def build_training_examples(history: DataFrame, origin: date) -> DataFrame:
    """Return momentum features and next-year log growth (`outcome`) for months whose outcome was known at `origin`."""
    labelled_df = history.filter(
        F.add_months("month", FORECAST_HORIZON_MONTHS) <= origin
    ).filter("value_ahead IS NOT NULL")
    examples = labelled_df.selectExpr(
        *MOMENTUM_WINDOWS, "ln(value_ahead / value) AS outcome"
    )
    return examples.withColumn(
        "weight", robust_weight("outcome", TYPICAL_YEARLY_CHANGE)
    )


def _with_actuals(history: DataFrame, origin: date) -> DataFrame:
    """Add `actuals`, the series' (month, value) pairs for the following year, to the rows of the `origin` month."""
    month = F.col("month")
    in_horizon = (month > origin) & (
        month <= F.add_months(F.lit(origin), FORECAST_HORIZON_MONTHS)
    )
    actuals = F.collect_list(F.when(in_horizon, F.struct("month", "value"))).over(
        Window.partitionBy(*_SERIES_ORDER)
    )
    return history.withColumn("actuals", F.when(month == origin, actuals))


def _build_momentum_pipeline(regression: Estimator) -> Pipeline:
    return Pipeline(
        stages=[
            VectorAssembler(inputCols=list(MOMENTUM_WINDOWS), outputCol="features"),
            regression,
        ]
    )


def forecast(
    prices: DataFrame, origin: date, largest_change: float = MAX_MONTHLY_CHANGE
) -> DataFrame:
    """Forecast twelve months for each series with a price in the `origin` month, without look-ahead.

    A single regression over all series predicts annual growth. The monthly path is a quadratic in log space that starts
    at the current growth rate and ends at that prediction. Without training examples, predicted annual growth is zero.
    """
    history = materialize(
        _with_actuals(with_momentum(prices, largest_change), origin), "momentum"
    )
    examples = build_training_examples(history, origin)
    regression = LinearRegression(
        labelCol="outcome", weightCol="weight", solver="normal", regParam=1e-4
    )
    pipeline = (
        build_constant_pipeline("prediction", 0)
        if examples.isEmpty()
        else _build_momentum_pipeline(regression)
    )
    log_growth_expr = f"ahead * pace_3 + (prediction - {FORECAST_HORIZON_MONTHS} * pace_3) * pow(ahead / {FORECAST_HORIZON_MONTHS}, 2)"
    predictions = (
        pipeline.fit(examples)
        .transform(history.filter(F.col("month") == origin))
        .selectExpr("*", f"explode(sequence(1, {FORECAST_HORIZON_MONTHS})) AS ahead")
        .withColumns(
            {
                "month": F.add_months("month", "ahead"),
                "predicted": F.expr(f"level * exp({log_growth_expr})"),
            }
        )
    )
    actual_expr = (
        "get(filter(actuals, known -> known.month = month), 0).value AS actual"
    )
    return predictions.selectExpr(
        *SERIES_KEYS, "month", "value AS last_value", actual_expr, "predicted"
    )


def score_decline(
    prices: DataFrame,
    origin: date,
    model_folder: str | None = None,
    largest_change: float = MAX_MONTHLY_CHANGE,
) -> DataFrame:
    """Estimate the probability that each price in the `origin` month is lower a year later, without look-ahead.

    If the training data has fewer than two classes, every row gets the Laplace-smoothed base rate of declines.
    """
    history = materialize(with_momentum(prices, largest_change), "momentum")
    examples = build_training_examples(history, origin).selectExpr(
        "*", "double(outcome < 0) AS fell"
    )
    origin_df = history.filter(F.col("month") == origin)
    num_examples, num_declines = examples.selectExpr(
        "count(*)", "count_if(fell = 1)"
    ).first()
    if num_declines in (0, num_examples):
        model = fit_and_save(
            build_constant_pipeline("risk", (num_declines + 1) / (num_examples + 2)),
            examples,
            model_folder,
        )
        scored_df = model.transform(origin_df)
    else:
        fitted = _build_momentum_pipeline(
            LogisticRegression(labelCol="fell", regParam=1e-3, maxIter=MAX_ITERATIONS)
        ).fit(examples)
        if fitted.stages[-1].summary.totalIterations >= MAX_ITERATIONS:
            warn_not_converged("the model of decline")
        model = fit_and_save(Pipeline(stages=fitted.stages), examples, model_folder)
        scored_df = model.transform(origin_df).withColumn(
            "risk", vector_to_array(F.col("probability"))[1]
        )
    return scored_df.selectExpr("region_id", "value_ahead < value AS declined", "risk")


def forecast_values(
    spark: SparkSession,
    source: str,
    origin: date = LAST_TRAINING_MONTH,
    largest_change: float = MAX_MONTHLY_CHANGE,
) -> DataFrame:
    """Return forecast and actual house and condo values per ZIP region for the year after `origin`."""
    return forecast(
        get_zip_prices(read_feeds(spark, source), HOME_VALUES),
        origin.replace(day=1),
        largest_change,
    )


def decline_risk(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    origin: date = LAST_TRAINING_MONTH,
    largest_change: float = MAX_MONTHLY_CHANGE,
) -> DataFrame:
    """Score each ZIP region's risk of a house value decline in the year after `origin`; save the model to `target`."""
    return score_decline(
        get_zip_prices(read_feeds(spark, source), [HOUSE]),
        origin.replace(day=1),
        target,
        largest_change,
    )
