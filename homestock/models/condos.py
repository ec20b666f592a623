"""Condo value prediction for ZIPs without a condo series, trained on the ZIPs that have one."""

from __future__ import annotations

import math

from pyspark.ml import Pipeline
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from homestock.models.fitting import (
    build_constant_pipeline,
    fit_and_save,
    robust_weight,
)
from homestock.plans.panel import (
    attach_units,
    select_monthly_readings,
    build_surveyed_zips,
)
from homestock.settings import CONDO, DEFAULT_SETTINGS, HOUSE
from homestock.sources.feeds import Feeds, read_feeds
from homestock.storage.workspace import materialize

# String features are categorical; feature hashing needs no pass over the data and handles unseen categories.
FEATURES = {
    "log_house_value": "ln(house_value)",
    "years": "unix_date(date) / 365.25D",
    "flat_share": "if(units_sf > 0 AND units_mf > 0, units_mf / (units_sf + units_mf), 0)",
    "log_homes": "ln(1 + greatest(units_sf, 0) + greatest(units_mf, 0))",
    "metro_size": "if(size_rank > 0, 1 / sqrt(size_rank), 0)",
    "rurality": "string(ruca1)",
    "division": "region",
}
FEATURE_SLOTS = 256

# Condo values that differ from the house value by more than this factor are likely data errors and are down-weighted.
TYPICAL_RATIO = 2


def join_house_and_condo_values(feeds: Feeds) -> DataFrame:
    """Join each positive ZIP house value to its geography, unit counts and same-date positive condo value (`actual`)."""
    paired_values = (
        select_monthly_readings(feeds["observations"], DEFAULT_SETTINGS)
        .filter("value > 0")
        .groupBy("region_id", "date")
        .agg(
            F.expr(f"max(if(indicator_id = '{HOUSE}', value, NULL)) AS house_value"),
            F.expr(f"max(if(indicator_id = '{CONDO}', value, NULL)) AS actual"),
        )
        .filter("house_value IS NOT NULL")
    )
    return attach_units(
        paired_values, build_surveyed_zips(feeds, DEFAULT_SETTINGS), DEFAULT_SETTINGS
    )


def fit_predict_condo_values(
    paired_values: DataFrame, model_folder: str | None = None
) -> DataFrame:
    """Regress the log ratio of condo to house value on `FEATURES`, and predict every row.

    ZIPs ending in 0 or 5 are held out entirely: rows within a ZIP are so correlated that a row-level split would leak.
    All other labelled rows are used for training. If there are none, the prediction equals the house value.
    """
    split_expr = "if(actual IS NULL, 'unlabelled', if(right(zip_code, 1) IN ('0', '5'), 'test', 'train'))"
    output_cols = ["date", "zip_code", "split", "house_value", "actual"]
    feature_exprs = [f"{expression} AS {name}" for name, expression in FEATURES.items()]
    features_df = materialize(
        paired_values.withColumn("split", F.expr(split_expr)).selectExpr(
            *output_cols, *feature_exprs
        ),
        "condo-features",
    )
    train_df = features_df.filter("split = 'train'").selectExpr(
        *FEATURES, "ln(actual / house_value) AS label"
    )
    train_df = train_df.withColumn(
        "weight", robust_weight("label", math.log(TYPICAL_RATIO))
    )
    hasher = FeatureHasher(
        inputCols=list(FEATURES), outputCol="features", numFeatures=FEATURE_SLOTS
    )
    pipeline = Pipeline(
        stages=[
            hasher,
            LinearRegression(solver="normal", regParam=1e-2, weightCol="weight"),
        ]
    )
    if train_df.isEmpty():
        pipeline = build_constant_pipeline("prediction", 0)
    predictions = fit_and_save(pipeline, train_df, model_folder).transform(features_df)
    return predictions.selectExpr(
        *output_cols, "house_value * exp(prediction) AS predicted"
    )


def predict_condo_values(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Predict a condo value for every observed ZIP house value, saving the model to `target`."""
    return fit_predict_condo_values(
        join_house_and_condo_values(read_feeds(spark, source)), target
    )
