"""Price indexes and regressions that separate market-wide movement from ZIP-specific effects."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from homestock.kernels import effects
from homestock.operators.growth import month_window, lag_months
from homestock.plans.panel import load_values_with_geography
from homestock.plans.series import SERIES_KEYS, get_zip_prices
from homestock.settings import HOME_VALUES
from homestock.sources.feeds import read_feeds
from homestock.storage.workspace import materialize

NUM_ITERATIONS = 20
ROWS_PER_SHARD = 5_000_000

MAX_RETURN = 0.5
MIN_RETURN_COUNT = 24


def fit_two_way_index(
    values: DataFrame,
    num_iterations: int = NUM_ITERATIONS,
    rows_per_shard: int = ROWS_PER_SHARD,
) -> DataFrame:
    """Compute an index per indicator, state and month by alternately fitting month and ZIP fixed effects to log values.

    Rows are read once regardless of the iteration count: each state's ZIPs are hashed into shards, each shard is
    streamed into partial sums sized by the number of months, these are merged per month, and the fit runs on the totals.
    """
    market_keys = ["indicator_id", "state"]
    valid_values = values.filter("state IS NOT NULL AND value > 0")
    log_values = materialize(
        valid_values.selectExpr(
            *market_keys, "zip_code", "month", "ln(value) AS value"
        ),
        "log-values",
    )
    (months,) = log_values.selectExpr(
        "sort_array(collect_set(unix_date(month)))"
    ).first()
    months_expr = f"CAST(array({', '.join(map(str, months))}) AS ARRAY<INT>)"
    shard_counts = materialize(
        log_values.groupBy(*market_keys).agg(
            F.ceil(F.count("*") / rows_per_shard).alias("shards")
        ),
        "shards",
    )
    num_months = len(months)
    array_sum_expr = "aggregate(collect_list(sums), array(0D), (sums, more) -> zip_with(sums, more, (a, b) -> nvl(a, 0) + b))"

    def summarize_shard(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        return effects.compute_month_sums(num_months, key, batches)

    return (
        log_values.selectExpr(
            "*", f"array_position({months_expr}, unix_date(month)) - 1 AS position"
        )
        .join(shard_counts, market_keys)
        .withColumn("shard", F.pmod(F.xxhash64("zip_code"), "shards"))
        .repartition(*market_keys, "shard")
        .groupBy(*market_keys, "shard", "zip_code")
        .agg(F.expr("collect_list(struct(position, value)) AS cells"))
        .groupBy(*market_keys, "shard")
        .applyInArrow(
            summarize_shard,
            "indicator_id string, state string, position bigint, sums array<double>",
        )
        .groupBy(*market_keys, "position")
        .agg(F.expr(array_sum_expr).alias("sums"))
        .groupBy(*market_keys)
        .applyInArrow(
            lambda month_sums: effects.compute_month_index(num_iterations, month_sums),
            "indicator_id string, state string, position bigint, zip_count bigint, index_value double",
        )
        .selectExpr(
            *market_keys,
            f"date_from_unix_date({months_expr}[position]) AS month",
            "zip_count",
            "index_value",
        )
    )


def fit_market_regressions(prices: DataFrame) -> DataFrame:
    """For each series of positive monthly prices, regress its log returns on its indicator's mean return using OLS."""
    previous_value = lag_months("value", month_window("region_id", "indicator_id"), 1)
    returns = prices.select(
        *SERIES_KEYS, "month", F.log(F.col("value") / previous_value).alias("own")
    )
    returns = materialize(returns.filter(F.abs("own") <= MAX_RETURN), "returns")
    # Safe to broadcast: one row per indicator and calendar month.
    market_returns = F.broadcast(
        returns.groupBy("indicator_id", "month").agg(F.avg("own").alias("market"))
    )
    has_variance = "min({0}) < max({0})".format
    return (
        returns.join(market_returns, ["indicator_id", "month"])
        .groupBy(*SERIES_KEYS)
        .agg(
            F.count("*").alias("months"),
            F.expr(
                f"if({has_variance('market')}, regr_intercept(own, market), NULL) AS alpha"
            ),
            F.expr(
                f"if({has_variance('market')}, regr_slope(own, market), NULL) AS beta"
            ),
            F.expr(
                f"if({has_variance('market')} AND {has_variance('own')}, regr_r2(own, market), NULL) AS r_squared"
            ),
        )
        .filter(F.col("months") >= MIN_RETURN_COUNT)
    )


def two_way_price_index(spark: SparkSession, source: str) -> DataFrame:
    """Compute state price indexes that are unaffected by low- or high-priced ZIPs entering or leaving the panel."""
    return fit_two_way_index(load_values_with_geography(read_feeds(spark, source)))


def market_beta(spark: SparkSession, source: str) -> DataFrame:
    """Estimate the sensitivity (beta) of each ZIP region's monthly returns to the national market."""
    return fit_market_regressions(
        get_zip_prices(read_feeds(spark, source), HOME_VALUES)
    )
