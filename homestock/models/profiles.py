"""Similarity search and clustering of ZIP regions by the shape of their price history, regardless of price level."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from homestock.operators.neighbours import find_nearest_neighbours
from homestock.plans.series import get_zip_prices
from homestock.session import run_concurrently
from homestock.settings import HOUSE
from homestock.sources.feeds import Feeds, read_feeds
from homestock.storage.sinks import replace_folder
from homestock.storage.workspace import materialize, resolve_output_folder

PROFILE_YEARS = range(2014, 2025)

# Yearly log changes are clipped to this magnitude so that a single outlier cannot dominate a distance.
MAX_YEARLY_CHANGE = 0.3
NUM_RESTARTS = 4


def build_price_profiles(feeds: Feeds, years: range = PROFILE_YEARS) -> DataFrame:
    """Build a `vector` of clipped yearly log changes for each ZIP region (`id`) with a house value in every December."""
    december_df = feeds["observations"].filter(
        f"month(date) = 12 AND year(date) BETWEEN {years[0]} AND {years[-1]}"
    )
    change_exprs = [
        f"greatest(-{MAX_YEARLY_CHANGE}, least({MAX_YEARLY_CHANGE}, ln(`{year}`) - ln(`{year - 1}`)))"
        for year in years[1:]
    ]
    return (
        get_zip_prices(feeds.replacing(observations=december_df), [HOUSE])
        .groupBy("region_id")
        .agg(
            *(
                F.expr(f"max(if(year(month) = {year}, value, NULL)) AS `{year}`")
                for year in years
            )
        )
        .dropna()
        .selectExpr("region_id AS id", f"array({', '.join(change_exprs)}) AS vector")
    )


def assign_clusters(profiles: DataFrame, num_clusters: int) -> DataFrame:
    """Add `cluster` from the best of several k-means restarts, ranked by fewest empty clusters, then lowest cost.

    Identical profiles are deduplicated into one weighted point so that they cannot crowd out rare profiles
    during initialization.
    """
    features = array_to_vector(F.col("vector"))
    points = materialize(
        profiles.groupBy("vector").count(), "distinct-profiles"
    ).withColumn("features", features)
    if points.count() < 2:
        return profiles.withColumn("cluster", F.lit(0))

    def fit_kmeans(seed: int) -> tuple[int, float, KMeansModel]:
        kmeans = KMeans(
            k=num_clusters,
            initSteps=num_clusters,
            maxIter=100,
            weightCol="count",
            predictionCol="cluster",
        )
        model = kmeans.setSeed(seed).fit(points)
        return (
            num_clusters - sum(size > 0 for size in model.summary.clusterSizes),
            model.summary.trainingCost,
            model,
        )

    *_, best_model = min(
        run_concurrently(fit_kmeans, range(NUM_RESTARTS)), key=lambda result: result[:2]
    )
    return best_model.transform(profiles.withColumn("features", features)).drop(
        "features"
    )


def similar_markets(spark: SparkSession, source: str, count: int = 5) -> DataFrame:
    """Return each ZIP region's `count` nearest neighbours nationwide by price history."""
    neighbours = find_nearest_neighbours(
        materialize(build_price_profiles(read_feeds(spark, source)), "profiles"), count
    )
    return neighbours.toDF("region_id", "position", "neighbour_id", "distance")


def cluster_price_paths(
    spark: SparkSession, source: str, target: str | None = None, num_clusters: int = 5
) -> DataFrame:
    """Return each ZIP region's cluster and distance to its centroid, and write the centroids to `target`."""
    clustered_df = assign_clusters(
        materialize(build_price_profiles(read_feeds(spark, source)), "profiles"),
        num_clusters,
    )
    year_indices = range(len(PROFILE_YEARS) - 1)
    centroids = clustered_df.groupBy("cluster").agg(
        F.count("*").alias("region_count"),
        F.array(*(F.avg(F.col("vector")[i]) for i in year_indices)).alias(
            "mean_profile"
        ),
    )
    # Safe to broadcast: one row per cluster.
    saved_centroids = F.broadcast(
        replace_folder(centroids, resolve_output_folder(spark, target, "mean-profiles"))
    )
    squared_distance = " + ".join(
        f"pow(vector[{i}] - mean_profile[{i}], 2)" for i in year_indices
    )
    return clustered_df.join(saved_centroids, "cluster").selectExpr(
        "id AS region_id", "cluster", f"sqrt({squared_distance}) AS distance"
    )
