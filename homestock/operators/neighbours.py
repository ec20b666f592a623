"""Approximate nearest neighbour search using a random-projection forest, with constant work per point at any scale.

Each tree applies a random rotation, sorts the points along a space-filling curve and splits them into fixed-size
blocks, regardless of density. A task recursively bisects its block into leaves and compares the points in each leaf.
Nearby points separated in one tree are likely to share a leaf in another: in ten dimensions, recall is over 95%.
"""

from __future__ import annotations

import math
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from homestock.kernels import neighbours as kernel
from homestock.storage.workspace import materialize

NUM_TREES = 20
LEAF_SIZE = 512
LEAVES_PER_BLOCK = 128


def _top_n_per_key(df: DataFrame, n: int, key: str, *order_by: str) -> DataFrame:
    """Return the first `n` rows per key with their `position`. Spark also applies the limit before the shuffle."""
    position = F.row_number().over(Window.partitionBy(key).orderBy(*order_by))
    return df.withColumn("position", position).filter(F.col("position") <= n)


def search_forest(
    points: DataFrame, k: int, num_trees: int = NUM_TREES, leaf_size: int = LEAF_SIZE
) -> DataFrame:
    """Return each point's `k` nearest neighbours, itself included (`found`), and its comparison count (`compared`).

    `points` must be distinct and materialized.
    """
    num_points, radius = points.selectExpr(
        "count(*)", "sqrt(max(aggregate(vector, 0D, (sum, x) -> sum + x * x)))"
    ).first()
    block_size = leaf_size * LEAVES_PER_BLOCK
    schema = "id string, vector array<double>, tree long, place binary"
    projected = points.mapInArrow(
        partial(kernel.locate, num_trees, radius or 1.0), schema
    )
    sort_cols = ("tree", "place", "id")
    num_partitions = math.ceil((num_points * num_trees + 1) / block_size)
    sorted_df = projected.repartitionByRange(
        num_partitions, *sort_cols
    ).sortWithinPartitions(*sort_cols)
    schema = "id string, found array<struct<distance: double, neighbour: string>>, compared long"
    tree_results = sorted_df.drop("place").mapInArrow(
        partial(kernel.search, k, leaf_size, block_size), schema
    )
    top_k_sql = f"slice(sort_array(array_distinct(flatten(collect_list(found)))), 1, {k}) AS found"
    return tree_results.groupBy("id").agg(
        F.expr(top_k_sql), F.sum("compared").alias("compared")
    )


def find_nearest_neighbours(
    points: DataFrame, k: int, num_trees: int = NUM_TREES, leaf_size: int = LEAF_SIZE
) -> DataFrame:
    """Return the `k` nearest neighbours of each (id, vector), excluding itself, as id, position, neighbour, distance.

    Vectors are deduplicated before the search. Ties are broken by lowest id, so only the first `k` + 1 duplicates of
    a vector can ever be returned as neighbours. The result is exact for up to `leaf_size` distinct vectors.
    """
    eligible_points = materialize(
        _top_n_per_key(points, k + 1, "vector", "id"), "leading-copies"
    )
    distinct_points = eligible_points.filter("position = 1").select("id", "vector")
    vector_lookup = distinct_points.withColumnRenamed("id", "site")
    member_ids = eligible_points.join(vector_lookup, "vector").selectExpr(
        "site AS neighbour_site", "id AS neighbour"
    )
    nearest = search_forest(distinct_points, k + 1, num_trees, leaf_size)
    nearest = nearest.selectExpr(
        "id AS site", "inline(found) AS (distance, neighbour_site)"
    )
    candidates = nearest.join(member_ids, "neighbour_site")
    pairs = (
        points.join(vector_lookup, "vector")
        .join(candidates, "site")
        .filter("id != neighbour")
    )
    return _top_n_per_key(pairs, k, "id", "distance", "neighbour").select(
        "id", "position", "neighbour", "distance"
    )
