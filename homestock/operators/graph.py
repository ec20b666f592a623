"""Graph operators over distinct (node, group) links, where two nodes are neighbours if they share a group.

Node pairs within a large group are never enumerated, because one group may contain a third of all nodes.
"""

from __future__ import annotations

from functools import partial
from operator import call

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from homestock.kernels import graphs
from homestock.operators.skew import join_summary, split_by_group_size
from homestock.session import run_concurrently
from homestock.storage.workspace import create_intermediate_folder, materialize

EDGES_PER_TASK = 1_000_000
LINKS_PER_TASK = 2_000_000
MAX_POOLS = 200


def connected_zones(
    links: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Label each node with its `zone`: the minimum node in its connected component."""
    min_node_per_group = links.groupBy("group").agg(F.min("node").alias("parent"))
    roots = find_connected_components(
        join_summary(links, min_node_per_group, "group"), edges_per_task
    )
    nodes = links.select("node").distinct()
    return nodes.join(roots, "node", "left").selectExpr(
        "node", "coalesce(parent, node) AS zone"
    )


def find_connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Reduce (node, parent) edges to one edge from each non-root node to its root, the minimum node of its component.

    Each iteration applies the small-star and large-star steps of Kiveris et al., "Connected Components in MapReduce and
    Beyond" (2014), which never increase the edge count. Between iterations, batches of `edges_per_task` edges are
    contracted locally within each task. This is not required for correctness, but saves most of the iterations.
    """
    contract = partial(graphs.contract, edges_per_task)
    edges = materialize(
        edges.select("node", "parent").filter("node != parent"), "edges"
    )
    if edges.count() <= edges_per_task:
        return materialize(
            edges.coalesce(1).mapInArrow(contract, edges.schema), "edges"
        )
    while True:
        # Sort so that a retried task batches its edges deterministically.
        sorted_edges = edges.hint("rebalance", "node").sortWithinPartitions(
            "node", "parent"
        )
        edges = materialize(
            sorted_edges.mapInArrow(contract, edges.schema).distinct(), "edges"
        )
        if _is_star_forest(edges):
            return edges
        # Small-star: keep each node's minimum parent and attach its other parents to that one.
        with_min_parent = join_summary(edges, _min_parent_per_node(edges), "node")
        edges = with_min_parent.selectExpr(
            "if(parent = least, node, parent) AS node", "least AS parent"
        )
        # Large-star: attach each node to its grandparent.
        grandparents = _min_parent_per_node(edges).withColumnRenamed("node", "parent")
        edges = join_summary(edges, grandparents, "parent", "left").selectExpr(
            "node", "coalesce(least, parent) AS parent"
        )


def _min_parent_per_node(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("parent").alias("least"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that has a parent appears in exactly one edge."""
    endpoints = edges.selectExpr(
        "stack(2, node, true, parent, false) AS (node, is_child)"
    )
    return (
        endpoints.groupBy("node")
        .agg(F.expr("any(is_child) AND count(*) > 1 AS tangled"))
        .filter("tangled")
        .isEmpty()
    )


def fill_from_neighbours(
    links: DataFrame, known_df: DataFrame, links_per_task: int = LINKS_PER_TASK
) -> DataFrame:
    """Impute values breadth-first: at each step, nodes without a value take the mean of their neighbours' values.

    `known_df` has node and value columns; any other columns identify layers, which are imputed independently.
    The result has one row per imputed cell: the layer columns, node, value, 1-based `step` and number of `donors`.
    Each zone is sharded by layer so that a task handles about `links_per_task` node-pool links across its layers.
    Only zones that exceed this limit in a single layer fall back to one Spark job per step.
    """
    layer_cols = [name for name in known_df.columns if name not in ("node", "value")]
    zoned_pools, known_df = run_concurrently(
        call,
        [
            partial(_build_zoned_pools, links),
            partial(materialize, known_df, "known-values"),
        ],
    )
    small_zones, large_zones = split_by_group_size(
        zoned_pools, ["zone"], links_per_task
    )

    num_layers = max(known_df.select(*layer_cols).distinct().count(), 1)
    shard_counts = small_zones.groupBy("zone").agg(
        F.ceil(F.count("*") * num_layers / links_per_task).alias("shards")
    )
    small_zones = join_summary(small_zones, shard_counts, "zone")
    node_zones = small_zones.selectExpr(
        "node", "zone AS home_zone", "shards AS parts"
    ).distinct()
    sharded_values = known_df.join(node_zones, "node").withColumn(
        "home_shard", F.pmod(F.xxhash64(*layer_cols), "parts")
    )
    seeds = known_df.selectExpr(
        *layer_cols, "node", "value", "0 AS step", "0L AS donors"
    )
    imputed_df = (
        small_zones.selectExpr("*", "explode(sequence(0, shards - 1)) AS shard")
        .groupBy("zone", "shard")
        .cogroup(
            sharded_values.toDF(*sharded_values.columns).groupBy(
                "home_zone", "home_shard"
            )
        )
        .applyInArrow(
            lambda pools, values: graphs.propagate_means(layer_cols, pools, values),
            seeds.schema.toNullable(),
        )
    )
    if large_zones is None:
        return imputed_df
    return imputed_df.unionByName(
        _fill_breadth_first(
            large_zones, seeds.join(large_zones, "node", "left_semi"), layer_cols
        )
    )


def _build_zoned_pools(links: DataFrame) -> DataFrame:
    """Return each node's pools and `zone`, with `gives` true for pool members and false for recipients."""
    links = materialize(links, "links")
    (members, recipients), zones = run_concurrently(
        lambda func: func(links), [neighbour_pools, connected_zones]
    )
    pools = members.withColumn("gives", F.lit(True)).union(
        recipients.withColumn("gives", F.lit(False))
    )
    return materialize(join_summary(pools, zones, "node"), "zoned-pools")


def neighbour_pools(
    links: DataFrame, most_pools: int = MAX_POOLS
) -> tuple[DataFrame, DataFrame]:
    """Split each node's neighbourhood into disjoint pools; return (pool, node) rows for members and for recipients.

    With a node's groups ordered by descending size, its n-th pool is the n-th group minus the members of all earlier
    groups. Nodes whose group lists have a common prefix share pools, so a huge group is one pool for all its members.
    A hub node in more than `most_pools` groups gets a single dedicated pool instead.
    """
    shared_links = join_summary(
        links, links.groupBy("group").count().filter("count > 1"), "group"
    )
    regular_links, hub_links = split_by_group_size(shared_links, ["node"], most_pools)
    size_desc_window = Window.partitionBy("node").orderBy(F.desc("count"), "group")
    earlier_groups = F.collect_list("group").over(
        size_desc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    pool_parts = regular_links.withColumn("earlier", earlier_groups).selectExpr(
        "*", "to_json(struct(earlier, group)) AS pool"
    )
    if hub_links is not None:
        pool_parts = pool_parts.unionByName(
            hub_links.selectExpr(
                "*", "array() AS earlier", "to_json(struct(node)) AS pool"
            )
        )
    pool_parts = materialize(
        pool_parts.withColumn("pool", F.unhex(F.md5("pool"))), "pool-parts"
    )
    candidates = pool_parts.drop("node").distinct().join(links, "group")
    already_counted = candidates.selectExpr(
        "pool", "node", "explode(earlier) AS group"
    ).join(links, ["node", "group"])
    members = candidates.select("pool", "node").subtract(
        already_counted.select("pool", "node")
    )
    return materialize(members, "pool-members"), materialize(
        pool_parts.select("pool", "node").distinct(), "pool-recipients"
    )


def _fill_breadth_first(
    pools: DataFrame, seeds: DataFrame, layer_cols: list[str]
) -> DataFrame:
    """Impute cells with a distributed breadth-first search, writing one table partition per step.

    A new cell's donors all come from the previous step, and their already visited neighbours from the last two
    steps. The cost of a step is therefore proportional to its frontier, not to all cells imputed so far.
    """
    spark = pools.sparkSession
    frontier_schema = seeds.drop("step").schema
    folder = create_intermediate_folder(spark, "fronts")
    members, recipients = (
        pools.filter(condition).select("pool", "node")
        for condition in ("gives", "NOT gives")
    )

    def checkpoint_frontier(cells: DataFrame, step: int) -> DataFrame:
        cells.select(*frontier_schema.names).write.parquet(f"{folder}/step={step}")
        return spark.read.schema(frontier_schema).parquet(f"{folder}/step={step}")

    step = 0
    previous_frontier = frontier = checkpoint_frontier(seeds, step)
    while not frontier.isEmpty():
        next_frontier = (
            frontier.join(members, "node")
            .groupBy(*layer_cols, "pool")
            .agg(F.sum("value").alias("total"), F.count("*").alias("donors"))
            # A huge pool has few sums but many recipients; a fixed partition count keeps them out of a single task.
            .repartition(spark.sparkContext.defaultParallelism, *layer_cols, "pool")
            .join(recipients, "pool")
            .groupBy(*layer_cols, "node")
            .agg(
                F.expr("sum(total) / sum(donors) AS value"),
                F.sum("donors").alias("donors"),
            )
            .join(frontier.union(previous_frontier), [*layer_cols, "node"], "left_anti")
        )
        step += 1
        previous_frontier = frontier
        frontier = checkpoint_frontier(next_frontier, step)
    return spark.read.schema(seeds.schema).parquet(folder).filter("step > 0")
