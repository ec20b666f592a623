"""Exact similarity join within dense clusters (the `crowd` column), such as pages generated from one template.

A cluster's core is the shingles found in most of its sets, and each set is stored as its symmetric difference from that
core. Two sets differ exactly where their differences do, so the template cancels out. A set's `excess` measures how far
its difference exceeds its share of what the similarity threshold allows; two sets are linked if their differences
overlap enough to offset both excesses. This immediately prunes sets whose difference is mostly unique, and the rest are
joined only on their rarest entries (prefix filtering; Xiao et al., 2008). Sets in the same group need no comparison, so
when many pairs remain, groups are first merged using a few likely pairs. If there are few pairs to begin with, no core
is computed.
"""

from __future__ import annotations

import math
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from homestock.operators.fence import fenced
from homestock.operators.graph import connected_zones, find_connected_components
from homestock.operators.skew import join_summary
from homestock.storage.workspace import materialize

# Sets sharing an entry are joined in tiles of about this many per side, so that no task gets a whole cluster.
SETS_PER_TILE = 2048
# Up to this many pairs, checking their bounds is faster than the shuffles needed to prune them.
CHEAP_PAIR_THRESHOLD = 30_000_000

# Groups are pre-merged while more than this many pairs remain per prefix entry.
_PAIRS_PER_ENTRY = 8
# Number of MinHash sort orders used to find likely pairs within an entry, and the length of a sorted run.
_ORDERS, _RUN_LENGTH = 5, 1 << 16
# Number of 64-bit words in a difference's parity signature, which bounds its overlap with another difference.
_PARITY_WORDS = 8
_SET_STRUCT_SQL = "struct(node, group, size, excess, shared, rest, parity)"


class LinkResult(NamedTuple):
    """The groups as (node, parent) edges to their minimum node, and the number of pairs examined to find them."""

    groups: DataFrame
    pairs: int


def verify_pairs(
    pairs: DataFrame, sets: DataFrame, threshold_percent: int
) -> DataFrame:
    """Return the (node, parent) pairs whose full shingle sets meet the Jaccard similarity threshold."""
    sets = sets.hint("merge")
    joined = (
        fenced(pairs).join(sets, "node").join(sets.toDF("parent", "others"), "parent")
    )
    # Rearranged using |union| = |A| + |B| - |intersection| so that the intersection is computed only once.
    scaled_overlap_sql = (
        f"{100 + threshold_percent}L * size(array_intersect(shingles, others))"
    )
    return joined.filter(
        f"{scaled_overlap_sql} >= {threshold_percent}L * (size(shingles) + size(others))"
    ).select("node", "parent")


def link_dense_clusters(
    sets: DataFrame,
    roots: DataFrame,
    groups: DataFrame,
    threshold_percent: int,
    sets_per_tile: int = SETS_PER_TILE,
    cheap_pair_threshold: int = CHEAP_PAIR_THRESHOLD,
) -> LinkResult:
    """Merge into `groups` every link between two `sets` (node, shingles) that `roots` (node, root) put in one cluster.

    `sets_per_tile` and `cheap_pair_threshold` affect only speed and memory.
    """
    members = sets.join(roots.select("node"), "node", "left_semi")
    single_cluster = members.withColumn("crowd", F.lit(0))
    prefixes = materialize(
        _build_prefix_entries(
            _with_difference_and_excess(single_cluster, "shingles", threshold_percent),
            fenced(_count_shared_shingles(single_cluster)),
            threshold_percent,
        ),
        "prefixes",
    )
    plan = _plan_join(prefixes, groups, threshold_percent)
    pairs_examined = 0
    if plan.pairs > cheap_pair_threshold:
        clusters = materialize(
            connected_zones(roots.withColumnRenamed("root", "group")), "crowds"
        )
        differences, shared_counts = _compute_core_differences(
            sets.join(clusters.toDF("node", "crowd"), "node"), threshold_percent
        )
        prefixes = materialize(
            _build_prefix_entries(differences, shared_counts, threshold_percent),
            "prefixes",
        )
        groups = find_connected_components(groups.union(_link_near_core(differences)))
        plan = _plan_join(prefixes, groups, threshold_percent)
        num_entries = prefixes.count()
        previous_pairs = math.inf
        # Stop pre-merging as soon as an iteration fails to halve the pair count.
        while (
            max(_PAIRS_PER_ENTRY * num_entries, cheap_pair_threshold)
            < plan.pairs
            <= previous_pairs / 2
        ):
            candidates = _filter_candidate_pairs(
                _pair_minhash_neighbours(plan.members, seed=pairs_examined),
                threshold_percent,
            )
            groups = find_connected_components(
                groups.union(verify_pairs(candidates, sets, threshold_percent))
            )
            plan, pairs_examined, previous_pairs = (
                _plan_join(prefixes, groups, threshold_percent),
                pairs_examined + _ORDERS * num_entries,
                plan.pairs,
            )
    if plan.pairs:
        groups = find_connected_components(
            groups.union(
                verify_pairs(
                    _filter_candidate_pairs(
                        _generate_pairs(plan, sets_per_tile), threshold_percent
                    ),
                    sets,
                    threshold_percent,
                )
            )
        )
    return LinkResult(groups, pairs_examined + plan.pairs)


class _JoinPlan(NamedTuple):
    """Prefix entries with their groups, the join `sides`, the number of `pairs`, and the size of the `widest` side."""

    members: DataFrame
    sides: DataFrame
    pairs: int
    widest: int


def _plan_join(
    prefixes: DataFrame, groups: DataFrame, threshold_percent: int
) -> _JoinPlan:
    members = prefixes.join(groups, "node", "left").withColumn(
        "group", F.coalesce("parent", "node")
    )
    sides = materialize(
        _build_cross_group_sides(members, threshold_percent), "disputed"
    )
    num_pairs, max_side_size = (
        _count_join_sides(sides)
        .selectExpr("sum(double(lower) * higher)", "max(greatest(lower, higher))")
        .first()
    )
    return _JoinPlan(members, sides, int(num_pairs or 0), max_side_size or 0)


def _count_shared_shingles(members: DataFrame) -> DataFrame:
    """Return (crowd, shingle, count) for shingles that occur in more than one set of a cluster."""
    shingles = members.select("crowd", F.explode("shingles").alias("shingle"))
    return shingles.groupBy("crowd", "shingle").count().filter("count > 1")


def _with_difference_and_excess(
    members: DataFrame, difference_sql: str, threshold_percent: int
) -> DataFrame:
    base_columns = (
        "crowd",
        "node",
        "xxhash64(shingles) AS variant",
        "bigint(size(shingles)) AS size",
    )
    excess_sql = f"{100 + threshold_percent}L * size(difference) - {100 - threshold_percent} * size AS excess"
    return members.selectExpr(
        *base_columns, f"{difference_sql} AS difference"
    ).selectExpr("*", excess_sql)


def _compute_core_differences(
    members: DataFrame, threshold_percent: int
) -> tuple[DataFrame, DataFrame]:
    """Return each set's `difference` and `excess`, and the entries (crowd, shingle, count) in multiple differences.

    A core is less than twice the average set size, and the differences are smaller in total than the sets.
    """
    shingle_counts = join_summary(
        _count_shared_shingles(members),
        members.groupBy("crowd").agg(F.count("*").alias("sets")),
        "crowd",
    )
    shingle_counts = materialize(
        shingle_counts.selectExpr("*", "2 * count > sets AS in_core"), "shared-shingles"
    )
    cores = (
        shingle_counts.filter("in_core")
        .groupBy("crowd")
        .agg(F.collect_list("shingle").alias("core"))
    )
    with_core = members.join(fenced(cores).hint("merge"), "crowd", "left")
    difference_sql = "if(core IS NULL, shingles, concat(array_except(shingles, core), array_except(core, shingles)))"
    shared_counts = shingle_counts.selectExpr(
        "crowd", "shingle", "if(in_core, sets - count, count) AS count"
    ).filter("count > 1")
    return (
        materialize(
            _with_difference_and_excess(with_core, difference_sql, threshold_percent),
            "differences",
        ),
        shared_counts,
    )


def _link_near_core(differences: DataFrame) -> DataFrame:
    """Link sets that are close enough to the core to match without a shared entry.

    Both ends of such a link also match the set with the minimum excess, so only links to that set are returned.
    """
    nearest = differences.groupBy("crowd").agg(
        F.min(F.struct("excess", "node")).alias("nearest")
    )
    paired = join_summary(
        differences.select("crowd", "node", "excess"), nearest, "crowd"
    )
    linked = paired.filter("excess + nearest.excess <= 0")
    return linked.select(
        F.greatest("node", "nearest.node").alias("node"),
        F.least("node", "nearest.node"),
    )


def _build_prefix_entries(
    differences: DataFrame, shared_counts: DataFrame, threshold_percent: int
) -> DataFrame:
    """Return each difference's prefix (its rarest entries, one of which any match must share) with overlap bounds.

    `shared` counts the entries that also occur in another difference, and `rest` counts those from the current entry
    onward, ordered from rare to common. `parity` XORs them into a bit signature, so the Hamming distance between two
    signatures is a lower bound on the number of differing entries.
    """
    entries = differences.selectExpr(
        "* EXCEPT (difference)",
        "size(difference) AS far",
        "explode(difference) shingle",
    )
    set_window = Window.partitionBy("node", "variant")
    word_index = F.pmod(F.shiftright("shingle", 6), _PARITY_WORDS)
    bit_mask = F.expr("shiftleft(1L, int(shingle & 63))")
    bounds = {
        "entry": F.xxhash64("crowd", "shingle"),
        "shared": F.count("*").over(set_window),
        "rest": F.row_number()
        .over(set_window.orderBy(F.desc("count"), "shingle"))
        .cast("long"),
        "parity": F.array(
            *(
                F.bit_xor(F.when(word_index == n, bit_mask).otherwise(0)).over(
                    set_window
                )
                for n in range(_PARITY_WORDS)
            )
        ),
        "minima": F.array(
            *(
                F.min(F.hash("shingle", F.lit(n))).over(set_window)
                for n in range(_ORDERS)
            )
        ),
    }
    with_bounds = entries.join(shared_counts, ["crowd", "shingle"]).withColumns(bounds)
    in_prefix = with_bounds.filter(
        f"{threshold_percent} * (far - rest) <= {100 - threshold_percent} * size"
    )
    return in_prefix.select("node", "size", "excess", *bounds)


def _build_cross_group_sides(members: DataFrame, threshold_percent: int) -> DataFrame:
    """Build the lower-excess and higher-excess join sides for each entry that spans multiple groups.

    Sets in an entry's largest (main) group are only compared with other groups, so both sides carry an `in_main` join
    key that says whether the lower-excess set is in the main group.
    """
    members = members.selectExpr(
        "*", f"{100 + threshold_percent} * rest >= excess AS may_be_lower"
    )
    min_excess = F.min(F.when(F.col("may_be_lower"), F.col("excess"))).alias("least")
    group_stats = (
        members.groupBy("entry", "group")
        .agg(F.count("*").alias("count"), min_excess)
        .groupBy("entry")
    )
    main_group = F.expr("max_by(group, struct(count, group)) AS main")
    entry_stats = group_stats.agg(
        main_group, F.count("*").alias("groups"), F.min("least").alias("least")
    ).filter("groups > 1")
    eligible = join_summary(members, entry_stats, "entry").filter(
        f"{2 * (100 + threshold_percent)} * rest >= excess + least"
    )
    sides_sql = """inline(array(
        struct(true AS is_lower, group = main AS in_main, may_be_lower AS applies),
        struct(false AS is_lower, false AS in_main, true AS applies),
        struct(false AS is_lower, true AS in_main, group != main AS applies)))"""
    return (
        eligible.selectExpr("entry", f"{_SET_STRUCT_SQL} AS one", sides_sql)
        .filter("applies")
        .drop("applies")
    )


def _count_join_sides(sides: DataFrame) -> DataFrame:
    """Count the sets on the `lower` and `higher` side of each join key that occurs on both sides."""
    counts = [
        F.expr("count_if(is_lower) AS lower"),
        F.expr("count_if(NOT is_lower) AS higher"),
    ]
    return (
        sides.groupBy("entry", "in_main")
        .agg(*counts)
        .filter("lower > 0 AND higher > 0")
    )


def _generate_pairs(plan: _JoinPlan, sets_per_tile: int) -> DataFrame:
    def build_tiled_side(side: str, other_side: str) -> DataFrame:
        side_df = plan.sides.filter(F.col("is_lower") == (side == "lower"))
        if plan.widest <= sets_per_tile:
            return side_df.selectExpr(
                "entry", "in_main", "one", "0L AS lower_tile", "0L AS higher_tile"
            )
        side_df = join_summary(
            side_df, _count_join_sides(plan.sides), ["entry", "in_main"]
        )
        tile_sql = (
            f"pmod(xxhash64(one.node), ceil({side} / {sets_per_tile})) AS {side}_tile"
        )
        other_tiles_sql = f"explode(sequence(0L, ceil({other_side} / {sets_per_tile}) - 1)) AS {other_side}_tile"
        return side_df.selectExpr("entry", "in_main", "one", tile_sql, other_tiles_sql)

    higher = (
        build_tiled_side("higher", "lower")
        .withColumnRenamed("one", "other")
        .hint("merge")
    )
    pairs = build_tiled_side("lower", "higher").join(
        higher, ["entry", "in_main", "lower_tile", "higher_tile"]
    )
    return pairs.filter("one.excess <= other.excess")


def _pair_minhash_neighbours(members: DataFrame, seed: int) -> DataFrame:
    """Pair each set with the next one in its entry, sorting by each MinHash value of their differences in turn."""
    with_counts = join_summary(members, members.groupBy("entry").count(), "entry")
    minhashes = with_counts.selectExpr(
        "entry",
        "count",
        f"{_SET_STRUCT_SQL} AS one",
        "posexplode(minima) AS (order, minimum)",
    )
    salt = F.xxhash64("one.node", "order", F.lit(seed))
    run_window = Window.partitionBy(
        "entry", "order", F.pmod(salt, F.ceil(F.col("count") / _RUN_LENGTH))
    )
    return minhashes.select(
        "one", F.lead("one").over(run_window.orderBy("minimum", salt)).alias("other")
    )


def _filter_candidate_pairs(pairs: DataFrame, threshold_percent: int) -> DataFrame:
    """Return distinct (node, parent) rows for the cross-group pairs (one, other) that pass the overlap bounds."""
    hamming_sql = " + ".join(
        f"bit_count(one.parity[{n}] ^ other.parity[{n}])" for n in range(_PARITY_WORDS)
    )
    max_overlap_sql = f"least(one.rest, other.rest, (one.shared + other.shared - ({hamming_sql})) div 2)"
    candidates = pairs.filter(
        f"one.group != other.group AND {2 * (100 + threshold_percent)} * {max_overlap_sql} >= one.excess + other.excess"
    )
    edge_columns = (
        "greatest(one.node, other.node) AS node",
        "least(one.node, other.node) AS parent",
    )
    return candidates.selectExpr(*edge_columns).distinct()
