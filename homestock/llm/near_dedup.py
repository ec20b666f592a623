"""Near-duplicate detection with an LSH forest (Bawa, Condie and Ganesan, 2005).

Each tree sorts the documents by its own sequence of MinHash values. Documents with a long common prefix are likely to
be similar, and the required prefix length grows with the density of the region. Each document therefore has only a few
candidates, however many duplicates it has. Candidates are verified against their full shingle sets, and an exact search
of the dense regions then adds any links between components that the longer prefixes missed.
"""

from __future__ import annotations

import logging
import math
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from homestock.llm.corpus import materialize_and_cleanup, with_text_columns
from homestock.llm.crowds import verify_pairs, link_dense_clusters
from homestock.llm.kernels import minhash
from homestock.operators.graph import find_connected_components
from homestock.operators.skew import filter_by_keys, join_summary
from homestock.storage.workspace import materialize

SHINGLE_WORDS = 5
MIN_SIMILARITY_PERCENT = 80
MISS_PROBABILITY = 1e-5

# A region with more documents than this is split at the next depth.
_REGION_SIZE = 4
# A dense root is salted into independently sorted runs of about this length.
_RUN_LENGTH = 256

log = logging.getLogger(__name__)


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    percent: int = MIN_SIMILARITY_PERCENT,
    miss_chance: float = MISS_PROBABILITY,
) -> DataFrame:
    """Return doc_id, n_shingles, `component_id` (the minimum connected id) and `kept` (the row has that id) per row.

    Texts are split on ASCII whitespace, with A-Z lowercased. Two texts are linked if their sets of `shingle_words`-word
    shingles have a Jaccard similarity of at least `percent`; a shorter text is a single shingle. The number of trees is
    chosen so that a pair exactly at the threshold shares no root with probability at most `miss_chance`.

    Null, empty and blank texts are never linked. Rows with the same id form one document, linked through any of its
    texts. Rows with a null id are not compared: they are kept, with a null component. Empty input yields empty output.
    A task holds a whole text and its shingles in memory, which takes about twenty times the size of the text.
    """
    if not (shingle_words >= 1 and 0 < percent <= 100 and 0 < miss_chance < 1):
        raise ValueError("shingle_words, percent or miss_chance is out of range")
    collision_prob = (percent / 100) ** minhash.ROOT_DEPTH
    num_trees = (
        1
        if collision_prob == 1
        else math.ceil(math.log(miss_chance) / math.log1p(-collision_prob))
    )
    texts = docs.selectExpr("bigint(doc_id) AS node", "text")
    return materialize_and_cleanup(
        docs.sparkSession,
        lambda: _find_connected_components(texts, shingle_words, percent, num_trees),
    )


def _find_connected_components(
    texts: DataFrame, shingle_words: int, percent: int, num_trees: int
) -> DataFrame:
    schema = (
        "n_shingles long, digest binary, labels array<struct<root: long, path: long>>"
    )
    sketches = with_text_columns(
        texts, partial(minhash.sketch, shingle_words, num_trees), schema
    ).drop("text")
    sketches = materialize(sketches, "sketches")

    # Deduplicate identical shingle sets so that each enters the forest once, under its minimum id.
    valid_sketches = sketches.filter("node IS NOT NULL AND n_shingles > 0")
    agg_exprs = [
        F.min("node").alias("node"),
        F.first("n_shingles").alias("size"),
        F.first("labels").alias("labels"),
    ]
    distinct_sketches = materialize(
        valid_sketches.groupBy("digest").agg(*agg_exprs), "distinct-sets"
    )
    exact_edges = valid_sketches.join(
        distinct_sketches.selectExpr("digest", "node AS parent"), "digest"
    ).select("node", "parent")

    forest = materialize(_find_shared_roots(distinct_sketches), "forest")
    candidate_texts = filter_by_keys(
        texts, materialize(forest.select("node").distinct(), "involved")
    )
    shingle_sets = with_text_columns(
        candidate_texts,
        partial(minhash.shingle_lists, shingle_words),
        "shingles array<long>",
    )
    shingle_sets = materialize(shingle_sets.drop("text").distinct(), "shingle-sets")
    components = find_connected_components(
        exact_edges.union(
            verify_pairs(
                generate_forest_candidates(forest, percent), shingle_sets, percent
            )
        )
    )
    unresolved = materialize(_find_unresolved_roots(forest, components), "unsettled")
    if not unresolved.isEmpty():
        forest_components, (components, num_pairs) = components, link_dense_clusters(
            shingle_sets, unresolved, components, percent
        )
        if log.isEnabledFor(logging.INFO):
            log.info(
                "the forest found %d of %d copies, %d pairs the rest",
                forest_components.count(),
                components.count(),
                num_pairs,
            )
    return sketches.join(components, "node", "left").selectExpr(
        "node AS doc_id",
        "n_shingles",
        "coalesce(parent, node) AS component_id",
        "parent IS NULL AS kept",
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    percent: int = MIN_SIMILARITY_PERCENT,
) -> DataFrame:
    """Return the rows that `find_near_duplicates` keeps, with all columns, deduplicated on non-null doc_id."""
    kept_rows = find_near_duplicates(docs, shingle_words, percent).filter(
        "kept AND doc_id IS NOT NULL"
    )
    id_counts = materialize(kept_rows.groupBy("doc_id").count(), "kept")
    unique_ids, duplicate_ids = (
        id_counts.filter(condition).select("doc_id")
        for condition in ("count = 1", "count > 1")
    )
    rows = docs.select("doc_id", F.struct("*").alias("columns"))
    deduplicated = filter_by_keys(rows, unique_ids).union(rows.filter("doc_id IS NULL"))
    if not duplicate_ids.isEmpty():
        canonical_row = F.min_by("columns", F.to_json("columns")).alias("columns")
        deduplicated = deduplicated.union(
            filter_by_keys(rows, duplicate_ids).groupBy("doc_id").agg(canonical_row)
        )
    return deduplicated.select("columns.*")


def _find_shared_roots(distinct_sketches: DataFrame) -> DataFrame:
    """Return node, size, root and path for each label that shares its root, plus that root's label `count`."""
    leaves = distinct_sketches.select("node", "size", F.inline("labels"))
    return join_summary(
        leaves, leaves.groupBy("root").count().filter("count > 1"), "root"
    )


def generate_forest_candidates(forest: DataFrame, percent: int) -> DataFrame:
    """Return distinct (node, parent) pairs of neighbours in the sorted trees whose set sizes could meet the threshold.

    A label's region starts at the minimum depth at which all following labels with the same prefix fit in it. The
    label is paired with those labels, and always with its immediate successor, which connects adjacent regions.
    """
    salt = F.pmod(F.xxhash64("root", "node"), F.ceil(F.col("count") / _RUN_LENGTH))
    window = Window.partitionBy("root", salt).orderBy(
        "path", F.xxhash64("node", "root"), "node"
    )
    successors = F.collect_list(F.struct("node", "size", "path")).over(
        window.rowsBetween(1, _REGION_SIZE)
    )
    overflow_depth = F.coalesce(
        _common_prefix_length(F.get("ahead", _REGION_SIZE - 1)["path"]), F.lit(-1)
    )
    neighbours = F.filter(
        "ahead",
        lambda other, i: (i == 0)
        | (_common_prefix_length(other["path"]) > overflow_depth),
    )
    pairs = forest.withColumn("ahead", successors).select(
        "node", "size", F.explode(neighbours).alias("other")
    )
    return _deduplicate_pairs(
        pairs.filter(
            f"100 * least(size, other.size) >= {percent} * greatest(size, other.size)"
        )
    )


def _common_prefix_length(other_path: Column) -> Column:
    """Return the number of leading bytes that the row's path shares with `other_path`."""
    differing_digits = F.length(
        F.ltrim(F.hex(F.col("path").bitwiseXOR(other_path)), F.lit("0"))
    )
    return minhash.PATH_DEPTH - F.ceil(differing_digits / 2)


def _deduplicate_pairs(pairs: DataFrame) -> DataFrame:
    return pairs.selectExpr(
        "greatest(node, other.node) AS node", "least(node, other.node) AS parent"
    ).distinct()


def _find_unresolved_roots(forest: DataFrame, components: DataFrame) -> DataFrame:
    """Return the (node, root) rows of dense roots that still span more than one component."""
    dense_nodes = forest.filter(F.col("count") > _REGION_SIZE).join(
        components, "node", "left"
    )
    dense_nodes = dense_nodes.selectExpr(
        "root", "node", "coalesce(parent, node) AS group"
    )
    unresolved_roots = (
        dense_nodes.groupBy("root")
        .agg((F.min("group") != F.max("group")).alias("divided"))
        .filter("divided")
    )
    return join_summary(dense_nodes, unresolved_roots, "root").select("node", "root")
