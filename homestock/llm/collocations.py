"""Collocation mining with a partitioned, depth-truncated word suffix tree.

The tree is partitioned vertically, as in ERA (Mansour, Allam, Skiadopoulos and Kalnis, 2011). Prefixes are hashed into
cells. If a cell's suffixes exceed the memory budget, its prefixes are extended by one word and rehashed into new cells
until every cell fits. Cells are then packed into budget-sized groups, and each group's subtrees are built independently
by one task. No task receives more than twice the budget, regardless of skew in words or passages.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from homestock.llm.corpus import (
    materialize_and_cleanup,
    map_text_batches,
    exclusive_cumsum,
    sanitized_text,
)
from homestock.llm.kernels import suffix_trees
from homestock.operators.fence import fenced
from homestock.operators.skew import MAX_BROADCAST_KEYS, join_summary
from homestock.storage.workspace import materialize, materialize_with_folder

MAX_PHRASE_WORDS = 5
MIN_COUNT = 100
TOP_K_PER_LANGUAGE = 2000
# Memory budget per group, in bytes of suffixes. Building their subtrees takes about 15x as much memory.
GROUP_BYTES = 8 << 20

# Cells per language at the initial depth, and cells per budget's worth of data when an oversized cell is split.
_INITIAL_CELLS = 512
_CELLS_PER_GROUP = 4
# Cells are packed in independent bands of about this many groups.
_GROUPS_PER_BAND = 64
_RANKING_PARTITIONS = 64
_PHRASE_SCHEMA = "lang string, phrase string, count long"
_PACK_SCHEMA = "lang string, cell long, load long, packed binary"


@dataclass(frozen=True)
class PhraseCounts:
    """Frequent `phrases` (lang, phrase, count), including single words, and per-language word `totals` (lang, n)."""

    phrases: DataFrame
    totals: DataFrame


def count_phrases(
    docs: DataFrame,
    max_words: int = MAX_PHRASE_WORDS,
    min_count: int = MIN_COUNT,
    group_bytes: int = GROUP_BYTES,
) -> PhraseCounts:
    """Return exact counts per `lang` of phrases of up to `max_words` words that occur at least `min_count` times.

    A-Z is lowercased, then text is split into segments at . , ; : ! ? and line breaks, and into words at spaces and
    tabs. Phrases never cross segments, and overlapping occurrences all count. `group_bytes` affects only speed and
    memory.

    A null `lang` becomes 'und' and null text is treated as empty. Every row counts regardless of id, including
    duplicates, and other columns are ignored. Each text is loaded in full and needs about 80x its size in memory.
    Empty input produces empty output.
    """
    if max_words < 2 or min_count < 1:
        raise ValueError("a phrase has at least two words and one occurrence")
    language = F.make_valid_utf8(F.coalesce("lang", F.lit("und"))).alias("lang")
    texts = docs.select(language, sanitized_text().alias("text"))
    word_counts = materialize(
        _sum_phrase_counts(
            map_text_batches(texts, suffix_trees.count_words, _PHRASE_SCHEMA)
        ),
        "words",
    )
    frequent_words = word_counts.filter(F.col("count") >= min_count)
    totals = materialize(
        word_counts.groupBy("lang").agg(F.sum("count").alias("n")), "word-totals"
    )

    def count_frequent_phrases() -> DataFrame:
        suffix_kernel = partial(suffix_trees.cut_suffixes, max_words, _INITIAL_CELLS)
        partitioned, skewed_leaves = partition_vertically(
            map_text_batches(texts, suffix_kernel, _PACK_SCHEMA), max_words, group_bytes
        )
        groups = partitioned.groupBy("depth", "band", "group")
        partial_counts = groups.applyInArrow(
            lambda packs: suffix_trees.count_phrases(min_count, packs), _PHRASE_SCHEMA
        )
        if skewed_leaves is not None:
            partial_counts = partial_counts.union(
                map_text_batches(
                    skewed_leaves, suffix_trees.count_in_place, _PHRASE_SCHEMA
                )
            )
        return (
            _sum_phrase_counts(partial_counts)
            .filter(F.col("count") >= min_count)
            .union(frequent_words)
        )

    return PhraseCounts(
        materialize_and_cleanup(docs.sparkSession, count_frequent_phrases), totals
    )


def _sum_phrase_counts(counts: DataFrame) -> DataFrame:
    return counts.groupBy("lang", "phrase").agg(F.sum("count").alias("count"))


def partition_vertically(
    packs: DataFrame,
    max_words: int,
    group_bytes: int,
    max_broadcast_keys: int = MAX_BROADCAST_KEYS,
) -> tuple[DataFrame, DataFrame | None]:
    """Assign each suffix pack a `band` and `group` at the `depth` where its cell fits the budget.

    Returns the assigned packs and the packs that never fit, or None if there are none. A cell that is still oversized
    at maximum depth holds a few very frequent leaves. These need no shuffle: they can be counted within their
    partitions and the partial counts summed.

    In a large corpus most suffixes move on to the next depth. When that happens, only the packs assigned at the current
    depth stay in storage, to avoid keeping a full copy of the suffixes for every depth.
    """
    assigned_dfs, stale_folder = [], None
    for depth in range(suffix_trees.INITIAL_DEPTH, max_words + 1):
        packs, folder = materialize_with_folder(
            packs.withColumn("depth", F.lit(depth)), "suffixes"
        )
        if stale_folder:
            stale_folder.discard()
        loads = materialize(
            packs.groupBy("cell").agg(F.sum("load").alias("load")), "cell-loads"
        )
        fits = F.col("load") <= group_bytes
        num_cells, oversized_bytes, total_bytes = loads.agg(
            F.count("*"), F.sum(F.when(~fits, F.col("load"))), F.sum("load")
        ).first()
        band = F.pmod(
            "cell", math.ceil((total_bytes or 1) / (group_bytes * _GROUPS_PER_BAND))
        )
        group = F.floor(
            exclusive_cumsum("load", ["band"], ["cell"]) / group_bytes
        ).alias("group")
        groups = (
            loads.filter(fits).withColumn("band", band).select("cell", "band", group)
        )
        maybe_broadcast = F.broadcast if num_cells <= max_broadcast_keys else fenced
        assigned_dfs.append(packs.join(maybe_broadcast(groups), "cell").drop("cell"))
        if not oversized_bytes:
            return reduce(DataFrame.union, assigned_dfs), None
        stale_folder = (
            folder if depth < max_words and 2 * oversized_bytes > total_bytes else None
        )
        if stale_folder:
            assigned_dfs[-1] = materialize(assigned_dfs[-1], "settled-suffixes")
        num_splits = F.ceil(_CELLS_PER_GROUP * F.col("load") / group_bytes).alias(
            "parts"
        )
        oversized_packs = packs.join(
            maybe_broadcast(loads.filter(~fits).select("cell", num_splits)), "cell"
        )
        extend_prefixes = partial(suffix_trees.lengthen_prefixes, depth + 1)
        packs = map_text_batches(
            oversized_packs.sortWithinPartitions("cell"), extend_prefixes, _PACK_SCHEMA
        )
    return reduce(DataFrame.union, assigned_dfs), oversized_packs


def score_collocations(counts: PhraseCounts, nested_percent: int = 100) -> DataFrame:
    """Return each multi-word phrase with its count `a`, its language's word total `n`, and its lowest split `score`.

    A split into parts with counts `l` and `r` scores floor(1000 a n / (l r)), in exact arithmetic; ties go to the first
    split. A phrase is dropped if a longer phrase containing it has at least `nested_percent` percent of its count.
    """
    phrases = counts.phrases
    multiword = phrases.selectExpr(
        "lang", "phrase", "count AS a", "size(split(phrase, ' ')) AS words"
    ).filter("words > 1")
    # Counts never increase as a phrase grows, so it is enough to check containing phrases that are one word longer.
    subphrases_sql = "explode(array(substring_index(phrase, ' ', words - 1), substring_index(phrase, ' ', 1 - words))) AS phrase"
    superphrase_counts = multiword.filter("words > 2").selectExpr(
        "lang", subphrases_sql, "a"
    )
    superphrase_counts = superphrase_counts.groupBy("lang", "phrase").agg(
        F.max("a").alias("longer")
    )
    candidates = multiword.join(superphrase_counts, ["lang", "phrase"], "left")
    candidates = candidates.filter(
        f"longer IS NULL OR 100 * longer < {nested_percent} * a"
    )
    splits = candidates.selectExpr(
        "lang", "phrase", "a", "words", "explode(sequence(1, words - 1)) AS k"
    ).selectExpr(
        "*",
        "substring_index(phrase, ' ', k) AS first",
        "substring_index(phrase, ' ', k - words) AS rest",
    )
    splits = splits.join(phrases.toDF("lang", "first", "l"), ["lang", "first"])
    splits = join_summary(
        splits.join(phrases.toDF("lang", "rest", "r"), ["lang", "rest"]),
        counts.totals,
        "lang",
    )
    score_sql = (
        "(1000 * CAST(a AS DECIMAL(19)) * n) div (CAST(l AS DECIMAL(19)) * r) AS score"
    )
    min_splits = (
        fenced(splits)
        .groupBy("lang", "phrase", "a", "n")
        .agg(F.expr(f"min(struct({score_sql}, k, l, r)) AS cut"))
    )
    return min_splits.select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")


def select_top_collocations(
    scored: DataFrame, top_k: int = TOP_K_PER_LANGUAGE
) -> DataFrame:
    """Return the `top_k` phrases per language with a 1-based `rank`, by descending score and count, then UTF-8 order.

    Phrases are first ranked within hash buckets so that no single task sorts all phrases of a large language.
    """
    order = (F.desc("score"), F.desc("a"), "phrase")
    ranked = scored
    for partition_keys in (
        ["lang", F.pmod(F.xxhash64("phrase"), _RANKING_PARTITIONS)],
        ["lang"],
    ):
        rank = F.row_number().over(Window.partitionBy(*partition_keys).orderBy(*order))
        ranked = ranked.withColumn("rank", rank).filter(F.col("rank") <= top_k)
    return ranked.selectExpr(
        "lang", "bigint(rank) AS rank", *scored.drop("lang").columns
    )
