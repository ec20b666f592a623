"""Tests for phrase counts and collocations, checked against brute-force n-gram counting."""

import random
import re
from collections import Counter
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from homestock.llm.collocations import (
    PhraseCounts,
    count_phrases,
    partition_vertically,
    score_collocations,
    select_top_collocations,
)
from homestock.llm.kernels import suffix_trees
from homestock.storage.workspace import get_checkpoint_dir
from tests.llm.support import EDGE_CASE_TEXTS, documents, lower_words, random_text
from tests.support import make_df, collect_sorted_tuples


def brute_force_counts(rows, max_length):
    counts = Counter()
    for _, text, lang in rows:
        for words in map(lower_words, re.split(r"[.,;:!?\x0A-\x0D]", text or "")):
            ngrams = (
                words[start : start + size]
                for size in range(1, max_length + 1)
                for start in range(len(words) - size + 1)
            )
            counts.update(
                ("und" if lang is None else lang, " ".join(ngram)) for ngram in ngrams
            )
    return counts


def brute_force_ranking(counts, min_count, top_k):
    candidates = {
        key: count
        for key, count in counts.items()
        if count >= min_count and " " in key[1]
    }
    for lang in sorted({lang for lang, _ in candidates}):
        phrase_counts = {
            phrase: count
            for (phrase_lang, phrase), count in candidates.items()
            if phrase_lang == lang
        }
        total_words, scored = (
            sum(
                freq
                for (word_lang, word), freq in counts.items()
                if word_lang == lang and " " not in word
            ),
            [],
        )
        for phrase, count in phrase_counts.items():
            if not any(
                freq >= count and longer != phrase and f" {phrase} " in f" {longer} "
                for longer, freq in phrase_counts.items()
            ):
                splits = [
                    (phrase[: space.start()], phrase[space.end() :])
                    for space in re.finditer(" ", phrase)
                ]
                split_counts = [
                    (counts[lang, left], counts[lang, right]) for left, right in splits
                ]
                score, _, weakest_split = min(
                    (1000 * count * total_words // (pair[0] * pair[1]), i, pair)
                    for i, pair in enumerate(split_counts)
                )
                scored.append((phrase, count, *weakest_split, total_words, score))
        scored.sort(key=lambda row: (-row[-1], -row[1], row[0].encode()))
        yield from ((lang, rank, *row) for rank, row in enumerate(scored[:top_k], 1))


@pytest.mark.parametrize("group_bytes", [10**8, 300], ids=["roomy", "cramped"])
def test_matches_brute_force_for_any_memory_budget(spark, group_bytes):
    rng = random.Random(0)
    fragments = [
        "a ",
        "a ",
        "b\t",
        "The ",
        "É ",
        "é  ",
        "ｚ ",
        "🙂 ",
        "x\xa0y ",
        "New York City ",
        *".,;:!?\n\x0b\r",
        "\x00",
    ]
    rows = [
        (n, "".join(rng.choices(fragments, k=80)), rng.choice(["en", "und", "", None]))
        for n in range(150)
    ]
    rows += [(None, text, "en") for text in EDGE_CASE_TEXTS] + [
        (1, "ends here", "en"),
        (1, "here ends", "en"),
    ] * 4
    rows += [(2, "la " * 30_000 + random_text(0, 30_000) + " new york" * 3, "en")]
    phrase_counts = count_phrases(
        documents(spark, rows).repartition(3), 5, 3, group_bytes
    )
    expected = brute_force_counts(rows, 5)
    assert collect_sorted_tuples(phrase_counts.phrases) == sorted(
        (*key, count) for key, count in expected.items() if count >= 3
    )
    assert collect_sorted_tuples(
        select_top_collocations(score_collocations(phrase_counts), 60)
    ) == list(brute_force_ranking(expected, 3, 60))


@pytest.mark.parametrize("most_broadcast_keys", [0, 10**6])
def test_groups_stay_within_twice_the_budget_with_skewed_prefixes(
    spark, most_broadcast_keys
):
    texts = [f"of the {n}. w{n % 500} x {n}. la la la" for n in range(2000)]
    docs = documents(spark, [(0, text, "en") for text in texts])
    extract_suffixes = partial(suffix_trees.cut_suffixes, 3, 99)
    packed_df = docs.mapInArrow(
        extract_suffixes, "lang string, cell long, load long, packed binary"
    )
    grouped_df, skewed_leaves_df = partition_vertically(
        packed_df, 3, 3000, most_broadcast_keys
    )
    sizes = collect_sorted_tuples(
        grouped_df.groupBy("depth", "band", "group").agg(F.sum("load").alias("load")),
        "load",
        "depth",
    )
    assert 1500 < sizes[len(sizes) // 2][0] <= sizes[-1][0] <= 6000 and {
        depth for _, depth in sizes
    } == {2, 3}
    leaf_suffixes = suffix_trees.Suffixes.unpack(leaves := skewed_leaves_df.toArrow())
    prefix_counts = Counter(
        leaf_suffixes.prefixes(np.arange(len(leaf_suffixes.starts)), 2).to_pylist()
    )
    assert prefix_counts["la la"] == 4000 > 0.9 * prefix_counts.total()
    assert (
        sum(load for load, _ in sizes) + sum(leaves["load"].to_pylist())
        == packed_df.agg(F.sum("load")).first()[0]
    )


def test_suffixes_are_not_stored_once_per_depth(spark):
    def get_stored_load():
        files = Path(get_checkpoint_dir(spark)).glob("*suffixes-*/part-*.parquet")
        return sum(sum(pq.read_table(file)["load"].to_pylist()) for file in files)

    docs = documents(spark, [(0, f"one of the {n}", "en") for n in range(2000)])
    initial_load = get_stored_load()
    extract_suffixes = partial(suffix_trees.cut_suffixes, 4, 1)
    packed_df = docs.mapInArrow(
        extract_suffixes, "lang string, cell long, load long, packed binary"
    )
    grouped_df, skewed_leaves_df = partition_vertically(packed_df, 4, 3000)
    total_load = packed_df.agg(F.sum("load")).first()[0]
    assert (grouped_df.agg(F.sum("load")).first()[0], skewed_leaves_df) == (
        total_load,
        None,
    )
    assert total_load <= get_stored_load() - initial_load < 1.5 * total_load


def test_scores_are_exact_beyond_64_bits_and_ties_use_first_split(spark):
    total_words, base_count = 10**15 + 7, 10**12 + 1
    counts = {
        "x y z": base_count,
        "x": 6 * base_count,
        "y z": 2 * base_count,
        "x y": 3 * base_count,
        "z": 4 * base_count + 1,
        "y": 9 * base_count,
    }
    phrases_df = make_df(
        spark,
        "lang string, phrase string, count bigint",
        [("en", *item) for item in counts.items()],
    )
    phrase_counts = PhraseCounts(
        phrases_df, make_df(spark, "lang string, n bigint", [("en", total_words)])
    )
    scored = collect_sorted_tuples(
        score_collocations(phrase_counts, nested_percent=50),
        "phrase",
        "l",
        "r",
        "score",
    )
    assert scored == [
        (
            "x y",
            6 * base_count,
            9 * base_count,
            1000 * total_words // (18 * base_count),
        ),
        (
            "x y z",
            6 * base_count,
            2 * base_count,
            1000 * total_words // (12 * base_count),
        ),
    ]


@pytest.mark.parametrize(
    "rows",
    [[], [(1, None, None), (2, "", "en"), (3, "...", "en")]],
    ids=["no rows", "no words"],
)
def test_empty_input_yields_no_collocations(spark, rows):
    assert (
        select_top_collocations(
            score_collocations(count_phrases(documents(spark, rows)))
        ).collect()
        == []
    )
