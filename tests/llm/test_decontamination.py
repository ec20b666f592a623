"""Tests for spaced-seed overlap detection, checked against brute-force alignment. Benchmark items here are synthetic."""

import random
import re
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from homestock.llm import queries
from homestock.llm.decontamination import BenchmarkIndex, OverlapRule, flag_contaminated
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_extra_columns_unchanged,
    collect_by_doc_id,
    documents,
    make_numbered_documents,
    random_text,
    read_sample_rows,
)
from tests.support import make_df, collect_sorted_tuples


def benchmark(spark, texts):
    return make_df(spark, "item_id bigint, text string", list(enumerate(texts)))


def brute_force_contamination(texts, items):
    for doc_id, text in enumerate(texts):
        for item_id, item in enumerate(items):
            doc_tokens, item_tokens, overlap_positions = (
                text.split(),
                item.split(),
                set(),
            )
            for shift in range(-len(item_tokens), len(doc_tokens)):
                matches = [
                    pos
                    for pos, word in enumerate(item_tokens, shift)
                    if 0 <= pos < len(doc_tokens) and doc_tokens[pos] == word
                ]
                for start in matches:
                    if len(
                        window := [pos for pos in matches if start <= pos < start + 13]
                    ) >= max(8, min(11, len(item_tokens))):
                        overlap_positions.update(window)
            if overlap_positions:
                yield doc_id, item_id, min(overlap_positions), max(overlap_positions)


@pytest.mark.parametrize(
    ("filter_words", "most_contexts"),
    [(1, 100), (10_000, 1), (10_000, 0)],
    ids=["none", "some", "all seeds crowded"],
)
def test_matches_brute_force_on_two_word_vocabulary(spark, filter_words, most_contexts):
    rng = random.Random(1)
    texts = [" ".join(rng.choices("ab", k=rng.randrange(40))) for _ in range(60)]
    items = [
        " ".join(rng.choices("ab", k=length))
        for length in (7, 8, 10, 11, 12, 13, 14, 30)
    ]
    index = BenchmarkIndex(
        benchmark(spark, items), filter_words=filter_words, most_contexts=most_contexts
    )
    links = index.links(make_numbered_documents(spark, texts))
    assert collect_sorted_tuples(
        links, "doc.doc_id", "item_id", "first_token", "last_token"
    ) == list(brute_force_contamination(texts, items))
    assert index.too_short == 1


def test_passage_count_does_not_grow_with_items_sharing_a_preamble(
    spark, only_built_in_functions
):
    preamble, passage_counts = random_text(0, 14), []
    docs = make_numbered_documents(
        spark, [preamble + 5 * f" doc{n}" for n in range(1000)]
    )
    for num_items in (100, 1000):
        index = BenchmarkIndex(
            benchmark(spark, [preamble + 5 * f" item{n}" for n in range(num_items)])
        )
        passage_counts.append(index._passages_in(docs).count())
    assert passage_counts[0] == passage_counts[1] < 600 * 1000
    assert index._seeds.groupBy("seed").count().agg(F.max("count")).first()[0] == 1
    assert collect_sorted_tuples(index.overlaps(docs).drop("doc")) == 1000 * [
        (0, 0, 13, 1000)
    ]
    assert collect_sorted_tuples(
        index.links(docs.filter("doc_id = 7")).drop("doc")
    ) == [(n, 0, 13) for n in range(1000)]


def test_detects_overlap_with_two_substitutions_but_not_three(spark):
    item = random_text(0, 13).split()
    substitutions = [*combinations(range(13), 2), *combinations(range(13), 3)]
    texts = [
        "So: "
        + ", ".join(
            "x" if n in positions else word.upper() for n, word in enumerate(item)
        )
        for positions in substitutions
    ]
    rows = collect_by_doc_id(
        flag_contaminated(
            make_numbered_documents(spark, texts), benchmark(spark, [" ".join(item)])
        )
    )
    assert [rows[n]["contaminated"] for n in range(len(texts))] == [
        len(positions) == 2 for positions in substitutions
    ]


def test_flags_exactly_the_contaminated_sample_documents(
    spark, corpus, only_built_in_functions
):
    def extract_ngrams(text):
        tokens = re.findall(r"[^\W_]+", text.lower())
        return {tuple(tokens[start : start + 11]) for start in range(len(tokens) - 10)}

    benchmark_ngrams = set().union(
        *(
            extract_ngrams(item["text"])
            for item in read_sample_rows(corpus, "benchmark")
        )
    )
    expected = {
        row["doc_id"]: not benchmark_ngrams.isdisjoint(extract_ngrams(row["text"]))
        for row in read_sample_rows(corpus)
    }
    assert (
        dict(
            collect_sorted_tuples(
                queries.benchmark_overlaps(spark, corpus), "doc_id", "contaminated"
            )
        )
        == expected
    )


def test_detects_overlap_at_end_of_long_text(spark):
    docs = make_numbered_documents(
        spark, [f"{random_text(1, 200_000)} {random_text(2, 20)}"]
    )
    assert flag_contaminated(
        docs, benchmark(spark, [random_text(2, 20)])
    ).first().overlaps == [(0, 200_000, 200_019, 1)]


def test_handles_edge_case_rows_in_corpus_and_benchmark(spark):
    leaked_text = random_text(3, 15)
    items = make_df(
        spark,
        "item_id bigint, text string",
        [
            (None, leaked_text),
            (1, leaked_text),
            (1, leaked_text),
            *enumerate(EDGE_CASE_TEXTS, 2),
        ],
    )
    rows = [
        (None, leaked_text),
        (None, "clean"),
        (1, leaked_text),
        (1, leaked_text),
        (1, "clean"),
        *enumerate(EDGE_CASE_TEXTS, 2),
    ]
    result = flag_contaminated(
        documents(spark, rows).withColumn("overlaps", F.lit("x")), items
    )
    assert result.count() == len(rows)
    assert all(
        row.overlaps == ([(1, 0, 14, 2)] if row.text == leaked_text else [])
        for row in result.collect()
    )
    assert_extra_columns_unchanged(result)


def test_handles_empty_corpus_or_benchmark(spark):
    assert (
        flag_contaminated(
            documents(spark, []), benchmark(spark, [random_text(0, 20)])
        ).collect()
        == []
    )
    assert (
        not flag_contaminated(
            make_numbered_documents(spark, [random_text(0, 20)]), benchmark(spark, [])
        )
        .first()
        .contaminated
    )


def test_rejects_masks_that_could_miss_an_overlap():
    with pytest.raises(ValueError, match="no mask survives"):
        OverlapRule(masks=("111111",))
