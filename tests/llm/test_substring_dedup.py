"""Tests for substring deduplication and the run-length index against brute-force references."""

import hashlib
import random
from collections import Counter
from itertools import groupby

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from homestock.llm import queries
from homestock.llm.kernels import run_index
from homestock.llm.kernels.text import strings_to_bytes
from homestock.llm.substring_dedup import remove_repeated_substrings
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_extra_columns_unchanged,
    documents,
    make_numbered_documents,
    random_text,
    read_sample_rows,
)
from tests.support import collect_sorted_tuples


def brute_force_substring_dedup(texts, window_size):
    """Yield the removed spans and the remaining bytes of each text."""
    encoded = [(text or "").encode() for text in texts]
    hashes_per_text = [
        [
            hash(data[start : start + window_size])
            for start in range(len(data) - window_size + 1)
        ]
        for data in encoded
    ]
    counts = Counter(
        window_hash
        for window_hashes in hashes_per_text
        for window_hash in window_hashes
    )
    for data, window_hashes in zip(encoded, hashes_per_text, strict=True):
        removed_mask = np.zeros(len(data), bool)
        for start, window_hash in enumerate(window_hashes):
            if counts[window_hash] > 1:
                removed_mask[start : start + window_size] = True
        spans = np.flatnonzero(
            np.diff(removed_mask, prepend=False, append=False)
        ).reshape(-1, 2)
        yield list(map(tuple, spans.tolist())), np.frombuffer(data, np.uint8)[
            ~removed_mask
        ].tobytes()


def outcome(result_df):
    return [
        row[1:]
        for row in collect_sorted_tuples(
            result_df, "doc_id", "removed_spans", "kept_bytes"
        )
    ]


def build_text_index(strings):
    text = run_index.concat_with_separators(
        *strings_to_bytes(pa.array(strings, pa.string()))
    )
    return run_index.build_index(text), text


@settings(deadline=None, database=None, max_examples=300)
@given(st.lists(st.text("ab\x00", max_size=30), min_size=1, max_size=6))
def test_matching_statistics_equal_brute_force(strings):
    joined = "".join(f"{string}|" for string in strings)

    def longest_repeat_length(start):
        suffix = joined[start : joined.index("|", start)]
        return sum(
            joined.find(suffix[: n + 1]) != joined.rfind(suffix[: n + 1])
            for n in range(len(suffix))
        )

    assert run_index.compute_matching_statistics(
        *build_text_index(strings)
    ).tolist() == [longest_repeat_length(n) for n in range(len(joined))]


def test_index_stores_bwt_runs_and_barely_grows_with_duplicates():
    index, text = build_text_index(["banana", "bandana"])
    bwt = [
        text[start - 1]
        for start in sorted(range(len(text)), key=lambda start: text[start:].tolist())
    ]
    runs = [(symbol, len(list(run))) for symbol, run in groupby(bwt)]
    assert list(zip(index.symbols, index.lengths, strict=True)) == runs
    assert len(build_text_index([random_text(0, 100)] * 50)[0].symbols) < 1.1 * len(
        build_text_index([random_text(0, 100)])[0].symbols
    )


@pytest.mark.parametrize(
    ("window", "index_bytes"), [(1, 1000), (13, 10**6), (24, 60), (40, 0)]
)
def test_matches_brute_force_for_any_index_size(spark, window, index_bytes):
    rng = random.Random(window)
    fragments = [
        "a",
        "ab",
        "é",
        "a" * 30,
        "xyz" * 9,
        random_text(0, 3),
        random_text(1, 6),
        random_text(2, 9),
    ]
    texts = [*EDGE_CASE_TEXTS, "q" * window, "r" * (window + 1), "st" * window]
    texts += [
        "".join(rng.choices([*fragments, random_text(n + 3, 2)], k=rng.randrange(8)))
        for n in range(80)
    ]
    result_df = remove_repeated_substrings(
        make_numbered_documents(spark, texts), window, index_bytes
    )
    assert outcome(result_df) == list(brute_force_substring_dedup(texts, window))


def test_handles_borderline_lengths_long_texts_and_document_boundaries(spark):
    below_threshold = random_text(1, 99)[:399]
    at_threshold = random_text(2, 99)[:400]
    split_text = random_text(3, 99)[:600]
    long_text = f"{random_text(4, 40_000)}={at_threshold}+{random_text(5, 10_000)}"
    texts = [
        f"<{below_threshold}>",
        f"[{below_threshold}]",
        f"({at_threshold})",
        split_text,
        split_text[:300],
        split_text[300:],
        long_text,
        "z" * 200_000,
    ]
    expected = list(brute_force_substring_dedup(texts, 400))
    assert [len(spans) for spans, _ in expected] == [0, 0, 1, 0, 0, 0, 1, 1]
    assert (
        outcome(
            remove_repeated_substrings(
                make_numbered_documents(spark, texts).coalesce(1)
            )
        )
        == expected
    )


def test_matches_brute_force_on_the_sample_corpus(spark, corpus):
    rows = sorted(read_sample_rows(corpus), key=lambda row: row["doc_id"])
    expected = [
        (
            row["doc_id"],
            num_bytes := len(row["text"].encode()),
            num_bytes - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for row, (spans, kept_bytes) in zip(
            rows,
            brute_force_substring_dedup([row["text"] for row in rows], 400),
            strict=True,
        )
    ]
    actual = collect_sorted_tuples(queries.repeated_substrings(spark, corpus))
    assert [row[:5] for row in actual] == expected
    for row, actual_row, (spans, _) in zip(
        rows,
        actual,
        brute_force_substring_dedup([row["text"] for row in rows], 200),
        strict=True,
    ):
        substrings = [row["text"].encode()[start:stop] for start, stop in spans] or [
            b""
        ]
        max_words = max(len(substring.split()) for substring in substrings)
        assert actual_row[5:] == (
            sum(map(len, substrings)),
            max(map(len, substrings)),
            max_words,
            max_words > 50,
        )


def test_reports_shorter_repeats_without_changing_removed_spans(spark):
    below_threshold = random_text(1, 9)[:39]
    at_threshold = random_text(2, 9)[:40]
    duplicate_text = random_text(3, 20)
    texts = [
        f"<{below_threshold}>{at_threshold}1",
        f"[{below_threshold}]{at_threshold}2",
        "ab" * 20,
        "cd" * 21,
        duplicate_text,
        duplicate_text,
        *EDGE_CASE_TEXTS,
    ]
    texts += [f"{below_threshold[:25]}{at_threshold[:25]}", f"={below_threshold[:19]}="]
    docs_df = documents(spark, [(n - (n == 5), text) for n, text in enumerate(texts)])
    conflicting_columns_df = docs_df.withColumns(
        dict.fromkeys(["kept_bytes", "repeated_spans", "spans"], F.lit("x"))
    )
    result_df = remove_repeated_substrings(
        conflicting_columns_df, 40, shortest_reported=20
    )
    assert outcome(result_df) == list(brute_force_substring_dedup(texts, 40))
    assert [
        spans
        for _, spans in collect_sorted_tuples(result_df, "doc_id", "repeated_spans")
    ] == [s for s, _ in brute_force_substring_dedup(texts, 20)]


def test_handles_null_ids_duplicate_rows_and_extra_columns(spark):
    rows = [
        (None, "0abcdefgh"),
        (None, "unique text"),
        (1, "repeated row"),
        (1, "repeated row"),
        (1, "abcdefgh1"),
    ]
    result_df = remove_repeated_substrings(documents(spark, rows), shortest_match=8)
    expected = [(1, b""), (1, b""), (1, b"1"), (None, b"0"), (None, b"unique text")]
    assert collect_sorted_tuples(result_df, "doc_id", "kept_bytes") == expected
    assert_extra_columns_unchanged(result_df)


def test_heavily_duplicated_row_is_indexed_once(spark):
    docs_df = documents(
        spark,
        [(1, random_text(0, 150))] * 20_000 + [(2, f"{random_text(0, 150)[:450]}!")],
    )
    assert collect_sorted_tuples(
        remove_repeated_substrings(docs_df).groupBy("kept_bytes").count()
    ) == [(b"", 20_000), (b"!", 1)]


def test_empty_input(spark):
    assert remove_repeated_substrings(documents(spark, [])).collect() == []
