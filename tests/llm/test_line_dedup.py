"""Tests for line-level deduplication against a brute-force sliding-window reference."""

import random

import pytest

from homestock.llm import queries
from homestock.llm.line_dedup import compute_fingerprints, remove_repeated_lines
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_extra_columns_unchanged,
    collect_by_doc_id,
    documents,
    make_numbered_documents,
    random_text,
    read_sample_rows,
    words_of,
)
from tests.support import collect_sorted_tuples


def brute_force_line_dedup(texts, window_size, min_words=50):
    seen, results = set(), {}
    for doc_id, text in sorted(texts.items()):
        lines, removed = (text or "").split("\n"), set()
        non_blank_lines = [
            (line_number, line.strip(" \t\r"))
            for line_number, line in enumerate(lines)
            if line.strip(" \t\r")
        ]
        for start in range(len(non_blank_lines)):
            for stop in range(
                start + 1, min(start + window_size, len(non_blank_lines)) + 1
            ):
                line_numbers, window = zip(*non_blank_lines[start:stop], strict=True)
                if window in seen and (
                    len(window) == window_size
                    or len(words_of(" ".join(window))) >= min_words
                ):
                    removed.update(range(line_numbers[0], line_numbers[-1] + 1))
                seen.add(window)
        results[doc_id] = text and "\n".join(
            line for n, line in enumerate(lines) if n not in removed
        ), sorted(removed)
    return results


def outcome(result_df):
    return {
        doc_id: (row["text"], row["removed_lines"])
        for doc_id, row in collect_by_doc_id(result_df).items()
    }


@pytest.mark.parametrize("run", [1, 3, 5])
def test_matches_brute_force_on_few_distinct_lines(spark, run):
    rng = random.Random(run)
    lines = ["a", "b", " b\r", "c", "d", "", "  "]
    texts = EDGE_CASE_TEXTS + [
        "\n".join(rng.choices(lines, k=rng.randrange(25))) for _ in range(60)
    ]
    assert outcome(
        remove_repeated_lines(make_numbered_documents(spark, texts), run)
    ) == brute_force_line_dedup(dict(enumerate(texts)), run)


def test_matches_brute_force_on_the_sample_corpus(spark, corpus):
    texts = {row["doc_id"]: row["text"] for row in read_sample_rows(corpus)}
    assert outcome(queries.deduplicated_lines(spark, corpus)) == brute_force_line_dedup(
        texts, 3
    )


@pytest.mark.parametrize("run", [3, 5])
def test_matches_brute_force_on_lines_of_mixed_lengths(spark, run):
    rng = random.Random(run)
    lines = [
        "",
        *(random_text(length, length) for length in (1, 2, 12, 24, 25, 26, 49, 50)),
    ]
    texts = ["\n".join(rng.choices(lines, k=rng.randrange(9))) for _ in range(100)]
    assert outcome(
        remove_repeated_lines(make_numbered_documents(spark, texts), run)
    ) == brute_force_line_dedup(dict(enumerate(texts)), run)


def test_duplicate_single_line_document_is_emptied(spark):
    line = random_text(0, 2000)
    assert outcome(
        remove_repeated_lines(make_numbered_documents(spark, [line, line]))
    ) == {0: (line, []), 1: ("", [0])}


def test_shared_paragraph_is_kept_only_in_first_document(spark):
    texts = [f"a\n{random_text(0, 60)}\nb", f"c\nd\n{random_text(0, 60)}\ne"]
    assert outcome(remove_repeated_lines(make_numbered_documents(spark, texts))) == {
        0: (texts[0], []),
        1: ("c\nd\ne", [2]),
    }


def test_word_threshold_counts_words_across_lines(spark):
    at_threshold = f"{random_text(0, 25)}\n\n{random_text(1, 25)}"
    below_threshold = f"{random_text(2, 25)}\n\n{random_text(3, 24)}"
    result = outcome(
        remove_repeated_lines(
            make_numbered_documents(spark, [at_threshold, below_threshold] * 2)
        )
    )
    assert result == {
        0: (at_threshold, []),
        1: (below_threshold, []),
        2: ("", [0, 1, 2]),
        3: (below_threshold, []),
    }


def test_removes_repeated_half_of_very_long_document(spark):
    half = "\n".join(map(str, range(40_000)))
    assert (
        remove_repeated_lines(make_numbered_documents(spark, [f"{half}\n{half}"]))
        .first()
        .text
        == half
    )


def test_winnowing_keeps_a_fraction_of_the_lines(spark):
    num_fingerprints = compute_fingerprints(
        make_numbered_documents(spark, [random_text(0, 2000).replace(" ", "\n")]),
        window=9,
    ).count()
    assert num_fingerprints == pytest.approx(2000 * 2 / 10, rel=0.15)


def test_handles_null_ids_duplicate_rows_and_extra_columns(spark):
    rows = [
        (None, "a\nb\nc"),
        (1, "x\na\nb\nc"),
        (1, "x\na\nb\nc"),
        (2, "p\nq\nr"),
        (2, "p\nq\nr"),
        (2, None),
    ]
    result_df = remove_repeated_lines(documents(spark, rows))
    expected = [
        (1, "x", 4),
        (1, "x", 4),
        (2, "p\nq\nr", 3),
        (2, "p\nq\nr", 3),
        (2, None, 0),
        (None, "a\nb\nc", 3),
    ]
    assert collect_sorted_tuples(result_df, "doc_id", "text", "n_lines") == expected
    assert_extra_columns_unchanged(result_df)


def test_empty_input(spark):
    assert remove_repeated_lines(documents(spark, [])).collect() == []
