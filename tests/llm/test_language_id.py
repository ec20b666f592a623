"""Tests for Naive Bayes language identification."""

import math
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from homestock.errors import DataError
from homestock.llm import queries
from homestock.llm.language_id import (
    HASH_BITS,
    MAX_LANGUAGES,
    SMOOTHING,
    identify_languages,
    train_language_profiles,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_extra_columns_unchanged,
    collect_by_doc_id,
    documents,
    make_numbered_documents,
    random_text,
    read_sample_rows,
)
from tests.support import collect_sorted_tuples

# Three synthetic languages, distinguished by their alphabets.
ALPHABETS = {"aa": "abcde", "bb": "cdefg", "ww": "абвгд"}


@pytest.fixture(scope="module")
def profiles(spark):
    rows = [
        (n, random_text(n, 300, alphabet), lang)
        for n, (lang, alphabet) in enumerate(ALPHABETS.items())
    ]
    return train_language_profiles(documents(spark, [*rows, (9, "zzz zzz", None)]))


def test_held_out_accuracy_on_sample_corpus(spark, corpus):
    rows = collect_by_doc_id(queries.predicted_languages(spark, corpus))
    held_out = [
        row
        for row in read_sample_rows(corpus)
        if zlib.crc32(str(row["doc_id"]).encode()) % 3 == 1
    ]
    assert {row["doc_id"] for row in held_out} == {
        doc_id for doc_id, row in rows.items() if row["held_out"]
    }
    assert (
        np.mean([rows[row["doc_id"]]["lang_pred"] == row["lang"] for row in held_out])
        > 0.97
    )
    assert all(0 <= row["score"] <= 1 for row in rows.values())


def test_scores_match_naive_bayes_without_hashing(spark, profiles):
    def count_ngrams(text):
        return Counter(
            f"   {text}   "[start : start + n]
            for start in range(len(text) + 3)
            for n in (1, 2, 3, 4)
        )

    counts_by_lang = [
        count_ngrams(random_text(n, 300, alphabet))
        for n, alphabet in enumerate(ALPHABETS.values())
    ]
    unseen_prob = SMOOTHING / np.mean([counts.total() for counts in counts_by_lang])
    texts = ["CDe", "c d", "dec ed", "bcf", "ca fd", "г cd", "dd ee cc"]
    for row in identify_languages(
        make_numbered_documents(spark, texts), profiles
    ).collect():
        doc_ngrams = list(count_ngrams(row.text.lower()).elements())
        likelihoods = np.exp(
            [
                sum(
                    math.log(counts[ngram] / counts.total() + unseen_prob)
                    for ngram in doc_ngrams
                )
                / 10
                for counts in counts_by_lang
            ]
        )
        assert row.lang_pred == list(ALPHABETS)[likelihoods.argmax()]
        assert row.score == pytest.approx(
            likelihoods.max() / likelihoods.sum(), rel=0.01
        )


def test_keeps_full_hash_size_with_100_languages(spark):
    alphabets = {
        f"l{n:03d}": [chr(0x4E00 + 3 * n + offset) for offset in range(5)]
        for n in range(100)
    }
    model = train_language_profiles(
        documents(
            spark,
            [
                (0, random_text(0, 60, alphabet), lang)
                for lang, alphabet in alphabets.items()
            ],
        )
    )
    assert model.log_likelihoods.shape == (1 << HASH_BITS, 100)
    held_out_df = documents(
        spark,
        [
            (0, random_text(1, 20, alphabet), lang)
            for lang, alphabet in alphabets.items()
        ],
    )
    assert (
        identify_languages(held_out_df.coalesce(1), model)
        .filter("lang_pred = lang")
        .count()
        == 100
    )


def test_long_text_is_not_truncated(spark, profiles):
    text = f"{random_text(1, 30_000, ALPHABETS['aa'])} {random_text(2, 90_000, ALPHABETS['ww'])}"
    assert (
        identify_languages(make_numbered_documents(spark, [text]), profiles)
        .first()
        .lang_pred
        == "ww"
    )


def test_only_texts_without_letters_are_undetermined(spark, profiles):
    for row in identify_languages(
        make_numbered_documents(spark, EDGE_CASE_TEXTS), profiles
    ).collect():
        assert (
            (row.lang_pred == "und")
            == (row.score == 0)
            == (not any(map(str.isalpha, row.text or "")))
        )


def test_ties_break_alphabetically_regardless_of_ids_and_columns(spark):
    rows = [(None, "same", "zz"), (1, "same", "yy"), (1, "same", None)]
    docs = documents(spark, rows).withColumn("score", F.lit("x"))
    result = identify_languages(docs, train_language_profiles(docs))
    assert collect_sorted_tuples(result, "doc_id", "lang_pred", "score") == [
        (1, "yy", 0.5),
        (1, "yy", 0.5),
        (None, "yy", 0.5),
    ]
    assert_extra_columns_unchanged(result)


def test_handles_empty_input(spark, profiles):
    assert identify_languages(documents(spark, []), profiles).collect() == []
    untrained_result = identify_languages(
        make_numbered_documents(spark, ["abc"]),
        train_language_profiles(documents(spark, [])),
    )
    assert collect_sorted_tuples(untrained_result, "lang_pred", "score") == [("und", 0)]


def test_rejects_too_many_distinct_languages(spark):
    with pytest.raises(DataError):
        train_language_profiles(
            documents(spark, [(n, "a", str(n)) for n in range(MAX_LANGUAGES + 1)])
        )
