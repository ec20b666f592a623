"""Tests for the helpers shared by the corpus operators."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest
from pyspark.sql import functions as F

from homestock.llm.calibration import fit_platt_scaling
from homestock.llm.corpus import doc_key, with_doc_results, with_text_columns
from homestock.llm.kernels.lookup import MemoizedFunction
from homestock.llm.kernels.text import slices_by_bytes, split_words
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_extra_columns_unchanged,
    documents,
    words_of,
)
from tests.support import collect_sorted_tuples


def test_words_are_split_on_ascii_whitespace_only():
    words = split_words(
        pa.array(["cut off", *(text or "" for text in EDGE_CASE_TEXTS)])[1:]
    )
    assert words.vocabulary.take(words.codes).to_pylist() == [
        word for text in EDGE_CASE_TEXTS for word in words_of(text)
    ]
    assert words.counts.tolist() == [len(words_of(text)) for text in EDGE_CASE_TEXTS]


def test_slices_cover_all_rows_without_splitting_long_text():
    texts = pa.array(["a" * length for length in (100, 100, 5000, 100, 0)])
    assert slices_by_bytes(texts, 1000) == [slice(0, 3), slice(3, 5)]
    assert slices_by_bytes(texts[:0], 1000) == []


@pytest.mark.parametrize(
    ("most_bytes", "computed"), [(1000, ["a", "b", "c"]), (0, ["a", "b", "c", "b"])]
)
def test_memoized_function_computes_each_string_once_within_cache_limit(
    most_bytes, computed
):
    seen = []
    memoized = MemoizedFunction(
        lambda strings: seen.extend(strings.to_pylist()) or pc.utf8_upper(strings),
        most_bytes,
    )
    assert [
        "".join(memoized(pa.array(list(letters))).to_pylist())
        for letters in ("ab", "cab")
    ] == ["AB", "CAB"]
    assert seen == computed


@pytest.mark.parametrize("most_bytes", [0, 3000, 100_000])
def test_memoized_function_is_correct_with_pending_and_evicted_entries(most_bytes):
    rng = np.random.default_rng(0)
    memoized = MemoizedFunction(pc.utf8_reverse, most_bytes)
    for size in [200, *rng.integers(0, 30, 300)]:
        strings = [str(number) for number in rng.choice(600, size, replace=False)]
        assert memoized(pa.array(strings, pa.string())).to_pylist() == [
            string[::-1] for string in strings
        ]


@pytest.mark.parametrize("most_broadcast_keys", [0, 10])
def test_doc_results_are_joined_with_and_without_broadcast(spark, most_broadcast_keys):
    docs = documents(
        spark, [(None, "hit"), (None, "miss"), (1, "hit"), (1, "hit"), (1, None)]
    )
    doc_results = (
        docs.filter("text = 'hit'")
        .select(doc_key().alias("doc"), F.lit(7).alias("value"))
        .distinct()
    )
    result = with_doc_results(
        docs,
        lambda: doc_results,
        lambda doc_result: {"lang": doc_result["value"]},
        most_broadcast_keys,
    )
    assert collect_sorted_tuples(result, "text", "lang") == [("hit", 7)] * 3 + [
        ("miss", None),
        (None, None),
    ]
    assert result.columns == docs.columns
    assert_extra_columns_unchanged(result)


def test_invalid_utf8_is_replaced_before_kernels_run(spark):
    # Synthetic text containing a deliberately invalid UTF-8 byte.
    docs = spark.sql("SELECT string(X'61FF62') AS text")
    assert (
        with_text_columns(
            docs, lambda texts: {"seen": texts.to_pylist()}, "seen string"
        )
        .first()
        .seen
        == "a�b"
    )


def test_platt_scaling_recovers_known_coefficients(spark):
    rng = np.random.default_rng(0)
    margins = rng.normal(0, 2, 20_000)
    labels = (rng.random(len(margins)) < 1 / (1 + np.exp(1 - 0.5 * margins))).astype(
        int
    )
    df = spark.createDataFrame(pa.table({"margin": margins, "label": labels}))
    assert fit_platt_scaling(df, [F.col("margin")], prior=(0, 1)) == pytest.approx(
        [-1, 0.5], abs=0.05
    )
