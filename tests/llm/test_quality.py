"""Tests for quality rules and scores against a Python reference, and for the classifier on held-out labels."""

import math
from collections import Counter
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from homestock.llm import queries
from homestock.llm.calibration import fit_platt_scaling, probability
from homestock.llm.kernels.quality import HASH_BITS, fit_shard
from homestock.llm.quality import QualityModel, evaluate_quality, train_quality_model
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
from tests.support import make_df, collect_sorted_tuples


def labels(spark, rows):
    return make_df(spark, "doc_id bigint, quality int", rows)


def assert_rule_columns(row, text):
    words = words_of(text)
    lines = [line for line in (text or "").split("\n") if words_of(line)]
    trigrams = [tuple(words[start : start + 3]) for start in range(len(words) - 2)]
    counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    expected = {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": sum(character in "#*$%&|<>" for character in text or ""),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated_positions),
        "base_failed": len(words) < 50 or 2 * len(repeated_positions) > len(words),
    }
    assert {name: row[name] for name in expected} == expected
    assert not (row["kept"] and row["base_failed"])


def splitmix64_finalize(value):
    """Apply the SplitMix64 finalizer to an integer."""
    value %= 2**64
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        value = (value ^ value >> shift) * factor % 2**64
    return value ^ value >> 31


def reference_features(text):
    """Hash word unigrams, word bigrams and character 1- to 3-grams, and return the square root of each bucket's relative frequency."""
    indexed_word_bytes = [enumerate(word.encode(), 1) for word in words_of(text)]
    word_hashes = [
        splitmix64_finalize(
            sum(
                splitmix64_finalize(position << 8 | byte)
                for position, byte in word_bytes
            )
        )
        for word_bytes in indexed_word_bytes
    ]
    bigram_hashes = [
        splitmix64_finalize(3 * first + second)
        for first, second in pairwise(word_hashes)
    ]
    counts = Counter(
        hash_value >> 64 - HASH_BITS for hash_value in word_hashes + bigram_hashes
    )
    padded = f"  {text or ''}  "
    for start in range(len(padded) - 2):
        hash_value = 1
        for character in padded[start : start + 3]:
            hash_value = (
                ((hash_value ^ hash_value >> 15) + ord(character)) * 0x9E3779B1 % 2**32
            )
            counts[hash_value >> 32 - HASH_BITS] += 1
    total = counts.total()
    return {bucket: math.sqrt(count / total) for bucket, count in counts.items()}


def reference_margin(weights, text):
    return weights[-1] + sum(
        weights[bucket] * value for bucket, value in reference_features(text).items()
    )


def test_margin_probability_and_prediction_match_reference(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        *(random_text(n, 40 + n) for n in range(60)),
        random_text(0, 20_000),
    ]
    model = QualityModel(
        np.append(np.random.default_rng(0).normal(size=1 << HASH_BITS), 0.1)
    )
    margins = [reference_margin(model.weights, text) for text in texts]
    model = QualityModel(model.weights, (0.01 - 2 * float(np.median(margins)), 2.0))
    rows = collect_by_doc_id(
        evaluate_quality(make_numbered_documents(spark, texts), model)
    )
    for doc_id, margin in enumerate(margins):
        expected_prob = 1 / (1 + math.exp(-model.curve[0] - 2 * margin))
        assert (rows[doc_id]["margin"], rows[doc_id]["probability"]) == pytest.approx(
            (margin, expected_prob)
        )
        assert rows[doc_id]["kept"] == (
            len(words_of(texts[doc_id])) >= 50 and expected_prob >= 0.5
        )
    assert {row["kept"] for row in rows.values() if not row["base_failed"]} == {
        False,
        True,
    }


def test_fit_shard_converges_to_near_zero_reference_gradient():
    texts, targets = [
        "",
        *(random_text(n, 12, "abc#$" if n % 2 else "abcde") for n in range(1, 30)),
    ], [1, 0] * 15
    sparse_weights = fit_shard(0.05, pa.table({"text": texts, "label": targets}))
    weights = np.zeros((1 << HASH_BITS) + 1)
    weights[sparse_weights["bucket"].to_numpy()] = sparse_weights["weight"].to_numpy()
    gradient = 0.05 * weights
    for text, target in zip(texts, targets, strict=True):
        error = 1 / (1 + math.exp(-reference_margin(weights, text))) - target
        for bucket, value in (reference_features(text) | {-1: 1}).items():
            gradient[bucket] += error * value
    assert np.abs(gradient).max() < 0.005 < np.abs(weights).max()


def test_scores_outside_grid_calibrate_to_observed_positive_rate(spark):
    examples = [(500.0, int(n < 800)) for n in range(1000)] + [
        (-500.0, int(n < 300)) for n in range(1000)
    ]
    examples_df = make_df(spark, "margin double, label int", examples)
    score_cols = [F.col("margin")]
    probs_df = examples_df.select(
        probability(score_cols, fit_platt_scaling(examples_df, score_cols, (0.0, 1.0)))
    ).distinct()
    assert [prob for (prob,) in collect_sorted_tuples(probs_df)] == pytest.approx(
        [0.3, 0.8], abs=0.01
    )


def test_rule_columns_on_the_sample_corpus(spark, corpus):
    rows = collect_by_doc_id(queries.quality_verdicts(spark, corpus))
    for row in read_sample_rows(corpus):
        assert_rule_columns(rows[row["doc_id"]], row["text"])


def test_rule_columns_on_edge_case_long_and_borderline_texts(spark):
    borderline = [
        random_text(0, 49),
        random_text(0, 50),
        *(
            f"{random_text(1, 15)} {random_text(2, num_words)} {random_text(1, 15)}"
            for num_words in (29, 30)
        ),
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *borderline,
        "a\n a\na\n\n\n \n \n#*$ %&|<>",
        "a a a a",
        "a b c A b c",
        random_text(3, 100_000),
    ]
    docs_df = make_numbered_documents(spark, texts)
    for doc_id, row in collect_by_doc_id(
        evaluate_quality(docs_df, train_quality_model(docs_df, labels(spark, [])))
    ).items():
        assert_rule_columns(row, texts[doc_id])
        assert (row["probability"], row["kept"]) == (0.5, not row["base_failed"])


def test_held_out_predictions_are_accurate_and_calibrated(spark, tables):
    docs_df, labels_df = (
        queries.read_table(spark, str(tables / "sf0.1"), name)
        for name in ("documents", "labels")
    )
    model = train_quality_model(
        docs_df,
        labels_df.filter("doc_id % 2 = 0"),
        most_examples=1500,
        shard_bytes=2 << 20,
    )
    scored_df = evaluate_quality(
        docs_df.join(labels_df.filter("doc_id % 2 = 1"), "doc_id"), model
    )
    y_pred, y_prob, y_true = np.array(
        collect_sorted_tuples(scored_df, "kept", "probability", "quality"), float
    ).T
    assert np.mean(y_pred == y_true) > 0.95
    assert y_prob.mean() == pytest.approx(y_true.mean(), abs=0.03)
    assert y_true[y_prob > 0.9].mean() > 0.9 > 0.1 > y_true[y_prob < 0.1].mean()


def test_shard_averaging_accuracy_is_close_to_single_fit(spark, tables):
    docs_df, labels_df = (
        queries.read_table(spark, str(tables / "sf0.1"), name)
        for name in ("documents", "labels")
    )

    def compute_accuracy(shard_bytes):
        model = train_quality_model(
            docs_df,
            labels_df.filter("doc_id % 2 = 0"),
            most_examples=1500,
            shard_bytes=shard_bytes,
        )
        scored_df = evaluate_quality(
            docs_df.join(labels_df.filter("doc_id % 2 = 1"), "doc_id"), model
        )
        return scored_df.selectExpr("avg(int(int(kept) = quality))").first()[0]

    assert compute_accuracy(1 << 18) == pytest.approx(
        compute_accuracy(1 << 30), abs=0.01
    )


def test_handles_edge_case_labels_ids_and_columns(spark):
    rows = [
        (None, random_text(0, 60)),
        (1, random_text(1, 60)),
        (1, random_text(1, 60)),
        (2, None),
        (3, "c"),
        (4, "d"),
    ]
    docs_df = documents(spark, rows).withColumn("kept", F.lit("x"))
    model = train_quality_model(
        docs_df,
        labels(
            spark,
            [(None, 0), (1, 1), (1, 1), (2, 1), (3, None), (4, 0), (4, 1), (9, 0)],
        ),
    )
    result_df = evaluate_quality(docs_df, model)
    assert collect_sorted_tuples(result_df.filter("kept"), "doc_id") == [
        (1,),
        (1,),
        (None,),
    ]
    assert_extra_columns_unchanged(result_df)


def test_empty_input(spark):
    docs_df = documents(spark, [])
    assert (
        evaluate_quality(
            docs_df, train_quality_model(docs_df, labels(spark, [(1, 1), (2, 0)]))
        ).collect()
        == []
    )
