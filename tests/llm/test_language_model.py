"""Tests for the maximum-entropy language model: exact counts, normalization, and gains on held-out text."""

import math
import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from homestock.llm import language_model, queries
from homestock.llm.kernels import maxent
from homestock.llm.kernels.text import mix
from homestock.llm.language_model import score_texts, train_language_model
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    lower_words,
    make_numbered_documents,
    random_text,
    read_sample_rows,
)
from tests.support import collect_sorted_tuples


def tokenize(text):
    return [*lower_words(text), None]


def assert_unigram_columns(rows, texts, train_texts):
    counts = Counter(token for text in train_texts for token in tokenize(text))
    total = counts.total() + len(counts) + 1
    assert rows.keys() == texts.keys()
    for doc_id, text in texts.items():
        token_counts = [counts[token] for token in tokenize(text)]
        assert (rows[doc_id]["n_tokens"], rows[doc_id]["n_known"]) == (
            len(token_counts),
            np.count_nonzero(token_counts),
        )
        assert rows[doc_id]["base_score"] == pytest.approx(
            sum(math.log10((c + 1) / total) for c in token_counts), rel=1e-10
        )


def test_counts_are_exact_and_model_beats_unigram_baseline_on_sample_corpus(
    spark, corpus
):
    texts = {row["doc_id"]: row["text"] for row in read_sample_rows(corpus)}
    rows = collect_by_doc_id(queries.text_likelihoods(spark, corpus))
    assert all(
        row["held_out"] == (zlib.crc32(str(doc_id).encode()) % 7 == 2)
        for doc_id, row in rows.items()
    )
    train_texts = [
        text for doc_id, text in texts.items() if not rows[doc_id]["held_out"]
    ]
    assert_unigram_columns(rows, texts, train_texts)
    assert {row["train_tokens"] for row in rows.values()} == {
        sum(len(tokenize(text)) for text in train_texts)
    }
    assert (
        np.mean(
            [
                row["score"] > row["base_score"]
                for row in rows.values()
                if row["held_out"]
            ]
        )
        > 0.9
    )


@pytest.mark.parametrize("broadcast_tokens", [0, 5, 100_000])
def test_counts_are_exact_for_any_broadcast_limit(spark, broadcast_tokens):
    train_texts = [
        *EDGE_CASE_TEXTS,
        "The the THE É é",
        "w" * 100,
        random_text(0, 300) + " the" * 50,
    ]
    texts = [*train_texts, "unseen words", random_text(0, 200_000)]
    model = train_language_model(
        make_numbered_documents(spark, train_texts),
        hash_bits=10,
        broadcast_tokens=broadcast_tokens,
    )
    assert len(model.frequent) <= broadcast_tokens
    rows = collect_by_doc_id(score_texts(make_numbered_documents(spark, texts), model))
    assert_unigram_columns(rows, dict(enumerate(texts)), train_texts)
    assert all(-math.inf < row["score"] < 0 for row in rows.values())


@pytest.fixture(scope="module")
def small_corpus():
    vocabulary = [f"a{word}z" for word in random_text(1, 900, "bcd").split()]
    rng = random.Random(0)
    return [" ".join(rng.choices(vocabulary, range(900), k=500)) for _ in range(20)]


@pytest.fixture(scope="module")
def trained(spark, small_corpus):
    """Return a model trained for one iteration, which is a single update from zero weights."""
    return train_language_model(
        make_numbered_documents(spark, small_corpus), hash_bits=10, own_count=5
    )


def reference_branch_choices(model, text):
    """Yield (unigram mass per branch, weight rows, chosen branch) for each node on each token's class tree path."""
    ranks = {
        token: rank for rank, token in enumerate(model.frequent["token"].to_pylist())
    }
    tokens = [*lower_words(text), maxent.END_TOKEN]
    region_size = len(model.weights) // maxent.NUM_REGIONS

    def hash_int(value):
        return int(mix(np.array([value % 2**64], np.uint64))[0])

    for position, token in enumerate(tokens):
        prev1_hash, prev2_hash = (
            hash_int(-1 - ranks[tokens[position - lag]]) if lag <= position else 0
            for lag in (1, 2)
        )
        contexts = [
            hash_int(3 * prev1_hash),
            hash_int(3 * prev1_hash + 5 * prev2_hash),
            hash_int(5 * prev2_hash),
        ]
        outcome = int(model.classes.leaves[ranks[token]])
        while outcome >= 0:
            node, branch = divmod(outcome, 16)
            regions = [0, 1, 2] if node == 0 else [3, 4, 5] if node <= 16 else [6]
            weight_rows = [
                region * region_size + (context + node) % region_size
                for region, context in zip(regions, contexts, strict=False)
            ]
            yield model.classes.mass[node], weight_rows, branch
            outcome = int(model.classes.entries[node])


def test_weight_update_and_score_match_reference_implementation(
    spark, small_corpus, trained
):
    observed, expected = np.zeros((2, *trained.weights.shape))
    for mass, weight_rows, branch in (
        choice
        for text in small_corpus
        for choice in reference_branch_choices(trained, text)
    ):
        observed[weight_rows, branch] += 1
        expected[weight_rows] += mass / mass.sum()
    step_sizes, priors = (
        np.repeat(values, 1 << 10)[:, None]
        for values in (maxent.STEP_SIZES, maxent.PRIOR_COUNTS)
    )
    np.testing.assert_allclose(
        trained.weights,
        step_sizes * np.log((observed + priors) / (expected + priors)),
        atol=2e-3,
    )

    gain = 0
    for mass, weight_rows, branch in reference_branch_choices(trained, small_corpus[0]):
        factors = np.exp(trained.weights[weight_rows].sum(axis=0))
        gain += math.log10(factors[branch] * mass.sum() / (factors @ mass))
    row = score_texts(make_numbered_documents(spark, small_corpus[:1]), trained).first()
    assert row.score - row.base_score == pytest.approx(gain, rel=1e-4) and gain > 50


def test_frequent_tokens_have_distinct_leaves_and_probabilities_sum_to_one(trained):
    tokens = trained.frequent["token"].to_pylist()
    counts = trained.frequent["count"].to_numpy()
    assert len(set(trained.classes.leaves[counts >= 5])) == np.sum(counts >= 5) > 256
    model = trained.on_workers().get()
    tokenized, ranks = model.read(
        pa.array([f"{tokens[0]} {token}" for token in tokens])
    )
    lifts = np.ones(len(tokenized.codes))
    for choice in model.choices(tokenized, ranks, 1 << 10):
        lifts[choice.at] *= choice.lifts(np.exp(trained.weights))
    unigram_probs = (counts + 1) / (trained.train_tokens + trained.distinct_tokens + 1)
    assert (
        0.999
        < unigram_probs @ lifts[np.cumsum(tokenized.counts) - tokenized.counts + 1]
        <= 1
    )


def test_model_is_independent_of_task_count(spark, tables, monkeypatch):
    monkeypatch.setattr(language_model, "_FAN_IN", 8)
    docs = queries.read_table(spark, str(tables / "sf0.001"))
    is_held_out = queries.in_fold(7, 2)
    gains = []
    for num_tasks in (1, 32):
        model = train_language_model(
            docs.filter(~is_held_out).repartition(num_tasks),
            hash_bits=12,
            tasks=num_tasks,
        )
        gains.append(
            score_texts(docs.filter(is_held_out), model)
            .selectExpr("sum(score - base_score)")
            .first()[0]
        )
    assert gains[1] == pytest.approx(gains[0], rel=1e-3) and gains[0] > 0


def test_skip_gram_feature_learns_non_adjacent_dependencies(spark):
    rng = random.Random(0)

    def make_text(correlated):
        pairs = [
            (first, first if correlated else rng.randrange(8))
            for first in rng.choices(range(8), k=100)
        ]
        return " ".join(
            f"open{first} {random_text(rng.random(), 1)} close{second}"
            for first, second in pairs
        )

    model = train_language_model(
        make_numbered_documents(
            spark, [make_text(True) for _ in range(200)]
        ).repartition(3),
        epochs=2,
    )
    rows = collect_by_doc_id(
        score_texts(
            make_numbered_documents(spark, [make_text(True), make_text(False)]), model
        )
    )
    assert rows[0]["score"] > rows[1]["score"] + 30


def test_null_ids_and_duplicate_rows_are_scored_independently(spark):
    docs = documents(spark, [(None, "a b"), (1, "a"), (1, "a"), (1, "b b c")])
    scored_df = score_texts(
        docs, train_language_model(docs, hash_bits=10, broadcast_tokens=1)
    )
    assert collect_sorted_tuples(scored_df, "doc_id", "n_tokens", "n_known") == [
        (1, 2, 2),
        (1, 2, 2),
        (1, 4, 4),
        (None, 3, 3),
    ]


def test_handles_empty_input(spark):
    model = train_language_model(documents(spark, []), hash_bits=10)
    assert score_texts(documents(spark, []), model).collect() == []
    row = score_texts(make_numbered_documents(spark, ["a b"]), model).first()
    assert (row.n_tokens, row.n_known, row.base_score, row.score) == (
        3,
        0,
        0,
        pytest.approx(0, abs=1e-5),
    )
