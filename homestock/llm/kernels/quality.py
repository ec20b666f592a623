"""Rule-based statistics and hashed n-gram features for text quality scoring."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from homestock.kernels.arrays import lengths_to_offsets
from homestock.llm.kernels.logistic import log_loss, minimize
from homestock.llm.kernels.text import (
    Columns,
    TokenizedTexts,
    strings_to_bytes,
    hash_char_ngrams,
    mix,
    range_sums,
    slice_batches,
    split_words,
)

HASH_BITS = 17
CHAR_NGRAM_ORDERS = (1, 2, 3)
SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 3


def compute_rule_statistics(texts: pa.Array, words: TokenizedTexts) -> Columns:
    """Compute exact per-text counts of words, word characters, symbols, duplicate lines and words in repeated n-grams."""
    data, offsets = strings_to_bytes(texts)
    symbol_positions = np.flatnonzero(np.isin(np.arange(256), list(SYMBOLS))[data])
    word_lengths = np.asarray(pc.utf8_length(words.vocabulary), np.int64)
    return {
        "n_words": words.counts,
        "word_chars": range_sums(
            word_lengths[words.codes], lengths_to_offsets(words.counts)
        ),
        "n_symbols": np.diff(np.searchsorted(symbol_positions, offsets)),
        "n_dup_lines": _count_repeated_lines(texts),
        "n_repeat_words": _count_repeated_words(words),
    }


def _count_repeated_lines(texts: pa.Array) -> np.ndarray:
    lines = pc.split_pattern(texts, "\n")
    is_nonblank = (
        np.asarray(pc.binary_length(pc.ascii_trim_whitespace(lines.values))) > 0
    )
    rows = np.asarray(pc.list_parent_indices(lines), np.int64)[is_nonblank]
    distinct_keys = np.unique(
        rows << 32 | np.asarray(pc.dictionary_encode(lines.values).indices)[is_nonblank]
    )
    return np.bincount(rows, minlength=len(texts)) - np.bincount(
        distinct_keys >> 32, minlength=len(texts)
    )


def _count_repeated_words(words: TokenizedTexts) -> np.ndarray:
    rows = words.rows()
    starts = np.flatnonzero(rows[: 1 - REPEAT_WINDOW] == rows[REPEAT_WINDOW - 1 :])
    # Each n-gram key encodes its row and word codes. Renumber the keys before they overflow to avoid collisions.
    keys, radix = rows[starts], len(words.vocabulary)
    for step in range(REPEAT_WINDOW):
        if (int(keys.max(initial=0)) + 1) * radix >= 1 << 63:
            keys = np.unique(keys, return_inverse=True)[1]
        keys = keys * radix + words.codes[starts + step]
    ngram_ids = np.asarray(pc.dictionary_encode(pa.array(mix(keys))).indices)
    repeat_starts = starts[np.bincount(ngram_ids)[ngram_ids] > 1]
    is_repeated = np.zeros(len(rows), bool)
    is_repeated[repeat_starts[:, None] + np.arange(REPEAT_WINDOW)] = True
    return np.bincount(rows[is_repeated], minlength=len(words.counts))


def features(
    texts: pa.Array, words: TokenizedTexts
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash word unigrams, word bigrams and character n-grams into a sparse COO matrix of (rows, buckets, values).

    Each value is the square root of the n-gram's relative frequency in its text, so every row has unit L2 norm.
    """
    key_dtype = np.uint32 if len(texts) << HASH_BITS <= 1 << 32 else np.uint64

    def pack_keys(rows: np.ndarray, buckets: np.ndarray) -> np.ndarray:
        return rows.astype(key_dtype) << HASH_BITS | buckets.astype(key_dtype)

    rows, hashes = words.rows(), words.hashes()
    is_same_row = rows[1:] == rows[:-1]
    bigram_hashes = mix(hashes[:-1] * 3 + hashes[1:])[is_same_row]
    ngram_keys = [
        pack_keys(rows, hashes >> (64 - HASH_BITS)),
        pack_keys(rows[1:][is_same_row], bigram_hashes >> (64 - HASH_BITS)),
    ]
    for rows, buckets_by_order in hash_char_ngrams(texts, CHAR_NGRAM_ORDERS, HASH_BITS):
        ngram_keys += [pack_keys(rows, buckets) for buckets in buckets_by_order]
    keys, counts = np.unique(np.concatenate(ngram_keys), return_counts=True)
    rows, buckets = (keys >> HASH_BITS).astype(np.int64), (
        keys & ((1 << HASH_BITS) - 1)
    ).astype(np.int32)
    return rows, buckets, np.sqrt(counts / np.bincount(rows, counts)[rows])


def fit_shard(l2_penalty: float, examples: pa.Table) -> pa.Table:
    """Fit logistic regression on a shard of labelled texts. Return nonzero weights by bucket, with the intercept last."""
    examples = examples.sort_by(
        [("text", "ascending"), ("label", "ascending")]
    ).combine_chunks()
    feature_batches = [
        (
            np.asarray(batch["label"]),
            *features(batch["text"], split_words(batch["text"])),
        )
        for batch in slice_batches(iter(examples.to_batches()))
    ]
    feature_batches = [
        (labels, np.bincount(rows), buckets, values)
        for labels, rows, buckets, values in feature_batches
    ]

    def objective(weights: np.ndarray) -> tuple[float, np.ndarray]:
        total_loss = l2_penalty * (weights @ weights) / 2
        gradient = l2_penalty * weights
        for labels, lengths, buckets, values in feature_batches:
            margins = (
                np.add.reduceat(
                    weights.take(buckets) * values, lengths_to_offsets(lengths)[:-1]
                )
                + weights[-1]
            )
            losses, margin_gradients = log_loss(margins, labels)
            total_loss += losses.sum()
            np.add.at(gradient, buckets, np.repeat(margin_gradients, lengths) * values)
            gradient[-1] += margin_gradients.sum()
        return total_loss, gradient

    weights = minimize(objective, np.zeros((1 << HASH_BITS) + 1))
    return pa.table(
        {"bucket": np.flatnonzero(weights), "weight": weights[weights != 0]}
    )


def compute_quality_metrics(weights: np.ndarray, texts: pa.Array) -> Columns:
    """Compute each text's rule statistics and its `margin` under a linear model."""
    words = split_words(texts)
    rows, buckets, values = features(texts, words)
    margins = weights[-1] + np.bincount(rows, weights[buckets] * values, len(texts))
    return {**compute_rule_statistics(texts, words), "margin": margins}
