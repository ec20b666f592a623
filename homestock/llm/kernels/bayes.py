"""Naive Bayes kernels over hashed character n-grams. Tables have one row per bucket and one column per language."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from homestock.llm.kernels.text import (
    Batches,
    Columns,
    hash_char_ngrams,
    find_run_starts,
    slice_batches,
)

NGRAM_ORDERS = (1, 2, 3, 4)
UNDETERMINED = "und"


def count_grams(languages: Sequence[str], bits: int, batches: Batches) -> Batches:
    """Yield a partition's nonzero n-gram counts by cell, the language-major index of a (language, bucket) pair."""
    counts = np.zeros(len(languages) << bits, np.int64)
    for batch in slice_batches(batches):
        language_ids = np.asarray(
            pc.index_in(batch["lang"], pa.array(languages)), np.int64
        )
        for rows, buckets_by_order in hash_char_ngrams(
            pc.utf8_lower(batch["text"]), NGRAM_ORDERS, bits
        ):
            language_offsets = language_ids[rows] << bits
            for buckets in buckets_by_order:
                np.add.at(counts, language_offsets + buckets, 1)
    cells = np.flatnonzero(counts)
    yield pa.record_batch({"cell": cells, "count": counts[cells]})


def classify(
    languages: Sequence[str],
    log_priors: np.ndarray,
    log_likelihoods: np.ndarray,
    texts: pa.Array,
) -> Columns:
    """Return the most likely language of each text and its posterior probability."""
    bits = len(log_likelihoods).bit_length() - 1
    text_log_likelihoods = np.zeros((len(texts), len(languages)))
    for rows, buckets_by_order in hash_char_ngrams(
        pc.utf8_lower(texts), NGRAM_ORDERS, bits
    ):
        starts = find_run_starts(rows)
        position_scores = sum(
            log_likelihoods.take(buckets, axis=0) for buckets in buckets_by_order
        )
        text_log_likelihoods[rows[starts]] += np.add.reduceat(
            position_scores, starts, dtype=np.float64
        )
    # Each character appears in sum(NGRAM_ORDERS) n-grams. Without this scaling, predictions would be overconfident.
    logits = text_log_likelihoods / sum(NGRAM_ORDERS) + log_priors
    posterior = 1 / np.exp(logits - logits.max(axis=1, keepdims=True)).sum(axis=1)
    has_letter = pc.match_substring_regex(texts, r"\p{L}")
    return {
        "lang_pred": pc.if_else(
            has_letter, pa.array(languages).take(logits.argmax(axis=1)), UNDETERMINED
        ),
        "score": np.where(has_letter, posterior, 0.0),
    }
