"""Quality filtering: heuristic rules, then a calibrated logistic regression on hashed word and character n-grams."""

from __future__ import annotations

import math
from dataclasses import dataclass, replace

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from homestock.llm.calibration import (
    clean_binary_labels,
    fit_platt_scaling,
    probability,
)
from homestock.llm.corpus import sanitized_text, with_text_columns
from homestock.llm.kernels import quality
from homestock.operators.skew import MAX_BROADCAST_KEYS
from homestock.storage.workspace import intermediates, materialize

MAX_EXAMPLES = 30_000
SHARD_BYTES = 8 << 20
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
MIN_PROBABILITY = 0.5

_CALIBRATION_FOLDS = 5
_IDENTITY_CALIBRATION = (0.0, 1.0)
_METRICS_SCHEMA = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, margin double"


@dataclass(frozen=True)
class QualityModel:
    """One weight per n-gram hash bucket followed by the intercept, and the margin-to-probability calibration curve."""

    weights: np.ndarray
    curve: tuple[float, ...] = _IDENTITY_CALIBRATION


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    most_examples: int = MAX_EXAMPLES,
    l2_penalty: float = 0.05,
    shard_bytes: int = SHARD_BYTES,
) -> QualityModel:
    """Fit the model to documents whose `labels.quality` is 1 (good) or 0.

    At most `most_examples` labelled documents are sampled by a hash of their id, then deduplicated. One fifth is held
    out for probability calibration. `l2_penalty` is the L2 regularization strength relative to a shard's loss. Unless
    both classes are present, every text gets the smoothed fraction of good examples, which is 0.5 with no examples.
    """
    valid_labels = clean_binary_labels(labels, "quality").join(
        docs.select("doc_id"), "doc_id", "left_semi"
    )
    sampled_labels = valid_labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(
        most_examples
    )
    sampled_labels = (
        F.broadcast(sampled_labels)
        if most_examples <= MAX_BROADCAST_KEYS
        else sampled_labels
    )
    examples = (
        docs.select("doc_id", sanitized_text().alias("text"))
        .join(sampled_labels, "doc_id")
        .drop("doc_id")
        .distinct()
    )
    with intermediates():
        is_held_out = F.pmod(F.xxhash64("text"), _CALIBRATION_FOLDS) == 0
        examples = materialize(
            examples.withColumn("held_back", is_held_out), "quality-examples"
        )
        model = QualityModel(
            _fit_logistic_regression(
                examples.filter("NOT held_back").drop("held_back"),
                l2_penalty,
                shard_bytes,
            )
        )
        curve = fit_platt_scaling(
            _with_quality_metrics(examples.filter("held_back"), model),
            [F.col("margin")],
            _IDENTITY_CALIBRATION,
        )
    return replace(model, curve=tuple(curve))


def _fit_logistic_regression(
    examples: DataFrame, l2_penalty: float, shard_bytes: int
) -> np.ndarray:
    """Fit random shards to convergence in parallel and average their weights (Mann et al., 2009)."""
    weights = np.zeros((1 << quality.HASH_BITS) + 1)
    num_examples, num_positive, total_bytes = examples.selectExpr(
        "count(*)", "count_if(label = 1)", "sum(octet_length(text) + 1)"
    ).first()
    if num_positive in (0, num_examples):
        weights[-1] = math.log((num_positive + 1) / (num_examples - num_positive + 1))
        return weights
    num_shards = math.ceil(total_bytes / shard_bytes)
    sharded = (
        examples.withColumn("shard", F.pmod(F.hash("text"), num_shards))
        .repartition(num_shards, "shard")
        .groupBy("shard")
    )
    shard_weights = sharded.applyInArrow(
        lambda shard: quality.fit_shard(l2_penalty, shard), "bucket long, weight double"
    )
    weight_sums = (
        shard_weights.groupBy("bucket").agg(F.sum("weight").alias("weight")).toArrow()
    )
    weights[weight_sums["bucket"].to_numpy()] = (
        weight_sums["weight"].to_numpy() / num_shards
    )
    return weights


def _with_quality_metrics(docs: DataFrame, model: QualityModel) -> DataFrame:
    weights = docs.sparkSession.sparkContext.broadcast(model.weights)
    return with_text_columns(
        docs,
        lambda texts: quality.compute_quality_metrics(weights.value, texts),
        _METRICS_SCHEMA,
    )


def evaluate_quality(
    docs: DataFrame,
    model: QualityModel,
    min_words: int = MIN_WORDS,
    max_repeated_percent: int = MAX_REPEATED_PERCENT,
    min_probability: float = MIN_PROBABILITY,
) -> DataFrame:
    """Add the rule metrics, `base_failed`, the model's `margin` and `probability`, and the `kept` flag.

    Words are split on ASCII whitespace. The metrics are n_words; word_chars, the code points in words; n_symbols, the
    characters in #*$%&|<>; n_dup_lines, the non-blank lines that duplicate an earlier line; and n_repeat_words, the
    words in trigrams that occur more than once. A text fails the base rules if it is too short or too repetitive, and
    is kept if it passes them and its probability is at least `min_probability`.

    Each row is evaluated on its own full text, regardless of its id. Null and empty texts have zero counts and fail.
    A task holds a whole text in memory, however long, with one key per n-gram. Empty input yields empty output.
    """
    is_repetitive = 100 * F.col("n_repeat_words") > max_repeated_percent * F.col(
        "n_words"
    )
    fails_rules = (F.col("n_words") < min_words) | is_repetitive
    quality_prob = probability([F.col("margin")], model.curve)
    result_cols = {
        "base_failed": fails_rules,
        "probability": quality_prob,
        "kept": ~fails_rules & (quality_prob >= min_probability),
    }
    return _with_quality_metrics(docs, model).withColumns(result_cols)
