"""A hashed maximum-entropy language model with a class-factored softmax (Goodman, 2001; Mikolov et al., 2011).

The unigram feature has a closed form: add-one smoothed counts over the full vocabulary, which stay in a Spark table.
Bigram, trigram and skip-gram weights are hashed into a fixed-size table; with all weights at zero, the model reduces
to the unigram model. Training runs in synchronous rounds. Each text is assigned to one round by hash, tasks sum the
round's gradient at the current weights, and one update step is applied. Each round is larger than all earlier ones,
so the number of rounds is logarithmic in corpus size. Gradients are summed, so the model is independent of
partitioning, up to floating-point rounding.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from homestock.llm.corpus import (
    doc_key,
    map_text_batches,
    sanitized_text,
    with_text_columns,
)
from homestock.llm.kernels import maxent
from homestock.llm.kernels.lookup import WorkerSingleton
from homestock.storage.workspace import (
    create_intermediate_folder,
    intermediates,
    materialize,
)

HASH_BITS = 15
MAX_BROADCAST_TOKENS = 500_000
MIN_DEDICATED_COUNT = 20

_MAX_BROADCAST_TOKEN_LENGTH = 48
_FIRST_ROUND_TOKENS, _ROUND_GROWTH = 16_000, 3
# A task's input text should be larger than the gradient statistics it emits.
_MIN_TASK_BYTES = 8 << 20
# A round's files are split across tasks by row group, so keep row groups small.
_TOKENS_PER_WRITER = 25_000_000
_ROW_GROUP_BYTES = 2 << 20
# Number of partial results merged per reducer at each level of the tree aggregation.
_FAN_IN = 64


@dataclass(frozen=True)
class LanguageModel:
    """A materialized `vocabulary` (token, count) with its totals, most `frequent` tokens, class tree and weights."""

    vocabulary: DataFrame
    train_tokens: int
    distinct_tokens: int
    frequent: pa.Table
    classes: maxent.ClassTree
    weights: np.ndarray

    def on_workers(self, max_tokens: int | None = None) -> WorkerSingleton:
        """Broadcast the class tree and the top `max_tokens` frequent tokens (all of them by default)."""
        top_tokens = self.frequent.take(np.arange(len(self.frequent))[:max_tokens])
        model_args = (
            top_tokens["token"].combine_chunks(),
            top_tokens["count"].to_numpy(),
            self.classes,
        )
        return WorkerSingleton(
            self.vocabulary.sparkSession.sparkContext, maxent.MaxEntModel, *model_args
        )


def train_language_model(
    docs: DataFrame,
    epochs: int = 1,
    hash_bits: int = HASH_BITS,
    broadcast_tokens: int = MAX_BROADCAST_TOKENS,
    own_count: int = MIN_DEDICATED_COUNT,
    tasks: int | None = None,
) -> LanguageModel:
    """Build the vocabulary and train on each full text once per epoch. A feature has 2 ** `hash_bits` rows per softmax.

    Counts for up to `broadcast_tokens` frequent tokens are broadcast, and the rest are joined. Broadcast tokens seen
    at least `own_count` times are predicted individually, so the classes adapt to the vocabulary. Each round runs on
    `tasks` tasks, by default as many as its size and the cluster allow; this only affects floating-point rounding.
    """
    texts_df = docs.select(sanitized_text().alias("text"))
    partial_counts_df = map_text_batches(
        texts_df, maxent.count_tokens, "token string, slot long, count long"
    )
    vocabulary = materialize(
        partial_counts_df.groupBy("token", "slot").agg(F.sum("count").alias("count")),
        "vocabulary",
    )
    slot_stats = (
        vocabulary.groupBy("slot")
        .agg(F.sum("count").alias("tokens"), F.count("*").alias("kinds"))
        .toArrow()
    )
    token_counts = slot_stats["tokens"].to_numpy()
    distinct_counts = slot_stats["kinds"].to_numpy()
    frequent = _get_most_frequent_tokens(vocabulary, broadcast_tokens)

    # Add-one smoothing: each token has mass count + 1. The unknown token's mass of 1 is spread over the shared slots.
    slot_mass = np.zeros(maxent.WIDTH**2)
    frequent_counts = frequent["count"].to_numpy()
    slot_mass[slot_stats["slot"].to_numpy()] = token_counts + distinct_counts
    slot_mass[maxent.DEDICATED_SLOTS :] += 1 / (len(slot_mass) - maxent.DEDICATED_SLOTS)
    classes = maxent.build_class_tree(
        frequent["token"].combine_chunks(), frequent_counts, slot_mass, own_count
    )

    weights = np.zeros((maxent.NUM_REGIONS << hash_bits, maxent.WIDTH), np.float32)
    model = LanguageModel(
        vocabulary,
        int(token_counts.sum()),
        int(distinct_counts.sum()),
        frequent,
        classes,
        weights,
    )
    # Broadcast only the tokens that training treats individually.
    shared = model.on_workers(
        max(maxent.DEDICATED_CONTEXTS, np.count_nonzero(frequent_counts >= own_count))
    )
    optimizer_state = np.zeros_like(weights)
    with intermediates():
        for round_df, num_tasks in epochs * _split_into_rounds(
            docs, model.train_tokens, tasks
        ):
            for block_start, gradient_stats in _collect_gradient_stats(
                round_df, num_tasks, shared, weights
            ):
                maxent.step(weights, optimizer_state, block_start, gradient_stats)
    return model


def _get_most_frequent_tokens(vocabulary: DataFrame, limit: int) -> pa.Table:
    """Return up to `limit` short tokens by descending count. A histogram finds the cutoff, avoiding a global sort."""
    short_tokens_df = vocabulary.filter(
        F.octet_length("token") <= _MAX_BROADCAST_TOKEN_LENGTH
    )
    bucket_col = F.floor(8 * F.log2("count"))
    min_bucket = math.inf
    remaining = limit
    for bucket, num_tokens in sorted(
        short_tokens_df.groupBy(bucket_col).count().collect(), reverse=True
    ):
        if (remaining := remaining - num_tokens) >= 0:
            min_bucket = bucket
    top_tokens = (
        short_tokens_df.filter(bucket_col >= min_bucket)
        .select("token", "count")
        .toArrow()
    )
    return top_tokens.sort_by([("count", "descending"), ("token", "ascending")])


def _split_into_rounds(
    docs: DataFrame, num_tokens: int, tasks: int | None
) -> list[tuple[DataFrame, int]]:
    """Write texts partitioned by round, without a shuffle. Return each round's texts and task count, smallest first."""
    spark = docs.sparkSession
    rounds_path = create_intermediate_folder(docs.sparkSession, "rounds")
    num_cores = spark.sparkContext.defaultParallelism
    max_round_id = math.ceil(
        math.log(max(num_tokens / _FIRST_ROUND_TOKENS, 1), _ROUND_GROWTH)
    )
    uniform_hash = (F.pmod(F.xxhash64(doc_key()), 1 << 53) + 1) / (1 << 53)
    round_id = F.least(
        F.floor(-F.log(float(_ROUND_GROWTH), uniform_hash)), F.lit(max_round_id)
    )
    assigned_df = docs.select(sanitized_text().alias("text"), round_id.alias("round"))
    assigned_df = assigned_df.withColumn("size", F.octet_length("text") + 1)
    num_writers = max(num_cores, num_tokens // _TOKENS_PER_WRITER)
    writer = assigned_df.coalesce(num_writers).write.option(
        "parquet.block.size", _ROW_GROUP_BYTES
    )
    writer.mode("append").partitionBy("round").parquet(rounds_path)
    stored_df = spark.read.schema(assigned_df.schema).parquet(rounds_path)
    rounds = []
    for size, round_id in sorted(
        (size, round_id)
        for round_id, size in stored_df.groupBy("round").sum("size").collect()
    ):
        texts_df = stored_df.filter(F.col("round") == round_id).select("text")
        num_tasks = tasks or min(math.ceil(size / _MIN_TASK_BYTES), num_cores)
        rounds.append(
            (
                texts_df.repartition(tasks) if tasks else texts_df.coalesce(num_tasks),
                num_tasks,
            )
        )
    return rounds


def _collect_gradient_stats(
    texts_df: DataFrame, tasks: int, shared: WorkerSingleton, weights: np.ndarray
) -> list[Row]:
    """Tree-aggregate gradient statistics by weight block. At most one full table of statistics reaches the driver."""
    schema = "first long, tallies binary"
    exp_weights_bc = texts_df.sparkSession.sparkContext.broadcast(np.exp(weights))
    stats_df = map_text_batches(
        texts_df, partial(maxent.tally, shared, exp_weights_bc), schema
    )
    while tasks > 1:
        tasks = math.ceil(tasks / _FAN_IN)
        salt = F.pmod(F.xxhash64("tallies"), tasks)
        # Sort to fix the summation order, so that a retried task produces the same floating-point rounding.
        shuffled_df = stats_df.repartition("first", salt).sortWithinPartitions(
            "first", F.xxhash64("tallies")
        )
        stats_df = shuffled_df.mapInArrow(maxent.add_tallies, schema)
    blocks = stats_df.collect()
    exp_weights_bc.destroy()
    return blocks


def score_texts(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return doc_id, n_tokens, n_known, the log10 probabilities `base_score` and `score`, and `perplexity` per row.

    Texts are split on ASCII whitespace, with A-Z lowercased and one end-of-text token appended. Known tokens are those
    seen in training. `base_score` comes from the add-one unigram model and `score` from the full model; both treat an
    unknown token as having count 0.

    A null or empty text has only the end-of-text token. Rows are scored independently, regardless of id. A model
    trained on no data has only the unknown token, so every text scores 0. Empty input gives empty output. Each text
    is processed whole and needs about twenty times its size in task memory.
    """
    schema = "n_tokens long, log_counts double, gain double, rare array<string>"
    kernel = partial(
        maxent.score,
        model.on_workers(),
        docs.sparkSession.sparkContext.broadcast(np.exp(model.weights)),
    )
    scored_df = with_text_columns(
        docs.select("doc_id", "text"), kernel, schema, maxent.SLICE_BYTES
    ).drop("text")
    scored_df = scored_df.withColumns(
        {"row": F.monotonically_increasing_id(), "n_rare": F.size("rare")}
    )
    scored_df = materialize(scored_df, "partial-scores")
    # Frequent tokens would be the hot keys of this join, but the broadcast lookup has already handled them.
    rare_df = scored_df.select("row", F.explode("rare").alias("token")).join(
        model.vocabulary, "token"
    )
    rare_df = rare_df.groupBy("row").agg(
        F.count("*").alias("n_found"), F.expr("sum(log10(count + 1)) AS log_rare")
    )
    log_total = math.log10(model.train_tokens + model.distinct_tokens + 1)
    return scored_df.join(rare_df, "row", "left").selectExpr(
        "doc_id",
        "n_tokens",
        "n_tokens - n_rare + coalesce(n_found, 0) AS n_known",
        f"log_counts + coalesce(log_rare, 0) - n_tokens * {log_total!r}D AS base_score",
        "least(base_score + gain, 0D) AS score",
        "pow(10, -score / n_tokens) AS perplexity",
    )
