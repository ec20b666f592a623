"""Shared helpers for embedding operators: integer quantization and batched top-k search.

Queries are split into size-bounded batches called waves. Each wave is broadcast, every task ranks its own rows against
it, and only each task's top results are shuffled. The rows themselves are never shuffled, so neither their volume nor
their skew can overload a task.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from homestock.llm.corpus import map_text_batches
from homestock.llm.kernels.text import Batches
from homestock.storage.workspace import create_intermediate_folder

QUANTIZATION_SCALE = 256
# Approximate number of vector components per wave (8 MB). Each query counts as at least `_MIN_COMPONENTS`.
WAVE_COMPONENTS = 1 << 20
# Approximate number of components from its own rows that a task holds in memory at a time.
BLOCK_COMPONENTS = 1 << 19
QUERY_KEY_TYPE = "struct<id: long, digest: long>"

_MIN_COMPONENTS = 64


def quantize_embeddings(
    embeddings: DataFrame, scale: float, *extra_columns: Column
) -> DataFrame:
    """Return `id` and `vector`, quantized as floor(scale * x), for rows with an id and only finite components."""
    components = F.col("embedding").cast("array<double>")
    # Spark orders NaN above infinity and a null component makes the predicate null, so both are filtered out.
    is_valid = F.col("vec_id").isNotNull() & F.forall(
        components, lambda x: F.abs(x) < math.inf
    )
    # Unlike floor alone, the cast fails on 64-bit overflow instead of clamping the value.
    vector = F.transform(
        components, lambda x: F.least(F.floor(x * scale), (x * scale).cast("long"))
    )
    return embeddings.filter(is_valid).select(
        F.col("vec_id").cast("long").alias("id"), vector.alias("vector"), *extra_columns
    )


def assign_waves(
    queries: DataFrame, wave_components: int = WAVE_COMPONENTS
) -> DataFrame:
    """Deduplicate the queries and add a `wave` number and a `key` that distinguishes queries with the same id."""
    total_components = (
        queries.agg(
            F.sum(F.greatest(F.size("vector"), F.lit(_MIN_COMPONENTS)))
        ).first()[0]
        or 1
    )
    key = F.struct("id", F.xxhash64(*queries.columns)).cast(QUERY_KEY_TYPE)
    wave = F.pmod("key.digest", math.ceil(total_components / wave_components))
    return queries.distinct().withColumn("key", key).withColumn("wave", wave)


def rows_per_block(vectors: DataFrame, block_components: int = BLOCK_COMPONENTS) -> int:
    """Return how many vectors fit in a block if all are padded to the largest dimension."""
    max_dim = vectors.agg(F.max(F.size("vector"))).first()[0] or 0
    return max(block_components // max(max_dim, _MIN_COMPONENTS), 1)


def search_top_k(
    queries: DataFrame,
    candidates: DataFrame,
    kernel: Callable[..., Batches],
    key_fields: Sequence[str],
    k: int,
) -> DataFrame:
    """Return the top `k` rows per key by descending `score` and ascending `id`, with a 1-based `rank`.

    `queries` is a materialized result of `assign_waves`. `kernel(wave, batches)` returns a task's best candidates for
    one broadcast wave of queries: the columns declared in `key_fields` (as DDL), then id and score. Each wave's result
    is written before the next wave starts.
    """
    spark = candidates.sparkSession
    schema = ", ".join([*key_fields, "id long", "score long"])
    folder = create_intermediate_folder(spark, "rankings")
    rank_window = Window.partitionBy(
        *(field.split()[0] for field in key_fields)
    ).orderBy(F.desc("score"), "id")
    last_wave = queries.agg(F.max("wave")).first()[0]
    for wave_index in range(0 if last_wave is None else last_wave + 1):
        if not (wave_queries := queries.filter(F.col("wave") == wave_index).toArrow()):
            continue
        broadcast_wave = spark.sparkContext.broadcast(wave_queries)
        ranked = map_text_batches(
            candidates, partial(kernel, broadcast_wave), schema
        ).withColumn("rank", F.row_number().over(rank_window))
        ranked.filter(F.col("rank") <= k).write.mode("append").parquet(folder)
        broadcast_wave.destroy()
    return spark.read.schema(f"{schema}, rank int").parquet(folder)
