"""Size partitions and batches from the input's row count."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

ROWS_PER_BATCH = 4_000_000

# Each batch may scan the full table, so very large tables get larger batches rather than more of them.
MAX_BATCHES = 8
# When the table is partitioned by day, each batch reads only its own rows.
MAX_PARTITIONED_BATCHES = 32
# To keep all cores busy, a task may be up to this many times smaller than its target size.
_MAX_DOWNSAMPLING_FACTOR = 50


def estimate_num_partitions(
    spark: SparkSession, num_rows: int, rows_per_task: int
) -> int:
    """Return enough partitions for about `rows_per_task` rows each, regardless of `spark.sql.shuffle.partitions`."""
    parallelism = min(
        math.ceil(_MAX_DOWNSAMPLING_FACTOR * num_rows / rows_per_task),
        spark.sparkContext.defaultParallelism,
    )
    return max(math.ceil(num_rows / rows_per_task), parallelism, 2)


def plan_date_batches(
    df: DataFrame,
    date_col: str,
    rows_per_batch: int = ROWS_PER_BATCH,
    max_batches: int = MAX_BATCHES,
) -> list[Column]:
    """Return predicates that split a materialized table into ascending `date_col` ranges of similar size, nulls first.

    Shuffling and writing a table batch by batch needs scratch disk for only one batch at a time.
    """
    total_rows = df.count()
    num_batches = min(math.ceil(total_rows / rows_per_batch), max_batches)
    if num_batches <= 1:
        return [F.lit(True)]
    # Safe to collect: one row per date. Casting to string avoids Python's time zone conversion.
    date_counts = (
        df.groupBy(date_col)
        .count()
        .orderBy(date_col)
        .select(F.col(date_col).cast("string"), "count")
        .collect()
    )
    predicates = []
    start_predicate = F.lit(True)
    cumulative_rows = 0
    for date_str, num_rows in date_counts:
        if cumulative_rows * num_batches >= (len(predicates) + 1) * total_rows:
            boundary = F.lit(date_str).cast(df.schema[date_col].dataType)
            predicates.append(
                start_predicate
                & (F.col(date_col).isNull() | (F.col(date_col) < boundary))
            )
            start_predicate = F.col(date_col) >= boundary
        cumulative_rows += num_rows
    return [*predicates, start_predicate]
