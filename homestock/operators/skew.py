"""Join and grouping helpers for skewed keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from homestock.operators.fence import fenced
from homestock.storage.workspace import materialize

MAX_BROADCAST_KEYS = 1_000_000


def prefilter(
    rows: DataFrame, keys_df: DataFrame, limit: int = MAX_BROADCAST_KEYS
) -> DataFrame:
    """Drop rows that a later join with `keys_df` would drop, provided the keys are few enough to broadcast.

    Above `limit` keys, `rows` is returned unchanged: shuffling it before aggregation would cost more than it saves.
    """
    return (
        rows.join(F.broadcast(keys_df), keys_df.columns, "left_semi")
        if keys_df.count() <= limit
        else rows
    )


def filter_by_keys(
    rows: DataFrame,
    keys_df: DataFrame,
    limit: int = MAX_BROADCAST_KEYS,
    how: str = "left_semi",
) -> DataFrame:
    """Filter rows by joining to the materialized `keys_df`. Up to `limit` keys are broadcast to avoid a shuffle."""
    return rows.join(
        F.broadcast(keys_df) if keys_df.count() <= limit else keys_df,
        keys_df.columns,
        how,
    )


def join_summary(
    rows: DataFrame, summary: DataFrame, on: str | list[str], how: str = "inner"
) -> DataFrame:
    """Join rows to an aggregate with one row per key, so that adaptive query execution can split a hot key.

    Spark optimizes a skewed join only if both sides come directly from a shuffle. An aggregate is already partitioned
    by its key and would not be reshuffled, which leaves all rows of a hot key in a single task.
    """
    return rows.join(fenced(summary), on, how)


def split_by_group_size(
    rows: DataFrame, keys: Sequence[str], limit: int
) -> tuple[DataFrame, DataFrame | None]:
    """Return the rows of groups with at most `limit` rows, and the rows of larger groups (None if there are none).

    Callers process the small groups one group at a time, and the large groups with a slower method that distributes
    a group across tasks. Both give the same result, so `limit` affects only speed and memory.
    """
    hot_keys = materialize(
        rows.groupBy(*keys).count().filter(F.col("count") > limit).drop("count"),
        "large-groups",
    )
    if hot_keys.isEmpty():
        return rows, None
    # Spark won't split a hot key in these joins if the next step could reuse their partitioning.
    return fenced(rows.join(hot_keys, list(keys), "left_anti")), fenced(
        rows.join(hot_keys, list(keys), "left_semi")
    )
