"""Deduplicate to one row per key using an explicit ordering.

These use aggregates rather than window functions. Each task aggregates its own rows first, so even a key that
holds a third of the table sends only one row per task through the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def max_row_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the keys and the `order_by` columns or SQL expressions of each key's maximum row. Nulls sort lowest."""
    return _extreme_row_per_key(df, keys, order_by, "max")


def min_row_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the keys and the `order_by` columns or SQL expressions of each key's minimum row. Nulls sort lowest."""
    return _extreme_row_per_key(df, keys, order_by, "min")


def _extreme_row_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], agg_func: str
) -> DataFrame:
    agg_expr = F.expr(f"{agg_func}(struct({', '.join(order_by)})) AS winner")
    return df.groupBy(*keys).agg(agg_expr).selectExpr(*keys, "winner.*")
