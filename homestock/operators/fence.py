"""An optimization barrier for Spark query plans."""

from __future__ import annotations

from pyspark.sql import DataFrame


def fenced(rows: DataFrame) -> DataFrame:
    """Pass the rows unchanged through a generator to block predicate pushdown, without a shuffle.

    Spark would otherwise push a filter down by inlining the expression behind each column it references, and so
    parse the same string many times. The barrier also discards the plan's output partitioning information.
    """
    return rows.selectExpr("inline(array(struct(*)))")
