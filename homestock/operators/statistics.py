"""Sufficient statistics: fixed-size aggregates for fitting a parametric model to any amount of data."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from homestock.kernels.arrays import add_up


def sum_statistic(
    df: DataFrame,
    statistic_fn: Callable[[pa.RecordBatch], np.ndarray],
    shape: tuple[int, ...],
) -> np.ndarray:
    """Sum `statistic_fn` over all record batches into an array of the given shape. Only the total is collected."""
    partial_sums = df.mapInArrow(
        partial(add_up, statistic_fn), "entry bigint, amount double"
    )
    sums = partial_sums.groupBy("entry").agg(F.sum("amount").alias("amount")).toArrow()
    total = np.zeros(shape)
    total.flat[np.asarray(sums["entry"])] = np.asarray(sums["amount"])
    return total
