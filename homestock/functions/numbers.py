"""Numeric expressions that represent all missing values as null."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinities with null. Relies on Spark ordering NaN above infinity."""
    return F.when(F.abs(value) < math.inf, value)


def null_to_zero(value: Column | str) -> Column:
    """Replace null with 0."""
    return F.coalesce(value, F.lit(0))


def change(current: Column | str, previous: Column | str) -> Column:
    """Return the relative change as a fraction, or null if the previous value is null or zero."""
    return F.try_divide(current, previous) - 1


def weighted_mean(value: Column, weight: Column, strict: bool = False) -> Column:
    """Aggregate rows with a non-null value and weight into a weighted mean, or null if their weights sum to 0.

    With `strict`, the result is null if any row has a null value or weight.
    """
    mean = F.try_divide(F.sum(weight * value), F.sum(F.when(value.isNotNull(), weight)))
    return F.when(F.count(weight * value) == F.count("*"), mean) if strict else mean
