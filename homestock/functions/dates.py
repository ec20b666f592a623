"""Date expressions that are independent of the session time zone."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F


def month_start(date_col: Column | str) -> Column:
    """Truncate a date to the first day of its month."""
    return F.trunc(date_col, "month")


def month_number(date_col: Column | str) -> Column:
    """Return the number of months since year 0, so that subtracting two values gives calendar months."""
    return F.year(date_col) * 12 + F.month(date_col) - 1


def within(date_col: Column, start: date | None, end: date | None) -> Column:
    """Check that the date is non-null and within the inclusive range. A bound of None is open-ended."""
    in_range = date_col.isNotNull()
    if start:
        in_range &= date_col >= start
    if end:
        in_range &= date_col <= end
    return in_range
