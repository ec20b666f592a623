"""Time series window functions for growth rates, lags and forward fill.

Each operates on a window over one series. Deduplicate the series to one row per date first, so that
the number of calendar days bounds the window size, however often a reading was delivered.
"""

from __future__ import annotations

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql import functions as F

from homestock.functions.dates import month_number
from homestock.functions.numbers import change

# Month on month, quarter on quarter and year on year, in periods.
HORIZONS = {"mom": 1, "qoq": 3, "yoy": 12}


def date_window(*keys: str) -> WindowSpec:
    """Return a window partitioned by `keys` and ordered by `date`."""
    return Window.partitionBy(*keys).orderBy("date")


def month_window(*keys: str, day: str = "month") -> WindowSpec:
    """Return a window partitioned by `keys` and ordered by month number, so that range frames count calendar months."""
    return Window.partitionBy(*keys).orderBy(month_number(day))


def row_growth(
    value_col: str, window: WindowSpec, numerator: str | None = None
) -> dict[str, Column]:
    """Return the growth of `value_col` relative to 1, 3 and 12 rows earlier, keyed by horizon name.

    Lags are row-based, so a missing date lengthens the period. `numerator` overrides the column used as the numerator.
    """
    return {
        name: change(numerator or value_col, F.lag(value_col, offset).over(window))
        for name, offset in HORIZONS.items()
    }


def array_growth_exprs(array_col: str, position: str) -> list[str]:
    """Build the SQL equivalent of `row_growth` at `position` in an array of structs with a `value`, avoiding a sort."""
    return [
        f"try_divide({array_col}[{position}].value, get({array_col}, {position} - {offset}).value) - 1 AS {name}"
        for name, offset in HORIZONS.items()
    ]


def lag_months(value: Column | str, window: WindowSpec, months: int) -> Column:
    """Return the value exactly `months` calendar months earlier in a `month_window`, or null if that month is missing."""
    return F.first(value).over(window.rangeBetween(-months, -months))


def forward_fill(value: Column | str, window: WindowSpec) -> Column:
    """Replace nulls with the most recent non-null value in the window."""
    return F.last(value, ignorenulls=True).over(
        window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
