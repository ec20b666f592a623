"""Configuration parameters for an estimate."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

# Indicator IDs in the market feed.
HOUSE = "ZSFH"
CONDO = "ZCON"
RENT = "RENT"
SALE_PRICE = "WSAL"
HOME_VALUES = (HOUSE, CONDO)


@dataclass(frozen=True)
class Settings:
    """Selects the readings, household surveys and deflator used for an estimate.

    Attributes:
        indicators: The market series to expand to a grid, gap-fill and deflate.
        start: First date of readings to use, or None for no lower bound.
        end: Last date of readings to use, or None for no upper bound.
        survey_years: The survey years that supply housing unit counts. County and state estimates use
            the last one listed.
        index_series: The price index used to convert nominal dollars to real dollars.
        repair_shares: Whether to impute the survey's average shares for areas with no occupied homes.
    """

    indicators: tuple[str, ...] = HOME_VALUES
    start: date | None = date(1980, 1, 1)
    end: date | None = date(2025, 1, 1)
    survey_years: tuple[int, ...] = (2013, 2017, 2021)
    index_series: str = "PCEPI"
    repair_shares: bool = False

    def __post_init__(self) -> None:
        for name in ("indicators", "survey_years"):
            values = getattr(self, name)
            if not values or len(set(values)) != len(values):
                raise ValueError(
                    f"{name} needs at least one entry and no repeats, got {values!r}"
                )
        if self.start and self.end and self.start > self.end:
            raise ValueError(f"start {self.start} is after end {self.end}")


DEFAULT_SETTINGS = Settings()
