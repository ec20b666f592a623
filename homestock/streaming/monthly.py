"""Streaming jobs on monthly values. The cost of a micro-batch is proportional to the number of months it touches."""

from __future__ import annotations

import json
from abc import abstractmethod
from functools import cached_property
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from homestock.functions.dates import month_start
from homestock.operators.growth import month_window, lag_months
from homestock.plans.fact import with_wealth
from homestock.plans.monthly_store import MonthlyValues, Roster, StoredPanel
from homestock.plans.panel import GRAIN_KEYS, attach_units, build_surveyed_zips
from homestock.plans.prices import Deflator, load_deflator
from homestock.plans.series import SERIES_KEYS, pivot_indicators, usable_readings
from homestock.plans.units import UNIT_COLUMNS
from homestock.settings import CONDO, DEFAULT_SETTINGS, HOME_VALUES, HOUSE, Settings
from homestock.sources.feeds import Feeds, read_feeds
from homestock.storage.versioned import VersionedTable
from homestock.storage.workspace import materialize
from homestock.streaming.job import StreamJob

# A month-over-month value ratio outside these bounds raises an alert.
NORMAL_RATIO_BOUNDS = (0.8, 1.2)


class MonthEndValues(StreamJob):
    """Upserts the month-end reading per series and month, handling late-arriving rows and restatements."""

    def __init__(self, spark: SparkSession, folder: str | None = None) -> None:
        super().__init__(spark, folder)
        self.monthly = MonthlyValues(spark, f"{self.folder}/monthly")

    def prepare(self, input_dir: str) -> DataFrame:
        return usable_readings(self.arrivals(input_dir))

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self.monthly.upsert(batch_df, self.filing())

    def filing(self) -> DataFrame | None:
        """Return the ZIP lookup used to store monthly values by state, or None if the job does not read by state."""
        return None

    def read(self) -> DataFrame:
        return self.monthly.read()


class MonthlyView(MonthEndValues):
    """Incrementally maintains a materialized view of the monthly values, partitioned by month.

    The view's metadata records the source version it reflects, so if the job fails between the two writes,
    the next micro-batch catches up.
    """

    partition = "month"

    def __init__(self, spark: SparkSession, folder: str | None = None) -> None:
        super().__init__(spark, folder)
        self.result = VersionedTable(spark, f"{self.folder}/result", self.partition)

    @abstractmethod
    def refresh(self, months: set[str], metadata: dict[str, Any]) -> None:
        """Overwrite the result partitions that depend on `months`, committing `metadata` with them."""

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        super().apply(batch_df, batch_id)
        changed_months = self.monthly.changed_since(
            self.result.note().get("monthly_version", 0)
        )
        self.refresh(changed_months, {"monthly_version": self.monthly.version()})

    def read(self) -> DataFrame:
        return self.result.read()


class JumpAlerts(MonthlyView):
    """Flags month-over-month jumps in home values and retracts alerts that a restatement resolves."""

    def prepare(self, input_dir: str) -> DataFrame:
        return usable_readings(self.arrivals(input_dir), HOME_VALUES)

    def refresh(self, months: set[str], metadata: dict[str, Any]) -> None:
        affected_months = months | _shift_months(months, 1)
        ratio = F.try_divide("value", "previous")
        alerts_df = (
            self.monthly.read(affected_months | _shift_months(affected_months, -1))
            .withColumn(
                "previous",
                lag_months("value", month_window("region_id", "indicator_id"), 1),
            )
            .filter(F.col("month").cast("string").isin(list(affected_months)))
            .filter((F.col("previous") > 0) & ~ratio.between(*NORMAL_RATIO_BOUNDS))
            .select(
                *SERIES_KEYS, "month", "value", "previous", (ratio - 1).alias("change")
            )
        )
        self.result.replace(alerts_df, affected_months, metadata)


class CondoDiscount(MonthlyView):
    """Pairs house and condo values by region and month, regardless of the delay between their arrivals."""

    def prepare(self, input_dir: str) -> DataFrame:
        houses, condos = (
            usable_readings(self.arrivals(input_dir), [indicator])
            for indicator in (HOUSE, CONDO)
        )
        return houses.unionByName(condos)

    def refresh(self, months: set[str], metadata: dict[str, Any]) -> None:
        pairs_df = pivot_indicators(
            self.monthly.read(months), house_value=HOUSE, condo_value=CONDO
        )
        self.result.replace(
            pairs_df.withColumn("ratio", F.expr("condo_value / house_value")),
            months,
            metadata,
        )


class ZipView(MonthlyView):
    """A view of readings filtered by `settings` and joined with the static geography and survey data in `feeds`."""

    def __init__(
        self,
        spark: SparkSession,
        feeds: Feeds,
        folder: str | None = None,
        settings: Settings = DEFAULT_SETTINGS,
    ) -> None:
        super().__init__(spark, folder)
        self.feeds, self.settings = feeds, settings
        self.zips = materialize(build_surveyed_zips(feeds, settings), "zips")

    def prepare(self, input_dir: str) -> DataFrame:
        return usable_readings(
            self.arrivals(input_dir),
            self.settings.indicators,
            self.settings.start,
            self.settings.end,
        )


class StateWealth(ZipView):
    """Maintains observed real wealth by state and month. Totals are recomputed, so restatements cause no drift."""

    @cached_property
    def deflator(self) -> Deflator:
        """The price index, validated on first access and cached."""
        return load_deflator(self.feeds["price_index"], self.settings.index_series)

    def refresh(self, months: set[str], metadata: dict[str, Any]) -> None:
        observed_df = attach_units(
            self.monthly.read(months), self.zips, self.settings
        ).filter("value IS NOT NULL")
        totals_df = (
            with_wealth(observed_df, self.deflator)
            .groupBy("month", "indicator_id", "state")
            .agg(F.count("*").alias("zip_count"), F.sum("avm_tot").alias("wealth"))
        )
        self.result.replace(totals_df, months, metadata)


class ImputedPanel(ZipView):
    """Maintains the imputed panel. A reading affects only its month, and a roster change affects only its state.

    Months and states are written to separate `scope` partitions, so neither overwrites the other. A row is current
    if its version is at least the last written version of both its month and its state.
    """

    partition = "scope"

    def filing(self) -> DataFrame:
        return self.zips

    def refresh(self, months: set[str], metadata: dict[str, Any]) -> None:
        roster = Roster(self.spark, f"{self.folder}/roster")
        prev_metadata = self.result.note()
        version = metadata["monthly_version"]
        panel = StoredPanel(self.monthly, roster, self.zips, self.settings)
        states = roster.changed_states(since=prev_metadata.get("monthly_version", 0))
        scope = (
            F.when(F.col("state").isin(states or []), _state_scope())
            .otherwise(_month_scope())
            .alias("scope")
        )
        cells_df = panel.valued_cells(months, states).select(
            *GRAIN_KEYS, "value", "source", *UNIT_COLUMNS, "state", scope
        )
        scopes = (
            None
            if states is None
            else months | {f"state-{state.encode().hex().upper()}" for state in states}
        )
        scope_versions = (
            {}
            if scopes is None
            else prev_metadata["written"] | dict.fromkeys(scopes, version)
        )
        self.result.replace(
            cells_df.withColumn("written", F.lit(version)),
            scopes,
            metadata | {"written": scope_versions},
        )

    def read(self) -> DataFrame:
        scope_versions = F.from_json(
            F.lit(json.dumps(self.result.note().get("written"))), "map<string, int>"
        )
        latest_version = F.greatest(
            F.lit(0), scope_versions[_month_scope()], scope_versions[_state_scope()]
        )
        return (
            super()
            .read()
            .filter(F.col("written") >= latest_version)
            .drop("state", "scope", "written")
        )


def _month_scope() -> Column:
    return month_start("date").cast("string")


def _state_scope() -> Column:
    """Return the state's partition value, hex-encoded so that any state code is path-safe."""
    return F.concat(F.lit("state-"), F.hex("state"))


def _shift_months(months: set[str], offset: int) -> set[str]:
    """Shift month-start date strings (YYYY-MM-01) by `offset` months."""
    ordinals = (
        int(year) * 12 + int(month) - 1 + offset
        for year, month, _ in (date_str.rsplit("-", 2) for date_str in months)
    )
    return {f"{ordinal // 12:04d}-{ordinal % 12 + 1:02d}-01" for ordinal in ordinals}


def stream_month_end_values(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Replay the feed through `MonthEndValues` and return the monthly values."""
    return MonthEndValues(spark, target).replay(source)


def stream_jump_alerts(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Replay the feed through `JumpAlerts` and return the active alerts."""
    return JumpAlerts(spark, target).replay(source)


def stream_condo_discount(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Replay the feed through `CondoDiscount` and return the condo-to-house ratios."""
    return CondoDiscount(spark, target).replay(source)


def stream_state_wealth(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Replay the feed through `StateWealth` and return the state totals."""
    return StateWealth(spark, read_feeds(spark, source), target).replay(source)


def stream_imputed_panel(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Replay the feed through `ImputedPanel` and return the imputed panel."""
    return ImputedPanel(spark, read_feeds(spark, source), target).replay(source)
