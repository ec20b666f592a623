"""The fact table: inflation-adjusted value of owner-used homes by date, property type and ZIP code."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from homestock.errors import DataError
from homestock.plans.panel import GRAIN_KEYS, load_panel
from homestock.plans.prices import Deflator, load_deflator
from homestock.session import transient_shuffles
from homestock.settings import CONDO, DEFAULT_SETTINGS, HOUSE, RENT, Settings
from homestock.sources.feeds import Feeds, check_tables, read_feeds
from homestock.sources.landing import Landing
from homestock.sources.schemas import to_ddl
from homestock.storage.published import current_files
from homestock.storage.sinks import replace_folder
from homestock.storage.workspace import intermediates, resolve_output_folder

FACT_COLUMNS = {
    "index": "bigint",
    "date": "date",
    "indicator_id": "string",
    "zip_code": "string",
    "region_id": "string",
    "value": "double",
    "metro": "string",
    "metro_state": "string",
    "region_type": "string",
    "size_rank": "int",
    "state": "string",
    "county": "string",
    "city": "string",
    "ruca1": "int",
    "units_sf": "double",
    "units_mf": "double",
    "yoy": "double",
    "qoq": "double",
    "mom": "double",
    "region": "string",
    "chained_dollar_index": "double",
    "value_inf_adj": "double",
    "avm_sf": "double",
    "avm_mf": "double",
    "avm_tot": "double",
}

# Automated valuation model (AVM) wealth: single-family, multi-family and total.
WEALTH_COLUMNS = ("avm_sf", "avm_mf", "avm_tot")

RECENT_WITH_RENTS = Settings(
    indicators=(HOUSE, CONDO, RENT),
    start=date(2018, 1, 1),
    end=date(2023, 12, 31),
    survey_years=(2019, 2021),
    index_series="DEFLQ",
)


def with_wealth(panel_df: DataFrame, deflator: Deflator) -> DataFrame:
    """Add the wealth columns: each inflation-adjusted value times the applicable housing unit count.

    The multi-family count is nulled on house rows and the single-family count on condo rows, to avoid double
    counting when summing across indicators. Other indicators keep both counts and have zero wealth.
    """
    return (
        deflator.deflate(panel_df)
        .withColumns(
            {
                "units_sf": F.expr(f"if(indicator_id = '{CONDO}', NULL, units_sf)"),
                "units_mf": F.expr(f"if(indicator_id = '{HOUSE}', NULL, units_mf)"),
                "avm_sf": F.expr(
                    f"coalesce(if(indicator_id = '{HOUSE}', value_inf_adj * units_sf, NULL), 0)"
                ),
                "avm_mf": F.expr(
                    f"coalesce(if(indicator_id = '{CONDO}', value_inf_adj * units_mf, NULL), 0)"
                ),
            }
        )
        .withColumn("avm_tot", F.expr("avm_sf + avm_mf"))
    )


def build_fact_rows(
    feeds: Feeds, settings: Settings = DEFAULT_SETTINGS, by_zip: bool = True
) -> DataFrame:
    """Return the fact table's columns plus `source`, which indicates whether a value was observed or imputed.

    With `by_zip`, rows are partitioned by ZIP. Disabling it saves a shuffle and produces smaller files, because
    ZIPs that share a county's imputed values stay together.
    """
    deflator = load_deflator(feeds["price_index"], settings.index_series)
    panel_df = load_panel(feeds, settings).valued_cells(by_zip)
    return with_wealth(panel_df, deflator).selectExpr(*FACT_COLUMNS, "source")


def write_fact(
    feeds: Feeds, target: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute the fact table, overwrite `target` with it, and return the written table."""
    with intermediates():
        return replace_folder(
            build_fact_rows(feeds, settings, by_zip=False).drop("source"), target
        )


def read_fact(spark: SparkSession, folder: str) -> DataFrame:
    """Read a fact table written by `write_fact` or by a refresh."""
    return spark.read.schema(to_ddl(FACT_COLUMNS)).parquet(current_files(spark, folder))


def check_grain(fact: DataFrame) -> None:
    """Raise `DataError` if any (date, indicator, ZIP) has duplicate rows, which would inflate every total."""
    with transient_shuffles(fact.sparkSession):
        duplicate = fact.groupBy(*GRAIN_KEYS).count().filter("count > 1").first()
    if duplicate:
        raise DataError(
            f"the fact table has more than one row for {duplicate.asDict()}"
        )


def build_fact_table(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Run the main job: validate the feeds in `source`, then overwrite the fact table in `target` and return it.

    A schema mismatch or an unreadable price index fails the job before the previous run's table is modified.
    """
    check_tables(spark, source)
    return write_fact(
        read_feeds(spark, source),
        resolve_output_folder(spark, target, "fact"),
        settings,
    )


def build_fact_from_landing(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
    quoted_line_breaks: bool = False,
    allow_empty: tuple[str, ...] = (),
) -> DataFrame:
    """Run the main job on a landing folder, where each feed is in its publisher's raw text format."""
    with intermediates():
        feeds = Landing(spark, source, quoted_line_breaks, allow_empty).stage()
        return write_fact(feeds, resolve_output_folder(spark, target, "fact"), settings)


def custom_fact_run(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    settings: Settings = RECENT_WITH_RENTS,
) -> DataFrame:
    """Run the main job with custom settings and a separate output folder. Defaults to 2018 to 2023 with rents."""
    return build_fact_table(
        spark, source, resolve_output_folder(spark, target, "custom-fact"), settings
    )
