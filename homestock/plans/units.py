"""Estimate own-use housing units (homes kept for their owner's use) from the ACS household survey.

The survey counts occupied homes by tenure and structure type, and vacant homes by reason. Vacant homes
that are for sale or recently sold count as own-use; seasonal and other vacant homes are weighted by
the owner-occupied share of the geography's occupied homes.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from homestock.functions.dates import month_number
from homestock.functions.labels import extract_zcta_zip
from homestock.functions.numbers import null_to_zero, weighted_mean
from homestock.functions.text import to_number
from homestock.operators.skew import join_summary
from homestock.operators.winners import min_row_per_key
from homestock.settings import Settings
from homestock.sources.feeds import Feeds, read_feeds
from homestock.sources.schemas import TENURE_COLUMNS, VACANCY_COLUMNS

PLACE_YEAR_KEYS = ["geo_name", "survey_year"]
OCCUPIED_COLUMNS = ("own_sf", "own_mf", "rent_sf", "rent_mf")
SHARE_COLUMNS = ("owner_share", "sf_share")
UNIT_COLUMNS = ("units_sf", "units_mf")

# Inclusive range of survey lines summed into each count. Single-family is detached or attached and
# multi-family is two or more units; mobile homes, boats and vans are excluded from both.
TENURE_LINES = {
    "occupied_total": (1, 1),
    "own_sf": (3, 4),
    "own_mf": (5, 10),
    "rent_sf": (14, 15),
    "rent_mf": (16, 21),
}
VACANCY_LINES = {"vacant_sale": (4, 5), "vacant_other": (6, 8)}


def with_cells(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Parse a survey table's string columns into the numeric array `cells`, with null for unparseable values."""
    raw_cells = F.expr(f"array({', '.join(f'trim({name})' for name in columns)})")
    return df.withColumn("cells", F.transform(raw_cells, to_number))


def line_sum_sql(first: int, last: int) -> str:
    """Return SQL summing an inclusive, 1-based range of survey lines in `cells`; the sum is null if any line is."""
    return " + ".join(f"cells[{line - 1}]" for line in range(first, last + 1))


def survey_counts(feeds: Feeds) -> DataFrame:
    """Return owned, rented and vacant home counts for each geography and year in either survey table."""

    def parse_counts(
        feed: str, columns: Sequence[str], line_ranges: dict[str, tuple[int, int]]
    ) -> DataFrame:
        sum_exprs = [
            f"{line_sum_sql(*line_range)} AS {name}"
            for name, line_range in line_ranges.items()
        ]
        place_sql = f"struct(geo_level, geo_code) AS {feed}_place"
        return with_cells(feeds[feed], columns).selectExpr(
            *PLACE_YEAR_KEYS, place_sql, *sum_exprs
        )

    tenure = parse_counts("acs_tenure", TENURE_COLUMNS, TENURE_LINES)
    vacancy = parse_counts("acs_vacancy", VACANCY_COLUMNS, VACANCY_LINES)
    count_columns = [*TENURE_LINES, *VACANCY_LINES]
    # A single aggregation both deduplicates rows and combines the two tables as a full outer join would.
    return (
        tenure.unionByName(vacancy, allowMissingColumns=True)
        .groupBy(*PLACE_YEAR_KEYS)
        .agg(
            F.expr("coalesce(max(acs_tenure_place), max(acs_vacancy_place)) AS place"),
            *(F.expr(f"max({name}) AS {name}") for name in count_columns),
        )
        .selectExpr(
            *PLACE_YEAR_KEYS,
            "place.*",
            "make_date(survey_year, 12, 31) AS vintage",
            *count_columns,
        )
    )


def with_shares(counts: DataFrame) -> DataFrame:
    """Add the owner-occupied and single-family shares of occupied homes; both are null if there are none.

    Unparseable counts are treated as 0 here, so they do not also null out the other property type's estimate.
    """

    def share_sql(*columns: str) -> str:
        numerator, denominator = (
            " + ".join(f"coalesce({name}, 0)" for name in names)
            for names in (columns, OCCUPIED_COLUMNS)
        )
        return f"try_divide({numerator}, {denominator})"

    owner_share_sql = share_sql("own_sf", "own_mf")
    sf_share_sql = share_sql("own_sf", "rent_sf")
    return counts.selectExpr(
        "*", f"{owner_share_sql} AS owner_share", f"{sf_share_sql} AS sf_share"
    )


def with_imputed_shares(shares: DataFrame) -> DataFrame:
    """Impute null shares with the mean for their geo level and year, weighted by occupied homes; add `repaired`."""
    group_keys = ["geo_level", "survey_year"]
    mean_shares = (
        shares.filter("occupied_total > 0")
        .groupBy(*group_keys)
        .agg(
            *(
                weighted_mean(F.col(share), F.col("occupied_total")).alias(
                    f"mean_{share}"
                )
                for share in SHARE_COLUMNS
            )
        )
    )
    return (
        join_summary(shares, mean_shares, group_keys, "left")
        .withColumn(
            "repaired", F.expr("owner_share IS NULL AND mean_owner_share IS NOT NULL")
        )
        .withColumns(
            {share: F.coalesce(share, f"mean_{share}") for share in SHARE_COLUMNS}
        )
        .drop(*(f"mean_{share}" for share in SHARE_COLUMNS))
    )


def with_units(shares: DataFrame) -> DataFrame:
    """Add the vacant own-use count, the resulting units per property type, and `zip_code` for ZIP-level rows."""
    return shares.selectExpr(
        "*",
        "vacant_sale + vacant_other * owner_share AS vacant_own",
        "own_sf + vacant_own * sf_share AS units_sf",
        "own_mf + vacant_own * (1 - sf_share) AS units_mf",
    ).withColumn(
        "zip_code", F.when(F.expr("geo_level = 'zip'"), extract_zcta_zip("geo_name"))
    )


def compute_survey_units(
    feeds: Feeds, years: Sequence[int] | None = None, repair_shares: bool = False
) -> DataFrame:
    """Compute counts, shares and own-use units per geography for the given survey years (all by default)."""
    if years is not None:
        year_filter = F.col("survey_year").isin(*years)
        feeds = feeds.replacing(
            **{
                name: feeds[name].filter(year_filter)
                for name in ("acs_tenure", "acs_vacancy")
            }
        )
    shares = with_shares(survey_counts(feeds))
    return with_units(with_imputed_shares(shares) if repair_shares else shares)


def collect_zip_surveys(feeds: Feeds, settings: Settings) -> DataFrame:
    """Collect each ZIP's vintages and units into a date-ordered `surveys` array, at most one per configured year."""
    entry_sql = "struct(geo_name, struct(vintage, units_sf, units_mf) AS survey)"
    per_year = [
        f"min(if(survey_year = {year:d}, {entry_sql}, NULL)).survey"
        for year in sorted(settings.survey_years)
    ]
    return (
        compute_survey_units(feeds, settings.survey_years, settings.repair_shares)
        .filter("zip_code IS NOT NULL")
        .groupBy("zip_code")
        .agg(F.expr(f"array_compact(array({', '.join(per_year)})) AS surveys"))
    )


def interpolate_monthly(units: DataFrame) -> DataFrame:
    """Linearly interpolate each ZIP's units at every month end from its first survey to its last."""
    surveys = min_row_per_key(
        units.dropna(subset=["zip_code", *UNIT_COLUMNS]),
        ["zip_code", "vintage"],
        ["geo_name", *UNIT_COLUMNS],
    )
    next_survey = F.lead(F.struct("vintage", *UNIT_COLUMNS)).over(
        Window.partitionBy("zip_code").orderBy("vintage")
    )
    months_between = null_to_zero(
        month_number("next.vintage") - month_number("vintage") - 1
    )
    monthly = (
        surveys.withColumn("next", next_survey)
        .withColumn("step", F.explode(F.sequence(F.lit(0), months_between)))
        .withColumn("date", F.last_day(F.add_months("vintage", "step")))
        .withColumn(
            "progress",
            F.try_divide(
                F.datediff("date", "vintage"), F.datediff("next.vintage", "vintage")
            ),
        )
    )
    return monthly.selectExpr(
        "zip_code",
        "date",
        "step = 0 AS surveyed",
        *(
            f"if(step = 0, {name}, {name} + (next.{name} - {name}) * progress) AS {name}"
            for name in UNIT_COLUMNS
        ),
    )


def acs_counts(spark: SparkSession, source: str) -> DataFrame:
    """Combine the vacancy and tenure surveys into numeric counts per geography and year."""
    return survey_counts(read_feeds(spark, source))


def own_use_units(spark: SparkSession, source: str) -> DataFrame:
    """Return single- and multi-family own-use units per geography and year."""
    return compute_survey_units(read_feeds(spark, source)).select(
        *PLACE_YEAR_KEYS,
        "geo_level",
        "geo_code",
        "zip_code",
        "vintage",
        *SHARE_COLUMNS,
        "vacant_own",
        *UNIT_COLUMNS,
    )


def repair_tenure_shares(spark: SparkSession, source: str) -> DataFrame:
    """Return own-use units, imputing the survey's mean shares for geographies with no occupied homes."""
    units = compute_survey_units(read_feeds(spark, source), repair_shares=True)
    return units.select(
        *PLACE_YEAR_KEYS, "geo_level", "repaired", *SHARE_COLUMNS, *UNIT_COLUMNS
    )


def units_by_type_share(spark: SparkSession, source: str) -> DataFrame:
    """Compare unit estimates that use an owner share per property type with those that use the pooled share."""
    by_type = compute_survey_units(read_feeds(spark, source)).selectExpr(
        *PLACE_YEAR_KEYS,
        *VACANCY_LINES,
        """stack(2, 'sf', own_sf, rent_sf, sf_share, units_sf, 'mf', own_mf, rent_mf, 1 - sf_share, units_mf)
           AS (property_type, own, rent, type_share, pooled_units)""",
    )
    return by_type.selectExpr(
        *PLACE_YEAR_KEYS,
        "property_type",
        "try_divide(own, own + rent) AS type_owner_share",
        "own + type_share * (vacant_sale + vacant_other * type_owner_share) AS typed_units",
        "pooled_units",
        "try_divide(typed_units, pooled_units) AS ratio",
    )


def interpolate_units(spark: SparkSession, source: str) -> DataFrame:
    """Return monthly own-use units per ZIP, interpolated to avoid step changes between survey vintages."""
    return interpolate_monthly(compute_survey_units(read_feeds(spark, source)))
