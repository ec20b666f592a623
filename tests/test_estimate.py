"""Tests for the wealth estimation method, using small cases with hand-computed results."""

from dataclasses import replace

import pyarrow.parquet as pq
import pytest

from homestock.errors import DataError, FeedError
from homestock.plans import fact, geography, panel, series, units
from homestock.plans.prices import load_deflator
from homestock.reports.wealth import zip_growth
from homestock.settings import DEFAULT_SETTINGS, Settings
from homestock.sources.feeds import read_feeds
from tests.support import (
    merge_feed_rows,
    day,
    make_df,
    reading,
    survey_rows,
    collect_sorted_tuples,
    write_tables,
    zip_rows,
)

VACANCY_COUNTS = (4, 2, 5, 1, 4)


def test_parses_region_labels(spark):
    expected = {
        ("zip", "11201; NY; Gotham; Kings County; Brooklyn"): (
            "11201",
            "NY",
            "Kings County",
            "Brooklyn",
            "Gotham",
        ),
        ("zip", "59001; MT; Stillwater County; Absarokee"): (
            "59001",
            "MT",
            "Stillwater County",
            "Absarokee",
            None,
        ),
        ("zip", "12345; NY; Albany; Troy County"): (
            "12345",
            "NY",
            "Troy County",
            "Troy County",
            "Albany",
        ),
        ("zip", "70112; LA; Orleans Parish; New Orleans"): (
            "70112",
            "LA",
            None,
            "New Orleans",
            "Orleans Parish",
        ),
        ("zip", "00601"): ("00601", None, None, None, None),
        ("zip", None): (None,) * 5,
        ("metro", "Austin; TX"): (None, "TX", None, None, "Austin"),
        ("metro", "Austin, TX"): (None, None, None, None, "Austin, TX"),
        ("state", "Texas"): (None, "Texas", None, None, None),
        ("county", "Travis County; TX"): (None,) * 5,
    }
    parsed_df = geography.parse_regions(
        make_df(
            spark, "regions", [(str(n), *region) for n, region in enumerate(expected)]
        )
    )
    assert [row[3:] for row in collect_sorted_tuples(parsed_df)] == list(
        expected.values()
    )


def test_metro_join_matches_multistate_metros_but_not_hyphenated_names(spark, tmp_path):
    rows = {
        "zip_crosswalk": [
            ("07101", 3, "1", "NJ", 0.7, 0.7),
            ("07101", 3, "2", "NJ", 0.3, 0.3),
            ("27101", 3, "2", "NC", 1.0, 1.0),
        ],
        "cbsa_delineation": [
            ("1", "New York-Newark, NY-NJ", "Central"),
            ("2", "Winston-Salem, NC", "Central"),
        ],
        "metro_map": [
            ("New York, NY", "NY", 1, "['NY', 'NJ']"),
            ("Winston-Salem, NC", "NC", 80, "['NC']"),
        ],
    }
    geography_df = geography.zip_geography(spark, write_tables(tmp_path, rows))
    zip_metros = [("07101", "New York, NY"), ("27101", None)]
    unmatched_keys = [(None, "New York, NY"), (None, "Winston-Salem, NC")]
    assert (
        collect_sorted_tuples(geography_df, "zip_code", "metro")
        == zip_metros + unmatched_keys
    )


def test_own_use_units(spark, tmp_path):
    rows = merge_feed_rows(
        survey_rows("1", 2021, vacant=VACANCY_COUNTS),
        survey_rows("2", 2021, own_sf="N/A", vacant=VACANCY_COUNTS),
        survey_rows("3", 2021, 0, 0, 0, 0, vacant=VACANCY_COUNTS),
    )
    source = write_tables(tmp_path, rows)
    assert collect_sorted_tuples(
        units.own_use_units(spark, source),
        "zip_code",
        *units.SHARE_COLUMNS,
        "vacant_own",
        *units.UNIT_COLUMNS,
    ) == [
        ("1", 0.6, 0.75, 12, 59, 13),
        ("2", 0.2, 0.5, 8, None, 14),
        ("3", None, None, None, None, None),
    ]
    repaired_df = units.repair_tenure_shares(spark, source).filter("repaired")
    assert collect_sorted_tuples(
        repaired_df, *units.SHARE_COLUMNS, *units.UNIT_COLUMNS
    ) == [pytest.approx((0.4, 0.625, 6.25, 3.75))]


def test_latest_per_month_orders_by_date_unless_overridden(spark):
    rows = [
        reading("r", "2020-01-25", 2.0, loaded="2020-02-01"),
        reading("r", "2020-01-04", 1.0, loaded="2020-03-01"),
    ]
    readings_df = make_df(spark, "observations", rows)
    assert collect_sorted_tuples(series.get_latest_per_month(readings_df), "date") == [
        (day("2020-01-25"),)
    ]
    assert collect_sorted_tuples(
        series.get_latest_per_month(readings_df, ["loaded_at", "date", "value"]), "date"
    ) == [(day("2020-01-04"),)]


def test_imputes_county_mean_with_state_fallback(spark, tmp_path):
    zips = {
        "00001": ("NY", "Kings", 100.0),
        "00002": ("NY", "Kings", 300.0),
        "00003": ("NY", "Erie", 800.0),
        "00004": ("NY", None, 1200.0),
        "00005": ("NY", "Kings", None),
        "00006": ("NY", "Bronx", None),
        "00007": ("NY", None, None),
        "00008": (None, None, 50.0),
        "00009": (None, None, None),
        "00010": ("VT", "Kings", None),
    }
    readings = [
        reading(f"r{code}", "2020-01-31", value) for code, (_, _, value) in zips.items()
    ]
    rows = merge_feed_rows(
        {"observations": readings},
        *(zip_rows(code, *attrs[:2]) for code, attrs in zips.items()),
    )
    assert collect_sorted_tuples(
        panel.impute_panel(spark, write_tables(tmp_path, rows)),
        "zip_code",
        "value",
        "source",
    ) == [
        ("00001", 100, "observed"),
        ("00002", 300, "observed"),
        ("00003", 800, "observed"),
        ("00004", 1200, "observed"),
        ("00005", 200, "county"),
        ("00006", 600, "state"),
        ("00007", 600, "state"),
        ("00008", 50, "observed"),
    ]


@pytest.fixture
def one_zip():
    readings = [
        reading("r00001", "2020-01-31", 250_000.0),
        reading("r00001", "2020-01-31", 125_000.0, "ZCON"),
    ]
    price_index = [
        ("PCEPI", "2020-01-01", "100"),
        ("PCEPI", "2020-02-01", " 125 "),
        ("OTHER", "never", "."),
    ]
    return merge_feed_rows(
        zip_rows("00001", surveyed=False),
        survey_rows("00001", 2021, vacant=VACANCY_COUNTS),
        {"observations": readings, "price_index": price_index},
    )


def test_fact_table_computes_real_wealth_and_is_preserved_on_invalid_index(
    spark, tmp_path, one_zip
):
    target = str(tmp_path / "fact")
    fact_df = fact.build_fact_table(
        spark, write_tables(tmp_path / "good", one_zip), target
    )
    assert fact_df.dtypes == list(fact.FACT_COLUMNS.items())
    assert all(name.endswith(".gz.parquet") for name in fact_df.inputFiles())

    invalid_feeds = merge_feed_rows(
        one_zip, {"price_index": [("PCEPI", "1990-01-01", ".")]}
    )
    with pytest.raises(FeedError, match="price_index.*1990-01-01"):
        fact.build_fact_table(
            spark, write_tables(tmp_path / "bad", invalid_feeds), target
        )
    assert collect_sorted_tuples(
        fact.read_fact(spark, target),
        "indicator_id",
        "region",
        *units.UNIT_COLUMNS,
        *fact.WEALTH_COLUMNS,
    ) == [
        ("ZCON", "Middle Atlantic", None, 13, 0, 1_300_000, 1_300_000),
        ("ZSFH", "Middle Atlantic", 59, None, 11_800_000, 0, 11_800_000),
    ]


def test_unbounded_date_range_includes_all_readings(spark, tmp_path, one_zip):
    rows = merge_feed_rows(
        one_zip, {"observations": [reading("r00001", "1970-01-31", 1.0)]}
    )
    feeds = read_feeds(spark, write_tables(tmp_path, rows))
    assert (
        panel.select_monthly_readings(feeds["observations"], DEFAULT_SETTINGS).count()
        == 2
    )
    assert (
        panel.select_monthly_readings(
            feeds["observations"], replace(DEFAULT_SETTINGS, start=None, end=None)
        ).count()
        == 3
    )


@pytest.mark.parametrize(
    ("repair", "zips"), [(False, ["00001"]), (True, ["00001", "00002"])]
)
def test_fully_vacant_zip_is_included_only_when_shares_are_repaired(
    spark, tmp_path, one_zip, repair, zips
):
    vacant_zip = merge_feed_rows(
        zip_rows("00002", surveyed=False),
        survey_rows("00002", 2021, 0, 0, 0, 0, VACANCY_COUNTS),
    )
    rows = merge_feed_rows(
        one_zip, vacant_zip, {"observations": [reading("r00002", "2020-01-31", 1.0)]}
    )
    feeds = read_feeds(spark, write_tables(tmp_path, rows))
    assert (
        sorted(
            {
                row.zip_code
                for row in panel.build_sparse_panel(
                    feeds, Settings(repair_shares=repair)
                ).collect()
            }
        )
        == zips
    )


def test_renamed_column_fails_schema_validation(spark, tmp_path, one_zip):
    source = write_tables(tmp_path, one_zip)
    pq.write_table(
        pq.read_table(f"{source}/ruca.parquet").rename_columns({"ruca1": "code"}),
        f"{source}/ruca.parquet",
    )
    with pytest.raises(FeedError, match="'ruca'.*ruca1 should be int but is absent"):
        fact.build_fact_table(spark, source)


def test_empty_feeds_produce_empty_fact_table(spark, tmp_path):
    assert fact.build_fact_table(spark, write_tables(tmp_path, {})).isEmpty()


def test_missing_price_index_produces_null_real_values(spark):
    deflator = load_deflator(
        make_df(spark, "price_index", [("OTHER", "2020-01-01", "100")])
    )
    deflated_df = deflator.deflate(
        make_df(spark, "date date, value double", [(day("1970-01-01"), 1.0)])
    )
    assert collect_sorted_tuples(
        deflated_df, "value", "chained_dollar_index", "value_inf_adj"
    ) == [(1, None, None)]


@pytest.mark.parametrize(
    ("numerator", "rates"), [(None, (0.1, -0.6, -0.25)), ("avm_sf", (0.1, 0.1, -0.45))]
)
def test_wealth_growth(spark, numerator, rates):
    rows = [
        ("1", day("2020-01-31"), 100.0, 100.0, 200.0),
        ("1", day("2020-02-29"), 110.0, 40.0, 150.0),
    ]
    totals_df = make_df(
        spark,
        "zip_code string, date date, avm_sf double, avm_mf double, avm_tot double",
        rows,
    )
    assert collect_sorted_tuples(
        zip_growth(totals_df, numerator), "mom_sf", "mom_mf", "mom_tot"
    ) == [pytest.approx(rates), (None,) * 3]


def test_check_grain_rejects_duplicate_keys(spark):
    df = make_df(
        spark,
        "date date, indicator_id string, zip_code string",
        [(day("2020-01-31"), "ZSFH", "00001")] * 2,
    )
    with pytest.raises(DataError, match="00001"):
        fact.check_grain(df)


@pytest.mark.parametrize(
    "changes",
    [{"indicators": ()}, {"survey_years": (2021, 2021)}, {"end": day("1970-01-01")}],
)
def test_rejects_invalid_settings(changes):
    with pytest.raises(ValueError):
        Settings(**changes)
