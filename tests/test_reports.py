"""Tests for reports and data quality checks on a small dataset with hand-calculated expected values.

    ZIP    location   houses   Dec 2020     Jan 2021     Dec 2021      price index
    00001  Kings, NY      10   100          110          300           100, 100, 200
    00002  Kings, NY      30   200          (110)        400
    00003  Erie, NY       20   (150)        (110)        100
    00004  Essex, VT      40   50           40           60

Values in parentheses are imputed. ZIP 00005 has 15 homes in Vermont and no observations; ZIP 00006 has 45 homes and
is missing from the crosswalk.
"""

import math

import pytest

from homestock.cli import discover_jobs
from homestock.models.indexes import fit_market_regressions
from homestock.plans.fact import build_fact_table
from homestock.quality.feed import flag_spikes
from homestock.reports import distribution, wealth
from tests.support import (
    assert_same_rows,
    merge_feed_rows,
    day,
    make_df,
    parse_timestamp,
    reading,
    survey_rows,
    collect_sorted_tuples,
    write_tables,
    zip_rows,
)

DATES = ("2020-12-31", "2021-01-31", "2021-12-31")
FIRST, SECOND, LAST = map(day, DATES)
LAST_DATE_FILTER = f"date = '{LAST}'"
JOBS = discover_jobs()


def house_survey_rows(zip_code, house_count, year=2021):
    return survey_rows(zip_code, year, own_sf=house_count, own_mf=0)


def area_survey_rows(name, level, code, house_count):
    return {
        feed: [(name, level, code, *rows[0][3:])]
        for feed, rows in house_survey_rows("", house_count).items()
    }


def series(region_id, *values, **options):
    return [
        reading(region_id, date, value, **options)
        for date, value in zip(DATES, values, strict=True)
        if value
    ]


@pytest.fixture(scope="module")
def country(tmp_path_factory):
    zip_specs = [
        ("NY", "Kings", 10),
        ("NY", "Kings", 30),
        ("NY", "Erie", 20),
        ("VT", "Essex", 40),
        ("VT", "Essex", 15),
    ]
    zip_feeds = [
        merge_feed_rows(
            zip_rows(f"0000{n}", state, f"{county} County", surveyed=False),
            house_survey_rows(f"0000{n}", count),
        )
        for n, (state, county, count) in enumerate(zip_specs, 1)
    ]
    rows = {
        "observations": [
            *series("r00001", 100.0, 110.0, 300.0, loaded="2022-01-15"),
            *series("r00002", 200.0, None, 400.0),
            *series("r00003", None, None, 100.0),
            *series("r00004", 50.0, 40.0, 60.0),
            *series("r00004", 45.0, None, None, loaded="2021-01-15"),
            *series("r00004", 45.0, None, None, loaded="2021-02-15") * 2,
            *series("r00001", 0.5, None, 1.0, indicator="RENT"),
            *series("kings", 140.0, None, None),
            *series("vermont", None, None, 80.0),
        ],
        "regions": [
            ("kings", "county", "Kings County; NY"),
            ("vermont", "state", "Vermont"),
            ("lost", "zip", "00009"),
        ],
        "zip_crosswalk": [
            ("00001", 1, "T1", "NY", 0.25, 0.25),
            ("00001", 1, "T2", "NY", 0.75, 0.75),
            ("00002", 1, "T2", "NY", 0.5, 0.5),
        ],
        "ruca": [
            ("00001", "NY", 1, 1.0),
            ("00002", "NY", 10, 10.0),
            ("00004", "VT", 5, 5.0),
            ("00006", "VT", 9, 9.0),
        ],
        "price_index": [("PCEPI", "2021-01-01", "100"), ("PCEPI", "2022-01-01", "200")],
    }
    area_feeds = area_survey_rows(
        "Kings County, NY", "county", "NYKings County", 50
    ), area_survey_rows("Vermont", "state", "50", 90)
    return write_tables(
        tmp_path_factory.mktemp("country"),
        merge_feed_rows(rows, *zip_feeds, house_survey_rows("00006", 45), *area_feeds),
    )


@pytest.fixture(scope="module")
def fact(spark, country):
    return build_fact_table(spark, country)


@pytest.fixture
def run(spark, country):
    return lambda job_name, **options: JOBS[job_name](spark, country, **options)


def close(*rows):
    return [
        tuple(
            pytest.approx(value) if isinstance(value, int | float) else value
            for value in row
        )
        for row in rows
    ]


def test_each_rollup_level_sums_to_national_total(fact):
    rollup_df = wealth.roll_up(fact).filter(LAST_DATE_FILTER)
    county_totals = collect_sorted_tuples(
        rollup_df.filter("level = 'county'"), "county", "avm_tot"
    )
    assert county_totals == [
        ("Erie County", 1000),
        ("Essex County", 1200),
        ("Kings County", 7500),
    ]
    totals_df = rollup_df.groupBy("level").sum("zip_count", "avm_tot")
    assert collect_sorted_tuples(totals_df) == [
        (level, 4, 9700) for level in sorted(wealth.ROLLUP_LEVELS)
    ]


def test_top_zip_shares_are_relative_to_state_total(fact):
    top_zips_df = wealth.wealthiest_zips(fact, 2).filter(LAST_DATE_FILTER).drop("date")
    assert collect_sorted_tuples(top_zips_df) == close(
        ("NY", 1, "00002", 6000, 60 / 85),
        ("NY", 2, "00001", 1500, 15 / 85),
        ("VT", 1, "00004", 1200, 1),
    )


def test_rank_metros_reports_yearly_rank_change(fact):
    metro_fact_df = fact.selectExpr(
        "* EXCEPT (metro)", "decode(zip_code, '00001', 'A', '00003', 'B') AS metro"
    )
    assert collect_sorted_tuples(wealth.rank_metros(metro_fact_df)) == [
        (2020, "A", 1000, 10, 100, 2, None),
        (2020, "B", 3000, 20, 150, 1, None),
        (2021, "A", 1500, 10, 150, 1, 1),
        (2021, "B", 1000, 20, 50, 2, -1),
    ]


def test_latest_by_zip_returns_most_recent_date(fact):
    expected = [
        (f"0000{n}, United States", LAST, total, None)
        for n, total in enumerate((1500, 6000, 1000, 1200), 1)
    ]
    assert (
        collect_sorted_tuples(
            wealth.latest_by_zip(fact), "geo_label", "date", "avm_tot", "yoy"
        )
        == expected
    )


def test_wealth_by_rurality(fact):
    assert collect_sorted_tuples(
        wealth.wealth_by_rurality(fact).filter(LAST_DATE_FILTER).drop("date")
    ) == close(
        ("Middle Atlantic", 1500, 0, 0, 6000, 1000, 8500, 60 / 85),
        ("New England", 0, 1200, 0, 0, 0, 1200, 0),
    )


def test_growth_effects_sum_to_total_change(fact):
    effects_df = wealth.decompose_growth(fact).drop("date", "indicator_id")
    assert collect_sorted_tuples(effects_df) == close(
        ("NY", 3, 7000, -8500, 0, 8500 - 10_000), ("VT", 1, 400, -1200, 0, 1200 - 2000)
    )


def test_concentration(fact):
    zip_totals = (1500, 6000, 1000, 1200)
    gini = sum(abs(x - y) for x in zip_totals for y in zip_totals) / (2 * 4 * 9700)
    assert collect_sorted_tuples(
        distribution.concentration(fact).filter(LAST_DATE_FILTER)
    ) == close((LAST, 4, 9700, gini, 60 / 97, 60 / 97))


def test_wealth_as_known(run):
    point_in_time_df = run("wealth_as_known").filter(f"date = '{FIRST}'").drop("date")
    assert collect_sorted_tuples(point_in_time_df) == close(
        ("NY", 1, 3, 1000, 10_000, 10), ("VT", 1, 1, 1800, 2000, 10 / 9)
    )


def test_tract_allocation_preserves_total_wealth(run):
    assert collect_sorted_tuples(
        run("tract_wealth").filter(LAST_DATE_FILTER), "tract", "avm_tot"
    ) == [("T1", 375), ("T2", 7125), (None, 2200)]


def test_apportioned_units_are_compared_with_county_survey(run):
    assert collect_sorted_tuples(run("apportion_units_to_counties").dropna()) == [
        ("NYKings County", 2021, 2, 40, 50, 0.8)
    ]


def test_county_and_state_estimates(run):
    assert collect_sorted_tuples(run("county_level_wealth"), "geo_name", "wealth") == [
        ("Kings County, NY", 140 * 50)
    ]
    assert collect_sorted_tuples(run("state_level_wealth"), "geo_name", "wealth") == [
        ("Vermont", 80 / 2 * 90)
    ]


def test_drawdowns_are_inflation_adjusted(run):
    drawdowns_df = (
        run("drawdowns")
        .filter("region_id IN ('r00001', 'r00004')")
        .drop("indicator_id")
    )
    assert collect_sorted_tuples(drawdowns_df) == close(
        ("r00001", 0, None, None, None), ("r00004", 0.4, FIRST, LAST, None)
    )


def test_price_to_rent(run):
    assert collect_sorted_tuples(run("price_to_rent"), "ratio", "norm") == close(
        (100 / 6, None), (25, None)
    )


def test_chained_index_uses_only_matched_zips(run):
    index_rows = [
        row[2:]
        for row in collect_sorted_tuples(
            run("chained_state_index"), "state", "month", "matched", "chained_index"
        )
    ]
    assert index_rows == close((0, 100), (1, 110), (0, 110), (0, 100), (1, 80), (0, 80))


def test_calendar_growth_is_null_when_prior_period_is_missing(run):
    growth_df = run("calendar_growth").filter("region_id = 'r00004'")
    assert collect_sorted_tuples(growth_df, "value", "mom", "yoy") == close(
        (40, -0.2, None), (50, None, None), (60, None, 0.2)
    )


def test_row_funnel_counts_reconcile_with_grid_size(run):
    stage_counts = dict(
        collect_sorted_tuples(
            run("row_funnel").filter("indicator_id = 'ZSFH'"), "stage", "row_count"
        )
    )
    cell_counts = {"observed": 9, "county": 1, "state": 2, "no_state": 0, "no_donor": 0}
    assert (
        stage_counts
        == {
            "raw": 14,
            "in_range": 14,
            "monthly": 11,
            "located": 9,
            "with_units": 9,
            "grid": 12,
        }
        | cell_counts
    )


def test_missing_cell_runs_and_imputed_wealth_share(run):
    assert [row[1:] for row in collect_sorted_tuples(run("missing_cell_runs"))] == [
        ("00002", SECOND, SECOND, 1, "inner"),
        ("00003", FIRST, SECOND, 2, "leading"),
    ]
    imputed_shares = collect_sorted_tuples(
        run("imputed_share").filter("state = 'NY'"), "date", "filled_share"
    )
    assert imputed_shares == close((FIRST, 0.3), (SECOND, 5 / 6), (LAST, 0))


def test_imputation_backtest_uses_leave_one_out(run):
    backtest_df = run("imputation_backtest").filter("state = 'NY' AND year = 2020")
    assert collect_sorted_tuples(
        backtest_df, "tier", "tested", "mean_ratio", "median_error"
    ) == [("county", 2, 1.25, 0.75)]


def test_zip_mean_is_compared_with_published_county_value(run):
    assert collect_sorted_tuples(
        run("rollup_vs_published"), "zip_count", "zip_mean", "published", "ratio"
    ) == [(2, 175, 140, 1.25)]


@pytest.mark.parametrize(
    "rows_per_task", [1000, 4], ids=["within tasks", "across tasks"]
)
def test_revision_history(run, rows_per_task):
    versions_df = run("revision_history", rows_per_task=rows_per_task).filter(
        f"region_id = 'r00004' AND date = '{FIRST}'"
    )
    restated_at = parse_timestamp("2025-01-15")
    expected = [
        (1, 45, parse_timestamp("2021-01-15"), restated_at, 2),
        (2, 50, restated_at, None, 1),
    ]
    assert [row[3:] for row in collect_sorted_tuples(versions_df)] == expected


def test_splitting_skewed_regions_preserves_revision_history(spark, source):
    assert_same_rows(
        *(
            JOBS["revision_history"](spark, source, rows_per_task)
            for rows_per_task in (200, 10**9)
        )
    )


def test_feed_checks(run):
    profile_df = run("observation_profile")
    assert collect_sorted_tuples(
        profile_df, "row_count", "repeated_rows", "region_count"
    ) == [(2, 0, 1), (14, 1, 6)]
    assert collect_sorted_tuples(run("heavy_regions", percent=35)) == [
        ("r00004", 6, 16)
    ]
    assert collect_sorted_tuples(run("stale_series"), "region_id", "days_behind") == [
        ("kings", 365)
    ]


def test_geography_checks(run):
    assert collect_sorted_tuples(run("geography_audit"), "issue", "zip_code") == [
        ("not_in_crosswalk", "00009")
    ]
    assert collect_sorted_tuples(run("crosswalk_ratio_check")) == [
        ("00002", 1, 1, 0, 0.5)
    ]


def test_uncovered_homes_are_attributed_to_their_state(run):
    assert collect_sorted_tuples(run("uncovered_homes")) == [
        ("NY", "covered", 3, 60, 1),
        ("VT", "covered", 1, 40, 0.4),
        ("VT", "no_readings", 1, 15, 0.15),
        ("VT", "not_in_crosswalk", 1, 45, 0.45),
    ]


def test_survey_consistency_unit_shares_and_interpolation(spark, tmp_path):
    survey_2021 = survey_rows(
        "00001",
        2021,
        own_sf=40,
        own_mf=20,
        rent_sf=10,
        rent_mf=30,
        vacant=(4, 0, 10, 0, 0),
    )
    source = write_tables(
        tmp_path, merge_feed_rows(survey_2021, house_survey_rows("00001", 410, 2020))
    )
    mismatches_df = JOBS["acs_consistency_check"](spark, source).drop("geo_name")
    assert collect_sorted_tuples(mismatches_df) == [
        (2020, "owned", "mismatch", 60, 410),
        (2021, "vacant", "mismatch", 0, 14),
    ]
    by_type_df = JOBS["units_by_type_share"](spark, source).filter("survey_year = 2021")
    assert collect_sorted_tuples(
        by_type_df, "property_type", "typed_units", "pooled_units"
    ) == close(("mf", 24, 25), ("sf", 46, 45))
    monthly_units = collect_sorted_tuples(
        JOBS["interpolate_units"](spark, source), "date", "units_sf"
    )
    assert len(monthly_units) == 13 and monthly_units == close(
        *((date, 410 - (date - FIRST).days) for date, _ in monthly_units)
    )


def test_flag_spikes_detects_tenfold_and_nonpositive_values(spark):
    values = enumerate([10.0, 12.0, 110.0, 11.0, 0.0], 1)
    rows = [
        ("ZSFH", "r", day(f"2020-0{month}-01"), day(f"2020-0{month}-20"), value)
        for month, value in values
    ]
    monthly_df = make_df(
        spark,
        "indicator_id string, region_id string, month date, date date, value double",
        rows,
    )
    assert collect_sorted_tuples(
        flag_spikes(monthly_df), "value", "typical", "flag"
    ) == [(0, 12, "nonpositive"), (110, 11, "high")]


def test_market_beta(spark):
    rows = [
        (
            "ZSFH",
            region_id,
            day(f"{2020 + n // 12}-{n % 12 + 1:02d}-01"),
            math.exp(amplitude * (n % 2) + drift * n),
        )
        for region_id, amplitude, drift in (
            ("calm", 0.01, 0.002),
            ("wild", 0.03, -0.002),
        )
        for n in range(25)
    ]
    regressions_df = fit_market_regressions(
        make_df(
            spark,
            "indicator_id string, region_id string, month date, value double",
            rows,
        )
    )
    assert collect_sorted_tuples(regressions_df, "region_id", "alpha", "beta") == close(
        ("calm", 0.002, 0.5), ("wild", -0.002, 1.5)
    )
