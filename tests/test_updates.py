"""Tests for merging deliveries into stored tables and applying them to the feeds to preview their impact."""

import json
from dataclasses import replace

import pytest
from homestock.plans.fact import build_fact_table
from homestock.plans.merges import merge_crosswalk_release, merge_observation_delivery
from homestock.reports.revisions import delivery_impact, new_survey_units
from homestock.sources.schemas import TENURE_COLUMNS, VACANCY_COLUMNS
from homestock.storage.versioned import VersionedTable
from tests.support import (
    merge_feed_rows,
    day,
    make_delivery_row,
    parse_timestamp,
    reading,
    survey_rows,
    collect_sorted_tuples,
    write_tables,
    zip_rows,
)


def make_observation_file(file_id, *lines, at="2025-05-15"):
    return make_delivery_row(
        file_id,
        "observations",
        "\n".join(["indicator_id,region_id,date,value", *lines]),
        at=at,
    )


def make_crosswalk_file(file_id, at, *mappings, kind=2):
    results = [
        dict(zip(("zip", "geoid", "tot_ratio", "state"), mapping, strict=False))
        for mapping in mappings
    ]
    return make_delivery_row(
        file_id,
        "crosswalk",
        json.dumps({"data": {"results": results}}),
        f"type={kind}/",
        at,
    )


def test_observation_merge_is_idempotent(spark, tmp_path):
    existing_rows = [
        reading("a", "2020-01-31", 1.0),
        reading("b", "2020-02-29", 1.0),
        reading("c", "2020-02-29", 1.0),
    ]
    files = [
        make_observation_file(
            1, "ZSFH,b,2020-02-29,5", "ZSFH,b,2020-02-29,", "ZSFH,d,2020-03-31,4"
        ),
        make_observation_file(2, "ZSFH,c,2020-02-29,9", at="2020-01-01"),
    ]
    source = write_tables(
        tmp_path, {"observations": existing_rows, "feed_files": files}
    )
    target = f"{tmp_path}/current"
    first_merge_df = merge_observation_delivery(spark, source, target)
    expected = [
        ("a", 1, "kept"),
        ("b", None, "updated"),
        ("c", 1, "kept"),
        ("d", 4, "inserted"),
    ]
    assert (
        collect_sorted_tuples(first_merge_df, "region_id", "value", "action")
        == expected
    )
    assert VersionedTable(spark, target, "month").changed_since(1) == {
        "2020-02-01",
        "2020-03-01",
    }
    second_merge_df = merge_observation_delivery(spark, source, target)
    assert collect_sorted_tuples(second_merge_df) == [
        (*row[:-1], "kept") for row in collect_sorted_tuples(first_merge_df)
    ]


def test_crosswalk_merge_adds_versions_and_ignores_stale_releases(spark, tmp_path):
    def merge_release(release_name, *files):
        rows = {
            "zip_crosswalk": [
                ("1", 2, "A", "NY", 1.0, 1.0),
                ("2", 2, "A", "NY", 1.0, 1.0),
            ],
            "feed_files": files,
        }
        history_df = merge_crosswalk_release(
            spark, write_tables(tmp_path / release_name, rows), f"{tmp_path}/history"
        )
        return collect_sorted_tuples(
            history_df, "zip", "version", "geoid", "valid_from", "valid_to"
        )

    may_release = make_crosswalk_file(
        1, "2025-05-01", ("1", "B", 0.6), ("1", "A", 0.4), ("3", "C", None)
    )
    merge_release("may", may_release)
    may_ts = parse_timestamp("2025-05-01")
    june_ts = parse_timestamp("2025-06-01")
    expected = [
        ("1", 1, "A", None, may_ts),
        ("1", 2, "B", may_ts, june_ts),
        ("1", 3, "A", june_ts, None),
        ("2", 1, "A", None, None),
        ("3", 1, "C", may_ts, None),
    ]
    assert (
        merge_release("june", make_crosswalk_file(2, "2025-06-01", ("1", "A", 1.0)))
        == expected
    )
    assert merge_release("may-again", may_release) == expected


MONTHS = [
    f"{year}-{month:02d}-20" for year in (2022, 2023, 2024) for month in range(1, 13)
]


def make_three_year_rows(*delivery_lines):
    observations = [reading("r00001", date, 100.0 + n) for n, date in enumerate(MONTHS)]
    observations += [
        reading("r00002", date, 300.0 - n) for n, date in enumerate(MONTHS[::2])
    ]
    rows = {
        "observations": [*observations, reading("r00001", "2025-02-28", 150.0)],
        "price_index": [("PCEPI", "2020-01-01", "110")],
        "feed_files": [make_observation_file(1, *delivery_lines)],
    }
    return merge_feed_rows(rows, *map(zip_rows, ("00001", "00002", "00003")))


@pytest.fixture
def whole_delivery(tmp_path):
    survey = survey_rows("00001", 2022, own_sf=80)
    acs_responses = [
        json.dumps(
            [
                ["NAME", *map(str.upper, variables)],
                ["ZCTA5 00001", *survey[feed][0][4:]],
            ]
        )
        for feed, variables in (
            ("acs_tenure", TENURE_COLUMNS),
            ("acs_vacancy", VACANCY_COLUMNS),
        )
    ]
    price_index_template = '{"observations": [{"date": "2020-01-01", "value": "%s"}]}'
    files = [
        make_observation_file(
            1,
            "ZSFH,r00001,2020-01-31,8",
            "ZSFH,r00001,2025-04-30,10",
            "ZSFH,r00001,2099-01-31,1",
        ),
        make_crosswalk_file(2, "2025-05-01", ("00001", "11111", 1.0, "NH"), kind=3),
        make_crosswalk_file(
            3,
            "2025-05-02",
            ("00001", "22222", 0.5, "VT"),
            ("00001", "22222", 0.5, "VT"),
            kind=3,
        ),
        make_delivery_row(
            4, "price_index", price_index_template % "200", "series=PCEPI/"
        ),
        make_delivery_row(
            5, "price_index", price_index_template % ".", "series=PCEPI/"
        ),
        *(
            make_delivery_row(6 + n, "acs", payload, "level=zip/year=2022/")
            for n, payload in enumerate(acs_responses * 2)
        ),
        make_delivery_row(
            10,
            "regions",
            "region_id,region_type,region\nr00001,zip,00001; VT; A County; Town",
        ),
        make_delivery_row(11, "ruca", "ZIP_CODE,STATE,RUCA1,RUCA2\n00001,VT,7,7.0"),
        make_delivery_row(12, "county_fips", "NY,NY,Kings,Queens,H1"),
        make_delivery_row(
            13, "cbsa", '22222,"Town, VT",Central\n22222,"Town, VT",Outlying'
        ),
        make_delivery_row(
            14,
            "metro_map",
            "RegionName\tStateName\tSizeRank\tMSAStateName\nTown, VT\tVT\t9\t['VT']",
        ),
        make_delivery_row(
            15, "indicators", "indicator_id,indicator,category\nZSFH,Houses,"
        ),
    ]
    observations = [
        reading("r00001", "2020-01-31", 2.0),
        reading("r00001", "2025-03-31", 4.0),
    ]
    rows = {
        "observations": observations,
        "price_index": [("PCEPI", "2020-01-01", "100")],
    }
    return write_tables(
        tmp_path, merge_feed_rows(zip_rows("00001"), rows, {"feed_files": files})
    )


def test_delivery_impact_reflects_new_state_survey_and_month(spark, whole_delivery):
    # The price index doubles. The ZIP has 50 houses before the new survey takes effect and 80 afterward.
    assert collect_sorted_tuples(delivery_impact(spark, whole_delivery)) == [
        (day("2020-01-31"), "NY", 1, 0, 2 * 50, None, None),
        (day("2020-01-31"), "VT", 0, 1, None, 8 / 2 * 50, None),
        (day("2025-03-31"), "NY", 1, 0, 4 * 50, None, None),
        (day("2025-03-31"), "VT", 0, 1, None, 4 / 2 * 80, None),
        (day("2025-04-30"), "VT", 0, 1, None, 10 / 2 * 80, None),
    ]


def test_new_survey_units(spark, whole_delivery):
    assert collect_sorted_tuples(new_survey_units(spark, whole_delivery)) == [
        ("ZCTA5 00001", 2022, "zip", 80, 10, 2021, 60, 0.5)
    ]
