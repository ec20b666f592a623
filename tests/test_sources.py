"""Tests for ingesting landed files. All inline payloads, including the malformed ones, are synthetic test data."""

import csv
import io
import json
import os
import random
from collections import Counter

import pyarrow.parquet as pq
import pytest
from homestock.plans import ingest
from homestock.sources.schemas import TENURE_COLUMNS, VACANCY_COLUMNS
from tests.support import (
    day,
    make_delivery_row,
    survey_rows,
    collect_sorted_tuples,
    write_tables,
)

ERROR_PAGE = "<html>Too many requests</html>"


def read_quarantine(spark, quarantine_dir):
    return collect_sorted_tuples(
        spark.read.parquet(str(quarantine_dir)), "file_id", "reason"
    )


def test_every_observation_line_is_stored_or_quarantined(spark, tmp_path):
    header = "value,date,region_id,indicator_id"
    status_by_line = {
        "1.5e3,2020-01-31,007,ZSFH": "ok",
        "NaN,2020-02-29,007,ZSFH": "ok",
        "": None,
        header: "header",
        "1,2020-01-31,007": "bad_shape",
        "x,never,,ZSFH": "no_key",
        "x,2021-02-29,007,ZSFH": "bad_date",
        " 1,2020-01-31,007,ZSFH": "bad_value",
    }
    files = [
        make_delivery_row(1, "observations", "\r\n".join([header, *status_by_line])),
        make_delivery_row(2, "observations", ERROR_PAGE),
    ]
    source = write_tables(
        tmp_path, {"feed_files": [*files, make_delivery_row(3, "observations", None)]}
    )
    ingest.ingest_observation_files(spark, source, f"{tmp_path}/lines")

    stored_df = spark.read.parquet(f"{tmp_path}/lines/outcome=stored")
    expected_observations = [
        ("007", day("2020-01-31"), 1500),
        ("007", day("2020-02-29"), None),
    ]
    assert (
        collect_sorted_tuples(stored_df, "region_id", "date", "value")
        == expected_observations
    )
    quarantined_df = spark.read.parquet(f"{tmp_path}/lines/outcome=quarantined")
    bad_lines = [
        (1, n, status, line)
        for n, (line, status) in enumerate(status_by_line.items(), 2)
        if status not in ("ok", None)
    ]
    bad_files = [(2, 1, "bad_file", ERROR_PAGE), (3, 1, "bad_file", None)]
    assert (
        collect_sorted_tuples(
            quarantined_df, "file_id", "line_no", "status", "raw_text"
        )
        == bad_lines + bad_files
    )


def test_only_valid_json_documents_produce_rows(spark, tmp_path):
    valid = '{"data": {"results": [{"zip": "00501", "geoid": "01", "tot_ratio": 1, "x": []},\n {"zip": "00502"}]}}'
    malformed = [
        valid[:-1],
        valid[:70],
        valid + "}",
        valid + valid,
        valid.replace('"', "'"),
        f"[{valid}]",
        '{"data": {}}',
        "",
        None,
    ]
    payloads = [valid, '{"data": {"results": []}}', *malformed]
    files = [
        make_delivery_row(n, "crosswalk", payload, "type=2/")
        for n, payload in enumerate(payloads)
    ]
    source = write_tables(tmp_path, {"feed_files": files})
    crosswalk_df = ingest.scan_crosswalk_files(spark, source, f"{tmp_path}/quarantine")
    assert collect_sorted_tuples(crosswalk_df) == [
        (0, 1, 2, "00501", "01", None, 1.0),
        (0, 2, 2, "00502", None, None, None),
    ]
    assert read_quarantine(spark, tmp_path / "quarantine") == [
        (n, "unreadable") for n in range(2, len(payloads))
    ]


@pytest.mark.parametrize(
    ("feed", "scan", "good"),
    [
        (
            "crosswalk",
            ingest.scan_crosswalk_files,
            '{"data": {"results": [{"zip": "00501"}]}}',
        ),
        (
            "price_index",
            ingest.scan_price_index_files,
            '{"observations": [{"date": "2020-01-01", "value": "1"}]}',
        ),
        ("acs", ingest.scan_acs_files, '[["NAME", "B25004_001E"], ["Añasco", "1"]]'),
    ],
)
def test_json_with_trailing_content_is_quarantined(spark, tmp_path, feed, scan, good):
    suffixes = [
        " \r\n",
        ',"x":1',
        ',"closed":true} <html>cut',
        ",7",
        ",",
        "]",
        '],"x":[1',
        "} ",
        " null",
        "\x00",
    ]
    source = write_tables(
        tmp_path,
        {
            "feed_files": [
                make_delivery_row(n, feed, good + suffix)
                for n, suffix in enumerate(suffixes)
            ]
        },
    )
    assert collect_sorted_tuples(scan(spark, source, f"{tmp_path}/bad"), "file_id") == [
        (0,)
    ]
    assert read_quarantine(spark, tmp_path / "bad") == [
        (n, "unreadable") for n in range(1, len(suffixes))
    ]


def test_non_object_json_elements_produce_null_rows(spark, tmp_path):
    non_objects = [7, None, "text", [{"zip": "1", "date": "2020-01-01"}]]
    files = [
        make_delivery_row(
            1,
            "crosswalk",
            json.dumps(
                {"data": {"results": [{"zip": "é1"}, *non_objects, {"zip": "2"}]}}
            ),
        ),
        make_delivery_row(
            2,
            "price_index",
            json.dumps(
                {"observations": [{"date": "2020-01-01", "value": "1"}, *non_objects]}
            ),
        ),
    ]
    source = write_tables(tmp_path, {"feed_files": files})
    zips = collect_sorted_tuples(
        ingest.scan_crosswalk_files(spark, source), "position", "zip"
    )
    assert zips == list(enumerate(["é1", None, None, None, None, "2"], 1))
    price_index_df = ingest.scan_price_index_files(spark, source)
    assert collect_sorted_tuples(price_index_df, "value", "accepted") == [
        (1, False)
    ] + 4 * [(None, False)]


def test_price_index_file_with_invalid_entry_is_rejected(spark, tmp_path):
    entries = [
        {"date": "2020-01-01", "value": "1.5"},
        {"date": "2020-02-01", "value": "."},
    ]
    payloads = [
        json.dumps({"observations": entries[:1]}),
        json.dumps({"observations": entries}),
        ERROR_PAGE,
    ]
    source = write_tables(
        tmp_path,
        {
            "feed_files": [
                make_delivery_row(n, "price_index", payload)
                for n, payload in enumerate(payloads)
            ]
        },
    )
    price_index_df = ingest.scan_price_index_files(
        spark, source, f"{tmp_path}/quarantine"
    )
    assert collect_sorted_tuples(price_index_df, "file_id", "value", "accepted") == [
        (0, 1.5, True),
        (1, 1.5, False),
        (1, None, False),
    ]
    assert read_quarantine(spark, tmp_path / "quarantine") == [
        (1, "bad_entries"),
        (2, "unreadable"),
    ]


def test_catalogue_labels_round_trip_through_csv(spark, tmp_path):
    rng = random.Random(3)
    tokens = ['"', '""', ",", "\n", "\r\n", " ", "\\", "ñ", "a"]
    labels = ["".join(rng.choices(tokens, k=rng.randrange(6))) for _ in range(300)] + [
        'x",\n' * 50_000
    ]
    files = [
        make_delivery_row(3, "regions", "region_id,region\n1,a"),
        make_delivery_row(4, "indicators", None),
    ]
    for file_id, line_ending in enumerate(("\n", "\r\n"), start=1):
        buffer = io.StringIO()
        records = [(label, "zip", n) for n, label in enumerate(labels)]
        csv.writer(buffer, lineterminator=line_ending).writerows(
            [("region", "region_type", "region_id"), *records, [], "ab"]
        )
        files.append(make_delivery_row(file_id, "regions", buffer.getvalue()))
    catalogue_df = ingest.scan_catalogue_files(
        spark, write_tables(tmp_path, {"feed_files": files}), f"{tmp_path}/bad"
    )
    expected = [
        (file, "regions", str(n), "zip", label or None)
        for file in (1, 2)
        for n, label in enumerate(labels)
    ]
    assert Counter(collect_sorted_tuples(catalogue_df)) == Counter(expected)
    assert read_quarantine(spark, tmp_path / "bad") == [
        (3, "no_records"),
        (4, "no_records"),
    ]


def test_lookup_files_are_parsed_with_feed_specific_formats(spark, tmp_path):
    files = [
        make_delivery_row(
            1,
            "cbsa",
            'Title,,\n,,\nCBSA Code,CBSA Title,Role\n01234,"A, ""B""",\n123456,Long,Central\nNote,,',
        ),
        make_delivery_row(
            2, "county_fips", "NY,36,047,O'Kings County,H1\r\nNY,36,049\r\n"
        ),
        make_delivery_row(
            3, "ruca", "RUCA1,STATE,ZIP_CODE\n1.5,,00501\n10, NY,00502\n1,NY"
        ),
        make_delivery_row(
            4,
            "metro_map",
            "RegionName\tStateName\tSizeRank\tMSAStateName\nA, NY\tNY\t7\t[\"NY\", 'NJ']\n",
        ),
        make_delivery_row(5, "ruca", ERROR_PAGE),
    ]
    lookup_df = ingest.scan_lookup_files(
        spark, write_tables(tmp_path, {"feed_files": files}), f"{tmp_path}/bad"
    )
    assert collect_sorted_tuples(lookup_df) == [
        (1, "cbsa", "01234", 'A, "B"', None, None, None),
        (2, "county_fips", "36047", "O'Kings County", "NY", "H1", None),
        (3, "ruca", "00501", None, None, None, None),
        (3, "ruca", "00502", None, " NY", None, 10),
        (4, "metro_map", None, "A, NY", "NY", "[\"NY\", 'NJ']", 7),
    ]
    assert read_quarantine(spark, tmp_path / "bad") == [(5, "no_records")]


def test_sample_catalogue_parsing_matches_csv_module(spark, source):
    files = pq.read_table(
        f"{source}/feed_files.parquet", filters=[("feed", "=", "regions")]
    ).to_pylist()
    expected = [
        (file["file_id"], record["region_id"], record["region"] or None)
        for file in files
        for record in csv.DictReader(io.StringIO(file["body"], newline=""))
    ]
    regions_df = ingest.scan_catalogue_files(spark, source).filter("feed = 'regions'")
    assert expected and Counter(
        collect_sorted_tuples(regions_df, "file_id", "entry_id", "label")
    ) == Counter(expected)


def write_landing(landing_dir, overrides=None):
    survey = survey_rows("00501", 2021, vacant=(4, 2, 5, 1, 4))

    def make_acs_response(feed, variables):
        (row,) = survey[feed]
        return json.dumps(
            [
                ["NAME", *map(str.upper, variables), "NAME"],
                [row[0], *row[4:], "ignored"],
            ]
        )

    def make_crosswalk_response(geoid):
        return json.dumps(
            {"data": {"results": [{"zip": "00501", "geoid": geoid, "state": "NY"}]}},
            indent=1,
        )

    default_payloads = {
        "observations": "indicator_id,region_id,date,value,loaded_at\r\nZSFH,07,2020-01-31,250000,2020-02-01T00:00:00",
        "regions": 'region_id,region_type,region\n07,zip,"00501; NY; Kings County; ""Old""\nTown"\n08,zip,""\n09,zip,',
        "indicators": "indicator_id,indicator,category\nZSFH,Houses,Valuations",
        "crosswalk/type=2": make_crosswalk_response("36047"),
        "crosswalk/type=3": make_crosswalk_response("35620"),
        "county_fips": "NY,36,047,Kings County,H1",
        "cbsa": 'Title\n\nCBSA Code,CBSA Title,Central/Outlying County\n35620,"York-Ark, NY",Central\nNote,,',
        "metro_map": "RegionName\tStateName\tSizeRank\tMSAStateName\nYork, NY\tNY\t1\t['NY']",
        "ruca": "ZIP_CODE,STATE,RUCA1,RUCA2\n00501,NY,4,4.1",
        "acs/table=B25004/level=zip/year=2021": make_acs_response(
            "acs_vacancy", VACANCY_COLUMNS
        ),
        "acs/table=B25032/level=zip/year=2021": make_acs_response(
            "acs_tenure", TENURE_COLUMNS
        ),
        "price_index/series=PCEPI": '{"observations": [{"date": "2020-02-01", "value": "125"}]}',
    }
    for subdir, payload in (default_payloads | (overrides or {})).items():
        if payload is not None:
            (landing_dir / subdir).mkdir(parents=True)
            (landing_dir / subdir / "1.txt").write_bytes(payload.encode())
    return str(landing_dir)
