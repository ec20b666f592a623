"""Edge-case rows to append to the sample tables. All values are synthetic, including the corrupted text."""

from math import inf, nan

from tests.support import (
    merge_feed_rows,
    make_delivery_row,
    reading,
    survey_rows,
    zip_rows,
)

HEADER = "indicator_id,region_id,date,value"

EDGE_CASE_ROWS = merge_feed_rows(
    zip_rows("900001", "ZZ", "Odd"),
    zip_rows("900002", "ZZ", None),
    zip_rows("900003", None, None),
    zip_rows("900004", "ZZ", "Silent"),
    zip_rows("900005", "ZZ", "Odd", surveyed=False),
    survey_rows("900005", 2013),
    survey_rows("900005", 2021, 0, 0, 0, 0),
    zip_rows("900006", "zz", "Odd", surveyed=False),
    survey_rows(
        "900006",
        2017,
        own_sf="1,204",
        own_mf=" 7 ",
        rent_sf="1e1",
        vacant=(4, 2, 5, 1, 4),
    ),
    survey_rows(
        "900006",
        2017,
        own_sf="1,204",
        own_mf=" 7 ",
        rent_sf="1e1",
        vacant=(4, 2, 5, 1, 4),
    ),
    survey_rows(
        "900007", 2021, own_sf="-666666666", own_mf="NaN", rent_sf="1d", rent_mf="1e999"
    ),
    {
        "observations": [
            *[reading("r900001", "2020-01-31", 100.0)] * 3,
            reading("r900001", "2020-01-31", None),
            reading("r900001", "2020-02-29", 110.0),
            reading("r900001", "2020-02-29", nan, loaded="2025-03-09 02:30"),
            reading("r900001", "2020-03-11", 0.0),
            reading("r900001", "2020-04-30", -5.0),
            reading("r900001", "2025-01-01", 130.0),
            reading("r900001", "2025-01-31", 140.0),
            reading("r900001", "1500-03-31", 1.0),
            reading("r900001", "9000-12-31", inf),
            reading("r900002", "2020-01-31", 300.0, loaded="2020-11-01 01:30"),
            reading("r900002", "2020-02-29", 310.0, "ZCON"),
            reading("r900003", "2020-01-31", 50.0),
            reading("r900003", "2020-02-29", None),
            reading("r900004", "2020-05-17", None),
            reading("r900005", "2017-12-31", 70.0),
            reading("r900005", "2020-01-31", 9000.0),
            reading("r900006", "2020-01-31", 80.0),
            reading("r900006", "2020-01-31", 60.0, "ZCON"),
            reading("r900001", None, 1.0),
            reading(None, "2020-01-31", 1.0),
            reading("", "2020-01-31", 1.0),
            reading("r900001 ", "2020-01-31", -inf, "zsfh"),
        ],
        "regions": [
            (
                "s900001",
                "zip",
                "900001-1234;\tZZ;\xa0;ODD COUNTY ;\N{EM SPACE}Town\r\nEnd",
            ),
            ("odd1", "zip", None),
            ("odd2", "zip", ""),
            ("odd3", "zip", '1234; "NY"; a\\b; '),
            ("odd4", "county", "Odd; ZZ"),
            ("odd5", "metro", ";"),
        ],
        "zip_crosswalk": [
            ("900001", 1, "900002", "ZZ", nan, nan),
            ("900001", 1, "t1", "ZZ", 0.25, None),
            ("900002", 1, "t1", None, inf, 0.5),
            ("900002", 1, "t2", "ZZ", 0.0, 0.5),
            *[("900008", 1, "t2", "ZZ", 1.0, 1.0)] * 2,
        ],
        "cbsa_delineation": [
            (None, None, None),
            ("99999", None, "Central"),
            ("99999", "Odd-Town, ZZ", "Central"),
        ],
        "metro_map": [
            ("Odd, ZZ", None, 7, "[ 'ZZ' ,\"YY\"]"),
            ("Odd, ZZ", "ZZ", 7, "['ZZ']"),
            ("Odd-Town, ZZ", "ZZ", 1, "['ZZ'"),
            ("", "", 100, "[1]"),
            (None, "ZZ", 2, "['ZZ']"),
        ],
        "feed_files": [
            make_delivery_row(
                9001,
                "observations",
                f"{HEADER}\r\nZSFH,r900001,2020-01-31,\r\n\r\nZSFH,r900002,2025-04-30,+.5e3",
            ),
            make_delivery_row(
                9002,
                "observations",
                f"{HEADER}\nZSFH,r900002,2020-01-31,1\nZSFH,r1,2021-02-29,1",
                at="2019-01-01",
            ),
            make_delivery_row(
                9003, "observations", f"{HEADER},value\nZSFH,r1,2020-01-31,1,1"
            ),
            make_delivery_row(
                9004,
                "crosswalk",
                '{"data": {"results": [{"zip": "900001", "geoid": "007"}, null]}}',
                "type=2/",
            ),
            make_delivery_row(
                9005,
                "crosswalk",
                '{"data": {"results": [{"zip": "900002", "geoid": "007"}]}} junk',
                "type=2/",
            ),
            make_delivery_row(
                9006,
                "crosswalk",
                '{"data": {"results": [{"zip": "900002", "geoid": "007"}]}}',
                "type=x/",
            ),
            make_delivery_row(
                9007,
                "acs",
                '[["B25004_001E", "NAME", "B25004_001E"], [" 5 ", "A", "6"], ["N/A"], []]',
            ),
            make_delivery_row(
                9008,
                "price_index",
                '{"observations": [{"date": "2025-3-01", "value": "1"}]}',
                "series=PCEPI/",
            ),
        ],
    },
)
