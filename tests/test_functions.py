"""Tests for column functions, with hand-computed expected values. Malformed inputs are synthetic."""

from math import inf, nan

import pytest
from pyspark.sql import functions as F

from homestock.functions import labels, text
from homestock.functions.numbers import finite_or_null, weighted_mean
from homestock.functions.states import census_division, divisions
from tests.support import day, make_df

CASES = {
    text.to_number: {
        "12": 12,
        "-.5": -0.5,
        "+1.e2": 100,
        "1e999": None,
        "NaN": None,
        "1d": None,
        "0x1p3": None,
    },
    text.to_integer: {
        "007": 7,
        "-3": -3,
        "1.0": None,
        " 1": None,
        "1\n": None,
        "99999999999": None,
        "": None,
    },
    text.to_date: {
        "2020-02-29": day("2020-02-29"),
        "2021-02-29": None,
        "2020-2-1": None,
        "2020-02-01 00:00": None,
    },
    text.to_list: {
        "['WA', 'OR']": ["WA", "OR"],
        '["WA"]': ["WA"],
        "[]": None,
        "['WA'": None,
        "[WA]": None,
    },
    text.strip: {"\t\xa0a b\N{IDEOGRAPHIC SPACE}\n": "a b", " ": ""},
    census_division: {"DC": "South Atlantic", "OR": "Pacific", "PR": None, "ny": None},
    labels.leading_town: {
        "New York-Newark, NY-NJ": "New York",
        "Austin, TX": "Austin",
        "Solo": "Solo",
    },
    labels.label_zip: {"1234; 0067395-1234": "0067395", "1234": None},
    labels.map_label: {"00601": "00601, United States"},
}


@pytest.mark.parametrize("function", CASES, ids=lambda function: function.__name__)
def test_text_function(spark, function):
    expected = CASES[function] | {None: None}
    df = make_df(spark, "given string", [(value,) for value in expected])
    assert dict(df.select("given", function(F.col("given"))).collect()) == expected


def test_extract_partition_value_requires_full_directory_match(spark):
    df = make_df(
        spark,
        "path string",
        [("a/type=2/x",), ("type=3/x",), ("a/subtype=4/x",), ("a/type=5",)],
    )
    assert [
        value
        for (value,) in df.select(
            text.extract_partition_value("path", "type")
        ).collect()
    ] == ["2", "3", None, None]


def test_finite_or_null_keeps_only_finite_values(spark):
    df = make_df(spark, "value double", [(nan,), (inf,), (-inf,), (None,), (-1.5,)])
    assert [
        value for (value,) in df.select(finite_or_null(F.col("value"))).collect()
    ] == [None] * 4 + [-1.5]


@pytest.mark.parametrize(
    ("extra", "known", "strict"),
    [([], 17.5, 17.5), ([(None, 9.0)], 17.5, None), ([(5.0, -4.0)], None, None)],
)
def test_weighted_mean(spark, extra, known, strict):
    df = make_df(
        spark, "value double, weight double", [(10.0, 1.0), (20.0, 3.0), *extra]
    )
    means = (
        weighted_mean(F.col("value"), F.col("weight"), is_strict)
        for is_strict in (False, True)
    )
    assert tuple(df.agg(*means).first()) == (known, strict)


def test_division_lookup_is_complete():
    assert (len(divisions()), len(set(divisions().values()))) == (51, 9)
