"""Test helpers for building small input tables and comparing results."""

from contextlib import contextmanager
from datetime import date, datetime
from pathlib import Path
from urllib.parse import unquote, urlsplit

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from homestock.definitions import build_query
from homestock.sources.schemas import FEED_SCHEMAS

ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<double>": pa.list_(pa.float64()),
}

day = date.fromisoformat
parse_timestamp = datetime.fromisoformat


@contextmanager
def configured(spark, settings):
    """Temporarily set Spark session configs, restoring the previous values on exit."""
    previous_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in previous_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def make_arrow_table(columns, rows):
    schema = pa.schema((name, ARROW_TYPES[dtype]) for name, dtype in columns.items())
    return pa.Table.from_pylist(
        [dict(zip(columns, row, strict=True)) for row in rows], schema
    )


def make_df(spark, schema, rows):
    """Create a DataFrame. `schema` is a feed name or a DDL string such as 'id string, value double'."""
    columns = FEED_SCHEMAS.get(schema) or dict(
        column.split() for column in schema.split(", ")
    )
    return spark.createDataFrame(
        make_arrow_table(columns, rows),
        ", ".join(f"`{n}` {t}" for n, t in columns.items()),
    )


def collect_sorted_tuples(df, *columns):
    """Collect a DataFrame as a sorted list of tuples, with nulls last."""
    selected_df = df.select(*columns) if columns else df
    return sorted(
        map(tuple, selected_df.collect()),
        key=lambda row: [(value is None, value) for value in row],
    )


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def get_parquet_mtimes(directory):
    """Map each Parquet part file under a directory to its modification time."""
    return {
        file: file.stat().st_mtime_ns
        for file in Path(directory).rglob("part-*.parquet")
    }


def list_scanned_files(df):
    """Return the paths of the input files Spark lists for a DataFrame."""
    return {Path(unquote(urlsplit(uri).path)) for uri in df.inputFiles()}


def write_tables(directory, rows_by_feed, base=None):
    """Write every feed as a Parquet table, prepending the rows of the tables in `base` if given."""
    Path(directory).mkdir(exist_ok=True)
    for name, columns in FEED_SCHEMAS.items():
        table = make_arrow_table(columns, rows_by_feed.get(name, []))
        if base:
            base_table = pq.read_table(f"{base}/{name}.parquet", columns=list(columns))
            table = pa.concat_tables([base_table.cast(table.schema), table])
        pq.write_table(table, f"{directory}/{name}.parquet")
    return str(directory)


def reading(region, date_str, value, indicator="ZSFH", loaded="2025-01-15"):
    """Build a row for the observations feed."""
    return indicator, region, date_str and day(date_str), value, parse_timestamp(loaded)


def make_delivery_row(file_id, feed, body, subdirs="", at="2025-05-15"):
    """Build a delivery row for one file in the landing directory."""
    return (
        file_id,
        feed,
        f"landing/{feed}/{subdirs}{file_id}",
        parse_timestamp(at),
        body,
    )


def survey_rows(
    zip_code, year, own_sf=50, own_mf=10, rent_sf=25, rent_mf=15, vacant=(0, 0, 0, 0, 0)
):
    """Build a ZIP's ACS tenure and vacancy rows. `vacant` holds lines 4 to 8 of the vacancy table."""
    key_values = (f"ZCTA5 {zip_code}", "zip", zip_code, year)
    tenure = [100, 60, own_sf, 0, own_mf, *[0] * 7, 40, rent_sf, 0, rent_mf, *[0] * 7]
    return {
        "acs_tenure": [(*key_values, *map(str, tenure))],
        "acs_vacancy": [(*key_values, "0", "0", "0", *map(str, vacant))],
    }


def zip_rows(zip_code, state="NY", county="Kings", surveyed=True):
    """Build a ZIP's geography rows and, if `surveyed`, its 2021 ACS rows. The region ID is 'r' + `zip_code`."""
    rows = {
        "regions": [(f"r{zip_code}", "zip", zip_code)],
        "zip_crosswalk": [
            (zip_code, 3, "99999", state, 1.0, 1.0),
            (zip_code, 2, f"{state}{county}", state, 1.0, 1.0),
        ],
        "county_fips": (
            [(state, state, county, county, "H1")] if state and county else []
        ),
    }
    return merge_feed_rows(rows, survey_rows(zip_code, 2021) if surveyed else {})


def merge_feed_rows(*mappings):
    """Concatenate several feed-to-rows mappings, deduplicating the `county_fips` rows."""
    rows = {
        name: [row for mapping in mappings for row in mapping.get(name, [])]
        for name in FEED_SCHEMAS
    }
    return rows | {"county_fips": list(dict.fromkeys(rows["county_fips"]))}


def run_sql(source, query):
    """Run a DuckDB query against the tables in `source` and return an Arrow table."""
    with duckdb.connect(config={"threads": 2}) as connection:
        for table_path in Path(source).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {table_path.stem} AS FROM '{table_path}'")
        return connection.sql(query).to_arrow_table()


def run_sql_definition(source, name):
    """Run the named SQL definition against the tables in `source`."""
    return run_sql(source, build_query(name))


def assert_same_rows(actual, expected):
    """Assert equal columns and rows, ignoring row order and float rounding. Null and NaN are distinct."""
    actual, expected = (
        table.toArrow() if isinstance(table, DataFrame) else table
        for table in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    float_columns = [
        field.name for field in actual.schema if pa.types.is_floating(field.type)
    ]
    sort_keys = [
        (name, "ascending")
        for name in sorted(actual.column_names, key=float_columns.__contains__)
    ]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in actual.column_names:
        actual_col = actual[name]
        expected_col = expected[name].cast(actual[name].type)
        if name in float_columns:
            assert actual_col.is_null().equals(expected_col.is_null()), name
            np.testing.assert_allclose(
                actual_col.to_numpy(),
                expected_col.to_numpy(),
                rtol=1e-9,
                atol=1e-9,
                err_msg=name,
            )
        else:
            assert actual_col.equals(expected_col), name
