"""Tests for the jobs' disk and memory footprint. All test data is synthetic."""

import re
import time
from dataclasses import replace
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from homestock.models import outlook, uncertainty
from homestock.operators import impute
from homestock.operators.packing import unzip_struct_array, zip_struct_array
from homestock.operators.sizing import plan_date_batches
from homestock.plans import series
from homestock.plans.fact import build_fact_table, check_grain
from homestock.reports.allocation import allocate_to_tracts
from homestock.reports.markets import price_to_rent
from homestock.reports.revisions import compare_estimates
from homestock.reports.wealth import zip_wealth_growth
from homestock.session import (
    CONCURRENT_WRITERS_KEY,
    SHUFFLE_CLEANUP_KEY,
    transient_shuffles,
)
from homestock.settings import DEFAULT_SETTINGS
from homestock.sources.feeds import read_feeds
from homestock.storage.sinks import replace_folder
from homestock.storage.versioned import VersionedTable
from homestock.storage.workspace import materialize, materialize_parts
from tests.support import (
    assert_same_rows,
    merge_feed_rows,
    configured,
    day,
    make_df,
    get_physical_plan,
    reading,
    get_parquet_mtimes,
    collect_sorted_tuples,
    write_tables,
    zip_rows,
)

ZIP_CODES = [f"{n:05d}" for n in range(1, 13)]
DATES = [f"2020-0{month}-28" for month in range(1, 7)]


@pytest.fixture(scope="module")
def feeds(tmp_path_factory):
    readings = [
        reading(f"r{code}", date_str, float(code) + n)
        for code in ZIP_CODES
        for n, date_str in enumerate(DATES)
    ]
    rows = {"observations": readings, "price_index": [("PCEPI", "2020-01-01", "100")]}
    return write_tables(
        tmp_path_factory.mktemp("feeds"),
        merge_feed_rows(rows, *map(zip_rows, ZIP_CODES)),
    )


@pytest.fixture(autouse=True)
def no_broadcasts(spark):
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        yield


def list_shuffle_files(spark):
    local_dirs = (
        spark._jsc.sc().env().blockManager().diskBlockManager().localDirsString()
    )
    return {
        file
        for directory in local_dirs
        for file in Path(directory).rglob("shuffle_*.data")
    }


def get_leaked_shuffle_files(spark, existing_files):
    """Return new shuffle files that remain after waiting for Spark's asynchronous cleanup."""
    deadline = time.monotonic() + 3
    while (
        leaked_files := list_shuffle_files(spark) - existing_files
    ) and time.monotonic() < deadline:
        time.sleep(0.05)
    return leaked_files


def read_column_chunk_metadata(directory):
    footers = [pq.ParquetFile(file).metadata for file in get_parquet_mtimes(directory)]
    return [
        footer.row_group(0).column(n)
        for footer in footers
        if footer.num_rows
        for n in range(footer.num_columns)
    ]


@pytest.mark.parametrize("kind", ["date", "timestamp_ntz"])
def test_date_batches_cover_each_row_once_in_date_order(spark, kind):
    df = spark.range(60).selectExpr(
        "id", f"CAST(DATE '2020-03-04' + int(nullif(id div 10, 0)) AS {kind}) AS day"
    )
    batches = [
        sorted(row.id for row in df.filter(predicate).collect())
        for predicate in plan_date_batches(df, "day", 20)
    ]
    assert batches == [list(range(start, start + 20)) for start in (0, 20, 40)]


def test_check_grain_cleans_up_shuffle_files_and_restores_config(spark):
    df = spark.range(100).selectExpr(
        "current_date() AS date", "'ZSFH' AS indicator_id", "string(id) AS zip_code"
    )
    existing_files = list_shuffle_files(spark)
    check_grain(df)
    assert not get_leaked_shuffle_files(spark, existing_files)
    assert spark.conf.get(SHUFFLE_CLEANUP_KEY, None) is None
    with configured(spark, {SHUFFLE_CLEANUP_KEY: "false"}), transient_shuffles(spark):
        assert spark.conf.get(SHUFFLE_CLEANUP_KEY) == "false"


def test_latest_per_month_preaggregates_skewed_region_before_repartitioning(
    spark, monkeypatch
):
    monkeypatch.setattr(series, "READINGS_PER_TASK", 200)
    rows = [
        reading(str(region), date_str, float(region))
        for region in range(100)
        for date_str in DATES
    ]
    rows += [
        reading("flood", DATES[n % 2], float(n), loaded=f"2021-01-{n % 28 + 1:02d}")
        for n in range(3400)
    ]
    readings_df = make_df(spark, "observations", rows)
    latest_df = series.get_latest_per_month_by_region(readings_df)
    assert collect_sorted_tuples(latest_df) == collect_sorted_tuples(
        series.get_latest_per_month(readings_df)
    )
    assert latest_df.rdd.getNumPartitions() >= 20
    downstream_plan, _, upstream_plan = (
        get_physical_plan(latest_df)
        .partition("== Initial Plan ==")[0]
        .partition("REPARTITION_BY_NUM")
    )
    assert downstream_plan.count("Exchange") == 1 and "partial_max" in upstream_plan


def test_versioned_table_uses_zstd_and_cleans_up_shuffle_files(spark, tmp_path):
    existing_files = list_shuffle_files(spark)
    VersionedTable(spark, str(tmp_path), "part").replace(
        spark.range(100).selectExpr("id", "id % 4 AS part")
    )
    assert not get_leaked_shuffle_files(spark, existing_files)
    assert {chunk.compression for chunk in read_column_chunk_metadata(tmp_path)} == {
        "ZSTD"
    }


@pytest.mark.parametrize(
    "links_per_task", [8, 8000], ids=["a crowded tract", "small tracts"]
)
def test_tract_allocation_explodes_histories_after_last_shuffle(spark, links_per_task):
    schema = "zip_code string, date date, avm_sf double, avm_mf double, avm_tot double"
    fact_df = make_df(
        spark,
        schema,
        [
            (code, day(date_str), 4.0, 8.0, 12.0)
            for code in "1234"
            for date_str in DATES
        ],
    )
    links = [
        ("1", "A", 0.25),
        ("1", "B", 0.75),
        ("2", "B", 1.0),
        ("3", "B", 0.5),
        ("4", "B", 0.0),
    ]
    crosswalk_df = make_df(
        spark,
        "zip_crosswalk",
        [(code, 1, tract, "NY", ratio, ratio) for code, tract, ratio in links],
    )
    allocated_df = allocate_to_tracts(fact_df, crosswalk_df, links_per_task)
    assert (
        "Exchange"
        not in get_physical_plan(allocated_df).partition("Generate inline(")[0]
    )
    expected_tracts = [("A", 1, 1, 2, 3), ("B", 3, 11, 22, 33), (None, 1, 4, 8, 12)]
    assert collect_sorted_tuples(allocated_df) == [
        (day(date_str), *tract) for date_str in DATES for tract in expected_tracts
    ]


def test_momentum_partition_count_scales_with_input_size(spark, feeds, monkeypatch):
    monkeypatch.setattr(series, "READINGS_PER_TASK", 2)
    history_df = outlook.with_momentum(
        series.get_zip_prices(read_feeds(spark, feeds), ["ZSFH"])
    )
    assert history_df.rdd.getNumPartitions() >= 36
    assert history_df.count() == len(ZIP_CODES) * len(DATES)


def test_struct_array_round_trip_preserves_nulls(spark):
    series_rows = [(1, [(1, None), (2, 3.0)]), (2, []), (3, None)]
    df = spark.createDataFrame(
        series_rows, "id int, cells array<struct<at: int, value: double>>"
    )
    assert collect_sorted_tuples(unzip_struct_array(df, "cells"))[0] == (
        1,
        ([1, 2], [None, 3.0]),
    )
    assert (
        collect_sorted_tuples(
            zip_struct_array(unzip_struct_array(df, "cells"), "cells")
        )
        == series_rows
    )


def test_build_fact_table_avoids_shuffle_by_zip(spark, feeds, monkeypatch):
    monkeypatch.setattr(
        "homestock.plans.fact.replace_folder", lambda df, _: get_physical_plan(df)
    )
    plan = build_fact_table(spark, feeds)
    assert "posexplode(cells" in plan and "hashpartitioning(zip_code" not in plan


def test_compare_estimates_avoids_shuffle_by_zip(spark, feeds):
    estimate_inputs = read_feeds(spark, feeds), DEFAULT_SETTINGS
    comparison_df = compare_estimates(before=estimate_inputs, after=estimate_inputs)
    assert "hashpartitioning(zip_code" not in get_physical_plan(comparison_df)
    assert collect_sorted_tuples(
        comparison_df, "rows_before", "rows_after", "ratio"
    ) == [(12, 12, 1)] * len(DATES)


def test_forecast_is_independent_of_partition_size(spark, source, monkeypatch):
    baseline = outlook.forecast_values(spark, source).toArrow()
    monkeypatch.setattr(series, "READINGS_PER_TASK", 1000)
    assert_same_rows(outlook.forecast_values(spark, source), baseline)


def test_replace_folder_cleans_up_shuffle_files(spark, tmp_path):
    existing_files = list_shuffle_files(spark)
    written_df = replace_folder(spark.range(100).repartition(3), f"{tmp_path}/rows")
    assert not get_leaked_shuffle_files(spark, existing_files)
    assert written_df.count() == 100


def test_variances_are_added_without_shuffle_by_zip(spark, feeds, monkeypatch):
    monkeypatch.setattr(uncertainty, "wealth_bands", lambda df, _: df)
    panel_df = uncertainty.wealth_uncertainty_bands(spark, feeds)
    assert (
        "homes_variance" in panel_df.columns
        and "hashpartitioning(zip_code" not in get_physical_plan(panel_df)
    )


@pytest.mark.parametrize(
    "largest", [4, 3], ids=["small counties", "a county too large for a task"]
)
def test_imputation_shuffles_by_date_and_county_only_for_large_counties(
    spark, monkeypatch, largest
):
    monkeypatch.setattr(impute, "LARGEST_GATHERED_GROUP", largest)
    zips_df = spark.range(8).selectExpr(
        "id",
        "'ZSFH' AS series",
        "'NY' AS state",
        "if(id < 4, 'Kings', NULL) AS county",
        "array(struct(DATE '2020-01-31' AS date, if(id % 4 = 0, NULL, double(id)) AS value)) AS readings",
    )
    imputed_df = impute.fill_histories(
        materialize(zips_df, "zips"), "id", "series", ["state", "county"]
    )
    assert bool(
        re.search(r"hashpartitioning\(date[^)]*county", get_physical_plan(imputed_df))
    ) == (largest == 3)
    assert collect_sorted_tuples(imputed_df, "id", "cells.value") == [
        (n, [value]) for n, value in enumerate([2, 1, 2, 3, 4, 5, 6, 7])
    ]


def test_price_to_rent_shuffles_once_and_scales_partition_count(
    spark, feeds, monkeypatch
):
    assert get_physical_plan(price_to_rent(spark, feeds)).count("Exchange") == 1
    monkeypatch.setattr(series, "READINGS_PER_TASK", 2)
    assert price_to_rent(spark, feeds).rdd.getNumPartitions() >= 36


def test_materialized_parts_match_predicates_and_are_discarded_independently(spark):
    df = spark.range(6)
    parts = materialize_parts(df, [df.id < 2, df.id > 9, df.id.between(2, 9)], "parts")
    assert [collect_sorted_tuples(part_df) for part_df, _ in parts] == [
        [(0,), (1,)],
        [],
        [(2,), (3,), (4,), (5,)],
    ]
    parts[0][1].discard()
    assert [directory.exists() for _, directory in parts] == [False, True, True]
    assert spark.conf.get(CONCURRENT_WRITERS_KEY, None) is None


def test_forecast_sorts_once_and_looks_up_actuals_without_join(spark, monkeypatch):
    plans = []

    def materialize_spy(df, label):
        plans.append(get_physical_plan(df))
        return materialize(df, label)

    monkeypatch.setattr(outlook, "materialize", materialize_spy)
    values = {
        "2023-11-01": 99.0,
        "2023-12-01": 100.0,
        "2024-02-01": 102.0,
        "2024-12-01": 112.0,
        "2025-01-01": 113.0,
    }
    rows = [
        ("ZSFH", "r1", day(date_str), value) for date_str, value in values.items()
    ] + [("ZCON", "r1", day("2024-03-01"), 7.0)]
    prices_df = make_df(
        spark, "indicator_id string, region_id string, month date, value double", rows
    )
    forecast_df = outlook.forecast(prices_df, day("2023-12-01"))
    assert [plan.count("Sort [") for plan in plans] == [1]
    assert not re.search("Exchange|Join|Sort", get_physical_plan(forecast_df))
    assert [
        actual for _, actual in collect_sorted_tuples(forecast_df, "month", "actual")
    ] == [None, 102, *9 * [None], 112]
