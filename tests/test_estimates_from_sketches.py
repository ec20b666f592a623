"""Tests that sketch-based reports match exact results within their stated error bounds."""

import numpy as np
import pytest

from homestock.quality.feed import approx_region_coverage, merge_coverage_sketches
from homestock.reports.distribution import approx_median_home, approx_value_quantiles
from tests.support import (
    merge_feed_rows,
    reading,
    run_sql,
    collect_sorted_tuples,
    write_tables,
    zip_rows,
)


@pytest.fixture(scope="module")
def crowded(source, tmp_path_factory):
    """Extend the sample tables with thousands of ZIPs in one state, enough to trigger sketch compaction."""
    zip_codes = [f"8{n:05d}" for n in range(6000)]
    values = (
        np.random.default_rng(2).lognormal(12, 1, len(zip_codes)).round(-3) - 20_000
    )
    readings = [
        reading(f"r{code}", "2020-01-31", value)
        for code, value in zip(zip_codes, values, strict=True)
    ]
    rows = merge_feed_rows(
        {"observations": readings},
        *(zip_rows(code, surveyed=False) for code in zip_codes),
    )
    return write_tables(tmp_path_factory.mktemp("crowded"), rows, base=source)


def test_region_coverage(spark, crowded, tmp_path):
    observations = run_sql(
        crowded,
        """SELECT indicator_id, unnest(['month', 'year', 'all']) AS span,
               unnest([date_trunc('month', date), date_trunc('year', date), NULL])::DATE AS period, region_id
           FROM observations WHERE region_id IS NOT NULL AND date IS NOT NULL AND isfinite(value)""",
    )
    by_period = observations.group_by(["indicator_id", "span", "period"])
    exact_counts = by_period.aggregate(
        [([], "count_all"), ("region_id", "count_distinct")]
    )
    expected = {
        tuple(row.values())[:3]: tuple(row.values())[3:]
        for row in exact_counts.to_pylist()
    }
    actual = collect_sorted_tuples(
        approx_region_coverage(spark, crowded, str(tmp_path))
    )
    assert len(actual) == len(expected)
    for *key, row_count, region_count in actual:
        exact_row_count, exact_region_count = expected[tuple(key)]
        assert (row_count, region_count) == (
            exact_row_count,
            pytest.approx(exact_region_count, rel=0.03, abs=1),
        )
    assert (
        collect_sorted_tuples(
            merge_coverage_sketches(spark.read.parquet(str(tmp_path)))
        )
        == actual
    )
