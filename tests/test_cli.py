"""End-to-end CLI tests, from raw feeds to a report."""

import pyarrow.parquet as pq
import pytest

from homestock.cli import discover_jobs, main
from homestock.sources.schemas import FEED_SCHEMAS
from tests.support import (
    make_arrow_table,
    merge_feed_rows,
    day,
    reading,
    collect_sorted_tuples,
    write_tables,
    zip_rows,
)

READINGS = [reading("r00001", "2020-01-31", 4.0), reading("r00001", "2020-02-29", 8.0)]


def test_all_jobs_are_listed_in_help_and_documented(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    help_text = capsys.readouterr().out
    assert all(
        name in help_text and job.__doc__ for name, job in discover_jobs().items()
    )


def test_build_publish_load_and_report(spark, tmp_path):
    rows = {"observations": READINGS, "price_index": [("CPALT", "2020-01-01", "200")]}
    source = write_tables(tmp_path, merge_feed_rows(zip_rows("00001"), rows))
    fact_path, lake_path, report_path = (
        str(tmp_path / name) for name in ("fact", "lake", "report")
    )
    options = "--end 2020-01-31 --index-series CPALT --survey-years 2019 2021".split()
    assert main(["build_fact_table", source, "--target", fact_path, *options]) == 0
    assert main(["publish", fact_path, lake_path]) == 0
    assert main(["load_table", lake_path, "loaded_by_command"]) == 0
    assert collect_sorted_tuples(spark.table("loaded_by_command"), "AVM_Tot") == [
        (100,)
    ]
    assert main(["report", "states", fact_path, "--output", report_path]) == 0
    assert collect_sorted_tuples(
        spark.read.parquet(report_path), "state", "date", "wealth"
    ) == [("NY", day("2020-01-31"), 100)]


@pytest.mark.usefixtures("spark")
def test_follow_processes_inbox_files(tmp_path, capsys):
    (tmp_path / "inbox").mkdir()
    pq.write_table(
        make_arrow_table(FEED_SCHEMAS["observations"], READINGS),
        tmp_path / "inbox" / "1.parquet",
    )
    assert (
        main(["follow", "jump_alerts", f"{tmp_path}/inbox", f"{tmp_path}/alerts"]) == 0
    )
    assert "2020-02-01" in capsys.readouterr().out


@pytest.mark.usefixtures("spark")
def test_missing_feed_error_includes_feed_name(tmp_path, capsys):
    assert main(["parse_region_labels", str(tmp_path)]) == 1
    assert "feed 'regions'" in capsys.readouterr().err
