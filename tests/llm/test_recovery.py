"""Tests that jobs return the same rows when shuffle files are lost mid-run."""

import pytest

import corpus_pipeline
from homestock.llm import queries
from tests.outages import losing_shuffles
from tests.support import collect_sorted_tuples


@pytest.mark.parametrize(
    "job",
    [queries.deduplicated_lines, queries.repeated_substrings, corpus_pipeline.run],
)
def test_output_is_unchanged_after_shuffle_file_loss(spark, tables, job):
    input_dir = str(tables / "sf0.001")
    expected = collect_sorted_tuples(job(spark, input_dir))
    with losing_shuffles(spark):
        assert collect_sorted_tuples(job(spark, input_dir)) == expected
