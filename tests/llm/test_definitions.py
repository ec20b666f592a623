"""Tests that corpus jobs with a reference SQL definition match its output exactly."""

import pytest

from homestock.llm import queries
from tests.llm.support import EDGE_CASE_TEXTS, make_numbered_documents, read_sample_rows
from tests.support import assert_same_rows, run_sql_definition, collect_sorted_tuples


@pytest.mark.parametrize(
    "job", [queries.deduplicated_lines, queries.near_duplicate_groups]
)
def test_job_matches_sql_definition(spark, tables, tmp_path, job):
    texts = [
        row["text"] for row in read_sample_rows(tables / "sf0.001")
    ] + 2 * EDGE_CASE_TEXTS
    make_numbered_documents(spark, texts).toPandas().to_parquet(
        tmp_path / "documents.parquet"
    )
    result = job(spark, str(tmp_path))
    expected = run_sql_definition(tmp_path, job.__name__).sort_by("doc_id")
    assert result.columns == expected.column_names
    assert collect_sorted_tuples(result) == [
        tuple(row.values()) for row in expected.to_pylist()
    ]


@pytest.mark.parametrize(
    "job", [queries.nearest_vectors, queries.hard_negatives, queries.top_collocations]
)
def test_job_matches_sql_definition_on_sample_corpus(spark, corpus, job):
    expected = run_sql_definition(corpus, job.__name__)
    assert expected.num_rows > 0
    assert_same_rows(job(spark, corpus), expected)
