"""Fixtures for the corpus operators."""

import re

import pytest
from pyspark.sql import DataFrameWriter


@pytest.fixture(scope="session")
def corpus(tables):
    """Return the directory of the 1,000-document sample corpus."""
    return str(tables / "sf0.01")


@pytest.fixture
def only_built_in_functions(monkeypatch):
    """Fail the test if the physical plan of any Parquet write uses Python execution or a cross join."""
    plans = []
    original_parquet = DataFrameWriter.parquet

    def record_plan_and_write(writer, *args, **kwargs):
        plans.append(writer._df._jdf.queryExecution().executedPlan().toString())
        original_parquet(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_plan_and_write)
    yield
    assert plans
    assert not re.findall(
        "Python|Pandas|Arrow|ExistingRDD|Cartesian|NestedLoop", "".join(plans)
    )
