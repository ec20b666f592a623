"""US state postal codes and Census divisions."""

from __future__ import annotations

import csv
from functools import cache
from importlib import resources

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Postal codes of the territories and freely associated states, which have no Census division.
TERRITORIES = ("AS", "FM", "GU", "MH", "MP", "PR", "PW", "VI")


@cache
def divisions() -> dict[str, str]:
    """Load the state-to-division mapping for the 50 states and DC from the bundled quoted CSV file."""
    lines = (
        resources.files(__package__)
        .joinpath("state_divisions.csv")
        .read_text("utf-8")
        .splitlines()
    )
    return {
        row["state"].strip(): row["division"].strip() for row in csv.DictReader(lines)
    }


def build_division_lookup(spark: SparkSession) -> DataFrame:
    """Return `divisions` as a 51-row lookup table with columns `state` and `division`."""
    return spark.createDataFrame(
        pa.table({"state": list(divisions()), "division": list(divisions().values())})
    )


def census_division(state: Column) -> Column:
    """Look up the Census division for a state code. Returns null for anything but the 50 states and DC."""
    pairs = ",".join(f"{code}:{division}" for code, division in divisions().items())
    return F.try_element_at(F.str_to_map(F.lit(pairs)), state)


def is_postal_code(text: Column) -> Column:
    """Check whether the text exactly matches the upper-case code of a state, DC or a territory."""
    return text.rlike(rf"\A(?:{'|'.join([*divisions(), *TERRITORIES])})\z")
