"""Place name parsing. Catalogue labels have the format `code; state; metro; county; city`; fields may be omitted."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from homestock.functions.states import is_postal_code
from homestock.functions.text import strip


def _is_county_token(token: Column) -> Column:
    return token.rlike("(?i)county")


def split_label(label: Column | str) -> Column:
    """Split a label on semicolons into trimmed tokens, keeping empty ones."""
    return F.transform(F.split(label, ";"), strip)


def label_zip(label: Column | str) -> Column:
    """Extract the ZIP code as the first full sequence of five or more digits."""
    return F.regexp_substr(label, F.lit("[0-9]{5,}"))


def extract_state(tokens: Column) -> Column:
    """Return the first token that is a state or territory postal code."""
    return F.get(F.filter(tokens, is_postal_code), 0)


def extract_county(tokens: Column) -> Column:
    """Return the first token containing 'county'. Parishes and boroughs are not recognised."""
    return F.get(F.filter(tokens, _is_county_token), 0)


def extract_city(tokens: Column) -> Column:
    """Return the last token of a four- or five-token label. Shorter labels have no city."""
    return F.when(F.size(tokens).between(4, 5), F.try_element_at(tokens, F.lit(-1)))


def extract_metro(tokens: Column) -> Column:
    """Return the third token of a label with more than three tokens, unless that token is the county."""
    third_token = F.get(tokens, 2)
    return F.when((F.size(tokens) > 3) & ~_is_county_token(third_token), third_token)


def leading_town(cbsa_title: Column | str) -> Column:
    """Extract the first town from a CBSA title such as `Town-Town, ST-ST`."""
    return F.regexp_extract(cbsa_title, r"\A[^-,]*", 0)


def extract_zcta_zip(geo_name: Column | str) -> Column:
    """Extract the ZIP code from a survey geography name such as `ZCTA5 01234`."""
    return F.get(F.split(geo_name, " "), 1)


def map_label(zip_code: Column | str) -> Column:
    """Append the country to a ZIP code so that map charts can geocode it."""
    return F.concat(zip_code, F.lit(", United States"))
