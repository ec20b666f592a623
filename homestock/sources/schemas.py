"""Declared schemas for all feeds. Codes are strings to preserve leading zeros."""

from __future__ import annotations

from collections.abc import Mapping

# Household survey variables: table B25004 counts vacant homes, B25032 occupied ones.
VACANCY_COLUMNS = tuple(f"b25004_{n:03d}e" for n in range(1, 9))
TENURE_COLUMNS = tuple(f"b25032_{n:03d}e" for n in range(1, 24))
# Maps each survey variable to its margin-of-error column.
MARGIN_COLUMNS = {name: f"{name[:-1]}m" for name in VACANCY_COLUMNS + TENURE_COLUMNS}

_SURVEY_KEY_SCHEMA = {
    "geo_name": "string",
    "geo_level": "string",
    "geo_code": "string",
    "survey_year": "int",
}

FEED_SCHEMAS: dict[str, dict[str, str]] = {
    "observations": {
        "indicator_id": "string",
        "region_id": "string",
        "date": "date",
        "value": "double",
        "loaded_at": "timestamp_ntz",
    },
    "regions": dict.fromkeys(("region_id", "region_type", "region"), "string"),
    "indicators": dict.fromkeys(("indicator_id", "indicator", "category"), "string"),
    "zip_crosswalk": {
        "zip": "string",
        "crosswalk_type": "int",
        "geoid": "string",
        "state": "string",
        "res_ratio": "double",
        "tot_ratio": "double",
    },
    "county_fips": dict.fromkeys(
        ("state", "state_fp", "county_fp", "county", "class_fp"), "string"
    ),
    "cbsa_delineation": dict.fromkeys(
        ("cbsa_code", "cbsa_title", "central_outlying"), "string"
    ),
    "metro_map": {
        "region_name": "string",
        "state_name": "string",
        "size_rank": "int",
        "msa_state_name": "string",
    },
    "ruca": {
        "zip_code": "string",
        "state": "string",
        "ruca1": "int",
        "ruca2": "double",
    },
    "acs_vacancy": _SURVEY_KEY_SCHEMA | dict.fromkeys(VACANCY_COLUMNS, "string"),
    "acs_tenure": _SURVEY_KEY_SCHEMA | dict.fromkeys(TENURE_COLUMNS, "string"),
    "acs_margins": _SURVEY_KEY_SCHEMA
    | dict.fromkeys(MARGIN_COLUMNS.values(), "string"),
    "price_index": dict.fromkeys(("series_id", "date", "value"), "string"),
    "feed_files": {
        "file_id": "bigint",
        "feed": "string",
        "file_path": "string",
        "landed_at": "timestamp_ntz",
        "body": "string",
    },
}

# Column names in the source files, where they differ from the declared schema.
PUBLISHED_HEADERS = {
    "ruca": ("ZIP_CODE", "STATE", "RUCA1", "RUCA2"),
    "metro_map": ("RegionName", "StateName", "SizeRank", "MSAStateName"),
    "cbsa_delineation": ("CBSA Code", "CBSA Title", "Central/Outlying County"),
}

# The feeds required to compute the estimate.
ESTIMATE_FEEDS = tuple(
    name
    for name in FEED_SCHEMAS
    if name not in ("indicators", "acs_margins", "feed_files")
)


def to_ddl(columns: Mapping[str, str]) -> str:
    """Convert a mapping of column names to types into a DDL schema string."""
    return ", ".join(f"`{name}` {dtype}" for name, dtype in columns.items())


def find_schema_mismatches(
    expected: Mapping[str, str], actual: Mapping[str, str]
) -> list[str]:
    """Return a message for each expected column that is missing or has the wrong type. Extra columns are ignored."""
    return [
        f"column {name} should be {dtype} but is {actual.get(name, 'absent')}"
        for name, dtype in expected.items()
        if actual.get(name) != dtype
    ]
