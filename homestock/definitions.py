"""Reference SQL implementations of the jobs, written for DuckDB.

Each definition lives in a `sql` directory next to the Spark code and favours clarity over scalability.
Tests compare its output with the Spark output. A definition references feeds by name and declares its
dependencies on other definitions with a `-- uses: name, name` line.
"""

from __future__ import annotations

import re
from functools import cache
from importlib import resources

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)

# Fact table variants, each mapping a default definition to the one that overrides it.
_FACT_VARIANTS = {
    "recent_fact_with_rents": {"settings": "recent_settings"},
    "fact_with_delivery": {
        "settings": "extended_settings",
        "usable_readings": "readings_with_delivery",
    },
    "fact_before_2023": {"usable_readings": "readings_before_2023"},
}


def build_query(name: str, **overrides: str) -> str:
    """Build a self-contained query for the named result, optionally overriding some CTEs with other definitions."""
    if name in _FACT_VARIANTS:
        return _build_cte_query("fact_table", _FACT_VARIANTS[name] | overrides)
    return _build_cte_query(name, overrides)


def _build_cte_query(name: str, overrides: dict[str, str]) -> str:
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        if cte_name in _FACT_VARIANTS:
            ctes[cte_name] = build_query(cte_name)
        elif cte_name not in ctes:
            sql = _load_sql_files()[overrides.get(cte_name, cte_name)]
            for dependency_list in _USES_PATTERN.findall(sql):
                for dependency in dependency_list.split(", "):
                    add_cte(dependency)
            ctes[cte_name] = sql

    add_cte(name)
    return (
        "WITH "
        + ",\n".join(f"{alias} AS (\n{sql})" for alias, sql in ctes.items())
        + f"\nSELECT * FROM {name}"
    )


@cache
def _load_sql_files() -> dict[str, str]:
    sql_dirs = (package / "sql" for package in resources.files(__package__).iterdir())
    files = (
        file for sql_dir in sql_dirs if sql_dir.is_dir() for file in sql_dir.iterdir()
    )
    return {file.name.removesuffix(".sql"): file.read_text("utf-8") for file in files}
