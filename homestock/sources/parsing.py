"""Shared helpers for parsing raw file contents."""

from __future__ import annotations


def named_field_sql(name: str) -> str:
    """Build SQL that selects the `fields` element at the first position of `name` in `header`, or null if absent."""
    return f"get(fields, int(array_position(header, '{name}')) - 1)"
