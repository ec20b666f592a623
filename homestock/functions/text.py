"""Strict parsers for numbers, dates and lists stored as strings. Malformed input returns null."""

from __future__ import annotations

import math
import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters with the Unicode White_Space property.
WHITESPACE = (
    "\t\n\x0b\x0c\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

_DECIMAL_PATTERN = r"\A[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"
_INTEGER_PATTERN = r"\A[+-]?[0-9]++\z"
_ISO_DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
_QUOTED_PATTERN = r"""(?:'[^']*+'|"[^"]*+")"""
_QUOTED_LIST_PATTERN = (
    rf"\A\s*+\[\s*+{_QUOTED_PATTERN}(?:\s*+,\s*+{_QUOTED_PATTERN})*+\s*+\]\s*+\z"
)


def strip(text: Column) -> Column:
    """Trim leading and trailing Unicode whitespace."""
    return F.btrim(text, F.lit(WHITESPACE))


def to_number(text: Column) -> Column:
    """Parse a finite decimal number with an optional sign and exponent.

    A plain cast would also accept surrounding whitespace, 'NaN', '1d' and hexadecimal.
    """
    number = text.try_cast("double")
    return F.when(text.rlike(_DECIMAL_PATTERN) & (F.abs(number) < math.inf), number)


def to_integer(text: Column) -> Column:
    """Parse a 32-bit integer."""
    return F.when(text.rlike(_INTEGER_PATTERN), text.try_cast("int"))


def to_date(text: Column) -> Column:
    """Parse a valid date in strict yyyy-MM-dd format."""
    return F.when(text.rlike(_ISO_DATE_PATTERN), text.try_cast("date"))


def to_list(text: Column) -> Column:
    """Parse a non-empty list of quoted strings, such as `['WA', 'OR']`, into an array."""
    quoted_items = F.regexp_extract_all(text, F.lit(_QUOTED_PATTERN), 0)
    items = F.transform(
        quoted_items, lambda item: item.substr(F.lit(2), F.length(item) - 2)
    )
    return F.when(text.rlike(_QUOTED_LIST_PATTERN), items)


def extract_partition_value(path: Column | str, name: str) -> Column:
    """Extract the value of a Hive-style `name=value` partition directory from a path."""
    return F.nullif(
        F.regexp_extract(path, rf"(?:^|/){re.escape(name)}=([^/]*)/", 1), F.lit("")
    )
