"""Expressions that validate and convert fields of raw text lines.

Raw rating and catalogue lines are dirty: white space and carriage returns
around fields, blank lines, non-numeric values, ``nan`` and ``inf`` ratings.
These expressions decide validity without Python code, so parsing stays in
the JVM and scales with the scan.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Space, tab and carriage return around a line or a field.
_EDGE_WS = r"^[ \t\r]+|[ \t\r]+$"
# An integer: optional sign and decimal digits (leading zeros allowed).
INT_PATTERN = r"^[+-]?[0-9]+$"
# A decimal number: optional sign, digits with an optional fraction (or a bare
# fraction), optional exponent. Words such as nan, inf or NA never match.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def strip_ws(col: Column) -> Column:
    """Remove space, tab and CR from both ends of a string."""
    return F.regexp_replace(col, _EDGE_WS, "")


def split_trimmed(col: Column, separator_regex: str) -> Column:
    """Trim a line, split it on a separator regex and trim every field."""
    return F.transform(F.split(strip_ws(col), separator_regex, -1), strip_ws)


def field(fields: Column, index: int) -> Column:
    """The 0-based field of a split line, or null when the line is shorter."""
    return F.get(fields, index)


def as_int64(text: Column) -> Column:
    """Parse a signed 64-bit integer; null unless the text is exactly one."""
    return F.when(text.rlike(INT_PATTERN), text.try_cast("bigint"))


def is_finite_double(value: Column) -> Column:
    """True for a non-null double that is neither NaN nor infinite."""
    return (value.isNotNull() & ~F.isnan(value)
            & (F.abs(value) != F.lit(float("inf"))))


def as_finite_double(text: Column) -> Column:
    """Parse a finite decimal number; null for words, NaN, infinity or overflow."""
    parsed = F.when(text.rlike(DECIMAL_PATTERN), text.try_cast("double"))
    return F.when(is_finite_double(parsed), parsed)
