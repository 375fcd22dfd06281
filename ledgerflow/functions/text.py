"""Text expressions: display names, white-space stripping, digit extraction."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading or trailing Unicode white space (spaces, tabs, newlines, no-break spaces).
_EDGE_SPACE = r"(?U)^\s+|\s+$"


def person_name(first: Column, last: Column) -> Column:
    """"first last"; null when either part is null (SQL concatenation semantics)."""
    return F.concat(first, F.lit(" "), last)


def formal_name(first: Column, last: Column) -> Column:
    """"last, first"; null when either part is null."""
    return F.concat(last, F.lit(", "), first)


def strip_space(col: Column) -> Column:
    """Remove leading and trailing Unicode white space."""
    return F.regexp_replace(col, _EDGE_SPACE, "")


def digits_only(col: Column) -> Column:
    return F.regexp_replace(col, r"[^0-9]", "")


def empty_to_null(col: Column) -> Column:
    return F.when(col != "", col)
