"""Lenient parsers for dirty text: amounts and timestamps.

Each parser returns null for text it does not accept, never fails a row,
and never calls Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerflow.functions.text import strip_space

# A plain decimal number: sign, digits with optional fraction (or a fraction alone), exponent.
DECIMAL_NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
# Infinity spelled inf or infinity, any case, optional sign.
INFINITY = r"(?i)^[+-]?inf(inity)?\z"
# ISO-8601 with T, optional fraction of up to six digits, and a Z or +hh:mm offset.
ISO_WITH_ZONE = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})\z"
# Space-separated date and time without zone, taken as UTC.
PLAIN_DATETIME = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\z"
# ISO-8601 UTC instant ending in Z, any fraction.
ISO_UTC = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?Z\z"


def parse_amount(text: Column) -> Column:
    """A double from decimal text; null for anything else (NaN, 1,200, 1d, ...)."""
    s = strip_space(text)
    sign = F.when(F.substring(s, 1, 1) == "-", F.lit(-1.0)).otherwise(F.lit(1.0))
    return (
        F.when(s.rlike(DECIMAL_NUMBER), s.try_cast("double"))
        .when(s.rlike(INFINITY), sign * F.lit(float("inf")))
    )


def parse_document_instant(text: Column) -> Column:
    """The instant of a document timestamp, or null.

    Accepts ISO-8601 with a zone (converted to UTC) and ``yyyy-MM-dd HH:mm:ss``
    read as UTC.  Impossible dates such as February 30 give null.  The result
    does not depend on the session time zone.
    """
    as_utc = F.concat(F.regexp_replace(text, " ", "T"), F.lit("Z"))
    return (
        F.when(text.rlike(ISO_WITH_ZONE), F.try_to_timestamp(text))
        .when(text.rlike(PLAIN_DATETIME), F.try_to_timestamp(as_utc))
    )


def parse_event_instant(text: Column) -> Column:
    """An ISO-8601 UTC instant ending in Z, or null."""
    return F.when(text.rlike(ISO_UTC), F.try_to_timestamp(text))


def parse_local_datetime(text: Column, formats) -> Column:
    """A wall-clock timestamp (no zone) from the first format that parses, or null."""
    parsed = [F.try_to_timestamp(text, F.lit(fmt)) for fmt in formats]
    return F.coalesce(*parsed).cast("timestamp_ntz")
