"""Decoding raw event lines.

A line is accepted when it is a JSON object holding all sixteen event keys,
its amount is a number (or a string holding a decimal number), its customer
age a JSON integer, and its transaction date an ISO-8601 UTC instant ending
in ``Z``.  Every other line goes to a quarantine with one reason:
``empty``, ``malformed`` (not a JSON object), ``missing_key`` or
``bad_value``.  Nothing is ever deduplicated on ``transaction_id``: ids are
random and repeat.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerflow.functions.parsing import DECIMAL_NUMBER, parse_event_instant
from ledgerflow.schemas import EVENT_KEYS

LINE_SCHEMA = T.StructType(
    [
        T.StructField("file_path", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("value", T.StringType()),
        T.StructField("arrived_at", T.TimestampType()),
    ]
)

# Every key read as text (numbers arrive as their text), except the age, which must be a JSON integer.
_PARSE_SCHEMA = T.StructType(
    [T.StructField(k, T.IntegerType() if k == "customer_age" else T.StringType()) for k in EVENT_KEYS]
)

# A character that is no Unicode white space.
NO_SPACE = r"(?U)\S"

# Text in single quotes is not JSON; its fields read as null.
STRICT_JSON = {"allowSingleQuotes": "false"}

EVENT_COLUMNS = (
    "transaction_id", "account_id", "transaction_type", "amount", "currency", "transaction_date",
    "description", "branch", "customer_age", "customer_gender", "account_balance",
    "transaction_channel", "transaction_status", "merchant_id", "location_city", "location_country",
)


def object_keys(value: Column) -> Column:
    """Keys of a text that is one JSON object and nothing else; null otherwise."""
    alone = F.json_array_length(F.concat(F.lit("["), value, F.lit("]"))) == 1
    return F.when(alone, F.json_object_keys(value))


def _decimal_text(col: Column) -> Column:
    return F.when(col.rlike(DECIMAL_NUMBER), col.try_cast("double"))


def classify_lines(lines: DataFrame, value_col: str = "value") -> DataFrame:
    """Adds ``_j`` (parsed fields), ``_amount``, ``_date`` and ``reason`` (null when accepted)."""
    value = F.col(value_col)
    parts = F.struct(object_keys(value).alias("_keys"), F.from_json(value, _PARSE_SCHEMA, STRICT_JSON).alias("_j"))
    # Parsing happens once, inside a one-element generator: the optimizer
    # cannot push the accept/reject filter below it, which would otherwise
    # inline (and repeat) the JSON parsing in the filter condition.
    with_parts = lines.select("*", F.inline(F.array(parts))).withColumns(
        {
            "_amount": _decimal_text(F.col("_j.amount")),
            "_date": parse_event_instant(F.col("_j.transaction_date")),
        }
    )
    # A field that has a value has its key; only empty ones are looked up.
    missing = reduce(or_, [F.col(f"_j.{k}").isNull() & ~F.array_contains("_keys", k) for k in EVENT_KEYS])
    bad = F.col("_amount").isNull() | F.col("_j.customer_age").isNull() | F.col("_date").isNull()
    reason = (
        F.when(F.col("_keys").isNull(), F.when(value.isNull() | ~value.rlike(NO_SPACE), F.lit("empty")).otherwise("malformed"))
        .when(missing, F.lit("missing_key"))
        .when(bad, F.lit("bad_value"))
    )
    return with_parts.withColumn("reason", reason)


def _event_columns(raw_date: bool) -> list[Column]:
    cols = []
    for k in EVENT_COLUMNS:
        if k == "amount":
            cols.append(F.col("_amount").alias("amount"))
        elif k == "transaction_date":
            cols.append(F.col("_date").alias("transaction_date"))
        elif k == "customer_age":
            cols.append(F.col("_j.customer_age").alias("customer_age"))
        elif k == "account_balance":
            cols.append(F.col("_j.account_balance").try_cast("double").alias("account_balance"))
        else:
            cols.append(F.col(f"_j.{k}").alias(k))
    if raw_date:
        cols.append(F.col("_j.transaction_date").alias("transaction_date_text"))
    return cols


def event_fields(classified: DataFrame, keep: Sequence[str], raw_date: bool = False) -> DataFrame:
    """Every classified line with its event columns, which mean nothing where the line was rejected."""
    return classified.select(*keep, *_event_columns(raw_date))


def accepted_events(
    classified: DataFrame, keep: Sequence[str] = ("file_path", "line_no"), raw_date: bool = False
) -> DataFrame:
    return event_fields(classified.where(F.col("reason").isNull()), keep, raw_date)


def rejected_lines(classified: DataFrame, keep: Sequence[str] = ("file_path", "line_no", "value")) -> DataFrame:
    return classified.where(F.col("reason").isNotNull()).select(*keep, "reason")


def decode_events(
    lines: DataFrame, keep: Sequence[str] = ("file_path", "line_no"), raw_date: bool = False
) -> tuple[DataFrame, DataFrame]:
    """(events, quarantine) from raw lines; ``keep`` lists input columns carried onto events."""
    classified = classify_lines(lines)
    return accepted_events(classified, keep, raw_date), rejected_lines(classified)
