"""Time-series points and their line-protocol text.

A point is one row: ``measurement``, tag columns, field columns and ``time``.
Points take the event time, not the arrival time, so a replayed event yields
the identical point and rewriting it is harmless.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerflow.functions.parsing import DECIMAL_NUMBER, parse_event_instant
from ledgerflow.streaming.decode import STRICT_JSON, object_keys

DETAIL_MEASUREMENT = "finance_transaction_data"
AMOUNT_MEASUREMENT = "transactions"
DETAIL_TAGS = ("transaction_id", "account_id", "transaction_type", "currency", "branch")
DETAIL_FIELDS = (
    "amount", "transaction_date", "description", "customer_age", "customer_gender", "account_balance",
    "transaction_channel", "transaction_status", "merchant_id", "location_city", "location_country",
)


def to_detail_points(events: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """One detail point per decoded event (needs ``transaction_date_text`` from decoding)."""
    return events.select(
        *keep,
        F.lit(DETAIL_MEASUREMENT).alias("measurement"),
        *[F.col(t).cast("string").alias(t) for t in DETAIL_TAGS],
        F.col("amount").cast("double").alias("amount"),
        F.col("transaction_date_text").alias("transaction_date"),
        "description",
        F.col("customer_age").cast("bigint").alias("customer_age"),
        "customer_gender",
        F.col("account_balance").cast("double").alias("account_balance"),
        "transaction_channel",
        "transaction_status",
        F.coalesce(F.col("merchant_id"), F.lit("None")).alias("merchant_id"),
        "location_city",
        "location_country",
        F.col("transaction_date").alias("time"),
    )


_AMOUNT_SCHEMA = T.StructType(
    [T.StructField(k, T.StringType()) for k in ("transaction_type", "amount", "transaction_date")]
)


def to_amount_points(lines: DataFrame, value_col: str = "value") -> DataFrame:
    """One simple point per line carrying a type (text), a numeric amount and a UTC event time."""
    j = F.from_json(F.col(value_col), _AMOUNT_SCHEMA, STRICT_JSON)
    kind = F.schema_of_variant(F.try_variant_get(F.try_parse_json(F.col(value_col)), "$.transaction_type", "variant"))
    parsed = lines.select(
        object_keys(F.col(value_col)).alias("_keys"),
        F.when(F.coalesce(kind, F.lit("STRING")) == "STRING", j.getField("transaction_type")).alias("type"),
        F.when(j.getField("amount").rlike(DECIMAL_NUMBER), j.getField("amount").try_cast("double")).alias("amount"),
        parse_event_instant(j.getField("transaction_date")).alias("time"),
    )
    return parsed.where(
        F.col("_keys").isNotNull() & F.col("type").isNotNull() & F.col("amount").isNotNull() & F.col("time").isNotNull()
    ).select(F.lit(AMOUNT_MEASUREMENT).alias("measurement"), "type", "amount", "time")


# ---- line protocol -------------------------------------------------------------------------


def _one_line(v: Column) -> Column:
    """Line breaks as the two characters of their escapes: a point is one text line."""
    return F.replace(F.replace(v, F.lit("\n"), F.lit("\\n")), F.lit("\r"), F.lit("\\r"))


def _escape_tag(v: Column) -> Column:
    return _one_line(F.regexp_replace(v, r"([,= ])", r"\\$1"))


def _quote(v: Column) -> Column:
    return F.concat(F.lit('"'), _one_line(F.regexp_replace(v, r'(["\\])', r"\\$1")), F.lit('"'))


def _shortest_double(v: Column) -> Column:
    """Shortest round-trip decimal text without an exponent.

    Spark writes very large and small numbers as digits and exponent; the
    decimal point is placed in those digits, so none is lost.
    """
    text = v.cast("string")
    sign = F.when(F.startswith(text, F.lit("-")), F.lit("-")).otherwise(F.lit(""))
    digits = F.regexp_replace(F.regexp_replace(F.regexp_extract(text, r"([0-9.]+)E", 1), r"\.0$", ""), r"\.", "")
    power = F.regexp_extract(text, r"E(-?[0-9]+)$", 1).try_cast("int")
    whole = F.concat(F.rpad(digits, power + 1, "0"), F.lit("."), F.when(F.length(digits) > power + 1, F.substring(digits, power + 2, F.length(digits))).otherwise("0"))
    part = F.concat(F.lit("0."), F.repeat(F.lit("0"), -power - 1), digits)
    # Few numbers have an exponent: the others are spared the pattern searches.
    return F.when(F.contains(text, F.lit("E")), F.concat(sign, F.when(power >= 0, whole).otherwise(part))).otherwise(text)


def _field_text(name: str, dtype: T.DataType) -> Column:
    c = F.col(name)
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return _shortest_double(c)
    if isinstance(dtype, (T.LongType, T.IntegerType, T.ShortType)):
        return F.concat(c.cast("string"), F.lit("i"))
    if isinstance(dtype, T.BooleanType):
        return F.when(c, F.lit("true")).otherwise(F.lit("false"))
    return _quote(c)


def line_protocol(
    points: DataFrame, tags, fields, measurement_col: str = "measurement", time_col: str = "time", keep: Sequence[str] = ()
) -> DataFrame:
    """One ``line`` per point: measurement, sorted tags, fields in the given order, time in ns.

    Null tags and fields are left out, as the protocol has no null.
    """
    types = {f.name: f.dataType for f in points.schema.fields}
    tag_part = F.concat_ws(
        "", *[F.concat(F.lit(f",{t}="), _escape_tag(F.col(t))) for t in sorted(tags)]
    )
    field_part = F.concat_ws(
        ",", *[F.concat(F.lit(f"{f}="), _field_text(f, types[f])) for f in fields]
    )
    nanos = (F.unix_micros(F.col(time_col)) * F.lit(1000)).cast("string")
    measurement = F.regexp_replace(F.col(measurement_col), r"([, ])", r"\\$1")
    return points.select(
        *keep, F.concat(measurement, tag_part, F.lit(" "), field_part, F.lit(" "), nanos).alias("line")
    )


def detail_lines(points: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    return line_protocol(points, DETAIL_TAGS, DETAIL_FIELDS, keep=keep)


def write_points(lines: DataFrame, target: str, batch_id: int | None = None) -> None:
    """Write line-protocol text in bulk, one file per partition (never one request per point).

    With a ``batch_id`` the batch has its own folder that a replay overwrites
    with the identical lines, so at-least-once delivery stays exact.
    """
    path = target if batch_id is None else f"{target}/batch_id={batch_id}"
    lines.select("line").write.mode("overwrite").text(path)


def send_points(lines: DataFrame, client_factory, batch_size: int = 5000) -> None:
    """Send lines to a time-series store through a client, in batches per partition.

    ``client_factory()`` is called once per partition on the executors and
    must return an object with ``write(list_of_lines)`` and ``close()``.
    """

    def _send(rows):
        client = client_factory()
        try:
            batch = []
            for row in rows:
                batch.append(row["line"])
                if len(batch) >= batch_size:
                    client.write(batch)
                    batch = []
            if batch:
                client.write(batch)
        finally:
            client.close()

    lines.select("line").foreachPartition(_send)
