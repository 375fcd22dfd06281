"""Cleaning and conforming steps of the batch ETL.

Each step is a ``DataFrame -> DataFrame`` function to chain with
``DataFrame.transform``.  All parsing is per row with Spark expressions, so
one bad value drops (or nulls) its own row and never fails the job.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.functions.parsing import parse_amount, parse_document_instant
from ledgerflow.functions.text import strip_space

DEFAULT_SEED = "ledgerflow"
DIRECTIONS = ("credit", "debit")
REQUIRED_FIELDS = ("transaction_id", "customer_id", "amount", "transaction_type", "timestamp")
NORMALIZED_FIELDS = (
    "transaction_id", "customer_id", "amount", "transaction_type", "timestamp",
    "currency", "account_type", "branch", "description",
)
_EVEN_HEX = ("0", "2", "4", "6", "8", "a", "c", "e")


def direction_of(doc_id, seed: str = DEFAULT_SEED):
    """'credit' or 'debit' from an MD5 of seed and document id: stable across reruns and retries."""
    digest = F.md5(F.concat(F.lit(seed), doc_id.cast("string")))
    return F.when(F.substring(digest, 32, 1).isin(*_EVEN_HEX), F.lit("credit")).otherwise(F.lit("debit"))


def assign_direction(df: DataFrame, seed: str = DEFAULT_SEED, id_col: str = "_id") -> DataFrame:
    """Replace ``transaction_type`` with a synthetic, reproducible credit/debit direction."""
    return df.withColumn("transaction_type", direction_of(F.col(id_col), seed))


def normalize_documents(df: DataFrame, seed: str = DEFAULT_SEED, keep: Sequence[str] = ()) -> DataFrame:
    """The nine ETL fields; absent transaction id falls back to ``_id``, absent customer to ''."""
    return df.select(
        *keep,
        F.coalesce(F.col("transaction_id"), F.col("_id")).alias("transaction_id"),
        F.coalesce(F.col("customer_id"), F.lit("")).alias("customer_id"),
        "amount",
        direction_of(F.col("_id"), seed).alias("transaction_type"),
        "timestamp",
        "currency",
        "account_type",
        "branch",
        "description",
    )


def stringify_keys(df: DataFrame, cols: Sequence[str] = ("customer_id",)) -> DataFrame:
    """Integer keys as plain decimal text, so text and numeric keys compare alike."""
    return df.withColumns({c: F.col(c).cast("string") for c in cols})


def drop_incomplete(df: DataFrame, required: Sequence[str] = REQUIRED_FIELDS) -> DataFrame:
    return df.na.drop(subset=list(required))


def coerce_timestamps(df: DataFrame, col: str = "timestamp", out: str = "ts") -> DataFrame:
    """Parse the timestamp text to an instant (``out``); drop rows that do not parse."""
    return df.withColumn(out, parse_document_instant(F.col(col))).where(F.col(out).isNotNull())


def coerce_amounts(df: DataFrame, col: str = "amount") -> DataFrame:
    """Parse the amount text to a double in place; drop rows that do not parse."""
    return df.withColumn(col, parse_amount(F.col(col))).where(F.col(col).isNotNull())


def lowercase_columns(df: DataFrame) -> DataFrame:
    lowered = [c.lower() for c in df.columns]
    if len(set(lowered)) != len(lowered):
        raise ValueError(f"column names differ only in case: {df.columns}")
    return df.toDF(*lowered)


def dedupe_customers(df: DataFrame, key: str = "customer_id", order_by: str = "row_seq") -> DataFrame:
    """The first row (smallest ``order_by``) per key, all columns unchanged.

    ``min_by`` is an ordinary aggregate with map-side partial aggregation, so
    a key repeated millions of times is reduced before the shuffle.
    """
    others = [c for c in df.columns if c != key]
    first = df.groupBy(key).agg(F.min_by(F.struct(*others), F.col(order_by)).alias("_first"))
    return first.select(key, *[F.col(f"_first.{c}").alias(c) for c in others]).select(*df.columns)


def fill_customer_defaults(df: DataFrame) -> DataFrame:
    """Null name or email becomes 'Unknown', then both are stripped; null phone becomes ten zeros."""
    return df.withColumns(
        {
            "full_name": strip_space(F.coalesce(F.col("full_name"), F.lit("Unknown"))),
            "email": strip_space(F.coalesce(F.col("email"), F.lit("Unknown"))),
            "phone": F.coalesce(F.col("phone"), F.lit("0000000000")),
        }
    )


def observed_date_dimension(
    clean: DataFrame, ts_col: str = "ts", order_col: str = "_id", existing: DataFrame | None = None
) -> DataFrame:
    """Distinct UTC dates of ``ts_col``, numbered 1, 2, ... by first appearance in ``order_col`` order.

    With ``existing`` (an earlier date dimension) known dates keep their id
    and new dates continue after the largest one.  The numbering window runs
    over one row per distinct date, a table bounded by the calendar span, not
    by the number of transactions.
    """
    first_seen = clean.groupBy(F.to_date(F.col(ts_col)).alias("date")).agg(F.min(order_col).alias("_first"))
    base = 0
    if existing is not None:
        first_seen = first_seen.join(existing.select("date"), "date", "left_anti")
        base = existing.agg(F.coalesce(F.max("date_id"), F.lit(0)).alias("m")).first()["m"]
    numbered = first_seen.select(
        "date",
        (F.row_number().over(Window.orderBy("_first")) + F.lit(base)).cast("bigint").alias("date_id"),
    )
    dates = numbered.select(
        "date",
        F.year("date").alias("year"),
        F.month("date").alias("month"),
        F.dayofmonth("date").alias("day"),
        "date_id",
    )
    if existing is not None:
        dates = existing.select(*dates.columns).unionByName(dates)
    return dates


FACT_COLUMNS = ("transaction_id", "customer_id", "date_id", "amount", "transaction_type")


def build_fact(clean: DataFrame, dates: DataFrame, ts_col: str = "ts", keep: Sequence[str] = ()) -> DataFrame:
    """Attach each cleaned transaction's date id and keep the five fact columns.

    The date dimension has one row per calendar day seen, so broadcasting it
    is bounded by the calendar span.
    """
    with_date = clean.withColumn("date", F.to_date(F.col(ts_col)))
    return with_date.join(F.broadcast(dates.select("date", "date_id")), "date").select(*keep, *FACT_COLUMNS)


def enrich_with_customers(facts: DataFrame, customers: DataFrame, order_col: str = "_id", limit: int = 10) -> DataFrame:
    """The first ``limit`` facts in ``order_col`` order with their customer's details (left join)."""
    first = facts.orderBy(order_col).limit(limit)
    details = customers.select("customer_id", "full_name", "email", "phone", "created_at")
    return first.join(details, "customer_id", "left").select(
        *FACT_COLUMNS, "full_name", "email", "phone", "created_at"
    )
