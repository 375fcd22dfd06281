"""Bursts of activity per account, kept up to date while events arrive in any order.

Each batch writes the sessions it made or changed, and withdraws those that a
late event joined to an earlier one; the newest row of a session counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from ledgerflow.streaming import decode as D
from ledgerflow.streaming.jobs import compact, drop_redelivered, for_each_batch, latest_rows, write_batch

KEYS = ["account_id", "session_start"]
# A withdrawn session has no end and no counts.
SCHEMA = (
    T.StructType().add("account_id", "string").add("session_start", "timestamp").add("session_end", "timestamp")
    .add("event_count", "long").add("failed_count", "long").add("countries", T.ArrayType(T.StringType()))
)


def _micros(minutes: int) -> int:
    return minutes * 60_000_000


def session_parts(events: DataFrame, minutes: int) -> DataFrame:
    """Events added up per account and clock interval of ``minutes``.

    Events of one interval are less than ``minutes`` apart, so they share a
    session; a busy account is a few rows a day from here on.
    """
    interval = F.floor(F.unix_micros("transaction_date") / _micros(minutes)).alias("interval")
    return events.groupBy("account_id", interval).agg(
        F.min("transaction_date").alias("session_start"),
        F.max("transaction_date").alias("session_end"),
        F.count(F.lit(1)).alias("event_count"),
        F.count_if(F.col("transaction_status") == "failed").alias("failed_count"),
        F.collect_set("location_country").alias("countries"),
    ).drop("interval")


def changed_sessions(parts: DataFrame, known: DataFrame, minutes: int) -> DataFrame:
    """The sessions that ``parts`` make or change among the ``known`` ones, and the known ones that they withdraw."""
    spans = parts.groupBy(F.col("account_id").alias("account")).agg(F.min("session_start").alias("first"), F.max("session_end").alias("last"))
    gap = F.make_dt_interval(mins=F.lit(minutes))
    near = F.col("account_id").eqNullSafe(F.col("account")) & (F.col("session_end") > F.col("first") - gap) & (F.col("session_start") < F.col("last") + gap)
    rows = parts.withColumn("new", F.lit(True)).unionByName(known.join(spans, near, "left_semi").withColumn("new", F.lit(False)))

    in_order = Window.partitionBy("account_id").orderBy("session_start", "session_end")
    before = F.max("session_end").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    begins = F.coalesce(F.unix_micros("session_start") - F.unix_micros("before") >= _micros(minutes), F.lit(True))
    number = F.sum(F.col("begins").cast("int")).over(in_order.rowsBetween(Window.unboundedPreceding, 0))
    numbered = rows.withColumn("before", before).withColumn("begins", begins).withColumn("number", number)
    joined = numbered.groupBy("account_id", "number").agg(
        F.min("session_start").alias("session_start"),
        F.max("session_end").alias("session_end"),
        F.sum("event_count").alias("event_count"),
        F.sum("failed_count").alias("failed_count"),
        F.array_distinct(F.flatten(F.collect_list("countries"))).alias("countries"),
        F.bool_or("new").alias("changed"),
        F.collect_list(F.when(~F.col("new"), F.col("session_start"))).alias("known_starts"),
    ).where("changed")
    gone = joined.select("account_id", F.explode(F.array_remove("known_starts", F.col("session_start"))).alias("session_start"))
    return joined.select(*SCHEMA.names).unionByName(gone, allowMissingColumns=True)


def account_sessions(
    lines: DataFrame, target: str, checkpoint: str, minutes: int = 30, compact_every: int = 100, **kw
) -> StreamingQuery:
    """Group each account's events into sessions; a pause of ``minutes`` or more starts a new one.

    A batch that is replayed starts from the sessions before it and replaces
    its own output, so no event counts twice.  Every ``compact_every`` batches
    the current sessions are published as a snapshot.
    """
    needed = ["file_path", "line_no", "account_id", "transaction_date", "transaction_status", "location_country"]
    events = drop_redelivered(D.accepted_events(D.classify_lines(lines)).select(*needed))

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        if batch_id and batch_id % compact_every == 0:
            compact(spark, target, KEYS, SCHEMA, batch_id - 1)
        parts = session_parts(batch, minutes).persist()
        try:
            known = latest_rows(spark, target, KEYS, SCHEMA, upto=batch_id - 1).where("event_count is not null")
            write_batch(changed_sessions(parts, known, minutes), target, batch_id)
        finally:
            parts.unpersist()

    return for_each_batch(events, handle, checkpoint, **kw)


def current_sessions(spark: SparkSession, target: str) -> DataFrame:
    """One row per session as of the last finished batch."""
    rows = latest_rows(spark, target, KEYS, SCHEMA).where("event_count is not null")
    return rows.select(*SCHEMA.names[:-1], F.size("countries").cast("long").alias("country_count"))
