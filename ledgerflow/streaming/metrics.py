"""Dashboard metrics over decoded events (batch or streaming DataFrames).

Amounts are only ever summed within one currency: the stream carries four
currencies and no exchange rates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.operators.ranking import top_k_per_group


def _count():
    return F.count(F.lit(1))


def volume_over_time(
    events: DataFrame, window: str = "1 hour", time_col: str = "transaction_date", watermark: str | None = None
) -> DataFrame:
    """Event count and amount per event-time window and currency.

    Without ``watermark`` every event counts however late it is (the window
    state is kept; use update output).  With one, windows older than the
    watermark are final and emitted once in append mode, and later events
    for them are dropped.
    """
    if watermark:
        events = events.withWatermark(time_col, watermark)
    return (
        events.groupBy(F.window(F.col(time_col), window).alias("w"), "currency")
        .agg(_count().alias("event_count"), F.sum("amount").alias("total_amount"))
        .select(
            F.col("w.start").alias("window_start"),
            F.col("w.end").alias("window_end"),
            "currency",
            "event_count",
            "total_amount",
        )
    )


def threshold_alerts(volume: DataFrame, threshold: float = 50000.0) -> DataFrame:
    """Window rows whose amount in one currency is strictly above ``threshold``."""
    return volume.where(F.col("total_amount") > F.lit(threshold))


def amount_anomalies(volume: DataFrame, hours: int = 24, deviations: float = 3.0, least: float = 0.01) -> DataFrame:
    """Hours whose amount in a currency is more than ``deviations`` standard deviations off the ``hours`` before.

    ``volume`` holds the current hourly rows of :func:`volume_over_time`.  Hours
    without events, between a currency's first and last, count as zero, so a
    stalled producer shows up too.  An hour needs all its ``hours`` before it.
    """
    ends = volume.groupBy("currency").agg(F.min("window_start").alias("first"), F.max("window_start").alias("last"))
    every = ends.select("currency", F.explode(F.sequence("first", "last", F.expr("interval 1 hour"))).alias("window_start"), F.lit(0.0).alias("total_amount"))
    filled = volume.select(*every.columns).unionByName(every).groupBy("currency", "window_start").agg(F.sum("total_amount").alias("total_amount"))
    before = Window.partitionBy("currency").orderBy("window_start").rowsBetween(-hours, -1)
    judged = filled.select(
        "window_start", "currency", "total_amount",
        F.avg("total_amount").over(before).alias("expected_amount"),
        F.stddev_pop("total_amount").over(before).alias("deviation"),
        F.count(F.lit(1)).over(before).alias("_hours"),
    )
    away = F.abs(F.col("total_amount") - F.col("expected_amount"))
    return judged.where((F.col("_hours") == hours) & (away > deviations * F.col("deviation")) & (away >= least)).drop("_hours")


def status_breakdown(events: DataFrame) -> DataFrame:
    return events.groupBy("transaction_status").agg(_count().alias("event_count"))


def age_distribution(events: DataFrame, band: int = 10) -> DataFrame:
    age_band = (F.floor(F.col("customer_age") / band) * band).cast("int")
    return events.groupBy(age_band.alias("age_band")).agg(_count().alias("event_count"))


def customer_demographics(events: DataFrame, by=("customer_gender", "location_city", "location_country")) -> DataFrame:
    """Events and exact distinct accounts per demographic group (batch)."""
    return events.groupBy(*by).agg(
        _count().alias("event_count"), F.countDistinct("account_id").alias("distinct_accounts")
    )


def approx_distinct_accounts(
    events: DataFrame, window: str = "1 hour", lg_k: int = 14, time_col: str = "transaction_date"
) -> DataFrame:
    """Exact event count and a sketch estimate of distinct accounts per window.

    The HLL sketch keeps at most ``2**lg_k`` small registers per window
    (relative standard error about ``1.04 / sqrt(2**lg_k)``, 0.8% at 14) and
    stores exact hash coupons while a window is small, so quiet hours are
    counted exactly.  Its state merges across partitions and micro-batches.
    """
    return (
        events.groupBy(F.window(F.col(time_col), window).alias("w"))
        .agg(
            _count().alias("event_count"),
            F.hll_sketch_estimate(F.hll_sketch_agg("account_id", lg_k)).alias("approx_accounts"),
        )
        .select(F.col("w.start").alias("window_start"), "event_count", "approx_accounts")
    )


def event_lateness_profile(events: DataFrame, late_after_seconds: int = 600) -> DataFrame:
    """Per UTC event day: events, events arriving more than ``late_after_seconds`` late, worst delay."""
    delay_micros = F.unix_micros("arrived_at") - F.unix_micros("transaction_date")
    delay = F.floor(delay_micros / F.lit(1_000_000)).cast("bigint")
    return (
        events.withColumn("_delay", delay)
        .groupBy(F.to_date("transaction_date").alias("event_date"))
        .agg(
            _count().alias("events"),
            F.count_if(F.col("_delay") > late_after_seconds).alias("late_events"),
            F.max("_delay").alias("max_delay_seconds"),
        )
    )


def hot_accounts_daily(events: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` busiest accounts per UTC event day (ties by account id).

    Counts are pre-aggregated per (day, account), then ranked in two phases so
    a day with millions of active accounts is never sorted in one task.
    """
    per_account = events.groupBy(F.to_date("transaction_date").alias("event_date"), "account_id").agg(
        _count().alias("event_count")
    )
    ranked = top_k_per_group(
        per_account,
        ["event_date"],
        [F.desc("event_count"), F.asc("account_id")],
        k,
        spread_cols=["account_id"],
    )
    return ranked.select("event_date", F.col("rank").cast("int").alias("rank"), "account_id", "event_count")


def quarantine_summary(rejected: DataFrame) -> DataFrame:
    """Rejected lines per producer (second part of the file path) and reason."""
    producer = F.split(F.col("file_path"), "/").getItem(1)
    return rejected.groupBy(producer.alias("producer"), "reason").agg(_count().alias("line_count"))
