"""How many transactions each branch will have on each day to come."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions.calendar import Calendar, as_date
from ledgerflow.sources.tables import Warehouse

SIMPLE_DAYS = 35


def daily_counts(wh: Warehouse, cal: Calendar, first, last) -> DataFrame:
    """(branch_id, date_id, n): distinct transactions per branch and day that has any."""
    days = wh.transactions.where(cal.ids_between(F.col("transaction_date_id"), first, last) & F.col("branch_id").isNotNull())
    once = days.select("branch_id", F.col("transaction_date_id").alias("date_id"), "transaction_id").distinct()
    return once.groupBy("branch_id", "date_id").agg(F.count(F.lit(1)).alias("n"))


def branch_volume_forecast(wh: Warehouse, cal: Calendar, first, last, weeks: int = 12) -> DataFrame:
    """Expected transactions per branch and day from ``first`` to ``last``, learned from the ``weeks`` weeks before.

    A branch's level is its own average day; the course of the week is the
    whole bank's, since a small branch has too few transactions to show one.
    Branches without earlier transactions are expected to have none.
    """
    first, last = as_date(first), as_date(last)
    seen = daily_counts(wh, cal, first - dt.timedelta(days=7 * weeks), first - dt.timedelta(days=1))
    levels = seen.groupBy("branch_id").agg((F.sum("n") / (7 * weeks)).alias("level"))
    weekday = F.pmod("date_id", F.lit(7)).alias("weekday")
    # Seven sums at most, one row in all.
    week = seen.groupBy(weekday).agg(F.sum("n").alias("n")).agg(F.map_from_entries(F.collect_list(F.struct("weekday", "n"))).alias("by_day"), F.sum("n").alias("total"))
    row = week.first()
    shares = [7 * row["by_day"].get(d, 0) / row["total"] if row["total"] else 0.0 for d in range(7)]
    days = F.sequence(F.lit(cal.id_of(first)), F.lit(cal.id_of(last)))
    rows = wh.branch.select("branch_id").join(levels, "branch_id", "left").withColumn("date_id", F.explode(days))
    share = F.element_at(F.array(*[F.lit(s) for s in shares]), F.pmod("date_id", F.lit(7)) + 1)
    return rows.select("branch_id", F.date_add(F.lit(cal.origin), F.col("date_id")).alias("full_date"), (F.coalesce("level", F.lit(0.0)) * share).alias("expected_count"))


def forecast_errors(forecast: DataFrame, wh: Warehouse, cal: Calendar, first, last) -> DataFrame:
    """One row (actual_total, error, simple_error): summed absolute errors once the days have passed.

    The simple forecast repeats each branch's count of SIMPLE_DAYS earlier.
    """
    counts = daily_counts(wh, cal, as_date(first) - dt.timedelta(days=SIMPLE_DAYS), last).withColumn("full_date", cal.day(F.col("date_id"))).drop("date_id")
    earlier = counts.select("branch_id", F.date_add("full_date", SIMPLE_DAYS).alias("full_date"), F.col("n").alias("simple"))
    rows = forecast.join(counts, ["branch_id", "full_date"], "left").join(earlier, ["branch_id", "full_date"], "left").na.fill(0, ["n", "simple"])
    return rows.agg(
        F.sum("n").alias("actual_total"),
        F.sum(F.abs(F.col("expected_count") - F.col("n"))).alias("error"),
        F.sum(F.abs(F.col("simple") - F.col("n"))).cast("double").alias("simple_error"),
    )
