"""The warehouse calendar.

The date dimension holds one row per day and numbers days consecutively:
``date_id`` 1 is the first day, each next day adds one.  Because the key is
that dense, a date id can be turned into its day (and a day range into an id
range) with arithmetic.  Reports therefore never join the fact table to the
date dimension: a date filter becomes a ``date_id BETWEEN lo AND hi`` filter
that Parquet pushes into the scan, and ids outside the calendar, or null,
simply have no day.
"""

from __future__ import annotations

import calendar as _pycal
import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def as_date(value: dt.date | str) -> dt.date:
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(value)


def _minus_years(day: dt.date, years: int) -> dt.date:
    """Same day ``years`` earlier, clamped to the month's end (as add_months does)."""
    year = day.year - years
    last = _pycal.monthrange(year, day.month)[1]
    return dt.date(year, day.month, min(day.day, last))


@dataclass(frozen=True)
class Calendar:
    """Days ``start`` .. ``end`` inclusive, with ``date_id`` 1 for ``start``."""

    start: dt.date
    end: dt.date

    @classmethod
    def years_to(cls, as_of: dt.date | str, years: int = 5) -> "Calendar":
        """The standard warehouse calendar: ``years`` years up to and including ``as_of``."""
        end = as_date(as_of)
        return cls(_minus_years(end, years), end)

    @property
    def size(self) -> int:
        return (self.end - self.start).days + 1

    @property
    def origin(self) -> dt.date:
        """The day whose id would be 0."""
        return self.start - dt.timedelta(days=1)

    def id_of(self, day: dt.date | str) -> int:
        return (as_date(day) - self.origin).days

    def id_range(self, first: dt.date | str, last: dt.date | str) -> tuple[int, int]:
        """Ids of the days first..last that lie inside the calendar (may be empty)."""
        return max(self.id_of(first), 1), min(self.id_of(last), self.size)

    def covers(self, date_id: Column) -> Column:
        return date_id.between(1, self.size)

    def ids_between(self, date_id: Column, first, last) -> Column:
        lo, hi = self.id_range(first, last)
        return date_id.between(lo, hi)

    def day(self, date_id: Column) -> Column:
        """The calendar day of a date id; null when the id is null or outside."""
        return F.when(self.covers(date_id), F.date_add(F.lit(self.origin), date_id.cast("int")))

    def dimension(self, spark: SparkSession) -> DataFrame:
        """The date dimension: one row per day, generated in parallel."""
        ids = spark.range(1, self.size + 1, numPartitions=max(1, self.size // 100_000 + 1))
        day = F.date_add(F.lit(self.origin), F.col("id").cast("int"))
        dow = F.dayofweek("full_date") - 1  # Spark counts Sunday as 1
        return (
            ids.select(F.col("id").cast("int").alias("date_id"), day.alias("full_date"))
            .select(
                "date_id",
                "full_date",
                F.dayofmonth("full_date").alias("day"),
                F.month("full_date").alias("month"),
                F.quarter("full_date").alias("quarter"),
                F.year("full_date").alias("year"),
                dow.alias("day_of_week"),
                dow.isin(0, 6).alias("is_weekend"),
                F.lit(False).alias("is_holiday"),
            )
        )


def calendar_dimension(spark: SparkSession, as_of, years: int = 5) -> DataFrame:
    """One row per day for ``years`` years up to ``as_of``, both ends included."""
    return Calendar.years_to(as_of, years).dimension(spark)


def uncovered_date_ids(df: DataFrame, column: str, cal: Calendar) -> DataFrame:
    """Distinct date ids of ``df`` (null included) that have no calendar day, with row counts."""
    key = F.col(column)
    return (
        df.where(~cal.covers(key) | key.isNull())
        .groupBy(key.alias("date_id"))
        .agg(F.count(F.lit(1)).alias("row_count"))
    )
