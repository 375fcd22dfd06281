"""What happened to account balances between snapshots.

Snapshots and transactions are first reduced to one row per account and day.
An account then has at most as many rows as the calendar has days, however many
transactions it holds, and running sums over its days replace range joins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from ledgerflow.functions.calendar import Calendar
from ledgerflow.functions.txn_types import category, is_known
from ledgerflow.sources.tables import Warehouse

FLOW = "decimal(25,2)"


def _by_day() -> WindowSpec:
    return Window.partitionBy("account_id").orderBy("date_id")


def account_days(wh: Warehouse, cal: Calendar) -> DataFrame:
    """Per account and calendar day: net ``flow`` of its transactions, and its snapshot ``balance`` if there is one.

    Credits add and debits subtract; copies of a transaction count once.  Of
    several snapshots of a day, that with the largest id counts.
    """
    kind = F.col("transaction_type_id")
    posted = wh.transactions.where(cal.covers(F.col("transaction_date_id")) & F.col("account_id").isNotNull() & is_known(kind))
    once = posted.select("transaction_id", "account_id", F.col("transaction_date_id").alias("date_id"), kind, "amount").dropDuplicates(["transaction_id"])
    signed = F.when(category(kind) == "Credit", F.col("amount")).otherwise(-F.col("amount"))
    flows = once.groupBy("account_id", "date_id").agg(F.sum(signed).alias("flow"), F.lit(None).cast("decimal(15,2)").alias("balance"))
    known = wh.balances.where(cal.covers(F.col("date_id")) & F.col("account_id").isNotNull())
    snapshots = known.groupBy("account_id", "date_id").agg(F.lit(0).cast(FLOW).alias("flow"), F.max_by("balance", "snapshot_id").alias("balance"))
    both = flows.unionByName(snapshots).groupBy("account_id", "date_id")
    return both.agg(F.sum("flow").cast(FLOW).alias("flow"), F.max("balance").alias("balance"))


def balance_reconciliation(wh: Warehouse, cal: Calendar) -> DataFrame:
    """Snapshots whose change since the account's previous one isn't what its transactions add up to."""
    running = account_days(wh, cal).withColumn("total", F.sum("flow").over(_by_day())).where("balance is not null")
    opening = F.lag(F.struct("date_id", "balance", "total")).over(_by_day())
    pairs = running.withColumn("opening", opening).where("opening is not null")
    flow = (F.col("total") - F.col("opening.total")).cast(FLOW)
    return pairs.select(
        "account_id",
        cal.day(F.col("opening.date_id")).alias("opening_date"),
        cal.day(F.col("date_id")).alias("closing_date"),
        F.col("opening.balance").alias("opening_balance"),
        F.col("balance").alias("closing_balance"),
        flow.alias("net_flow"),
        (F.col("balance") - F.col("opening.balance") - flow).cast("decimal(26,2)").alias("difference"),
    ).where("difference <> 0")


def average_daily_balances(wh: Warehouse, cal: Calendar) -> DataFrame:
    """Per account and month: days with a balance, their average and lowest balance, and the days below zero.

    A balance holds from its day to the day before the next change, so a month
    adds up a few stretches instead of its single days.
    """
    running = account_days(wh, cal).withColumn("total", F.sum("flow").over(_by_day()))
    mark = F.when(F.col("balance").isNotNull(), F.struct("balance", "total"))
    held = running.withColumn("mark", F.last(mark, ignorenulls=True).over(_by_day())).withColumn("until", F.lead("date_id", 1, cal.size + 1).over(_by_day()) - 1)
    stretches = held.where("mark is not null").select(
        "account_id",
        (F.col("mark.balance") + F.col("total") - F.col("mark.total")).cast("decimal(26,2)").alias("amount"),
        cal.day(F.col("date_id")).alias("first"),
        cal.day(F.col("until")).alias("last"),
    )
    months = F.explode(F.sequence(F.trunc("first", "month"), F.trunc("last", "month"), F.expr("interval 1 month")))
    by_month = stretches.withColumn("month_start", months)
    days = F.datediff(F.least("last", F.last_day("month_start")), F.greatest("first", "month_start")) + 1
    found = by_month.withColumn("days", days).groupBy("account_id", "month_start").agg(
        F.sum("days").cast("int").alias("days"),
        F.sum(F.col("amount") * F.col("days")).alias("total"),
        F.min("amount").alias("lowest_balance"),
        F.sum(F.when(F.col("amount") < 0, F.col("days")).otherwise(0)).cast("int").alias("overdrawn_days"),
    )
    return found.select("account_id", "month_start", "days", (F.col("total").cast("double") / F.col("days")).alias("avg_balance"), "lowest_balance", "overdrawn_days")
