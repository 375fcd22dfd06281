"""Customer activity at branches, and deposits that are split to stay small."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerflow.functions.calendar import Calendar
from ledgerflow.sources.commits import CommitLog, new_run_id
from ledgerflow.sources.tables import Warehouse

ACTIVITY = T.StructType().add("branch_id", "long").add("customer_id", "long").add("date_id", "integer")
DEPOSIT = 1


def add_activity(wh: Warehouse, cal: Calendar, store: CommitLog, first=None, last=None) -> DataFrame:
    """Store who was active at which branch on the days ``first`` to ``last`` (all by default); returns all stored activity.

    Only facts of these days are read, and earlier days stay as they are.  A
    day may be added again when late facts have come.
    """
    days = cal.ids_between(F.col("transaction_date_id"), first or cal.start, last or cal.end)
    seen = wh.transactions.where(days & F.col("account_id").isNotNull()).select("account_id", "branch_id", F.col("transaction_date_id").alias("date_id")).distinct()
    holders = wh.account.where("customer_id is not null").select("account_id", "customer_id")
    known = seen.join(holders, "account_id").join(wh.branch.select("branch_id"), "branch_id", "left_semi")
    run = new_run_id()
    # Files of neighbouring days: a date range reads only the row groups that hold it.
    by_day = known.select(*ACTIVITY.names).distinct().repartitionByRange("date_id").sortWithinPartitions("date_id", "branch_id")
    store.write("activity", run, by_day)
    store.commit(run, ["activity"])
    return store.read_all("activity", ACTIVITY)


def distinct_customers(activity: DataFrame, cal: Calendar, first, last, branches: DataFrame | None = None, by: str = "branch_id") -> DataFrame:
    """Exact number of customers active from ``first`` to ``last`` per branch, or per column ``by`` of ``branches`` such as the region."""
    seen = activity.where(cal.ids_between(F.col("date_id"), first, last))
    if branches is not None:
        seen = seen.join(branches.select(*{"branch_id", by}), "branch_id")
    return seen.select(by, "customer_id").distinct().groupBy(by).agg(F.count(F.lit(1)).alias("customers"))


def active_customers(activity: DataFrame, cal: Calendar, spans: tuple[int, ...] = (1, 7, 30, 90)) -> DataFrame:
    """Per branch and day the distinct customers active in the last 1, 7, 30 and 90 days.

    A customer counts from an active day on until the span has passed or the
    next active day takes over, so each active day adds one at its start and
    takes one off at its end; running sums of these steps are the counts.
    """
    visits = Window.partitionBy("branch_id", "customer_id").orderBy("date_id")
    after = activity.distinct().withColumn("next_id", F.lead("date_id").over(visits))
    ends = [F.struct(F.least(F.col("date_id") + n, F.col("next_id")).alias("day"), F.lit(n).alias("span"), F.lit(-1).alias("step")) for n in spans]
    starts = [F.struct(F.col("date_id").alias("day"), F.lit(n).alias("span"), F.lit(1).alias("step")) for n in spans]
    steps = after.select("branch_id", F.inline(F.array(*starts, *ends))).where(F.col("day") <= cal.size)
    changed = steps.groupBy("branch_id", "day").agg(*[F.sum(F.when(F.col("span") == n, F.col("step")).otherwise(0)).alias(f"active_{n}") for n in spans])
    following = Window.partitionBy("branch_id").orderBy("day")
    counts = changed.select("branch_id", "day", F.lead("day", 1, cal.size + 1).over(following).alias("until"), *[F.sum(f"active_{n}").over(following).alias(f"active_{n}") for n in spans])
    daily = counts.withColumn("date_id", F.explode(F.sequence("day", F.col("until") - 1)))
    return daily.select("branch_id", cal.day(F.col("date_id")).alias("full_date"), *[f"active_{n}" for n in spans])


def split_deposits(wh: Warehouse, cal: Calendar, threshold: int = 10_000, days: int = 3) -> DataFrame:
    """Customers whose deposits, none above ``threshold``, together pass it within ``days`` days.

    Deposits are added up per account and day before each day's sum is lent to
    the following days, so a busy account stays one row a day.
    """
    small = cal.covers(F.col("transaction_date_id")) & (F.col("transaction_type_id") == DEPOSIT) & (F.col("amount") > 0) & (F.col("amount") <= threshold)
    once = wh.transactions.where(small).select("transaction_id", "account_id", "transaction_date_id", "amount").dropDuplicates(["transaction_id"])
    daily = once.groupBy("account_id", "transaction_date_id").agg(F.count(F.lit(1)).alias("n"), F.sum("amount").alias("amount"))
    owned = daily.join(wh.account.where("customer_id is not null").select("account_id", "customer_id"), "account_id")
    lent = owned.withColumn("later", F.explode(F.sequence(F.lit(0), F.lit(days - 1)))).withColumn("date_id", F.col("transaction_date_id") + F.col("later"))
    found = lent.groupBy("customer_id", "date_id").agg(
        F.sum("n").alias("deposit_count"),
        F.countDistinct("account_id").alias("account_count"),
        F.sum("amount").cast("decimal(25,2)").alias("total_amount"),
        F.min("later").alias("latest"),
    )
    passed = found.where((F.col("latest") == 0) & (F.col("total_amount") > threshold))
    return passed.select("customer_id", cal.day(F.col("date_id")).alias("full_date"), "deposit_count", "account_count", "total_amount")
