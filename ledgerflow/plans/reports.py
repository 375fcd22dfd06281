"""Analytical reports over the warehouse star schema.

Each report is a lazy DataFrame.  Shared plan choices:

* Date filters are date-id ranges on the fact table (see
  :mod:`ledgerflow.functions.calendar`), pushed into the Parquet scan.
* Transaction types are a literal lookup, not a join.
* Facts are aggregated to one row per join key (account, branch, day)
  *before* they meet the dimensions and the balance snapshot.  This is
  Spark's partial aggregation at work: the shuffle carries one row per key
  and partition instead of every transaction, and a hot account that holds a
  large share of all transactions still arrives at the join as one row.
* Balances counted per joined transaction: several reports join every
  transaction row to its account's balance rows and add the balance up once
  per transaction.  That fan-out is reproduced by arithmetic on the
  pre-aggregated counts (``balance_sum * max(transactions, 1)``) rather
  than by materialising it.  ``balances_once=True`` gives the corrected
  figure that counts each balance row once.
* Joins carry no broadcast hints; adaptive execution broadcasts a side when
  its measured size is under the threshold and uses a sort-merge join
  (with skew splitting) otherwise.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.functions.calendar import Calendar, as_date
from ledgerflow.functions.text import formal_name, person_name
from ledgerflow.functions.txn_types import category, is_fraud_risk, is_known, type_name
from ledgerflow.operators.ranking import exact_median
from ledgerflow.sources.tables import Warehouse

AMOUNT_SUM = "decimal(25,2)"
BALANCE_TOTAL = "decimal(35,2)"


def _count() -> Column:
    return F.count(F.lit(1))


def _ratio(total: str | Column, count: str | Column) -> Column:
    """Exact decimal total divided by a count, as a double."""
    total = F.col(total) if isinstance(total, str) else total
    count = F.col(count) if isinstance(count, str) else count
    return total.cast("double") / count


def _snapshot_rows(wh: Warehouse, cal: Calendar, as_of) -> DataFrame:
    """Balance rows dated exactly ``as_of`` (a reload may give an account two)."""
    return wh.balances.where(F.col("date_id") == F.lit(cal.id_of(as_of)))


def _snapshot_per_account(wh: Warehouse, cal: Calendar, as_of) -> DataFrame:
    """account_id, number of as-of balance rows, their sum."""
    return (
        _snapshot_rows(wh, cal, as_of)
        .where(F.col("account_id").isNotNull())
        .groupBy("account_id")
        .agg(_count().alias("n_bal"), F.sum("balance").alias("sum_bal"))
    )


def _activity_per_account(wh: Warehouse) -> DataFrame:
    """account_id, transaction rows, distinct transaction ids, amount sum (all time)."""
    return (
        wh.transactions.where(F.col("account_id").isNotNull())
        .groupBy("account_id")
        .agg(
            _count().alias("n_tx"),
            F.countDistinct("transaction_id").alias("n_ids"),
            F.sum("amount").alias("sum_amount"),
        )
    )


def _fanned_balance(once: bool) -> Column:
    """Balance summed over (transaction x balance) rows of a left join, or once."""
    if once:
        return F.col("sum_bal")
    return F.col("sum_bal") * F.greatest(F.coalesce(F.col("n_tx"), F.lit(0)), F.lit(1))


# --------------------------------------------------------------------------------------
# Transaction reports
# --------------------------------------------------------------------------------------


def daily_volume(wh: Warehouse, cal: Calendar, start="2023-01-01", end="2023-12-31") -> DataFrame:
    """Count, exact total and average amount per day with activity in start..end."""
    per_day = (
        wh.transactions.where(cal.ids_between(F.col("transaction_date_id"), start, end))
        .groupBy("transaction_date_id")
        .agg(_count().alias("transaction_count"), F.sum("amount").alias("total_amount"))
    )
    return per_day.select(
        cal.day(F.col("transaction_date_id")).alias("full_date"),
        "transaction_count",
        F.col("total_amount").cast(AMOUNT_SUM).alias("total_amount"),
        _ratio("total_amount", "transaction_count").alias("avg_amount"),
    ).orderBy("full_date")


def daily_volume_by_type(wh: Warehouse, cal: Calendar) -> DataFrame:
    """Count and total per day and transaction type, all time."""
    t = wh.transactions
    per = (
        t.where(cal.covers(F.col("transaction_date_id")) & is_known(F.col("transaction_type_id")))
        .groupBy("transaction_date_id", "transaction_type_id")
        .agg(_count().alias("transaction_count"), F.sum("amount").alias("total_amount"))
    )
    return per.select(
        cal.day(F.col("transaction_date_id")).alias("full_date"),
        type_name(F.col("transaction_type_id")).alias("type_name"),
        "transaction_count",
        F.col("total_amount").cast(AMOUNT_SUM).alias("total_amount"),
    ).orderBy("full_date", F.desc("total_amount"))


def monthly_trends(wh: Warehouse, cal: Calendar, start="2022-01-01", end="2023-12-31") -> DataFrame:
    """Monthly count and total per type, with a per-type running total from ``start``."""
    t = wh.transactions.where(
        cal.ids_between(F.col("transaction_date_id"), start, end)
        & is_known(F.col("transaction_type_id"))
    )
    day = cal.day(F.col("transaction_date_id"))
    monthly = t.groupBy(
        F.year(day).alias("year"), F.month(day).alias("month"), "transaction_type_id"
    ).agg(_count().alias("transaction_count"), F.sum("amount").alias("total_amount"))
    # The window runs over the monthly aggregate: at most 12 rows a year per type.
    running = Window.partitionBy("transaction_type_id").orderBy("year", "month")
    return monthly.select(
        "year",
        "month",
        type_name(F.col("transaction_type_id")).alias("type_name"),
        "transaction_count",
        F.col("total_amount").cast(AMOUNT_SUM).alias("total_amount"),
        F.sum("total_amount").over(running).cast(BALANCE_TOTAL).alias("running_total"),
    ).orderBy("year", "month", F.desc("total_amount"))


def regional_patterns(wh: Warehouse, cal: Calendar, start="2022-01-01", end="2023-12-31") -> DataFrame:
    """Per region, quarter, year and category: count, total, total per active day."""
    per_branch_day = (
        wh.transactions.where(
            cal.ids_between(F.col("transaction_date_id"), start, end)
            & is_known(F.col("transaction_type_id"))
            & F.col("branch_id").isNotNull()
        )
        .groupBy("branch_id", "transaction_date_id", category(F.col("transaction_type_id")).alias("category"))
        .agg(_count().alias("n"), F.sum("amount").alias("amt"))
    )
    joined = per_branch_day.join(wh.branch.select("branch_id", "region"), "branch_id")
    day = cal.day(F.col("transaction_date_id"))
    grouped = joined.groupBy(
        "region", F.quarter(day).alias("quarter"), F.year(day).alias("year"), "category"
    ).agg(
        F.sum("n").alias("transaction_count"),
        F.sum("amt").alias("total_amount"),
        F.countDistinct("transaction_date_id").alias("active_days"),
    )
    return grouped.select(
        "region",
        "quarter",
        "year",
        "category",
        "transaction_count",
        F.col("total_amount").cast(AMOUNT_SUM).alias("total_amount"),
        _ratio("total_amount", "active_days").alias("avg_daily_amount"),
    ).orderBy("region", "year", "quarter", F.desc("total_amount"))


def top_customers(wh: Warehouse, n: int = 50) -> DataFrame:
    """Customers by total transaction amount, with the part on fraud-risk types."""
    t = wh.transactions.where(is_known(F.col("transaction_type_id")) & F.col("account_id").isNotNull())
    risky = F.when(is_fraud_risk(F.col("transaction_type_id")), F.col("amount")).otherwise(F.lit(0))
    per_account = t.groupBy("account_id").agg(
        F.countDistinct("transaction_id").alias("n_ids"),
        F.sum("amount").alias("amt"),
        F.sum(risky).alias("risky"),
    )
    owners = wh.account.where(F.col("customer_id").isNotNull()).select("account_id", "customer_id")
    per_customer = (
        per_account.join(owners, "account_id")
        .groupBy("customer_id")
        .agg(F.sum("n_ids").alias("n_ids"), F.sum("amt").alias("amt"), F.sum("risky").alias("risky"))
    )
    customers = wh.customer.select(
        "customer_id",
        person_name(F.col("first_name"), F.col("last_name")).alias("customer_name"),
        "segment",
    )
    return (
        per_customer.join(customers, "customer_id")
        .select(
            "customer_id",
            "customer_name",
            "segment",
            F.col("n_ids").alias("transaction_count"),
            F.col("amt").cast(AMOUNT_SUM).alias("total_amount"),
            F.col("risky").cast(AMOUNT_SUM).alias("risky_amount"),
        )
        .orderBy(F.desc("total_amount"), "customer_id")
        .limit(n)
    )


def suspicious_activity(
    wh: Warehouse, cal: Calendar, as_of, days: int = 30, threshold=10000
) -> DataFrame:
    """Transactions of the last ``days`` days that are a fraud-risk type or above ``threshold``."""
    as_of = as_date(as_of)
    first = as_of - dt.timedelta(days=days)
    type_id = F.col("transaction_type_id")
    t = wh.transactions.where(
        cal.ids_between(F.col("transaction_date_id"), first, as_of)
        & is_known(type_id)
        & (is_fraud_risk(type_id) | (F.col("amount") > F.lit(threshold)))
    )
    # Join the two dimensions first so the filtered facts are shuffled once.
    holders = wh.account.select("account_id", "account_number", "customer_id").join(
        wh.customer.select(
            "customer_id", person_name(F.col("first_name"), F.col("last_name")).alias("customer_name")
        ),
        "customer_id",
    )
    return (
        t.join(holders, "account_id")
        .join(wh.branch.select("branch_id", "branch_name"), "branch_id")
        .select(
            "transaction_id",
            cal.day(F.col("transaction_date_id")).alias("full_date"),
            "account_number",
            "customer_name",
            type_name(type_id).alias("type_name"),
            "amount",
            "balance_after",
            "branch_name",
        )
        .orderBy(F.desc("amount"))
    )


# --------------------------------------------------------------------------------------
# Snapshot reports
# --------------------------------------------------------------------------------------


def _open_snapshot(wh: Warehouse, cal: Calendar, as_of) -> DataFrame:
    open_accounts = wh.account.where(F.col("close_date").isNull()).select("account_id", "account_type")
    return (
        _snapshot_rows(wh, cal, as_of)
        .select("snapshot_id", "account_id", "balance")
        .join(open_accounts, "account_id")
    )


def balance_distribution(
    wh: Warehouse, cal: Calendar, as_of, approximate: bool = False, accuracy: int = 10_000
) -> DataFrame:
    """Per account type: open accounts' as-of balances, count, mean, median, min, max.

    The exact median is computed by distributed ranking
    (:func:`~ledgerflow.operators.ranking.exact_median`), so a type holding
    most accounts is never gathered into one task.  ``approximate=True``
    uses a bounded-memory quantile sketch (rank error about ``1/accuracy``).
    """
    rows = _open_snapshot(wh, cal, as_of)
    aggs = [
        F.countDistinct("account_id").alias("account_count"),
        _ratio(F.sum("balance"), _count()).alias("avg_balance"),
        F.min("balance").alias("min_balance"),
        F.max("balance").alias("max_balance"),
    ]
    if approximate:
        aggs.append(F.percentile_approx("balance", 0.5, accuracy).cast("double").alias("median_balance"))
        stats = rows.groupBy("account_type").agg(*aggs)
    else:
        stats = rows.groupBy("account_type").agg(*aggs)
        median = exact_median(rows, ["account_type"], "balance", ["snapshot_id"], "median_balance")
        median = median.withColumnRenamed("account_type", "_median_type")
        stats = stats.join(median, F.col("account_type").eqNullSafe(F.col("_median_type")))
    return stats.select(
        "account_type", "account_count", "avg_balance", "median_balance", "min_balance", "max_balance"
    ).orderBy(F.desc("avg_balance"))


def branch_performance(wh: Warehouse, cal: Calendar, as_of, balances_once: bool = False) -> DataFrame:
    """Per branch name and region: activity of accounts with an as-of balance.

    By default an account's balance is added once per transaction row it
    joins (the established figure); ``balances_once`` adds it once per group.
    """
    per_branch_account = (
        wh.transactions.where(F.col("branch_id").isNotNull() & F.col("account_id").isNotNull())
        .groupBy("branch_id", "account_id")
        .agg(
            _count().alias("n_tx"),
            F.countDistinct("transaction_id").alias("n_ids"),
            F.sum("amount").alias("sum_amount"),
        )
    )
    joined = (
        per_branch_account.join(wh.branch.select("branch_id", "branch_name", "region"), "branch_id")
        .join(wh.account.select("account_id", "customer_id"), "account_id")
        .join(_snapshot_per_account(wh, cal, as_of), "account_id")
    )
    # One row per (group, account): an account seen at two branches of a group merges.
    per_group_account = joined.groupBy("branch_name", "region", "account_id").agg(
        F.sum("n_ids").alias("n_ids"),
        F.sum(F.col("sum_amount") * F.col("n_bal")).alias("amount"),
        F.sum("n_tx").alias("n_tx"),
        F.max("sum_bal").alias("sum_bal"),
        F.max("customer_id").alias("customer_id"),
    )
    deposits = F.col("sum_bal") if balances_once else F.col("sum_bal") * F.col("n_tx")
    return (
        per_group_account.groupBy("branch_name", "region")
        .agg(
            F.sum("n_ids").alias("transaction_count"),
            F.sum("amount").cast(AMOUNT_SUM).alias("total_amount"),
            F.countDistinct("customer_id").alias("customer_count"),
            F.sum(deposits).cast(AMOUNT_SUM).alias("total_deposits"),
        )
        .orderBy(F.desc("total_amount"))
    )


def _customer_activity(wh: Warehouse, cal: Calendar, as_of, balances_once: bool) -> DataFrame:
    """Per customer with an as-of balance: distinct transactions, amount, balance.

    Customers join their accounts, accounts left-join their transactions and
    inner-join their as-of balance rows.  Amounts are counted once per balance
    row of the account; balances once per transaction row (or once).
    """
    accounts = wh.account.where(F.col("customer_id").isNotNull()).select("account_id", "customer_id")
    per_account = (
        accounts.join(_snapshot_per_account(wh, cal, as_of), "account_id")
        .join(_activity_per_account(wh), "account_id", "left")
    )
    per_customer = per_account.groupBy("customer_id").agg(
        F.sum(F.coalesce(F.col("n_ids"), F.lit(0))).alias("transaction_count"),
        F.sum(F.col("sum_amount") * F.col("n_bal")).cast(AMOUNT_SUM).alias("total_amount"),
        F.sum(_fanned_balance(balances_once)).cast(AMOUNT_SUM).alias("current_balance"),
    )
    return per_customer.join(wh.customer, "customer_id")


def customer_segments(wh: Warehouse, cal: Calendar, as_of, balances_once: bool = False) -> DataFrame:
    """Per segment: customers, mean transactions, mean amount, mean and total balance."""
    per_customer = _customer_activity(wh, cal, as_of, balances_once)
    return (
        per_customer.groupBy("segment")
        .agg(
            _count().alias("customer_count"),
            F.avg("transaction_count").alias("avg_transactions"),
            _ratio(F.sum("total_amount"), F.count("total_amount")).alias("avg_amount"),
            _ratio(F.sum("current_balance"), _count()).alias("avg_balance"),
            F.sum("current_balance").cast(BALANCE_TOTAL).alias("total_balance"),
        )
        .orderBy(F.desc("total_balance"))
    )


def completed_years(since: Column, as_of: dt.date) -> Column:
    """Whole years from ``since`` to ``as_of`` (a 29 February anniversary needs 1 March)."""
    as_key = as_of.year * 10000 + as_of.month * 100 + as_of.day
    since_key = F.year(since) * 10000 + F.month(since) * 100 + F.dayofmonth(since)
    return ((F.lit(as_key) - since_key) / 10000).cast("int")


def customer_lifetime_value(
    wh: Warehouse, cal: Calendar, as_of, n: int = 100, balances_once: bool = False
) -> DataFrame:
    """Top ``n`` customers by lifetime value (customers with no transaction first)."""
    as_of = as_date(as_of)
    per_customer = _customer_activity(wh, cal, as_of, balances_once)
    years = completed_years(F.col("customer_since"), as_of)
    return (
        per_customer.select(
            "customer_id",
            person_name(F.col("first_name"), F.col("last_name")).alias("customer_name"),
            "customer_since",
            F.col("transaction_count").alias("lifetime_transactions"),
            F.col("total_amount").alias("lifetime_value"),
            "current_balance",
            years.alias("years_as_customer"),
        )
        .withColumn(
            "annual_value",
            F.col("lifetime_value").cast("double")
            / F.when(F.col("years_as_customer") != 0, F.col("years_as_customer")),
        )
        .orderBy(F.desc_nulls_first("lifetime_value"), "customer_id")
        .limit(n)
    )


def dormant_accounts(wh: Warehouse, cal: Calendar, as_of, days: int = 180) -> DataFrame:
    """Open accounts with an as-of balance, idle more than ``days`` days or never used."""
    as_of = as_date(as_of)
    last_id = (
        wh.transactions.where(F.col("account_id").isNotNull())
        .groupBy("account_id")
        .agg(F.max(F.when(cal.covers(F.col("transaction_date_id")), F.col("transaction_date_id"))).alias("last_id"))
    )
    open_accounts = wh.account.where(F.col("close_date").isNull()).select(
        "account_id", "account_number", "account_type", "customer_id"
    )
    joined = (
        open_accounts.join(wh.customer.select("customer_id", "first_name", "last_name"), "customer_id")
        .join(_snapshot_rows(wh, cal, as_of).select("account_id", "balance"), "account_id")
        .join(last_id, "account_id", "left")
    )
    grouped = joined.groupBy("account_number", "account_type", "first_name", "last_name", "balance").agg(
        F.max("last_id").alias("last_id")
    )
    cutoff = cal.id_of(as_of) - days
    last_day = cal.day(F.col("last_id"))
    return (
        grouped.where(F.col("last_id").isNull() | (F.col("last_id") < F.lit(cutoff)))
        .select(
            "account_number",
            "account_type",
            person_name(F.col("first_name"), F.col("last_name")).alias("customer_name"),
            last_day.alias("last_transaction_date"),
            F.datediff(F.lit(as_of), last_day).alias("days_inactive"),
            F.col("balance").alias("current_balance"),
        )
        .orderBy(F.desc("current_balance"))
    )


def account_type_performance(
    wh: Warehouse, cal: Calendar, start="2023-01-01", end="2023-12-31", balances_once: bool = False
) -> DataFrame:
    """Per month and account type: every daily balance row of open accounts, with same-day transactions."""
    lo, hi = cal.id_range(start, end)
    balances = (
        wh.balances.where(F.col("date_id").between(lo, hi) & F.col("account_id").isNotNull())
        .groupBy("account_id", "date_id")
        .agg(_count().alias("n_bal"), F.sum("balance").alias("sum_bal"))
    )
    activity = (
        wh.transactions.where(
            F.col("transaction_date_id").between(lo, hi) & F.col("account_id").isNotNull()
        )
        .groupBy("account_id", F.col("transaction_date_id").alias("date_id"))
        .agg(
            _count().alias("n_tx"),
            F.countDistinct("transaction_id").alias("n_ids"),
            F.sum("amount").alias("sum_amount"),
        )
    )
    open_accounts = wh.account.where(F.col("close_date").isNull()).select("account_id", "account_type")
    joined = balances.join(activity, ["account_id", "date_id"], "left").join(open_accounts, "account_id")
    day = cal.day(F.col("date_id"))
    return (
        joined.groupBy(F.year(day).alias("year"), F.month(day).alias("month"), "account_type")
        .agg(
            F.countDistinct("account_id").alias("active_accounts"),
            F.sum(F.coalesce(F.col("n_ids"), F.lit(0))).alias("transaction_count"),
            F.sum(F.col("sum_amount") * F.col("n_bal")).cast(AMOUNT_SUM).alias("total_amount"),
            F.sum(_fanned_balance(balances_once)).cast(AMOUNT_SUM).alias("total_balance"),
        )
        .orderBy("year", "month", F.desc_nulls_first("total_amount"))
    )


def cross_sell(wh: Warehouse, cal: Calendar, as_of, min_balance=10000) -> DataFrame:
    """Customers whose open as-of accounts are all of one type and hold more than ``min_balance``."""
    open_accounts = wh.account.where(F.col("close_date").isNull()).select(
        "account_id", "customer_id", "account_type"
    )
    per_account = (
        _snapshot_rows(wh, cal, as_of)
        .select("account_id", "balance")
        .join(open_accounts, "account_id")
        .groupBy("customer_id", "account_id", "account_type")
        .agg(F.sum("balance").alias("balance"))
    )
    per_customer = (
        per_account.groupBy("customer_id")
        .agg(
            F.countDistinct("account_type").alias("n_types"),
            F.max("account_type").alias("current_products"),
            _count().alias("account_count"),
            F.sum("balance").alias("total_balance"),
        )
        .where((F.col("n_types") == 1) & (F.col("total_balance") > F.lit(min_balance)))
    )
    customers = wh.customer.select(
        "customer_id",
        person_name(F.col("first_name"), F.col("last_name")).alias("customer_name"),
        "segment",
    )
    return (
        per_customer.join(customers, "customer_id")
        .select(
            "customer_id",
            "customer_name",
            "segment",
            "current_products",
            "account_count",
            F.col("total_balance").cast(AMOUNT_SUM).alias("total_balance"),
        )
        .orderBy(F.desc("total_balance"))
    )


def customer_portfolio(wh: Warehouse, cal: Calendar, as_of, n: int = 100, with_segment: bool = True) -> DataFrame:
    """Top ``n`` customers by as-of balance over all their accounts, closed ones included."""
    per_account = _snapshot_per_account(wh, cal, as_of)
    per_customer = (
        per_account.join(wh.account.select("account_id", "customer_id"), "account_id")
        .groupBy("customer_id")
        .agg(_count().alias("account_count"), F.sum("sum_bal").alias("total_balance"))
    )
    customers = wh.customer.select(
        "customer_id",
        formal_name(F.col("first_name"), F.col("last_name")).alias("customer_name"),
        "segment",
    )
    cols = ["customer_id", "customer_name"] + (["segment"] if with_segment else []) + [
        "account_count",
        F.col("total_balance").cast(AMOUNT_SUM).alias("total_balance"),
    ]
    return (
        per_customer.join(customers, "customer_id")
        .select(*cols)
        .orderBy(F.desc("total_balance"), "customer_id")
        .limit(n)
    )


# --------------------------------------------------------------------------------------
# Snapshot history and branch cash flow
# --------------------------------------------------------------------------------------


def account_balance_history(wh: Warehouse, cal: Calendar) -> DataFrame:
    """Per account and snapshot day: balance, the previous snapshot's balance, and the change.

    A reloaded (account, day) pair keeps the row with the larger snapshot_id,
    the later load.  Rows without account, or with a day outside the calendar,
    are left out.  The window runs per account over its own snapshots only.
    """
    latest = (
        wh.balances.where(F.col("account_id").isNotNull() & cal.covers(F.col("date_id")))
        .groupBy("account_id", "date_id")
        .agg(F.max_by(F.col("balance"), F.col("snapshot_id")).alias("balance"))
    )
    history = Window.partitionBy("account_id").orderBy("date_id")
    previous = F.lag("balance").over(history)
    return latest.select(
        "account_id",
        cal.day(F.col("date_id")).alias("full_date"),
        "balance",
        previous.alias("previous_balance"),
        (F.col("balance") - previous).cast("decimal(16,2)").alias("balance_change"),
    )


def branch_daily_cash_flow(wh: Warehouse, cal: Calendar) -> DataFrame:
    """Per branch and day: credit and debit totals by transaction category, and the net flow."""
    type_id = F.col("transaction_type_id")
    credit = F.when(category(type_id) == "Credit", F.col("amount")).otherwise(F.lit(0))
    debit = F.when(category(type_id) == "Debit", F.col("amount")).otherwise(F.lit(0))
    per_day = (
        wh.transactions.where(
            cal.covers(F.col("transaction_date_id")) & is_known(type_id) & F.col("branch_id").isNotNull()
        )
        .groupBy("branch_id", "transaction_date_id")
        .agg(_count().alias("transaction_count"), F.sum(credit).alias("credits"), F.sum(debit).alias("debits"))
    )
    return per_day.join(wh.branch.select("branch_id", "branch_code"), "branch_id").select(
        "branch_code",
        cal.day(F.col("transaction_date_id")).alias("full_date"),
        "transaction_count",
        F.col("credits").cast(AMOUNT_SUM).alias("credits"),
        F.col("debits").cast(AMOUNT_SUM).alias("debits"),
        (F.col("credits") - F.col("debits")).cast(AMOUNT_SUM).alias("net_flow"),
    )
