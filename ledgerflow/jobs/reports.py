"""Warehouse report jobs with the standard parameters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerflow.functions.calendar import Calendar
from ledgerflow.plans import activity, balances
from ledgerflow.plans import reports as R
from ledgerflow.plans import warehouse as W
from ledgerflow.session import scratch_path, use_utc
from ledgerflow.sources.commits import CommitLog
from ledgerflow.sources.tables import Warehouse

AS_OF = "2024-12-31"
CALENDAR_YEARS = 5


def open_warehouse(spark: SparkSession, base_dir: str) -> tuple[Warehouse, Calendar]:
    use_utc(spark)
    return Warehouse.from_parquet(spark, base_dir), Calendar.years_to(AS_OF, CALENDAR_YEARS)


def daily_volume(spark: SparkSession, base_dir: str) -> DataFrame:
    wh, cal = open_warehouse(spark, base_dir)
    return R.daily_volume(wh, cal, "2023-01-01", "2023-12-31")


def top_customers(spark: SparkSession, base_dir: str) -> DataFrame:
    wh, _ = open_warehouse(spark, base_dir)
    return R.top_customers(wh, 50)


def balance_distribution(spark: SparkSession, base_dir: str) -> DataFrame:
    wh, cal = open_warehouse(spark, base_dir)
    return R.balance_distribution(wh, cal, AS_OF)


def approx_balance_distribution(spark: SparkSession, base_dir: str) -> DataFrame:
    wh, cal = open_warehouse(spark, base_dir)
    return R.balance_distribution(wh, cal, AS_OF, approximate=True)


def branch_performance(spark: SparkSession, base_dir: str) -> DataFrame:
    wh, cal = open_warehouse(spark, base_dir)
    return R.branch_performance(wh, cal, AS_OF)


def branch_performance_balances_once(spark: SparkSession, base_dir: str) -> DataFrame:
    wh, cal = open_warehouse(spark, base_dir)
    return R.branch_performance(wh, cal, AS_OF, balances_once=True)


def suspicious_activity(spark: SparkSession, base_dir: str) -> DataFrame:
    wh, cal = open_warehouse(spark, base_dir)
    return R.suspicious_activity(wh, cal, AS_OF, 30, 10000)


def customer_segments(spark: SparkSession, base_dir: str) -> DataFrame:
    wh, cal = open_warehouse(spark, base_dir)
    return R.customer_segments(wh, cal, AS_OF)


def customer_segments_balances_once(spark: SparkSession, base_dir: str) -> DataFrame:
    wh, cal = open_warehouse(spark, base_dir)
    return R.customer_segments(wh, cal, AS_OF, balances_once=True)


def monthly_trends(spark: SparkSession, base_dir: str) -> DataFrame:
    wh, cal = open_warehouse(spark, base_dir)
    return R.monthly_trends(wh, cal, "2022-01-01", "2023-12-31")


def customer_lifetime_value(spark: SparkSession, base_dir: str) -> DataFrame:
    wh, cal = open_warehouse(spark, base_dir)
    return R.customer_lifetime_value(wh, cal, AS_OF, 100)


def customer_lifetime_value_balances_once(spark: SparkSession, base_dir: str) -> DataFrame:
    wh, cal = open_warehouse(spark, base_dir)
    return R.customer_lifetime_value(wh, cal, AS_OF, 100, balances_once=True)


def dormant_accounts(spark: SparkSession, base_dir: str) -> DataFrame:
    wh, cal = open_warehouse(spark, base_dir)
    return R.dormant_accounts(wh, cal, AS_OF, 180)


def account_type_performance(spark: SparkSession, base_dir: str) -> DataFrame:
    wh, cal = open_warehouse(spark, base_dir)
    return R.account_type_performance(wh, cal, "2023-01-01", "2023-12-31")


def account_type_performance_balances_once(spark: SparkSession, base_dir: str) -> DataFrame:
    wh, cal = open_warehouse(spark, base_dir)
    return R.account_type_performance(wh, cal, "2023-01-01", "2023-12-31", balances_once=True)


def regional_patterns(spark: SparkSession, base_dir: str) -> DataFrame:
    wh, cal = open_warehouse(spark, base_dir)
    return R.regional_patterns(wh, cal, "2022-01-01", "2023-12-31")


def cross_sell(spark: SparkSession, base_dir: str) -> DataFrame:
    wh, cal = open_warehouse(spark, base_dir)
    return R.cross_sell(wh, cal, AS_OF, 10000)


def daily_volume_by_type(spark: SparkSession, base_dir: str) -> DataFrame:
    wh, cal = open_warehouse(spark, base_dir)
    return R.daily_volume_by_type(wh, cal)


def customer_portfolio(spark: SparkSession, base_dir: str) -> DataFrame:
    wh, cal = open_warehouse(spark, base_dir)
    return R.customer_portfolio(wh, cal, AS_OF, 100)


def customer_masked(spark: SparkSession, base_dir: str) -> DataFrame:
    wh, _ = open_warehouse(spark, base_dir)
    return W.customer_masked(wh)


def transaction_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    wh, cal = open_warehouse(spark, base_dir)
    return W.transaction_summary(wh, cal)


def account_balance_history(spark: SparkSession, base_dir: str) -> DataFrame:
    wh, cal = open_warehouse(spark, base_dir)
    return R.account_balance_history(wh, cal)


def branch_daily_cash_flow(spark: SparkSession, base_dir: str) -> DataFrame:
    wh, cal = open_warehouse(spark, base_dir)
    return R.branch_daily_cash_flow(wh, cal)


def balance_reconciliation(spark: SparkSession, base_dir: str) -> DataFrame:
    return balances.balance_reconciliation(*open_warehouse(spark, base_dir))


def average_daily_balances(spark: SparkSession, base_dir: str) -> DataFrame:
    return balances.average_daily_balances(*open_warehouse(spark, base_dir))


def active_customers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counts from activity that is first stored under the shared folder."""
    wh, cal = open_warehouse(spark, base_dir)
    stored = activity.add_activity(wh, cal, CommitLog(spark, scratch_path(spark, "activity")))
    return activity.active_customers(stored, cal)


def split_deposits(spark: SparkSession, base_dir: str) -> DataFrame:
    return activity.split_deposits(*open_warehouse(spark, base_dir))
