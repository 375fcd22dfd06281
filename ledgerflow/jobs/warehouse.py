"""Warehouse build jobs: calendar, types, keys, fact layout and the stored summary."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerflow.functions.calendar import Calendar
from ledgerflow.jobs.reports import AS_OF, CALENDAR_YEARS, open_warehouse
from ledgerflow.operators.ranking import assign_surrogate_keys as dense_keys
from ledgerflow.plans import fact_load as L
from ledgerflow.plans import source_warehouse as SW
from ledgerflow.plans import warehouse as W
from ledgerflow.session import scratch_path, use_utc
from ledgerflow.sources.commits import CommitLog
from ledgerflow.sources.documents import scan_documents
from ledgerflow.sources.tables import read_parquet_table


def calendar_dimension(spark: SparkSession, base_dir: str) -> DataFrame:
    """Writes the five-year calendar and a report of fact date ids it does not cover."""
    wh, cal = open_warehouse(spark, base_dir)
    root = scratch_path(spark, "warehouse")
    calendar, uncovered = W.load_calendar(
        spark,
        cal,
        f"{root}/dim_date",
        [(wh.transactions, "transaction_date_id"), (wh.balances, "date_id")],
    )
    uncovered.write.mode("overwrite").parquet(f"{root}/dim_date_uncovered_ids")
    return calendar


def transaction_type_dimension(spark: SparkSession, base_dir: str) -> DataFrame:
    """Writes the six types and a report of fact type ids outside them."""
    wh, _ = open_warehouse(spark, base_dir)
    root = scratch_path(spark, "warehouse")
    types, unknown = W.load_transaction_types(spark, f"{root}/dim_transaction_type", wh.transactions)
    unknown.write.mode("overwrite").parquet(f"{root}/dim_transaction_type_unknown_ids")
    return types


def assign_surrogate_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    """Dense keys for accounts in account-number order."""
    wh, _ = open_warehouse(spark, base_dir)
    keyed = dense_keys(wh.account.select("account_id", "account_number"), ["account_number", "account_id"])
    return keyed.select("account_id", "surrogate_key")


def layout_facts(spark: SparkSession, base_dir: str) -> DataFrame:
    wh, _ = open_warehouse(spark, base_dir)
    return W.layout_facts(wh.transactions, scratch_path(spark, "fact-layout"))


def monthly_transaction_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Refreshes the stored summary and returns the stored rows."""
    wh, cal = open_warehouse(spark, base_dir)
    store = CommitLog(spark, scratch_path(spark, "summaries"))
    return W.refresh_monthly_summary(wh, cal, store)


def incremental_warehouse_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """Loads the stored transactions month by month; returns what each load added to the monthly summary."""
    wh, cal = open_warehouse(spark, base_dir)
    store = CommitLog(spark, scratch_path(spark, "monthly-loads"))
    return L.load_by_month(wh.transactions, wh.account, wh.branch, cal, store)


def warehouse_from_sources(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fills a new warehouse from the documents and the customer extract; returns each fact with its dimensions."""
    use_utc(spark)
    cal = Calendar.years_to(AS_OF, CALENDAR_YEARS)
    docs = scan_documents(spark, f"{base_dir.rstrip('/')}/txn_docs.parquet")
    store = CommitLog(spark, scratch_path(spark, "source-warehouse"))
    return SW.facts_with_dimensions(SW.fill_warehouse(docs, read_parquet_table(spark, base_dir, "src_customers"), cal, store), cal)
