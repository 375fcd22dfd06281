"""Data-quality jobs over the stored warehouse tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from ledgerflow.jobs.reports import open_warehouse
from ledgerflow.operators import quality as Q
from ledgerflow.plans import checks as C
from ledgerflow.plans import fact_load as L
from ledgerflow.session import scratch_path
from ledgerflow.sources.commits import CommitLog

RUN_AT = dt.datetime(2025, 1, 1, 0, 0, 0)


def missing_transaction_dates(spark: SparkSession, base_dir: str) -> DataFrame:
    wh, _ = open_warehouse(spark, base_dir)
    return Q.missing_transaction_dates(wh.transactions)


def negative_balances(spark: SparkSession, base_dir: str) -> DataFrame:
    wh, _ = open_warehouse(spark, base_dir)
    return Q.negative_balances(wh.balances)


def orphaned_accounts(spark: SparkSession, base_dir: str) -> DataFrame:
    wh, _ = open_warehouse(spark, base_dir)
    return Q.orphaned_accounts(wh.transactions, wh.account)


def column_violations(spark: SparkSession, base_dir: str) -> DataFrame:
    wh, _ = open_warehouse(spark, base_dir)
    return Q.column_violations(wh)


def key_violations(spark: SparkSession, base_dir: str) -> DataFrame:
    wh, _ = open_warehouse(spark, base_dir)
    return Q.key_violations(wh)


def foreign_key_violations(spark: SparkSession, base_dir: str) -> DataFrame:
    wh, cal = open_warehouse(spark, base_dir)
    return Q.foreign_key_violations(wh, cal)


def zero_amounts(spark: SparkSession, base_dir: str) -> DataFrame:
    wh, _ = open_warehouse(spark, base_dir)
    return Q.zero_amounts(wh.transactions)


def quality_quarantine_report(spark: SparkSession, base_dir: str) -> DataFrame:
    wh, cal = open_warehouse(spark, base_dir)
    return Q.quality_quarantine_report(wh, cal)


def run_quality_checks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Runs the rules against a fresh registry under the shared folder."""
    wh, _ = open_warehouse(spark, base_dir)
    store = CommitLog(spark, scratch_path(spark, "quality-registry"))
    return C.run_quality_checks(spark, wh, store, RUN_AT)


def warehouse_nightly_checks(spark: SparkSession, base_dir: str) -> DataFrame:
    wh, cal = open_warehouse(spark, base_dir)
    store = CommitLog(spark, scratch_path(spark, "nightly"))
    return C.warehouse_nightly_checks(spark, wh, cal, store, RUN_AT)


def warehouse_fact_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """Validates and loads the stored transactions into a fresh fact table; returns the loaded table."""
    wh, cal = open_warehouse(spark, base_dir)
    store = CommitLog(spark, scratch_path(spark, "fact-load"))
    return L.warehouse_fact_load(wh.transactions, wh.account, wh.branch, cal, store)
