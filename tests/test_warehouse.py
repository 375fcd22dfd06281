"""Warehouse build jobs against DuckDB SQL, and calendar edge cases."""

import datetime as dt

import pytest

from ledgerflow.functions.calendar import Calendar
from ledgerflow.plans.checks import run_warehouse_checks
from ledgerflow.plans.warehouse import set_up_warehouse
from tests.oracle import duck

JOBS = [
    "calendar_dimension",
    "transaction_type_dimension",
    "assign_surrogate_keys",
    "layout_facts",
    "monthly_transaction_summary",
]


def test_calendar_shape_and_weekday(spark):
    cal = Calendar.years_to("2024-12-31", 5)
    assert cal.size == 1828 and cal.id_of("2019-12-31") == 1
    rows = {r["full_date"]: r for r in cal.dimension(spark).collect()}
    sunday = rows[dt.date(2024, 1, 7)]
    assert sunday["day_of_week"] == 0 and sunday["is_weekend"]
    assert rows[dt.date(2024, 1, 8)]["day_of_week"] == 1
    assert not any(r["is_holiday"] for r in rows.values())


def test_leap_day_calendar_start():
    cal = Calendar.years_to("2021-02-28", 1)
    assert cal.start == dt.date(2020, 2, 28)


def test_bucketed_layout_keeps_rows_and_avoids_account_shuffle(spark, sf001, workdir):
    from pyspark.sql import functions as F

    from ledgerflow.plans.warehouse import layout_facts

    facts = spark.read.parquet(sf001 + "/wh_transactions.parquet")
    laid = layout_facts(facts, workdir + "/facts", table_name="facts_bucketed_test", buckets=4)
    assert laid.count() == facts.count()
    per_account = laid.groupBy("account_id").agg(F.countDistinct("transaction_id"))
    plan = per_account._jdf.queryExecution().executedPlan().toString()
    assert "Exchange hashpartitioning(account_id" not in plan


def test_append_only_new_skips_stored_keys(spark, sf001, workdir):
    from ledgerflow.sources.tables import append_facts

    facts = spark.read.parquet(sf001 + "/wh_transactions.parquet")
    append_facts(facts, workdir + "/t")
    again = append_facts(facts, workdir + "/t", only_new=True)
    assert again.count() == facts.count()


def test_refresh_replaces_the_stored_summary(spark, sf001, workdir):
    from pyspark.sql import functions as F

    from ledgerflow.jobs.reports import open_warehouse
    from ledgerflow.plans.warehouse import refresh_monthly_summary
    from ledgerflow.sources.commits import CommitLog
    from ledgerflow.sources.tables import Warehouse

    wh, cal = open_warehouse(spark, sf001)
    store = CommitLog(spark, workdir)
    early = Warehouse(**{**wh.tables(), "transactions": wh.transactions.where(F.col("transaction_date_id") < 1500)})
    first = refresh_monthly_summary(early, cal, store).count()
    second = refresh_monthly_summary(wh, cal, store)
    assert second.count() > first
    assert second.agg(F.sum("transaction_count")).first()[0] == wh.transactions.where(
        cal.covers(F.col("transaction_date_id")) & F.col("transaction_type_id").between(1, 6)
    ).count()


def test_uncovered_ids_and_unknown_types_reported(spark, sf001):
    from ledgerflow.functions.calendar import uncovered_date_ids
    from ledgerflow.functions.txn_types import unknown_type_ids
    from tests.oracle import duck

    facts = spark.read.parquet(sf001 + "/wh_transactions.parquet")
    cal = Calendar.years_to("2024-12-31", 5)
    got = {(r["date_id"], r["row_count"]) for r in uncovered_date_ids(facts, "transaction_date_id", cal).collect()}
    want = set(duck(sf001).execute(
        "SELECT transaction_date_id, COUNT(*) FROM wh_transactions "
        "WHERE transaction_date_id IS NULL OR transaction_date_id NOT BETWEEN 1 AND 1828 GROUP BY 1"
    ).fetchall())
    assert got == want
    got_types = {(r["transaction_type_id"], r["row_count"]) for r in unknown_type_ids(facts).collect()}
    want_types = set(duck(sf001).execute(
        "SELECT transaction_type_id, COUNT(*) FROM wh_transactions "
        "WHERE transaction_type_id IS NULL OR transaction_type_id NOT BETWEEN 1 AND 6 GROUP BY 1"
    ).fetchall())
    assert got_types == want_types


def test_layout_partitions_by_date_and_sorts_by_account(spark, sf001, workdir):
    import os

    import pyarrow.parquet as pq

    from ledgerflow.plans.warehouse import layout_facts

    facts = spark.read.parquet(sf001 + "/wh_transactions.parquet")
    layout_facts(facts, workdir + "/facts")
    folders = os.listdir(workdir + "/facts")
    assert "transaction_date_id=__HIVE_DEFAULT_PARTITION__" in folders
    for folder in folders[:50]:
        if not folder.startswith("transaction_date_id="):
            continue
        for f in os.listdir(os.path.join(workdir, "facts", folder)):
            if f.endswith(".parquet"):
                ids = [a for a in pq.read_table(os.path.join(workdir, "facts", folder, f)).column("account_id").to_pylist()]
                nonnull = [a for a in ids if a is not None]
                assert nonnull == sorted(nonnull)


def test_added_rule_runs_and_its_result_is_stored(spark, workdir):
    set_up_warehouse(spark, "ledger_rules", workdir, Calendar.years_to("2024-12-31"))
    spark.sql("INSERT INTO ledger_rules.data_quality_checks VALUES (4, 'Days', 'SELECT count(*) FROM ledger_rules.dim_date', 'LOW', NULL, NULL)")
    set_up_warehouse(spark, "ledger_rules", workdir, Calendar.years_to("2024-12-31"))
    results = run_warehouse_checks(spark, "ledger_rules", dt.datetime(2025, 1, 1)).collect()
    assert {r["check_id"]: r["violations"] for r in results} == {1: 0, 2: 0, 3: 0, 4: 1828}
    held = {r["check_id"]: r["last_result"] for r in spark.table("ledger_rules.data_quality_checks").collect()}
    assert held == {1: True, 2: True, 3: True, 4: False}
