"""Quality checks and loads against independent DuckDB SQL, plus hand-made edge cases."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerflow.jobs import quality as J
from ledgerflow.operators import quality as Q
from ledgerflow.operators.sql import reference_sql as quality_sql
from tests.oracle import assert_same_rows, duck, rows_of_duck, rows_of_spark

CHECKS = [
    "missing_transaction_dates",
    "negative_balances",
    "orphaned_accounts",
    "column_violations",
    "key_violations",
    "foreign_key_violations",
    "zero_amounts",
    "quality_quarantine_report",
]
RUNS = ["run_quality_checks", "warehouse_nightly_checks", "warehouse_fact_load"]


@pytest.mark.parametrize("name", CHECKS)
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_check_matches_sql(spark, name, folder, request):
    base = request.getfixturevalue(folder)
    got = rows_of_spark(getattr(J, name)(spark, base))
    want = rows_of_duck(duck(base), quality_sql(name))
    assert_same_rows(got, want)


def test_null_account_counts_as_orphan_but_not_as_foreign_key(spark):
    facts = spark.createDataFrame(
        [(1, None, Decimal("1.00")), (2, 7, Decimal("-1.00")), (3, 8, Decimal("0.00"))],
        "transaction_id long, account_id long, amount decimal(15,2)",
    )
    accounts = spark.createDataFrame([(7,)], "account_id long")
    assert Q.orphaned_accounts(facts, accounts).first()["violations"] == 2
    missing = Q.missing_parent_rows(facts, "account_id", accounts)
    assert [r["transaction_id"] for r in missing.collect()] == [3]
    assert [r["transaction_id"] for r in Q.zero_amounts(facts).collect()] == [3]


def test_fact_load_twice_adds_nothing_and_quarantines_with_rules(spark, sf001, workdir):
    from ledgerflow import schemas as S
    from ledgerflow.jobs.reports import open_warehouse
    from ledgerflow.plans import fact_load as L
    from ledgerflow.sources.commits import CommitLog

    wh, cal = open_warehouse(spark, sf001)
    store = CommitLog(spark, workdir)
    first = L.warehouse_fact_load(wh.transactions, wh.account, wh.branch, cal, store).count()
    held = L.quarantined(store, S.FACT_TRANSACTIONS.schema).count()
    second = L.warehouse_fact_load(wh.transactions, wh.account, wh.branch, cal, store)
    assert second.count() == first
    assert second.select("transaction_id").distinct().count() == first
    quarantine = L.quarantined(store, S.FACT_TRANSACTIONS.schema)
    assert quarantine.count() == held > 0
    rules = {r for row in quarantine.collect() for r in row["broken_rules"]}
    assert {"zero_amount", "unknown_account", "duplicate_id"} <= rules


def test_registry_records_each_run(spark, sf001, workdir):
    from ledgerflow import schemas as S
    from ledgerflow.jobs.reports import open_warehouse
    from ledgerflow.plans import checks as C
    from ledgerflow.sources.commits import CommitLog

    wh, _ = open_warehouse(spark, sf001)
    store = CommitLog(spark, workdir)
    first_at, second_at = dt.datetime(2025, 1, 1), dt.datetime(2025, 1, 2)
    results = {r["check_id"]: r["last_result"] for r in C.run_quality_checks(spark, wh, store, first_at).collect()}
    C.run_quality_checks(spark, wh, store, second_at)
    registry = store.read_latest(C.REGISTRY, S.DATA_QUALITY_CHECKS.schema).collect()
    assert sorted(r["check_id"] for r in registry) == [1, 2, 3]
    assert all(r["last_run"] == second_at for r in registry)
    assert {r["check_id"]: r["last_result"] for r in registry} == results
    assert len(store.commits().collect()) == 2
