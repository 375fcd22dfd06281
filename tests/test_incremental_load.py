"""Monthly fact loads: totals kept from new facts alone, repeated deliveries, and loads that stop midway."""

import pytest
from pyspark.sql import functions as F

from ledgerflow.jobs.reports import open_warehouse
from ledgerflow.jobs.warehouse import incremental_warehouse_load
from ledgerflow.plans import fact_load as L
from ledgerflow.plans.sql import reference_sql
from ledgerflow.plans.warehouse import monthly_totals
from ledgerflow.sources.commits import CommitLog
from tests.oracle import assert_same_rows, duck, rows_of_duck, rows_of_spark


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_monthly_loads_match_sql(spark, folder, request):
    base = request.getfixturevalue(folder)
    assert_same_rows(rows_of_spark(incremental_warehouse_load(spark, base)), rows_of_duck(duck(base), reference_sql("incremental_warehouse_load")))


def test_repeated_and_stopped_loads_change_nothing(spark, odd, workdir, monkeypatch):
    wh, cal = open_warehouse(spark, odd)
    store = CommitLog(spark, workdir)
    early = wh.transactions.where("transaction_id % 3 = 0")
    L.load_facts(early, wh.account, wh.branch, cal, store)
    before = rows_of_spark(L.stored_totals(store))
    L.load_facts(early, wh.account, wh.branch, cal, store)
    assert_same_rows(rows_of_spark(L.stored_totals(store)), before)

    def stop(*_):
        raise RuntimeError("stopped before the commit")

    with monkeypatch.context() as patched:
        patched.setattr(store, "commit", stop)
        with pytest.raises(RuntimeError, match="stopped before"):
            L.load_facts(wh.transactions, wh.account, wh.branch, cal, store)
    assert_same_rows(rows_of_spark(L.stored_totals(store)), before)
    facts = L.warehouse_fact_load(wh.transactions, wh.account, wh.branch, cal, store)
    assert facts.count() == facts.select("transaction_id").distinct().count()
    assert_same_rows(rows_of_spark(L.stored_totals(store)), rows_of_spark(monthly_totals(facts, cal)))


def test_ids_of_later_loads_are_looked_up_within_their_span(spark, odd, workdir):
    wh, cal = open_warehouse(spark, odd)
    store = CommitLog(spark, workdir)
    L.load_facts(wh.transactions, wh.account, wh.branch, cal, store)
    again = L._not_loaded(wh.transactions.where("transaction_id between 10 and 20"), store)
    plan = again._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThanOrEqual(transaction_id,1" in plan
    later = wh.transactions.withColumn("transaction_id", F.col("transaction_id") + 10**12)
    assert L._not_loaded(later, store).count() == later.count()
