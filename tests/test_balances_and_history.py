"""Customer versions, balance checks and customer activity against plain SQL, and what a later load does to them."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from ledgerflow.jobs import etl, reports
from ledgerflow.jobs.reports import open_warehouse
from ledgerflow.plans import activity
from ledgerflow.plans.customer_history import load_customer_history
from ledgerflow.plans.sql import reference_sql
from ledgerflow.sources.commits import CommitLog
from tests.oracle import assert_same_rows, duck, rows_of_duck, rows_of_spark

QUERIES = {
    "customer_dimension_history": etl.customer_dimension_history,
    "balance_reconciliation": reports.balance_reconciliation,
    "average_daily_balances": reports.average_daily_balances,
    "active_customers": reports.active_customers,
    "split_deposits": reports.split_deposits,
}


@pytest.mark.parametrize("name", QUERIES)
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_query_matches_sql(spark, name, folder, request):
    base = request.getfixturevalue(folder)
    assert_same_rows(rows_of_spark(QUERIES[name](spark, base)), rows_of_duck(duck(base), reference_sql(name)))


def test_split_loads_give_the_history_of_one(spark, odd, workdir):
    extract = spark.read.parquet(os.path.join(odd, "src_customers.parquet"))
    store = CommitLog(spark, workdir)
    middle = extract.approxQuantile("row_seq", [0.6], 0)[0]
    load_customer_history(extract.where(F.col("row_seq") <= middle), store)
    first = store.read_all("versions", spark.read.parquet(workdir + "/versions").drop("run_id").schema).count()
    got = load_customer_history(extract.where(F.col("row_seq") > middle), store)
    want = rows_of_duck(duck(odd), reference_sql("customer_dimension_history"))
    assert 0 < first < len(want)
    assert_same_rows(rows_of_spark(got), want)
    assert_same_rows(rows_of_spark(load_customer_history(extract, store)), want)


def test_details_that_return_are_a_new_version(spark, workdir):
    # Made-up customers: one changes its phone back and forth, one never changes.
    day = dt.datetime(2024, 1, 1)
    rows = [(1, "Ann", "a@x", p, day, i) for i, p in enumerate(["1", "1", "2", "1"])] + [(2, "Bo", None, None, None, 9), (2, " Bo ", None, None, None, 12)]
    table = spark.createDataFrame(rows, "customer_id long, full_name string, email string, phone string, created_at timestamp_ntz, row_seq long")
    got = load_customer_history(table, CommitLog(spark, workdir)).orderBy("customer_id", "version").collect()
    assert [(r["customer_id"], r["version"], r["phone"], r["first_row_seq"], r["next_row_seq"]) for r in got] == [
        (1, 1, "1", 0, 2), (1, 2, "2", 2, 3), (1, 3, "1", 3, None), (2, 1, "0000000000", 9, None)
    ]


def test_stored_activity_answers_any_range(spark, sf001, workdir):
    wh, cal = open_warehouse(spark, sf001)
    store = CommitLog(spark, workdir)
    activity.add_activity(wh, cal, store, last="2024-05-31")
    stored = activity.add_activity(wh, cal, store, first="2024-06-01")
    got = activity.distinct_customers(stored, cal, "2024-05-20", "2024-07-03", wh.branch, "region")
    want = """SELECT b.region, COUNT(DISTINCT a.customer_id) FROM wh_transactions t JOIN wh_account a USING (account_id) JOIN wh_branch b ON b.branch_id = t.branch_id
              WHERE DATE '2019-12-30' + t.transaction_date_id BETWEEN '2024-05-20' AND '2024-07-03' AND a.customer_id IS NOT NULL AND t.transaction_date_id BETWEEN 1 AND 1828 GROUP BY 1"""
    assert_same_rows(rows_of_spark(got), rows_of_duck(duck(sf001), want))
