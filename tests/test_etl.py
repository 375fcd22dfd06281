"""ETL steps and runs against DuckDB SQL, and hand-made dirty inputs."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from ledgerflow.jobs import etl as J
from ledgerflow.operators import cleaning as C
from ledgerflow.operators.sql import reference_sql as operator_sql
from ledgerflow.plans import etl as E
from ledgerflow.plans.sql import reference_sql as plan_sql
from ledgerflow.sources.commits import CommitLog
from ledgerflow.sources.sql import reference_sql as source_sql

CASES = {
    "scan_documents": source_sql,
    "scan_customers_table": source_sql,
    "scan_customers_csv": source_sql,
    "import_customers": source_sql,
    "normalize_documents": operator_sql,
    "assign_direction": operator_sql,
    "stringify_keys": operator_sql,
    "drop_incomplete": operator_sql,
    "coerce_timestamps": operator_sql,
    "coerce_amounts": operator_sql,
    "lowercase_columns": operator_sql,
    "dedupe_customers": operator_sql,
    "fill_customer_defaults": operator_sql,
    "observed_date_dimension": operator_sql,
    "build_fact": operator_sql,
    "enrich_with_customers": operator_sql,
    "etl_customer_dimension": plan_sql,
    "etl_run": plan_sql,
    "etl_rerun_only_new": plan_sql,
}


def test_amount_boundaries(spark):
    values = [" 12.5 ", "1e3", "0", "-5", "+4", ".5", "inf", "-Infinity", "NaN", "1d", "1,200", "", "12.5.1", None]
    df = spark.createDataFrame([(str(i), v) for i, v in enumerate(values)], "_id string, amount string")
    kept = {r["_id"]: r["amount"] for r in C.coerce_amounts(df).collect()}
    assert kept == {"0": 12.5, "1": 1000.0, "2": 0.0, "3": -5.0, "4": 4.0, "5": 0.5,
                    "6": float("inf"), "7": float("-inf")}


def test_timestamp_boundaries(spark):
    values = ["2024-06-01T05:16:20.517Z", "2024-06-01 05:16:20", "2024-06-01T07:16:20+02:00",
              "2024-02-30T10:00:00Z", "not a date", "0", " 2024-06-01 05:16:20", None]
    df = spark.createDataFrame([(str(i), v) for i, v in enumerate(values)], "_id string, timestamp string")
    got = {r["_id"]: r["ts"] for r in C.coerce_timestamps(df).collect()}
    assert sorted(got) == ["0", "1", "2"]
    assert got["1"] == got["2"] == dt.datetime(2024, 6, 1, 5, 16, 20)


def test_names_filled_then_stripped(spark):
    # Made-up customer rows for the test.
    df = spark.createDataFrame(
        [(1, None, None, None), (2, "  ", " a@b\t", "+1 555"), (3, "\ta", "x", "0123")],
        "customer_id long, full_name string, email string, phone string",
    )
    got = {r["customer_id"]: (r["full_name"], r["email"], r["phone"]) for r in C.fill_customer_defaults(df).collect()}
    assert got == {1: ("Unknown", "Unknown", "0000000000"), 2: ("", "a@b", "+1 555"), 3: ("a", "x", "0123")}


def test_dates_numbered_by_first_appearance(spark):
    df = spark.createDataFrame(
        [("a", dt.datetime(2024, 1, 3, 12)), ("b", dt.datetime(2024, 1, 1, 9)), ("c", dt.datetime(2024, 1, 3, 1))],
        "_id string, ts timestamp",
    )
    got = {r["date"]: r["date_id"] for r in C.observed_date_dimension(df).collect()}
    assert got == {dt.date(2024, 1, 3): 1, dt.date(2024, 1, 1): 2}


def test_direction_is_stable_and_balanced(spark):
    ids = spark.range(4000).select(F.format_string("%024x", "id").alias("_id"))
    first = C.assign_direction(ids).collect()
    again = C.assign_direction(ids).collect()
    assert first == again
    credits = sum(r["transaction_type"] == "credit" for r in first)
    assert 0.45 * 4000 <= credits <= 0.55 * 4000


def test_lowercase_collision_fails(spark):
    df = spark.createDataFrame([(1, 2)], "`Email` int, `EMAIL` int")
    with pytest.raises(ValueError):
        C.lowercase_columns(df)


def test_rerun_keeps_date_ids_and_adds_only_new(spark, sf001, workdir):
    docs = J._docs(spark, sf001)
    customers = J._customers(spark, sf001)
    store = CommitLog(spark, workdir)
    early = docs.where(F.col("timestamp") < "2024-09")
    first = E.run_etl(early, customers, store, only_new=True)
    dates_before = {r["date"]: r["date_id"] for r in first.dates.collect()}
    second = E.run_etl(docs, customers, store, only_new=True)
    dates_after = {r["date"]: r["date_id"] for r in second.dates.collect()}
    assert all(dates_after[d] == i for d, i in dates_before.items())
    assert sorted(dates_after.values()) == list(range(1, len(dates_after) + 1))
    full = E.run_etl(docs, customers, CommitLog(spark, workdir + "/plain")).facts_added
    assert second.facts.count() == full.count()


def test_uncommitted_run_is_invisible(spark, sf001, workdir):
    store = CommitLog(spark, workdir)
    docs = J._docs(spark, sf001)
    clean = E.clean_transactions(docs)
    facts = C.build_fact(clean, C.observed_date_dimension(clean))
    store.write(E.FACTS, "r0-not-committed", facts)
    assert store.read_all(E.FACTS, E.FACT_SCHEMA).count() == 0


def test_load_publishes_three_tables_together(spark, sf001, workdir):
    store = CommitLog(spark, workdir)
    run = E.run_etl(J._docs(spark, sf001), J._customers(spark, sf001), store)
    commits = store.commits().collect()
    assert len(commits) == 1 and sorted(commits[0]["tables"]) == sorted([E.CUSTOMERS, E.DATES, E.FACTS])
    assert run.row_counts["facts"] == run.facts.count() == run.facts_added.count()
    assert run.customers.count() == J._customers(spark, sf001).select("customer_id").distinct().count()
    assert run.elapsed_seconds > 0


def test_empty_input_gives_empty_outputs(spark, sf001, workdir):
    docs = J._docs(spark, sf001).limit(0)
    customers = J._customers(spark, sf001).limit(0)
    run = E.run_etl(docs, customers, CommitLog(spark, workdir))
    assert run.facts.count() == 0 and run.dates.count() == 0 and run.customers.count() == 0


def test_documents_from_a_json_export(spark, sf001, workdir):
    from ledgerflow.sources.documents import scan_documents

    docs = J._docs(spark, sf001)
    docs.write.json(workdir + "/export")
    back = scan_documents(spark, workdir + "/export", fmt="json")
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, docs.collect()))
