"""The warehouse filled from source data, and the forecast of branch volumes."""

import pytest
from pyspark.sql import functions as F

from ledgerflow.jobs.reports import open_warehouse
from ledgerflow.jobs.warehouse import warehouse_from_sources
from ledgerflow.plans import reports, warehouse
from ledgerflow.plans.forecast import branch_volume_forecast, forecast_errors
from ledgerflow.plans.source_warehouse import fill_warehouse
from ledgerflow.plans.sql import reference_sql
from ledgerflow.schemas import DOCUMENT_SCHEMA
from ledgerflow.sources.commits import CommitLog
from tests.oracle import assert_same_rows, duck, rows_of_duck, rows_of_spark

MONTH = ("2024-12-01", "2024-12-31")


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_filled_warehouse_matches_sql(spark, folder, request):
    base = request.getfixturevalue(folder)
    assert_same_rows(rows_of_spark(warehouse_from_sources(spark, base)), rows_of_duck(duck(base), reference_sql("warehouse_from_sources")))


def test_reports_run_on_the_filled_warehouse(spark, odd, workdir):
    _, cal = open_warehouse(spark, odd)
    # Made-up documents: a half cent, a zero after rounding, one too large, a repeated reference and an unknown customer.
    doc = dict.fromkeys(DOCUMENT_SCHEMA.names) | {"timestamp": "2024-06-01 05:00:00", "account_number": "X1", "transaction_type": "Deposit"}
    place = {"name": "Main", "city": None, "country": "Z"}
    given = [
        {"_id": "a", "transaction_id": "t1", "amount": "1.005", "customer_id": "9", "branch": place},
        {"_id": "b", "transaction_id": "t1", "amount": "7", "customer_id": "7"},
        {"_id": "c", "amount": "-2.345", "customer_id": "7", "branch": place},
        {"_id": "d", "amount": "0.004"},
        {"_id": "e", "amount": "1e13"},
    ]
    docs = spark.createDataFrame([doc | g for g in given], DOCUMENT_SCHEMA)
    people = spark.createDataFrame([(7, "Ann Lee Ray", None, None, None, 1)], "customer_id long, full_name string, email string, phone string, created_at timestamp_ntz, row_seq long")
    wh = fill_warehouse(docs, people, cal, CommitLog(spark, workdir))
    rows = warehouse.transaction_summary(wh, cal).orderBy("amount").collect()
    assert [(str(r["amount"]), r["customer_name"], r["branch_name"]) for r in rows] == [("-2.35", "Ray, Ann Lee", "Main"), ("1.01", "Ray, Ann Lee", "Main")]
    assert reports.daily_volume(wh, cal, "2024-06-01", "2024-06-30").count() == 1


def test_forecast_beats_repeating_the_month_and_knows_nothing_later(spark, odd, sf001):
    wh, cal = open_warehouse(spark, sf001)
    got = branch_volume_forecast(wh, cal, *MONTH)
    assert got.count() == 31 * wh.branch.count()
    errors = forecast_errors(got, wh, cal, *MONTH).first()
    assert errors["error"] < errors["simple_error"]
    early = type(wh)(**{**wh.tables(), "transactions": wh.transactions.where(F.col("transaction_date_id") <= cal.id_of("2024-11-30"))})
    assert_same_rows(rows_of_spark(branch_volume_forecast(early, cal, *MONTH)), rows_of_spark(got))


def test_branches_without_a_past_are_expected_to_stay_quiet(spark, odd):
    wh, cal = open_warehouse(spark, odd)
    nothing = type(wh)(**{**wh.tables(), "transactions": wh.transactions.limit(0)})
    assert branch_volume_forecast(nothing, cal, *MONTH).where("expected_count != 0 or expected_count is null").count() == 0
