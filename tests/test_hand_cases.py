"""A hand-built warehouse whose report answers are worked out by hand.

All rows are made up for the test: one branch, two customers, three open
accounts, three transactions, and one balance snapshot on 2023-12-31.
"""

import datetime as dt
from decimal import Decimal as D

import pytest

from ledgerflow.functions.calendar import Calendar
from ledgerflow.plans import reports as R
from ledgerflow.sources.tables import Warehouse

AS_OF = "2023-12-31"


@pytest.fixture(scope="module")
def small(spark):
    cal = Calendar.years_to(AS_OF, 5)
    day = cal.id_of
    branch = spark.createDataFrame(
        [(1, "BR1", "Main", "1 Road", "Ostby", "EL", "12345", "North", None)],
        "branch_id long, branch_code string, branch_name string, address string, city string, state string, "
        "zip_code string, region string, manager_id long",
    )
    customer = spark.createDataFrame(
        [
            (1, "C1", "Ann", "Lee", None, "abcd1234", None, None, dt.date(2020, 2, 29), "Retail", "Low"),
            (2, "C2", "Bo", "Kim", None, "ab", None, None, dt.date(2023, 6, 1), "Retail", "Low"),
        ],
        "customer_id long, customer_code string, first_name string, last_name string, birth_date date, "
        "ssn_encrypted string, email string, phone string, customer_since date, segment string, risk_level string",
    )
    account = spark.createDataFrame(
        [
            (10, "A10", 1, "CHECKING", dt.date(2015, 1, 1), None, "Active", 1),
            (11, "A11", 1, "SAVINGS", dt.date(2015, 1, 1), None, "Active", 1),
            (20, "A20", 2, "CHECKING", dt.date(2023, 6, 1), None, "Active", 1),
        ],
        "account_id long, account_number string, customer_id long, account_type string, open_date date, "
        "close_date date, status string, branch_id long",
    )
    tx_schema = (
        "transaction_id long, transaction_date_id int, account_id long, branch_id long, transaction_type_id int, "
        "amount decimal(15,2), balance_after decimal(15,2), teller_id long, reference_number string, "
        "is_suspicious boolean, processed_at timestamp_ntz"
    )
    transactions = spark.createDataFrame(
        [
            (1, day("2023-12-31"), 10, 1, 1, D("10.00"), None, None, None, None, None),
            (2, day("2023-12-31"), 10, 1, 1, D("20.00"), None, None, None, None, None),
            (3, day("2023-12-01"), 10, 1, 3, D("30.00"), None, None, None, None, None),
        ],
        tx_schema,
    )
    balances = spark.createDataFrame(
        [
            (1, 10, day(AS_OF), D("100.00"), None, None, "Active"),
            (2, 11, day(AS_OF), D("50.01"), None, None, "Active"),
            (3, 20, day(AS_OF), D("10000.01"), None, None, "Active"),
        ],
        "snapshot_id long, account_id long, date_id int, balance decimal(15,2), available_balance decimal(15,2), "
        "credit_limit decimal(15,2), status string",
    )
    return Warehouse(branch=branch, customer=customer, account=account, transactions=transactions, balances=balances), cal


def test_top_customers(small):
    wh, _ = small
    rows = R.top_customers(wh).collect()
    assert [(r["customer_id"], r["transaction_count"], r["total_amount"], r["risky_amount"]) for r in rows] == [
        (1, 3, D("60.00"), D("30.00"))
    ]


def test_balance_distribution_median(small):
    wh, cal = small
    got = {r["account_type"]: r["median_balance"] for r in R.balance_distribution(wh, cal, AS_OF).collect()}
    assert got == {"CHECKING": pytest.approx(5050.005), "SAVINGS": pytest.approx(50.01)}


def test_branch_deposits_fan_out(small):
    wh, cal = small
    assert R.branch_performance(wh, cal, AS_OF).first()["total_deposits"] == D("300.00")
    assert R.branch_performance(wh, cal, AS_OF, balances_once=True).first()["total_deposits"] == D("100.00")


def test_transfer_exactly_thirty_days_back(small):
    wh, cal = small
    assert [r["transaction_id"] for r in R.suspicious_activity(wh, cal, AS_OF).collect()] == [3]


def test_segments(small):
    wh, cal = small
    row = R.customer_segments(wh, cal, AS_OF).first()
    assert row["customer_count"] == 2
    assert row["avg_transactions"] == pytest.approx(1.5)
    assert row["avg_amount"] == pytest.approx(60.0)
    assert row["total_balance"] == D("10350.02")


def test_lifetime_value_nulls_first_and_whole_years(small):
    wh, cal = small
    rows = R.customer_lifetime_value(wh, cal, AS_OF).collect()
    assert [r["customer_id"] for r in rows] == [2, 1]
    assert rows[0]["lifetime_value"] is None and rows[0]["years_as_customer"] == 0 and rows[0]["annual_value"] is None
    assert rows[1]["lifetime_value"] == D("60.00") and rows[1]["current_balance"] == D("350.01")
    assert rows[1]["years_as_customer"] == 3 and rows[1]["annual_value"] == pytest.approx(20.0)
    once = R.customer_lifetime_value(wh, cal, AS_OF, balances_once=True).collect()
    assert once[1]["current_balance"] == D("150.01")


def test_dormant_accounts(small):
    wh, cal = small
    rows = R.dormant_accounts(wh, cal, AS_OF).collect()
    assert [(r["account_number"], r["last_transaction_date"], r["days_inactive"]) for r in rows] == [
        ("A20", None, None),
        ("A11", None, None),
    ]


def test_account_type_performance(small):
    wh, cal = small
    rows = R.account_type_performance(wh, cal, "2023-01-01", "2023-12-31").collect()
    assert rows[0]["account_type"] == "SAVINGS" and rows[0]["total_amount"] is None
    checking = rows[1]
    assert (checking["active_accounts"], checking["transaction_count"], checking["total_amount"], checking["total_balance"]) == (
        2, 2, D("30.00"), D("10200.01")
    )


def test_cross_sell(small):
    wh, cal = small
    assert [r["customer_id"] for r in R.cross_sell(wh, cal, AS_OF).collect()] == [2]


def test_snapshot_reports_empty_on_a_day_without_balances(small):
    wh, cal = small
    for report in (R.balance_distribution, R.branch_performance, R.customer_segments, R.dormant_accounts, R.cross_sell):
        assert report(wh, cal, "2023-12-30").count() == 0


def test_threshold_and_dormancy_boundaries(spark, small):
    from pyspark.sql import functions as F

    wh, cal = small
    day = cal.id_of
    extra = wh.transactions.limit(0).unionByName(
        spark.createDataFrame(
            [
                (4, day("2023-12-20"), 20, 1, 1, D("10000.00"), None, None, None, None, None),
                (5, day("2023-12-20"), 20, 1, 1, D("10000.01"), None, None, None, None, None),
                (6, day("2023-07-04"), 11, 1, 2, D("1.00"), None, None, None, None, None),
            ],
            wh.transactions.schema,
        )
    )
    wh2 = Warehouse(**{**wh.tables(), "transactions": wh.transactions.unionByName(extra)})
    flagged = {r["transaction_id"] for r in R.suspicious_activity(wh2, cal, AS_OF).collect()}
    assert flagged == {3, 5}
    dormant = {r["account_number"] for r in R.dormant_accounts(wh2, cal, AS_OF).collect()}
    assert dormant == set()
    wh3 = Warehouse(**{**wh2.tables(), "transactions": wh2.transactions.withColumn(
        "transaction_date_id",
        F.when(F.col("transaction_id") == 6, F.lit(day("2023-07-03"))).otherwise(F.col("transaction_date_id")),
    ).where(F.col("transaction_id") != 5).where(F.col("transaction_id") != 4)})
    dormant = {r["account_number"]: r["days_inactive"] for r in R.dormant_accounts(wh3, cal, AS_OF).collect()}
    assert dormant == {"A11": 181, "A20": None}


def test_masked_ssn(spark, small):
    from ledgerflow.plans.warehouse import customer_masked

    wh, _ = small
    extra = spark.createDataFrame(
        [(3, "C3", "Cy", "Ng", None, None, None, None, None, None, None)], wh.customer.schema
    )
    masked = customer_masked(Warehouse(**{**wh.tables(), "customer": wh.customer.unionByName(extra)}))
    got = {r["customer_id"]: r["ssn_masked"] for r in masked.collect()}
    assert got == {1: "***-**-1234", 2: "***-**-ab", 3: None}
    assert "phone" not in masked.columns and "ssn_encrypted" not in masked.columns


def test_regional_patterns(small):
    """Two deposits on one day, one transfer on another: a quarter's amount is divided by the days that had any."""
    wh, cal = small
    rows = [tuple(r) for r in R.regional_patterns(wh, cal).collect()]
    assert sorted(rows) == [("North", 4, 2023, "Credit", 2, D("30.00"), 30.0), ("North", 4, 2023, "Debit", 1, D("30.00"), 30.0)]
    assert R.regional_patterns(wh, cal, "2023-01-01", "2023-12-30").select("category").collect() == [("Debit",)]
