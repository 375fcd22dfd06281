"""Reports against independently written DuckDB SQL over the same tables; test_hand_cases.py covers those without SQL."""

import statistics

import pytest

from ledgerflow.jobs import reports as J
from ledgerflow.plans.sql import reference_sql
from tests.oracle import assert_same_rows, duck, rows_of_duck, rows_of_spark

REPORTS = [
    "daily_volume",
    "daily_volume_by_type",
    "monthly_trends",
    "branch_performance_balances_once",
    "customer_segments_balances_once",
    "account_type_performance_balances_once",
    "customer_portfolio",
    "customer_masked",
    "transaction_summary",
    "account_balance_history",
    "branch_daily_cash_flow",
]


@pytest.mark.parametrize("name", REPORTS)
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_report_matches_sql(spark, name, folder, request):
    base = request.getfixturevalue(folder)
    df = getattr(J, name)(spark, base)
    got = rows_of_spark(df)
    want = rows_of_duck(duck(base), reference_sql(name))
    assert_same_rows(got, want)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_medians(spark, folder, request):
    """The exact median is that of all balances; the approximate one is a real balance whose rank is within 1% of the middle."""
    from pyspark.sql import functions as F

    base = request.getfixturevalue(folder)
    approx = {r["account_type"]: r for r in J.approx_balance_distribution(spark, base).collect()}
    exact = {r["account_type"]: r for r in J.balance_distribution(spark, base).collect()}
    assert approx.keys() == exact.keys()
    con = duck(base)
    for t, row in approx.items():
        for col in ("account_count", "avg_balance", "min_balance", "max_balance"):
            assert row[col] == exact[t][col]
        cond = "a.account_type IS NULL" if t is None else f"a.account_type = '{t}'"
        values = sorted(
            float(v[0])
            for v in con.execute(
                "SELECT b.balance FROM wh_balances b JOIN wh_account a ON b.account_id = a.account_id "
                f"WHERE b.date_id = 1828 AND a.close_date IS NULL AND {cond}"
            ).fetchall()
        )
        assert exact[t]["median_balance"] == pytest.approx(statistics.median(values))
        n = len(values)
        middle = (n + 1) / 2
        slack = max(1, 0.01 * n)
        ranks = [i + 1 for i, v in enumerate(values) if v == row["median_balance"]]
        assert ranks and any(abs(r - middle) <= slack for r in ranks)
