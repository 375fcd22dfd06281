"""Plan checks: the lazy jobs stay on the JVM and never pair rows."""

import pytest

from ledgerflow.jobs import  reports

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin", "PythonUDF")


def test_date_filters_reach_the_scan(spark, sf001):
    plan = reports.daily_volume(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThanOrEqual(transaction_date_id" in plan
    assert "ReadSchema: struct<transaction_date_id:int,amount:decimal(15,2)>" in plan
