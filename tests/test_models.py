"""Record linkage against a recursive-SQL closure, and the fraud score's held-out quality."""

import datetime as dt
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from ledgerflow.functions.calendar import Calendar
from ledgerflow.jobs import models as J
from ledgerflow.jobs.reports import open_warehouse
from ledgerflow.operators.linkage import connected_components
from ledgerflow.operators.sql import reference_sql
from ledgerflow.plans.dormancy_model import dormancy_risk
from ledgerflow.plans.fraud_model import holdout_rule, train_and_score, transaction_features
from ledgerflow.sources.tables import Warehouse
from tests.oracle import assert_same_rows, duck, rows_of_duck, rows_of_spark


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_clusters_match_transitive_closure(spark, folder, request):
    base = request.getfixturevalue(folder)
    got = rows_of_spark(J.customer_duplicate_clusters(spark, base))
    want = rows_of_duck(duck(base), reference_sql("customer_duplicate_clusters"))
    assert_same_rows(got, want)


def test_links_chain_across_keys(spark):
    nodes = spark.createDataFrame([(n,) for n in (1, 2, 3, 4, 5)], "node long")
    edges = spark.createDataFrame([(1, "a"), (2, "a"), (2, "b"), (3, "b"), (4, "c")], "node long, key string")
    got = {r["node"]: r["component"] for r in connected_components(nodes, edges).collect()}
    assert got == {1: 1, 2: 1, 3: 1, 4: 4, 5: 5}


def test_long_chain_converges(spark):
    n = 1000
    nodes = spark.range(1, n + 1).toDF("node")
    edges = nodes.select("node", F.concat(F.lit("k"), F.col("node").cast("string")).alias("key")).unionByName(
        nodes.where(F.col("node") > 1).select("node", F.concat(F.lit("k"), (F.col("node") - 1).cast("string")).alias("key"))
    )
    comps = {r["component"] for r in connected_components(nodes, edges).collect()}
    assert comps == {1}


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_fraud_score_holdout_auc(spark, folder, request):
    base = request.getfixturevalue(folder)
    wh, cal = open_warehouse(spark, base)
    features = transaction_features(wh, cal)
    model = train_and_score(features)
    assert model.holdout_auc >= 0.75
    scores = model.scores
    assert scores.count() == wh.transactions.select("transaction_id").distinct().count()
    assert scores.where((F.col("score") < 0) | (F.col("score") > 1) | F.col("score").isNull()).count() == 0
    assert features.where(holdout_rule(F.col("transaction_id"))).count() > 0


def test_dormancy_scores_know_nothing_after_the_cut_off(spark, sf001):
    wh, cal = open_warehouse(spark, sf001)
    model = dormancy_risk(wh, cal)
    assert model.holdout_auc >= 0.75
    scores = {r["account_id"]: r["score"] for r in model.scores.collect()}
    opened = wh.account.where("open_date <= '2024-06-30' and (close_date is null or close_date > '2024-06-30')")
    assert len(scores) == opened.count() and all(0 <= s <= 1 for s in scores.values())
    early = replace(wh, transactions=wh.transactions.where(F.col("transaction_date_id") <= cal.id_of("2024-06-30")), account=wh.account.withColumn("status", F.lit("Closed")))
    assert {r["account_id"]: pytest.approx(r["score"]) for r in dormancy_risk(early, cal).scores.collect()} == scores


def test_dormancy_scores_need_no_fitted_model_in_the_tasks(spark):
    """Scores are arithmetic on stored columns; a fitted model can't always be sent to tasks."""
    cal = Calendar.years_to("2024-12-31", 5)
    days = ["2023-06-01", "2023-12-20", "2024-03-01", "2024-06-20"]
    accounts = spark.createDataFrame([(i, dt.date(2022, 1, 1), None) for i in range(1, 41)], "account_id long, open_date date, close_date date")
    # Every third account is silent after its first transaction.
    posted = [(i, cal.id_of(d)) for i in range(1, 41) for d in (days[:1] if i % 3 == 0 else days)]
    transactions = spark.createDataFrame(posted, "account_id long, transaction_date_id int")
    scores = dormancy_risk(Warehouse(None, None, accounts, transactions, None), cal).scores
    assert "UDF" not in scores._jdf.queryExecution().toString()
    found = {r["account_id"]: r["score"] for r in scores.collect()}
    assert len(found) == 40 and min(found[i] for i in found if i % 3 == 0) > 0.5 > max(found[i] for i in found if i % 3)
