"""Running the registered quality rules and the nightly warehouse cycle.

The rule registry is a small table of (id, name, SQL, severity, last run,
last result).  Rules are SQL text over the warehouse table names, so new
rules need no code: the runner binds the names to the current data, runs
every rule in one Spark job, and publishes the updated registry through a
:class:`~ledgerflow.sources.commits.CommitLog`.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerflow import schemas as S
from ledgerflow.functions.calendar import Calendar
from ledgerflow.plans.warehouse import quality_rules, refresh_monthly_summary, warehouse_tables
from ledgerflow.sources.commits import CommitLog
from ledgerflow.sources.tables import Warehouse

REGISTRY = "data_quality_checks"

RESULT_SCHEMA = T.StructType(
    [
        T.StructField("check_id", T.IntegerType()),
        T.StructField("check_name", T.StringType()),
        T.StructField("severity", T.StringType()),
        T.StructField("violations", T.LongType()),
        T.StructField("last_result", T.BooleanType()),
        T.StructField("last_run", T.TimestampNTZType()),
    ]
)


def bind_warehouse_names(wh: Warehouse) -> None:
    """Expose the warehouse DataFrames under the names the rule SQL uses."""
    wh.transactions.createOrReplaceTempView("fact_transactions")
    wh.balances.createOrReplaceTempView("fact_account_balances")
    wh.account.createOrReplaceTempView("dim_account")
    wh.customer.createOrReplaceTempView("dim_customer")
    wh.branch.createOrReplaceTempView("dim_branch")


def load_registry(spark: SparkSession, store: CommitLog) -> DataFrame:
    """The committed registry, or the three standard rules before the first run records them."""
    if store.latest_run(REGISTRY) is None:
        return spark.createDataFrame(
            [(i, n, q, s, None, None) for i, n, q, s in quality_rules()], S.DATA_QUALITY_CHECKS.schema
        )
    return store.read_latest(REGISTRY, S.DATA_QUALITY_CHECKS.schema)


def _run_rules(spark: SparkSession, rules: list[Row], run_at: dt.datetime) -> tuple[DataFrame, DataFrame]:
    """Run every rule in one job; returns one result row per rule and the updated registry."""
    counts = []
    for r in rules:
        outcome = spark.sql(r["check_query"])
        counts.append(
            outcome.select(
                F.lit(r["check_id"]).cast("int").alias("check_id"),
                F.col(outcome.columns[0]).cast("bigint").alias("violations"),
            )
        )
    measured = {row["check_id"]: row["violations"] for row in reduce(DataFrame.unionByName, counts).collect()}
    results = [
        (r["check_id"], r["check_name"], r["severity"], measured[r["check_id"]], measured[r["check_id"]] == 0, run_at)
        for r in rules
    ]
    updated = spark.createDataFrame(
        [(r["check_id"], r["check_name"], r["check_query"], r["severity"], run_at, measured[r["check_id"]] == 0) for r in rules],
        S.DATA_QUALITY_CHECKS.schema,
    )
    return spark.createDataFrame(results, RESULT_SCHEMA), updated


def run_quality_checks(spark: SparkSession, wh: Warehouse, store: CommitLog, run_at: dt.datetime) -> DataFrame:
    """Run every registered rule, record last run and result, return one row per rule.

    A rule whose SQL fails raises, and the registry is then left unchanged.
    """
    bind_warehouse_names(wh)
    # The registry holds one row per rule: a handful of rows of metadata.
    results, updated = _run_rules(spark, load_registry(spark, store).orderBy("check_id").collect(), run_at)
    store.replace(REGISTRY, updated)
    return results


def run_warehouse_checks(spark: SparkSession, database: str, run_at: dt.datetime) -> DataFrame:
    """As :func:`run_quality_checks`, with the rules and tables of the warehouse in ``database``.

    Rules added to its ``data_quality_checks`` table are run too, and every
    result is stored there.
    """
    bind_warehouse_names(warehouse_tables(spark, database))
    registry = f"`{database}`.`{REGISTRY}`"
    results, updated = _run_rules(spark, spark.table(registry).orderBy("check_id").collect(), run_at)
    updated.coalesce(1).write.insertInto(registry, overwrite=True)
    return results


def warehouse_nightly_checks(
    spark: SparkSession, wh: Warehouse, cal: Calendar, store: CommitLog, run_at: dt.datetime
) -> DataFrame:
    """Refresh the stored monthly summary, then run and record the quality rules.

    If the refresh fails the exception stops the cycle before any rule result
    is recorded.
    """
    refresh_monthly_summary(wh, cal, store)
    return run_quality_checks(spark, wh, store, run_at)
