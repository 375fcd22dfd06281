"""Validated, idempotent loading of transaction facts.

Incoming rows are checked against the warehouse constraints; violators go to
a quarantine with the rules they break, repeated transaction ids are loaded
once, and ids already loaded by an earlier committed run are skipped.  Every
run also stores its transaction ids, so that a later one looks them up without
reading facts, and brings the monthly summary up to date from the facts it
adds.  All outputs of a run are published together through a
:class:`~ledgerflow.sources.commits.CommitLog`, so a failed or repeated run
never loads or counts a row twice.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerflow import schemas as S
from ledgerflow.functions.calendar import Calendar
from ledgerflow.functions.txn_types import is_known
from ledgerflow.operators.quality import missing_keys
from ledgerflow.plans.warehouse import monthly_totals
from ledgerflow.session import scratch_path, stored
from ledgerflow.sources.commits import CommitLog, new_run_id

FACTS = "fact_transactions"
QUARANTINE = "fact_transactions_quarantine"
LOADED_IDS = "fact_transactions_ids"
TOTALS = "monthly_totals"

ID_SCHEMA = T.StructType().add("transaction_id", "long")
TOTALS_SCHEMA = (
    T.StructType().add("load_month", "date").add("year", "integer").add("month", "integer").add("type_name", "string")
    .add("added_count", "long").add("transaction_count", "long").add("total_amount", "decimal(25,2)")
)


def flag_violations(facts: DataFrame, accounts: DataFrame, branches: DataFrame, cal: Calendar) -> DataFrame:
    """The fact rows with an array ``broken_rules`` of the constraints each breaks."""
    cols = facts.columns
    missing = missing_keys(facts, {"account_id": accounts.select("account_id"), "branch_id": branches.select("branch_id")})
    flagged = facts
    for key in ("account_id", "branch_id"):
        unknown = missing.where(F.col("column_name") == key).select(F.col("value").alias(key), F.lit(True).alias(f"_missing_{key}"))
        flagged = flagged.join(unknown, key, "left")
    date_id, type_id = F.col("transaction_date_id"), F.col("transaction_type_id")
    rules = F.array(
        F.when(F.col("amount") == 0, F.lit("zero_amount")),
        F.when(F.length("reference_number") > 50, F.lit("too_long")),
        F.when(date_id.isNotNull() & ~cal.covers(date_id), F.lit("unknown_date")),
        F.when(F.col("_missing_account_id"), F.lit("unknown_account")),
        F.when(F.col("_missing_branch_id"), F.lit("unknown_branch")),
        F.when(type_id.isNotNull() & ~is_known(type_id), F.lit("unknown_type")),
    )
    return flagged.select(*cols, F.filter(rules, lambda r: r.isNotNull()).alias("broken_rules"))


def split_facts(facts: DataFrame, accounts: DataFrame, branches: DataFrame, cal: Calendar) -> tuple[DataFrame, DataFrame]:
    """(valid rows, one per transaction id; all other rows with their ``broken_rules``)."""
    cols = facts.columns
    flagged = stored(flag_violations(facts, accounts, branches, cal), "flagged")
    valid = flagged.where(F.size("broken_rules") == 0).drop("broken_rules")
    rejected = flagged.where(F.size("broken_rules") > 0)
    # One copy per transaction id; copies of an id are identical, min() picks one deterministically.
    others = [c for c in cols if c != "transaction_id"]
    per_id = valid.groupBy("transaction_id").agg(
        F.min(F.struct(*others)).alias("r"), F.count(F.lit(1)).alias("copies")
    )
    unique = per_id.select("transaction_id", *[F.col(f"r.{c}").alias(c) for c in others]).select(*cols)
    duplicates = per_id.where(F.col("copies") > 1).select(
        "transaction_id",
        *[F.col(f"r.{c}").alias(c) for c in others],
        F.explode(F.sequence(F.lit(2), F.col("copies"))).alias("_copy"),
    ).select(*cols, F.array(F.lit("duplicate_id")).alias("broken_rules"))
    return unique, rejected.unionByName(duplicates)


def _not_loaded(facts: DataFrame, store: CommitLog) -> DataFrame:
    """The facts whose transaction id no committed run has loaded.

    Stored ids are sorted, so only the row groups between the smallest and
    the largest incoming id are read: none when ids grow from load to load.
    """
    span = facts.agg(F.min("transaction_id").alias("low"), F.max("transaction_id").alias("high")).first()
    loaded = store.read_all(LOADED_IDS, ID_SCHEMA).where(F.col("transaction_id").between(span["low"], span["high"]))
    return facts.join(loaded, "transaction_id", "left_anti").select(*facts.columns)


def _updated_totals(added: DataFrame, cal: Calendar, store: CommitLog, load_month: dt.date | None) -> DataFrame:
    """The stored monthly totals with the ``added`` facts taken in; ``added_count`` is this load's share."""
    keys = ["year", "month", "type_name"]
    fresh = monthly_totals(added, cal).withColumn("added_count", F.col("transaction_count"))
    before = store.read_latest(TOTALS, TOTALS_SCHEMA).drop("load_month").withColumn("added_count", F.lit(0).cast("long"))
    sums = before.unionByName(fresh).groupBy(*keys).agg(*[F.sum(c).alias(c) for c in ("added_count", "transaction_count", "total_amount")])
    return sums.select(F.lit(load_month).cast("date").alias("load_month"), *[F.col(f.name).cast(f.dataType) for f in TOTALS_SCHEMA.fields[1:]])


def load_facts(
    facts: DataFrame, accounts: DataFrame, branches: DataFrame, cal: Calendar, store: CommitLog, load_month: dt.date | None = None
) -> None:
    """Load valid, new facts partitioned by date key, quarantine the rest, and update the monthly totals.

    A row that an earlier run quarantined for the same rules is not
    quarantined again.  ``load_month`` names the load in the stored totals.
    """
    facts = facts.select(*S.FACT_TRANSACTIONS.names)
    valid, rejects = split_facts(facts, accounts, branches, cal)
    run = new_run_id()
    # Tasks are cut by size: whole days go together while small, a busy day is shared. Few files either way.
    laid_out = _not_loaded(valid, store).hint("rebalance", "transaction_date_id").sortWithinPartitions("transaction_date_id", "account_id")
    store.write(FACTS, run, laid_out, partition_by=["transaction_date_id"])
    added = facts.sparkSession.read.schema(facts.schema).parquet(store.path(FACTS, run))
    store.write(LOADED_IDS, run, added.select("transaction_id").repartitionByRange("transaction_id").sortWithinPartitions("transaction_id"))
    store.write(TOTALS, run, _updated_totals(added, cal, store, load_month).coalesce(1))
    row_hash = F.xxhash64(*rejects.columns).alias("_row")
    held_before = quarantined(store, facts.schema).select(row_hash).distinct()
    store.write(QUARANTINE, run, rejects.select("*", row_hash).join(held_before, "_row", "left_anti").drop("_row"))
    store.commit(run, [FACTS, QUARANTINE, LOADED_IDS, TOTALS])


def warehouse_fact_load(
    facts: DataFrame, accounts: DataFrame, branches: DataFrame, cal: Calendar, store: CommitLog
) -> DataFrame:
    """Run :func:`load_facts` once and return the loaded table."""
    load_facts(facts, accounts, branches, cal, store)
    schema = facts.select(*S.FACT_TRANSACTIONS.names).schema
    return store.read_all(FACTS, schema).select(*schema.names)


def load_by_month(facts: DataFrame, accounts: DataFrame, branches: DataFrame, cal: Calendar, store: CommitLog) -> DataFrame:
    """One load per month of ``processed_at``, oldest first and before them the rows without it.

    Returns the monthly totals that each load changed, as they were after it.
    The facts are dealt to their months once, so no load scans another's rows.
    """
    spark = facts.sparkSession
    month = F.trunc(F.col("processed_at").cast("date"), "month")
    path = scratch_path(spark, "deliveries")
    facts.withColumn("load_month", month).write.partitionBy("load_month").parquet(path)
    deliveries = spark.read.schema(T.StructType([*facts.schema.fields, T.StructField("load_month", T.DateType())])).parquet(path)
    # One value a month: bounded by the years the facts span.
    for row in deliveries.select("load_month").distinct().orderBy(F.asc_nulls_first("load_month")).collect():
        delivery = deliveries.where(F.col("load_month").eqNullSafe(F.lit(row["load_month"])))
        load_facts(delivery, accounts, branches, cal, store, row["load_month"])
    return load_history(store)


def load_history(store: CommitLog) -> DataFrame:
    """What each load added to the monthly totals, and the totals after it."""
    return store.read_all(TOTALS, TOTALS_SCHEMA).where("added_count > 0")


def stored_totals(store: CommitLog) -> DataFrame:
    """The monthly totals of all loaded facts, as the last load left them."""
    return store.read_latest(TOTALS, TOTALS_SCHEMA).select("year", "month", "type_name", "transaction_count", "total_amount")


def quarantined(store: CommitLog, schema) -> DataFrame:
    full = T.StructType(list(schema.fields) + [T.StructField("broken_rules", T.ArrayType(T.StringType()))])
    return store.read_all(QUARANTINE, full)
