"""The batch ETL: documents and customer rows into a fact and two dimensions.

``clean_transactions`` and ``customer_dimension`` are lazy plans; ``run_etl``
writes the customer dimension, the date dimension and the new facts under one
run id of a :class:`~ledgerflow.sources.commits.CommitLog` and commits them
together, so readers never see a partial load.  Errors propagate: nothing is
printed and swallowed.
"""

from __future__ import annotations

import logging
import time
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerflow.operators import cleaning as C
from ledgerflow.schemas import CUSTOMERS_TABLE_SCHEMA
from ledgerflow.sources.commits import CommitLog, new_run_id
from ledgerflow.sources.customers import import_customers, read_customer_csv
from ledgerflow.sources.tables import overwrite_dimension

log = logging.getLogger(__name__)

FACTS = "fact_transactions"
DATES = "dim_date"
CUSTOMERS = "dim_customer"

FACT_SCHEMA = T.StructType(
    [
        T.StructField("transaction_id", T.StringType()),
        T.StructField("customer_id", T.StringType()),
        T.StructField("date_id", T.LongType()),
        T.StructField("amount", T.DoubleType()),
        T.StructField("transaction_type", T.StringType()),
    ]
)
DATE_SCHEMA = T.StructType(
    [
        T.StructField("date", T.DateType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("month", T.IntegerType()),
        T.StructField("day", T.IntegerType()),
        T.StructField("date_id", T.LongType()),
    ]
)
CUSTOMER_SCHEMA = T.StructType(
    [
        T.StructField("customer_id", T.StringType()),
        T.StructField("full_name", T.StringType()),
        T.StructField("email", T.StringType()),
        T.StructField("phone", T.StringType()),
        T.StructField("created_at", T.TimestampNTZType()),
    ]
)


def clean_transactions(docs: DataFrame, seed: str = C.DEFAULT_SEED) -> DataFrame:
    """Normalized documents whose amount and timestamp parse; ``_id`` kept for ordering, ``ts`` added."""
    return (
        docs.transform(lambda d: C.normalize_documents(d, seed, keep=("_id",)))
        .transform(C.drop_incomplete)
        .transform(C.coerce_timestamps)
        .transform(C.coerce_amounts)
    )


def customer_dimension(customers: DataFrame, order_by: str = "row_seq") -> DataFrame:
    """One cleaned row per customer id, the first in extract order, id as text."""
    return (
        customers.transform(C.lowercase_columns)
        .transform(lambda d: C.dedupe_customers(d, "customer_id", order_by))
        .transform(C.fill_customer_defaults)
        .transform(C.stringify_keys)
        .select("customer_id", "full_name", "email", "phone", "created_at")
    )


@dataclass
class EtlRun:
    run_id: str
    facts_added: DataFrame
    facts: DataFrame
    dates: DataFrame
    customers: DataFrame
    row_counts: dict
    elapsed_seconds: float


def run_etl(
    docs: DataFrame,
    customers: DataFrame,
    store: CommitLog,
    seed: str = C.DEFAULT_SEED,
    only_new: bool = False,
) -> EtlRun:
    """Extract, clean, load; all three outputs become visible together.

    ``only_new=False`` appends every cleaned fact and renumbers dates from
    this input alone, as a plain load does.  ``only_new=True`` is the rerun
    mode: dates already committed keep their ids, new dates continue the
    sequence, and facts whose transaction id is already loaded are skipped.
    """
    started = time.monotonic()
    spark = docs.sparkSession
    run = new_run_id()
    clean = clean_transactions(docs, seed)
    earlier_dates = store.read_latest(DATES, DATE_SCHEMA) if only_new else None
    store.write(DATES, run, C.observed_date_dimension(clean, existing=earlier_dates))
    # The facts look dates up in the table just written (one row per day), so
    # the document export is scanned once for dates and once for facts.
    dates = spark.read.schema(DATE_SCHEMA).parquet(store.path(DATES, run))
    facts = C.build_fact(clean, dates)
    if only_new:
        loaded = store.read_all(FACTS, FACT_SCHEMA).select("transaction_id").distinct()
        facts = facts.join(loaded, "transaction_id", "left_anti").select(*C.FACT_COLUMNS)
    observed = Observation("etl_rows")
    store.write(FACTS, run, facts.observe(observed, F.count(F.lit(1)).alias("facts")))
    store.write(CUSTOMERS, run, customer_dimension(customers))
    store.commit(run, [CUSTOMERS, DATES, FACTS])
    elapsed = time.monotonic() - started
    counts = dict(observed.get)
    log.info("etl run %s: %s rows in %.1fs", run, counts, elapsed)
    return EtlRun(
        run_id=run,
        facts_added=spark.read.schema(FACT_SCHEMA).parquet(store.path(FACTS, run)),
        facts=store.read_all(FACTS, FACT_SCHEMA),
        dates=store.read_latest(DATES, DATE_SCHEMA),
        customers=store.read_latest(CUSTOMERS, CUSTOMER_SCHEMA),
        row_counts=counts,
        elapsed_seconds=elapsed,
    )


def onboard_customer_files(spark: SparkSession, uploads: str, customers: str, dimension: str) -> DataFrame:
    """Import the CSV files under ``uploads`` into the table at ``customers``, then rebuild the dimension at ``dimension``.

    One dimension row per customer row: the id as text, missing names, emails
    and phones filled with their defaults.
    """
    import_customers(read_customer_csv(spark, uploads), customers)
    table = spark.read.schema(CUSTOMERS_TABLE_SCHEMA).parquet(customers)
    filled = C.fill_customer_defaults(table.withColumn("customer_id", F.col("customer_id").cast("string")))
    return overwrite_dimension(filled, dimension)
