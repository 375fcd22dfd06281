"""Batch ETL jobs over the document export and the customer extracts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.operators import cleaning as C
from ledgerflow.plans import etl as E
from ledgerflow.plans.customer_history import load_customer_history
from ledgerflow.session import scratch_path, use_utc
from ledgerflow.sources import customers as Cu
from ledgerflow.sources import documents as D
from ledgerflow.sources.commits import CommitLog
from ledgerflow.sources.tables import read_parquet_table

DOCUMENTS = "txn_docs"
CUSTOMERS = "src_customers"
CUSTOMER_CSV = "customer_csv"


def _docs(spark: SparkSession, base_dir: str) -> DataFrame:
    use_utc(spark)
    return D.scan_documents(spark, f"{base_dir.rstrip('/')}/{DOCUMENTS}.parquet")


def _customers(spark: SparkSession, base_dir: str) -> DataFrame:
    use_utc(spark)
    return read_parquet_table(spark, base_dir, CUSTOMERS)


def scan_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    return _docs(spark, base_dir)


def scan_customers_table(spark: SparkSession, base_dir: str) -> DataFrame:
    return Cu.scan_customers_table(_customers(spark, base_dir))


def scan_customers_csv(spark: SparkSession, base_dir: str) -> DataFrame:
    return Cu.require_columns(read_parquet_table(spark, base_dir, CUSTOMER_CSV))


def import_customers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Imports the uploaded rows into a new customers table under the shared folder."""
    use_utc(spark)
    rows = read_parquet_table(spark, base_dir, CUSTOMER_CSV)
    return Cu.import_customers(rows, scratch_path(spark, "customers-table"))


def normalize_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    return C.normalize_documents(_docs(spark, base_dir))


def assign_direction(spark: SparkSession, base_dir: str) -> DataFrame:
    return C.assign_direction(_docs(spark, base_dir)).select("_id", "transaction_type")


def stringify_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    return C.stringify_keys(_customers(spark, base_dir))


def drop_incomplete(spark: SparkSession, base_dir: str) -> DataFrame:
    return C.drop_incomplete(C.normalize_documents(_docs(spark, base_dir)))


def coerce_timestamps(spark: SparkSession, base_dir: str) -> DataFrame:
    return C.coerce_timestamps(_docs(spark, base_dir)).select("_id", "ts")


def coerce_amounts(spark: SparkSession, base_dir: str) -> DataFrame:
    return C.coerce_amounts(_docs(spark, base_dir)).select("_id", "amount")


def lowercase_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    return C.lowercase_columns(_customers(spark, base_dir))


def dedupe_customers(spark: SparkSession, base_dir: str) -> DataFrame:
    return C.dedupe_customers(_customers(spark, base_dir))


def fill_customer_defaults(spark: SparkSession, base_dir: str) -> DataFrame:
    return C.fill_customer_defaults(_customers(spark, base_dir))


def observed_date_dimension(spark: SparkSession, base_dir: str) -> DataFrame:
    return C.observed_date_dimension(E.clean_transactions(_docs(spark, base_dir)))


def build_fact(spark: SparkSession, base_dir: str) -> DataFrame:
    clean = E.clean_transactions(_docs(spark, base_dir))
    return C.build_fact(clean, C.observed_date_dimension(clean))


def enrich_with_customers(spark: SparkSession, base_dir: str) -> DataFrame:
    clean = E.clean_transactions(_docs(spark, base_dir))
    facts = C.build_fact(clean, C.observed_date_dimension(clean), keep=("_id",))
    return C.enrich_with_customers(facts, E.customer_dimension(_customers(spark, base_dir)))


def etl_customer_dimension(spark: SparkSession, base_dir: str) -> DataFrame:
    """Builds the customer dimension and publishes it over the previous one."""
    store = CommitLog(spark, scratch_path(spark, "etl-warehouse"))
    store.replace(E.CUSTOMERS, E.customer_dimension(_customers(spark, base_dir)))
    return store.read_latest(E.CUSTOMERS, E.CUSTOMER_SCHEMA)


def etl_run(spark: SparkSession, base_dir: str) -> DataFrame:
    """One ETL run into a fresh warehouse; returns the facts it loaded."""
    store = CommitLog(spark, scratch_path(spark, "etl-warehouse"))
    return E.run_etl(_docs(spark, base_dir), _customers(spark, base_dir), store).facts_added


def etl_rerun_only_new(spark: SparkSession, base_dir: str) -> DataFrame:
    """Two runs in rerun mode on the same input; the second adds nothing. Returns the fact table."""
    store = CommitLog(spark, scratch_path(spark, "etl-warehouse"))
    docs, customers = _docs(spark, base_dir), _customers(spark, base_dir)
    E.run_etl(docs, customers, store, only_new=True)
    return E.run_etl(docs, customers, store, only_new=True).facts


def load_warehouse(spark: SparkSession, base_dir: str) -> DataFrame:
    """One all-or-nothing load; returns each committed output's name and row count."""
    store = CommitLog(spark, scratch_path(spark, "etl-warehouse"))
    run = E.run_etl(_docs(spark, base_dir), _customers(spark, base_dir), store)
    counts = [
        run.facts.select(F.lit(E.FACTS).alias("table_name")),
        run.dates.select(F.lit(E.DATES).alias("table_name")),
        run.customers.select(F.lit(E.CUSTOMERS).alias("table_name")),
    ]
    union = counts[0].unionByName(counts[1]).unionByName(counts[2])
    return union.groupBy("table_name").agg(F.count(F.lit(1)).alias("row_count"))


def customer_dimension_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every version of every customer's details, from one load of the extract into a new history."""
    return load_customer_history(_customers(spark, base_dir), CommitLog(spark, scratch_path(spark, "customer-history")))
