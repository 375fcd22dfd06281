"""Warehouse tables and views: creation, calendar and type loads, masked and
summary views, fact layout and type conforming."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow import schemas as S
from ledgerflow.functions.calendar import Calendar, uncovered_date_ids
from ledgerflow.functions.text import formal_name
from ledgerflow.functions.txn_types import is_known, transaction_type_dimension, type_name, unknown_type_ids
from ledgerflow.sources.commits import CommitLog
from ledgerflow.sources.tables import Warehouse

SCHEMA_VERSION = "1.0.0"
SCHEMA_DESCRIPTION = "Initial star schema implementation"
STORED_SUMMARY = "mv_monthly_transaction_summary"


def _sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _ddl_columns(table: S.Table) -> str:
    parts = []
    for c in table.columns:
        part = f"`{c.name}` {c.dtype.simpleString()}"
        if c.comment:
            part += f" COMMENT {_sql_string(c.comment)}"
        parts.append(part)
    return ", ".join(parts)


def quality_rules() -> list[tuple]:
    """The registered rules: (id, name, SQL returning one violation count, severity).

    The SQL names the warehouse tables, so a rule runs against whatever the
    catalog (or the temporary views of a run) binds those names to.
    """
    return [
        (
            1,
            "Missing Transaction Dates",
            "SELECT COUNT(*) AS violations FROM fact_transactions WHERE transaction_date_id IS NULL",
            "CRITICAL",
        ),
        (
            2,
            "Negative Balances",
            "SELECT COUNT(*) AS violations FROM fact_account_balances WHERE balance < 0",
            "HIGH",
        ),
        (
            3,
            "Orphaned Account References",
            "SELECT COUNT(*) AS violations FROM fact_transactions t "
            "LEFT ANTI JOIN dim_account a ON t.account_id = a.account_id",
            "HIGH",
        ),
    ]


def create_warehouse(spark: SparkSession, database: str, location: str) -> DataFrame:
    """Create the star schema, rule registry and version log; record version 1.0.0.

    Every table is an external Parquet table under ``location``.  Existing
    tables and their files are left as they are (``IF NOT EXISTS``), the three
    rules and the version row are inserted only when absent, so running it
    again changes nothing.  Returns the version log.
    """
    loc = location.rstrip("/")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION {_sql_string(loc)}")
    for table in (*S.STAR_TABLES, *S.METADATA_TABLES):
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS `{database}`.`{table.name}` ({_ddl_columns(table)}) "
            f"USING parquet LOCATION {_sql_string(loc + '/' + table.name)} "
            f"COMMENT {_sql_string(table.comment)}"
        )
        spark.sql(f"REFRESH TABLE `{database}`.`{table.name}`")
    registry = f"`{database}`.`data_quality_checks`"
    rules = spark.createDataFrame(
        [(i, n, q, s) for i, n, q, s in quality_rules()],
        "check_id int, check_name string, check_query string, severity string",
    )
    rules.createOrReplaceTempView("_ledgerflow_rules")
    spark.sql(
        f"INSERT INTO {registry} SELECT r.check_id, r.check_name, r.check_query, r.severity, "
        f"CAST(NULL AS TIMESTAMP_NTZ), CAST(NULL AS BOOLEAN) FROM _ledgerflow_rules r "
        f"LEFT ANTI JOIN {registry} d ON r.check_id = d.check_id"
    )
    versions = f"`{database}`.`schema_version`"
    spark.sql(
        f"INSERT INTO {versions} SELECT 1, {_sql_string(SCHEMA_VERSION)}, "
        f"CAST(current_timestamp() AS TIMESTAMP_NTZ), {_sql_string(SCHEMA_DESCRIPTION)} "
        f"WHERE NOT EXISTS (SELECT 1 FROM {versions} WHERE version_number = {_sql_string(SCHEMA_VERSION)})"
    )
    spark.catalog.dropTempView("_ledgerflow_rules")
    return spark.table(versions)


def warehouse_tables(spark: SparkSession, database: str) -> Warehouse:
    """The five loaded tables of the warehouse in ``database``."""
    names = {
        "branch": S.DIM_BRANCH.name,
        "customer": S.DIM_CUSTOMER.name,
        "account": S.DIM_ACCOUNT.name,
        "transactions": S.FACT_TRANSACTIONS.name,
        "balances": S.FACT_ACCOUNT_BALANCES.name,
    }
    return Warehouse(**{role: spark.table(f"`{database}`.`{name}`") for role, name in names.items()}, names=tuple(names.items()))


# View name -> its query; {db} is the quoted database name.
VIEWS = {
    "vw_customer_masked": (
        "SELECT customer_id, first_name, last_name, '***-**-' || right(ssn_encrypted, 4) AS ssn_masked, "
        "email, customer_since, segment, risk_level FROM {db}.dim_customer"
    ),
    "vw_transaction_summary": (
        "WITH holders AS (SELECT account_id, account_number, last_name || ', ' || first_name AS customer_name "
        "FROM {db}.dim_account JOIN {db}.dim_customer USING (customer_id)) "
        "SELECT full_date, account_number, customer_name, type_name, amount, balance_after, branch_name "
        "FROM {db}.fact_transactions JOIN holders USING (account_id) JOIN {db}.dim_branch USING (branch_id) "
        "JOIN {db}.dim_transaction_type USING (transaction_type_id) JOIN {db}.dim_date ON date_id = transaction_date_id"
    ),
}


def set_up_warehouse(spark: SparkSession, database: str, location: str, cal: Calendar) -> DataFrame:
    """Create the warehouse and make it ready for reports; returns (object_name, row_count).

    On top of :func:`create_warehouse` it fills the calendar and the
    transaction types, defines the masked customer view and the transaction
    summary view, and stores the monthly summary.  Running it again refreshes
    these and leaves loaded tables and added rules as they are.
    """
    create_warehouse(spark, database, location)
    db = f"`{database}`"
    cal.dimension(spark).select(*S.DIM_DATE.names).coalesce(1).write.insertInto(f"{db}.{S.DIM_DATE.name}", overwrite=True)
    types = transaction_type_dimension(spark).select(*S.DIM_TRANSACTION_TYPE.names)
    types.coalesce(1).write.insertInto(f"{db}.{S.DIM_TRANSACTION_TYPE.name}", overwrite=True)
    for name, query in VIEWS.items():
        spark.sql(f"CREATE OR REPLACE VIEW {db}.{name} AS {query.format(db=db)}")
    summary = monthly_transaction_summary(warehouse_tables(spark, database), cal)
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in summary.schema)
    path = _sql_string(f"{location.rstrip('/')}/{STORED_SUMMARY}")
    spark.sql(f"CREATE TABLE IF NOT EXISTS {db}.{STORED_SUMMARY} ({columns}) USING parquet LOCATION {path}")
    summary.write.insertInto(f"{db}.{STORED_SUMMARY}", overwrite=True)
    objects = [*(t.name for t in (*S.STAR_TABLES, *S.METADATA_TABLES)), *VIEWS, STORED_SUMMARY]
    counts = [spark.table(f"{db}.{o}").agg(F.lit(o).alias("object_name"), F.count("*").alias("row_count")) for o in objects]
    return reduce(DataFrame.unionByName, counts)


def load_calendar(spark: SparkSession, cal: Calendar, target: str, facts: list[tuple[DataFrame, str]] = ()):
    """Write the calendar to ``target``; return it with a report of fact date ids it lacks.

    ``facts`` lists (DataFrame, date-id column) pairs whose ids are checked;
    they never change the calendar.
    """
    calendar = cal.dimension(spark)
    calendar.write.mode("overwrite").parquet(target)
    stored = spark.read.schema(S.DIM_DATE.schema).parquet(target)
    reports = [uncovered_date_ids(df, col, cal).withColumn("source", F.lit(col)) for df, col in facts]
    report = None
    for r in reports:
        report = r if report is None else report.unionByName(r)
    return stored, report


def load_transaction_types(spark: SparkSession, target: str, facts: DataFrame | None = None):
    """Write the six types to ``target``; return them with a report of unknown fact type ids."""
    types = transaction_type_dimension(spark)
    types.coalesce(1).write.mode("overwrite").parquet(target)
    stored = spark.read.schema(S.DIM_TRANSACTION_TYPE.schema).parquet(target)
    report = unknown_type_ids(facts) if facts is not None else None
    return stored, report


def customer_masked(wh: Warehouse) -> DataFrame:
    """Customers without code, birth date and phone; only the SSN's last four stored characters.

    This is a convenience projection, not access control: the value shown is
    the tail of whatever is stored, and the base table stays readable.
    """
    c = wh.customer
    return c.select(
        "customer_id",
        "first_name",
        "last_name",
        F.concat(F.lit("***-**-"), F.right(F.col("ssn_encrypted"), F.lit(4))).alias("ssn_masked"),
        "email",
        "customer_since",
        "segment",
        "risk_level",
    )


def transaction_summary(wh: Warehouse, cal: Calendar) -> DataFrame:
    """One readable row per transaction that has a day, an account with a known customer, a type and a branch."""
    holders = wh.account.select("account_id", "account_number", "customer_id").join(
        wh.customer.select(
            "customer_id", formal_name(F.col("first_name"), F.col("last_name")).alias("customer_name")
        ),
        "customer_id",
    )
    facts = wh.transactions.where(
        cal.covers(F.col("transaction_date_id")) & is_known(F.col("transaction_type_id"))
    )
    return (
        facts.join(holders, "account_id")
        .join(wh.branch.select("branch_id", "branch_name"), "branch_id")
        .select(
            cal.day(F.col("transaction_date_id")).alias("full_date"),
            "account_number",
            "customer_name",
            type_name(F.col("transaction_type_id")).alias("type_name"),
            "amount",
            "balance_after",
            "branch_name",
        )
    )


def monthly_totals(facts: DataFrame, cal: Calendar) -> DataFrame:
    """Count and exact total per year, month and type of the facts that have a day and a type."""
    dated = facts.where(cal.covers(F.col("transaction_date_id")) & is_known(F.col("transaction_type_id")))
    day = cal.day(F.col("transaction_date_id"))
    monthly = dated.groupBy(
        F.year(day).alias("year"), F.month(day).alias("month"), "transaction_type_id"
    ).agg(F.count(F.lit(1)).alias("transaction_count"), F.sum("amount").alias("total_amount"))
    return monthly.select(
        "year",
        "month",
        type_name(F.col("transaction_type_id")).alias("type_name"),
        "transaction_count",
        F.col("total_amount").cast("decimal(25,2)").alias("total_amount"),
    )


def monthly_transaction_summary(wh: Warehouse, cal: Calendar) -> DataFrame:
    """Count, exact total and average amount per year, month and type."""
    average = F.col("total_amount").cast("double") / F.col("transaction_count")
    return monthly_totals(wh.transactions, cal).withColumn("avg_amount", average)


MONTHLY_SUMMARY = "monthly_transaction_summary"


def refresh_monthly_summary(wh: Warehouse, cal: Calendar, store: CommitLog) -> DataFrame:
    """Recompute the stored monthly summary and publish it atomically; return the stored rows."""
    summary = monthly_transaction_summary(wh, cal)
    store.replace(MONTHLY_SUMMARY, summary)
    return store.read_latest(MONTHLY_SUMMARY, summary.schema)


def layout_facts(
    df: DataFrame,
    target: str,
    date_col: str = "transaction_date_id",
    cluster_col: str = "account_id",
    partitions: int | None = None,
    max_records_per_file: int = 5_000_000,
    table_name: str | None = None,
    buckets: int | None = None,
) -> DataFrame:
    """Write facts partitioned by date key and sorted by account within each file.

    This takes the place of B-tree indexes: date filters prune whole
    folders, and account filters or joins skip row groups by their min/max
    statistics.  Range partitioning on (date, account) spreads a busy day over
    several tasks instead of one.  Null and out-of-calendar date keys are
    written like any other value.  Returns the table read back.

    With ``table_name`` and ``buckets`` the files are also bucketed by the
    account key and registered in the catalog, so later aggregations and joins
    on the account read co-located buckets without a shuffle.
    """
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    writer = (
        df.repartitionByRange(n, F.col(date_col), F.col(cluster_col))
        .sortWithinPartitions(date_col, cluster_col)
        .write.mode("overwrite")
        .option("maxRecordsPerFile", max_records_per_file)
        .partitionBy(date_col)
    )
    if table_name and buckets:
        writer.bucketBy(buckets, cluster_col).sortBy(cluster_col).option("path", target).saveAsTable(table_name)
        return df.sparkSession.table(table_name).select(*df.columns)
    writer.parquet(target)
    return df.sparkSession.read.schema(df.schema).parquet(target).select(*df.columns)


def conform_table(df: DataFrame, table: S.Table) -> DataFrame:
    """Cast to the declared types and column order; fill omitted columns with their default.

    A supplied column keeps its values (an explicit null stays null); an
    omitted one takes the declared default, or null when there is none.
    """
    present = set(df.columns)
    cols = []
    for c in table.columns:
        if c.name in present:
            value = F.col(c.name).cast(c.dtype)
        elif c.default == "now":
            value = F.current_timestamp().cast(c.dtype)
        else:
            value = F.lit(c.default).cast(c.dtype)
        cols.append(value.alias(c.name))
    return df.select(*cols)
