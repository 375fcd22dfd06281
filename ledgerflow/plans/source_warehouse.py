"""The star schema filled from the bank's source data: transaction documents and the customer extract.

Every dimension gets integer keys, and the facts refer to them, so the
warehouse reports run on these tables as on any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow import schemas as S
from ledgerflow.functions.calendar import Calendar
from ledgerflow.functions.text import strip_space
from ledgerflow.functions.txn_types import transaction_type_dimension, type_id, type_name
from ledgerflow.operators import cleaning as C
from ledgerflow.operators.ranking import assign_surrogate_keys
from ledgerflow.plans.warehouse import conform_table
from ledgerflow.session import stored
from ledgerflow.sources.commits import CommitLog, new_run_id
from ledgerflow.sources.tables import Warehouse

ROLES = {
    "branch": S.DIM_BRANCH,
    "customer": S.DIM_CUSTOMER,
    "account": S.DIM_ACCOUNT,
    "transactions": S.FACT_TRANSACTIONS,
    "balances": S.FACT_ACCOUNT_BALANCES,
}


def loadable_documents(docs: DataFrame, cal: Calendar) -> DataFrame:
    """Documents that can become facts, one per reference number, with ``reference_number``, ``cents`` and ``date_id``.

    A document needs a time on a calendar day and an amount that is neither
    zero nor too large for the warehouse once rounded to cents.  Of documents
    with one reference number the first by ``_id`` counts.
    """
    # The amount is read as exact decimal digits: a double would round some half cents the wrong way.
    exact = docs.withColumn("cents", strip_space(F.col("amount")).try_cast(S.MONEY))
    parsed = exact.transform(C.coerce_amounts).transform(C.coerce_timestamps).where("cents != 0")
    dated = parsed.withColumn("date_id", F.date_diff(F.to_date("ts"), F.lit(cal.origin))).where(cal.covers(F.col("date_id")))
    columns = ["_id", "customer_id", "account_number", "account_type", "transaction_type", "branch", "cents", "ts", "date_id"]
    first = dated.groupBy(F.coalesce("transaction_id", "_id").alias("reference_number")).agg(F.min_by(F.struct(*columns), "_id").alias("d"))
    return first.select("reference_number", "d.*")


def customer_rows(extract: DataFrame) -> DataFrame:
    """The customer dimension: the extract's first row of each customer, the last word of a name as last name."""
    people = extract.transform(C.dedupe_customers).transform(C.fill_customer_defaults)
    words = F.split("full_name", r"\s+")
    named = people.select(
        "customer_id",
        F.col("customer_id").cast("string").alias("customer_code"),
        F.array_join(F.slice(words, 1, F.size(words) - 1), " ").alias("first_name"),
        F.element_at(words, -1).alias("last_name"),
        "email",
        "phone",
        F.to_date("created_at").alias("customer_since"),
    )
    return conform_table(named, S.DIM_CUSTOMER)


def account_rows(docs: DataFrame, customers: DataFrame) -> DataFrame:
    """The account dimension: one row per account number, owned by the first known customer named with it."""
    numbered = docs.where("account_number is not null")
    accounts = numbered.groupBy("account_number").agg(
        F.min_by("account_type", F.when(F.col("account_type").isNotNull(), F.col("_id"))).alias("account_type"),
        F.to_date(F.min("ts")).alias("open_date"),
    )
    # One row per account and customer before the lookup, however busy the account is.
    named = numbered.groupBy("account_number", F.col("customer_id").alias("customer_code")).agg(F.min("_id").alias("first_id"))
    owners = named.join(customers.select("customer_code", "customer_id"), "customer_code")
    owners = owners.groupBy("account_number").agg(F.min_by("customer_id", "first_id").alias("customer_id"))
    rows = assign_surrogate_keys(accounts.join(owners, "account_number", "left"), ["account_number"], "account_id")
    return conform_table(rows.withColumn("account_type", F.coalesce(F.upper("account_type"), F.lit("UNKNOWN"))), S.DIM_ACCOUNT)


def branch_rows(docs: DataFrame) -> DataFrame:
    """(branch dimension row, ``place``): one per named branch and place, which ``place`` spells out."""
    places = docs.where("branch.name is not null").select(F.to_json("branch").alias("place"), "branch.name", "branch.city").dropDuplicates(["place"])
    keyed = assign_surrogate_keys(places, ["place"], "branch_id")
    return keyed.select("branch_id", F.format_string("B%d", "branch_id").alias("branch_code"), F.col("name").alias("branch_name"), "city", "place")


def fill_warehouse(documents: DataFrame, extract: DataFrame, cal: Calendar, store: CommitLog) -> Warehouse:
    """Fill all seven tables and publish them together; returns the five loaded ones."""
    docs = stored(loadable_documents(documents, cal), "loadable")
    customers = stored(customer_rows(extract), "customers")
    accounts = stored(account_rows(docs, customers), "accounts")
    branches = stored(branch_rows(docs), "branches")
    rows = docs.withColumn("place", F.to_json("branch")).join(branches.select("place", "branch_id"), "place", "left")
    rows = rows.join(accounts.select("account_number", "account_id"), "account_number", "left")
    keyed = assign_surrogate_keys(
        rows.select(
            "reference_number", "account_id", "branch_id", F.col("date_id").alias("transaction_date_id"),
            type_id(F.col("transaction_type")).alias("transaction_type_id"), F.col("cents").alias("amount"), F.col("ts").alias("processed_at"),
        ),
        ["reference_number"],
        "transaction_id",
    )
    spark = documents.sparkSession
    tables = {
        S.DIM_DATE: cal.dimension(spark),
        S.DIM_TRANSACTION_TYPE: transaction_type_dimension(spark),
        S.DIM_CUSTOMER: customers,
        S.DIM_ACCOUNT: accounts,
        S.DIM_BRANCH: conform_table(branches, S.DIM_BRANCH),
        S.FACT_TRANSACTIONS: conform_table(keyed, S.FACT_TRANSACTIONS),
        S.FACT_ACCOUNT_BALANCES: spark.createDataFrame([], S.FACT_ACCOUNT_BALANCES.schema),
    }
    run = new_run_id()
    for table, df in tables.items():
        store.write(table.name, run, df)
    store.commit(run, [table.name for table in tables])
    return filled_warehouse(store)


def filled_warehouse(store: CommitLog) -> Warehouse:
    """The tables of the last complete fill."""
    return Warehouse(**{role: store.read_latest(t.name, t.schema) for role, t in ROLES.items()}, names=tuple((r, t.name) for r, t in ROLES.items()))


def facts_with_dimensions(wh: Warehouse, cal: Calendar) -> DataFrame:
    """Every fact with its day, account, customer, type and branch; what a fact lacks is null."""
    holders = wh.account.join(wh.customer.select("customer_id", "customer_code"), "customer_id", "left")
    facts = wh.transactions.join(holders.select("account_id", "account_number", "customer_code"), "account_id", "left")
    return facts.join(wh.branch.select("branch_id", "branch_name"), "branch_id", "left").select(
        "reference_number",
        cal.day(F.col("transaction_date_id")).alias("full_date"),
        "account_number",
        "customer_code",
        type_name(F.col("transaction_type_id")).alias("type_name"),
        "amount",
        "branch_name",
    )
