"""Declared shapes of the warehouse, the ETL inputs and the event stream.

One place holds each table's column types, comments, NOT NULL columns,
maximum text lengths, keys and defaults, so that table creation, type
conforming and the constraint checks all read the same declaration.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T


@dataclass(frozen=True)
class Column:
    name: str
    dtype: T.DataType
    comment: str = ""
    not_null: bool = False
    max_length: int | None = None
    default: object | None = None  # a literal, or "now" for the current timestamp


@dataclass(frozen=True)
class Table:
    name: str
    columns: tuple[Column, ...]
    comment: str = ""
    primary_key: tuple[str, ...] = ()
    unique: tuple[tuple[str, ...], ...] = ()
    # (column, parent table, parent column)
    foreign_keys: tuple[tuple[str, str, str], ...] = field(default_factory=tuple)

    @property
    def schema(self) -> T.StructType:
        return T.StructType([T.StructField(c.name, c.dtype, True) for c in self.columns])

    @property
    def names(self) -> list[str]:
        return [c.name for c in self.columns]

    def column(self, name: str) -> Column:
        for c in self.columns:
            if c.name == name:
                return c
        raise KeyError(name)


MONEY = T.DecimalType(15, 2)
ID = T.LongType()
SMALL_ID = T.IntegerType()
TEXT = T.StringType()

DIM_DATE = Table(
    "dim_date",
    (
        Column("date_id", SMALL_ID, "Surrogate key: days since the calendar origin", not_null=True),
        Column("full_date", T.DateType(), "Calendar day", not_null=True),
        Column("day", SMALL_ID, "Day of month", not_null=True),
        Column("month", SMALL_ID, "Month 1-12", not_null=True),
        Column("quarter", SMALL_ID, "Quarter 1-4", not_null=True),
        Column("year", SMALL_ID, "Calendar year", not_null=True),
        Column("day_of_week", SMALL_ID, "0 = Sunday ... 6 = Saturday", not_null=True),
        Column("is_weekend", T.BooleanType(), "Saturday or Sunday", not_null=True),
        Column("is_holiday", T.BooleanType(), "Bank holiday", not_null=True, default=False),
    ),
    "Date dimension, one row per day",
    primary_key=("date_id",),
    unique=(("full_date",),),
)

DIM_CUSTOMER = Table(
    "dim_customer",
    (
        Column("customer_id", ID, "Surrogate key", not_null=True),
        Column("customer_code", TEXT, "Business key", not_null=True, max_length=20),
        Column("first_name", TEXT, "", max_length=100),
        Column("last_name", TEXT, "", max_length=100),
        Column("birth_date", T.DateType()),
        Column("ssn_encrypted", TEXT, "Encrypted national id", max_length=256),
        Column("email", TEXT, "", max_length=100),
        Column("phone", TEXT, "", max_length=20),
        Column("customer_since", T.DateType(), "First relationship date"),
        Column("segment", TEXT, "Retail, Premier, Private, Small Business", max_length=50),
        Column("risk_level", TEXT, "Low, Medium, High", max_length=20),
    ),
    "Customer dimension",
    primary_key=("customer_id",),
    unique=(("customer_code",),),
)

DIM_ACCOUNT = Table(
    "dim_account",
    (
        Column("account_id", ID, "Surrogate key", not_null=True),
        Column("account_number", TEXT, "Business key", not_null=True, max_length=20),
        Column("customer_id", ID, "Owning customer"),
        Column("account_type", TEXT, "CHECKING, SAVINGS, CREDIT, LOAN", not_null=True, max_length=50),
        Column("open_date", T.DateType(), "", not_null=True),
        Column("close_date", T.DateType(), "Null while the account is open"),
        Column("status", TEXT, "", max_length=20),
        Column("branch_id", ID, "Home branch"),
    ),
    "Account dimension",
    primary_key=("account_id",),
    unique=(("account_number",),),
    foreign_keys=(("customer_id", "dim_customer", "customer_id"),),
)

DIM_BRANCH = Table(
    "dim_branch",
    (
        Column("branch_id", ID, "Surrogate key", not_null=True),
        Column("branch_code", TEXT, "Business key", not_null=True, max_length=10),
        Column("branch_name", TEXT, "", not_null=True, max_length=100),
        Column("address", TEXT, "", max_length=200),
        Column("city", TEXT, "", max_length=100),
        Column("state", TEXT, "", max_length=50),
        Column("zip_code", TEXT, "", max_length=20),
        Column("region", TEXT, "North, South, East, West, Central", max_length=50),
        Column("manager_id", ID),
    ),
    "Branch dimension",
    primary_key=("branch_id",),
    unique=(("branch_code",),),
)

DIM_TRANSACTION_TYPE = Table(
    "dim_transaction_type",
    (
        Column("transaction_type_id", SMALL_ID, "Surrogate key", not_null=True),
        Column("type_code", TEXT, "Short code", not_null=True, max_length=10),
        Column("type_name", TEXT, "", not_null=True, max_length=50),
        Column("category", TEXT, "Credit or Debit", max_length=50),
        Column("is_fraud_risk", T.BooleanType(), "Reviewed by fraud monitoring", default=False),
    ),
    "Transaction type dimension",
    primary_key=("transaction_type_id",),
    unique=(("type_code",),),
)

FACT_TRANSACTIONS = Table(
    "fact_transactions",
    (
        Column("transaction_id", ID, "Surrogate key", not_null=True),
        Column("transaction_date_id", SMALL_ID, "Posting day"),
        Column("account_id", ID),
        Column("branch_id", ID, "Branch where the transaction happened"),
        Column("transaction_type_id", SMALL_ID),
        Column("amount", MONEY, "Never zero", not_null=True),
        Column("balance_after", MONEY),
        Column("teller_id", ID, "Null for online transactions"),
        Column("reference_number", TEXT, "", max_length=50),
        Column("is_suspicious", T.BooleanType(), "Review label", default=False),
        Column("processed_at", T.TimestampNTZType(), "", default="now"),
    ),
    "Transaction fact, one row per posted transaction",
    primary_key=("transaction_id",),
    foreign_keys=(
        ("transaction_date_id", "dim_date", "date_id"),
        ("account_id", "dim_account", "account_id"),
        ("branch_id", "dim_branch", "branch_id"),
        ("transaction_type_id", "dim_transaction_type", "transaction_type_id"),
    ),
)

FACT_ACCOUNT_BALANCES = Table(
    "fact_account_balances",
    (
        Column("snapshot_id", ID, "Surrogate key", not_null=True),
        Column("account_id", ID),
        Column("date_id", SMALL_ID),
        Column("balance", MONEY, "", not_null=True),
        Column("available_balance", MONEY),
        Column("credit_limit", MONEY),
        Column("status", TEXT, "", max_length=20),
    ),
    "Periodic snapshot of account balances",
    primary_key=("snapshot_id",),
    unique=(("account_id", "date_id"),),
    foreign_keys=(
        ("account_id", "dim_account", "account_id"),
        ("date_id", "dim_date", "date_id"),
    ),
)

DATA_QUALITY_CHECKS = Table(
    "data_quality_checks",
    (
        Column("check_id", SMALL_ID, "", not_null=True),
        Column("check_name", TEXT, "", not_null=True, max_length=100),
        Column("check_query", TEXT, "SQL returning one violation count", not_null=True),
        Column("severity", TEXT, "CRITICAL, HIGH, ...", not_null=True, max_length=20),
        Column("last_run", T.TimestampNTZType()),
        Column("last_result", T.BooleanType(), "True when the last run found no violation"),
    ),
    "Registry of data-quality rules",
    primary_key=("check_id",),
)

SCHEMA_VERSION = Table(
    "schema_version",
    (
        Column("version_id", SMALL_ID, "", not_null=True),
        Column("version_number", TEXT, "", not_null=True, max_length=20),
        Column("applied_at", T.TimestampNTZType(), "", not_null=True, default="now"),
        Column("description", TEXT),
    ),
    "Schema version log",
    primary_key=("version_id",),
)

STAR_TABLES = (
    DIM_DATE,
    DIM_CUSTOMER,
    DIM_ACCOUNT,
    DIM_BRANCH,
    DIM_TRANSACTION_TYPE,
    FACT_TRANSACTIONS,
    FACT_ACCOUNT_BALANCES,
)
METADATA_TABLES = (DATA_QUALITY_CHECKS, SCHEMA_VERSION)

# Transaction documents as exported from the document store.
BRANCH_STRUCT = T.StructType(
    [
        T.StructField("name", TEXT),
        T.StructField("city", TEXT),
        T.StructField("country", TEXT),
    ]
)
DOCUMENT_SCHEMA = T.StructType(
    [T.StructField(n, TEXT) for n in (
        "_id", "transaction_id", "customer_id", "customer_name", "email", "account_number",
        "transaction_type", "amount", "currency", "timestamp", "account_type",
    )]
    + [T.StructField("branch", BRANCH_STRUCT), T.StructField("description", TEXT)]
)

# The operational customers table the ETL extracts from.
CUSTOMER_SOURCE_COLUMNS = ("customer_id", "full_name", "email", "phone", "created_at")
CSV_REQUIRED_COLUMNS = ("full_name", "email", "phone", "created_at")
CUSTOMERS_TABLE_SCHEMA = T.StructType(
    [
        T.StructField("customer_id", ID),
        T.StructField("full_name", TEXT),
        T.StructField("email", TEXT),
        T.StructField("phone", TEXT),
        T.StructField("created_at", T.TimestampNTZType()),
    ]
)

# The sixteen keys of a full stream event, in the producer's order.
EVENT_KEYS = (
    "transaction_id", "account_id", "transaction_type", "amount", "currency",
    "transaction_date", "description", "branch", "customer_age", "customer_gender",
    "account_balance", "transaction_channel", "transaction_status", "merchant_id",
    "location_city", "location_country",
)
