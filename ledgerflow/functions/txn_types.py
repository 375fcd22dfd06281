"""The fixed transaction types of the warehouse.

The type dimension is six constant rows.  Reports look names and flags up
with a literal map expression instead of joining a table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.schemas import DIM_TRANSACTION_TYPE

# The transaction types: (id, code, name, category, fraud risk).
TRANSACTION_TYPES = (
    (1, "DEP", "Deposit", "Credit", False),
    (2, "WDL", "Withdrawal", "Debit", False),
    (3, "TRF", "Transfer", "Debit", True),
    (4, "PMT", "Payment", "Debit", False),
    (5, "FEE", "Fee", "Debit", False),
    (6, "INT", "Interest", "Credit", False),
)
TYPE_IDS = tuple(t[0] for t in TRANSACTION_TYPES)
FRAUD_RISK_IDS = tuple(t[0] for t in TRANSACTION_TYPES if t[4])


def _lookup(position: int) -> Column:
    pairs = []
    for row in TRANSACTION_TYPES:
        pairs += [F.lit(row[0]), F.lit(row[position])]
    return F.create_map(*pairs)


def is_known(type_id: Column) -> Column:
    return type_id.isin(*TYPE_IDS)


def type_name(type_id: Column) -> Column:
    return F.element_at(_lookup(2), type_id.cast("int"))


def type_id(name: Column) -> Column:
    """The id of an exact type name; null for any other text."""
    pairs = [F.lit(value) for row in TRANSACTION_TYPES for value in (row[2], row[0])]
    return F.try_element_at(F.create_map(*pairs), name)


def category(type_id: Column) -> Column:
    return F.element_at(_lookup(3), type_id.cast("int"))


def is_fraud_risk(type_id: Column) -> Column:
    return type_id.isin(*FRAUD_RISK_IDS)


def transaction_type_dimension(spark: SparkSession) -> DataFrame:
    """The six fixed types as a DataFrame."""
    return spark.createDataFrame(list(TRANSACTION_TYPES), DIM_TRANSACTION_TYPE.schema)


def unknown_type_ids(df: DataFrame, column: str = "transaction_type_id") -> DataFrame:
    """Distinct type ids of ``df`` (null included) outside the six, with row counts."""
    key = F.col(column)
    return (
        df.where(~is_known(key) | key.isNull())
        .groupBy(key.alias("transaction_type_id"))
        .agg(F.count(F.lit(1)).alias("row_count"))
    )
