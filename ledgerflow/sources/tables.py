"""Loading the warehouse star schema.

A :class:`Warehouse` bundles the five stored tables as lazy DataFrames.  Only
the columns a query touches are read (Catalyst prunes the Parquet scan), and
filters on keys are pushed into the scan.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from ledgerflow.sources.commits import read_or_empty

# Default file names of the warehouse tables under a base folder.
DEFAULT_TABLE_FILES = {
    "branch": "wh_branch",
    "customer": "wh_customer",
    "account": "wh_account",
    "transactions": "wh_transactions",
    "balances": "wh_balances",
}


def read_parquet_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """``<base_dir>/<name>.parquet`` (a file or a folder of files)."""
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


@dataclass(frozen=True)
class Warehouse:
    """The stored star-schema tables (dates and types are generated, not stored)."""

    branch: DataFrame
    customer: DataFrame
    account: DataFrame
    transactions: DataFrame
    balances: DataFrame
    names: tuple = tuple(DEFAULT_TABLE_FILES.items())  # (role, stored table name) pairs

    @classmethod
    def from_parquet(cls, spark: SparkSession, base_dir: str, files: dict | None = None) -> "Warehouse":
        names = {**DEFAULT_TABLE_FILES, **(files or {})}
        tables = {k: read_parquet_table(spark, base_dir, v) for k, v in names.items()}
        return cls(**tables, names=tuple(names.items()))

    def name_of(self, role: str) -> str:
        return dict(self.names)[role]

    def tables(self) -> dict[str, DataFrame]:
        return {
            "branch": self.branch,
            "customer": self.customer,
            "account": self.account,
            "transactions": self.transactions,
            "balances": self.balances,
        }


def overwrite_dimension(df: DataFrame, target: str) -> DataFrame:
    """Replace the table at ``target``, schema included; returns it read back."""
    df.write.mode("overwrite").parquet(target)
    return df.sparkSession.read.parquet(target)


def append_facts(df: DataFrame, target: str, only_new: bool = False, key: str = "transaction_id") -> DataFrame:
    """Append rows to the table at ``target``; returns the whole table.

    By default nothing is deduplicated.  ``only_new`` skips rows whose
    ``key`` is already stored (an anti-join against the stored keys).
    """
    if only_new:
        stored = read_or_empty(df.sparkSession, target, df.schema).select(key)
        df = df.join(stored, key, "left_anti").select(*df.columns)
    df.write.mode("append").parquet(target)
    return df.sparkSession.read.schema(df.schema).parquet(target)
