"""Data-quality rules and constraint checks for the warehouse.

Parquet tables cannot enforce NOT NULL, length, key or foreign-key
constraints, so each constraint is a job that returns its violations.  A
loader runs them before publishing and fails or quarantines.

Scale notes: foreign keys are checked by first reducing the child's key columns
to their distinct values, in one scan with partial aggregation.  Those without
a parent are stored and joined back to the child rows; as long as they are few
they are broadcast, and the child table is not shuffled.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow import schemas as S
from ledgerflow.functions.calendar import Calendar
from ledgerflow.functions.txn_types import is_known
from ledgerflow.session import stored
from ledgerflow.sources.tables import Warehouse


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def declared_tables(wh: Warehouse) -> list[tuple[str, DataFrame, S.Table]]:
    """(stored name, data, declaration) for the five stored warehouse tables."""
    return [
        (wh.name_of("customer"), wh.customer, S.DIM_CUSTOMER),
        (wh.name_of("account"), wh.account, S.DIM_ACCOUNT),
        (wh.name_of("branch"), wh.branch, S.DIM_BRANCH),
        (wh.name_of("transactions"), wh.transactions, S.FACT_TRANSACTIONS),
        (wh.name_of("balances"), wh.balances, S.FACT_ACCOUNT_BALANCES),
    ]


# ---- the three registered rules ----------------------------------------------------------


def missing_transaction_dates(facts: DataFrame) -> DataFrame:
    """One row: facts whose date key is null (CRITICAL)."""
    return facts.agg(F.count_if(F.col("transaction_date_id").isNull()).alias("violations"))


def negative_balances(balances: DataFrame) -> DataFrame:
    """One row: balance snapshot rows below zero, all dates (HIGH)."""
    return balances.agg(F.count_if(F.col("balance") < 0).alias("violations"))


def orphaned_accounts(facts: DataFrame, accounts: DataFrame) -> DataFrame:
    """One row: facts whose account is not in the account table, null keys included (HIGH)."""
    per_key = facts.groupBy("account_id").agg(F.count(F.lit(1)).alias("n"))
    orphans = per_key.join(accounts.select("account_id"), "account_id", "left_anti")
    return orphans.agg(F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("violations"))


# ---- column, key and reference constraints -------------------------------------------------


def _column_rules(decl: S.Table, present: set[str]) -> list[tuple[str, str, Column]]:
    """(column, rule, whether a row breaks it) for the declared NOT NULL and length constraints."""
    rules = []
    for c in decl.columns:
        if c.name in present and c.not_null:
            rules.append((c.name, "not_null", F.col(c.name).isNull()))
        if c.name in present and c.max_length is not None:
            rules.append((c.name, "too_long", F.coalesce(F.length(F.col(c.name)) > c.max_length, F.lit(False))))
    return rules


def column_violations_of(name: str, df: DataFrame, decl: S.Table) -> DataFrame:
    """NOT NULL and length violations of one table, one row per row and broken rule."""
    checks = [
        F.when(broken, F.struct(F.lit(column).alias("column_name"), F.lit(rule).alias("rule")))
        for column, rule, broken in _column_rules(decl, set(df.columns))
    ]
    failed = F.filter(F.array(*checks), lambda x: x.isNotNull())
    return (
        df.select(
            F.lit(name).alias("table_name"),
            F.col(df.columns[0]).cast("string").alias("row_id"),
            F.explode(failed).alias("v"),
        )
        .select("table_name", "row_id", "v.column_name", "v.rule")
    )


def column_violations(wh: Warehouse) -> DataFrame:
    return _union([column_violations_of(n, df, d) for n, df, d in declared_tables(wh)])


def _key_constraints(decl: S.Table) -> list[tuple[str, ...]]:
    return [decl.primary_key, *decl.unique]


def colliding_keys(df: DataFrame, key: tuple[str, ...]) -> DataFrame:
    """Key values held by more than one row; a null in any key column never collides."""
    present = reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in key])
    return df.where(present).groupBy(*key).agg(F.count(F.lit(1)).alias("row_count")).where(F.col("row_count") > 1)


def key_violations(wh: Warehouse) -> DataFrame:
    """One row per primary-key or unique constraint and colliding key value."""
    frames = []
    for name, df, decl in declared_tables(wh):
        for key in _key_constraints(decl):
            frames.append(
                colliding_keys(df, key).select(
                    F.lit(name).alias("table_name"),
                    F.lit(",".join(key)).alias("key_columns"),
                    F.concat_ws("|", *[F.col(k).cast("string") for k in key]).alias("key_value"),
                    "row_count",
                )
            )
    return _union(frames)


def missing_keys(child: DataFrame, parents: dict[str, DataFrame]) -> DataFrame:
    """(column_name, value): non-null values of the columns named in ``parents`` that their parent lacks.

    ``parents`` maps a column to a DataFrame whose only column holds its valid
    keys.  One scan of ``child`` reduces all columns to their distinct values.
    The result is stored, so that its real size, usually tiny, decides how a
    later join with the child runs.
    """
    keys = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("bigint").alias("value")) for c in parents])
    used = child.select(F.explode(keys).alias("k")).select("k.*").where(F.col("value").isNotNull()).distinct()
    known = _union([p.select(F.lit(c).alias("column_name"), F.col(p.columns[0]).cast("bigint").alias("value")) for c, p in parents.items()])
    return stored(used.join(known, ["column_name", "value"], "left_anti"), "missing-keys")


def missing_parent_rows(child: DataFrame, column: str, parent_keys: DataFrame) -> DataFrame:
    """Rows of ``child`` whose non-null ``column`` value is absent from ``parent_keys``' only column."""
    missing = missing_keys(child, {column: parent_keys}).select(F.col("value").alias(column))
    return child.join(missing, column, "left_semi").select(*child.columns)


def _foreign_keys(wh: Warehouse, cal: Calendar) -> dict[str, tuple[dict[str, DataFrame], dict[str, Column]]]:
    """By table role: columns looked up in a parent table, and columns whose valid keys an expression knows."""
    accounts = wh.account.select("account_id")
    return {
        "account": ({"customer_id": wh.customer.select("customer_id")}, {}),
        "transactions": (
            {"account_id": accounts, "branch_id": wh.branch.select("branch_id")},
            {"transaction_date_id": cal.covers(F.col("transaction_date_id")), "transaction_type_id": is_known(F.col("transaction_type_id"))},
        ),
        "balances": ({"account_id": accounts}, {"date_id": cal.covers(F.col("date_id"))}),
    }


def _finding(rule: str, column: str, broken: Column, value: Column | None = None) -> Column:
    """One check of a row; a null ``broken`` leaves it to the lookup of ``value``."""
    value = F.lit(None) if value is None else value
    return F.struct(F.lit(rule).alias("rule"), F.lit(column).alias("column_name"), value.cast("bigint").alias("value"), broken.alias("broken"))


def _findings(df: DataFrame, checks: list[Column], looked_up: dict[str, DataFrame], known: dict[str, Column]) -> DataFrame:
    """(row_id, rule, column_name, value) of every broken check, from one pass over ``df`` besides the key lookup."""
    checks = [
        *checks,
        *[_finding("foreign_key", c, F.col(c).isNotNull() & ~valid, F.col(c)) for c, valid in known.items()],
        *[_finding("foreign_key", c, F.when(F.col(c).isNull(), False), F.col(c)) for c in looked_up],
    ]
    open_checks = F.filter(F.array(*checks), lambda x: F.coalesce(x["broken"], F.lit(True)))
    rows = df.select(F.col(df.columns[0]).alias("row_id"), F.explode(open_checks).alias("f")).select("row_id", "f.*")
    if looked_up:
        missing = missing_keys(df, looked_up).withColumn("missing", F.lit(True))
        rows = rows.join(missing, ["column_name", "value"], "left").where(F.col("broken") | F.col("missing"))
    return rows.select("row_id", "rule", "column_name", "value")


def foreign_key_violations(wh: Warehouse, cal: Calendar) -> DataFrame:
    """Rows whose non-null foreign key has no parent (null keys pass)."""
    return _union(
        [
            _findings(wh.tables()[role], [], *keys).select(
                F.lit(wh.name_of(role)).alias("table_name"), F.col("row_id").cast("bigint").alias("row_id"), "column_name", "value"
            )
            for role, keys in _foreign_keys(wh, cal).items()
        ]
    )


def zero_amounts(facts: DataFrame) -> DataFrame:
    """Facts with amount exactly zero; negative amounts pass."""
    return facts.where(F.col("amount") == 0).select("transaction_id", "amount")


def quality_quarantine_report(wh: Warehouse, cal: Calendar) -> DataFrame:
    """Distinct flagged rows per table and rule, over every constraint.

    Each table is read three times: for its distinct foreign keys, for all
    checks of a row at once, and for repeated primary keys.
    """
    foreign = _foreign_keys(wh, cal)
    roles = {wh.name_of(role): role for role in wh.tables()}
    flagged = []
    for name, df, decl in declared_tables(wh):
        first = df.columns[0]
        checks = [_finding(rule, column, broken) for column, rule, broken in _column_rules(decl, set(df.columns))]
        if decl is S.FACT_TRANSACTIONS:
            checks.append(_finding("zero_amount", "amount", F.coalesce(F.col("amount") == 0, F.lit(False))))
        found = [_findings(df, checks, *foreign.get(roles[name], ({}, {}))).select("rule", "row_id")]
        for key in _key_constraints(decl):
            holders = colliding_keys(df, key)
            if key != (first,):
                holders = df.join(holders.select(*key), list(key), "left_semi")
            found.append(holders.select(F.lit("duplicate_key").alias("rule"), F.col(first).alias("row_id")))
        flagged.append(_union(found).select(F.lit(name).alias("table_name"), "rule", F.col("row_id").cast("string").alias("row_id")))
    return _union(flagged).groupBy("table_name", "rule").agg(F.countDistinct("row_id").alias("bad_rows"))
