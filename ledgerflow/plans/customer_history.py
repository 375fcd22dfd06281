"""Every version of a customer's details, kept across loads.

Two append-only tables hold the history: ``versions`` with the details and the
extract position that started each, and ``closings`` with the position that
ended one.  A load adds rows to both and rewrites nothing.  Neighbouring rows of
a customer meet through their position in the total order, so one customer may
hold any share of the extract.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerflow.operators.cleaning import fill_customer_defaults
from ledgerflow.operators.ranking import ordered_positions
from ledgerflow.session import stored
from ledgerflow.sources.commits import CommitLog, new_run_id

DETAILS = T.StructType().add("full_name", "string").add("email", "string").add("phone", "string").add("created_at", "timestamp_ntz")
KEY = T.StructType().add("customer_id", "long").add("version", "integer")
VERSIONS = T.StructType([*KEY, *DETAILS, T.StructField("first_row_seq", T.LongType())])
CLOSINGS = T.StructType([*KEY, T.StructField("next_row_seq", T.LongType())])
PROGRESS = T.StructType().add("last_row_seq", "long")


def customer_history(store: CommitLog) -> DataFrame:
    """All versions, each with the extract position of the next one (null for the current version)."""
    closed = store.read_all("closings", CLOSINGS)
    rows = store.read_all("versions", VERSIONS).join(closed, ["customer_id", "version"], "left")
    return rows.select(*VERSIONS.names, "next_row_seq", F.col("next_row_seq").isNull().alias("is_current"))


def _beside_next(rows: DataFrame, column: str, name: str) -> DataFrame:
    """Each row with ``column`` of the same customer's next row as ``name``."""
    following = rows.select((F.col("at") - 1).alias("at"), F.col("customer_id").alias("_next_customer"), F.col(column).alias("_next"))
    same = F.when(F.col("_next_customer") == F.col("customer_id"), F.col("_next"))
    return rows.join(following, "at", "left").withColumn(name, same).drop("_next_customer", "_next")


def load_customer_history(extract: DataFrame, store: CommitLog) -> DataFrame:
    """Add the versions that start in ``extract`` to the history; returns the whole history.

    Loads come in the order of ``row_seq``.  Rows up to the last position taken
    in before are skipped, so a repeated load changes nothing.
    """
    spark: SparkSession = extract.sparkSession
    done = store.read_all("progress", PROGRESS).agg(F.max("last_row_seq")).first()[0]
    fresh = extract if done is None else extract.where(F.col("row_seq") > done)
    last = fresh.agg(F.max("row_seq")).first()[0]
    if last is None:
        return customer_history(store)
    cleaned = fill_customer_defaults(fresh).select("customer_id", F.struct(*DETAILS.names).alias("details"), "row_seq", F.lit(None).cast("int").alias("held"))
    known = customer_history(store).where("is_current").join(fresh.select("customer_id"), "customer_id", "left_semi")
    known = known.select("customer_id", F.struct(*DETAILS.names).alias("details"), F.col("first_row_seq").alias("row_seq"), F.col("version").alias("held"))
    rows = ordered_positions(known.unionByName(cleaned), ["customer_id", "row_seq"], "at")
    before = rows.select((F.col("at") + 1).alias("at"), F.col("customer_id").alias("_customer"), F.col("details").alias("_details"))
    same = F.col("customer_id").eqNullSafe(F.col("_customer")) & F.col("details").eqNullSafe(F.col("_details"))
    started = rows.join(before, "at", "left").where(F.col("held").isNotNull() | ~same).select("customer_id", "details", "row_seq", "held")
    numbered = ordered_positions(started, ["customer_id", "row_seq"], "at")
    first = numbered.groupBy("customer_id").agg(F.min("at").alias("_first"), F.coalesce(F.max("held"), F.lit(1)).alias("_number"))
    versions = _beside_next(numbered, "row_seq", "next_row_seq").join(first, "customer_id")
    versions = stored(versions.withColumn("version", (F.col("_number") + F.col("at") - F.col("_first")).cast("int")), "versions")
    run = new_run_id()
    store.write("versions", run, versions.where("held is null").select("customer_id", "version", "details.*", F.col("row_seq").alias("first_row_seq")))
    store.write("closings", run, versions.where("next_row_seq is not null").select(*CLOSINGS.names))
    store.write("progress", run, spark.createDataFrame([(last,)], PROGRESS))
    store.commit(run, ["versions", "closings", "progress"])
    return customer_history(store)
