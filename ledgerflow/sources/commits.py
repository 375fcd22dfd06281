"""All-or-nothing publication of several Parquet outputs.

Parquet folders have no transactions across tables.  A :class:`CommitLog`
writes every output of a run under a run-scoped folder
(``<root>/<table>/run_id=<id>``) and only then appends one small record to
``<root>/_commits``.  Readers see a run only once its record exists, so a run
that fails or is killed half-way leaves the last committed state visible.

* ``replace`` tables (dimensions, stored summaries): readers take the newest
  committed run.
* ``append`` tables (facts): readers take the union of all committed runs.

One writer per root is assumed.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.errors import AnalysisException

_COMMITS_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.StringType()),
        T.StructField("committed_at", T.TimestampType()),
        T.StructField("tables", T.ArrayType(T.StringType())),
    ]
)


def new_run_id() -> str:
    """Sortable by start time, unique across writers."""
    now = dt.datetime.now(dt.timezone.utc)
    return f"r{now:%Y%m%d%H%M%S%f}{uuid.uuid4().hex[:8]}"


def read_or_empty(spark: SparkSession, path: str, schema: T.StructType, fmt: str = "parquet") -> DataFrame:
    """Read a folder with a fixed schema; an absent folder reads as no rows."""
    try:
        return spark.read.schema(schema).format(fmt).load(path)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "Path does not exist" in str(err):
            return spark.createDataFrame([], schema)
        raise


class PartLog:
    """How many parts of each batch are done: one empty marker file a part, written once the part has succeeded."""

    def __init__(self, spark: SparkSession, root: str):
        jvm = spark._jvm
        self._path = lambda *names: jvm.org.apache.hadoop.fs.Path("/".join([root.rstrip("/"), *names]))
        self._files = self._path().getFileSystem(spark._jsparkSession.sessionState().newHadoopConf())

    def done(self, batch_id: int) -> int:
        folder = self._path(f"batch_id={batch_id}")
        return len(self._files.listStatus(folder)) if self._files.exists(folder) else 0

    def mark(self, batch_id: int, part: int) -> None:
        self._files.create(self._path(f"batch_id={batch_id}", f"part={part}"), True).close()


class CommitLog:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, table: str, run_id: str) -> str:
        return f"{self.root}/{table}/run_id={run_id}"

    def write(self, table: str, run_id: str, df: DataFrame, partition_by: list[str] | None = None) -> None:
        """Write one run's output for ``table`` (invisible until committed)."""
        writer = df.write.mode("overwrite")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(self.path(table, run_id))

    def commit(self, run_id: str, tables: list[str]) -> None:
        record = self.spark.createDataFrame(
            [(run_id, dt.datetime.now(dt.timezone.utc), list(tables))], _COMMITS_SCHEMA
        )
        record.coalesce(1).write.mode("append").parquet(f"{self.root}/_commits")

    def commits(self) -> DataFrame:
        return read_or_empty(self.spark, f"{self.root}/_commits", _COMMITS_SCHEMA)

    def _committed_runs(self, table: str) -> DataFrame:
        return self.commits().where(F.array_contains("tables", table)).select("run_id")

    def read_all(self, table: str, schema: T.StructType) -> DataFrame:
        """Union of every committed run of an append table."""
        full = T.StructType(list(schema.fields) + [T.StructField("run_id", T.StringType())])
        rows = read_or_empty(self.spark, f"{self.root}/{table}", full)
        # The commit log has one row per run: a small, bounded side.
        return rows.join(F.broadcast(self._committed_runs(table)), "run_id", "left_semi").drop("run_id")

    def latest_run(self, table: str) -> str | None:
        row = self._committed_runs(table).agg(F.max("run_id").alias("r")).first()
        return row["r"] if row else None

    def read_latest(self, table: str, schema: T.StructType) -> DataFrame:
        """The newest committed run of a replace table (no rows before the first commit)."""
        run = self.latest_run(table)
        if run is None:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(self.path(table, run))

    def replace(self, table: str, df: DataFrame) -> str:
        """Write and commit a new version of a single table; returns the run id."""
        run = new_run_id()
        self.write(table, run, df)
        self.commit(run, [table])
        return run
