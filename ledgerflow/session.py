"""Session settings shared by every job.

Jobs never build their own session; they adjust the one they are given.
"""

from __future__ import annotations

import functools
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def use_utc(spark: SparkSession) -> None:
    """All dates and instants in this library are UTC."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def shared_dir(spark: SparkSession) -> str:
    """The folder the cluster shares for checkpoints and intermediate tables.

    Read from ``spark.checkpoint.dir``.  Only a local-mode session (a laptop
    or a unit test) without the setting gets a private folder; on a cluster a
    machine-local folder would be invisible to the executors, so the setting
    is required there.
    """
    path = spark.conf.get(CHECKPOINT_CONF, None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(f"set {CHECKPOINT_CONF} to a folder on storage shared by the cluster")
        path = tempfile.mkdtemp(prefix="ledgerflow-")
        spark.conf.set(CHECKPOINT_CONF, path)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(path)
    return path.rstrip("/")


@functools.cache
def _session_folder(application: str, root: str) -> str:
    """One folder per application under the shared one, deleted when the application ends."""
    jvm = SparkSession.getActiveSession()._jvm
    path = jvm.org.apache.hadoop.fs.Path(f"{root}/ledgerflow-{application}-{uuid.uuid4().hex[:12]}")
    files = path.getFileSystem(SparkSession.getActiveSession()._jsparkSession.sessionState().newHadoopConf())
    files.mkdirs(path)
    files.deleteOnExit(path)
    return path.toString()


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder name under the shared folder; it lives as long as the application."""
    root = shared_dir(spark)
    return f"{_session_folder(spark.sparkContext.applicationId, root)}/{name}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to the shared folder and read it back.

    Cuts the lineage and keeps the rows readable after an executor is lost,
    without computing the plan twice as an eager checkpoint does.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def spread(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Repartition a batch input only when it has fewer partitions than the cluster has cores.

    A few large files can arrive as a handful of splits; CPU-heavy parsing
    then runs on a handful of cores.  Inputs already split finely (the normal
    case for a large table) are left alone, so no shuffle is added.
    """
    target = min_partitions or df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < target:
        return df.repartition(target)
    return df
