"""Checkpointed Structured Streaming queries over the event-line source.

Sources: a folder of spooled JSON files (``read_spool``), a folder of
Parquet line tables (``read_line_files``) or a Kafka topic
(``subscribe_events``).  Sinks are file sinks (exactly-once through their
commit log) or ``foreachBatch`` writers that key every output folder by the
batch id, so a batch replayed after a failure overwrites itself instead of
adding duplicates.  All queries run until stopped, or with
``available_now=True`` until the input present at start is processed.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from ledgerflow.operators.ranking import ordered_positions
from ledgerflow.session import scratch_path
from ledgerflow.sources.commits import CommitLog, PartLog, read_or_empty
from ledgerflow.streaming import decode as D
from ledgerflow.streaming import metrics as M
from ledgerflow.streaming import points as P

DEFAULT_TOPIC = "finance"
Send = Callable[[DataFrame, int], None]
SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"
LEAST_STATE_PARTITIONS = 32
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


# ---- sources ---------------------------------------------------------------------------------


def read_line_files(
    spark: SparkSession, path: str, max_files_per_trigger: int | None = None, max_bytes_per_trigger: int | None = None
) -> DataFrame:
    """Event lines already stored as Parquet rows (file_path, line_no, value, arrived_at).

    A batch is bounded by its number of files or by their size.  Every batch has a fixed cost, so small files are best bounded by size.
    """
    reader = spark.readStream.schema(D.LINE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if max_bytes_per_trigger:
        reader = reader.option("maxBytesPerTrigger", max_bytes_per_trigger)
    return reader.parquet(path)


def read_spool(
    spark: SparkSession, spool_dir: str, max_files_per_trigger: int | None = None, archive_dir: str | None = None
) -> DataFrame:
    """Each new spooled JSON file as its lines: file_path, line_no (1-based), value, arrived_at.

    Files are read whole (they hold one producer second each) and split into
    lines on the executors.  With ``archive_dir`` processed files are moved
    there by Spark once their batch has committed.
    """
    reader = spark.readStream.format("text").option("wholetext", True)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if archive_dir:
        reader = reader.option("cleanSource", "archive").option("sourceArchiveDir", archive_dir)
    files = reader.load(spool_dir).select(
        F.col("_metadata.file_path").alias("file_path"),
        F.col("_metadata.file_modification_time").alias("arrived_at"),
        F.split(F.regexp_replace("value", r"\r?\n\z", ""), r"\r?\n").alias("lines"),
    )
    return files.select(
        "file_path", F.posexplode("lines").alias("pos", "value"), "arrived_at"
    ).select("file_path", (F.col("pos") + 1).cast("int").alias("line_no"), "value", "arrived_at")


def subscribe_events(
    spark: SparkSession, servers: str, topic: str = DEFAULT_TOPIC, starting_offsets: str = "latest",
    max_offsets_per_trigger: int | None = None,
) -> DataFrame:
    """The topic's messages as text lines; the consumer starts from the latest offset by default."""
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting_offsets)
    )
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", max_offsets_per_trigger)
    return kafka_records_to_lines(reader.load())


def kafka_records_to_lines(records: DataFrame) -> DataFrame:
    """Kafka rows (binary value) as event lines keyed by topic partition, the offset as line number."""
    return records.select(
        F.concat_ws("/", F.lit("kafka"), F.col("topic"), F.col("partition").cast("string")).alias("file_path"),
        F.col("offset").cast("long").alias("line_no"),
        F.col("value").cast("string").alias("value"),
        F.col("timestamp").alias("arrived_at"),
    )


# ---- transformations used by several queries ----------------------------------------------------


def to_topic_records(lines: DataFrame, topic: str = DEFAULT_TOPIC) -> DataFrame:
    """Messages for the topic: no key, the raw line as value."""
    return lines.select(F.lit(topic).alias("topic"), F.col("value"))


def drop_redelivered(lines: DataFrame) -> DataFrame:
    """One copy per (file_path, line_no) on a stream, whenever the copies arrive.

    No line is ever too late, so the state holds the key of every line; it is
    kept in RocksDB, on the executors' disks instead of their heap.
    """
    lines.sparkSession.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB)
    return lines.dropDuplicates(["file_path", "line_no"])


def archive_bucket(ts, minutes: int = 10):
    """Start of the ``minutes``-minute UTC interval holding ``ts``."""
    return F.window(ts, f"{minutes} minutes").start


# ---- sinks and runners ---------------------------------------------------------------------------


def _finish(query: StreamingQuery, available_now: bool) -> StreamingQuery:
    if available_now:
        query.awaitTermination()
        if query.exception() is not None:
            raise RuntimeError(str(query.exception()))
    return query


@contextmanager
def few_state_partitions(spark: SparkSession) -> Iterator[None]:
    """Queries started inside divide their state by the cluster's cores, if the session's setting is higher.

    Every batch opens and commits the state of each partition, however few
    rows it has.  A query keeps the number of its first start for good.
    """
    before = spark.conf.get(SHUFFLE_PARTITIONS)
    wanted = max(LEAST_STATE_PARTITIONS, 2 * spark.sparkContext.defaultParallelism)
    spark.conf.set(SHUFFLE_PARTITIONS, min(int(before), wanted))
    try:
        yield
    finally:
        spark.conf.set(SHUFFLE_PARTITIONS, before)


def _trigger(writer, available_now: bool, interval: str | None):
    if available_now:
        return writer.trigger(availableNow=True)
    if interval:
        return writer.trigger(processingTime=interval)
    return writer


def write_files(
    df: DataFrame, path: str, checkpoint: str, fmt: str = "parquet", partition_by: Sequence[str] = (),
    available_now: bool = True, interval: str | None = None,
) -> StreamingQuery:
    """Append a stream to files, exactly once (file sink with its own commit log)."""
    writer = df.writeStream.format(fmt).option("checkpointLocation", checkpoint).outputMode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    with few_state_partitions(df.sparkSession):
        query = _trigger(writer, available_now, interval).start(path)
    return _finish(query, available_now)


def for_each_batch(
    df: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str, output_mode: str = "append",
    available_now: bool = True, interval: str | None = None,
) -> StreamingQuery:
    """Run ``handler(batch, batch_id)`` per micro-batch; handlers must be idempotent per batch id."""
    writer = df.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint).outputMode(output_mode)
    with few_state_partitions(df.sparkSession):
        query = _trigger(writer, available_now, interval).start()
    return _finish(query, available_now)


def write_batch(df: DataFrame, target: str, batch_id: int) -> None:
    """Write one micro-batch under its own folder; a replay of the batch overwrites it."""
    df.write.mode("overwrite").parquet(f"{target}/batch_id={batch_id}")


SNAPSHOTS = "_snapshots"


def _newest_per_key(rows: DataFrame, keys: Sequence[str], schema: T.StructType) -> DataFrame:
    others = [f.name for f in schema.fields if f.name not in keys]
    newest = rows.groupBy(*keys).agg(F.max_by(F.struct(*others), F.col("batch_id")).alias("_r"))
    return newest.select(*keys, *[F.col(f"_r.{c}").alias(c) for c in others]).select(*schema.names)


def latest_rows(spark: SparkSession, target: str, keys: Sequence[str], schema: T.StructType, upto: int | None = None) -> DataFrame:
    """The newest version of each keyed row written by update-mode batches, or by those up to batch ``upto``.

    Reads the newest compacted snapshot (if any) plus only the batch folders
    written after it; the batch-id filter prunes older folders at listing.
    """
    full = T.StructType(list(schema.fields) + [T.StructField("batch_id", T.LongType())])
    snapshots = CommitLog(spark, f"{target}/{SNAPSHOTS}")
    base = snapshots.read_latest("latest", full)
    held = base.agg(F.max("batch_id").alias("m")).first()["m"] if snapshots.latest_run("latest") else None
    rows = read_or_empty(spark, target, full)
    if upto is not None:
        rows = rows.where(F.col("batch_id") <= F.lit(upto))
    if held is not None:
        rows = base.unionByName(rows.where(F.col("batch_id") > F.lit(held)))
    return _newest_per_key(rows, keys, schema)


def compact(spark: SparkSession, target: str, keys: Sequence[str], schema: T.StructType, batch_id: int) -> None:
    """Publish the newest row per key as of ``batch_id`` as a snapshot (rows tagged with that id)."""
    latest = latest_rows(spark, target, keys, schema, batch_id).withColumn("batch_id", F.lit(batch_id).cast("long"))
    CommitLog(spark, f"{target}/{SNAPSHOTS}").replace("latest", latest)


# ---- the streaming jobs ---------------------------------------------------------------------------


def spool_to_lines(lines: DataFrame, path: str, checkpoint: str, **kw) -> StreamingQuery:
    """Ingest: every line of every new file, exactly as read."""
    return write_files(lines.select("file_path", "line_no", "value"), path, checkpoint, **kw)


def publish_events(lines: DataFrame, servers: str, checkpoint: str, topic: str = DEFAULT_TOPIC, **kw) -> StreamingQuery:
    """Forward raw lines to the topic; the checkpoint resumes after the last published file."""
    writer = (
        to_topic_records(lines).select("value").writeStream.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("topic", topic)
        .option("checkpointLocation", checkpoint)
    )
    available_now = kw.get("available_now", True)
    return _finish(_trigger(writer, available_now, kw.get("interval")).start(), available_now)


def archive_batch(
    lines: DataFrame, batch_id: int, path: str, minutes: int = 10, time_col: str = "arrived_at", lines_per_file: int = 1_000_000
) -> None:
    """One batch's raw lines as plain text, a folder per ``minutes``-minute bucket of ``time_col``.

    A bucket is written by one task for every ``lines_per_file`` lines that the
    batch has of it, so small buckets stay one file and a busy one is shared.
    Every batch has its own folder, which a replay of it replaces.
    """
    bucket = F.date_format(archive_bucket(F.col(time_col), minutes), "yyyyMMdd'T'HHmm'Z'")
    named = lines.select("value", bucket.alias("bucket"), F.xxhash64(*lines.columns).alias("_row"))
    # One row per bucket of the batch: bounded by the time the batch covers.
    writers = named.groupBy("bucket").agg(F.ceil(F.count(F.lit(1)) / lines_per_file).alias("_writers"))
    dealt = named.join(F.broadcast(writers), "bucket", "left").withColumn("_writer", F.pmod("_row", F.coalesce("_writers", F.lit(1))))
    (
        dealt.repartition("bucket", "_writer")
        .select("value", "bucket")
        .write.mode("overwrite")
        # Tasks move their own files into place, not the driver all of them; a replay replaces the whole folder.
        .option("mapreduce.fileoutputcommitter.algorithm.version", 2)
        .partitionBy("bucket")
        .text(f"{path}/batch_id={batch_id}")
    )


def archive_events(
    lines: DataFrame, path: str, checkpoint: str, minutes: int = 10, time_col: str = "arrived_at",
    lines_per_file: int = 1_000_000, **kw,
) -> StreamingQuery:
    """Keep the raw lines of a stream as plain text, see :func:`archive_batch`."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        archive_batch(batch, batch_id, path, minutes, time_col, lines_per_file)

    return for_each_batch(lines, handle, checkpoint, **kw)


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """The archive read back: bucket start instant and raw line."""
    rows = spark.read.schema("value string, bucket string").option("lineSep", "\n").text(path)
    return rows.select(F.to_timestamp("bucket", "yyyyMMdd'T'HHmm'Z'").alias("bucket"), "value")


def dedupe_lines(lines: DataFrame, path: str, checkpoint: str, **kw) -> StreamingQuery:
    return write_files(drop_redelivered(lines), path, checkpoint, **kw)


def keyed_metric(
    lines: DataFrame,
    metric: Callable[[DataFrame], DataFrame],
    keys: Sequence[str],
    target: str,
    checkpoint: str,
    alerts: tuple[str, float] | None = None,
    compact_every: int = 100,
    **kw,
) -> StreamingQuery:
    """Maintain ``metric`` over distinct decoded events in update mode.

    Each batch's updated rows go to ``target/batch_id=N``; ``latest_rows``
    gives the current value per key.  The aggregation state lives in the
    checkpoint, so a restart neither loses nor double-counts events.  With
    ``alerts=(path, threshold)`` rows whose ``total_amount`` first exceeds
    the threshold are appended once to the alert output.  Every
    ``compact_every`` batches the current values are published as a snapshot,
    so readers never scan more than that many batch folders.
    """
    # Copies of a line are identical, so lines are decoded before deduplication:
    # the shuffle then carries the decoded columns the metric needs, not raw text.
    decoded = D.accepted_events(D.classify_lines(lines), keep=("file_path", "line_no", "arrived_at"))
    updates = metric(drop_redelivered(decoded))

    def handle(batch: DataFrame, batch_id: int) -> None:
        if alerts is None:
            write_batch(batch, target, batch_id)
        else:
            # The updates feed two outputs: keep them instead of recomputing the batch.
            batch = batch.persist()
            try:
                write_batch(batch, target, batch_id)
                path, threshold = alerts
                fired = M.threshold_alerts(batch, threshold)
                earlier = read_or_empty(batch.sparkSession, path, T.StructType(
                    list(batch.schema.fields) + [T.StructField("batch_id", T.LongType())]
                )).where(F.col("batch_id") < batch_id)
                new = fired.join(earlier.select(*keys).distinct(), list(keys), "left_anti")
                write_batch(new, path, batch_id)
            finally:
                batch.unpersist()
        if compact_every and batch_id > 0 and batch_id % compact_every == 0:
            compact(batch.sparkSession, target, keys, batch.schema, batch_id)

    return for_each_batch(updates, handle, checkpoint, output_mode="update", **kw)


def points_job(
    lines: DataFrame, store: str | Send, quarantine: str, checkpoint: str, archive: str | None = None, minutes: int = 10, **kw
) -> StreamingQuery:
    """Lines to decoded events to detail points, with rejected lines quarantined and, if asked, all lines archived.

    ``store`` is a folder for line-protocol files, or a function of (lines,
    batch id) that delivers a batch of points, such as ``send_points`` with a
    client.  Every output of a batch can be repeated without effect: archive
    and quarantine are keyed by the batch id, and a point written twice is one
    point.  A batch counts as done only when all outputs hold it, so a stop
    between two of them loses and doubles nothing.
    """
    send = store if callable(store) else lambda points, batch_id: P.write_points(points, store, batch_id)
    raw = ["file_path", "line_no", "value", "arrived_at"]
    kept = [*raw, "reason"]
    # Decoding belongs to the stream's own plan: built once, not anew for every batch.
    decoded = P.detail_lines(P.to_detail_points(D.event_fields(D.classify_lines(lines), kept, raw_date=True), kept), kept)

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            if archive:
                archive_batch(batch.select(*raw), batch_id, archive, minutes)
            write_batch(batch.where("reason is not null").select(*kept), quarantine, batch_id)
            send(batch.where("reason is null").select("line"), batch_id)
        finally:
            batch.unpersist()

    return for_each_batch(decoded, handle, checkpoint, **kw)


def delivery_summary(archived: DataFrame, held: DataFrame, rejected: DataFrame, minutes: int = 10) -> DataFrame:
    """Per bucket: messages in the archive, messages whose point the store holds, and quarantined messages.

    ``archived`` is the archive as read back, ``held`` the store's points as
    lines, ``rejected`` the quarantine.  Equal points of several messages are
    one point in the store and count for each message.
    """
    events = D.accepted_events(D.classify_lines(archived), keep=("bucket",), raw_date=True)
    points = P.detail_lines(P.to_detail_points(events, keep=("bucket",)), keep=("bucket",))
    # Lines meet by their 128-bit hashes, which are far shorter.
    name = F.unhex(F.md5("line")).alias("name")
    counts = [
        archived.select("bucket", F.lit("archived_lines").alias("kind")),
        points.select("bucket", name).join(held.select(name).distinct(), "name", "left_semi").select("bucket", F.lit("point_lines").alias("kind")),
        rejected.select(archive_bucket(F.col("arrived_at"), minutes).alias("bucket"), F.lit("rejected_lines").alias("kind")),
    ]
    total = counts[0].unionByName(counts[1]).unionByName(counts[2]).groupBy("bucket")
    return total.agg(*[F.count_if(F.col("kind") == k).alias(k) for k in ("archived_lines", "point_lines", "rejected_lines")])


def micro_batches(
    lines: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str, size: int | None = None, together: int = 1, **kw
) -> StreamingQuery:
    """Process decoded events batch by batch with ``handler(events, batch_id)``.

    Without ``size`` a batch is what the source delivers at a time, bounded by
    its rate limit and ``interval``.  With it, the delivered events are taken
    in line order, ``size`` at a time and the rest at last, and the handler gets
    a running number as third argument.  Finished parts are marked beside the
    checkpoint, so that a restart goes on with the first unfinished one.

    With ``together`` one call takes that many parts, so that the number of
    jobs stays small on a long input: its events have their part's number in
    the column ``part``, and the third argument is the first of these numbers.
    Keep ``size`` and ``together`` when a stopped job is started again.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        events = D.accepted_events(D.classify_lines(batch))
        if size is None:
            handler(events, batch_id)
            return
        log = PartLog(batch.sparkSession, checkpoint.rstrip("/") + "-parts")
        numbered = ordered_positions(events, ["file_path", "line_no"], "_position")
        divided = numbered.withColumn("part", F.floor((F.col("_position") - 1) / size)).withColumn("_call", F.floor(F.col("part") / together))
        divided = divided.drop("_position") if together > 1 else divided.drop("_position", "part")
        parts = scratch_path(batch.sparkSession, "event-parts")
        divided.write.partitionBy("_call").parquet(parts)
        schema = divided.drop("_call").schema
        for call in range(log.done(batch_id), -(-numbered.count() // (size * together))):
            handler(batch.sparkSession.read.schema(schema).parquet(f"{parts}/_call={call}"), batch_id, call * together)
            log.mark(batch_id, call)

    return for_each_batch(lines, handle, checkpoint, **kw)


def take_events_stream(events: DataFrame, n: int, path: str, checkpoint: str) -> StreamingQuery:
    """Keep the first ``n`` events the stream delivers, then stop."""
    return write_files(events.limit(n), path, checkpoint)


def preview_events(events: DataFrame, checkpoint: str, rows: int = 20, **kw) -> StreamingQuery:
    """Print the first ``rows`` of each batch for a person to inspect; only those leave the executors."""

    def show(batch: DataFrame, batch_id: int) -> None:
        print(f"Batch {batch_id}")
        batch.limit(rows).show(rows, truncate=True)

    return for_each_batch(events, show, checkpoint, **kw)
