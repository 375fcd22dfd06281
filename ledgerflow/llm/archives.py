"""Write pages to WARC archives and read archives back, damaged ones too.

Writing is a Spark plan: one record a page, equal payloads stored once.  The
reader checks every record; after a failed check it searches for the next
valid gzip member or version line, carries on there, and logs the bytes in
between as a gap.
"""

from __future__ import annotations

import hashlib
import re
import zlib
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.session import stored

SHARED_BYTES = 100
FILE_BYTES = 64 << 20
READ_BYTES = 1 << 16
VERSION = re.compile(rb"WARC/1\.[01]\r\n")
MEMBER = b"\x1f\x8b\x08"
# What a revisit record stands for: the same payload, by its digest.
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
HTTP_HEAD = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"


def archive_records(pages: DataFrame) -> DataFrame:
    """One column ``record`` with the WARC record of each page (page_id, url, html).

    Of equal payloads of SHARED_BYTES or more, the page with the smallest
    page_id is a response and the others revisit it.  Null html is an empty
    payload, a null url is left out of the record.  Repeated rows are records
    of their own.  The digests that recur are stored first: while they are few,
    their real size lets Spark look them up where the pages lie.
    """
    rows = pages.select("page_id", "url", F.coalesce(F.col("html").cast("binary"), F.lit(b"")).alias("payload"))
    rows = rows.withColumn("digest", F.sha2("payload", 256)).withColumn("size", F.octet_length("payload"))
    first = rows.where(F.col("size") >= SHARED_BYTES).groupBy("digest").agg(F.min("page_id").alias("first_id"), F.count("*").alias("n")).where("n > 1")
    rows = rows.join(stored(first.select("digest", "first_id"), "repeated-payloads"), "digest", "left")
    again = F.coalesce(F.col("first_id") != F.col("page_id"), F.lit(False))
    block = F.when(again, F.lit(HTTP_HEAD).cast("binary")).otherwise(F.concat(F.lit(HTTP_HEAD).cast("binary"), "payload"))
    head = F.concat(
        F.lit("WARC/1.1\r\nWARC-Type: "),
        F.when(again, "revisit").otherwise("response"),
        F.lit("\r\nWARC-Record-ID: <urn:page:"),
        F.coalesce(F.col("page_id").cast("string"), F.lit("")),
        F.lit(">\r\nWARC-Date: 1970-01-01T00:00:00Z"),
        F.coalesce(F.concat(F.lit("\r\nWARC-Target-URI: "), F.regexp_replace("url", "[\r\n]", " ")), F.lit("")),
        F.when(again, F.concat(F.lit(f"\r\nWARC-Profile: {SAME_PAYLOAD}\r\nWARC-Refers-To: <urn:page:"), F.col("first_id").cast("string"), F.lit(">"))).otherwise(""),
        F.lit("\r\nWARC-Payload-Digest: sha256:"),
        F.col("digest"),
        F.lit("\r\nContent-Type: application/http; msgtype=response\r\nContent-Length: "),
        F.octet_length(block).cast("string"),
        F.lit("\r\n\r\n"),
    )
    return rows.select(F.concat(head.cast("binary"), block, F.lit(b"\r\n\r\n")).alias("record"))


def write_archives(pages: DataFrame, path: str) -> None:
    """Write the records of ``pages`` as uncompressed WARC files under ``path``, on any storage that Spark writes to.

    Spark's text writer stores the bytes of a value as they are and ends each
    with a newline, which is the last byte of every record.  A file takes as
    many records as make FILE_BYTES at the pages' mean size.
    """
    mean = pages.agg(F.avg(F.octet_length("html"))).first()[0] or 0
    records = archive_records(pages).select(F.expr("cast(substring(record, 1, octet_length(record) - 1) as string)").alias("value"))
    records.write.option("lineSep", "\n").option("maxRecordsPerFile", int(FILE_BYTES / (mean + 500)) + 1).text(path)


class Found(NamedTuple):
    """A record, or with ``fields`` None a gap: bytes that belong to no valid record."""

    start: int
    length: int
    fields: dict[str, str] | None
    payload: bytes | None


def _record(data: bytes, at: int) -> Found | None:
    """The valid record at ``at``, or None: version line, length, end marks and payload digest must hold."""
    version = VERSION.match(data, at)
    head = data.find(b"\r\n\r\n", at) if version else -1
    if head < 0:
        return None
    lines = data[version.end() : head].decode("utf-8", "replace").split("\r\n")
    fields = {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in lines)}
    size = fields.get("content-length", "")
    if not re.fullmatch("[0-9]{1,18}", size):
        return None
    start, end = head + 4, head + 4 + int(size)
    if data[end : end + 4] != b"\r\n\r\n":
        return None
    payload = data[start:end]
    if fields.get("content-type", "").startswith("application/http"):
        payload = payload.partition(b"\r\n\r\n")[2]
    if fields.get("warc-type") == "revisit":
        payload = None
    method, _, digest = fields.get("warc-payload-digest", "").partition(":")
    if payload is not None and method.lower() == "sha256" and hashlib.sha256(payload).hexdigest() != digest.lower():
        return None
    return Found(at, end + 4 - at, fields, payload)


def _member(data: bytes, at: int) -> tuple[bytes, int] | None:
    """The gzip member at ``at`` unpacked, and its length; None if it is damaged."""
    unpack, plain, end = zlib.decompressobj(31), [], at
    while not unpack.eof and end < len(data):
        part = data[end : end + READ_BYTES]
        try:
            plain.append(unpack.decompress(part))
        except zlib.error:
            return None
        end += len(part) - len(unpack.unused_data)
    return (b"".join(plain), end - at) if unpack.eof else None


def salvage(data: bytes) -> Iterator[Found]:
    """Every valid record of an archive in order, and the gaps between them; positions are those in the file."""
    at = lost = 0
    while at < len(data):
        found: list[Found] = []
        size = 0
        if data.startswith(MEMBER, at):
            if member := _member(data, at):
                size = member[1]
                found = [f._replace(start=at, length=size) for f in salvage(member[0])]
                if all(f.fields is None for f in found):
                    size = 0
        elif record := _record(data, at):
            found, size = [record], record.length
        if size:
            if at > lost:
                yield Found(lost, at - lost, None, None)
            yield from found
            at = lost = at + size
        else:
            version = VERSION.search(data, at + 1)
            nexts = [version.start() if version else -1, data.find(MEMBER, at + 1)]
            at = min([n for n in nexts if n >= 0], default=len(data))
    if len(data) > lost:
        yield Found(lost, len(data) - lost, None, None)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """(file, start, length, record_type, record_id, uri, refers_to, payload, payload_digest) of every record under ``path``.

    Quarantined byte ranges are rows of record_type ``gap`` with nulls after
    it.  A revisit has no payload.  A file is read whole by one task and may
    hold up to 2 GB.
    """
    columns = "file string, start long, length long, record_type string, record_id string, uri string, refers_to string, payload binary, payload_digest string"

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, data in zip(batch.column(0).to_pylist(), batch.column(1)):
                rows, held = [], 0
                for found in salvage(data.as_py()):
                    fields = found.fields or {"warc-type": "gap"}
                    names = (fields.get(k) for k in ("warc-type", "warc-record-id", "warc-target-uri", "warc-refers-to"))
                    rows.append((name, found.start, found.length, *names, found.payload, fields.get("warc-payload-digest")))
                    held += found.length
                    if held > 8 << 20:
                        yield _batch(rows)
                        rows, held = [], 0
                if rows:
                    yield _batch(rows)

    return spark.read.format("binaryFile").load(path).select("path", "content").mapInArrow(read, columns)


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    names = ["file", "start", "length", "record_type", "record_id", "uri", "refers_to", "payload", "payload_digest"]
    kinds = [pa.string(), pa.int64(), pa.int64(), *[pa.string()] * 4, pa.binary(), pa.string()]
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names=names)
