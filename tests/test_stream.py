"""Event-stream jobs against DuckDB SQL, stream-equals-batch, restarts and edge cases."""

import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F
from ledgerflow.streaming import decode as D
from ledgerflow.streaming import jobs as S
from ledgerflow.streaming import metrics as M
from ledgerflow.streaming import points as P


def _event(i, **over):
    # Made-up event for the test.
    e = {
        "transaction_id": f"T{i:06d}", "account_id": "A000001", "transaction_type": "payment",
        "amount": 12.5, "currency": "EUR", "transaction_date": "2024-12-01T00:00:00Z",
        "description": "Payment of 12.5 EUR", "branch": "North Gate", "customer_age": 30,
        "customer_gender": "Female", "account_balance": 1000.0, "transaction_channel": "online",
        "transaction_status": "completed", "merchant_id": None, "location_city": "Ostby",
        "location_country": "Dunmark",
    }
    e.update(over)
    return e


def _lines(spark, values, arrived=dt.datetime(2024, 12, 1, 0, 5)):
    rows = [(f"spool/p1/f{i}.json", 1, v, arrived) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, D.LINE_SCHEMA)


def test_decode_edge_cases(spark):
    short = {k: v for k, v in _event(3).items() if k in ("transaction_id", "account_id", "transaction_type", "amount", "currency", "transaction_date", "branch", "customer_age", "transaction_status")}
    values = [
        json.dumps(_event(1)),                                   # accepted, null merchant
        json.dumps(_event(1)),                                   # same transaction id: kept too
        json.dumps(_event(2, amount="99.95")),                   # numeric string amount
        json.dumps(short),                                       # short event
        '{"transaction_id": "T1", "amount": ',                   # truncated
        "   ",                                                   # empty
        json.dumps(_event(4, customer_age="30")),                # age as text
        json.dumps(_event(5, transaction_date="2024-12-01 00:00:00")),
        "[1, 2]",
        json.dumps(_event(6)).replace('"', "'"),                 # single quotes are not JSON
    ]
    events, rejected = D.decode_events(_lines(spark, values))
    got = sorted((r["transaction_id"], r["amount"], r["merchant_id"]) for r in events.collect())
    assert got == [("T000001", 12.5, None), ("T000001", 12.5, None), ("T000002", 99.95, None)]
    reasons = sorted(r["reason"] for r in rejected.collect())
    assert reasons == ["bad_value", "bad_value", "bad_value", "empty", "malformed", "malformed", "missing_key"]


def test_line_protocol_escaping(spark):
    values = [json.dumps(_event(1, branch="Old Mill, East=1", description='say "hi" \\ ok', merchant_id="M0001"))]
    events = D.accepted_events(D.classify_lines(_lines(spark, values)), raw_date=True)
    line = P.detail_lines(P.to_detail_points(events)).first()["line"]
    assert ",branch=Old\\ Mill\\,\\ East\\=1," in line
    assert 'description="say \\"hi\\" \\\\ ok"' in line
    assert "customer_age=30i" in line and 'merchant_id="M0001"' in line
    assert line.endswith(" 1733011200000000000")


def test_archive_buckets_split_at_ten_minutes(spark, workdir):
    rows = [
        ("f1", 1, "a", dt.datetime(2024, 12, 1, 0, 9, 59)),
        ("f1", 2, "b", dt.datetime(2024, 12, 1, 0, 10, 0)),
    ]
    src = os.path.join(workdir, "src")
    spark.createDataFrame(rows, D.LINE_SCHEMA).write.parquet(src)
    S.archive_events(S.read_line_files(spark, src), workdir + "/arch", workdir + "/ck")
    got = {r["value"]: r["bucket"] for r in S.read_archive(spark, workdir + "/arch").collect()}
    assert got == {"a": dt.datetime(2024, 12, 1, 0, 0), "b": dt.datetime(2024, 12, 1, 0, 10)}


def _split_into_files(spark, base, out, parts=6):
    """Parts that each hold lines of the whole month, so files don't come in arrival order."""
    lines = spark.read.parquet(os.path.join(base, "event_lines.parquet"))
    bucket = F.pmod(F.xxhash64("file_path", "line_no"), F.lit(parts))
    for p in range(parts):
        lines.where(bucket == p).coalesce(1).write.parquet(os.path.join(out, f"part{p}"))


def test_late_files_lose_no_line(spark, sf001, workdir):
    staged = os.path.join(workdir, "staged")
    _split_into_files(spark, sf001, staged)
    out = os.path.join(workdir, "distinct")
    S.dedupe_lines(S.read_line_files(spark, staged + "/*", max_files_per_trigger=1), out, workdir + "/ck")
    lines = spark.read.parquet(os.path.join(sf001, "event_lines.parquet"))
    assert spark.read.parquet(out).count() == lines.select("file_path", "line_no").distinct().count()


@pytest.mark.parametrize(
    "number, text",
    [(1e-12, "0.000000000001"), (0.00012345678912345, "0.00012345678912345"), (12345678.25, "12345678.25"), (1e30, "1" + "0" * 30 + ".0"), (-2.5e9, "-2500000000.0"), (0.5, "0.5")],
)
def test_point_numbers_are_exact(spark, number, text):
    row = spark.createDataFrame([(number,)], "n double").select(P._shortest_double(F.col("n"))).first()
    assert row[0] == text and float(row[0]) == number


def test_plain_numbers_need_no_pattern_search(spark):
    plan = spark.range(1).select(P._shortest_double(F.rand())).select("*")._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("CASE WHEN Contains") < plan.index("regexp_extract")


def test_whole_lines_are_not_searched_for_white_space(spark):
    full = _event(1, merchant_id="M1")
    # Made-up lines: white space only, an empty key, a missing key whose name occurs as a value.
    values = ["", " \t\n", "\u00a0\u2003", None, json.dumps(full | {"branch": None}), json.dumps({k: v for k, v in full.items() if k != "branch"} | {"x": "branch"}), " x "]
    lines = D.classify_lines(_lines(spark, values))
    assert [r["reason"] for r in lines.orderBy("file_path").collect()] == ["empty", "empty", "empty", "empty", None, "missing_key", "malformed"]
    assert "regexp_replace" not in lines._jdf.queryExecution().optimizedPlan().toString()


def test_only_whole_json_objects_count(spark):
    # Made-up lines: one object, trailing text, two objects, a broken one.
    lines = spark.createDataFrame([('{"a":1}',), ('{"a":1} x',), ('{"a":1},{"a":2}',), ('{"a":',)], "value string")
    assert [r[0] for r in lines.select(D.object_keys(F.col("value"))).collect()] == [["a"], None, None, None]


def test_topic_records_feed_decoding(spark, sf001):
    lines = spark.read.parquet(os.path.join(sf001, "event_lines.parquet"))
    records = lines.select(
        F.col("value").cast("binary").alias("value"), F.lit("finance").alias("topic"), F.lit(0).alias("partition"),
        F.monotonically_increasing_id().alias("offset"), F.col("arrived_at").alias("timestamp"),
    )
    events, _ = D.decode_events(S.kafka_records_to_lines(records))
    assert events.count() == D.decode_events(lines)[0].count()


def test_micro_batches_cover_every_event_once(spark, sf001, workdir):
    staged = os.path.join(workdir, "staged")
    _split_into_files(spark, sf001, staged)
    out = os.path.join(workdir, "out")
    seen = []

    def handler(events, batch_id):
        seen.append(batch_id)
        S.write_batch(events.groupBy().count(), out, batch_id)

    S.micro_batches(S.read_line_files(spark, staged + "/*", max_files_per_trigger=1), handler, workdir + "/ck")
    assert len(seen) == 6
    total = sum(r["count"] for r in spark.read.parquet(out).collect())
    events, _ = D.decode_events(spark.read.parquet(os.path.join(sf001, "event_lines.parquet")))
    assert total == events.count()


def test_spool_files_split_into_numbered_lines(spark, workdir):
    spool = os.path.join(workdir, "spool")
    os.makedirs(spool)
    # Made-up spool files for the test.
    with open(os.path.join(spool, "finance_transactions_20241201_000001.json"), "w") as f:
        f.write(json.dumps(_event(1)) + "\n" + json.dumps(_event(2)) + "\n")
    with open(os.path.join(spool, "finance_transactions_20241201_000002.json"), "w") as f:
        f.write('{"broken": \n\n')
    out = os.path.join(workdir, "lines")
    S.spool_to_lines(S.read_spool(spark, spool), out, workdir + "/ck")
    rows = sorted((os.path.basename(r["file_path"]), r["line_no"], r["value"][:12]) for r in spark.read.parquet(out).collect())
    assert rows == [
        ("finance_transactions_20241201_000001.json", 1, '{"transactio'),
        ("finance_transactions_20241201_000001.json", 2, '{"transactio'),
        ("finance_transactions_20241201_000002.json", 1, '{"broken": '),
        ("finance_transactions_20241201_000002.json", 2, ""),
    ]


def test_take_events_stream_stops_after_n(spark, sf001, workdir):
    lines = S.read_line_files(spark, os.path.join(sf001, "event_lines.parque[t]"))
    events = D.accepted_events(D.classify_lines(lines))
    S.take_events_stream(events, 500, workdir + "/first", workdir + "/ck")
    assert spark.read.parquet(workdir + "/first").count() == 500


def _run_in_two_halves(spark, sf001, workdir, run):
    """Stage the spool in arrival order, run on the first half, then restart on all of it."""
    staged = os.path.join(workdir, "staged")
    _split_into_files(spark, sf001, staged)
    live = os.path.join(workdir, "live")
    os.makedirs(live)
    for names in (["part0", "part1", "part2"], ["part3", "part4", "part5"]):
        for n in names:
            os.rename(os.path.join(staged, n), os.path.join(live, n))
        run(S.read_line_files(spark, live + "/*", max_files_per_trigger=1))


def test_archive_restart_neither_loses_nor_repeats(spark, sf001, workdir):
    out, ck = os.path.join(workdir, "archive"), os.path.join(workdir, "archive-ck")
    _run_in_two_halves(spark, sf001, workdir, lambda s: S.archive_events(s, out, ck, lines_per_file=3))
    got = sorted((r["bucket"], r["value"] or "") for r in S.read_archive(spark, out).collect())
    lines = spark.read.parquet(os.path.join(sf001, "event_lines.parquet"))
    want = sorted(
        (r["bucket"], r["value"] or "")
        for r in lines.select(S.archive_bucket(F.col("arrived_at")).alias("bucket"), "value").collect()
    )
    assert got == want


def test_points_restart_gives_the_same_set(spark, sf001, workdir):
    store, quarantine, ck = (os.path.join(workdir, p) for p in ("store", "quarantine", "ck"))
    _run_in_two_halves(spark, sf001, workdir, lambda s: S.points_job(s, store, quarantine, ck))
    got = {r["line"] for r in spark.read.schema("line string").text(store).select("line").collect()}
    lines = spark.read.parquet(os.path.join(sf001, "event_lines.parquet"))
    events = D.accepted_events(D.classify_lines(lines), raw_date=True)
    want = {r["line"] for r in P.detail_lines(P.to_detail_points(events)).collect()}
    assert got == want
    rejected = spark.read.parquet(quarantine).count()
    assert rejected == D.rejected_lines(D.classify_lines(lines)).count()


def test_redelivered_file_after_restart_is_dropped(spark, workdir):
    src = os.path.join(workdir, "src")
    rows = [(f"spool/p/f{i}.json", 1, json.dumps(_event(i)), dt.datetime(2024, 12, 1, 0, i)) for i in range(4)]
    spark.createDataFrame(rows, D.LINE_SCHEMA).write.parquet(src + "/a")
    out, ck = os.path.join(workdir, "out"), os.path.join(workdir, "ck")
    S.dedupe_lines(S.read_line_files(spark, src + "/*"), out, ck)
    # The same file lines delivered again, plus one new line.
    again = rows[:2] + [("spool/p/f9.json", 1, json.dumps(_event(9)), dt.datetime(2024, 12, 1, 0, 9))]
    spark.createDataFrame(again, D.LINE_SCHEMA).write.parquet(src + "/b")
    S.dedupe_lines(S.read_line_files(spark, src + "/*"), out, ck)
    got = sorted(r["file_path"] for r in spark.read.parquet(out).collect())
    assert got == [f"spool/p/f{i}.json" for i in (0, 1, 2, 3, 9)]


class _FileClient:
    """A stand-in time-series client that appends each batch it receives to a file."""

    def __init__(self, folder):
        import uuid

        self.path = os.path.join(folder, f"client-{uuid.uuid4().hex}.txt")

    def write(self, lines):
        with open(self.path, "a") as f:
            f.write(f"#batch {len(lines)}\n")
            f.writelines(line + "\n" for line in lines)

    def close(self):
        pass


def test_points_sent_in_batches_per_partition(spark, sf001, workdir):
    lines = spark.read.parquet(os.path.join(sf001, "event_lines.parquet"))
    events = D.accepted_events(D.classify_lines(lines), raw_date=True)
    points = P.detail_lines(P.to_detail_points(events)).repartition(3)
    folder = os.path.join(workdir, "client")
    os.makedirs(folder)
    P.send_points(points, lambda: _FileClient(folder), batch_size=500)
    sent, batches = [], []
    for name in os.listdir(folder):
        for row in open(os.path.join(folder, name)):
            row = row.rstrip("\n")
            if row.startswith("#batch "):
                batches.append(int(row.split()[1]))
            else:
                sent.append(row)
    assert sorted(sent) == sorted(r["line"] for r in points.collect())
    assert max(batches) <= 500 and len(batches) < len(sent)


def test_amount_points_need_a_text_type(spark):
    # Made-up lines: a text type, a number, single quotes.
    rest = ', "amount": 5.5, "transaction_date": "2024-12-01T00:00:00Z"}'
    lines = ['{"transaction_type": "fee"' + rest, '{"transaction_type": 5' + rest, ("{'transaction_type': 'fee'" + rest).replace('"', "'")]
    assert [r["type"] for r in P.to_amount_points(_lines(spark, lines)).collect()] == ["fee"]


def test_a_stop_inside_a_batch_repeats_no_events(spark, workdir):
    """One file of 750 lines is taken 20 events at a time; the handler fails once on the way."""
    rows = [("spool/p/f.json", i, json.dumps(_event(i)), dt.datetime(2024, 12, 1)) for i in range(750)]
    spark.createDataFrame(rows, D.LINE_SCHEMA).coalesce(1).write.parquet(workdir + "/src")
    seen, stops = [], [7]

    def handler(events, batch_id, part):
        if stops and part == stops[0]:
            stops.pop()
            raise RuntimeError("stopped")
        seen.append([r["line_no"] for r in events.select("line_no").collect()])

    run = lambda: S.micro_batches(S.read_line_files(spark, workdir + "/src"), handler, workdir + "/ck", size=20)
    with pytest.raises(Exception, match="stopped"):
        run()
    assert len(seen) == 7
    run()
    assert len(seen) == 38 and max(map(len, seen)) == 20 and len(seen[-1]) == 10
    assert sorted(n for part in seen for n in part) == list(range(750))


def test_parts_taken_together_keep_their_size(spark, workdir):
    """750 lines make 38 parts of 20 events; ten of them are handled in one call."""
    rows = [("spool/p/f.json", i, json.dumps(_event(i)), dt.datetime(2024, 12, 1)) for i in range(750)]
    spark.createDataFrame(rows, D.LINE_SCHEMA).write.parquet(workdir + "/src")
    calls, parts = [], {}

    def handler(events, batch_id, first):
        calls.append(first)
        for r in events.select("part", "line_no").collect():
            parts.setdefault(r["part"], []).append(r["line_no"])

    S.micro_batches(S.read_line_files(spark, workdir + "/src"), handler, workdir + "/ck", size=20, together=10)
    assert calls == [0, 10, 20, 30]
    assert {p: sorted(n) for p, n in parts.items()} == {p: list(range(20 * p, min(20 * p + 20, 750))) for p in range(38)}


def test_state_is_divided_by_cores(spark, workdir):
    """Each batch opens every partition of the state, so their number follows the cores, not a setting for large shuffles."""
    rows = [("spool/p/f.json", i % 40, "{}", dt.datetime(2024, 12, 1)) for i in range(60)]
    spark.createDataFrame(rows, D.LINE_SCHEMA).write.parquet(workdir + "/src")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", 50)
    try:
        S.dedupe_lines(S.read_line_files(spark, workdir + "/src"), workdir + "/out", workdir + "/ck")
        assert spark.conf.get("spark.sql.shuffle.partitions") == "50"
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert spark.read.parquet(workdir + "/out").count() == 40
    assert len([d for d in os.listdir(workdir + "/ck/state/0") if d.isdigit()]) == 32


def test_delivered_lines_meet_by_their_hashes(spark):
    archived = spark.createDataFrame([(dt.datetime(2024, 12, 1), json.dumps(_event(1)))], "bucket timestamp, value string")
    held = spark.createDataFrame([("a line of no message",)], "line string")
    rejected = spark.createDataFrame([], "arrived_at timestamp, reason string")
    summary = S.delivery_summary(archived, held, rejected)
    assert "hashpartitioning(line" not in summary._jdf.queryExecution().executedPlan().toString()
    assert [tuple(r)[1:] for r in summary.collect()] == [(1, 0, 0)]


def test_stalled_and_busy_hours_stand_out(spark):
    # Made-up hours: two days around 100, none at 03:00 on the third day, then 500.
    start = dt.datetime(2024, 12, 1)
    rows = [(start + dt.timedelta(hours=h), c, 100.0 + h % 3) for h in range(60) if h != 51 for c in ("EUR", None)] + [(start + dt.timedelta(hours=60), "EUR", 500.0)]
    got = M.amount_anomalies(spark.createDataFrame(rows, "window_start timestamp, currency string, total_amount double")).collect()
    assert sorted((r["window_start"], str(r["currency"]), r["total_amount"]) for r in got) == [
        (start + dt.timedelta(hours=51), "EUR", 0.0), (start + dt.timedelta(hours=51), "None", 0.0), (start + dt.timedelta(hours=60), "EUR", 500.0)
    ]
