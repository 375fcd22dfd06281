"""Account sessions: against plain SQL, and over batches that arrive late, restart and repeat."""

import datetime as dt
import json

import pytest
from ledgerflow.schemas import EVENT_KEYS
from ledgerflow.streaming import decode as D
from ledgerflow.streaming import jobs as S
from ledgerflow.streaming import sessions


def test_late_events_join_sessions_across_restarts(spark, workdir):
    def deliver(name, *events):
        # Made-up events: account, time of day, status, country.
        rows = []
        for i, (account, time, status, country) in enumerate(events):
            known = {"account_id": account, "transaction_date": f"2024-12-01T{time}Z", "transaction_status": status, "location_country": country}
            rows.append((name, i, json.dumps(dict.fromkeys(EVENT_KEYS) | {"amount": 1, "customer_age": 30} | known), dt.datetime(2024, 12, 1)))
        spark.createDataFrame(rows, D.LINE_SCHEMA).coalesce(1).write.mode("append").parquet(workdir + "/lines")

    def run():
        lines = S.read_line_files(spark, workdir + "/lines", 1)
        sessions.account_sessions(lines, workdir + "/out", workdir + "/checkpoint", compact_every=2)
        rows = sessions.current_sessions(spark, workdir + "/out").collect()
        return sorted((r["account_id"] or "", f"{r['session_start']:%H:%M}", f"{r['session_end']:%H:%M}", *r[3:]) for r in rows)

    deliver("a", ("A", "10:00:00", "failed", "X"), ("A", "10:50:00", "ok", "Y"), ("A", "12:00:00", "ok", None), (None, "10:00:00", "ok", "X"))
    assert run() == [("", "10:00", "10:00", 1, 0, 1), ("A", "10:00", "10:00", 1, 1, 1), ("A", "10:50", "10:50", 1, 0, 1), ("A", "12:00", "12:00", 1, 0, 0)]
    deliver("b", ("A", "10:25:00", "failed", "X"), ("A", "12:30:00", "ok", "X"), (None, "09:45:00", "ok", "X"))
    want = [("", "09:45", "10:00", 2, 0, 1), ("A", "10:00", "10:50", 3, 2, 2), ("A", "12:00", "12:00", 1, 0, 0), ("A", "12:30", "12:30", 1, 0, 1)]
    assert run() == want
    deliver("b", ("A", "10:25:00", "failed", "X"))
    assert run() == want
    deliver("c", ("A", "12:29:59.999999", "ok", "Z"))
    assert run() == [*want[:2], ("A", "12:00", "12:30", 3, 0, 2)]
