"""Reference SQL for the event-stream queries, one file per query, written for DuckDB.

Each file states what a stream query returns, computed in plain SQL over the
stored event lines as one batch.  The test-suite runs them against the same
Parquet files to check the streaming jobs' final results.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def reference_sql(name: str) -> str:
    return (_HERE / f"{name}.sql").read_text()


def available() -> list[str]:
    return sorted(p.stem for p in _HERE.glob("*.sql"))
