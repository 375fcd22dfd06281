"""Reference SQL for the reports, one file per query, written for DuckDB.

Each file states what a query returns in plain joins and aggregates over the
stored tables (named ``wh_*``), including the balance fan-out joins.  The
test-suite runs them against the same Parquet files to check the Spark plans,
which compute the same answers without materialising the fan-out.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def reference_sql(name: str) -> str:
    return (_HERE / f"{name}.sql").read_text()


def available() -> list[str]:
    return sorted(p.stem for p in _HERE.glob("*.sql"))
