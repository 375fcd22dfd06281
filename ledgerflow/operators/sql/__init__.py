"""Reference SQL for the quality checks, one file per query, written for DuckDB.

Each file states what a check or cleaning step returns in plain SQL over the
stored tables.  The test-suite runs them against the same Parquet files to
check the Spark operators.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def reference_sql(name: str) -> str:
    return (_HERE / f"{name}.sql").read_text()


def available() -> list[str]:
    return sorted(p.stem for p in _HERE.glob("*.sql"))
