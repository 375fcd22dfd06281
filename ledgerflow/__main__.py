"""Command line: run one job over a folder of input tables.

    python -m ledgerflow daily_volume /data/bank --out /data/reports/daily_volume
    PYTHONPATH=. spark-submit ledgerflow/__main__.py daily_volume /data/bank --out /data/reports/daily_volume
    python -m ledgerflow --list

Without ``--out`` the first rows are printed.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from ledgerflow.jobs import etl, models, quality, reports, stream, warehouse

MODULES = (reports, quality, warehouse, etl, stream, models)


def available_jobs() -> dict:
    jobs = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ == module.__name__ and not name.startswith("_") and name != "open_warehouse":
                jobs[name] = fn
    return jobs


def main(argv=None) -> None:
    jobs = available_jobs()
    parser = argparse.ArgumentParser(prog="ledgerflow", description="Run a ledgerflow job.")
    parser.add_argument("job", nargs="?", choices=sorted(jobs), metavar="JOB")
    parser.add_argument("folder", nargs="?", help="folder holding the input tables as <name>.parquet")
    parser.add_argument("--out", help="write the result here as Parquet (overwrite)")
    parser.add_argument("--rows", type=int, default=20, help="rows to print without --out")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    if args.list or not args.job:
        print("\n".join(sorted(jobs)))
        return
    if not args.folder:
        parser.error("folder is required")
    spark = SparkSession.builder.appName(f"ledgerflow-{args.job}").getOrCreate()
    result = jobs[args.job](spark, args.folder)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.rows, truncate=False)


if __name__ == "__main__":
    main()
