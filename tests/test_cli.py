"""The command-line runner lists the jobs and writes a job's result."""

from ledgerflow.__main__ import main


def test_writes_a_result(spark, sf001, workdir):
    main(["daily_volume", sf001, "--out", workdir + "/daily"])
    written = spark.read.parquet(workdir + "/daily")
    assert written.columns == ["full_date", "transaction_count", "total_amount", "avg_amount"]
    assert written.count() > 0
