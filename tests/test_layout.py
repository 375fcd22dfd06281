"""Row groups that filters skip, by the statistics in the written files."""

import glob

import pyarrow.parquet as pq

from ledgerflow.operators.layout import write_for_filters

COLUMNS = ["transaction_date_id", "account_id", "transaction_type_id", "amount"]


def share_read(folder: str, column: str, low, high) -> float:
    """Share of rows in row groups whose statistics allow a value from ``low`` to ``high``."""
    total = read = 0
    for name in glob.glob(folder + "/*.parquet"):
        meta = pq.ParquetFile(name).metadata
        at = meta.schema.names.index(column)
        for i in range(meta.num_row_groups):
            group = meta.row_group(i)
            stats = group.column(at).statistics
            total += group.num_rows
            read += group.num_rows if stats.has_min_max and stats.min <= high and stats.max >= low else 0
    return read / total


def test_filters_on_each_column_skip_row_groups(spark, sf001, workdir):
    facts = spark.read.parquet(sf001 + "/wh_transactions.parquet")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    spark.conf.set("spark.sql.shuffle.partitions", "64")
    try:
        laid = write_for_filters(facts, workdir + "/facts", COLUMNS)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert laid.exceptAll(facts).count() == 0 and laid.count() == facts.count()
    days = share_read(workdir + "/facts", "transaction_date_id", 1500, 1510)
    accounts = share_read(workdir + "/facts", "account_id", 1, 1)
    types = share_read(workdir + "/facts", "transaction_type_id", 6, 6)
    amounts = share_read(workdir + "/facts", "amount", 20_000, 10**9)
    assert max(days, accounts, types, amounts) < 0.7, (days, accounts, types, amounts)


def test_empty_and_null_columns_are_written(spark, workdir):
    rows = spark.createDataFrame([(1, None), (2, None)], "a long, b double")
    assert write_for_filters(rows, workdir + "/nulls", ["a", "b"]).count() == 2
    assert write_for_filters(rows.limit(0), workdir + "/empty", ["a", "b"]).count() == 0
