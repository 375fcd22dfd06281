"""A file layout that serves filters on several columns at once.

Sorting by one column scatters the values of all others.  Here every row gets
the quantile level of each filter column, and the levels' bits are interleaved
into one sort key, so that neighbouring rows are close in all columns and the
min/max statistics of row groups rule most of them out, whichever is filtered.
"""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BITS = 4


def interleaved_key(df: DataFrame, columns: list[str], bits: int = BITS) -> Column:
    """One number per row from the quantile levels of numeric ``columns``, highest bits first; null counts as lowest."""
    levels = 1 << bits
    numbers = df.select(*[F.col(c).cast("double").alias(c) for c in columns])
    # A fixed number of bounds per column, from mergeable quantile summaries.
    bounds = numbers.approxQuantile(columns, [i / levels for i in range(1, levels)], 1 / (4 * levels))
    key = F.lit(0).cast("long")
    for i, (name, cuts) in enumerate(zip(columns, bounds)):
        above = [F.coalesce(F.col(name).cast("double") >= cut, F.lit(False)).cast("long") for cut in cuts]
        level = reduce(add, above, F.lit(0).cast("long"))
        for bit in range(bits):
            key = key + F.shiftleft(F.shiftright(level, bit).bitwiseAND(F.lit(1)), bit * len(columns) + i)
    return key


def write_for_filters(df: DataFrame, target: str, columns: list[str], group_bytes: int = 128 << 20) -> DataFrame:
    """Write ``df`` so that filters on any of ``columns`` skip row groups of about ``group_bytes``; returns it read back.

    Rows with one key, such as those of a busy account, are still spread over
    tasks by the columns themselves.
    """
    keyed = df.withColumn("_layout_key", interleaved_key(df, columns))
    ordered = keyed.repartitionByRange("_layout_key", *columns).sortWithinPartitions("_layout_key", *columns)
    ordered.drop("_layout_key").write.option("parquet.block.size", group_bytes).parquet(target)
    return df.sparkSession.read.schema(df.schema).parquet(target)
