"""A fixed-size set filter over 64-bit hashes.

It tells which hashes of a first pass are worth sending in a second one.  The
filter may let a hash through that was never added, and never holds one back,
so its size affects speed only.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def hash_filter(hashes: DataFrame, bits: int = 26) -> Broadcast:
    """Broadcast filter of ``hashes`` (one long column ``hash``): 2**bits bits, 8 MB by default, whatever the input."""
    slot = F.shiftrightunsigned("hash", 64 - bits)
    words = hashes.select(F.shiftright(slot, 6).alias("word"), F.expr(f"shiftleft(1L, cast(shiftrightunsigned(hash, {64 - bits}) & 63 as int))").alias("bit"))
    table = np.zeros(1 << (bits - 6), np.int64)
    found = words.groupBy("word").agg(F.bit_or("bit").alias("bit")).toArrow()
    table[found["word"].to_numpy()] = found["bit"].to_numpy()
    return hashes.sparkSession.sparkContext.broadcast(table.view(np.uint64))


def passes(table: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    slot = hashes >> np.uint64(64 - (len(table).bit_length() - 1 + 6))
    return (table[slot >> np.uint64(6)] >> (slot & np.uint64(63))) & np.uint64(1) == 1


def holding(df: DataFrame, column: str, table: Broadcast, held: bool) -> DataFrame:
    """Rows of ``df`` whose hash in ``column`` (long, not null) passes the filter, or with ``held`` False those that don't."""
    at = df.columns.index(column)

    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(passes(table.value, batch.column(at).to_numpy().view(np.uint64)) == held))

    return df.mapInArrow(pick, df.schema)
