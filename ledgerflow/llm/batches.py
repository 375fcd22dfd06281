"""Apply a function on Arrow arrays to a DataFrame, a bounded slice of texts at a time."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from ledgerflow.llm.words import slices


BATCH_BYTES = 2 << 20


def bound_batches(df: DataFrame) -> None:
    """Let Spark cut Arrow batches by size too, so that long texts don't add up in a worker."""
    df.sparkSession.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))


def fields_of(ddl: str) -> StructType:
    return StructType.fromDDL(ddl)


def with_columns(
    df: DataFrame,
    inputs: list[str],
    ddl: str,
    compute: Callable[..., list],
    keep: Iterable[str] | None = None,
) -> DataFrame:
    """``df`` with the columns of ``ddl``, computed from ``inputs``.

    ``compute`` gets one Arrow array per input (the first is the text that
    bounds a slice) and returns one array or list per new column.  ``keep``
    names the columns to carry along, all by default; a carried column that
    has the name of a new one is replaced by it.
    """
    bound_batches(df)
    new = fields_of(ddl)
    taken = {name.lower() for name in new.names}
    kept = [c for c in (df.columns if keep is None else keep) if c.lower() not in taken]
    schema = StructType([df.schema[c] for c in kept] + list(new))
    source = df.select(*[df[c].alias(f"_k{i}") for i, c in enumerate(kept)], *[df[c].alias(f"_i{i}") for i, c in enumerate(inputs)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        types = None
        for batch in batches:
            for first, part in slices(batch.column(len(kept))):
                rows = batch.slice(first, len(part))
                made = compute(*rows.columns[len(kept) :])
                types = types or to_arrow(new)
                arrays = [x if isinstance(x, (pa.Array, pa.ChunkedArray)) else pa.array(x, t) for x, t in zip(made, types)]
                yield pa.RecordBatch.from_arrays([*rows.columns[: len(kept)], *arrays], names=schema.names)

    return source.mapInArrow(run, schema)


def rows_from(df: DataFrame, inputs: list[str], ddl: str, compute: Callable[..., dict | None]) -> DataFrame:
    """Rows that ``compute`` makes of each slice of ``inputs``: a dict of arrays with the columns of ``ddl``, any number of rows."""
    bound_batches(df)
    schema = fields_of(ddl)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        types = to_arrow(schema)
        for batch in batches:
            for first, part in slices(batch.column(0)):
                made = compute(*batch.slice(first, len(part)).columns)
                arrays = [made[n] if isinstance(made[n], pa.Array) else pa.array(made[n], t) for n, t in zip(schema.names, types)]
                yield pa.RecordBatch.from_arrays(arrays, names=schema.names)

    return df.select(*[df[c].alias(f"_i{i}") for i, c in enumerate(inputs)]).mapInArrow(run, schema)


def to_arrow(schema: StructType) -> list[pa.DataType]:
    from pyspark.sql.pandas.types import to_arrow_type

    return [to_arrow_type(f.dataType) for f in schema]
