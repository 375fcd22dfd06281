"""Transaction documents exported from the document store.

Documents are read with a fixed schema: every scalar stays text exactly as
stored (cleaning happens later, per row, on Spark), ``branch`` is a nested
struct, and absent keys read as null.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerflow.schemas import DOCUMENT_SCHEMA


def scan_documents(spark: SparkSession, path: str | None, fmt: str = "parquet", **options) -> DataFrame:
    """The whole collection, no filter, no projection.

    ``fmt`` is any Spark source: ``parquet`` or ``json`` for an export, or a
    document-store connector's format name with its ``options`` (and no
    ``path``) where that connector is installed.
    """
    reader = spark.read.schema(DOCUMENT_SCHEMA).format(fmt).options(**options)
    return reader.load(path) if path else reader.load()


def replace_documents(df: DataFrame, target: str, fmt: str = "parquet") -> DataFrame:
    """Empty the collection at ``target`` and write ``df`` as nested documents; returns it read back."""
    docs = df.select(*DOCUMENT_SCHEMA.names)
    docs.write.mode("overwrite").format(fmt).save(target)
    return df.sparkSession.read.schema(DOCUMENT_SCHEMA).format(fmt).load(target)
