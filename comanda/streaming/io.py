"""Streaming sources and the upsert sink the streaming jobs write through."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from comanda.sources.parts import read_parts, replace_parts

BUCKET = "_bucket"


def stream_source(spark: SparkSession, path: str, schema: T.StructType, max_files: int | None = None) -> DataFrame:
    """Read a landing folder of Parquet files (or one Parquet file) as a stream.

    A streaming file source watches a folder; a single file is watched
    through a one-file glob.  ``max_files`` caps the files per micro-batch.
    """
    if path.endswith(".parquet"):
        path = f"{path[:-1]}[{path[-1]}]"
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", str(max_files))
    return reader.parquet(path)


def _null_safe_keys(keys: Sequence[str], prefix: str):
    cond = None
    for k in keys:
        term = F.col(k).eqNullSafe(F.col(f"{prefix}{k}"))
        cond = term if cond is None else cond & term
    return cond


def upsert_by_key(batch: DataFrame, table_dir: str, keys: Sequence[str], buckets: int = 16) -> None:
    """Replace the rows of ``table_dir`` that share ``keys`` with ``batch`` rows; add new keys.

    The table is stored by a hash bucket of the key; only the buckets the batch
    touches are read, merged and replaced, and they become current together.
    Rows carry complete values (not deltas), so applying a batch again after
    a failure gives the same table.  NULL keys are keys like any other.
    """
    spark = batch.sparkSession
    bucket = F.pmod(F.xxhash64(*[F.col(k) for k in keys]), F.lit(buckets)).cast("int")
    incoming = batch.withColumn(BUCKET, bucket).checkpoint(eager=True)
    touched = {str(r[0]) for r in incoming.select(BUCKET).distinct().collect()}
    merged, old = incoming, read_parts(spark, table_dir, touched.__contains__)
    if old is not None:
        new_keys = incoming.select(*[F.col(k).alias(f"_new_{k}") for k in keys])
        kept = old.join(new_keys, _null_safe_keys(keys, "_new_"), "left_anti")
        merged = kept.unionByName(incoming.select(*old.columns))
    replace_parts(merged, table_dir, BUCKET)


def read_upserted(spark: SparkSession, table_dir: str, columns: Sequence[str]) -> DataFrame:
    """The current rows of a table written by ``upsert_by_key``."""
    return read_parts(spark, table_dir).select(*columns)
