"""Tables that are replaced part by part without ever losing rows.

A table's parts (dates, key ranges, hash buckets) are written to fresh folders,
and one appended log entry then makes them current.  Whatever stops a job before
that entry leaves the earlier rows in place, and nothing is overwritten.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_LOG = "turn long, part string, path string, schema string"
_PART = "_part"


def current_parts(spark: SparkSession, table_dir: str) -> dict[str, tuple[str | None, str, int]]:
    """Folder (None if emptied), schema and turn of each part; nothing for a table not written yet.

    Only a missing log means a new table: any other failure to read is raised.
    """
    try:
        log = spark.read.schema(_LOG).parquet(f"{table_dir}/log")
    except AnalysisException as exc:
        if exc.getCondition() != "PATH_NOT_FOUND":
            raise
        return {}
    last = log.groupBy("part").agg(F.max(F.struct("turn", "path", "schema")).alias("e")).select("part", "e.*")
    return {r["part"]: (r["path"], r["schema"], r["turn"]) for r in last.collect()}


def read_parts(spark: SparkSession, table_dir: str, wanted: Callable[[str], bool] = lambda part: True) -> DataFrame | None:
    """The table's current rows, of the wanted parts only; None for a table not written yet."""
    parts = current_parts(spark, table_dir)
    if not parts:
        return None
    schema = T.StructType.fromJson(json.loads(max(parts.values(), key=lambda p: p[2])[1]))
    paths = [path for part, (path, _, _) in parts.items() if path and wanted(part)]
    if not paths:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("recursiveFileLookup", True).parquet(*paths)


def replace_parts(df: DataFrame, table_dir: str, part: str, emptied: Callable[[str], bool] = lambda part: False) -> None:
    """Replace the parts (values of column ``part``) that ``df`` has rows for.

    Current parts that ``emptied`` accepts and ``df`` has no rows for lose
    theirs.  A large part is written by several tasks.
    """
    spark = df.sparkSession
    folder = f"{table_dir}/data/{uuid.uuid4().hex}"
    named = df.withColumn(_PART, F.coalesce(F.col(part).cast("string"), F.lit("null")))
    named.hint("rebalance", _PART).write.partitionBy(_PART).parquet(folder)
    before = current_parts(spark, table_dir)
    turn = max([0, *(t for _, _, t in before.values())]) + 1
    schema = df.schema.json()
    # One row a file: its folder is named after the part, so the rows aren't read again to find it.
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(folder)
    written = [r[0] for r in files.select(F.regexp_extract("path", f"/{_PART}=([^/]*)/[^/]*$", 1)).distinct().collect()]
    entries = [(turn, value, f"{folder}/{_PART}={value}", schema) for value in written]
    entries += [(turn, value, None, schema) for value in before if value not in set(written) and emptied(value)]
    if not before and not entries:
        entries = [(turn, "null", None, schema)]
    if entries:
        spark.createDataFrame(entries, _LOG).coalesce(1).write.mode("append").parquet(f"{table_dir}/log")
