"""Headed CSV and JSON-array files: the formats the business's extracts land in."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from comanda.functions.time import TS_FORMAT

# Text that the source files use for a missing number or time, as spreadsheet
# tools and pandas write it.
MISSING_TOKENS = ("", "NA", "N/A", "n/a", "NULL", "null", "None", "<NA>")

# Spark's reader cannot tell a quoted empty field from an unquoted one once
# both are unquoted; quoted empties are read as this marker and turned back
# into empty strings, so NULL (an empty field) and '' (``""``) survive a
# round trip.
_EMPTY_MARKER = "\u0000comanda-empty\u0000"


def _strict_cast(raw: Column, name: str, dtype: T.DataType) -> Column:
    """Cast text to ``dtype``; text that is present but does not convert fails."""
    if isinstance(dtype, T.StringType):
        return F.when(raw == F.lit(_EMPTY_MARKER), F.lit("")).otherwise(raw)
    text = F.when(~raw.isin(*MISSING_TOKENS) & (raw != F.lit(_EMPTY_MARKER)), raw)
    if isinstance(dtype, T.TimestampNTZType):
        cast = F.to_timestamp_ntz(text, F.lit(TS_FORMAT))
    else:
        cast = text.try_cast(dtype)
    message = F.concat(F.lit(f"bad value for {name}: "), raw)
    return F.when(text.isNotNull() & cast.isNull(), F.raise_error(message)).otherwise(cast)


def csv_scan(
    spark: SparkSession,
    path: str,
    schema: T.StructType,
    *,
    multi_line: bool = False,
) -> DataFrame:
    """Read headed UTF-8 CSV with a declared schema.

    The header must name the declared columns in order (a swapped header is an
    error, not silently re-bound by position).  Fields are read as text and
    cast strictly: missing-value tokens become NULL, anything else that does
    not convert fails the read, so a junk amount is never silently dropped.
    ``multi_line`` allows quoted line breaks but stops files from being split.
    """
    as_text = T.StructType([T.StructField(f.name, T.StringType()) for f in schema.fields])
    df = (
        spark.read.option("header", True)
        .option("enforceSchema", False)
        .option("escape", '"')
        .option("multiLine", multi_line)
        .option("mode", "FAILFAST")
        .option("encoding", "UTF-8")
        .option("emptyValue", _EMPTY_MARKER)
        .schema(as_text)
        .csv(path)
    )
    return df.select(
        *[_strict_cast(F.col(f.name), f.name, f.dataType).alias(f.name) for f in schema.fields]
    )


def csv_sink(df: DataFrame, path: str, *, replace: bool = False) -> None:
    """Write a folder of headed CSV part files.

    Text keeps leading and trailing spaces, tabs and accents; NULL is an empty
    field, an empty string is ``""``; times are ``yyyy-MM-dd HH:mm:ss`` so
    ``csv_scan`` reads them back.  ``replace`` overwrites an existing folder.
    """
    (
        df.write.mode("overwrite" if replace else "errorifexists")
        .option("header", True)
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("timestampNTZFormat", TS_FORMAT)
        .option("timestampFormat", TS_FORMAT)
        .option("encoding", "UTF-8")
        .csv(path)
    )


def json_array_scan(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read files that each hold one JSON array of flat objects, one row per element.

    Each file is parsed whole by one task, so large inputs should come as many
    files.  Nested folders are read too.
    """
    return (
        spark.read.option("multiLine", True)
        .option("mode", "FAILFAST")
        .option("recursiveFileLookup", True)
        .option("encoding", "UTF-8")
        .schema(schema)
        .json(path)
    )


def _bracket_lines(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Turn a partition's JSON object lines into one JSON array, streaming.

    Only one batch is held at a time; the first line gets ``[`` and every
    other line a leading comma, and ``]`` closes the array.  An empty
    partition still yields ``[]`` so every file is a valid array.
    """
    first = True
    for batch in batches:
        if batch.empty:
            continue
        lines = batch["value"].astype(object)
        prefix = pd.Series([","] * len(lines), index=lines.index, dtype=object)
        if first:
            prefix.iloc[0] = "["
            first = False
        yield pd.DataFrame({"value": prefix + lines})
    yield pd.DataFrame({"value": ["[]" if first else "]"]})


def json_array_sink(
    df: DataFrame,
    path: str,
    n_files: int,
    *,
    key: str | Sequence[str] | None = None,
    replace: bool = False,
) -> None:
    """Write ``n_files`` files, each one JSON array of the rows' objects.

    Rows are spread over the files by a hash of ``key`` (round-robin when no
    key is given); each file is streamed out by one task without holding its
    rows in memory.  Non-ASCII letters are written as UTF-8, and NULL values
    stay as explicit ``null`` members.
    """
    if n_files < 1:
        raise ValueError("n_files must be at least 1")
    keys = [key] if isinstance(key, str) else list(key or [])
    spread = df.repartition(n_files, *keys) if keys else df.repartition(n_files)
    lines = spread.select(
        F.to_json(F.struct(*df.columns), {"ignoreNullFields": "false"}).alias("value")
    )
    arrays = lines.mapInPandas(_bracket_lines, "value string")
    arrays.write.mode("overwrite" if replace else "errorifexists").option(
        "encoding", "UTF-8"
    ).text(path)
