"""Reading the landed sources with their declared schemas."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from comanda.sources.files import csv_scan, json_array_scan
from comanda.sources.schemas import SOURCES


class SchemaMismatch(ValueError):
    """A source file does not carry the declared columns and types."""


def check_schema(df: DataFrame, schema: T.StructType, what: str) -> DataFrame:
    """Select the declared columns in declared order, failing on any mismatch.

    Binding by name (not position) and failing loudly keeps a reordered or
    retyped extract from silently shifting values between columns.
    """
    actual = {f.name: f.dataType for f in df.schema.fields}
    problems = []
    for field in schema.fields:
        if field.name not in actual:
            problems.append(f"missing column {field.name}")
        elif actual[field.name] != field.dataType:
            problems.append(
                f"{field.name} is {actual[field.name].simpleString()}, "
                f"expected {field.dataType.simpleString()}"
            )
    if problems:
        raise SchemaMismatch(f"{what}: " + "; ".join(problems))
    return df.select(*[field.name for field in schema.fields])


def source_path(source_dir: str, name: str, ext: str = "parquet") -> str:
    return f"{source_dir.rstrip('/')}/{name}.{ext}"


def _open(spark: SparkSession, source_dir: str, name: str, ext: str) -> DataFrame:
    path, schema = source_path(source_dir, name, ext), SOURCES[name]
    if ext == "csv":
        return csv_scan(spark, path, schema)
    if ext == "json":
        return json_array_scan(spark, path, schema)
    return check_schema(spark.read.parquet(path), schema, name)


def read_source(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read one landed source (``pedidos``, ``usuarios``, ``restaurantes``, ``status_pedidos``).

    It may lie under ``source_dir`` as Parquet (``pedidos.parquet``), headed
    CSV (``pedidos.csv``) or a JSON array (``pedidos.json``), each a file or a
    folder of files; the first of these that exists is read.
    """
    for ext in ("parquet", "csv", "json"):
        try:
            return _open(spark, source_dir, name, ext)
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
    raise FileNotFoundError(f"no {name}.parquet, {name}.csv or {name}.json in {source_dir}")


def read_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_source(spark, source_dir, "pedidos")


def read_users(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_source(spark, source_dir, "usuarios")


def read_restaurants(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_source(spark, source_dir, "restaurantes")


def read_feed(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_source(spark, source_dir, "status_pedidos")
