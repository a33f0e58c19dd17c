"""Catalog tables: replacing a layer table and storing a query result."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession

from comanda.session import fresh_path

_IDENT = re.compile(r"^[A-Za-z_][A-Za-z0-9_]*$")


def _ident(name: str) -> str:
    if not _IDENT.match(name):
        raise ValueError(f"not a plain identifier: {name!r}")
    return f"`{name}`"


def name_tables(spark: SparkSession, namespace: str, folders: dict[str, str]) -> None:
    """Let every session query stored Parquet folders as ``namespace.name``.

    The names are catalog views over the folders, replaced one by one, in the
    order given.  A query that has begun keeps reading the folder it started with.
    """
    ns = _ident(namespace)
    spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {ns}")
    for name, folder in folders.items():
        path = folder.replace("`", "``")
        spark.sql(f"CREATE OR REPLACE VIEW {ns}.{_ident(name)} AS SELECT * FROM parquet.`{path}`")


def table_overwrite(df: DataFrame, name: str) -> DataFrame:
    """Replace the schema and rows of ``namespace.name`` with ``df``, and return the stored rows.

    The rows are written to a new folder, which then takes over the name, so a
    failed write leaves the earlier table as it was.
    """
    namespace, table = name.split(".")
    folder = fresh_path(df.sparkSession, f"tables/{namespace}/{table}")
    df.write.parquet(folder)
    name_tables(df.sparkSession, namespace, {table: folder})
    return df.sparkSession.table(name)


def create_table_as(
    spark: SparkSession,
    namespace: str,
    name: str,
    query: DataFrame | str,
    *,
    location: str | None = None,
    namespace_location: str | None = None,
) -> DataFrame:
    """Store a query's result as ``namespace.name``.

    Creates the namespace if absent (at ``namespace_location`` when given),
    drops an earlier table of that name and stores the result as a Parquet
    table (under ``location`` when given).  Returns the stored table read back.
    """
    ns, tbl = _ident(namespace), _ident(name)
    if isinstance(query, str):
        query = spark.sql(query)
    where_ns = f" LOCATION '{namespace_location}'" if namespace_location else ""
    spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {ns}{where_ns}")
    spark.sql(f"DROP TABLE IF EXISTS {ns}.{tbl}")
    view = f"_ctas_{namespace}_{name}"
    query.createOrReplaceTempView(view)
    try:
        where = f" LOCATION '{location}'" if location else ""
        spark.sql(f"CREATE TABLE {ns}.{tbl} USING parquet{where} AS SELECT * FROM `{view}`")
    finally:
        spark.catalog.dropTempView(view)
    return spark.table(f"{ns}.{tbl}")
