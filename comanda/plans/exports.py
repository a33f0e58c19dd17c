"""Writing the extracts back out as files the business exchanges."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from comanda.session import fresh_path
from comanda.sources.files import csv_scan, csv_sink, json_array_scan, json_array_sink
from comanda.sources.raw import read_orders, read_users
from comanda.sources.schemas import ORDERS, USERS


def orders_csv_export(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    """Write every order row to a folder of headed CSV files and return the rows read back.

    A rerun replaces the folder; text keeps its spaces and accents, NULL is an
    empty field and times stay as ``yyyy-MM-dd HH:mm:ss`` text.
    """
    target = target or fresh_path(spark, "export/pedidos_csv")
    orders = read_orders(spark, source_dir)
    csv_sink(orders, target, replace=True)
    return csv_scan(spark, target, ORDERS)


ORDERS_CSV_EXPORT_SQL = "SELECT * FROM pedidos"


# A JSON array is written and read by one task, so files stay small.
USERS_PER_FILE = 200_000


def users_json_array_export(
    spark: SparkSession, source_dir: str, n_files: int | None = None, target: str | None = None
) -> DataFrame:
    """Write the users as ``n_files`` JSON-array files and return the rows read back.

    By default a file holds about ``USERS_PER_FILE`` users.  A rerun replaces the folder.
    """
    target = target or fresh_path(spark, "export/usuarios_json")
    users = read_users(spark, source_dir)
    n_files = n_files or max(1, -(-users.count() // USERS_PER_FILE))
    json_array_sink(users, target, n_files, key="id_usuario", replace=True)
    return json_array_scan(spark, target, USERS)


USERS_JSON_ARRAY_EXPORT_SQL = "SELECT * FROM usuarios"
