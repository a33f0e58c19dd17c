"""Reading and writing the business's files, tables and databases."""

from comanda.sources.files import csv_scan, csv_sink, json_array_scan, json_array_sink
from comanda.sources.jdbc import jdbc_scan, jdbc_sink
from comanda.sources.raw import (
    SchemaMismatch,
    check_schema,
    read_feed,
    read_orders,
    read_restaurants,
    read_source,
    read_users,
)
from comanda.sources.tables import create_table_as, name_tables, table_overwrite

__all__ = [
    "SchemaMismatch",
    "check_schema",
    "create_table_as",
    "csv_scan",
    "csv_sink",
    "jdbc_scan",
    "jdbc_sink",
    "json_array_scan",
    "json_array_sink",
    "read_feed",
    "read_orders",
    "read_restaurants",
    "read_source",
    "read_users",
    "name_tables",
    "table_overwrite",
]
