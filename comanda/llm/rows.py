"""Columns of one's own beside whatever columns a table has."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from comanda.session import stored


def free_name(df: DataFrame, name: str) -> str:
    """``name``, made longer until no column of ``df`` is called so."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def numbered_rows(df: DataFrame) -> tuple[DataFrame, str]:
    """``df`` with a number for each row, and the name of that column.

    The rows are stored with their numbers, which would change if Spark worked
    them out again from rows that arrive in another order.
    """
    number = free_name(df, "row_number")
    return stored(df.withColumn(number, F.monotonically_increasing_id()), "rows"), number
