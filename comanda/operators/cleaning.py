"""Cleaning the order extract into the raw layer."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from comanda.functions.money import to_cents
from comanda.functions.time import TS_FORMAT, parse_timestamp
from comanda.functions.validity import is_valid_amount

ORDER_COLUMNS = ("id_pedido", "id_usuario", "id_restaurante", "data_pedido", "valor_total", "status")


def drop_missing(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Remove rows where any of ``cols`` is NULL or NaN; other columns may stay NULL."""
    return df.dropna(subset=list(cols))


def keep_positive(df: DataFrame, col: str = "valor_total") -> DataFrame:
    """Keep rows whose ``col`` is strictly above zero (NaN is not)."""
    return df.where(is_valid_amount(col))


def parse_timestamps(
    df: DataFrame,
    cols: Sequence[str],
    fmt: str = TS_FORMAT,
    *,
    required: bool = True,
) -> DataFrame:
    """Parse text times in ``cols`` strictly; a value that does not match fails the job.

    With ``required`` a NULL time fails too (order times); without it NULL
    stays NULL (sign-up times).
    """
    return df.withColumns(
        {c: parse_timestamp(c, fmt, required=required, what=c) for c in cols}
    )


def clean_orders(orders: DataFrame, fmt: str = TS_FORMAT) -> DataFrame:
    """The raw-layer orders: valid amounts only, order time parsed.

    Rows with a missing, NaN, zero or negative amount are dropped before any
    time is read, and the parse itself is guarded by the same predicate, so a
    malformed time on a dropped row can never raise.  Repeated rows stay.
    """
    valid = is_valid_amount("valor_total")
    return orders.where(valid).withColumn(
        "data_pedido",
        parse_timestamp("data_pedido", fmt, guard=valid, required=True, what="data_pedido"),
    )


def clean_users(users: DataFrame, fmt: str = TS_FORMAT) -> DataFrame:
    """The raw-layer users: every row, sign-up time parsed (NULL stays NULL)."""
    return parse_timestamps(users, ["data_cadastro"], fmt, required=False)


def cleaning_audit(orders: DataFrame) -> DataFrame:
    """One row: ``rows_in``, ``rows_kept`` and ``rows_removed`` by the amount rule.

    A single aggregate pass with partial counts per task; times are not read.
    """
    counts = orders.agg(
        F.count(F.lit(1)).alias("rows_in"),
        F.count_if(is_valid_amount("valor_total")).alias("rows_kept"),
    )
    return counts.select(
        F.col("rows_in").cast("bigint").alias("rows_in"),
        F.col("rows_kept").cast("bigint").alias("rows_kept"),
        (F.col("rows_in") - F.col("rows_kept")).cast("bigint").alias("rows_removed"),
    )


def unique_rows(df: DataFrame) -> DataFrame:
    """Identical rows once (NULLs compare equal, NaN equals NaN).

    A hash aggregate over every column: duplicates within a task collapse
    before the shuffle, and the shuffle is keyed on the whole row, so no
    single key can concentrate the work.
    """
    return df.dropDuplicates()


def prepared_orders(
    orders: DataFrame,
    *,
    with_time: bool = False,
    distinct: bool = True,
    fmt: str = TS_FORMAT,
) -> DataFrame:
    """Valid order rows ready for reporting.

    * invalid amounts dropped (the filter reaches the Parquet scan);
    * identical rows once when ``distinct``; different rows that share an
      order number all stay;
    * ``valor_total`` as exact ``DECIMAL(18,2)``;
    * ``data_pedido`` parsed strictly to ``TIMESTAMP_NTZ`` when ``with_time``
      (reports that never look at the time do not parse it).
    """
    valid = orders.where(is_valid_amount("valor_total"))
    if distinct:
        valid = unique_rows(valid)
    cols = {"valor_total": to_cents("valor_total")}
    if with_time:
        cols["data_pedido"] = parse_timestamp(
            "data_pedido", fmt, guard=is_valid_amount("valor_total"), what="data_pedido"
        )
    out = valid.withColumns(cols)
    return out if with_time else out.drop("data_pedido")
