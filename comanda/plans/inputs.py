"""Warehouse-shaped inputs built straight from a folder of landed sources.

Reports read the sources under ``source_dir`` and shape them like the star
(``fato_pedidos``, ``dim_usuarios``, ``dim_restaurantes``), so the same
report code runs over a freshly landed extract or over a published star.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from comanda.functions.time import TS_FORMAT, date_key, parse_timestamp
from comanda.functions.validity import is_valid_amount
from comanda.operators.cleaning import prepared_orders
from comanda.operators.model import dim_restaurants
from comanda.operators.relational import as_date
from comanda.sources.raw import read_orders, read_restaurants, read_users


def order_fact(
    spark: SparkSession,
    source_dir: str,
    *,
    with_time: bool = False,
    distinct: bool = True,
) -> DataFrame:
    """Valid orders in fact shape.

    Columns: ``pedido_id, usuario_id, restaurante_id, valor_total`` (exact
    decimal), ``status`` and, with ``with_time``, ``data_pedido`` (parsed
    timestamp) and ``tempo_id`` (its date).  Identical extract rows count once
    when ``distinct``.
    """
    orders = read_orders(spark, source_dir)
    # The gate stands at the scan, the one step that runs whatever rows are left later.
    checked = orders.where(_order_times(orders)["readable"]) if with_time else orders
    prepared = prepared_orders(checked, with_time=with_time, distinct=distinct)
    cols = [
        F.col("id_pedido").alias("pedido_id"),
        F.col("id_usuario").alias("usuario_id"),
        F.col("id_restaurante").alias("restaurante_id"),
        F.col("valor_total"),
        F.col("status"),
    ]
    if with_time:
        cols += [F.col("data_pedido"), date_key("data_pedido").alias("tempo_id")]
    return prepared.select(*cols)


def _order_times(orders: DataFrame) -> Column:
    """What reports must know of all valid orders' times: ``readable`` and the ``latest`` date.

    A scalar subquery over the amount and time columns, which Spark runs once
    however often a report refers to it.  It fails the query when a valid order's
    time is missing or unreadable: reports filter and join early, so such a time
    would otherwise pass unnoticed on a row they skip.
    """
    time = F.try_to_timestamp("data_pedido", F.lit(TS_FORMAT))
    message = F.lit(f"valid orders have a missing time or one not in {TS_FORMAT}")
    found = orders.where(is_valid_amount("valor_total")).agg(
        F.max(time.isNull()).alias("bad"), F.max(F.to_timestamp_ntz(F.when(time.isNotNull(), F.col("data_pedido")), F.lit(TS_FORMAT))).alias("latest")
    )
    checked = F.when(F.col("bad"), F.raise_error(message)).otherwise(F.lit(True)).alias("readable")
    return found.select(F.struct(checked, date_key("latest").alias("latest"))).scalar()


def restaurants_dim(spark: SparkSession, source_dir: str) -> DataFrame:
    return dim_restaurants(read_restaurants(spark, source_dir))


def users_dim(spark: SparkSession, source_dir: str, *, with_signup: bool = False) -> DataFrame:
    """User dimension; with ``with_signup`` also ``data_cadastro`` as a parsed timestamp."""
    users = read_users(spark, source_dir)
    cols = [
        F.col("id_usuario").alias("usuario_id"),
        F.col("nome").alias("usuario_nome"),
        F.col("estado").alias("usuario_estado"),
    ]
    if with_signup:
        cols.append(
            parse_timestamp("data_cadastro", required=False, what="data_cadastro").alias("data_cadastro")
        )
    return users.select(*cols)


def resolve_as_of(spark: SparkSession, source_dir: str, as_of: str | dt.date | Column | None) -> Column:
    """The reference date of a monthly report.

    An explicit date wins.  Without one the report looks at the latest order
    date in the data, which keeps reruns over the same extract reproducible,
    unlike today's date.
    """
    return _order_times(read_orders(spark, source_dir))["latest"] if as_of is None else as_date(as_of)
