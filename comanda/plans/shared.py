"""A star whose keys always hold, for analysts to query by name.

The extract repeats order numbers and refers to users and restaurants that don't
exist, so a star of all its rows fails its key checks.  Here the orders that
would break a key are set aside first, each with the reason, and the rest is
checked and published.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from comanda.functions.time import parse_timestamp
from comanda.functions.validity import is_valid_amount
from comanda.operators.cleaning import clean_users, unique_rows
from comanda.operators.model import Star, dim_date, dim_restaurants, dim_users, fact_orders
from comanda.plans.warehouse import NAMESPACE, ORDER_COLUMNS, WarehouseKeyViolation, classify_orders, publish_star, write_star
from comanda.session import dealt, fresh_path, stored
from comanda.sources.raw import read_orders, read_restaurants, read_users
from comanda.sources.tables import name_tables

QUARANTINE = "quarentena_pedidos"


def sort_out_orders(orders: DataFrame, users: DataFrame, restaurants: DataFrame) -> DataFrame:
    """Valid order rows, identical ones once, with ``motivo``: why the order is set aside, or null.

    ``pedido_nulo``, ``versoes_conflitantes`` and ``data_invalida`` as in
    ``classify_orders``; ``usuario_desconhecido`` and ``restaurante_desconhecido``
    for ids without a row in the lists.  A null user or restaurant is no reason.
    """
    valid = orders.where(is_valid_amount("valor_total")).select(*ORDER_COLUMNS)
    rows = classify_orders(unique_rows(dealt(valid, orders.count(), "id_pedido", "id_usuario")))
    known_users = users.select(F.col("id_usuario").alias("_usuario")).distinct()
    known_restaurants = restaurants.select(F.col("id_restaurante").alias("_restaurante")).distinct()
    joined = rows.join(known_users, F.col("id_usuario") == F.col("_usuario"), "left").join(
        known_restaurants, F.col("id_restaurante") == F.col("_restaurante"), "left"
    )
    reason = (
        F.when(F.col("motivo").isNotNull(), F.col("motivo"))
        .when(F.col("id_usuario").isNotNull() & F.col("_usuario").isNull(), F.lit("usuario_desconhecido"))
        .when(F.col("id_restaurante").isNotNull() & F.col("_restaurante").isNull(), F.lit("restaurante_desconhecido"))
    )
    return joined.select(*ORDER_COLUMNS, reason.alias("motivo"))


def publish_sorted_star(spark: SparkSession, source_dir: str, warehouse_dir: str, namespace: str = NAMESPACE) -> str:
    """Publish the orders that keep every key, and the others as ``quarentena_pedidos``; return the version's folder.

    Every valid order number is in one of the two.  Should the users or
    restaurants themselves repeat an id, an error is raised and the published
    star stays as it is.
    """
    users, restaurants = read_users(spark, source_dir), read_restaurants(spark, source_dir)
    rows = stored(sort_out_orders(read_orders(spark, source_dir), users, restaurants), "dw/sorted")
    clean = rows.where(F.col("motivo").isNull()).withColumn("data_pedido", parse_timestamp("data_pedido"))
    star = Star(dim_restaurants(restaurants), dim_users(clean_users(users)), dim_date(clean), fact_orders(clean))
    version_dir, violations = write_star(spark, star, warehouse_dir)
    if not violations.isEmpty():
        raise WarehouseKeyViolation(f"star at {version_dir} has key violations; the previous star stays published", violations)
    rows.where(F.col("motivo").isNotNull()).write.parquet(f"{version_dir}/{QUARANTINE}")
    name_tables(spark, namespace, {QUARANTINE: f"{version_dir}/{QUARANTINE}"})
    publish_star(spark, warehouse_dir, version_dir, namespace)
    return version_dir


def published_orders(spark: SparkSession, namespace: str = NAMESPACE) -> DataFrame:
    """The published star as one row per order, read by the tables' names."""
    fact, users, restaurants, dates = (
        spark.table(f"{namespace}.{name}") for name in ("fato_pedidos", "dim_usuarios", "dim_restaurantes", "dim_tempo")
    )
    return (
        fact.join(dates.select("tempo_id", "dia_semana"), "tempo_id", "left")
        .join(users, "usuario_id", "left")
        .join(restaurants, "restaurante_id", "left")
        .select(
            "pedido_id", "tempo_id", "dia_semana", "usuario_id", "usuario_nome", "usuario_estado",
            "restaurante_id", "restaurante_nome", "tipo_culinaria", "valor_total", "status",
        )
    )


def shared_warehouse_tables(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish the star in one session and read it by name in another."""
    publish_sorted_star(spark.newSession(), source_dir, fresh_path(spark, "dw"))
    return published_orders(spark)


SHARED_WAREHOUSE_TABLES_SQL = """
WITH v AS (SELECT DISTINCT * FROM pedidos WHERE valor_total IS NOT NULL AND NOT isnan(valor_total) AND valor_total > 0),
n AS (SELECT id_pedido FROM v GROUP BY id_pedido HAVING COUNT(*) = 1),
o AS (SELECT v.*, CAST(try_strptime(data_pedido, '%Y-%m-%d %H:%M:%S') AS DATE) AS tempo_id FROM v JOIN n USING (id_pedido))
SELECT id_pedido, tempo_id, rpad(dayname(tempo_id), 9, ' '), o.id_usuario, u.nome, u.estado, o.id_restaurante, r.nome,
       r.tipo_culinaria, CAST(valor_total AS DECIMAL(18,2)), status
FROM o LEFT JOIN usuarios u USING (id_usuario) LEFT JOIN restaurantes r USING (id_restaurante)
WHERE tempo_id IS NOT NULL AND (o.id_usuario IS NULL OR u.id_usuario IS NOT NULL)
  AND (o.id_restaurante IS NULL OR r.id_restaurante IS NOT NULL)
"""
