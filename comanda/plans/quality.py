"""Data-quality and key-check reports over the landed sources.

These look at every extract row, valid or not, and count what the cleaning
and the star's key checks would act on, so the business can see how dirty a
delivery is before it reaches the reports.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from comanda.functions.text import (
    CANONICAL_FEED_STATUSES,
    CANONICAL_ORDER_STATUSES,
    normalize_state,
    title_case_status,
)
from comanda.functions.time import epoch_micros, from_epoch_micros, is_parsable_timestamp
from comanda.operators.cleaning import cleaning_audit as _cleaning_audit
from comanda.operators.model import check_foreign_key, check_primary_key
from comanda.operators.ordered import prefix_scan
from comanda.plans.inputs import order_fact
from comanda.plans.sql import VALID_ORDERS_SQL
from comanda.sources.raw import read_feed, read_orders, read_restaurants, read_users

_VALID_WHERE = "valor_total IS NOT NULL AND NOT isnan(valor_total) AND valor_total > 0"


def cleaning_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row: order rows read, kept by the amount rule, and removed."""
    return _cleaning_audit(read_orders(spark, source_dir))


CLEANING_AUDIT_SQL = f"""
SELECT COUNT(*) AS rows_in, COUNT(*) FILTER (WHERE {_VALID_WHERE}) AS rows_kept,
       COUNT(*) - COUNT(*) FILTER (WHERE {_VALID_WHERE}) AS rows_removed
FROM pedidos
"""

# Defect names of the order-quality profile, in report order.
ORDER_DEFECTS = (
    "valor_nulo",
    "valor_nan",
    "valor_zero",
    "valor_negativo",
    "data_nula",
    "data_invalida",
    "usuario_nulo",
    "restaurante_nulo",
    "status_nulo",
    "status_fora_padrao",
    "linha_repetida",
)


def order_quality_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows showing each defect the cleaning and key checks care about (all eleven listed).

    One aggregate pass counts the row-level defects; repeated rows are the
    row count minus the distinct-row count (a scalar subquery over the
    de-duplicated extract).
    """
    orders = read_orders(spark, source_dir)
    amount, when, status = F.col("valor_total"), F.col("data_pedido"), F.col("status")
    distinct_rows = orders.dropDuplicates().agg(F.count(F.lit(1))).scalar()
    counts = orders.agg(
        F.count_if(amount.isNull()).alias("valor_nulo"),
        F.count_if(F.isnan(amount)).alias("valor_nan"),
        F.count_if(amount == 0).alias("valor_zero"),
        F.count_if(amount < 0).alias("valor_negativo"),
        F.count_if(when.isNull()).alias("data_nula"),
        F.count_if(when.isNotNull() & ~is_parsable_timestamp(when)).alias("data_invalida"),
        F.count_if(F.col("id_usuario").isNull()).alias("usuario_nulo"),
        F.count_if(F.col("id_restaurante").isNull()).alias("restaurante_nulo"),
        F.count_if(status.isNull()).alias("status_nulo"),
        F.count_if(status.isNotNull() & ~status.isin(*CANONICAL_ORDER_STATUSES)).alias("status_fora_padrao"),
        F.count(F.lit(1)).alias("_rows"),
    )
    counts = counts.withColumn("linha_repetida", F.col("_rows") - distinct_rows).drop("_rows")
    longs = counts.select(*[F.col(d).cast("bigint").alias(d) for d in ORDER_DEFECTS])
    return longs.unpivot([], list(ORDER_DEFECTS), "defeito", "n_linhas")


ORDER_QUALITY_PROFILE_SQL = """
WITH c AS (
  SELECT COUNT(*) FILTER (WHERE valor_total IS NULL) AS valor_nulo,
         COUNT(*) FILTER (WHERE isnan(valor_total)) AS valor_nan,
         COUNT(*) FILTER (WHERE valor_total = 0) AS valor_zero,
         COUNT(*) FILTER (WHERE valor_total < 0) AS valor_negativo,
         COUNT(*) FILTER (WHERE data_pedido IS NULL) AS data_nula,
         COUNT(*) FILTER (WHERE data_pedido IS NOT NULL AND try_strptime(data_pedido, '%Y-%m-%d %H:%M:%S') IS NULL) AS data_invalida,
         COUNT(*) FILTER (WHERE id_usuario IS NULL) AS usuario_nulo,
         COUNT(*) FILTER (WHERE id_restaurante IS NULL) AS restaurante_nulo,
         COUNT(*) FILTER (WHERE status IS NULL) AS status_nulo,
         COUNT(*) FILTER (WHERE status IS NOT NULL AND status NOT IN ('Entregue', 'Cancelado', 'Em Rota')) AS status_fora_padrao,
         COUNT(*) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM pedidos)) AS linha_repetida
  FROM pedidos)
UNPIVOT c ON COLUMNS(*) INTO NAME defeito VALUE n_linhas
"""


def status_value_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every distinct status text of the extract and the feed, with counts and canonical flag."""
    orders = read_orders(spark, source_dir).select(F.lit("pedidos").alias("origem"), "status")
    feed = read_feed(spark, source_dir).select(F.lit("status_pedidos").alias("origem"), "status")
    counts = orders.unionByName(feed).groupBy("origem", "status").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_linhas")
    )
    canonical = F.when(
        F.col("origem") == "pedidos", F.col("status").isin(*CANONICAL_ORDER_STATUSES)
    ).otherwise(F.col("status").isin(*CANONICAL_FEED_STATUSES))
    return counts.select(
        "origem",
        "status",
        "n_linhas",
        F.coalesce(canonical, F.lit(False)).alias("canonico"),
        title_case_status("status").alias("normalizado"),
    )


def duplicate_order_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order numbers on two or more extract rows: identical re-sends or conflicting versions.

    Identical rows are first collapsed with their multiplicity (map-side
    combine handles any number of copies), then grouped per order number,
    where only the few distinct versions and status texts remain.
    """
    orders = read_orders(spark, source_dir).where(F.col("id_pedido").isNotNull())
    versions = orders.groupBy(*orders.columns).agg(F.count(F.lit(1)).alias("copies"))
    per_order = versions.groupBy("id_pedido").agg(
        F.sum("copies").cast("bigint").alias("n_linhas"),
        F.count(F.lit(1)).cast("bigint").alias("n_versoes"),
        F.array_sort(F.collect_set("status")).alias("status_distintos"),
    )
    return per_order.where(F.col("n_linhas") >= 2).select(
        "id_pedido",
        "n_linhas",
        "n_versoes",
        F.when(F.col("n_versoes") == 1, F.lit("identica")).otherwise(F.lit("conflitante")).alias("tipo"),
        "status_distintos",
    )


DUPLICATE_ORDER_REPORT_SQL = """
WITH v AS (SELECT id_pedido, id_usuario, id_restaurante, data_pedido, valor_total, status, COUNT(*) AS c
           FROM pedidos WHERE id_pedido IS NOT NULL GROUP BY ALL)
SELECT id_pedido, SUM(c) AS n_linhas, COUNT(*) AS n_versoes,
       CASE WHEN COUNT(*) = 1 THEN 'identica' ELSE 'conflitante' END AS tipo,
       COALESCE(list_sort(list_distinct(list(status) FILTER (WHERE status IS NOT NULL))), []::VARCHAR[]) AS status_distintos
FROM v GROUP BY id_pedido HAVING SUM(c) >= 2
"""


def namesake_users(spark: SparkSession, source_dir: str) -> DataFrame:
    """Names (exact text) held by two or more users, with the ids in ascending order."""
    users = read_users(spark, source_dir)
    per_name = users.groupBy("nome").agg(
        F.count_distinct("id_usuario").cast("bigint").alias("n_usuarios"),
        F.array_sort(F.collect_set("id_usuario")).alias("ids"),
    )
    return per_name.where(F.col("n_usuarios") >= 2)


NAMESAKE_USERS_SQL = """
SELECT nome, COUNT(DISTINCT id_usuario) AS n_usuarios, list_sort(list_distinct(list(id_usuario))) AS ids
FROM usuarios GROUP BY nome HAVING COUNT(DISTINCT id_usuario) >= 2
"""


def restaurant_name_collisions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Restaurant names used by two or more ids, which merge in name-grouped revenue."""
    restaurants = read_restaurants(spark, source_dir)
    per_name = restaurants.groupBy("nome").agg(
        F.count_distinct("id_restaurante").cast("bigint").alias("n_restaurantes"),
        F.count_distinct("tipo_culinaria").cast("bigint").alias("n_culinarias"),
    )
    return per_name.where(F.col("n_restaurantes") >= 2)


RESTAURANT_NAME_COLLISIONS_SQL = """
SELECT nome, COUNT(DISTINCT id_restaurante) AS n_restaurantes, COUNT(DISTINCT tipo_culinaria) AS n_culinarias
FROM restaurantes GROUP BY nome HAVING COUNT(DISTINCT id_restaurante) >= 2
"""


def normalized_user_states(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each user's state as stored and as a clean two-letter code where it plainly is one."""
    users = read_users(spark, source_dir)
    return users.select(
        F.col("id_usuario").alias("usuario_id"),
        F.col("estado").alias("estado_original"),
        normalize_state("estado").alias("estado_limpo"),
    )


def pk_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order numbers held by two or more valid rows (identical repeats included), and NULL ones."""
    fact = order_fact(spark, source_dir, distinct=False)
    return check_primary_key(fact, "pedido_id")


PK_VIOLATIONS_SQL = f"""
SELECT id_pedido AS pedido_id, COUNT(*) AS n_rows FROM pedidos WHERE {_VALID_WHERE}
GROUP BY id_pedido HAVING COUNT(*) > 1 OR id_pedido IS NULL
"""


def fk_orphans(spark: SparkSession, source_dir: str) -> DataFrame:
    """Non-NULL user and restaurant ids on valid orders that have no row in their dimension."""
    fact = order_fact(spark, source_dir, distinct=False)
    users = read_users(spark, source_dir).select(F.col("id_usuario").alias("usuario_id"))
    restaurants = read_restaurants(spark, source_dir).select(F.col("id_restaurante").alias("restaurante_id"))
    parts = []
    for key, dim in (("usuario_id", users), ("restaurante_id", restaurants)):
        orphans = check_foreign_key(fact, dim, key)
        parts.append(
            orphans.select(F.lit(key).alias("column_name"), F.col(key).alias("key_value"), "n_rows")
        )
    return parts[0].unionByName(parts[1])


FK_ORPHANS_SQL = f"""
SELECT 'usuario_id' AS column_name, id_usuario AS key_value, COUNT(*) AS n_rows FROM pedidos
WHERE {_VALID_WHERE} AND id_usuario IS NOT NULL AND id_usuario NOT IN (SELECT id_usuario FROM usuarios)
GROUP BY id_usuario
UNION ALL
SELECT 'restaurante_id', id_restaurante, COUNT(*) FROM pedidos
WHERE {_VALID_WHERE} AND id_restaurante IS NOT NULL AND id_restaurante NOT IN (SELECT id_restaurante FROM restaurantes)
GROUP BY id_restaurante
"""


def late_order_report(spark: SparkSession, source_dir: str, horas: float = 24.0) -> DataFrame:
    """Valid orders whose time is more than ``horas`` before the latest time landed before them.

    Landing order is order-number order.  ``marca`` is the latest order time
    among valid rows with a smaller order number: the latest time per order
    number, then a distributed exclusive running maximum over order numbers.
    """
    fact = order_fact(spark, source_dir, with_time=True)
    per_id = fact.groupBy("pedido_id").agg(epoch_micros(F.max("data_pedido")).alias("t"))
    marks = prefix_scan(per_id, ["pedido_id"], "t", "marca_us", how="max", inclusive=False)
    joined = fact.join(marks.select("pedido_id", "marca_us"), "pedido_id")
    late_us = F.col("marca_us") - epoch_micros("data_pedido")
    late = joined.where(late_us > F.lit(horas * 3_600_000_000))
    return late.select(
        F.col("pedido_id").alias("id_pedido"),
        "data_pedido",
        from_epoch_micros("marca_us").alias("marca"),
        (late_us / F.lit(3_600_000_000.0)).cast("double").alias("atraso_horas"),
    )


LATE_ORDER_REPORT_SQL = VALID_ORDERS_SQL + """,
pi AS (SELECT pedido_id, MAX(data_pedido) AS t FROM f GROUP BY pedido_id),
mk AS (SELECT pedido_id, MAX(t) OVER (ORDER BY pedido_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS marca FROM pi)
SELECT f.pedido_id AS id_pedido, f.data_pedido, mk.marca,
       CAST(epoch_us(mk.marca) - epoch_us(f.data_pedido) AS DOUBLE) / 3600000000.0 AS atraso_horas
FROM f JOIN mk USING (pedido_id)
WHERE epoch_us(mk.marca) - epoch_us(f.data_pedido) > 24 * 3600000000
"""
