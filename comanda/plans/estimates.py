"""Estimates, sketches and outlier reports over delivered orders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from comanda.functions.money import cents_as_long
from comanda.functions.validity import is_valid_amount
from comanda.operators.relational import filter_status
from comanda.operators.sketches import (
    approx_distinct,
    approx_quantiles,
    exact_median,
    heavy_hitters,
    join_on_keys,
)
from comanda.plans.inputs import order_fact, restaurants_dim, users_dim
from comanda.plans.sql import VALID_ORDERS_SQL
from comanda.sources.raw import read_orders


def approx_distinct_buyers_by_restaurant(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated distinct buyers per restaurant (HyperLogLog++, about 2% standard error)."""
    orders = read_orders(spark, source_dir).where(
        is_valid_amount("valor_total") & F.col("id_restaurante").isNotNull() & F.col("id_usuario").isNotNull()
    )
    est = approx_distinct(orders, ["id_restaurante"], "id_usuario", rsd=0.02, name="compradores")
    return est.select(F.col("id_restaurante").alias("restaurante_id"), "compradores")


EXACT_DISTINCT_BUYERS_BY_RESTAURANT_SQL = """
SELECT id_restaurante AS restaurante_id, COUNT(DISTINCT id_usuario) AS compradores FROM pedidos
WHERE valor_total IS NOT NULL AND NOT isnan(valor_total) AND valor_total > 0
  AND id_restaurante IS NOT NULL AND id_usuario IS NOT NULL
GROUP BY id_restaurante
"""


def _delivered_with_cuisine(spark: SparkSession, source_dir: str) -> DataFrame:
    fact = filter_status(order_fact(spark, source_dir))
    return fact.join(restaurants_dim(spark, source_dir).select("restaurante_id", "tipo_culinaria"), "restaurante_id")


def approx_ticket_quantiles_by_cuisine(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of delivered amounts per cuisine, exact counts."""
    q = approx_quantiles(_delivered_with_cuisine(spark, source_dir), ["tipo_culinaria"], "valor_total", [0.5, 0.9])
    return q.select(
        "tipo_culinaria",
        F.col("n").alias("n_pedidos"),
        F.col("q")[0].alias("p50"),
        F.col("q")[1].alias("p90"),
    )


def approx_heavy_hitter_restaurants(spark: SparkSession, source_dir: str, min_share: float = 0.01) -> DataFrame:
    """Restaurants taking at least 1% of delivered orders, with their order counts."""
    fact = filter_status(order_fact(spark, source_dir)).where(F.col("restaurante_id").isNotNull())
    return heavy_hitters(fact, "restaurante_id", min_share, name="n_estimado")


APPROX_HEAVY_HITTER_RESTAURANTS_SQL = VALID_ORDERS_SQL + """,
c AS (SELECT restaurante_id, COUNT(*) AS n_estimado FROM f WHERE status = 'Entregue' AND restaurante_id IS NOT NULL
      GROUP BY restaurante_id)
SELECT * FROM c WHERE n_estimado >= 0.01 * (SELECT SUM(n_estimado) FROM c)
"""


def sampled_revenue_estimate(
    spark: SparkSession,
    source_dir: str,
    fraction: float = 0.1,
    seed: int = 42,
    z: float = 1.96,
) -> DataFrame:
    """Delivered revenue per state estimated from a uniform Bernoulli sample of order rows.

    Each distinct order row is kept when a hash of its content and ``seed``
    falls under ``fraction``, so the sample does not depend on partitioning
    and reruns agree.  The Horvitz-Thompson total is the sample sum divided by
    ``fraction``; its variance estimate is ``(1 - p) / p^2 * sum(y^2)`` and the
    interval is ``z`` standard errors either side.  Every state with users has a
    row.  One without sampled orders is estimated at 0, and its interval ends at
    ``z^2 / fraction`` orders of the mean sampled amount.
    """
    if not 0 < fraction <= 1:
        raise ValueError("fraction must be in (0, 1]")
    fact = filter_status(order_fact(spark, source_dir))
    draw = (F.abs(F.xxhash64(*[F.col(c) for c in fact.columns], F.lit(seed))) % 1_000_000) / F.lit(1_000_000.0)
    sample = fact.where(draw < F.lit(fraction))
    users = users_dim(spark, source_dir).select("usuario_id", "usuario_estado")
    joined = sample.join(users, "usuario_id")
    y = F.col("valor_total").cast("double")
    agg = joined.groupBy(F.col("usuario_estado").alias("estado")).agg(
        F.count(F.lit(1)).cast("bigint").alias("n"),
        F.sum(y).alias("soma"),
        F.sum(y * y).alias("soma_quadrados"),
    )
    p = F.lit(float(fraction))
    states = users.select("usuario_estado").distinct()
    agg = states.join(agg, F.col("usuario_estado").eqNullSafe(F.col("estado")), "left")
    estimate = F.coalesce("soma", F.lit(0.0)) / p
    stderr = F.sqrt((F.lit(1.0) - p) / (p * p) * F.coalesce("soma_quadrados", F.lit(0.0)))
    mean = F.coalesce(sample.agg(F.avg(y)).scalar(), F.lit(0.0))
    upper = F.when(F.col("n").isNull(), F.lit(z * z) / p * mean).otherwise(estimate + F.lit(z) * stderr)
    return agg.select(
        "usuario_estado",
        F.coalesce("n", F.lit(0)).cast("bigint").alias("n_amostra"),
        estimate.alias("faturamento_estimado"),
        (estimate - F.lit(z) * stderr).alias("ic_inferior"),
        upper.alias("ic_superior"),
        p.alias("fracao"),
    )


def amount_outliers_by_cuisine(spark: SparkSession, source_dir: str, threshold: float = 3.5) -> DataFrame:
    """Delivered orders whose amount is extreme for their cuisine by robust z-score.

    The median and the median absolute deviation are exact, computed from a
    per-cuisine histogram of amounts in cents (one row per distinct amount),
    so no cuisine's orders are ever collected into one task.
    """
    orders = _delivered_with_cuisine(spark, source_dir).select(
        "pedido_id", "tipo_culinaria", "valor_total", cents_as_long("valor_total").alias("cents")
    )
    key = ["tipo_culinaria"]
    hist = orders.groupBy("tipo_culinaria", "cents").agg(F.count(F.lit(1)).alias("cnt"))
    med = exact_median(hist, key, "cents", "cnt", "med_cents")
    # Deviations in half-cents, so a median halfway between two cents stays integral.
    dev = join_on_keys(hist, med, key).select(
        "tipo_culinaria",
        F.abs(F.col("cents") * 2 - (F.col("med_cents") * 2).cast("bigint")).alias("dev2"),
        "cnt",
    )
    dev_hist = dev.groupBy("tipo_culinaria", "dev2").agg(F.sum("cnt").alias("cnt"))
    mad = exact_median(dev_hist, key, "dev2", "cnt", "mad2")
    stats = join_on_keys(med, mad, key).select(
        "tipo_culinaria",
        (F.col("med_cents") / F.lit(100.0)).alias("mediana"),
        (F.col("mad2") / F.lit(200.0)).alias("mad"),
    )
    # Cuisine statistics are one row per cuisine; the NULL cuisine is a group too.
    scored = join_on_keys(orders, stats, key).select(
        "pedido_id",
        "tipo_culinaria",
        F.col("valor_total").cast("double").alias("valor_total"),
        "mediana",
        "mad",
    )
    zscore = (F.col("valor_total") - F.col("mediana")) / (F.lit(1.4826) * F.col("mad"))
    flagged = scored.where((F.col("mad") > 0) & (F.abs(zscore) > F.lit(threshold)))
    return flagged.select(
        F.col("pedido_id").alias("id_pedido"), "tipo_culinaria", "valor_total", "mediana", zscore.alias("z")
    )


AMOUNT_OUTLIERS_BY_CUISINE_SQL = VALID_ORDERS_SQL + """,
d AS (SELECT f.pedido_id, r.tipo_culinaria, CAST(f.valor_total AS DOUBLE) AS v, f.cents
      FROM f JOIN restaurantes r ON f.restaurante_id = r.id_restaurante WHERE f.status = 'Entregue'),
m AS (SELECT tipo_culinaria, median(cents) AS med_cents FROM d GROUP BY tipo_culinaria),
a AS (SELECT d.tipo_culinaria, median(abs(2 * d.cents - CAST(2 * m.med_cents AS BIGINT))) AS mad2
      FROM d JOIN m ON d.tipo_culinaria IS NOT DISTINCT FROM m.tipo_culinaria GROUP BY d.tipo_culinaria),
s AS (SELECT m.tipo_culinaria, m.med_cents / 100.0 AS mediana, a.mad2 / 200.0 AS mad
      FROM m JOIN a ON m.tipo_culinaria IS NOT DISTINCT FROM a.tipo_culinaria)
SELECT d.pedido_id AS id_pedido, d.tipo_culinaria, d.v AS valor_total, s.mediana, (d.v - s.mediana) / (1.4826 * s.mad) AS z
FROM d JOIN s ON d.tipo_culinaria IS NOT DISTINCT FROM s.tipo_culinaria
WHERE s.mad > 0 AND abs((d.v - s.mediana) / (1.4826 * s.mad)) > 3.5
"""
