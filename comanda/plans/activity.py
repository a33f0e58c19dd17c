"""How often buyers come back: active users of any period, and the time to the next order."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from comanda.plans.inputs import order_fact, resolve_as_of, users_dim
from comanda.plans.sql import VALID_ORDERS_SQL
from comanda.session import dealt, fresh_path
from comanda.sources.parts import read_parts, replace_parts
from comanda.sources.raw import read_orders

# A sketch of 2**14 places errs by less than 1% (one standard deviation).
SKETCH_BITS = 14


def store_daily_buyers(fact: DataFrame, table_dir: str) -> None:
    """Store one sketch of the different buyers for each date in ``fact`` (``usuario_id``, ``tempo_id``).

    Only the dates in ``fact`` are replaced, so a late order costs its own day:
    pass all orders of the dates that changed.
    """
    buyers = fact.where(F.col("usuario_id").isNotNull()).groupBy(F.col("tempo_id").alias("dia"))
    replace_parts(buyers.agg(F.hll_sketch_agg("usuario_id", F.lit(SKETCH_BITS)).alias("compradores")), table_dir, "dia")


def active_users(days: DataFrame, start: dt.date | str, end: dt.date | str) -> int:
    """Estimated number of different buyers from ``start`` to ``end`` (inclusive), from stored sketches alone."""
    chosen = days.where(F.col("dia").between(F.lit(str(start)).cast("date"), F.lit(str(end)).cast("date")))
    return chosen.agg(F.coalesce(F.hll_sketch_estimate(F.hll_union_agg("compradores")), F.lit(0))).first()[0]


def rolling_actives(days: DataFrame, periods: tuple[int, ...] = (1, 7, 30)) -> DataFrame:
    """For each date from the first to the last, the estimated buyers in the periods (in days) that end with it."""
    span = days.agg(F.min("dia").alias("first"), F.max("dia").alias("last"))
    calendar = span.where("first is not null").select(F.explode(F.sequence("first", "last")).alias("dia"))
    # Each sketch counts for the dates whose longest period reaches back to it.
    reach = days.select("compradores", F.posexplode(F.sequence("dia", F.date_add("dia", max(periods) - 1))).alias("age", "dia"))

    def estimate(period: int):
        merged = F.hll_union_agg(F.when(F.col("age") < period, F.col("compradores")))
        return F.coalesce(F.hll_sketch_estimate(merged), F.lit(0)).alias(f"ativos_{period}d")

    # A sketch has a bounded size and a date few of them, so this join is small whatever the orders.
    return calendar.join(reach, "dia", "left").groupBy("dia").agg(*[estimate(p) for p in periods])


def rolling_active_users(spark: SparkSession, source_dir: str) -> DataFrame:
    """Different buyers on each day, and in the 7 and 30 days up to it."""
    table_dir = fresh_path(spark, "compradores_por_dia")
    store_daily_buyers(order_fact(spark, source_dir, with_time=True, distinct=False), table_dir)
    return rolling_actives(read_parts(spark, table_dir))


def time_to_next_order(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per buyer state, the chance of no further order so many days after one (Kaplan and Meier's estimate).

    Each date on which a user orders begins a wait for the next such date.  The
    last wait is still open: it counts among those waiting up to the latest date in
    the data, but not as an end.
    """
    fact = order_fact(spark, source_dir, with_time=True, distinct=False)
    days = fact.where(F.col("usuario_id").isNotNull()).select("usuario_id", "tempo_id")
    days = dealt(days, read_orders(spark, source_dir).count(), "usuario_id").distinct()
    # A user has at most one row a day here.
    following = F.lead("tempo_id").over(Window.partitionBy("usuario_id").orderBy("tempo_id"))
    waits = days.select("usuario_id", "tempo_id", following.alias("next"))
    length = F.date_diff(F.coalesce("next", resolve_as_of(spark, source_dir, None)), "tempo_id")
    per_user = waits.groupBy("usuario_id", length.alias("dias")).agg(F.count("*").alias("waits"), F.count("next").alias("retornos"))
    users = users_dim(spark, source_dir).select("usuario_id", "usuario_estado")
    per_day = per_user.join(users, "usuario_id").groupBy("usuario_estado", "dias").agg(F.sum("waits").alias("waits"), F.sum("retornos").alias("retornos"))
    # One row for each state and number of days from here on.
    later = Window.partitionBy("usuario_estado").orderBy(F.desc("dias"))
    so_far = Window.partitionBy("usuario_estado").orderBy("dias").rowsBetween(Window.unboundedPreceding, 0)
    ended = per_day.withColumn("em_espera", F.sum("waits").over(later)).where("retornos > 0")
    stay = F.product(1 - F.col("retornos") / F.col("em_espera")).over(so_far)
    return ended.select("usuario_estado", "dias", "em_espera", "retornos", stay.alias("sem_retorno"))


TIME_TO_NEXT_ORDER_SQL = VALID_ORDERS_SQL + """,
d AS (SELECT DISTINCT f.usuario_id, u.estado, f.tempo_id FROM f JOIN usuarios u ON f.usuario_id = u.id_usuario),
w AS (SELECT estado, tempo_id, LEAD(tempo_id) OVER (PARTITION BY usuario_id ORDER BY tempo_id) AS nxt FROM d),
l AS (SELECT estado, date_diff('day', tempo_id, COALESCE(nxt, (SELECT MAX(tempo_id) FROM f))) AS dias, nxt IS NOT NULL AS fim FROM w),
g AS (SELECT estado, dias, COUNT(*) AS n, COUNT(*) FILTER (fim) AS retornos FROM l GROUP BY ALL),
e AS (SELECT estado, dias, retornos, SUM(n) OVER (PARTITION BY estado ORDER BY dias DESC) AS em_espera FROM g)
SELECT estado, CAST(dias AS INTEGER), CAST(em_espera AS BIGINT), retornos,
       CASE WHEN MIN(em_espera - retornos) OVER s = 0 THEN 0.0
            ELSE exp(SUM(ln(CASE WHEN em_espera > retornos THEN 1 - retornos / em_espera ELSE 1 END)) OVER s) END
FROM e WHERE retornos > 0 WINDOW s AS (PARTITION BY estado ORDER BY dias)
"""
