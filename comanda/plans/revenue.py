"""Revenue reports over delivered orders.

Each function takes a Spark session and the folder holding the landed
sources, and returns a lazy DataFrame.  Shared rules:

* an order row counts when its amount is present, not NaN and above zero;
  identical extract rows count once, different rows sharing an order number
  all count;
* delivered means status exactly ``'Entregue'``;
* amounts are exact cents and sums are exact ``DECIMAL(18,2)``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from comanda.functions.money import format_amount, format_brl, rounded_mean
from comanda.functions.text import fold_text
from comanda.functions.time import month_start
from comanda.functions.validity import CANCELLED
from comanda.operators import analytics
from comanda.operators.analytics import cents_to_money
from comanda.operators.ordered import prefix_scan
from comanda.plans.inputs import order_fact, restaurants_dim, users_dim
from comanda.plans.sql import ROUNDED_MEAN_SQL, VALID_ORDERS_SQL


def avg_ticket_by_cuisine(spark: SparkSession, source_dir: str) -> DataFrame:
    """Average ticket and count of delivered orders per cuisine (as stored), highest first."""
    return analytics.avg_ticket_by_cuisine(
        order_fact(spark, source_dir), restaurants_dim(spark, source_dir)
    )


AVG_TICKET_BY_CUISINE_SQL = VALID_ORDERS_SQL + f"""
SELECT r.tipo_culinaria, {ROUNDED_MEAN_SQL} AS ticket_medio, COUNT(*) AS total_pedidos
FROM f JOIN restaurantes r ON f.restaurante_id = r.id_restaurante
WHERE f.status = 'Entregue'
GROUP BY r.tipo_culinaria
ORDER BY ticket_medio DESC
"""


def delivered_kpis(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row: delivered order count and exact revenue (NULL when none)."""
    return analytics.delivered_kpis(order_fact(spark, source_dir))


DELIVERED_KPIS_SQL = VALID_ORDERS_SQL + """
SELECT COUNT(*) AS total_pedidos, CAST(SUM(valor_total) AS DECIMAL(18,2)) AS faturamento_total
FROM f WHERE status = 'Entregue'
"""


def revenue_by_state_restaurant(spark: SparkSession, source_dir: str) -> DataFrame:
    """Delivered revenue per (buyer state, restaurant name), state ascending then revenue descending."""
    return analytics.revenue_by_state_restaurant(
        order_fact(spark, source_dir), users_dim(spark, source_dir), restaurants_dim(spark, source_dir)
    )


_STATE_RESTAURANT_SQL = """
SELECT u.estado AS usuario_estado, r.nome AS restaurante_nome,
       CAST(SUM(f.valor_total) AS DECIMAL(18,2)) AS faturamento_total
FROM f
JOIN usuarios u ON f.usuario_id = u.id_usuario
JOIN restaurantes r ON f.restaurante_id = r.id_restaurante
WHERE f.status = 'Entregue'
GROUP BY u.estado, r.nome
"""

REVENUE_BY_STATE_RESTAURANT_SQL = (
    VALID_ORDERS_SQL + _STATE_RESTAURANT_SQL + "ORDER BY usuario_estado ASC NULLS LAST, faturamento_total DESC"
)


def revenue_by_state(spark: SparkSession, source_dir: str) -> DataFrame:
    """Delivered revenue per non-NULL buyer state (as stored)."""
    rev = analytics.revenue_by_state_restaurant(
        order_fact(spark, source_dir),
        users_dim(spark, source_dir),
        restaurants_dim(spark, source_dir),
        sort=False,
    )
    return analytics.revenue_by_state(rev)


REVENUE_BY_STATE_SQL = VALID_ORDERS_SQL + f""", sr AS ({_STATE_RESTAURANT_SQL})
SELECT usuario_estado, CAST(SUM(faturamento_total) AS DECIMAL(18,2)) AS faturamento_total
FROM sr WHERE usuario_estado IS NOT NULL GROUP BY usuario_estado
"""


def revenue_share_by_state(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each non-NULL buyer state's delivered revenue and share of the total."""
    rev = analytics.revenue_by_state_restaurant(
        order_fact(spark, source_dir),
        users_dim(spark, source_dir),
        restaurants_dim(spark, source_dir),
        sort=False,
    )
    return analytics.revenue_share_by_state(rev)


REVENUE_SHARE_BY_STATE_SQL = VALID_ORDERS_SQL + f""", sr AS ({_STATE_RESTAURANT_SQL}),
s AS (SELECT usuario_estado, CAST(SUM(faturamento_total) AS DECIMAL(18,2)) AS faturamento_total
      FROM sr WHERE usuario_estado IS NOT NULL GROUP BY usuario_estado)
SELECT usuario_estado, faturamento_total,
       CAST(ROUND(CAST(faturamento_total AS DECIMAL(38,10)) / (SELECT SUM(faturamento_total) FROM s), 6) AS DOUBLE) AS share
FROM s
"""


def top_restaurants_by_state(spark: SparkSession, source_dir: str, n: int = 3) -> DataFrame:
    """Restaurant names with the top three distinct delivered revenues in each buyer state."""
    return analytics.top_restaurants_by_state(
        order_fact(spark, source_dir), users_dim(spark, source_dir), restaurants_dim(spark, source_dir), n
    )


TOP_RESTAURANTS_BY_STATE_SQL = VALID_ORDERS_SQL + f""", sr AS ({_STATE_RESTAURANT_SQL}),
rk AS (SELECT *, DENSE_RANK() OVER (PARTITION BY usuario_estado ORDER BY faturamento_total DESC) AS ranking FROM sr)
SELECT usuario_estado, restaurante_nome, faturamento_total, CAST(ranking AS BIGINT) AS ranking
FROM rk WHERE ranking <= 3
"""


def kpi_report_text(spark: SparkSession, source_dir: str) -> DataFrame:
    """Delivered KPIs with revenue as Brazilian (``R$ 1.535,01``) and plain (``R$ 1535.01``) text."""
    kpis = analytics.delivered_kpis(order_fact(spark, source_dir))
    return kpis.select(
        "total_pedidos",
        "faturamento_total",
        format_brl("faturamento_total").alias("faturamento_brl"),
        format_amount("faturamento_total").alias("faturamento_texto"),
    )


def dashboard_ranking_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """State-and-restaurant revenue table with revenue as plain currency text."""
    rev = revenue_by_state_restaurant(spark, source_dir)
    return rev.select(
        "usuario_estado",
        "restaurante_nome",
        "faturamento_total",
        format_amount("faturamento_total").alias("faturamento_texto"),
    )


DASHBOARD_RANKING_TABLE_SQL = VALID_ORDERS_SQL + f""", sr AS ({_STATE_RESTAURANT_SQL})
SELECT usuario_estado, restaurante_nome, faturamento_total,
       'R$ ' || CAST(faturamento_total AS VARCHAR) AS faturamento_texto
FROM sr ORDER BY usuario_estado ASC NULLS LAST, faturamento_total DESC
"""


def avg_ticket_by_state(spark: SparkSession, source_dir: str) -> DataFrame:
    """Average delivered ticket and order count per buyer state (as stored, NULL one group)."""
    per_user = analytics.delivered_totals(order_fact(spark, source_dir), ["usuario_id"])
    joined = per_user.join(users_dim(spark, source_dir).select("usuario_id", "usuario_estado"), "usuario_id")
    per_state = joined.groupBy("usuario_estado").agg(F.sum("cents").alias("cents"), F.sum("n").alias("n"))
    return per_state.select(
        "usuario_estado",
        rounded_mean("cents", "n").alias("ticket_medio"),
        F.col("n").cast("bigint").alias("total_pedidos"),
    )


AVG_TICKET_BY_STATE_SQL = VALID_ORDERS_SQL + f"""
SELECT u.estado AS usuario_estado, {ROUNDED_MEAN_SQL} AS ticket_medio, COUNT(*) AS total_pedidos
FROM f JOIN usuarios u ON f.usuario_id = u.id_usuario
WHERE f.status = 'Entregue' GROUP BY u.estado
"""


def avg_ticket_by_cuisine_normalized(spark: SparkSession, source_dir: str) -> DataFrame:
    """Average delivered ticket per cuisine after folding case, accents and white space.

    The folding runs once per distinct cuisine text of the restaurant list
    (a handful of values), never per order.
    """
    restaurants = restaurants_dim(spark, source_dir)
    names = restaurants.select(F.col("tipo_culinaria").alias("texto")).distinct()
    folded = names.select("texto", fold_text("texto").alias("culinaria"))
    keyed = restaurants.join(folded, F.col("tipo_culinaria").eqNullSafe(F.col("texto"))).select(
        "restaurante_id", "culinaria"
    )
    per_restaurant = analytics.delivered_totals(order_fact(spark, source_dir), ["restaurante_id"])
    per_key = per_restaurant.join(keyed, "restaurante_id").groupBy("culinaria").agg(
        F.sum("cents").alias("cents"), F.sum("n").alias("n")
    )
    return per_key.select(
        "culinaria",
        rounded_mean("cents", "n").alias("ticket_medio"),
        F.col("n").cast("bigint").alias("total_pedidos"),
    )


def daily_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Delivered orders, revenue and rounded mean ticket per calendar day of order time."""
    per_day = analytics.delivered_totals(order_fact(spark, source_dir, with_time=True), ["tempo_id"])
    return per_day.select(
        F.col("tempo_id").alias("dia"),
        F.col("n").cast("bigint").alias("n_pedidos"),
        cents_to_money("cents").alias("faturamento_total"),
        rounded_mean("cents", "n").alias("ticket_medio"),
    )


DAILY_REVENUE_SQL = VALID_ORDERS_SQL + f"""
SELECT tempo_id AS dia, COUNT(*) AS n_pedidos, CAST(SUM(valor_total) AS DECIMAL(18,2)) AS faturamento_total,
       {ROUNDED_MEAN_SQL} AS ticket_medio
FROM f WHERE status = 'Entregue' GROUP BY tempo_id
"""


def _delivered_by_month(fact: DataFrame, keys: list[str] | None = None) -> DataFrame:
    keyed = fact.withColumn("mes", month_start("tempo_id"))
    return analytics.delivered_totals(keyed, (keys or []) + ["mes"])


def monthly_revenue_growth(spark: SparkSession, source_dir: str) -> DataFrame:
    """Delivered revenue per calendar month beside the previous calendar month's.

    The previous month is found by joining on ``add_months(mes, -1)``, so a
    month without delivered orders leaves a NULL rather than skipping back.
    """
    per_month = _delivered_by_month(order_fact(spark, source_dir, with_time=True)).select(
        "mes", cents_to_money("cents").alias("faturamento_total")
    )
    prev = per_month.select(
        F.add_months("mes", 1).alias("mes"), F.col("faturamento_total").alias("faturamento_anterior")
    )
    joined = per_month.join(prev, "mes", "left")
    # Double division of the exact difference by the exact previous total.
    change = F.try_divide(
        (F.col("faturamento_total") - F.col("faturamento_anterior")).cast("double"),
        F.col("faturamento_anterior").cast("double"),
    )
    return joined.select("mes", "faturamento_total", "faturamento_anterior", change.alias("variacao"))


MONTHLY_REVENUE_GROWTH_SQL = VALID_ORDERS_SQL + """,
m AS (SELECT CAST(date_trunc('month', tempo_id) AS DATE) AS mes, CAST(SUM(valor_total) AS DECIMAL(18,2)) AS faturamento_total
      FROM f WHERE status = 'Entregue' GROUP BY 1)
SELECT m.mes, m.faturamento_total, p.faturamento_total AS faturamento_anterior,
       CAST((m.faturamento_total - p.faturamento_total) AS DOUBLE) / CAST(p.faturamento_total AS DOUBLE) AS variacao
FROM m LEFT JOIN m p ON p.mes = CAST(m.mes - INTERVAL 1 MONTH AS DATE)
"""


def weekday_hour_heatmap(spark: SparkSession, source_dir: str) -> DataFrame:
    """Delivered orders and revenue by weekday (1 = Monday .. 7 = Sunday) and hour."""
    fact = order_fact(spark, source_dir, with_time=True).select(
        F.weekday("data_pedido").alias("wd"), F.hour("data_pedido").alias("hora"), "valor_total", "status"
    )
    agg = analytics.delivered_totals(fact, ["wd", "hora"])
    return agg.select(
        (F.col("wd") + 1).cast("int").alias("dia_semana"),
        F.col("hora").cast("int"),
        F.col("n").cast("bigint").alias("n_pedidos"),
        cents_to_money("cents").alias("faturamento_total"),
    )


WEEKDAY_HOUR_HEATMAP_SQL = VALID_ORDERS_SQL + """
SELECT CAST(isodow(data_pedido) AS INTEGER) AS dia_semana, CAST(hour(data_pedido) AS INTEGER) AS hora,
       COUNT(*) AS n_pedidos, CAST(SUM(valor_total) AS DECIMAL(18,2)) AS faturamento_total
FROM f WHERE status = 'Entregue' GROUP BY 1, 2
"""


def cancellation_rate_by_restaurant(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of each restaurant's valid orders (any status) that were cancelled."""
    fact = order_fact(spark, source_dir)
    per_restaurant = fact.groupBy("restaurante_id").agg(
        F.count(F.lit(1)).alias("n_pedidos"),
        F.count_if(F.col("status") == F.lit(CANCELLED)).alias("n_cancelados"),
    )
    joined = per_restaurant.join(
        restaurants_dim(spark, source_dir).select("restaurante_id", "restaurante_nome"), "restaurante_id"
    )
    return joined.select(
        "restaurante_id",
        "restaurante_nome",
        F.col("n_pedidos").cast("bigint"),
        F.col("n_cancelados").cast("bigint"),
        (F.col("n_cancelados") / F.col("n_pedidos")).cast("double").alias("taxa_cancelamento"),
    )


CANCELLATION_RATE_BY_RESTAURANT_SQL = VALID_ORDERS_SQL + """
SELECT r.id_restaurante AS restaurante_id, r.nome AS restaurante_nome, COUNT(*) AS n_pedidos,
       COUNT(*) FILTER (WHERE f.status = 'Cancelado') AS n_cancelados,
       CAST(COUNT(*) FILTER (WHERE f.status = 'Cancelado') AS DOUBLE) / COUNT(*) AS taxa_cancelamento
FROM f JOIN restaurantes r ON f.restaurante_id = r.id_restaurante GROUP BY 1, 2
"""


def state_cuisine_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Delivered orders and revenue for every (buyer state, cuisine) pair with sales."""
    per_pair = analytics.delivered_totals(order_fact(spark, source_dir), ["usuario_id", "restaurante_id"])
    joined = per_pair.join(users_dim(spark, source_dir).select("usuario_id", "usuario_estado"), "usuario_id").join(
        restaurants_dim(spark, source_dir).select("restaurante_id", "tipo_culinaria"), "restaurante_id"
    )
    agg = joined.groupBy("usuario_estado", "tipo_culinaria").agg(
        F.sum("n").alias("n"), F.sum("cents").alias("cents")
    )
    return agg.select(
        "usuario_estado",
        "tipo_culinaria",
        F.col("n").cast("bigint").alias("n_pedidos"),
        cents_to_money("cents").alias("faturamento_total"),
    )


STATE_CUISINE_REVENUE_SQL = VALID_ORDERS_SQL + """
SELECT u.estado AS usuario_estado, r.tipo_culinaria, COUNT(*) AS n_pedidos,
       CAST(SUM(f.valor_total) AS DECIMAL(18,2)) AS faturamento_total
FROM f JOIN usuarios u ON f.usuario_id = u.id_usuario JOIN restaurantes r ON f.restaurante_id = r.id_restaurante
WHERE f.status = 'Entregue' GROUP BY 1, 2
"""


def _revenue_per_restaurant(spark: SparkSession, source_dir: str) -> DataFrame:
    per_restaurant = analytics.delivered_totals(order_fact(spark, source_dir), ["restaurante_id"])
    return per_restaurant.join(restaurants_dim(spark, source_dir), "restaurante_id")


def top_restaurants_national(spark: SparkSession, source_dir: str, n: int = 10) -> DataFrame:
    """Restaurants with the ten highest distinct delivered revenues nationwide (dense rank).

    The ranking runs over one row per restaurant; the dense-rank cut keeps
    ties, so more than ten rows can come back.
    """
    rev = _revenue_per_restaurant(spark, source_dir).select(
        "restaurante_id", "restaurante_nome", cents_to_money("cents").alias("faturamento_total")
    )
    # The n-th distinct revenue from the top is the cut-off; only rows at or
    # above it are ranked, so no window ever sees the whole table.
    cutoff = (
        rev.select("faturamento_total").distinct().orderBy(F.desc("faturamento_total")).limit(n)
        .agg(F.min("faturamento_total")).scalar()
    )
    top = rev.where(F.col("faturamento_total") >= cutoff)
    distinct_top = top.select("faturamento_total").distinct()
    ranks = distinct_top.select(
        "faturamento_total",
        F.dense_rank().over(Window.orderBy(F.desc("faturamento_total"))).cast("bigint").alias("ranking"),
    )
    return top.join(ranks, "faturamento_total").select(
        "restaurante_id", "restaurante_nome", "faturamento_total", "ranking"
    )


TOP_RESTAURANTS_NATIONAL_SQL = VALID_ORDERS_SQL + """,
rv AS (SELECT r.id_restaurante AS restaurante_id, r.nome AS restaurante_nome,
              CAST(SUM(f.valor_total) AS DECIMAL(18,2)) AS faturamento_total
       FROM f JOIN restaurantes r ON f.restaurante_id = r.id_restaurante WHERE f.status = 'Entregue' GROUP BY 1, 2),
rk AS (SELECT *, DENSE_RANK() OVER (ORDER BY faturamento_total DESC) AS ranking FROM rv)
SELECT restaurante_id, restaurante_nome, faturamento_total, CAST(ranking AS BIGINT) AS ranking FROM rk WHERE ranking <= 10
"""


def restaurant_share_in_cuisine(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each restaurant's share of its cuisine's delivered revenue."""
    rev = _revenue_per_restaurant(spark, source_dir)
    totals = rev.groupBy(F.col("tipo_culinaria").alias("cuisine")).agg(
        F.sum("cents").alias("cuisine_cents")
    )
    # NULL cuisine is one cuisine, hence the NULL-safe equality.
    joined = rev.join(totals, F.col("tipo_culinaria").eqNullSafe(F.col("cuisine")))
    return joined.select(
        "restaurante_id",
        "tipo_culinaria",
        cents_to_money("cents").alias("faturamento_total"),
        (F.col("cents") / F.col("cuisine_cents")).cast("double").alias("share"),
    )


RESTAURANT_SHARE_IN_CUISINE_SQL = VALID_ORDERS_SQL + """,
rv AS (SELECT r.id_restaurante AS restaurante_id, r.tipo_culinaria, SUM(f.cents) AS cents
       FROM f JOIN restaurantes r ON f.restaurante_id = r.id_restaurante WHERE f.status = 'Entregue' GROUP BY 1, 2)
SELECT restaurante_id, tipo_culinaria, CAST(cents / 100.0 AS DECIMAL(18,2)) AS faturamento_total,
       CAST(cents AS DOUBLE) / SUM(cents) OVER (PARTITION BY tipo_culinaria) AS share
FROM rv
"""


def revenue_by_cuisine_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Delivered orders and revenue per cuisine (as stored) and calendar month."""
    per = _delivered_by_month(order_fact(spark, source_dir, with_time=True), ["restaurante_id"])
    joined = per.join(restaurants_dim(spark, source_dir).select("restaurante_id", "tipo_culinaria"), "restaurante_id")
    agg = joined.groupBy("tipo_culinaria", "mes").agg(F.sum("n").alias("n"), F.sum("cents").alias("cents"))
    return agg.select(
        "tipo_culinaria",
        "mes",
        F.col("n").cast("bigint").alias("n_pedidos"),
        cents_to_money("cents").alias("faturamento_total"),
    )


REVENUE_BY_CUISINE_MONTH_SQL = VALID_ORDERS_SQL + """
SELECT r.tipo_culinaria, CAST(date_trunc('month', f.tempo_id) AS DATE) AS mes, COUNT(*) AS n_pedidos,
       CAST(SUM(f.valor_total) AS DECIMAL(18,2)) AS faturamento_total
FROM f JOIN restaurantes r ON f.restaurante_id = r.id_restaurante WHERE f.status = 'Entregue' GROUP BY 1, 2
"""


def rolling_7day_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Delivered revenue per day, gaps filled with 0.00, with a trailing seven-day total.

    The calendar is generated between the first and last delivered day (one
    row per day, a table bounded by the calendar, not by order volume), and the
    seven-day sum is a self-join on a one-week date range, which Spark spreads
    over tasks instead of sorting all days in one window.
    """
    per_day = analytics.delivered_totals(order_fact(spark, source_dir, with_time=True), ["tempo_id"]).select(
        F.col("tempo_id").alias("dia"), "cents"
    )
    bounds = per_day.agg(F.min("dia").alias("lo"), F.max("dia").alias("hi"))
    days = bounds.select(F.explode(F.sequence("lo", "hi")).alias("dia"))
    filled = days.join(per_day, "dia", "left").select("dia", F.coalesce("cents", F.lit(0)).alias("cents"))
    window = filled.select(
        F.col("dia").alias("fim"),
        F.explode(F.sequence(F.col("dia"), F.date_add("dia", 6))).alias("dia_alvo"),
        "cents",
    )
    week = window.groupBy("dia_alvo").agg(F.sum("cents").alias("cents_7d"))
    out = filled.join(week, filled["dia"] == week["dia_alvo"])
    return out.select(
        "dia",
        cents_to_money("cents").alias("faturamento_dia"),
        cents_to_money("cents_7d").alias("faturamento_7d"),
    )


ROLLING_7DAY_REVENUE_SQL = VALID_ORDERS_SQL + """,
d AS (SELECT tempo_id AS dia, SUM(cents) AS cents FROM f WHERE status = 'Entregue' GROUP BY 1),
cal AS (SELECT CAST(unnest(generate_series((SELECT MIN(dia) FROM d), (SELECT MAX(dia) FROM d), INTERVAL 1 DAY)) AS DATE) AS dia),
filled AS (SELECT cal.dia, COALESCE(d.cents, 0) AS cents FROM cal LEFT JOIN d USING (dia))
SELECT dia, CAST(cents / 100.0 AS DECIMAL(18,2)) AS faturamento_dia,
       CAST(SUM(cents) OVER (ORDER BY dia ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) / 100.0 AS DECIMAL(18,2)) AS faturamento_7d
FROM filled
"""


def restaurant_month_over_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each restaurant's delivered revenue per month beside its previous active month.

    The lag runs over one row per (restaurant, month), so a restaurant's
    window holds at most one row per month of history.
    """
    fact = order_fact(spark, source_dir, with_time=True).where(F.col("restaurante_id").isNotNull())
    per = _delivered_by_month(fact, ["restaurante_id"]).select(
        "restaurante_id", "mes", cents_to_money("cents").alias("faturamento_total")
    )
    w = Window.partitionBy("restaurante_id").orderBy("mes")
    return per.select(
        "restaurante_id",
        "mes",
        "faturamento_total",
        F.lag("mes").over(w).alias("mes_anterior"),
        F.lag("faturamento_total").over(w).alias("faturamento_anterior"),
    )


RESTAURANT_MONTH_OVER_MONTH_SQL = VALID_ORDERS_SQL + """,
m AS (SELECT restaurante_id, CAST(date_trunc('month', tempo_id) AS DATE) AS mes,
             CAST(SUM(valor_total) AS DECIMAL(18,2)) AS faturamento_total
      FROM f WHERE status = 'Entregue' AND restaurante_id IS NOT NULL GROUP BY 1, 2)
SELECT restaurante_id, mes, faturamento_total,
       LAG(mes) OVER (PARTITION BY restaurante_id ORDER BY mes) AS mes_anterior,
       LAG(faturamento_total) OVER (PARTITION BY restaurante_id ORDER BY mes) AS faturamento_anterior
FROM m
"""


def restaurant_buyer_concentration(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of each restaurant's delivered revenue that its top tenth of buyers by spend brings in.

    Buyers who spent the same are counted together, so a restaurant with very
    many buyers is ranked by its distinct amounts.
    """
    fact = order_fact(spark, source_dir).where(F.col("restaurante_id").isNotNull() & F.col("usuario_id").isNotNull())
    spend = analytics.delivered_totals(fact, ["restaurante_id", "usuario_id"])
    amounts = spend.groupBy("restaurante_id", "cents").agg(F.count(F.lit(1)).alias("n"))
    each = Window.partitionBy("restaurante_id")
    richer = each.orderBy(F.desc("cents")).rowsBetween(Window.unboundedPreceding, -1)
    ranked = amounts.select(
        "restaurante_id", "cents", "n",
        F.ceil(F.sum("n").over(each) / 10).alias("topo"),
        F.coalesce(F.sum("n").over(richer), F.lit(0)).alias("antes"),
    )
    taken = F.greatest(F.least("n", F.col("topo") - F.col("antes")), F.lit(0))
    per = ranked.groupBy("restaurante_id").agg(
        F.sum("n").alias("compradores"), F.max("topo").alias("compradores_topo"),
        F.sum(F.col("n") * F.col("cents")).alias("total"), F.sum(taken * F.col("cents")).alias("do_topo"),
    )
    return per.select(
        "restaurante_id", "compradores", "compradores_topo",
        cents_to_money("total").alias("faturamento_total"),
        cents_to_money("do_topo").alias("faturamento_topo"),
        (F.col("do_topo") / F.col("total")).cast("double").alias("participacao_topo"),
    )


RESTAURANT_BUYER_CONCENTRATION_SQL = VALID_ORDERS_SQL + """,
g AS (SELECT restaurante_id, usuario_id, SUM(valor_total) AS gasto FROM f
      WHERE status = 'Entregue' AND restaurante_id IS NOT NULL AND usuario_id IS NOT NULL GROUP BY 1, 2),
r AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY restaurante_id ORDER BY gasto DESC) AS posicao,
             CAST((COUNT(*) OVER (PARTITION BY restaurante_id) + 9) // 10 AS BIGINT) AS topo FROM g)
SELECT restaurante_id, COUNT(*) AS compradores, MAX(topo) AS compradores_topo,
       CAST(SUM(gasto) AS DECIMAL(18,2)) AS faturamento_total,
       CAST(SUM(gasto) FILTER (posicao <= topo) AS DECIMAL(18,2)) AS faturamento_topo,
       CAST(SUM(gasto) FILTER (posicao <= topo) AS DOUBLE) / CAST(SUM(gasto) AS DOUBLE) AS participacao_topo
FROM r GROUP BY restaurante_id
"""


def restaurant_revenue_pareto(spark: SparkSession, source_dir: str) -> DataFrame:
    """Restaurants by delivered revenue (descending, ties by id) with cumulative share.

    Position and running revenue come from a distributed prefix scan over one
    row per restaurant, so no single task sorts the whole list.
    """
    fact = order_fact(spark, source_dir).where(F.col("restaurante_id").isNotNull())
    per = analytics.delivered_totals(fact, ["restaurante_id"]).select(
        "restaurante_id", "cents", F.lit(1).cast("bigint").alias("one")
    )
    order = [F.col("cents").desc(), F.col("restaurante_id").asc()]
    ranked = prefix_scan(per, order, "one", "posicao")
    ranked = prefix_scan(ranked, order, "cents", "cents_acum")
    total = per.agg(F.sum("cents")).scalar()
    return ranked.select(
        "restaurante_id",
        cents_to_money("cents").alias("faturamento_total"),
        F.col("posicao").cast("bigint"),
        (F.col("cents_acum") / total).cast("double").alias("participacao_acumulada"),
    )


RESTAURANT_REVENUE_PARETO_SQL = VALID_ORDERS_SQL + """,
rv AS (SELECT restaurante_id, SUM(cents) AS cents FROM f WHERE status = 'Entregue' AND restaurante_id IS NOT NULL GROUP BY 1)
SELECT restaurante_id, CAST(cents / 100.0 AS DECIMAL(18,2)) AS faturamento_total,
       ROW_NUMBER() OVER (ORDER BY cents DESC, restaurante_id ASC) AS posicao,
       CAST(SUM(cents) OVER (ORDER BY cents DESC, restaurante_id ASC ROWS UNBOUNDED PRECEDING) AS DOUBLE)
         / (SELECT SUM(cents) FROM rv) AS participacao_acumulada
FROM rv
"""


def state_month_revenue_growth(spark: SparkSession, source_dir: str) -> DataFrame:
    """Delivered revenue per buyer state and calendar month beside the previous calendar month's.

    States as stored (NULL one group); users joined on ``id_usuario``, NULL or
    unknown users drop out.  ``faturamento_anterior`` is NULL when the state
    had no delivered order in the month before; ``variacao`` is the relative
    change.  Totals are formed per user and month before the user join.
    """
    fact = order_fact(spark, source_dir, with_time=True).withColumn("mes", month_start("tempo_id"))
    per_user = analytics.delivered_totals(fact, ["usuario_id", "mes"])
    joined = per_user.join(users_dim(spark, source_dir).select("usuario_id", "usuario_estado"), "usuario_id")
    per_state = joined.groupBy("usuario_estado", "mes").agg(F.sum("cents").alias("cents"))
    prev = per_state.select(
        F.col("usuario_estado").alias("_estado"),
        F.add_months("mes", 1).alias("_mes"),
        F.col("cents").alias("cents_prev"),
    )
    # The previous month of the same state; NULL states match each other.
    cond = F.col("usuario_estado").eqNullSafe(F.col("_estado")) & (F.col("mes") == F.col("_mes"))
    out = per_state.join(prev, cond, "left")
    change = F.try_divide(
        (F.col("cents") - F.col("cents_prev")).cast("double"), F.col("cents_prev").cast("double")
    )
    return out.select(
        "usuario_estado",
        "mes",
        cents_to_money("cents").alias("faturamento_total"),
        cents_to_money("cents_prev").alias("faturamento_anterior"),
        change.alias("variacao"),
    )


STATE_MONTH_REVENUE_GROWTH_SQL = VALID_ORDERS_SQL + """,
m AS (SELECT u.estado AS usuario_estado, CAST(date_trunc('month', f.tempo_id) AS DATE) AS mes, SUM(f.cents) AS cents
      FROM f JOIN usuarios u ON f.usuario_id = u.id_usuario WHERE f.status = 'Entregue' GROUP BY 1, 2)
SELECT m.usuario_estado, m.mes, CAST(m.cents / 100.0 AS DECIMAL(18,2)) AS faturamento_total,
       CAST(p.cents / 100.0 AS DECIMAL(18,2)) AS faturamento_anterior,
       CAST(m.cents - p.cents AS DOUBLE) / CAST(p.cents AS DOUBLE) AS variacao
FROM m LEFT JOIN m p ON p.usuario_estado IS NOT DISTINCT FROM m.usuario_estado
                    AND p.mes = CAST(m.mes - INTERVAL 1 MONTH AS DATE)
"""
