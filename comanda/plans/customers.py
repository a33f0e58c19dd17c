"""Customer activity, retention and churn reports.

Activity means a valid order of any status (amount present, not NaN, above
zero); identical extract rows count once.  Reports that only ask which users
were active when (churn, buyers, cohorts, first orders) skip the
de-duplication shuffle, since a repeated row cannot change their answer.  Months are calendar months unless a
report says otherwise, and ``mes`` columns hold the month's first day.
Reports with an ``as_of`` parameter default to the latest order date in the
data, so reruns over the same extract agree.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from comanda.functions.money import cents_as_long
from comanda.functions.text import fold_text
from comanda.functions.time import month_start
from comanda.functions.validity import DELIVERED
from comanda.operators import analytics
from comanda.operators.analytics import cents_to_money
from comanda.operators.ordered import rank_by
from comanda.operators.relational import CALENDAR, MONTH_NUMBER, month_predicate
from comanda.plans.inputs import order_fact, resolve_as_of, restaurants_dim, users_dim
from comanda.plans.sql import VALID_ORDERS_SQL

DateParam = str | dt.date | Column | None

_AS_OF_SQL = "(SELECT MAX(tempo_id) FROM f)"


def churned_users(
    spark: SparkSession, source_dir: str, as_of: DateParam = None, mode: str = MONTH_NUMBER
) -> DataFrame:
    """Users who ordered in the previous month number but not in ``as_of``'s month number.

    Month numbers are compared without the year: in January the previous
    month number is 0 and nobody churns, and the same month of different
    years counts as one.  ``churned_users_calendar`` compares calendar months.
    """
    fact = order_fact(spark, source_dir, with_time=True, distinct=False)
    return analytics.churned_users(fact, users_dim(spark, source_dir), resolve_as_of(spark, source_dir, as_of), mode)


CHURNED_USERS_SQL = VALID_ORDERS_SQL + f""",
prev AS (SELECT DISTINCT usuario_id FROM f WHERE month(tempo_id) = month({_AS_OF_SQL}) - 1 AND usuario_id IS NOT NULL),
cur AS (SELECT DISTINCT usuario_id FROM f WHERE month(tempo_id) = month({_AS_OF_SQL}) AND usuario_id IS NOT NULL)
SELECT u.nome AS usuario_nome, u.estado AS usuario_estado, 'Churn Estimado' AS status_retencao
FROM usuarios u JOIN prev p ON u.id_usuario = p.usuario_id
WHERE u.id_usuario NOT IN (SELECT usuario_id FROM cur)
"""


def churned_users_calendar(spark: SparkSession, source_dir: str, as_of: DateParam = None) -> DataFrame:
    """Users who ordered in the calendar month before ``as_of``'s month but not in that month."""
    return churned_users(spark, source_dir, as_of, CALENDAR)


CHURNED_USERS_CALENDAR_SQL = VALID_ORDERS_SQL + f""",
prev AS (SELECT DISTINCT usuario_id FROM f
         WHERE date_trunc('month', tempo_id) = date_trunc('month', {_AS_OF_SQL}) - INTERVAL 1 MONTH AND usuario_id IS NOT NULL),
cur AS (SELECT DISTINCT usuario_id FROM f
        WHERE date_trunc('month', tempo_id) = date_trunc('month', {_AS_OF_SQL}) AND usuario_id IS NOT NULL)
SELECT u.nome AS usuario_nome, u.estado AS usuario_estado, 'Churn Estimado' AS status_retencao
FROM usuarios u JOIN prev p ON u.id_usuario = p.usuario_id
WHERE u.id_usuario NOT IN (SELECT usuario_id FROM cur)
"""


def monthly_buyers(spark: SparkSession, source_dir: str, as_of: DateParam = None) -> DataFrame:
    """Distinct users with a valid order in the calendar month containing ``as_of``."""
    fact = order_fact(spark, source_dir, with_time=True, distinct=False)
    return analytics.monthly_buyers(fact, resolve_as_of(spark, source_dir, as_of), 0, CALENDAR)


MONTHLY_BUYERS_SQL = VALID_ORDERS_SQL + f"""
SELECT DISTINCT usuario_id FROM f
WHERE usuario_id IS NOT NULL AND date_trunc('month', tempo_id) = date_trunc('month', {_AS_OF_SQL})
"""


def monthly_active_users(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per calendar month: distinct active users and valid order rows (NULL users included)."""
    fact = order_fact(spark, source_dir, with_time=True)
    per_month = fact.groupBy(month_start("tempo_id").alias("mes")).agg(
        F.count_distinct("usuario_id").alias("usuarios_ativos"),
        F.count(F.lit(1)).alias("n_pedidos"),
    )
    return per_month.where(F.col("usuarios_ativos") > 0).select(
        "mes",
        F.col("usuarios_ativos").cast("bigint"),
        F.col("n_pedidos").cast("bigint"),
    )


MONTHLY_ACTIVE_USERS_SQL = VALID_ORDERS_SQL + """
SELECT CAST(date_trunc('month', tempo_id) AS DATE) AS mes, COUNT(DISTINCT usuario_id) AS usuarios_ativos,
       COUNT(*) AS n_pedidos
FROM f GROUP BY 1 HAVING COUNT(DISTINCT usuario_id) > 0
"""


def _active_months(fact: DataFrame) -> DataFrame:
    """Distinct (user, month) pairs with activity; one small row per pair."""
    return (
        fact.where(F.col("usuario_id").isNotNull())
        .select("usuario_id", month_start("tempo_id").alias("mes"))
        .distinct()
    )


def new_vs_returning_buyers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per month: first-time buyers (``novos``) and buyers who ordered in an earlier month."""
    pairs = _active_months(order_fact(spark, source_dir, with_time=True, distinct=False))
    # One row per active month of a user, so each user's window is bounded by
    # the number of months, whatever the user's order volume.
    first = F.min("mes").over(Window.partitionBy("usuario_id"))
    tagged = pairs.withColumn("primeiro", first)
    return tagged.groupBy("mes").agg(
        F.count_if(F.col("mes") == F.col("primeiro")).cast("bigint").alias("novos"),
        F.count_if(F.col("mes") > F.col("primeiro")).cast("bigint").alias("recorrentes"),
    )


NEW_VS_RETURNING_BUYERS_SQL = VALID_ORDERS_SQL + """,
p AS (SELECT DISTINCT usuario_id, CAST(date_trunc('month', tempo_id) AS DATE) AS mes FROM f WHERE usuario_id IS NOT NULL),
fm AS (SELECT usuario_id, MIN(mes) AS primeiro FROM p GROUP BY usuario_id)
SELECT p.mes, COUNT(*) FILTER (WHERE p.mes = fm.primeiro) AS novos,
       COUNT(*) FILTER (WHERE p.mes > fm.primeiro) AS recorrentes
FROM p JOIN fm USING (usuario_id) GROUP BY p.mes
"""


def user_order_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per user: valid orders, delivered orders and spend, first and last order time."""
    fact = order_fact(spark, source_dir, with_time=True)
    delivered = F.col("status") == F.lit(DELIVERED)
    agg = fact.where(F.col("usuario_id").isNotNull()).groupBy("usuario_id").agg(
        F.count(F.lit(1)).alias("n_pedidos"),
        F.count_if(delivered).alias("n_entregues"),
        F.sum(F.when(delivered, cents_as_long("valor_total")).otherwise(F.lit(0))).alias("cents"),
        F.min("data_pedido").alias("primeiro_pedido"),
        F.max("data_pedido").alias("ultimo_pedido"),
    )
    return agg.select(
        "usuario_id",
        F.col("n_pedidos").cast("bigint"),
        F.col("n_entregues").cast("bigint"),
        cents_to_money("cents").alias("gasto_entregue"),
        "primeiro_pedido",
        "ultimo_pedido",
    )


USER_ORDER_SUMMARY_SQL = VALID_ORDERS_SQL + """
SELECT usuario_id, COUNT(*) AS n_pedidos, COUNT(*) FILTER (WHERE status = 'Entregue') AS n_entregues,
       CAST(COALESCE(SUM(valor_total) FILTER (WHERE status = 'Entregue'), 0) AS DECIMAL(18,2)) AS gasto_entregue,
       MIN(data_pedido) AS primeiro_pedido, MAX(data_pedido) AS ultimo_pedido
FROM f WHERE usuario_id IS NOT NULL GROUP BY usuario_id
"""


def _score(rank: str, n: Column) -> Column:
    return (F.lit(5) - F.floor(F.lit(5) * (F.col(rank) - 1) / n)).cast("int")


def rfm_scores(spark: SparkSession, source_dir: str, as_of: DateParam = None) -> DataFrame:
    """Recency, frequency and monetary scores 1-5 for each buyer as of a date.

    Per user with delivered orders on or before ``as_of``: days since the last
    one, their count and exact sum.  Each measure is ranked over all such
    users (ties share the lowest rank, best first) with a distributed rank,
    and ``score = 5 - floor(5 * (rank - 1) / n)``.
    """
    fact = order_fact(spark, source_dir, with_time=True)
    # The latest date needs no de-duplication: repeated rows share their date.
    ref = resolve_as_of(spark, source_dir, as_of)
    delivered = fact.where(
        (F.col("status") == F.lit(DELIVERED))
        & F.col("usuario_id").isNotNull()
        & (F.col("tempo_id") <= ref)
    )
    per_user = delivered.groupBy("usuario_id").agg(
        F.max("tempo_id").alias("ultimo"),
        F.count(F.lit(1)).alias("frequencia"),
        F.sum(cents_as_long("valor_total")).alias("cents"),
    )
    measures = per_user.select(
        "usuario_id",
        F.datediff(ref, F.col("ultimo")).cast("int").alias("recencia_dias"),
        F.col("frequencia").cast("bigint"),
        F.col("cents"),
    ).checkpoint(eager=True)
    n = measures.agg(F.count(F.lit(1))).scalar()
    ranked = rank_by(measures, "recencia_dias", out="r_r")
    ranked = rank_by(ranked, "frequencia", descending=True, out="r_f")
    ranked = rank_by(ranked, "cents", descending=True, out="r_m")
    return ranked.select(
        "usuario_id",
        "recencia_dias",
        "frequencia",
        cents_to_money("cents").alias("valor"),
        _score("r_r", n).alias("score_r"),
        _score("r_f", n).alias("score_f"),
        _score("r_m", n).alias("score_m"),
    )


RFM_SCORES_SQL = VALID_ORDERS_SQL + f""",
u AS (SELECT usuario_id, CAST(date_diff('day', MAX(tempo_id), {_AS_OF_SQL}) AS INTEGER) AS recencia_dias,
             COUNT(*) AS frequencia, CAST(SUM(valor_total) AS DECIMAL(18,2)) AS valor
      FROM f WHERE status = 'Entregue' AND usuario_id IS NOT NULL AND tempo_id <= {_AS_OF_SQL}
      GROUP BY usuario_id),
r AS (SELECT *, RANK() OVER (ORDER BY recencia_dias ASC) AS rr, RANK() OVER (ORDER BY frequencia DESC) AS rf,
             RANK() OVER (ORDER BY valor DESC) AS rm, COUNT(*) OVER () AS n FROM u)
SELECT usuario_id, recencia_dias, frequencia, valor,
       CAST(5 - floor(5 * (rr - 1) / n) AS INTEGER) AS score_r,
       CAST(5 - floor(5 * (rf - 1) / n) AS INTEGER) AS score_f,
       CAST(5 - floor(5 * (rm - 1) / n) AS INTEGER) AS score_m
FROM r
"""


def signup_cohort_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    """Active users per sign-up month cohort and months since sign-up.

    ``meses`` can be negative: orders may predate a user's sign-up.
    """
    fact = order_fact(spark, source_dir, with_time=True, distinct=False)
    users = users_dim(spark, source_dir, with_signup=True).where(F.col("data_cadastro").isNotNull())
    cohorts = users.select("usuario_id", month_start("data_cadastro").alias("coorte"))
    sizes = cohorts.groupBy("coorte").agg(F.count(F.lit(1)).cast("bigint").alias("tamanho_coorte"))
    pairs = _active_months(fact).join(cohorts, "usuario_id")
    offset = (F.year("mes") * 12 + F.month("mes")) - (F.year("coorte") * 12 + F.month("coorte"))
    active = (
        pairs.select("coorte", offset.cast("int").alias("meses"), "usuario_id")
        .distinct()
        .groupBy("coorte", "meses")
        .agg(F.count(F.lit(1)).cast("bigint").alias("ativos"))
    )
    return active.join(sizes, "coorte").select("coorte", "meses", "ativos", "tamanho_coorte")


SIGNUP_COHORT_RETENTION_SQL = VALID_ORDERS_SQL + """,
uc AS (SELECT id_usuario AS usuario_id,
              CAST(date_trunc('month', strptime(data_cadastro, '%Y-%m-%d %H:%M:%S')) AS DATE) AS coorte
       FROM usuarios WHERE data_cadastro IS NOT NULL),
sz AS (SELECT coorte, COUNT(*) AS tamanho_coorte FROM uc GROUP BY coorte),
p AS (SELECT DISTINCT usuario_id, CAST(date_trunc('month', tempo_id) AS DATE) AS mes FROM f WHERE usuario_id IS NOT NULL),
a AS (SELECT uc.coorte, CAST((year(p.mes) * 12 + month(p.mes)) - (year(uc.coorte) * 12 + month(uc.coorte)) AS INTEGER) AS meses,
             COUNT(DISTINCT p.usuario_id) AS ativos
      FROM p JOIN uc USING (usuario_id) GROUP BY 1, 2)
SELECT a.coorte, a.meses, a.ativos, sz.tamanho_coorte FROM a JOIN sz USING (coorte)
"""


def first_order_latency_by_state(spark: SparkSession, source_dir: str) -> DataFrame:
    """Days from sign-up to first valid order, summarised per buyer state."""
    fact = order_fact(spark, source_dir, with_time=True, distinct=False)
    users = users_dim(spark, source_dir, with_signup=True).where(F.col("data_cadastro").isNotNull())
    first = (
        fact.where(F.col("usuario_id").isNotNull())
        .groupBy("usuario_id")
        .agg(F.min("tempo_id").alias("primeiro"))
    )
    lat = first.join(users, "usuario_id").select(
        "usuario_estado",
        F.datediff("primeiro", F.col("data_cadastro").cast("date")).alias("dias"),
    )
    return lat.groupBy("usuario_estado").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_usuarios"),
        F.avg("dias").cast("double").alias("dias_media"),
        F.min("dias").cast("int").alias("dias_min"),
        F.max("dias").cast("int").alias("dias_max"),
        F.count_if(F.col("dias") < 0).cast("bigint").alias("n_antes_cadastro"),
    )


FIRST_ORDER_LATENCY_BY_STATE_SQL = VALID_ORDERS_SQL + """,
fo AS (SELECT usuario_id, MIN(tempo_id) AS primeiro FROM f WHERE usuario_id IS NOT NULL GROUP BY usuario_id),
l AS (SELECT u.estado AS usuario_estado,
             date_diff('day', CAST(strptime(u.data_cadastro, '%Y-%m-%d %H:%M:%S') AS DATE), fo.primeiro) AS dias
      FROM fo JOIN usuarios u ON fo.usuario_id = u.id_usuario WHERE u.data_cadastro IS NOT NULL)
SELECT usuario_estado, COUNT(*) AS n_usuarios, AVG(dias) AS dias_media, CAST(MIN(dias) AS INTEGER) AS dias_min,
       CAST(MAX(dias) AS INTEGER) AS dias_max, COUNT(*) FILTER (WHERE dias < 0) AS n_antes_cadastro
FROM l GROUP BY usuario_estado
"""


def orders_before_signup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Valid orders placed strictly before the ordering user signed up."""
    fact = order_fact(spark, source_dir, with_time=True)
    users = users_dim(spark, source_dir, with_signup=True).where(F.col("data_cadastro").isNotNull())
    joined = fact.join(users.select("usuario_id", "data_cadastro"), "usuario_id")
    early = joined.where(F.col("data_pedido") < F.col("data_cadastro"))
    return early.select(
        "pedido_id",
        "usuario_id",
        "data_pedido",
        "data_cadastro",
        F.datediff(F.col("data_cadastro").cast("date"), F.col("tempo_id")).cast("int").alias("dias_antes"),
    )


ORDERS_BEFORE_SIGNUP_SQL = VALID_ORDERS_SQL + """,
u AS (SELECT id_usuario, strptime(data_cadastro, '%Y-%m-%d %H:%M:%S') AS data_cadastro FROM usuarios
      WHERE data_cadastro IS NOT NULL)
SELECT f.pedido_id, f.usuario_id, f.data_pedido, u.data_cadastro,
       CAST(date_diff('day', f.tempo_id, CAST(u.data_cadastro AS DATE)) AS INTEGER) AS dias_antes
FROM f JOIN u ON f.usuario_id = u.id_usuario WHERE f.data_pedido < u.data_cadastro
"""


def reactivated_users(spark: SparkSession, source_dir: str, as_of: DateParam = None) -> DataFrame:
    """Users active two months before ``as_of``'s month, silent the month before, back in its month."""
    fact = order_fact(spark, source_dir, with_time=True, distinct=False)
    ref = resolve_as_of(spark, source_dir, as_of)
    active = fact.where(F.col("usuario_id").isNotNull())
    flags = active.groupBy("usuario_id").agg(
        F.max(month_predicate("tempo_id", ref, -2, CALENDAR).cast("int")).alias("m2"),
        F.max(month_predicate("tempo_id", ref, -1, CALENDAR).cast("int")).alias("m1"),
        F.max(month_predicate("tempo_id", ref, 0, CALENDAR).cast("int")).alias("m0"),
    )
    back = flags.where((F.col("m2") == 1) & (F.col("m1") == 0) & (F.col("m0") == 1)).select("usuario_id")
    return users_dim(spark, source_dir).join(back, "usuario_id", "left_semi").select(
        "usuario_id", "usuario_nome", "usuario_estado"
    )


REACTIVATED_USERS_SQL = VALID_ORDERS_SQL + f""",
m AS (SELECT usuario_id,
             MAX(CASE WHEN date_trunc('month', tempo_id) = date_trunc('month', {_AS_OF_SQL}) - INTERVAL 2 MONTH THEN 1 ELSE 0 END) AS m2,
             MAX(CASE WHEN date_trunc('month', tempo_id) = date_trunc('month', {_AS_OF_SQL}) - INTERVAL 1 MONTH THEN 1 ELSE 0 END) AS m1,
             MAX(CASE WHEN date_trunc('month', tempo_id) = date_trunc('month', {_AS_OF_SQL}) THEN 1 ELSE 0 END) AS m0
      FROM f WHERE usuario_id IS NOT NULL GROUP BY usuario_id)
SELECT u.id_usuario AS usuario_id, u.nome AS usuario_nome, u.estado AS usuario_estado
FROM usuarios u JOIN m ON u.id_usuario = m.usuario_id WHERE m2 = 1 AND m1 = 0 AND m0 = 1
"""


def churn_rate_by_state(spark: SparkSession, source_dir: str, as_of: DateParam = None) -> DataFrame:
    """Calendar-month churn per buyer state: previous month's buyers and how many did not return."""
    fact = order_fact(spark, source_dir, with_time=True, distinct=False)
    ref = resolve_as_of(spark, source_dir, as_of)
    flags = (
        fact.where(F.col("usuario_id").isNotNull())
        .groupBy("usuario_id")
        .agg(
            F.max(month_predicate("tempo_id", ref, -1, CALENDAR).cast("int")).alias("m1"),
            F.max(month_predicate("tempo_id", ref, 0, CALENDAR).cast("int")).alias("m0"),
        )
        .where(F.col("m1") == 1)
    )
    joined = flags.join(users_dim(spark, source_dir), "usuario_id")
    agg = joined.groupBy("usuario_estado").agg(
        F.count(F.lit(1)).cast("bigint").alias("compradores_anteriores"),
        F.count_if(F.col("m0") == 0).cast("bigint").alias("churned"),
    )
    return agg.withColumn(
        "taxa_churn", (F.col("churned") / F.col("compradores_anteriores")).cast("double")
    )


CHURN_RATE_BY_STATE_SQL = VALID_ORDERS_SQL + f""",
m AS (SELECT usuario_id,
             MAX(CASE WHEN date_trunc('month', tempo_id) = date_trunc('month', {_AS_OF_SQL}) - INTERVAL 1 MONTH THEN 1 ELSE 0 END) AS m1,
             MAX(CASE WHEN date_trunc('month', tempo_id) = date_trunc('month', {_AS_OF_SQL}) THEN 1 ELSE 0 END) AS m0
      FROM f WHERE usuario_id IS NOT NULL GROUP BY usuario_id)
SELECT u.estado AS usuario_estado, COUNT(*) AS compradores_anteriores, COUNT(*) FILTER (WHERE m0 = 0) AS churned,
       CAST(COUNT(*) FILTER (WHERE m0 = 0) AS DOUBLE) / COUNT(*) AS taxa_churn
FROM m JOIN usuarios u ON m.usuario_id = u.id_usuario WHERE m1 = 1 GROUP BY u.estado
"""


def repeat_purchase_rate_by_cuisine(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of each cuisine's delivered buyers with two or more delivered orders from it."""
    fact = order_fact(spark, source_dir)
    per_pair = analytics.delivered_totals(
        fact.where(F.col("usuario_id").isNotNull()), ["usuario_id", "restaurante_id"]
    )
    joined = per_pair.join(restaurants_dim(spark, source_dir).select("restaurante_id", "tipo_culinaria"), "restaurante_id")
    per_user = joined.groupBy("tipo_culinaria", "usuario_id").agg(F.sum("n").alias("n"))
    agg = per_user.groupBy("tipo_culinaria").agg(
        F.count(F.lit(1)).cast("bigint").alias("compradores"),
        F.count_if(F.col("n") >= 2).cast("bigint").alias("recorrentes"),
    )
    return agg.withColumn("taxa", (F.col("recorrentes") / F.col("compradores")).cast("double"))


REPEAT_PURCHASE_RATE_BY_CUISINE_SQL = VALID_ORDERS_SQL + """,
pu AS (SELECT r.tipo_culinaria, f.usuario_id, COUNT(*) AS n FROM f JOIN restaurantes r ON f.restaurante_id = r.id_restaurante
       WHERE f.status = 'Entregue' AND f.usuario_id IS NOT NULL GROUP BY 1, 2)
SELECT tipo_culinaria, COUNT(*) AS compradores, COUNT(*) FILTER (WHERE n >= 2) AS recorrentes,
       CAST(COUNT(*) FILTER (WHERE n >= 2) AS DOUBLE) / COUNT(*) AS taxa
FROM pu GROUP BY tipo_culinaria
"""


def user_favorite_cuisine(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each user's most-ordered cuisine among delivered orders (ties to the first by code points)."""
    fact = order_fact(spark, source_dir)
    per_pair = analytics.delivered_totals(
        fact.where(F.col("usuario_id").isNotNull()), ["usuario_id", "restaurante_id"]
    )
    rest = restaurants_dim(spark, source_dir).where(F.col("tipo_culinaria").isNotNull())
    joined = per_pair.join(rest.select("restaurante_id", "tipo_culinaria"), "restaurante_id")
    per_cuisine = joined.groupBy("usuario_id", "tipo_culinaria").agg(F.sum("n").alias("n"))
    # Largest count first; among equal counts the smallest cuisine text, which
    # max_by expresses as the largest (count, negated order) pair.
    best = per_cuisine.groupBy("usuario_id").agg(
        F.min_by(F.struct("tipo_culinaria", "n"), F.struct((-F.col("n")).alias("k"), F.col("tipo_culinaria"))).alias("b"),
        F.count(F.lit(1)).alias("n_culinarias"),
    )
    return best.select(
        "usuario_id",
        F.col("b.tipo_culinaria").alias("tipo_culinaria"),
        F.col("b.n").cast("bigint").alias("n_pedidos"),
        F.col("n_culinarias").cast("bigint"),
    )


USER_FAVORITE_CUISINE_SQL = VALID_ORDERS_SQL + """,
pc AS (SELECT f.usuario_id, r.tipo_culinaria, COUNT(*) AS n FROM f JOIN restaurantes r ON f.restaurante_id = r.id_restaurante
       WHERE f.status = 'Entregue' AND f.usuario_id IS NOT NULL AND r.tipo_culinaria IS NOT NULL GROUP BY 1, 2),
rk AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY usuario_id ORDER BY n DESC, tipo_culinaria ASC) AS rn,
              COUNT(*) OVER (PARTITION BY usuario_id) AS n_culinarias FROM pc)
SELECT usuario_id, tipo_culinaria, n AS n_pedidos, n_culinarias FROM rk WHERE rn = 1
"""


def users_without_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Registered users with no valid order of any status."""
    fact = order_fact(spark, source_dir, distinct=False)
    buyers = fact.where(F.col("usuario_id").isNotNull()).select("usuario_id").distinct()
    return users_dim(spark, source_dir).join(buyers, "usuario_id", "left_anti")


USERS_WITHOUT_ORDERS_SQL = """
SELECT id_usuario AS usuario_id, nome AS usuario_nome, estado AS usuario_estado FROM usuarios u
WHERE NOT EXISTS (SELECT 1 FROM pedidos p WHERE p.id_usuario = u.id_usuario
                  AND p.valor_total IS NOT NULL AND NOT isnan(p.valor_total) AND p.valor_total > 0)
"""


def restaurants_without_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Listed restaurants with no valid delivered order."""
    fact = order_fact(spark, source_dir, distinct=False)
    sold = fact.where(F.col("status") == F.lit(DELIVERED)).select("restaurante_id").distinct()
    return restaurants_dim(spark, source_dir).join(sold, "restaurante_id", "left_anti")


RESTAURANTS_WITHOUT_ORDERS_SQL = """
SELECT id_restaurante AS restaurante_id, nome AS restaurante_nome, tipo_culinaria FROM restaurantes r
WHERE NOT EXISTS (SELECT 1 FROM pedidos p WHERE p.id_restaurante = r.id_restaurante AND p.status = 'Entregue'
                  AND p.valor_total IS NOT NULL AND NOT isnan(p.valor_total) AND p.valor_total > 0)
"""



def repeat_order_interval_by_cuisine(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per cuisine, days between a buyer's consecutive delivered orders of that cuisine.

    Orders of one user and cuisine are taken in time order; each gap is the
    number of calendar days from one order date to the next.
    ``mediana_dias`` is the exact median (from a histogram of gap lengths, a
    domain bounded by the calendar) and ``media_dias`` the mean.
    Cuisine as stored, NULL one group; NULL or unknown restaurants and NULL
    users drop out.
    """
    from comanda.operators.sketches import exact_median, join_on_keys

    fact = order_fact(spark, source_dir, with_time=True).where(
        (F.col("status") == F.lit(DELIVERED)) & F.col("usuario_id").isNotNull()
    )
    orders = fact.join(restaurants_dim(spark, source_dir).select("restaurante_id", "tipo_culinaria"), "restaurante_id")
    # Gaps are whole days, so only order dates matter: c orders of a user and
    # cuisine on one date give c - 1 gaps of 0 days, and consecutive distinct
    # dates give one gap each.  Counting per date first (a partial aggregate)
    # bounds each (user, cuisine) window by the calendar, even for a user
    # holding a large share of all orders.
    daily = orders.groupBy("usuario_id", "tipo_culinaria", "tempo_id").agg(F.count(F.lit(1)).alias("c"))
    w = Window.partitionBy("usuario_id", "tipo_culinaria").orderBy("tempo_id")
    between = daily.select(
        "tipo_culinaria",
        F.datediff("tempo_id", F.lag("tempo_id").over(w)).alias("dias"),
        F.lit(1).cast("bigint").alias("cnt"),
    ).where(F.col("dias").isNotNull())
    same_day = daily.where(F.col("c") > 1).select(
        "tipo_culinaria", F.lit(0).alias("dias"), (F.col("c") - 1).cast("bigint").alias("cnt")
    )
    hist = between.unionByName(same_day).groupBy("tipo_culinaria", "dias").agg(F.sum("cnt").alias("cnt"))
    med = exact_median(hist, ["tipo_culinaria"], "dias", "cnt", "mediana_dias")
    stats = hist.groupBy("tipo_culinaria").agg(
        F.sum("cnt").cast("bigint").alias("n_intervalos"),
        (F.sum(F.col("dias") * F.col("cnt")) / F.sum("cnt")).cast("double").alias("media_dias"),
    )
    return join_on_keys(stats, med, ["tipo_culinaria"]).select(
        "tipo_culinaria", "n_intervalos", "mediana_dias", "media_dias"
    )


REPEAT_ORDER_INTERVAL_BY_CUISINE_SQL = VALID_ORDERS_SQL + """,
o AS (SELECT f.usuario_id, r.tipo_culinaria, f.tempo_id, f.data_pedido, f.pedido_id
      FROM f JOIN restaurantes r ON f.restaurante_id = r.id_restaurante
      WHERE f.status = 'Entregue' AND f.usuario_id IS NOT NULL),
g AS (SELECT tipo_culinaria,
             date_diff('day', LAG(tempo_id) OVER (PARTITION BY usuario_id, tipo_culinaria ORDER BY data_pedido, pedido_id), tempo_id) AS dias
      FROM o)
SELECT tipo_culinaria, COUNT(*) AS n_intervalos, CAST(median(dias) AS DOUBLE) AS mediana_dias, AVG(dias) AS media_dias
FROM g WHERE dias IS NOT NULL GROUP BY tipo_culinaria
"""


def restaurant_cohort_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per restaurant and first-order month, the share of its new buyers who come back.

    A buyer joins a restaurant's cohort in the calendar month of their first
    valid order there (any status).  ``meses`` counts calendar months since
    that month; ``retidos`` is the number of cohort buyers with a valid order
    at the restaurant in that month, ``tamanho_coorte`` the cohort size and
    ``taxa_retencao`` their ratio.  Month 0 is the cohort itself (rate 1.0),
    so every cohort has a row; later months appear when someone returned.
    NULL users and NULL restaurants drop out; restaurant ids are kept as
    stored.
    """
    fact = order_fact(spark, source_dir, with_time=True, distinct=False)
    # One row per (buyer, restaurant, active month): each buyer's window below
    # is bounded by the calendar, however many orders a hot restaurant takes.
    pairs = (
        fact.where(F.col("usuario_id").isNotNull() & F.col("restaurante_id").isNotNull())
        .select("usuario_id", "restaurante_id", month_start("tempo_id").alias("mes"))
        .distinct()
    )
    cohort = F.min("mes").over(Window.partitionBy("usuario_id", "restaurante_id"))
    offset = (F.year("mes") * 12 + F.month("mes")) - (F.year("coorte") * 12 + F.month("coorte"))
    counts = (
        pairs.withColumn("coorte", cohort)
        .select("restaurante_id", "coorte", offset.cast("int").alias("meses"))
        .groupBy("restaurante_id", "coorte", "meses")
        .agg(F.count(F.lit(1)).cast("bigint").alias("retidos"))
    )
    # At most one row per calendar month in each (restaurant, cohort) window.
    size = F.max(F.when(F.col("meses") == 0, F.col("retidos"))).over(
        Window.partitionBy("restaurante_id", "coorte")
    )
    return counts.withColumn("tamanho_coorte", size).select(
        "restaurante_id",
        "coorte",
        "meses",
        "retidos",
        "tamanho_coorte",
        (F.col("retidos") / F.col("tamanho_coorte")).cast("double").alias("taxa_retencao"),
    )


RESTAURANT_COHORT_RETENTION_SQL = VALID_ORDERS_SQL + """,
p AS (SELECT DISTINCT usuario_id, restaurante_id, CAST(date_trunc('month', tempo_id) AS DATE) AS mes
      FROM f WHERE usuario_id IS NOT NULL AND restaurante_id IS NOT NULL),
c AS (SELECT usuario_id, restaurante_id, MIN(mes) AS coorte FROM p GROUP BY usuario_id, restaurante_id),
a AS (SELECT p.restaurante_id, c.coorte,
             CAST((year(p.mes) * 12 + month(p.mes)) - (year(c.coorte) * 12 + month(c.coorte)) AS INTEGER) AS meses,
             COUNT(*) AS retidos
      FROM p JOIN c USING (usuario_id, restaurante_id) GROUP BY 1, 2, 3)
SELECT a.restaurante_id, a.coorte, a.meses, a.retidos, s.retidos AS tamanho_coorte,
       CAST(a.retidos AS DOUBLE) / s.retidos AS taxa_retencao
FROM a JOIN a s ON s.restaurante_id = a.restaurante_id AND s.coorte = a.coorte AND s.meses = 0
"""


def first_cuisine_repeat_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per cuisine of a buyer's first delivered order, how many buyers ordered again.

    A buyer's first delivered order is the earliest by time, ties broken by
    the lower order number and then the lower restaurant id.  ``compradores``
    counts buyers whose first order falls in the cuisine, ``recompraram``
    those with at least two delivered order rows in all (identical rows once),
    and ``taxa_recompra`` their ratio.  NULL users and restaurants drop out;
    a first order at a restaurant missing from ``restaurantes`` drops its
    buyer; a NULL cuisine is its own group.
    """
    fact = order_fact(spark, source_dir, with_time=True).where(
        (F.col("status") == F.lit(DELIVERED))
        & F.col("usuario_id").isNotNull()
        & F.col("restaurante_id").isNotNull()
    )
    # One row per buyer: the struct minimum is a partial aggregate, so a buyer
    # or restaurant with a huge share of orders combines map-side.
    per_user = fact.groupBy("usuario_id").agg(
        F.min(F.struct("data_pedido", "pedido_id", "restaurante_id")).alias("primeiro"),
        F.count(F.lit(1)).alias("n_pedidos"),
    )
    firsts = per_user.select(F.col("primeiro.restaurante_id").alias("restaurante_id"), "n_pedidos")
    cuisines = restaurants_dim(spark, source_dir).select("restaurante_id", "tipo_culinaria")
    return (
        firsts.join(cuisines, "restaurante_id")
        .groupBy("tipo_culinaria")
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("compradores"),
            F.count_if(F.col("n_pedidos") >= 2).cast("bigint").alias("recompraram"),
        )
        .withColumn("taxa_recompra", (F.col("recompraram") / F.col("compradores")).cast("double"))
    )


FIRST_CUISINE_REPEAT_RATE_SQL = VALID_ORDERS_SQL + """,
d AS (SELECT usuario_id, restaurante_id,
             ROW_NUMBER() OVER (PARTITION BY usuario_id ORDER BY data_pedido, pedido_id, restaurante_id) AS rn,
             COUNT(*) OVER (PARTITION BY usuario_id) AS n_pedidos
      FROM f WHERE status = 'Entregue' AND usuario_id IS NOT NULL AND restaurante_id IS NOT NULL)
SELECT r.tipo_culinaria, COUNT(*) AS compradores, COUNT(*) FILTER (WHERE d.n_pedidos >= 2) AS recompraram,
       CAST(COUNT(*) FILTER (WHERE d.n_pedidos >= 2) AS DOUBLE) / COUNT(*) AS taxa_recompra
FROM d JOIN restaurantes r ON d.restaurante_id = r.id_restaurante
WHERE d.rn = 1 GROUP BY r.tipo_culinaria
"""


def state_cuisine_penetration(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per buyer state and cuisine, the share of the state's buyers who had that cuisine delivered.

    ``compradores`` counts distinct users of the state with a delivered order
    of the cuisine, ``compradores_estado`` distinct users of the state with
    any delivered order (at a known restaurant), and ``penetracao`` their
    ratio.  Orders join ``usuarios`` and ``restaurantes``; NULL or unknown
    users and restaurants drop out; a NULL state or cuisine is its own group.
    """
    from comanda.operators.sketches import join_on_keys

    fact = order_fact(spark, source_dir, distinct=False).where(F.col("status") == F.lit(DELIVERED))
    cuisines = restaurants_dim(spark, source_dir).select("restaurante_id", "tipo_culinaria")
    states = users_dim(spark, source_dir).select("usuario_id", "usuario_estado")
    # Distinct (user, cuisine) first: a restaurant or state with a huge share
    # of orders collapses to one row per buyer in the map-side combine.
    pairs = (
        fact.select("usuario_id", "restaurante_id")
        .join(cuisines, "restaurante_id")
        .select("usuario_id", "tipo_culinaria")
        .distinct()
        .join(states, "usuario_id")
    )
    per_pair = pairs.groupBy("usuario_estado", "tipo_culinaria").agg(
        F.count(F.lit(1)).cast("bigint").alias("compradores")
    )
    per_state = (
        pairs.select("usuario_id", "usuario_estado")
        .distinct()
        .groupBy("usuario_estado")
        .agg(F.count(F.lit(1)).cast("bigint").alias("compradores_estado"))
    )
    return join_on_keys(per_pair, per_state, ["usuario_estado"]).select(
        "usuario_estado",
        "tipo_culinaria",
        "compradores",
        "compradores_estado",
        (F.col("compradores") / F.col("compradores_estado")).cast("double").alias("penetracao"),
    )


STATE_CUISINE_PENETRATION_SQL = """
WITH v AS (
    SELECT DISTINCT id_usuario, id_restaurante FROM pedidos
    WHERE valor_total IS NOT NULL AND NOT isnan(valor_total) AND valor_total > 0 AND status = 'Entregue'
),
p AS (SELECT DISTINCT v.id_usuario, u.estado AS usuario_estado, r.tipo_culinaria
      FROM v JOIN restaurantes r ON v.id_restaurante = r.id_restaurante
             JOIN usuarios u ON v.id_usuario = u.id_usuario),
s AS (SELECT usuario_estado, COUNT(DISTINCT id_usuario) AS compradores_estado FROM p GROUP BY usuario_estado)
SELECT p.usuario_estado, p.tipo_culinaria, COUNT(*) AS compradores, s.compradores_estado,
       CAST(COUNT(*) AS DOUBLE) / s.compradores_estado AS penetracao
FROM p JOIN s ON p.usuario_estado IS NOT DISTINCT FROM s.usuario_estado
GROUP BY p.usuario_estado, p.tipo_culinaria, s.compradores_estado
"""


def buyer_lifetime_value(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cumulative delivered revenue per buyer, by months since the month of their first delivered order.

    Each cohort has a row for every month up to the latest one with a
    delivered order, months without revenue included.
    """
    fact = order_fact(spark, source_dir, with_time=True)
    delivered = fact.where((F.col("status") == F.lit(DELIVERED)) & F.col("usuario_id").isNotNull())
    # A buyer has one row per calendar month here, which bounds the window.
    spent = delivered.groupBy("usuario_id", month_start("tempo_id").alias("mes")).agg(F.sum("valor_total").alias("valor"))
    spent = spent.withColumn("coorte", F.min("mes").over(Window.partitionBy("usuario_id")))
    by_month = spent.groupBy("coorte", "mes").agg(
        F.sum("valor").alias("valor"), F.count_if(F.col("mes") == F.col("coorte")).alias("novos")
    )
    # From here on there is a row per pair of months, whatever the number of orders.
    cohorts = (
        by_month.withColumn("ultimo", F.max("mes").over(Window.partitionBy(F.lit(0))))
        .groupBy("coorte")
        .agg(
            F.sum("novos").alias("compradores"),
            F.max("ultimo").alias("ultimo"),
            F.map_from_entries(F.collect_list(F.struct("mes", "valor"))).alias("valores"),
        )
    )
    months = cohorts.select(
        "coorte", "compradores", "valores", F.posexplode(F.sequence("coorte", "ultimo", F.expr("interval 1 month"))).alias("meses", "mes")
    )
    so_far = Window.partitionBy("coorte").orderBy("meses").rowsBetween(Window.unboundedPreceding, 0)
    total = F.coalesce(F.sum(F.try_element_at("valores", "mes")).over(so_far), F.lit(0)).cast("decimal(18,2)")
    return months.withColumn("faturamento_acumulado", total).select(
        "coorte",
        "meses",
        F.col("compradores").cast("bigint").alias("compradores"),
        "faturamento_acumulado",
        (F.col("faturamento_acumulado").cast("double") / F.col("compradores")).alias("valor_por_comprador"),
    )


BUYER_LIFETIME_VALUE_SQL = VALID_ORDERS_SQL + """,
d AS (SELECT usuario_id, valor_total, CAST(date_trunc('month', tempo_id) AS DATE) AS mes FROM f
      WHERE status = 'Entregue' AND usuario_id IS NOT NULL),
c AS (SELECT usuario_id, MIN(mes) AS coorte FROM d GROUP BY usuario_id),
n AS (SELECT coorte, COUNT(*) AS compradores FROM c GROUP BY coorte),
g AS (SELECT coorte, compradores, unnest(range(0, 1 + date_diff('month', coorte, (SELECT MAX(mes) FROM d)))) AS meses FROM n)
SELECT g.coorte, g.meses, g.compradores, CAST(SUM(d.valor_total) AS DECIMAL(18,2)) AS faturamento_acumulado,
       CAST(SUM(d.valor_total) AS DOUBLE) / g.compradores AS valor_por_comprador
FROM g JOIN c USING (coorte) JOIN d USING (usuario_id)
WHERE date_diff('month', g.coorte, d.mes) <= g.meses
GROUP BY g.coorte, g.meses, g.compradores
"""


def cuisine_affinity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pairs of cuisines with common buyers, and how much more often they share them than by chance.

    Only delivered orders count.  Case, accents and spaces of cuisines do not
    matter.  Buyers with the same set of cuisines are counted together before
    the set is split into pairs.
    """
    delivered = order_fact(spark, source_dir, distinct=False).where(F.col("status") == F.lit(DELIVERED))
    bought = delivered.select("usuario_id", "restaurante_id").where("usuario_id is not null").distinct()
    restaurants = restaurants_dim(spark, source_dir).select("restaurante_id", "tipo_culinaria")
    names = restaurants.select("tipo_culinaria").distinct().withColumn("culinaria", fold_text("tipo_culinaria"))
    cuisines = restaurants.join(names.where("culinaria <> ''"), "tipo_culinaria").select("restaurante_id", "culinaria")
    sets = (
        bought.join(cuisines, "restaurante_id")
        .groupBy("usuario_id")
        .agg(F.sort_array(F.collect_set("culinaria")).alias("c"))
        .groupBy("c")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    # Each cuisine is paired with itself too, which counts its own buyers.
    pairs = F.flatten(
        F.transform("c", lambda a, i: F.transform(F.slice("c", i + 1, F.size("c")), lambda b: F.struct(a.alias("a"), b.alias("b"))))
    )
    counts = sets.select("n", F.explode(pairs).alias("p")).groupBy("p.a", "p.b").agg(F.sum("n").alias("n"))
    alone = counts.where("a = b")
    both, n_a, n_b = F.col("compradores_ambas"), F.col("compradores_a"), F.col("compradores_b")
    everyone = sets.agg(F.sum("n")).scalar()
    return (
        counts.where("a <> b")
        .select(F.col("a").alias("culinaria_a"), F.col("b").alias("culinaria_b"), F.col("n").alias("compradores_ambas"))
        .join(alone.select(F.col("a").alias("culinaria_a"), F.col("n").alias("compradores_a")), "culinaria_a")
        .join(alone.select(F.col("a").alias("culinaria_b"), F.col("n").alias("compradores_b")), "culinaria_b")
        .select(
            "culinaria_a", "culinaria_b", "compradores_a", "compradores_b", "compradores_ambas",
            (both.cast("double") * everyone / (n_a.cast("double") * n_b)).alias("lift"),
        )
    )


CUISINE_AFFINITY_SQL = """
WITH r AS (SELECT id_restaurante, lower(strip_accents(trim(regexp_replace(tipo_culinaria, '\\s+', ' ', 'g')))) AS c FROM restaurantes),
b AS (SELECT DISTINCT id_usuario AS u, c FROM pedidos JOIN r USING (id_restaurante)
      WHERE valor_total IS NOT NULL AND NOT isnan(valor_total) AND valor_total > 0 AND status = 'Entregue'
        AND id_usuario IS NOT NULL AND c <> ''),
n AS (SELECT c, COUNT(*) AS n FROM b GROUP BY c)
SELECT x.c AS culinaria_a, y.c AS culinaria_b, nx.n AS compradores_a, ny.n AS compradores_b, COUNT(*) AS compradores_ambas,
       CAST(COUNT(*) AS DOUBLE) * (SELECT COUNT(DISTINCT u) FROM b) / (CAST(nx.n AS DOUBLE) * ny.n) AS lift
FROM b x JOIN b y ON x.u = y.u AND x.c < y.c JOIN n nx ON nx.c = x.c JOIN n ny ON ny.c = y.c
GROUP BY x.c, y.c, nx.n, ny.n
"""
