"""Reports over the order-status feed from the delivery app.

The feed re-delivers events (same ``id_evento``, identical content) and
delivers some late, so every report first keeps one copy per event id, and
orders events by when the status changed on the device (``registrado_em``),
then by arrival (``recebido_em``) and event id, never by arrival alone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from comanda.functions.money import to_cents
from comanda.functions.text import strip_space
from comanda.functions.time import date_key, epoch_micros
from comanda.functions.validity import DELIVERED, is_valid_amount
from comanda.operators.cleaning import unique_rows
from comanda.operators.ordered import lag_within
from comanda.plans.warehouse import RANGE_COL, RANGE_WIDTH, order_range
from comanda.session import fresh_path, stored
from comanda.sources.parts import read_parts, replace_parts
from comanda.sources.raw import read_feed, read_orders, read_restaurants

_EVENTS_SQL = """
WITH e AS (SELECT DISTINCT ON (id_evento) * FROM status_pedidos)
"""


def unique_events(feed: DataFrame) -> DataFrame:
    """One copy of each event id (copies share every value)."""
    return feed.dropDuplicates(["id_evento"])


def latest_event(events: DataFrame) -> DataFrame:
    """Each order's latest event: greatest ``registrado_em``, then ``recebido_em``, then ``id_evento``.

    A max over a struct, so it is a plain hash aggregate with partial
    results per task: an order with many events costs one row per task.
    """
    latest = events.groupBy("id_pedido").agg(
        F.max(F.struct("registrado_em", "recebido_em", "id_evento", "status")).alias("ev"),
        F.count(F.lit(1)).alias("n_eventos"),
    )
    return latest.select(
        "id_pedido",
        F.col("ev.status").alias("status"),
        F.col("ev.registrado_em").alias("registrado_em"),
        F.col("ev.recebido_em").alias("recebido_em"),
        F.col("ev.id_evento").alias("id_evento"),
        F.col("n_eventos").cast("bigint").alias("n_eventos"),
    )


def feed_orphan_events(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct feed events about order numbers that appear on no extract row."""
    events = unique_events(read_feed(spark, source_dir))
    known = read_orders(spark, source_dir).select("id_pedido").distinct()
    return events.join(known, "id_pedido", "left_anti").select(
        "id_evento", "id_pedido", "status", "registrado_em"
    )


FEED_ORPHAN_EVENTS_SQL = _EVENTS_SQL + """
SELECT id_evento, id_pedido, status, registrado_em FROM e
WHERE id_pedido NOT IN (SELECT id_pedido FROM pedidos WHERE id_pedido IS NOT NULL)
"""


def feed_arrival_lag(spark: SparkSession, source_dir: str, limite_s: float = 600.0) -> DataFrame:
    """Per day of event time: distinct events, mean and max arrival lag, events later than ``limite_s``."""
    events = unique_events(read_feed(spark, source_dir))
    # Lags are whole microseconds, so their sums are exact and the mean does
    # not depend on the order tasks add them in.
    lag_us = epoch_micros("recebido_em") - epoch_micros("registrado_em")
    per_day = events.select(date_key("registrado_em").alias("dia"), lag_us.alias("lag_us")).groupBy("dia").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_eventos"),
        (F.avg("lag_us") / F.lit(1e6)).cast("double").alias("atraso_medio_s"),
        (F.max("lag_us") / F.lit(1e6)).cast("double").alias("atraso_max_s"),
        F.count_if(F.col("lag_us") > F.lit(float(limite_s) * 1e6)).cast("bigint").alias("n_atrasados"),
    )
    return per_day


FEED_ARRIVAL_LAG_SQL = _EVENTS_SQL + """,
l AS (SELECT CAST(registrado_em AS DATE) AS dia, epoch_us(recebido_em) - epoch_us(registrado_em) AS lag FROM e)
SELECT dia, COUNT(*) AS n_eventos, AVG(lag) / 1000000.0 AS atraso_medio_s, MAX(lag) / 1000000.0 AS atraso_max_s,
       COUNT(*) FILTER (WHERE lag > 600000000) AS n_atrasados
FROM l GROUP BY dia
"""


def _order_restaurant(orders: DataFrame) -> DataFrame:
    """Order number -> its one restaurant, from valid extract rows.

    Orders with no restaurant on their valid rows, or with two different
    ones, are left out.
    """
    valid = orders.where(is_valid_amount("valor_total") & F.col("id_restaurante").isNotNull())
    per_order = valid.groupBy("id_pedido").agg(
        F.min("id_restaurante").alias("lo"), F.max("id_restaurante").alias("hi")
    )
    return per_order.where(F.col("lo") == F.col("hi")).select(
        "id_pedido", F.col("lo").alias("restaurante_id")
    )


def delivery_duration_by_restaurant(spark: SparkSession, source_dir: str) -> DataFrame:
    """Minutes from an order's first feed event to its first delivery event, per restaurant."""
    events = unique_events(read_feed(spark, source_dir))
    per_order = events.groupBy("id_pedido").agg(
        F.min("registrado_em").alias("inicio"),
        F.min(F.when(F.col("status") == F.lit(DELIVERED), F.col("registrado_em"))).alias("entrega"),
    )
    delivered = per_order.where(F.col("entrega").isNotNull()).select(
        "id_pedido", (epoch_micros("entrega") - epoch_micros("inicio")).alias("micros")
    )
    restaurants = read_restaurants(spark, source_dir).select(F.col("id_restaurante").alias("restaurante_id"))
    owned = delivered.join(_order_restaurant(read_orders(spark, source_dir)), "id_pedido").join(
        restaurants, "restaurante_id"
    )
    # Whole microseconds are summed exactly, then converted to minutes once.
    return owned.groupBy("restaurante_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_entregas"),
        (F.avg("micros") / F.lit(60e6)).cast("double").alias("minutos_medio"),
        (F.max("micros") / F.lit(60e6)).cast("double").alias("minutos_max"),
    )


DELIVERY_DURATION_BY_RESTAURANT_SQL = _EVENTS_SQL + """,
po AS (SELECT id_pedido, MIN(registrado_em) AS inicio, MIN(registrado_em) FILTER (WHERE status = 'Entregue') AS entrega
       FROM e GROUP BY id_pedido),
d AS (SELECT id_pedido, epoch_us(entrega) - epoch_us(inicio) AS micros FROM po WHERE entrega IS NOT NULL),
orr AS (SELECT id_pedido, MIN(id_restaurante) AS restaurante_id FROM pedidos
        WHERE valor_total IS NOT NULL AND NOT isnan(valor_total) AND valor_total > 0 AND id_restaurante IS NOT NULL
        GROUP BY id_pedido HAVING MIN(id_restaurante) = MAX(id_restaurante))
SELECT orr.restaurante_id, COUNT(*) AS n_entregas, AVG(micros) / 60000000.0 AS minutos_medio,
       MAX(micros) / 60000000.0 AS minutos_max
FROM d JOIN orr USING (id_pedido) JOIN restaurantes r ON r.id_restaurante = orr.restaurante_id
GROUP BY orr.restaurante_id
"""


def _valid_unique_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    return unique_rows(read_orders(spark, source_dir).where(is_valid_amount("valor_total")))


def extract_feed_status_mismatch(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders whose extract status differs from their final feed status (NULL differs from any text)."""
    final = latest_event(unique_events(read_feed(spark, source_dir))).select(
        "id_pedido", F.col("status").alias("status_feed")
    )
    extract = _valid_unique_orders(spark, source_dir).select(
        "id_pedido", F.col("status").alias("status_extrato")
    ).distinct()
    joined = extract.join(final, "id_pedido")
    return joined.where(~F.col("status_extrato").eqNullSafe(F.col("status_feed"))).select(
        "id_pedido", "status_extrato", "status_feed"
    )


_LATEST_SQL = """,
le AS (SELECT id_pedido, arg_max(status, (registrado_em, recebido_em, id_evento)) AS status,
              arg_max(registrado_em, (registrado_em, recebido_em, id_evento)) AS registrado_em,
              arg_max(recebido_em, (registrado_em, recebido_em, id_evento)) AS recebido_em,
              COUNT(*) AS n_eventos
       FROM e GROUP BY id_pedido)
"""

EXTRACT_FEED_STATUS_MISMATCH_SQL = _EVENTS_SQL + _LATEST_SQL + """
SELECT DISTINCT p.id_pedido, p.status AS status_extrato, le.status AS status_feed
FROM pedidos p JOIN le USING (id_pedido)
WHERE p.valor_total IS NOT NULL AND NOT isnan(p.valor_total) AND p.valor_total > 0
  AND p.status IS DISTINCT FROM le.status
"""


# Events of an order follow each other by these columns.
_EVENT_ORDER = ["registrado_em", "recebido_em", "id_evento"]


def status_transition_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """How often each status follows each other status within an order (first step from NULL).

    The previous status is looked up day by day, so an order with a very large
    number of events spreads over several tasks instead of filling one.
    """
    events = unique_events(read_feed(spark, source_dir)).select(
        "id_pedido", "registrado_em", "recebido_em", "id_evento", "status"
    )
    with_prev = lag_within(
        events, ["id_pedido"], date_key("registrado_em"), _EVENT_ORDER, "status", "de_status"
    )
    steps = with_prev.select("de_status", F.col("status").alias("para_status"))
    return steps.groupBy("de_status", "para_status").agg(F.count(F.lit(1)).cast("bigint").alias("n"))


STATUS_TRANSITION_COUNTS_SQL = _EVENTS_SQL + """
SELECT de_status, para_status, COUNT(*) AS n FROM (
  SELECT LAG(status) OVER (PARTITION BY id_pedido ORDER BY registrado_em, recebido_em, id_evento) AS de_status,
         status AS para_status FROM e)
GROUP BY ALL
"""


def apply_status_feed(orders: DataFrame, events: DataFrame) -> DataFrame:
    """Set each order's status to its latest feed status, stamping when it changed.

    Orders without feed events keep their own status and a NULL
    ``atualizado_em``; feed events for unknown orders are ignored.  Applying
    the same (or re-delivered) events again gives the same table.
    """
    latest = latest_event(unique_events(events)).select(
        "id_pedido", F.col("status").alias("feed_status"), F.col("registrado_em").alias("feed_time")
    )
    merged = orders.join(latest, "id_pedido", "left")
    status: Column = F.when(F.col("feed_time").isNotNull(), F.col("feed_status")).otherwise(F.col("status"))
    return merged.select(
        "id_pedido",
        "id_usuario",
        "id_restaurante",
        "valor_total",
        status.alias("status"),
        F.col("feed_time").alias("atualizado_em"),
    )


def update_order_table(spark: SparkSession, events: DataFrame, table_dir: str) -> None:
    """Apply feed events to a stored order table, by order number.

    The table has the columns of ``apply_status_feed`` and is stored by
    order-number range.  Only ranges with events are read and replaced.  An event
    older than the one an order already has changes nothing, so batches may come in
    any order and more than once.
    """
    latest = stored(latest_event(unique_events(events)), "feed/latest")
    ranged = latest.withColumn(RANGE_COL, order_range(RANGE_WIDTH))
    # One value for each million order numbers.
    touched = {str(r[0]) for r in ranged.select(RANGE_COL).distinct().collect()}
    orders = read_parts(spark, table_dir, touched.__contains__)
    news = latest.select("id_pedido", F.col("status").alias("_status"), F.col("registrado_em").alias("_time"))
    newer = F.col("_time").isNotNull() & (F.col("atualizado_em").isNull() | (F.col("_time") >= F.col("atualizado_em")))
    merged = orders.join(news, "id_pedido", "left").withColumns(
        {"status": F.when(newer, F.col("_status")).otherwise(F.col("status")), "atualizado_em": F.when(newer, F.col("_time")).otherwise(F.col("atualizado_em"))}
    )
    replace_parts(merged.select(*orders.columns), table_dir, RANGE_COL)


def order_status_upsert(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store the valid orders (identical rows once), apply the status feed to the table and return it."""
    orders = _valid_unique_orders(spark, source_dir).select(
        "id_pedido", "id_usuario", "id_restaurante", "valor_total", "status", F.lit(None).cast("timestamp_ntz").alias("atualizado_em")
    )
    table_dir = fresh_path(spark, "pedidos_status")
    replace_parts(orders.withColumn(RANGE_COL, order_range(RANGE_WIDTH)), table_dir, RANGE_COL)
    update_order_table(spark, read_feed(spark, source_dir), table_dir)
    return read_parts(spark, table_dir).drop(RANGE_COL)


ORDER_STATUS_UPSERT_SQL = _EVENTS_SQL + _LATEST_SQL + """,
o AS (SELECT DISTINCT * FROM pedidos WHERE valor_total IS NOT NULL AND NOT isnan(valor_total) AND valor_total > 0)
SELECT o.id_pedido, o.id_usuario, o.id_restaurante, o.valor_total,
       CASE WHEN le.id_pedido IS NOT NULL THEN le.status ELSE o.status END AS status,
       le.registrado_em AS atualizado_em
FROM o LEFT JOIN le USING (id_pedido)
"""


def restaurant_delivery_sla(spark: SparkSession, source_dir: str, limite_min: float = 45.0) -> DataFrame:
    """Share of each restaurant's feed-tracked deliveries that took longer than ``limite_min`` minutes.

    Delivery time is measured as in ``delivery_duration_by_restaurant``:
    from an order's first feed event to its first delivery event, with the
    order's restaurant taken from its valid extract rows.
    """
    events = unique_events(read_feed(spark, source_dir))
    per_order = events.groupBy("id_pedido").agg(
        F.min("registrado_em").alias("inicio"),
        F.min(F.when(F.col("status") == F.lit(DELIVERED), F.col("registrado_em"))).alias("entrega"),
    )
    delivered = per_order.where(F.col("entrega").isNotNull()).select(
        "id_pedido", (epoch_micros("entrega") - epoch_micros("inicio")).alias("micros")
    )
    restaurants = read_restaurants(spark, source_dir).select(F.col("id_restaurante").alias("restaurante_id"))
    owned = delivered.join(_order_restaurant(read_orders(spark, source_dir)), "id_pedido").join(
        restaurants, "restaurante_id"
    )
    late = F.col("micros") > F.lit(float(limite_min) * 60e6)
    agg = owned.groupBy("restaurante_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_entregas"),
        F.count_if(late).cast("bigint").alias("n_atrasadas"),
    )
    return agg.withColumn("taxa_atraso", (F.col("n_atrasadas") / F.col("n_entregas")).cast("double"))


RESTAURANT_DELIVERY_SLA_SQL = _EVENTS_SQL + """,
po AS (SELECT id_pedido, MIN(registrado_em) AS inicio, MIN(registrado_em) FILTER (WHERE status = 'Entregue') AS entrega
       FROM e GROUP BY id_pedido),
d AS (SELECT id_pedido, epoch_us(entrega) - epoch_us(inicio) AS micros FROM po WHERE entrega IS NOT NULL),
orr AS (SELECT id_pedido, MIN(id_restaurante) AS restaurante_id FROM pedidos
        WHERE valor_total IS NOT NULL AND NOT isnan(valor_total) AND valor_total > 0 AND id_restaurante IS NOT NULL
        GROUP BY id_pedido HAVING MIN(id_restaurante) = MAX(id_restaurante))
SELECT orr.restaurante_id, COUNT(*) AS n_entregas, COUNT(*) FILTER (WHERE micros > 2700000000) AS n_atrasadas,
       CAST(COUNT(*) FILTER (WHERE micros > 2700000000) AS DOUBLE) / COUNT(*) AS taxa_atraso
FROM d JOIN orr USING (id_pedido) JOIN restaurantes r ON r.id_restaurante = orr.restaurante_id
GROUP BY orr.restaurante_id
"""


def status_stage_durations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per restaurant and feed status: how long orders stay in the status before their next event.

    Events are ordered per order by ``registrado_em``, ``recebido_em`` and
    ``id_evento``; a stage lasts until the next event's ``registrado_em`` (an
    order's last event has no duration).  The restaurant comes from the
    order's valid extract rows, as for delivery durations.  Whole
    microseconds are summed, then converted to minutes.
    """
    events = unique_events(read_feed(spark, source_dir)).select(
        "id_pedido", "registrado_em", "recebido_em", "id_evento", "status"
    )
    with_next = lag_within(
        events, ["id_pedido"], date_key("registrado_em"), _EVENT_ORDER, "registrado_em", "proximo_em", lead=True
    )
    stages = with_next.select(
        "id_pedido",
        "status",
        (epoch_micros("proximo_em") - epoch_micros("registrado_em")).alias("micros"),
    ).where(F.col("micros").isNotNull())
    restaurants = read_restaurants(spark, source_dir).select(F.col("id_restaurante").alias("restaurante_id"))
    owned = stages.join(_order_restaurant(read_orders(spark, source_dir)), "id_pedido").join(
        restaurants, "restaurante_id"
    )
    return owned.groupBy("restaurante_id", "status").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_etapas"),
        (F.avg("micros") / F.lit(60e6)).cast("double").alias("minutos_medio"),
        (F.max("micros") / F.lit(60e6)).cast("double").alias("minutos_max"),
    )


STATUS_STAGE_DURATIONS_SQL = _EVENTS_SQL + """,
st AS (SELECT id_pedido, status,
              epoch_us(LEAD(registrado_em) OVER (PARTITION BY id_pedido ORDER BY registrado_em, recebido_em, id_evento))
              - epoch_us(registrado_em) AS micros
       FROM e),
orr AS (SELECT id_pedido, MIN(id_restaurante) AS restaurante_id FROM pedidos
        WHERE valor_total IS NOT NULL AND NOT isnan(valor_total) AND valor_total > 0 AND id_restaurante IS NOT NULL
        GROUP BY id_pedido HAVING MIN(id_restaurante) = MAX(id_restaurante))
SELECT orr.restaurante_id, st.status, COUNT(*) AS n_etapas, AVG(micros) / 60000000.0 AS minutos_medio,
       MAX(micros) / 60000000.0 AS minutos_max
FROM st JOIN orr USING (id_pedido) JOIN restaurantes r ON r.id_restaurante = orr.restaurante_id
WHERE st.micros IS NOT NULL
GROUP BY orr.restaurante_id, st.status
"""


#: Tracking columns and the feed status (lower case) that each one times.
TRACKED_STATUSES = {
    "confirmado_em": "confirmado",
    "em_preparo_em": "em preparo",
    "em_rota_em": "em rota",
    "entregue_em": "entregue",
    "cancelado_em": "cancelado",
}


def _shared_value(col: str) -> Column:
    """Aggregate: the value that all rows of a group have, NULL being one; NULL if they differ."""
    same = (F.count(col) == F.count(F.lit(1))) & (F.min(col) == F.max(col))
    return F.when(same, F.min(col)).alias(col)


def order_tracking(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per order: when it first reached each status, beside its buyer, restaurant and amount.

    Orders known only from the feed or only from the extract have a row too.
    Case and outer white space of feed statuses do not matter.  Buyer,
    restaurant and amount are NULL where an order's valid rows disagree.
    """
    status = F.lower(strip_space("status"))
    reached = unique_events(read_feed(spark, source_dir)).groupBy("id_pedido").agg(
        *[F.min(F.when(status == text, F.col("registrado_em"))).alias(name) for name, text in TRACKED_STATUSES.items()],
        F.count(F.lit(1)).alias("n_eventos"),
    )
    orders = read_orders(spark, source_dir).where(is_valid_amount("valor_total")).select(
        "id_pedido",
        F.col("id_usuario").alias("usuario_id"),
        F.col("id_restaurante").alias("restaurante_id"),
        to_cents("valor_total").alias("valor_total"),
    )
    known = orders.groupBy("id_pedido").agg(*[_shared_value(c) for c in ("usuario_id", "restaurante_id", "valor_total")])
    return known.join(reached, "id_pedido", "full").select(
        F.col("id_pedido").alias("pedido_id"),
        "usuario_id",
        "restaurante_id",
        "valor_total",
        *TRACKED_STATUSES,
        F.coalesce("n_eventos", F.lit(0)).cast("bigint").alias("n_eventos"),
    )


ORDER_TRACKING_SQL = _EVENTS_SQL + r""",
s AS (SELECT id_pedido, registrado_em, lower(regexp_replace(status, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')) AS st FROM e),
r AS (SELECT id_pedido, MIN(registrado_em) FILTER (WHERE st = 'confirmado') AS confirmado_em,
             MIN(registrado_em) FILTER (WHERE st = 'em preparo') AS em_preparo_em,
             MIN(registrado_em) FILTER (WHERE st = 'em rota') AS em_rota_em,
             MIN(registrado_em) FILTER (WHERE st = 'entregue') AS entregue_em,
             MIN(registrado_em) FILTER (WHERE st = 'cancelado') AS cancelado_em, COUNT(*) AS n_eventos
      FROM s GROUP BY id_pedido),
v AS (SELECT id_pedido, id_usuario, id_restaurante, CAST(valor_total AS DECIMAL(18,2)) AS valor FROM pedidos
      WHERE valor_total IS NOT NULL AND NOT isnan(valor_total) AND valor_total > 0),
o AS (SELECT id_pedido,
             CASE WHEN COUNT(id_usuario) = COUNT(*) AND COUNT(DISTINCT id_usuario) = 1 THEN MIN(id_usuario) END AS usuario_id,
             CASE WHEN COUNT(id_restaurante) = COUNT(*) AND COUNT(DISTINCT id_restaurante) = 1 THEN MIN(id_restaurante) END AS restaurante_id,
             CASE WHEN COUNT(DISTINCT valor) = 1 THEN MIN(valor) END AS valor_total
      FROM v GROUP BY id_pedido)
SELECT id_pedido, usuario_id, restaurante_id, valor_total, confirmado_em, em_preparo_em, em_rota_em, entregue_em,
       cancelado_em, COALESCE(n_eventos, 0)
FROM o FULL JOIN r USING (id_pedido)
"""
