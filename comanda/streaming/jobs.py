"""Structured Streaming jobs over the order extract and the status feed.

Every job keeps its progress and operator state in a checkpoint folder, so a
stop at any point followed by a restart with the same folder neither loses
nor repeats input.  Re-delivered feed events are removed by event id and
identical order rows by their content, both with streaming state and no
watermark: the sources promise no bound on lateness, and these jobs never
drop a late row.  (That keeps state for every key seen; on a cluster use the
RocksDB state store provider.)
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from comanda.functions.money import cents_as_long, to_cents
from comanda.functions.time import parse_timestamp
from comanda.functions.validity import DELIVERED, is_valid_amount
from comanda.operators.analytics import cents_to_money
from comanda.session import fresh_path
from comanda.sources.raw import source_path
from comanda.sources.schemas import ORDERS, STATUS_FEED, USERS
from comanda.streaming.io import read_upserted, stream_source, upsert_by_key


@dataclass(frozen=True)
class StreamTarget:
    """Where a streaming job writes its table and keeps its checkpoint."""

    table_dir: str
    checkpoint_dir: str

    @classmethod
    def fresh(cls, spark: SparkSession, name: str) -> "StreamTarget":
        base = fresh_path(spark, f"stream/{name}")
        return cls(f"{base}/table", f"{base}/checkpoint")


def _run(query: StreamingQuery, wait: bool) -> StreamingQuery:
    if wait:
        query.awaitTermination()
    return query


def _upsert_stream(df: DataFrame, target: StreamTarget, keys: list[str], available_now: bool) -> StreamingQuery:
    writer = (
        df.writeStream.outputMode("update")
        .option("checkpointLocation", target.checkpoint_dir)
        .foreachBatch(lambda batch, _id: upsert_by_key(batch, target.table_dir, keys))
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


# --- status feed -----------------------------------------------------------


def event_ingest_stream(
    spark: SparkSession,
    feed_path: str,
    target: StreamTarget,
    *,
    available_now: bool = True,
    wait: bool = True,
    max_files: int | None = None,
) -> StreamingQuery:
    """Land feed events exactly once: re-deliveries dropped by id, appended to a Parquet table."""
    events = stream_source(spark, feed_path, STATUS_FEED, max_files).dropDuplicates(["id_evento"])
    writer = (
        events.writeStream.outputMode("append")
        .format("parquet")
        .option("path", target.table_dir)
        .option("checkpointLocation", target.checkpoint_dir)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return _run(writer.start(), wait)


def streaming_event_ingest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Land the status feed as a stream, each event once; returns the landed event table."""
    target = StreamTarget.fresh(spark, "eventos")
    event_ingest_stream(spark, source_path(source_dir, "status_pedidos"), target)
    return spark.read.schema(STATUS_FEED).parquet(target.table_dir)


STREAMING_EVENT_INGEST_SQL = "SELECT DISTINCT ON (id_evento) * FROM status_pedidos"

CURRENT_STATUS_COLUMNS = ["id_pedido", "status", "atualizado_em", "recebido_em", "n_eventos"]


def current_status_stream(
    spark: SparkSession,
    feed_path: str,
    target: StreamTarget,
    *,
    available_now: bool = True,
    wait: bool = True,
    max_files: int | None = None,
) -> StreamingQuery:
    """Keep each order's current status from the feed, upserting changed orders per micro-batch.

    The latest event is the greatest (``registrado_em``, ``recebido_em``,
    ``id_evento``), kept in streaming aggregate state, so a late event that
    is older than the current one changes only the event count.
    """
    events = stream_source(spark, feed_path, STATUS_FEED, max_files).dropDuplicates(["id_evento"])
    latest = events.groupBy("id_pedido").agg(
        F.max(F.struct("registrado_em", "recebido_em", "id_evento", "status")).alias("ev"),
        F.count(F.lit(1)).alias("n_eventos"),
    )
    rows = latest.select(
        "id_pedido",
        F.col("ev.status").alias("status"),
        F.col("ev.registrado_em").alias("atualizado_em"),
        F.col("ev.recebido_em").alias("recebido_em"),
        F.col("n_eventos").cast("bigint").alias("n_eventos"),
    )
    return _run(_upsert_stream(rows, target, ["id_pedido"], available_now), wait)


def streaming_current_status(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current status of every order in the feed, kept by a streaming job; returns the table."""
    target = StreamTarget.fresh(spark, "status_atual")
    current_status_stream(spark, source_path(source_dir, "status_pedidos"), target)
    return read_upserted(spark, target.table_dir, CURRENT_STATUS_COLUMNS)


STREAMING_CURRENT_STATUS_SQL = """
WITH e AS (SELECT DISTINCT ON (id_evento) * FROM status_pedidos)
SELECT id_pedido, arg_max(status, (registrado_em, recebido_em, id_evento)) AS status,
       max(registrado_em) AS atualizado_em,
       arg_max(recebido_em, (registrado_em, recebido_em, id_evento)) AS recebido_em,
       COUNT(*) AS n_eventos
FROM e GROUP BY id_pedido
"""


# --- order extract -----------------------------------------------------------


def _valid_unique_order_stream(spark: SparkSession, orders_path: str, max_files: int | None = None) -> DataFrame:
    orders = stream_source(spark, orders_path, ORDERS, max_files)
    return orders.where(is_valid_amount("valor_total")).dropDuplicates()


REVENUE_BY_STATE_COLUMNS = ["usuario_estado", "n_pedidos", "faturamento_total"]


def revenue_by_state_stream(
    spark: SparkSession,
    orders_path: str,
    users: DataFrame,
    target: StreamTarget,
    *,
    available_now: bool = True,
    wait: bool = True,
    max_files: int | None = None,
) -> StreamingQuery:
    """Running delivered revenue per buyer state; ``users`` is the static user list."""
    delivered = _valid_unique_order_stream(spark, orders_path, max_files).where(F.col("status") == F.lit(DELIVERED))
    joined = delivered.join(users.select("id_usuario", F.col("estado").alias("usuario_estado")), "id_usuario")
    agg = joined.groupBy("usuario_estado").agg(
        F.count(F.lit(1)).alias("n"), F.sum(cents_as_long(to_cents("valor_total"))).alias("cents")
    )
    rows = agg.select(
        "usuario_estado",
        F.col("n").cast("bigint").alias("n_pedidos"),
        cents_to_money("cents").alias("faturamento_total"),
    )
    return _run(_upsert_stream(rows, target, ["usuario_estado"], available_now), wait)


def streaming_revenue_by_state(spark: SparkSession, source_dir: str) -> DataFrame:
    """Delivered revenue per buyer state over the order extract read as a stream."""
    target = StreamTarget.fresh(spark, "faturamento_estado")
    users = spark.read.schema(USERS).parquet(source_path(source_dir, "usuarios"))
    revenue_by_state_stream(spark, source_path(source_dir, "pedidos"), users, target)
    return read_upserted(spark, target.table_dir, REVENUE_BY_STATE_COLUMNS)


STREAMING_REVENUE_BY_STATE_SQL = """
WITH o AS (SELECT DISTINCT * FROM pedidos WHERE valor_total IS NOT NULL AND NOT isnan(valor_total) AND valor_total > 0
           AND status = 'Entregue')
SELECT u.estado AS usuario_estado, COUNT(*) AS n_pedidos, CAST(SUM(CAST(o.valor_total AS DECIMAL(18,2))) AS DECIMAL(18,2)) AS faturamento_total
FROM o JOIN usuarios u ON o.id_usuario = u.id_usuario GROUP BY u.estado
"""

HOURLY_COLUMNS = ["janela_inicio", "n_pedidos", "faturamento_entregue"]


def hourly_orders_stream(
    spark: SparkSession,
    orders_path: str,
    target: StreamTarget,
    *,
    available_now: bool = True,
    wait: bool = True,
    max_files: int | None = None,
) -> StreamingQuery:
    """Orders and delivered revenue per one-hour window of order time; late rows update their window."""
    orders = _valid_unique_order_stream(spark, orders_path, max_files).withColumn(
        "data_pedido", parse_timestamp("data_pedido", guard=is_valid_amount("valor_total"), what="data_pedido")
    )
    delivered_cents = F.when(F.col("status") == F.lit(DELIVERED), cents_as_long(to_cents("valor_total"))).otherwise(
        F.lit(0)
    )
    agg = orders.groupBy(F.window("data_pedido", "1 hour").alias("w")).agg(
        F.count(F.lit(1)).alias("n"), F.sum(delivered_cents).alias("cents")
    )
    rows = agg.select(
        F.col("w.start").cast("timestamp_ntz").alias("janela_inicio"),
        F.col("n").cast("bigint").alias("n_pedidos"),
        cents_to_money("cents").alias("faturamento_entregue"),
    )
    return _run(_upsert_stream(rows, target, ["janela_inicio"], available_now), wait)


def streaming_hourly_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order counts and delivered revenue per hour of order time, from the extract as a stream."""
    target = StreamTarget.fresh(spark, "pedidos_hora")
    hourly_orders_stream(spark, source_path(source_dir, "pedidos"), target)
    return read_upserted(spark, target.table_dir, HOURLY_COLUMNS)


STREAMING_HOURLY_ORDERS_SQL = """
WITH o AS (SELECT DISTINCT * FROM pedidos WHERE valor_total IS NOT NULL AND NOT isnan(valor_total) AND valor_total > 0)
SELECT date_trunc('hour', strptime(data_pedido, '%Y-%m-%d %H:%M:%S')) AS janela_inicio, COUNT(*) AS n_pedidos,
       CAST(COALESCE(SUM(CAST(valor_total AS DECIMAL(18,2))) FILTER (WHERE status = 'Entregue'), 0) AS DECIMAL(18,2)) AS faturamento_entregue
FROM o GROUP BY 1
"""
