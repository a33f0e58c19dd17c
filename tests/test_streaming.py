"""Streaming jobs give the batch answer however the input is split into micro-batches."""

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from comanda.plans import feed
from comanda.plans.inputs import order_fact, users_dim
from comanda.operators import analytics
from comanda.streaming.io import read_upserted
from comanda.streaming.jobs import (
    REVENUE_BY_STATE_COLUMNS,
    StreamTarget,
    current_status_stream,
    event_ingest_stream,
    revenue_by_state_stream,
)


def split_into_files(src, folder, parts):
    """Write ``src`` as ``parts`` files, the later ones repeating rows of the earlier ones."""
    table = pq.read_table(src)
    folder.mkdir()
    n = table.num_rows
    step = n // parts + 1
    for i in range(parts):
        chunk = table.slice(i * step, step)
        if i > 0:
            # Re-deliver a few rows of the previous file, as the feed does.
            chunk = pa.concat_tables([chunk, table.slice((i - 1) * step, 5)])
        pq.write_table(chunk, folder / f"part-{i:02d}.parquet")
    return str(folder)


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_current_status_does_not_depend_on_batches(spark, small_dir, tmp_path):
    landing = split_into_files(f"{small_dir}/status_pedidos.parquet", tmp_path / "feed", 4)
    target = StreamTarget(str(tmp_path / "t"), str(tmp_path / "ck"))
    current_status_stream(spark, landing, target, max_files=1)
    got = read_upserted(spark, target.table_dir, ["id_pedido", "status", "atualizado_em", "recebido_em", "n_eventos"])
    events = feed.unique_events(spark.read.parquet(landing))
    want = feed.latest_event(events).select(
        "id_pedido", "status", F.col("registrado_em").alias("atualizado_em"), "recebido_em", "n_eventos"
    )
    assert rows(got) == rows(want)


def test_event_ingest_lands_each_event_once_across_batches(spark, small_dir, tmp_path):
    landing = split_into_files(f"{small_dir}/status_pedidos.parquet", tmp_path / "feed", 3)
    target = StreamTarget(str(tmp_path / "t"), str(tmp_path / "ck"))
    event_ingest_stream(spark, landing, target, max_files=1)
    got = spark.read.parquet(target.table_dir)
    assert rows(got) == rows(feed.unique_events(spark.read.parquet(landing)))


def test_revenue_by_state_stream_equals_batch(spark, small_dir, tmp_path):
    landing = split_into_files(f"{small_dir}/pedidos.parquet", tmp_path / "orders", 3)
    users = spark.read.parquet(f"{small_dir}/usuarios.parquet")
    target = StreamTarget(str(tmp_path / "t"), str(tmp_path / "ck"))
    revenue_by_state_stream(spark, landing, users, target, max_files=1)
    got = read_upserted(spark, target.table_dir, REVENUE_BY_STATE_COLUMNS)
    per = analytics.delivered_totals(order_fact(spark, small_dir), ["usuario_id"]).join(
        users_dim(spark, small_dir), "usuario_id"
    )
    want = per.groupBy("usuario_estado").agg(
        F.sum("n").cast("bigint").alias("n_pedidos"), analytics.cents_to_money(F.sum("cents")).alias("faturamento_total")
    )
    assert rows(got) == rows(want)

