"""Operators checked against brute force, exact round trips and re-run laws."""

import datetime as dt
import random
import statistics

import numpy as np
import pytest
from pyspark.sql import functions as F

from comanda.functions.text import fold_text, normalize_state
from comanda.operators.graph import bipartite_pagerank, components, connected_components
from comanda.operators.ordered import lag_within, prefix_scan, rank_by
from comanda.operators.sketches import exact_median
from comanda.plans import exports, feed, revenue, warehouse
from comanda.sources.files import csv_scan, csv_sink, json_array_scan, json_array_sink
from comanda.sources.parts import read_parts, replace_parts
from comanda.sources.raw import read_orders, read_users
from comanda.sources.schemas import ORDERS, USERS
from comanda.streaming.io import read_upserted
from comanda.streaming.jobs import StreamTarget, current_status_stream, event_ingest_stream
from fixture import write_sources


def assert_same(a, b):
    """Both frames hold the same rows, repeats included."""
    norm = lambda df: sorted((tuple(r) for r in df.collect()), key=repr)
    assert norm(a) == norm(b)


@pytest.mark.parametrize("batch_rows", [10_000, 40], ids=["one_batch", "small_batches"])
def test_prefix_scan_matches_python(spark, batch_rows):
    rng = random.Random(7)
    rows = [(i, rng.randint(-5, 50)) for i in range(2000)]
    df = spark.createDataFrame(rows, "k long, v long")
    # Small Arrow batches make the running value cross batch boundaries.
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(batch_rows))
    try:
        got = {
            r.k: (r.s, r.m)
            for r in prefix_scan(prefix_scan(df, ["k"], "v", "s"), ["k"], "v", "m", how="max", inclusive=False).collect()
        }
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    total, best = 0, None
    for k, v in rows:
        total += v
        assert got[k][0] == total
        assert got[k][1] == best
        best = v if best is None else max(best, v)


def test_rank_shares_lowest_rank_on_ties(spark):
    vals = [5, 3, 3, 9, 1, 9, 9, 2]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(vals)], "id long, v long")
    got = {r.id: r.r for r in rank_by(df, "v", descending=True, out="r").collect()}
    assert got == {i: 1 + sum(1 for w in vals if w > v) for i, v in enumerate(vals)}


def test_exact_median_of_histogram(spark):
    rng = random.Random(3)
    data = {g: [rng.randint(0, 40) for _ in range(rng.randint(1, 60))] for g in ("a", "b", None)}
    rows = [(g, v) for g, vs in data.items() for v in vs]
    hist = spark.createDataFrame(rows, "g string, v long").groupBy("g", "v").agg(F.count(F.lit(1)).alias("c"))
    got = {r.g: r.median for r in exact_median(hist, ["g"], "v", "c").collect()}
    assert got == {g: float(statistics.median(vs)) for g, vs in data.items()}


def test_text_folding_and_state_codes(spark):
    df = spark.createDataFrame([("SAUDÁVEL",), ("Saudavel ",), (" saudável\t",), ("Doces  &  Bolos",), (None,)], "c string")
    assert [r.k for r in df.select(fold_text("c").alias("k")).collect()] == [
        "saudavel", "saudavel", "saudavel", "doces & bolos", None
    ]
    states = spark.createDataFrame([(" rj",), ("SP ",), ("São Paulo",), ("S.P.",), ("XX",), (None,)], "s string")
    assert [r.k for r in states.select(normalize_state("s").alias("k")).collect()] == ["RJ", "SP", None, None, None, None]


# Made-up rows with the text the CSV writer must keep exactly.
AWKWARD_ORDERS = [
    (1, 1, 1, "2026-02-02 10:00:00", 30.0, " Em Rota"),
    (2, None, 2, "", float("nan"), "Cancelado "),
    (3, 2, None, None, None, "Entregue\t"),
    (4, 3, 3, "not-a-date", -1.5, "Açaí, \"quoted\""),
    (4, 3, 3, "not-a-date", -1.5, "Açaí, \"quoted\""),
]


def test_csv_round_trip_keeps_text_nulls_and_nan(spark, tmp_path):
    src = write_sources(str(tmp_path / "s"), orders=AWKWARD_ORDERS)
    out = str(tmp_path / "csv")
    csv_sink(read_orders(spark, src), out)
    csv_sink(read_orders(spark, src), out, replace=True)
    back = csv_scan(spark, out, ORDERS).collect()
    key = lambda r: tuple("NaN" if isinstance(x, float) and x != x else x for x in r)
    assert sorted(map(key, back), key=repr) == sorted(map(key, AWKWARD_ORDERS), key=repr)


def test_csv_scan_rejects_swapped_header_and_junk_numbers(spark, tmp_path):
    bad_header = tmp_path / "h.csv"
    bad_header.write_text("id_usuario,id_pedido,id_restaurante,data_pedido,valor_total,status\n1,2,3,x,1.0,a\n")
    with pytest.raises(Exception):
        csv_scan(spark, str(bad_header), ORDERS).collect()
    junk = tmp_path / "j.csv"
    junk.write_text("id_pedido,id_usuario,id_restaurante,data_pedido,valor_total,status\n1,2,3,x,abc,a\n")
    with pytest.raises(Exception, match="abc"):
        csv_scan(spark, str(junk), ORDERS).collect()


@pytest.mark.parametrize("n_files", [1, 3, 8])
def test_json_arrays_round_trip(spark, small_dir, tmp_path, n_files):
    out = str(tmp_path / f"json{n_files}")
    users = read_users(spark, small_dir)
    json_array_sink(users, out, n_files, key="id_usuario")
    files = [p for p in (tmp_path / f"json{n_files}").iterdir() if p.name.startswith("part-")]
    assert len(files) == n_files
    for p in files:
        text = p.read_text(encoding="utf-8")
        assert text.startswith("[") and text.rstrip().endswith("]")
        assert "\\u00" not in text
    back = json_array_scan(spark, out, USERS)
    assert_same(back, users)


def test_components_of_a_long_chain(spark):
    chain = [(i, i) for i in range(1, 401)] + [(i, i + 1) for i in range(1, 400)]
    labels, buyers = connected_components(spark.createDataFrame(chain, "u long, r long"), "u", "r")
    assert {r.label for r in labels.collect()} == {1} and labels.count() == 400
    assert {r.label for r in buyers.collect()} == {1} and buyers.count() == 400


def test_components_of_plain_pairs(spark):
    pairs = [(5, 9), (9, 5), (9, 7), (3, 3), (12, 11), (None, 4), (11, 12)]
    found = components(spark.createDataFrame(pairs, "a long, b long"), "a", "b")
    assert {r.node: r.component for r in found.collect()} == {5: 5, 7: 5, 9: 5, 3: 3, 11: 11, 12: 11}


def test_components_and_pagerank_match_brute_force(spark):
    rng = random.Random(11)
    edges = sorted({(rng.randint(1, 40), rng.randint(1, 25)) for _ in range(70)})
    df = spark.createDataFrame(edges, "u long, r long")
    labels, _ = connected_components(df, "u", "r")
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    for u, r in edges:
        parent[find(("u", u))] = find(("r", r))
    groups = {}
    for _, r in edges:
        groups.setdefault(find(("r", r)), set()).add(r)
    assert {row.r: row.label for row in labels.collect()} == {r: min(groups[find(("r", r))]) for _, r in edges}

    nodes = sorted({r for _, r in edges})
    idx = {r: i for i, r in enumerate(nodes)}
    n = len(nodes)
    w = np.zeros((n, n))
    by_user = {}
    for u, r in edges:
        by_user.setdefault(u, set()).add(idx[r])
    for rs in by_user.values():
        for a in rs:
            for b in rs:
                if a != b:
                    w[a, b] += 1
    out_w = w.sum(1)
    s = np.full(n, 1 / n)
    for _ in range(1000):
        nz = out_w > 0
        s = 0.15 / n + 0.85 * ((s[nz] / out_w[nz]) @ w[nz] + s[~nz].sum() / n)
    got = {row.r: row.score for row in bipartite_pagerank(df, "u", "r").collect()}
    assert max(abs(got[r] - s[idx[r]]) for r in nodes) < 1e-8
    assert abs(sum(got.values()) - 1) < 1e-9


def test_merge_is_idempotent_and_order_free(spark, small_dir, tmp_path):
    orders = read_orders(spark, small_dir)
    once = warehouse.merge_state(orders)
    again = warehouse.merge_state(orders, once)
    halves = orders.randomSplit([0.5, 0.5], seed=5)
    split = warehouse.merge_state(halves[1], warehouse.merge_state(halves[0]))
    for other in (again, split):
        assert_same(once, other)
    merged = warehouse.merged_orders(once)
    assert merged.groupBy("id_pedido").count().where("count > 1").count() == 0
    # The stored, range-partitioned form gives the same state, delivered in
    # halves, re-delivered, and with narrow ranges so many are touched.
    table = str(tmp_path / "merge")
    for part in (halves[0], halves[1], orders):
        stored = warehouse.merge_into(spark, part, table, range_width=5_000)
    assert_same(stored.drop(warehouse.RANGE_COL), once)


def test_a_failed_write_leaves_the_table_as_it_was(spark, tmp_path):
    table = str(tmp_path / "parts")
    replace_parts(spark.createDataFrame([(1, "a"), (2, "b"), (None, "n")], "k int, v string"), table, "k")
    broken = spark.createDataFrame([(1, "c")], "k int, v string").select("k", F.when(F.col("k") == 1, F.raise_error(F.lit("stop"))).otherwise("x").alias("v"))
    with pytest.raises(Exception, match="stop"):
        replace_parts(broken, table, "k")
    rows = lambda: sorted((r.k or 0, r.v) for r in read_parts(spark, table).collect())
    assert rows() == [(0, "n"), (1, "a"), (2, "b")]
    replace_parts(spark.createDataFrame([(2, "d")], "k int, v string"), table, "k", emptied=lambda part: part == "1")
    assert rows() == [(0, "n"), (2, "d")]
    # The log is damaged on purpose: a table that can't be read is not a new one.
    for name in (tmp_path / "parts" / "log").glob("part-*"):
        name.write_bytes(b"not a table")
    with pytest.raises(Exception):
        replace_parts(spark.createDataFrame([(2, "e")], "k int, v string"), table, "k")
    assert read_parts(spark, str(tmp_path / "none")) is None


def test_exports_replace_earlier_ones(spark, small_dir, tmp_path):
    for export in (exports.orders_csv_export, exports.users_json_array_export):
        target = str(tmp_path / export.__name__)
        first = export(spark, small_dir, target=target).count()
        assert export(spark, small_dir, target=target).count() == first > 0


def test_vanished_dates_leave_the_fact(spark, tmp_path):
    table = str(tmp_path / "fact")
    fact = spark.createDataFrame([(1, "2026-01-01"), (2, "2026-01-02"), (3, "2026-02-01")], "pedido_id long, tempo_id string").withColumn("tempo_id", F.to_date("tempo_id"))
    warehouse.load_fact_partitions(fact, table, "2026-01-01", "2026-02-28")
    warehouse.load_fact_partitions(fact.where("pedido_id <> 2"), table, "2026-01-01", "2026-01-31")
    assert sorted(r.pedido_id for r in read_parts(spark, table).collect()) == [1, 3]


def test_buyer_concentration_worked_by_hand(spark, tmp_path):
    # Restaurant 1 has 11 buyers, so its top tenth are 2: buyer 1 with 30.00 (two orders) and one of those with 10.00.
    orders = [(1, 1, 1, 10.0, "Entregue"), (2, 1, 1, 20.0, "Entregue")] + [(i, i, 1, 10.0, "Entregue") for i in range(3, 13)]
    orders += [(3, 3, 1, 10.0, "Entregue"), (20, 1, 2, 5.55, "Entregue"), (21, 2, 2, 99.0, "Cancelado"), (22, None, 2, 7.0, "Entregue"), (23, 4, 3, 1.0, "Em Rota")]
    rows = [(i, u, r, "2026-01-01 10:00:00", v, s) for i, u, r, v, s in orders]
    spark.createDataFrame(rows, ORDERS).write.parquet(str(tmp_path / "pedidos.parquet"))
    found = revenue.restaurant_buyer_concentration(spark, str(tmp_path)).orderBy("restaurante_id").collect()
    assert [(*r[:3], float(r[3]), float(r[4]), round(r[5], 6)) for r in found] == [(1, 11, 2, 130.0, 40.0, 0.307692), (2, 1, 1, 5.55, 5.55, 1.0)]


def test_merge_quarantines_every_row_of_a_conflicting_order(spark, tmp_path):
    # Made-up rows: order 1 is clean, order 2 has a second version with an
    # unreadable time, order 3 has only an unreadable time, and one row has
    # no order number.
    rows = [
        (1, 1, 1, "2026-02-02 10:00:00", 10.0, "Entregue"),
        (1, 1, 1, "2026-02-02 10:00:00", 10.0, "Entregue"),
        (2, 1, 1, "2026-02-02 10:00:00", 10.0, "Entregue"),
        (2, 1, 1, "31/01/2026 19:45", 10.0, "Entregue"),
        (3, 1, 1, "not-a-date", 10.0, "Entregue"),
        (None, 1, 1, "2026-02-02 10:00:00", 10.0, "Entregue"),
        (4, 1, 1, "2026-02-02 10:00:00", -1.0, "Entregue"),
    ]
    batch = spark.createDataFrame(rows, "id_pedido long, id_usuario long, id_restaurante long, data_pedido string, valor_total double, status string")
    state = warehouse.merge_state(batch)
    assert [r.id_pedido for r in warehouse.merged_orders(state).collect()] == [1]
    reasons = sorted((r.id_pedido or 0, r.motivo) for r in warehouse.quarantined_orders(state).collect())
    assert reasons == [(0, "pedido_nulo"), (2, "versoes_conflitantes"), (2, "versoes_conflitantes"), (3, "data_invalida")]


def test_status_feed_merge_is_idempotent(spark, small_dir):
    first = feed.order_status_upsert(spark, small_dir)
    feed_df = spark.read.parquet(f"{small_dir}/status_pedidos.parquet")
    twice = feed.apply_status_feed(first.drop("atualizado_em"), feed_df.unionByName(feed_df))
    assert_same(first, twice)


def test_order_table_takes_events_in_any_order(spark, tmp_path):
    # Made-up orders and events; order 2,000,001 lies in another range and has none.
    table, time = str(tmp_path / "orders"), dt.datetime(2026, 1, 1, 12)
    rows = [(1, 1, 1, 5.0, "Em Rota", None, 0), (2, 1, 1, 6.0, "Em Rota", None, 0), (2_000_001, 1, 1, 7.0, "Em Rota", None, 2)]
    columns = "id_pedido long, id_usuario long, id_restaurante long, valor_total double, status string, atualizado_em timestamp_ntz, _faixa long"
    replace_parts(spark.createDataFrame(rows, columns), table, "_faixa")
    event = lambda i, order, status, hour: (i, order, status, time.replace(hour=hour), time.replace(hour=hour), None)
    events = lambda *found: spark.createDataFrame(found, "id_evento long, id_pedido long, status string, registrado_em timestamp_ntz, recebido_em timestamp_ntz, observacao string")
    batches = [events(event(3, 1, "Entregue", 15), event(4, 99, "Entregue", 15)), events(event(2, 1, "Em Preparo", 13), event(5, 2, "Cancelado", 14))]
    for batch in (*batches, batches[0]):
        feed.update_order_table(spark, batch, table)
    found = {r.id_pedido: (r.status, r.atualizado_em and r.atualizado_em.hour) for r in read_parts(spark, table).collect()}
    assert found == {1: ("Entregue", 15), 2: ("Cancelado", 14), 2_000_001: ("Em Rota", None)}


def test_partitioned_load_replaces_only_its_range(spark, small_dir, tmp_path):
    out = warehouse.fact_orders_partitioned_load(spark, small_dir)
    expected = warehouse.fact_orders(spark, small_dir)
    assert_same(out, expected)


def test_streams_survive_restart_without_duplicates(spark, small_dir, tmp_path):
    feed_path = f"{small_dir}/status_pedidos.parquet"
    target = StreamTarget(str(tmp_path / "events"), str(tmp_path / "events_ck"))
    event_ingest_stream(spark, feed_path, target)
    event_ingest_stream(spark, feed_path, target)
    landed = spark.read.parquet(target.table_dir)
    assert landed.count() == landed.select("id_evento").distinct().count()
    status = StreamTarget(str(tmp_path / "status"), str(tmp_path / "status_ck"))
    current_status_stream(spark, feed_path, status)
    current_status_stream(spark, feed_path, status)
    table = read_upserted(spark, status.table_dir, ["id_pedido", "status", "n_eventos"])
    batch = feed.latest_event(feed.unique_events(spark.read.parquet(feed_path))).select("id_pedido", "status", "n_eventos")
    assert_same(table, batch)


@pytest.mark.parametrize("lead", [False, True], ids=["lag", "lead"])
def test_lag_within_matches_python_with_a_hot_key(spark, lead):
    rng = random.Random(7)
    # Key 1 holds most rows and spans many buckets; key None is a group of its
    # own; some values are NULL.
    rows = [(1 if i % 10 < 7 else rng.choice([2, 3, None]), i, rng.choice(["a", "b", None])) for i in range(3000)]
    df = spark.createDataFrame(rows, "k bigint, t bigint, v string")
    got = {r.t: r.prev for r in lag_within(df, ["k"], F.floor(F.col("t") / 7), ["t"], "v", "prev", lead=lead).collect()}
    expected = {}
    for key in {k for k, _, _ in rows}:
        seq = sorted((t, v) for k, t, v in rows if k == key)
        if lead:
            seq.reverse()
        expected.update({t: (seq[i - 1][1] if i else None) for i, (t, _) in enumerate(seq)})
    assert got == expected
