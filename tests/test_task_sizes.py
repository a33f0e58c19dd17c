"""Steps that hold all rows of a task in memory take a bounded number of rows, however large the table."""

from __future__ import annotations

import pytest

from comanda import session
from comanda.operators.graph import bipartite_pagerank, components
from comanda.operators.model import check_foreign_key, check_primary_key
from comanda.operators.sketches import approx_distinct
from comanda.plans import activity, dashboard, shared
from comanda.sources.raw import read_orders, read_restaurants, read_users


@pytest.fixture
def small_parts(monkeypatch):
    monkeypatch.setattr(session, "ROWS_PER_TASK", 100)


def plan(df) -> str:
    return df._jdf.queryExecution().toString()


def test_cube_keeps_a_buyers_rows_in_one_small_part(spark, small_parts):
    totals = spark.range(1000).selectExpr("date'2026-01-01' as mes", "id % 50 as usuario_id", "id % 7 as restaurante_id", "1L as n", "100L as cents")
    users = spark.range(50).selectExpr("id as usuario_id", "'SP' as usuario_estado")
    restaurants = spark.range(7).selectExpr("id as restaurante_id", "'Pizza' as tipo_culinaria")
    cube = dashboard.order_cube(totals, users, restaurants)
    assert "hashpartitioning(usuario_id" in plan(cube) and ", 40), REPARTITION_BY_NUM" in plan(cube)
    assert {(r.n_pedidos, r.compradores) for r in cube.collect()} == {(1000, 50)}


def test_totals_are_summed_in_small_parts(spark, monkeypatch, tmp_path):
    dealt = []
    monkeypatch.setattr(dashboard, "dealt", lambda df, rows, *keys: dealt.append((rows, keys)) or df)
    fact = spark.range(3).selectExpr(
        "id as pedido_id", "1L as usuario_id", "2L as restaurante_id", "date'2026-01-05' as tempo_id",
        "cast(5 as decimal(18,2)) as valor_total", "'Entregue' as status",
    )
    assert [r.n for r in dashboard.refresh_totals(spark, fact, str(tmp_path)).collect()] == [3]
    assert dealt == [(3, ("usuario_id", "restaurante_id"))]


def test_pagerank_steps_leave_no_checkpoints(spark, monkeypatch):
    monkeypatch.setattr(type(spark.range(1)), "checkpoint", None)
    edges = spark.createDataFrame([(1, 1), (1, 2), (2, 2), (2, 3)], "u long, r long")
    scores = {r.r: r.score for r in bipartite_pagerank(edges, "u", "r").collect()}
    assert scores[1] == pytest.approx(scores[3]) and scores[2] > scores[1]


def test_a_task_holds_the_sketches_of_its_own_keys(spark, small_parts):
    rows = spark.range(2000).selectExpr("id % 500 as k", "id as v")
    found = approx_distinct(rows, ["k"], "v")
    assert found.rdd.getNumPartitions() == 20
    assert {r.n for r in found.collect()} == {4}


def test_components_deal_their_links(spark, monkeypatch):
    dealt = []
    monkeypatch.setattr("comanda.operators.graph.dealt", lambda df, rows, *keys: dealt.append((rows, keys)) or df)
    found = components(spark.createDataFrame([(1, 2), (2, 3), (2, 3), (5, 6)], "a long, b long"), "a", "b")
    assert {(r.node, r.component) for r in found.collect()} == {(1, 1), (2, 1), (3, 1), (5, 5), (6, 5)}
    assert dealt[0] == (4, ("node", "near"))


def test_order_rows_are_compared_in_small_parts(spark, small_dir, small_parts):
    orders = read_orders(spark, small_dir)
    parts = -(-orders.count() // 100)
    assert f", {parts}), REPARTITION_BY_NUM" in plan(shared.sort_out_orders(orders, read_users(spark, small_dir), read_restaurants(spark, small_dir)))


def test_order_dates_are_dealt_by_buyer(spark, small_dir, small_parts):
    parts = -(-read_orders(spark, small_dir).count() // 100)
    assert f", {parts}), REPARTITION_BY_NUM" in plan(activity.time_to_next_order(spark, small_dir))


def test_keys_are_checked_in_small_parts(spark, small_parts):
    assert check_primary_key(spark.range(2000), "id").rdd.getNumPartitions() == 20


def test_orphans_are_found_in_small_parts(spark, small_parts):
    fact = spark.range(2000).selectExpr("nullif(id % 1000, 0) as u")
    # User 5 is missing, 10 to 19 are listed twice.
    users = spark.range(990).selectExpr("nullif(id, 5) as id").union(spark.range(10, 20))
    orphans = check_foreign_key(fact, users, "u", "id")
    assert orphans.rdd.getNumPartitions() == 30
    assert sorted(tuple(r) for r in orphans.collect()) == [(5, 2), *((u, 2) for u in range(990, 1000))]
