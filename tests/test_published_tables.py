"""The published star and its dashboard: tables by name in every session, stored once per version."""

import datetime as dt
import decimal

import pytest

from comanda.operators.model import star_violations
from comanda.plans import dashboard, shared, warehouse
from comanda.session import fresh_path
from fixture import ORDERS, write_sources

D = decimal.Decimal


def test_another_session_reads_the_star_by_name(spark, tmp_path):
    dw, good = str(tmp_path / "dw"), write_sources(str(tmp_path / "good"))
    warehouse.run_nightly(spark, good, dw)
    other = spark.newSession()
    assert other.table("dw.fato_pedidos").count() == 12
    assert {r.usuario_nome for r in other.sql("SELECT usuario_nome FROM dw.dim_usuarios").collect()} >= {"Rui Melo"}
    assert other.table("raw.raw_pedidos").count() == 12
    # A failed rebuild leaves the names as they were.
    bad = write_sources(str(tmp_path / "bad"), orders=ORDERS[:3] + [ORDERS[0]])
    with pytest.raises(warehouse.WarehouseKeyViolation):
        warehouse.run_nightly(spark, bad, dw)
    assert spark.newSession().table("dw.fato_pedidos").count() == 12
    warehouse.run_nightly(spark, write_sources(str(tmp_path / "next"), orders=ORDERS[:3]), dw)
    assert other.table("dw.fato_pedidos").count() == 3


def test_a_failed_load_leaves_the_raw_tables(spark, tmp_path):
    warehouse.ingest(spark, write_sources(str(tmp_path / "good")))
    with pytest.raises(Exception, match="not-a-date"):
        warehouse.ingest(spark, write_sources(str(tmp_path / "bad"), orders=[(1, 1, 1, "not-a-date", 10.0, "Entregue")]))
    assert spark.newSession().table("raw.raw_pedidos").count() == 12


def test_a_load_reports_the_rows_it_removed(spark, tmp_path):
    raw = str(tmp_path / "raw")
    warehouse.ingest_orders(spark, write_sources(str(tmp_path / "s")), raw)
    assert [tuple(r) for r in spark.read.parquet(f"{raw}/relatorio_pedidos").collect()] == [(17, 12, 5)]


def test_orders_that_break_a_key_are_set_aside_with_the_reason(spark, tmp_path):
    # Made-up rows: 20 has two versions, 21 an unreadable time, 22 and 23 unknown ids, 24 null ids, 25 is sent twice.
    time = "2026-02-02 10:00:00"
    rows = [
        (20, 1, 1, time, 5.0, "Entregue"), (20, 1, 1, time, 5.0, "Cancelado"), (21, 1, 1, "31/01/2026 19:45", 5.0, "Entregue"), (22, 99, 1, time, 5.0, "Entregue"),
        (23, 1, 99, time, 5.0, "Entregue"), (24, None, None, time, 5.0, "Entregue"), (25, 1, 1, time, 5.0, "Entregue"), (25, 1, 1, time, 5.0, "Entregue"), (26, 1, 1, None, -1.0, "x"),
    ]
    src = write_sources(str(tmp_path / "s"), orders=ORDERS + rows)
    shared.publish_sorted_star(spark, src, str(tmp_path / "dw"), namespace="dw_teste")
    found = {r.pedido_id: r for r in shared.published_orders(spark.newSession(), "dw_teste").collect()}
    assert sorted(found) == [*range(1, 13), 24, 25]
    assert (found[1].usuario_nome, found[1].tipo_culinaria, found[1].dia_semana, found[1].valor_total) == ("Lia Prado", "Pizza", "Monday   ", D("30.00"))
    assert found[24].usuario_nome is None and found[24].restaurante_nome is None
    aside = sorted((r.id_pedido, r.motivo) for r in spark.table("dw_teste.quarentena_pedidos").collect())
    assert aside == [
        (20, "versoes_conflitantes"), (20, "versoes_conflitantes"), (21, "data_invalida"), (22, "usuario_desconhecido"), (23, "restaurante_desconhecido"),
    ]


def test_key_checks_count_each_table_once(spark, tmp_path, monkeypatch):
    raw = warehouse.ingest(spark, write_sources(str(tmp_path / "s"), orders=ORDERS + [ORDERS[0], (20, 99, None, "2026-02-02 10:00:00", 5.0, "Entregue")])).raw
    counted, count = [], type(raw.orders).count
    monkeypatch.setattr(type(raw.orders), "count", lambda df: counted.append(df) or count(df))
    found = {(r.column_name, r.kind, r.key_value, r.n_rows) for r in star_violations(warehouse.star_from_raw(raw)).collect()}
    assert found == {("pedido_id", "duplicate_key", "1", 2), ("usuario_id", "orphan", "99", 1)}
    assert len(counted) == 4


def test_dashboard_is_stored_per_version(spark, tmp_path, monkeypatch):
    dw = str(tmp_path / "dw")
    warehouse.run_nightly(spark, write_sources(str(tmp_path / "a")), dw)
    first = dashboard.publish_dashboard(spark, dw)
    assert first["kpis"].first().faturamento_brl == "R$ 1.535,01"
    assert [(r.tipo_culinaria, r.ticket_medio) for r in first["ticket_medio"].collect()][:2] == [("Carnes", D("650.00")), ("Japonesa", D("70.00"))]
    cube = {(r.mes, r.usuario_estado, r.tipo_culinaria): r for r in spark.newSession().table("dw.painel_cubo").collect() if r.por_mes and not r.por_estado and not r.por_culinaria}
    assert {k[0]: (r.n_pedidos, r.compradores) for k, r in cube.items()} == {dt.date(2026, 2, 1): (8, 3), dt.date(2026, 3, 1): (1, 1)}
    # A new version gets its own tables, and only its changed month is summed again.
    summed = []
    replace = dashboard.replace_parts
    monkeypatch.setattr(dashboard, "replace_parts", lambda df, *a, **k: (summed.extend(str(r.mes) for r in df.select("mes").distinct().collect()), replace(df, *a, **k)))
    warehouse.run_nightly(spark, write_sources(str(tmp_path / "b"), orders=[o for o in ORDERS if o[0] != 10] + [(30, 3, 4, "2026-03-05 10:00:00", 5.0, "Entregue")]), dw)
    second = dashboard.publish_dashboard(spark, dw)
    assert set(summed) == {"2026-03-01"}
    assert (first["kpis"].first().faturamento_total, second["kpis"].first().faturamento_total) == (D("1535.01"), D("1515.01"))
    # Reading them again computes nothing, so it works without the orders' totals.
    monkeypatch.setattr(dashboard, "refresh_totals", None)
    assert dashboard.publish_dashboard(spark, dw)["kpis"].first().total_pedidos == 9


def test_state_shares_come_from_the_stored_ranking(spark, tmp_path, monkeypatch):
    read, share = [], dashboard.revenue_share_by_state
    monkeypatch.setattr(dashboard, "revenue_share_by_state", lambda ranking: read.extend(ranking.inputFiles()) or share(ranking))
    counted = []
    monkeypatch.setattr(dashboard, "dealt", lambda df, rows, *keys: counted.append(rows) or df)
    dw = str(tmp_path / "dw")
    # Orders of a null or unknown user or restaurant count in the key figures only; the user without a state has no share.
    star = warehouse.star_from_raw(warehouse.ingest(spark, write_sources(str(tmp_path / "s"), orders=[
        *ORDERS, (20, None, 1, "2026-02-02 10:00:00", 5.0, "Entregue"), (21, 99, 1, "2026-02-02 10:00:00", 5.0, "Entregue"), (22, 1, None, "2026-02-02 10:00:00", 5.0, "Entregue"),
    ])).raw)
    version, _ = warehouse.write_star(spark, star, dw)
    tables = dashboard.dashboard_datasets(spark, version, f"{dw}/painel")
    assert read and all("/ranking_estados/" in name for name in read)
    assert counted[0] == 15
    assert tables["kpis"].first().faturamento_total == D("1550.01")
    assert {(r.usuario_estado, r.faturamento_total, r.share) for r in tables["participacao_estados"].collect()} == {
        ("SP", D("310.01"), 0.205303), ("RJ", D("1200.00"), 0.794697),
    }
    ranking = [(r.usuario_estado, r.restaurante_nome, r.faturamento_total) for r in tables["ranking_estados"].collect()]
    assert len(ranking) == 7 and {("SP", "Casa Azul", D("100.00")), (None, "Forno", D("25.00"))} <= set(ranking)


def test_dashboard_totals_forget_vanished_months(spark, tmp_path):
    store = str(tmp_path / "store")
    fact = lambda days: spark.createDataFrame([(i, 1, 1, dt.date.fromisoformat(d), D("2.50"), "Entregue") for i, d in enumerate(days)], "pedido_id long, usuario_id long, restaurante_id long, tempo_id date, valor_total decimal(18,2), status string")
    dashboard.refresh_totals(spark, fact(["2026-01-01", "2026-02-01"]), store)
    left = dashboard.refresh_totals(spark, fact(["2026-02-01", "2026-02-03"]), store).collect()
    assert [(str(r.mes), r.n, r.cents) for r in left] == [("2026-02-01", 2, 500)]
    assert dashboard.refresh_totals(spark, fact([]), store).count() == 0


def test_merge_reads_the_rows_again_only_to_find_stored_ranges(spark, tmp_path, monkeypatch):
    orders = spark.read.parquet(f"{write_sources(str(tmp_path / 's'), orders=[*ORDERS, ORDERS[0], (None, 1, 1, '2026-02-02 10:00:00', 5.0, 'x')])}/pedidos.parquet")
    listed, distinct = [], type(orders).distinct
    monkeypatch.setattr(type(orders), "distinct", lambda df: listed.append(df._jdf.queryExecution().analyzed().toString()) or distinct(df))
    scans = lambda: sum("Relation" in plan and "parquet" in plan for plan in listed)
    table = str(tmp_path / "merge")
    rows = lambda: sorted((tuple(r) for r in warehouse.merge_into(spark, orders, table).collect()), key=repr)
    first = rows()
    assert (len(first), scans()) == (13, 0)
    assert (rows(), scans()) == (first, 1)


def test_merge_writes_two_tables(spark, tmp_path):
    rows = [(1, 1, 1, "2026-02-02 10:00:00", 10.0, "Entregue"), (2, 1, 1, "not-a-date", 10.0, "Entregue")]
    columns = "id_pedido long, id_usuario long, id_restaurante long, data_pedido string, valor_total double, status string"
    table = fresh_path(spark, "merge-test")
    warehouse.merge_into(spark, spark.createDataFrame(rows, columns), table)
    # A second version sends order 1 to the quarantine with both its rows.
    warehouse.merge_into(spark, spark.createDataFrame([(1, 1, 1, "2026-02-02 10:00:00", 11.0, "Entregue")], columns), table)
    assert warehouse.merge_table(spark, table, "pedidos").count() == 0
    assert sorted(r.id_pedido for r in warehouse.merge_table(spark, table, "quarentena").collect()) == [1, 1, 2]
