"""Hand-worked results on the small fixture: ties, namesakes, NULLs, half cents, January."""

import datetime as dt
import decimal

import pytest

from comanda.plans import customers, quality, revenue, warehouse
from fixture import ORDERS, write_sources

D = decimal.Decimal


@pytest.fixture(scope="module")
def src(tmp_path_factory):
    return write_sources(str(tmp_path_factory.mktemp("golden")))


def test_cleaning_audit_counts_dirty_rows_without_reading_times(spark, src):
    row = quality.cleaning_audit(spark, src).first()
    assert (row.rows_in, row.rows_kept, row.rows_removed) == (17, 12, 5)


def test_ingest_drops_bad_rows_before_parsing_times(spark, src):
    rows = warehouse.ingest_raw_orders(spark, src).collect()
    assert sorted(r.id_pedido for r in rows) == list(range(1, 13))
    assert all(isinstance(r.data_pedido, dt.datetime) for r in rows)


def test_date_dimension_pads_weekday(spark, src):
    rows = {r.tempo_id: r for r in warehouse.dim_date(spark, src).collect()}
    assert len(rows) == 10
    assert rows[dt.date(2026, 2, 2)].dia_semana == "Monday   "
    assert rows[dt.date(2026, 2, 4)].dia_semana == "Wednesday"


def test_kpis_and_currency_text(spark, src):
    row = revenue.kpi_report_text(spark, src).first()
    assert row.total_pedidos == 9
    assert row.faturamento_total == D("1535.01")
    assert row.faturamento_brl == "R$ 1.535,01"
    assert row.faturamento_texto == "R$ 1535.01"


def test_average_ticket_rounds_exact_mean_half_up_and_sorts(spark, src):
    rows = [(r.tipo_culinaria, r.ticket_medio, r.total_pedidos) for r in revenue.avg_ticket_by_cuisine(spark, src).collect()]
    assert rows == [
        ("Carnes", D("650.00"), 2),
        ("Japonesa", D("70.00"), 1),
        ("Pizza", D("38.33"), 3),
        ("Padaria", D("20.00"), 1),
        ("Saudável", D("15.01"), 2),
    ]


def test_state_restaurant_revenue_order_and_null_state(spark, src):
    rows = revenue.revenue_by_state_restaurant(spark, src).collect()
    assert len(rows) == 7
    assert rows[0].usuario_estado == "RJ"
    assert [r.usuario_estado for r in rows[1:6]] == ["SP"] * 5
    assert rows[-1].usuario_estado is None
    sp = [r.faturamento_total for r in rows[1:6]]
    assert sp == sorted(sp, reverse=True)


def test_top_three_uses_dense_rank_with_ties(spark, src):
    got = {(r.usuario_estado, r.restaurante_nome): (r.faturamento_total, r.ranking)
           for r in revenue.top_restaurants_by_state(spark, src).collect()}
    assert got == {
        ("SP", "Brasa"): (D("100.00"), 1),
        ("SP", "Casa Azul"): (D("100.00"), 1),
        ("SP", "Forno"): (D("60.00"), 2),
        ("SP", "Horta"): (D("30.01"), 3),
        ("RJ", "Brasa"): (D("1200.00"), 1),
        (None, "Forno"): (D("25.00"), 1),
    }


def test_state_share_leaves_out_null_state(spark, src):
    got = {r.usuario_estado: (r.faturamento_total, r.share) for r in revenue.revenue_share_by_state(spark, src).collect()}
    assert got == {"RJ": (D("1200.00"), 0.794697), "SP": (D("310.01"), 0.205303)}


@pytest.mark.parametrize(
    "as_of,calendar,expected",
    [
        ("2026-03-15", False, ["Bia Reis", "Lia Prado", "Lia Prado"]),
        ("2026-03-15", True, ["Lia Prado", "Lia Prado"]),
        ("2026-01-15", False, []),
        ("2026-01-15", True, ["Bia Reis"]),
    ],
)
def test_churn_modes_keep_namesakes(spark, src, as_of, calendar, expected):
    fn = customers.churned_users_calendar if calendar else customers.churned_users
    rows = fn(spark, src, as_of)
    assert sorted(r.usuario_nome for r in rows.collect()) == expected
    assert all(r.status_retencao == "Churn Estimado" for r in rows.collect())


def test_star_is_clean_and_published(spark, src, tmp_path):
    assert warehouse.build_warehouse(spark, src, str(tmp_path / "dw")).count() == 0
    assert warehouse.published_version(spark, str(tmp_path / "dw")) is not None


def test_repeated_order_fails_build_and_keeps_previous_star(spark, tmp_path):
    good = write_sources(str(tmp_path / "good"))
    bad = write_sources(str(tmp_path / "bad"), orders=ORDERS + [ORDERS[0]])
    dw = str(tmp_path / "dw")
    first = warehouse.run_nightly(spark, good, dw)
    with pytest.raises(warehouse.WarehouseKeyViolation) as err:
        warehouse.run_nightly(spark, bad, dw)
    viol = err.value.violations.collect()
    assert [(v.table_name, v.kind, v.key_value, v.n_rows) for v in viol] == [("fato_pedidos", "duplicate_key", "1", 2)]
    assert warehouse.published_version(spark, dw) == first.version_dir
    assert warehouse.read_published_star(spark, dw).fato_pedidos.count() == 12


def test_orphan_user_is_reported(spark, tmp_path):
    src = write_sources(str(tmp_path / "s"), orders=ORDERS + [(18, 99, 1, "2026-02-02 10:00:00", 10.0, "Entregue")])
    rows = quality.fk_orphans(spark, src).collect()
    assert [(r.column_name, r.key_value, r.n_rows) for r in rows] == [("usuario_id", 99, 1)]


def test_bad_time_on_kept_order_fails_the_load(spark, tmp_path):
    src = write_sources(str(tmp_path / "s"), orders=ORDERS + [(18, 1, 1, "not-a-date", 10.0, "Entregue")])
    with pytest.raises(Exception, match="not-a-date"):
        warehouse.ingest_raw_orders(spark, src)


def test_all_cancelled_gives_null_revenue_and_empty_rankings(spark, tmp_path):
    cancelled = [o[:5] + ("Cancelado",) for o in ORDERS]
    src = write_sources(str(tmp_path / "s"), orders=cancelled)
    kpi = revenue.kpi_report_text(spark, src).first()
    assert (kpi.total_pedidos, kpi.faturamento_total, kpi.faturamento_brl) == (0, None, None)
    assert revenue.avg_ticket_by_cuisine(spark, src).count() == 0
    assert revenue.top_restaurants_by_state(spark, src).count() == 0


def test_mean_is_not_double_rounded(spark, tmp_path):
    orders = [(i, 1, 1, "2026-02-02 10:00:00", 15.01, "Entregue") for i in range(10_000)]
    orders += [(20_000 + i, 1, 1, "2026-02-02 10:00:00", 15.00, "Entregue") for i in range(10_001)]
    src = write_sources(str(tmp_path / "s"), orders=orders)
    assert revenue.avg_ticket_by_cuisine(spark, src).first().ticket_medio == D("15.00")


def test_latest_clean_rebuild_is_the_published_one(spark, src, tmp_path):
    dw = str(tmp_path / "dw")
    first = warehouse.run_nightly(spark, src, dw)
    second = warehouse.run_nightly(spark, src, dw)
    assert first.version_dir != second.version_dir
    assert warehouse.published_version(spark, dw) == second.version_dir
    assert warehouse.read_published_star(spark, dw).dim_tempo.count() == 10


def test_restaurant_cohort_retention(spark, src):
    rows = {
        (r.restaurante_id, r.coorte, r.meses): (r.retidos, r.tamanho_coorte, r.taxa_retencao)
        for r in customers.restaurant_cohort_retention(spark, src).collect()
    }
    feb25, feb26, mar26 = dt.date(2025, 2, 1), dt.date(2026, 2, 1), dt.date(2026, 3, 1)
    assert rows == {
        # User 5 first ordered at restaurant 1 in Feb 2025 and came back in December.
        (1, feb25, 0): (1, 1, 1.0),
        (1, feb25, 10): (1, 1, 1.0),
        (1, feb26, 0): (1, 1, 1.0),
        (2, feb26, 0): (1, 1, 1.0),
        # Two orders in one month are one active month.
        (3, feb26, 0): (1, 1, 1.0),
        # Users 1 and 3 are new at restaurant 4 in February; user 3 returns
        # in March with a cancelled order, which still counts.
        (4, feb26, 0): (2, 2, 1.0),
        (4, feb26, 1): (1, 2, 0.5),
        (5, feb26, 0): (1, 1, 1.0),
        (5, mar26, 0): (1, 1, 1.0),
        (6, feb26, 0): (1, 1, 1.0),
    }


def test_first_cuisine_repeat_rate(spark, src):
    rows = {
        r.tipo_culinaria: (r.compradores, r.recompraram, r.taxa_recompra)
        for r in customers.first_cuisine_repeat_rate(spark, src).collect()
    }
    # Users 1 and 4 start with pizza (restaurants 1 and 5) and only user 1
    # comes back; user 2 starts with Japanese, user 3 with Carnes and never
    # returns.  User 5 has no delivered order.
    assert rows == {"Pizza": (2, 1, 0.5), "Japonesa": (1, 1, 1.0), "Carnes": (1, 0, 0.0)}


def test_state_cuisine_penetration(spark, src):
    rows = {
        (r.usuario_estado, r.tipo_culinaria): (r.compradores, r.compradores_estado, r.penetracao)
        for r in customers.state_cuisine_penetration(spark, src).collect()
    }
    # SP has two buyers (users 1 and 2, who never share a cuisine); user 4
    # has no state, which is its own group.
    assert rows == {
        ("SP", "Pizza"): (1, 2, 0.5),
        ("SP", "Carnes"): (1, 2, 0.5),
        ("SP", "Padaria"): (1, 2, 0.5),
        ("SP", "Japonesa"): (1, 2, 0.5),
        ("SP", "Saudável"): (1, 2, 0.5),
        ("RJ", "Carnes"): (1, 1, 1.0),
        (None, "Pizza"): (1, 1, 1.0),
    }


def test_repeat_order_interval_counts_same_day_orders(spark, src):
    rows = {
        r.tipo_culinaria: (r.n_intervalos, r.mediana_dias, r.media_dias)
        for r in customers.repeat_order_interval_by_cuisine(spark, src).collect()
    }
    # User 2's two Saudável orders share a day (a 0-day gap); user 1 orders
    # pizza on 2 and 5 February.  Carnes orders come from different users.
    assert rows == {"Saudável": (1, 0.0, 0.0), "Pizza": (1, 3.0, 3.0)}


def test_a_bad_time_fails_reports_that_keep_no_row(spark, tmp_path):
    # Made-up orders: none was delivered, and one has no readable time.
    orders = [(1, 1, 1, "2026-02-02 10:00:00", 30.0, "Cancelado"), (2, 1, 1, "soon", 20.0, "Cancelado")]
    folder = write_sources(str(tmp_path / "src"), orders=orders)
    for report in (revenue.daily_revenue, revenue.weekday_hour_heatmap, revenue.rolling_7day_revenue, revenue.monthly_revenue_growth):
        with pytest.raises(Exception, match="missing time"):
            report(spark, folder).collect()


def test_lifetime_value_fills_months_without_revenue(spark, tmp_path):
    orders = [
        (1, 1, 1, "2026-01-05 10:00:00", 30.0, "Entregue"), (2, 2, 1, "2026-01-09 10:00:00", 10.0, "Entregue"),
        (3, 1, 1, "2026-03-01 00:00:00", 5.0, "Entregue"), (4, 3, 1, "2026-03-02 10:00:00", 7.0, "Entregue"),
        (5, 3, 1, "2025-12-02 10:00:00", 9.0, "Cancelado"), (6, None, 1, "2026-04-02 10:00:00", 9.0, "Entregue"),
    ]
    found = customers.buyer_lifetime_value(spark, write_sources(str(tmp_path / "src"), orders=orders)).collect()
    got = sorted((r.coorte.month, r.meses, r.compradores, float(r.faturamento_acumulado), r.valor_por_comprador) for r in found)
    assert got == [(1, 0, 2, 40.0, 20.0), (1, 1, 2, 40.0, 20.0), (1, 2, 2, 45.0, 22.5), (3, 0, 1, 7.0, 7.0)]


def test_cuisine_affinity_ignores_case_and_accents(spark, tmp_path):
    restaurants = [(1, "A", "SAUDÁVEL"), (2, "B", "Saudavel "), (3, "C", "Pizza"), (4, "D", None)]
    orders = [(i, u, r, "2026-01-05 10:00:00", 30.0, "Entregue") for i, (u, r) in enumerate([(1, 1), (1, 2), (1, 3), (2, 2), (3, 3), (3, 4), (4, 1)])]
    folder = write_sources(str(tmp_path / "src"), orders=orders, restaurants=restaurants)
    found = [tuple(r) for r in customers.cuisine_affinity(spark, folder).collect()]
    assert found == [("pizza", "saudavel", 2, 3, 1, 4 / 6)]
