"""User histories, daily files, active users and waiting times, on rows that the tests make up."""

import datetime as dt
import decimal
import random

import pytest
from pyspark.sql import functions as F

from comanda.plans import activity, daily, history
from comanda.sources.parts import read_parts

D, day = decimal.Decimal, dt.date.fromisoformat


def test_user_history_follows_the_lists(spark, tmp_path):
    table = str(tmp_path / "h")
    users = lambda *rows: spark.createDataFrame(rows, "usuario_id long, usuario_estado string")
    assert history.add_user_list(spark, users((1, "SP"), (2, None), (3, "RJ")), "2026-01-01", table)
    assert history.add_user_list(spark, users((1, "SP"), (2, "MG"), (4, "BA")), "2026-02-01", table)
    assert not history.add_user_list(spark, users((1, "XX")), "2026-02-01", table)
    assert history.add_user_list(spark, users((1, "SP"), (2, "MG"), (3, "RJ")), "2026-03-01", table)
    fact = spark.createDataFrame(
        [(1, 2, 1, day("2026-01-31"), D("5.00"), "Entregue"), (2, 2, 1, day("2026-02-01"), D("7.00"), "Entregue"), (3, 2, 1, day("2026-02-01"), D("9.00"), "Em Rota")],
        "pedido_id long, usuario_id long, restaurante_id long, tempo_id date, valor_total decimal(18,2), status string",
    )
    found = history.revenue_by_state_held(history.read_history(spark, table), fact).collect()
    assert sorted((r[0], str(r[2]), r[1], str(r[3]), r[4], float(r[5])) for r in found) == [
        (1, "2026-01-01", "SP", "None", 0, 0.0), (2, "2026-01-01", None, "2026-02-01", 1, 5.0), (2, "2026-02-01", "MG", "None", 1, 7.0),
        (3, "2026-01-01", "RJ", "2026-02-01", 0, 0.0), (3, "2026-03-01", "RJ", "None", 0, 0.0), (4, "2026-02-01", "BA", "2026-03-01", 0, 0.0),
    ]


def test_daily_files_are_taken_in_once(spark, tmp_path, monkeypatch):
    table = str(tmp_path / "d")
    files = lambda *rows: spark.createDataFrame([(i, day(d), D(v), s) for i, (d, v, s) in enumerate(rows)], "pedido_id long, dia date, valor_total decimal(18,2), status string")
    first = files(("2026-01-01", "2.00", "Entregue"), ("2026-01-02", "3.00", "Cancelado"))
    second = files(("2026-01-01", "2.50", "Entregue"), ("2026-01-02", "3.00", "Cancelado"), ("2026-01-03", "1.00", "Entregue"))
    daily.take_in(spark, first, 1, table)
    # The second load stops between its log and the table, and is run again.
    replace = daily.replace_parts
    def stop(df, target, part):
        if target.endswith("dias"):
            raise RuntimeError("stop")
        replace(df, target, part)
    monkeypatch.setattr(daily, "replace_parts", stop)
    with pytest.raises(RuntimeError):
        daily.take_in(spark, second, 2, table)
    monkeypatch.setattr(daily, "replace_parts", replace)
    log = daily.take_in(spark, second, 2, table)
    assert {str(r.dia): r.situacao for r in log.collect()} == {"2026-01-01": "alterada", "2026-01-02": "inalterada", "2026-01-03": "nova"}
    assert {r.situacao for r in daily.take_in(spark, second, 3, table).collect()} == {"inalterada"}
    rows = daily.daily_orders(spark, table).orderBy("dia").collect()
    assert [(r.carga, r.n_pedidos, r.n_entregues, float(r.faturamento_total)) for r in rows] == [(2, 1, 1, 2.5), (1, 1, 0, 0.0), (2, 1, 1, 1.0)]


def test_active_users_from_stored_days(spark, tmp_path):
    table, draw = str(tmp_path / "a"), random.Random(2)
    orders = [(draw.randrange(3000), day("2026-01-01") + dt.timedelta(draw.choice([*range(20), 35, 60]))) for _ in range(9000)]
    fact = lambda rows: spark.createDataFrame(rows, "usuario_id long, tempo_id date")
    activity.store_daily_buyers(fact(orders + [(None, day("2026-01-01"))]), table)
    # A late order changes its own day.
    late = day("2026-01-05")
    orders.append((99_999, late))
    activity.store_daily_buyers(fact([o for o in orders if o[1] == late]), table)
    rows = activity.rolling_actives(read_parts(spark, table)).collect()
    assert len(rows) == 61
    exact = lambda end, n: len({u for u, d in orders if end - dt.timedelta(n) < d <= end})
    for r in rows:
        for n in (1, 7, 30):
            wanted = exact(r.dia, n)
            assert abs(r[f"ativos_{n}d"] - wanted) <= max(2, 0.05 * wanted) and (r[f"ativos_{n}d"] > 0) == (wanted > 0)
    found = activity.active_users(read_parts(spark, table), "2026-01-03", "2026-02-10")
    assert abs(found / len({u for u, d in orders if day("2026-01-03") <= d <= day("2026-02-10")}) - 1) < 0.05
