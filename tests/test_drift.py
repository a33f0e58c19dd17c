"""Drift of order amounts, against distributions compared value by value."""

import datetime as dt
import random

from comanda.plans import drift
from comanda.sources.parts import read_parts


def share(values, x):
    return sum(v <= x for v in values) / len(values)


def test_monthly_drift_matches_brute_force(spark, tmp_path):
    draw, table = random.Random(3), str(tmp_path / "amounts")
    rows = [(dt.date(2026, m, d), float(draw.randint(10, 60) * (2 if m == 3 else 1))) for m in (1, 2, 3, 6) for d in (1, 9, 28) for _ in range(25)]
    drift.store_daily_amounts(spark.createDataFrame(rows, "tempo_id date, valor_total double"), table)
    # A day that is loaded again replaces its own sketch only.
    again = [(dt.date(2026, 2, 9), 500.0)] * 3
    drift.store_daily_amounts(spark.createDataFrame(again, "tempo_id date, valor_total double"), table)
    rows = [r for r in rows if r[0] != again[0][0]] + again
    months = {m: [v for d, v in rows if d.month == m] for m in (1, 2, 3, 6)}
    found = {r.mes.month: r for r in drift.monthly_drift(read_parts(spark, table)).collect()}
    assert {m: r.pedidos for m, r in found.items()} == {m: len(v) for m, v in months.items()}
    for month, values in months.items():
        assert share(values, found[month].mediana) >= 0.5 and sum(v < found[month].mediana for v in values) <= len(values) / 2
        if month in (1, 6):
            assert found[month].distancia is None
        else:
            expected = max(abs(share(values, x) - share(months[month - 1], x)) for _, x in rows)
            assert abs(found[month].distancia - expected) <= 1 / drift.STEPS + 1e-9


def test_drift_of_the_extract(spark, small_dir):
    rows = drift.order_amount_drift(spark, small_dir).collect()
    assert rows and all(r.distancia is None or 0 <= r.distancia <= 1 for r in rows)
