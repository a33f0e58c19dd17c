"""Estimates stay within their stated error bounds against exact answers."""

import math
import os

import pytest
from pyspark.sql import functions as F

from comanda.plans import estimates
from comanda.plans.inputs import order_fact, restaurants_dim
from conftest import duck_over


@pytest.fixture(scope="module")
def mid_dir(data_root):
    return os.path.join(data_root, "sf0.01")


def test_distinct_buyers_within_ten_percent(spark, mid_dir):
    got = {r.restaurante_id: r.compradores for r in estimates.approx_distinct_buyers_by_restaurant(spark, mid_dir).collect()}
    exact = dict(duck_over(mid_dir).execute(estimates.EXACT_DISTINCT_BUYERS_BY_RESTAURANT_SQL).fetchall())
    assert got.keys() == exact.keys()
    assert all(abs(got[k] - exact[k]) <= 0.1 * exact[k] for k in exact)


def test_quantiles_rank_within_one_percent(spark, mid_dir):
    got = {r.tipo_culinaria: r for r in estimates.approx_ticket_quantiles_by_cuisine(spark, mid_dir).collect()}
    fact = order_fact(spark, mid_dir).where(F.col("status") == "Entregue")
    rows = fact.join(restaurants_dim(spark, mid_dir), "restaurante_id").select(
        "tipo_culinaria", F.col("valor_total").cast("double").alias("v")
    ).collect()
    groups = {}
    for r in rows:
        groups.setdefault(r.tipo_culinaria, []).append(r.v)
    assert got.keys() == groups.keys()
    for cuisine, values in groups.items():
        values.sort()
        n = len(values)
        assert got[cuisine].n_pedidos == n
        for q, est in ((0.5, got[cuisine].p50), (0.9, got[cuisine].p90)):
            target = math.ceil(q * n)
            lo = sum(1 for v in values if v < est) + 1
            hi = sum(1 for v in values if v <= est)
            assert est in values
            assert min(abs(rank - target) for rank in range(lo, hi + 1)) <= 0.01 * n


def test_heavy_hitters_meet_the_share_bounds(spark, mid_dir):
    got = {r.restaurante_id: r.n_estimado for r in estimates.approx_heavy_hitter_restaurants(spark, mid_dir).collect()}
    fact = order_fact(spark, mid_dir).where((F.col("status") == "Entregue") & F.col("restaurante_id").isNotNull())
    counts = {r.restaurante_id: r["count"] for r in fact.groupBy("restaurante_id").count().collect()}
    total = sum(counts.values())
    for rid, c in counts.items():
        if c >= 0.01 * total:
            assert rid in got
        if c < 0.009 * total:
            assert rid not in got
    assert all(abs(got[r] - counts[r]) <= 0.001 * total for r in got)


def test_sampled_interval_covers_the_true_state_totals_mostly(spark, mid_dir):
    est = {r.usuario_estado: r for r in estimates.sampled_revenue_estimate(spark, mid_dir, fraction=0.2).collect()}
    fact = order_fact(spark, mid_dir).where(F.col("status") == "Entregue")
    from comanda.plans.inputs import users_dim

    truth = {
        r.usuario_estado: float(r.t)
        for r in fact.join(users_dim(spark, mid_dir), "usuario_id").groupBy("usuario_estado").agg(F.sum("valor_total").alias("t")).collect()
    }
    assert set(truth) <= set(est)
    covered = [k for k, r in est.items() if r.ic_inferior <= truth.get(k, 0.0) <= r.ic_superior]
    # A 95% interval per state: most states must be covered.
    assert len(covered) >= 0.8 * len(est)
