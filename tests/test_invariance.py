"""No result depends on the session time zone or on the number of shuffle partitions."""

import pytest

from comanda.plans import customers, feed, quality, revenue

REPORTS = [
    revenue.daily_revenue,
    revenue.weekday_hour_heatmap,
    customers.rfm_scores,
    quality.late_order_report,
    feed.feed_arrival_lag,
    feed.status_transition_counts,
]


def snapshot(spark, small_dir):
    return {fn.__name__: sorted((tuple(r) for r in fn(spark, small_dir).collect()), key=repr) for fn in REPORTS}


@pytest.fixture(scope="module")
def baseline(spark, small_dir):
    return snapshot(spark, small_dir)


@pytest.mark.parametrize(
    "settings",
    [
        {"spark.sql.session.timeZone": "America/Sao_Paulo"},
        {"spark.sql.session.timeZone": "America/New_York"},
        {"spark.sql.shuffle.partitions": "3"},
    ],
    ids=["sao_paulo", "new_york", "three_partitions"],
)
def test_same_results(spark, small_dir, baseline, settings):
    previous = {k: spark.conf.get(k) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        assert snapshot(spark, small_dir) == baseline
    finally:
        for k, v in previous.items():
            spark.conf.set(k, v)
