"""The odd tables: NULLs, repeated rows and keys, and valid orders with unreadable times.

Reports that read order times must fail on them rather than drop rows;
reports that never read times must still give the SQL answer.
"""

import importlib
import os

import pytest

from compare import assert_same_rows
from conftest import duck_over

READS_TIMES = [
    ("comanda.plans.revenue", "daily_revenue"),
    ("comanda.plans.customers", "churned_users"),
    ("comanda.plans.customers", "user_order_summary"),
    ("comanda.plans.warehouse", "fact_orders"),
    ("comanda.plans.warehouse", "ingest_raw_orders"),
    ("comanda.plans.customers", "restaurant_cohort_retention"),
    ("comanda.plans.customers", "first_cuisine_repeat_rate"),
]

# Reports that read times, checked on the odd tables once the orders with
# unreadable times are left out.
READS_TIMES_READABLE = [
    ("comanda.plans.customers", "restaurant_cohort_retention"),
    ("comanda.plans.customers", "first_cuisine_repeat_rate"),
    ("comanda.plans.customers", "repeat_order_interval_by_cuisine"),
]

NO_TIMES = [
    ("comanda.plans.revenue", "avg_ticket_by_cuisine"),
    ("comanda.plans.revenue", "top_restaurants_by_state"),
    ("comanda.plans.revenue", "revenue_share_by_state"),
    ("comanda.plans.revenue", "delivered_kpis"),
    ("comanda.plans.revenue", "cancellation_rate_by_restaurant"),
    ("comanda.plans.customers", "user_favorite_cuisine"),
    ("comanda.plans.customers", "users_without_orders"),
    ("comanda.plans.customers", "state_cuisine_penetration"),
    ("comanda.plans.quality", "duplicate_order_report"),
    ("comanda.plans.quality", "order_quality_profile"),
    ("comanda.plans.quality", "pk_violations"),
    ("comanda.plans.quality", "fk_orphans"),
    ("comanda.plans.feed", "extract_feed_status_mismatch"),
    ("comanda.plans.feed", "order_status_upsert"),
    ("comanda.plans.warehouse", "merge_orders_upsert"),
    ("comanda.plans.estimates", "amount_outliers_by_cuisine"),
]


@pytest.fixture(scope="module")
def odd_dir(data_root):
    return os.path.join(data_root, "odd")


@pytest.mark.parametrize("module,name", READS_TIMES, ids=[n for _, n in READS_TIMES])
def test_unreadable_times_fail_the_report(spark, odd_dir, module, name):
    with pytest.raises(Exception):
        getattr(importlib.import_module(module), name)(spark, odd_dir).collect()


@pytest.mark.parametrize("module,name", NO_TIMES, ids=[n for _, n in NO_TIMES])
def test_reports_without_times_match_sql(spark, odd_dir, module, name):
    mod = importlib.import_module(module)
    rows = getattr(mod, name)(spark, odd_dir).collect()
    assert_same_rows(rows, duck_over(odd_dir).execute(getattr(mod, name.upper() + "_SQL")).fetchall())


@pytest.fixture(scope="module")
def readable_dir(odd_dir, tmp_path_factory):
    import duckdb

    out = str(tmp_path_factory.mktemp("odd_readable"))
    con = duckdb.connect()
    for name in os.listdir(odd_dir):
        if not name.endswith(".parquet"):
            continue
        src, dst = os.path.join(odd_dir, name), os.path.join(out, name)
        keep = "TRUE"
        if name == "pedidos.parquet":
            keep = "try_strptime(data_pedido, '%Y-%m-%d %H:%M:%S') IS NOT NULL"
        con.execute(f"COPY (SELECT * FROM read_parquet('{src}') WHERE {keep}) TO '{dst}' (FORMAT PARQUET)")
    return out


@pytest.mark.parametrize("module,name", READS_TIMES_READABLE, ids=[n for _, n in READS_TIMES_READABLE])
def test_time_reports_on_readable_odd_rows_match_sql(spark, readable_dir, module, name):
    mod = importlib.import_module(module)
    rows = getattr(mod, name)(spark, readable_dir).collect()
    assert_same_rows(rows, duck_over(readable_dir).execute(getattr(mod, name.upper() + "_SQL")).fetchall())
