"""Month filters, the calendar join and catalog tables."""

import datetime as dt

from pyspark.sql import functions as F

from comanda.operators.model import dim_date
from comanda.operators.relational import CALENDAR, MONTH_NUMBER, filter_month, join_calendar
from comanda.sources.tables import create_table_as, table_overwrite

DATES = [dt.date(2025, 12, 31), dt.date(2026, 1, 1), dt.date(2026, 1, 31), dt.date(2026, 2, 1), dt.date(2025, 2, 14)]


def _facts(spark):
    return spark.createDataFrame([(i, d) for i, d in enumerate(DATES)], "pedido_id long, tempo_id date")


def test_calendar_month_crosses_the_year(spark):
    got = filter_month(_facts(spark), "2026-01-15", -1, CALENDAR).collect()
    assert [r.tempo_id for r in got] == [dt.date(2025, 12, 31)]


def test_month_number_ignores_the_year_and_finds_nothing_before_january(spark):
    assert filter_month(_facts(spark), "2026-01-15", -1, MONTH_NUMBER).count() == 0
    feb = filter_month(_facts(spark), "2026-03-15", -1, MONTH_NUMBER).collect()
    assert sorted(r.tempo_id for r in feb) == [dt.date(2025, 2, 14), dt.date(2026, 2, 1)]


def test_join_calendar_exposes_month(spark):
    raw = _facts(spark).select(F.col("tempo_id").cast("timestamp_ntz").alias("data_pedido"))
    joined = join_calendar(_facts(spark), dim_date(raw))
    assert sorted((r.pedido_id, r.mes) for r in joined.collect()) == [(0, 12), (1, 1), (2, 1), (3, 2), (4, 2)]


def test_table_replacement_and_create_as(spark, tmp_path):
    first = spark.createDataFrame([(1, "a")], "id long, v string")
    second = spark.createDataFrame([(2, "b"), (3, "c")], "id long, v string")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS comanda_test LOCATION '{tmp_path}/db'")
    table_overwrite(first, "comanda_test.t")
    table_overwrite(second, "comanda_test.t")
    assert sorted(r.id for r in spark.table("comanda_test.t").collect()) == [2, 3]
    stored = create_table_as(spark, "comanda_test2", "u", second, location=f"{tmp_path}/u1")
    stored = create_table_as(spark, "comanda_test2", "u", first, location=f"{tmp_path}/u2")
    assert [tuple(r) for r in stored.collect()] == [(1, "a")]


def test_joins_rank_and_null_ordering(spark):
    from comanda.operators.relational import (
        anti_join,
        dense_rank_within,
        semi_join,
        sort_by_group_measure,
        sort_by_measure,
        star_join,
    )

    fact = spark.createDataFrame(
        [(1, 10, 100, 5.0), (2, 10, 101, 7.0), (3, 11, 100, 7.0), (4, None, 100, 1.0), (5, 12, 999, 2.0)],
        "pedido_id long, usuario_id long, restaurante_id long, v double",
    )
    users = spark.createDataFrame([(10, "SP"), (11, None), (12, "RJ")], "usuario_id long, usuario_estado string")
    rest = spark.createDataFrame([(100, "A"), (101, "B")], "restaurante_id long, nome string")
    joined = star_join(fact, [(users, "usuario_id"), (rest, "restaurante_id")])
    assert sorted(r.pedido_id for r in joined.collect()) == [1, 2, 3]
    assert sorted(r.usuario_id for r in semi_join(users, fact, "usuario_id").collect()) == [10, 11, 12]
    assert anti_join(users, fact.where("pedido_id < 3"), "usuario_id").count() == 2
    ranked = dense_rank_within(joined, "usuario_estado", "v").collect()
    assert sorted((r.usuario_estado or "", r.v, r.ranking) for r in ranked) == [("", 7.0, 1), ("SP", 5.0, 2), ("SP", 7.0, 1)]
    by_state = [r.usuario_estado for r in sort_by_group_measure(joined, "usuario_estado", "v").collect()]
    assert by_state == ["SP", "SP", None]
    with_null = spark.createDataFrame([(1.0,), (None,), (3.0,)], "m double")
    assert [r.m for r in sort_by_measure(with_null, "m").collect()] == [None, 3.0, 1.0]


def test_cluster_settings_scale_with_input():
    from comanda.session import cluster_conf

    big = cluster_conf(100 * 2**40, total_cores=8_000)
    small = cluster_conf(10 * 2**20, total_cores=8)
    assert int(big["spark.sql.shuffle.partitions"]) == 100 * 2**40 // (256 << 20)
    assert int(small["spark.sql.shuffle.partitions"]) == 16
    assert big["spark.sql.adaptive.skewJoin.enabled"] == "true"
