"""Sources land as Parquet, CSV or JSON and give the same star."""

import pytest

from comanda.plans import warehouse
from comanda.sources.files import csv_sink, json_array_sink
from comanda.sources.raw import read_orders, read_restaurants, read_users


def test_csv_and_json_sources_give_the_same_star(spark, small_dir, tmp_path):
    csv_sink(read_orders(spark, small_dir), f"{tmp_path}/pedidos.csv")
    csv_sink(read_restaurants(spark, small_dir), f"{tmp_path}/restaurantes.csv")
    json_array_sink(read_users(spark, small_dir), f"{tmp_path}/usuarios.json", 2, key="id_usuario")
    for table in (warehouse.fact_orders, warehouse.dim_restaurants, warehouse.dim_users):
        expected, got = table(spark, small_dir), table(spark, str(tmp_path))
        assert got.dtypes == expected.dtypes
        assert expected.count() > 0
        assert got.exceptAll(expected).isEmpty() and expected.exceptAll(got).isEmpty()


def test_a_missing_source_is_named(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="pedidos"):
        read_orders(spark, str(tmp_path))
