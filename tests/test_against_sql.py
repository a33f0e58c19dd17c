"""Every report that SQL can state is compared with DuckDB over the same Parquet sources."""

import importlib

import pytest

from compare import assert_same_rows

MODULES = [
    "comanda.plans.revenue",
    "comanda.plans.customers",
    "comanda.plans.quality",
    "comanda.plans.feed",
    "comanda.plans.warehouse",
    "comanda.plans.exports",
    "comanda.plans.shared",
    "comanda.plans.dashboard",
    "comanda.plans.activity",
    "comanda.plans.estimates",
    "comanda.streaming.jobs",
]


def _cases():
    for name in MODULES:
        mod = importlib.import_module(name)
        for attr in dir(mod):
            query = attr[:-4].lower()
            fn = getattr(mod, query, None)
            if attr.endswith("_SQL") and not attr.startswith("_") and getattr(fn, "__module__", None) == name:
                yield pytest.param(mod, attr[:-4].lower(), getattr(mod, attr), id=attr[:-4].lower())


@pytest.mark.parametrize("mod,query,sql", list(_cases()))
def test_matches_sql(spark, small_dir, duck_small, mod, query, sql):
    rows = getattr(mod, query)(spark, small_dir).collect()
    assert_same_rows(rows, duck_small.execute(sql).fetchall())
