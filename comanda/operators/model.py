"""The star schema: three dimensions, one fact, and the key checks that guard it."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from comanda.functions.money import to_cents
from comanda.functions.time import date_key, date_parts, weekday_name
from comanda.session import dealt

VIOLATION_COLUMNS = ("table_name", "column_name", "kind", "key_value", "n_rows")


@dataclass(frozen=True)
class Star:
    """The four star tables (restaurant, user and date dimensions, order fact)."""

    dim_restaurantes: DataFrame
    dim_usuarios: DataFrame
    dim_tempo: DataFrame
    fato_pedidos: DataFrame

    def tables(self) -> dict[str, DataFrame]:
        return {
            "dim_restaurantes": self.dim_restaurantes,
            "dim_usuarios": self.dim_usuarios,
            "dim_tempo": self.dim_tempo,
            "fato_pedidos": self.fato_pedidos,
        }


def dim_restaurants(raw_restaurants: DataFrame) -> DataFrame:
    """One row per raw restaurant, renamed; names and cuisines as stored."""
    return raw_restaurants.select(
        F.col("id_restaurante").alias("restaurante_id"),
        F.col("nome").alias("restaurante_nome"),
        F.col("tipo_culinaria"),
    )


def dim_users(raw_users: DataFrame) -> DataFrame:
    """One row per raw user, renamed, sign-up cut to a date.

    ``raw_users.data_cadastro`` must already be a parsed timestamp.
    """
    return raw_users.select(
        F.col("id_usuario").alias("usuario_id"),
        F.col("nome").alias("usuario_nome"),
        F.col("estado").alias("usuario_estado"),
        date_key("data_cadastro").alias("data_cadastro"),
    )


def dim_date(raw_orders: DataFrame) -> DataFrame:
    """Every calendar date with a raw order, with year, month, day and weekday.

    The date is de-duplicated first (a cheap aggregate over one column with
    map-side combining), and the calendar attributes are derived from the
    distinct dates only.
    """
    dates = raw_orders.select(date_key("data_pedido").alias("tempo_id")).distinct()
    year, month, day = date_parts("tempo_id")
    return dates.select(
        "tempo_id",
        year.alias("ano"),
        month.alias("mes"),
        day.alias("dia"),
        weekday_name("tempo_id").alias("dia_semana"),
    )


def fact_orders(raw_orders: DataFrame) -> DataFrame:
    """One row per raw order row: keys, date key, exact amount and status.

    Repeated rows stay repeated (the primary-key check reports them).
    """
    return raw_orders.select(
        F.col("id_pedido").alias("pedido_id"),
        F.col("id_usuario").alias("usuario_id"),
        F.col("id_restaurante").alias("restaurante_id"),
        date_key("data_pedido").alias("tempo_id"),
        to_cents("valor_total").alias("valor_total"),
        F.col("status"),
    )


def check_primary_key(df: DataFrame, key: str, rows: int | None = None) -> DataFrame:
    """Key values held by more than one row, plus NULL keys: ``key, n_rows``.

    A grouped count; only violations leave the
    aggregate, so the result is small when the key is healthy.  Nearly every row
    has a key of its own, so ``df`` is dealt by it.  ``rows`` is its size, which is
    counted if not given.
    """
    counts = dealt(df, df.count() if rows is None else rows, key).groupBy(key).agg(F.count(F.lit(1)).alias("n_rows"))
    return counts.where(F.col(key).isNull() | (F.col("n_rows") > 1)).select(
        F.col(key), F.col("n_rows").cast("bigint").alias("n_rows")
    )


def check_foreign_key(
    fact: DataFrame, dim: DataFrame, key: str, dim_key: str | None = None, rows: int | None = None
) -> DataFrame:
    """Non-NULL foreign key values with no parent row: ``key, n_rows``.

    Both tables' keys are dealt by key and counted together, so a task holds a
    bounded number of them however many parents there are.  A key that very many
    rows share keeps its task busy for longer, but takes no more memory.  NULL
    keys pass.  ``rows`` is the size of both tables, which is counted if not given.
    """
    children = fact.where(F.col(key).isNotNull()).select(key, F.lit(False).alias("_parent"))
    parents = dim.select(F.col(dim_key or key).alias(key), F.lit(True).alias("_parent"))
    keys = dealt(children.unionByName(parents), fact.count() + dim.count() if rows is None else rows, key)
    counts = keys.groupBy(key).agg(F.count(F.lit(1)).alias("n_rows"), F.bool_or("_parent").alias("_parent"))
    return counts.where(~F.col("_parent")).select(F.col(key), F.col("n_rows").cast("bigint").alias("n_rows"))


def _pk_rows(df: DataFrame, table: str, key: str, rows: int) -> DataFrame:
    viol = check_primary_key(df, key, rows)
    return viol.select(
        F.lit(table).alias("table_name"),
        F.lit(key).alias("column_name"),
        F.when(F.col(key).isNull(), F.lit("null_key")).otherwise(F.lit("duplicate_key")).alias("kind"),
        F.col(key).cast("string").alias("key_value"),
        F.col("n_rows"),
    )


def _fk_rows(fact: DataFrame, table: str, dim: DataFrame, key: str, rows: int) -> DataFrame:
    orphans = check_foreign_key(fact, dim, key, rows=rows)
    return orphans.select(
        F.lit(table).alias("table_name"),
        F.lit(key).alias("column_name"),
        F.lit("orphan").alias("kind"),
        F.col(key).cast("string").alias("key_value"),
        F.col("n_rows"),
    )


def star_violations(star: Star, foreign_keys: Sequence[tuple[str, str]] | None = None) -> DataFrame:
    """Every key violation of the star as one table.

    Primary keys: ``restaurante_id``, ``usuario_id``, ``tempo_id`` and
    ``pedido_id``.  Foreign keys of the fact: user and restaurant (the date
    key always has its parent, since the date dimension is derived from the
    fact's own dates).  Each table is counted once for all of its checks.
    """
    tables = star.tables()
    sizes = {name: df.count() for name, df in tables.items()}
    pks = {"dim_restaurantes": "restaurante_id", "dim_usuarios": "usuario_id", "dim_tempo": "tempo_id", "fato_pedidos": "pedido_id"}
    parts = [_pk_rows(tables[name], name, key, sizes[name]) for name, key in pks.items()]
    fks = foreign_keys or (("usuario_id", "dim_usuarios"), ("restaurante_id", "dim_restaurantes"))
    for key, dim_name in fks:
        parts.append(_fk_rows(star.fato_pedidos, "fato_pedidos", tables[dim_name], key, sizes["fato_pedidos"] + sizes[dim_name]))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
