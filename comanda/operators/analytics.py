"""The business questions over the star: ticket, ranking, KPIs and churn.

Every function takes warehouse-shaped DataFrames:

* ``fact``: ``pedido_id, usuario_id, restaurante_id, valor_total`` (exact
  ``DECIMAL(18,2)``), ``status`` and, for time-based reports, ``tempo_id``;
* ``dim_restaurantes``: ``restaurante_id, restaurante_nome, tipo_culinaria``;
* ``dim_usuarios``: ``usuario_id, usuario_nome, usuario_estado``.

Revenue is summed as whole cents (``BIGINT``), which is exact and cheaper
than decimal sums, and converted back to ``DECIMAL(18,2)`` at the end.
Aggregates are pushed below the dimension joins wherever the grouping allows,
so the joins see one row per key instead of one per order, and a restaurant
or user holding a large share of orders collapses in the map-side combine.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from comanda.functions.money import CENTS, cents_as_long, rounded_mean
from comanda.functions.validity import DELIVERED
from comanda.operators.relational import (
    CALENDAR,
    MONTH_NUMBER,
    dense_rank_within,
    filter_status,
    month_predicate,
    semi_join,
    sort_by_group_measure,
    sort_by_measure,
)

CHURN_LABEL = "Churn Estimado"


def cents_to_money(col: str | Column) -> Column:
    """Whole cents (``BIGINT``) -> ``DECIMAL(18,2)``."""
    c = F.col(col) if isinstance(col, str) else col
    return (c.cast("decimal(20,0)") / F.lit(100)).cast(CENTS)


def delivered_totals(fact: DataFrame, keys: Sequence[str], status: str = DELIVERED) -> DataFrame:
    """Delivered orders per ``keys``: ``cents`` (sum) and ``n`` (row count)."""
    return (
        filter_status(fact, status)
        .groupBy(*keys)
        .agg(
            F.sum(cents_as_long("valor_total")).alias("cents"),
            F.count(F.lit(1)).alias("n"),
        )
    )


def _regroup(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    return df.groupBy(*keys).agg(F.sum("cents").alias("cents"), F.sum("n").alias("n"))


def delivered_kpis(fact: DataFrame) -> DataFrame:
    """One row: delivered order count and revenue (NULL revenue when none)."""
    d = filter_status(fact)
    agg = d.agg(
        F.count(F.lit(1)).alias("total_pedidos"),
        F.sum(cents_as_long("valor_total")).alias("cents"),
    )
    return agg.select(
        F.col("total_pedidos").cast("bigint").alias("total_pedidos"),
        cents_to_money("cents").alias("faturamento_total"),
    )


def avg_ticket_by_cuisine(fact: DataFrame, dim_restaurantes: DataFrame) -> DataFrame:
    """Rounded mean and count of delivered orders per cuisine, highest mean first.

    Totals are formed per restaurant before the join, so the join and the
    cuisine aggregate see one row per restaurant.
    """
    per_restaurant = delivered_totals(fact, ["restaurante_id"])
    joined = per_restaurant.join(
        dim_restaurantes.select("restaurante_id", "tipo_culinaria"), "restaurante_id"
    )
    per_cuisine = _regroup(joined, ["tipo_culinaria"])
    out = per_cuisine.select(
        "tipo_culinaria",
        rounded_mean("cents", "n").alias("ticket_medio"),
        F.col("n").cast("bigint").alias("total_pedidos"),
    )
    return sort_by_measure(out, "ticket_medio")


def _state_restaurant_revenue(
    fact: DataFrame, dim_usuarios: DataFrame, dim_restaurantes: DataFrame
) -> DataFrame:
    per_pair = delivered_totals(fact, ["usuario_id", "restaurante_id"])
    joined = per_pair.join(dim_usuarios.select("usuario_id", "usuario_estado"), "usuario_id").join(
        dim_restaurantes.select("restaurante_id", "restaurante_nome"), "restaurante_id"
    )
    return _regroup(joined, ["usuario_estado", "restaurante_nome"])


def revenue_by_state_restaurant(
    fact: DataFrame, dim_usuarios: DataFrame, dim_restaurantes: DataFrame, *, sort: bool = True
) -> DataFrame:
    """Delivered revenue per (buyer state, restaurant name).

    Restaurants sharing a name merge; a NULL state is its own group.  Sorted by
    state ascending (NULL last), then revenue descending.
    """
    rev = _state_restaurant_revenue(fact, dim_usuarios, dim_restaurantes).select(
        "usuario_estado",
        "restaurante_nome",
        cents_to_money("cents").alias("faturamento_total"),
    )
    return sort_by_group_measure(rev, "usuario_estado", "faturamento_total") if sort else rev


def revenue_by_state(revenue: DataFrame) -> DataFrame:
    """Re-aggregate state-and-restaurant revenue per state, leaving out NULL states."""
    return (
        revenue.where(F.col("usuario_estado").isNotNull())
        .groupBy("usuario_estado")
        .agg(F.sum("faturamento_total").cast(CENTS).alias("faturamento_total"))
    )


def revenue_share_by_state(revenue: DataFrame) -> DataFrame:
    """Each non-NULL state's revenue and its share of the total, to six places.

    The total is a scalar subquery over the per-state rows, so no window
    pulls the table into a single partition.
    """
    by_state = revenue_by_state(revenue)
    total = by_state.agg(F.sum("faturamento_total").alias("t")).scalar()
    share = F.round(F.try_divide(F.col("faturamento_total"), total), 6).cast("double")
    return by_state.select("usuario_estado", "faturamento_total", share.alias("share"))


def top_restaurants_by_state(
    fact: DataFrame, dim_usuarios: DataFrame, dim_restaurantes: DataFrame, n: int = 3
) -> DataFrame:
    """Restaurant names with the top ``n`` distinct revenues in each buyer state.

    Dense rank, so ties share a place and a state can return more than ``n``
    rows.  The window runs over per-(state, name) aggregates and Spark adds a
    group-limit below its shuffle, so each state's sort sees few rows.
    """
    rev = revenue_by_state_restaurant(fact, dim_usuarios, dim_restaurantes, sort=False)
    ranked = dense_rank_within(rev, "usuario_estado", "faturamento_total")
    return ranked.where(F.col("ranking") <= n)


def monthly_buyers(
    fact: DataFrame,
    as_of: str | dt.date | Column,
    offset: int = 0,
    mode: str = CALENDAR,
) -> DataFrame:
    """Distinct non-NULL users with an order (any status) in the chosen month."""
    return (
        fact.where(month_predicate("tempo_id", as_of, offset, mode) & F.col("usuario_id").isNotNull())
        .select("usuario_id")
        .distinct()
    )


def churned_users(
    fact: DataFrame,
    dim_usuarios: DataFrame,
    as_of: str | dt.date | Column,
    mode: str = MONTH_NUMBER,
) -> DataFrame:
    """Users who ordered in the previous month but not in ``as_of``'s month.

    ``mode='month_number'`` compares month numbers only (January finds no
    previous month); ``mode='calendar'`` compares real calendar months.
    Namesakes give identical rows, which are kept.  The orders are read once.
    """
    before, now = (month_predicate("tempo_id", as_of, offset, mode) for offset in (-1, 0))
    buyers = fact.where(F.col("usuario_id").isNotNull() & (before | now)).groupBy("usuario_id")
    lost = buyers.agg(F.max(now).alias("back")).where(~F.col("back")).select("usuario_id")
    users = semi_join(dim_usuarios, lost, "usuario_id")
    return users.select(
        "usuario_nome",
        "usuario_estado",
        F.lit(CHURN_LABEL).alias("status_retencao"),
    )
