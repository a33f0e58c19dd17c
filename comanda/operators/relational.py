"""Filters, joins, ranking and sorting shared by the reports."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from comanda.functions.validity import DELIVERED

MONTH_NUMBER = "month_number"
CALENDAR = "calendar"


def as_date(value: str | dt.date | Column) -> Column:
    """A date parameter as a Column (``'2026-03-15'``, a ``date`` or a Column)."""
    if isinstance(value, Column):
        return value.cast("date")
    if isinstance(value, dt.datetime):
        value = value.date()
    if isinstance(value, dt.date):
        value = value.isoformat()
    return F.to_date(F.lit(value))


def filter_status(fact: DataFrame, status: str = DELIVERED, col: str = "status") -> DataFrame:
    """Rows whose status is exactly ``status`` (case and white space matter)."""
    return fact.where(F.col(col) == F.lit(status))


def month_predicate(
    date_col: str | Column,
    as_of: str | dt.date | Column,
    offset: int = 0,
    mode: str = CALENDAR,
) -> Column:
    """Is ``date_col`` in the month ``offset`` months from ``as_of``'s month?

    ``calendar`` compares year and month, as a half-open date range that
    Parquet statistics can prune.  ``month_number`` compares only the month
    number with plain integer arithmetic (``month(as_of) + offset``), so in
    January the previous month is 0 and matches nothing, and the same month
    of different years merges.
    """
    d = (F.col(date_col) if isinstance(date_col, str) else date_col).cast("date")
    ref = as_date(as_of)
    if mode == MONTH_NUMBER:
        return F.month(d) == F.month(ref) + F.lit(offset)
    if mode != CALENDAR:
        raise ValueError(f"unknown month mode {mode!r}")
    start = F.add_months(F.trunc(ref, "month"), offset)
    end = F.add_months(start, 1)
    return (d >= start) & (d < end)


def filter_month(
    df: DataFrame,
    as_of: str | dt.date | Column,
    offset: int = 0,
    mode: str = CALENDAR,
    date_col: str = "tempo_id",
) -> DataFrame:
    """Rows whose ``date_col`` falls in the month ``offset`` months from ``as_of``."""
    return df.where(month_predicate(date_col, as_of, offset, mode))


def join_dimension(fact: DataFrame, dim: DataFrame, key: str) -> DataFrame:
    """Inner equi-join of the fact to one dimension; unmatched or NULL keys drop out.

    No hint: Spark broadcasts the dimension when its measured size is under
    the broadcast threshold and uses a sort-merge join otherwise, with
    adaptive skew handling for hot keys.
    """
    return fact.join(dim, key, "inner")


def star_join(fact: DataFrame, dims: Sequence[tuple[DataFrame, str]]) -> DataFrame:
    """Chain inner joins of the fact to several dimensions."""
    out = fact
    for dim, key in dims:
        out = join_dimension(out, dim, key)
    return out


def join_calendar(fact: DataFrame, dates: DataFrame, key: str = "tempo_id") -> DataFrame:
    """Inner join on the date key to expose calendar attributes.

    The date dimension holds one row per calendar day, so it stays small at
    any order volume and is broadcast.
    """
    return fact.join(F.broadcast(dates), key, "inner")


def semi_join(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Rows of ``left`` whose key occurs in ``right`` (each left row at most once)."""
    return left.join(right.select(key), key, "left_semi")


def anti_join(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Rows of ``left`` whose key does not occur in ``right`` (NOT EXISTS)."""
    return left.join(right.select(key), key, "left_anti")


def dense_rank_within(
    df: DataFrame, by: str | Sequence[str], measure: str, name: str = "ranking"
) -> DataFrame:
    """Dense rank of ``measure`` within each ``by`` group, highest first.

    Equal values share a rank, so a top-n cut can return more than n rows.
    Used on already-aggregated input, so a large group costs one sorted run
    of its aggregate rows, not of its raw rows.
    """
    keys = [by] if isinstance(by, str) else list(by)
    w = Window.partitionBy(*keys).orderBy(F.desc_nulls_first(measure))
    return df.withColumn(name, F.dense_rank().over(w).cast("bigint"))


def sort_by_measure(df: DataFrame, measure: str) -> DataFrame:
    """Descending sort on ``measure``, NULLs first as in PostgreSQL."""
    return df.orderBy(F.desc_nulls_first(measure))


def sort_by_group_measure(df: DataFrame, by: str, measure: str) -> DataFrame:
    """``by`` ascending with NULLs last, then ``measure`` descending with NULLs first."""
    return df.orderBy(F.asc_nulls_last(by), F.desc_nulls_first(measure))
