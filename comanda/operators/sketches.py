"""Estimates with bounded error, and exact order statistics from value histograms."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from comanda.session import dealt


def approx_distinct(df: DataFrame, keys: Sequence[str], col: str, rsd: float = 0.02, name: str = "n") -> DataFrame:
    """HyperLogLog++ estimate of distinct ``col`` values per ``keys`` (relative std. error ``rsd``).

    A sketch takes some kilobytes however few values it has seen, so rows are
    dealt by key first: a task holds the sketches of its own keys, not of all.
    """
    return dealt(df, df.count(), *keys).groupBy(*keys).agg(F.approx_count_distinct(col, rsd).cast("bigint").alias(name))


def approx_quantiles(
    df: DataFrame, keys: Sequence[str], col: str, probs: Sequence[float], accuracy: int = 10_000
) -> DataFrame:
    """Quantile sketch per ``keys``: value ranks within ``n / accuracy`` of the exact ones."""
    return df.groupBy(*keys).agg(
        F.percentile_approx(F.col(col).cast("double"), list(probs), accuracy).alias("q"),
        F.count(F.lit(1)).cast("bigint").alias("n"),
    )


def heavy_hitters(df: DataFrame, key: str, min_share: float, name: str = "n") -> DataFrame:
    """Keys holding at least ``min_share`` of the rows, with their counts.

    Counting per key is a hash aggregate with partial counts per task, so its
    shuffle is one row per key and task; the counts are exact, which is
    within any error bound, and the total is a scalar subquery.
    """
    counts = df.groupBy(key).agg(F.count(F.lit(1)).cast("bigint").alias(name))
    total = counts.agg(F.sum(name)).scalar()
    return counts.where(F.col(name) >= F.lit(min_share) * total)


def join_on_keys(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Inner join on ``keys`` where NULL matches NULL (a NULL group is a group)."""
    renamed = right.select(*[F.col(c).alias(f"_r_{c}") if c in keys else F.col(c) for c in right.columns])
    cond = None
    for k in keys:
        term = F.col(k).eqNullSafe(F.col(f"_r_{k}"))
        cond = term if cond is None else cond & term
    return left.join(renamed, cond).drop(*[f"_r_{k}" for k in keys])


def value_at_rank(hist: DataFrame, keys: Sequence[str], value: str, count: str, rank: Column, name: str) -> DataFrame:
    """Per group, the smallest ``value`` whose running count reaches ``rank``.

    ``hist`` holds one row per (group, distinct value) with its multiplicity,
    so the running count window spans the distinct values of a group, a
    number bounded by the value domain rather than by the row count.
    """
    w = Window.partitionBy(*keys).orderBy(value).rowsBetween(Window.unboundedPreceding, 0)
    running = hist.withColumn("_cum", F.sum(count).over(w))
    return running.groupBy(*keys).agg(F.min(F.when(F.col("_cum") >= rank, F.col(value))).alias(name))


def exact_median(hist: DataFrame, keys: Sequence[str], value: str, count: str, name: str = "median") -> DataFrame:
    """Exact median per group from a (group, value, multiplicity) histogram.

    For an even count it is the mean of the two middle values.  One running
    count over each group's distinct values finds both middle values.
    ``value`` should be integral (e.g. cents); the result is a ``DOUBLE`` in
    the same unit.
    """
    w_all = Window.partitionBy(*keys)
    w_run = Window.partitionBy(*keys).orderBy(value).rowsBetween(Window.unboundedPreceding, 0)
    running = hist.select(
        *keys,
        value,
        F.sum(count).over(w_run).alias("_cum"),
        F.sum(count).over(w_all).alias("_n"),
    )
    lo_rank = F.floor((F.col("_n") + 1) / 2)
    hi_rank = F.floor(F.col("_n") / 2) + 1
    both = running.groupBy(*keys).agg(
        F.min(F.when(F.col("_cum") >= lo_rank, F.col(value))).alias("_lo"),
        F.min(F.when(F.col("_cum") >= hi_rank, F.col(value))).alias("_hi"),
    )
    return both.select(*keys, ((F.col("_lo") + F.col("_hi")) / F.lit(2.0)).alias(name))
