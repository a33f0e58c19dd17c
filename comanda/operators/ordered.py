"""Global running totals and ranks without funnelling rows through one task.

A window with an ORDER BY and no PARTITION BY makes Spark move every row to a
single partition.  ``prefix_scan`` computes the same running sum or running
maximum in three distributed steps:

1. range-partition the rows on the sort key and sort each partition;
2. scan each partition in order with an Arrow-batched pandas function,
   carrying the running value across batches (one batch in memory at a time);
3. combine per-partition totals (one row per partition) into offsets and add
   them back with a broadcast join.

The scanned partitions are checkpointed so that the offsets and the rows they
are added to come from the same partitioning.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import reduce
from operator import and_

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from comanda.session import work_root

_PID = "_scan_pid"
_LOCAL = "_scan_local"
_PREV = "_scan_prev"


def _scan_partition(value: str, how: str):
    """Running sum or max of ``value`` through one sorted partition.

    Adds the inclusive running value and, for max, the value over strictly
    earlier rows; the carry links consecutive Arrow batches.
    """

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        carry = None
        for batch in batches:
            if batch.empty:
                continue
            v = batch[value]
            if how == "sum":
                local = v.fillna(0).cumsum() + (carry if carry is not None else 0)
                previous = local - v.fillna(0)
            else:
                seeded = pd.concat([pd.Series([carry], dtype=object), v.astype(object)], ignore_index=True)
                running = pd.to_numeric(seeded, errors="coerce").cummax()
                local = running.iloc[1:].set_axis(v.index)
                previous = running.iloc[:-1].set_axis(v.index)
            carry = local.iloc[-1]
            out = batch.copy()
            out[_LOCAL] = local
            out[_PREV] = previous
            yield out

    return scan


def prefix_scan(
    df: DataFrame,
    order_by: Sequence[str | Column],
    value: str,
    out: str,
    *,
    how: str = "sum",
    inclusive: bool = True,
    partitions: int | None = None,
) -> DataFrame:
    """Add ``out``: running ``sum`` or ``max`` of ``value`` in ``order_by`` order.

    ``value`` must be numeric (``BIGINT``/``DOUBLE``).  With ``inclusive``
    the row's own value counts; otherwise ``out`` covers strictly earlier
    rows (0 for a sum and NULL for a max with nothing before).  Rows that tie
    on ``order_by`` are scanned in an arbitrary order, so pass a unique order
    (or pre-aggregate ties) when that matters.
    """
    if how not in ("sum", "max"):
        raise ValueError("how must be 'sum' or 'max'")
    # The input is written once: the range sampling and the scan then read it
    # instead of each re-running its lineage (often an aggregate over a whole extract).
    work_root(df.sparkSession)
    df = df.checkpoint(eager=True)
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = df.repartitionByRange(n, *order_by).sortWithinPartitions(*order_by)
    with_pid = ordered.withColumn(_PID, F.spark_partition_id())
    vtype = df.schema[value].dataType
    integral = isinstance(vtype, (T.LongType, T.IntegerType, T.ShortType))
    local_type = T.LongType() if integral and how == "sum" else T.DoubleType()
    schema = T.StructType(
        with_pid.schema.fields
        + [T.StructField(_LOCAL, local_type), T.StructField(_PREV, local_type)]
    )
    # Cached first so the checkpoint writes the scan without running it twice.
    cached = with_pid.mapInPandas(_scan_partition(value, how), schema).persist()
    scanned = cached.checkpoint(eager=True)
    cached.unpersist()

    part_total = F.sum(value) if how == "sum" else F.max(value)
    totals = scanned.groupBy(_PID).agg(part_total.cast(local_type).alias("_part_total"))
    before = Window.orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)
    # One row per partition: a bounded table, so this window is cheap.
    carried = F.sum("_part_total") if how == "sum" else F.max("_part_total")
    offsets = totals.select(_PID, carried.over(before).alias("_offset"))
    joined = scanned.join(F.broadcast(offsets), _PID)
    local = F.col(_LOCAL if inclusive else _PREV)
    if how == "sum":
        running = local + F.coalesce(F.col("_offset"), F.lit(0).cast(local_type))
    else:
        running = F.greatest(local, F.col("_offset"))
    return joined.withColumn(out, running.cast(local_type)).drop(_PID, _LOCAL, _PREV, "_offset")


def rank_by(
    df: DataFrame,
    measure: str,
    *,
    descending: bool = False,
    out: str = "rank",
) -> DataFrame:
    """Standard competition rank of ``measure`` over the whole table (ties share the lowest rank).

    Distinct values are counted first (map-side combine), the exclusive
    running count over the sorted distinct values gives the number of rows
    strictly ahead, and the rank is that plus one, joined back by value.
    """
    values = df.groupBy(measure).agg(F.count(F.lit(1)).alias("_cnt"))
    order = F.col(measure).desc() if descending else F.col(measure).asc()
    ahead = prefix_scan(values, [order], "_cnt", "_ahead", how="sum", inclusive=False)
    ranks = ahead.select(measure, (F.col("_ahead") + 1).alias(out))
    return df.join(ranks, measure)


def lag_within(
    df: DataFrame,
    keys: Sequence[str],
    bucket: Column,
    order_by: Sequence[str],
    value: str,
    out: str,
    *,
    lead: bool = False,
) -> DataFrame:
    """Add ``out``: ``value`` of the previous (with ``lead``, next) row with the same ``keys``.

    The same as ``F.lag`` or ``F.lead`` over the keys when ``order_by`` is
    unique within a key, but a key with very many rows is split: ``bucket``,
    which must never fall along ``order_by`` (such as the date of a time),
    divides it.  A bucket's edge row takes its value from the nearest bucket,
    found among one row per key and bucket.
    """
    groups = [*keys, "_bucket"]
    step, nearest = (F.lead, F.min_by) if lead else (F.lag, F.max_by)
    rows = df.withColumn("_bucket", bucket)
    edges = rows.groupBy(*groups).agg(nearest(value, F.struct(*order_by)).alias("_edge"))
    edges = edges.select(
        *[F.col(g).alias(f"_edge_{g}") for g in groups],
        step("_edge").over(Window.partitionBy(*keys).orderBy("_bucket")).alias("_carried"),
    )
    within = Window.partitionBy(*groups).orderBy(*order_by)
    placed = rows.withColumn(out, step(value).over(within)).withColumn("_inner", step(F.lit(True)).over(within))
    same = reduce(and_, [F.col(g).eqNullSafe(F.col(f"_edge_{g}")) for g in groups])
    return placed.join(edges, same).select(
        *df.columns, F.when(F.col("_inner"), F.col(out)).otherwise(F.col("_carried")).alias(out)
    )
