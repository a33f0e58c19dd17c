"""Approximate nearest neighbours along shifted Hilbert curves.

Vectors are rotated at random, and each curve orders them by a few of the
rotated coordinates: points close on a curve are close in space, and what one
curve separates another keeps together, since each uses other coordinates and
begins elsewhere.  Every curve is cut into key ranges of about equal size.  A
query looks through its own range and the ones beside it on every curve, and
what the curves find is merged and ranked by exact distance.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from comanda.session import stored

#: Coordinates that a curve runs through, and bits of each.
AXES, BITS = 8, 4

#: Vectors, of lowest hash, from which coordinates and keys are divided evenly.
SAMPLE = 8192

#: Points and queries that one task compares at a time, about.
CELL_POINTS, CELL_QUERIES = 1024, 4096


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Place along the Hilbert curve of each row of whole coordinates under ``2**bits``.

    Gray-code form: from the highest bit down, each axis either inverts the
    first one's lower bits or swaps them with its own.
    """
    x = cells.astype(np.uint64)
    axes = range(x.shape[1])
    for bit in range(bits - 1, 0, -1):
        high, low = np.uint64(1 << bit), np.uint64((1 << bit) - 1)
        for i in axes:
            up = (x[:, i] & high) > 0
            swap = np.where(up, np.uint64(0), (x[:, 0] ^ x[:, i]) & low)
            x[:, 0] ^= np.where(up, low, swap)
            x[:, i] ^= swap
    for i in axes[1:]:
        x[:, i] ^= x[:, i - 1]
    flip = np.zeros(len(x), np.uint64)
    for bit in range(bits - 1, 0, -1):
        flip ^= np.where((x[:, -1] & np.uint64(1 << bit)) > 0, np.uint64((1 << bit) - 1), np.uint64(0))
    x ^= flip[:, None]
    key = np.zeros(len(x), np.uint64)
    for bit in range(bits - 1, -1, -1):
        for i in axes:
            key = (key << np.uint64(1)) | ((x[:, i] >> np.uint64(bit)) & np.uint64(1))
    return key


class Curves:
    """Several curves through vectors of one length, fitted to a sample of them."""

    def __init__(self, sample: np.ndarray, curves: int, ranges: int, seed: int = 17):
        size, draw = sample.shape[1], np.random.default_rng(seed)
        self.rotation = np.linalg.qr(draw.normal(size=(size, size)))[0]
        axes = min(AXES, size)
        self.axes = [[(c * axes + j) % size for j in range(axes)] for c in range(curves)]
        self.shifts = draw.integers(0, 1 << BITS, size=(curves, axes))
        steps = np.arange(1, 1 << BITS) / (1 << BITS)
        self.cuts = np.quantile(sample @ self.rotation, steps, axis=0)
        shares = np.arange(1, ranges) / ranges
        self.bounds = [np.quantile(k, shares, method="nearest") for k in self.keys(sample)]

    def keys(self, vectors: np.ndarray) -> Iterator[np.ndarray]:
        """Curve keys of the vectors, curve by curve."""
        turned = vectors @ self.rotation
        for axes, shift in zip(self.axes, self.shifts):
            cells = np.stack([np.searchsorted(self.cuts[:, a], turned[:, a], "right") for a in axes], axis=1)
            yield hilbert_keys((cells + shift) % (1 << BITS), BITS)

    def ranges(self, vectors: np.ndarray) -> list[np.ndarray]:
        """Key range of each vector, curve by curve."""
        return [np.searchsorted(b, k, "right") for b, k in zip(self.bounds, self.keys(vectors))]


def _matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.float64).reshape(len(column), -1)


def nearest_in_cell(points: np.ndarray, first: np.ndarray, queries: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Query number, point number and exact distance of each query's ``k`` nearest points, ties to smaller ``first``."""
    rough = (queries**2).sum(1)[:, None] + (points**2).sum(1)[None] - 2 * queries @ points.T
    k = min(k, len(points))
    # Rounding of the product may hide ties, so a little more than the k-th distance passes.
    limit = np.partition(rough, k - 1, axis=1)[:, k - 1]
    slack = 1e-9 * ((queries**2).sum(1) + (points**2).sum(1).max())
    q, p = np.nonzero(rough <= (limit + slack)[:, None])
    distance = np.sqrt(((queries[q] - points[p]) ** 2).sum(axis=1))
    order = np.lexsort((first[p], distance, q))
    q, p, distance = q[order], p[order], distance[order]
    rank = np.arange(len(q)) - np.searchsorted(q, q)
    return q[rank < k], p[rank < k], distance[rank < k]


def nearest_neighbours(
    vectors: DataFrame, is_query, k: int = 10, id_column: str = "vec_id", vector_column: str = "embedding", curves: int = 8, ranges: int = 12
) -> DataFrame:
    """The ``k`` nearest other rows found for each row that ``is_query`` (a condition) selects.

    ``query_id``, ``rank`` from 1, ``id`` and Euclidean ``distance`` of the
    vectors as given; ties go to the smaller id.  Three of ``ranges`` key ranges
    are searched on each of ``curves`` curves; more curves or fewer ranges find
    more.  Rows without an id, and vectors that are null, zero or hold null or
    non-finite numbers take no part, nor do vectors of another length than most.
    Equal vectors are searched once.  No rows, or a single one, give no rows.
    """
    v = F.col("vector")
    usable = F.forall(v, lambda x: x.isNotNull() & (F.abs(x) < float("inf"))) & F.exists(v, lambda x: x != 0)
    rows = vectors.select(F.col(id_column).cast("long").alias("id"), F.col(vector_column).cast("array<double>").alias("vector"), is_query.alias("asks"))
    rows = rows.where(F.col("id").isNotNull() & usable)
    common = rows.groupBy(F.size(v).alias("n")).count().orderBy(F.desc("count"), "n").first()
    schema = "query_id long, rank int, id long, distance double"
    spark = vectors.sparkSession
    if not common:
        return spark.createDataFrame([], schema)
    rows = rows.where(F.size(v) == common["n"]).withColumn("point", F.xxhash64(v))
    # A result takes at most k + 1 of any number of equal vectors: those of smallest id.
    by_id = Window.partitionBy("point").orderBy("id")
    points = stored(
        rows.withColumn("n", F.row_number().over(by_id)).where(F.col("n") <= k + 1)
        .groupBy("point").agg(F.sort_array(F.collect_set("id")).alias("ids"), F.first("vector").alias("vector")),
        "neighbours/points",
    )
    asking = stored(rows.where("asks").select("id", "point").distinct(), "neighbours/queries")
    asked = points.join(asking.select("point").distinct(), "point", "left_semi")
    n_points, n_asked = points.count(), asked.count()
    if not n_asked:
        return spark.createDataFrame([], schema)
    sample = np.array([r[0] for r in points.orderBy("point").limit(SAMPLE).select("vector").collect()])
    # A range holds a few times k points, so small tables are searched whole.
    window = 3
    ranges = max(min(ranges, n_points // (4 * k)), window)
    ways = Curves(sample, curves, ranges)
    # Each key range is split into so many cells that a task's share stays small.
    point_parts = max(1, -(-n_points // (ranges * CELL_POINTS)))
    query_parts = max(1, -(-n_asked * window // (ranges * CELL_QUERIES)))

    def deal(asks: bool):
        def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                if not batch.num_rows:
                    continue
                flat = np.asarray(batch.column("vector").flatten())
                values = flat.reshape(batch.num_rows, -1)
                point = np.asarray(batch.column("point"))
                raw = pa.array([r.tobytes() for r in values], pa.binary())
                for curve, own in enumerate(ways.ranges(values)):
                    start = np.clip(own - 1, 0, ranges - window) if asks else own
                    for at in range(window if asks else 1):
                        for part in range(point_parts if asks else query_parts):
                            p, q = (np.full(len(point), part), point % query_parts) if asks else (point % point_parts, np.full(len(point), part))
                            cell = ((curve * ranges + start + at) * point_parts + p) * query_parts + q
                            yield pa.RecordBatch.from_arrays(
                                [pa.array(cell), batch.column("point"), batch.column("first"), raw], ["cell", "point", "first", "vector"]
                            )

        return each

    cells = "cell long, point long, first long, vector binary"
    plain = lambda df: df.select("point", F.get("ids", F.lit(0)).alias("first"), "vector")
    near, search = plain(points).mapInArrow(deal(False), cells), plain(asked).mapInArrow(deal(True), cells)

    def compare(near: pa.Table, search: pa.Table) -> pa.Table:
        if not near.num_rows or not search.num_rows:
            return pa.table({c: pa.array([], t) for c, t in (("asked", pa.int64()), ("point", pa.int64()), ("first", pa.int64()), ("distance", pa.float64()))})
        first = np.asarray(near.column("first").combine_chunks())
        q, p, distance = nearest_in_cell(_matrix(near.column("vector")), first, _matrix(search.column("vector")), k + 1)
        return pa.table(
            {
                "asked": np.asarray(search.column("point").combine_chunks())[q],
                "point": np.asarray(near.column("point").combine_chunks())[p], "first": first[p], "distance": distance,
            }
        )

    found = near.groupBy("cell").cogroup(search.groupBy("cell")).applyInArrow(compare, "asked long, point long, first long, distance double")
    by_distance = Window.partitionBy("asked").orderBy("distance", "first")
    merged = found.distinct().withColumn("n", F.row_number().over(by_distance)).where(F.col("n") <= k + 1)
    # From points back to the rows that have these vectors.
    merged = merged.join(points.select("point", "ids"), "point").select("asked", "distance", F.explode("ids").alias("id"))
    ranked = Window.partitionBy("asked").orderBy("distance", "id")
    lists = (
        merged.withColumn("n", F.row_number().over(ranked)).where(F.col("n") <= k + 1)
        .groupBy("asked").agg(F.sort_array(F.collect_list(F.struct("distance", "id"))).alias("found"))
    )
    others = F.slice(F.filter("found", lambda f: f["id"] != F.col("query_id")), 1, k)
    return (
        asking.select(F.col("id").alias("query_id"), F.col("point").alias("asked"))
        .join(stored(lists, "neighbours/lists"), "asked")
        .select("query_id", F.posexplode(others).alias("n", "near"))
        .select("query_id", (F.col("n") + 1).alias("rank"), "near.id", "near.distance")
    )
