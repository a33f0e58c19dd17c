"""Short codes for vectors: each quarter of a vector becomes the index of its nearest codebook entry.

Components are whole numbers after scaling, and a dimension holds few different
ones.  Vectors are therefore stored in blocks with a dictionary of values for
every dimension.  Before a block is compared with the codebooks, the squared
differences of each dictionary value to all entries are tabulated once; a
vector's distances are then rows of these tables, looked up by its dictionary
codes and added.  All sums are whole numbers, so results don't depend on how the
vectors are spread.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from comanda.session import stored

#: Parts of a vector, each with a codebook of its own.
PARTS = 4

#: Vectors in a stored block.
BLOCK = 4096

#: Scaled components stay within this size, so that squared distances fit a long.
LARGEST = 1 << 25

# Distances worked out at a time stay within the processor's cache.
_AT_ONCE = 256


def _cuts(n_dims: int) -> list[int]:
    return [n_dims * i // PARTS for i in range(PARTS + 1)]


def part_distances(values: list[np.ndarray], codes: np.ndarray, entries: np.ndarray) -> Iterator[np.ndarray]:
    """Squared distances of a part's vectors to all ``entries``, some vectors at a time.

    ``values`` holds each dimension's dictionary, ``codes`` the vectors' places in them.
    """
    span = int(np.abs(entries).max()) + max(int(np.abs(v).max()) for v in values)
    kind = np.int32 if span * span * len(values) < 2**31 else np.int64
    tables = [(v[:, None] - entries[:, d]).astype(kind) ** 2 for d, v in enumerate(values)]
    for start in range(0, len(codes), _AT_ONCE):
        rows = codes[start : start + _AT_ONCE]
        total = tables[0][rows[:, 0]]
        for d in range(1, len(tables)):
            total += tables[d][rows[:, d]]
        yield total


@dataclass
class Block:
    """Vectors whose components are places in the dictionaries of their dimensions."""

    values: list[np.ndarray]
    codes: np.ndarray

    def nearest(self, codebooks: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """For each vector and part, the nearest entry (the first of equally near ones) and its squared distance."""
        cuts, shape = _cuts(len(self.values)), (len(self.codes), PARTS)
        entry, distance = np.zeros(shape, np.int64), np.zeros(shape, np.int64)
        for p, (a, b) in enumerate(zip(cuts, cuts[1:])):
            if a == b:
                continue
            at = 0
            for found in part_distances(self.values[a:b], self.codes[:, a:b], codebooks[p]):
                here = slice(at, at + len(found))
                entry[here, p] = found.argmin(axis=1)
                distance[here, p] = found[np.arange(len(found)), entry[here, p]]
                at += len(found)
        return entry, distance

    def sums(self, entry: np.ndarray, n_entries: int) -> tuple[np.ndarray, np.ndarray]:
        """Summed components by dimension and entry, and vectors by part and entry."""
        total, cuts = np.zeros((len(self.values), n_entries), np.int64), _cuts(len(self.values))
        for p, (a, b) in enumerate(zip(cuts, cuts[1:])):
            for d in range(a, b):
                # How often each dictionary value meets each entry.
                size = len(self.values[d])
                met = np.bincount(entry[:, p] * size + self.codes[:, d], minlength=n_entries * size)
                total[d] = met.reshape(n_entries, size) @ self.values[d]
        return total, np.stack([np.bincount(entry[:, p], minlength=n_entries) for p in range(PARTS)])


def _whole(vectors: np.ndarray, scale: int) -> np.ndarray:
    return np.clip(np.floor(vectors.astype(np.float64) * scale), -LARGEST, LARGEST).astype(np.int64)


def _store_blocks(rows: DataFrame, n_dims: int, scale: int) -> DataFrame:
    """The vectors as blocks of ids, labels, dictionaries and codes."""
    schema = pa.schema([("ids", pa.list_(pa.int64())), ("labels", pa.list_(pa.string())), ("sizes", pa.list_(pa.int64())), ("values", pa.list_(pa.int64())), ("codes", pa.binary())])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, BLOCK):
                part = batch.slice(start, BLOCK)
                vectors = part.column("vector").flatten().to_numpy(zero_copy_only=False).reshape(-1, n_dims)
                columns = [np.unique(c, return_inverse=True) for c in _whole(vectors, scale).T]
                codes = np.stack([c for _, c in columns], axis=1).astype(np.uint16)
                values = [v for v, _ in columns]
                block = [part.column("id"), part.column("label"), [len(v) for v in values], np.concatenate(values), codes.tobytes()]
                yield pa.RecordBatch.from_arrays([pa.array([b if isinstance(b, bytes) else pa.array(b).to_pylist()], f.type) for b, f in zip(block, schema)], schema=schema)

    packed = rows.mapInArrow(pack, "ids array<long>, labels array<string>, sizes array<long>, values array<long>, codes binary")
    return stored(packed, "codes/blocks")


def _read_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[dict, Block]]:
    for batch in batches:
        for i in range(batch.num_rows):
            row = {name: batch.column(name)[i] for name in batch.schema.names}
            sizes = row["sizes"].values.to_numpy()
            values = np.split(row["values"].values.to_numpy(), np.cumsum(sizes)[:-1])
            yield row, Block(values, np.frombuffer(row["codes"].as_buffer(), np.uint16).reshape(-1, len(sizes)))


def _moved(blocks: DataFrame, codebooks: list[np.ndarray]) -> list[np.ndarray]:
    """The codebooks with each entry at the mean (rounded down) of the parts nearest to it."""
    n_entries, cuts = len(codebooks[0]), _cuts(sum(c.shape[1] for c in codebooks))

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, count = 0, 0
        for _, block in _read_blocks(batches):
            entry, _ = block.nearest(codebooks)
            own_total, own_count = block.sums(entry, n_entries)
            total, count = total + own_total, count + own_count
        if np.ndim(total):
            # Rows of one kind: sums of the dimensions, then counts of the parts.
            rows = np.concatenate((total, count))
            yield pa.RecordBatch.from_arrays([pa.array(np.repeat(np.arange(len(rows)), n_entries)), pa.array(np.tile(np.arange(n_entries), len(rows))), pa.array(rows.ravel())], ["row", "entry", "n"])

    # As many numbers as the codebooks have, whatever the number of vectors.
    found = blocks.mapInArrow(add, "row long, entry long, n long").groupBy("row", "entry").agg(F.sum("n").alias("n")).toPandas()
    sums = np.zeros((cuts[-1] + PARTS, n_entries), np.int64)
    sums[found["row"], found["entry"]] = found["n"]
    moved = []
    for p, book in enumerate(codebooks):
        count = sums[cuts[-1] + p][:, None]
        moved.append(np.where(count > 0, sums[cuts[p] : cuts[p + 1]].T // np.maximum(count, 1), book))
    return moved


def encode_vectors(
    table: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding", label_column: str = "label",
    scale: int = 1024, entries: int = 256, rounds: int = 4,
) -> DataFrame:
    """Code each vector by its parts' nearest codebook entries, after ``rounds`` of fitting the codebooks to all vectors.

    ``id``, ``label`` (as text), ``code`` (two hex digits for each part),
    ``error`` (squared distance of the scaled vector to its entries) and
    ``codebooks_sha256``, a digest of the codebooks.  Codebooks start from the
    vectors of the smallest ids; with fewer vectors than ``entries`` they are
    smaller.  Vectors that are null or empty, hold a null or non-finite component,
    or differ in length from the one of smallest id take no part.  Null ids come
    first.  Components beyond ``LARGEST`` after scaling count as ``LARGEST``.  An
    empty table gives no rows.
    """
    vector = F.col(vector_column).cast("array<double>")
    # Comparisons with null are null, which the filter takes for false.
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)) & ~F.isnan(x))
    rows = table.select(
        F.col(id_column).cast("long").alias("id"), F.col(label_column).cast("string").alias("label"), vector.alias("vector")
    ).where((F.size(vector) > 0) & finite)
    first = rows.orderBy("id", "vector").select("vector").limit(entries).collect()
    schema = "id long, label string, code string, error long, codebooks_sha256 string"
    if not first:
        return table.sparkSession.createDataFrame([], schema)
    n_dims = len(first[0].vector)
    rows = rows.where(F.size("vector") == n_dims)
    start = _whole(np.array([r.vector for r in first if len(r.vector) == n_dims]), scale)
    cuts = _cuts(n_dims)
    codebooks = [start[:, a:b] for a, b in zip(cuts, cuts[1:])]
    blocks = _store_blocks(rows, n_dims, scale)
    for _ in range(rounds):
        codebooks = _moved(blocks, codebooks)
    digest = hashlib.sha256(",".join(str(x) for book in codebooks for x in book.ravel().tolist()).encode()).hexdigest()

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row, block in _read_blocks(batches):
            entry, distance = block.nearest(codebooks)
            codes = entry.astype(np.uint8).tobytes().hex()
            codes = [codes[i : i + 2 * PARTS] for i in range(0, len(codes), 2 * PARTS)]
            yield pa.RecordBatch.from_arrays(
                [row["ids"].values, row["labels"].values, pa.array(codes), pa.array(distance.sum(axis=1)), pa.array([digest] * len(codes))],
                ["id", "label", "code", "error", "codebooks_sha256"],
            )

    return blocks.mapInArrow(code, schema)
