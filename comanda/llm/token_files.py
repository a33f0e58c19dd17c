"""Token ids in binary files of Simple-8b words.

Documents are sorted by id over range partitions, encoded, and written as one
file per partition.  A file is a run of segments; each holds a few MB of text:

    magic, documents, ids, blocks, words      five unsigned 64-bit numbers
    document ids                              int64 each, then a byte each: 1 if not null
    ids per document                          uint64 each
    first word of each block                  uint64 each
    words                                     uint64 each

A word packs as many ids as fit: its low 4 bits select one of ``LAYOUTS``
(ids, bits per id) and its other 60 bits hold the ids.  An id too wide for the
packed layouts escapes to a word of its own.  Every ``BLOCK`` ids start a new
word, so blocks are packed and unpacked side by side with numpy.  All numbers
are little-endian.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from comanda.llm.files import create, open_file
from comanda.llm.text import slices
from comanda.llm.tokens import Encoder
from comanda.session import fresh_path, stored

MAGIC = 0x314E4B54

#: Ids per block; a block's last word may be padded with zeros.
BLOCK = 1024

#: (ids in a word, bits of each) by selector; the last one is the escape.
LAYOUTS = (
    (60, 1), (30, 2), (20, 3), (15, 4), (12, 5), (10, 6), (8, 7), (7, 8),
    (6, 10), (5, 12), (4, 15), (3, 20), (2, 30), (1, 60),
)
_COUNTS = np.array([n for n, _ in LAYOUTS], np.int64)


def pack(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Words holding ``ids`` (unsigned, under 2**60) and the first word of each block."""
    blocks = -(-len(ids) // BLOCK)
    grid = np.zeros((blocks, BLOCK + LAYOUTS[0][0]), np.uint64)
    flat = np.zeros(blocks * BLOCK, np.uint64)
    flat[: len(ids)] = ids
    grid[:, :BLOCK] = flat.reshape(blocks, BLOCK)
    if not blocks:
        return np.zeros(0, np.uint64), np.zeros(0, np.uint64)
    # Bits of each id (of 0 one), then the widest of the next n ids for growing n.
    width = np.maximum(np.frexp(grid.astype(np.float64))[1], 1).astype(np.uint8)
    best = np.full((blocks, BLOCK), len(LAYOUTS) - 1, np.uint8)
    widest = width[:, :BLOCK].copy()
    reach = 1
    for selector in range(len(LAYOUTS) - 1, -1, -1):
        count, bits = LAYOUTS[selector]
        while reach < count:
            np.maximum(widest, width[:, reach : reach + BLOCK], out=widest)
            reach += 1
        best[widest <= bits] = selector
    # From word to word through all blocks at once.
    begins = np.zeros((blocks, BLOCK), bool)
    row, at = np.arange(blocks), np.zeros(blocks, np.int64)
    while len(row):
        begins[row, at] = True
        at = at + _COUNTS[best[row, at]]
        row, at = row[at < BLOCK], at[at < BLOCK]
    row, at = np.nonzero(begins)
    chosen = best[row, at]
    words = chosen.astype(np.uint64)
    place = row * grid.shape[1] + at
    values = grid.ravel()
    for selector, (count, bits) in enumerate(LAYOUTS):
        own = np.flatnonzero(chosen == selector)
        if len(own):
            word = words[own]
            for j in range(count):
                word |= values[place[own] + j] << np.uint64(4 + j * bits)
            words[own] = word
    return words, np.searchsorted(row, np.arange(blocks)).astype(np.uint64)


def unpack(words: np.ndarray, first: np.ndarray, total: int) -> np.ndarray:
    """The ``total`` ids that :func:`pack` put into ``words``."""
    selector = (words & np.uint64(15)).astype(np.uint8)
    count = _COUNTS[selector]
    place = np.cumsum(count) - count
    out = np.zeros(int(count.sum()), np.uint64)
    for s, (n, bits) in enumerate(LAYOUTS):
        own = np.flatnonzero(selector == s)
        if len(own):
            word, to, mask = words[own] >> np.uint64(4), place[own], np.uint64((1 << bits) - 1)
            for j in range(n):
                out[to + j] = (word >> np.uint64(j * bits)) & mask
    if not len(first):
        return out[:0]
    # Each block's ids begin at its first word; what pads its last word is left out.
    skip = place[first.astype(np.int64)] - np.arange(len(first)) * BLOCK
    return out[np.arange(total) + np.repeat(skip, BLOCK)[:total]]


def _write_segment(out, doc_ids: pa.Array, ids: np.ndarray, bounds: np.ndarray) -> None:
    words, first = pack(ids)
    head = np.array([MAGIC, len(doc_ids), len(ids), len(first), len(words)], np.uint64)
    valid = np.asarray(doc_ids.is_valid()).astype(np.uint8)
    known = np.asarray(doc_ids.fill_null(0)).astype(np.int64)
    for part in (head, known, valid, np.diff(bounds).astype(np.uint64), first, words):
        out.write(part.tobytes())


def read_segments(path: str) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
    """Document ids, counts of ids and ids of each segment of a file."""
    with open_file(path) as file:
        def take(dtype, n):
            return np.frombuffer(file.read(int(n) * np.dtype(dtype).itemsize), dtype)

        while len(head := take(np.uint64, 5)):
            magic, documents, total, blocks, n_words = (int(x) for x in head)
            if magic != MAGIC:
                raise ValueError(f"{path} is no token file")
            known, valid = take(np.int64, documents), take(np.uint8, documents)
            counts, first = take(np.uint64, documents), take(np.uint64, blocks)
            yield pa.array(known, mask=valid == 0), counts.astype(np.int64), unpack(take(np.uint64, n_words), first, total)


def write_token_files(
    docs: DataFrame, tokenizer: str, folder: str | None = None, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Encode all texts and write their ids in ascending order of document id.

    Returns the manifest, one row per file: ``part`` (its place in the order),
    ``path``, ``documents``, ``ids``.  A null text is an empty one; every
    document ends with id 1.  Null document ids come first, and rows that
    repeat an id follow each other.  An empty table gives an empty manifest.
    """
    spark = docs.sparkSession
    folder = folder or fresh_path(spark, "tokens/files")
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = (
        docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).cast("string").alias("text"))
        # The row's place spreads an id that very many rows repeat over several files.
        .withColumn("place", F.monotonically_increasing_id())
        .repartitionByRange(parts, "doc_id", "place")
        .sortWithinPartitions("doc_id", "place")
        .select("doc_id", "text")
    )

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, out, path, documents, total = Encoder.shared(tokenizer), None, None, 0, 0
        for batch in batches:
            for rows, data, offsets in slices(batch, "text"):
                if out is None:
                    path, out = create(folder, ".tok")
                ids, bounds = encoder.encode(data, offsets)
                _write_segment(out, rows.column("doc_id"), ids, bounds)
                documents, total = documents + len(offsets) - 1, total + len(ids)
        if out is not None:
            out.close()
            yield pa.RecordBatch.from_pydict(
                {"part": [TaskContext.get().partitionId()], "path": [path], "documents": [documents], "ids": [total]}
            )

    return stored(ordered.mapInArrow(write, "part long, path string, documents long, ids long"), "tokens/manifest")


def read_token_files(manifest: DataFrame, with_ids: bool = False) -> DataFrame:
    """Read every file of a manifest: one row per document, in no order.

    Columns: ``doc_id``, ``start`` (ids of all documents before it),
    ``n_tokens``, ``ids_crc32`` (of the ids as little-endian unsigned 32-bit
    numbers) and, if asked for, the ``ids`` themselves.
    """
    spark: SparkSession = manifest.sparkSession
    files = manifest.count()
    schema = "doc_id long, start long, n_tokens long, ids_crc32 long" + ", ids array<int>" * with_ids
    # One row per file: a running total over them is small at any size.
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    placed = manifest.select("path", F.coalesce(F.sum("ids").over(earlier), F.lit(0)).alias("base"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, base in zip(batch.column("path").to_pylist(), batch.column("base").to_pylist()):
                for doc_ids, counts, ids in read_segments(path):
                    bounds = np.concatenate(([0], np.cumsum(counts)))
                    raw = memoryview(ids.astype("<u4").tobytes())
                    crc = [zlib.crc32(raw[4 * a : 4 * b]) for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist())]
                    out = {"doc_id": doc_ids, "start": base + bounds[:-1], "n_tokens": counts, "ids_crc32": pa.array(crc, pa.int64())}
                    if with_ids:
                        out["ids"] = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(ids.astype(np.int32)))
                    yield pa.RecordBatch.from_pydict(out)
                    base += len(ids)

    return placed.repartition(max(files, 1)).mapInArrow(read, schema)
