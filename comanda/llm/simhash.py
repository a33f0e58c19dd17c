"""Near-duplicate documents by SimHash fingerprints.

A 64-bit fingerprint sums up the hashes of a text's word shingles.  Similar
texts have fingerprints that differ in few bits.  Each fingerprint has a table of
its distances to fixed reference fingerprints (pivots), worked out for one
stretch of bits at a time.  Two fingerprints that differ in few bits have equal
distances in all stretches but those few, so these distances are what pairs are
joined on.  Over all bits their distances to any pivot differ by at most their
distance from each other, so one larger difference discards a pair before its
bits are compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from comanda.llm.rows import numbered_rows
from comanda.llm.text import LOWER, slices, words
from comanda.operators.graph import components
from comanda.session import stored

#: Reference fingerprints: multiples of an odd constant with evenly spread bits.
PIVOTS = tuple((i * 0x9E3779B97F4A7C15 + 0x632BE59BD9B4E019) % 2**64 for i in range(1, 9))

_CLASS = np.ones(256, np.uint8)
_CLASS[32] = 0

# Bit b of a byte as a count of one in byte b of a 64-bit number.
_SPREAD = np.array([sum(((v >> b) & 1) << (8 * b) for b in range(8)) for v in range(256)], np.uint64)


def _signed(value: int) -> int:
    return value - 2**64 if value >= 2**63 else value


def _single_spaced(data: bytes, offsets: np.ndarray) -> tuple[bytes, np.ndarray]:
    """The texts with one space between words, as shingles have them."""
    if b"  " not in data:
        return data, offsets
    rows = [b" ".join(data[a:b].split()) for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist())]
    return b"".join(rows), np.concatenate(([0], np.cumsum([len(r) for r in rows]))).astype(np.int64)


def fingerprints(data: bytes, offsets: np.ndarray, shingle: int) -> np.ndarray:
    """Fingerprints (unsigned) of the texts in ``data`` (see ``text.slices``)."""
    data, offsets = _single_spaced(data.translate(LOWER), offsets)
    starts, ends, rows = words(data, offsets, _CLASS)
    n_words = np.diff(rows)
    count = np.where(n_words >= shingle, n_words - shingle + 1, np.minimum(n_words, 1))
    first = np.cumsum(count) - count
    word = np.arange(count.sum()) + np.repeat(rows[:-1] - first, count)
    last = np.minimum(word + shingle - 1, np.repeat(rows[1:] - 1, count))
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter(
        (digest(data[a:b], 42) for a, b in zip(starts[word].tolist(), ends[last].tolist())), np.uint64, len(word)
    )
    out = np.zeros(len(count), np.uint64)
    some = np.flatnonzero(count)
    if not len(some):
        return out
    # Up to 255 shingles add up in byte-wide counters; their sums add up per row.
    runs = -(-count[some] // 255)
    run_row = np.repeat(np.arange(len(some)), runs)
    run_start = np.repeat(first[some], runs) + 255 * (np.arange(runs.sum()) - np.repeat(np.cumsum(runs) - runs, runs))
    spread = _SPREAD[hashes.astype("<u8").view(np.uint8).reshape(-1, 8)]
    sums = np.add.reduceat(spread, run_start, axis=0).astype("<u8").view(np.uint8)
    totals = np.add.reduceat(sums.reshape(-1, 64).astype(np.int64), np.searchsorted(run_row, np.arange(len(some))), axis=0)
    bits = 2 * totals > count[some][:, None]
    out[some] = np.packbits(bits, axis=1, bitorder="little").view("<u8").ravel()
    return out


def fingerprint_documents(docs: DataFrame, id_column: str, text_column: str, shingle: int) -> DataFrame:
    """``id`` and signed 64-bit ``fingerprint`` of each row."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, offsets in slices(batch, "text"):
                found = fingerprints(data, offsets, shingle).view(np.int64)
                yield pa.RecordBatch.from_arrays([rows.column("id"), pa.array(found)], ["id", "fingerprint"])

    texts = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).cast("string").alias("text"))
    return texts.mapInArrow(scan, "id long, fingerprint long")


def _stretches(n: int) -> list[int]:
    """The 64 bits as ``n`` masks of neighbouring bits."""
    cuts = [64 * i // n for i in range(n + 1)]
    return [(1 << b) - (1 << a) for a, b in zip(cuts, cuts[1:])]


def _pivot_distances(fingerprint: Column, stretch: int) -> Column:
    """Distances to all pivots within a stretch of bits, a byte each in one number."""
    distances = [F.bit_count(fingerprint.bitwiseXOR(F.lit(_signed(p))).bitwiseAND(F.lit(_signed(stretch)))) for p in PIVOTS]
    return sum((F.shiftleft(d.cast("long"), 8 * i) for i, d in enumerate(distances)), F.lit(0).cast("long"))


def linked_fingerprints(distinct: DataFrame, max_distance: int) -> DataFrame:
    """Pairs ``a < b`` of the ``fingerprint`` column that differ in at most ``max_distance`` bits.

    ``distinct`` holds each fingerprint once.  Pairs may repeat.  There are four
    stretches more than bits may differ, so a pair has equal pivot distances in
    four stretches at least, and is joined on every choice of four.
    """
    n = max_distance + 4
    tables = [f"pivots{i}" for i in range(n)]
    table = distinct.select("fingerprint", *[_pivot_distances(F.col("fingerprint"), s).alias(t) for s, t in zip(_stretches(n), tables)])
    # Stretches add up to the distances over all bits, at most 64 in each byte.
    table = table.withColumn("pivots", sum((F.col(t) for t in tables), F.lit(0).cast("long")))
    keys = [F.struct(F.lit(i).alias("choice"), F.xxhash64(*chosen).alias("distances")) for i, chosen in enumerate(combinations(tables, 4))]
    keyed = table.select("fingerprint", "pivots", F.explode(F.array(*keys)).alias("key"))
    left, right = (keyed.select("key.*", F.col("fingerprint").alias(side), F.col("pivots").alias(f"{side}_pivots")) for side in "ab")
    near = F.col("a") < F.col("b")
    for i in range(len(PIVOTS)):
        a, b = (F.shiftright(F.col(f"{side}_pivots"), 8 * i).bitwiseAND(F.lit(127)) for side in "ab")
        near &= F.abs(a - b) <= max_distance
    near &= F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_distance
    return left.join(right, ["choice", "distances"]).where(near).select("a", "b")


def near_duplicate_groups(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", shingle: int = 3, max_distance: int = 2
) -> DataFrame:
    """Group texts whose fingerprints are linked, directly or through others.

    One row per row of ``docs``: ``id``, ``fingerprint`` (signed) and
    ``component_id``, the smallest id in the group.  A text of fewer words than
    a shingle is one shingle; null and empty texts have fingerprint 0 and are
    grouped like any other.  Rows with a null id are grouped too but never
    name a group, unless all its ids are null.  An empty table gives no rows.
    """
    marked = stored(fingerprint_documents(docs, id_column, text_column, shingle), "simhash/documents")
    distinct = stored(marked.groupBy("fingerprint").agg(F.min("id").alias("id")), "simhash/distinct")
    found = components(linked_fingerprints(distinct.select("fingerprint"), max_distance), "a", "b")
    grouped = distinct.join(found, distinct["fingerprint"] == found["node"], "left").select(
        "fingerprint", "id", F.coalesce("component", "fingerprint").alias("component")
    )
    grouped = stored(grouped, "simhash/grouped")
    least = grouped.groupBy("component").agg(F.min("id").alias("component_id"))
    names = stored(grouped.join(least, "component").select("fingerprint", "component_id"), "simhash/names")
    return marked.join(names, "fingerprint").select("id", "fingerprint", "component_id")


def drop_near_duplicates(docs: DataFrame, text_column: str = "text", shingle: int = 3, max_distance: int = 2) -> DataFrame:
    """Keep one row of each group of near duplicates, all its columns unchanged."""
    rows, number = numbered_rows(docs)
    groups = near_duplicate_groups(rows, number, text_column, shingle, max_distance)
    dropped = groups.where("id <> component_id").select(F.col("id").alias(number))
    return rows.join(dropped, number, "left_anti").drop(number)
