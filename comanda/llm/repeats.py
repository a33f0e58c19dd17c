"""Long passages that several documents share, from a sparse suffix array.

Suffixes are kept only where they begin with a minimiser: the start of the word
group with the smallest hash within ``WINDOW`` neighbouring groups.  The choice
depends on the words alone, so copies of a passage keep the same suffixes, and
every passage of ``length`` words has one near its beginning.  The suffixes are
sorted over the cluster by their first words; those that begin alike are compared
by hashes of all passages of ``length`` words around their beginnings.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from comanda.llm.text import LOWER, hash_words, mix, slices, words
from comanda.session import stored

#: Words hashed together to choose the suffixes.
GROUP = 4

#: Neighbouring groups of which the smallest starts a suffix.
WINDOW = 16

_CLASS = np.ones(256, np.uint8)
_CLASS[32] = 0
_BASE = 0x9E3779B97F4A7C15 | 1


def _powers(n: int, base: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


def _run_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """A hash of each ``length`` consecutive words, one for each first word that has so many after it."""
    if len(hashes) < length:
        return np.zeros(0, np.uint64)
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(hashes * _powers(len(hashes), _BASE), dtype=np.uint64)))
    return mix((sums[length:] - sums[:-length]) * _powers(len(hashes) - length + 1, pow(_BASE, -1, 2**64)))


def minimisers(groups: np.ndarray) -> np.ndarray:
    """Positions of the smallest value of each ``WINDOW`` neighbours, the first of equal ones."""
    if len(groups) < WINDOW:
        return np.zeros(0, np.int64)
    view = np.lib.stride_tricks.sliding_window_view(groups, WINDOW)
    return np.unique(view.argmin(axis=1) + np.arange(len(view)))


def _suffixes(docs: DataFrame, prefix: int) -> DataFrame:
    """The kept suffixes: hash of the first ``prefix`` words, and codes of the words before and after these."""
    side = WINDOW

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, offsets in slices(batch, "text"):
                data = data.translate(LOWER)
                starts, ends, first = words(data, offsets, _CLASS)
                hashes = hash_words(data, starts, ends)
                groups, heads = _run_hashes(hashes, GROUP), _run_hashes(hashes, prefix)
                chosen = minimisers(groups)
                row = np.searchsorted(first, chosen, "right") - 1
                fits = chosen + prefix <= first[row + 1]
                chosen, row = chosen[fits], row[fits]
                # Two-byte codes from 1 up stand for words; 0 lies beyond the text and matches nothing.
                beyond = np.zeros(side + 1, np.uint64)
                codes = np.concatenate((beyond[1:], hashes % np.uint64(65535) + np.uint64(1), beyond)).astype(">u2")
                steps = np.arange(side)
                before, after = chosen[:, None] - 1 - steps, chosen[:, None] + prefix + steps
                left = np.where(before >= first[row][:, None], codes[before + side], 0).astype(">u2")
                right = np.where(after < first[row + 1][:, None], codes[np.minimum(after + side, len(codes) - 1)], 0).astype(">u2")
                fixed = lambda x: pa.array([r.tobytes() for r in x], pa.binary())
                yield pa.RecordBatch.from_pydict(
                    {
                        "head": pa.array(heads[chosen].view(np.int64)), "right": fixed(right), "left": fixed(left),
                        "id": rows.column("id").take(pa.array(row)), "word": chosen - first[row],
                    }
                )

    return docs.mapInArrow(scan, "head long, right binary, left binary, id long, word long")


def _codes(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), ">u2").astype(np.uint16).reshape(len(column), WINDOW)


def _passages(head: np.ndarray, right: np.ndarray, left: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the passages around each suffix, by how many words they begin before it, and which lie within the text."""
    n, width = right.shape
    sides = []
    for codes in (left, right):
        hashes, inside = np.zeros((n, width), np.uint64), np.ones((n, width), bool)
        for j in range(1, width):
            hashes[:, j] = mix(hashes[:, j - 1] * np.uint64(_BASE) + codes[:, j - 1])
            inside[:, j] = inside[:, j - 1] & (codes[:, j - 1] > 0)
        sides.append((hashes, inside))
    (before, has_before), (after, has_after) = sides
    keys = mix(mix(head.view(np.uint64)[:, None] ^ mix(before + np.arange(width, dtype=np.uint64))) + after[:, ::-1])
    return keys.view(np.int64), has_before & has_after[:, ::-1]


def match_suffixes(head: np.ndarray, right: np.ndarray, left: np.ndarray, owner: np.ndarray, word: np.ndarray, length: int) -> tuple[dict, dict]:
    """Passages that suffixes of several documents share, and those to compare with suffixes elsewhere.

    The suffixes are a stretch of all, sorted by ``head``, so only its first and
    last heads can stand elsewhere too.  Of a passage that is shared here, two
    documents are enough to compare.
    """
    edge = (head == head[0]) | (head == head[-1])
    alike = head[1:] == head[:-1]
    chosen = np.flatnonzero(edge | np.append(alike, False) | np.append(False, alike))
    keys, inside = _passages(head[chosen], right[chosen], left[chosen])
    at, back = np.nonzero(inside)
    key, at = keys[at, back], chosen[at]
    order = np.lexsort((owner[at], key))
    key, at, back = key[order], at[order], back[order]
    new = np.ones(len(key), bool)
    new[1:] = key[1:] != key[:-1]
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(key)) - 1
    group = np.cumsum(new) - 1
    shared = (owner[at[first]] != owner[at[last]])[group] if len(key) else new
    # The shared passages around one suffix overlap, so they are one span.
    least, most = np.full(len(head), WINDOW), np.full(len(head), -1)
    np.minimum.at(least, at[shared], back[shared])
    np.maximum.at(most, at[shared], back[shared])
    hit = np.flatnonzero(most >= 0)
    found = {"id": owner[hit], "start_word": word[hit] - most[hit], "end_word": word[hit] - least[hit] + length}
    ends = np.zeros(len(key), bool)
    ends[first], ends[last] = True, True
    open_ = np.flatnonzero(edge[at] & (ends | ~shared))
    start = word[at[open_]] - back[open_]
    return found, {"id": owner[at[open_]], "start_word": start, "end_word": start + length, "passage": key[open_]}


def repeated_passages(docs: DataFrame, length: int = 50, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Passages of at least ``length`` words that another document has too.

    One row per passage: ``id``, ``start_word`` and ``end_word`` (exclusive),
    counting words between white space.  Case does not matter.  Overlapping
    matches are one passage.  Texts under ``length`` words, null texts among
    them, have none; rows with a null id take no part, and rows that repeat an id
    are one document.
    """
    prefix = length - WINDOW + 1
    texts = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).cast("string").alias("text")).where("id is not null")
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # Sorting by more than the first words lets a very common passage fill several partitions.
    ordered = _suffixes(texts, prefix).repartitionByRange(parts, "head", "right", "id", "word").sortWithinPartitions("head", "right", "id", "word")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                head, owner, word = (np.asarray(batch.column(c)) for c in ("head", "id", "word"))
                found, rest = match_suffixes(head, _codes(batch.column("right")), _codes(batch.column("left")), owner, word, length)
                yield pa.RecordBatch.from_pydict({**found, "passage": pa.nulls(len(found["id"]), pa.int64())})
                yield pa.RecordBatch.from_pydict(rest)

    found = stored(ordered.mapInArrow(compare, "id long, start_word long, end_word long, passage long"), "repeats/matches")
    rest = found.where("passage is not null")
    shared = rest.groupBy("passage").agg(F.min("id").alias("a"), F.max("id").alias("b")).where("a < b").select("passage")
    spans = found.where("passage is null").unionByName(rest.join(shared, "passage", "left_semi")).drop("passage").distinct()
    return merged(spans)


def merged(spans: DataFrame) -> DataFrame:
    """Join the overlapping or touching spans of each document."""
    by_start = Window.partitionBy("id").orderBy("start_word", "end_word")
    reach = F.max("end_word").over(by_start.rowsBetween(Window.unboundedPreceding, -1))
    fresh = F.when(F.col("start_word") <= F.coalesce(reach, F.lit(-1)), 0).otherwise(1)
    return (
        spans.withColumn("fresh", fresh)
        .withColumn("passage", F.sum("fresh").over(by_start.rowsBetween(Window.unboundedPreceding, 0)))
        .groupBy("id", "passage")
        .agg(F.min("start_word").alias("start_word"), F.max("end_word").alias("end_word"))
        .drop("passage")
    )
