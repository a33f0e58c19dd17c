"""Best-fit-decreasing packing of documents into fixed-length training sequences.

Documents become pieces of at most one sequence.  Pieces are dealt into groups
that each pack on their own; dual feasible functions bound from below how many
sequences any packing of a group needs.  A group above its bound gives up its
emptiest sequences; the pieces of several such groups are pooled and packed
again, until one pool is left.  Every step handles lengths only.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from comanda.llm.text import slices
from comanda.llm.tokens import Encoder
from comanda.session import stored

#: Pieces that one group packs at a time.
GROUP_PIECES = 2048

#: Groups whose leftovers are pooled for the next packing.
POOLED_GROUPS = 16


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset of each piece, longest pieces placed first.

    A piece goes into the fullest open sequence it fits; bit ``r`` of an integer
    says whether a sequence with exactly ``r`` places left exists.
    """
    bins, offsets = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    room: list[list[int]] = [[] for _ in range(capacity + 1)]
    open_rooms, n_bins = 0, 0
    for i in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[i])
        fitting = open_rooms >> length
        if fitting:
            left = length + (fitting & -fitting).bit_length() - 1
            b = room[left].pop()
            if not room[left]:
                open_rooms ^= 1 << left
        else:
            left, b, n_bins = capacity, n_bins, n_bins + 1
        bins[i], offsets[i] = b, capacity - left
        left -= length
        if left:
            room[left].append(b)
            open_rooms |= 1 << left
    return bins, offsets


def sequence_bound(lengths: np.ndarray, capacity: int) -> float:
    """No packing of ``lengths`` uses fewer sequences (the bound is not rounded up).

    The largest sum over two families of dual feasible functions: stepwise
    rounding to k-ths, and dropping small pieces while counting large ones whole.
    """
    count = np.bincount(lengths, minlength=capacity + 1)
    size = np.arange(capacity + 1)
    best = float((count * size).sum()) / capacity
    for k in range(1, 21):
        steps, rest = np.divmod((k + 1) * size, capacity)
        best = max(best, float((count * np.where(rest == 0, size / capacity, steps / k)).sum()))
    small = np.arange(1, capacity // 2 + 1)
    ahead = np.concatenate(([0], np.cumsum(count * size)))
    above = np.concatenate((np.cumsum(count[::-1])[::-1], [0]))
    # Pieces over capacity - e count as whole sequences, those under e as nothing.
    best = max([best, *(above[capacity - small + 1] + (ahead[capacity - small + 1] - ahead[small]) / capacity)])
    return float(best)


_PIECE = "piece_id long, doc_id long, piece int, start long, length long, ids_crc32 long"


def cut_pieces(
    docs: DataFrame, tokenizer: str, capacity: int, with_ids: bool, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Encode every text and cut it into pieces of at most ``capacity`` ids."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, number = Encoder.shared(tokenizer), TaskContext.get().partitionId() << 40
        for batch in batches:
            for rows, data, offsets in slices(batch, "text"):
                ids, bounds = encoder.encode(data, offsets)
                total = np.diff(bounds)
                n = -(-total // capacity)
                piece = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
                start = piece * capacity
                length = np.minimum(np.repeat(total, n) - start, capacity)
                first = np.repeat(bounds[:-1], n) + start
                raw = memoryview(ids.astype("<u4").tobytes())
                out = {
                    "piece_id": number + np.arange(len(piece)),
                    "doc_id": rows.column("doc_id").take(pa.array(np.repeat(np.arange(len(n)), n))),
                    "piece": piece.astype(np.int32),
                    "start": start,
                    "length": length,
                    "ids_crc32": pa.array(
                        [zlib.crc32(raw[4 * a : 4 * b]) for a, b in zip(first.tolist(), (first + length).tolist())], pa.int64()
                    ),
                }
                if with_ids:
                    cuts = pa.array(np.append(first, len(ids)), pa.int32())
                    out["ids"] = pa.ListArray.from_arrays(cuts, pa.array(ids.astype(np.int32)))
                number += len(piece)
                yield pa.RecordBatch.from_pydict(out)

    texts = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).cast("string").alias("text"))
    return texts.mapInArrow(cut, _PIECE + ", ids array<int>" * with_ids)


def pack_documents(
    docs: DataFrame,
    tokenizer: str,
    capacity: int = 4096,
    with_ids: bool = False,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Place all documents into as few sequences of ``capacity`` ids as the packing finds.

    One row per piece: ``doc_id``, ``piece`` (from 0), ``start`` (ids of the
    document before it), ``length``, ``ids_crc32``, ``sequence_id``,
    ``offset`` in the sequence and, if asked for, ``ids``.  Only documents
    longer than a sequence are cut.  Null texts are empty ones, and an empty
    text is the end id alone.  Null and repeated document ids are kept, a
    packing for each row.  An empty table gives no rows.
    """
    spark = docs.sparkSession
    pieces = stored(cut_pieces(docs, tokenizer, capacity, with_ids, id_column, text_column), "packing/pieces")
    lean = pieces.drop("ids")
    groups = max(1, -(-lean.count() // GROUP_PIECES))
    waiting = lean.withColumn("pool", F.pmod(F.xxhash64("piece_id"), F.lit(groups)))
    schema = _PIECE + ", pool long, sequence_id long, offset long, released boolean"
    placed, level = [], 0
    while True:
        final, base = groups == 1, level << 56

        def pack(rows: pd.DataFrame) -> pd.DataFrame:
            lengths = rows["length"].to_numpy()
            bins, offsets = best_fit_decreasing(lengths, capacity)
            n_bins = int(bins.max()) + 1
            gap = n_bins - sequence_bound(lengths, capacity)
            give_up = np.zeros(n_bins, bool)
            if gap > 1e-9 and not final:
                filled = np.bincount(bins, weights=lengths)
                give_up[np.argsort(filled, kind="stable")[: 4 * int(np.ceil(gap)) + 4]] = True
                give_up &= filled < capacity
            pool = int(rows["pool"].iloc[0])
            return rows.assign(
                sequence_id=base + (pool << 20) + bins, offset=offsets, released=give_up[bins], pool=pool // POOLED_GROUPS
            )

        done = stored(waiting.groupBy("pool").applyInPandas(pack, schema), "packing/placed")
        placed.append(done.where(~F.col("released")))
        if final:
            break
        waiting = done.where("released").drop("sequence_id", "offset", "released")
        groups, level = -(-groups // POOLED_GROUPS), level + 1
    out = placed[0]
    for more in placed[1:]:
        out = out.unionByName(more)
    out = out.select("piece_id", "doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")
    if with_ids:
        out = out.join(pieces.select("piece_id", "ids"), "piece_id")
    return out.drop("piece_id")
