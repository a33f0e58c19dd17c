"""Vectorised word scanning over Arrow text columns.

Tasks see a text column as one UTF-8 buffer with row offsets.  Mapping bytes
through a 256-entry table and looking for class changes finds every word of a
batch with a few numpy passes, and words are compared by a 64-bit hash, so no
Python string is made per word.  Batches are walked in slices of a few MB,
which bounds memory for any mix of rows; a longer text is a slice of its own.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.types import DoubleType, StructField, StructType

SLICE_BYTES = 2 << 20

# Words longer than this are hashed one by one instead of lane by lane.
LONG_WORD = 512

_SPACES = (9, 10, 11, 12, 13, 32)


def lower_table(separators: bytes = b"") -> bytes:
    """Byte map that lower-cases A-Z and turns ``separators`` into spaces."""
    table = bytearray(range(256))
    for c in range(65, 91):
        table[c] = c + 32
    for c in separators:
        table[c] = 32
    return bytes(table)


#: Lower-cases A-Z and makes every ASCII white-space character a space.
LOWER = lower_table(bytes(_SPACES))


def text_array(column: pa.Array) -> pa.StringArray:
    """The column as strings with nulls read as empty texts."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.string())
    return column.fill_null("") if column.null_count else column


def slices(batch: pa.RecordBatch, column: str, limit: int = SLICE_BYTES) -> Iterator[tuple[pa.RecordBatch, bytes, np.ndarray]]:
    """Consecutive slices of ``batch`` with their text bytes and row offsets.

    Each slice holds at most ``limit`` bytes of text, or a single longer row.
    """
    texts = text_array(batch.column(column))
    if not len(texts):
        return
    offsets = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    data = texts.buffers()[2]
    start = 0
    while start < len(texts):
        stop = int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1
        stop = min(max(stop, start + 1), len(texts))
        lo, hi = int(offsets[start]), int(offsets[stop])
        raw = data.slice(lo, hi - lo).to_pybytes() if hi > lo else b""
        yield batch.slice(start, stop - start), raw, offsets[start : stop + 1] - lo
        start = stop


def words(data: bytes, offsets: np.ndarray, word_class: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Byte starts and ends of all words, and the first word of each row.

    ``word_class`` gives each byte a class; class 0 separates words and a step
    from class 1 to class 2 begins a new word.  Words never span rows.  The
    last array has one entry more than there are rows.
    """
    if not data:
        none = np.zeros(0, np.int64)
        return none, none, np.zeros(len(offsets), np.int64)
    kind = word_class[np.frombuffer(data, np.uint8)]
    begins = np.empty(len(kind) + 1, bool)
    begins[0], begins[-1] = True, True
    np.equal(kind[:-1], 0, out=begins[1:-1])
    if (word_class == 2).any():
        begins[1:-1] |= (kind[1:] == 2) & (kind[:-1] == 1)
    begins[offsets] = True
    inside = kind != 0
    starts = np.flatnonzero(begins[:-1] & inside)
    # A word ends where the next byte is a separator or begins another word.
    last = inside.copy()
    last[:-1] &= begins[1:-1] | ~inside[1:]
    ends = np.flatnonzero(last) + 1
    return starts, ends, np.searchsorted(starts, offsets)


_MASKS = np.array([(1 << (8 * n)) - 1 for n in range(8)] + [2**64 - 1], np.uint64)
_A, _B = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93)
_S = np.uint64(32)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 bits."""
    h = (h ^ (h >> _S)) * _B
    h = (h ^ (h >> _S)) * _B
    return h ^ (h >> _S)


def hash_words(data: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each byte span; equal spans have equal hashes everywhere."""
    if not len(starts):
        return np.zeros(0, np.uint64)
    padded = data + bytes(8)
    lanes = np.ndarray((len(data) + 1,), "<u8", padded, strides=(1,))
    length = ends - starts
    out = mix(length.astype(np.uint64) * _A ^ (lanes[starts] & _MASKS[np.minimum(length, 8)]))
    left = np.flatnonzero((length > 8) & (length <= LONG_WORD))
    at = 8
    while len(left):
        part = lanes[starts[left] + at] & _MASKS[np.minimum(length[left] - at, 8)]
        out[left] = mix((out[left] + _A) ^ part)
        at += 8
        left = left[length[left] > at]
    for i in np.flatnonzero(length > LONG_WORD):
        out[i] = xxhash.xxh64_intdigest(data[starts[i] : ends[i]])
    return out


def hash_word(word: str) -> int:
    """The hash that :func:`hash_words` gives ``word``."""
    raw = word.encode()
    return int(hash_words(raw, np.array([0]), np.array([len(raw)]))[0])


def code_point_offsets(data: bytes) -> np.ndarray:
    """For each byte position (and the end), the number of code points before it."""
    heads = (np.frombuffer(data, np.uint8) & 0xC0) != 0x80
    return np.concatenate(([0], np.cumsum(heads)))


def add_score(
    docs: DataFrame, score: Callable[[bytes, np.ndarray], np.ndarray], text_column: str, score_column: str, limit: int = SLICE_BYTES
) -> DataFrame:
    """``docs`` with what ``score`` gives for the texts (see :func:`slices`) in ``score_column``, replacing one of that name."""
    rest = docs.drop(score_column)
    text = f"c{rest.columns.index(text_column)}"
    # Plain names inside, so that any column names of the table will do.
    names = [f"c{i}" for i in range(len(rest.columns))]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, offsets in slices(batch, text, limit):
                yield pa.RecordBatch.from_arrays([*rows.columns, pa.array(score(data, offsets))], [*names, "score"])

    return rest.toDF(*names).mapInArrow(scan, StructType([*rest.schema.fields, StructField(score_column, DoubleType())]))
