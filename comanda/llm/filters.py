"""How text filters act together: what each removes alone, first or last.

Five filters judge every text: too few words, too many repeated words, too many
capitals, unwanted symbols, and being a copy of an earlier text.  Copies are
found with compressed (radix) tries: each task enters its texts into a trie whose
terminals hold the smallest id, and only texts that may still be the first of
their kind travel on.  They are range-partitioned by text, at prefixes just long
enough to cut the corpus into ranges of equal size, and each range has a trie of
its own.  A document's outcomes then fit one number of five bits, and counts of
these numbers are enough to replay the filters in any order.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from comanda.llm.text import hash_words, slices, words

#: Letters of the filters; bit i of a document's mask is set if it fails filter i.
FILTERS = "ABCDE"
SHORT, REPETITIVE, SHOUTING, SYMBOLS, COPY = (1 << i for i in range(5))

#: Bytes of text that stand for one sampled text, and sampled texts in a range.
SAMPLED_BYTES = 4 << 20
SAMPLES_IN_RANGE = 8

#: Characters of a sampled text; texts alike beyond them are dealt over ranges by their hash.
LONGEST_PREFIX = 200

#: Bytes of different texts that a task holds before it passes them on.
HELD_BYTES = 32 << 20

_WORD = np.ones(256, np.uint8)
_WORD[[9, 10, 11, 12, 13, 32]] = 0
_SYMBOLS = np.zeros(256, bool)
_SYMBOLS[list(b"#$%&*|")] = True


def content_mask(data: bytes, offsets: np.ndarray) -> np.ndarray:
    """Bits of the first four filters for the texts in ``data`` (see ``text.slices``)."""
    raw = np.frombuffer(data, np.uint8)

    def per_text(chosen: np.ndarray) -> np.ndarray:
        return np.diff(np.searchsorted(np.flatnonzero(chosen), offsets))

    starts, ends, rows = words(data, offsets, _WORD)
    n_words, n_texts = np.diff(rows), len(offsets) - 1
    # The text's number and the word's hash in one key, so that one plain sort finds each text's different words.
    bits = np.uint64(max(n_texts - 1, 1).bit_length())
    of_text = np.repeat(np.arange(n_texts, dtype=np.uint64), n_words)
    keys = np.sort(of_text << (np.uint64(64) - bits) | hash_words(data, starts, ends) >> bits)
    new = np.ones(len(keys), bool)
    new[1:] = keys[1:] != keys[:-1]
    distinct = np.bincount((keys[new] >> (np.uint64(64) - bits)).astype(np.int64), minlength=n_texts)
    characters = np.diff(offsets) - per_text((raw & 0xC0) == 0x80)
    return (
        SHORT * (n_words < 200)
        + REPETITIVE * (100 * distinct < 50 * n_words)
        + SHOUTING * (100 * per_text((raw >= 65) & (raw <= 90)) > 2 * characters)
        + SYMBOLS * (per_text(_SYMBOLS[raw]) > 0)
    ).astype(np.uint8)


class Trie:
    """A compressed trie of byte strings.  Each terminal has a number, and ``least`` its smallest id."""

    def __init__(self) -> None:
        self.least: list[int] = []
        self.size = 0
        # A node: the text its edge label lies in, the label's start and end, children by first byte, terminal.
        self.root: list = [b"", 0, 0, {}, None]

    def insert(self, text: bytes, own_id: int) -> int:
        """Enter ``text`` and return its terminal's number."""
        node, at, end = self.root, 0, len(text)
        while at < end:
            child = node[3].get(text[at])
            if child is None:
                child = node[3][text[at]] = [text, at, end, {}, None]
                self.size += end
            else:
                label, start, stop = child[:3]
                same = _common(text, at, label, start, min(end - at, stop - start))
                if same < stop - start:
                    upper = [label, start, start + same, {label[start + same]: child}, None]
                    child[1] = start + same
                    node[3][text[at]] = child = upper
            at += child[2] - child[1]
            node = child
        if node[4] is None:
            node[4] = len(self.least)
            self.least.append(own_id)
        elif own_id < self.least[node[4]]:
            self.least[node[4]] = own_id
        return node[4]


def _common(a: bytes, i: int, b: bytes, j: int, n: int) -> int:
    """How many of the next ``n`` bytes of both agree, from the first on; at least one does."""
    if a[i : i + n] == b[j : j + n]:
        return n
    low = 1
    while n - low > 1:
        middle = (low + n) // 2
        if a[i + low : i + middle] == b[j + low : j + middle]:
            low = middle
        else:
            n = middle
    return low


class Ranges:
    """Ranges of texts in byte order, cut at prefixes.

    ``sampled`` are beginnings of texts, each standing for the same amount of
    text.  A cut is only as long as it must be to lie above the sampled text
    before it.  Where one beginning fills several ranges, its texts are dealt over
    them by the hash of the whole text, so equal texts always share a range.
    """

    def __init__(self, sampled: list[bytes], in_range: int = SAMPLES_IN_RANGE):
        sampled = sorted(sampled)
        self.cuts: list[bytes] = []
        self.first, self.fan, n = [0], [1], 1
        for i in range(in_range, len(sampled), in_range):
            text, at = sampled[i], bisect_left(sampled, sampled[i])
            lower = sampled[at - 1] if at else b""
            shared = next((k for k, (x, y) in enumerate(zip(text, lower)) if x != y), min(len(text), len(lower)))
            cut = text[: shared + 1]
            if cut == (self.cuts[-1] if self.cuts else b""):
                self.fan[-1] += 1
            else:
                self.cuts.append(cut)
                self.first.append(n)
                self.fan.append(1)
            n += 1
        self.count = n

    def of(self, text: bytes) -> int:
        """The number of the range that ``text`` belongs to."""
        i = bisect_right(self.cuts, text)
        return self.first[i] + (xxhash.xxh64_intdigest(text) % self.fan[i] if self.fan[i] > 1 else 0)


def _sampled_ranges(texts: DataFrame) -> Ranges:
    size = F.octet_length("text") / F.lit(SAMPLED_BYTES)
    chosen = texts.where(F.rand(7) < size).select(F.substring("text", 1, LONGEST_PREFIX))
    return Ranges([row[0].encode() for row in chosen.toLocalIterator()])


def filter_outcomes(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", part_column: str = "source") -> DataFrame:
    """``id``, ``part`` and ``mask`` (bits of the failed filters) of each row.

    A text fails the last filter if a row of smaller id has the same one.  Null
    texts are empty ones and null parts the empty string; a null id becomes the
    largest number, so any other row comes before it.  Rows that repeat an id
    don't fail because of each other.  An empty table gives no rows.
    """
    texts = docs.select(
        F.coalesce(F.col(id_column).cast("long"), F.lit(2**63 - 1)).alias("id"),
        F.coalesce(F.col(part_column).cast("string"), F.lit("")).alias("part"),
        F.coalesce(F.col(text_column).cast("string"), F.lit("")).alias("text"),
    )
    ranges = _sampled_ranges(texts)
    count = max(ranges.count, docs.sparkSession.sparkContext.defaultParallelism)

    def first_of_kind(held: list, trie: Trie) -> tuple[pa.Table, np.ndarray, np.ndarray]:
        """The held rows in one table, their terminals, and which rows no other one in the trie comes before."""
        rows = pa.Table.from_batches([r for r, _ in held]).combine_chunks()
        terminals = np.concatenate([t for _, t in held])
        return rows, terminals, rows["id"].to_numpy() == np.array(trie.least, np.int64)[terminals]

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Apply the first filters; keep the text, and name its range, where a row may be the first with it."""
        trie, held, kept = Trie(), [], {}

        def passed_on() -> Iterator[pa.RecordBatch]:
            rows, terminals, first = first_of_kind(held, trie)
            mask = rows["mask"].to_numpy() | np.where(first, 0, COPY).astype(np.uint8)
            text = [kept[t] if f else None for t, f in zip(terminals.tolist(), first.tolist())]
            # Settled rows go anywhere.
            place = [i % count if t is None else ranges.of(t) for i, t in enumerate(text)]
            yield from pa.table(
                {"id": rows["id"], "part": rows["part"], "mask": pa.array(mask, pa.int32()), "text": pa.array(text, pa.binary()), "place": pa.array(place, pa.int32())}
            ).to_batches(2000)

        for batch in batches:
            for rows, data, offsets in slices(batch, "text"):
                cuts, ids = offsets.tolist(), rows.column("id").to_pylist()
                terminals = []
                for own_id, a, b in zip(ids, cuts, cuts[1:]):
                    text = data[a:b]
                    terminals.append(trie.insert(text, own_id))
                    kept.setdefault(terminals[-1], text)
                # A copy, as these columns would keep the whole batch in memory.
                narrow = rows.select(["id", "part"]).take(pa.array(np.arange(rows.num_rows)))
                held.append((narrow.append_column("mask", pa.array(content_mask(data, offsets))), np.array(terminals)))
                if trie.size > HELD_BYTES:
                    yield from passed_on()
                    trie, held, kept = Trie(), [], {}
        if held:
            yield from passed_on()

    def settle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Find the copies among the texts of a range."""
        trie, held = Trie(), []
        for batch in batches:
            narrow = batch.select(["id", "part", "mask"])
            is_open = pc.is_valid(batch.column("text"))
            yield narrow.filter(pc.invert(is_open))
            rows = batch.filter(is_open)
            if rows.num_rows:
                terminals = [trie.insert(t, i) for t, i in zip(rows.column("text").to_pylist(), rows.column("id").to_pylist())]
                held.append((narrow.filter(is_open), np.array(terminals)))
        if held:
            rows, _, first = first_of_kind(held, trie)
            mask = rows["mask"].to_numpy() | np.where(first, 0, COPY)
            yield from pa.table({"id": rows["id"], "part": rows["part"], "mask": pa.array(mask, pa.int32())}).to_batches()

    judged = texts.mapInArrow(judge, "id long, part string, mask int, text binary, place int")
    return judged.repartitionById(count, F.col("place")).mapInArrow(settle, "id long, part string, mask int")


def replay_orders(outcomes: DataFrame) -> DataFrame:
    """What each filter removes at each step of each order in which the filters can be applied.

    ``outcomes`` has ``part``, ``mask``, and ``good`` and ``toxic``, true for
    documents labelled so.  One row per part, ``filter_order`` and ``step`` (from
    1), with the counts ``kept``, ``removed``, ``redundant`` (fails the step's
    filter, but an earlier one removed it), ``unique_fails`` (fails only this one),
    ``good_lost``, ``toxic_lost``, and ``shapley``: what the filter removes, summed
    over all orders.
    """
    orders = ["".join(p) for p in permutations(FILTERS)]
    steps = [(order, step) for order in orders for step in range(1, len(FILTERS) + 1)]
    own = np.array([1 << FILTERS.index(order[step - 1]) for order, step in steps])[:, None]
    earlier = np.array([sum(1 << FILTERS.index(f) for f in order[: step - 1]) for order, step in steps])[:, None]
    mask = np.arange(1 << len(FILTERS))
    removes = ((mask & earlier == 0) & (mask & own > 0)).astype(np.int64)
    # For each step, which masks count.
    counted = {
        "kept": mask & (earlier | own) == 0, "removed": removes, "redundant": (mask & earlier > 0) & (mask & own > 0), "unique_fails": (mask == own),
    }
    same_filter = (own == own.T).astype(np.int64)
    columns = [*counted, "good_lost", "toxic_lost", "shapley"]

    def replay(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                n, good, toxic = np.zeros((3, len(mask)), np.int64)
                for entry in row["masks"]:
                    n[entry["mask"]], good[entry["mask"]], toxic[entry["mask"]] = entry["n"], entry["good"], entry["toxic"]
                found = [np.asarray(c, np.int64) @ n for c in counted.values()]
                found += [removes @ good, removes @ toxic, same_filter @ (removes @ n)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([row["part"]] * len(steps)), pa.array([o for o, _ in steps]), pa.array([s for _, s in steps], pa.int32()), *map(pa.array, found)],
                    ["part", "filter_order", "step", *columns],
                )

    counts = outcomes.groupBy("part", "mask").agg(
        F.count("*").alias("n"), F.count_if("good").alias("good"), F.count_if("toxic").alias("toxic")
    )
    by_part = counts.groupBy("part").agg(F.collect_list(F.struct("mask", "n", "good", "toxic")).alias("masks"))
    return by_part.mapInArrow(replay, "part string, filter_order string, step int, " + ", ".join(f"{c} long" for c in columns))
