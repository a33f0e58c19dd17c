"""Toxicity of documents from the character n-grams of their words.

Every word counts with its own vector and those of its n-grams, so a misspelt
insult shares most vectors with the insult it came from.  A text is the mean of
these vectors, and a linear softmax over the mean tells toxic from clean.  Vectors
and softmax are learned together from labelled texts; words and n-grams that
toxic and clean texts have equally often keep a vector of zero.  As both steps
are linear, a fitted model needs only one number for each n-gram to score a text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from comanda.llm.text import add_score, hash_words, lower_table, mix, slices, words
from comanda.session import stored

#: Lengths in bytes of the n-grams, word boundaries included.
GRAMS = (3, 4, 5, 6)

#: Words and n-grams whose hashes begin with the same bits share a vector.
BITS = 18

# A text takes about 100 bytes of working memory for each of its own.
_SLICE_BYTES = 1 << 20

_OTHERS = bytes(b for b in range(128) if not chr(b).isalnum())
_LOWER = lower_table(_OTHERS)
_WORD = np.ones(256, np.uint8)
_WORD[32] = 0


def subwords(data: bytes, offsets: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """Numbers of the words, and of the n-grams of each length, of the texts in ``data`` (see ``text.slices``).

    Each comes with the places where the texts' numbers begin.
    """
    # A space before each text and after the last bounds their words.
    raw = np.insert(np.frombuffer(data.translate(_LOWER), np.uint8), offsets, 32)
    bounds, spaced = offsets + np.arange(len(offsets)), raw.tobytes()
    starts, ends, _ = words(spaced, np.array([0, len(raw)]), _WORD)
    found = [(hash_words(spaced, starts, ends), starts)]
    spaces = np.flatnonzero(raw == 32)
    # Bytes from each position to the boundary that ends its word, or the word right after it.
    room = np.repeat(spaces[1:] + 1, np.diff(spaces)) - np.arange(len(raw) - 1)
    lanes = np.ndarray((len(raw),), "<u8", spaced + bytes(8), strides=(1,))
    for n in GRAMS:
        at = np.flatnonzero(room >= n)
        found.append((mix((lanes[at] & np.uint64(2 ** (8 * n) - 1)) * np.uint64(2 * n + 1)), at))
    return [((hashes >> np.uint64(64 - BITS)).astype(np.int32), np.searchsorted(at, bounds)) for hashes, at in found]


@dataclass
class ToxicityModel:
    """``weight``: how much each word or n-gram speaks for a toxic text; ``shift``: what speaks for one without any."""

    weight: np.ndarray
    shift: float

    def score(self, data: bytes, offsets: np.ndarray) -> np.ndarray:
        """Probability that each text is toxic."""
        total, count = np.zeros(len(offsets) - 1), np.zeros(len(offsets) - 1)
        for numbers, first in subwords(data, offsets):
            before = np.concatenate(([0.0], np.cumsum(self.weight[numbers], dtype=np.float64)))
            total, count = total + np.diff(before[first]), count + np.diff(first)
        return 1 / (1 + np.exp(-np.clip(total / np.maximum(count, 1) + self.shift, -50, 50)))


def fit_vectors(
    text: np.ndarray, number: np.ndarray, share: np.ndarray, toxic: np.ndarray, dims: int = 8, rounds: int = 200, rate: float = 0.1, ridge: float = 1e-3
) -> ToxicityModel:
    """Learn vectors and softmax together, by Adam over all examples.

    Text ``text[i]`` has ``number[i]`` with the share ``share[i]`` of all its words
    and n-grams; ``toxic`` tells which texts are toxic.
    """
    used, place = np.unique(number, return_inverse=True)
    draw, n = np.random.default_rng(0), len(toxic)
    # Shares are of the order of a hundredth.
    share, target = share * 100.0, np.eye(2)[toxic.astype(np.int64)]
    vectors, softmax, shift = draw.normal(0, 0.1, (len(used), dims)), draw.normal(0, 0.1, (dims, 2)), np.zeros(2)
    params = (vectors, softmax, shift)
    mean, square = [np.zeros_like(p) for p in params], [np.zeros_like(p) for p in params]
    for i in range(1, rounds + 1):
        bag = np.stack([np.bincount(text, vectors[place, d] * share, n) for d in range(dims)], axis=1)
        logits = bag @ softmax + shift
        p = np.exp(logits - logits.max(axis=1, keepdims=True))
        off = (p / p.sum(axis=1, keepdims=True) - target) / n
        back = off @ softmax.T
        slopes = (
            np.stack([np.bincount(place, back[text, d] * share, len(used)) for d in range(dims)], axis=1) + ridge * vectors / max(len(used), 1),
            bag.T @ off + ridge * softmax / dims,
            off.sum(axis=0),
        )
        for j, slope in enumerate(slopes):
            mean[j] = 0.9 * mean[j] + 0.1 * slope
            square[j] = 0.99 * square[j] + 0.01 * slope**2
            params[j][...] -= rate * (mean[j] / (1 - 0.9**i)) / (np.sqrt(square[j] / (1 - 0.99**i)) + 1e-8)
    weight = np.zeros(1 << BITS, np.float32)
    weight[used] = 100 * vectors @ (softmax[:, 1] - softmax[:, 0])
    return ToxicityModel(weight, float(shift[1] - shift[0]))


def fit_toxicity(examples: DataFrame, vocabulary: int = 2000, least_difference: float = 5.0) -> ToxicityModel:
    """Learn from ``text`` and ``label`` (1 toxic, 0 clean); rows without a label are left out.

    Up to ``vocabulary`` words and n-grams get vectors: those whose share of toxic
    texts differs most from that of clean ones, by ``least_difference`` standard
    errors or more.  Only these reach the driver.  Without toxic examples no text
    is toxic.
    """
    chosen = examples.where("label is not null").select(F.col("text").cast("string").alias("text"), (F.col("label") >= 0.5).alias("toxic"))

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, offsets in slices(batch, "text", _SLICE_BYTES):
                found, bags = subwords(data, offsets), []
                for i in range(rows.num_rows):
                    bags.append(np.unique(np.concatenate([n[first[i] : first[i + 1]] for n, first in found]), return_counts=True))
                bounds = pa.array(np.concatenate(([0], np.cumsum([len(n) for n, _ in bags]))), pa.int32())
                number = np.concatenate([n for n, _ in bags])
                share = np.concatenate([count / max(count.sum(), 1) for _, count in bags])
                yield pa.RecordBatch.from_arrays(
                    [rows.column("toxic"), pa.ListArray.from_arrays(bounds, pa.array(number)), pa.ListArray.from_arrays(bounds, pa.array(share))],
                    ["toxic", "number", "share"],
                )

    bags = stored(chosen.mapInArrow(measure, "toxic boolean, number array<int>, share array<double>"), "toxicity/bags")
    texts = {row.toxic: row["count"] for row in bags.groupBy("toxic").count().collect()}
    n_toxic, n_clean = texts.get(True, 0), texts.get(False, 0)
    if not n_toxic:
        return ToxicityModel(np.zeros(1 << BITS, np.float32), -50.0)
    having = bags.select("toxic", F.explode("number").alias("number")).groupBy("number").agg(F.count_if("toxic").alias("a"), F.count_if(~F.col("toxic")).alias("b"))
    either = (F.col("a") + F.col("b")) / (n_toxic + n_clean)
    error = F.sqrt(either * (1 - either) * (1 / n_toxic + 1 / max(n_clean, 1)))
    difference = F.abs(F.try_divide(F.col("a") / n_toxic - F.col("b") / max(n_clean, 1), error))
    telling = having.select("number", difference.alias("difference")).where(F.col("difference") >= least_difference)
    known = np.sort([row.number for row in telling.orderBy(F.desc("difference"), "number").limit(vocabulary).collect()]).astype(np.int32)

    def shorten(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for toxic, number, share in zip(*(batch.column(c) for c in ("toxic", "number", "share"))):
                number, share = number.values.to_numpy(), share.values.to_numpy()
                kept = np.isin(number, known)
                yield pa.RecordBatch.from_pydict({"toxic": [toxic.as_py()], "number": [number[kept].tobytes()], "share": [share[kept].tobytes()]})

    found = [(r.toxic, np.frombuffer(r.number, np.int32), np.frombuffer(r.share)) for r in bags.mapInArrow(shorten, "toxic boolean, number binary, share binary").collect()]
    text = np.repeat(np.arange(len(found)), [len(n) for _, n, _ in found])
    return fit_vectors(text, np.concatenate([n for _, n, _ in found]), np.concatenate([s for _, _, s in found]), np.array([t for t, _, _ in found]))


def score_toxicity(docs: DataFrame, model: ToxicityModel, text_column: str = "text", score_column: str = "score") -> DataFrame:
    """``docs`` with the probability of being toxic in ``score_column``, which replaces a column of that name.

    Whole texts count.  Null texts are empty ones, which are scored by the share of
    toxic examples alone.  An empty table gives no rows.
    """
    return add_score(docs, model.score, text_column, score_column, _SLICE_BYTES)
