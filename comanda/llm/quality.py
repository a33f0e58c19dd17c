"""Document quality from a conditional random field over lines.

Every line is labelled good or bad from its own make-up and that of the lines
around it.  A document's quality is the share of its text in good lines: the
probabilities of its lines, weighted by their lengths, and then scaled to the
labels.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from comanda.llm import crf
from comanda.llm.text import add_score, hash_words, slices, words
from comanda.session import stored

#: Classes of bytes whose shares describe a line.
_KINDS = {
    "lower": b"abcdefghijklmnopqrstuvwxyz" + bytes(range(128, 256)),
    "upper": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "digit": b"0123456789",
    "space": b" \t\r\v\f",
    "stop": b".,;:'\"()-?",
    "shout": b"!",
    "symbol": b"#$%&*+/<=>@[\\]^_`{|}~" + bytes(range(9)) + bytes(range(14, 32)) + b"\x7f",
}
_KIND = np.zeros(256, np.uint8)
for _i, _bytes in enumerate(_KINDS.values()):
    _KIND[list(_bytes)] = _i

#: Upper limits of the steps into which shares are cut.
_SHARES = np.array([0.001, 0.01, 0.03, 0.06, 0.1, 0.15, 0.2, 0.3, 0.5, 0.8])
_LENGTHS = np.array([0, 10, 30, 80, 200, 500, 2000])
_WORDS = np.array([1.5, 3, 4, 5, 6, 7, 8, 10, 15])

#: Values of one measure, and measures of a line: the shares, its length, its
#: mean word length, whether the line before it in the text is the same, and the
#: share of its words that repeat the word before them.
_LEVELS = 11
_MEASURES = len(_KINDS) + 4

_WORD = np.ones(256, np.uint8)
_WORD[[9, 10, 11, 12, 13, 32]] = 0

#: A line's features: its own measures and those of the lines before and after.
N_FEATURES = 3 * _MEASURES * _LEVELS + 1


def line_features(data: bytes, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features of all lines, lines per text and characters (bytes) per line; an empty text is one empty line."""
    raw = np.frombuffer(data, np.uint8)
    breaks = np.flatnonzero(raw == 10)
    # A line starts at each row's start and after each break that the row goes on from.
    row_of_break = np.searchsorted(offsets, breaks, "right") - 1
    breaks, row_of_break = breaks[breaks + 1 < offsets[row_of_break + 1]], row_of_break[breaks + 1 < offsets[row_of_break + 1]]
    row = np.concatenate((np.arange(len(offsets) - 1), row_of_break))
    start = np.concatenate((offsets[:-1], breaks + 1))
    order = np.lexsort((start, row))
    row, start = row[order], start[order]
    lines = np.bincount(row, minlength=len(offsets) - 1)
    end = np.concatenate((start[1:], [len(data)]))
    size = end - start
    some = np.flatnonzero(size)
    kind = _KIND[raw]
    levels = np.zeros((len(start), _MEASURES), np.int64)
    spaces = np.zeros(len(start))
    for i, name in enumerate(_KINDS):
        count = np.zeros(len(start))
        if len(some):
            count[some] = np.add.reduceat(kind == i, start[some], dtype=np.int64)
        levels[:, i] = np.searchsorted(_SHARES, count / np.maximum(size, 1))
        if name == "space":
            spaces = count
    levels[:, -4] = np.searchsorted(_LENGTHS, size)
    levels[:, -3] = np.searchsorted(_WORDS, size / (spaces + 1))
    begins, ends, _ = words(data, offsets, _WORD)
    full = np.flatnonzero(size)
    line = full[np.searchsorted(start[full], begins, "right") - 1] if len(full) else begins
    word = hash_words(data, begins, ends)
    again = line[1:][(word[1:] == word[:-1]) & (line[1:] == line[:-1])]
    said, repeated = np.bincount(line, minlength=len(start)), np.bincount(again, minlength=len(start))
    levels[:, -1] = np.searchsorted(_SHARES, repeated / np.maximum(said, 1))
    hashes = hash_words(data, start, end)
    levels[1:, -2] = (hashes[1:] == hashes[:-1]) & (row[1:] == row[:-1]) & (size[1:] > 0)
    own = levels + np.arange(_MEASURES) * _LEVELS
    width = _MEASURES * _LEVELS
    before, after = np.full_like(own, N_FEATURES - 1), np.full_like(own, N_FEATURES - 1)
    same = row[1:] == row[:-1]
    before[1:][same] = own[:-1][same] + width
    after[:-1][same] = own[1:][same] + 2 * width
    return np.concatenate((own, before, after), axis=1), lines, size


@dataclass
class QualityModel:
    """The line model, and the scale from a document's good share to its score."""

    lines: crf.Model
    slope: float
    shift: float

    def score(self, features: np.ndarray, lines: np.ndarray, size: np.ndarray) -> np.ndarray:
        """Probability that each text is good."""
        good = good_share(self.lines, features, lines, size)
        return 1 / (1 + np.exp(-(self.slope * good + self.shift)))


def good_share(model: crf.Model, features: np.ndarray, lines: np.ndarray, size: np.ndarray) -> np.ndarray:
    """Length-weighted mean probability of a text's lines to be good."""
    p, _, _ = crf.marginals(model.scores(features), lines, model.steps)
    weight = size + 1.0
    first = np.cumsum(lines) - lines
    return np.add.reduceat(p[:, 1] * weight, first) / np.add.reduceat(weight, first)


def fit_quality(examples: DataFrame, max_documents: int = 3000, max_lines: int = 100_000) -> QualityModel:
    """Learn from ``text`` and ``label`` (1 good, 0 bad).

    ``max_documents`` texts are used, and of these only as many as have
    ``max_lines`` lines together.  A text's label stands for each of its
    lines.  Rows without a label are left out.  Without examples, every text
    scores one half.
    """
    chosen = examples.where("label is not null").select(
        F.col("text").cast("string").alias("text"), F.col("label").cast("double").alias("label")
    )

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, offsets in slices(batch, "text"):
                features, lines, size = line_features(data, offsets)
                cuts = np.concatenate(([0], np.cumsum(lines)))
                yield pa.RecordBatch.from_pydict(
                    {
                        "label": rows.column("label"),
                        "features": [features[a : min(b, a + max_lines)].astype(np.int16).tobytes() for a, b in zip(cuts, cuts[1:])],
                        "size": [size[a : min(b, a + max_lines)].astype(np.int64).tobytes() for a, b in zip(cuts, cuts[1:])],
                        "lines": np.minimum(lines, max_lines),
                    }
                )

    measured = chosen.limit(max_documents).mapInArrow(measure, "label double, features binary, size binary, lines long")
    measured = stored(measured.withColumn("number", F.monotonically_increasing_id()), "quality/examples")
    # Texts are chosen by their line counts before any lines reach the driver.
    counts = sorted((r.number, r.lines) for r in measured.select("number", "lines").collect())
    total = np.cumsum([n for _, n in counts])
    used = [number for i, (number, _) in enumerate(counts) if i == 0 or total[i] <= max_lines]
    found = []
    for row in measured.where(F.col("number").isin(used)).orderBy("number").toLocalIterator():
        size = np.frombuffer(row["size"], np.int64)
        found.append((row["label"], np.frombuffer(row["features"], np.int16).reshape(len(size), -1), size))
    if not found:
        return QualityModel(crf.Model(np.zeros((N_FEATURES, 2)), np.zeros((2, 2))), 0.0, 0.0)
    good = np.array([label for label, _, _ in found]) >= 0.5
    features = np.concatenate([f for _, f, _ in found]).astype(np.int64)
    size = np.concatenate([s for _, _, s in found])
    lines = np.array([len(s) for _, _, s in found])
    model = crf.fit(features, np.repeat(good, lines).astype(np.int64), lines, N_FEATURES, 2)
    share = good_share(model, features, lines, size)
    return QualityModel(model, *_logistic(share, good))


def _logistic(x: np.ndarray, y: np.ndarray, ridge: float = 1e-2) -> tuple[float, float]:
    """Slope and shift of a logistic curve through the points, by Newton's method."""
    design, beta = np.stack((x, np.ones_like(x)), axis=1), np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-design @ beta))
        slope = design.T @ (y - p) - ridge * beta
        beta = beta + np.linalg.solve((design * (p * (1 - p))[:, None]).T @ design + ridge * np.eye(2), slope)
    return float(beta[0]), float(beta[1])


def score_quality(docs: DataFrame, model: QualityModel, text_column: str = "text", score_column: str = "score") -> DataFrame:
    """``docs`` with a quality score from 0 to 1 in ``score_column``, which replaces a column of that name.

    Null texts are empty ones; an empty text is scored as one empty line.  All
    lines of every text count.  An empty table gives no rows.
    """
    return add_score(docs, lambda data, offsets: model.score(*line_features(data, offsets)), text_column, score_column)
