"""Personal data in texts: exact patterns, and a conditional random field over word shapes.

The patterns find well-formed e-mail addresses, IP addresses, card numbers and
phone numbers.  The random field labels every word of every line and so adds
what they miss: numbers in other layouts, keys, and passwords, of letters alone
too.  It judges a word by its shape and its neighbours, and learns from a small
table of labelled sentences.
"""

from __future__ import annotations

import random
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from comanda.llm import crf
from comanda.llm.text import code_point_offsets, hash_words, mix, slices, words

#: Kinds of personal data, in the order in which spans are listed.
KINDS = ("email", "ip", "card", "phone", "secret")

_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)++")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NOT_DIGIT = re.compile(r"[^0-9]+")


def passes_luhn(digits: str) -> bool:
    """Whether the check digit of a card number fits."""
    values = [int(d) for d in reversed(digits)]
    return (sum(values[::2]) + sum(sum(divmod(2 * v, 10)) for v in values[1::2])) % 10 == 0


def _part_fits(part: str) -> bool:
    part = part.lstrip("0")
    return len(part) <= 3 and int(part or 0) <= 255


def pattern_spans(text: str) -> list[tuple[int, int, int]]:
    """(kind number, start, end) of all well-formed data in ``text``, by kind and start."""
    found, free = [], 0
    for m in _DOMAIN.finditer(text):
        # The address starts with the longest run of its characters before the at sign.
        start = m.start()
        while start > free and text[start - 1] in _LOCAL:
            start -= 1
        if start < m.start():
            free = m.end()
            found.append((0, start, free))
    found += [(1, *m.span()) for m in _IP.finditer(text) if all(map(_part_fits, m.group().split(".")))]
    for m in _CARD.finditer(text):
        digits = _NOT_DIGIT.sub("", m.group())
        if 16 <= len(digits) <= 19 and passes_luhn(digits):
            found.append((2, *m.span()))
    found += [(3, *m.span()) for m in _PHONE.finditer(text) if 8 <= len(_NOT_DIGIT.sub("", m.group())) <= 15]
    return found


# Capitals, other letters and digits as one character each.
_FORM = bytes(65 if 65 <= c < 91 else 97 if 97 <= c < 123 or c > 127 else 57 if 48 <= c < 58 else c for c in range(256))

#: Features are hashed into this many numbers per template.
_BUCKETS = 8192
_TEMPLATES = 9
N_FEATURES = _BUCKETS * _TEMPLATES

#: A line is labelled as one chain, or in chains of this many words if it is longer.
CHAIN_WORDS = 256

#: Words labelled at a time, which bounds memory for texts of any length.
_BLOCK_WORDS = 1 << 16

_CLASS = np.ones(256, np.uint8)
_CLASS[[9, 10, 11, 12, 13, 32]] = 0
_SIGNS = np.zeros(256, np.int64)
_SIGNS[list(b"0123456789@")] = 1


def chain_starts(data: bytes, starts: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """First words of the chains: where a text or line begins, and every ``CHAIN_WORDS`` words after."""
    lines = np.cumsum(np.frombuffer(data, np.uint8) == 10)[starts]
    new = np.ones(len(starts), bool)
    new[1:] = np.diff(lines) > 0
    new[rows[:-1][rows[:-1] < len(starts)]] = True
    first = np.flatnonzero(new)
    at = np.arange(len(starts))
    return np.flatnonzero((at - np.repeat(first, np.diff(np.append(first, len(starts))))) % CHAIN_WORDS == 0)


def word_features(data: bytes, starts: np.ndarray, ends: np.ndarray, rows: np.ndarray, a: int, b: int) -> np.ndarray:
    """Features of the words from ``a`` to ``b``: their own, and those of their neighbours in the same text.

    A word's shape has each run of capitals, other letters or digits as one
    character.  A word that holds ``=`` or a colon also has the name before it.
    """
    lo, hi = max(a - 1, 0), min(b + 1, len(starts))
    data, starts, ends = data[starts[lo] : ends[hi - 1]], starts[lo:hi] - starts[lo], ends[lo:hi] - starts[lo]
    form = np.frombuffer(data.translate(_FORM), np.uint8)
    kept = np.ones(len(form), bool)
    kept[1:] = (form[1:] != form[:-1]) | ~np.isin(form[1:], (57, 65, 97))
    before = np.concatenate(([0], np.cumsum(kept)))
    first, last = before[starts], before[ends]
    shapes = form[kept].tobytes()
    shape, opening = hash_words(shapes, first, last), hash_words(shapes, first, np.minimum(first + 3, last))
    length, digits = ends - starts, np.concatenate(([0], np.cumsum(form == 57)))
    digits = digits[ends] - digits[starts]
    text = data.lower()
    signs = np.append(np.flatnonzero((form == 58) | (form == 61)), len(form))
    sign = signs[np.searchsorted(signs, starts)]
    sets, name = sign < ends, np.zeros(len(starts), np.uint64)
    name[sets] = hash_words(text, starts[sets], sign[sets])
    # Shape and letters of the words around each one; zero where a text begins or ends.
    whole = np.column_stack((shape, hash_words(text, starts, ends)))
    inner = np.isin(np.arange(lo + 1, hi), rows, invert=True)[:, None]
    last, coming = np.zeros_like(whole), np.zeros_like(whole)
    last[1:], coming[:-1] = whole[:-1] * inner, whole[1:] * inner
    counted = (np.minimum(length, 40) // 3, digits, 100 * (np.minimum(length, 60) // 4) + 10 * digits // length)
    values = np.column_stack(
        (
            shape, mix(opening ^ counted[0].astype(np.uint64)), counted[1].astype(np.uint64), counted[2].astype(np.uint64), name,
            last, coming[:, 0], mix(last[:, 0] ^ mix(shape)),
        )
    )
    return (values[a - lo : b - lo] % np.uint64(_BUCKETS)).astype(np.int64) + _BUCKETS * np.arange(_TEMPLATES)


def label_words(data: bytes, starts: np.ndarray, ends: np.ndarray, rows: np.ndarray, chains: np.ndarray, model: crf.Model) -> np.ndarray:
    """The best label of each word (0: none, else kind number + 1)."""
    labels = np.zeros(len(starts), np.int8)
    bounds = np.append(chains, len(starts))
    i = 0
    while i < len(chains):
        j = max(int(np.searchsorted(bounds, bounds[i] + _BLOCK_WORDS, "right")) - 1, i + 1)
        a, b = int(bounds[i]), int(bounds[j])
        scores, lengths = model.scores(word_features(data, starts, ends, rows, a, b)), np.diff(bounds[i : j + 1])
        # A chain has no labels if none can gain by the steps to it and away from it.
        steps = model.steps - model.steps[0, 0]
        best = (scores[:, 1:] + steps[:, 1:].max(axis=0)).max(axis=1) + max(steps[1:, 0].max(), 0)
        gains = best >= scores[:, 0]
        open_ = np.logical_or.reduceat(gains, bounds[i:j] - a)
        chosen = np.repeat(open_, lengths)
        labels[a:b][chosen] = crf.viterbi(scores[chosen], lengths[open_], model.steps)
        i = j
    return labels


def labelled_sentences(n: int = 2000) -> pd.DataFrame:
    """A small table of made-up sentences: ``text`` and ``spans``, a list of (kind, start, end).

    Values are drawn by a fixed rule, so the table is the same every time.
    """
    draw = random.Random(5)
    digits = lambda k: "".join(draw.choice("0123456789") for _ in range(k))
    word = lambda: "".join(draw.choice(("an", "or", "li", "te", "so", "mu", "ra", "de", "qui", "bo")) for _ in range(draw.randint(1, 4)))
    code = lambda k: "".join(draw.choice("0123456789abcdef") for _ in range(k))
    capitals = lambda k: "".join(draw.choice("ABCDEFGHIJKLMNOPQRSTUVWXYZ234567") for _ in range(k))
    names = ("password", "Password", "passwd", "pwd", "secret", "token", "api_key", "passphrase")
    makers = {
        "email": (lambda: f"{word()}.{digits(2)}@{word()}.example.com", lambda: f"{word()}_{word()}@{word()}{digits(1)}.example.org"),
        "ip": (lambda: ".".join(str(draw.randint(1, 255)) for _ in range(4)),),
        "card": (lambda: "4" + digits(15), lambda: " ".join(digits(4) for _ in range(4)), lambda: "-".join(digits(4) for _ in range(4))),
        "phone": (
            lambda: f"+{draw.randint(1, 99)} ({digits(3)}) {digits(3)}-{digits(4)}",
            lambda: f"({digits(3)}) {digits(3)}-{digits(4)}",
            lambda: f"{digits(3)}-{digits(3)}-{digits(4)}",
        ),
        "secret": (
            lambda: f"password={code(draw.randint(12, 24))}",
            lambda: f'token = "{code(40)}"',
            lambda: f"api_key: {code(32)}",
            lambda: f"AKIA{capitals(16)}",
            *4 * (lambda: f"{draw.choice(names)}{draw.choice(('=', ':'))}{word()}{word()}{word()}",),
            *4 * (lambda: f"{draw.choice(names)}{draw.choice((' = ', ': '))}{word()}{word()}{word()}",),
        ),
    }
    # Numbers that name nobody.
    plain = (
        lambda: f"{draw.randint(1, 9)}.{draw.randint(0, 9)}", lambda: str(draw.randint(0, 3000)), lambda: f"{digits(1)},{digits(3)}",
        lambda: f"{draw.randint(1900, 2030)}-{draw.randint(10, 12)}-{draw.randint(10, 28)}", lambda: f"{draw.randint(10, 23)}:{draw.randint(10, 59)}",
        lambda: f"{word()}{digits(1)}", lambda: f"{digits(2)}%", lambda: f"{digits(1)}.{digits(1)}.{digits(1)}", lambda: f"${digits(3)}",
        lambda: f"({digits(1)})", lambda: f"{digits(2)}-{digits(2)}", lambda: f"{word().upper()}-{digits(2)}", lambda: f"#{digits(4)}",
        lambda: f"{word()}={word()}", lambda: f"{word()}: {word()}{word()}", lambda: f"{word()} = {word()}{word()}",
        lambda: f"{draw.choice(names)} {word()}", lambda: f"{word()}{word()}{word()}", lambda: f"{word()}_{word()}", lambda: "=", lambda: "|",
    )
    rows = []
    for _ in range(n):
        text, spans = draw.choice(("", word().capitalize() + " ")), []
        # Some texts have signs strewn after their words.
        strewn = draw.random() < 0.2
        sign = lambda: 3 * draw.choice("%*&$#!|") if strewn else draw.choice(("", "", "", "", ",", "."))
        for _ in range(draw.randint(2, 5)):
            text += "".join(f"{word()}{sign()} " for _ in range(draw.choice((0, 1, 2, 4, 6))))
            if draw.random() < 0.5:
                kind = draw.choice(KINDS)
                value = draw.choice(makers[kind])()
                spans.append((kind, len(text), len(text) + len(value)))
                text += value + sign() + " "
            else:
                text += draw.choice(plain)() + sign() + " "
        rows.append((text, spans))
    return pd.DataFrame(rows, columns=["text", "spans"])


def fit_shapes(labelled: pd.DataFrame | None = None) -> crf.Model:
    """Learn word labels (0: none, else kind number + 1) from a labelled table, by default the built-in one."""
    labelled = labelled_sentences() if labelled is None else labelled
    batch = pa.RecordBatch.from_pydict({"text": pa.array(labelled["text"], pa.string())})
    features, labels, chains, done = [], [], [], 0
    for _, data, offsets in slices(batch, "text"):
        starts, ends, rows = words(data, offsets, _CLASS)
        points = code_point_offsets(data)
        row = np.searchsorted(rows, np.arange(len(starts)), "right") - 1
        for r, a, b in zip(row.tolist(), starts.tolist(), ends.tolist()):
            a, b = points[a] - points[offsets[r]], points[b] - points[offsets[r]]
            labels.append(next((KINDS.index(k) + 1 for k, s, e in labelled["spans"].iloc[done + r] if s < b and a < e), 0))
        features.append(word_features(data, starts, ends, rows, 0, len(starts)))
        chains.append(np.diff(np.append(chain_starts(data, starts, rows), len(starts))))
        done += len(offsets) - 1
    return crf.fit(np.concatenate(features), np.array(labels), np.concatenate(chains), N_FEATURES, len(KINDS) + 1, rounds=80, rate=0.3)


def plausible(kind: int, value: str) -> bool:
    """Whether a span that the random field labelled can be of its kind."""
    digits = _NOT_DIGIT.sub("", value)
    if KINDS[kind] == "email":
        return 0 < value.find("@") < len(value) - 1
    if KINDS[kind] == "ip":
        return len(parts := re.findall("[0-9]+", value)) == 4 and all(map(_part_fits, parts))
    if KINDS[kind] == "card":
        return 12 <= len(digits) <= 19 and passes_luhn(digits)
    if KINDS[kind] == "phone":
        return 7 <= len(digits) <= 15
    # A key, or a name and what it is set to.
    return len(value) >= 8 and bool(digits or _ASSIGNED.search(value))


_ASSIGNED = re.compile(r"[=:]\s*\S{6}")
_EDGES = " .,;:!?()[]{}<>\"'"


def find_spans(data: bytes, offsets: np.ndarray, model: crf.Model) -> dict[int, list[tuple[int, int, int, bool]]]:
    """Spans (kind number, start, end, by pattern) in code points, for the rows that have any."""
    start, end, rows = words(data, offsets, _CLASS)
    if not len(start):
        return {}
    chains = chain_starts(data, start, rows)
    labels = label_words(data, start, end, rows, chains, model)
    # Runs of words with the same label, as first and last word.
    new = np.ones(len(labels) + 1, bool)
    new[1:-1] = np.diff(labels) != 0
    new[chains] = True
    edges = np.flatnonzero(new)
    chosen = labels[edges[:-1]] > 0
    first, last = edges[:-1][chosen], edges[1:][chosen]
    cuts = np.searchsorted(first, rows)
    # Whatever a pattern matches holds a digit or an at sign.
    signs = np.concatenate(([0], np.cumsum(_SIGNS[np.frombuffer(data, np.uint8)])))[offsets]
    points, found = code_point_offsets(data), {}
    for r in np.flatnonzero((np.diff(signs) > 0) | (np.diff(cuts) > 0)).tolist():
        text, base = data[offsets[r] : offsets[r + 1]].decode(), int(points[offsets[r]])
        spans = [(*s, True) for s in pattern_spans(text)]
        taken = sorted((s[1], s[2]) for s in spans)
        begins = np.array([t[0] for t in taken], np.int64)
        reach = np.maximum.accumulate([t[1] for t in taken]) if taken else begins
        for i, j in zip(first[cuts[r] : cuts[r + 1]].tolist(), last[cuts[r] : cuts[r + 1]].tolist()):
            kind = int(labels[i]) - 1
            # A run of words is one item, or else each word may be one.
            for parts in ([(i, j)], [(k, k + 1) for k in range(i, j)] if j - i > 1 else []):
                more = []
                for a, b in parts:
                    s, e = int(points[start[a]]) - base, int(points[end[b - 1]]) - base
                    while s < e and text[s] in _EDGES and text[s] != "(":
                        s += 1
                    while s < e and text[e - 1] in _EDGES:
                        e -= 1
                    earlier = int(np.searchsorted(begins, e))
                    if (not earlier or reach[earlier - 1] <= s) and plausible(kind, text[s:e]):
                        more.append((kind, s, e, False))
                if more:
                    spans += more
                    break
        if spans:
            found[r] = sorted(spans)
    return found


def find_personal_data(docs: DataFrame, model: crf.Model | None = None, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """All spans of personal data of each text: ``id`` and ``spans``.

    A span has its ``kind``, ``start`` and ``end`` (code points, end exclusive)
    and ``by_pattern``; spans are listed by kind and start.  What the random
    field finds counts only where no pattern matched.  Null and empty texts have
    no spans; repeated rows each get their own.  An empty table gives no rows.
    """
    model = model or fit_shapes()
    schema = "id long, spans array<struct<kind: string, start: int, end: int, by_pattern: boolean>>"
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("by_pattern", pa.bool_())]))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, offsets in slices(batch, "text"):
                found = find_spans(data, offsets, model)
                spans = [
                    [{"kind": KINDS[k], "start": s, "end": e, "by_pattern": p} for k, s, e, p in found.get(r, ())]
                    for r in range(len(offsets) - 1)
                ]
                yield pa.RecordBatch.from_arrays([rows.column("id"), pa.array(spans, kind)], ["id", "spans"])

    texts = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).cast("string").alias("text"))
    return texts.mapInArrow(scan, schema)


def masked(text: str, spans: list[tuple[int, int, int, bool]]) -> str:
    """``text`` with each span, or group of overlapping ones, replaced by its kind in brackets."""
    out, done = [], 0
    for kind, start, end, _ in sorted(spans, key=lambda s: (s[1], -s[2])):
        if start >= done:
            out += [text[done:start], f"[{KINDS[kind].upper()}]"]
        done = max(done, end)
    return "".join(out) + text[done:]


def mask_personal_data(docs: DataFrame, model: crf.Model | None = None, text_column: str = "text") -> DataFrame:
    """``docs`` with personal data in ``text_column`` masked; all other columns and null texts stay as they are."""
    model = model or fit_shapes()
    at = docs.columns.index(text_column)
    # Plain names inside, so that any column names of the table will do.
    names = [f"c{i}" for i in range(len(docs.columns))]

    def mask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, offsets in slices(batch, names[at]):
                columns = list(rows.columns)
                if found := find_spans(data, offsets, model):
                    texts = columns[at].to_pylist()
                    for r, spans in found.items():
                        texts[r] = masked(texts[r], spans)
                    columns[at] = pa.array(texts, columns[at].type)
                yield pa.RecordBatch.from_arrays(columns, names)

    return docs.toDF(*names).mapInArrow(mask, docs.schema)
