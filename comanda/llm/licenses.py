"""Licence notices in texts, found through a positional index of their rare words.

Every template (the wording of a licence notice) is listed word by word with
positions.  A text is looked up only by the templates' rarest words, judged by
how many documents of the corpus have them; each hit proposes where the template
would begin, and the words around it are compared there.  A template keeps so
many rare words that a notice with four fifths of its wording has one of them.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from comanda.llm.text import hash_word, hash_words, lower_table, slices, words

#: Share of a template's words that must stand in their places.
MATCH = 0.8

#: Phrases that name a licence wherever they stand, and their labels.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

#: Beginning of the notice that the GNU licences ask to put into each file.
_GNU = "under the terms of the gnu"
_FSF = "as published by the free software foundation"

#: Label, wording and the phrases, split by commas, that a notice of this licence must have (lower case, no other punctuation).
TEMPLATES = (
    ("apache-2.0", "licensed under the apache license version 2 0", "apache license version 2 0"),
    ("gpl-3.0", "licensed under the gnu general public license version 3", "gnu general public license version 3"),
    ("gpl-2.0", "licensed under the gnu general public license version 2", "gnu general public license version 2"),
    ("lgpl", "licensed under the gnu lesser general public license", "gnu lesser general public license"),
    ("agpl", "licensed under the gnu affero general public license", "gnu affero general public license"),
    *(
        (f"gpl-{v}.0", f"{_GNU} general public license {wording}", f"gnu general public license,{version}")
        for v in (2, 3)
        for wording, version in (
            (f"{_FSF} either version {v} of the license", f"version {v} of the license"),
            (f"{_FSF} version {v} of the license", f"version {v} of the license"),
            (f"version {v} {_FSF}", f"license version {v}"),
        )
    ),
    ("lgpl", f"{_GNU} lesser general public license", "gnu lesser general public license"),
    ("lgpl", f"{_GNU} library general public license", "gnu library general public license"),
    ("agpl", f"{_GNU} affero general public license", "gnu affero general public license"),
    ("mpl-2.0", "subject to the terms of the mozilla public license v 2 0", "mozilla public license"),
    ("mit", "released under the mit license", "mit license"),
    (
        "mit",
        "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files",
        "permission is hereby granted free of charge",
    ),
    (
        "bsd",
        "redistribution and use in source and binary forms with or without modification are permitted",
        "redistribution and use in source and binary forms",
    ),
    (
        "isc",
        "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted",
        "with or without fee is hereby granted",
    ),
    ("unlicense", "this is free and unencumbered software released into the public domain", "unencumbered software"),
    ("cc-by-nc-4.0", "licensed under cc by nc 4 0", "cc by nc 4 0"),
    ("cc-by-sa-4.0", "licensed under cc by sa 4 0", "cc by sa 4 0"),
    ("cc-by-4.0", "licensed under cc by 4 0", "cc by 4 0"),
)

# Words are runs of digits, letters and everything outside ASCII.
_LOWER = lower_table()
_CLASS = np.zeros(256, np.uint8)
_CLASS[48:58] = 1
_CLASS[97:123] = 1
_CLASS[128:] = 1


def _hashed(text: str) -> np.ndarray:
    return np.array([hash_word(w) for w in text.split()], np.uint64)


def document_frequencies(docs: DataFrame, text_column: str = "text") -> tuple[int, dict[int, int]]:
    """Documents in all, and how many have each template word (by hash)."""
    vocabulary = np.unique(np.concatenate([_hashed(t) for _, t, _ in TEMPLATES]))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, have = 0, np.zeros(len(vocabulary), np.int64)
        for batch in batches:
            for _, data, offsets in slices(batch, "text"):
                data = data.translate(_LOWER)
                starts, ends, rows = words(data, offsets, _CLASS)
                hashes = hash_words(data, starts, ends)
                at = np.minimum(np.searchsorted(vocabulary, hashes), len(vocabulary) - 1)
                hit = np.flatnonzero(vocabulary[at] == hashes)
                row = np.searchsorted(rows, hit, "right") - 1
                have += np.bincount(np.unique(row * len(vocabulary) + at[hit]) % len(vocabulary), minlength=len(vocabulary))
                total += len(offsets) - 1
        yield pa.RecordBatch.from_pydict({"word": np.arange(-1, len(vocabulary)), "documents": np.append(total, have)})

    texts = docs.select(F.col(text_column).cast("string").alias("text"))
    # One row for each template word: its number does not depend on the corpus.
    found = dict(texts.mapInArrow(count, "word long, documents long").groupBy("word").agg(F.sum("documents")).collect())
    return found.pop(-1, 0), {int(vocabulary[w]): n for w, n in found.items()}


@dataclass
class LicenseIndex:
    """Postings of the templates' rare words: ``keys`` sorted, with template and position of each."""

    keys: np.ndarray
    template: np.ndarray
    position: np.ndarray
    wording: list[np.ndarray]
    weights: list[np.ndarray]
    required: list[list[np.ndarray]]


def build_index(documents: int, frequency: dict[int, int]) -> LicenseIndex:
    """Index the templates by their words of highest inverse document frequency."""
    wording = [_hashed(t) for _, t, _ in TEMPLATES]
    weights = [np.array([math.log((1 + documents) / (1 + frequency.get(int(h), 0))) + 1 for h in w]) for w in wording]
    keys, template, position = [], [], []
    for i, (hashes, weight) in enumerate(zip(wording, weights)):
        # Of these words one at least is in place when MATCH of all are.
        needed = len(hashes) - math.ceil(MATCH * len(hashes)) + 1
        for p in np.argsort(-weight, kind="stable")[:needed].tolist():
            keys.append(int(hashes[p])), template.append(i), position.append(p)
    order = np.argsort(np.array(keys, np.uint64), kind="stable")
    return LicenseIndex(
        np.array(keys, np.uint64)[order], np.array(template)[order], np.array(position)[order],
        wording, weights, [[_hashed(p) for p in r.split(",")] for _, _, r in TEMPLATES],
    )


def _phrase_at(hashes: np.ndarray, row_end: np.ndarray, at: np.ndarray, phrase: np.ndarray) -> np.ndarray:
    """Which of the word numbers ``at`` begin ``phrase`` within their row."""
    fits = at + len(phrase) <= row_end
    for j, h in enumerate(phrase):
        fits[fits] = hashes[at[fits] + j] == h
    return fits


def scan_slice(data: bytes, offsets: np.ndarray, index: LicenseIndex) -> dict[str, list]:
    """Columns of :func:`find_licenses` for the texts of a slice."""
    data = data.translate(_LOWER)
    starts, ends, rows = words(data, offsets, _CLASS)
    hashes, n = hash_words(data, starts, ends), len(offsets) - 1
    named = [set() for _ in range(n)]
    places: list[list[int]] = [[] for _ in range(n)]
    for phrase, label in PHRASES.items():
        phrase = _hashed(phrase)
        at = np.flatnonzero(hashes == phrase[0])
        row = np.searchsorted(rows, at, "right") - 1
        fits = _phrase_at(hashes, rows[row + 1], at, phrase)
        for r, p in zip(row[fits].tolist(), at[fits].tolist()):
            named[r].add(label)
            places[r].append(p - int(rows[r]))
    # Each rare word proposes a beginning for every template that lists it.
    low, high = np.searchsorted(index.keys, hashes, "left"), np.searchsorted(index.keys, hashes, "right")
    hit = np.flatnonzero(high > low)
    count = (high - low)[hit]
    posting = np.arange(count.sum()) + np.repeat(low[hit] - (np.cumsum(count) - count), count)
    word = np.repeat(hit, count)
    row = np.searchsorted(rows, word, "right") - 1
    begin = word - index.position[posting]
    labels, best = [set(x) for x in named], np.zeros(n)
    matches: list[list[dict]] = [[] for _ in range(n)]
    for t in np.unique(index.template[posting]).tolist():
        own = index.template[posting] == t
        place = np.unique(np.stack((row[own], begin[own])), axis=1)
        wording, weight = index.wording[t], index.weights[t]
        same = np.zeros((len(wording), place.shape[1]), bool)
        for j, h in enumerate(wording):
            at = place[1] + j
            inside = (at >= rows[place[0]]) & (at < rows[place[0] + 1])
            same[j, inside] = hashes[at[inside]] == h
        score = weight @ same / weight.sum()
        for i in np.flatnonzero(same.mean(axis=0) >= MATCH).tolist():
            r, b = int(place[0, i]), int(place[1, i])
            around = np.arange(max(b, rows[r]), min(b + len(wording), rows[r + 1]))
            if all(_phrase_at(hashes, np.full(len(around), rows[r + 1]), around, phrase).any() for phrase in index.required[t]):
                labels[r].add(TEMPLATES[t][0])
                best[r] = max(best[r], score[i])
                matches[r].append({"label": TEMPLATES[t][0], "word": b - int(rows[r]), "score": float(score[i])})
    best = np.where([bool(x) for x in named], np.maximum(best, 0.5), best)
    return {
        "n_words": np.diff(rows).tolist(), "phrase_places": [sorted(p) for p in places],
        "phrase_labels": [sorted(x) for x in named], "labels": [sorted(x) for x in labels], "matches": matches, "score": np.minimum(best, 1.0).tolist(),
    }


_COLUMNS = (
    "n_words long, phrase_places array<long>, phrase_labels array<string>, labels array<string>, "
    "matches array<struct<label: string, word: long, score: double>>, score double"
)


def find_licenses(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Licence phrases and notices of each text.

    ``id``, ``n_words``, ``phrase_places`` (first words of all phrases),
    ``phrase_labels``, ``labels`` (of phrases and notices), ``matches`` (each
    notice with its first word and score) and ``score``: the weight of the words
    in place for the best notice, at least one half where a phrase stands.  Null
    texts are empty ones; those have no words and score 0.
    """
    index = build_index(*document_frequencies(docs, text_column))
    match = pa.list_(pa.struct([("label", pa.string()), ("word", pa.int64()), ("score", pa.float64())]))
    types = {"phrase_places": pa.list_(pa.int64()), "phrase_labels": pa.list_(pa.string()), "labels": pa.list_(pa.string()), "matches": match}

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, offsets in slices(batch, "text"):
                found = scan_slice(data, offsets, index)
                columns = {k: pa.array(v, types.get(k)) for k, v in found.items()}
                yield pa.RecordBatch.from_pydict({"id": rows.column("id"), **columns})

    texts = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).cast("string").alias("text"))
    return texts.mapInArrow(scan, f"id long, {_COLUMNS}")
