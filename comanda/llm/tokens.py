"""Token ids of text columns, by a tokenizer of the ``tokenizers`` library.

Encoding a text costs microseconds per word, but a corpus repeats its words.
These tokenizers never join characters across white space, nor a letter with
a following ASCII digit or punctuation mark, so a text's ids are the ids of
its pieces in order.  Each distinct piece goes through the library once per
worker process; texts are then put together by numpy lookups.  Texts that hold
one of the tokenizer's own special strings are encoded whole.
"""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
import tokenizers

from comanda.llm.text import LOWER, hash_words, words

#: Id put after the last id of every document.
END_ID = 1

#: Distinct pieces remembered per process; beyond it the memory starts afresh.
CACHE_PIECES = 1_500_000

# Separates pieces sent to the library in one string; pieces that hold it go alone.
_MARK = "~"

_CLASS = np.full(256, 2, np.uint8)
_CLASS[32] = 0
_CLASS[97:123] = 1
_CLASS[128:] = 1


def default_tokenizer() -> str:
    """Path of the word-level BPE vocabulary in the folder ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


class Encoder:
    """Encodes batches of texts, remembering the ids of pieces already seen."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = tokenizers.Tokenizer.from_file(path)
        self.special = [t.content.encode() for t in self.tokenizer.get_added_tokens_decoder().values()]
        (self.mark,) = self._encode([_MARK])[0]
        self._forget()

    @classmethod
    def shared(cls, path: str) -> "Encoder":
        """This process's encoder for ``path``.

        It hangs on the library's module, which outlives a task, while code
        shipped with a task does not.
        """
        kept = tokenizers.__dict__.setdefault("_comanda_encoders", {})
        if path not in kept:
            kept[path] = cls(path)
        return kept[path]

    def _forget(self) -> None:
        self.keys = np.zeros(0, np.uint64)
        self.first = np.zeros(0, np.int64)
        self.count = np.zeros(0, np.int64)
        self.ids = np.zeros(0, np.uint32)

    def _encode(self, texts: list[str]) -> list[list[int]]:
        return [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _pieces(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all ``texts`` in order, and how many each has."""
        alone = {i: np.array(self._encode([t])[0], np.uint32) for i, t in enumerate(texts) if _MARK in t}
        joined = [("" if i in alone else t) for i, t in enumerate(texts)]
        groups = [f" {_MARK} ".join(joined[i : i + 1000]) + f" {_MARK}" for i in range(0, len(joined), 1000)]
        ids = np.concatenate([np.array(x, np.uint32) for x in self._encode(groups)])
        marks = np.flatnonzero(ids == self.mark)
        count = np.diff(marks, prepend=-1) - 1
        ids = ids[ids != self.mark]
        if alone:
            parts = np.split(ids, np.cumsum(count)[:-1])
            for i, own in alone.items():
                parts[i], count[i] = own, len(own)
            ids = np.concatenate(parts)
        return ids, count

    def _learn(self, keys: np.ndarray, texts: list[str]) -> None:
        ids, count = self._pieces(texts)
        first = np.cumsum(count) - count + len(self.ids)
        at = np.searchsorted(self.keys, keys)
        self.keys = np.insert(self.keys, at, keys)
        self.first = np.insert(self.first, at, first)
        self.count = np.insert(self.count, at, count)
        self.ids = np.concatenate((self.ids, ids))

    def encode(self, data: bytes, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of the texts in ``data`` (see ``text.slices``), each followed by ``END_ID``, and row offsets."""
        whole = {}
        if any(s in data for s in self.special):
            for i in range(len(offsets) - 1):
                own = data[offsets[i] : offsets[i + 1]]
                if any(s in own for s in self.special):
                    whole[i] = np.array(self._encode([own.decode()])[0], np.uint32)
        data = data.translate(LOWER)
        starts, ends, rows = words(data, offsets, _CLASS)
        if len(self.keys) > CACHE_PIECES:
            self._forget()
        hashes, inverse = np.unique(hash_words(data, starts, ends), return_inverse=True)
        at = np.searchsorted(self.keys, hashes)
        known = np.zeros(len(hashes), bool)
        if len(self.keys):
            known = self.keys[np.minimum(at, len(self.keys) - 1)] == hashes
        if not known.all():
            example = np.empty(len(hashes), np.int64)
            example[inverse] = np.arange(len(inverse))
            new = example[~known]
            self._learn(hashes[~known], [data[a:b].decode() for a, b in zip(starts[new].tolist(), ends[new].tolist())])
            at = np.searchsorted(self.keys, hashes)
        count, first = self.count[at][inverse] if len(at) else at, self.first[at][inverse] if len(at) else at
        before = np.concatenate(([0], np.cumsum(count)))
        ids = self.ids[np.arange(before[-1]) + np.repeat(first - before[:-1], count)]
        bounds = before[rows]
        if whole:
            parts = [whole.get(i, ids[bounds[i] : bounds[i + 1]]) for i in range(len(offsets) - 1)]
            ids, bounds = np.concatenate(parts), np.concatenate(([0], np.cumsum([len(p) for p in parts])))
        ids = np.insert(ids, bounds[1:], END_ID)
        return ids, bounds + np.arange(len(bounds))


def id_lists(ids: np.ndarray, bounds: np.ndarray) -> pa.ListArray:
    """Ids as an Arrow list column with one entry per document."""
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(ids.astype(np.int32)))
