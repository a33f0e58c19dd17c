"""Token files and packing against the tokenizer itself, on small and odd rows."""

import zlib
from collections import defaultdict

import numpy as np
import pytest
import tokenizers

from comanda.llm.packing import best_fit_decreasing, pack_documents, sequence_bound
from comanda.llm.token_files import pack, read_token_files, unpack, write_token_files
from comanda.llm.tokens import default_tokenizer

TEXTS = [
    (5, "Hello, World's don't 'tis ***'s it's~ok 12km 3.5"), (3, None), (4, ""), (9, "word " * 5000), (None, "no id"),
    (7, "<|endoftext|> a <|STARTOFTEXT|> b"), (7, "same id"), (8, "É naïve  Straße\t你好\nx"), (1, "x" * 3000), (5, "Hello"),
]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, 0, "other") for i, t in TEXTS], "doc_id long, text string, start int, ids string")


@pytest.fixture(scope="module")
def encoded():
    tokenizer = tokenizers.Tokenizer.from_file(default_tokenizer())
    return [(i, tokenizer.encode(t or "", add_special_tokens=False).ids + [1]) for i, t in TEXTS]


def crc(ids):
    return zlib.crc32(np.array(ids, "<u4").tobytes())


def test_token_files_round_trip(docs, encoded):
    rows = read_token_files(write_token_files(docs, default_tokenizer()), with_ids=True).collect()
    assert sorted((r.doc_id or -1, r.ids) for r in rows) == sorted((i or -1, ids) for i, ids in encoded)
    start = 0
    for r in sorted(rows, key=lambda r: r.start):
        assert (r.start, r.n_tokens, r.ids_crc32) == (start, len(r.ids), crc(r.ids))
        start += len(r.ids)
    in_order = [r.doc_id for r in sorted(rows, key=lambda r: r.start)]
    assert in_order == [None, 1, 3, 4, 5, 5, 7, 7, 8, 9]


@pytest.mark.parametrize("high", [2, 40, 50_000, 2**32 - 1, 2**59])
def test_words_hold_any_ids(high):
    ids = np.random.default_rng(3).integers(0, high, 5000).astype(np.uint64)
    ids[1000:1700] = 0
    for part in (ids, ids[:1], ids[:1024], ids[:0]):
        words, first = pack(part)
        assert unpack(words, first, len(part)).tolist() == part.tolist()


def test_packing_places_every_id_once(docs, encoded):
    rows = pack_documents(docs, default_tokenizer(), capacity=512, with_ids=True).collect()
    pieces = defaultdict(list)
    for r in rows:
        pieces[(r.doc_id, r.start == 0)].append(r)
        assert 0 < r.length == len(r.ids) <= 512 and r.ids_crc32 == crc(r.ids)
    expected = sorted((i or -1, k, ids[k * 512 : k * 512 + 512]) for i, ids in encoded for k in range(-(-len(ids) // 512)))
    assert sorted((r.doc_id or -1, r.piece, r.ids) for r in rows) == expected
    sequences = defaultdict(list)
    for r in rows:
        sequences[r.sequence_id].append((r.offset, r.length))
    for placed in sequences.values():
        end = 0
        for offset, length in sorted(placed):
            assert offset == end
            end += length
        assert end <= 512
    lengths = np.array([r.length for r in rows])
    assert len(sequences) == int(np.ceil(sequence_bound(lengths, 512)))


def test_bound_never_exceeds_a_packing():
    draw = np.random.default_rng(5)
    for _ in range(200):
        lengths = draw.integers(1, draw.integers(2, 101), draw.integers(1, 40))
        bins, offsets = best_fit_decreasing(lengths, 100)
        assert sequence_bound(lengths, 100) <= bins.max() + 1 + 1e-9
        assert np.bincount(bins, weights=lengths).max() <= 100
    # Pieces over half a sequence need one each, whatever room is left.
    assert sequence_bound(np.array([51] * 7), 100) == 7


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert read_token_files(write_token_files(none, default_tokenizer())).count() == 0
    assert pack_documents(none, default_tokenizer()).count() == 0
