"""Filter interactions, vector codes and toxicity against plain versions, on rows that the tests make up."""

import hashlib
import random
import re
from collections import defaultdict
from itertools import permutations

import numpy as np
import pytest

from comanda.llm import filters, queries
from comanda.llm.filters import FILTERS, Ranges, Trie, filter_outcomes, replay_orders
from comanda.llm.toxicity import fit_toxicity, score_toxicity
from comanda.llm.vector_codes import encode_vectors

DOCS = "doc_id long, text string, source string, id string, mask string, place int"


def table(spark, rows):
    """Documents with further columns whose names the operator uses itself."""
    return spark.createDataFrame([(*r, "own", "own", 1) for r in rows], DOCS)


def plain_mask(own_id, text, rows):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    fails = [
        len(words) < 200, 100 * len(set(words)) < 50 * len(words), 100 * len(re.findall("[A-Z]", text)) > 2 * len(text), bool(re.search(r"[#$%&*|]", text)),
        any((t or "") == text and i is not None and (own_id is None or i < own_id) for i, t, _ in rows),
    ]
    return sum(f << i for i, f in enumerate(fails))


def made_up_rows():
    draw = random.Random(5)
    long = lambda n, letters="abcdefgh": " ".join("".join(draw.choice(letters) for _ in range(4)) for _ in range(n))
    shared = long(300)
    rows = [(i, f"{shared} {i}", "near") for i in range(40)] + [(100 + i, shared, "copies") for i in range(60)]
    rows += [(200 + i, t, s) for i, (t, s) in enumerate([(None, None), ("", "x"), ("É" * 99 + "AB", "x"), ("a\x0b#", None), (long(210, "ab"), "x"), (long(210) + " *", "x"), ("A" * 50_000, "")])]
    rows += [(None, shared, "copies"), (None, "alone", "x"), (None, "alone", "x"), (7, "alone too", "x"), (7, "alone too", "x"), (5, "é", "x"), (6, "\U0001f600|", "x")]
    draw.shuffle(rows)
    return rows


@pytest.mark.parametrize("sampled, held", [(filters.SAMPLED_BYTES, filters.HELD_BYTES), (2000, 4000)])
def test_filter_outcomes_match_plain_filters(spark, monkeypatch, sampled, held):
    monkeypatch.setattr(filters, "SAMPLED_BYTES", sampled)
    monkeypatch.setattr(filters, "HELD_BYTES", held)
    rows = made_up_rows()
    found = filter_outcomes(table(spark, rows).repartition(5)).collect()
    key = lambda i: 2**63 - 1 if i is None else i
    assert sorted((r.id, r.part, r["mask"]) for r in found) == sorted((key(i), s or "", plain_mask(i, t, rows)) for i, t, s in rows)


def test_every_order_of_filters_matches_a_plain_replay(spark):
    draw = random.Random(1)
    rows = [(draw.choice("pq"), draw.randrange(32), draw.choice([True, False, None]), draw.choice([True, None])) for _ in range(300)]
    found = {(r.part, r.filter_order, r.step): r for r in replay_orders(spark.createDataFrame(rows, "part string, mask int, good boolean, toxic boolean")).collect()}
    assert len(found) == 2 * 120 * 5
    shapley, expected = defaultdict(int), {}
    for part in "pq":
        for order in map("".join, permutations(FILTERS)):
            left, gone = [r for r in rows if r[0] == part], []
            for step, name in enumerate(order, 1):
                bit = 1 << FILTERS.index(name)
                removed = [r for r in left if r[1] & bit]
                left = [r for r in left if not r[1] & bit]
                shapley[part, name] += len(removed)
                lost = [sum(r[k] is True for r in removed) for k in (2, 3)]
                alone = sum(r[1] == bit for r in rows if r[0] == part)
                expected[part, order, step] = [len(left), len(removed), sum(r[1] & bit > 0 for r in gone), alone, *lost]
                gone += removed
    for (part, order, step), values in expected.items():
        r = found[part, order, step]
        assert [r.kept, r.removed, r.redundant, r.unique_fails, r.good_lost, r.toxic_lost] == values
        assert r.shapley == shapley[part, order[step - 1]]


def test_tries_hold_the_smallest_id_of_each_text():
    draw = random.Random(3)
    texts = [bytes(draw.choice(b"ab") for _ in range(draw.randrange(9))) for _ in range(2000)]
    trie, least = Trie(), {}
    terminals = [trie.insert(t, i) for i, t in reversed(list(enumerate(texts)))][::-1]
    for i, t in enumerate(texts):
        least.setdefault(t, i)
    assert [trie.least[n] for n in terminals] == [least[t] for t in texts] and len(trie.least) == len(least)


def test_ranges_follow_the_order_of_texts_and_split_common_beginnings():
    draw = random.Random(4)
    common = b"same beginning"
    sampled = [common] * 50 + [bytes(draw.choice(b"abyz") for _ in range(12)) for _ in range(50)]
    ranges = Ranges(sampled, in_range=5)
    assert max(map(len, ranges.cuts)) <= len(common) and ranges.count == 20
    texts = sorted([bytes(draw.choice(b"abyz") for _ in range(12)) for _ in range(500)])
    below = [ranges.of(t) for t in texts if t < common]
    assert below == sorted(below) and len(set(below)) > 3
    assert max(below) < min(ranges.of(t) for t in texts if t > common)
    assert len({ranges.of(common + str(i).encode()) for i in range(200)}) >= 9


def plain_codes(rows, entries, rounds, scale=1024):
    kept = sorted((i, [int(np.floor(np.float64(np.float32(x)) * scale)) for x in v]) for i, v in rows)
    step = len(kept[0][1]) // 4
    parts = lambda v: [v[p * step : (p + 1) * step] for p in range(4)]
    books = [[parts(v)[p] for _, v in kept[:entries]] for p in range(4)]
    far = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b))
    nearest = lambda p, own: min(range(len(books[p])), key=lambda e: (far(own, books[p][e]), e))
    for _ in range(rounds):
        taken = [defaultdict(list) for _ in range(4)]
        for _, v in kept:
            for p, own in enumerate(parts(v)):
                taken[p][nearest(p, own)].append(own)
        books = [[[sum(c) // len(c) for c in zip(*taken[p][e])] if taken[p][e] else old for e, old in enumerate(books[p])] for p in range(4)]
    digest = hashlib.sha256(",".join(str(x) for b in books for e in b for x in e).encode()).hexdigest()
    out = {}
    for i, v in kept:
        found = [nearest(p, own) for p, own in enumerate(parts(v))]
        out[i] = ("".join(f"{e:02x}" for e in found), sum(far(own, books[p][e]) for p, (own, e) in enumerate(zip(parts(v), found))))
    return out, digest


def test_vector_codes_match_a_plain_search(spark):
    draw = np.random.default_rng(6)
    rows = [(i, draw.normal(0, 0.3, 12).astype(np.float32).tolist()) for i in range(400)]
    rows += [(i, rows[3][1]) for i in range(400, 420)] + [(420, [30.0] * 12), (421, [-2000.0] * 12)]
    odd = [None, [], [None] * 12, [float("nan")] * 12, [float("inf")] + [0.0] * 11, [0.5] * 3]
    given = [(i, v, i % 3 or None, "own") for i, v in rows] + [(500 + i, v, 1, "own") for i, v in enumerate(odd)]
    vectors = spark.createDataFrame(given, "vec_id long, embedding array<float>, label int, code string").repartition(3)
    expected, digest = plain_codes(rows, 20, 3)
    found = encode_vectors(vectors, entries=20, rounds=3).collect()
    assert {r.id: (r.code, r.error) for r in found} == expected and {r.codebooks_sha256 for r in found} == {digest}
    assert {r.id: r.label for r in found} == {i: str(i % 3) if i % 3 else None for i, _ in rows}
    few = encode_vectors(vectors.where("vec_id < 2")).orderBy("id").collect()
    assert [(r.code, r.error) for r in few] == [("00" * 4, 0), ("01" * 4, 0)]


# Sentences and insults here are made up for the test.
def sentence(draw, *insults):
    words = ["".join(draw.choice(["an", "or", "li", "te", "so", "mu"]) for _ in range(draw.randint(1, 3))) for _ in range(25)]
    return " ".join(draw.sample([*words, *insults], 25 + len(insults)))


def test_toxicity_knows_unseen_misspellings(spark):
    draw = random.Random(8)
    learn = [(sentence(draw, "numbskull", "blockhead"), 1.0) for _ in range(60)] + [(sentence(draw), 0.0) for _ in range(140)] + [(None, 0.0), ("x", None)]
    model = fit_toxicity(spark.createDataFrame(learn, "text string, label double"))
    rows = [(i, sentence(draw, "Numbskul", "blokhead!")) for i in range(20)] + [(i, sentence(draw)) for i in range(20, 40)] + [(40, None), (41, ""), (None, "É")]
    given = spark.createDataFrame([(*r, "own", 2) for r in rows], "doc_id long, text string, score string, `a.b` int")
    scored = score_toxicity(given, model)
    scores = {r.doc_id: r.score for r in scored.collect()}
    assert scored.columns == ["doc_id", "text", "a.b", "score"] and all(0 <= s <= 1 for s in scores.values())
    assert sum(scores[i] >= 0.5 for i in range(20)) >= 19 and sum(scores[i] >= 0.5 for i in [*range(20, 42), None]) <= 1
    none = fit_toxicity(spark.createDataFrame([], "text string, label double"))
    assert max(r.score for r in score_toxicity(given, none).collect()) < 1e-9


def test_empty_tables(spark):
    assert filter_outcomes(table(spark, [])).count() == 0
    assert encode_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>, label int")).count() == 0
    none = fit_toxicity(spark.createDataFrame([], "text string, label double"))
    assert score_toxicity(table(spark, []), none).count() == 0


def test_queries_over_the_shared_tables(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet").select("doc_id", "text", "source").collect()
    parts = {r.part for r in queries.filter_interactions(spark, small_dir).collect()}
    assert parts == {d.source or "" for d in docs}
    scored = queries.document_toxicity(spark, small_dir)
    assert scored.columns == ["doc_id", "held_out", "score", "predicted"] and scored.count() == len(docs)
    coded = queries.vector_codes(spark, small_dir)
    assert coded.columns == ["vec_id", "code", "error", "label_error", "codebooks_sha256"]
    assert {len(r.code) for r in coded.collect()} == {8}
