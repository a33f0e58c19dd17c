"""Nearest neighbours against exact search, and archives against their pages."""

import gzip

import numpy as np
import pyarrow.fs as pafs
from pyspark.sql import functions as F

from comanda.llm.archives import normalise_archives, payload_digest, read_archives, write_archives
from comanda.llm.neighbours import hilbert_keys, nearest_neighbours


def test_hilbert_curve_moves_by_single_steps():
    cells = np.array(np.meshgrid(*[range(8)] * 3)).reshape(3, -1).T
    keys = hilbert_keys(cells, 3)
    assert sorted(keys.tolist()) == list(range(512))
    assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


def test_neighbours_recall_and_ties(spark):
    draw = np.random.default_rng(4)
    vectors = {i: draw.normal(size=16).astype(np.float32) for i in range(1500)}
    for i in range(1500, 1540):
        vectors[i] = vectors[100]
    rows = [(i, v.tolist(), 1.0) for i, v in vectors.items()]
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [None] + [1.0] * 15, [float("inf")] + [1.0] * 15, [1.0] * 3]
    rows += [(2000 + 100 * i, v, 1.0) for i, v in enumerate(odd)] + [(None, vectors[3].tolist(), 1.0)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, distance double")
    found = nearest_neighbours(table, F.col("vec_id") % 100 == 0).collect()
    ids, points = np.array(list(vectors)), np.array(list(vectors.values()), float)
    assert {r.query_id for r in found} == {i for i in vectors if i % 100 == 0} and len(found) == 160
    hits = 0
    for q in range(0, 1540, 100):
        distance = np.sqrt(((points - points[q]) ** 2).sum(axis=1))
        distance[q] = np.inf
        best = ids[np.lexsort((ids, distance))[:10]].tolist()
        own = [r for r in sorted(found, key=lambda r: r["rank"]) if r.query_id == q]
        assert [r["rank"] for r in own] == list(range(1, 11))
        assert [r.distance for r in own] == sorted(r.distance for r in own) and all(abs(r.distance - distance[r.id]) < 1e-12 for r in own)
        hits += len(set(best) & {r.id for r in own})
        if q == 100:
            assert [r.id for r in own] == best == list(range(1500, 1510))
    assert hits / 160 >= 0.9


def test_neighbours_of_few_rows(spark):
    schema = "vec_id long, embedding array<double>"
    few = spark.createDataFrame([(0, [1.0, 0.0]), (1, [0.0, 1.0]), (2, [0.0, 1.0])], schema)
    assert [(r.query_id, r["rank"], r.id) for r in nearest_neighbours(few, F.lit(True)).orderBy("query_id", "rank").collect()] == [
        (0, 1, 1), (0, 2, 2), (1, 1, 2), (1, 2, 0), (2, 1, 1), (2, 2, 0),
    ]
    assert nearest_neighbours(spark.createDataFrame([], schema), F.lit(True)).count() == 0


def test_archives_round_trip(spark):
    pages = [(1, "http://a.example/", "<p>é</p>"), (2, None, "<p>é</p>"), (3, "http://b.example/x y\r\nz", None), (4, "u", ""), (5, "u", "WARC/1.1\r\n\r\n" * 9), (None, "u", "alone"), (6, "u", "x" * 3_000_000)]
    table = spark.createDataFrame([(*p, "own") for p in pages], "page_id long, url string, html string, digest string")
    written = write_archives(table)
    archives = normalise_archives(written)
    found = {r.page_id: r for r in read_archives(archives).collect()}
    assert len(found) == len(pages)
    for page_id, _, html in pages:
        raw = (html or "").encode()
        assert (found[page_id].payload_bytes, found[page_id].payload_digest) == (len(raw), payload_digest(raw))
    assert {i: r.refers_to for i, r in found.items() if r.record_type == "revisit"} == {1: 2, 3: 4}
    # An archive's members together are the stream that it was made from, and each can be read alone.
    size = 0
    for row in archives.collect():
        with pafs.FileSystem.from_uri(row.path.replace("file:///", "/"))[0].open_input_file(row.path.removeprefix("file://")) as f:
            size += len(gzip.decompress(f.read()))
    assert size > 3_000_000 and sum(r.records for r in written.collect()) == len(pages)


def test_no_pages(spark):
    none = spark.createDataFrame([], "page_id long, url string, html string")
    assert read_archives(normalise_archives(write_archives(none))).count() == 0
