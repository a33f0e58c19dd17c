"""The corpus queries over the shared tables: their columns, and a row for each document."""

import hashlib

import pytest

from comanda.llm import queries
from comanda.llm.pii import KINDS, pattern_spans


def test_personal_data_digest(spark, small_dir):
    texts = dict(spark.read.parquet(f"{small_dir}/documents.parquet").select("doc_id", "text").collect())
    rows = queries.personal_data(spark, small_dir).collect()
    assert len(rows) == len(texts)
    for r in rows:
        spans = pattern_spans(texts[r.doc_id] or "")
        listed = [f"{KINDS[k]}:{s}:{e}" for k, s, e in spans]
        assert r.base_sha256 == hashlib.sha256(",".join(listed).encode()).hexdigest()
        assert [r.n_email, r.n_ip, r.n_card, r.n_phone] == [sum(k == n for k, _, _ in spans) for n in range(4)]
        assert set(listed) <= set(r.spans.split(",")) | {""}


@pytest.mark.parametrize(
    "query, columns",
    [
        (queries.near_duplicate_documents, ["doc_id", "fingerprint", "component_id"]),
        (queries.document_quality, ["doc_id", "held_out", "score", "predicted"]),
        (queries.license_notices, ["doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score"]),
    ],
)
def test_one_row_for_each_document(spark, small_dir, query, columns):
    found = query(spark, small_dir)
    assert found.columns == columns
    assert found.count() == spark.read.parquet(f"{small_dir}/documents.parquet").count()
