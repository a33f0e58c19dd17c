"""The corpus pipeline from documents to training sequences."""

import corpus_pipeline


def test_stages_keep_the_columns_and_fill_sequences(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:2]:
        kept = stage(spark, docs, small_dir)
        assert kept.columns == docs.columns, name
    placed = corpus_pipeline.run(spark, small_dir).select("doc_id", "length", "ids").collect()
    assert 0 < len({r.doc_id for r in placed}) < docs.count()
    assert all(r.length == len(r.ids) <= 4096 for r in placed)
