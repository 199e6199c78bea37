"""The corpus pipeline from end to end."""

from __future__ import annotations

from collections import defaultdict

import corpus_pipeline


def test_stages_keep_columns_and_clean_documents(spark, odd_dir):
    documents = spark.read.parquet(f"{odd_dir}/documents.parquet")
    kept = documents
    for _, stage in corpus_pipeline.STAGES[:3]:
        kept = stage(spark, kept, odd_dir)
        assert kept.columns == documents.columns
    texts = [r["text"] for r in kept.collect()]
    assert len(set(texts)) == len(texts) > 0.7 * documents.count()


def test_run_fills_sequences(spark, small_dir):
    filled = defaultdict(int)
    for r in corpus_pipeline.run(spark, small_dir).collect():
        filled[r["sequence_id"]] += r["length"]
    assert max(filled.values()) <= 2048
    assert sum(filled.values()) > 0.95 * 2048 * (len(filled) - 1)


def test_rows_without_an_id_of_their_own_go_through_all_stages(spark):
    text = lambda k: " ".join(f"word{k}x{j} is here" for j in range(40))
    rows = [(1, text(1), "en"), (1, text(2), "en"), (None, text(3), None), (None, text(4), "en"), (None, text(4), "en"), (5, text(3) + " now", "en"), (6, "12 34", "en"), (None, None, None)]
    kept = spark.createDataFrame([(*r, "s", 0) for r in rows], "doc_id long, text string, lang string, source string, n_chars int")
    for _, stage in corpus_pipeline.STAGES[:3]:
        kept = stage(spark, kept, "")
    # The text without an id is a near copy of document 5, which has one and stays.
    assert sorted((r["doc_id"] or 0, r["text"], r["lang"]) for r in kept.collect()) == sorted([(1, text(1), "en"), (1, text(2), "en"), (0, text(4), "en"), (5, text(3) + " now", "en")])
    for _, stage in corpus_pipeline.STAGES[3:]:
        kept = stage(spark, kept, "")
    assert {r["doc_id"] for r in kept.collect()} == {None, 1, 5}


def test_missing_languages_are_filled_in(spark, odd_dir):
    documents = spark.read.parquet(f"{odd_dir}/documents.parquet")
    assert documents.filter("lang IS NULL").count()
    kept = corpus_pipeline.identify_language(spark, documents, odd_dir)
    assert kept.filter("lang IS NULL").count() == 0
