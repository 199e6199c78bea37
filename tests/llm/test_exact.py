"""Exact duplicates: groups, keepers, odd rows and the plan."""

from __future__ import annotations

import hashlib
from collections import defaultdict

from feedloom.llm.exact import drop_exact_duplicates, exact_duplicate_report, exact_duplicates


def test_groups_match_brute_force(spark):
    long_text = "long " * 2000
    texts = ["a", "b", "a", "a ", None, "", "é", "é", long_text + "1", long_text + "2", long_text + "1", "A"]
    rows = [(i, text, "x", 1) for i, text in enumerate(texts * 3)]
    groups = defaultdict(list)
    for i, text, *_ in rows:
        groups[text or ""].append(i)
    documents = spark.createDataFrame(rows, "doc_id long, text string, content string, keep_id int").repartition(4)
    found = {r["doc_id"]: (r["keep_id"], r["group_size"], r["kept"]) for r in exact_duplicates(documents).collect()}
    assert found == {i: (max(groups[t or ""]), len(groups[t or ""]), i == max(groups[t or ""])) for i, t, *_ in rows}
    kept = drop_exact_duplicates(documents)
    assert kept.columns == documents.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted(max(ids) for ids in groups.values())


def test_unique_texts_are_not_hashed_in_full(spark):
    documents = spark.createDataFrame([(1, "abc"), (2, "abd"), (3, "x"), (4, "abc")], "doc_id long, text string")
    hashed = {r["doc_id"]: r["full_sha256"] for r in exact_duplicates(documents).collect()}
    assert hashed == {1: hashlib.sha256(b"abc").hexdigest(), 2: None, 3: None, 4: hashlib.sha256(b"abc").hexdigest()}


def test_one_row_stays_of_rows_that_repeat_whole(spark, tmp_path):
    rows = [(1, "a"), (1, "a"), (2, "b"), (2, "c c"), (3, "c c"), (None, "d d d"), (None, "e e e e"), (None, "a")]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    documents.write.parquet(f"{tmp_path}/documents.parquet")
    report = exact_duplicate_report(spark, str(tmp_path)).collect()
    digest = {hashlib.sha256(text.encode()).hexdigest(): text for _, text in rows}
    found = [(r["doc_id"], digest[r["text_sha256"]], r["group_size"], r["kept"]) for r in report]
    expected = [(1, "a", 3, True), (1, "a", 3, False), (2, "b", 1, True), (2, "c c", 2, False), (3, "c c", 2, True)]
    expected += [(None, "d d d", 1, True), (None, "e e e e", 1, True), (None, "a", 3, False)]
    assert sorted(found, key=str) == sorted(expected, key=str)
    kept = [(1, "a"), (2, "b"), (3, "c c"), (None, "d d d"), (None, "e e e e")]
    assert sorted((tuple(r) for r in drop_exact_duplicates(documents).collect()), key=str) == sorted(kept, key=str)


def test_empty_table(spark):
    assert exact_duplicates(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_report_on_tables(spark, tables_dir):
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet").collect()
    groups = defaultdict(list)
    for d in documents:
        groups[d["text"] or ""].append(d["doc_id"])
    found = {r["doc_id"]: r.asDict() for r in exact_duplicate_report(spark, tables_dir).collect()}
    assert len(found) == len(documents)
    for d in documents:
        own = groups[d["text"] or ""]
        assert found[d["doc_id"]] == {
            "doc_id": d["doc_id"],
            "keep_id": max(own),
            "group_size": len(own),
            "kept": d["doc_id"] == max(own),
            "text_sha256": hashlib.sha256((d["text"] or "").encode()).hexdigest(),
        }
