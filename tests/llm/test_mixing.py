"""Mixing: targets, totals by source, limits and repeatability."""

from __future__ import annotations

import re
from collections import defaultdict

import numpy as np
import pytest

from feedloom.llm.mixing import BLOCK_WORDS, SHARD_BLOCKS, Mixture, mix_sources, mixed_documents, mixing_report, targets


def test_targets():
    assert targets([100, 100, 100], [3, 1, 2], 450) == [200, pytest.approx(250 / 3), pytest.approx(500 / 3)]
    assert targets([1000, 0, 10], [3, 1, 2], 1515) == [pytest.approx(1495), 0, 20]


def test_totals_meet_targets(spark, tables_dir):
    documents = {r["doc_id"]: r for r in spark.read.parquet(f"{tables_dir}/documents.parquet").collect()}
    rows = mixing_report(spark, tables_dir).collect()
    assert sorted(r["doc_id"] for r in rows) == sorted(documents)
    taken, aims = defaultdict(int), {}
    for r in rows:
        assert r["size"] == len(re.findall(r"[^\x20\x09-\x0D]+", documents[r["doc_id"]]["text"] or ""))
        assert 0 <= r["taken"] <= 2 * r["size"]
        taken[documents[r["doc_id"]]["source"]] += r["taken"]
        aims[documents[r["doc_id"]]["source"]] = r["target"]
    assert sum(aims.values()) == pytest.approx(1.5 * sum(r["size"] for r in rows))
    assert all(abs(taken[s] - aim) <= 2 * BLOCK_WORDS for s, aim in aims.items())
    assert sorted(map(tuple, rows)) == sorted(map(tuple, mixing_report(spark, tables_dir).collect()))


def test_shards_take_each_slot_once():
    mixture = Mixture((5, 70_000, 0), (10, 60_000, 0), seed=7)
    seen = defaultdict(list)
    for shard in range(mixture.shards):
        for source, (first, n) in enumerate(zip(*mixture.draw(shard), strict=True)):
            seen[source] += range(first, first + n)
    assert {k: sorted(v) == list(range(mixture.slots[k])) for k, v in seen.items()} == {0: True, 1: True, 2: True}
    assert sorted(mixture.block_of(1, np.arange(70_000)).tolist()) == list(range(70_000))


def test_mixed_texts(spark):
    rows = [(k, " ".join(f"w{k}-{j}" for j in range(k * 7)), "b" if k % 3 else None, 0) for k in range(60)] + [(99, None, "c", 0), (98, "", "c", 0)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, source string, n_chars int")
    taken = {r["doc_id"]: r["taken"] for r in mix_sources(documents)[0].collect()}
    words = defaultdict(int)
    mixed = mixed_documents(documents)
    assert mixed.columns == documents.columns
    for r in mixed.collect():
        assert r["n_chars"] == len(r["text"])
        assert set(r["text"].split()) <= {f"w{r['doc_id']}-{j}" for j in range(500)}
        words[r["doc_id"]] += len(r["text"].split())
    assert {k: words[k] for k in taken} == taken
    assert mix_sources(documents.limit(0))[0].collect() == []


def test_rows_without_an_id_of_their_own(spark):
    rows = [(1, "a b c d", "x"), (1, "a b c d", "x"), (1, "e f", "x"), (None, "g h i", "x"), (None, None, "x"), (2, "j k " * 100, None)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, source string")
    report = mix_sources(documents)[0].collect()
    assert len(report) == len(rows) and {r["doc_id"] for r in report} == {None, 1, 2}
    words = sum(len(r["text"].split()) for r in mixed_documents(documents).collect())
    assert words == sum(r["taken"] for r in report) > 0


def test_draws_of_any_size():
    for slots in ((10, 60_000, 0), (3_000_000_000, 1_000, 2_000_000_000)):
        mixture = Mixture((1, 1, 1), slots, seed=3)
        before, counts = mixture.draw(0)
        assert before.tolist() == [0, 0, 0]
        last = [sum(x) for x in zip(*mixture.draw(mixture.shards - 1), strict=True)]
        assert last == list(slots)
        assert counts.sum() == SHARD_BLOCKS and abs(counts[0] - SHARD_BLOCKS * slots[0] / sum(slots)) < 300
    assert len({Mixture((1, 1), (3_000_000_000, 3_000_000_000), seed=s).draw(5)[1][0] for s in range(9)}) > 3
