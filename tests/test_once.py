"""Folders that take each row once: what a batch reads, retries, and rows that come late."""

from __future__ import annotations

from datetime import datetime

import pytest

from feedloom.session import new_work_dir
from feedloom.streaming import once

KEY = ["partition", "offset"]
SCHEMA = "partition int, text string, offset long"
TOTALS = "day timestamp, tag string, n long"


@pytest.fixture
def small_slices(monkeypatch):
    monkeypatch.setattr(once, "SLICE_BITS", 3)


def test_rows_once_with_retries_and_late_rows(spark, small_slices):
    folder = new_work_dir(spark, "once")
    take = lambda k, rows: sorted(map(tuple, once.write_once(spark.createDataFrame(rows, SCHEMA), k, folder, KEY).collect()))
    first = [(0, "a", 1), (0, "b", 30), (1, None, 1)]
    assert take(0, [*first, first[0]]) == sorted(first, key=str)
    assert take(0, first) == sorted(first, key=str)  # a retry writes the same again
    assert take(1, [*first, (1, "late", 2)]) == [(1, "late", 2)]
    assert take(2, first) == take(3, []) == []
    assert take(4, [(0, "c", 500)]) == [(0, "c", 500)]
    found = once.written(spark, folder, spark.createDataFrame([], SCHEMA).schema)
    assert found.columns == ["partition", "text", "offset"]
    assert sorted(map(tuple, found.collect()), key=str) == sorted([*first, (1, "late", 2), (0, "c", 500)], key=str)


def test_a_batch_opens_only_its_own_slices(spark, small_slices):
    folder = new_work_dir(spark, "once")
    for k in range(4):
        once.write_once(spark.createDataFrame([(0, "x", 8 * k)], SCHEMA), k, folder, KEY)
    rows = spark.createDataFrame([(0, "y", 17, 2)], f"{SCHEMA}, slice long")
    assert all("/slice=2/" in file for file in once._read_slices(rows, folder).inputFiles())
    assert once._read_slices(rows, folder).count() == 1


def test_totals_by_day(spark):
    folder, a, b = new_work_dir(spark, "totals"), datetime(2026, 3, 1, 23, 50), datetime(2026, 3, 2)
    add = lambda k, rows: once.write_totals(spark.createDataFrame(rows, TOTALS), k, folder, ["day", "tag"])
    add(0, [(a, "x", 2), (b, None, 1)])
    add(1, [(a, "x", 3)])
    add(1, [(a, "x", 3)])
    add(2, [(b, None, 4), (b, "x", 1)])
    found = once.latest_totals(spark, folder, spark.createDataFrame([], TOTALS).schema, ["day", "tag"]).collect()
    assert {tuple(r) for r in found} == {(a, "x", 5, 2), (b, None, 5, 2), (b, "x", 1, 1)}


def test_all_earlier_totals_lie_in_few_runs(spark):
    folder, day = new_work_dir(spark, "totals"), datetime(2026, 3, 1)
    for k in range(7):
        once.write_totals(spark.createDataFrame([(day, f"t{k % 3}", 1), (day, f"only {k}", 1)], TOTALS), k, folder, ["day", "tag"])
    assert once._runs_before(7) == [6, 5, 3]
    runs = spark.read.parquet(*(f"{folder}/batch={k}" for k in once._runs_before(7))).groupBy("tag").max("n").collect()
    assert {tuple(r) for r in runs} == {("t0", 3), ("t1", 2), ("t2", 2), *((f"only {k}", 1) for k in range(7))}
    assert len(once._runs_before(10_000)) < 14
