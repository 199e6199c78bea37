"""Hard negatives against a search over all rows."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import functions as F

from feedloom.llm.negatives import hard_negatives


def brute_force(rows, anchors, positives=5, negatives=10):
    """Every anchor compared with every row, in Python integers."""
    good = {}
    for i, vector, label in sorted((r for r in rows if r[1] is not None and r[2] is not None), key=lambda r: (r[0], r[2])):
        if all(x is not None and math.isfinite(x) for x in vector):
            good.setdefault(i, ([math.floor(256 * x) for x in vector], label))
    out = set()
    for a in (i for i in good if anchors(i)):
        score = {i: sum(x * y for x, y in zip(v, good[a][0], strict=False)) for i, (v, _) in good.items() if i != a}
        order = sorted(score, key=lambda i: (-score[i], i))
        for p in [i for i in order if good[i][1] == good[a][1]][:positives]:
            inside = [i for i in order if good[i][1] != good[a][1] and 30 * score[p] <= 100 * score[i] <= 90 * score[p]]
            out |= {(a, p, rank, i, score[p], score[i]) for rank, i in enumerate(inside[:negatives], 1)}
    return out


def check(spark, rows, step):
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int").withColumn("score", F.lit("a column of its own"))
    found = [tuple(r) for r in hard_negatives(vectors, F.col("vec_id") % step == 0).collect()]
    assert len(found) == len(set(found))
    assert set(found) == brute_force(rows, lambda i: i % step == 0)
    return found


def test_tables(spark, tables_dir):
    rows = [tuple(r) for r in spark.read.parquet(f"{tables_dir}/embeddings.parquet").select("vec_id", "embedding", "label").distinct().collect()]
    assert check(spark, rows, 20)


def test_clusters_copies_and_several_blocks(spark, monkeypatch):
    monkeypatch.setattr("feedloom.llm.negatives.BLOCK_ROWS", (200, 200))
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(6, 12)) * 3
    rows = [(i, (centres[i % 6] + rng.normal(size=12) * 0.3 * (i % 5 > 0)).tolist(), int(rng.integers(4))) for i in range(1500)]
    assert check(spark, rows, 50)


def test_odd_rows(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(0, [1.0, 0.0], 1), (1, [0.5, 0.1], 1), (2, [0.4, 9.0], 2), (3, [0.4, 0.0], 2), (4, None, 1), (5, [nan, 1.0], 1), (6, [inf, 1.0], 2)]
    rows += [(7, [None, 1.0], 2), (8, [0.4, 0.0], None), (10, [0.0, 0.0], 3), (11, [0.0, 0.0], 3), (20, [-1.0, 0.0], 4), (21, [1.0, 0.0], 4), (30, [], 5), (31, [0.3], 5)]
    rows += [(40, [2.0**21, 3.0], 6), (41, [2.0**22, 3.0], 6), (42, [2.0**21, 1.0], 7), (1, [0.5, 0.1], 1)]
    assert check(spark, rows, 10)
    empty = spark.createDataFrame([], "vec_id long, embedding array<double>, label int")
    assert hard_negatives(empty, F.lit(True)).collect() == []
