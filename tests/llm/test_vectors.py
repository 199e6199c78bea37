"""Nearest neighbours against brute force."""

from __future__ import annotations

import numpy as np

from feedloom.llm.vectors import nearest_neighbours, neighbour_report


def brute_force(rows, wanted, k=5):
    good = {i: np.array(v, float) for i, v in rows if v is not None and None not in v and np.isfinite(np.array(v, float)).all() and any(v)}
    cosine = lambda a, b: float(a @ b / np.linalg.norm(a) / np.linalg.norm(b))
    return {q: sorted((-round(cosine(good[q], v), 12), i) for i, v in good.items() if i != q)[:k] for q in good if wanted(q)}


def test_recall_and_scores(spark, tables_dir):
    rows = [(r["vec_id"], r["embedding"]) for r in spark.read.parquet(f"{tables_dir}/embeddings.parquet").collect()]
    expected = brute_force(rows, lambda i: i % 50 == 0)
    found = neighbour_report(spark, tables_dir).collect()
    vectors = {i: np.array(v, float) for i, v in rows if v is not None and None not in v}
    hits = 0
    for r in found:
        a, b = vectors[r["query_id"]], vectors[r["vec_id"]]
        assert abs(r["score"] - a @ b / np.linalg.norm(a) / np.linalg.norm(b)) < 1e-12
        hits += r["vec_id"] in {i for _, i in expected[r["query_id"]]}
    assert {r["query_id"] for r in found} == set(expected)
    assert hits >= 0.9 * sum(map(len, expected.values()))


def test_copies_are_found_by_smallest_id(spark):
    rng = np.random.default_rng(7)
    copy = rng.normal(size=24).tolist()
    rows = [(i, copy if i % 3 == 0 else rng.normal(size=24).tolist()) for i in rng.permutation(1500).tolist()]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = nearest_neighbours(vectors, vectors.filter("vec_id % 30 = 0")).orderBy("query_id", "rank").collect()
    expected = {q: [i for i in range(0, 21, 3) if i != q][:5] for q in range(0, 1500, 30)}
    assert {q: [r["vec_id"] for r in found if r["query_id"] == q] for q in expected} == expected


def test_odd_vectors(spark):
    nan = float("nan")
    rows = [(1, [1.0, 0.0]), (2, [2.0, 0.0]), (3, [3.0, 0.0]), (4, None), (5, [0.0, 0.0]), (6, [nan, 1.0]), (7, [None, 1.0]), (8, [0.0, -1.0]), (9, [])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = nearest_neighbours(vectors, vectors, k=2).orderBy("query_id", "rank").collect()
    assert [(r["query_id"], r["vec_id"], r["score"]) for r in found] == [(1, 2, 1), (1, 3, 1), (2, 1, 1), (2, 3, 1), (3, 1, 1), (3, 2, 1), (8, 1, 0), (8, 2, 0)]
    assert nearest_neighbours(vectors.limit(0), vectors.limit(0)).collect() == []
