"""Author influence against a direct solution of its equations."""

from __future__ import annotations

from collections import Counter, defaultdict

import bruteforce as bf
import numpy as np
import pytest

from feedloom.operators.influence import author_influence as rank_authors
from feedloom.plans.authors import author_influence


def solve(weights: dict[tuple[int, int], int]) -> dict[int, tuple]:
    """{author: (mentions, mentioned_by, influence)} with a dense linear solver."""
    authors = sorted({i for pair in weights for i in pair})
    place, n = {a: k for k, a in enumerate(authors)}, len(authors)
    passed = np.zeros((n, n))
    for (a, b), w in weights.items():
        passed[place[b], place[a]] = w
    totals = passed.sum(axis=0)
    passed = np.where(totals > 0, passed / np.where(totals > 0, totals, 1), 1 / max(n, 1))
    found = np.linalg.solve(np.eye(n) - 0.85 * passed, np.full(n, 0.15 / max(n, 1)))
    mentions, by = Counter(), Counter()
    for (_, b), w in weights.items():
        mentions[b] += w
        by[b] += 1
    return {a: (mentions[a], by[a], found[k]) for a, k in place.items()}


def check(rows, expected):
    assert {r["author_id"]: (r["mentions"], r["mentioned_by"]) for r in rows} == {a: x[:2] for a, x in expected.items()}
    assert len(rows) == len(expected)
    for r in rows:
        assert r["influence"] == pytest.approx(expected[r["author_id"]][2], rel=1e-7)


def test_tables(spark, tables_dir):
    is_id = lambda i: isinstance(i, int) and not isinstance(i, bool) and -(2**63) <= i < 2**63
    posts = {}
    for record in bf.load(tables_dir, "topic_records"):
        status, bad = bf.parse(bf.decode(record["value"]))
        if record["topic"] == "posts" and not bad and status and status.get("text") is not None:
            posts[record["partition"], record["offset"]] = status
    weights = Counter()
    for status in posts.values():
        author = (status.get("user") or {}).get("id")
        mentions = (status.get("entities") or {}).get("user_mentions")
        ids = {m["id"] for m in mentions if isinstance(m, dict) and is_id(m.get("id"))} if isinstance(mentions, list) else set()
        if is_id(author):
            weights.update((author, b) for b in ids if b != author)
    assert weights
    check(author_influence(spark, tables_dir).collect(), solve(weights))


def test_closed_groups_long_lists_and_nobody(spark):
    weights = defaultdict(int, {(1, 2): 1, (2, 3): 5, (3, 1): 2, (3, 2): 1, (9, 8): 1, (8, 9): 3})
    weights |= {(100, k): 1 + k % 3 for k in range(200, 900)} | {(k, 1): 1 for k in range(300, 350)}
    mentions = spark.createDataFrame([(*k, w) for k, w in weights.items()], "author_id long, mentioned_id long, posts long")
    check(rank_authors(mentions, list_rows=50).collect(), solve(weights))
    assert rank_authors(mentions.limit(0)).collect() == []
