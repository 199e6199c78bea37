"""Near-duplicate groups against a comparison of all pairs."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from feedloom.llm.components import connected_components
from feedloom.llm.near import DEPTH, ORDERS, _forest, drop_near_duplicates, near_duplicate_report, near_duplicates

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def shingles(text, size):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not words:
        return frozenset()
    return frozenset(tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1)))


def brute_force(rows, size):
    sets = {i: shingles(text, size) for i, text in rows}
    found = {i: i for i in sets}

    def root(i):
        while found[i] != i:
            i = found[i]
        return i

    ids = sorted(sets)
    for a in ids:
        for b in ids:
            if a < b and sets[a] and sets[b] and root(a) != root(b) and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                low, high = sorted((root(a), root(b)))
                found[high] = low
    return {i: (len(sets[i]), root(i)) for i in ids}


def collected(df):
    return {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in df.collect()}


def test_groups_match_all_pairs(spark):
    rng = random.Random(5)
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(4))
    rows = []
    for _ in range(25):
        base = [word() for _ in range(rng.randint(5, 150))]
        for _ in range(rng.randint(1, 12)):
            rate = rng.choice([0, 0.02, 0.05, 0.1, 0.15])
            rows.append(" ".join(word() if rng.random() < rate else w for w in base))
    rows += [None, "", " \n", "one", "One", "ONE two", "É", "é", "x " * 3000, "x " * 3001]
    rng.shuffle(rows)
    rows = list(enumerate(rows))
    documents = spark.createDataFrame([(*r, 1, "p") for r in rows], "doc_id long, text string, id int, place string").repartition(3)
    assert collected(near_duplicates(documents, shingle_words=2)) == brute_force(rows, 2)
    kept = drop_near_duplicates(documents)
    assert kept.columns == documents.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted(i for i, (_, root) in brute_force(rows, 5).items() if i == root)


def test_regions_keep_a_first_member_with_the_largest_id(spark):
    rng = np.random.default_rng(1)
    signatures = rng.integers(0, 1 << 32, (4, ORDERS * DEPTH), np.uint32)
    signatures[1:3, :DEPTH] = signatures[0, :DEPTH]
    signatures[:3, DEPTH] = [3, 2, 1]
    signatures = signatures.astype(">u4")
    distinct = spark.createDataFrame([(i, bytearray(s.tobytes())) for i, s in enumerate(signatures)], "id long, signature binary")
    assert sorted((r["id"], r["neighbour"]) for r in _forest(distinct).collect()) == [(0, 1), (1, 2), (2, None)]


def test_empty_table(spark):
    assert near_duplicates(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_one_row_stays_of_rows_that_repeat_whole(spark):
    documents = spark.createDataFrame([(1, "a b c"), (1, "a b c"), (2, "d e f"), (2, "g h i")], "doc_id long, text string")
    assert sorted(tuple(r) for r in drop_near_duplicates(documents).collect()) == [(1, "a b c"), (2, "d e f"), (2, "g h i")]


def test_report_on_tables(spark, tables_dir):
    rows = [(r["doc_id"], r["text"]) for r in spark.read.parquet(f"{tables_dir}/documents.parquet").collect()]
    found = near_duplicate_report(spark, tables_dir).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in found} == brute_force(rows, 2)
    assert all(r["kept"] == (r["doc_id"] == r["component_id"]) for r in found)


@pytest.mark.parametrize("links, expected", [([], {}), ([(5, 4), (4, 3), (3, 9), (7, 8), (8, 7), (1, 1), (None, 2)], {3: 3, 4: 3, 5: 3, 9: 3, 7: 7, 8: 7})])
def test_components(spark, links, expected):
    found = connected_components(spark.createDataFrame(links, "a long, b long"))
    assert {r["id"]: r["component"] for r in found.collect()} == expected


def test_components_of_a_chain(spark):
    chain = spark.range(1, 400).selectExpr("id", "id - 1 AS before").repartition(3)
    assert {r["component"] for r in connected_components(chain).collect()} == {0}
