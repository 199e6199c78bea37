"""Removal of repeated passages against a brute-force version."""

from __future__ import annotations

import random
import re

import pytest

from feedloom.llm.repeats import remove_repeats

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def brute_force(rows, k):
    """Cover every window of k words that also starts in a document with a smaller id."""
    words = {i: WORD.findall(text or "") for i, text in rows}
    seen: dict = {}
    for i, own in words.items():
        for at in range(len(own) - k + 1):
            window = tuple(own[at : at + k])
            seen[window] = min(i, seen.get(window, i))
    result = {}
    for i, own in words.items():
        gone = {at + j for at in range(len(own) - k + 1) if seen[tuple(own[at : at + k])] < i for j in range(k)}
        result[i] = (len(own), len(gone), " ".join(w for j, w in enumerate(own) if j not in gone))
    return result


def collected(df):
    return {r["doc_id"]: (r["n_words"], r["n_removed"], r["kept_text"]) for r in df.collect()}


@pytest.mark.parametrize("k", [3, 13])
def test_matches_brute_force(spark, k):
    rng = random.Random(k)
    passages = [" ".join(rng.choice("abcdefgh") for _ in range(rng.randint(k - 2, 4 * k))) for _ in range(12)]
    rows = [(i, " \n".join(rng.choice(passages) if rng.random() < 0.5 else str(rng.random()) for _ in range(rng.randint(0, 9)))) for i in range(150)]
    rows += [(200, None), (201, ""), (202, " é  " * 40), (203, " é  " * 40), (204, "same " * 5000), (205, "same " * 5000)]
    rng.shuffle(rows)
    documents = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    assert collected(remove_repeats(documents, k=k)) == brute_force(rows, k)


def test_empty_table_and_extra_columns(spark):
    documents = spark.createDataFrame([], "doc_id long, text string, id string, first int, spans string")
    assert remove_repeats(documents).collect() == []
    documents = spark.createDataFrame([(1, "a b c", "x", 1, "y"), (2, "a b c d", None, None, None)], documents.schema)
    assert collected(remove_repeats(documents, k=3)) == {1: (3, 0, "a b c"), 2: (4, 3, "d")}
