"""Collocations against counts over all phrases, in plain Python."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from feedloom.llm.phrases import collocation_report, collocations, equal_partitions


def brute_force(rows, least=30, top=2000):
    counts, totals = defaultdict(Counter), Counter()
    for text, lang in rows:
        lang = "und" if lang is None else lang
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            for size in range(1, 5):
                counts[lang].update(tuple(words[i : i + size]) for i in range(len(words) - size + 1))
    out = []
    for lang, f in counts.items():
        scored, candidates = [], {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        longest = Counter()
        for p, a in candidates.items():
            for size in range(2, len(p)):
                for at in range(len(p) - size + 1):
                    longest[p[at : at + size]] = max(longest[p[at : at + size]], a)
        for p, a in candidates.items():
            if 100 * longest[p] < 80 * a:
                score, k = min((2000000 * a // (f[p[:k]] + f[p[k:]]), k) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(scored)[:top], 1):
            out.append((lang, rank, phrase.decode(), -a, left, right, totals[lang], -score))
    return sorted(out)


def test_tables(spark, tables_dir):
    rows = [tuple(r) for r in spark.read.parquet(f"{tables_dir}/documents.parquet").select("text", "lang").collect()]
    expected = brute_force(rows)
    assert expected
    assert sorted(map(tuple, collocation_report(spark, tables_dir).collect())) == expected


@pytest.mark.parametrize("sizes", [{}, {"chunk_words": 3000, "part_words": 700, "hot_share": 0.01}])
def test_common_words_and_odd_rows(spark, sizes):
    rng = np.random.default_rng(5)
    words = ["the", "of", "é", "Ab", "x y", "　", "q\x00"] + [f"w{k}" for k in range(40)]
    share = np.array([20, 10, 5, 5, 2, 2, 2] + [1] * 40) / 86
    rows = []
    for _ in range(300):
        text = "".join(w + rng.choice([" ", " ", " ", "\t ", ".", " , ", "\r\n"]) for w in rng.choice(words, 60, p=share))
        rows.append((text, ["en", "de", None, "und"][int(rng.integers(4))]))
    rows += [("the of the of the of the of passage copied whole", "en")] * 400 + [(None, "en"), ("", "en"), (" .!\t", "fr"), ("a b", "a\tb")]
    documents = spark.createDataFrame(rows, "text string, lang string").withColumn("words", F.lit(1)).withColumn("n", F.lit("own"))
    for top in (2000, 7):
        assert sorted(map(tuple, collocations(documents, least=5, top=top, **sizes).collect())) == brute_force(rows, 5, top)
    assert collocations(documents.limit(0)).collect() == []


def test_partitions():
    rng = np.random.default_rng(2)
    for least in (1, 3, 20):
        suffixes = rng.integers(1, 6, (4, 500))
        ends = rng.integers(1, 5, 500)
        suffixes[np.arange(4)[:, None] >= ends] = 0
        counts = rng.integers(1, 4, 500)
        expected = Counter()
        for column, n in zip(suffixes.T.tolist(), counts.tolist(), strict=True):
            for size in range(1, 5):
                if column[size - 1]:
                    expected[tuple(column[:size])] += n
        found = {tuple(suffixes[:k, p].tolist()): n for p, k, n in zip(*(x.tolist() for x in equal_partitions(suffixes, counts, least)), strict=True)}
        assert found == {p: n for p, n in expected.items() if n >= least}
