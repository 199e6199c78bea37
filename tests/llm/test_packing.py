"""Packing: token ids against the tokenizer library, an exact round trip, and how full the bins are."""

from __future__ import annotations

import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from feedloom.llm.packing import Encoder, pack, packing_report, plan_bins


@pytest.fixture(scope="module")
def tokenizer():
    from tokenizers import Tokenizer

    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


@pytest.fixture(scope="module")
def encoder():
    return Encoder(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


@settings(max_examples=400, deadline=None)
@given(text=st.text(alphabet=st.sampled_from(" \n\t\r 　aBc'st12.,é日😀<|>"), max_size=40) | st.text(max_size=30))
def test_ids_match_the_tokenizer_library(tokenizer, encoder, text):
    assert np.frombuffer(encoder.encode(text), "<u4").tolist() == tokenizer.encode(text, add_special_tokens=False).ids


def check_packing(rows, texts, tokenizer, capacity):
    """Every document's tokens are found again, each sequence is gapless and within the capacity."""
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        pieces[r["doc_id"]].append(r)
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    assert set(pieces) == set(texts)
    for doc_id, own in pieces.items():
        ids = [*tokenizer.encode(texts[doc_id] or "", add_special_tokens=False).ids, 0]
        at = 0
        for k, r in enumerate(sorted(own, key=lambda r: r["piece"])):
            assert (r["piece"], r["start"]) == (k, at)
            assert k == 0 or r["length"] == capacity
            assert r["ids_crc32"] == zlib.crc32(np.array(ids[at : at + r["length"]], "<u4").tobytes())
            at += r["length"]
        assert at == len(ids)
    for places in sequences.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= capacity
    return len(sequences)


def test_round_trip_on_tables(spark, tables_dir, tokenizer):
    texts = {r["doc_id"]: r["text"] for r in spark.read.parquet(f"{tables_dir}/documents.parquet").collect()}
    rows = packing_report(spark, tables_dir).collect()
    bins = check_packing(rows, texts, tokenizer, 2048)
    assert bins <= np.ceil(sum(r["length"] for r in rows) / 2048) * 1.02 + 1


def test_odd_rows(spark, tokenizer):
    texts = {1: None, 2: "", 3: "a " * 500, 4: " two  spaces ", 5: "b" * 300, 6: "a", 7: "x <|endoftext|> y"}
    documents = spark.createDataFrame([(i, t, 0, "x") for i, t in texts.items()], "doc_id long, text string, length int, rank string")
    check_packing(pack(documents, capacity=16).collect(), texts, tokenizer, 16)
    assert pack(documents.limit(0)).collect() == []


def test_plans_hold_every_piece_once():
    rng = random.Random(1)
    for _ in range(300):
        capacity = rng.choice([1, 2, 7, 30, 100])
        counts = Counter(rng.randint(1, capacity) for _ in range(rng.choice([0, 1, 5, 60, 400])))
        filled, placed = defaultdict(list), Counter()
        for run in plan_bins(dict(counts), capacity):
            placed[run.length] += run.bins * run.copies
            for b in range(run.bin, run.bin + run.bins):
                filled[b] += [(run.offset + c * run.length, run.length) for c in range(run.copies)]
        assert placed == counts
        for places in filled.values():
            at = 0
            for offset, length in sorted(places):
                assert offset == at
                at += length
            assert at <= capacity
        total = sum(size * n for size, n in counts.items())
        assert len(filled) <= 1.5 * np.ceil(total / capacity) + 1
