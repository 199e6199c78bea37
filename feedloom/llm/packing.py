"""Packing documents into token sequences of fixed capacity, with few sequences.

Only the number of pieces of each length decides a packing, and lengths are at
most the capacity. So the bins are planned on that small table of counts, and
each piece then finds its place from its rank among pieces of equal length.

Large items are matched first: pieces above a third of the capacity share a bin
with one other such piece at most, the largest with the largest that fits.
Smaller pieces then fill the remaining gaps, largest first, best fit.
"""

from __future__ import annotations

import json
import os
import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedloom.llm.running import with_running_total
from feedloom.llm.saved import saved

#: How byte-level BPE splits text before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


class Encoder:
    """Token ids of text under a byte-level BPE vocabulary (a ``tokenizer.json``), as little-endian 32-bit numbers."""

    def __init__(self, path: str):
        import tiktoken

        with open(path, encoding="utf-8") as file:
            tokenizer = json.load(file)
        vocabulary, self.added = tokenizer["model"]["vocab"], {t["content"]: t["id"] for t in tokenizer["added_tokens"]}
        printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
        others = [b for b in range(256) if b not in set(printable)]
        byte = {chr(b): b for b in printable} | {chr(256 + k): b for k, b in enumerate(others)}
        ranks = {bytes(map(byte.__getitem__, token)): k for token, k in vocabulary.items() if token not in self.added}
        self.size = max([*vocabulary.values(), *self.added.values()]) + 1
        self.bpe = tiktoken.Encoding("byte-level", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens=self.added)

    def encode(self, text: str) -> bytes:
        found = self.bpe.encode(text, allowed_special="all") if any(token in text for token in self.added) else self.bpe.encode_ordinary(text)
        return np.array(found, "<u4").tobytes()


@lru_cache(maxsize=1)
def _encoder(path: str) -> Encoder:
    return Encoder(path)


def worker_encoder(tokenizer: str | None) -> Encoder:
    """The encoder of a worker process, kept from task to task; see ``token_pieces`` for ``tokenizer``."""
    return _encoder(tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def _pieces(path: str | None, capacity: int):
    """For mapInArrow: the pieces of each document as (id, piece, start, length, ids_crc32)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = worker_encoder(path)
        for batch in batches:
            rows, found = [], []
            for row, text in enumerate(batch.column("text")):
                ids = encoder.encode(text.as_py() or "") + bytes(4)
                total = len(ids) // 4
                cuts = [0, *range((total - 1) % capacity + 1, total + 1, capacity)]
                for piece, (at, to) in enumerate(zip(cuts, cuts[1:], strict=False)):
                    rows.append(row)
                    found.append((piece, at, to - at, zlib.crc32(memoryview(ids)[4 * at : 4 * to])))
            columns = np.array(found, np.int64).reshape(-1, 4).T
            yield pa.RecordBatch.from_arrays(
                [batch.column("id").take(pa.array(rows, pa.int64())), pa.array(columns[0].astype(np.int32)), *(pa.array(c) for c in columns[1:])],
                ["id", "piece", "start", "length", "ids_crc32"],
            )

    return run


def token_pieces(
    documents: DataFrame, *, capacity: int = 2048, tokenizer: str | None = None, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Tokenise documents, end each with token 0, and cut those longer than ``capacity``.

    ``tokenizer`` is a byte-level ``tokenizer.json`` that every worker can read,
    by default ``byte_bpe_50k.json`` in the folder ``TOKENIZER_DIR`` names. All
    pieces of a cut document but the first are full. A null text is empty and
    gives one piece of one token. Returns the id, ``piece``, ``start``,
    ``length`` and ``ids_crc32`` of each piece.
    """
    texts = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    schema = f"id {texts.schema['id'].dataType.simpleString()}, piece int, start long, length long, ids_crc32 long"
    return texts.mapInArrow(_pieces(tokenizer, capacity), schema).withColumnRenamed("id", id_column)


@dataclass(frozen=True)
class Run:
    """Places for pieces of one length: ``copies`` side by side in each of ``bins`` sequences from ``bin`` on."""

    length: int
    bin: int
    bins: int
    offset: int
    copies: int = 1


def plan_bins(counts: dict[int, int], capacity: int) -> list[Run]:
    """Places for ``counts[length]`` pieces of each length, in few bins."""
    left, runs, used = {size: n for size, n in counts.items() if n}, [], 0
    gaps: list[tuple[int, int, int]] = []  # (free, first bin, bins), sorted

    def place(size: int, copies: int, free: int, first: int, bins: int) -> None:
        runs.append(Run(size, first, bins, capacity - free, copies))
        left[size] -= copies * bins
        if free > copies * size:
            insort(gaps, (free - copies * size, first, bins))

    large = sorted(size for size in left if 3 * size > capacity)
    while large:
        size = large[-1]
        fit = bisect_left(large, capacity - size + 1) - 1
        partner = large[fit] if fit >= 0 else None
        if partner == size and left[size] == 1:
            partner = large[fit - 1] if fit > 0 else None
        bins = left[size] if partner is None else left[size] // 2 if partner == size else min(left[size], left[partner])
        place(size, 1, capacity, used, bins)
        if partner is not None:
            if size < capacity:
                gaps.remove((capacity - size, used, bins))
            place(partner, 1, capacity - size, used, bins)
        used += bins
        large = [x for x in large if left[x]]
    for size in sorted((s for s in left if left[s]), reverse=True):
        while left[size]:
            at = bisect_left(gaps, (size, -1, -1))
            if at == len(gaps):
                copies = min(capacity // size, left[size])
                gaps.append((capacity, used, left[size] // copies))
                used += left[size] // copies
                at = len(gaps) - 1
            free, first, bins = gaps.pop(at)
            copies = min(free // size, left[size])
            filled = min(bins, left[size] // copies)
            if filled < bins:
                insort(gaps, (free, first + filled, bins - filled))
            place(size, copies, free, first, filled)
    return runs


def _places(runs: list[Run]):
    """For mapInArrow: turn (length, rank) into (sequence_id, offset)."""
    table: dict[int, list[Run]] = {}
    for run in runs:
        table.setdefault(run.length, []).append(run)
    columns = {size: np.array([(r.bin, r.offset, r.copies, r.copies * r.bins) for r in own], np.int64).T for size, own in table.items()}

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths, ranks = batch.column("length").to_numpy(), batch.column("rank").to_numpy()
            sequence, offset = np.zeros(len(ranks), np.int64), np.zeros(len(ranks), np.int64)
            for size in np.unique(lengths).tolist():
                at = np.flatnonzero(lengths == size)
                first_bin, first_offset, copies, total = columns[size]
                ends = np.cumsum(total)
                own = np.searchsorted(ends, ranks[at], side="right")
                inside = ranks[at] - (ends - total)[own]
                sequence[at] = first_bin[own] + inside // copies[own]
                offset[at] = first_offset[own] + inside % copies[own] * size
            kept = batch.schema.names[:-1]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), pa.array(sequence), pa.array(offset)], [*kept, "sequence_id", "offset"])

    return fill


def pack(documents: DataFrame, *, capacity: int = 2048, tokenizer: str | None = None) -> DataFrame:
    """Pack all documents (``doc_id``, ``text``) into sequences of at most ``capacity`` tokens.

    Returns one row per piece: the columns of ``token_pieces``, ``sequence_id``
    and ``offset``, the piece's place in the sequence; sequences have no gaps.
    Repeated rows are packed as often as they occur. Other columns are ignored.
    """
    pieces = saved(token_pieces(documents, capacity=capacity, tokenizer=tokenizer), "pieces")
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}  # at most ``capacity`` rows
    ranked = with_running_total(pieces, "length", F.lit(1), ["doc_id", "piece"], "rank").select(*pieces.columns, "rank")
    id_type = pieces.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {id_type}, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long"
    return ranked.mapInArrow(_places(plan_bins(counts, capacity)), schema)


def packing_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of each document stands in sequences of 2048 tokens."""
    return pack(spark.read.parquet(f"{tables_dir}/documents.parquet"))
