"""An interpolated modified Kneser-Ney bigram model, counted in Spark and mapped into memory by the workers that score.

Words are 64-bit hashes. Tasks count the word pairs of their texts and deal them
out in parts. One task a part merges them and writes a file of sorted arrays into
the shared checkpoint folder; what a word's pairs add up to is merged by word in
the same way. Workers map the files they need, so a worker's memory does not grow
with the model. The folder must be mounted on all workers under the same path.

The number of parts grows with the texts. A part holds pairs by bits of both
words, so that the pairs of one very common word are spread over many parts.
Mapped files are closed at once: a worker may map more of them than it may hold open.
"""

from __future__ import annotations

import mmap
import os
import uuid
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache
from urllib.parse import urlparse

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedloom.llm.saved import saved
from feedloom.llm.words import Words, fold_case, mix, split_words, text_slices
from feedloom.session import new_work_dir

#: Bits of the first and of the second word that choose a part. More bits of the second word are added as texts grow.
FIRST_BITS, SECOND_BITS = 6, 2
#: Bits that choose the part of a single word; as many are added.
WORD_BITS = FIRST_BITS + SECOND_BITS
#: Bytes of text whose pairs a part holds at most, about. A task takes some eight times as much memory.
PART_BYTES = 16 << 20
#: Tokens that a task counts before it deals them out.
COUNT_TOKENS = 4_000_000
#: Parts that a task keeps mapped.
MAPPED_PARTS = 16_384
#: Stands after each text, and before each as well.
END = mix(np.array([2], np.uint64))[0]

_PAIR_STEP = np.uint64(0x9E3779B97F4A7C15)
#: What is kept of a word: its hash, its count, how many words stand before it, and how many follow it once, twice and more often.
_WORD_ROWS = 6
_DEALT = "part int, packed binary, sizes array<long>"
_DEALT_FIELDS = pa.schema([("part", pa.int32()), ("packed", pa.binary()), ("sizes", pa.list_(pa.int64()))])


def _tokens(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Tokens with an end after each text, and where each text begins."""
    ends = np.cumsum(words.counts)
    return np.insert(words.hash, ends, END), ends - words.counts + np.arange(words.rows)


def _before(tokens: np.ndarray) -> np.ndarray:
    """What stands before each token of whole texts: their last one is an end, and so is what stands before the first."""
    return np.roll(tokens, 1)


def _runs(*sorted_columns: np.ndarray) -> np.ndarray:
    """Where a new combination of values begins."""
    turns = np.ones(len(sorted_columns[0]), bool)
    turns[1:] = np.logical_or.reduce([c[1:] != c[:-1] for c in sorted_columns])
    return np.flatnonzero(turns)


def _summed(keys: np.ndarray, *columns: np.ndarray) -> np.ndarray:
    """Distinct keys in order, and the sums of each column."""
    order = np.argsort(keys)
    keys = keys[order]
    first = _runs(keys)
    return np.stack([keys[first], *(np.add.reduceat(c[order].astype(np.uint64), first) for c in columns)])


def _pair_keys(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    return first * _PAIR_STEP + second


def _pair_parts(first: np.ndarray, second: np.ndarray, bits: int) -> np.ndarray:
    bits += SECOND_BITS
    return ((first >> np.uint64(64 - FIRST_BITS)) << np.uint64(bits) | (second & np.uint64((1 << bits) - 1))).astype(np.int64)


def _word_parts(words: np.ndarray, bits: int) -> np.ndarray:
    return (words >> np.uint64(64 - WORD_BITS - bits)).astype(np.int64)


def _packed(columns: np.ndarray) -> bytes:
    """64-bit columns byte by byte, which compresses well; the first, in order, as differences."""
    columns = np.ascontiguousarray(np.vstack([np.diff(columns[0], prepend=np.uint64(0))[None], columns[1:]]), "<u8")
    return np.ascontiguousarray(columns.view(np.uint8).reshape(*columns.shape, 8).transpose(0, 2, 1)).tobytes()


def _unpacked(packed: pa.ChunkedArray, columns: int) -> np.ndarray:
    found = []
    for data in packed:
        planes = np.frombuffer(data.as_buffer(), np.uint8).reshape(columns, 8, -1)
        values = planes.transpose(0, 2, 1).copy().view("<u8")[:, :, 0]
        values[0] = np.cumsum(values[0], dtype=np.uint64)
        found.append(values)
    return np.concatenate(found, axis=1)


def _dealt(parts: np.ndarray, columns: np.ndarray) -> pa.RecordBatch:
    """One row for each part; ``parts`` are in order."""
    cuts = _runs(parts)
    packed = [_packed(columns[:, at:to]) for at, to in zip(cuts, [*cuts[1:], len(parts)], strict=True)]
    return pa.record_batch([pa.array(parts[cuts], pa.int32()), pa.array(packed, pa.binary()), pa.nulls(len(cuts), pa.list_(pa.int64()))], schema=_DEALT_FIELDS)


def _count(bits: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """For mapInArrow: how often each pair of words stands in the texts, dealt out in parts."""

    def deal(held: list[np.ndarray]) -> pa.RecordBatch:
        second = np.concatenate(held)
        held.clear()
        first = _before(second)
        order = np.lexsort((second, first))
        first, second = first[order], second[order]
        del order
        at = _runs(first, second)
        pairs = np.stack([first[at], second[at], np.diff(at, append=len(first)).astype(np.uint64)])
        parts = _pair_parts(pairs[0], pairs[1], bits)
        order = np.argsort(parts, kind="stable")
        return _dealt(parts[order], pairs[:, order])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            for _, data, bounds in text_slices(batch, "text"):
                held.append(_tokens(split_words(fold_case(data), bounds))[0])
                size += len(held[-1])
                if size >= COUNT_TOKENS:
                    yield deal(held)
                    size = 0
        if held:
            yield deal(held)

    return run


def _write(path: str, rows: np.ndarray) -> None:
    """Write the keys and values of a part, each file at once, so that a repeated task does no harm.

    Values take as many bytes as the largest needs.
    """
    for name, array in (("keys", rows[0]), ("values", rows[1:].astype(np.min_scalar_type(rows[1:].max())))):
        own = f"{path}.{uuid.uuid4().hex}"
        with open(own, "wb") as file:
            np.save(file, np.ascontiguousarray(array))
        os.replace(own, f"{path}.{name}.npy")


def _sizes(counts: np.ndarray, *more: int) -> pa.Table:
    """How many counts there are, how many are 1, 2, 3 and 4, and ``more``."""
    sizes = [len(counts), *(int((counts == k).sum()) for k in (1, 2, 3, 4)), *more]
    return pa.table([pa.array([-1], pa.int32()), pa.array([b""], pa.binary()), pa.array([sizes], pa.list_(pa.int64()))], schema=_DEALT_FIELDS)


def _write_pairs(folder: str, bits: int) -> Callable[[pa.Table], pa.Table]:
    """For applyInArrow: write a part's pairs; return its sizes, and what its pairs add up to for each word."""

    def run(table: pa.Table) -> pa.Table:
        first, second, n = _unpacked(table.column("packed"), 3)
        keys = _pair_keys(first, second)
        order = np.argsort(keys)
        at = _runs(keys[order])
        n, order = np.add.reduceat(n[order], at), order[at]
        _write(f"{folder}/pairs-{table.column('part')[0]}", np.stack([keys[order], n]))
        followed = _summed(first[order], n == 1, n == 2, n > 2)
        follows = _summed(second[order], n, np.ones(len(n), np.uint64))
        none = lambda rows, k: np.zeros((k, rows.shape[1]), np.uint64)
        both = np.hstack([np.vstack([follows, none(follows, 3)]), np.vstack([followed[:1], none(followed, 2), followed[1:]])])
        words = _summed(*both)
        return pa.concat_tables([pa.Table.from_batches([_dealt(_word_parts(words[0], bits), words)]), _sizes(n)])

    return run


def _write_words(folder: str) -> Callable[[pa.Table], pa.Table]:
    """For applyInArrow: write a part's words; return its sizes and number of tokens."""

    def run(table: pa.Table) -> pa.Table:
        words = _summed(*_unpacked(table.column("packed"), _WORD_ROWS))
        _write(f"{folder}/words-{table.column('part')[0]}", words)
        return _sizes(words[2], int(words[1].sum()))

    return run


def _discounts(n1: int, n2: int, n3: int, n4: int) -> np.ndarray:
    """What to take off counts of 0, 1, 2, and 3 or more."""
    if not n1:
        return np.array([0, 0.5, 0.5, 0.5])
    y = n1 / (n1 + 2 * n2)
    ratio = lambda a, b, k: k - (k + 1) * y * a / b if b else k * y
    return np.array([0.0, *(min(max(ratio(a, b, k), 0.05), k - 0.05) for k, (a, b) in enumerate(((n2, n1), (n3, n2), (n4, n3)), 1))])


@dataclass(frozen=True)
class Model:
    """Where the files of a model lie, and its sizes and discounts."""

    folder: str
    bits: int
    words: int
    pairs: int
    tokens: int
    pair_discounts: np.ndarray
    word_discounts: np.ndarray
    word_spread: float


def _map_array(path: str) -> np.ndarray:
    """An array file mapped into memory, without keeping the file open as ``np.load`` does."""
    with open(path, "rb") as file:
        np.lib.format.read_magic(file)
        shape, _, kind = np.lib.format.read_array_header_1_0(file)
        data = mmap.mmap(file.fileno(), 0, access=mmap.ACCESS_READ, trackfd=False)
        return np.frombuffer(data, kind, offset=file.tell()).reshape(shape)


def _mapped(path: str) -> tuple[np.ndarray, np.ndarray] | None:
    """The keys and values of a part, mapped into memory; None if the model has no such part."""
    if not os.path.exists(f"{path}.keys.npy"):
        return None
    return tuple(_map_array(f"{path}.{name}.npy") for name in ("keys", "values"))


def _look_up(mapped: Callable, files: str, values: int, parts: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """What the files hold for each key, 0 for unknown ones."""
    found = np.zeros((values, len(keys)), np.int64)
    order = np.lexsort((keys, parts))
    cuts = _runs(parts[order])
    for at, to in zip(cuts, [*cuts[1:], len(keys)], strict=True):
        own, part = order[at:to], mapped(f"{files}-{parts[order[at]]}")
        if part:
            place = np.minimum(np.searchsorted(part[0], keys[own]), len(part[0]) - 1)
            there = part[0][place] == keys[own]
            found[:, own[there]] = part[1][:, place[there]]
    return found


def _score(model: Model) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """For mapInArrow: (id, n_tokens, n_known, base_score, score) of each text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        mapped = lru_cache(MAPPED_PARTS)(_mapped)
        vocabulary, distinct = model.words + 1, max(1, model.pairs)
        for batch in batches:
            for rows, data, bounds in text_slices(batch, "text"):
                tokens, starts = _tokens(split_words(fold_case(data), bounds))
                seen, of = np.unique(tokens, return_inverse=True)
                count, contexts, *followers = _look_up(mapped, f"{model.folder}/words", _WORD_ROWS - 1, _word_parts(seen, model.bits), seen)
                base = np.log10((count + 0.1) / (model.tokens + 0.1 * vocabulary))
                low = model.word_spread / vocabulary + (contexts - model.word_discounts[np.minimum(contexts, 3)]) / distinct
                spread = sum(n * d for n, d in zip(followers, model.pair_discounts[1:], strict=True))
                before = _before(of)
                first = seen[before]
                n = _look_up(mapped, f"{model.folder}/pairs", 1, _pair_parts(first, tokens, model.bits), _pair_keys(first, tokens))[0]
                total = count[before]  # every occurrence of a word has one after it
                chance = np.where(total > 0, (n - model.pair_discounts[np.minimum(n, 3)] + spread[before] * low[of]) / np.maximum(total, 1), low[of])
                sums = [np.add.reduceat(x, starts) for x in ((count > 0)[of].astype(np.int64), base[of], np.log10(chance))]
                lengths = np.diff(starts, append=len(tokens))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id").slice(rows.start, len(starts)), pa.array(lengths), *map(pa.array, sums)],
                    ["id", "n_tokens", "n_known", "base_score", "score"],
                )

    return run


def _total_sizes(rows: DataFrame, n: int) -> list[int]:
    """Sums of the sizes that all parts returned."""
    return [x or 0 for x in rows.where("part = -1").agg(*(F.sum(F.col("sizes")[k]) for k in range(n))).first()]


def fit(documents: DataFrame, text_column: str = "text", *, part_bytes: int = PART_BYTES) -> Model:
    """Count a model over all ``documents``. Null texts count as empty."""
    place = urlparse(new_work_dir(documents.sparkSession, "language-model"))
    if place.scheme not in ("", "file"):
        raise ValueError("the checkpoint folder must be mounted on the workers, so that they can map the model into memory")
    os.makedirs(folder := place.path)
    texts = documents.select(F.col(text_column).alias("text"))
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    bits = max(0, (size // part_bytes).bit_length() - WORD_BITS)
    pairs = texts.mapInArrow(_count(bits), _DEALT).groupBy("part").applyInArrow(_write_pairs(folder, bits), _DEALT)
    pairs = saved(pairs, "word-statistics")
    words = saved(pairs.where("part >= 0").groupBy("part").applyInArrow(_write_words(folder), _DEALT), "word-sizes")
    n_pairs, *of_pairs = _total_sizes(pairs, 5)
    n_words, *of_words, tokens = _total_sizes(words, 6)
    discounts = _discounts(*of_words)
    kinds = [*of_words[:2], n_words - sum(of_words[:2])]
    spread = float(np.dot(discounts[1:], kinds)) / n_pairs if n_pairs else 1.0
    return Model(folder, bits, n_words, n_pairs, tokens, _discounts(*of_pairs), discounts, spread)


def score(documents: DataFrame, model: Model, *, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The log10 probability of each text under ``model``.

    A to Z are lower-cased, and each text ends with an end token. Returns the
    id, ``n_tokens``, ``n_known`` (tokens that the model has counted),
    ``base_score`` (by single words with 0.1 added to each count) and ``score``.
    Perplexity is ``10 ** (-score / n_tokens)``. A null text counts as empty.
    """
    texts = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    schema = f"id {texts.schema['id'].dataType.simpleString()}, n_tokens long, n_known long, base_score double, score double"
    return texts.mapInArrow(_score(model), schema).withColumnRenamed("id", id_column)


def perplexity_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores of all documents under a model of nine tenths of them."""
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 10 == 0
    model = fit(documents.filter(~held_out))
    return score(documents, model).withColumn("held_out", held_out).withColumn("train_tokens", F.lit(model.tokens).cast("long"))
