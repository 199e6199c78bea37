"""Mixing sources to target weights in blocks of words.

Each source's words are laid end to end and cut into blocks of ``BLOCK_WORDS``.
An output shard draws how many blocks it takes from each source. The draws are
multinomial, given that all shards together take each source's target number.
A source's slots are numbered through all shards; a pseudorandom permutation of
its block numbers says which block each slot gets. Each block is used once
before any is used again.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from feedloom.llm.running import with_running_total
from feedloom.llm.saved import saved
from feedloom.llm.words import mix as scramble

BLOCK_WORDS = 64
SHARD_BLOCKS = 4096
#: Shards that one task draws.
TASK_SHARDS = 8
WORD = r"[^\x20\x09-\x0D]+"


def targets(sizes: list[int], weights: list[float], total: float, limit: float = 2.0) -> list[float]:
    """Share ``total`` by weight; no share exceeds ``limit`` times its size, and what is over is shared anew."""
    shares, free = [0.0] * len(sizes), set(range(len(sizes)))
    while free:
        left = total - sum(share for k, share in enumerate(shares) if k not in free)
        unit = left / sum(weights[k] for k in free)
        full = {k for k in free if weights[k] * unit > limit * sizes[k]}
        for k in full or free:
            shares[k] = limit * sizes[k] if full else weights[k] * unit
        free = free - full if full else set()
    return shares


def _drawn(rng: np.random.Generator, good: int, others: int, size: int) -> int:
    """How many of ``size`` things drawn without repeats from good ones and others are good."""
    total = good + others
    if not size or not good:
        return 0
    if total < 1_000_000_000:  # as many as the library's exact draw takes
        return int(rng.hypergeometric(good, others, size))
    share = good / total
    spread = (size * share * (1 - share) * (total - size) / (total - 1)) ** 0.5  # for so many, a normal curve is as good
    return min(max(round(rng.normal(size * share, spread)), size - others, 0), good, size)


@dataclass(frozen=True)
class Mixture:
    """For each source: how many blocks it has and how many slots it fills."""

    blocks: tuple[int, ...]
    slots: tuple[int, ...]
    seed: int = 0

    @property
    def shards(self) -> int:
        return -(-sum(self.slots) // SHARD_BLOCKS)

    def draw(self, shard: int) -> tuple[np.ndarray, np.ndarray]:
        """The first slot and the number of slots that a shard takes of each source.

        All slots are split in two halves again and again, at random by a seed
        of the place, down to this shard. So each shard can be drawn alone.
        """
        counts, before = np.array(self.slots, np.int64), np.zeros(len(self.slots), np.int64)
        first, last = 0, self.shards
        while last - first > 1:
            middle = (first + last) // 2
            rng = np.random.default_rng([self.seed, first, last])
            size = (middle - first) * SHARD_BLOCKS
            left, total = np.zeros_like(counts), int(counts.sum())
            for k, n in enumerate(counts.tolist()):  # source by source: hypergeometric draws from what remains
                left[k] = _drawn(rng, n, total - n, size)
                size, total = size - int(left[k]), total - n
            if shard < middle:
                counts, last = left, middle
            else:
                counts, before, first = counts - left, before + left, middle
        return before, counts

    def block_of(self, source: int, slots: np.ndarray) -> np.ndarray:
        """The block that each slot of a source gets: a keyed permutation of the block numbers, walked until in range."""
        n = self.blocks[source]
        half = max(1, (max(n - 1, 1).bit_length() + 1) // 2)
        mask = np.uint64((1 << half) - 1)

        def shuffle(values: np.ndarray) -> np.ndarray:
            left, right = values >> np.uint64(half), values & mask
            for turn in range(4):
                key = np.uint64((self.seed * 1009 + source) * 8 + turn + 1)
                left, right = right, left ^ (scramble(right + (key << np.uint64(40))) & mask)
            return (left << np.uint64(half)) | right

        found = shuffle((slots % n).astype(np.uint64))
        while (outside := found >= n).any():
            found[outside] = shuffle(found[outside])
        return found.astype(np.int64)


def _shard_slots(mixture: Mixture):
    """For mapInPandas over shard numbers: the source and block of each slot."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for shard in batch["id"].tolist():
                for source, (first, n) in enumerate(zip(*mixture.draw(shard), strict=True)):
                    if n:
                        yield pd.DataFrame({"shard": shard, "source_no": source, "block": mixture.block_of(source, np.arange(first, first + n))})

    return run


def mix_sources(documents: DataFrame, *, weights: tuple[float, ...] = (3, 1, 2), share: float = 1.5, limit: float = 2.0, seed: int = 0) -> tuple[DataFrame, DataFrame]:
    """Draw blocks of ``documents`` (``doc_id``, ``text``, ``source``) so that sources meet their target weights.

    Sources in code point order, null last, weigh ``weights``, repeating. They
    share ``share`` times all words; see ``targets`` for the ``limit``. There is
    one weight a source, so the totals by source are read by the driver.

    Returns two tables. The first has a row for each input row: doc_id,
    ``source``, ``size`` (words; 0 for null text), ``source_size``, ``target``
    and ``taken``, the words of it that the mix takes, repeats counted. The
    second has the stretches taken: doc_id, ``text_hash`` (xxhash64), ``first`` and
    ``last`` word, and ``uses``. Rows that repeat a doc_id or have none count as
    further text of their source.
    Equal inputs and seeds give equal mixes. Other columns are ignored.
    """
    spark = documents.sparkSession
    sizes = documents.select("doc_id", "source", F.xxhash64("text").alias("text_hash"), F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"))
    sizes = saved(sizes, "sizes")
    sources = sorted(((r["source"], r["size"]) for r in sizes.groupBy("source").agg(F.sum("size").alias("size")).collect()), key=lambda s: (s[0] is None, s[0] or ""))
    totals = [size for _, size in sources]
    aims = targets(totals, [weights[k % len(weights)] for k in range(len(sources))], share * sum(totals), limit) if sum(totals) else [0.0] * len(sources)
    blocks = [-(-size // BLOCK_WORDS) for size in totals]
    slots = [round(aim * n / size) if size else 0 for aim, n, size in zip(aims, blocks, totals, strict=True)]
    mixture = Mixture(tuple(blocks), tuple(slots), seed)

    table = [(k, name, size, aim) for k, ((name, size), aim) in enumerate(zip(sources, aims, strict=True))]
    named = spark.createDataFrame(table, "source_no int, name string, source_size long, target double")
    laid = sizes.join(F.broadcast(named), F.col("source").eqNullSafe(F.col("name"))).drop("name")
    laid = saved(with_running_total(laid, "source_no", F.col("size"), ["doc_id", "text_hash"], "start"), "laid-out")

    used = spark.range(0, mixture.shards, 1, -(-mixture.shards // TASK_SHARDS) or 1).mapInPandas(_shard_slots(mixture), "shard long, source_no int, block long")
    used = used.groupBy("source_no", "block").agg(F.count("*").alias("uses"))
    cut = laid.filter("size > 0").select(
        "doc_id", "text_hash", "source_no", "start", "size", F.explode(F.sequence(F.expr(f"start div {BLOCK_WORDS}"), F.expr(f"(start + size - 1) div {BLOCK_WORDS}"))).alias("block")
    )
    first, last = F.greatest(F.col("block") * BLOCK_WORDS - F.col("start"), F.lit(0)), F.least((F.col("block") + 1) * BLOCK_WORDS - F.col("start"), "size")
    # Spark takes the slots for few, as they come from a short range; the hint keeps it from broadcasting them.
    taken = cut.join(used.hint("merge"), ["source_no", "block"]).select("doc_id", "text_hash", "start", "source_no", first.alias("first"), last.alias("last"), "uses")
    # A source and a start name one row that has words; rows without any share the start of the next one.
    sums = taken.groupBy("source_no", "start").agg(F.sum((F.col("last") - F.col("first")) * F.col("uses")).alias("taken")).withColumn("worded", F.lit(True))
    report = laid.withColumn("worded", F.col("size") > 0).join(sums, ["source_no", "start", "worded"], "left")
    counted = F.coalesce("taken", F.lit(0)).cast("long").alias("taken")
    return report.select("doc_id", "source", "size", "source_size", "target", counted), taken.select("doc_id", "text_hash", "first", "last", "uses")


def mixing_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document the mix takes."""
    return mix_sources(spark.read.parquet(f"{tables_dir}/documents.parquet"))[0].drop("source")


@F.pandas_udf(StringType())
def _stretches(texts: pd.Series, spans: pd.Series) -> pd.Series:
    """The given stretches of words, with the white space inside each."""

    def cut(text: str, own) -> str:
        words = [m.span() for m in re.finditer(WORD, text)]
        runs: list[list[int]] = []
        for first, last in sorted((s["first"], s["last"]) for s in own):
            if runs and runs[-1][1] == first:
                runs[-1][1] = last
            else:
                runs.append([first, last])
        if runs == [[0, len(words)]]:
            return text
        return "\n".join(text[words[a][0] : words[b - 1][1]] for a, b in runs)

    return pd.Series([cut(t, s) for t, s in zip(texts, spans, strict=True)])


def mixed_documents(documents: DataFrame) -> DataFrame:
    """The mix itself, with the columns of ``documents``: what is taken of each document, and once more what is taken twice.

    A document that the mix takes in part keeps the stretches taken; ``n_chars``
    is counted anew where it exists. Documents without words are left out. What is
    taken of rows that share both doc_id and text stands under one of them.
    """
    key = [F.coalesce(F.col("doc_id").cast("long"), F.lit(-1)).alias("_id")]  # with the text's hash, an id of -1 and none mean the same text
    spans = mix_sources(documents)[1].withColumn("pass", F.explode(F.sequence(F.lit(1), F.col("uses").cast("int"))))
    spans = spans.groupBy(*key, F.col("text_hash").alias("_hash"), "pass").agg(F.collect_list(F.struct("first", "last")).alias("_spans"))
    rows = documents.select(*key, F.xxhash64("text").alias("_hash"), *documents.columns)
    one = F.row_number().over(Window.partitionBy("_id", "_hash").orderBy("_id")) == 1  # dealt out as the join needs it: texts move once
    mixed = rows.withColumn("_one", one).filter("_one").join(spans, ["_id", "_hash"]).withColumn("text", _stretches("text", "_spans"))
    if "n_chars" in documents.columns:
        mixed = mixed.withColumn("n_chars", F.length("text").cast(documents.schema["n_chars"].dataType))
    return mixed.select(documents.columns)
