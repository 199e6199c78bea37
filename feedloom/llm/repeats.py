"""Removal of word passages that repeat across documents, by de Bruijn graph compaction.

The edges of the graph are runs of ``k`` consecutive words. A repeated passage
is a path through the graph along which nothing branches: all documents on it
go the same way. The steps:

1. Each document is cut into paths: stretches of consecutive edges that share
   the same least ``SEED_WORDS``-word run (their seed). Equal passages are cut
   alike, so a long repeat costs one row a path instead of one row an edge.
2. Paths meet on their seed. A path that an earlier document has as a whole is
   compacted: its edges need no further look.
3. Where documents with the same seed branch, only the edges of the first
   occurrence of each path are compared one by one.
4. The source coordinates of all repeats meet the text again, and cover words.

Matches are on 112 or more bits of hashes of the words. A seed or edge that very many
documents share is aggregated before it is joined, and Spark splits skewed joins.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedloom.llm.saved import saved
from feedloom.llm.words import mix, run_hashes, split_words, text_slices

#: Words of the runs by which paths are cut and matched.
SEED_WORDS = 5


def _paths(k: int):
    """For mapInArrow: the paths of each document as (seed, path, id, first edge, edges)."""
    seed_words = min(SEED_WORDS, k)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("id")
            for rows, data, bounds in text_slices(batch, "text"):
                words = split_words(data, bounds)
                edges = len(words.hash) - k + 1
                if edges < 1:
                    continue
                at = np.arange(edges + k - seed_words)
                seeds = run_hashes(words.hash, at, at + seed_words)
                least, seed_at = seeds[:edges].copy(), np.arange(edges)
                for shift in range(1, k - seed_words + 1):
                    lower = seeds[shift : shift + edges] < least
                    least[lower] = seeds[shift : shift + edges][lower]
                    seed_at[lower] = np.flatnonzero(lower) + shift
                inside = words.row[:edges] == words.row[k - 1 :]
                turns = np.ones(edges, bool)
                turns[1:] = (seed_at[1:] != seed_at[:-1]) | ~inside[:-1]
                first = np.flatnonzero(turns & inside)
                if not len(first):
                    continue
                ends = np.append(np.flatnonzero(turns | ~inside), edges)
                last = ends[np.searchsorted(ends, first, side="right")]
                starts = np.cumsum(words.counts) - words.counts
                row = words.row[first]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array((least[first] >> np.uint64(16)).view(np.int64)),
                        pa.array(run_hashes(words.hash, first, last + k - 1).view(np.int64)),
                        ids.slice(rows.start, rows.stop - rows.start).take(pa.array(row)),
                        pa.array((first - starts[row]).astype(np.int32)),
                        pa.array((last - first).astype(np.int32)),
                    ],
                    ["seed", "path", "id", "first", "edges"],
                )

    return run


def _edges(k: int):
    """For mapInArrow: the edges of the listed paths, as (edge, check, id, first)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(batch.column("paths").is_valid())
            ids, paths = batch.column("id"), batch.column("paths").to_pylist()
            for rows, data, bounds in text_slices(batch, "text"):
                words = split_words(data, bounds)
                starts = np.cumsum(words.counts) - words.counts
                listed = [(row, starts[row] + p["first"], p["edges"]) for row, own in enumerate(paths[rows]) for p in own]
                row, first, edges = np.array(listed, np.int64).reshape(-1, 3).T
                at = np.repeat(first - np.cumsum(edges) + edges, edges) + np.arange(edges.sum())
                row = np.repeat(row, edges)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(run_hashes(words.hash, at, at + k).view(np.int64)),
                        pa.array(run_hashes(mix(words.hash), at, at + k).view(np.int64)),
                        ids.slice(rows.start, rows.stop - rows.start).take(pa.array(row)),
                        pa.array((at - starts[row]).astype(np.int32)),
                    ],
                    ["edge", "check", "id", "first"],
                )

    return run


def repeated_spans(documents: DataFrame, *, k: int = 13, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Passages of ``k`` or more words that also stand in a document with a smaller id.

    Returns ``id``, ``first`` and ``last`` (word numbers from 0, ``last``
    exclusive); spans may overlap, and together cover exactly the repeated
    words. Null and short texts have none, nor have rows with a null id. Rows
    that repeat an id are one document to this function only if their texts
    are equal. Other columns are ignored.
    """
    texts = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    id_type = texts.schema["id"].dataType.simpleString()
    paths = texts.filter("id IS NOT NULL").mapInArrow(_paths(k), f"seed long, path long, id {id_type}, first int, edges int")
    seed, path = Window.partitionBy("seed"), Window.partitionBy("seed", "path")
    paths = (
        paths.withColumn("compacted", F.min("id").over(path) < F.col("id"))
        .withColumn("branches", F.min("path").over(seed) != F.max("path").over(seed))
        .filter("compacted OR branches")
    )
    paths = saved(paths.select("id", "first", "edges", "compacted"), "repeated-paths")
    compacted = paths.filter("compacted").select("id", "first", (F.col("first") + F.col("edges") + (k - 1)).alias("last"))
    branching = paths.filter("NOT compacted").groupBy("id").agg(F.collect_list(F.struct("first", "edges")).alias("paths"))
    # A left join, as where the spans meet the texts again: Spark then shuffles the texts once for both.
    edges = texts.join(branching.hint("shuffle_hash"), "id", "left").mapInArrow(_edges(k), f"edge long, check long, id {id_type}, first int")
    edges = edges.withColumn("edge_id", F.min("id").over(Window.partitionBy("edge", "check"))).filter("edge_id < id")
    return compacted.unionByName(edges.select("id", "first", (F.col("first") + k).alias("last")))


def _without_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For mapInArrow: drop the words that spans cover."""
    for batch in batches:
        texts, spans = batch.column("text").to_pylist(), batch.column("spans").to_pylist()
        totals, removed, kept_texts = [], [], []
        for text, own in zip(texts, spans, strict=True):
            words = (text or "").encode().split()
            totals.append(len(words))
            if own:
                depth = np.zeros(len(words) + 1, np.int64)
                np.add.at(depth, [s["first"] for s in own], 1)
                np.subtract.at(depth, [s["last"] for s in own], 1)
                words = list(compress(words, (np.cumsum(depth[:-1]) == 0).tolist()))
            removed.append(totals[-1] - len(words))
            kept_texts.append(b" ".join(words))
        yield pa.RecordBatch.from_arrays(
            [batch.column("id"), pa.array(totals, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept_texts, pa.binary()).cast(pa.string())],
            ["id", "n_words", "n_removed", "kept_text"],
        )


def remove_repeats(documents: DataFrame, *, k: int = 13, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Each document without the words that repeat an earlier document's passages.

    Returns the id, ``n_words``, ``n_removed`` (long) and ``kept_text``: the
    words that stay, joined by one space. Every input row gives one row; a null
    or empty text gives zero words and an empty text.
    """
    spans = repeated_spans(documents, k=k, id_column=id_column, text_column=text_column)
    spans = spans.groupBy("id").agg(F.collect_list(F.struct("first", "last")).alias("spans"))
    texts = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    id_type = texts.schema["id"].dataType.simpleString()
    kept = texts.join(spans.hint("shuffle_hash"), "id", "left")
    return kept.mapInArrow(_without_spans, f"id {id_type}, n_words long, n_removed long, kept_text string").withColumnRenamed("id", id_column)


def repeat_removal_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document repeat an earlier one, and the digest of what stays."""
    kept = remove_repeats(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
