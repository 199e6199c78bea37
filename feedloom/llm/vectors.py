"""Approximate nearest neighbours with a permutation index.

A vector is known by the order in which it sees a fixed set of pivots, nearest
first. Vectors with like orders are near each other. Each vector is posted in
the inverted file of its nearest pivot. A query reads the files of its
``PROBES`` nearest pivots, ranks what is posted there by the footrule distance
between the orders, and compares the vectors themselves for the best
``RERANK_SHARE`` of each file. Copies of a vector see the same order; of these
the smallest ids are compared first, as they also win between equal scores.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Vectors taken as pivots: a bounded sample, those with the least hashes of their ids.
PIVOTS = 128
PROBES = 96
RERANK_SHARE = 0.3
#: Vectors of a file that one task ranks; a larger file is cut into blocks.
BLOCK_ROWS = 2000


def _units(column: pa.Array) -> np.ndarray:
    """Vectors of equal length as rows of length 1, in double precision."""
    rows = np.array(column.to_pylist(), np.float64)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _post(pivots: np.ndarray):
    """For mapInArrow: the pivots of each vector, nearest first, and its rank of each pivot."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            order = np.argsort(-(_units(batch.column("vector")) @ pivots.T), axis=1, kind="stable")
            ranks = np.argsort(order, axis=1).astype(np.int16)
            found = [pa.array(list(x), pa.list_(kind)) for x, kind in ((order.astype(np.int32), pa.int32()), (ranks, pa.int16()))]
            yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("vector"), *found], ["id", "vector", "pivots", "ranks"])

    return run


def _search(k: int):
    """For mapInArrow over rows sorted by file, block and query: the best ``k`` of each block for each query."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, parts, block = None, [], None
        for batch in batches:
            keys = np.stack([batch.column(c).to_numpy() for c in ("file", "block", "query")])
            turns = np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(axis=0)) + 1
            for at, to in zip([0, *turns.tolist()], [*turns.tolist(), batch.num_rows], strict=True):
                if at == to:
                    continue
                rows = batch.slice(at, to - at)
                own = (rows.column("id").to_numpy(), _units(rows.column("vector")), np.array(rows.column("ranks").to_pylist(), np.int16))
                if (here := (keys[0, at], keys[1, at])) != key:
                    key, parts, block = here, [], None
                if not keys[2, at]:
                    parts.append(own)
                    continue
                if not parts:
                    continue
                if block is None:
                    block = tuple(np.concatenate(x) for x in zip(*parts, strict=True))
                    block = tuple(x[np.argsort(block[0], kind="stable")] for x in block)
                ids, vectors, ranks = block
                take = min(len(ids), max(4 * k, int(len(ids) * RERANK_SHARE)))
                queries, found, scores = [], [], []
                for id_, vector, order in zip(*own, strict=True):
                    footrule = np.abs(ranks - order).sum(axis=1, dtype=np.int64)
                    near = np.argpartition(footrule * len(ids) + np.arange(len(ids)), take - 1)[:take]
                    near = near[ids[near] != id_]
                    score = np.einsum("ij,j->i", vectors[near], vector)  # equal rows get equal scores, which a matrix product does not promise
                    best = np.lexsort((ids[near], -score))[:k]
                    queries += [id_] * len(best)
                    found.append(ids[near][best])
                    scores.append(score[best])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(queries, pa.int64()), pa.array(np.concatenate(found), pa.int64()), pa.array(np.concatenate(scores))],
                    ["query_id", "vec_id", "score"],
                )

    return run


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, *, k: int = 5, id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """The ``k`` nearest ``vectors`` found for each of ``queries``, by cosine.

    Both tables have an integer id and an array of numbers, all of one length. A
    query never finds the row with its own id. Null and zero vectors, vectors
    with null or non-finite parts, and rows without id take no part.

    Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``, the cosine
    in double precision; equal scores are ordered by id.
    """

    def clean(rows: DataFrame) -> DataFrame:
        rows = rows.select(F.col(id_column).cast("long").alias("id"), F.col(vector_column).cast("array<double>").alias("vector"))
        finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        return rows.filter(F.col("id").isNotNull() & finite & F.exists("vector", lambda x: x != 0))

    vectors, queries = clean(vectors), clean(queries)
    sample = vectors.select("vector").orderBy(F.xxhash64("id"), "id").limit(PIVOTS).collect()
    pivots = np.array([r["vector"] for r in sample] or [[0.0]], np.float64)
    pivots = pivots / np.maximum(np.linalg.norm(pivots, axis=1, keepdims=True), 1e-300)
    schema = "id long, vector array<double>, pivots array<int>, ranks array<short>"
    posted = vectors.mapInArrow(_post(pivots), schema).select("id", "vector", "ranks", F.col("pivots")[0].alias("file"))
    asked = queries.mapInArrow(_post(pivots), schema).select("id", "vector", "ranks", F.explode(F.slice("pivots", 1, PROBES)).alias("file"))
    sizes = F.broadcast(posted.groupBy("file").agg(F.ceil(F.count("*") / BLOCK_ROWS).cast("int").alias("blocks")))  # a row for each pivot at most
    posted = posted.join(sizes, "file").withColumn("block", F.pmod(F.hash("id"), "blocks")).withColumn("query", F.lit(0))
    asked = asked.join(sizes, "file").withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).withColumn("query", F.lit(1))
    rows = posted.unionByName(asked).drop("blocks").repartition("file", "block").sortWithinPartitions("file", "block", "query")
    found = rows.mapInArrow(_search(k), "query_id long, vec_id long, score double")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def neighbour_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five nearest embeddings of every fiftieth one."""
    vectors = spark.read.parquet(f"{tables_dir}/embeddings.parquet").select("vec_id", "embedding")
    return nearest_neighbours(vectors, vectors.filter(F.col("vec_id") % 50 == 0))
