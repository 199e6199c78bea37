"""Near duplicates by word shingles: an LSH forest finds candidates, full sets confirm links.

1. Each document's distinct shingles give a set hash and a signature of
   ``ORDERS * DEPTH`` minimum hashes. Documents with equal sets are settled at
   once; what follows works on one of each.
2. The forest sorts the signatures in ``ORDERS`` different orders. Documents
   that agree in the first ``DEPTH`` values of an order form a region; inside
   it they are sorted by the values that follow, so the neighbour has the
   longest common prefix, as deep as the region needs. Each document is first
   compared with the neighbour that it meets in most orders.
3. Neighbours settle most regions. Where a region still holds several groups,
   all its other members are compared too: first by signature, then by set.

Two documents at a similarity of 0.8 share no region with a probability of
``(1 - 0.8 ** DEPTH) ** ORDERS``, under 3 in 100,000. Regions and groups of any
size are compared in blocks of ``BLOCK_ROWS`` that different tasks take.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedloom.llm.components import connected_components
from feedloom.llm.saved import saved
from feedloom.llm.slots import slot_map, with_flag
from feedloom.llm.words import byte_rows, fold_case, mix, run_hashes, split_words, text_slices

ORDERS, DEPTH = 20, 4
BLOCK_ROWS = 1000
#: Signatures this far below the threshold are not compared in full: over four standard deviations of the estimate.
SIGNATURE_MARGIN = 0.2

_SEEDS = mix(np.arange(1, ORDERS * DEPTH + 1, dtype=np.uint64)) | np.uint64(1)


def shingle_sets(batch: pa.RecordBatch, size: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each row's ``text``."""
    for _, data, bounds in text_slices(batch, "text"):
        words = split_words(fold_case(data), bounds)
        ends = np.cumsum(words.counts)
        first = np.arange(len(words.hash))
        shingles = run_hashes(words.hash, first, np.minimum(first + size, len(first)))
        for end, count in zip(ends.tolist(), words.counts.tolist(), strict=True):
            if count >= size:
                yield np.unique(shingles[end - count : end - size + 1])
            elif count:
                yield run_hashes(words.hash, np.array([end - count]), np.array([end]))
            else:
                yield np.zeros(0, np.uint64)


def _sketch(size: int):
    """For mapInArrow: (id, n_shingles, set_hash, signature) of each document; no hashes for an empty set."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, 500):
                batch = whole.slice(at, 500)
                sets = list(shingle_sets(batch, size))
                counts = np.array([len(s) for s in sets])
                full = counts > 0
                signature, digest = np.zeros((len(sets), len(_SEEDS)), np.uint32), np.zeros((len(sets), 2), np.uint64)
                if full.any():
                    values = np.concatenate(sets)
                    starts = (np.cumsum(counts) - counts)[full]
                    for k, seed in enumerate(_SEEDS):
                        signature[full, k] = np.minimum.reduceat((((values ^ seed) * seed) >> np.uint64(32)).astype(np.uint32), starts)
                    for k in range(2):
                        digest[full, k] = np.add.reduceat(mix(values + _SEEDS[k]), starts)
                none = pa.scalar(None, pa.binary())
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("id"),
                        pa.array(counts.astype(np.int64)),
                        *(pa.compute.if_else(pa.array(full), byte_rows(x), none) for x in (digest, signature)),
                    ],
                    ["id", "n_shingles", "set_hash", "signature"],
                )

    return run


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[tuple[int, int], bool, pa.RecordBatch]]:
    """Rows sorted by (place, block, query) in runs: the key, whether these are queries, and the rows."""
    for batch in batches:
        keys = np.stack([batch.column(c).to_numpy(zero_copy_only=False).astype(np.int64) for c in ("place", "block", "query")])
        turns = np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(axis=0)) + 1
        for at, to in zip([0, *turns.tolist()], [*turns.tolist(), batch.num_rows], strict=True):
            if to > at:
                yield (int(keys[0, at]), int(keys[1, at])), bool(keys[2, at]), batch.slice(at, to - at)


def _unsettled(least: float):
    """For mapInArrow: queries whose signature is like one of another group in the place, as (id, place)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, parts, members, groups = None, [], None, None
        for at, query, rows in _runs(batches):
            signatures = np.frombuffer(b"".join(rows.column("signature").to_pylist()), np.uint32).reshape(rows.num_rows, -1)
            own = rows.column("component").to_numpy()
            if at != key:
                key, parts, members = at, [], None
            if not query:
                parts.append((signatures, own))
                continue
            if members is None:
                members, groups = (np.concatenate(x) for x in zip(*parts, strict=True)) if parts else (signatures[:0], own[:0])
            like = [((members == one).mean(axis=1)[groups != group] >= least).any() for one, group in zip(signatures, own, strict=True)]
            yield pa.RecordBatch.from_arrays([rows.column(c).filter(pa.array(like)) for c in ("id", "place")], ["id", "place"])

    return run


class _Index:
    """Shingle sets by shingle, to count what each shares with a query."""

    def __init__(self, ids: list[int], groups: list[int], sets: list[np.ndarray]):
        self.ids, self.groups, self.sizes = np.array(ids), np.array(groups), np.array([len(s) for s in sets])
        values = np.concatenate(sets)
        order = np.argsort(values, kind="stable")
        self.values, self.owner = values[order], np.repeat(np.arange(len(sets)), self.sizes)[order]

    def links(self, query: np.ndarray, group: int, percent: int) -> list[tuple[int, int]]:
        """Sets outside ``group`` whose similarity with the query reaches ``percent``: one (id, group) of each other group."""
        first, last = np.searchsorted(self.values, query, "left"), np.searchsorted(self.values, query, "right")
        n = last - first
        at = np.repeat(first - np.cumsum(n) + n, n) + np.arange(n.sum())
        shared = np.bincount(self.owner[at], minlength=len(self.sizes))
        near = (100 * shared >= percent * (self.sizes + len(query) - shared)) & (self.groups != group)
        groups, first = np.unique(self.groups[near], return_index=True)
        return list(zip(self.ids[near][first].tolist(), groups.tolist(), strict=True))


class _Joined:
    """Groups that links have joined so far."""

    def __init__(self) -> None:
        self.parent: dict[int, int] = {}

    def root(self, group: int) -> int:
        while (above := self.parent.get(group, group)) != group:
            self.parent[group] = group = self.parent.get(above, above)
        return group

    def join(self, a: int, b: int) -> bool:
        """Join two groups; false if they already were."""
        a, b = self.root(a), self.root(b)
        self.parent[a] = b
        return a != b


def _confirm(size: int, percent: int):
    """For mapInArrow: true links between queries and other groups of their place, as (id, other).

    A link between groups that earlier links of the block already join is left
    out, as it changes no component.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, ids, groups, sets, index, joined = None, [], [], [], None, _Joined()
        for at, query, rows in _runs(batches):
            own, components = rows.column("id").to_pylist(), rows.column("component").to_pylist()
            if at != key:
                key, ids, groups, sets, index, joined = at, [], [], [], None, _Joined()
            if not query:
                ids += own
                groups += components
                sets += shingle_sets(rows, size)
            elif ids:
                index = index or _Index(ids, groups, sets)
                asked = zip(own, components, shingle_sets(rows, size), strict=True)
                found = [(i, o) for i, g, s in asked for o, h in index.links(s, g, percent) if joined.join(g, h)]
                if found:
                    yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in zip(*found, strict=True)], ["id", "other"])

    return run


def _side_by_side(queries: DataFrame, members: DataFrame, details: DataFrame) -> DataFrame:
    """Queries and members (id, place) of each place with their ``details``, ready for a comparison.

    A place with many members is cut into blocks of about ``BLOCK_ROWS``, and
    its queries go to every block. Members come first in each block.
    """
    blocks = members.groupBy("place").agg(F.ceil(F.count("*") / BLOCK_ROWS).cast("int").alias("blocks"))
    rows = queries.select("id", "place", F.lit(1).alias("query")).union(members.select("id", "place", F.lit(0)))
    block = F.when(F.col("query") == 1, F.sequence(F.lit(0), F.col("blocks") - 1)).otherwise(F.array(F.pmod(F.hash("id"), "blocks")))
    rows = rows.join(blocks, "place").withColumn("block", F.explode(block)).drop("blocks").join(details, "id")
    return rows.repartition("place", "block").sortWithinPartitions("place", "block", "query")


def _true_links(texts: DataFrame, queries: DataFrame, members: DataFrame, size: int, percent: int) -> DataFrame:
    """Compare the full shingle sets of queries with those of each place's members."""
    ids = queries.select("id").union(members.select("id"))
    needed = with_flag(texts, F.col("id"), slot_map(ids, F.col("id")), "needed").filter("needed").drop("needed")
    return _side_by_side(queries, members, needed).mapInArrow(_confirm(size, percent), "id long, other long")


def _forest(distinct: DataFrame) -> DataFrame:
    """All members of each region of two or more, as (id, place, neighbour); a region's first member has no neighbour."""
    ring = F.concat("signature", "signature")
    width = 4 * DEPTH
    forest = distinct.select("id", F.posexplode(F.array(*(F.substring(ring, width * k + 1, 2 * width) for k in range(ORDERS)))).alias("order", "values"))
    forest = forest.select("id", F.xxhash64("order", F.substring("values", 1, width)).alias("place"), F.substring("values", width + 1, width).alias("rest"))
    region = Window.partitionBy("place").orderBy("rest", "id")
    forest = forest.withColumn("neighbour", F.lag("id").over(region)).withColumn("next", F.lead("id").over(region))
    return forest.filter("neighbour IS NOT NULL OR next IS NOT NULL").select("id", "place", "neighbour")


def near_duplicates(
    documents: DataFrame, *, shingle_words: int = 5, percent: int = 80, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Group documents that are linked through near copies.

    Two documents are linked if their sets of ``shingle_words``-word shingles
    (A to Z lower-cased) share at least ``percent`` in a hundred of their union.
    A shorter text is one shingle as a whole; a null or wordless text has none
    and is linked with nothing.

    Returns one row per input row with a non-null integer id: the id,
    ``n_shingles`` (long) and ``component_id``, the smallest id reachable over
    links. Rows that repeat an id count as one document. Other columns are ignored.
    """
    texts = documents.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text")).filter("id IS NOT NULL")
    sketches = saved(texts.mapInArrow(_sketch(shingle_words), "id long, n_shingles long, set_hash binary, signature binary"), "sketches")
    sets = sketches.filter("n_shingles > 0").groupBy("set_hash", "n_shingles").agg(F.min(F.struct("id", "signature")).alias("one"))
    distinct = saved(sets.select("set_hash", "n_shingles", "one.*"), "distinct-sets")

    forest = saved(_forest(distinct), "forest")

    meetings = forest.filter("neighbour IS NOT NULL AND neighbour != id").groupBy("id", "neighbour").agg(F.count("*").alias("orders"))
    nearest = saved(meetings.groupBy("id").agg(F.max(F.struct("orders", -F.col("neighbour"))).alias("best")).select("id", (-F.col("best.col2")).alias("place")), "nearest")
    links = saved(_true_links(texts.withColumn("component", F.col("id")), nearest, nearest.select(F.col("place").alias("id"), "place").distinct(), shingle_words, percent), "links")

    groups = connected_components(links)
    grouped = distinct.select("id", "signature").join(groups, "id", "left").withColumn("component", F.coalesce("component", "id"))
    grouped = saved(grouped, "first-groups")
    members = forest.select("id", "place").join(grouped.select("id", "component"), "id")
    sizes = members.groupBy("place", "component").agg(F.count("*").alias("n"))
    mixed = sizes.groupBy("place").agg(F.max(F.struct("n", "component")).alias("largest"), F.count("*").alias("groups")).filter("groups > 1")
    members = members.join(mixed.select("place", F.col("largest.component").alias("largest")), "place")
    unsettled = _side_by_side(members.filter("component != largest"), members, grouped)
    unsettled = saved(unsettled.mapInArrow(_unsettled(percent / 100 - SIGNATURE_MARGIN), "id long, place long").distinct(), "unsettled")
    members = forest.select("id", "place").join(unsettled.select("place").distinct(), "place", "left_semi")
    more = _true_links(texts.join(grouped.select("id", "component"), "id"), unsettled, members, shingle_words, percent)
    more = saved(more, "more-links")  # which of several equivalent links are found may differ from run to run, so they are read, not found again

    groups = connected_components(groups.union(more))  # each first group is a star by now, which takes fewer rounds than its links
    of_set = distinct.select("set_hash", "n_shingles", "id").join(groups, "id", "left").select("set_hash", "n_shingles", F.coalesce("component", "id").alias("component"))
    found = sketches.select("id", "n_shingles", "set_hash").join(of_set, ["set_hash", "n_shingles"], "left")
    return found.select(F.col("id").alias(id_column), "n_shingles", F.coalesce("component", "id").alias("component_id"))


def near_duplicate_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-copy group of every document, over two-word shingles."""
    groups = near_duplicates(spark.read.parquet(f"{tables_dir}/documents.parquet"), shingle_words=2)
    return groups.withColumn("kept", F.col("doc_id") == F.col("component_id"))


def drop_near_duplicates(documents: DataFrame) -> DataFrame:
    """The documents with one of each group of near copies, all columns kept; the smallest doc_id stays.

    Rows without a doc_id are compared like others and are last to stay. Of rows
    that repeat a doc_id and its text, one stays.
    """
    late = F.lit(1 << 62) + F.pmod(F.xxhash64("text"), F.lit(1 << 61))
    rows = documents.withColumn("_id", F.coalesce(F.col("doc_id").cast("long"), late))
    keepers = near_duplicates(rows, id_column="_id").filter("_id = component_id").select("_id").distinct()
    return rows.join(keepers, "_id", "left_semi").dropDuplicates(["_id", "text"]).select(documents.columns)
