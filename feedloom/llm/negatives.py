"""Hard negatives for contrastive training: rows of another label that score close to an anchor's positives.

Vectors are scaled and rounded down to integers, so scores are exact. Each row
stores its angles to a few reference directions. Rows of one label with like
angles form groups. By the triangle inequality, the angles of an anchor and of a
group bound the angle between them, and with the norms their scores. Only groups
whose bounds overlap the scores looked for are scored.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedloom.llm.saved import saved

#: Reference directions: a bounded sample, the vectors with the least hashes of their ids.
REFERENCES = 8
GROUP_ROWS = 128
#: Rows of a block, which one task scores, grow with the square root of the table between these limits.
BLOCK_ROWS = (4096, 131_072)
#: Scores held at once.
SCORE_CELLS = 1 << 21
#: Sums of products below this are exact in double precision.
EXACT = 2.0**53

_PREPARED = "id long, label long, vector binary, norm double, angles binary"


def _angles(vectors: np.ndarray, norms: np.ndarray, references: np.ndarray) -> np.ndarray:
    return np.arccos(np.clip(vectors @ references.T / np.maximum(norms, 1e-300)[:, None], -1, 1))


def _prepare(references: np.ndarray, width: int):
    """For mapInArrow: integer vectors, padded with zeros to ``width``, their norms and their angles to the references."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch.column("vector").value_lengths().to_numpy()
            vectors = np.zeros((batch.num_rows, width), np.int64)
            vectors[np.arange(width) < sizes[:, None]] = batch.column("vector").flatten().to_numpy()
            norms = np.linalg.norm(vectors.astype(np.float64), axis=1)
            angles = _angles(vectors.astype(np.float64), norms, references)
            binary = [pa.array([row.tobytes() for row in table], pa.binary()) for table in (vectors, angles)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), batch.column("label"), binary[0], pa.array(norms), binary[1]], ["id", "label", "vector", "norm", "angles"]
            )

    return run


class Rows:
    """Prepared rows as arrays, in the order of their ids."""

    def __init__(self, batches: list[pa.RecordBatch]):
        table = pa.Table.from_batches(batches)
        ids = table.column("id").to_numpy()
        order = np.argsort(ids, kind="stable")
        stack = lambda name, kind: np.frombuffer(b"".join(table.column(name).to_pylist()), kind).reshape(len(ids), -1)[order]
        self.ids, self.labels, self.norms = ids[order], table.column("label").to_numpy()[order], table.column("norm").to_numpy()[order]
        self.vectors, self.angles = stack("vector", np.int64), stack("angles", np.float64)


class Block(Rows):
    """Rows in groups of one label and like angles, with the bounds of each group."""

    def __init__(self, batches: list[pa.RecordBatch]):
        super().__init__(batches)
        nearest = self.angles.argmin(axis=1)
        order = np.lexsort((self.angles[np.arange(len(nearest)), nearest], nearest, self.labels))
        turns = np.flatnonzero(np.diff(self.labels[order])) + 1
        starts = np.concatenate([np.arange(a, b, GROUP_ROWS) for a, b in zip([0, *turns], [*turns, len(order)], strict=True)])
        self.groups = np.split(order, starts[1:])
        self.group_labels = self.labels[order[starts]]
        self.sizes = np.diff(starts, append=len(order))
        self.near, self.far = (f.reduceat(self.angles[order], starts) for f in (np.minimum, np.maximum))
        self.short, self.long = (f.reduceat(self.norms[order], starts) for f in (np.minimum, np.maximum))

    def bounds(self, anchors: Rows, own: slice) -> tuple[np.ndarray, np.ndarray]:
        """The least and greatest score that each anchor can have with each group, widened for rounding."""
        angles = anchors.angles[own, None, :]
        least = np.maximum(angles - self.far, self.near - angles).max(axis=2).clip(0)
        most = np.minimum(angles + self.far, 2 * np.pi - angles - self.near).min(axis=2).clip(None, np.pi)
        low, high, norms = np.cos(most), np.cos(least), anchors.norms[own, None]
        slack = 1e-6 * norms * self.long + 1
        return norms * low * np.where(low > 0, self.short, self.long) - slack, norms * high * np.where(high > 0, self.long, self.short) + slack

    def scores(self, anchors: Rows, own: slice, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Integer scores of anchors with the rows of ``wanted`` groups, and which were scored."""
        a, b = anchors.vectors[own], self.vectors
        if anchors.norms[own].max() * self.norms.max() < EXACT:
            a, b = a.astype(np.float64), b.astype(np.float64)
        found, scored = np.zeros((len(a), len(b)), np.int64), np.zeros((len(a), len(b)), bool)
        for group in np.flatnonzero(wanted.any(axis=0)):
            at, rows = np.flatnonzero(wanted[:, group]), self.groups[group]
            found[np.ix_(at, rows)] = a[at] @ b[rows].T
            scored[np.ix_(at, rows)] = True
        return found, scored


def _best(scores: np.ndarray, k: int) -> np.ndarray:
    """Where the ``k`` highest scores stand, best first; ties by place, which is by id."""
    if len(scores) > k:
        least = np.partition(scores, len(scores) - k)[len(scores) - k]
        at = np.flatnonzero(scores >= least)
        return at[np.argsort(-scores[at], kind="stable")[:k]]
    return np.argsort(-scores, kind="stable")


def _find_positives(k: int):
    """The best ``k`` rows of a block with the label of each anchor."""

    def find(block: Block, anchors: Rows, own: slice, _: list) -> Iterator[tuple]:
        low, high = block.bounds(anchors, own)
        same = anchors.labels[own, None] == block.group_labels
        # A group of more than k rows has k that are not the anchor, all with at least its lower bound.
        reached = np.where(same & (block.sizes > k), low, -np.inf).max(axis=1)
        scores, scored = block.scores(anchors, own, same & (high >= reached[:, None]))
        for anchor, row, has in zip(anchors.ids[own].tolist(), scores, scored, strict=True):
            at = np.flatnonzero(has & (block.ids != anchor))
            at = at[_best(row[at], k)]
            yield from ((anchor, None, None, int(i), int(s)) for i, s in zip(block.ids[at], row[at], strict=True))

    return find


def _find_negatives(k: int, low_percent: int, high_percent: int):
    """The best ``k`` rows of a block with another label within the window of each anchor and positive."""

    def find(block: Block, anchors: Rows, own: slice, positives: list) -> Iterator[tuple]:
        # Python integers: 100 times a score may pass 64 bits.
        windows = [[(-(-low_percent * p["score"] // 100), high_percent * p["score"] // 100, p) for p in found] for found in positives]
        low, high = block.bounds(anchors, own)
        reach = np.array([(min(w[0] for w in found), max(w[1] for w in found)) for found in windows], np.float64)
        other = anchors.labels[own, None] != block.group_labels
        scores, scored = block.scores(anchors, own, other & (high >= reach[:, :1]) & (low <= reach[:, 1:]))
        for anchor, row, has, found in zip(anchors.ids[own].tolist(), scores, scored, windows, strict=True):
            at = np.flatnonzero(has & (block.ids != anchor))
            own_scores = row[at]
            for least, most, positive in found:
                inside = np.flatnonzero((own_scores >= least) & (own_scores <= most))
                best = at[inside[_best(own_scores[inside], k)]]
                yield from ((anchor, positive["id"], positive["score"], int(i), int(s)) for i, s in zip(block.ids[best], row[best], strict=True))

    return find


def _meet(find: Callable):
    """For mapInArrow over rows sorted by block, anchors last: what ``find`` gives for each block and its anchors."""
    names = ["anchor_id", "positive_id", "positive_score", "id", "score"]

    def answers(block: Block, batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        anchors, size = Rows([batch]), max(1, SCORE_CELLS // len(block.ids))
        order = np.argsort(batch.column("id").to_numpy(), kind="stable")
        positives = batch.column("positives").take(pa.array(order)).to_pylist()
        for at in range(0, len(order), size):
            own = slice(at, min(at + size, len(order)))
            rows = list(find(block, anchors, own, positives[own]))
            yield pa.RecordBatch.from_arrays([pa.array([r[k] for r in rows], pa.int64()) for k in range(5)], names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, parts, block = None, [], None
        for batch in batches:
            keys = np.stack([batch.column("block").to_numpy(), batch.column("anchor").to_numpy()])
            turns = np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(axis=0)) + 1
            for at, to in zip([0, *turns.tolist()], [*turns.tolist(), batch.num_rows], strict=True):
                if at == to:
                    continue
                if keys[0, at] != number:
                    number, parts, block = keys[0, at], [], None
                if not keys[1, at]:
                    parts.append(batch.slice(at, to - at))
                elif parts:
                    block = block or Block(parts)
                    yield from answers(block, batch.slice(at, to - at))

    return run


def _search(rows: DataFrame, anchors: DataFrame, blocks: int, find: Callable) -> DataFrame:
    """Send each anchor to every block of rows and gather what ``find`` gives."""
    kind = "array<struct<id:long,score:long>>"
    columns = ["id", "label", "vector", "norm", "angles"]
    dealt = rows.select(F.pmod(F.xxhash64("id"), F.lit(blocks)).alias("block"), F.lit(0).alias("anchor"), *columns, F.lit(None).cast(kind).alias("positives"))
    sent = anchors.select(F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))).alias("block"), F.lit(1).alias("anchor"), *columns, F.col("positives").cast(kind).alias("positives"))
    together = dealt.union(sent).repartition("block").sortWithinPartitions("block", "anchor")
    return together.mapInArrow(_meet(find), "anchor_id long, positive_id long, positive_score long, id long, score long")


def hard_negatives(
    vectors: DataFrame,
    is_anchor: Column,
    *,
    positives: int = 5,
    negatives: int = 10,
    low_percent: int = 30,
    high_percent: int = 90,
    scale: int = 256,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    label_column: str = "label",
) -> DataFrame:
    """For each anchor and each of its positives, the best rows of another label within a window of scores.

    Each component ``x`` becomes ``floor(scale * x)``; a score is the inner
    product of two such vectors and must fit 64 bits. Higher scores come first,
    ties by smaller id. An anchor's positives are its first ``positives`` other
    rows of the same label. Its negatives for a positive are the first
    ``negatives`` rows of other labels that score from ``low_percent`` to
    ``high_percent`` of a hundred of the positive's score. A positive with a
    score below zero has none.

    Rows with a null id, label or vector, or a null or non-finite component, take
    no part. Of rows that share an id the least counts, by label, then vector.
    Shorter vectors are padded with zeros. ``is_anchor`` is a condition on the id
    column. Other columns are ignored.

    Returns ``anchor_id``, ``positive_id``, ``rank`` from 1, ``negative_id``,
    ``positive_score`` and ``negative_score``.
    """
    rows = vectors.select(
        F.col(id_column).cast("long").alias("id"), F.col(label_column).cast("long").alias("label"), F.col(vector_column).cast("array<double>").alias("vector"), is_anchor.alias("chosen")
    )
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = rows.filter(F.col("id").isNotNull() & F.col("label").isNotNull() & finite).withColumn("vector", F.transform("vector", lambda x: F.floor(x * scale)))
    rows = rows.groupBy("id", "chosen").agg(F.min(F.struct("label", "vector")).alias("row")).select("id", "chosen", "row.*")
    rows = saved(rows, "integer-vectors")
    total, width = rows.agg(F.count("*"), F.coalesce(F.max(F.size("vector")), F.lit(0))).first()
    sample = rows.select("vector").orderBy(F.xxhash64("id"), "id").limit(REFERENCES).collect()
    references = np.array([[*r["vector"], *[0] * (width - len(r["vector"]))] for r in sample] or [[0.0] * width], np.float64)
    references /= np.maximum(np.linalg.norm(references, axis=1, keepdims=True), 1e-300)
    blocks = max(1, round(total / min(max(BLOCK_ROWS[0], 16 * int(total**0.5)), BLOCK_ROWS[1])))

    prepare = _prepare(references, width)
    prepared = rows.select("id", "label", "vector").mapInArrow(prepare, _PREPARED)
    anchors = saved(rows.filter("chosen").select("id", "label", "vector").mapInArrow(prepare, _PREPARED), "anchors")
    order = Window.partitionBy("anchor_id").orderBy(F.desc("score"), "id")
    found = _search(prepared, anchors.withColumn("positives", F.lit(None)), blocks, _find_positives(positives))
    found = found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= positives)
    found = found.groupBy("anchor_id").agg(F.collect_list(F.struct("id", "score")).alias("positives"))  # a few for each anchor
    known = saved(anchors.join(found, anchors["id"] == found["anchor_id"]).drop("anchor_id"), "anchors-with-positives")

    found = _search(prepared, known, blocks, _find_negatives(negatives, low_percent, high_percent))
    order = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("score"), "id")
    ranked = found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= negatives)
    return ranked.select("anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
