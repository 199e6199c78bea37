"""Influence of authors over the graph of who mentions whom."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedloom.session import checkpointed

#: Authors that one author mentions and that stand in one task, about; a longer list is split.
LIST_ROWS = 100_000
#: Rounds between two checkpoints.
ROUNDS = 4


def author_influence(mentions: DataFrame, *, damping: float = 0.85, tolerance: float = 1e-12, list_rows: int = LIST_ROWS) -> DataFrame:
    """Weighted PageRank of the authors in ``mentions`` (author_id, mentioned_id, posts).

    An author passes ``damping`` of its influence on to those it mentions, in
    proportion to ``posts``. The rest, and all influence of authors who mention
    nobody, goes to everyone alike. Returns author_id, ``mentions`` (posts that
    mention it), ``mentioned_by`` (authors who do) and ``influence``, which sums to 1.

    What goes to everyone alike only scales the result. So each author starts
    from 1, is given what its mentioners pass on, and the sums are scaled at the
    end. They only grow, by less each time, until growth per author falls below
    ``tolerance``. The lists stay where they are; only one number an author moves.
    """
    lists = mentions.groupBy("author_id").agg(F.sum("posts").alias("total"), F.ceil(F.count("*") / list_rows).cast("int").alias("parts"))
    lists = checkpointed(lists)
    shares = mentions.join(lists, "author_id").select(
        "author_id", F.pmod(F.hash("mentioned_id"), "parts").alias("part"), "mentioned_id", (damping * F.col("posts") / F.col("total")).alias("share")
    )
    shares = checkpointed(shares.repartition("author_id", "part"))
    counts = mentions.groupBy(F.col("mentioned_id").alias("author_id")).agg(F.sum("posts").alias("mentions"), F.count("*").alias("mentioned_by"))
    authors = counts.unionByName(lists.select("author_id", F.lit(0).cast("long").alias("mentions"), F.lit(0).cast("long").alias("mentioned_by")))
    authors = checkpointed(authors.groupBy("author_id").agg(F.sum("mentions").alias("mentions"), F.sum("mentioned_by").alias("mentioned_by")))

    start = authors.select("author_id", F.lit(1.0).alias("score"))
    scores, number = start, authors.count()
    total, grown = float(number), math.inf
    while grown > tolerance * number:
        for _ in range(ROUNDS):
            sent = scores.join(lists, "author_id").select("author_id", "score", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"))
            passed = sent.join(shares, ["author_id", "part"]).select(F.col("mentioned_id").alias("author_id"), (F.col("score") * F.col("share")).alias("score"))
            scores = passed.union(start).groupBy("author_id").agg(F.sum("score").alias("score"))
        scores = checkpointed(scores)
        before, total = total, scores.agg(F.sum("score")).first()[0] or 0.0
        grown = total - before
    return authors.join(scores, "author_id").select("author_id", "mentions", "mentioned_by", (F.col("score") / total).alias("influence"))
