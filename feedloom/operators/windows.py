"""Event-time windows and hashtag counting over flat posts.

Windows are tumbling and aligned to whole UTC periods: Spark's ``window``
computes them from the instant itself, independent of the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def window_start(time: str, length: str) -> Column:
    """Start of the tumbling window of ``length`` holding ``time``."""
    return F.window(time, length).start


def hashtag_tally(hashtags: str = "hashtags") -> Column:
    """Distinct non-NULL hashtags of one post, each with its number of repeats.

    An array of (hashtag, n) structs, so that exploding it gives one row per
    post and hashtag: counting rows counts posts, summing n counts
    occurrences, with no distinct aggregation needed.
    """
    tags = F.col(hashtags)
    distinct = F.array_distinct(F.filter(tags, lambda t: t.isNotNull()))
    return F.transform(distinct, lambda t: F.struct(t.alias("hashtag"), F.size(F.filter(tags, lambda x: x == t)).alias("n")))


def hashtag_window_counts(posts: DataFrame, length: str, time: str = "created_at") -> DataFrame:
    """Per window and hashtag: posts carrying it and its occurrences.

    ``posts`` holds one row per post with ``time`` and ``hashtags``; rows with
    a NULL time are left out. Counting is a plain partial aggregation, so a
    hot hashtag is combined map-side before the shuffle.
    """
    w = F.window(time, length)
    tagged = posts.where(F.col(time).isNotNull()).select(w.alias("w"), F.explode(hashtag_tally()).alias("t"))
    counts = tagged.groupBy("w", F.col("t.hashtag").alias("hashtag")).agg(
        F.count(F.lit(1)).alias("posts"), F.sum("t.n").cast("long").alias("occurrences")
    )
    return counts.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "hashtag", "posts", "occurrences")
