"""Sessions: runs of an author's posts without a long pause."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Seconds of an author's activity that one group holds at most; longer gaps use longer slices.
SLICE_SECONDS = 86_400


def _join_runs(runs: DataFrame, group: list[str], gap_seconds: int) -> DataFrame:
    """Join runs of a group that follow each other within the gap; ``run`` numbers the results from 1."""
    by_start = Window.partitionBy(*group).orderBy("session_start", "session_end")
    reach = F.lag("session_end").over(by_start) + F.make_dt_interval(secs=F.lit(gap_seconds))
    opens = F.coalesce(F.col("session_start") > reach, F.lit(True)).cast("int")
    numbered = runs.withColumn("opens", opens).withColumn("run", F.sum("opens").over(by_start.rowsBetween(Window.unboundedPreceding, 0)))
    return numbered.groupBy(*group, "run").agg(
        F.min("session_start").alias("session_start"), F.max("session_end").alias("session_end"), F.sum("posts").alias("posts")
    )


def author_sessions(posts: DataFrame, gap_seconds: int = 1800) -> DataFrame:
    """One row per session of the posts' (author_id, created_at).

    A pause longer than ``gap_seconds`` ends a session; a pause of exactly that
    length does not. Posts without an author or a creation time are ignored.

    Sessions are found within slices of time first, so a never-resting author
    is spread over many tasks. Only the first and last session of a slice can
    go on in another one, and only these are joined over an author's slices.
    """
    slice_seconds = max(SLICE_SECONDS, gap_seconds + 1)
    known = posts.where(F.col("author_id").isNotNull() & F.col("created_at").isNotNull())
    single = known.select(
        "author_id",
        F.floor(F.unix_seconds("created_at") / slice_seconds).alias("slice"),
        F.col("created_at").alias("session_start"),
        F.col("created_at").alias("session_end"),
        F.lit(1).cast("long").alias("posts"),
    )
    group = ["author_id", "slice"]
    runs = _join_runs(single, group, gap_seconds).withColumn("last_run", F.max("run").over(Window.partitionBy(*group)))
    at_edge = (F.col("run") == 1) | (F.col("run") == F.col("last_run"))
    columns = ["author_id", "session_start", "session_end", "posts"]
    joined = _join_runs(runs.where(at_edge).select(*columns), ["author_id"], gap_seconds)
    return runs.where(~at_edge).select(*columns).union(joined.select(*columns))
