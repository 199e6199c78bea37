"""Consumer-group jobs: resume positions, lag, and resuming the post job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedloom.operators import offsets as off
from feedloom.operators.posts import POSITION, topic_posts
from feedloom.plans.tables import offset_commits, record_batches, topic_records
from feedloom.schemas import POST_COLUMNS
from feedloom.session import new_work_dir
from feedloom.streaming.once import write_once, written
from feedloom.streaming.runner import run_available_now

# Reference SQL (DuckDB, tables as views under their names): the newest
# commit per group and partition, and the lag from it.
RESUME_POSITIONS_SQL = """
WITH ranked AS (
  SELECT group_id, topic, "partition", next_offset, committed_at,
         row_number() OVER (PARTITION BY group_id, topic, "partition"
                            ORDER BY committed_at DESC, next_offset DESC) AS rn,
         count(*) OVER (PARTITION BY group_id, topic, "partition") AS commits
  FROM offset_commits)
SELECT group_id, topic, "partition", next_offset AS position, committed_at, commits
FROM ranked WHERE rn = 1
"""

PENDING_RECORDS_SQL = """
WITH ranked AS (
  SELECT group_id, topic, "partition", next_offset,
         row_number() OVER (PARTITION BY group_id, topic, "partition"
                            ORDER BY committed_at DESC, next_offset DESC) AS rn
  FROM offset_commits),
pos AS (SELECT group_id, topic, "partition", next_offset AS position FROM ranked WHERE rn = 1),
offs AS (SELECT DISTINCT topic, "partition", "offset" FROM topic_records),
ends AS (SELECT topic, "partition", max("offset") + 1 AS end_offset FROM offs GROUP BY topic, "partition")
SELECT p.group_id, p.topic, p."partition", p.position, e.end_offset,
       (SELECT count(*) FROM offs o
        WHERE o.topic = p.topic AND o."partition" = p."partition" AND o."offset" >= p.position) AS pending
FROM pos p LEFT JOIN ends e ON e.topic = p.topic AND e."partition" = p."partition"
"""

#: The post job's consumer group.
POST_GROUP = "english-posts"


def resume_positions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each group resumes in each partition: its newest commit."""
    return off.resume_positions(offset_commits(spark, tables_dir))


def pending_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Consumer lag per group and partition from its resume position."""
    positions = off.resume_positions(offset_commits(spark, tables_dir))
    return off.pending_records(topic_records(spark, tables_dir, topic=None), positions)


def consumer_lag_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """At each commit of a consumer group: how many records it had still to read, and since when."""
    return off.lag_history(topic_records(spark, tables_dir, topic=None), offset_commits(spark, tables_dir))


def resume_stream(
    spark: SparkSession,
    tables_dir: str,
    out: str,
    *,
    group_id: str = POST_GROUP,
    topic: str = "posts",
    max_files_per_trigger: int | None = None,
    commits: DataFrame | None = None,
) -> DataFrame:
    """Run the post job from the group's committed positions until caught up; return its posts.

    Each micro-batch takes at most ``max_files_per_trigger`` new files of
    records, by default as many as ``record_batches`` takes together
    (``maxOffsetsPerTrigger`` plays that part on a broker), and writes
    how far it read in each partition to ``out``/read. Files need not come in
    the order of offsets, so a position is safe to resume from only when the
    stream has caught up: see ``caught_up_positions``. The checkpoint under
    ``out`` lets a stopped run continue. ``commits`` replaces the table of
    positions.
    """
    commits = offset_commits(spark, tables_dir) if commits is None else commits
    positions = off.group_positions(off.resume_positions(commits), group_id, topic)
    records = record_batches(spark, tables_dir, max_files_per_trigger, topic)
    schema = topic_posts(records, keep=POSITION).select(*POSITION, *POST_COLUMNS).schema

    def take_in(batch: DataFrame, batch_id: int) -> None:
        write_once(topic_posts(batch, keep=POSITION).select(*POSITION, *POST_COLUMNS), batch_id, f"{out}/posts", POSITION)
        read = batch.groupBy("partition").agg((F.max("offset") + 1).alias("next_offset"))
        read.write.mode("overwrite").parquet(f"{out}/read/batch={batch_id}")

    run_available_now(off.from_positions(records, positions), f"{out}/_checkpoint", fmt=None, foreach_batch=take_in)
    return written(spark, f"{out}/posts", schema)


def caught_up_positions(spark: SparkSession, out: str, *, group_id: str = POST_GROUP, topic: str = "posts") -> DataFrame:
    """Commits (as in the position log) after a ``resume_stream`` into ``out`` has ended: all before them is read."""
    read = written(spark, f"{out}/read", T.StructType().add("partition", T.IntegerType()).add("next_offset", T.LongType()))
    ends = read.groupBy("partition").agg(F.max("next_offset").alias("next_offset"))
    return ends.select(F.lit(group_id).alias("group_id"), F.lit(topic).alias("topic"), "partition", "next_offset", F.current_timestamp().alias("committed_at"))


def resume_english_posts(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """English posts from the post group's committed positions on, one per position."""
    return resume_stream(spark, tables_dir, out or new_work_dir(spark, "resume-english-posts"))
