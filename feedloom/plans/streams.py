"""Checkpointed streaming jobs over the topic, run until caught up.

Each call runs the stream until caught up and returns what its output folder
holds. ``out`` names a folder that keeps the checkpoint from call to call, so a
later call takes in only new records; by default each call starts a fresh one
under the session's checkpoint folder.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedloom.functions.status import json_long
from feedloom.operators.posts import POSITION, topic_posts
from feedloom.operators.windows import hashtag_window_counts
from feedloom.plans.records import keyed_by_status
from feedloom.plans.tables import record_batches, topic_records
from feedloom.schemas import AUTHOR_SCHEMA, RECORD_COLUMNS
from feedloom.session import new_work_dir
from feedloom.streaming import audience, jobs, store
from feedloom.streaming.once import latest_totals, run_to_folder, write_once, write_totals
from feedloom.streaming.runner import run_available_now

#: Two weeks, one of them, and a day's campaign.
EXAMPLE_PERIODS = (
    (datetime(2026, 3, 1, tzinfo=UTC), datetime(2026, 3, 15, tzinfo=UTC)),
    (datetime(2026, 3, 2, tzinfo=UTC), datetime(2026, 3, 9, tzinfo=UTC)),
    (datetime(2026, 3, 5, 6, tzinfo=UTC), datetime(2026, 3, 5, 18, tzinfo=UTC)),
)


def archive_topic(spark: SparkSession, tables_dir: str, out: str | None = None, files_per_batch: int | None = None) -> DataFrame:
    """Copy the post topic's raw records into a Parquet folder, exactly once."""
    records = topic_records(spark, tables_dir, streaming=True, max_files_per_trigger=files_per_batch).select(*RECORD_COLUMNS)
    return run_to_folder(records, out or new_work_dir(spark, "archive-topic"), POSITION)


def archive_english_posts(spark: SparkSession, tables_dir: str, out: str | None = None, files_per_batch: int | None = None) -> DataFrame:
    """Write English posts with positions and record times to Parquet, exactly once."""
    records = topic_records(spark, tables_dir, streaming=True, max_files_per_trigger=files_per_batch)
    return run_to_folder(jobs.positioned_posts(records), out or new_work_dir(spark, "archive-english-posts"), POSITION)


def publish_english_posts(
    spark: SparkSession, tables_dir: str, out_topic: str = "english_posts", out: str | None = None, files_per_batch: int | None = None
) -> DataFrame:
    """Publish English posts as JSON records to an output topic (a Parquet topic folder here)."""
    records = topic_records(spark, tables_dir, streaming=True, max_files_per_trigger=files_per_batch)
    messages = jobs.post_messages(jobs.positioned_posts(records), out_topic)
    return run_to_folder(messages, out or new_work_dir(spark, "publish-english-posts"), ["source_partition", "source_offset"])


def _count_stream(spark: SparkSession, posts: DataFrame, count: Callable[[DataFrame], DataFrame], key: list[str], out: str) -> DataFrame:
    """Count a stream of posts batch by batch; see ``once.write_totals``. Copies of a record count once."""

    def take_in(batch: DataFrame, batch_id: int) -> None:
        new = write_once(batch, batch_id, f"{out}/posts", POSITION)
        write_totals(count(new), batch_id, f"{out}/totals", key)

    run_available_now(posts, f"{out}/_checkpoint", fmt=None, foreach_batch=take_in)
    schema = count(spark.createDataFrame([], posts.schema)).schema
    return latest_totals(spark, f"{out}/totals", schema, key)


def hashtag_counts_stream(spark: SparkSession, tables_dir: str, out: str | None = None, files_per_batch: int | None = None) -> DataFrame:
    """Hashtag counts of English posts per ten minutes, updated with each batch of records.

    Every batch writes the totals that it changes. Returned are the last totals
    and how many batches changed them. No post is too late to count.
    """
    records = record_batches(spark, tables_dir, files_per_batch)
    posts = jobs.positioned_posts(records).select(*POSITION, "created_at", "hashtags")
    count = lambda new: hashtag_window_counts(new, "10 minutes")
    return _count_stream(spark, posts, count, ["window_start", "window_end", "hashtag"], out or new_work_dir(spark, "hashtag-counts"))


def language_mix_stream(spark: SparkSession, tables_dir: str, out: str | None = None, files_per_batch: int | None = None) -> DataFrame:
    """Posts and sensitive posts per minute and language, updated with each batch of records."""
    records = record_batches(spark, tables_dir, files_per_batch)
    posts = jobs.positioned_posts(records, language=None).where(F.col("created_at").isNotNull())

    def count(new: DataFrame) -> DataFrame:
        minutes = new.groupBy(F.date_trunc("minute", "created_at").alias("window_start"), "language")
        return minutes.agg(F.count(F.lit(1)).alias("posts"), F.count_if(F.col("possibly_sensitive")).alias("sensitive"))

    posts = posts.select(*POSITION, "created_at", "language", "possibly_sensitive")
    return _count_stream(spark, posts, count, ["window_start", "language"], out or new_work_dir(spark, "language-mix"))


def current_posts(spark: SparkSession, tables_dir: str, out: str | None = None, files_per_batch: int | None = None) -> DataFrame:
    """A table of English posts by status id: newer versions replace older ones, and a delete notice erases the post.

    A notice counts whether it comes before or after the post, however long the
    gap. Of a withdrawn post only the id and the time of the notice stay.
    """
    out = out or new_work_dir(spark, "current-posts")
    keyed = keyed_by_status(record_batches(spark, tables_dir, files_per_batch))
    run_available_now(keyed, f"{out}/_checkpoint", fmt=None, foreach_batch=lambda batch, k: store.merge_batch(batch, k, out))
    return store.current_posts(spark, out)


def audience_by_period(
    spark: SparkSession, tables_dir: str, periods: Sequence[tuple[datetime, datetime]] = EXAMPLE_PERIODS, out: str | None = None, files_per_batch: int | None = None
) -> DataFrame:
    """Posts, distinct authors and follower quantiles of English posts over any periods of whole UTC hours.

    The posts are summed up by hour as they stream in; a later call with the same
    ``out`` adds only new ones and may ask for other periods. Authors and quantiles
    are close estimates, see ``streaming.audience``.
    """
    out = out or new_work_dir(spark, "audience")
    status = [json_long("user.id").alias("author_id"), F.col("user.followers_count").alias("followers")]
    posts = topic_posts(topic_records(spark, tables_dir, streaming=True, max_files_per_trigger=files_per_batch), keep=POSITION, status=status, schema=AUTHOR_SCHEMA)
    posts = posts.where(F.col("created_at").isNotNull()).select("partition", "created_at", "author_id", "followers", "offset")
    run_available_now(posts, f"{out}/_checkpoint", fmt=None, foreach_batch=lambda batch, k: audience.add_hours(batch, k, out))
    return audience.audience(spark, out, periods)


def console_preview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the post job on the console until caught up; report each micro-batch.

    The console shows the schema once and at most 20 untruncated rows per
    batch. Returned: one row per micro-batch with its input and output rows.
    """
    out = new_work_dir(spark, "console-preview")
    records = topic_records(spark, tables_dir, streaming=True)
    posts = jobs.english_posts_stream(records)
    posts.printSchema()
    printed: dict[int, int] = {}
    q = run_available_now(posts, f"{out}/_checkpoint", fmt=None, foreach_batch=lambda batch, k: printed.update({k: jobs.print_posts(batch, k)}))
    batches = [(int(p["batchId"]), int(p["numInputRows"]), printed.get(int(p["batchId"]), 0)) for p in q.recentProgress]
    schema = T.StructType(
        [T.StructField("batch_id", T.LongType()), T.StructField("input_rows", T.LongType()), T.StructField("output_rows", T.LongType())]
    )
    return spark.createDataFrame(batches, schema)
