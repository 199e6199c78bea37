"""The feed's whole way as one job: landed messages into the topic, and the topic into English posts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedloom.operators.feed import topic_rows
from feedloom.operators.numbering import with_positions
from feedloom.operators.posts import POSITION, topic_posts
from feedloom.plans.feed import LINE_KEY
from feedloom.plans.tables import feed_lines, topic_records
from feedloom.schemas import POST_COLUMNS, RECORD_COLUMNS, RECORD_SCHEMA
from feedloom.session import new_work_dir
from feedloom.sources.feed import feed_messages
from feedloom.sources.topic import read_topic_dump
from feedloom.streaming.once import run_to_folder, written
from feedloom.streaming.runner import run_available_now

_ENDS = T.StructType().add("partition", T.IntegerType()).add("offset", T.LongType())


def publish_feed(spark: SparkSession, lines: DataFrame, records: DataFrame, out: str, topic: str = "posts") -> str:
    """Append the messages of a stream of landed lines to a topic that already holds ``records``; return the folder of new records.

    Each message becomes one record at a place of its own, with the time its file
    landed. A batch that is retried gets the same places again, as they follow
    from the last offsets of the batches before it, which are kept in ``out``.
    """
    # One row for each partition of the topic.
    held = {r["partition"]: r["offset"] for r in records.groupBy("partition").agg(F.max("offset").alias("offset")).collect()} or {0: -1}
    spark.createDataFrame([], RECORD_SCHEMA).write.mode("ignore").parquet(f"{out}/topic/batch=-1")  # for the reader, if no message ever lands

    def append(batch: DataFrame, batch_id: int) -> None:
        earlier = written(spark, f"{out}/ends", _ENDS, but=batch_id).groupBy("partition").agg(F.max("offset").alias("offset"))
        ends = held | {r["partition"]: max(r["offset"], held.get(r["partition"], -1)) for r in earlier.collect()}
        batch = batch.persist()
        try:
            placed = with_positions(batch, ends, LINE_KEY)
            rows = topic_rows(placed, topic, keep=["partition", "offset", "landed_at"]).withColumns({"timestamp": F.col("landed_at"), "timestampType": F.lit(0)})
            rows.select(*RECORD_COLUMNS).write.mode("overwrite").parquet(f"{out}/topic/batch={batch_id}")
            new = spark.read.schema(RECORD_SCHEMA).parquet(f"{out}/topic/batch={batch_id}").groupBy("partition").agg(F.max("offset").alias("offset"))
            new.write.mode("overwrite").parquet(f"{out}/ends/batch={batch_id}")
        finally:
            batch.unpersist()

    messages = feed_messages(lines, keep=[*LINE_KEY, "landed_at"])
    run_available_now(messages, f"{out}/_checkpoint", fmt=None, foreach_batch=append)
    return f"{out}/topic"


def feed_through_topic(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Publish the landed feed to the post topic and turn everything in the topic, old and new, into English posts.

    Two checkpointed streams, one after the other. A later call with the same
    ``out`` continues both: it publishes only what has landed since, and reads only
    new records. One row for each position that holds an English post.
    """
    out = out or new_work_dir(spark, "feed-through-topic")
    published = publish_feed(spark, feed_lines(spark, tables_dir, streaming=True), topic_records(spark, tables_dir), f"{out}/published")
    records = topic_records(spark, tables_dir, streaming=True).union(read_topic_dump(spark, published, streaming=True))
    posts = topic_posts(records, keep=POSITION).select(*POSITION, *POST_COLUMNS)
    return run_to_folder(posts, f"{out}/posts", POSITION).select(*POST_COLUMNS)
