"""Streaming forms of the jobs: the post job, archives, publishing, monitors.

Each builder takes a streaming DataFrame of topic records (from
``sources.topic.read_kafka_topic`` or ``read_topic_dump(streaming=True)``)
and reuses the batch operators unchanged.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from feedloom.functions.status import MISSING_COUNT
from feedloom.operators.feed import topic_rows
from feedloom.operators.posts import POSITION, topic_posts
from feedloom.operators.records import inspect_records
from feedloom.schemas import POST_COLUMNS, RECORD_COLUMNS
from feedloom.sources.feed import feed_messages
from feedloom.streaming.runner import DEFAULT_INTERVAL, start_stream

#: Rows shown per micro-batch by the console sink.
CONSOLE_ROWS = 20

# Options of the post record written to a topic: ISO-8601 UTC instants with
# milliseconds; NULL members are left out.
POST_JSON_OPTIONS = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'", "timeZone": "UTC", "ignoreNullFields": "true"}


def english_posts_stream(records: DataFrame, *, on_malformed: str = "drop", language: str = "en", missing_count: int | None = MISSING_COUNT) -> DataFrame:
    """The post job as a streaming DataFrame (copies kept, as the source delivers)."""
    return topic_posts(records, language=language, on_malformed=on_malformed, missing_count=missing_count)


def print_posts(batch: DataFrame, batch_id: int, num_rows: int = CONSOLE_ROWS) -> int:
    """Print the first ``num_rows`` posts of a batch, untruncated, and return how many it has.

    One pass counts all posts, and only the first ones of each task reach the driver;
    the console sink would send it every post.
    """
    seen, place = Observation(), F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1)
    counted = batch.observe(seen, F.count(F.lit(1)).alias("posts")).withColumn("_place", place)
    first = counted.where(F.col("_place") < num_rows).drop("_place").collect()[:num_rows]
    print(f"Batch: {batch_id}")
    batch.sparkSession.createDataFrame(first, batch.schema).show(num_rows, truncate=False)
    return seen.get["posts"]


def start_english_posts(
    records: DataFrame,
    checkpoint: str,
    *,
    interval: str | None = DEFAULT_INTERVAL,
    on_malformed: str = "drop",
    language: str = "en",
    num_rows: int = CONSOLE_ROWS,
) -> StreamingQuery:
    """Print the post schema once, then each micro-batch on the console, untruncated.

    The console shows at most ``num_rows`` rows per batch: a preview. Use
    ``publish_posts`` or a Parquet sink to keep every row.
    """
    posts = english_posts_stream(records, on_malformed=on_malformed, language=language)
    posts.printSchema()
    return start_stream(posts, checkpoint, fmt=None, interval=interval, foreach_batch=lambda batch, k: print_posts(batch, k, num_rows) and None)


def print_lines(batch: DataFrame, batch_id: int) -> None:
    """Print every line of a batch, fetched one partition at a time."""
    for row in batch.toLocalIterator():
        print(row["line"])


def start_topic_inspector(records: DataFrame, checkpoint: str, *, interval: str | None = DEFAULT_INTERVAL) -> StreamingQuery:
    """Print one line per record (offset, key as a long, value) as records arrive, all of them."""
    return start_stream(inspect_records(records).select("line"), checkpoint, fmt=None, interval=interval, foreach_batch=print_lines)


def positioned_posts(records: DataFrame, *, language: str | None = "en") -> DataFrame:
    """Posts with partition, offset and record time; copies of a record are kept."""
    posts = topic_posts(records.withColumnRenamed("timestamp", "record_time"), language=language, keep=[*POSITION, "record_time"])
    return posts.select(*POSITION, "record_time", *POST_COLUMNS)


def post_messages(posts: DataFrame, topic: str) -> DataFrame:
    """Posts as unkeyed topic records whose value is the post as a JSON object."""
    value = F.to_json(F.struct(*POST_COLUMNS), POST_JSON_OPTIONS)
    return posts.select(
        F.col("partition").alias("source_partition"),
        F.col("offset").alias("source_offset"),
        F.lit(topic).alias("topic"),
        F.lit(None).cast("binary").alias("key"),
        F.encode(value, "UTF-8").alias("value"),
    )


def publish(
    rows: DataFrame,
    checkpoint: str,
    *,
    bootstrap_servers: str | None = None,
    path: str | None = None,
    options: Mapping[str, str] | None = None,
    interval: str | None = DEFAULT_INTERVAL,
) -> StreamingQuery:
    """Write (topic, key, value) rows to a broker, or to a Parquet topic folder.

    The broker sink is at least once across restarts; the folder exactly once.
    """
    if bootstrap_servers:
        opts = {"kafka.bootstrap.servers": bootstrap_servers, **(options or {})}
        return start_stream(rows.select("topic", "key", "value"), checkpoint, fmt="kafka", interval=interval, options=opts)
    return start_stream(rows, checkpoint, fmt="parquet", path=path, interval=interval, options=options)


def start_feed_relay(lines: DataFrame, checkpoint: str, *, topic: str = "posts", **where: str | Mapping[str, str] | None) -> StreamingQuery:
    """Relay the messages of landed lines (from ``sources.feed``) to a topic as files land; ``where`` goes to ``publish``."""
    return publish(topic_rows(feed_messages(lines, keep=[]), topic), checkpoint, **where)
