"""Loading the feed tables of a tables folder (one Parquet table per name)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedloom.schemas import COMMITS_TABLE, FEED_TABLE, RULES_TABLE, TOPIC_TABLE
from feedloom.sources.feed import read_feed_lines
from feedloom.sources.topic import read_topic_dump


#: Bytes of record files that a micro-batch takes in, unless a job is given a number of files.
BATCH_BYTES = 32 << 20


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def topic_records(
    spark: SparkSession, tables_dir: str, topic: str | None = "posts", *, streaming: bool = False, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Records of one topic (None: all topics) from the record dump."""
    return read_topic_dump(
        spark, table_path(tables_dir, TOPIC_TABLE), topic=topic, streaming=streaming, max_files_per_trigger=max_files_per_trigger
    )


def record_batches(spark: SparkSession, tables_dir: str, files_per_batch: int | None = None, topic: str = "posts") -> DataFrame:
    """A stream of a topic's records in bounded micro-batches: of ``files_per_batch`` files, or of about ``BATCH_BYTES``.

    Each batch has a cost of its own, so many small files are better taken together.
    """
    size = BATCH_BYTES if files_per_batch is None else None
    return read_topic_dump(
        spark, table_path(tables_dir, TOPIC_TABLE), topic=topic, streaming=True, max_files_per_trigger=files_per_batch, max_bytes_per_trigger=size
    )


def feed_lines(spark: SparkSession, tables_dir: str, *, streaming: bool = False) -> DataFrame:
    """Lines of the landed feed files."""
    return read_feed_lines(spark, table_path(tables_dir, FEED_TABLE), streaming=streaming)


def track_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored feed selection rules."""
    return spark.read.parquet(table_path(tables_dir, RULES_TABLE))


def offset_commits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The consumer groups' position log."""
    return spark.read.parquet(table_path(tables_dir, COMMITS_TABLE))
