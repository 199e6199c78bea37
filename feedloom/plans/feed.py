"""Jobs over landed feed files: messages, relay, selection, posts, quarantine."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedloom.functions.text import unescape_entities
from feedloom.operators import selection as sel
from feedloom.operators.feed import parsed_messages, relanded_files as find_relanded, topic_rows
from feedloom.operators.posts import filter_has_text, filter_language, flatten_post
from feedloom.plans.records import write_quarantine
from feedloom.plans.selection import EXAMPLE_TERMS
from feedloom.plans.tables import feed_lines
from feedloom.session import new_work_dir
from feedloom.sources.feed import feed_messages as to_messages
from feedloom.sources.feed import read_feed_files
from feedloom.streaming.once import append_to_folder

# Reference SQL (DuckDB, tables as views under their names).
FEED_MESSAGES_SQL = """
WITH m AS (
  SELECT file_path, line_no,
         CASE WHEN right(line, 1) = chr(13) THEN left(line, length(line) - 1) ELSE line END AS message
  FROM feed_lines)
SELECT file_path, line_no, message FROM m WHERE NOT regexp_matches(message, '^[ \t\n\r\f\v]*$')
"""

RELAY_FEED_SQL = """
WITH m AS (
  SELECT file_path, line_no,
         CASE WHEN right(line, 1) = chr(13) THEN left(line, length(line) - 1) ELSE line END AS message
  FROM feed_lines)
SELECT file_path, line_no, 'posts' AS topic, CAST(NULL AS BLOB) AS "key", encode(message) AS "value"
FROM m WHERE NOT regexp_matches(message, '^[ \t\n\r\f\v]*$')
"""

RELANDED_FILES_SQL = """
WITH files AS (
  SELECT file_path, min(landed_at) AS landed_at, count(*) AS lines, list(line ORDER BY line_no) AS content
  FROM feed_lines GROUP BY file_path),
ranked AS (
  SELECT *, first_value(file_path) OVER (PARTITION BY content ORDER BY landed_at, file_path) AS original_path
  FROM files)
SELECT file_path, original_path, lines, landed_at FROM ranked WHERE file_path <> original_path
"""

LINE_KEY = ["file_path", "line_no"]


def feed_messages(spark: SparkSession, tables_dir: str, *, streaming: bool = False) -> DataFrame:
    """One unparsed message per landed line, keep-alive lines dropped."""
    return to_messages(feed_lines(spark, tables_dir, streaming=streaming), keep=LINE_KEY)


def relay_rows(messages: DataFrame) -> DataFrame:
    """Every message as an unkeyed record of the post topic."""
    return topic_rows(messages, keep=LINE_KEY)


def ingest_rows(messages: DataFrame, spark: SparkSession, terms: Sequence[str] | None, fraction: float) -> DataFrame:
    """Messages selected by track terms, or by sample without terms, as topic records.

    Messages are parsed only to evaluate the selection; notices and malformed
    messages are dropped, and the original text is published unchanged.
    """
    parsed = parsed_messages(messages)
    statuses = filter_has_text(parsed.where(~F.col("malformed")))
    statuses = statuses.withColumn("match_text", unescape_entities("text"))
    selected = sel.select_feed(statuses, spark, terms, fraction, text="match_text")
    return topic_rows(selected, keep=LINE_KEY)


def relay_feed(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Relay every landed message to the post topic unchanged (a Parquet topic folder here).

    Runs as a checkpointed stream over the landed lines, so a later call with
    the same ``out`` reads only new files. ``streaming.jobs.publish`` writes to a broker instead.
    """
    return append_to_folder(relay_rows(feed_messages(spark, tables_dir, streaming=True)), out or new_work_dir(spark, "relay-feed"))


def ingest_feed(
    spark: SparkSession,
    tables_dir: str,
    terms: Sequence[str] | None = EXAMPLE_TERMS,
    fraction: float = sel.DEFAULT_FRACTION,
    out: str | None = None,
) -> DataFrame:
    """Publish the landed messages selected by terms (or by sample) to the post topic."""
    messages = feed_messages(spark, tables_dir, streaming=True)
    return append_to_folder(ingest_rows(messages, spark, terms, fraction), out or new_work_dir(spark, "ingest-feed"))


def feed_posts(messages: DataFrame, language: str | None = "en", keep: Sequence[str] = LINE_KEY) -> DataFrame:
    """Flat posts straight from feed messages, after the columns ``keep``."""
    parsed = parsed_messages(messages)
    return filter_language(flatten_post(filter_has_text(parsed.where(~F.col("malformed"))), keep=list(keep)), language)


def english_posts_from_feed(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """English posts from the landed lines, without going through the topic.

    A checkpointed stream: a later call with the same ``out`` reads only new files.
    """
    return append_to_folder(feed_posts(feed_messages(spark, tables_dir, streaming=True)), out or new_work_dir(spark, "feed-posts"))


def english_posts_from_files(spark: SparkSession, folder: str, out: str | None = None, glob: str = "*") -> DataFrame:
    """English posts from landed text files, gzip and plain, anywhere under ``folder``.

    Files ending in ``.gz`` are unpacked; ``glob`` selects file names. Only a line
    feed ends a line. ``file_path`` is the path each post was read from. A
    checkpointed stream: a later call with the same ``out`` reads only new files.
    """
    messages = to_messages(read_feed_files(spark, folder, streaming=True, glob=glob))
    return append_to_folder(feed_posts(messages, keep=["file_path"]), out or new_work_dir(spark, "file-posts"))


def malformed_feed_rows(lines: DataFrame) -> DataFrame:
    """Landed lines whose (non keep-alive) message cannot be read as a status."""
    messages = to_messages(lines, keep=[*LINE_KEY, "landed_at"])
    return parsed_messages(messages).where(F.col("malformed")).select(*LINE_KEY, "landed_at", "message")


def malformed_feed_lines(spark: SparkSession, tables_dir: str, quarantine_dir: str | None = None) -> DataFrame:
    """Quarantine malformed landed lines into their own folder before publishing."""
    path = quarantine_dir or new_work_dir(spark, "quarantine-feed")
    return write_quarantine(malformed_feed_rows(feed_lines(spark, tables_dir)), path)


def relanded_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed files that repeat an earlier file line for line."""
    return find_relanded(feed_lines(spark, tables_dir))
