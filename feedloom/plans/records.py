"""Record-level jobs over the topic: inspection, validation and compliance."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedloom.functions.status import parse_created_at, post_columns
from feedloom.functions.text import strip_one_cr
from feedloom.operators import records as rec
from feedloom.operators.parse import MESSAGE_KINDS, message_kind, parse_messages
from feedloom.operators.posts import POSITION, parsed_records
from feedloom.plans.tables import feed_lines, topic_records
from feedloom.schemas import POST_COLUMNS
from feedloom.session import checkpointed, new_work_dir


# Reference SQL (DuckDB, tables as views under their names).
TOPIC_POSITIONS_SQL = """
SELECT topic, "partition", count(*) AS "rows", count(DISTINCT "offset") AS records,
       min("offset") AS first_offset, max("offset") AS last_offset,
       min("timestamp") AS first_time, max("timestamp") AS last_time,
       count(DISTINCT CASE WHEN "key" IS NOT NULL THEN "offset" END) AS keyed
FROM topic_records GROUP BY topic, "partition"
"""

REDELIVERED_RECORDS_SQL = """
SELECT topic, "partition", "offset", count(*) AS copies
FROM topic_records GROUP BY topic, "partition", "offset" HAVING count(*) >= 2
"""

RECORDS_PER_KEY_SQL = """
WITH k AS (
  SELECT "partition", "offset",
         CASE WHEN octet_length("key") = 8 THEN CAST('0x' || hex("key") AS UBIGINT) END AS u
  FROM topic_records WHERE topic = 'posts'),
pos AS (
  SELECT DISTINCT "partition", "offset",
         CAST(CASE WHEN u >= 9223372036854775808 THEN CAST(u AS HUGEINT) - 18446744073709551616
                   ELSE CAST(u AS HUGEINT) END AS BIGINT) AS key_long
  FROM k)
SELECT key_long, count(*) AS records, count(DISTINCT "partition") AS partitions FROM pos GROUP BY key_long
"""


def inspect_topic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every record of the post topic: offset, key as a long, value as text, line.

    The streaming form, printing each line, is
    ``streaming.jobs.start_topic_inspector``.
    """
    return rec.inspect_records(topic_records(spark, tables_dir))


def redelivered_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Record positions (any topic) that the dump holds more than once."""
    return rec.redelivered(topic_records(spark, tables_dir, topic=None))


def topic_positions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per topic partition: counts, offset range, time range and keyed records."""
    return rec.partition_summary(topic_records(spark, tables_dir, topic=None))


def records_per_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records and partitions per record key read as an author id (hot keys)."""
    return rec.records_per_key(topic_records(spark, tables_dir))


def invalid_utf8_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records of every topic whose value bytes are not valid UTF-8."""
    return rec.invalid_utf8(topic_records(spark, tables_dir, topic=None))


def write_quarantine(df: DataFrame, path: str) -> DataFrame:
    """Write rows to their own Parquet folder and return them as read back."""
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


def malformed_record_rows(records: DataFrame) -> DataFrame:
    """Records whose non-blank message cannot be read as a status, one per position."""
    parsed = parsed_records(records.withColumnRenamed("timestamp", "record_time"), keep=[*POSITION, "record_time"])
    return parsed.where(F.col("malformed")).select(*POSITION, "record_time", "value_text").distinct()


def malformed_records(spark: SparkSession, tables_dir: str, quarantine_dir: str | None = None) -> DataFrame:
    """Quarantine malformed topic records into their own folder.

    The folder defaults to a fresh one under the session's checkpoint folder.
    """
    path = quarantine_dir or new_work_dir(spark, "quarantine-records")
    return write_quarantine(malformed_record_rows(topic_records(spark, tables_dir)), path)


def notice_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delete, limit and other notices, with the ids and counts they carry."""
    records = topic_records(spark, tables_dir).withColumnRenamed("timestamp", "record_time")
    parsed = parsed_records(records, keep=[*POSITION, "record_time"])
    return parsed.where(rec.is_notice()).select(*POSITION, "record_time", *rec.notice_columns()).distinct()


def _kind_counts(messages: DataFrame, message: str, source: str) -> DataFrame:
    kinds = parse_messages(messages.select(message), message, keep=[]).select(message_kind().alias("kind"))
    # A global aggregate always yields one row, so every kind appears, 0 if absent.
    totals = kinds.agg(*[F.count_if(F.col("kind") == k).alias(k) for k in MESSAGE_KINDS])
    long = totals.unpivot([], list(MESSAGE_KINDS), "kind", "records")
    return long.select(F.lit(source).alias("source"), "kind", "records")


def message_kind_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages by kind in the topic (copies included) and in the landed feed."""
    topic = topic_records(spark, tables_dir).select(F.make_valid_utf8(F.col("value").cast("string")).alias("message"))
    feed = feed_lines(spark, tables_dir).select(strip_one_cr("line").alias("message"))
    return _kind_counts(topic, "message", "topic").unionByName(_kind_counts(feed, "message", "feed"))


def field_completeness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often each status field the post job reads is absent, per language."""
    parsed = parsed_records(topic_records(spark, tables_dir), keep=POSITION)
    statuses = parsed.where(~F.col("malformed") & F.col("text").isNotNull())
    user, place = F.col("user"), F.col("place")
    flags = {
        "no_user": user.isNull(),
        "no_followers": user.isNotNull() & F.col("user.followers_count").isNull(),
        "no_place": place.isNull(),
        "no_country": place.isNotNull() & F.col("place.country").isNull(),
        "no_favorites": F.col("favorite_count").isNull(),
        "no_retweets": F.col("retweet_count").isNull(),
        "no_hashtag_list": F.col("entities.hashtags").isNull(),
        "no_sensitive_flag": F.col("possibly_sensitive").isNull(),
        "bad_created_at": parse_created_at("created_at").isNull(),
    }
    per_position = statuses.select(*POSITION, "lang", *[c.alias(n) for n, c in flags.items()]).distinct()
    return per_position.groupBy("lang").agg(
        F.count(F.lit(1)).alias("statuses"), *[F.count_if(F.col(n)).alias(n) for n in flags]
    )


def keyed_by_status(records: DataFrame) -> DataFrame:
    """English posts and delete notices in one parse, keyed by the status id; batch or streaming.

    ``role`` is 'post' or 'delete'; ``status_id`` is the post's id or the id
    the notice withdraws. Rows without an id are left out.
    """
    parsed = parsed_records(records.withColumnRenamed("timestamp", "record_time"), keep=[*POSITION, "record_time"]).where(~F.col("malformed"))
    is_post = F.col("text").isNotNull() & (F.col("lang") == F.lit("en"))
    is_delete = rec.is_notice() & F.col("delete").isNotNull()
    role = F.when(is_post, F.lit("post")).when(is_delete, F.lit("delete"))
    status_id = F.when(is_post, F.col("id")).otherwise(F.get_json_object("delete", "$.status.id").try_cast("long"))
    keyed = parsed.select(*POSITION, "record_time", role.alias("role"), status_id.alias("status_id"), *post_columns())
    return keyed.where(F.col("role").isNotNull() & F.col("status_id").isNotNull())


def posts_minus_deleted(spark: SparkSession, tables_dir: str) -> DataFrame:
    """English posts (one per position) that no delete notice withdraws.

    One parse and one shuffle: posts and notices are partitioned together by
    status id, and a window over each id tells whether any notice names it.
    """
    keyed = keyed_by_status(topic_records(spark, tables_dir))
    deleted = F.max((F.col("role") == "delete").cast("int")).over(Window.partitionBy("status_id"))
    kept = keyed.withColumn("deleted", deleted).where((F.col("role") == "post") & (F.col("deleted") == 0))
    return kept.select(*POSITION, "record_time", F.col("status_id").alias("id"), *POST_COLUMNS).distinct()


def deleted_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """English posts that a delete notice withdraws, with where the notice stands.

    Posts and notices come from one parse: their narrow projection is
    checkpointed once and read by both sides of the join on status id.
    Redelivered copies collapse after the join, where rows are already
    partitioned by the id.
    """
    keyed = checkpointed(keyed_by_status(topic_records(spark, tables_dir)).select(*POSITION, "record_time", "role", "status_id"))
    posts = keyed.where(F.col("role") == "post").select("status_id", *POSITION, "record_time")
    notices = keyed.where(F.col("role") == "delete").select(
        "status_id",
        F.col("partition").alias("notice_partition"),
        F.col("offset").alias("notice_offset"),
        F.col("record_time").alias("notice_time"),
    )
    pairs = posts.join(notices, "status_id").select(
        F.col("status_id").alias("id"),
        *POSITION,
        "notice_partition",
        "notice_offset",
        (F.col("notice_time") < F.col("record_time")).alias("deleted_before"),
    )
    return pairs.distinct()
