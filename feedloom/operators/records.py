"""Operators over raw topic records: inspection, positions, keys and notices.

Aggregations are staged so that no group is ever gathered whole: record
copies collapse first on their position (a key with no skew), and only then
are positions counted per partition or per key, with map-side partial
aggregation absorbing hot keys such as one bot author's.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedloom.functions.records import key_as_long, record_line
from feedloom.functions.text import decode_utf8

POSITION_KEY = ["topic", "partition", "offset"]


def inspect_records(records: DataFrame) -> DataFrame:
    """Offset, key read as a long and value as text, plus one printable line.

    One row per record; copies and NULL values included, nothing parsed.
    """
    rows = records.select("partition", "offset", key_as_long("key").alias("key_long"), decode_utf8("value").alias("value_text"))
    return rows.withColumn("line", record_line("offset", "key_long", "value_text"))


def redelivered(records: DataFrame) -> DataFrame:
    """Record positions held more than once, with the number of copies."""
    counts = records.groupBy(*POSITION_KEY).agg(F.count(F.lit(1)).alias("copies"))
    return counts.where(F.col("copies") >= 2)


def partition_summary(records: DataFrame) -> DataFrame:
    """Per topic partition: rows, distinct offsets, offset and time ranges, keyed.

    Two stages: copies collapse per position (partial aggregation, no skew),
    then positions are summed per partition.
    """
    per_position = records.groupBy(*POSITION_KEY).agg(
        F.count(F.lit(1)).alias("copies"),
        F.max(F.col("key").isNotNull().cast("int")).alias("keyed"),
        F.min("timestamp").alias("t_min"),
        F.max("timestamp").alias("t_max"),
    )
    return per_position.groupBy("topic", "partition").agg(
        F.sum("copies").alias("rows"),
        F.count(F.lit(1)).alias("records"),
        F.min("offset").alias("first_offset"),
        F.max("offset").alias("last_offset"),
        F.min("t_min").alias("first_time"),
        F.max("t_max").alias("last_time"),
        F.sum("keyed").cast("long").alias("keyed"),
    )


def records_per_key(records: DataFrame) -> DataFrame:
    """Distinct positions and partitions per record key read as a long.

    Keys that are not 8 bytes (NULL included) form the NULL group. Staged for
    skew: positions collapse first, then (key, partition) counts are combined
    map-side, so a hot key reaches the final stage as one row per partition.
    """
    positions = records.select("partition", "offset", key_as_long("key").alias("key_long")).distinct()
    per_partition = positions.groupBy("key_long", "partition").agg(F.count(F.lit(1)).alias("n"))
    return per_partition.groupBy("key_long").agg(F.sum("n").alias("records"), F.count(F.lit(1)).alias("partitions"))


def invalid_utf8(records: DataFrame) -> DataFrame:
    """Records whose value bytes are not valid UTF-8, with the repaired text."""
    bad = records.where(F.col("value").isNotNull() & ~F.is_valid_utf8(F.col("value").cast("string")))
    return bad.select(*POSITION_KEY, "value", decode_utf8("value").alias("value_text")).distinct()


def _json_long(doc: Column, path: str) -> Column:
    return F.get_json_object(doc, path).try_cast("long")


def notice_columns() -> list[Column]:
    """Kind and carried values of a notice (a clean message with no text)."""
    kind = F.when(F.col("delete").isNotNull(), F.lit("delete")).when(F.col("limit").isNotNull(), F.lit("limit")).otherwise(F.lit("other"))
    is_delete = kind == "delete"
    return [
        kind.alias("kind"),
        F.when(is_delete, _json_long(F.col("delete"), "$.status.id")).alias("status_id"),
        F.when(is_delete, _json_long(F.col("delete"), "$.status.user_id")).alias("user_id"),
        F.when(kind == "limit", _json_long(F.col("limit"), "$.track")).alias("track"),
    ]


def is_notice() -> Column:
    """A clean, non-blank message without text."""
    return ~F.col("blank") & ~F.col("malformed") & F.col("text").isNull()
