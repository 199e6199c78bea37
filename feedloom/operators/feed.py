"""Operators over landed feed files: topic rows and re-landed file detection."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedloom.operators.parse import parse_messages
from feedloom.session import checkpointed


def topic_rows(messages: DataFrame, topic: str = "posts", message: str = "message", keep: list[str] | None = None) -> DataFrame:
    """Messages as unkeyed topic records: topic, NULL key, UTF-8 value bytes."""
    return messages.select(
        *(keep or []),
        F.lit(topic).alias("topic"),
        F.lit(None).cast("binary").alias("key"),
        F.encode(F.col(message), "UTF-8").alias("value"),
    )


def parsed_messages(messages: DataFrame, message: str = "message") -> DataFrame:
    """Feed messages parsed like topic values; see ``parse.parse_messages``."""
    return parse_messages(messages, message)


def relanded_files(lines: DataFrame) -> DataFrame:
    """Files whose lines repeat an earlier file line for line.

    Files are ordered by landing time, then path. A file's content is its
    lines by line number. Each file is first reduced to a content signature
    (line count and two order-aware hashes of (line_no, line)), aggregated
    map-side, so no file's lines are ever gathered in one place. Files
    sharing a signature are then checked line by line against the first
    file of the group, so a hash collision cannot report a false repeat.
    """
    per_line = lines.select("file_path", "landed_at", "line_no", "line")
    files = per_line.groupBy("file_path").agg(
        F.count(F.lit(1)).alias("lines"),
        F.min("landed_at").alias("landed_at"),
        F.bit_xor(F.xxhash64("line_no", "line")).alias("h1"),
        F.sum(F.hash("line_no", "line").cast("long")).alias("h2"),
    )
    files = checkpointed(files)  # one small row per file, read several times below
    signature = ["lines", "h1", "h2"]
    firsts = files.groupBy(*signature).agg(F.min(F.struct("landed_at", "file_path")).alias("first"))
    candidates = files.join(firsts, signature).where(F.col("first.file_path") != F.col("file_path"))
    candidates = candidates.select("file_path", F.col("first.file_path").alias("original_path"), "lines", "landed_at")

    # Line-by-line check of each candidate against its original.
    repeat_lines = per_line.join(candidates.select("file_path", "original_path"), "file_path").select("original_path", "file_path", "line_no", "line")
    originals = candidates.select(F.col("original_path").alias("file_path")).distinct()
    original_lines = per_line.join(originals, "file_path", "left_semi").select(F.col("file_path").alias("original_path"), "line_no", F.col("line").alias("original_line"))
    same = repeat_lines.join(original_lines, ["original_path", "line_no"]).where(F.col("line") == F.col("original_line"))
    matched = same.groupBy("file_path").agg(F.count(F.lit(1)).alias("same_lines"))
    return candidates.join(matched, "file_path").where(F.col("same_lines") == F.col("lines")).select(
        "file_path", "original_path", "lines", "landed_at"
    )
