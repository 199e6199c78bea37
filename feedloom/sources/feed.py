"""Reading landed feed files: one unparsed message per line.

Feed collectors land files of newline-separated JSON messages. Jobs read them
either from a table of lines (``line, file_path, line_no, landed_at``) or
straight from the landed text files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedloom.functions.text import is_blank, strip_one_cr
from feedloom.schemas import FEED_LINE_SCHEMA
from feedloom.sources.topic import is_directory


def read_feed_lines(spark: SparkSession, path: str, *, streaming: bool = False, max_files_per_trigger: int | None = None) -> DataFrame:
    """The table of landed lines, as a batch or as a stream of new files."""
    if not streaming:
        return spark.read.schema(FEED_LINE_SCHEMA).parquet(path)
    reader = spark.readStream.schema(FEED_LINE_SCHEMA)
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    if is_directory(spark, path):
        return reader.parquet(path)
    folder, _, name = path.rstrip("/").rpartition("/")
    return reader.option("pathGlobFilter", name).parquet(folder)


def read_feed_files(spark: SparkSession, folder: str, *, streaming: bool = False, glob: str = "*.json*") -> DataFrame:
    """Landed text files (plain or gzip) as ``line, file_path`` rows.

    Lines split on '\\n' only, so a CRLF file keeps its '\\r' for
    ``feed_messages`` to remove. New files are picked up as they land when
    ``streaming``.
    """
    reader = (spark.readStream if streaming else spark.read).format("text").option("lineSep", "\n")
    reader = reader.option("recursiveFileLookup", "true").option("pathGlobFilter", glob).schema("value STRING")
    df = reader.load(folder)
    return df.select(F.col("value").alias("line"), F.col("_metadata.file_path").alias("file_path"))


def feed_messages(lines: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """One message per landed line, keep-alive lines dropped.

    The message is the line without one trailing carriage return; a message
    that is empty or all white space is a keep-alive. Nothing else changes:
    malformed, notice and repeated messages stay.
    """
    keep = keep if keep is not None else [c for c in lines.columns if c != "line"]
    msgs = lines.select(*keep, strip_one_cr("line").alias("message"))
    return msgs.where(~is_blank("message"))
