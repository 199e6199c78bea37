"""Reading a message topic, from a broker or from a Parquet dump of its records.

Both give the same seven record columns (``schemas.RECORD_SCHEMA``), batch or
streaming, so every operator downstream is unaware of where records come from.
"""

from __future__ import annotations

import json
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedloom.schemas import RECORD_COLUMNS, RECORD_SCHEMA


def kafka_options(
    bootstrap_servers: str,
    topic: str,
    *,
    starting_offsets: str | Mapping[int, int] = "latest",
    max_offsets_per_trigger: int | None = None,
    extra: Mapping[str, str] | None = None,
) -> dict[str, str]:
    """Options for Spark's Kafka source subscribing to one topic.

    ``starting_offsets`` is 'earliest', 'latest' or a mapping of partition to
    the first offset to read (a consumer group's resume positions).
    """
    opts = {"kafka.bootstrap.servers": bootstrap_servers, "subscribe": topic}
    if isinstance(starting_offsets, Mapping):
        opts["startingOffsets"] = json.dumps({topic: {str(p): int(o) for p, o in starting_offsets.items()}})
    else:
        opts["startingOffsets"] = starting_offsets
    if max_offsets_per_trigger is not None:
        opts["maxOffsetsPerTrigger"] = str(int(max_offsets_per_trigger))
    opts.update(extra or {})
    return opts


def read_kafka_topic(spark: SparkSession, options: Mapping[str, str], *, streaming: bool = True) -> DataFrame:
    """Records of a broker topic. Needs the Kafka connector on the classpath."""
    reader = spark.readStream if streaming else spark.read
    return reader.format("kafka").options(**options).load().select(*RECORD_COLUMNS)


def path_exists(spark: SparkSession, path: str, *, folder: bool = False) -> bool:
    """True when the path names an existing file or folder (of any Hadoop file system); with ``folder``, only a folder."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath) and (not folder or fs.getFileStatus(hpath).isDirectory())


def is_directory(spark: SparkSession, path: str) -> bool:
    """True when the path names an existing folder (of any Hadoop file system)."""
    return path_exists(spark, path, folder=True)


def read_topic_dump(
    spark: SparkSession,
    path: str,
    *,
    topic: str | None = "posts",
    streaming: bool = False,
    max_files_per_trigger: int | None = None,
    max_bytes_per_trigger: int | None = None,
) -> DataFrame:
    """Records of a topic from a Parquet dump of the record layout.

    ``topic`` keeps one topic's records (the predicate reaches the Parquet
    scan); None keeps all. A streaming read picks up files as they land; a
    single-file dump is streamed through its folder with a name filter,
    because file streams watch folders. A micro-batch takes at most so many
    files, or so many bytes of files but at least one; set one of both at most.
    """
    if streaming:
        reader = spark.readStream.schema(RECORD_SCHEMA)
        if max_files_per_trigger is not None:
            reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
        if max_bytes_per_trigger is not None:
            reader = reader.option("maxBytesPerTrigger", int(max_bytes_per_trigger))
        if is_directory(spark, path):
            df = reader.parquet(path)
        else:
            folder, _, name = path.rstrip("/").rpartition("/")
            df = reader.option("pathGlobFilter", name).parquet(folder)
    else:
        df = spark.read.schema(RECORD_SCHEMA).parquet(path)
    df = df.select(*RECORD_COLUMNS)
    return df if topic is None else df.where(F.col("topic") == F.lit(topic))
