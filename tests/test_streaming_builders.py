"""Streaming builders and the landed-file reader, on small inputs.

Feed files written here are made up for the tests.
"""

from __future__ import annotations

import gzip
import tempfile
import uuid
from pathlib import Path

from pyspark.sql import functions as F
from feedloom.plans.tables import topic_records
from feedloom.sources.feed import feed_messages, read_feed_files
from feedloom.streaming import jobs


def _memory(df, mode="append"):
    name = f"t_{uuid.uuid4().hex[:8]}"
    ckpt = tempfile.mkdtemp(prefix="feedloom-ckpt-")
    q = df.writeStream.format("memory").queryName(name).outputMode(mode).option("checkpointLocation", ckpt).trigger(availableNow=True).start()
    q.awaitTermination()
    assert q.exception() is None
    return q, name


def test_console_post_job_processes_everything(spark, small_dir):
    stream = topic_records(spark, small_dir, streaming=True)
    q = jobs.start_english_posts(stream, tempfile.mkdtemp(prefix="feedloom-console-"), interval=None)
    try:
        q.processAllAvailable()
        total = sum(p["numInputRows"] for p in q.recentProgress)
    finally:
        q.stop()
    assert total == topic_records(spark, small_dir, topic=None).count()


def test_landed_text_files(spark):
    folder = Path(tempfile.mkdtemp(prefix="feedloom-landing-"))
    (folder / "dt=2026-03-01").mkdir()
    (folder / "dt=2026-03-01" / "a.json").write_bytes(b'{"text":"one","lang":"en"}\r\n\r\n \n{"limit":{"track":1}}\r\n')
    with gzip.open(folder / "dt=2026-03-01" / "b.json.gz", "wb") as f:
        f.write(b'{"text":"two"}\n\t\n')
    lines = read_feed_files(spark, str(folder))
    got = sorted(r.message for r in feed_messages(lines).collect())
    assert got == ['{"limit":{"track":1}}', '{"text":"one","lang":"en"}', '{"text":"two"}']
    assert lines.where(F.col("file_path").endswith("b.json.gz")).count() == 2


def test_printed_posts(spark, capsys):
    """The posts are made up for the test."""
    batch = spark.range(0, 1000, 1, 3).select(F.concat(F.lit("post "), "id").alias("text"))
    assert jobs.print_posts(batch, 7, num_rows=5) == 1000
    assert jobs.print_posts(batch.limit(0), 8) == 0
