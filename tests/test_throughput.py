"""The feed's way through the topic, and landed text files, over restarts."""

from __future__ import annotations

import gzip
import json
import shutil
import tempfile
from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from feedloom.operators.numbering import with_positions
from feedloom.plans import feed
from feedloom.plans.throughput import feed_through_topic
from feedloom.sources.feed import read_feed_files
from feedloom.streaming.jobs import start_feed_relay


def rows(df):
    return Counter(tuple(tuple(v) if isinstance(v, list) else v for v in r) for r in df.collect())


def test_only_new_files_are_added_later(spark, small_dir):
    tables, out = Path(tempfile.mkdtemp(prefix="feedloom-tables-")), tempfile.mkdtemp(prefix="feedloom-through-")
    shutil.copy(f"{small_dir}/topic_records.parquet", tables)
    lines = spark.read.parquet(f"{small_dir}/feed_lines.parquet")
    before = None
    for part in range(3):
        lines.where(F.pmod(F.xxhash64("file_path", "line_no"), F.lit(3)) == part).coalesce(1).write.mode("append").parquet(str(tables / "feed_lines.parquet"))
        found = rows(feed_through_topic(spark, str(tables), out))
        assert before is None or not before - found
        before = found
    assert before == rows(feed_through_topic(spark, small_dir))


def test_places_are_repeatable_and_without_gaps(spark):
    lines = spark.range(1000).selectExpr("concat('f', id % 7) AS file_path", "id DIV 7 AS line_no")
    ends = {0: 10, 3: -1, 4: 1 << 40}
    places = [{(r["file_path"], r["line_no"]): (r["partition"], r["offset"]) for r in with_positions(x, ends, ["file_path", "line_no"]).collect()} for x in (lines, lines.repartition(5))]
    assert places[0] == places[1]
    for partition, end in ends.items():
        offsets = sorted(o for p, o in places[0].values() if p == partition)
        assert offsets == list(range(end + 1, end + 1 + len(offsets))) and offsets


def status(k, **fields):
    """A message made up for these tests."""
    return json.dumps({"id": k, "text": f"post {k}", "lang": "en", **fields})


@pytest.fixture
def landing():
    folder = Path(tempfile.mkdtemp(prefix="feedloom-landing-"))

    def land(name: str, text: str) -> None:
        own = folder / "dt=2026-03-01" / name
        own.parent.mkdir(exist_ok=True)
        own.write_bytes(gzip.compress(text.encode()) if name.endswith(".gz") else text.encode())

    return str(folder), land


def test_text_files_are_read_once(spark, landing):
    folder, land = landing
    out = tempfile.mkdtemp(prefix="feedloom-files-")
    land("a.json", f"{status(1)}\r\n\r\n \n{status(2)}\n{{cut\n")
    land("b.json.gz", f"{status(2)}\r\n{status(3, lang='de')}\n\n{status(4)}")
    found = lambda: sorted((r["file_path"].rsplit("/", 1)[1], r["text"]) for r in feed.english_posts_from_files(spark, folder, out).collect())
    first = [("a.json", "post 1"), ("a.json", "post 2"), ("b.json.gz", "post 2"), ("b.json.gz", "post 4")]
    assert found() == first
    land("c.json", f"{status(5)}\r{status(6)}\n")
    assert found() == [*first, ("c.json", "post 5")]  # after a lone carriage return comes more text of the same line
    assert found() == [*first, ("c.json", "post 5")]


def test_relay_sees_each_message_once_over_a_restart(spark, landing):
    folder, land = landing
    out = tempfile.mkdtemp(prefix="feedloom-relay-")
    for name in ("a.json", "b.json.gz"):
        land(name, f"{status(name)}\r\n\n")
        relay = start_feed_relay(read_feed_files(spark, folder, streaming=True), f"{out}/_checkpoint", path=f"{out}/topic", interval=None)
        relay.processAllAvailable()
        relay.stop()
    records = spark.read.parquet(f"{out}/topic").collect()
    assert sorted(json.loads(r["value"])["id"] for r in records) == ["a.json", "b.json.gz"]
    assert {(r["topic"], r["key"]) for r in records} == {("posts", None)}
