"""The table of current posts against a plain-Python model, over splits of the topic, late files and retries."""

from __future__ import annotations

import tempfile
from pathlib import Path

import bruteforce as bf
import pyarrow.parquet as pq

from feedloom.plans.records import posts_minus_deleted
from feedloom.plans.streams import current_posts
from feedloom.plans.tables import topic_records


def expected_rows(tables_dir: str) -> dict[int, tuple]:
    deleted = {}
    for r in bf.load(tables_dir, "topic_records"):
        message, bad = bf.parse(bf.decode(r["value"]))
        if r["topic"] == "posts" and not bad and message and message.get("text") is None and isinstance(message.get("delete"), dict):
            i = (message["delete"].get("status") or {}).get("id")
            if isinstance(i, int):
                time = r["timestamp"].replace(tzinfo=None)
                deleted[i] = min(deleted.get(i, time), time)
    versions = {}
    for partition, offset, time, i, post in bf.posts(tables_dir):
        if i is not None:
            versions.setdefault(i, {})[partition, offset] = (time, -partition, offset, post)
    return {i: (len(v), i in deleted, deleted.get(i), *((None,) * 11 if i in deleted else max(v.values(), key=lambda x: x[:3])[3])) for i, v in versions.items()}


def as_dict(df) -> dict[int, tuple]:
    rows = df.collect()
    found = {r["id"]: tuple(tuple(v) if isinstance(v, list) else v for v in r[1:]) for r in rows}
    assert len(found) == len(rows)
    return found


def test_tables(spark, tables_dir):
    found = as_dict(current_posts(spark, tables_dir))
    assert found == expected_rows(tables_dir)
    assert any(row[1] for row in found.values())
    assert {i for i, row in found.items() if not row[1]} == {r["id"] for r in posts_minus_deleted(spark, tables_dir).select("id").collect()}


def test_batches_and_late_files(spark, split_topic, small_dir):
    tables, land_oldest = split_topic
    out = f"{tables}/current"
    current_posts(spark, tables, out)
    land_oldest()
    expected = expected_rows(small_dir)
    assert as_dict(current_posts(spark, tables, out)) == expected
    # No text of a withdrawn post is left in any file.
    kept = {row[-1] for row in expected.values()}
    for file in Path(out).rglob("*.parquet"):
        table = pq.read_table(file, partitioning=None)
        if "newest" in table.column_names:
            assert {r["text"] for r in table.column("newest").to_pylist() if r} <= kept
