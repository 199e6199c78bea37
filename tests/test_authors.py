"""Author sessions against a plain-Python model."""

from __future__ import annotations

import random
from datetime import datetime, timedelta, timezone

import bruteforce as bf
import pytest

from feedloom.functions.status import json_long
from feedloom.operators.posts import topic_posts
from feedloom.operators.sessions import author_sessions as find_sessions
from feedloom.plans.authors import author_sessions
from feedloom.schemas import AUTHOR_SCHEMA


def naive(t):
    return t.astimezone(timezone.utc).replace(tzinfo=None) if t.tzinfo else t


def sessions(posts, gap: timedelta) -> list[tuple]:
    found = []
    for author, at in sorted(posts):
        if found and found[-1][0] == author and at - found[-1][2] <= gap:
            found[-1] = (author, found[-1][1], at, found[-1][3] + 1)
        else:
            found.append((author, at, at, 1))
    return found


def collected(df) -> list[tuple]:
    return sorted((r.author_id, naive(r.session_start), naive(r.session_end), r.posts) for r in df.collect())


@pytest.mark.parametrize("gap_seconds", [60, 1800, 200_000])
def test_sessions_over_many_days(spark, gap_seconds):
    """Made-up posts: one author never rests, pauses of exactly the gap occur, and times repeat."""
    draw, start = random.Random(5), datetime(2026, 2, 27, 23, 0)
    posts = [(1, start + timedelta(seconds=50 * i)) for i in range(5000)]
    posts += [(2, start + timedelta(seconds=gap_seconds * i)) for i in range(9)]
    posts += [(3, start + timedelta(seconds=(gap_seconds + 1) * i)) for i in range(9)] * 2
    posts += [(a, start + timedelta(seconds=draw.randrange(900_000))) for a in range(4, 9) for _ in range(200)]
    rows = spark.createDataFrame([*posts, (None, start), (1, None)], "author_id long, created_at timestamp").repartition(7)
    assert collected(find_sessions(rows, gap_seconds)) == sessions(posts, timedelta(seconds=gap_seconds))


def test_author_sessions_of_the_topic(spark, tables_dir, tmp_path):
    posts = {}
    for r in bf.load(tables_dir, "topic_records"):
        status, malformed = bf.parse(bf.decode(r["value"]))
        if r["topic"] == "posts" and status and not malformed and status.get("text") is not None:
            author, at = (status.get("user") or {}).get("id"), bf.created_at(status.get("created_at"))
            if isinstance(author, int) and at is not None:
                posts[r["partition"], r["offset"]] = (author, at)
    want = sessions(posts.values(), timedelta(minutes=30))
    assert collected(author_sessions(spark, tables_dir, out=str(tmp_path))) == want != []
    assert collected(author_sessions(spark, tables_dir, out=str(tmp_path))) == want


def test_only_whole_numbers_are_author_ids(spark):
    """Made-up messages: ids of other JSON types count as none."""
    ids = ["7", "-7", '"7"', "7.5", "true", "null", "{}", str(2**63)]
    messages = [(0, k, f'{{"text":"a","user":{{"id":{i}}}}}'.encode()) for k, i in enumerate(ids)]
    records = spark.createDataFrame(messages, "partition int, offset long, value binary")
    posts = topic_posts(records, language=None, keep=["offset"], status=[json_long("user.id").alias("author_id")], schema=AUTHOR_SCHEMA)
    assert {r["offset"]: r["author_id"] for r in posts.collect()} == {0: 7, 1: -7} | dict.fromkeys(range(2, 8))
