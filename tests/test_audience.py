"""Audience reports from hourly sketches against exact figures."""

from __future__ import annotations

from datetime import UTC, datetime, timedelta

import bruteforce as bf
import numpy as np

from feedloom.plans.streams import EXAMPLE_PERIODS, audience_by_period
from feedloom.streaming.audience import add_hours, audience


def check(rows, posts, periods):
    """``posts``: (created_at, author_id, followers) of each."""
    assert len(rows) == len(set(periods))
    found = {(r["period_start"], r["period_end"]): r for r in rows}
    for period in periods:
        a, b = (t.replace(tzinfo=None) for t in period)
        own, row = [p for p in posts if a <= p[0] < b], found[a, b]
        assert row["posts"] == len(own)
        authors = len({p[1] for p in own} - {None})
        assert abs(row["authors"] - authors) <= 0.05 * authors
        followers = np.array([p[2] for p in own if p[2] is not None])
        for q, value in ((0.5, row["followers_median"]), (0.9, row["followers_p90"])):
            assert (value is None) == (not len(followers))
            if len(followers):
                assert (followers < value).mean() <= q + 0.01 and (followers <= value).mean() >= q - 0.01


def test_tables(spark, tables_dir):
    posts = {}
    for r in bf.load(tables_dir, "topic_records"):
        status, bad = bf.parse(bf.decode(r["value"]))
        if r["topic"] == "posts" and not bad and status and status.get("text") is not None and status.get("lang") == "en":
            user, time = status.get("user") or {}, bf.created_at(status.get("created_at"))
            if time:
                posts[r["partition"], r["offset"]] = (time, user["id"] if isinstance(user.get("id"), int) else None, user.get("followers_count"))
    periods = [*EXAMPLE_PERIODS, EXAMPLE_PERIODS[0], (datetime(2020, 1, 1, tzinfo=UTC), datetime(2020, 1, 2, tzinfo=UTC))]
    check(audience_by_period(spark, tables_dir, periods).collect(), list(posts.values()), periods)


def test_many_authors_over_late_files(spark, tmp_path):
    start = datetime(2026, 3, 1, tzinfo=UTC)
    posts = spark.range(60_000).selectExpr(
        "CAST(id % 5 AS INT) AS partition", "timestamp_seconds(%d + id * 7 %% 86400) AS created_at" % start.timestamp(), "id * id % 9973 AS author_id", "CAST(id * 31 % 70001 AS INT) AS followers", "id AS offset"
    )
    out = str(tmp_path)
    for k, part in enumerate(("id % 3 = 0", "id % 3 > 0", "id % 2 = 0")):  # the last has only copies
        add_hours(posts.withColumnRenamed("offset", "id").where(part).withColumnRenamed("id", "offset"), k, out)
    periods = [(start, start + timedelta(hours=h)) for h in (0, 1, 5, 24)]
    check(audience(spark, out, periods).collect(), [(r[1], r[2], r[3]) for r in posts.collect()], periods)
