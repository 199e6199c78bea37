"""Trends, hashtag sets, feed mix, replays and consumer lag against plain-Python versions."""

from __future__ import annotations

import itertools
from collections import Counter, defaultdict
from datetime import timedelta
from math import prod

import bruteforce as bf
import pytest

from feedloom.operators.trends import frequent_sets, trending
from feedloom.plans import offsets, reports
from feedloom.plans.tables import topic_records


def trends_of(counts: dict[tuple, int]) -> set[tuple]:
    hours = defaultdict(list)
    for (hour, tag), n in counts.items():
        earlier = [counts.get((hour - timedelta(hours=k), tag), 0) for k in range(1, 25)]
        if n > max(earlier):
            hours[hour].append((sum(earlier) - 24 * n, tag.encode(), tag, n, max(earlier), sum(earlier) / 24))
    return {(hour, tag, n, peak, mean, rank) for hour, rows in hours.items() for rank, (_, _, tag, n, peak, mean) in enumerate(sorted(rows), 1)}


def test_trending_hashtags(spark, tables_dir):
    posts, counts = {(p, o): post for p, o, _, _, post in bf.posts(tables_dir)}, Counter()
    for post in posts.values():
        if post[3] is not None:
            counts.update((post[3].replace(minute=0, second=0), tag) for tag in set(post[2]) - {None})
    assert {tuple(r) for r in reports.trending_hashtags(spark, tables_dir).collect()} == trends_of(counts)


def test_a_gap_counts_as_zero(spark):
    rows = [("2026-03-01 00:00:00", 5), ("2026-03-01 01:00:00", 5), ("2026-03-02 01:00:00", 5), ("2026-03-02 02:00:00", 6), ("2026-03-03 02:00:00", 6), ("2026-03-03 03:00:00", 1)]
    counts = spark.createDataFrame([(t, "a", n) for t, n in rows], "t string, hashtag string, posts long").selectExpr("timestamp(t) AS window_start", "hashtag", "posts")
    found = {(str(r["window_start"]), r["peak_before"], r["mean_before"]) for r in trending(counts).collect()}
    assert found == {("2026-03-01 00:00:00", 0, 0.0), ("2026-03-02 02:00:00", 5, 5 / 24)}


def sets_of(lists: list[set], least: int) -> dict[tuple, tuple]:
    lists = [x for x in lists if x]
    counts = Counter(c for tags in lists for size in range(1, len(tags) + 1) for c in itertools.combinations(sorted(tags), size))
    share = lambda c: prod(counts[t,] / len(lists) for t in c)
    return {c: (n, n / len(lists) / share(c)) for c, n in counts.items() if n >= least and len(c) > 1}


def check_sets(found, expected):
    rows = {tuple(r["hashtags"]): (r["posts"], r["lift"]) for r in found}
    assert {k: v[0] for k, v in rows.items()} == {k: v[0] for k, v in expected.items()}
    assert all(rows[k][1] == pytest.approx(v[1]) for k, v in expected.items())


def test_sets_with_a_very_common_hashtag(spark):
    lists = [["all", *(f"t{k % m}" for m in (2, 3, 5, 7)), None, "all"][: 2 + k % 6] for k in range(300)] + [[], None]
    posts = spark.createDataFrame(list(enumerate(lists)), "id long, hashtags array<string>")
    check_sets(frequent_sets(posts, 20).collect(), sets_of([set(x or []) - {None} for x in lists], 20))


def author_id(status):
    i = (status.get("user") or {}).get("id")
    return i if isinstance(i, int) and not isinstance(i, bool) and -(2**63) <= i < 2**63 else None


def test_feed_mix_report(spark, tables_dir):
    posts = {}
    for r in bf.load(tables_dir, "topic_records"):
        status, bad = bf.parse(bf.decode(r["value"]))
        if r["topic"] == "posts" and not bad and status and status.get("text") is not None:
            flat = bf.flatten(status)
            posts[r["partition"], r["offset"]] = (flat[4], flat[7], flat[5], author_id(status))
    expected = {}
    for chosen in itertools.product((True, False), repeat=3):
        groups = defaultdict(list)
        for *values, author in posts.values():
            groups[tuple(v if use else None for v, use in zip(values, chosen, strict=True))].append(author)
        expected |= {(*values, *chosen): (len(a), len(set(a) - {None})) for values, a in groups.items()}
    rows = reports.feed_mix_report(spark, tables_dir).collect()
    assert {tuple(r[:6]): tuple(r[6:]) for r in rows} == expected and len(rows) == len(expected)


def test_replay_differences(spark, tables_dir):
    held = [Counter((i, *post) for (_, _), (i, post) in {(p, o): (i, post) for p, o, _, i, post in bf.posts(tables_dir, None, topic)}.items()) for topic in ("posts", "posts_replay")]
    topics = [topic_records(spark, tables_dir), topic_records(spark, tables_dir, topic="posts_replay")]
    for (original, replay), (a, b) in ((held, topics), (held[::-1], topics[::-1])):
        found = {tuple(tuple(v) if isinstance(v, list) else v for v in r[:12]): tuple(r[12:]) for r in reports.replay_differences(a, b).collect()}
        assert found == {post: (max(original[post] - replay[post], 0), max(replay[post] - original[post], 0)) for post in original | replay if original[post] != replay[post]}
    assert reports.replay_differences(topics[0], topics[0]).isEmpty()


def test_consumer_lag_history(spark, tables_dir):
    plain = lambda time: time.replace(tzinfo=None)
    records = defaultdict(set)
    for r in bf.load(tables_dir, "topic_records"):
        records[r["topic"], r["partition"]].add((r["offset"], plain(r["timestamp"])))
    expected = set()
    for c in bf.load(tables_dir, "offset_commits"):
        arrived = [x for x in records[c["topic"], c["partition"]] if x[1] <= plain(c["committed_at"])]
        pending = [time for offset, time in arrived if offset >= c["next_offset"]]
        expected.add((c["group_id"], c["topic"], c["partition"], c["next_offset"], plain(c["committed_at"]), len(arrived), len(pending), min(pending, default=None)))
    rows = offsets.consumer_lag_history(spark, tables_dir).collect()
    assert {tuple(r) for r in rows} == expected and len(rows) == len(expected)
    assert any(r["pending"] for r in rows)


def test_lag_history_pairs_no_commits_with_records(spark, small_dir):
    plan = offsets.consumer_lag_history(spark, small_dir)._jdf.queryExecution().optimizedPlan().toString()
    assert "Join" not in plan
