"""Reports and post lists against the row-by-row Python model."""

from __future__ import annotations

from collections import Counter, defaultdict

import bruteforce as bf
import pytest
from test_bruteforce import _norm, rows

from feedloom.operators.offsets import kafka_starting_offsets
from feedloom.plans import feed, records, reports


def statuses(tables_dir) -> dict:
    """(status, malformed, text) of each position of the post topic, without blank messages."""
    found = {}
    for r in bf.load(tables_dir, "topic_records"):
        text = bf.decode(r["value"])
        if r["topic"] == "posts" and not bf.is_blank(text):
            found[r["partition"], r["offset"]] = (*bf.parse(text), text)
    return found


def unique(tables_dir, language="en") -> dict:
    return {(p, o): (_norm(t), post) for p, o, t, _, post in bf.posts(tables_dir, language=language)}


def feed_messages(tables_dir):
    for r in bf.load(tables_dir, "feed_lines"):
        message = r["line"].removesuffix("\r")
        if not bf.is_blank(message):
            yield r, message, *bf.parse(message)


def test_counts_by_country_and_minute(spark, tables_dir):
    country, minute = defaultdict(lambda: [0, 0]), defaultdict(lambda: [0, 0])
    for _, p in unique(tables_dir, None).values():
        country[p[7]][0] += 1
        country[p[7]][1] += p[4] == "en"
        if p[3]:
            minute[p[3].replace(second=0), p[4]][0] += 1
            minute[p[3].replace(second=0), p[4]][1] += p[5]
    assert rows(reports.posts_per_country(spark, tables_dir)) == Counter((k, *v) for k, v in country.items())
    assert rows(reports.posts_per_minute_by_language(spark, tables_dir)) == Counter((*k, *v) for k, v in minute.items())


def test_hourly_hashtags_and_authors(spark, tables_dir):
    tags, authors, found = defaultdict(Counter), defaultdict(list), statuses(tables_dir)
    for k, (_, p) in unique(tables_dir).items():
        if p[3]:
            hour = p[3].replace(minute=0, second=0)
            tags[hour].update({t for t in p[2] if t is not None})
            authors[hour].append((found[k][0].get("user") or {}).get("id"))
    top = [(h, i + 1, t, n) for h, c in tags.items() for i, (t, n) in enumerate(sorted(c.items(), key=lambda x: (-x[1], x[0]))[:10])]
    assert rows(reports.top_hashtags_per_hour(spark, tables_dir)) == Counter(top)
    got = {_norm(r.window_start): r for r in reports.approx_distinct_authors_per_hour(spark, tables_dir).collect()}
    assert {h: r.posts for h, r in got.items()} == {h: len(a) for h, a in authors.items()}
    for hour, ids in authors.items():
        assert got[hour].authors == pytest.approx(len({str(a) for a in ids if a is not None}), rel=0.05, abs=1)


def test_field_completeness(spark, tables_dir):
    want = defaultdict(lambda: [0] * 10)
    for s, malformed, _ in statuses(tables_dir).values():
        if malformed or s.get("text") is None:
            continue
        user, place, absent = s.get("user"), s.get("place"), lambda f, s=s: s.get(f) is None
        flags = [True, user is None, user is not None and user.get("followers_count") is None, place is None]
        flags += [place is not None and place.get("country") is None, absent("favorite_count"), absent("retweet_count")]
        flags += [(s.get("entities") or {}).get("hashtags") is None, absent("possibly_sensitive"), bf.created_at(s.get("created_at")) is None]
        want[s.get("lang")] = [n + f for n, f in zip(want[s.get("lang")], flags, strict=True)]
    assert rows(records.field_completeness(spark, tables_dir)) == Counter((k, *v) for k, v in want.items())


def test_feed_posts_and_malformed_lines(spark, tables_dir):
    good, bad = Counter(), Counter()
    for r, message, s, malformed in feed_messages(tables_dir):
        if malformed:
            bad[r["file_path"], r["line_no"], _norm(r["landed_at"]), message] += 1
        elif s.get("text") is not None and s.get("lang") == "en":
            good[(r["file_path"], r["line_no"], *bf.flatten(s))] += 1
    assert rows(feed.english_posts_from_feed(spark, tables_dir)) == good
    assert rows(feed.malformed_feed_lines(spark, tables_dir)) == bad


def test_starting_offsets_name_every_partition(spark):
    positions = spark.createDataFrame([(1, 40)], "partition int, position long")
    assert kafka_starting_offsets(positions, partitions=3) == {0: -2, 1: 40, 2: -2}
