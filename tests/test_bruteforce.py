"""Jobs against a row-by-row Python model, on the smallest and the odd tables."""

from __future__ import annotations

from collections import Counter
from datetime import timezone

import bruteforce as bf
import pytest

from feedloom.functions.records import SAMPLE_BUCKETS
from feedloom.operators.posts import topic_posts
from feedloom.plans import records as R
from feedloom.plans import reports
from feedloom.plans import selection as S


def _norm(v):
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tzinfo") and v.tzinfo is not None:
        return v.astimezone(timezone.utc).replace(tzinfo=None)
    return v


def rows(df) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in df.collect())


@pytest.mark.parametrize("codegen", ["true", "false"])
def test_strict_mode_fails_on_each_kind_of_malformed_message(spark, codegen):
    """The messages are made up for the test."""
    spark.conf.set("spark.sql.codegen.wholeStage", codegen)
    try:
        wrong_types = ('{"text":5,"lang":"en"}', '{"text":{"a":1},"lang":"en"}', '{"text":"a","lang":"en","entities":{"hashtags":[{"text":"b"},{"text":3}]}}')
        for bad in (*wrong_types, '{"text":"a","la', "[1]", '{"text":"a","lang":"en","favorite_count":"3"}', "{'text':'a','lang':'en'}"):
            records = spark.createDataFrame([(bad.encode(), 0, 7), (b'{"text":"b","lang":"en"}', 0, 8)], "value binary, partition int, offset long")
            with pytest.raises(Exception, match="malformed message"):
                topic_posts(records, on_malformed="fail").collect()
            kept = topic_posts(records, on_malformed="keep", keep=["offset"]).orderBy("offset").collect()
            assert [(r["offset"], r["text"], r["_corrupt"]) for r in kept] == [(7, None, bad), (8, "b", None)]
    finally:
        spark.conf.unset("spark.sql.codegen.wholeStage")


def test_terms_without_phrases_match_nothing(spark, small_dir):
    assert S.tracked_posts(spark, small_dir, []).count() == S.tracked_posts(spark, small_dir, [","]).count() == 0


def test_malformed_and_notice_records(spark, tables_dir):
    bad, notices = set(), set()
    for r in bf.load(tables_dir, "topic_records"):
        if r["topic"] != "posts":
            continue
        s, malformed = bf.parse(bf.decode(r["value"]))
        if malformed:
            bad.add((r["partition"], r["offset"]))
        elif s is not None and s.get("text") is None:
            kind = "delete" if s.get("delete") is not None else "limit" if s.get("limit") is not None else "other"
            sid = s["delete"].get("status", {}).get("id") if kind == "delete" else None
            track = s["limit"].get("track") if kind == "limit" else None
            notices.add((r["partition"], r["offset"], kind, sid, track))
    got_bad = {(r.partition, r.offset) for r in R.malformed_record_rows(R.topic_records(spark, tables_dir)).collect()}
    assert got_bad == bad
    got = R.notice_records(spark, tables_dir).select("partition", "offset", "kind", "status_id", "track").collect()
    assert sorted(map(tuple, got)) == sorted(notices)
    assert len(got) == len(notices)


def test_message_kind_counts(spark, tables_dir):
    def kind(text):
        if bf.is_blank(text):
            return "blank"
        s, bad = bf.parse(text)
        if bad:
            return "malformed"
        if s.get("text") is not None:
            return "status"
        return "delete" if s.get("delete") is not None else "limit" if s.get("limit") is not None else "other_notice"

    topic = Counter(kind(bf.decode(r["value"])) for r in bf.load(tables_dir, "topic_records") if r["topic"] == "posts")
    feed = Counter(kind(r["line"][:-1] if r["line"].endswith("\r") else r["line"]) for r in bf.load(tables_dir, "feed_lines"))
    got = {(r.source, r.kind): r.records for r in R.message_kind_counts(spark, tables_dir).collect()}
    assert len(got) == 12
    for k in ("blank", "malformed", "status", "delete", "limit", "other_notice"):
        assert got[("topic", k)] == topic.get(k, 0)
        assert got[("feed", k)] == feed.get(k, 0)


def test_tracked_posts(spark, tables_dir):
    terms = list(S.EXAMPLE_TERMS)
    phrases = bf.phrases(terms)
    expected = {
        (pa, o, *p)
        for pa, o, _, _, p in bf.posts(tables_dir, language=None)
        if any(set(ph) <= bf.words(p[-1]) for ph in phrases)
    }
    got = S.tracked_posts(spark, tables_dir, terms)
    assert rows(got) == Counter({r: 1 for r in expected})
    english = {r for r in expected if r[6] == "en"}
    assert rows(S.tracked_english_posts(spark, tables_dir, terms)) == Counter({r: 1 for r in english})


def test_track_terms_without_words_raise(spark, small_dir):
    with pytest.raises(ValueError):
        S.tracked_posts(spark, small_dir, ["ok", "!!!"])


def test_sampled_posts_laws(spark, tables_dir):
    import hashlib

    def kept(i, fraction):
        return i is not None and int(hashlib.md5(str(i).encode()).hexdigest()[:8], 16) % SAMPLE_BUCKETS < round(fraction * SAMPLE_BUCKETS)

    all_posts = bf.posts(tables_dir, language=None)
    for fraction in (0.0, 0.01, 0.3, 1.0):
        expected = {(i, pa, o, *p) for pa, o, _, i, p in all_posts if kept(i, fraction)}
        assert rows(S.sampled_posts(spark, tables_dir, fraction)) == Counter({r: 1 for r in expected})


def test_hashtag_sentiment_per_hour(spark, tables_dir):
    scored = {(p, o): t for p, o, _, _, t in bf.posts(tables_dir) if t[3] is not None}
    words = {k: [w.lstrip("#@") for w in bf.WORD.findall(t[10].lower())] for k, t in scored.items()}
    common = [w for w, _ in Counter(w for ws in words.values() for w in ws).most_common(6)]
    positive, negative = common[::2], common[1::2]
    want = {}
    for k, t in scored.items():
        score = sum((w in positive) - (w in negative) for w in words[k])
        for tag in {h for h in t[2] if h is not None}:
            want.setdefault((_norm(t[3]).replace(minute=0, second=0), tag), []).append(score)
    found = reports.hashtag_sentiment_per_hour(spark, tables_dir, positive, negative).collect()
    got = {(_norm(r.window_start), r.hashtag): (r.posts, r.positive_posts, r.negative_posts, r.mean_score) for r in found}
    assert len(found) == len(got) > 0
    assert got == {k: (len(s), sum(x > 0 for x in s), sum(x < 0 for x in s), pytest.approx(sum(s) / len(s))) for k, s in want.items()}


def test_hashtag_counts_per_window(spark, tables_dir):
    unique = {(pa, o): p for pa, o, _, _, p in bf.posts(tables_dir)}
    expected = Counter()
    for p in unique.values():
        if p[3] is None:
            continue
        start = p[3].replace(minute=p[3].minute - p[3].minute % 10, second=0, microsecond=0)
        tags = [t for t in p[2] if t is not None]
        for t in set(tags):
            expected[(start, t, "posts")] += 1
            expected[(start, t, "occurrences")] += tags.count(t)
    got = Counter()
    for r in reports.hashtag_counts_per_window(spark, tables_dir).collect():
        got[(_norm(r.window_start), r.hashtag, "posts")] += r.posts
        got[(_norm(r.window_start), r.hashtag, "occurrences")] += r.occurrences
    assert got == expected


def test_posts_per_author_name(spark, tables_dir):
    unique = {(pa, o): p for pa, o, _, _, p in bf.posts(tables_dir)}
    groups = {}
    for p in unique.values():
        g = groups.setdefault(p[0], [0, None, None])
        g[0] += 1
        g[1] = p[1] if g[1] is None else max(g[1], p[1])
        if p[8] != -1:
            g[2] = (g[2] or 0) + p[8]
    got = {r.username: [r.posts, r.max_followers, r.favourites] for r in reports.posts_per_author_name(spark, tables_dir).collect()}
    assert got == groups


def test_posts_minus_deleted_and_deleted_posts(spark, tables_dir):
    deleted, notice_at = set(), {}
    for r in bf.load(tables_dir, "topic_records"):
        if r["topic"] != "posts":
            continue
        s, bad = bf.parse(bf.decode(r["value"]))
        if not bad and s is not None and s.get("text") is None and s.get("delete") is not None:
            sid = (s["delete"].get("status") or {}).get("id")
            if sid is not None:
                deleted.add(sid)
                notice_at.setdefault(sid, set()).add((r["partition"], r["offset"], r["timestamp"]))
    unique = {(pa, o): (t, i) for pa, o, t, i, _ in bf.posts(tables_dir)}
    kept = {k for k, (_, i) in unique.items() if i is not None and i not in deleted}
    got = {(r.partition, r.offset) for r in R.posts_minus_deleted(spark, tables_dir).collect()}
    assert got == kept
    pairs = {
        (i, pa, o, npa, no, nt < t)
        for (pa, o), (t, i) in unique.items()
        if i in notice_at
        for npa, no, nt in notice_at[i]
    }
    assert {tuple(r) for r in R.deleted_posts(spark, tables_dir).collect()} == pairs


def test_inspect_topic_lines(spark, tables_dir):
    expected = Counter()
    for r in bf.load(tables_dir, "topic_records"):
        if r["topic"] != "posts":
            continue
        k = r["key"]
        key_long = int.from_bytes(k, "big", signed=True) if k is not None and len(k) == 8 else None
        text = bf.decode(r["value"])
        expected[f"offset = {r['offset']}, key = {'null' if key_long is None else key_long}, value = {'null' if text is None else text}"] += 1
    assert Counter(r.line for r in R.inspect_topic(spark, tables_dir).collect()) == expected


def test_rule_matches(spark, tables_dir):
    import hashlib

    def bucket(i):
        return int(hashlib.md5(str(i).encode()).hexdigest()[:8], 16) % SAMPLE_BUCKETS

    posts = {(pa, o): (i, p[4], p[10]) for pa, o, _, i, p in bf.posts(tables_dir, language=None)}
    expected = set()
    for rule in bf.load(tables_dir, "track_rules"):
        usable = [t for t in (rule["terms"] or []) if not bf.is_blank(t)]
        pieces = [[piece for piece in t.split(",") if not bf.is_blank(piece)] for t in usable]
        if any(not bf.WORD.findall(piece.lower()) for ps in pieces for piece in ps):
            continue
        phrases = [bf.WORD.findall(piece.lower()) for ps in pieces for piece in ps]
        fraction = 0.01 if rule["sample_fraction"] is None else rule["sample_fraction"]
        for (pa, o), (i, lang, text) in posts.items():
            if rule["language"] is not None and lang != rule["language"]:
                continue
            if usable:
                hit = any(set(ph) <= bf.words(text) for ph in phrases)
            else:
                hit = i is not None and bucket(i) < int(fraction * SAMPLE_BUCKETS + 0.5)
            if hit:
                expected.add((rule["rule_id"], pa, o))
    got = [tuple(r) for r in S.rule_matches(spark, tables_dir).collect()]
    assert len(got) == len(set(got))
    assert set(got) == expected
