"""Column functions and the parser on small rows built here.

All messages and records below are made up for the tests.
"""

from __future__ import annotations

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from feedloom.functions.records import key_as_long, record_line
from feedloom.functions.text import decode_utf8
from feedloom.operators.parse import parse_messages
from feedloom.operators.posts import filter_has_text, filter_language, flatten_post
from feedloom.operators.selection import filter_track_terms, normalise_terms, sample_feed


def flat(spark, messages, language="en"):
    df = spark.createDataFrame([(m,) for m in messages], "m string")
    parsed = parse_messages(df, "m").where(~F.col("malformed"))
    return filter_language(flatten_post(filter_has_text(parsed)), language).collect()


def test_all_eleven_columns(spark):
    message = (
        '{"created_at": "Tue Mar 03 23:59:07 -0130 2026", "text": "Ferries run again &amp; on time", "lang": "en",'
        ' "favorite_count": 8, "retweet_count": 2, "possibly_sensitive": true,'
        ' "user": {"name": "Harbour Desk", "followers_count": 9071}, "place": {"name": "Leith", "country": "Scotland"},'
        ' "entities": {"hashtags": [{"text": "ferry"}, {"text": "Leith"}]}}'
    )
    (row,) = flat(spark, [message])
    assert row.asDict() == {
        "username": "Harbour Desk",
        "follower_count": 9071,
        "hashtags": ["ferry", "Leith"],
        "created_at": datetime(2026, 3, 4, 1, 29, 7),
        "language": "en",
        "possibly_sensitive": True,
        "place_name": "Leith",
        "country_name": "Scotland",
        "favourite_count": 8,
        "retweet_count": 2,
        "text": "Ferries run again & on time",
    }


@pytest.mark.parametrize(
    "message, expected",
    [
        ('{"text":"a","lang":"en"}', {"follower_count": 0, "favourite_count": -1, "retweet_count": -1, "hashtags": [], "possibly_sensitive": False, "username": None, "created_at": None}),
        ('{"text":"","lang":"en"}', {"text": ""}),
        ('{"text":"a","lang":"en","user":{}}', {"username": None, "follower_count": -1}),
        ('{"text":"a","lang":"en","possibly_sensitive":true}', {"possibly_sensitive": True}),
        ('{"text":"a","lang":"en","entities":{"hashtags":[{"text":"B"},{"text":"a"},{"text":"a"}]}}', {"hashtags": ["B", "a", "a"]}),
        ('{"text":"#a","lang":"en"}', {"hashtags": []}),
        ('{"text":"a &amp;lt; b &lt;3","lang":"en"}', {"text": "a &lt; b <3"}),
        ('{"text":"a","lang":"en","created_at":"Wed Oct 11 20:19:24 +0200 2017"}', {"created_at": datetime(2017, 10, 11, 18, 19, 24)}),
        ('{"text":"a","lang":"en","created_at":"junk"}', {"created_at": None}),
        ('{"text":"a","lang":"en"} {"second":1}', {"text": "a"}),
    ],
)
def test_kept_edge_cases(spark, message, expected):
    (row,) = flat(spark, [message])
    for k, v in expected.items():
        assert row[k] == v, k


@pytest.mark.parametrize(
    "message",
    [
        '{"text":"a","lang":"EN"}',
        '{"text":"a","lang":"en-gb"}',
        '{"text":"a"}',
        '{"delete":{"status":{"id":1}}}',
        '{"limit":{"track":5}}',
        "",
        None,
        '{"id":1,"text":"cut',
        "[1]",
        "null",
        '{"text":"a","lang":"en","retweet_count":"12"}',
    ],
)
def test_dropped_edge_cases(spark, message):
    assert flat(spark, [message]) == []


def test_malformed_flags(spark):
    df = spark.createDataFrame([(m,) for m in ["", " \r\n", "42", '{"text":"a","user":"bob"}', '{"text":"a"}', None]], "m string")
    got = [(r.blank, r.malformed) for r in parse_messages(df, "m").collect()]
    assert got == [(True, False), (True, False), (False, True), (False, True), (False, False), (True, False)]


def test_keys_and_lines(spark):
    rows = [
        (bytes.fromhex("000000000000002A"),),
        (bytes.fromhex("FFFFFFFFFFFFFFFF"),),
        (bytes.fromhex("8000000000000000"),),
        (bytes.fromhex("6162"),),
        (None,),
    ]
    df = spark.createDataFrame(rows, "k binary")
    assert [r[0] for r in df.select(key_as_long("k")).collect()] == [42, -1, -(2**63), None, None]
    line = spark.range(1).select(record_line(F.lit(7), F.lit(None).cast("long"), F.lit("x"))).first()[0]
    assert line == "offset = 7, key = null, value = x"


def test_utf8_repair_matches_maximal_subparts(spark):
    samples = ["61FF62", "e282", "e28228", "c0af", "eda080", "f4908080", "61e2"]
    df = spark.createDataFrame([(bytes.fromhex(h),) for h in samples], "b binary")
    got = [r[0] for r in df.select(decode_utf8("b")).collect()]
    assert got == [bytes.fromhex(h).decode("utf-8", "replace") for h in samples]


POSTS = ["Spark is fast", "SPARK.", "#spark rocks", "hi @spark", "sparkling water", "streaming with spark", "Café ouvert", "a & b", "flink only", None]


@pytest.mark.parametrize(
    "terms, expected",
    [
        (["spark"], {1, 2, 3, 4, 6}),
        (["spark", "fast"], {1, 2, 3, 4, 6}),
        (["#spark"], {3}),
        (["@spark"], {4}),
        (["spark streaming"], {6}),
        (["flink", "café"], {7, 9}),
        (["flink,café"], {7, 9}),
        (["cafe"], set()),
        (["amp"], set()),
    ],
)
def test_track_terms(spark, terms, expected):
    df = spark.createDataFrame([(i + 1, t) for i, t in enumerate(POSTS)], "n int, text string")
    assert {r.n for r in filter_track_terms(df, spark, terms).collect()} == expected


def test_term_normalisation(spark):
    assert normalise_terms(spark, ["Spark  Streaming ", "#Rain,, ", "a a b", "a b"]) == [["spark", "streaming"], ["#rain"], ["a", "b"]]
    with pytest.raises(ValueError):
        normalise_terms(spark, ["!!!"])


def test_sample_is_monotone_and_bounded(spark):
    df = spark.range(2000).withColumnRenamed("id", "id")
    small = {r.id for r in sample_feed(df, 0.05).collect()}
    large = {r.id for r in sample_feed(df, 0.2).collect()}
    assert small <= large
    assert sample_feed(df, 0.0).count() == 0
    assert sample_feed(df, 1.0).count() == 2000
    with pytest.raises(ValueError):
        sample_feed(df, 1.5)
