"""Column functions that read a parsed status into the flat post columns.

Each takes the parsed status fields as top-level columns (the output of
``operators.parse.parse_status``) and is null-safe: a missing user or place
gives stand-in values instead of an error.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from feedloom.functions.text import unescape_entities

# Text form of the status creation time, after its leading weekday:
# 'Sun Mar 01 09:05:07 +0200 2026' is read from 'Mar 01 ...'.
CREATED_AT_PATTERN = "MMM dd HH:mm:ss Z yyyy"
# The three-letter English weekday that must open the creation time.
WEEKDAY_PREFIX = r"^(Mon|Tue|Wed|Thu|Fri|Sat|Sun) "

#: Stand-in for a count the status does not carry.
MISSING_COUNT = -1


def parse_created_at(created_at: Column | str = "created_at") -> Column:
    """Creation time as a TIMESTAMP instant; NULL when absent or unreadable.

    Spark cannot parse a weekday field, so the weekday is checked by pattern
    and cut off before parsing; the numeric offset makes the result
    independent of the session time zone.
    """
    c = F.col(created_at) if isinstance(created_at, str) else created_at
    parsed = F.try_to_timestamp(c.substr(F.lit(5), F.length(c)), F.lit(CREATED_AT_PATTERN))
    return F.when(c.rlike(WEEKDAY_PREFIX), parsed)


def extract_author(missing_count: int | None = MISSING_COUNT) -> list[Column]:
    """``username`` and ``follower_count``.

    With no user the count is 0; with a user lacking the count it is
    ``missing_count`` (-1). With ``missing_count=None`` both cases give NULL.
    """
    name = F.col("user.name").alias("username")
    count = F.col("user.followers_count")
    if missing_count is None:
        followers = count
    else:
        followers = F.when(F.col("user").isNull(), F.lit(0)).otherwise(F.coalesce(count, F.lit(missing_count)))
    return [name, followers.cast("int").alias("follower_count")]


def extract_place() -> list[Column]:
    """``place_name`` and ``country_name``; NULL with no place."""
    return [F.col("place.name").alias("place_name"), F.col("place.country").alias("country_name")]


def extract_engagement(missing_count: int | None = MISSING_COUNT) -> list[Column]:
    """``favourite_count`` and ``retweet_count`` of the outer status."""

    def count(field: str) -> Column:
        c = F.col(field)
        return c if missing_count is None else F.coalesce(c, F.lit(missing_count))

    return [
        count("favorite_count").cast("int").alias("favourite_count"),
        count("retweet_count").cast("int").alias("retweet_count"),
    ]


def extract_hashtags() -> Column:
    """Text of each hashtag entity in order, case and repeats kept; [] if none."""
    return F.coalesce(F.col("entities.hashtags.text"), F.array().cast("array<string>")).alias("hashtags")


def post_columns(missing_count: int | None = MISSING_COUNT) -> list[Column]:
    """The eleven flat post columns, in order, from the parsed status."""
    username, follower_count = extract_author(missing_count)
    place_name, country_name = extract_place()
    favourite_count, retweet_count = extract_engagement(missing_count)
    return [
        username,
        follower_count,
        extract_hashtags(),
        parse_created_at("created_at").alias("created_at"),
        F.col("lang").alias("language"),
        F.coalesce(F.col("possibly_sensitive"), F.lit(False)).alias("possibly_sensitive"),
        place_name,
        country_name,
        favourite_count,
        retweet_count,
        unescape_entities("text").alias("text"),
    ]


def json_long(value: Column | str) -> Column:
    """A parsed JSON value (VARIANT) as a 64-bit integer; NULL for any other JSON type, a quoted number included."""
    c = F.col(value) if isinstance(value, str) else value
    return F.when(F.schema_of_variant(c) == "BIGINT", F.try_variant_get(c, "$", "long"))


def mentioned_ids(mentions: Column | str = "entities.user_mentions") -> Column:
    """The distinct ids of the users that a status mentions; [] if none."""
    c = F.col(mentions) if isinstance(mentions, str) else mentions
    ids = F.transform(F.try_variant_get(c, "$", "array<variant>"), lambda m: json_long(F.try_variant_get(m, "$.id", "variant")))
    return F.coalesce(F.array_distinct(F.filter(ids, lambda i: i.isNotNull())), F.array().cast("array<bigint>"))
