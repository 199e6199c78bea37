"""Fixed schemas of the feed: topic records, parsed statuses and flat posts.

Nothing here is inferred from data. A streaming source needs its schema up
front, and a fixed status schema keeps the JSON parser from materialising the
many status members that no job reads (retweeted statuses, media, URLs...).
"""

from __future__ import annotations

from pyspark.sql import types as T

#: A record as a message topic delivers it (the Kafka source layout).
RECORD_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
    ]
)

RECORD_COLUMNS = [f.name for f in RECORD_SCHEMA.fields]

#: Landed feed files, one row per text line.
FEED_LINE_SCHEMA = T.StructType(
    [
        T.StructField("line", T.StringType()),
        T.StructField("file_path", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("landed_at", T.TimestampType()),
    ]
)

#: Name of the column that receives the text of a message that failed to parse.
CORRUPT = "_corrupt"

# The status members the jobs read, with the JSON type each must have.  A
# member of another JSON type makes the whole message malformed (the parser
# sets the corrupt column).  ``user.id`` and the ``delete`` / ``limit`` notice
# bodies are STRING but may hold any JSON value, so that their shape never
# decides whether a status is malformed; they are read further only where a job
# needs them.
STATUS_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("created_at", T.StringType()),
        T.StructField("text", T.StringType()),
        T.StructField("lang", T.StringType()),
        T.StructField("favorite_count", T.IntegerType()),
        T.StructField("retweet_count", T.IntegerType()),
        T.StructField("possibly_sensitive", T.BooleanType()),
        T.StructField(
            "user",
            T.StructType(
                [
                    T.StructField("name", T.StringType()),
                    T.StructField("followers_count", T.IntegerType()),
                    T.StructField("id", T.StringType()),
                ]
            ),
        ),
        T.StructField(
            "place",
            T.StructType(
                [
                    T.StructField("name", T.StringType()),
                    T.StructField("country", T.StringType()),
                ]
            ),
        ),
        T.StructField(
            "entities",
            T.StructType(
                [
                    T.StructField(
                        "hashtags",
                        T.ArrayType(T.StructType([T.StructField("text", T.StringType())])),
                    )
                ]
            ),
        ),
        T.StructField("delete", T.StringType()),
        T.StructField("limit", T.StringType()),
        T.StructField(CORRUPT, T.StringType()),
    ]
)



def with_json_members(schema: T.StructType, *paths: str) -> T.StructType:
    """``schema`` with more members of any JSON type (VARIANT), such as ``user.id``; one of that name is replaced."""
    fields = {f.name: f for f in schema.fields}
    for path in paths:
        name, _, rest = path.partition(".")
        kind = with_json_members(fields[name].dataType, rest) if rest else T.VariantType()
        fields[name] = T.StructField(name, kind)
    return T.StructType(list(fields.values()))


#: Statuses with the JSON type of their author's id, so that only a 64-bit integer counts as one.
AUTHOR_SCHEMA = with_json_members(STATUS_SCHEMA, "user.id")
#: The same with the users that a status mentions.
MENTION_SCHEMA = with_json_members(AUTHOR_SCHEMA, "entities.user_mentions")

#: The eleven columns of a flat post, in order.
POST_SCHEMA = T.StructType(
    [
        T.StructField("username", T.StringType()),
        T.StructField("follower_count", T.IntegerType()),
        T.StructField("hashtags", T.ArrayType(T.StringType())),
        T.StructField("created_at", T.TimestampType()),
        T.StructField("language", T.StringType()),
        T.StructField("possibly_sensitive", T.BooleanType()),
        T.StructField("place_name", T.StringType()),
        T.StructField("country_name", T.StringType()),
        T.StructField("favourite_count", T.IntegerType()),
        T.StructField("retweet_count", T.IntegerType()),
        T.StructField("text", T.StringType()),
    ]
)

POST_COLUMNS = [f.name for f in POST_SCHEMA.fields]

#: Table names inside a tables folder.
TOPIC_TABLE = "topic_records"
FEED_TABLE = "feed_lines"
RULES_TABLE = "track_rules"
COMMITS_TABLE = "offset_commits"
