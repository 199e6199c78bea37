"""From topic records to flat posts: the post job and its building blocks.

Everything is a narrow transformation (no shuffle): tasks follow the source
partitions, so the job scales with the number of topic partitions or files.
Only ``distinct_positions`` shuffles, on the record position.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedloom.functions.status import MISSING_COUNT, post_columns
from feedloom.functions.text import decode_utf8
from feedloom.operators.parse import handle_malformed, parse_messages
from feedloom.schemas import CORRUPT, POST_COLUMNS, STATUS_SCHEMA

#: Record columns carried next to a post so it traces back to its record.
POSITION = ["partition", "offset"]


def filter_has_text(df: DataFrame) -> DataFrame:
    """Keep statuses with text; delete and limit notices have none."""
    return df.where(F.col("text").isNotNull())


def flatten_post(df: DataFrame, keep: list[str] | None = None, missing_count: int | None = MISSING_COUNT) -> DataFrame:
    """One flat row of the eleven post columns per status, after ``keep``."""
    return df.select(*(keep or []), *post_columns(missing_count))


def filter_language(df: DataFrame, language: str | None = "en", column: str = "language") -> DataFrame:
    """Keep rows whose language equals ``language`` exactly; None keeps all.

    Case matters, there is no prefix match, and a NULL language never matches.
    """
    if language is None:
        return df
    return df.where(F.col(column) == F.lit(language))


def distinct_positions(df: DataFrame) -> DataFrame:
    """One row per record position.

    Records at the same (topic, partition, offset) are identical copies, so
    all their derived columns are equal too and a plain ``distinct`` is exact.
    Unlike ``dropDuplicates`` on the position, it stays a hash aggregate with a
    map-side partial step instead of sorting every row.
    """
    return df.distinct()


def parsed_records(records: DataFrame, keep: list[str] | None = None, schema: T.StructType = STATUS_SCHEMA) -> DataFrame:
    """Decode and parse every record's value; see ``parse_messages``.

    ``keep`` names record columns to carry (default: all but the raw value).
    """
    keep = [c for c in (keep if keep is not None else records.columns) if c != "value"]
    decoded = records.select(*keep, decode_utf8("value").alias("value_text"))
    return parse_messages(decoded, "value_text", keep=keep, schema=schema)


def topic_posts(
    records: DataFrame,
    *,
    language: str | None = "en",
    keep: list[str] | None = None,
    status: list[str | Column] | None = None,
    on_malformed: str = "drop",
    missing_count: int | None = MISSING_COUNT,
    schema: T.StructType = STATUS_SCHEMA,
) -> DataFrame:
    """The post job over topic records, batch or streaming.

    Decode, parse, handle malformed messages (``drop``, ``keep`` or ``fail``),
    drop notices, flatten to the eleven post columns and keep ``language``
    (None keeps every language). ``keep`` names record columns to carry in
    front (e.g. partition, offset); ``status`` names parsed status fields or
    expressions over them to carry (e.g. ``id``); ``schema`` adds members to parse. Redelivered copies are kept.
    With ``keep``, malformed messages are rows too: their post columns are NULL
    and a last column ``_corrupt`` holds their text.
    """
    keep = list(keep or [])
    status = list(status or [])
    parsed = parsed_records(records, keep=keep, schema=schema)
    parsed = handle_malformed(parsed, on_malformed, position=[c for c in ("topic", *POSITION) if c in keep])
    if on_malformed == "keep":
        columns = [F.when(~F.col("malformed"), c) for c in post_columns(missing_count)]
        kept = parsed.where(F.col("text").isNotNull() | F.col("malformed"))
        kept = kept.select(*keep, *status, *(c.alias(n) for c, n in zip(columns, POST_COLUMNS, strict=True)), F.when(F.col("malformed"), F.col("value_text")).alias(CORRUPT))
        return kept if language is None else kept.where((F.col("language") == language) | F.col(CORRUPT).isNotNull())
    posts = flatten_post(filter_has_text(parsed), keep=keep + status, missing_count=missing_count)
    return filter_language(posts, language)


def record_posts(records: DataFrame, *, language: str | None = "en", status: list[str | Column] | None = None) -> DataFrame:
    """Posts with their record position and record time, one per position."""
    posts = topic_posts(
        records.withColumnRenamed("timestamp", "record_time"),
        language=language,
        keep=[*POSITION, "record_time"],
        status=status,
    )
    return distinct_positions(posts)


__all__ = [
    "POSITION",
    "POST_COLUMNS",
    "distinct_positions",
    "filter_has_text",
    "filter_language",
    "flatten_post",
    "parsed_records",
    "record_posts",
    "topic_posts",
]
