"""Column-level functions (``Column -> Column``) shared by all operators."""

from feedloom.functions.records import key_as_long, record_line, sample_bucket, sample_threshold
from feedloom.functions.status import (
    extract_author,
    extract_engagement,
    extract_hashtags,
    extract_place,
    parse_created_at,
    post_columns,
)
from feedloom.functions.text import (
    decode_utf8,
    is_blank,
    phrase_words,
    strip_one_cr,
    text_words,
    unescape_entities,
)

__all__ = [
    "decode_utf8",
    "extract_author",
    "extract_engagement",
    "extract_hashtags",
    "extract_place",
    "is_blank",
    "key_as_long",
    "parse_created_at",
    "phrase_words",
    "post_columns",
    "record_line",
    "sample_bucket",
    "sample_threshold",
    "strip_one_cr",
    "text_words",
    "unescape_entities",
]
