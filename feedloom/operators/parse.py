"""Decoding and parsing topic messages into statuses.

The message is parsed once per record: ``inline(array(from_json(...)))`` puts
the status fields in their own columns under a Generate node, so filters on
them stay above it. A plain ``select(from_json(...).field)`` would be copied
into every filter by Catalyst and parse the same JSON several times.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedloom.functions.text import decode_utf8, is_blank
from feedloom.schemas import CORRUPT, STATUS_SCHEMA

#: What to do with a message that cannot be read as a status.
MALFORMED_MODES = ("drop", "keep", "fail")

#: Status columns that ``parse_messages`` adds, in order.
STATUS_FIELDS = [f.name for f in STATUS_SCHEMA.fields]

#: Members that may hold any JSON value.
ANY_JSON = ("id", "delete", "limit", "user_mentions", "retweeted_status")

_PARSE_OPTIONS = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT, "allowSingleQuotes": "false"}


def _with_json_types(kind: T.DataType) -> T.DataType:
    """``kind`` with its text as VARIANT, which remembers the JSON type a value had."""
    if isinstance(kind, T.ArrayType):
        return T.ArrayType(_with_json_types(kind.elementType))
    if isinstance(kind, T.StructType):
        return T.StructType([f if f.name in (*ANY_JSON, CORRUPT) else T.StructField(f.name, _with_json_types(f.dataType)) for f in kind.fields])
    return T.VariantType() if isinstance(kind, T.StringType) else kind


def _holds_text(kind: T.DataType) -> bool:
    return "variant" in _with_json_types(kind).simpleString()


def _as_text(value: Column, kind: T.DataType) -> Column:
    """A parsed value with its VARIANT members as text."""
    if isinstance(kind, T.ArrayType):
        return F.transform(value, lambda v: _as_text(v, kind.elementType))
    if isinstance(kind, T.StructType):
        members = [(value[f.name] if f.name in ANY_JSON else _as_text(value[f.name], f.dataType)).alias(f.name) for f in kind.fields]
        return F.when(value.isNotNull(), F.struct(*members))
    return F.try_variant_get(value, "$", "string") if isinstance(kind, T.StringType) else value


def _not_text(value: Column, kind: T.DataType) -> Column:
    """Whether a text member of a parsed value holds another JSON type, such as a number."""
    if isinstance(kind, T.ArrayType):
        return F.coalesce(F.exists(value, lambda v: _not_text(v, kind.elementType)), F.lit(False))
    if isinstance(kind, T.StructType):
        wrong = [_not_text(value[f.name], f.dataType) for f in kind.fields if f.name not in ANY_JSON and _holds_text(f.dataType)]
        return reduce(or_, wrong)
    return F.coalesce(~F.schema_of_variant(value).isin("STRING", "VOID"), F.lit(False))


def decode_value(df: DataFrame, value: str = "value", out: str = "value_text") -> DataFrame:
    """Add the record value as repaired UTF-8 text."""
    return df.withColumn(out, decode_utf8(value))


def parse_messages(df: DataFrame, message: str = "value_text", keep: list[str] | None = None, schema: T.StructType = STATUS_SCHEMA) -> DataFrame:
    """Parse each message into the status fields of ``schema``, which may add to ``STATUS_SCHEMA`` (see ``with_json_members``).

    Returns ``keep`` (default: all input columns), the message, the status
    fields and two flags: ``blank`` (NULL, empty or white-space message) and
    ``malformed`` (not blank, and not a JSON object, cut short, or a field the
    jobs read has the wrong JSON type, such as a quoted count or a number as
    text). Text after the first complete object is ignored. Exactly one row per input row.
    """
    keep = [c for c in (keep if keep is not None else df.columns) if c != message]
    parsed = df.select(
        *keep,
        F.col(message),
        F.inline(F.array(F.from_json(F.col(message), _with_json_types(schema), _PARSE_OPTIONS))),
    )
    texts = {f.name: f.dataType for f in schema.fields if f.name not in (*ANY_JSON, CORRUPT) and _holds_text(f.dataType)}
    wrong = reduce(or_, (_not_text(F.col(name), kind) for name, kind in texts.items()))
    blank = is_blank(message)
    return parsed.withColumns(
        {"blank": blank, "malformed": ~blank & (F.col(CORRUPT).isNotNull() | wrong)}
        | {name: _as_text(F.col(name), kind) for name, kind in texts.items()}
    )


def malformed_error(position: list[str]) -> Column:
    """An expression that fails the query, naming the record's position."""
    where = F.concat_ws(" ", *[F.concat(F.lit(f"{c}="), F.col(c).cast("string")) for c in position]) if position else F.lit("")
    return F.raise_error(F.concat(F.lit("malformed message "), where))


def handle_malformed(parsed: DataFrame, mode: str = "drop", position: list[str] | None = None) -> DataFrame:
    """Apply the malformed-message policy to ``parse_messages`` output.

    ``drop`` removes malformed rows; ``keep`` leaves them, their text in
    ``_corrupt``; ``fail`` stops the query on the first one with an error
    naming its ``position`` columns.
    """
    if mode not in MALFORMED_MODES:
        raise ValueError(f"on_malformed must be one of {MALFORMED_MODES}, got {mode!r}")
    if mode == "drop":
        return parsed.where(~F.col("malformed"))
    if mode == "fail":
        # In the columns that later filters read, so that no order of filters passes over it.
        checked = {c: F.when(F.col("malformed"), malformed_error(position or [])).otherwise(F.col(c)) for c in ("text", "lang")}
        return parsed.withColumns(checked)
    return parsed


def message_kind() -> Column:
    """Kind of a parsed message; the first match wins.

    blank, malformed, status (text not null), delete, limit, other_notice.
    """
    return (
        F.when(F.col("blank"), F.lit("blank"))
        .when(F.col("malformed"), F.lit("malformed"))
        .when(F.col("text").isNotNull(), F.lit("status"))
        .when(F.col("delete").isNotNull(), F.lit("delete"))
        .when(F.col("limit").isNotNull(), F.lit("limit"))
        .otherwise(F.lit("other_notice"))
    )


MESSAGE_KINDS = ("blank", "malformed", "status", "delete", "limit", "other_notice")
