"""Chats with tool calls as canonical JSON messages, with DataFrame functions only."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Tool:
    """A tool's name and the types of its arguments (``string``, ``integer``, ``number``, ``boolean``, ``array``, ``object``)."""

    name: str
    required: dict[str, str]
    optional: dict[str, str] = field(default_factory=dict)


#: Pattern that Spark's name for the type of a JSON value matches.
TYPES = {"string": "STRING", "integer": "BIGINT", "number": "(BIGINT|DOUBLE|DECIMAL.*)", "boolean": "BOOLEAN", "array": "ARRAY.*", "object": "OBJECT.*"}


def _problem(tools: tuple[Tool, ...]) -> Column:
    """What is wrong with a call (name, parsed arguments), or null."""
    kind = lambda at: F.schema_of_variant(F.try_variant_get("parsed", at, "variant"))
    checks = [F.when(F.col("parsed").isNull() | ~kind("$").startswith("OBJECT"), "arguments are not an object")]
    for tool in tools:
        for name, wanted in (tool.required | tool.optional).items():
            found, fits = kind(f"$.{name}"), f"^{TYPES[wanted]}$"
            wrong = ~F.coalesce(found.rlike(fits), F.lit(name in tool.optional))
            checks.append(F.when((F.col("name") == tool.name) & wrong, f"{name} is not of type {wanted}"))
        named = F.array(*map(F.lit, tool.required | tool.optional)).cast("array<string>")
        others = F.array_sort(F.array_except(F.json_object_keys("arguments"), named))
        checks.append(F.when((F.col("name") == tool.name) & (F.size(others) > 0), F.concat(F.array_join(others, ", "), F.lit(": unknown to the tool"))))
    known = F.coalesce(F.col("name").isin([t.name for t in tools]), F.lit(False))
    return F.coalesce(F.when(~known, "unknown tool"), *checks)


def format_chats(turns: DataFrame, calls: DataFrame, results: DataFrame, tools: tuple[Tool, ...]) -> DataFrame:
    """One canonical JSON message for each turn, tool call and tool result.

    ``turns`` has conv_id, turn, role, text; ``calls`` has conv_id, turn,
    call_id, name, arguments (JSON text); ``results`` has conv_id, turn,
    call_id, content. Calls and results are hash-joined on conversation and
    identifier. Sorting a conversation by ``position``, ``call_id`` (null first)
    and ``step`` gives a topological order: a turn, then its calls, each followed
    by its result, wherever that stood before. A result without a call keeps its
    own turn.

    Returns conv_id, ``position``, ``step`` (0 turn, 1 call, 2 result), call_id,
    ``problem`` and ``message``, JSON with sorted keys and no spaces. Problems
    are arguments that break the tool's schema or that it does not name, an
    unanswered call, and a result without a call. A call_id used again in a conversation is linked with its
    first turn. Null texts and arguments become JSON null. Other columns are ignored.
    """
    said = turns.select(
        "conv_id",
        F.col("turn").alias("position"),
        F.lit(0).alias("step"),
        F.lit(None).cast("string").alias("call_id"),
        F.lit(None).cast("string").alias("problem"),
        F.to_json(F.struct(F.col("text").alias("content"), "role"), {"ignoreNullFields": "false"}).alias("message"),
    )
    key = ["conv_id", "call_id"]
    answered = results.groupBy(*key).agg(F.lit(True).alias("answered"))
    called = calls.groupBy(*key).agg(F.min("turn").alias("called"))
    calls = calls.select(*key, "turn", "name", "arguments").join(answered.hint("shuffle_hash"), key, "left").withColumn("parsed", F.try_parse_json("arguments"))
    canonical = F.coalesce(F.to_json("parsed"), F.to_json(F.struct(F.col("arguments").alias("text"))), F.lit("null"))
    text = lambda column: F.coalesce(F.to_json(F.array(column)), F.lit("[null]")).substr(F.lit(2), F.length(F.to_json(F.array(column))) - 2)
    asked = calls.select(
        "conv_id",
        F.col("turn").alias("position"),
        F.lit(1).alias("step"),
        "call_id",
        F.coalesce(_problem(tools), F.when(F.col("answered").isNull(), "no result")).alias("problem"),
        F.concat(F.lit('{"arguments":'), canonical, F.lit(',"id":'), text("call_id"), F.lit(',"name":'), text("name"), F.lit(',"role":"tool_call"}')).alias("message"),
    )
    results = results.select(*key, "turn", "content").join(called.hint("shuffle_hash"), key, "left")
    replied = results.select(
        "conv_id",
        F.coalesce("called", "turn").alias("position"),
        F.lit(2).alias("step"),
        "call_id",
        F.when(F.col("called").isNull(), "no call").alias("problem"),
        F.to_json(F.struct("content", F.col("call_id").alias("id"), F.lit("tool_result").alias("role")), {"ignoreNullFields": "false"}).alias("message"),
    )
    return said.unionByName(asked).unionByName(replied)
