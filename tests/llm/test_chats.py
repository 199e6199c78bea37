"""Chat formatting on calls and results made up for the test."""

from __future__ import annotations

import json
import random

from feedloom.llm.chats import Tool, format_chats

TOOLS = (Tool("add", {"a": "integer", "b": "number"}, {"note": "string"}),)


def test_linking_order_and_validation(spark):
    turns = spark.createDataFrame([(1, 0, "user", 'say "hi"\n'), (1, 1, "assistant", None), (2, 0, "user", "é")], "conv_id long, turn long, role string, text string")
    calls = [
        (1, 1, "x", "add", '{"b": 2.5, "a": 1}'),
        (1, 2, "y", "add", '{"a": "1", "b": 2}'),
        (1, 3, "z", "sub", "{}"),
        (1, 4, "v", "add", "not json"),
        (2, 5, "x", "add", '{"a":1,"b":1,"note":[]}'),
        (2, 6, "w", "add", None),
    ]
    results = [(1, 0, "x", "3.5"), (1, 4, "y", None), (2, 9, "q", "late")]
    calls = spark.createDataFrame(calls, "conv_id long, turn long, call_id string, name string, arguments string")
    results = spark.createDataFrame(results, "conv_id long, turn long, call_id string, content string")
    rows = format_chats(turns, calls, results, TOOLS).orderBy("conv_id", "position", "step").collect()
    assert [(r["conv_id"], r["position"], r["step"], r["problem"]) for r in rows] == [
        (1, 0, 0, None),
        (1, 1, 0, None),
        (1, 1, 1, None),
        (1, 1, 2, None),
        (1, 2, 1, "a is not of type integer"),
        (1, 2, 2, None),
        (1, 3, 1, "unknown tool"),
        (1, 4, 1, "arguments are not an object"),
        (2, 0, 0, None),
        (2, 5, 1, "note is not of type string"),
        (2, 6, 1, "arguments are not an object"),
        (2, 9, 2, "no call"),
    ]
    for r in rows:
        parsed = json.loads(r["message"])
        assert json.dumps(parsed, sort_keys=True, separators=(",", ":"), ensure_ascii=False) == r["message"]
    assert json.loads(rows[2]["message"]) == {"arguments": {"a": 1, "b": 2.5}, "id": "x", "name": "add", "role": "tool_call"}
    assert json.loads(rows[0]["message"]) == {"content": 'say "hi"\n', "role": "user"}


def test_empty_tables(spark):
    turns = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    calls = spark.createDataFrame([], "conv_id long, turn long, call_id string, name string, arguments string")
    results = spark.createDataFrame([], "conv_id long, turn long, call_id string, content string")
    assert format_chats(turns, calls, results, TOOLS).collect() == []


def problem(name, arguments, answered):
    """What is wrong with a call, by the json module."""
    types = {"a": int, "b": (int, float), "note": str}
    if name != "add":
        return "unknown tool"
    try:
        given = json.loads(arguments)
    except (TypeError, ValueError):
        given = None
    if not isinstance(given, dict):
        return "arguments are not an object"
    for key, kind in types.items():
        if (key in given or key != "note") and (not isinstance(given.get(key), kind) or isinstance(given[key], bool)):
            return f"{key} is not of type { {'a': 'integer', 'b': 'number', 'note': 'string'}[key] }"
    if others := sorted(given.keys() - types.keys()):
        return f"{', '.join(others)}: unknown to the tool"
    return None if answered else "no result"


def test_random_chats_match_a_plain_program(spark):
    """Chats, calls and results are made up; identifiers repeat, and one chat holds half of all rows."""
    draw = random.Random(5)
    chat = lambda: draw.choice([1, 1, 1, 2, 3, None])
    value = lambda: draw.choice([1, 2.5, True, "x\n\"é", [1], {"z": 1, "a": "b"}])
    made = lambda: json.dumps({k: value() if draw.random() < 0.3 else good for k, good in (("b", 0.5), ("a", 7), ("note", "n"), ("zz", 0), ("c", 0)) if draw.random() < (0.9 if k in "ab" else 0.2)})
    identity = lambda: draw.choice([None, *(f"id{k}" for k in range(60))])
    calls = [(chat(), draw.randrange(9), identity(), draw.choice(["add"] * 5 + ["sub", None]), draw.choice([made(), made(), made(), "[1]", None, "{"])) for _ in range(300)]
    results = [(chat(), draw.randrange(9), identity(), draw.choice(["ok", "", None])) for _ in range(200)]
    linked = lambda rows: {(c, i) for c, _, i, *_ in rows if c is not None and i is not None}
    answered, first = linked(results), {}
    for c, turn, i, *_ in calls:
        if (c, i) in linked(calls):
            first[c, i] = min(turn, first.get((c, i), turn))
    expected = [(c, turn, 1, i, problem(name, arguments, (c, i) in answered)) for c, turn, i, name, arguments in calls]
    expected += [(c, first.get((c, i), turn), 2, i, None if (c, i) in first else "no call") for c, turn, i, _ in results]
    turns = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    found = format_chats(
        turns,
        spark.createDataFrame(calls, "conv_id long, turn long, call_id string, name string, arguments string"),
        spark.createDataFrame(results, "conv_id long, turn long, call_id string, content string"),
        TOOLS,
    ).collect()
    assert sorted((tuple(r)[:5] for r in found), key=str) == sorted(expected, key=str)
    sent = sorted(json.dumps(json.loads(a), sort_keys=True) for *_, a in calls if a and a.startswith(("{\"", "[")))
    got = [json.loads(r["message"])["arguments"] for r in found if r["step"] == 1]
    assert sorted(json.dumps(a, sort_keys=True) for a in got if a is not None and a not in ({}, {"text": "{"})) == sent
