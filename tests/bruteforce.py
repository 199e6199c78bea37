"""A plain-Python model of the post job, to test the Spark jobs against.

Row by row, with the json module: slow, obvious, and independent of Spark's
parser. Only used on small test tables.
"""

from __future__ import annotations

import json
import re
from datetime import datetime, timezone

import pyarrow.parquet as pq
import regex

STRING_FIELDS = ("created_at", "text", "lang")
INT_FIELDS = ("favorite_count", "retweet_count")
INT32 = (-(2**31), 2**31 - 1)
CREATED_AT = re.compile(r"^(Mon|Tue|Wed|Thu|Fri|Sat|Sun) ([A-Z][a-z]{2}) (\d\d) (\d\d):(\d\d):(\d\d) ([+-]\d{4}) (\d{4})$")
MONTHS = ["Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec"]
WORD = regex.compile(r"[#@]?[\p{L}\p{M}\p{N}_]+")


def load(tables_dir: str, table: str) -> list[dict]:
    return pq.read_table(f"{tables_dir}/{table}.parquet").to_pylist()


def decode(value: bytes | None) -> str | None:
    return None if value is None else value.decode("utf-8", "replace")


def is_blank(text: str | None) -> bool:
    return text is None or re.fullmatch(r"[ \t\n\r\f\x0b]*", text) is not None


def _is_int(v, lo=-(2**63), hi=2**63 - 1) -> bool:
    return isinstance(v, int) and not isinstance(v, bool) and lo <= v <= hi


def _typed(v, kind) -> bool:
    if v is None:
        return True
    if kind == "str":
        return isinstance(v, str)
    if kind == "int":
        return _is_int(v, *INT32)
    if kind == "long":
        return _is_int(v)
    if kind == "bool":
        return isinstance(v, bool)
    if kind == "obj":
        return isinstance(v, dict)
    raise ValueError(kind)


def parse(text: str | None):
    """(status dict or None, malformed flag) for one message."""
    if is_blank(text):
        return None, False
    try:
        obj, _ = json.JSONDecoder().raw_decode(text.lstrip(" \t\r\n"))
    except ValueError:
        return None, True
    if not isinstance(obj, dict):
        return None, True
    checks = [("id", "long"), ("possibly_sensitive", "bool"), ("user", "obj"), ("place", "obj"), ("entities", "obj")]
    checks += [(f, "str") for f in STRING_FIELDS] + [(f, "int") for f in INT_FIELDS]
    if not all(_typed(obj.get(f), k) for f, k in checks):
        return None, True
    user, place, ent = obj.get("user") or {}, obj.get("place") or {}, obj.get("entities") or {}
    if not (_typed(user.get("name"), "str") and _typed(user.get("followers_count"), "int")):
        return None, True
    if not (_typed(place.get("name"), "str") and _typed(place.get("country"), "str")):
        return None, True
    tags = ent.get("hashtags")
    if tags is not None:
        if not isinstance(tags, list):
            return None, True
        for t in tags:
            if t is not None and not (isinstance(t, dict) and _typed(t.get("text"), "str")):
                return None, True
    return obj, False


def created_at(text: str | None):
    m = CREATED_AT.match(text or "")
    if not m or m.group(2) not in MONTHS:
        return None
    try:
        local = datetime.strptime(f"{m.group(8)}-{MONTHS.index(m.group(2)) + 1:02d}-{m.group(3)} {m.group(4)}:{m.group(5)}:{m.group(6)} {m.group(7)}", "%Y-%m-%d %H:%M:%S %z")
    except ValueError:
        return None
    return local.astimezone(timezone.utc).replace(tzinfo=None)


def unescape(text: str) -> str:
    return text.replace("&lt;", "<").replace("&gt;", ">").replace("&amp;", "&")


def flatten(s: dict, missing=-1) -> tuple:
    user, place, ent = s.get("user"), s.get("place"), s.get("entities") or {}
    if missing is None:
        followers = (user or {}).get("followers_count")
    else:
        followers = 0 if user is None else (user.get("followers_count") if user.get("followers_count") is not None else missing)
    tags = ent.get("hashtags")
    hashtags = [None if t is None else t.get("text") for t in tags] if tags is not None else []

    def count(f):
        v = s.get(f)
        return v if v is not None or missing is None else missing

    return (
        (user or {}).get("name"),
        followers,
        tuple(hashtags),
        created_at(s.get("created_at")),
        s.get("lang"),
        bool(s.get("possibly_sensitive")) if s.get("possibly_sensitive") is not None else False,
        (place or {}).get("name"),
        (place or {}).get("country"),
        count("favorite_count"),
        count("retweet_count"),
        unescape(s["text"]),
    )


def posts(tables_dir: str, language: str | None = "en", topic: str = "posts", missing=-1) -> list[tuple]:
    """(partition, offset, record_time, id, post tuple) per kept record, copies kept."""
    out = []
    for r in load(tables_dir, "topic_records"):
        if r["topic"] != topic:
            continue
        s, bad = parse(decode(r["value"]))
        if bad or s is None or s.get("text") is None:
            continue
        if language is not None and s.get("lang") != language:
            continue
        out.append((r["partition"], r["offset"], r["timestamp"], s.get("id"), flatten(s, missing)))
    return out


def words(text: str) -> set[str]:
    found = set()
    for w in WORD.findall(text.lower()):
        found.add(w)
        if w[0] in "#@":
            found.add(w[1:])
    return found


def phrases(terms: list[str]) -> list[list[str]]:
    out = []
    for term in terms:
        for piece in term.split(","):
            if piece.strip():
                ws = WORD.findall(piece.lower())
                if not ws:
                    raise ValueError(piece)
                out.append(ws)
    return out
