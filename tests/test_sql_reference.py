"""Jobs whose result plain SQL can state, against that SQL run by DuckDB."""

from __future__ import annotations

from collections import Counter
from datetime import timezone

import duckdb
import pytest

from feedloom.plans import feed, offsets, records

CASES = [
    (offsets.resume_positions, offsets.RESUME_POSITIONS_SQL),
    (offsets.pending_records, offsets.PENDING_RECORDS_SQL),
    (records.topic_positions, records.TOPIC_POSITIONS_SQL),
    (records.redelivered_records, records.REDELIVERED_RECORDS_SQL),
    (records.records_per_key, records.RECORDS_PER_KEY_SQL),
    (feed.feed_messages, feed.FEED_MESSAGES_SQL),
    (feed.relay_feed, feed.RELAY_FEED_SQL),
    (feed.relanded_files, feed.RELANDED_FILES_SQL),
]


def _norm(v):
    if hasattr(v, "tzinfo") and v.tzinfo is not None:
        return v.astimezone(timezone.utc).replace(tzinfo=None)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    return v


def _duckdb(tables_dir: str, sql: str) -> Counter:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in ("topic_records", "feed_lines", "offset_commits", "track_rules"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, Counter(tuple(_norm(v) for v in r) for r in cur.fetchall())


@pytest.mark.parametrize("job, sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, tables_dir, job, sql):
    names, expected = _duckdb(tables_dir, sql)
    df = job(spark, tables_dir)
    assert df.columns == names
    got = Counter(tuple(_norm(v) for v in r) for r in df.collect())
    assert got == expected
