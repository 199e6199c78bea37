"""Column functions over topic records: key codec, printable line, sampling."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Sampling works in buckets of 1/10,000.
SAMPLE_BUCKETS = 10000


def key_as_long(key: Column | str = "key") -> Column:
    """The record key read as a signed 64-bit big-endian integer.

    Only keys of exactly 8 bytes are read; NULL keys and other lengths give
    NULL. ``conv`` with a negative target base yields the signed value.
    """
    k = F.col(key) if isinstance(key, str) else key
    return F.when(F.length(k) == 8, F.conv(F.hex(k), 16, -10).cast("long"))


def record_line(offset: Column | str, key_long: Column | str, value_text: Column | str) -> Column:
    """'offset = 7, key = null, value = x': one printable line per record."""

    def c(x: Column | str) -> Column:
        return F.col(x) if isinstance(x, str) else x

    return F.concat(
        F.lit("offset = "),
        c(offset).cast("string"),
        F.lit(", key = "),
        F.coalesce(c(key_long).cast("string"), F.lit("null")),
        F.lit(", value = "),
        F.coalesce(c(value_text), F.lit("null")),
    )


def sample_bucket(status_id: Column | str = "id") -> Column:
    """Bucket 0..9999 of a status id, repeatable across runs and partitionings.

    The first 8 hex digits of the MD5 of the id's decimal text, read as an
    unsigned integer, modulo 10,000. NULL for a NULL id.
    """
    i = F.col(status_id) if isinstance(status_id, str) else status_id
    h = F.conv(F.substring(F.md5(i.cast("string")), 1, 8), 16, 10).cast("long")
    return h % F.lit(SAMPLE_BUCKETS)


def sample_threshold(fraction: float) -> int:
    """Number of buckets kept for a sampling fraction, rounded half up."""
    if fraction is None or not 0.0 <= fraction <= 1.0:
        raise ValueError(f"sampling fraction must lie in [0, 1], got {fraction!r}")
    return int(fraction * SAMPLE_BUCKETS + 0.5)


def threshold_column(fraction: Column | str) -> Column:
    """Column form of ``sample_threshold`` (HALF_UP rounding, as Spark's round)."""
    f = F.col(fraction) if isinstance(fraction, str) else fraction
    return F.round(f * F.lit(SAMPLE_BUCKETS)).cast("long")
