"""Fixed-size bit maps of keys, to pass over rows that a later exact step cannot need.

A bit map has ``SLOTS`` bits whatever the data's size, so it may be broadcast.
Keys share bits by chance: a map lets some rows through that an exact step then
settles, and never holds back a row that belongs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Bits of a map: 1024 pieces of 4096 bytes, 4 MB in all.
SLOTS = 1 << 25


def _slot(key: Column) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(SLOTS)) + 1


def slot_map(keys: DataFrame, key: Column, *, at_least: int = 1) -> DataFrame:
    """Bit map of the slots that ``at_least`` rows of ``keys`` fall into."""
    slots = keys.select(_slot(key).alias("slot")).groupBy("slot").agg(F.count("*").alias("n")).filter(F.col("n") >= at_least)
    return slots.groupBy(F.bitmap_bucket_number("slot").alias("_piece")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("slot")).alias("_bits")
    )


def with_flag(rows: DataFrame, key: Column, slots: DataFrame, flag: str) -> DataFrame:
    """Add a boolean column ``flag``: false where ``key`` is surely not in the map."""
    position = F.bitmap_bit_position("_slot")
    byte = F.conv(F.hex(F.substring("_bits", (position / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    bit = F.col("_bits").isNotNull() & (F.floor(byte / F.pow(F.lit(2), position % 8)) % 2 == 1)
    marked = rows.withColumn("_slot", _slot(key)).withColumn("_piece", F.bitmap_bucket_number("_slot"))
    return marked.join(F.broadcast(slots), "_piece", "left").withColumn(flag, F.coalesce(bit, F.lit(False))).drop("_slot", "_piece", "_bits")
