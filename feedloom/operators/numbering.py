"""Places for new records in a topic that already holds some."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Parts that the new records of a partition are numbered in, so that no task holds a whole partition.
PARTS = 256


def with_positions(rows: DataFrame, last_offsets: Mapping[int, int], key: list[str]) -> DataFrame:
    """Add ``partition`` and ``offset`` to new records: a place of its own for each, above the partition's last offset.

    Records are spread over the topic's partitions by a hash of ``key`` and
    numbered without gaps in the order of a second hash, then of ``key``. The
    same rows therefore get the same places again. ``last_offsets`` has an entry
    for each partition, -1 for an empty one.
    """
    partitions = sorted(last_offsets)
    known = F.array(*(F.struct(F.lit(p).cast("int").alias("partition"), F.lit(last_offsets[p]).cast("long").alias("last")) for p in partitions))
    place = F.element_at(known, (F.pmod(F.xxhash64(*key), F.lit(len(partitions))) + 1).cast("int"))
    rows = rows.withColumns({"_place": place, "_part": F.pmod(F.hash(*key), F.lit(PARTS))})
    rows = rows.withColumns({"partition": F.col("_place.partition"), "_last": F.col("_place.last")}).drop("_place")
    before = Window.partitionBy("partition").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = rows.groupBy("partition", "_part").count().select("partition", "_part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_start"))
    number = F.row_number().over(Window.partitionBy("partition", "_part").orderBy(*key))
    numbered = rows.withColumn("_number", number).join(starts, ["partition", "_part"])
    return numbered.withColumn("offset", F.col("_last") + F.col("_start") + F.col("_number")).drop("_part", "_last", "_start", "_number")
