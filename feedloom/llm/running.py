"""Running totals within groups of any size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Parts that each group is dealt into, so that no task holds a whole large group.
PARTS = 256


def with_running_total(rows: DataFrame, group: str, amount: Column, order: list[str], name: str) -> DataFrame:
    """Add ``name``: the sum of ``amount`` over the rows of the same ``group`` that come before.

    Rows come in the order of a hash of the ``order`` columns, then of those
    columns. A group is dealt into ``PARTS`` parts that are summed apart, each
    starting from the totals of the parts before it. ``group`` must not be null.
    """
    rows = rows.withColumn("_part", F.pmod(F.xxhash64(*order), F.lit(PARTS))).withColumn("_amount", amount.cast("long"))
    before = Window.partitionBy(group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    parts = rows.groupBy(group, "_part").agg(F.sum("_amount").alias("_total")).withColumn("_start", F.coalesce(F.sum("_total").over(before), F.lit(0)))
    inside = Window.partitionBy(group, "_part").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumn("_inside", F.coalesce(F.sum("_amount").over(inside), F.lit(0)))
    rows = rows.join(parts.drop("_total"), [group, "_part"])
    return rows.withColumn(name, F.col("_start") + F.col("_inside")).drop("_part", "_amount", "_start", "_inside")
