"""Consumer-group positions: where each group resumes, and how far behind it is."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

GROUP_KEY = ["group_id", "topic", "partition"]
#: The Kafka source's code for a partition's earliest record.
KAFKA_EARLIEST = -2
#: Largest positions table (groups x partitions) broadcast to the records.
MAX_BROADCAST_POSITIONS = 1_000_000


def resume_positions(commits: DataFrame) -> DataFrame:
    """The newest commit per (group, topic, partition) and the number of commits.

    Newest means the greatest commit time, then the greatest offset; a newer
    backward reset therefore wins over an older, larger offset. ``max`` over a
    fixed-width (time, offset) struct keeps this a hash aggregation.
    """
    newest = commits.groupBy(*GROUP_KEY).agg(
        F.max(F.struct("committed_at", "next_offset")).alias("newest"), F.count(F.lit(1)).alias("commits")
    )
    return newest.select(
        *GROUP_KEY,
        F.col("newest.next_offset").alias("position"),
        F.col("newest.committed_at").alias("committed_at"),
        "commits",
    )


def _maybe_broadcast(df: DataFrame) -> DataFrame:
    return F.broadcast(df) if df.count() <= MAX_BROADCAST_POSITIONS else df


def pending_records(records: DataFrame, positions: DataFrame) -> DataFrame:
    """Per group position: records still to read and the partition's end offset.

    Copies count once. The positions table (one row per group and partition)
    is broadcast after a size check; each distinct record offset meets only
    the few groups reading its partition, and one aggregate takes both figures.
    """
    offsets = records.select("topic", "partition", "offset").distinct()
    pos = _maybe_broadcast(positions.select(*GROUP_KEY, "position"))
    read = offsets.join(pos, ["topic", "partition"]).groupBy(*GROUP_KEY)
    found = read.agg((F.max("offset") + 1).alias("end_offset"), F.count_if(F.col("offset") >= F.col("position")).alias("pending"))
    out = positions.select(*GROUP_KEY, "position").join(found, GROUP_KEY, "left")
    return out.select(*GROUP_KEY, "position", "end_offset", F.coalesce("pending", F.lit(0)).cast("long").alias("pending"))


def group_positions(positions: DataFrame, group_id: str, topic: str) -> DataFrame:
    """One group's resume position per partition of one topic."""
    return positions.where((F.col("group_id") == F.lit(group_id)) & (F.col("topic") == F.lit(topic))).select("partition", "position")


def from_positions(records: DataFrame, positions: DataFrame) -> DataFrame:
    """Records at or after their partition's position; all of a partition without one.

    Works on a batch or a streaming ``records`` (a stream-static join with
    the broadcast positions).
    """
    pos = _maybe_broadcast(positions.select("partition", "position"))
    joined = records.join(pos, "partition", "left")
    return joined.where(F.col("position").isNull() | (F.col("offset") >= F.col("position"))).drop("position")


def kafka_starting_offsets(positions: DataFrame, partitions: int = 0) -> dict[int, int]:
    """A group's positions as a partition -> offset mapping for the Kafka source.

    The source wants every partition of the topic named. Those of the topic's
    ``partitions`` without a position start at their earliest record. Bounded by the topic's partition count, so it may travel through the
    driver into the source options.
    """
    return dict.fromkeys(range(partitions), KAFKA_EARLIEST) | {int(r.partition): int(r.position) for r in positions.select("partition", "position").collect()}


def lag_history(records: DataFrame, commits: DataFrame) -> DataFrame:
    """For each commit: how many records had ``arrived`` by then, how many of them were ``pending``, and ``oldest_pending``.

    Offsets are read as hexadecimal numbers. A record is above a commit's offset if
    they have the same leading digits and then the record's digit is greater. So each
    record is counted under its leading digits up to each digit that is not 0, in the
    order of time, and a commit adds up the few counts that make up all offsets above
    its own. Work grows with the records and the commits, not with their product, and
    offsets need not rise with time. Repeated commits and copies of a record count once.
    """
    key = ["group_id", "topic", "partition", "next_offset", "committed_at"]
    commits = commits.select(*key).distinct()
    places = records.select("topic", "partition", "offset", "timestamp").distinct()
    top = (int(records.agg(F.max("offset")).first()[0] or 0) + 1).bit_length() // 4
    digit = lambda x: f"shiftright({x}, 4 * l) % 16"
    every = "array(named_struct('l', -1, 'lead', 0L))"  # all records of the partition
    own = f"transform(filter(sequence(0, {top}), l -> {digit('(offset + 1)')} > 0), l -> named_struct('l', l, 'lead', shiftright(offset + 1, 4 * l)))"
    above = f"filter(sequence(1, 15), d -> {digit('from')} + d < 16)"
    asked = f"flatten(transform(sequence(0, {top}), l -> transform({above}, d -> named_struct('l', l, 'lead', shiftright(from, 4 * l) + d))))"
    counted = places.select("topic", "partition", F.col("timestamp").alias("time"), F.lit(None).cast(commits.schema["group_id"].dataType).alias("group_id"), F.lit(None).cast("long").alias("next_offset"), F.lit(True).alias("is_record"), F.expr(f"inline(concat({every}, {own}))"))
    asking = commits.withColumn("from", F.greatest("next_offset", F.lit(0)).cast("long"))
    asking = asking.select("topic", "partition", F.col("committed_at").alias("time"), "group_id", F.col("next_offset").cast("long"), F.lit(False).alias("is_record"), F.expr(f"inline(concat({every}, {asked}))"))
    is_record, is_every = F.col("is_record"), F.col("l") == -1
    so_far = Window.partitionBy("topic", "partition", "l", "lead").orderBy("time", ~is_record).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    found = counted.union(asking).select("*", F.count_if(is_record).over(so_far).alias("n"), F.min(F.when(is_record, F.col("time"))).over(so_far).alias("oldest")).where(~is_record)
    return found.withColumnRenamed("time", "committed_at").groupBy(*key).agg(
        F.sum(F.when(is_every, F.col("n"))).alias("arrived"), F.coalesce(F.sum(F.when(~is_every, F.col("n"))), F.lit(0)).cast("long").alias("pending"), F.min(F.when(~is_every, F.col("oldest"))).alias("oldest_pending")
    )
