"""Output folders that take each row once, however a stream is cut into batches.

A batch leaves out rows whose key an earlier batch has written. No state is held
and no time limit applies, so a row may arrive at any time. Rows lie in slices of
offsets, and in these by batch: a batch opens only the slices that its
own rows fall into, however many batches came before, and a batch that is retried
replaces what it wrote. Totals lie in runs, see ``write_totals``.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedloom.sources.topic import path_exists
from feedloom.streaming.runner import run_available_now

#: Offsets that share all but their lowest bits form a slice.
SLICE_BITS = 20

_BATCH = T.StructField("batch", T.LongType())


def written(spark: SparkSession, folder: str, schema: T.StructType, *, but: int | None = None) -> DataFrame:
    """Rows that batches have written to ``folder``, without those of batch ``but``; none if there is no folder yet."""
    try:
        rows = spark.read.schema(T.StructType([*schema.fields, _BATCH])).parquet(folder)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)
    return (rows if but is None else rows.where(F.col("batch") != but)).select(*schema.names)


def _write_slices(rows: DataFrame, batch_id: int, folder: str) -> None:
    placed = rows.withColumn("batch", F.lit(batch_id)).hint("rebalance", "slice")
    placed.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("slice", "batch").parquet(folder)


def _slices(rows: DataFrame) -> list[int]:
    """A number for each slice that ``rows`` fall into."""
    return [r["slice"] for r in rows.select("slice").distinct().collect()]


def _read_slices(rows: DataFrame, folder: str, slices: list[int] | None = None, batch_id: int | None = None) -> DataFrame:
    """What lies in the slices that ``rows`` fall into, or what batch ``batch_id`` wrote there: the same columns, and ``batch``."""
    spark, schema = rows.sparkSession, T.StructType([*(f for f in rows.schema.fields if f.name != "slice"), _BATCH])
    own = "" if batch_id is None else f"/batch={batch_id}"
    paths = [path for k in (_slices(rows) if slices is None else slices) if path_exists(spark, path := f"{folder}/slice={k}{own}")]
    return spark.read.schema(schema).option("basePath", folder).parquet(*paths).select(*schema.names) if paths else spark.createDataFrame([], schema)


def write_once(rows: DataFrame, batch_id: int, folder: str, key: list[str]) -> DataFrame:
    """Write the rows of a batch whose ``key`` is new, and return them as written.

    The last column of ``key`` is an offset or another whole number that grows
    with time: only slices that the batch touches are read. The keys are joined by
    a shuffle, as a broadcast would pass them through the driver in each batch.
    """
    columns = rows.columns
    rows = rows.dropDuplicates(key).withColumn("slice", F.shiftright(key[-1], SLICE_BITS)).persist()
    try:
        slices = _slices(rows)
        earlier = _read_slices(rows, folder, slices).where(F.col("batch") != batch_id).select(*key)
        _write_slices(rows.join(earlier.hint("merge"), key, "left_anti").select(*columns, "slice"), batch_id, folder)
        return _read_slices(rows, folder, slices, batch_id).drop("batch")
    finally:
        rows.unpersist()


def append_to_folder(rows: DataFrame, out: str) -> DataFrame:
    """Run a stream until caught up, appending its rows to ``out``, and return all that ``out`` holds.

    For sources that give each row once, such as landed files. ``out`` also keeps
    the checkpoint: a later call takes in only new files.
    """
    run_available_now(rows, f"{out}/_checkpoint", fmt="parquet", path=f"{out}/data")
    return written(rows.sparkSession, f"{out}/data", rows.schema)


def run_to_folder(rows: DataFrame, out: str, key: list[str]) -> DataFrame:
    """Run a stream until caught up, each row once, and return all that ``out`` holds.

    ``out`` also keeps the checkpoint: a later call takes in only what is new.
    """
    run_available_now(rows, f"{out}/_checkpoint", fmt=None, foreach_batch=lambda batch, k: write_once(batch, k, f"{out}/data", key) and None)
    return written(rows.sparkSession, f"{out}/data", rows.schema)


def _runs_before(batch_id: int) -> list[int]:
    """Batches whose runs together hold the latest totals of all batches before ``batch_id``: one for each 1 in its binary form."""
    runs = []
    while batch_id > 0:
        runs.append(batch_id - 1)
        batch_id &= batch_id - 1
    return runs


def write_totals(counts: DataFrame, batch_id: int, folder: str, key: list[str]) -> None:
    """Write the new totals of those groups that a batch's ``counts`` change.

    Each batch writes one run of totals: those it changes, with its number in
    ``changed``, and those of some runs just before it, so that a later batch finds
    all earlier totals in few runs, however many batches there were. The first
    column of ``key`` is a time: of older runs, only the times of the batch are read.
    """
    spark, sums = counts.sparkSession, [*(c for c in counts.columns if c not in key), "updates"]
    counts = counts.withColumns({"updates": F.lit(1).cast("long"), "changed": F.lit(batch_id).cast("long")}).persist()
    try:
        first, last = counts.agg(F.min(F.unix_micros(key[0])), F.max(F.unix_micros(key[0]))).first()
        rows, kept = counts.withColumn("merged", F.lit(True)), _runs_before(batch_id + 1)
        for run in _runs_before(batch_id):
            earlier = spark.read.schema(counts.schema).parquet(f"{folder}/batch={run}")
            if run in kept:
                earlier = earlier.where(F.col(key[0]).between(F.timestamp_micros(F.lit(first)), F.timestamp_micros(F.lit(last))))
            rows = rows.union(earlier.withColumn("merged", F.lit(run not in kept)))
        new = F.col("changed") == batch_id
        total = lambda c: F.coalesce(F.max(F.when(~new, F.col(c))), F.lit(0)) + F.coalesce(F.max(F.when(new, F.col(c))), F.lit(0))
        totals = rows.groupBy(*key).agg(*(total(c).alias(c) for c in sums), F.max("changed").alias("changed"), F.max("merged").alias("merged"))
        totals.where("merged").select(*counts.columns).write.mode("overwrite").parquet(f"{folder}/batch={batch_id}")
    finally:
        counts.unpersist()


def latest_totals(spark: SparkSession, folder: str, schema: T.StructType, key: list[str]) -> DataFrame:
    """The last totals of each group, and ``updates``, the number of batches that changed them. Totals never fall."""
    rows = written(spark, folder, T.StructType([*schema.fields, T.StructField("updates", T.LongType())]))
    return rows.groupBy(*key).agg(*(F.max(c).alias(c) for c in rows.columns if c not in key))
