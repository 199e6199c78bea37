"""Starting and finishing streaming queries.

Every streaming job here writes through a checkpoint, so a stopped job resumes
where it stopped: file and Parquet sinks are exactly once, the topic sink at
least once. ``run_available_now`` drains what is available and stops, which is
how a scheduled job (or a test) runs the same streaming plan to completion.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

#: The post job's micro-batch interval.
DEFAULT_INTERVAL = "10 seconds"


def _writer(
    df: DataFrame,
    checkpoint: str,
    *,
    fmt: str | None,
    output_mode: str,
    options: Mapping[str, str] | None,
    foreach_batch: Callable[[DataFrame, int], None] | None,
    query_name: str | None,
):
    w = df.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint)
    if query_name:
        w = w.queryName(query_name)
    if foreach_batch is not None:
        w = w.foreachBatch(foreach_batch)
    elif fmt is not None:
        w = w.format(fmt)
    return w.options(**(options or {}))


def start_stream(
    df: DataFrame,
    checkpoint: str,
    *,
    fmt: str | None = "console",
    path: str | None = None,
    interval: str | None = DEFAULT_INTERVAL,
    output_mode: str = "append",
    options: Mapping[str, str] | None = None,
    foreach_batch: Callable[[DataFrame, int], None] | None = None,
    query_name: str | None = None,
) -> StreamingQuery:
    """Start a continuously running query, one micro-batch per ``interval``."""
    w = _writer(df, checkpoint, fmt=fmt, output_mode=output_mode, options=options, foreach_batch=foreach_batch, query_name=query_name)
    if interval:
        w = w.trigger(processingTime=interval)
    return w.start(path) if path else w.start()


def run_available_now(
    df: DataFrame,
    checkpoint: str,
    *,
    fmt: str | None = "parquet",
    path: str | None = None,
    output_mode: str = "append",
    options: Mapping[str, str] | None = None,
    foreach_batch: Callable[[DataFrame, int], None] | None = None,
    query_name: str | None = None,
    timeout_s: float | None = None,
) -> StreamingQuery:
    """Process everything available now in micro-batches, then stop.

    Source limits (``maxFilesPerTrigger``, ``maxOffsetsPerTrigger``) still
    bound each micro-batch. Raises if the query fails.
    """
    w = _writer(df, checkpoint, fmt=fmt, output_mode=output_mode, options=options, foreach_batch=foreach_batch, query_name=query_name)
    q = w.trigger(availableNow=True)
    q = q.start(path) if path else q.start()
    finished = q.awaitTermination(timeout_s) if timeout_s else q.awaitTermination()
    if finished is False:
        q.stop()
        raise TimeoutError(f"streaming query did not finish within {timeout_s} s")
    if q.exception() is not None:
        raise q.exception()
    return q
