"""Hourly summaries of posts that can be merged into any longer period.

Each batch adds a small row for each hour it touches: the number of posts, a
sketch of the distinct authors and a sketch of the follower counts. Reports merge
these rows and never read the posts again.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedloom.operators.posts import POSITION
from feedloom.streaming.once import write_once, written

#: Accuracy of the sketches: authors within about 1% (one standard deviation), quantiles within about 0.5% of the ranks.
AUTHOR_BITS = 13
FOLLOWER_ITEMS = 800

_SUMMARY = T.StructType(
    [T.StructField("hour", T.TimestampType()), T.StructField("posts", T.LongType()), T.StructField("authors", T.BinaryType()), T.StructField("followers", T.BinaryType())]
)


def add_hours(posts: DataFrame, batch_id: int, out: str) -> None:
    """Add the summaries of a batch of posts (position, created_at, author_id, followers) to ``out``; copies of a record count once."""
    new = write_once(posts, batch_id, f"{out}/posts", POSITION)
    hours = new.groupBy(F.date_trunc("hour", "created_at").alias("hour")).agg(
        F.count("*").alias("posts"), F.hll_sketch_agg("author_id", AUTHOR_BITS).alias("authors"), F.kll_sketch_agg_bigint(F.col("followers").cast("long"), FOLLOWER_ITEMS).alias("followers")
    )
    hours.write.mode("overwrite").parquet(f"{out}/hours/batch={batch_id}")


def audience(spark: SparkSession, out: str, periods: Sequence[tuple[datetime, datetime]]) -> DataFrame:
    """Posts, authors and follower quantiles of each period, from whole hour to whole hour, by the summaries in ``out``."""
    asked = spark.createDataFrame([(int(a.timestamp()), int(b.timestamp())) for a, b in periods], "a long, b long").distinct()
    asked = asked.select(F.timestamp_seconds("a").alias("period_start"), F.timestamp_seconds("b").alias("period_end"))
    within = F.when(F.col("period_start") < F.col("period_end"), F.sequence("period_start", F.expr("period_end - INTERVAL 1 HOUR"), F.expr("INTERVAL 1 HOUR")))
    hours = asked.select("*", F.explode_outer(within).alias("hour"))
    merged = hours.join(written(spark, f"{out}/hours", _SUMMARY), "hour", "left").groupBy("period_start", "period_end").agg(
        F.coalesce(F.sum("posts"), F.lit(0)).alias("posts"), F.hll_sketch_estimate(F.hll_union_agg("authors")).alias("authors"), F.kll_merge_agg_bigint("followers").alias("followers")
    )
    quantile = lambda q: F.when(F.kll_sketch_get_n_bigint("followers") > 0, F.kll_sketch_get_quantile_bigint("followers", F.lit(q)))
    return merged.select(
        "period_start", "period_end", "posts", F.least(F.coalesce("authors", F.lit(0)), "posts").alias("authors"), quantile(0.5).alias("followers_median"), quantile(0.9).alias("followers_p90")
    )
