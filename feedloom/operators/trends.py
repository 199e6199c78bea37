"""Hashtags over time and with each other."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedloom.session import checkpointed


def trending(counts: DataFrame, *, hours: int = 24) -> DataFrame:
    """Hours in which a hashtag is used more than in any of the ``hours`` before.

    ``counts`` has ``window_start`` (whole hours), ``hashtag`` and ``posts``; an
    hour without a row counts as zero. Returns also ``peak_before`` and
    ``mean_before`` over the earlier hours, and ``rank`` within the hour by
    ``posts`` above the mean, ties by hashtag.
    """
    hour = (F.unix_seconds("window_start") / 3600).cast("long")
    earlier = Window.partitionBy("hashtag").orderBy("_hour").rangeBetween(-hours, -1)
    rows = counts.select("window_start", "hashtag", "posts", hour.alias("_hour")).withColumns(
        {"peak_before": F.coalesce(F.max("posts").over(earlier), F.lit(0)), "_sum": F.coalesce(F.sum("posts").over(earlier), F.lit(0))}
    )
    # In whole numbers, so that equal differences from the mean are equal.
    above = Window.partitionBy("window_start").orderBy((F.col("_sum") - hours * F.col("posts")), "hashtag")
    ranked = rows.where("posts > peak_before").withColumn("rank", F.row_number().over(above))
    return ranked.select("window_start", "hashtag", "posts", "peak_before", (F.col("_sum") / hours).alias("mean_before"), "rank")


def frequent_sets(posts: DataFrame, min_posts: int, *, id_column: str = "id", hashtags: str = "hashtags") -> DataFrame:
    """Every set of two or more hashtags that at least ``min_posts`` posts carry, as ``hashtags``, ``posts`` and ``lift``.

    Sets grow by one hashtag a round: two frequent sets of a post that differ only
    in their last hashtag form the next one, so nothing is built from rare parts.
    ``lift`` is how much more often a set occurs than if its hashtags were
    independent, among posts with a hashtag.
    """
    tagged = posts.select(F.col(id_column).alias("post"), F.array_distinct(F.filter(hashtags, lambda t: t.isNotNull())).alias("tags")).where(F.size("tags") > 0)
    tagged = checkpointed(tagged)
    total = tagged.count()
    carried = tagged.select("post", F.array().cast("array<string>").alias("part"), F.explode("tags").alias("last"))
    found = []
    while True:
        counts = checkpointed(carried.groupBy("part", "last").agg(F.count("*").alias("posts")).where(F.col("posts") >= min_posts))
        if counts.isEmpty():
            break
        found.append(counts.select(F.concat("part", F.array("last")).alias("hashtags"), "posts"))
        carried = checkpointed(carried.join(counts.select("part", "last"), ["part", "last"], "left_semi"))
        longer = carried.withColumnRenamed("last", "next")
        carried = carried.join(longer, ["post", "part"]).where("last < next").select("post", F.concat("part", F.array("last")).alias("part"), F.col("next").alias("last"))
    if len(found) < 2:
        return posts.sparkSession.createDataFrame([], "hashtags array<string>, posts long, lift double")
    single = found[0].select(F.col("hashtags")[0].alias("hashtag"), (F.col("posts") / total).alias("share"))
    sets = reduce(DataFrame.union, found[1:])
    chance = sets.select("hashtags", "posts", F.explode("hashtags").alias("hashtag")).join(single, "hashtag").groupBy("hashtags", "posts").agg(F.product("share").alias("chance"))
    return chance.select("hashtags", "posts", (F.col("posts") / total / F.col("chance")).alias("lift"))
