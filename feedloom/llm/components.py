"""Connected components of a graph held as a DataFrame of links."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedloom.llm.saved import saved


def connected_components(links: DataFrame) -> DataFrame:
    """The component of each vertex named in ``links`` (two columns of integer ids).

    Returns ``id`` and ``component``, the smallest id reachable. Rounds of the
    large-star and small-star steps hang every vertex nearer to the least one;
    their number grows with the logarithm of the graph's size. Each step moves
    links but never adds one. Repeated links do no harm; loops and links with a
    null end are ignored.
    """
    a, b = links.columns
    pairs = links.filter(F.col(a) != F.col(b)).select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).distinct()
    around = Window.partitionBy("u")
    while True:
        large = pairs.select("u", "v").union(pairs.select("v", "u")).withColumn("least", F.least("u", F.min("v").over(around)))
        large = large.filter("v > u").select(F.col("v").alias("u"), F.col("least").alias("v"), (F.col("least") != F.col("u")).alias("moved"))
        small = large.withColumn("least", F.min("v").over(around)).withColumn("hung", F.col("v") == F.col("least"))
        small = small.select(F.when(F.col("hung"), F.col("u")).otherwise(F.col("v")).alias("u"), F.col("least").alias("v"), (F.col("moved") | ~F.col("hung")).alias("moved"))
        pairs = saved(small, "components")
        if pairs.filter("moved").isEmpty():
            break
    return pairs.select("u", "v").union(pairs.select("v", "v")).toDF("id", "component").distinct()
