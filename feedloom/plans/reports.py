"""Aggregate reports over the posts of the topic.

Every report first collapses redelivered copies on the record position (a
narrow projection, so the shuffle carries only the columns it needs), then
aggregates with map-side partial aggregation. Skewed groups, such as one bot
author's display name or a trending hashtag, are therefore combined inside
each task and reach the final stage as one partial row per task: no salting
is needed for counts, sums, maxima or sketches.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedloom.functions.status import MISSING_COUNT, json_long
from feedloom.functions.text import word_score
from feedloom.operators import trends
from feedloom.operators.posts import POSITION, topic_posts
from feedloom.operators.windows import hashtag_window_counts, window_start
from feedloom.plans.posts import distinct_english_posts
from feedloom.plans.tables import topic_records
from feedloom.schemas import AUTHOR_SCHEMA, POST_COLUMNS

#: Relative standard deviation of the distinct-author sketch.
AUTHOR_SKETCH_RSD = 0.01


def _posts(spark: SparkSession, tables_dir: str, columns: list[Column | str], language: str | None = "en", status=None) -> DataFrame:
    """Posts narrowed to ``columns``, one row per record position."""
    posts = topic_posts(topic_records(spark, tables_dir), language=language, keep=POSITION, status=status)
    return posts.select(*POSITION, *columns).distinct()


def hashtag_counts_per_window(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hashtag posts and occurrences of English posts per ten-minute window.

    The final counts over the whole topic; the streaming form that updates
    them each micro-batch is ``streaming.jobs.hashtag_counts_stream``.
    """
    return hashtag_window_counts(_posts(spark, tables_dir, ["created_at", "hashtags"]), "10 minutes")


def top_hashtags_per_hour(spark: SparkSession, tables_dir: str, top: int = 10) -> DataFrame:
    """The ``top`` hashtags of English posts per UTC hour, by posts carrying them.

    Ties break by hashtag in code-point order. The rank filter lets Spark
    keep only the leading rows of each hour before the window sort.
    """
    counts = hashtag_window_counts(_posts(spark, tables_dir, ["created_at", "hashtags"]), "1 hour")
    order = Window.partitionBy("window_start").orderBy(F.desc("posts"), F.asc("hashtag"))
    ranked = counts.select("window_start", F.row_number().over(order).alias("rank"), "hashtag", "posts")
    return ranked.where(F.col("rank") <= top)


def hashtag_sentiment_per_hour(
    spark: SparkSession, tables_dir: str, positive: Sequence[str] = ("great", "love", "win"), negative: Sequence[str] = ("awful", "hate", "lost")
) -> DataFrame:
    """How positive or negative English posts about each hashtag are, per UTC hour.

    A post scores one for each of its words in ``positive`` and minus one for
    each in ``negative`` (both lower-case). The score is taken before copies
    are collapsed, so texts are not shuffled.
    """
    posts = _posts(spark, tables_dir, ["created_at", "hashtags", word_score("text", positive, negative).alias("score")])
    tags = F.explode(F.array_distinct(F.filter("hashtags", lambda t: t.isNotNull()))).alias("hashtag")
    tagged = posts.where(F.col("created_at").isNotNull()).select("created_at", "score", tags)
    return tagged.groupBy(window_start("created_at", "1 hour").alias("window_start"), "hashtag").agg(
        F.count(F.lit(1)).alias("posts"),
        F.count_if(F.col("score") > 0).alias("positive_posts"),
        F.count_if(F.col("score") < 0).alias("negative_posts"),
        F.avg("score").alias("mean_score"),
    )


def approx_distinct_authors_per_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Posts and an estimate of distinct authors (user ids) of English posts per hour.

    A HyperLogLog++ sketch per hour, merged across tasks; the estimate is
    capped by the exact post count.
    """
    posts = _posts(spark, tables_dir, ["created_at", "user_id"], status=[F.col("user.id").alias("user_id")])
    hourly = posts.where(F.col("created_at").isNotNull()).groupBy(window_start("created_at", "1 hour").alias("window_start"))
    counts = hourly.agg(F.count(F.lit(1)).alias("posts"), F.approx_count_distinct("user_id", AUTHOR_SKETCH_RSD).alias("authors"))
    return counts.select("window_start", "posts", F.least("authors", "posts").alias("authors"))


def posts_per_author_name(spark: SparkSession, tables_dir: str) -> DataFrame:
    """English posts, largest follower count and favourites per display name.

    Favourites sum the counts that are present (not the -1 stand-in).
    """
    posts = _posts(spark, tables_dir, ["username", "follower_count", "favourite_count"])
    fav = F.col("favourite_count")
    return posts.groupBy("username").agg(
        F.count(F.lit(1)).alias("posts"),
        F.max("follower_count").alias("max_followers"),
        F.sum(F.when(fav != F.lit(MISSING_COUNT), fav)).cast("long").alias("favourites"),
    )


def posts_per_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Posts per place country, in all languages and in English."""
    posts = _posts(spark, tables_dir, ["country_name", "language"], language=None)
    return posts.groupBy("country_name").agg(
        F.count(F.lit(1)).alias("posts"), F.count_if(F.col("language") == F.lit("en")).alias("english")
    )


def posts_per_minute_by_language(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Posts and sensitive posts per minute of creation and language code.

    The final counts over the whole topic; the streaming form is
    ``streaming.jobs.language_mix_stream``.
    """
    posts = _posts(spark, tables_dir, ["created_at", "language", "possibly_sensitive"], language=None)
    minutes = posts.where(F.col("created_at").isNotNull()).groupBy(window_start("created_at", "1 minute").alias("window_start"), "language")
    return minutes.agg(F.count(F.lit(1)).alias("posts"), F.count_if(F.col("possibly_sensitive")).alias("sensitive"))


def trending_hashtags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hashtags of English posts used more in an hour than in any of the 24 hours before it."""
    return trends.trending(hashtag_window_counts(_posts(spark, tables_dir, ["created_at", "hashtags"]), "1 hour"))


def hashtag_sets(spark: SparkSession, tables_dir: str, min_posts: int = 5) -> DataFrame:
    """Hashtags used together: every combination that at least ``min_posts`` distinct English posts carry."""
    return trends.frequent_sets(distinct_english_posts(spark, tables_dir), min_posts)


def feed_mix_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Posts and distinct authors by language, country and sensitivity, with every subtotal.

    ``by_language``, ``by_country`` and ``by_sensitive`` say which columns a row is
    about, so that posts without a language differ from posts of all languages.
    Posts are first counted by author, so the eight groupings read far fewer rows.
    """
    parts = {"by_language": "language", "by_country": "country_name", "by_sensitive": "possibly_sensitive"}
    posts = topic_posts(topic_records(spark, tables_dir), language=None, keep=POSITION, status=[json_long("user.id").alias("author_id")], schema=AUTHOR_SCHEMA)
    by_author = posts.select(*POSITION, *parts.values(), "author_id").distinct().groupBy(*parts.values(), "author_id").agg(F.count("*").alias("posts"))
    mix = by_author.cube(*parts.values()).agg(
        *((F.grouping(c) == 0).alias(name) for name, c in parts.items()), F.sum("posts").alias("posts"), F.count_distinct("author_id").alias("authors")
    )
    return mix.select(*parts.values(), *parts, "posts", "authors")


def replay_differences(original: DataFrame, replay: DataFrame) -> DataFrame:
    """Posts that two topics' records hold in different numbers: ``missing`` in the replay, or ``extra`` there.

    Posts are the same if their id and all post columns are; where they stand and
    when they came does not matter. Copies of a record count once.
    """
    columns = ["id", *POST_COLUMNS]

    def counted(records: DataFrame, sign: int) -> DataFrame:
        posts = topic_posts(records, language=None, keep=POSITION, status=["id"]).select(*POSITION, *columns).distinct()
        return posts.select(*columns, F.lit(sign).alias("sign"))

    more = counted(original, 1).union(counted(replay, -1)).groupBy(*columns).agg(F.sum("sign").alias("more")).where("more != 0")
    return more.select(*columns, F.greatest("more", F.lit(0)).cast("long").alias("missing"), F.greatest(-F.col("more"), F.lit(0)).cast("long").alias("extra"))
