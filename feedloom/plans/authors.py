"""Jobs about authors and how they use the feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedloom.functions.status import json_long, mentioned_ids
from feedloom.operators import influence
from feedloom.operators.posts import POSITION, topic_posts
from feedloom.operators.sessions import author_sessions as find_sessions
from feedloom.plans.tables import topic_records
from feedloom.schemas import AUTHOR_SCHEMA, MENTION_SCHEMA
from feedloom.session import new_work_dir
from feedloom.streaming.once import run_to_folder


def author_sessions(spark: SparkSession, tables_dir: str, gap_seconds: int = 1800, out: str | None = None) -> DataFrame:
    """Each author's sessions: runs of posts, in any language, without a pause longer than the gap.

    The topic is read as a stream that takes each record once; a later call
    with the same ``out`` reads only what is new. Sessions are then found over
    all posts taken so far, so a late post counts and may join two sessions.
    """
    records = topic_records(spark, tables_dir, streaming=True)
    posts = topic_posts(records, language=None, keep=POSITION, status=[json_long("user.id").alias("author_id")], schema=AUTHOR_SCHEMA)
    taken = run_to_folder(posts.select(*POSITION, "author_id", "created_at"), out or new_work_dir(spark, "author-sessions"), POSITION)
    return find_sessions(taken, gap_seconds)


def author_influence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Authors by the attention they get: who is mentioned by authors who are themselves much mentioned.

    Posts in all languages count, one per record position. Each post names an
    author once, however often it mentions them; self-mentions are left out.
    """
    status = [json_long("user.id").alias("author_id"), mentioned_ids().alias("mentioned")]
    posts = topic_posts(topic_records(spark, tables_dir), language=None, keep=POSITION, status=status, schema=MENTION_SCHEMA)
    posts = posts.where(F.col("author_id").isNotNull() & (F.size("mentioned") > 0)).select(*POSITION, "author_id", "mentioned").distinct()
    pairs = posts.select("author_id", F.explode("mentioned").alias("mentioned_id")).where("author_id != mentioned_id")
    return influence.author_influence(pairs.groupBy("author_id", "mentioned_id").agg(F.count("*").alias("posts")))
