"""Selection jobs over the topic: tracked, sampled and rule-matched posts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedloom.operators import selection as sel
from feedloom.operators.posts import POSITION, distinct_positions, topic_posts
from feedloom.plans.tables import topic_records, track_rules
from feedloom.schemas import POST_COLUMNS

#: Example track terms: a two-word phrase, a hashtag and a comma list.
EXAMPLE_TERMS = ("spark streaming", "#rain", "café,fête")


def _positioned_posts(spark: SparkSession, tables_dir: str, language: str | None = None) -> DataFrame:
    return topic_posts(topic_records(spark, tables_dir), language=language, keep=POSITION, status=["id"])


def tracked_posts(spark: SparkSession, tables_dir: str, terms: Sequence[str] = EXAMPLE_TERMS) -> DataFrame:
    """Posts in any language whose text matches any track term, one per position.

    Raises ValueError for a term holding a piece without words.
    """
    posts = sel.filter_track_terms(_positioned_posts(spark, tables_dir), spark, terms)
    return distinct_positions(posts.select(*POSITION, *POST_COLUMNS))


def tracked_english_posts(spark: SparkSession, tables_dir: str, terms: Sequence[str] = EXAMPLE_TERMS) -> DataFrame:
    """Tracked posts written in English ('en' exactly), one per position."""
    posts = sel.filter_track_terms(_positioned_posts(spark, tables_dir, language="en"), spark, terms)
    return distinct_positions(posts.select(*POSITION, *POST_COLUMNS))


def sampled_posts(spark: SparkSession, tables_dir: str, fraction: float = sel.DEFAULT_FRACTION) -> DataFrame:
    """A repeatable sample of all posts by a hash of the status id."""
    posts = sel.sample_feed(_positioned_posts(spark, tables_dir), fraction)
    return distinct_positions(posts.select("id", *POSITION, *POST_COLUMNS))


def track_term_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How each stored rule's terms normalise, and which rules sample or are invalid."""
    rules = track_rules(spark, tables_dir)
    mode = sel.rule_mode("terms")
    return rules.select(
        "rule_id",
        mode.alias("mode"),
        F.when(mode == "sample", F.array().cast("array<array<string>>")).otherwise(sel.term_phrases("terms")).alias("phrases"),
        sel.bad_terms("terms").alias("bad_terms"),
    )


def _rule_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    # Copies of a record are left in: rule matching is insensitive to them.
    return _positioned_posts(spark, tables_dir).select(*POSITION, "id", "language", "text", "created_at")


def rule_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every (rule, post) pair where a stored rule selects the post."""
    return sel.rule_matches(_rule_posts(spark, tables_dir), track_rules(spark, tables_dir))


def rule_match_counts_per_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Posts each stored rule selects per UTC hour of creation time."""
    matches = sel.rule_matches(_rule_posts(spark, tables_dir), track_rules(spark, tables_dir), key=(*POSITION, "created_at"))
    hourly = matches.where(F.col("created_at").isNotNull()).groupBy("rule_id", F.window("created_at", "1 hour").start.alias("window_start"))
    return hourly.agg(F.count(F.lit(1)).alias("posts"))
