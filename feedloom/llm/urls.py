"""URL filters: written rules first, then trust and distrust spread over links between hosts."""

from __future__ import annotations

import string
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedloom.llm.saved import saved

#: Share of a host's score that it passes on, and how often scores are passed on between two looks at them.
DAMPING, ROUNDS = 0.85, 8
#: Growth of all scores, as a share of them, at which they count as settled.
TOLERANCE = 1e-5
LINKED_HOST = r"""(?i)(?:href|src)\s*=\s*["']?(?:[a-z][a-z0-9+.-]*:)?//([^/?#"'\s>]+)"""


@dataclass(frozen=True)
class Rule:
    """A verdict (``allow`` or ``block``) for a host with all its subdomains, under a path: ``Rule("net", "/es/", "block")``."""

    host: str
    path: str
    verdict: str

    def fits(self) -> Column:
        host = F.col("host")
        return ((host == self.host) | host.endswith("." + self.host)) & F.col("path").startswith(self.path)


SITE_RULES = (
    Rule("com", "/", "allow"),
    Rule("example.com", "/en/", "block"),
    Rule("www.example.com", "/en/", "allow"),
    Rule("net", "/es/", "block"),
    Rule("net", "/fr/", "block"),
)


def _lower(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def with_host_and_path(pages: DataFrame, url: str = "url") -> DataFrame:
    """Add ``host`` (A to Z lower-cased) and ``path`` of a URL; both empty for null and where ``://`` is missing."""
    part = lambda k: F.coalesce(F.regexp_extract(url, "://([^/?#]*)([^?#]*)", k), F.lit(""))
    return pages.withColumn("host", _lower(part(1))).withColumn("path", part(2))


def spread(edges: DataFrame, seeds: DataFrame) -> DataFrame:
    """Personalised PageRank of each (kind, host) from weighted ``seeds``, over ``edges`` (kind, source, target, share).

    Scores start from the seeds' own part and only grow, until growth falls below ``TOLERANCE`` of the total.
    """
    start = seeds.withColumn("score", F.col("score") * (1 - DAMPING))
    scores, total = start, 0.0
    while True:
        for _ in range(ROUNDS):
            passed = scores.join(edges, (scores["kind"] == edges["kind"]) & (scores["host"] == edges["source"]))
            passed = passed.select(scores["kind"], F.col("target").alias("host"), (F.col("score") * F.col("share") * DAMPING).alias("score"))
            scores = passed.union(start).groupBy("kind", "host").agg(F.sum("score").alias("score"))
        scores = saved(scores, "host-scores")
        before, total = total, scores.agg(F.sum("score")).first()[0] or 0.0
        if total - before <= TOLERANCE * total:
            return scores


def judge_pages(pages: DataFrame, rules: tuple[Rule, ...] = SITE_RULES, *, id_column: str = "page_id") -> DataFrame:
    """Allow or block every page of ``pages`` (an id, ``url`` and ``html``).

    The longest rule that fits decides. Pages that no rule fits get the verdict
    of their host. Hosts with pages that rules allow are trusted seeds, hosts
    with blocked pages distrusted ones, by their number of such pages. Trust
    follows links from host to host; distrust goes against them, to those who
    link to distrusted hosts. A subdomain and the domain above it count as
    linked both ways. A host is blocked if its distrust exceeds its trust.

    Returns the id, ``host``, ``path``, ``rule`` (such as ``net/es/``, or null)
    and ``verdict``, one row per input row. A null URL or HTML counts as empty.
    """
    urls = with_host_and_path(pages.select(F.col(id_column).alias("id"), "url", "html"))
    ranked = sorted(rules, key=lambda r: -len(r.host + r.path))
    decided = F.coalesce(*(F.when(r.fits(), F.struct(F.lit(r.host + r.path).alias("rule"), F.lit(r.verdict).alias("verdict"))) for r in ranked))
    urls = urls.withColumn("decided", decided)
    linked = F.array_distinct(F.coalesce(F.regexp_extract_all("html", F.lit(LINKED_HOST), 1), F.array().cast("array<string>")))
    links = urls.select("host", F.explode_outer(linked).alias("linked")).withColumn("linked", _lower(F.col("linked")))
    hosts = saved(links.groupBy("host", "linked").count(), "host-links")
    above = F.regexp_extract("host", r"^[^.]+\.([^.]+\..+)$", 1)
    family = hosts.select("host", above.alias("linked")).distinct().withColumn("count", F.lit(1))
    links = hosts.union(family).union(family.select("linked", "host", "count")).filter("host != '' AND linked != '' AND host != linked")
    edges = links.select(F.lit("allow").alias("kind"), F.col("host").alias("source"), F.col("linked").alias("target"), "count")
    edges = edges.union(links.select(F.lit("block"), "linked", "host", "count")).groupBy("kind", "source", "target").agg(F.sum("count").alias("n"))
    totals = edges.groupBy("kind", "source").agg(F.sum("n").alias("total"))
    edges = saved(edges.join(totals, ["kind", "source"]).select("kind", "source", "target", (F.col("n") / F.col("total")).alias("share")), "host-edges")

    judged = urls.filter("decided IS NOT NULL").groupBy(F.col("decided.verdict").alias("kind"), "host").agg(F.count("*").cast("double").alias("score"))
    scores = spread(edges, saved(judged, "host-seeds"))
    blocked = scores.groupBy("host").agg(F.sum(F.when(F.col("kind") == "block", F.col("score")).otherwise(-F.col("score"))).alias("distrust"))
    verdicts = urls.select("id", "host", "path", "decided").join(blocked, "host", "left")
    own = F.when(F.col("distrust") > 0, "block").otherwise("allow")
    return verdicts.select(F.col("id").alias(id_column), "host", "path", "decided.rule", F.coalesce("decided.verdict", own).alias("verdict"))


def url_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The verdict on every crawled page under the site rules."""
    return judge_pages(spark.read.parquet(f"{tables_dir}/pages.parquet"))
