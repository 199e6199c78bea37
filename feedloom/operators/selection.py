"""Feed selection: track terms, repeatable sampling and stored rules.

A track term is split at commas into phrases; a phrase is a set of words,
each optionally signed with '#' or '@'. A post matches a phrase when all its
words are among the post's words (``functions.text.text_words``), in any
order. A term list with no usable term selects by sample instead.

Matching posts against a table of rules is an inverted-index equi-join:
posts' distinct words join the rules' phrase words, and a phrase matches when
all its words were hit. Sampling rules join on the post's sample bucket. No
post is paired with every rule.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedloom.functions.records import SAMPLE_BUCKETS, sample_bucket, sample_threshold, threshold_column
from feedloom.functions.text import WORD_CLASS, is_blank, phrase_words, text_words

#: Sampling fraction when none is given.
DEFAULT_FRACTION = 0.01
#: Largest rule table (in phrase-word rows) that is broadcast to the posts.
MAX_BROADCAST_RULE_ROWS = 1_000_000


def usable_terms(terms: Column | str) -> Column:
    """The terms that are not NULL, empty or all white space, in order."""
    t = F.col(terms) if isinstance(terms, str) else terms
    return F.filter(F.coalesce(t, F.array().cast("array<string>")), lambda x: ~is_blank(x))


def _pieces(term: Column) -> Column:
    return F.filter(F.split(term, ","), lambda p: ~is_blank(p))


def term_phrases(terms: Column | str) -> Column:
    """Phrases of a term list: word lists of its non-blank comma pieces.

    In term then comma order; each phrase's repeated words and then repeated
    phrases are kept once, at first occurrence. Pieces without words give no
    phrase (see ``bad_terms``).
    """
    pieces = F.flatten(F.transform(usable_terms(terms), _pieces))
    phrases = F.transform(pieces, phrase_words)
    return F.array_distinct(F.filter(phrases, lambda p: F.size(p) > 0))


def bad_terms(terms: Column | str) -> Column:
    """Terms, as given, holding a non-blank piece without words (like '!!!')."""
    return F.filter(usable_terms(terms), lambda t: F.exists(_pieces(t), lambda p: ~p.rlike(WORD_CLASS)))


def rule_mode(terms: Column | str) -> Column:
    """'invalid' (a piece without words), 'sample' (no usable term) or 'terms'."""
    return (
        F.when(F.size(bad_terms(terms)) > 0, F.lit("invalid"))
        .when(F.size(usable_terms(terms)) == 0, F.lit("sample"))
        .otherwise(F.lit("terms"))
    )


def normalise_terms(spark: SparkSession, terms: Sequence[str] | None) -> list[list[str]]:
    """Phrases of a term list given by the caller, as Python lists.

    Uses the same Spark expressions as the rule table, so a literal list and a
    stored rule normalise identically. Raises ValueError for a term holding a
    piece without words, since such a phrase would match every post.
    """
    literal = F.array(*[F.lit(t).cast("string") for t in (terms or [])]).cast("array<string>")
    rows = spark.range(1).select(literal.alias("terms"))
    row = rows.select(term_phrases("terms").alias("phrases"), bad_terms("terms").alias("bad")).first()
    if row.bad:
        raise ValueError(f"track terms without words: {list(row.bad)}")
    return [list(p) for p in row.phrases]


def matches_phrases(words: Column, phrases: list[list[str]]) -> Column:
    """True when ``words`` holds every word of at least one phrase.

    The words are bound once through a one-element array: Spark does not
    share subexpressions inside lambdas, so using ``words`` directly would
    extract them again for every phrase word.
    """
    lit_phrases = F.array(*[F.array(*[F.lit(w) for w in p]) for p in phrases]) if phrases else F.array().cast("array<array<string>>")
    return F.exists(F.array(words), lambda ws: F.exists(lit_phrases, lambda p: F.forall(p, lambda w: F.array_contains(ws, w))))


def filter_track_terms(df: DataFrame, spark: SparkSession, terms: Sequence[str], text: str = "text") -> DataFrame:
    """Keep rows whose (already unescaped) text matches any of the terms.

    A pure filter: the few phrases travel with the plan as literals. Terms
    that hold no phrase, such as a lone comma, match nothing.
    """
    return df.where(matches_phrases(text_words(text), normalise_terms(spark, terms)))


def sample_feed(df: DataFrame, fraction: float = DEFAULT_FRACTION, status_id: str = "id") -> DataFrame:
    """Keep rows whose status id falls in the first ``fraction`` of buckets.

    Repeatable: the same id is always kept or always dropped, whatever the
    partitioning or the replay; a larger fraction keeps a superset. Rows
    without an id are dropped.
    """
    threshold = sample_threshold(fraction)
    return df.where(F.col(status_id).isNotNull() & (sample_bucket(status_id) < F.lit(threshold)))


def select_feed(
    df: DataFrame, spark: SparkSession, terms: Sequence[str] | None = None, fraction: float = DEFAULT_FRACTION, text: str = "text"
) -> DataFrame:
    """Track terms when any is given (not NULL or blank), else the repeatable sample."""
    if any(term and not term.isspace() for term in terms or []):
        return filter_track_terms(df, spark, terms, text=text)
    return sample_feed(df, fraction)


def _broadcast_if_small(df: DataFrame, max_rows: int) -> DataFrame:
    """Broadcast ``df`` only when its row count is proven small."""
    return F.broadcast(df) if df.count() <= max_rows else df


def _bucket_key(bucket: Column) -> Column:
    # Holds spaces, so it never equals a word.
    return F.concat(F.lit(" bucket "), bucket.cast("string"))


def rule_matches(posts: DataFrame, rules: DataFrame, key: Sequence[str] = ("partition", "offset")) -> DataFrame:
    """Pairs (rule_id, *key) of every stored rule each post satisfies.

    ``posts`` holds ``key`` columns, ``id``, ``language`` and unescaped
    ``text``; identical copies of a key may repeat. ``rules`` holds ``rule_id``, ``terms``,
    ``language`` and ``sample_fraction``. Invalid rules match nothing; a
    rule's language, when set, must equal the post's exactly.

    One broadcast equi-join serves both kinds of rule. A term rule gives one
    row per (phrase, word); a sampling rule gives one single-word "phrase" per
    sample bucket it keeps (at most 10,000). Each post contributes its distinct
    words plus its bucket, and a phrase matches when all its distinct words
    were hit. Only the matched words of each post are shuffled, once, by rule
    and post; repeats, from copies of a record too, are removed after it.
    """
    key = list(key)
    r = rules.select(
        "rule_id",
        F.col("language").alias("rule_language"),
        rule_mode("terms").alias("mode"),
        term_phrases("terms").alias("phrases"),
        threshold_column(F.coalesce(F.col("sample_fraction"), F.lit(DEFAULT_FRACTION))).alias("threshold"),
    )
    term_words = (
        r.where(F.col("mode") == "terms")
        .select("rule_id", "rule_language", F.posexplode("phrases").alias("phrase_no", "words"))
        .select("rule_id", "rule_language", "phrase_no", F.size("words").alias("n_words"), F.explode("words").alias("word"))
    )
    bucket = F.explode(F.sequence(F.lit(0), F.lit(SAMPLE_BUCKETS - 1))).alias("bucket")
    sample_words = (
        r.where(F.col("mode") == "sample")
        .select("rule_id", "rule_language", "threshold", bucket)
        .where(F.col("bucket") < F.col("threshold"))
        .select("rule_id", "rule_language", (-1 - F.col("bucket")).alias("phrase_no"), F.lit(1).alias("n_words"), _bucket_key(F.col("bucket")).alias("word"))
    )
    rule_words = _broadcast_if_small(term_words.unionByName(sample_words), MAX_BROADCAST_RULE_ROWS)

    bucket_word = F.when(F.col("id").isNotNull(), F.array(_bucket_key(sample_bucket("id")))).otherwise(F.array().cast("array<string>"))
    post_words = posts.select(*key, "language", F.explode(F.concat(F.coalesce(text_words("text"), F.array().cast("array<string>")), bucket_word)).alias("word"))
    lang_ok = F.col("rule_language").isNull() | (F.col("rule_language") == F.col("language"))
    hits = post_words.join(rule_words, "word").where(lang_ok)
    phrase = ["rule_id", "phrase_no", "n_words", *key]
    hits = hits.select(*phrase, "word").repartition("rule_id", *key).distinct()
    matched = hits.groupBy(*phrase).agg(F.count(F.lit(1)).alias("hit")).where(F.col("hit") == F.col("n_words"))
    return matched.select("rule_id", *key).distinct()
