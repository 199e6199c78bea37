"""Detect the language of short texts from the runs of letters they hold.

A naive Bayes model: how often each letter and each run of three characters
stands in texts of a language. Runs are hashed into a fixed number of buckets,
so the model keeps its size however many texts it learns from. Weights are whole
numbers: sums don't depend on the order of rows, and equal texts get equal results.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedloom.session import checkpointed

#: Buckets that runs of characters are hashed into.
BUCKETS = 1 << 15
#: A model of up to this many rows (about 100 MB) is sent to every task; a larger one, from hundreds of codes, is joined by shuffling.
BROADCAST_ROWS = 2_000_000
#: Added to every count, so that an unseen run does not rule a language out.
SMOOTHING = 0.5

_SCALE = 1 << 20
#: Entries that every text has: one for how common a language is, one taken once for each run of the text.
_PRIOR, _EACH = -1, -2


def character_runs(text: Column | str) -> Column:
    """Buckets of a text's letters and runs of three characters, repeats kept.

    Links and mentioned names are left out, case is ignored, and whatever is not
    a letter separates words. NULL text has no runs.
    """
    c = F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit(""))
    words = F.regexp_replace(F.lower(c), r"https?://\S+|@\w+|[^\p{L}\p{M}]+", " ")
    spaced = F.concat(F.lit(" "), F.regexp_replace(words, " +", " "), F.lit(" "))
    runs = F.concat(F.regexp_extract_all(spaced, F.lit(r"\p{L}"), 0), F.regexp_extract_all(spaced, F.lit("(?=(...))"), 1))
    return F.transform(runs, lambda r: F.pmod(F.xxhash64(r), F.lit(BUCKETS)).cast("int"))


def _whole(weight: Column) -> Column:
    return F.round(weight * _SCALE).cast("long")


def learn_languages(texts: DataFrame, text: str = "text", code: str = "language") -> DataFrame:
    """The model of ``texts`` by their codes: ``bucket``, ``code`` and ``weight``. Without texts it has no rows."""
    runs = texts.select(F.col(code).alias("code"), F.explode(F.concat(F.array(F.lit(_PRIOR)), character_runs(text))).alias("bucket"))
    counts = checkpointed(runs.groupBy("code", "bucket").agg(F.count("*").alias("n")))
    seen = counts.where(F.col("bucket") >= 0).select("bucket", "code", _whole(F.log1p(F.col("n") / SMOOTHING)).alias("weight"))
    prior = counts.where(F.col("bucket") == _PRIOR).select("bucket", "code", _whole(F.log(F.col("n"))).alias("weight"))
    total = F.sum(F.when(F.col("bucket") >= 0, F.col("n")).otherwise(0))
    each = counts.groupBy("code").agg(_whole(F.log(SMOOTHING / (total + SMOOTHING * BUCKETS))).alias("weight"))
    return checkpointed(seen.unionByName(prior).unionByName(each.withColumn("bucket", F.lit(_EACH))))


def detect_language(texts: DataFrame, model: DataFrame, key: list[str], text: str = "text") -> DataFrame:
    """``key`` and ``detected_language`` for each of ``texts``, which hold ``key`` once.

    A text without letters gets the most common language, and every text NULL
    if the model is empty. Of languages that fit equally well, the first by name
    is taken. What is shuffled is one sum for each text and language.
    """
    runs = character_runs(text)
    always = F.array(F.struct(F.lit(_PRIOR).alias("bucket"), F.lit(1).alias("times")), F.struct(F.lit(_EACH).alias("bucket"), F.size(runs).alias("times")))
    entries = F.concat(always, F.transform(runs, lambda b: F.struct(b.alias("bucket"), F.lit(1).alias("times"))))
    model = F.broadcast(model) if model.count() <= BROADCAST_ROWS else model
    fits = texts.select(*key, F.inline(entries)).join(model, "bucket", "left").groupBy(*key, "code").agg(F.sum(F.col("weight") * F.col("times")).alias("fit"))
    best = F.min(F.when(F.col("code").isNotNull(), F.struct((-F.col("fit")).alias("misfit"), "code")))
    return fits.groupBy(*key).agg(best.code.alias("detected_language"))
