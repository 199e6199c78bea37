"""Exact duplicates by progressive refinement, with DataFrame functions only."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedloom.llm.slots import slot_map, with_flag

#: Characters of a text that the second refinement hashes.
PREFIX_CHARS = 256


def _with_content(rows: DataFrame, text: str) -> DataFrame:
    """Add ``full_sha256``, null where an earlier refinement settles a text, and ``content``: equal for equal texts only."""
    text = F.coalesce(F.col(text), F.lit(""))
    length = F.octet_length(text)
    start = F.xxhash64(F.substring(text, 1, PREFIX_CHARS))
    marked = with_flag(rows, length, slot_map(rows, length, at_least=2), "_same_length")
    prefix = F.struct(length, start)
    marked = with_flag(marked, prefix, slot_map(marked.filter("_same_length"), prefix, at_least=2), "_same_prefix")
    marked = marked.withColumn("full_sha256", F.when(F.col("_same_length") & F.col("_same_prefix"), F.sha2(text, 256)))
    return marked.withColumn("content", F.coalesce("full_sha256", F.concat_ws(" ", length, start))).drop("_same_length", "_same_prefix")


def exact_duplicates(documents: DataFrame, *, id_column: str = "doc_id", text_column: str = "text", every_digest: bool = False) -> DataFrame:
    """Group documents whose texts are identical; of each group one row with the largest id stays.

    Three refinements, each over what the one before left: length in bytes,
    hash of the first ``PREFIX_CHARS`` characters, SHA-256 of the whole text.
    A text whose length or prefix no other text shares is settled without
    hashing it in full. Only ids and hashes are shuffled, never texts.

    Returns one row per input row: the id, ``keep_id``, ``group_size`` (long),
    ``kept`` and ``full_sha256`` (null where an earlier refinement settled it,
    unless ``every_digest`` asks for all). A null text counts as empty, so null
    and empty texts form one group. Of rows that repeat both id and text, one at
    most is ``kept``. Null ids never stay beside other ids. Other columns are
    ignored.
    """
    rows = _with_content(documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")), "text")
    digest = F.sha2(F.coalesce("text", F.lit("")), 256) if every_digest else F.col("full_sha256")
    rows = rows.select("id", "content", digest.alias("full_sha256")).groupBy("content", "id", "full_sha256").agg(F.count("*").alias("n"))
    groups = rows.groupBy("content").agg(F.max("id").alias("keep_id"), F.sum("n").alias("group_size"))
    rows = rows.join(groups, "content").withColumn("copy", F.explode(F.sequence(F.lit(1).cast("long"), "n")))
    kept = F.col("id").eqNullSafe(F.col("keep_id")) & (F.col("copy") == 1)
    return rows.select(F.col("id").alias(id_column), "keep_id", "group_size", kept.alias("kept"), "full_sha256")


def exact_duplicate_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which of the documents repeat another one's text, and the digest of every text."""
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return exact_duplicates(documents, every_digest=True).withColumnRenamed("full_sha256", "text_sha256")


def drop_exact_duplicates(documents: DataFrame) -> DataFrame:
    """One document of each text, all columns kept; the copy with the largest doc_id stays."""
    whole = F.struct(*documents.columns).alias("document")
    rows = _with_content(documents.select(whole), "document.text")
    # One key of text and id, so that the join and the choice of one row share a shuffle.
    key = lambda doc_id: F.concat_ws(" ", "content", F.col(doc_id).cast("string")).alias("key")
    keepers = rows.groupBy("content").agg(F.max("document.doc_id").alias("keep_id")).select(key("keep_id"))
    kept = rows.select("document", key("document.doc_id")).join(keepers, "key", "left_semi")
    return kept.dropDuplicates(["key"]).select("document.*")
