"""From raw documents to packed token sequences.

Each stage takes what the one before it kept. All but the last return the
columns of ``documents``; the last returns the place of each piece of text in a
sequence.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedloom.llm import exact, languages, mixing, near, packing
from feedloom.llm.saved import saved


def identify_language(spark: SparkSession, documents: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents without any text in a language."""
    return languages.keep_identified(documents)


def drop_exact_copies(spark: SparkSession, documents: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one of the documents with the same text."""
    return exact.drop_exact_duplicates(documents)


def drop_near_copies(spark: SparkSession, documents: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one of each group of near copies."""
    return near.drop_near_duplicates(documents)


def mix(spark: SparkSession, documents: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat or thin out the sources to meet their target weights."""
    return mixing.mixed_documents(documents)


def pack(spark: SparkSession, documents: DataFrame, tables_dir: str) -> DataFrame:
    """Pack the tokens of all documents into sequences."""
    return packing.pack(documents)


STAGES = [
    ("language identification", identify_language),
    ("exact duplicates", drop_exact_copies),
    ("near duplicates", drop_near_copies),
    ("source mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents table; each result is written before the next stage reads it."""
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES[:-1]:
        documents = saved(stage(spark, documents, tables_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, documents, tables_dir)
