"""Cleaning a document table for training, stage by stage.

``STAGES`` lists the stages in order; each takes ``(spark, docs, tables_dir)``
and returns the documents it keeps with all their columns (the last one, the
places of their tokens in training sequences). ``run`` writes each stage's
result as Parquet in the shared folder and starts the next from there, so a
lost executor costs no finished stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexstats.llm import exact_dedup, language_id, near_dedup, packing, privacy
from lexstats.llm.scratch import stored


def identify_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Learn the languages from the labels; documents without any language (no letters, no text) go."""
    found = language_id.identify(docs, language_id.fit(docs), [F.struct("*").alias("document")])
    return found.where(F.col("lang_pred") != language_id.UNKNOWN).select("document.*")


def drop_exact_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Of documents with identical texts, the one with the largest id stays."""
    return exact_dedup.drop_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Of documents connected by a shingle similarity of 0.8 or more, one stays."""
    return near_dedup.drop_near_duplicates(docs)


def remove_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Identifiers and the terms that disclose them are taken out of the texts; every document stays."""
    clean = privacy.sanitise(docs)
    return clean.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else clean


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Tokenise the documents and pack them into sequences of 1,024 tokens."""
    return packing.pack_documents(docs)


STAGES = [
    ("language", identify_language),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("personal data", remove_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = spark.read.parquet(f"{tables_dir.rstrip('/')}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
