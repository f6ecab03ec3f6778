"""A stored index of where every word stands, and phrase search in it.

The index is a Parquet table with one row per word and paragraph::

    word, <paragraph ids…>, positions ARRAY<INT>

sorted by word, so that equal words compress to almost nothing and a search
opens only the row groups whose range of words holds one of its own.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexstats.functions.text import sorted_run_starts, words
from lexstats.session import new_work_dir

#: Bytes of a row group: what a search reads at least for each word.
ROW_GROUP = 8 * 1024 * 1024


def write_word_index(paragraphs: DataFrame, path: str, ids: Sequence[str], text: str = "text") -> None:
    """Add paragraphs (``ids`` name them) to the index at ``path``, which is made if need be.

    Rows are dealt out by ranges of words; a word found everywhere is spread
    over several ranges by its paragraphs.
    """
    # One projection a step, so that no step is computed again inside the next one's lambdas.
    placed = paragraphs.select(*ids, F.sort_array(F.transform(words(text), lambda w, i: F.struct(w.alias("word"), i.alias("pos")))).alias("placed"))
    placed = placed.select(*ids, "placed", sorted_run_starts("placed", lambda e: e["word"]).alias("starts"))
    entry = lambda start, i: F.struct(
        F.get("placed", start)["word"].alias("word"),
        F.slice("placed", start + 1, F.coalesce(F.get("starts", i + 1), F.size("placed")) - start)["pos"].alias("positions"),
    )
    entries = placed.select(*ids, F.inline_outer(F.transform("starts", entry))).where(F.col("word").isNotNull()).select("word", *ids, "positions")
    # Stored first, since finding the ranges reads all rows once more, which would split every text again.
    found = new_work_dir(paragraphs.sparkSession, "word-entries")
    entries.write.parquet(found)
    stored = paragraphs.sparkSession.read.schema(entries.schema).parquet(found)
    ordered = stored.repartitionByRange("word", *ids).sortWithinPartitions("word", *ids)
    ordered.write.mode("append").option("parquet.block.size", ROW_GROUP).parquet(path)


def search_phrases(spark: SparkSession, path: str, phrases: Sequence[str], ids: Sequence[str]) -> DataFrame:
    """``phrase, <ids…>, pos``: every place where a phrase's words stand one after another.

    Phrases become words by the text rules, so case and removed punctuation
    don't matter. ``pos`` is the place of the first word. Overlapping places
    all count; a phrase without words is found nowhere.
    """
    asked = spark.createDataFrame([(p,) for p in dict.fromkeys(phrases)], "phrase string")
    asked = asked.select("phrase", words("phrase").alias("parts"))
    asked = asked.select("phrase", F.size("parts").alias("length"), F.posexplode("parts").alias("offset", "word"))
    # As long as the caller's own list of phrases; its words reach the scan as a filter.
    wanted = sorted({r["word"] for r in asked.select("word").collect()})
    entries = spark.read.parquet(path).where(F.col("word").isin(wanted))
    starts = F.transform("positions", lambda p: p - F.col("offset"))
    parts = entries.join(F.broadcast(asked), "word").select("phrase", "length", *ids, starts.alias("starts"))
    # One row for each word of the phrase at most; all of them must agree on the start.
    met = parts.groupBy("phrase", "length", *ids).agg(F.collect_list("starts").alias("starts")).where(F.size("starts") == F.col("length"))
    agreed = F.reduce("starts", F.get("starts", F.lit(0)), F.array_intersect)
    return met.select("phrase", *ids, F.explode(agreed).alias("pos")).withColumn("pos", F.col("pos").cast("bigint"))
