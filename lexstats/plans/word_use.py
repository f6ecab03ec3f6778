"""How words are used: how often within a paragraph, and when more than usual."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lexstats.operators import words as W
from lexstats.operators.bursts import word_bursts
from lexstats.plans.corpus import CORPUS, utc_day
from lexstats.plans.tables import text_table
from lexstats.session import new_work_dir

HISTOGRAM = ["word", "tf"]


def count_histograms(texts: DataFrame, text: str = "text") -> DataFrame:
    """``word, tf, paragraphs``: in how many paragraphs each word occurs ``tf`` times.

    This is a complete summary of a word's counts, and a short one: a word seen
    a million times has at most some 1,400 different counts. Summaries of
    separate texts merge by adding ``paragraphs``.
    """
    counted = W.term_frequencies(W.paragraphs(texts.select(text), text, position=None), text)
    return counted.groupBy(*HISTOGRAM).agg(F.count(F.lit(1)).alias("paragraphs"))


def merged_histograms(summaries: DataFrame) -> DataFrame:
    """The summary of all texts whose summaries are given together."""
    return summaries.groupBy(*HISTOGRAM).agg(F.sum("paragraphs").alias("paragraphs"))


def count_quantiles(histograms: DataFrame, **quantiles: int) -> DataFrame:
    """``word, para_count`` and a column for each of ``quantiles``, given in thousandths.

    A quantile ``q`` is the smallest of the word's counts that at least that
    share of its paragraphs do not exceed; it is exact.
    """
    upward = Window.partitionBy("word").orderBy("tf")
    ranked = histograms.withColumn("up_to", F.sum("paragraphs").over(upward)).withColumn("all", F.sum("paragraphs").over(Window.partitionBy("word")))
    reached = lambda q: F.min(F.when(F.col("up_to") * 1000 >= F.col("all") * q, F.col("tf")))
    return ranked.groupBy("word").agg(F.sum("paragraphs").alias("para_count"), *[reached(q).alias(name) for name, q in quantiles.items()])


def word_count_quantiles(spark: SparkSession, tables_dir: str, runs: int = 2) -> DataFrame:
    """``word, para_count, median_count, p99_count``: a word's usual and extreme number of occurrences in a paragraph.

    The corpus is summarised in separate ``runs``, each over its own files; the
    quantiles come from the stored summaries alone.
    """
    lines = text_table(spark, tables_dir, CORPUS, "file_path", "text")
    folder = new_work_dir(spark, "count-histograms")
    for run in range(runs):
        own = lines.where(F.pmod(F.xxhash64("file_path"), F.lit(runs)) == run)
        count_histograms(own).write.parquet(f"{folder}/run-{run}")
    summaries = spark.read.parquet(*[f"{folder}/run-{run}" for run in range(runs)])
    return count_quantiles(merged_histograms(summaries), median_count=500, p99_count=990)


def word_bursts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``word, first_day, last_day, para_count, weight``: when a word was written about unusually often.

    Days are those of ``written_at`` in UTC; lines without it don't count.
    """
    lines = text_table(spark, tables_dir, CORPUS, "written_at", "text").where(F.col("written_at").isNotNull())
    dated = lines.select(utc_day("written_at").alias("day"), "text")
    counted = W.marked_term_frequencies(W.paragraphs(dated, "text", ["day"], position=None), "text", ["day"])
    path = new_work_dir(spark, "daily-words")
    counted.groupBy("day", "word").agg(F.count(F.lit(1)).alias("para_count")).write.parquet(path)
    return word_bursts(spark.read.parquet(path))
