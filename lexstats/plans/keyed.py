"""Queries over the ``keyed_records`` table of raw ``key<TAB>text`` lines.

Each row is one paragraph whose text is everything after the first tab (empty
when the line has no tab). The key is carried for reference and never counted
as words; exact repeat rows stay separate paragraphs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lexstats.operators import counters as C
from lexstats.operators import moments as M
from lexstats.operators import words as W
from lexstats.plans.tables import text_table

KEYED = "keyed_records"


def _keyed(spark: SparkSession, tables_dir: str, *keep: str) -> DataFrame:
    return W.keyed_lines(text_table(spark, tables_dir, KEYED, *keep, "line"), "line", list(keep))


def read_keyed_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``file_path, line_no, key, text``: each line split at its first tab."""
    return _keyed(spark, tables_dir, "file_path", "line_no")


def keyed_word_statistics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word statistics over the text parts of the keyed lines."""
    return M.word_statistics(_keyed(spark, tables_dir).select("text"))


def keyed_moments_by_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``key, word, moments``: word moments kept apart per (byte-exact) key."""
    return M.word_moments(_keyed(spark, tables_dir), by=["key"])


def keyed_term_frequencies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``file_path, line_no, key, word, tf`` per line copy and distinct word."""
    return W.term_frequencies(_keyed(spark, tables_dir, "file_path", "line_no"), "text", ["file_path", "line_no", "key"])


def keyed_job_counters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``input_documents, output_words, input_words`` of the keyed job, as one row."""
    return C.job_counters(_keyed(spark, tables_dir).select("text"))
