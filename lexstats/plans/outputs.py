"""Queries that write outputs and return what was written, read back.

Each takes ``(spark, tables_dir)``, writes into a fresh folder under the
session's checkpoint root (the shared folder named by
``spark.checkpoint.dir``), and returns the written data as read back from
storage, so the result shows what a consumer of the output would see.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexstats.operators import moments as M
from lexstats.plans import corpus as corpus_queries
from lexstats.plans import jobs as J
from lexstats.plans.earlier_runs import merged_saved_stats
from lexstats.plans.running_table import CorrectedStatistics, IncrementalStatistics, StatisticsTable, corpus_moments
from lexstats.plans.tables import table, table_path
from lexstats.session import new_work_dir
from lexstats.sources import stats_files as SF

# Number of part files written by sorted_stats_files.
SORTED_FILES = 8


def _typed(stats: DataFrame) -> DataFrame:
    return stats.select(*M.STATISTIC_COLUMNS)


def word_statistics_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main job over the corpus table, output read back as typed statistics."""
    out = new_work_dir(spark, "word-statistics") + "/statistics"
    J.run_word_statistics_job(spark, table_path(tables_dir, "corpus_lines"), out, input_format="parquet")
    return _typed(SF.read_stats_text(spark, out))


def keyed_word_statistics_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keyed job over the raw keyed lines, output read back as typed statistics."""
    out = new_work_dir(spark, "keyed-statistics") + "/statistics"
    J.run_keyed_word_statistics_job(spark, table_path(tables_dir, "keyed_records"), out, input_format="parquet")
    return _typed(SF.read_stats_text(spark, out))


def merge_stat_lines_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Earlier runs' text lines merged into one table (rejects quarantined)."""
    base = new_work_dir(spark, "merge-stat-lines")
    merged = J.run_merge_stat_lines_job(spark, table(spark, tables_dir, "stat_lines"), f"{base}/merged", f"{base}/quarantine")
    return _typed(merged)


def merge_saved_stats_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Saved typed statistics validated, de-duplicated and merged (rejects quarantined)."""
    base = new_work_dir(spark, "merge-saved-stats")
    merged = J.run_merge_saved_stats_job(spark, table(spark, tables_dir, "saved_stats"), f"{base}/merged", f"{base}/quarantine")
    return _typed(merged)


def stat_lines_to_table_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed table converted from earlier runs' text lines (rejects quarantined)."""
    base = new_work_dir(spark, "stat-lines-table")
    return J.run_stat_lines_to_table_job(spark, table(spark, tables_dir, "stat_lines"), f"{base}/table", f"{base}/quarantine")


def chained_statistics_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Corpus statistics written as text, read back and merged with earlier runs' lines."""
    base = new_work_dir(spark, "chained")
    merged = J.run_chained_statistics_job(
        spark, table_path(tables_dir, "corpus_lines"), table(spark, tables_dir, "stat_lines"), base, input_format="parquet"
    )
    return _typed(merged)


def write_stats_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``word, line``: corpus statistics written as text lines, read back."""
    out = new_work_dir(spark, "stats-text") + "/statistics"
    SF.write_stats_text(corpus_queries.word_statistics(spark, tables_dir), out)
    return read_lines(spark, out)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """``word, line`` of a text output folder."""
    lines = spark.read.text(path).select(F.col("value").alias("line"))
    return lines.select(F.substring_index("line", "\t", 1).alias("word"), "line")


def sorted_stats_files(spark: SparkSession, tables_dir: str, files: int = SORTED_FILES) -> DataFrame:
    """``word, line``: statistics written as ``files`` text files, each ordered by word."""
    out = new_work_dir(spark, "sorted-files") + "/statistics"
    SF.write_stats_text(corpus_queries.word_statistics(spark, tables_dir), out, files=files, sort_within=True)
    return read_lines(spark, out)


def stats_text_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Corpus statistics written as text and parsed back (bit-identical doubles)."""
    out = new_work_dir(spark, "text-roundtrip") + "/statistics"
    SF.write_stats_text(corpus_queries.word_statistics(spark, tables_dir), out)
    return _typed(SF.read_stats_text(spark, out))


def stats_parquet_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Saved statistics stored as Parquet and loaded back with the fixed schema."""
    out = new_work_dir(spark, "parquet-roundtrip") + "/saved"
    SF.save_stats(table(spark, tables_dir, "saved_stats").select(*SF.SAVED_STATS_SCHEMA.fieldNames()), out)
    return SF.load_stats(spark, out)


def upsert_running_statistics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merged saved statistics with the corpus's counts folded in by word.

    The corpus batch is applied twice; the second application is recorded
    as already done and changes nothing.
    """
    running = StatisticsTable(spark, new_work_dir(spark, "running") + "/table")
    running.apply(merged_saved_stats(table(spark, tables_dir, "saved_stats")), "saved_stats")
    batch = corpus_moments(table(spark, tables_dir, "corpus_lines"))
    running.apply(batch, "corpus_lines")
    running.apply(batch, "corpus_lines")
    return running.read()


def incremental_word_statistics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word statistics built from the lines quarter by quarter of load time, with a stop after the first."""
    lines = table(spark, tables_dir, "corpus_lines").select("line_id", "loaded_at", "text")
    root = new_work_dir(spark, "incremental") + "/table"
    IncrementalStatistics(spark, root, step=timedelta(days=91)).run(lines, max_batches=1)
    resumed = IncrementalStatistics(spark, root, step=timedelta(days=91))
    resumed.run(lines)
    return resumed.read()


def corrected_word_statistics_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word statistics in which each line of a file counts once, in its latest version, kept current quarter by quarter."""
    corrected = CorrectedStatistics(spark, new_work_dir(spark, "corrected") + "/table", step=timedelta(days=91))
    corrected.run(table(spark, tables_dir, "corpus_lines").select("file_path", "line_no", "line_id", "loaded_at", "text"))
    return corrected.read()
