"""End-to-end jobs: read inputs from paths, write outputs to new folders.

* ``run_word_statistics_job`` — text lines (or a table's text column) to a
  folder of ``word<TAB>five numbers`` lines, plus the run counters.
* ``run_keyed_word_statistics_job`` — the same over ``key<TAB>text`` lines,
  counting the text part only.
* ``run_merge_stat_lines_job`` / ``run_merge_saved_stats_job`` — merge earlier
  runs' results without rereading text, quarantining what does not validate.
* ``run_stat_lines_to_table_job`` — convert text output to a typed table.
* ``run_chained_statistics_job`` — the main job, then its output read back and
  merged with earlier runs' text output.

Output folders must not exist: a job refuses to overwrite one and raises
before reading any input, except the table conversion, whose outputs are
replaceable (see ``sources.committed``) so that a rerun after a stop never
duplicates rows. The counters are
computed from the aggregated data (never from accumulators), returned, and
stored beside the output in ``_counters`` (hidden from readers of the
output). The aggregated result is checkpointed once, because both the output
and the counters are read from it; a lost executor then costs a re-read of the
checkpoint, not of the input.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexstats.operators import counters as C
from lexstats.operators import moments as M
from lexstats.operators import validation as V
from lexstats.operators import words as W
from lexstats.session import path_exists
from lexstats.sources.committed import read_committed, write_committed
from lexstats.sources.stats_files import read_stats_text, write_stats_text
from lexstats.sources.text_files import read_text_lines, split_path_list

COUNTER_NAMES = ["input_documents", "output_words", "input_words"]


@dataclass
class JobResult:
    """Where a job wrote its output, and its run counters."""

    output: str
    counters: dict[str, int]


def _refuse_existing(spark: SparkSession, *paths: str) -> None:
    for p in paths:
        if path_exists(spark, p):
            raise FileExistsError(f"output folder already exists: {p}")


def _read_texts(spark: SparkSession, input_paths: str | Iterable[str], input_format: str, text_column: str) -> DataFrame:
    """Paragraphs of the inputs: lines of text files, or the split text column of a table."""
    if input_format == "text":
        return W.spread_input(read_text_lines(spark, input_paths))
    frames = [spark.read.format(input_format).load(p).select(F.col(text_column).alias("text")) for p in split_path_list(input_paths)]
    rows = frames[0]
    for f in frames[1:]:
        rows = rows.unionByName(f)
    return W.paragraphs(W.spread_input(rows), "text", position=None)


def _finish_statistics_job(spark: SparkSession, paragraphs: DataFrame, output_path: str) -> JobResult:
    marked = C.marked_moments(paragraphs).checkpoint(eager=True)
    write_stats_text(C.statistics_of_marked(marked), output_path)
    counters_df = C.counters_of_marked(marked)
    counters_df.coalesce(1).write.mode("errorifexists").json(f"{output_path.rstrip('/')}/_counters")
    row = counters_df.first()
    return JobResult(output_path, {k: int(row[k]) for k in COUNTER_NAMES})


def run_word_statistics_job(
    spark: SparkSession,
    input_paths: str | Iterable[str],
    output_path: str,
    input_format: str = "text",
    text_column: str = "text",
) -> JobResult:
    """Per-word paragraph statistics of the inputs, written as text lines.

    ``input_paths`` is a comma-separated list of files, folders or globs.
    With ``input_format="text"`` every physical line is a paragraph; with a
    table format (``"parquet"``, ``"orc"``…) the ``text_column`` of each row is
    split into its physical lines.
    """
    _refuse_existing(spark, output_path)
    paragraphs = _read_texts(spark, input_paths, input_format, text_column)
    return _finish_statistics_job(spark, paragraphs, output_path)


def run_keyed_word_statistics_job(
    spark: SparkSession,
    input_paths: str | Iterable[str],
    output_path: str,
    input_format: str = "text",
    line_column: str = "line",
) -> JobResult:
    """Per-word statistics of the text parts of ``key<TAB>text`` lines.

    Each line is one paragraph (repeats included); the key is never counted.
    """
    _refuse_existing(spark, output_path)
    if input_format == "text":
        lines = read_text_lines(spark, input_paths).select(F.col("text").alias("line"))
    else:
        frames = [spark.read.format(input_format).load(p).select(F.col(line_column).alias("line")) for p in split_path_list(input_paths)]
        lines = frames[0]
        for f in frames[1:]:
            lines = lines.unionByName(f)
    texts = W.keyed_lines(W.spread_input(lines), "line").select("text")
    return _finish_statistics_job(spark, texts, output_path)


def run_merge_stat_lines_job(spark: SparkSession, lines: DataFrame, output_path: str, quarantine_path: str) -> DataFrame:
    """Merge earlier runs' text output lines (``run_id, part_file, line``) into one table.

    Lines that do not parse go to ``quarantine_path`` with their reason; the
    merged statistics are written as Parquet to ``output_path`` and returned
    as read back.
    """
    _refuse_existing(spark, output_path, quarantine_path)
    V.stat_line_rejects(lines).write.mode("errorifexists").parquet(quarantine_path)
    merged = M.merge_word_statistics(V.once_per_run(V.valid_stat_lines(lines)))
    merged.write.mode("errorifexists").parquet(output_path)
    return spark.read.parquet(output_path)


def run_merge_saved_stats_job(spark: SparkSession, saved: DataFrame, output_path: str, quarantine_path: str) -> DataFrame:
    """Merge typed statistics of earlier runs after validating and de-duplicating them.

    Invalid rows are written unchanged (plus ``reason``) to ``quarantine_path``.
    """
    _refuse_existing(spark, output_path, quarantine_path)
    V.saved_stats_rejects(saved).write.mode("errorifexists").parquet(quarantine_path)
    merged = M.merge_word_statistics(V.once_per_run(V.valid_saved_stats(saved)))
    merged.write.mode("errorifexists").parquet(output_path)
    return spark.read.parquet(output_path)


def run_stat_lines_to_table_job(spark: SparkSession, lines: DataFrame, table_path: str, quarantine_path: str) -> DataFrame:
    """Typed table of the parseable lines, and a quarantine of the rest with reasons.

    Both outputs are replaceable (``sources.committed``): a rerun, for
    instance after a stop, commits a complete new copy that replaces the
    previous one, so rows are never duplicated and nothing is deleted. Read
    them with ``read_committed``.
    """
    write_committed(V.valid_stat_lines(lines), table_path)
    write_committed(V.stat_line_rejects(lines), quarantine_path)
    return read_committed(spark, table_path)


def run_chained_statistics_job(
    spark: SparkSession,
    corpus_paths: str | Iterable[str],
    earlier_lines: DataFrame,
    work_path: str,
    input_format: str = "text",
    text_column: str = "text",
) -> DataFrame:
    """Main job, then its text output read back and merged with earlier runs' lines.

    Writes ``statistics`` (text), ``quarantine`` (rejected earlier lines) and
    ``merged`` (Parquet) under ``work_path`` and returns the merged table.
    """
    base = work_path.rstrip("/")
    stats_path, quarantine_path, merged_path = f"{base}/statistics", f"{base}/quarantine", f"{base}/merged"
    _refuse_existing(spark, stats_path, quarantine_path, merged_path)
    run_word_statistics_job(spark, corpus_paths, stats_path, input_format, text_column)
    fresh = read_stats_text(spark, stats_path)
    V.stat_line_rejects(earlier_lines).write.mode("errorifexists").parquet(quarantine_path)
    earlier = V.once_per_run(V.valid_stat_lines(earlier_lines))
    merged = M.merge_word_statistics(fresh, earlier)
    merged.write.mode("errorifexists").parquet(merged_path)
    return spark.read.parquet(merged_path)
