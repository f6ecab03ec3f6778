"""Queries over the ``corpus_lines`` table: paragraphs, words and their statistics.

Every query takes ``(spark, tables_dir)`` and returns a DataFrame. A stored
row's text holds one or more physical lines (paragraphs); see
``functions.text`` for the paragraph and word rules.
"""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lexstats.functions.stats import stats_record as stats_record_col
from lexstats.operators import counters as C
from lexstats.operators import moments as M
from lexstats.operators import sketches as S
from lexstats.operators import words as W
from lexstats.plans.tables import table, text_table
from lexstats.sources.text_files import rows_of_listed_paths

CORPUS = "corpus_lines"
# The file holding lines merged from all sources, listed twice by read_multi_path.
MERGED_INBOX_FILE = "inbox/merged/all-sources.txt"
MICROS_PER_DAY = 86_400_000_000


def _paragraphs(spark: SparkSession, tables_dir: str, *keep: str, position: str | None = "para_no") -> DataFrame:
    texts = text_table(spark, tables_dir, CORPUS, *keep, "text")
    return W.paragraphs(texts, "text", list(keep), position=position)


def read_paragraphs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``line_id, para_no, text``: one row per physical line of every stored text."""
    return _paragraphs(spark, tables_dir, "line_id")


def standardize_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``line_id, para_no, clean``: each paragraph cleaned for counting."""
    return W.standardized(read_paragraphs(spark, tables_dir), "text", ["line_id", "para_no"])


def tokenize(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``line_id, para_no, pos, word``: one row per word occurrence."""
    return W.tokenize(read_paragraphs(spark, tables_dir), "text", ["line_id", "para_no"])


def term_frequencies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``line_id, para_no, word, tf``: occurrences of each word in each paragraph."""
    return W.term_frequencies(read_paragraphs(spark, tables_dir), "text", ["line_id", "para_no"])


def paragraph_moments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``line_id, para_no, word, one, tf, tf_squared``: the mergeable triple per pair."""
    return W.paragraph_moments(read_paragraphs(spark, tables_dir), "text", ["line_id", "para_no"])


def paragraph_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``line_id, para_no, file_path, tokens, distinct_words`` for every paragraph."""
    p = _paragraphs(spark, tables_dir, "line_id", "file_path")
    return W.paragraph_token_counts(p, "text", ["line_id", "para_no", "file_path"])


def word_moments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``word, para_count, total_count, sum_squares`` over all paragraphs."""
    return M.word_moments(_paragraphs(spark, tables_dir, position=None))


def word_statistics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-word paragraph count, total count, sum of squares, mean and variance."""
    return M.word_statistics(_paragraphs(spark, tables_dir, position=None))


def sorted_word_statistics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``word_statistics`` in ascending order of the word's UTF-8 bytes."""
    return word_statistics(spark, tables_dir).orderBy("word")


def stats_record(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``word, record`` with record = STRUCT<counts ARRAY<BIGINT>, stats ARRAY<DOUBLE>>."""
    return word_statistics(spark, tables_dir).select("word", stats_record_col().alias("record"))


def partial_moments_by_corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``corpus, word, moments``: per-slice sums that merge into ``word_moments``."""
    return M.word_moments(_paragraphs(spark, tables_dir, "corpus", position=None), by=["corpus"])


def corpus_word_statistics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Full word statistics of each corpus slice (NULL corpus is its own slice)."""
    return M.word_statistics(_paragraphs(spark, tables_dir, "corpus", position=None), by=["corpus"])


def file_word_statistics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word statistics of each input file's paragraphs."""
    return M.word_statistics(_paragraphs(spark, tables_dir, "file_path", position=None), by=["file_path"])


def utc_day(ts: str) -> F.Column:
    """UTC calendar date of a timestamp, independent of the session time zone."""
    micros = F.unix_micros(F.col(ts))
    days = (micros - F.pmod(micros, F.lit(MICROS_PER_DAY))) / F.lit(MICROS_PER_DAY)
    return F.date_from_unix_date(days.cast("int"))


def daily_word_moments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``day, word, moments`` by the UTC day lines were written (NULL day for unknown)."""
    texts = text_table(spark, tables_dir, CORPUS, "written_at", "text").select(utc_day("written_at").alias("day"), "text")
    return M.word_moments(W.paragraphs(texts, "text", ["day"], position=None), by=["day"])


def statistics_over_days(daily: DataFrame, start: str | date, end: str | date) -> DataFrame:
    """Word statistics of ``[start, end)`` merged from stored ``daily_word_moments`` rows.

    Gives the same rows as ``range_word_statistics`` for that range without
    rereading any text.
    """
    s = date.fromisoformat(start) if isinstance(start, str) else start
    e = date.fromisoformat(end) if isinstance(end, str) else end
    in_range = daily.where((F.col("day") >= F.lit(s)) & (F.col("day") < F.lit(e)))
    return M.with_mean_variance(M.sum_moments(in_range))


def _utc_midnight(d: str | date) -> datetime:
    d = date.fromisoformat(d) if isinstance(d, str) else d
    return datetime(d.year, d.month, d.day, tzinfo=timezone.utc)


def range_word_statistics(
    spark: SparkSession, tables_dir: str, start: str | date = "2026-03-01", end: str | date = "2026-04-01"
) -> DataFrame:
    """Word statistics of the lines written in ``[start, end)`` (UTC days).

    The range is a filter on ``written_at`` that reaches the Parquet scan.
    """
    ts = F.col("written_at")
    rows = table(spark, tables_dir, CORPUS).where((ts >= F.lit(_utc_midnight(start))) & (ts < F.lit(_utc_midnight(end))))
    texts = W.spread_input(rows.select("text"))
    return M.word_statistics(W.paragraphs(texts, "text", position=None))


def job_counters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``input_documents, output_words, input_words`` of the main job, as one row."""
    return C.job_counters(_paragraphs(spark, tables_dir, position=None))


def corpus_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``rows, null_texts, paragraphs, empty_paragraphs, tokens, pairs, vocabulary``."""
    return C.corpus_totals(text_table(spark, tables_dir, CORPUS, "text"))


def merge_consistency_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words where merged per-corpus moments differ from whole-corpus moments.

    A correct system returns no rows.
    """
    merged = M.sum_moments(partial_moments_by_corpus(spark, tables_dir))
    whole = word_moments(spark, tables_dir)
    m = merged.select("word", *[F.col(c).alias(f"merged_{c}") for c in M.MOMENT_COLUMNS])
    w = whole.select("word", *[F.col(c).alias(f"whole_{c}") for c in M.MOMENT_COLUMNS])
    joined = m.join(w, on="word", how="full_outer")
    differs = F.lit(False)
    for c in M.MOMENT_COLUMNS:
        differs = differs | ~F.col(f"merged_{c}").eqNullSafe(F.col(f"whole_{c}"))
    return joined.where(differs)


def read_multi_path(spark: SparkSession, tables_dir: str, paths: Iterable[str] | None = None) -> DataFrame:
    """``file_path, line_no, text`` of every row of the listed files, once for each listing.

    ``paths`` is a list of file paths of the corpus; one listed twice gives its
    rows twice. Without it, every file is listed once and the merged inbox file
    once more; those copies are made where the rows lie, without a join or
    shuffle, however many rows one file holds.
    """
    rows = table(spark, tables_dir, CORPUS).select("file_path", "line_no", "text")
    if paths is not None:
        listed = spark.createDataFrame([(p,) for p in paths], "file_path string")
        return rows_of_listed_paths(rows, listed).select("file_path", "line_no", "text")
    listings = F.when(F.col("file_path") == F.lit(MERGED_INBOX_FILE), 2).otherwise(1)
    copies = rows.select("file_path", "line_no", "text", F.explode(F.sequence(F.lit(1), listings)).alias("copy"))
    return copies.select("file_path", "line_no", "text")


def _distinct_words_per_paragraph(spark: SparkSession, tables_dir: str, *keep: str) -> DataFrame:
    texts = text_table(spark, tables_dir, CORPUS, *keep, "text")
    p = W.paragraphs(texts, "text", list(keep), position=None)
    return p.select(*keep, F.explode(F.array_distinct(W.words("text"))).alias("word"))


def approx_vocabulary_size(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``vocabulary_estimate``: HyperLogLog estimate of the number of distinct words."""
    return S.distinct_estimate(_distinct_words_per_paragraph(spark, tables_dir))


def approx_vocabulary_by_corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``corpus, vocabulary_estimate`` per corpus slice."""
    return S.distinct_estimate(_distinct_words_per_paragraph(spark, tables_dir, "corpus"), by=["corpus"])


def frequent_words_approx(spark: SparkSession, tables_dir: str, share: float = 0.001) -> DataFrame:
    """``word, est_para_count`` for the words found in at least ``share`` of all paragraphs.

    The counts come from summaries of fixed size, so the vocabulary is never
    grouped as a whole. Every such word is reported; words in at least three
    quarters of ``share`` may be. Estimates are never too low.
    """
    tf = W.marked_term_frequencies(_paragraphs(spark, tables_dir, position=None))
    # The row without a word, one for each paragraph, counts as the empty word.
    items = S.frequent_items(S.frequent_sketches(tf.select(F.coalesce("word", F.lit("")).alias("word"))))
    total = F.max(F.when(F.col("word") == "", F.col("estimate"))).over(Window.partitionBy())
    reported = items.withColumn("total", total).where((F.col("word") != "") & (F.col("estimate") >= F.lit(0.75 * share) * F.col("total")))
    return reported.select("word", F.col("estimate").alias("est_para_count"))


def approx_word_para_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``word, est_para_count``: in how many paragraphs each word occurs.

    Partial aggregation leaves one row per word and task, so exact counts
    cost no more than estimates would: they lie within any error bound, and
    results of separate slices combine by adding counts per word.
    """
    pairs = _distinct_words_per_paragraph(spark, tables_dir)
    return pairs.groupBy("word").agg(F.count(F.lit(1)).alias("est_para_count"))


def word_dispersion_report(
    spark: SparkSession, tables_dir: str, top: int = 100, min_paragraphs: int = 10
) -> DataFrame:
    """The ``top`` words spread most unevenly over the paragraphs that contain them.

    Among words found in at least ``min_paragraphs`` paragraphs, ranked by
    variance of their per-paragraph count (highest first, ties by word
    bytes): ``rank, word, para_count, total_count, mean, variance``. The
    limit is the report's purpose; Spark keeps the best ``top`` rows per task
    and merges those, so no task ever sees more than ``top`` rows per input
    partition.
    """
    stats = word_statistics(spark, tables_dir).where(F.col("para_count") >= min_paragraphs)
    best = stats.orderBy(F.col("variance").desc(), F.col("word")).limit(top)
    ranked = best.select(
        F.row_number().over(Window.orderBy(F.col("variance").desc(), F.col("word"))).cast("bigint").alias("rank"),
        "word",
        "para_count",
        "total_count",
        "mean",
        "variance",
    )
    return ranked


# Paragraph sizes are bucketed by powers of two: 0, 1, 2-3, 4-7, 8-15, …
def _size_bucket(tokens: F.Column) -> F.Column:
    n = tokens.cast("bigint")
    guess = F.pow(F.lit(2.0), F.floor(F.log2(n))).cast("bigint")
    # log2 is a floating-point estimate; step to the power of two at or below n.
    exact = F.when(guess > n, F.floor(guess / 2)).when(guess * 2 <= n, guess * 2).otherwise(guess)
    return F.when(n == 0, F.lit(0)).otherwise(exact).cast("bigint")


def paragraph_length_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How paragraphs are distributed by size, to spot empty, junk and giant lines.

    One row per size bucket: ``min_tokens`` (0, 1, 2, 4, 8, … — a bucket holds
    sizes up to twice its start), ``paragraphs`` in the bucket, their
    ``tokens`` and the ``largest`` paragraph size seen in it.
    """
    sizes = W.paragraph_token_counts(_paragraphs(spark, tables_dir, position=None), "text")
    return (
        sizes.groupBy(_size_bucket(F.col("tokens")).alias("min_tokens"))
        .agg(
            F.count(F.lit(1)).alias("paragraphs"),
            F.sum("tokens").alias("tokens"),
            F.max("tokens").alias("largest"),
        )
    )


def daily_vocabulary_sketches(
    spark: SparkSession, tables_dir: str, start: str | date | None = None, end: str | date | None = None
) -> DataFrame:
    """``day, sketch``: a HyperLogLog sketch of the words of each UTC written day.

    Stored once, these answer vocabulary questions over any range of days by
    unioning sketches (``vocabulary_in_range``), without rereading text.
    ``start`` / ``end`` (UTC days, end exclusive) limit the days built; the
    limit is a ``written_at`` range that reaches the Parquet scan.
    """
    rows = table(spark, tables_dir, CORPUS)
    ts = F.col("written_at")
    if start is not None:
        rows = rows.where(ts >= F.lit(_utc_midnight(start)))
    if end is not None:
        rows = rows.where(ts < F.lit(_utc_midnight(end)))
    texts = W.spread_input(rows.select(utc_day("written_at").alias("day"), "text"))
    p = W.paragraphs(texts, "text", ["day"], position=None)
    words = p.select("day", F.explode(F.array_distinct(W.words("text"))).alias("word"))
    return S.distinct_sketches(words, "word", by=["day"])


def vocabulary_in_range(
    spark: SparkSession, tables_dir: str, start: str | date = "2026-03-01", end: str | date = "2026-04-01"
) -> DataFrame:
    """``vocabulary_estimate``: distinct words of the lines written in ``[start, end)``.

    Unions the daily sketches of the days in the range; one row, 0 for a
    range without words.
    """
    days = daily_vocabulary_sketches(spark, tables_dir, start, end)
    return S.union_distinct_sketches(days).select(F.coalesce("vocabulary_estimate", F.lit(0)).cast("bigint").alias("vocabulary_estimate"))
