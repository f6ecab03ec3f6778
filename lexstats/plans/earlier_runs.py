"""Queries over earlier runs' results: typed ``saved_stats`` and text ``stat_lines``.

Both are validated before use (see ``operators.validation``); merging adds the
three counts per word and recomputes mean and variance, ignoring the values
stored with the counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lexstats.functions.vectors import pack_double_vector as pack_double
from lexstats.functions.vectors import pack_long_vector as pack_long
from lexstats.operators import moments as M
from lexstats.operators import validation as V
from lexstats.operators.vectors import vector_sums
from lexstats.plans.tables import table
from lexstats.session import new_work_dir

SAVED = "saved_stats"
LINES = "stat_lines"


def word_mean_variance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean and variance recomputed from the counts of each usable saved row.

    Usable: three counts present and ``para_count >= 1``; repeats are kept and
    the saved mean and variance are ignored.
    """
    saved = table(spark, tables_dir, SAVED)
    usable = saved.where(
        F.col("para_count").isNotNull()
        & F.col("total_count").isNotNull()
        & F.col("sum_squares").isNotNull()
        & (F.col("para_count") >= 1)
    )
    return M.with_mean_variance(usable.select("run_id", "word", *M.MOMENT_COLUMNS))


def saved_stats_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Saved rows unfit for merging, unchanged, with ``reason``."""
    return V.saved_stats_rejects(table(spark, tables_dir, SAVED))


def read_stats_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed statistics of the well-formed earlier output lines (repeats kept)."""
    return V.valid_stat_lines(table(spark, tables_dir, LINES))


def stat_lines_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Earlier output lines that do not parse, with the first failing reason."""
    return V.stat_line_rejects(table(spark, tables_dir, LINES))


def merged_saved_stats(saved: DataFrame) -> DataFrame:
    """Statistics merged from typed rows: validate, count each run's row once, add up."""
    return M.merge_word_statistics(V.once_per_run(V.valid_saved_stats(saved)))


def merged_stat_lines(lines: DataFrame) -> DataFrame:
    """Statistics merged from text lines: parse, count each run's row once, add up."""
    return M.merge_word_statistics(V.once_per_run(V.valid_stat_lines(lines)))


def merge_word_statistics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Statistics merged from both typed and text results of earlier runs."""
    typed = V.once_per_run(V.valid_saved_stats(table(spark, tables_dir, SAVED)))
    text = V.once_per_run(V.valid_stat_lines(table(spark, tables_dir, LINES)))
    return M.merge_word_statistics(typed, text)


def pack_long_vector(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``run_id, word, vec = [para_count, total_count, sum_squares]`` (NULL if a count is)."""
    saved = table(spark, tables_dir, SAVED)
    return saved.select("run_id", "word", pack_long("para_count", "total_count", "sum_squares").alias("vec"))


def pack_double_vector(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``run_id, word, vec = [mean, variance]`` as saved (NULL if either is)."""
    saved = table(spark, tables_dir, SAVED)
    return saved.select("run_id", "word", pack_double("mean", "variance").alias("vec"))


def moments_vector_sum(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``word, vec``: saved count triples summed position-wise as 3-wide vectors."""
    saved = table(spark, tables_dir, SAVED)
    vecs = saved.select("word", pack_long("para_count", "total_count", "sum_squares").alias("vec"))
    return vector_sums(vecs.where(F.col("vec").isNotNull()), ["word"], "vec", kind="long", width=3)


def _numbered_runs(valid: DataFrame) -> DataFrame:
    """``run_id, run_no``: runs numbered by their first ``saved_at``, then by id.

    Runs are numbered within their day and days by how many runs came before,
    so no task has to sort all runs.
    """
    runs = valid.groupBy("run_id").agg(F.min("saved_at").alias("at")).withColumn("day", F.to_date("at"))
    before = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = runs.groupBy("day").agg(F.count(F.lit(1)).alias("n")).select("day", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    within = F.row_number().over(Window.partitionBy("day").orderBy("at", "run_id"))
    return runs.join(days, "day").select("run_id", (F.col("before") + within).alias("run_no"))


def run_drift_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each run's words beside the last earlier run that had them.

    ``run_id, word, total_count, share``, and of the earlier run
    ``previous_run_id, previous_share``, ``skipped_runs`` (runs between the two
    without the word) and ``change`` (one share divided by the other), NULL where no
    earlier run has the word. Shares are of all words of the run. Rows are validated and
    repeats dropped as in a merge.
    """
    valid = V.valid_saved_stats(table(spark, tables_dir, SAVED))
    words = V.once_per_run(valid).groupBy("run_id", "word").agg(F.sum("total_count").alias("total_count"))
    path = new_work_dir(spark, "run-words")
    words.write.parquet(path)
    words = spark.read.parquet(path)
    totals = words.groupBy("run_id").agg(F.sum("total_count").alias("all_words"))
    runs = _numbered_runs(valid).join(totals, "run_id")
    share = F.col("total_count").cast("double") / F.col("all_words").cast("double")
    shares = words.join(runs, "run_id").select("run_id", "run_no", "word", "total_count", share.alias("share"))
    earlier = Window.partitionBy("word").orderBy("run_no")
    before = lambda c: F.lag(c).over(earlier)
    matched = shares.select(
        "run_id", "word", "total_count", "share",
        before("run_id").alias("previous_run_id"),
        before("share").alias("previous_share"),
        (F.col("run_no") - before("run_no") - 1).alias("skipped_runs"),
    )
    return matched.withColumn("change", F.col("share") / F.col("previous_share"))
