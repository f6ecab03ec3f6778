"""Validation of earlier statistics before they are merged.

Two inputs carry earlier results:

* typed rows (``run_id, word, para_count, total_count, sum_squares, mean,
  variance, saved_at``), valid when the three counts are non-NULL and
  ``1 <= para_count <= total_count <= sum_squares``;
* text output lines (``word<TAB>five numbers``) with the run and file they
  came from, valid when they parse (see ``functions.stats.parsed_stats_line``).

Each splits into valid rows and rejects with the first failing reason, which
together hold every input row exactly once. Valid rows repeated within a run
(equal run, word and counts) are counted once when merging.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexstats.functions.stats import counts_are_consistent, is_stats_line, parsed_stats_line, stats_line_fields
from lexstats.operators.moments import MOMENT_COLUMNS

RUN_KEY = ["run_id", "word", *MOMENT_COLUMNS]


def saved_stats_reason() -> F.Column:
    """'null_count', 'bad_counts' or NULL for a valid typed statistics row."""
    any_null = F.col("para_count").isNull() | F.col("total_count").isNull() | F.col("sum_squares").isNull()
    return F.when(any_null, F.lit("null_count")).when(~counts_are_consistent(), F.lit("bad_counts"))


def valid_saved_stats(saved: DataFrame) -> DataFrame:
    """Typed rows fit for merging (repeats kept)."""
    return saved.where(saved_stats_reason().isNull())


def saved_stats_rejects(saved: DataFrame) -> DataFrame:
    """Typed rows unfit for merging, unchanged, plus ``reason``."""
    return saved.withColumn("reason", saved_stats_reason()).where(F.col("reason").isNotNull())


def parse_stat_lines(lines: DataFrame, line: str = "line") -> DataFrame:
    """Every line with its parse: input columns plus ``p`` (see ``parsed_stats_line``)."""
    return lines.withColumn("p", parsed_stats_line(line))


def valid_stat_lines(lines: DataFrame, keep: list[str] | None = None, line: str = "line") -> DataFrame:
    """Typed statistics of the lines that parse: ``keep…, word, counts, mean, variance``."""
    cols = list(keep if keep is not None else ["run_id", "part_file"])
    fields = stats_line_fields(line)
    names = ["word", *MOMENT_COLUMNS, "mean", "variance"]
    return lines.where(is_stats_line(line)).select(*cols, *[fields[n].alias(n) for n in names])


def stat_line_rejects(lines: DataFrame, keep: list[str] | None = None, line: str = "line") -> DataFrame:
    """Lines that do not parse: ``keep…, line, reason``."""
    cols = list(keep if keep is not None else ["run_id", "part_file"])
    parsed = parse_stat_lines(lines, line)
    return parsed.where(F.col("p.reason").isNotNull()).select(*cols, line, F.col("p.reason").alias("reason"))


def once_per_run(stats: DataFrame) -> DataFrame:
    """Drop repeats of a run's row (equal run_id, word and counts)."""
    return stats.select(*RUN_KEY).dropDuplicates(RUN_KEY)
