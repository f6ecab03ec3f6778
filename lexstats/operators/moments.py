"""Word moments and statistics: the aggregation side of the jobs.

For a word and the paragraphs that contain it, with ``tf`` its count in one
paragraph, the moments are

* ``para_count``  — number of those paragraphs,
* ``total_count`` — sum of tf,
* ``sum_squares`` — sum of tf * tf,

all exact 64-bit integers. They add up across any split of the corpus, so
partial results merge without rereading text. The statistics add

* ``mean``     = total_count / para_count,
* ``variance`` = sum_squares / para_count - mean * mean  (population),

computed in doubles by exactly this formula.

Each aggregation is one ``groupBy`` with Spark's partial (map-side)
aggregation, so a word that is frequent everywhere is pre-summed in every
task before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexstats.operators import words as W

MOMENT_COLUMNS = ["para_count", "total_count", "sum_squares"]
STATISTIC_COLUMNS = ["word", "para_count", "total_count", "sum_squares", "mean", "variance"]


def _by(by: Sequence[str] | None) -> list[str]:
    return list(by or [])


def mean_of(total_count: Column | str = "total_count", para_count: Column | str = "para_count") -> Column:
    t = F.col(total_count) if isinstance(total_count, str) else total_count
    p = F.col(para_count) if isinstance(para_count, str) else para_count
    return t.cast("double") / p.cast("double")


def variance_of(
    sum_squares: Column | str = "sum_squares",
    para_count: Column | str = "para_count",
    total_count: Column | str = "total_count",
) -> Column:
    s = F.col(sum_squares) if isinstance(sum_squares, str) else sum_squares
    p = F.col(para_count) if isinstance(para_count, str) else para_count
    m = mean_of(total_count, para_count)
    return s.cast("double") / p.cast("double") - m * m


def moments_from_frequencies(tf: DataFrame, by: Sequence[str] | None = None) -> DataFrame:
    """Sum ``(word, tf)`` rows into moments per ``by…, word``."""
    keys = _by(by) + ["word"]
    return tf.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("para_count"),
        F.sum("tf").alias("total_count"),
        F.sum(F.col("tf") * F.col("tf")).alias("sum_squares"),
    )


def sum_moments(moments: DataFrame, by: Sequence[str] | None = None) -> DataFrame:
    """Add up moment rows per ``by…, word`` (the merge step)."""
    keys = _by(by) + ["word"]
    return moments.groupBy(*keys).agg(*[F.sum(c).alias(c) for c in MOMENT_COLUMNS])


def with_mean_variance(moments: DataFrame) -> DataFrame:
    """Append ``mean`` and ``variance`` recomputed from the three counts."""
    return moments.withColumn("mean", mean_of()).withColumn("variance", variance_of())


def merge_word_statistics(*stats: DataFrame, by: Sequence[str] | None = None) -> DataFrame:
    """Combine earlier results: add the counts per word, recompute the statistics.

    Incoming mean and variance are ignored. The merge is associative and
    commutative, so any grouping of runs gives the same rows.
    """
    keys = _by(by) + ["word"]
    cols = keys + MOMENT_COLUMNS
    union = stats[0].select(*cols)
    for s in stats[1:]:
        union = union.unionByName(s.select(*cols))
    return with_mean_variance(sum_moments(union, by))


def word_moments(paragraphs_df: DataFrame, text: str = "text", by: Sequence[str] | None = None) -> DataFrame:
    """Moments per ``by…, word`` over paragraphs (one row each)."""
    keys = _by(by)
    return moments_from_frequencies(W.term_frequencies(paragraphs_df, text, keys), keys)


def word_statistics(paragraphs_df: DataFrame, text: str = "text", by: Sequence[str] | None = None) -> DataFrame:
    """Moments plus mean and variance per ``by…, word`` over paragraphs."""
    return with_mean_variance(word_moments(paragraphs_df, text, by))


def corpus_word_statistics(texts: DataFrame, text: str = "text", by: Sequence[str] | None = None) -> DataFrame:
    """Statistics of stored texts: split into paragraphs, then ``word_statistics``."""
    keys = _by(by)
    p = W.paragraphs(texts, text, keys, position=None)
    return word_statistics(p, text, keys)
