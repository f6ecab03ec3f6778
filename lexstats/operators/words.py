"""Paragraph-level operators: paragraphs, tokens and per-paragraph word counts.

All of them are narrow (no shuffle): each input row is turned into its
paragraphs, words and counts where it lies. Word counts inside a paragraph are
found by sorting the paragraph's words and measuring the runs of equal words,
so a paragraph needs no id and the only shuffle of a statistics job is the
aggregation by word that follows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexstats.functions.text import (
    paragraph_array,
    run_length_pairs,
    sorted_run_starts,
    split_keyed_line,
    standardize,
    words,
)

_SORTED = "__lexstats_sorted"
_STARTS = "__lexstats_starts"
_PAIRS = "__lexstats_pairs"
_TOKENS = "__lexstats_tokens"


def _names(keep: Sequence[str] | None) -> list[str]:
    return list(keep or [])


#: Session setting: number of partitions to deal text inputs into before tokenizing. Unset, inputs stay as read.
INPUT_PARTITIONS = "spark.lexstats.inputPartitions"


def spread_input(df: DataFrame) -> DataFrame:
    """Deal an input into as many partitions as the session setting ``INPUT_PARTITIONS`` asks for.

    A small table stored as one row group is read by one task, which would
    then tokenize everything alone; the setting spreads it at the price of a
    shuffle of the text. Without the setting, and for streams, the input is
    returned unchanged.
    """
    wanted = None if df.isStreaming else df.sparkSession.conf.get(INPUT_PARTITIONS, None)
    return df.repartition(int(wanted)) if wanted else df


def paragraphs(
    df: DataFrame,
    text: str = "text",
    keep: Sequence[str] | None = None,
    position: str | None = "para_no",
) -> DataFrame:
    """One row per physical line of each text, as a line reader delivers them.

    ``keep`` columns are carried along; ``position`` (0-based index of the
    line within its text, BIGINT) is added unless it is None. NULL text gives
    no rows, empty text one empty paragraph.
    """
    cols = _names(keep)
    lines = paragraph_array(text)
    if position is None:
        out = df.select(*cols, F.explode_outer(lines).alias(text))
    else:
        out = df.select(*cols, F.posexplode_outer(lines).alias(position, text))
        out = out.withColumn(position, F.col(position).cast("bigint"))
    return out.where(F.col(text).isNotNull())


def keyed_lines(df: DataFrame, line: str = "line", keep: Sequence[str] | None = None, sep: str = "\t") -> DataFrame:
    """Split ``key<TAB>text`` lines into ``key`` and ``text`` at the first tab."""
    key, text = split_keyed_line(line, sep)
    return df.select(*_names(keep), key.alias("key"), text.alias("text"))


def standardized(df: DataFrame, text: str = "text", keep: Sequence[str] | None = None, out: str = "clean") -> DataFrame:
    """Each paragraph cleaned for counting (see ``functions.text.standardize``)."""
    return df.select(*_names(keep), standardize(text).alias(out))


def tokenize(df: DataFrame, text: str = "text", keep: Sequence[str] | None = None) -> DataFrame:
    """One row per word occurrence: ``keep…, pos BIGINT, word``."""
    out = df.select(*_names(keep), F.posexplode_outer(words(text)).alias("pos", "word"))
    return out.where(F.col("word").isNotNull()).withColumn("pos", F.col("pos").cast("bigint"))


def _pairs(df: DataFrame, text: str, keep: list[str]) -> DataFrame:
    # Separate projections keep the sort and the run starts from being
    # recomputed inside the lambdas that read them. Callers explode the pairs
    # with the *_outer generators and drop the NULL row themselves: a plain
    # generator makes the optimizer infer a non-empty-array filter and push it
    # below these projections, where it would repeat the sort for every
    # element the lambdas visit.
    s = df.select(*keep, F.sort_array(words(text)).alias(_SORTED))
    st = s.select(*keep, _SORTED, sorted_run_starts(_SORTED).alias(_STARTS))
    return st.select(*keep, run_length_pairs(_SORTED, _STARTS).alias(_PAIRS))


def term_frequency_arrays(df: DataFrame, text: str = "text", keep: Sequence[str] | None = None) -> DataFrame:
    """One row per paragraph with ``pairs ARRAY<STRUCT<word, tf>>``."""
    return _pairs(df, text, _names(keep)).withColumnRenamed(_PAIRS, "pairs")


def term_frequencies(df: DataFrame, text: str = "text", keep: Sequence[str] | None = None) -> DataFrame:
    """One row per paragraph and distinct word: ``keep…, word, tf BIGINT``."""
    cols = _names(keep)
    out = _pairs(df, text, cols).select(*cols, F.inline_outer(_PAIRS))
    return out.where(F.col("word").isNotNull())


def paragraph_moments(df: DataFrame, text: str = "text", keep: Sequence[str] | None = None) -> DataFrame:
    """The mergeable triple of every (paragraph, word): ``one, tf, tf_squared``."""
    cols = _names(keep)
    tf = term_frequencies(df, text, cols)
    return tf.select(
        *cols,
        "word",
        F.lit(1).cast("bigint").alias("one"),
        "tf",
        (F.col("tf") * F.col("tf")).alias("tf_squared"),
    )


def paragraph_token_counts(df: DataFrame, text: str = "text", keep: Sequence[str] | None = None) -> DataFrame:
    """Size of each paragraph: ``tokens`` and ``distinct_words`` (both BIGINT)."""
    cols = _names(keep)
    t = df.select(*cols, words(text).alias(_TOKENS))
    return t.select(
        *cols,
        F.size(_TOKENS).cast("bigint").alias("tokens"),
        F.size(F.array_distinct(_TOKENS)).cast("bigint").alias("distinct_words"),
    )


def marked_term_frequencies(df: DataFrame, text: str = "text", keep: Sequence[str] | None = None) -> DataFrame:
    """Term frequencies plus one marker row per paragraph (``word`` NULL, ``tf`` 0).

    Words are never NULL, so after grouping by word the NULL group counts the
    paragraphs. Jobs use it to get their paragraph counter from the same scan
    and shuffle as the statistics, exactly, however tasks are retried.
    """
    cols = _names(keep)
    marker = F.array(F.struct(F.lit(None).cast("string").alias("word"), F.lit(0).cast("bigint").alias("tf")))
    p = _pairs(df, text, cols)
    return p.select(*cols, F.inline_outer(F.concat(marker, F.col(_PAIRS))))
