"""Run counters and corpus size figures, computed from the data itself.

The jobs report three counters:

* ``input_documents`` — paragraphs read, empty ones included;
* ``output_words``    — distinct (paragraph, word) pairs emitted;
* ``input_words``     — distinct words, one per output row.

They are derived from the grouped result of the job's own aggregation (the
paragraph count rides along as a marker row, see
``words.marked_term_frequencies``), not from accumulators, so a retried task
or a recomputed stage never counts anything twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexstats.functions.text import paragraph_array
from lexstats.operators import moments as M
from lexstats.operators import words as W


def marked_moments(paragraphs_df: DataFrame, text: str = "text") -> DataFrame:
    """Word moments plus one row with ``word`` NULL whose ``para_count`` is the paragraph count."""
    return M.moments_from_frequencies(W.marked_term_frequencies(paragraphs_df, text))


def statistics_of_marked(marked: DataFrame) -> DataFrame:
    """The word statistics part of ``marked_moments``."""
    return M.with_mean_variance(marked.where(F.col("word").isNotNull()))


def counters_of_marked(marked: DataFrame) -> DataFrame:
    """One row ``input_documents, output_words, input_words`` from ``marked_moments``."""
    is_word = F.col("word").isNotNull()
    return marked.agg(
        F.coalesce(F.sum(F.when(~is_word, F.col("para_count"))), F.lit(0)).cast("bigint").alias("input_documents"),
        F.coalesce(F.sum(F.when(is_word, F.col("para_count"))), F.lit(0)).cast("bigint").alias("output_words"),
        F.count(F.col("word")).cast("bigint").alias("input_words"),
    )


def job_counters(paragraphs_df: DataFrame, text: str = "text") -> DataFrame:
    """The three run counters of a statistics job over paragraphs, as one row."""
    return counters_of_marked(marked_moments(paragraphs_df, text))


def corpus_totals(texts: DataFrame, text: str = "text") -> DataFrame:
    """Size figures of stored texts in one scan and one shuffle.

    One row: ``rows, null_texts, paragraphs, empty_paragraphs, tokens, pairs,
    vocabulary``. Every stored row yields its paragraphs (a NULL text yields a
    single placeholder), every paragraph a marker row carrying the row and
    paragraph tallies, and every (paragraph, word) pair a word row; grouping
    by word then gives the vocabulary while the marker group sums the tallies.
    """
    lines = paragraph_array(text)
    exploded = texts.select(
        F.col(text).isNull().alias("null_text"),
        F.posexplode_outer(lines).alias("para_no", "para"),
    )
    pairs = W.term_frequency_arrays(exploded, "para", ["null_text", "para_no"])
    para = F.col("para_no").isNotNull()
    marker = F.struct(
        F.lit(None).cast("string").alias("word"),
        F.lit(0).cast("bigint").alias("tf"),
        F.when((F.col("para_no") == 0) | ~para, 1).otherwise(0).cast("bigint").alias("rows"),
        F.when(F.col("null_text"), 1).otherwise(0).cast("bigint").alias("null_texts"),
        F.when(para, 1).otherwise(0).cast("bigint").alias("paragraphs"),
        F.when(para & (F.size("pairs") == 0), 1).otherwise(0).cast("bigint").alias("empty_paragraphs"),
    )
    word_rows = F.transform(
        F.coalesce(F.col("pairs"), F.array()),
        lambda e: F.struct(
            e["word"].alias("word"),
            e["tf"].alias("tf"),
            F.lit(0).cast("bigint").alias("rows"),
            F.lit(0).cast("bigint").alias("null_texts"),
            F.lit(0).cast("bigint").alias("paragraphs"),
            F.lit(0).cast("bigint").alias("empty_paragraphs"),
        ),
    )
    rows = pairs.select(F.inline_outer(F.concat(F.array(marker), word_rows)))
    tallies = ["rows", "null_texts", "paragraphs", "empty_paragraphs"]
    by_word = rows.groupBy("word").agg(
        F.count(F.lit(1)).alias("pairs"),
        F.sum("tf").alias("tokens"),
        *[F.sum(c).alias(c) for c in tallies],
    )
    is_word = F.col("word").isNotNull()
    return by_word.agg(
        *[F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c) for c in tallies[:4]],
        F.coalesce(F.sum(F.when(is_word, F.col("tokens"))), F.lit(0)).cast("bigint").alias("tokens"),
        F.coalesce(F.sum(F.when(is_word, F.col("pairs"))), F.lit(0)).cast("bigint").alias("pairs"),
        F.count(F.col("word")).cast("bigint").alias("vocabulary"),
    )
