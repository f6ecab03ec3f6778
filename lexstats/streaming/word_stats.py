"""Structured Streaming versions of the statistics jobs.

Each stream keeps its per-word running sums in Spark's state store (one state
row per word, partitioned by word across the cluster) and writes the words
that changed in each micro-batch to a change log (``changelog``). A
checkpoint folder records which input files and batches are done, so a
stopped query restarted on the same checkpoint neither loses nor repeats a
row, late rows included: nothing is keyed on event time, so no row is ever
dropped as too late.

* ``start_word_statistics``  — stored texts (split into paragraphs);
* ``start_keyed_word_statistics`` — raw ``key<TAB>text`` lines;
* ``start_merge_saved_stats`` — saved statistics, validated and de-duplicated
  across batches, with invalid rows quarantined by a second query.

The statistics streams also carry one marker row (``word`` NULL) whose
paragraph count is the number of paragraphs seen, which is what
``read_counters`` needs for the job's three counters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lexstats.operators import moments as M
from lexstats.operators import validation as V
from lexstats.operators import words as W
from lexstats.operators.counters import counters_of_marked
from lexstats.streaming.changelog import changelog_writer, latest_rows


def file_stream(spark: SparkSession, source_dir: str, schema: str, files_per_batch: int | None = None, fmt: str = "parquet") -> DataFrame:
    """Rows of the files arriving in ``source_dir``, oldest files first.

    A micro-batch takes all files that wait, or at most ``files_per_batch``.
    """
    reader = spark.readStream.format(fmt).schema(schema)
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.load(source_dir)


def _start(
    agg: DataFrame, keys: list[str], changelog_dir: str, checkpoint_dir: str, name: str | None, available_now: bool
) -> StreamingQuery:
    writer = agg.writeStream.outputMode("update").foreachBatch(changelog_writer(changelog_dir, keys)).option(
        "checkpointLocation", checkpoint_dir
    )
    if name:
        writer = writer.queryName(name)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def marked_stream_moments(paragraphs: DataFrame, text: str = "text", by: list[str] | None = None) -> DataFrame:
    """Running word moments (per ``by`` slice) plus the paragraph-count marker rows."""
    keys = list(by or [])
    return M.moments_from_frequencies(W.marked_term_frequencies(paragraphs, text, keys), keys)


def start_word_statistics(
    texts: DataFrame,
    changelog_dir: str,
    checkpoint_dir: str,
    text: str = "text",
    name: str | None = None,
    available_now: bool = False,
    by: list[str] | None = None,
) -> StreamingQuery:
    """Start a stream of word statistics over stored texts (one or more lines each).

    ``by`` keeps separate statistics per slice (for instance per corpus);
    read them with ``read_statistics(spark, changelog_dir, by)``.
    """
    keys = list(by or [])
    paragraphs = W.paragraphs(texts.select(*keys, text), text, keys, position=None)
    return _start(marked_stream_moments(paragraphs, text, keys), [*keys, "word"], changelog_dir, checkpoint_dir, name, available_now)


def start_keyed_word_statistics(
    lines: DataFrame,
    changelog_dir: str,
    checkpoint_dir: str,
    line: str = "line",
    name: str | None = None,
    available_now: bool = False,
) -> StreamingQuery:
    """Start a stream of word statistics over the text parts of ``key<TAB>text`` lines."""
    texts = W.keyed_lines(lines, line).select("text")
    return _start(marked_stream_moments(texts), ["word"], changelog_dir, checkpoint_dir, name, available_now)


def start_merge_saved_stats(
    saved: DataFrame,
    changelog_dir: str,
    checkpoint_dir: str,
    quarantine_dir: str,
    name: str | None = None,
    available_now: bool = False,
) -> tuple[StreamingQuery, StreamingQuery]:
    """Start the running merge of saved statistics and the quarantine of invalid rows.

    Valid rows equal in run, word and counts count once even when they
    arrive in different batches: the de-duplication keeps its keys in the
    state store. Returns ``(merge_query, quarantine_query)``.
    """
    valid = V.valid_saved_stats(saved)
    once = valid.select(*V.RUN_KEY).dropDuplicates(V.RUN_KEY)
    merged = M.sum_moments(once)
    merge_q = _start(merged, ["word"], changelog_dir, checkpoint_dir.rstrip("/") + "/merge", name, available_now)
    rejects = V.saved_stats_rejects(saved)
    writer = (
        rejects.writeStream.outputMode("append")
        .format("parquet")
        .option("path", quarantine_dir)
        .option("checkpointLocation", checkpoint_dir.rstrip("/") + "/quarantine")
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return merge_q, writer.start()


def read_statistics(spark: SparkSession, changelog_dir: str, by: list[str] | None = None) -> DataFrame:
    """Current word statistics (per ``by`` slice) of a statistics or merge stream."""
    keys = list(by or [])
    current = latest_rows(spark, changelog_dir, [*keys, "word"])
    return M.with_mean_variance(current.where(F.col("word").isNotNull()).select(*keys, "word", *M.MOMENT_COLUMNS))


def read_counters(spark: SparkSession, changelog_dir: str) -> DataFrame:
    """Current ``input_documents, output_words, input_words`` of a statistics stream."""
    return counters_of_marked(latest_rows(spark, changelog_dir, ["word"]))
