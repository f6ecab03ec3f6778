"""A statistics table kept current by word, batch after batch.

The table lives in one folder::

    <root>/_run-<id>/     Parquet run: word and counts, each word once
    <root>/_log/           one JSON record per commit, listing the runs that make up the table

Applying a batch of moments writes the batch's own counts as a new run and
appends a record that lists it with the runs before. The table is the sum of
its runs. A run's level grows with its size: when ``FANOUT`` runs share a level
they are merged into one and a further record replaces them. A small batch
thus never rewrites a large table, every count is rewritten a few times only
(the logarithm of the table's size), and a reader opens few runs. Runs count
only once a log record lists them, so a writer stopped at any point leaves the
table as it was; nothing is ever deleted. A batch id already in the log is
skipped, which makes re-applying a batch a no-op.

``IncrementalStatistics`` drives such a table from a line table that
grows by load time. A batch's record names the last ``loaded_at`` that was
read and a folder ``_edge-<id>/`` with the ids of the lines read at that very
instant, since more of them may still arrive. The next run takes what was
loaded later and what was not there yet. Lateness in ``written_at`` plays no part.

One writer per table is assumed.
"""

from __future__ import annotations

import uuid
from collections import Counter
from datetime import datetime, timedelta, timezone

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lexstats.operators import moments as M
from lexstats.operators import words as W
from lexstats.sources.stats_files import STATISTICS_SCHEMA

RUN_SCHEMA = T.StructType(STATISTICS_SCHEMA.fields[:4])
LOG_SCHEMA = "version BIGINT, runs ARRAY<STRUCT<folder: STRING, level: INT>>, batch_id STRING, upper_micros BIGINT, edge STRING, committed_at TIMESTAMP"
#: So many runs of one level become one run of a higher level.
FANOUT = 4


def _level(rows: int) -> int:
    """Logarithm of a run's size."""
    level = 0
    while rows >= FANOUT:
        rows, level = rows // FANOUT, level + 1
    return level


class StatisticsTable:
    """Word statistics as a sum of runs, with an idempotent batch log."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.log_path = f"{self.root}/_log"
        self._state: tuple[int, list[tuple[str, int]], int | None] | None = None

    def log(self) -> DataFrame:
        """Commits: ``version, runs, batch_id, upper_micros, edge, committed_at``; merges have no ``batch_id``."""
        try:
            return self.spark.read.schema(LOG_SCHEMA).json(self.log_path)
        except AnalysisException:
            return self.spark.createDataFrame([], LOG_SCHEMA)

    def _latest(self) -> tuple[int, list[tuple[str, int]], int | None]:
        # The table has one writer, so the state read once stays valid until
        # this object makes the next commit.
        if self._state is None:
            row = self.log().agg(F.max("version").alias("v"), F.max_by("runs", "version").alias("r"), F.max("upper_micros").alias("u")).first()
            self._state = row["v"] or 0, [(r["folder"], r["level"]) for r in row["r"] or []], row["u"]
        return self._state

    def version(self) -> int:
        """Number of commits (0 for a new table)."""
        return self._latest()[0]

    def runs(self) -> list[tuple[str, int]]:
        """Folder and level of the runs that make up the table."""
        return self._latest()[1]

    def last_upper(self) -> int | None:
        """Last load time (microseconds since the epoch) that incremental batches have read."""
        return self._latest()[2]

    def edge(self) -> str | None:
        """Folder of the ids read at ``last_upper``."""
        return self.log().where(F.col("upper_micros").isNotNull()).agg(F.max_by("edge", "version")).first()[0]

    def has_batch(self, batch_id: str) -> bool:
        return self.log().where(F.col("batch_id") == batch_id).limit(1).count() > 0

    def read(self) -> DataFrame:
        """The current statistics."""
        summed = M.sum_moments(self._read([folder for folder, _ in self.runs()])).where(F.col("para_count") > 0)
        return M.with_mean_variance(summed).select(*STATISTICS_SCHEMA.fieldNames())

    def _read(self, folders: list[str]) -> DataFrame:
        if not folders:
            return self.spark.createDataFrame([], RUN_SCHEMA)
        return self.spark.read.schema(RUN_SCHEMA).parquet(*[f"{self.root}/{f}" for f in folders])

    def _write_run(self, moments: DataFrame) -> tuple[str, int]:
        folder = f"_run-{uuid.uuid4().hex}"
        summed = M.sum_moments(moments.select("word", *M.MOMENT_COLUMNS))
        # A word whose counts have all been taken back leaves no trace.
        summed.where(" or ".join(f"{c} <> 0" for c in M.MOMENT_COLUMNS)).write.mode("errorifexists").parquet(f"{self.root}/{folder}")
        return folder, _level(self._read([folder]).count())

    def _commit(self, runs: list[tuple[str, int]], batch_id: str | None = None, upper: int | None = None, edge: str | None = None) -> None:
        version, _, last = self._latest()
        record = [(version + 1, runs, batch_id, upper, edge, datetime.now(timezone.utc))]
        self.spark.createDataFrame(record, LOG_SCHEMA).coalesce(1).write.mode("append").json(self.log_path)
        self._state = version + 1, runs, max((u for u in (last, upper) if u is not None), default=None)

    def apply(self, moments: DataFrame, batch_id: str, upper: int | None = None, edge: str | None = None) -> bool:
        """Fold a batch of ``word, para_count, total_count, sum_squares`` into the table.

        Negative counts take earlier ones back; a word left in no paragraph goes.
        Returns False (and changes nothing) when the batch was applied before.
        """
        if self.has_batch(batch_id):
            return False
        self._commit([*self.runs(), self._write_run(moments)], batch_id, upper, edge)
        self.merge_full_levels()
        return True

    def merge_full_levels(self) -> None:
        """Merge the runs of every level that has ``FANOUT`` of them, lowest level first."""
        while full := [level for level, n in Counter(level for _, level in self.runs()).items() if n >= FANOUT]:
            merged = [folder for folder, level in self.runs() if level == min(full)]
            folder, level = self._write_run(self._read(merged))
            others = [run for run in self.runs() if run[0] not in merged]
            self._commit([*others, (folder, level)])


def corpus_moments(rows: DataFrame, text: str = "text") -> DataFrame:
    """Word moments of stored texts (each text split into its paragraphs)."""
    return M.word_moments(W.paragraphs(W.spread_input(rows.select(text)), text, position=None), text)


def _instant(micros: int) -> Column:
    """A load time as a timestamp, so that comparing with it reaches the file scan."""
    return F.timestamp_micros(F.lit(micros))


class IncrementalStatistics:
    """Word statistics of a line table, brought up to date by load time."""

    def __init__(self, spark: SparkSession, root: str, step: timedelta | None = None):
        self.spark = spark
        self.table = StatisticsTable(spark, root)
        self.step = step

    def run(self, lines: DataFrame, max_batches: int | None = None, loaded_at: str = "loaded_at", line_id: str = "line_id") -> int:
        """Apply every line not counted yet; returns the batches applied.

        ``lines`` needs ``line_id``, ``loaded_at`` and ``text``, read afresh
        for each run. All new lines make one batch, or one for each ``step``
        of load time that has any. ``max_batches`` stops early (the next run
        resumes where this one stopped). A line must not arrive with a load
        time before one already read.
        """
        ts, applied = F.col(loaded_at), 0
        while max_batches is None or applied < max_batches:
            pending = self._pending(lines, ts, line_id)
            bounds = pending.agg(F.unix_micros(F.min(ts)).alias("first"), F.unix_micros(F.max(ts)).alias("last")).first()
            if bounds["first"] is None:
                break
            last = bounds["last"]
            if self.step is not None:
                end = bounds["first"] + int(self.step / timedelta(microseconds=1))
                last = pending.where(ts < _instant(end)).agg(F.unix_micros(F.max(ts))).first()[0]
            edge = f"_edge-{uuid.uuid4().hex}"
            lines.where(ts == _instant(last)).select(line_id).write.parquet(f"{self.table.root}/{edge}")
            batch = pending.where(ts <= _instant(last))
            self.table.apply(self._changes(lines, batch, ts, line_id), f"{edge}<={last}", upper=last, edge=edge)
            applied += 1
        return applied

    def _changes(self, lines: DataFrame, batch: DataFrame, ts: Column, line_id: str) -> DataFrame:
        """What the lines of ``batch`` add to the word moments."""
        return corpus_moments(batch)

    def _at_edge(self, lines: DataFrame, ts: Column, line_id: str, how: str) -> DataFrame:
        """Lines of the last instant read: those counted already (``left_semi``) or not yet (``left_anti``)."""
        known = self.spark.read.parquet(f"{self.table.root}/{self.table.edge()}").select(F.col(line_id).alias("__counted"))
        return lines.where(ts == _instant(self.table.last_upper())).join(known, F.col(line_id) == F.col("__counted"), how)

    def _pending(self, lines: DataFrame, ts: Column, line_id: str) -> DataFrame:
        done = self.table.last_upper()
        if done is None:
            return lines
        return lines.where(ts > _instant(done)).unionByName(self._at_edge(lines, ts, line_id, "left_anti"))

    def _counted(self, lines: DataFrame, ts: Column, line_id: str) -> DataFrame:
        done = self.table.last_upper()
        if done is None:
            return lines.where(F.lit(False))
        return lines.where(ts < _instant(done)).unionByName(self._at_edge(lines, ts, line_id, "left_semi"))

    def read(self) -> DataFrame:
        return self.table.read()


class CorrectedStatistics(IncrementalStatistics):
    """Word statistics of a line table in which lines are delivered again or corrected.

    A line is known by ``file_path`` and ``line_no`` and counts once, in the
    version with the greatest ``loaded_at``, then ``line_id``; a latest version
    without text counts nothing. Each batch takes the counts of the versions it
    replaces back out of the table. Those are looked up among the lines read
    before, so ``lines`` must still hold them.
    """

    LINE = ["file_path", "line_no"]

    def _changes(self, lines: DataFrame, batch: DataFrame, ts: Column, line_id: str) -> DataFrame:
        earlier = self._counted(lines, ts, line_id).join(batch.select(*self.LINE).distinct(), self.LINE, "left_semi")
        versions = earlier.withColumn("old", F.lit(True)).unionByName(batch.withColumn("old", F.lit(False)))
        order = F.struct(ts, line_id)
        latest = versions.groupBy(*self.LINE).agg(F.max_by("text", order).alias("now"), F.max_by("text", F.when(F.col("old"), order)).alias("before"))
        signed = F.array(F.struct(F.lit(1).alias("sign"), F.col("now").alias("text")), F.struct(F.lit(-1).alias("sign"), F.col("before").alias("text")))
        # A line delivered again unchanged takes no part.
        texts = latest.where(~F.col("now").eqNullSafe(F.col("before"))).select(F.inline(signed))
        moments = M.word_moments(W.paragraphs(texts, "text", ["sign"], position=None), "text", ["sign"])
        return moments.select("word", *[(F.col("sign") * F.col(c)).alias(c) for c in M.MOMENT_COLUMNS])
