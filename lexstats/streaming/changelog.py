"""An idempotent change-log sink for streaming aggregations.

A streaming aggregation in update mode emits, per micro-batch, the rows of
the keys that changed, each carrying the key's full running value (not a
delta). The sink writes every micro-batch attempt to its own fresh folder
``batch_id=<n>/attempt=<id>`` and then marks the batch complete; nothing is
overwritten or deleted. A batch that Spark re-runs after a failure produces
the same running values again, so a second (or partial) attempt can never
make a key count twice. The current table is the latest row per key across
all completed batches, which ``latest_rows`` computes with one grouped
``max_by``.

Every ``compact_every`` batches the sink stores the latest rows so far as a
snapshot in a fresh hidden folder and commits it. Readers combine the newest
committed snapshot with the batches after it and open no older folder, so a
read stays short however long the stream has run. Batches are numbered without
gaps, so the ones after a snapshot are found by their numbers, without listing
the log. Old batch folders stay untouched.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexstats.session import path_exists
from lexstats.sources.committed import latest_attempt, write_committed

COMPACT_EVERY = 100


def changelog_writer(path: str, keys: Sequence[str], compact_every: int = COMPACT_EVERY) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function writing each micro-batch to ``path/batch_id=<n>``.

    ``keys`` name the rows; after every ``compact_every`` batches the log is compacted.
    """
    root = path.rstrip("/")

    def write(batch: DataFrame, batch_id: int) -> None:
        attempt = uuid.uuid4().hex
        batch.write.mode("errorifexists").parquet(f"{root}/batch_id={batch_id}/attempt={attempt}")
        # Marks the batch complete; readers and compaction only cover marked batches.
        marker = batch.sparkSession.range(1).select(F.lit(batch_id).cast("bigint").alias("batch_id"))
        marker.write.mode("errorifexists").json(f"{root}/_done/{batch_id}/{attempt}")
        if (batch_id + 1) % compact_every == 0:
            compact(batch.sparkSession, root, keys)

    return write


def _snapshot(spark: SparkSession, path: str) -> tuple[DataFrame | None, int]:
    """The newest snapshot and the last batch it covers (-1 without a snapshot)."""
    try:
        last = latest_attempt(spark, f"{path}/_compacted")
    except AnalysisException:
        last = None
    if last is None:
        return None, -1
    snap = spark.read.parquet(last)
    upto = snap.select("upto").first()
    return snap.drop("upto").withColumn("batch_id", F.lit(-1)), (-1 if upto is None else upto[0])


def _current(spark: SparkSession, path: str, keys: Sequence[str]) -> tuple[DataFrame | None, int, int]:
    """The latest row of every key, the last batch of the snapshot and the last completed batch."""
    snap, covered = _snapshot(spark, path)
    done = covered
    while path_exists(spark, f"{path}/_done/{done + 1}"):
        done += 1
    parts = [] if snap is None else [snap]
    if done > covered:
        folders = [f"{path}/batch_id={n}" for n in range(covered + 1, done + 1)]
        parts.append(spark.read.option("basePath", path).parquet(*folders).drop("attempt"))
    if not parts:
        return None, covered, done
    log = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
    values = [c for c in log.columns if c not in set(keys) | {"batch_id"}]
    latest = log.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col("batch_id")).alias("v"))
    return latest.select(*keys, *[F.col(f"v.{c}").alias(c) for c in values]), covered, done


def latest_rows(spark: SparkSession, path: str, keys: Sequence[str]) -> DataFrame:
    """The latest row of every key in a change log (columns as written)."""
    rows, _, _ = _current(spark, path.rstrip("/"), keys)
    if rows is None:
        raise FileNotFoundError(f"no change-log data at {path}")
    return rows


def compact(spark: SparkSession, path: str, keys: Sequence[str]) -> str | None:
    """Store the latest rows of the completed batches as a committed snapshot.

    Returns the snapshot folder, or None when no batch was completed since the
    last one. Safe to run while the stream writes: everything after the
    covered batches is read on top of the snapshot.
    """
    root = path.rstrip("/")
    rows, covered, done = _current(spark, root, keys)
    if done == covered:
        return None
    return write_committed(rows.withColumn("upto", F.lit(done).cast("bigint")), f"{root}/_compacted")
