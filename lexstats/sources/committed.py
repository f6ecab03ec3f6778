"""Replaceable outputs without deleting anything: attempts plus a commit log.

A replaceable output is a folder holding

* ``_attempt-<id>/`` — the data of one write, in its own fresh folder;
* ``_commits/`` — one JSON record per completed write, naming its attempt.

A write puts its data in a new attempt folder and then appends its commit
record, so the output switches to the new data only once it is complete. A
run stopped half-way leaves an attempt nobody reads; rerunning writes a new
attempt, so rows are replaced, never duplicated, and no earlier file is
removed. Both names start with ``_``, which Spark's readers skip: reading the
folder as plain Parquet fails instead of mixing attempts. Use
``read_committed`` to read it.
"""

from __future__ import annotations

import uuid
from datetime import datetime, timezone

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

COMMIT_SCHEMA = "attempt STRING, committed_at TIMESTAMP, seq BIGINT"


def _commits(spark: SparkSession, path: str) -> DataFrame:
    try:
        return spark.read.schema(COMMIT_SCHEMA).json(f"{path.rstrip('/')}/_commits")
    except AnalysisException:
        return spark.createDataFrame([], COMMIT_SCHEMA)


def latest_attempt(spark: SparkSession, path: str) -> str | None:
    """Folder of the last committed write, or None when nothing was committed."""
    row = _commits(spark, path).orderBy(F.col("seq").desc(), F.col("committed_at").desc()).select("attempt").first()
    return None if row is None else f"{path.rstrip('/')}/{row['attempt']}"


def write_committed(df: DataFrame, path: str, fmt: str = "parquet") -> str:
    """Write ``df`` as a new attempt of the output at ``path`` and commit it."""
    spark = df.sparkSession
    root = path.rstrip("/")
    attempt = f"_attempt-{uuid.uuid4().hex}"
    df.write.mode("errorifexists").format(fmt).save(f"{root}/{attempt}")
    seq = _commits(spark, root).agg(F.max("seq")).first()[0]
    record = [(attempt, datetime.now(timezone.utc), (seq or 0) + 1)]
    spark.createDataFrame(record, COMMIT_SCHEMA).coalesce(1).write.mode("append").json(f"{root}/_commits")
    return f"{root}/{attempt}"


def read_committed(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """The data of the last committed write of the output at ``path``."""
    folder = latest_attempt(spark, path)
    if folder is None:
        raise FileNotFoundError(f"no committed output at {path}")
    return spark.read.format(fmt).load(folder)
