"""Intermediate tables in the shared folder, and input columns under safe names."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexstats.session import new_work_dir


def stored(df: DataFrame, label: str, compression: str = "snappy") -> DataFrame:
    """Write ``df`` to a fresh Parquet folder under ``spark.checkpoint.dir`` and read it back.

    Later jobs then start from finished files, whichever executors are lost,
    and joins on the stored rows can be split where a key is hot.
    """
    path = new_work_dir(df.sparkSession, label)
    df.write.option("compression", compression).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Only ``doc_id`` and ``text`` of the documents, so that other columns never clash; null text is empty."""
    return docs.select(F.col(id_col).cast("long").alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
