"""Access to the service's input tables.

A tables folder holds one Parquet data set per table, named ``<table>.parquet``:

* ``corpus_lines``   — one stored line of an input text file per row;
* ``keyed_records``  — one raw ``key<TAB>text`` line per row;
* ``stat_lines``     — text output lines of earlier statistics runs;
* ``saved_stats``    — typed statistics saved by earlier runs;
* ``count_vectors`` / ``weight_vectors`` — per-key integer / double vectors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lexstats.operators.words import spread_input

TABLES = ["corpus_lines", "keyed_records", "stat_lines", "saved_stats", "count_vectors", "weight_vectors"]


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one input table."""
    return spark.read.parquet(table_path(tables_dir, name))


def text_table(spark: SparkSession, tables_dir: str, name: str, *cols: str) -> DataFrame:
    """Read the given columns of a text table, dealt into partitions as the session asks for."""
    return spread_input(table(spark, tables_dir, name).select(*cols))
