"""Statistics on storage: the jobs' text output and a typed columnar form.

Text output is a folder of part files with one line per word::

    word<TAB>para_count,total_count,sum_squares,mean,variance

Writing refuses an existing folder. Reading parses every line and keeps the
well-formed ones; ``read_stats_lines`` returns the raw lines (with their file
name) for callers that want to quarantine the rest.

The typed form is Parquet with a fixed schema, read back with that schema so
types never drift between writers.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lexstats.functions.stats import stats_line
from lexstats.operators.validation import valid_stat_lines
from lexstats.sources.text_files import listed_lines

_MARK = "\ufeff"
# The lower bits of Spark's increasing ids count the rows of a task, which writes one file.
_ROW_IN_FILE = (1 << 33) - 1

STATISTICS_SCHEMA = T.StructType(
    [
        T.StructField("word", T.StringType()),
        T.StructField("para_count", T.LongType()),
        T.StructField("total_count", T.LongType()),
        T.StructField("sum_squares", T.LongType()),
        T.StructField("mean", T.DoubleType()),
        T.StructField("variance", T.DoubleType()),
    ]
)

SAVED_STATS_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.LongType()),
        T.StructField("word", T.StringType()),
        T.StructField("para_count", T.LongType()),
        T.StructField("total_count", T.LongType()),
        T.StructField("sum_squares", T.LongType()),
        T.StructField("mean", T.DoubleType()),
        T.StructField("variance", T.DoubleType()),
        T.StructField("saved_at", T.TimestampType()),
    ]
)


def stats_lines(stats: DataFrame) -> DataFrame:
    """``word, line`` for each statistics row, the line as the jobs write it."""
    return stats.select("word", stats_line().alias("line"))


def write_stats_text(stats: DataFrame, path: str, files: int | None = None, sort_within: bool = False) -> None:
    """Write statistics as text lines into a new folder; fail if it exists.

    ``files`` fixes the number of part files (words are hash-partitioned
    into them); ``sort_within`` orders each file by the word's bytes.
    """
    lines = stats_lines(stats)
    if files is not None:
        lines = lines.repartition(files, "word")
    if sort_within:
        lines = lines.sortWithinPartitions("word")
    # Readers drop one byte-order mark from the start of a file, so a first word that begins with one gets another.
    first = F.monotonically_increasing_id().bitwiseAND(_ROW_IN_FILE) == 0
    marked = F.when(first & F.col("line").startswith(_MARK), F.concat(F.lit(_MARK), "line")).otherwise(F.col("line"))
    lines.select(marked.alias("line")).write.mode("errorifexists").text(path)


def read_stats_lines(spark: SparkSession, paths: str | Iterable[str], run_id: int | None = None) -> DataFrame:
    """Raw lines of text output folders: ``run_id, part_file, line``."""
    return listed_lines(
        spark,
        paths,
        F.lit(run_id).cast("bigint").alias("run_id"),
        F.col("_metadata.file_name").alias("part_file"),
        F.col("value").alias("line"),
    )


def read_stats_text(spark: SparkSession, paths: str | Iterable[str], run_id: int | None = None) -> DataFrame:
    """Typed statistics of the well-formed lines of text output folders."""
    return valid_stat_lines(read_stats_lines(spark, paths, run_id), keep=["run_id", "part_file"])


def save_stats(stats: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Store typed statistics as Parquet."""
    stats.write.mode(mode).parquet(path)


def load_stats(spark: SparkSession, path: str, schema: T.StructType = SAVED_STATS_SCHEMA) -> DataFrame:
    """Load typed statistics stored by ``save_stats`` with a fixed schema."""
    return spark.read.schema(schema).parquet(path)
