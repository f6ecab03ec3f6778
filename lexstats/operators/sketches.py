"""Approximate counting: vocabulary size and frequent words.

* Distinct words use Spark's HyperLogLog sketch aggregate
  (``hll_sketch_agg``). Each task builds a fixed-size sketch of the words it
  sees and only sketches are shuffled, so the cost does not depend on the
  vocabulary. Sketches are binary values that can be stored and unioned later.
* Frequent words use Spark's summary of frequent items
  (``approx_top_k_accumulate``): a fixed number of words with counts, which
  merges across tasks and runs without ever grouping all words.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Values held by a summary of frequent items, the most that Spark allows.
TRACKED_ITEMS = 1_000_000
# lg of the HyperLogLog register count: 2^16 registers, about 0.4% error.
DEFAULT_HLL_LG_K = 16


# Sketches of the scan tasks are first merged within this many buckets of tasks.
MERGE_BUCKETS = 256
_MERGE = "__lexstats_merge"


def _merged(sketches: DataFrame, keys: list[str]) -> DataFrame:
    return sketches.groupBy(*keys).agg(F.hll_union_agg("sketch", True).alias("sketch"))


def distinct_sketches(df: DataFrame, item: str = "word", by: Sequence[str] | None = None, lg_k: int = DEFAULT_HLL_LG_K) -> DataFrame:
    """Mergeable HyperLogLog sketches of ``item`` per ``by`` group (column ``sketch``).

    Merged in two steps, so that no task gets a sketch from every scan task.
    """
    keys = list(by or [])
    spread = df.select(*keys, item, (F.spark_partition_id() % MERGE_BUCKETS).alias(_MERGE))
    return _merged(spread.groupBy(*keys, _MERGE).agg(F.hll_sketch_agg(F.col(item), lg_k).alias("sketch")), keys)


def _estimated(sketches: DataFrame, keys: list[str]) -> DataFrame:
    return sketches.select(*keys, F.round(F.hll_sketch_estimate("sketch")).cast("bigint").alias("vocabulary_estimate"))


def distinct_estimate(df: DataFrame, item: str = "word", by: Sequence[str] | None = None, lg_k: int = DEFAULT_HLL_LG_K) -> DataFrame:
    """Estimated number of distinct ``item`` values per ``by`` group, as BIGINT."""
    keys = list(by or [])
    sketches = distinct_sketches(df, item, keys, lg_k)
    return _estimated(sketches, keys) if keys else sketches.select(F.coalesce(F.round(F.hll_sketch_estimate("sketch")), F.lit(0)).cast("bigint").alias("vocabulary_estimate"))


def union_distinct_sketches(sketches: DataFrame, by: Sequence[str] | None = None) -> DataFrame:
    """Union sketches per ``by`` group, in two steps, and estimate the distinct count."""
    keys = list(by or [])
    spread = sketches.select(*keys, "sketch", (F.spark_partition_id() % MERGE_BUCKETS).alias(_MERGE))
    return _estimated(_merged(_merged(spread, [*keys, _MERGE]), keys), keys)


def frequent_sketches(df: DataFrame, item: str = "word") -> DataFrame:
    """Mergeable summaries (column ``sketch``) of the most frequent ``item`` values, of a size that never grows.

    A summary holds at most ``TRACKED_ITEMS`` values with their counts; when it
    is full, small counts make room. Each bucket of tasks gives one summary.
    """
    spread = df.select(item, (F.spark_partition_id() % MERGE_BUCKETS).alias(_MERGE))
    return spread.groupBy(_MERGE).agg(F.expr(f"approx_top_k_accumulate({item}, {TRACKED_ITEMS})").alias("sketch")).select("sketch")


def frequent_items(sketches: DataFrame, item: str = "word") -> DataFrame:
    """``item, estimate`` of the values that the united summaries still hold.

    An estimate is never below the true count, and above it by at most 1.7
    millionths of the number of rows summarised. A value that was dropped has
    fewer rows than that.
    """
    united = sketches.where(F.col("sketch").isNotNull()).agg(F.expr(f"approx_top_k_combine(sketch, {TRACKED_ITEMS})").alias("sketch"))
    held = united.select(F.expr(f"inline(approx_top_k_estimate(sketch, {TRACKED_ITEMS}))").alias(item, "estimate"))
    return held
