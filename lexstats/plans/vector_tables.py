"""Queries over the per-key vector tables ``count_vectors`` and ``weight_vectors``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexstats.functions.vectors import format_vector, vector_element, vector_length
from lexstats.operators.axes import principal_axes
from lexstats.operators.vectors import first_equal_ids, ragged_groups, vector_sums
from lexstats.plans.tables import table

COUNTS = "count_vectors"
WEIGHTS = "weight_vectors"
# The group holding vectors summed by the *_sum_all queries.
ALL_GROUP = "g-all"


def _unpack(df: DataFrame) -> DataFrame:
    return df.select(
        "vec_id",
        vector_length("vec").alias("n"),
        *[vector_element("vec", i).alias(f"e{i}") for i in range(3)],
    )


def unpack_long_vector(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``vec_id, n, e0, e1, e2`` of every count vector."""
    return _unpack(table(spark, tables_dir, COUNTS))


def unpack_double_vector(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``vec_id, n, e0, e1, e2`` of every weight vector, values bit-identical."""
    return _unpack(table(spark, tables_dir, WEIGHTS))


def format_long_vector(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``vec_id, vec_text``: count vectors as comma-separated integers."""
    return table(spark, tables_dir, COUNTS).select("vec_id", format_vector("vec").alias("vec_text"))


def format_double_vector(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``vec_id, vec_text``: weight vectors as comma-separated round-trip decimals."""
    return table(spark, tables_dir, WEIGHTS).select("vec_id", format_vector("vec").alias("vec_text"))


def long_vector_sum(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``group_key, vec``: exact position-wise sums of the count vectors per group."""
    return vector_sums(table(spark, tables_dir, COUNTS), ["group_key"], "vec", kind="long")


def double_vector_sum(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``group_key, vec``: IEEE position-wise sums of the weight vectors per group."""
    return vector_sums(table(spark, tables_dir, WEIGHTS), ["group_key"], "vec", kind="double")


def long_vector_sum_all(spark: SparkSession, tables_dir: str, group: str = ALL_GROUP) -> DataFrame:
    """``vec``: one row, the sum of the count vectors of one group."""
    rows = table(spark, tables_dir, COUNTS).where(F.col("group_key") == group)
    return vector_sums(rows, [], "vec", kind="long")


def double_vector_sum_all(spark: SparkSession, tables_dir: str, group: str = ALL_GROUP) -> DataFrame:
    """``vec``: one row, the sum of the weight vectors of one group."""
    rows = table(spark, tables_dir, WEIGHTS).where(F.col("group_key") == group)
    return vector_sums(rows, [], "vec", kind="double")


def ragged_vector_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``group_key, min_len, max_len, lengths, vectors`` of groups with unequal lengths."""
    return ragged_groups(table(spark, tables_dir, COUNTS), "group_key", "vec")


def long_vector_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``vec_id, first_equal_id``: smallest id among the count vectors equal to each."""
    return first_equal_ids(table(spark, tables_dir, COUNTS), "vec_id", "vec", kind="long")


def double_vector_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``vec_id, first_equal_id`` under IEEE comparison of the weight vectors."""
    return first_equal_ids(table(spark, tables_dir, WEIGHTS), "vec_id", "vec", kind="double")


def vector_principal_axes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``group_key, axis, variance, share, direction``: the three main directions of each group's weight vectors."""
    return principal_axes(table(spark, tables_dir, WEIGHTS), "group_key")
