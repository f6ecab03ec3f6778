"""Small helpers shared by the tests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def texts(spark: SparkSession, values: list[str | None], column: str = "text") -> DataFrame:
    return spark.createDataFrame([(v,) for v in values], f"{column} string")


def as_dict(df: DataFrame, key: str = "word") -> dict:
    return {r[key]: tuple(v for k, v in r.asDict().items() if k != key) for r in df.collect()}


def multiset(df: DataFrame) -> list:
    return sorted((tuple(r) for r in df.collect()), key=repr)
