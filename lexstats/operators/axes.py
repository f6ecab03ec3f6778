"""Principal axes: the main directions in which the vectors of a group vary.

Vectors are centred on their group's mean first, which keeps the sums of
products exact enough however far from zero the group lies. The products are
summed where the rows lie, so a very large group is spread over many tasks, and
those sums are added up position by position like any other vectors. What is
left for each group is one matrix as wide as its vectors.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexstats.operators.vectors import vector_sums
from lexstats.session import new_work_dir

#: Numbers that a task gathers before it passes its sums on.
_VALUES = 1_000_000
#: An axis with less than this share of all variance is noise.
LEAST_SHARE = 1e-9


def _products(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Number, sum and sum of products of the vectors that a batch has of each group, as one vector."""
    for batch in batches:
        keys, vecs, held = [], [], 0
        for key, centred in batch.groupby("key", dropna=False)["centred"]:
            x = np.stack(centred.to_numpy())
            keys.append(key)
            vecs.append(np.concatenate([[len(x)], x.sum(axis=0), (x.T @ x).ravel()]))
            held += len(vecs[-1])
            if held > _VALUES:
                yield pd.DataFrame({"key": keys, "vec": vecs})
                keys, vecs, held = [], [], 0
        yield pd.DataFrame({"key": keys, "vec": vecs})


def _axes(most: int) -> Callable:
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = []
            for key, vec in zip(batch["key"], batch["vec"]):
                width = int(round((np.sqrt(4 * len(vec) - 3) - 1) / 2))
                mean = vec[1 : width + 1] / vec[0]
                values, directions = np.linalg.eigh(vec[width + 1 :].reshape(width, width) / vec[0] - np.outer(mean, mean))
                whole = values.sum()
                for axis in range(1, min(most, width) + 1):
                    if values[-axis] > LEAST_SHARE * whole:
                        found.append((key, axis, values[-axis], values[-axis] / whole, directions[:, -axis]))
            yield pd.DataFrame(found, columns=["key", "axis", "variance", "share", "direction"])

    return run


def principal_axes(df: DataFrame, key: str, vec: str = "vec", axes: int = 3) -> DataFrame:
    """``key, axis, variance, share, direction``: up to ``axes`` main directions of each group, widest first.

    ``variance`` is the eigenvalue of the population covariance matrix and
    ``share`` its part of them all; ``direction`` has length 1 and either sign.
    NULL vectors and those holding NaN or an infinity take no part. Groups whose
    vectors differ in length or are all equal have no rows.
    """
    finite = ~F.exists(vec, lambda x: F.isnan(x) | (F.abs(x) == float("inf")))
    usable = df.select(F.col(key).alias("key"), F.col(vec).alias("vec")).where(F.col("vec").isNotNull() & (F.size(vec) > 0)).where(finite)
    counted = usable.select("key", F.concat(F.array(F.lit(1.0)), "vec").alias("vec"))
    sums = vector_sums(counted, ["key"], "vec", "double").where(F.col("vec").isNotNull()).withColumnRenamed("vec", "sums")
    varied = usable.groupBy("key").agg(F.min("vec").alias("low"), F.max("vec").alias("high")).where("low < high").select("key")
    # Stored, so that the join can split a group that holds a large share of all rows.
    path = new_work_dir(df.sparkSession, "vector-means")
    sums.join(varied, "key").write.parquet(path)
    means = df.sparkSession.read.parquet(path)
    count = F.get("sums", F.lit(0))
    centred = F.zip_with("vec", F.slice("sums", 2, F.size("vec")), lambda x, total: x - total / count)
    dealt = usable.join(means, "key").select("key", centred.alias("centred"))
    products = dealt.mapInPandas(_products, "key string, vec array<double>")
    return vector_sums(products, ["key"], "vec", "double").mapInPandas(_axes(axes), "key string, axis bigint, variance double, share double, direction array<double>").withColumnRenamed("key", key)
