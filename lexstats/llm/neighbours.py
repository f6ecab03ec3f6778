"""Approximate nearest neighbours by cosine with a forest of random-projection trees.

The trees are fitted on a bounded sample: every node splits the sample at the
median along a random direction. All vectors are then put into one leaf of
each tree. A query walks the whole forest through one priority queue that
opens the branch with the smallest distance to cross next, until it has the
leaves it may visit. Only there are vectors compared, exactly, on the original
values. Leaves that hold very many vectors are dealt into blocks.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lexstats.llm.scratch import stored

TREES = 4
DEPTH = 6
#: Vectors that the trees are fitted on (about so many at most), and the least of them in a leaf; fewer than LEAST are one leaf.
SAMPLE = 8000
LEAST_IN_LEAF = 125
LEAST = 2000
#: Share of all leaves of the forest that a query visits.
SHARE = 0.3
BLOCK = 20_000


class Forest:
    def __init__(self, sample: np.ndarray, trees: int, depth: int, seed: int = 3):
        rng = np.random.default_rng(seed)
        self.trees, self.depth = trees, depth
        inner = 2**depth - 1
        self.directions = rng.normal(size=(trees, inner, sample.shape[1]))
        self.directions /= np.linalg.norm(self.directions, axis=2, keepdims=True)
        self.cuts = np.zeros((trees, inner))
        for t in range(trees):
            node = np.zeros(len(sample), np.int64)
            for n in range(inner):
                here = np.flatnonzero(node == n)
                along = sample[here] @ self.directions[t, n]
                self.cuts[t, n] = np.median(along) if len(here) else 0.0
                node[here] = 2 * n + 1 + (along > self.cuts[t, n])

    def leaves(self, unit: np.ndarray) -> np.ndarray:
        """Number of each vector's leaf in each tree."""
        node = np.zeros((len(unit), self.trees), np.int64)
        for _ in range(self.depth):
            for t in range(self.trees):
                n = node[:, t]
                node[:, t] = 2 * n + 1 + (np.einsum("ij,ij->i", unit, self.directions[t, n]) > self.cuts[t, n])
        return node - (2**self.depth - 1) + np.arange(self.trees) * 2**self.depth

    def visited(self, unit: np.ndarray, count: int) -> list[int]:
        """The first ``count`` leaves that one queue over all trees reaches from a vector."""
        inner = 2**self.depth - 1
        far = self.directions.reshape(-1, unit.shape[0]) @ unit - self.cuts.ravel() if inner else np.zeros(0)
        waiting, found = [(-np.inf, t, 0) for t in range(self.trees)], []
        while waiting and len(found) < count:
            crossed, t, n = heapq.heappop(waiting)
            if n >= inner:
                found.append(n - inner + t * 2**self.depth)
                continue
            side = far[t * inner + n]
            heapq.heappush(waiting, (max(crossed, side), t, 2 * n + 1))
            heapq.heappush(waiting, (max(crossed, -side), t, 2 * n + 2))
        return found


def _unit(vectors: pd.Series) -> np.ndarray:
    x = np.array(vectors.tolist(), np.float64)
    x /= np.abs(x).max(axis=1, keepdims=True)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def _nearest(k: int):
    def run(stored_rows: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        if stored_rows.empty or queries.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        ids, there = stored_rows["vec_id"].to_numpy(), _unit(stored_rows["vector"])
        out = []
        for low in range(0, len(queries), 256):
            part = queries.iloc[low : low + 256]
            own = _unit(part["asked"])
            rough = own @ there.T
            rough[part["query_id"].to_numpy()[:, None] == ids[None, :]] = -np.inf
            least = np.partition(rough, -k, axis=1)[:, -k] if len(ids) > k else np.full(len(part), -2.0)
            for q, query in enumerate(part["query_id"]):
                near = np.flatnonzero(rough[q] >= max(least[q] - 1e-9, -2.0))
                # Summed the same way for every vector, so that equal vectors tie exactly.
                score = (there[near] * own[q]).sum(axis=1)
                best = np.lexsort((ids[near], -score))[:k]
                out.append(pd.DataFrame({"query_id": query, "vec_id": ids[near][best], "score": score[best]}))
        return pd.concat(out)

    return run


def nearest_neighbours(vectors: DataFrame, is_query, k: int = 5, id_col: str = "vec_id", vector_col: str = "embedding", share: float = SHARE, block: int = BLOCK) -> DataFrame:
    """The ``k`` nearest vectors found for each row where the condition ``is_query`` holds: ``query_id, rank, vec_id, score``.

    ``score`` is the cosine in double precision; ties go to the smaller id.
    Vectors that are null, zero or empty, hold null or non-finite components,
    or differ in length from most of the sample take no part. Rows repeating
    an id count once. A table without usable vectors gives no rows.
    """
    x = F.col(vector_col).cast("array<double>")
    rows = vectors.select(F.col(id_col).cast("long").alias("vec_id"), x.alias("vector"), is_query.alias("asks"))
    odd = lambda v: v.isNull() | F.isnan(v) | (F.abs(v) == float("inf"))
    rows = rows.where(F.col("vector").isNotNull() & ~F.exists("vector", odd) & F.exists("vector", lambda v: v != 0))
    step = -(-rows.count() // SAMPLE) or 1
    chosen = rows.where(F.pmod(F.xxhash64("vec_id"), F.lit(step)) == 0).select("vec_id", "vector").collect()
    sample = [r["vector"] for r in sorted(chosen)]
    if not sample:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    width = int(np.bincount([len(v) for v in sample]).argmax())
    sample = [v for v in sample if len(v) == width]
    depth = min(DEPTH, int(np.log2(len(sample) / LEAST_IN_LEAF))) if len(sample) >= LEAST else 0
    forest = Forest(_unit(pd.Series(sample)), TREES if depth else 1, depth)
    count = max(1, round(share * forest.trees * 2**depth))

    def index(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            for low in range(0, len(part), 2000):
                own = part.iloc[low : low + 2000]
                unit = _unit(own["vector"])
                visits = [forest.visited(u, count) if asks else None for u, asks in zip(unit, own["asks"])]
                yield own.assign(leaves=list(forest.leaves(unit)), visits=visits)[["vec_id", "vector", "leaves", "visits"]]

    indexed = stored(rows.where(F.size("vector") == width).mapInPandas(index, "vec_id long, vector array<double>, leaves array<long>, visits array<long>"), "vector-leaves")
    sizes = indexed.select(F.explode("leaves").alias("leaf")).groupBy("leaf").agg(F.ceil(F.count(F.lit(1)) / F.lit(block)).cast("int").alias("blocks"))
    sizes = F.broadcast(stored(sizes, "leaf-sizes"))  # a row for each leaf of the forest
    placed = indexed.select("vec_id", "vector", F.explode("leaves").alias("leaf")).join(sizes, "leaf").withColumn("block", F.pmod(F.xxhash64("vec_id"), F.col("blocks")).cast("int"))
    asked = indexed.where("visits is not null").select(F.col("vec_id").alias("query_id"), F.col("vector").alias("asked"), F.explode("visits").alias("leaf")).join(sizes, "leaf")
    asked = asked.withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    placed, asked = placed.select("vec_id", "vector", "leaf", "block"), asked.select("query_id", "asked", F.col("leaf").alias("in_leaf"), F.col("block").alias("in_block"))
    found = placed.groupBy("leaf", "block").cogroup(asked.groupBy("in_leaf", "in_block")).applyInPandas(_nearest(k), "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score")).withColumn("rank", F.row_number().over(order))
    return ranked.where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
