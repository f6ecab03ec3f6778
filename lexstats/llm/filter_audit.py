"""What each quality filter removes, and what it only repeats, in every order the filters can run in.

A document is described by the set of filters it fails, so a corpus shrinks to
one counted row per part and set. A set is a row of a mask matrix (0 where a
filter fails the document, infinity elsewhere), an order a column of a matrix
of filter positions (the inverse of the permutation). Their min-plus product
is the step at which an order removes the set's documents; scattering the
counts to those steps gives every figure of every order at once.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexstats.llm.scratch import stored

#: The filters, in the order of their bits: too short, repetitive, shouting, holding markup characters, copied.
FILTERS = "ABCDE"
COPIED = 1 << FILTERS.index("E")
BETWEEN_WORDS = r"[\x20\x09-\x0D]+"
MARKUP = r"[#$%&*|]"
#: What is counted for each set of failed filters.
WEIGHTS = ["docs", "good", "toxic"]
RESULT = "part string, filter_order string, step int, kept long, removed long, redundant long, unique_fails long, good_lost long, toxic_lost long, shapley long"
_PARTS_AT_ONCE = 200


def failed_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``part, fails, docs, good, toxic``: documents of each source by the set of filters they fail.

    ``fails`` has one bit for each of ``FILTERS``. ``docs`` needs ``doc_id``,
    ``text`` and ``source`` (null counts as empty), ``labels`` needs ``doc_id``,
    ``quality`` and ``toxic``. Of identical texts only the one with the smallest id
    passes the last filter; a row that repeats an id with its text is a copy too.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("source", F.lit("")).alias("part"), F.coalesce("text", F.lit("")).alias("text"))
    split = rows.withColumn("words", F.array_remove(F.split("text", BETWEEN_WORDS), ""))
    n, distinct = F.size("words"), F.size(F.array_distinct("words"))
    capitals = F.length("text") - F.length(F.regexp_replace("text", "[A-Z]+", ""))
    conditions = [n < 50, 100 * distinct < 65 * n, 100 * capitals.cast("long") > 5 * F.length("text"), F.col("text").rlike(MARKUP)]
    fails = sum((F.when(c, 1 << i).otherwise(0) for i, c in enumerate(conditions)), F.lit(0))
    judged = split.select("doc_id", "part", fails.alias("fails"), F.unhex(F.sha2(F.col("text").cast("binary"), 256)).alias("text_key"))
    marks = labels.groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(*[F.max((F.col(c) == 1).cast("long")).alias(a) for c, a in [("quality", "good"), ("toxic", "toxic")]])
    marked = judged.join(marks, "doc_id", "left").select("doc_id", "part", "fails", "text_key", F.lit(1).cast("long").alias("docs"), *[F.coalesce(c, F.lit(0)).alias(c) for c in WEIGHTS[1:]])
    marked = stored(marked, "failed-filters")

    # Every row counts as a copy at first; the first row of each text is then moved over, so copies never meet in a join.
    first = marked.groupBy("text_key").agg(F.min(F.struct("doc_id", "part", "fails", *WEIGHTS)).alias("first")).select("first.*")
    moved = lambda df, bits, sign: df.select("part", (F.col("fails") + bits).alias("fails"), *[(sign * F.col(c)).alias(c) for c in WEIGHTS])
    counts = moved(marked, COPIED, 1).union(moved(first, COPIED, -1)).union(moved(first, 0, 1))
    return counts.groupBy("part", "fails").agg(*[F.sum(c).alias(c) for c in WEIGHTS])


def removal_steps(filters: int) -> tuple[np.ndarray, np.ndarray]:
    """All orders (orders x steps, the filter of each step) and the step at which each removes each set (sets x orders).

    A set that no filter of the order removes has the step ``filters``.
    """
    orders = np.array(list(permutations(range(filters))))
    position = np.argsort(orders, axis=1).T
    failing = np.arange(1 << filters)[:, None] >> np.arange(filters) & 1
    mask = np.where(failing == 1, 0, filters)
    return orders, np.minimum((mask[:, :, None] + position[None]).min(axis=1), filters)


def _figures(counts: np.ndarray, orders: np.ndarray, steps: np.ndarray) -> dict[str, np.ndarray]:
    """Figures (orders x steps) of one part from its counts (sets x weights)."""
    n = orders.shape[1]
    taken = np.zeros((len(orders), n + 1, counts.shape[1]), np.int64)
    np.add.at(taken, (np.arange(len(orders))[None], steps), counts[:, None])
    removed = taken[:, :n, 0]
    failing = np.arange(len(counts))[:, None] >> np.arange(n) & 1
    by_filter = np.zeros(n, np.int64)
    np.add.at(by_filter, orders, removed)
    return {
        "kept": counts[:, 0].sum() - removed.cumsum(axis=1),
        "removed": removed,
        "redundant": (failing * counts[:, :1]).sum(axis=0)[orders] - removed,
        "unique_fails": counts[1 << np.arange(n), 0][orders],
        "good_lost": taken[:, :n, 1],
        "toxic_lost": taken[:, :n, 2],
        "shapley": by_filter[orders],
    }


def _audits(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    n = len(FILTERS)
    orders, steps = removal_steps(n)
    names = np.repeat(["".join(FILTERS[f] for f in order) for order in orders], n)
    for batch in batches:
        for at in range(0, len(batch), _PARTS_AT_ONCE):
            found = []
            for part, sets in batch.iloc[at : at + _PARTS_AT_ONCE].itertuples(index=False):
                counts = np.zeros((1 << n, len(WEIGHTS)), np.int64)
                for row in sets:
                    counts[row["fails"]] = [row[c] for c in WEIGHTS]
                figures = {k: v.ravel() for k, v in _figures(counts, orders, steps).items()}
                found.append(pd.DataFrame({"part": part, "filter_order": names, "step": np.tile(np.arange(1, n + 1), len(orders)), **figures}))
            yield pd.concat(found)


def audit_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """One row per part, filter order and step, zeros included.

    ``part`` is a source; the filter of a step is that letter of
    ``filter_order``. Of the part's documents: ``kept`` after the step,
    ``removed`` by it, ``redundant`` (failing its filter but removed earlier),
    ``unique_fails`` (failing no other filter), ``good_lost`` and ``toxic_lost``
    (removed here and labelled so), and ``shapley``, what the filter removes
    summed over all orders. An empty table gives no rows.
    """
    # At most one entry for each set of filters, whatever the size of the part.
    sets = failed_filters(docs, labels).groupBy("part").agg(F.collect_list(F.struct("fails", *WEIGHTS)).alias("sets"))
    return sets.mapInPandas(_audits, RESULT)
