"""How far the sources of each language differ in their words, in exact whole numbers.

Every task counts the terms of its documents by language and source, and only
these counts are shuffled. Each language has a vocabulary of its own: all terms
found in enough of its documents, without a limit on their number. The sums
become smoothed shares in billionths, and sources are compared block by block
of the vocabulary, from the terms that they hold and one common share for all
that they lack.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lexstats.llm.scratch import stored

#: UTF-8 bytes of terms in lower case, all others as spaces; terms are runs of A-Z, a-z and everything outside ASCII.
TERM_BYTES = bytes(b if b > 127 or chr(b).isalpha() else 32 for b in bytes(range(256)).lower())
SCALE = 1_000_000_000
MIN_DOCS = 30
#: Different terms that a task counts before it hands their counts on.
HELD_TERMS = 500_000
#: Terms that one comparison of a language's sources takes.
BLOCK = 1024


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``lang, source, term, count, docs`` of a task's documents; every source has a row for the empty term, too."""
    counts, docs = defaultdict(Counter), defaultdict(Counter)

    def found() -> Iterator[pa.RecordBatch]:
        for (lang, source), held in counts.items():
            size, holding = len(held), [docs[lang, source][t] for t in held]
            yield pa.RecordBatch.from_pydict({"lang": [lang] * size, "source": [source] * size, "term": list(held), "count": list(held.values()), "docs": holding})
        counts.clear()
        docs.clear()

    for batch in batches:
        for lang, source, text in zip(*(c.to_pylist() for c in batch.columns)):
            terms = text.translate(TERM_BYTES).split()
            counts[lang, source][b""] += 1
            counts[lang, source].update(terms)
            docs[lang, source].update(set(terms))
        if sum(map(len, counts.values())) > HELD_TERMS:
            yield from found()
    yield from found()


def term_counts(docs: DataFrame, min_docs: int = MIN_DOCS) -> tuple[DataFrame, DataFrame]:
    """Groups ``lang, source, total`` and their term counts ``lang, source, at, term, count``.

    ``total`` sums a group's counts; groups without terms have 0. ``at`` is the
    term's number in the vocabulary of all languages.
    """
    lang, source, text = (F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source", "text"))
    found = docs.select(lang, source, text.cast("binary").alias("text")).mapInArrow(_count_terms, "lang string, source string, term binary, count long, docs long")
    sums = found.groupBy("lang", "source", F.col("term").cast("string").alias("term")).agg(F.sum("count").alias("count"), F.sum("docs").alias("docs"))
    sums = stored(sums, "all-terms")
    is_term = F.col("term") != ""
    vocabulary = sums.where(is_term).groupBy("lang", "term").agg(F.sum("docs").alias("docs")).where(F.col("docs") >= min_docs)
    # Stored, so that every use sees the same numbers.
    vocabulary = stored(vocabulary.select("lang", "term", F.monotonically_increasing_id().alias("at")), "vocabulary")
    counts = stored(sums.join(vocabulary, ["lang", "term"]).select("lang", "source", "at", "term", "count"), "source-terms")
    totals = counts.groupBy("lang", "source").agg(F.sum("count").alias("total"))
    groups = sums.where(~is_term).select("lang", "source").join(totals, ["lang", "source"], "left").na.fill(0, ["total"])
    return stored(groups, "source-totals"), counts


def _share(count: Column, total: Column, terms: Column) -> Column:
    """``1 + floor(SCALE * (count + 5) / (total + 5 * terms))``, exact beyond 64 bits."""
    wide = lambda c: c.cast("decimal(20,0)")
    scaled = wide(count + 5) * F.lit(SCALE).cast("decimal(10,0)")
    parts = F.greatest(total + 5 * terms, F.lit(1)).cast("decimal(20,0)")
    return F.call_function("div", scaled, parts) + 1


def _distances(cells: pd.DataFrame) -> pd.DataFrame:
    """Differences between all sources of a language, summed over one block of its terms.

    The row of a source without a term (``at`` below 0) holds its share of every term that it lacks.
    """
    absent = cells[cells["at"] < 0].sort_values("source")
    held = cells[cells["at"] >= 0]
    names = absent["source"].to_numpy()
    term, terms = pd.factorize(held["at"])
    shares = np.tile(absent["share"].to_numpy(np.int64), (len(terms), 1))
    shares[term, pd.Index(names).get_indexer(held["source"])] = held["share"]
    found = []
    for i, name in enumerate(names):
        apart = np.abs(shares - shares[:, i : i + 1]).sum(axis=0)
        others = np.arange(len(names)) != i
        found.append(pd.DataFrame({"lang": absent["lang"].iloc[0], "source": name, "item": names[others], "value": apart[others]}))
    return pd.concat(found)


def source_divergence(docs: DataFrame, min_docs: int = MIN_DOCS, top: int = 50) -> DataFrame:
    """``lang, source, part, item, value, rank``: what sets each source of a language apart.

    Part ``pair`` has a row for each other source of the language with the sum
    of all differences between their term shares, part ``term`` the ``top``
    terms more frequent in the source than in its language with the difference.
    Shares are smoothed and in billionths; ranks go by falling value, then by
    the item's bytes. Null text, lang and source count as empty; a language
    without terms in ``min_docs`` documents has pairs of value 0. Repeated rows
    count again. An empty table gives no rows.
    """
    groups, counts = term_counts(docs, min_docs)
    spoken = counts.groupBy("lang", "at").agg(F.sum("count").alias("lang_count"))
    spoken = stored(spoken, "language-terms")
    sizes = spoken.groupBy("lang").agg(F.count(F.lit(1)).alias("terms"), F.sum("lang_count").alias("lang_total"))
    groups = stored(groups.join(sizes, "lang", "left").na.fill(0, ["terms", "lang_total"]), "sized-sources")
    shares = counts.join(groups, ["lang", "source"]).withColumn("share", _share(F.col("count"), F.col("total"), F.col("terms")))
    shares = stored(shares, "term-shares")

    block = F.floor(F.col("at") / BLOCK).alias("block")
    blocks = spoken.select("lang", block).union(groups.select("lang", F.lit(-1).cast("long"))).distinct()
    lacking = groups.join(blocks, "lang").select("lang", "block", "source", F.lit(-1).cast("long").alias("at"), _share(F.lit(0), F.col("total"), F.col("terms")).alias("share"))
    cells = shares.select("lang", block, "source", "at", "share").union(lacking)
    pairs = cells.groupBy("lang", "block").applyInPandas(_distances, "lang string, source string, item string, value long")
    pairs = pairs.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))

    usual = _share(F.col("lang_count"), F.col("lang_total"), F.col("terms"))
    typical = shares.join(spoken, ["lang", "at"]).select("lang", "source", F.col("term").alias("item"), (F.col("share") - usual).alias("value")).where("value > 0")
    by_value = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    ranked = lambda df, part: df.select("lang", "source", F.lit(part).alias("part"), "item", "value", F.row_number().over(by_value).alias("rank"))
    return ranked(pairs, "pair").union(ranked(typical, "term").where(F.col("rank") <= top))
