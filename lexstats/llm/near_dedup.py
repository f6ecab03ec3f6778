"""Near-duplicate documents by SuperMinHash signatures, banding, exact verification and union-find.

1. Each text becomes its set of distinct word shingles and a SuperMinHash
   signature: every shingle gives the signature's places the ranks of a random
   permutation plus a random fraction, a place keeps its smallest value, and a
   text stops as soon as no later rank could lower any place.
2. Texts with the same set are one class from here on. Classes agreeing in a
   whole band of signature values are neighbours; connected neighbours form a
   family. With 45 bands of 6 values a pair at similarity 0.8 is missed with a
   chance of one in a million, at higher similarities far less.
3. The words of a family meet again and links are confirmed on the full sets.
   In a family too large for one task, texts first meet the smallest text they
   share a band with, which connects most of a large group of copies. Only
   what is still outside the family's largest component is then compared with
   all the rest, block by block.
4. Confirmed links are joined into components.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexstats.llm.components import connected_components
from lexstats.llm.scratch import stored, texts
from lexstats.llm.shingles import mix, shingle_sets

BANDS = 45
ROWS = 6
PLACES = BANDS * ROWS
_PERMUTATIONS = 4096
#: Characters of text that one verification task takes from each of its two blocks.
BLOCK_CHARS = 8_000_000


def _permutations() -> np.ndarray:
    """A fixed table of random permutations; a shingle takes the one its hash names."""
    rng = np.random.default_rng(20)
    return rng.permuted(np.tile(np.arange(PLACES, dtype=np.uint16), (_PERMUTATIONS, 1)), axis=1)


def super_minhash(values: np.ndarray, offsets: np.ndarray, permutations: np.ndarray) -> np.ndarray:
    """Signatures (texts x PLACES, 16 bits a value) of the sets that ``offsets`` cut ``values`` into."""
    texts_n = len(offsets) - 1
    best = np.full(texts_n * PLACES, np.iinfo(np.uint64).max, np.uint64)
    owner = np.repeat(np.arange(texts_n), np.diff(offsets))
    own = (values % np.uint64(_PERMUTATIONS)).astype(np.int64)
    rank = 0
    while len(values) and rank < PLACES:
        fraction = mix(values + np.uint64(rank + 1)) >> np.uint64(10)
        place = owner * PLACES + permutations[own, rank]
        np.minimum.at(best, place, (np.uint64(rank) << np.uint64(54)) | fraction)
        rank += 1
        # Values of later ranks are larger than every filled place: a text without gaps is done.
        open_text = (best.reshape(texts_n, PLACES) == np.iinfo(np.uint64).max).any(axis=1)
        live = open_text[owner]
        if not live.all():
            values, owner, own = values[live], owner[live], own[live]
    return (mix(best) >> np.uint64(48)).astype(np.uint16).reshape(texts_n, PLACES)


def band_keys(signatures: np.ndarray) -> np.ndarray:
    """One 64-bit key for each band of each signature; equal keys mean equal values in that band."""
    keys = mix(np.arange(1, BANDS + 1, dtype=np.uint64))[None, :].repeat(len(signatures), axis=0)
    values = signatures.reshape(-1, BANDS, ROWS).astype(np.uint64)
    for i in range(ROWS):
        keys = mix(keys * np.uint64(31) + values[:, :, i])
    return keys


def _features(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = _permutations()
        for whole in batches:
            for at in range(0, whole.num_rows, 2000):
                batch = whole.slice(at, 2000)
                values, offsets = shingle_sets(batch.column("text"), size)
                keys = band_keys(super_minhash(values, offsets, table))
                n = np.diff(offsets)
                # Two 64-bit sums over a set name it; a set is empty only where n is 0.
                totals = [np.concatenate([[np.uint64(0)], np.cumsum(mix(values ^ np.uint64(seed)))]) for seed in (1, 2)]
                sums = [(t[offsets[1:]] - t[offsets[:-1]]).view(np.int64) for t in totals]
                ends = pa.array((np.arange(len(n) + 1) * BANDS).astype(np.int32))
                bands = pa.ListArray.from_arrays(ends, pa.array(keys.ravel().view(np.int64)))
                yield pa.record_batch([batch.column("doc_id"), pa.array(n.astype(np.int64)), pa.array(sums[0]), pa.array(sums[1]), bands], names=["doc_id", "n_shingles", "set_a", "set_b", "bands"])

    return run


def _linked(size: int, similarity: int):
    """Finds, among the texts of one task, the links of at least ``similarity`` percent, as a forest."""

    def run(group: pd.DataFrame) -> pd.DataFrame:
        group = group.drop_duplicates("doc_id").sort_values("doc_id", ignore_index=True)
        values, offsets = shingle_sets(pa.array(group["text"], pa.large_string()), size)
        n, ids = np.diff(offsets), group["doc_id"].to_numpy()
        owner = np.repeat(np.arange(len(ids)), n)
        # Texts by shingle; what only one text has can't be shared.
        names, shingle, copies = np.unique(values, return_inverse=True, return_counts=True)
        order = np.argsort(shingle, kind="stable")
        starts, posted = np.concatenate([[0], np.cumsum(copies)]), owner[order]
        shared = copies[shingle] > 1
        top, waiting = np.arange(len(ids)), np.ones(len(ids), bool)
        for root in range(len(ids)):
            if not waiting[root]:
                continue
            waiting[root], reached = False, [root]
            while reached:
                x = reached.pop()
                mine = shingle[offsets[x] : offsets[x + 1]][shared[offsets[x] : offsets[x + 1]]]
                if not len(mine):
                    continue
                both = np.bincount(np.concatenate([posted[starts[s] : starts[s + 1]] for s in mine]), minlength=len(ids))
                near = np.flatnonzero(waiting & (100 * both >= similarity * (n + n[x] - both)))
                waiting[near] = False
                top[near] = root
                reached.extend(near)
        found = top != np.arange(len(ids))
        return pd.DataFrame({"a": ids[found], "b": ids[top[found]]})

    return run


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", size: int = 5, similarity: int = 80, block_chars: int = BLOCK_CHARS) -> DataFrame:
    """One row per document: ``doc_id, n_shingles, component_id, kept``.

    Documents are linked when their sets of distinct ``size``-word shingles
    have at least ``similarity`` percent of their union in common;
    ``component_id`` is the smallest id that links lead to, and only that
    document is ``kept``. Words are lower-cased (A-Z) runs without white space.
    Null, empty and blank texts have no shingles and are linked with nothing.
    Rows repeating an id with the same text give equal rows. An empty table
    gives no rows.
    """
    rows = texts(docs, id_col, text_col)
    features = stored(rows.mapInArrow(_features(size), "doc_id long, n_shingles long, set_a long, set_b long, bands array<long>"), "shingle-features")
    key = ["n_shingles", "set_a", "set_b"]
    # The bands follow from the set; as a key they come along without a join.
    classes = features.where("n_shingles > 0").groupBy(*key, "bands").agg(F.min("doc_id").alias("first_id"), F.count(F.lit(1)).alias("copies"))
    classes = stored(classes, "shingle-classes")
    bands = classes.select(F.col("first_id").alias("doc_id"), F.explode("bands").alias("key"))
    pivots = bands.groupBy("key").agg(F.min("doc_id").alias("pivot"), F.max("doc_id").alias("last")).where("pivot < last")
    neighbours = bands.join(stored(pivots.select("key", "pivot"), "band-pivots"), "key").where("doc_id <> pivot")
    neighbours = stored(neighbours.select("doc_id", "pivot"), "band-neighbours")
    families = connected_components(neighbours.toDF("a", "b"))

    links = _family_links(rows, families, neighbours, size, similarity, block_chars)
    components = connected_components(links)
    merged = classes.join(components, classes.first_id == components.node, "left").where("copies > 1 or component < first_id")
    merged = stored(merged.select(*key, F.coalesce("component", "first_id").alias("component_id")), "near-classes")
    component = F.coalesce("component_id", "doc_id")
    return features.join(merged, key, "left").select("doc_id", "n_shingles", component.alias("component_id"), (F.col("doc_id") == component).alias("kept"))


def _chars() -> Column:
    return F.sum(F.length("text") + 64)


def _links(tasks: DataFrame, keys: list[str], size: int, similarity: int) -> DataFrame:
    return tasks.groupBy(*keys).applyInPandas(_linked(size, similarity), "a long, b long")


def _family_links(rows: DataFrame, families: DataFrame, neighbours: DataFrame, size: int, similarity: int, block_chars: int) -> DataFrame:
    """Confirmed links ``a, b`` inside the families ``node, component``; enough of them to connect what is linked."""
    members = families.join(rows.withColumnRenamed("doc_id", "node"), "node").select(F.col("node").alias("doc_id"), F.col("component").alias("family"), "text")
    members = stored(members, "family-texts")
    # Sizes are stored so that joins with them can split a large family.
    sizes = stored(members.groupBy("family").agg(_chars().alias("chars")), "family-sizes")
    trays = int((sizes.agg(F.sum("chars")).first()[0] or 0) // (block_chars // 8)) + 1
    small = members.join(sizes.where(F.col("chars") <= block_chars), "family").withColumn("tray", F.pmod(F.xxhash64("family"), F.lit(trays)))
    links = _links(small.select("doc_id", "text", "tray"), ["tray"], size, similarity)
    large = sizes.where(F.col("chars") > block_chars).select("family")
    if large.isEmpty():
        return links
    members = members.join(large, "family")
    first = _pivot_links(members, neighbours, size, similarity, block_chars, trays)
    return links.union(first).union(_remaining_links(members, first, size, similarity, block_chars))


def _pivot_links(members: DataFrame, neighbours: DataFrame, size: int, similarity: int, block_chars: int, trays: int) -> DataFrame:
    """Links among the texts that share their smallest pivot; every block of them holds the pivot's text too."""
    nests = neighbours.groupBy("doc_id").agg(F.min("pivot").alias("nest"))
    members = stored(members.join(nests, "doc_id", "left").select("doc_id", "text", F.coalesce("nest", "doc_id").alias("nest")), "pivot-texts")
    blocks = F.ceil(_chars() / F.lit(block_chars)).cast("int")
    sizes = stored(members.groupBy("nest").agg(blocks.alias("blocks")), "pivot-sizes")
    tray = F.when(F.col("blocks") > 1, F.col("nest")).otherwise(-1 - F.pmod(F.xxhash64("nest"), F.lit(trays))).alias("tray")
    placed = members.join(sizes, "nest").select("doc_id", "text", tray, F.pmod(F.xxhash64("doc_id"), "blocks").cast("int").alias("block"))
    pivots = members.drop("nest").join(sizes, F.col("doc_id") == F.col("nest"))
    pivots = pivots.select("doc_id", "text", tray, F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"))
    return stored(_links(placed.union(pivots), ["tray", "block"], size, similarity), "pivot-links")


def _remaining_links(members: DataFrame, first: DataFrame, size: int, similarity: int, block_chars: int) -> DataFrame:
    """Links of the texts outside each family's largest component so far, with each other and with that component."""
    known = connected_components(first)
    members = members.join(known, members.doc_id == known.node, "left").select("doc_id", "family", "text", F.coalesce("component", "doc_id").alias("component"))
    members = stored(members, "component-texts")
    sizes = members.groupBy("family", "component").agg(_chars().alias("chars"))
    count = lambda chars: F.ceil(chars / F.lit(block_chars)).cast("int")
    most = F.max("chars")
    sizes = sizes.groupBy("family").agg(F.max_by("component", F.struct("chars", "component")).alias("main"), count(most).alias("inner"), count(F.sum("chars") - most).alias("outer"))
    dealt = members.join(stored(sizes.where("outer > 0"), "component-sizes"), "family")
    # The largest component has the first blocks, which need not meet each other.
    inside, turn = F.col("component") == F.col("main"), F.xxhash64("doc_id")
    block = F.when(inside, F.pmod(turn, "inner")).otherwise(F.col("inner") + F.pmod(turn, "outer")).cast("int")
    others = F.sequence(F.when(inside, F.col("inner")).otherwise(0), F.col("inner") + F.col("outer") - 1)
    tasks = dealt.select("doc_id", "text", "family", block.alias("block"), F.explode(others).alias("other"))
    tasks = tasks.select("doc_id", "text", "family", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))
    return _links(tasks, ["family", "low", "high"], size, similarity)


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", size: int = 5, similarity: int = 80) -> DataFrame:
    """The documents that stay, one of each component, with all their columns."""
    dropped = near_duplicates(docs, id_col, text_col, size, similarity).where("not kept").select(F.col("doc_id").alias("__dropped"))
    return docs.join(dropped, F.col(id_col) == F.col("__dropped"), "left_anti")
