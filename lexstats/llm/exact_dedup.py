"""Exact duplicates found by content-defined chunk recipes, in Spark SQL functions only.

Every text is cut where its content says so (after a line or sentence end, at
least ``MIN_CHUNK`` and at most ``MAX_CHUNK`` characters on), so equal texts
are cut alike. Each chunk gets a 128-bit identifier; one pass moves every
distinct chunk once and verifies that no identifier stands for two different
chunks. From then on only the ordered identifier lists (recipes) are compared,
a few bytes for a page of text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexstats.llm.scratch import stored, texts

MIN_CHUNK = 512
MAX_CHUNK = 8192
_ENDS = r"\n.!?。"
#: A chunk runs to the first line or sentence end past the minimum, or else to the maximum or the end of the text.
CHUNK = rf"(?s).{{{MIN_CHUNK - 1}}}[^{_ENDS}]{{0,{MAX_CHUNK - MIN_CHUNK}}}+[{_ENDS}]|.{{1,{MAX_CHUNK}}}"


def chunks(text: Column) -> Column:
    """The chunks of a text in order; joined they give the text back. An empty text has none."""
    return F.regexp_extract_all(text, F.lit(CHUNK), F.lit(0))


def chunk_id(chunk: Column, seed: int = 0) -> Column:
    return F.struct(F.xxhash64(F.lit(seed), chunk).alias("a"), F.xxhash64(F.lit(seed + 1), chunk).alias("b"))


def verify_chunk_ids(docs: DataFrame, seed: int = 0) -> None:
    """Fail when two different chunks share an identifier (another ``seed`` then separates them)."""
    distinct = docs.select(F.explode(chunks(F.col("text"))).alias("chunk")).select(chunk_id(F.col("chunk"), seed).alias("id"), "chunk").distinct()
    clash = distinct.groupBy("id").agg(F.count("chunk").alias("n")).where("n > 1").limit(1).collect()
    if clash:
        raise ValueError(f"two chunks share the identifier {clash[0]['id']}; run again with another seed")


def mark_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", seed: int = 0) -> DataFrame:
    """One row per document: ``doc_id, keep_id, group_size, kept, text_sha256``.

    Documents with identical texts form a group; the one with the largest id
    stays. Null text counts as empty, and all empty texts are copies of each
    other. Rows repeating an id together with its text count towards the group
    size and share one decision. An empty table gives no rows.
    """
    rows = texts(docs, id_col, text_col)
    verify_chunk_ids(rows, seed)
    recipe = F.transform(chunks(F.col("text")), lambda c: chunk_id(c, seed))
    recipes = stored(rows.select("doc_id", recipe.alias("recipe"), F.sha2(F.col("text").cast("binary"), 256).alias("text_sha256")), "recipes")
    # Cutting replaces invalid UTF-8; the checksum of the bytes keeps texts apart that differ in nothing else.
    same = ["recipe", "text_sha256"]
    # Stored, so that the join below can split a group that holds a large share of all rows.
    groups = stored(
        recipes.groupBy(*same).agg(F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size")).where("group_size > 1"),
        "copy-groups",
    )
    keep = F.coalesce("keep_id", "doc_id")
    return recipes.join(groups, same, "left").select(
        "doc_id",
        keep.alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        (F.col("doc_id") == keep).alias("kept"),
        "text_sha256",
    )


def drop_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents that stay, with all their columns."""
    dropped = mark_copies(docs, id_col, text_col).where("not kept").select(F.col("doc_id").alias("__dropped"))
    return docs.join(dropped, F.col(id_col) == F.col("__dropped"), "left_anti")
