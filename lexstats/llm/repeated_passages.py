"""Long passages that documents share, found in a compacted de Bruijn graph of their words.

Every run of ``length`` words (50 by default) is an edge of the graph. Two
documents share a passage where they walk the same edge, and the one with the
smallest id keeps it.

1. Compaction. Edges that follow each other and have the same smallest inner
   k-mer (their anchor) travel as one path: some twenty edges are one row, and
   equal edges of different documents always have equal anchors.
2. Anchors in one document only are set aside: nothing on their paths repeats.
3. Joins put together what walks the same path. A path walked by several
   documents is decided as a whole. Only where different paths share an anchor
   does the graph branch; one document's source coordinates then lead back to
   the words, and the path's edges are compared one by one. This happens once for
   each distinct path, however many documents walk it.
4. The decided edges give the spans of words to remove from each document.

Edges and paths are known by 128 bits of hashes.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexstats.llm.scratch import stored, texts
from lexstats.llm.shingles import mix

#: Words in the k-mers that anchors are chosen from.
KMER = 10
_ODD = np.uint64(0x9E3779B97F4A7C15)
#: Characters of text that are looked at together; a longer text is looked at alone.
_CHARS = 4_000_000


def split_words(column: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All words (runs without ASCII white space, unchanged) of the texts, and each text's offset into them."""
    plain = pc.replace_substring_regex(column.cast(pa.large_string()), pattern=r"[\t-\r]", replacement=" ")
    parts = pc.split_pattern(plain, " ")
    flat = parts.flatten()
    full = pc.not_equal(pc.binary_length(flat), 0)
    before = np.concatenate([[0], np.cumsum(full.to_numpy(zero_copy_only=False))])
    ends = np.concatenate([[0], np.cumsum(pc.list_value_length(parts).to_numpy(zero_copy_only=False).astype(np.int64))])
    return flat.filter(full), before[ends]


def _word_hashes(words: pa.Array) -> np.ndarray:
    if not len(words):
        return np.zeros(0, np.uint64)
    coded = words.dictionary_encode()
    distinct = np.array([xxhash.xxh3_64_intdigest(w) for w in coded.dictionary.to_pylist()], np.uint64)
    return distinct[coded.indices.to_numpy(zero_copy_only=False)]


def run_hashes(items: np.ndarray, size: int) -> np.ndarray:
    """A hash of every run of ``size`` items, from runs of half the length."""
    width, out = 1, mix(items)
    while width < size:
        step = min(width, size - width)
        out = mix(out[:-step] * _ODD + out[step:] + np.uint64(step)) if len(out) > step else out[:0]
        width += step
    return out


def first_minimum(values: np.ndarray, size: int) -> np.ndarray:
    """Place of the smallest value in every run of ``size`` values, the first one on a tie."""
    width, place = 1, np.arange(len(values))
    while width < size:
        step = min(width, size - width)
        left, right = place[:-step] if len(place) > step else place[:0], place[step:]
        place = np.where(values[right] < values[left], right, left)
        width += step
    return place


def _paths(words: pa.Array, offsets: np.ndarray, length: int) -> dict[str, np.ndarray]:
    """The paths of each text: its ``owner``, ``start`` (word), number of ``edges``, ``anchor`` and ``content``."""
    hashes = _word_hashes(words)
    edges = run_hashes(hashes, length)
    kmers = run_hashes(hashes, min(KMER, length))
    anchors = first_minimum(kmers, length - min(KMER, length) + 1)
    sizes = np.diff(offsets)
    owner = np.repeat(np.arange(len(sizes)), np.maximum(sizes - length + 1, 0))
    # Runs across the end of a text are no edges.
    at = np.arange(len(owner)) - np.searchsorted(owner, owner) + offsets[owner]
    anchor = anchors[at]
    new = np.ones(len(at), bool)
    new[1:] = (owner[1:] != owner[:-1]) | (anchor[1:] != anchor[:-1])
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(at))[: len(first)] - 1
    content = mix(edges[at[first]] * _ODD + edges[at[last]] + (last - first).astype(np.uint64))
    return {
        "owner": owner[first],
        "start": (at[first] - offsets[owner[first]]).astype(np.int32),
        "edges": (last - first + 1).astype(np.int32),
        "anchor": kmers[anchor[first]].view(np.int64),
        "content": content.view(np.int64),
    }


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows of the batches in pieces of about ``_CHARS`` bytes of text."""
    for batch in batches:
        size = pc.binary_length(batch["text"]).to_numpy(zero_copy_only=False).cumsum()
        cuts = np.flatnonzero(np.diff(size // _CHARS, prepend=0)) if len(size) else []
        bounds = [0, *[int(c) for c in cuts if c], batch.num_rows]
        for a, b in zip(bounds[:-1], bounds[1:]):
            yield batch.slice(a, b - a)


def _find_paths(length: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in _slices(batches):
            found = _paths(*split_words(piece["text"]), length)
            columns = [piece["doc_id"].take(pa.array(found.pop("owner")))] + [pa.array(v) for v in found.values()]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", *found])

    return run


def _edges_of_paths(length: int) -> Callable:
    """The single edges of the paths listed in ``paths``, from the words at their coordinates."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in _slices(batches):
            words, offsets = split_words(piece["text"])
            edges = run_hashes(_word_hashes(words), length)
            paths = piece["paths"]
            owner = pc.list_parent_indices(paths).to_numpy()
            listed = paths.flatten()
            count = listed.field("edges").to_numpy()
            path = np.repeat(np.arange(len(count)), count)
            place = np.arange(len(path)) - np.repeat(np.cumsum(count) - count, count)
            at = (offsets[owner] + listed.field("start").to_numpy())[path] + place
            keys = [listed.field(c).take(pa.array(path)) for c in ("anchor", "content")]
            columns = [piece["doc_id"].take(pa.array(owner[path])), *keys, pa.array(place.astype(np.int32)), pa.array(edges[at].view(np.int64))]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "anchor", "content", "place", "edge"])

    return run


def repeated_edges(rows: DataFrame, length: int) -> DataFrame:
    """``doc_id, start, end``: spans of words covered by edges that a document with a smaller id has too."""
    path, schema = ["anchor", "content"], "doc_id long, start int, edges int, anchor long, content long"
    walked = stored(rows.mapInArrow(_find_paths(length), schema), "graph-paths")
    # Tables that a common passage could make a hot key of are stored, so that joins can split it.
    shared = walked.groupBy("anchor").agg(F.min("doc_id").alias("a"), F.max("doc_id").alias("b"), F.min("content").alias("c"), F.max("content").alias("d"))
    shared = stored(shared.where("a < b").select("anchor", (F.col("c") != F.col("d")).alias("branching")), "shared-anchors")
    walked = stored(walked.join(shared, "anchor"), "shared-paths")
    paths = walked.groupBy(*path, "branching").agg(F.min(F.struct("doc_id", "start", "edges")).alias("first"))
    paths = stored(paths.select(*path, "branching", "first.*"), "distinct-paths")

    whole = walked.join(paths.select(*path, F.col("doc_id").alias("first_id")), path)
    whole = stored(whole.select("doc_id", "start", "edges", *path, "first_id", "branching"), "path-walks")
    span = lambda start, edges: [start.alias("start"), (start + edges + (length - 1)).alias("end")]
    later = whole.where("doc_id > first_id").select("doc_id", *span(F.col("start"), F.col("edges")))

    listed = paths.where("branching").groupBy("doc_id").agg(F.collect_list(F.struct("start", "edges", *path)).alias("paths"))
    edges = rows.join(listed, "doc_id").mapInArrow(_edges_of_paths(length), "doc_id long, anchor long, content long, place int, edge long")
    edges = stored(edges, "branching-edges")
    firsts = stored(edges.groupBy("anchor", "edge").agg(F.min("doc_id").alias("first_id"), F.max("doc_id").alias("last_id")).where("first_id < last_id").drop("last_id"), "first-edges")
    repeated = edges.join(firsts, ["anchor", "edge"]).where("doc_id > first_id").select(*path, "place")
    # The first document of a path may walk it several times.
    own = whole.where("branching and doc_id = first_id").join(repeated, path)
    return later.union(own.select("doc_id", *span(F.col("start") + F.col("place"), F.lit(1))))


def _without_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for piece in _slices(batches):
        words, offsets = split_words(piece["text"])
        spans = piece["spans"]
        owner = pc.list_parent_indices(spans).to_numpy()
        listed = spans.flatten()
        change = np.zeros(len(words) + 1, np.int64)
        np.add.at(change, offsets[owner] + listed.field("start").to_numpy(), 1)
        np.add.at(change, offsets[owner] + listed.field("end").to_numpy(), -1)
        kept = change[:-1].cumsum() == 0
        before = np.concatenate([[0], kept.cumsum()])[offsets]
        lists = pa.LargeListArray.from_arrays(pa.array(before), words.filter(pa.array(kept)))
        joined = pc.binary_join(lists, pa.scalar(" ", pa.large_string())).cast(pa.string())
        n = np.diff(offsets)
        yield pa.RecordBatch.from_arrays([piece["doc_id"], pa.array(n), pa.array(n - np.diff(before)), joined], ["doc_id", "n_words", "n_removed", "text"])


def remove_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = 50) -> DataFrame:
    """One row per document: ``doc_id, n_words, n_removed, text``, the text without passages that an earlier document has.

    Words are runs without ASCII white space, compared as they are. A word goes
    when it lies in a run of ``length`` words that also stands in a document with
    a smaller id; all runs are judged on the texts as given. The words that stay
    are joined by single spaces. Null and empty texts have no words; passages
    repeated within one document only stay, as do those of rows that share an
    id. An empty table gives no rows.
    """
    rows = texts(docs, id_col, text_col)
    spans = repeated_edges(rows, length).groupBy("doc_id").agg(F.collect_set(F.struct("start", "end")).alias("spans"))
    none = F.array().cast("array<struct<start:int,end:int>>")
    marked = rows.join(spans, "doc_id", "left").select("doc_id", "text", F.coalesce("spans", none).alias("spans"))
    return marked.mapInArrow(_without_spans, "doc_id long, n_words long, n_removed long, text string")
