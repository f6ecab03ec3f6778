"""Packing documents into sequences of fixed length by a distributed grouping genetic algorithm.

Documents become token counts (and checksums) first; only these small rows are
packed. Pieces are dealt to islands. Each island breeds packings: a child
takes whole well-filled sequences from one parent, keeps the other parent's
sequences that share nothing with them, and best-fits the documents displaced.
After an epoch the full sequences of the island's best packing are final, its
other sequences migrate, as they are, to new islands, where they are part of
the first packing.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexstats.llm.scratch import stored, texts
from lexstats.llm.tokens import TextEncoder, tokenizer_file

ISLAND = 4000
EPOCHS = 4
POPULATION = 5
GENERATIONS = 12


def _pieces(path: str, end: int, capacity: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = TextEncoder(path)
        for batch in batches:
            ids_of = batch.column("doc_id").to_numpy()
            for number, ids, offsets in encoder.encode(batch.column("text"), end):
                total = np.diff(offsets)
                parts = -(-total // capacity)
                owner = np.repeat(np.arange(len(total)), parts)
                piece = np.arange(len(owner)) - np.repeat(np.cumsum(parts) - parts, parts)
                # The first piece takes what the full ones leave.
                first = total - (parts - 1) * capacity
                start = np.where(piece == 0, 0, first[owner] + (piece - 1) * capacity)
                length = np.where(piece == 0, first[owner], capacity)
                at, view = offsets[owner] + start, memoryview(ids).cast("B")
                crc = [zlib.crc32(view[4 * a : 4 * (a + n)]) for a, n in zip(at.tolist(), length.tolist())]
                yield pa.record_batch(
                    [pa.array(ids_of[number + owner]), pa.array(piece.astype(np.int32)), pa.array(start), pa.array(length), pa.array(crc, pa.int64())],
                    names=["doc_id", "piece", "start", "length", "ids_crc32"],
                )

    return run


class Packing:
    """Groups of items, each within the capacity, with best-fit placing."""

    def __init__(self, capacity: int):
        self.capacity, self.groups, self.fill = capacity, [], []

    def add(self, group: list[int], fill: int) -> None:
        self.groups.append(group)
        self.fill.append(fill)

    def best_fit(self, items: list[int], length: list[int]) -> "Packing":
        """Put each item, in the given order, where it leaves the least room."""
        room: list[list[int]] = [[] for _ in range(self.capacity + 1)]
        open_rooms = 0
        for g, fill in enumerate(self.fill):
            room[self.capacity - fill].append(g)
            open_rooms |= 1 << (self.capacity - fill)
        for item in items:
            n = length[item]
            fits = open_rooms >> n
            if fits:
                free = n + (fits & -fits).bit_length() - 1
                g = room[free].pop()
                if not room[free]:
                    open_rooms &= ~(1 << free)
                self.groups[g].append(item)
                self.fill[g] += n
            else:
                g, free = len(self.groups), self.capacity
                self.add([item], n)
            room[free - n].append(g)
            open_rooms |= 1 << (free - n)
        return self

    def fitness(self) -> tuple[int, int]:
        """Fewer groups first, then room gathered in few groups."""
        return -len(self.groups), sum(f * f for f in self.fill)


def crossover(keep: Packing, give: Packing, length: list[int], rng: np.random.Generator) -> Packing:
    """A child with well-filled groups of ``give`` put whole into ``keep``."""
    child, taken = Packing(keep.capacity), set()
    for g in np.argsort(give.fill)[::-1][: max(1, int(len(give.groups) * rng.uniform(0.2, 0.6)))]:
        child.add(list(give.groups[g]), give.fill[g])
        taken.update(give.groups[g])
    displaced = []
    for group, fill in zip(keep.groups, keep.fill):
        if taken.isdisjoint(group):
            child.add(list(group), fill)
        else:
            displaced += [i for i in group if i not in taken]
    return child.best_fit(sorted(displaced, key=lambda i: -length[i]), length)


def evolve(length: list[int], groups: list[list[int]], capacity: int, seed: int) -> Packing:
    """The best packing of an island; ``groups`` are sequences that migrated here."""
    rng = np.random.default_rng(seed)
    least = -(-sum(length) // capacity)
    arrived = Packing(capacity)
    for group in groups:
        arrived.add(list(group), sum(length[i] for i in group))
    population = [arrived]
    for spread in [0.0, *[0.1] * (POPULATION - 1)]:
        order = np.argsort(-np.array(length) * rng.uniform(1 - spread, 1 + spread, len(length)), kind="stable").tolist()
        population.append(Packing(capacity).best_fit(order, length))
        if len(population[-1].groups) == least:
            return population[-1]
    for _ in range(GENERATIONS):
        population.sort(key=Packing.fitness, reverse=True)
        if len(population[0].groups) == least:
            break
        population = population[:POPULATION]
        a, b = rng.choice(len(population), 2, replace=False)
        population.append(crossover(population[min(a, b)], population[max(a, b)], length, rng))
    return max(population, key=Packing.fitness)


def _island(epoch: int, capacity: int, last: bool):
    def run(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["group_id", "doc_id", "piece"], ignore_index=True)
        length = rows["length"].tolist()
        arrived = [g.tolist() for g in rows.groupby("group_id").indices.values()]
        island = int(rows["island"].iloc[0])
        best = evolve(length, arrived, capacity, seed=island)
        group, offset, done = np.zeros(len(rows), np.int64), np.zeros(len(rows), np.int64), np.zeros(len(rows), bool)
        for g, items in enumerate(best.groups):
            at = 0
            for i in items:
                group[i], offset[i], done[i] = (epoch << 56) + (island << 20) + g, at, last or best.fill[g] == capacity
                at += length[i]
        return rows.assign(group_id=group, offset=offset, done=done)[["doc_id", "piece", "start", "length", "ids_crc32", "group_id", "offset", "done"]]

    return run


def pack_pieces(pieces: DataFrame, capacity: int = 1024, island_size: int = ISLAND) -> DataFrame:
    """Adds ``sequence_id`` and ``offset`` to pieces ``doc_id, piece, start, length, ids_crc32`` of at most ``capacity`` tokens."""
    columns = ["doc_id", "piece", "start", "length", "ids_crc32"]
    whole = pieces.where(F.col("length") == capacity)
    packed = [whole.select(*columns, (-1 - F.monotonically_increasing_id()).alias("sequence_id"), F.lit(0).cast("long").alias("offset"))]
    waiting = pieces.where(F.col("length") < capacity).select(*columns, F.monotonically_increasing_id().alias("group_id"))
    for epoch in range(1, EPOCHS + 1):
        islands = waiting.count() // island_size + 1
        last = epoch == EPOCHS or islands == 1
        dealt = waiting.withColumn("island", F.pmod(F.xxhash64("group_id", F.lit(epoch)), F.lit(islands)))
        schema = "doc_id long, piece int, start long, length long, ids_crc32 long, group_id long, offset long, done boolean"
        bred = stored(dealt.groupBy("island").applyInPandas(_island(epoch, capacity, last), schema), "islands")
        packed.append(bred.where("done").select(*columns, F.col("group_id").alias("sequence_id"), "offset"))
        if last:
            break
        waiting = bred.where("not done").select(*columns, "group_id")
    result = packed[0]
    for part in packed[1:]:
        result = result.unionByName(part)
    return result


def pack_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", tokenizer: str | None = None, end: int = 2, capacity: int = 1024, island_size: int = ISLAND) -> DataFrame:
    """One row per piece: ``doc_id, piece, start, length, ids_crc32, sequence_id, offset``.

    A document is its token ids and the ``end`` id; null and empty texts are
    the end id alone. Only documents longer than ``capacity`` are cut, into
    full pieces after a first one that may be shorter. ``start`` counts the
    document's ids before the piece, ``offset`` the ids before it in its
    sequence; sequences have no gaps. Repeated rows are packed as often as
    they occur; an empty table gives no rows.
    """
    make = _pieces(tokenizer or tokenizer_file(), end, capacity)
    pieces = texts(docs, id_col, text_col).mapInArrow(make, "doc_id long, piece int, start long, length long, ids_crc32 long")
    return pack_pieces(stored(pieces, "pieces"), capacity, island_size)
