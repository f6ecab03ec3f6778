"""SentencePiece segmentation by a parallel max-plus scan.

The best segmentation of a text is the one whose pieces have the highest total
score. Words, with all the marks before them, are independent, because no piece
reaches over a word's start, so each distinct word is segmented once. A run too long for one word is cut into
chunks. A piece may reach over a chunk's border, so each chunk yields a matrix:
the best score from every place where its first piece may start to every place
where the next chunk's may. Such matrices combine associatively (maximum of
sums), which gives the places that the best path passes, and every chunk is
then traced back on its own.

The model's pieces and scores are read as a unigram model; ids decode with any
SentencePiece reader of the same file.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from lexstats.llm.scratch import texts

SPACE = "▁"
CHUNK = 48
_BASE = np.uint64(0x9E3779B97F4A7C15)
#: What a character without a piece costs below the worst piece; its bytes stand for it.
UNKNOWN = 10.0
#: Rows that are encoded at a time.
_SLICE = 4000
#: Characters of words that are segmented at a time, about so many: each takes some hundred bytes.
_CHARACTERS = 1 << 18


def model_file(folder: str | None = None, name: str = "piece_bpe_32k.model") -> str:
    """Path of a SentencePiece model; the folder defaults to the one named by ``TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class Segmenter:
    def __init__(self, path: str):
        import sentencepiece

        sp = sentencepiece.SentencePieceProcessor(model_file=path)
        special = lambda i: sp.is_control(i) or sp.is_unknown(i) or sp.is_unused(i)
        names = [sp.id_to_piece(i) for i in range(sp.get_piece_size())]
        self.bytes_id = np.array([sp.piece_to_id(f"<0x{b:02X}>") for b in range(256)], np.uint32)
        self.texts = [bytes([int(n[3:5], 16)]) if sp.is_byte(i) else b"" if special(i) else n.encode() for i, n in enumerate(names)]
        usual = [i for i in range(len(names)) if not special(i) and not sp.is_byte(i)]
        self.reach = max(len(names[i]) for i in usual)
        self.score = np.array([sp.get_score(i) for i in range(len(names))], np.float64)
        self.worst = float(self.score[usual].min()) - UNKNOWN
        powers = np.ones(self.reach + 1, np.uint64)
        np.multiply.accumulate(np.full(self.reach, _BASE), out=powers[1:])
        self.powers = powers
        keys = np.array([sum(ord(c) * int(powers[len(names[i]) - 1 - k]) for k, c in enumerate(names[i])) % 2**64 for i in usual], np.uint64)
        # Tables from 20 bits of the hash to a piece; what finds its place taken goes to the next one.
        self.levels, left = [], np.arange(len(usual))
        while len(left):
            slot = self._slot(keys[left], len(self.levels))
            _, first = np.unique(slot, return_index=True)
            key, piece = np.zeros(1 << 20, np.uint64), np.zeros(1 << 20, np.int32)
            key[slot[first]], piece[slot[first]] = keys[left[first]], np.array(usual)[left[first]]
            self.levels.append((key, piece))
            left = np.delete(left, first)

    @staticmethod
    def _slot(keys: np.ndarray, level: int) -> np.ndarray:
        return ((keys * np.uint64(2 * level + 0xD6E8FEB86659FD93)) >> np.uint64(44)).astype(np.int64)

    def _pieces(self, codes: np.ndarray, length: int, low: np.ndarray) -> np.ndarray:
        """The piece of ``length`` characters that ends at each place, or -1. ``low``: places left of each in its word."""
        found = np.full(len(codes), -1, np.int32)
        at = np.flatnonzero(low + 1 >= length)
        keys = np.zeros(len(at), np.uint64)
        for k in range(length):
            keys += codes[at - k] * self.powers[k]
        for level, (key, piece) in enumerate(self.levels):
            slot = self._slot(keys, level)
            hit = key[slot] == keys
            found[at[hit]] = piece[slot[hit]]
        return found

    def _forward(self, piece: np.ndarray, start: np.ndarray, size: np.ndarray, entry: int, over: int) -> tuple[np.ndarray, np.ndarray]:
        """Best scores of paths that enter each chunk at ``entry``, at every place up to ``over`` past its end, and the last piece's length."""
        steps = int(size.max(initial=0)) + over
        best = np.full((len(start), steps + 1), -np.inf, np.float64)
        back = np.zeros((len(start), steps + 1), np.uint8)
        best[:, entry] = 0
        last = piece.shape[1] - 1
        for i in range(entry + 1, steps + 1):
            rows = np.minimum(start + i - 1, last)
            for n in range(1, min(self.reach, i - entry) + 1):
                p = piece[n - 1, rows]
                known = p >= 0
                value = best[:, i - n] + np.where(known, self.score[p], self.worst if n == 1 else -np.inf)
                # A piece must start inside the chunk.
                better = (value > best[:, i]) & (i - n < size)
                best[better, i], back[better, i] = value[better], n
        return best, back

    def segment(self, words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The ids of the best segmentation of each word: all ids, and where each word's start and how many they are."""
        step = np.cumsum([len(w) for w in words]) // _CHARACTERS
        borders = [0, *(np.flatnonzero(np.diff(step)) + 1).tolist(), len(words)]
        ids, start, count = zip(*[self._segment(words[a:b]) for a, b in zip(borders[:-1], borders[1:])])
        before = np.cumsum([0, *map(len, ids)])
        return np.concatenate(ids), np.concatenate([s + n for s, n in zip(start, before)]), np.concatenate(count)

    def _segment(self, words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        codes = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32).astype(np.uint64)
        length = np.array([len(w) for w in words], np.int64)
        begin = np.cumsum(length) - length
        low = np.arange(len(codes)) - np.repeat(begin, length)
        piece = np.stack([self._pieces(codes, n, low) for n in range(1, self.reach + 1)])
        start, count, ids, total = np.zeros(len(words), np.int64), np.zeros(len(words), np.int64), [], 0
        single = {}
        short = np.flatnonzero(length <= CHUNK)
        for group in np.array_split(short[np.argsort(length[short], kind="stable")], len(short) // 4096 + 1):
            _, back = self._forward(piece, begin[group], length[group], 0, 0)
            # All words of the group step back together, one piece at a time.
            end, steps = length[group].copy(), []
            while (live := end > 0).any():
                n = np.where(live, back[np.arange(len(group)), end], 1)
                steps.append(np.where(live, piece[n - 1, np.minimum(begin[group] + np.maximum(end, 1) - 1, len(codes) - 1)], -2))
                end = np.where(live, end - n, 0)
            if not steps:
                continue
            table = np.stack(steps[::-1], axis=1)
            unknown = (table == -1).any(axis=1)
            for row in np.flatnonzero(unknown).tolist():
                w = int(group[row])
                single[w] = self._trace(piece, back[row], int(begin[w]), 0, int(length[w]), codes)
            used = (table >= 0) & ~unknown[:, None]
            count[group] = used.sum(axis=1)
            start[group] = total + np.cumsum(count[group]) - count[group]
            ids.append(table[used].astype(np.uint32))
            total += len(ids[-1])
        single |= {w: self._scan(piece, int(begin[w]), int(length[w]), codes) for w in np.flatnonzero(length > CHUNK).tolist()}
        for w, own in single.items():
            start[w], count[w], total = total, len(own), total + len(own)
            ids.append(own)
        return np.concatenate(ids) if ids else np.zeros(0, np.uint32), start, count

    def _scan(self, piece: np.ndarray, begin: int, length: int, codes: np.ndarray) -> np.ndarray:
        """One long run: matrices of all chunks, their products, and each chunk's own way back."""
        start = begin + np.arange(0, length, CHUNK)
        size = np.minimum(begin + length - start, CHUNK)
        own = piece[:, begin : begin + length]
        entries = range(min(self.reach, CHUNK))
        # Past the run's end nothing may lie.
        walks = [self._forward(np.pad(own, ((0, 0), (0, self.reach + CHUNK)), constant_values=-1), start - begin, size, e, self.reach - 1) for e in entries]
        reach = len(walks)
        cols = size[:, None] + np.arange(reach)
        matrix = np.stack([np.take_along_axis(best, np.minimum(cols, best.shape[1] - 1), 1) for best, _ in walks], axis=1)
        matrix[-1, :, 1:] = -np.inf
        joined = np.full((len(start) + 1, reach), -np.inf, np.float64)
        joined[0, 0] = 0
        joined[1:] = prefix_products(matrix)[:, 0]
        place, parts = 0, []
        for c in range(len(start) - 1, -1, -1):
            entry = int(np.argmax(joined[c] + matrix[c, :, place]))
            parts.append(self._trace(piece, walks[entry][1][c], int(start[c]), entry, int(size[c]) + place, codes))
            place = entry
        return np.concatenate(parts[::-1])

    def _trace(self, piece: np.ndarray, back: np.ndarray, start: int, entry: int, end: int, codes: np.ndarray) -> np.ndarray:
        ids: list[int] = []
        while end > entry:
            n = int(back[end])
            p = int(piece[n - 1, start + end - 1])
            ids += [p] if p >= 0 else self.bytes_id[np.frombuffer(chr(int(codes[start + end - 1])).encode(), np.uint8)][::-1].tolist()
            end -= n
        return np.array(ids[::-1], np.uint32)

    def decode(self, ids: np.ndarray) -> str:
        """The text of the ids: pieces in a row, marks as spaces, without the space put in front."""
        return b"".join([self.texts[i] for i in ids.tolist()]).decode("utf-8", "replace").replace(SPACE, " ")[1:]


def prefix_products(matrices: np.ndarray) -> np.ndarray:
    """All products of the first 1, 2, … matrices in the max-plus sense, in a logarithmic number of steps."""
    done, step = matrices.copy(), 1
    while step < len(done):
        for low in range(len(done) - step, 0, -256):  # from the right, so that each step reads the last one's values
            rows = np.arange(max(0, low - 256), low)
            done[rows + step] = (done[rows][:, :, :, None] + done[rows + step][:, None, :, :]).max(axis=2)
        step *= 2
    return done


def _lists(pieces: list[np.ndarray]) -> list[pa.Array]:
    return [pa.array(pieces, pa.list_(pa.int32()))]


def _encode(path: str, take: Callable[[list[np.ndarray]], list[pa.Array]], names: list[str]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = Segmenter(path)
        for whole in batches:
            for low in range(0, whole.num_rows, _SLICE):
                batch = whole.slice(low, _SLICE)
                # A word starts with its marks, all of them, since some pieces are several marks in a row. No UTF-8 text holds the byte FF.
                marked = pc.replace_substring(pc.binary_join_element_wise(pa.scalar(""), batch.column("text").cast(pa.string()), pa.scalar(" ")), " ", SPACE)
                parts = pc.split_pattern(pc.replace_substring_regex(marked.cast(pa.large_binary()), f"((?:{SPACE})+)", b"\xff\\1"), b"\xff")
                coded = parts.flatten().dictionary_encode()
                ends = np.concatenate([[0], np.cumsum(pc.list_value_length(parts).to_numpy())])
                ids, start, count = model.segment([w.decode() for w in coded.dictionary.to_pylist()])
                word, source = coded.indices.to_numpy(), batch.column("text").to_pylist()
                pieces, same = [], []
                for i, text in enumerate(source):
                    own = word[ends[i] + 1 : ends[i + 1]] if text else word[:0]
                    n = count[own]
                    found = ids[np.repeat(start[own] - np.cumsum(n) + n, n) + np.arange(n.sum())]
                    pieces.append(found.astype(np.int32))
                    same.append(model.decode(found) == text)
                yield pa.record_batch([batch.column("doc_id"), *take(pieces), pa.array(same)], names=["doc_id", *names, "restored"])

    return run


def segment_documents(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    model: str | None = None,
    take: Callable[[list[np.ndarray]], list[pa.Array]] = _lists,
    schema: str = "ids array<int>",
) -> DataFrame:
    """One row per document: ``doc_id, ids, restored`` (its pieces in order, and whether decoding gave the text back).

    Null and empty texts have no pieces. A text that holds the mark U+2581
    itself comes back with a space in its place. Repeated rows are encoded
    each; an empty table gives no rows. ``take(pieces)``, with the ids of some
    documents, may give other columns in place of ``ids``, named and typed by
    ``schema``; the ids then never leave the task that found them.
    """
    names = [column.split()[0] for column in schema.split(", ")]
    return texts(docs, id_col, text_col).mapInArrow(_encode(model or model_file(), take, names), f"doc_id long, {schema}, restored boolean")
