"""Token ids of whole text columns with a ``tokenizers`` file, encoding each distinct word once.

A byte-level BPE tokenizer first cuts a text by a fixed pattern and never
merges across a cut. Texts are therefore cut at places where that pattern
always cuts (before single white space between words, after a single line
break or tab, before punctuation that follows a letter or digit), the distinct
pieces are encoded, and the ids are put together again: the same ids as for
the whole text, at a fraction of the work.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_JOINED = 500
#: Bytes of text whose distinct pieces are encoded together, and tokens given out at a time.
_SLICE_BYTES = 48_000_000
_OUT_BYTES = 4_000_000

_OTHER, _SPACE, _STOP, _ALNUM = range(4)
_KIND = np.zeros(256, np.uint8)
_KIND[[9, 10, 11, 12, 13, 32]] = _SPACE
_KIND[[ord(c) for c in ".,;:!?"]] = _STOP
_KIND[[ord(c) for c in "0123456789abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ"]] = _ALNUM


def tokenizer_file(folder: str | None = None, name: str = "byte_bpe_50k.json") -> str:
    """Path of a tokenizer file; the folder defaults to the one named by ``TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def _white(data: np.ndarray) -> np.ndarray:
    """Which bytes belong to white space, Unicode's included."""
    white = _KIND[data] == _SPACE
    for lead in np.flatnonzero((data == 0xC2) | (data == 0xE1) | (data == 0xE2) | (data == 0xE3)) if (data >= 0xE1).any() or (data == 0xC2).any() else ():
        width = 2 if data[lead] == 0xC2 else 3
        if bytes(data[lead : lead + width]).decode("utf-8", "replace").isspace():
            white[lead : lead + width] = True
    return white


class TextEncoder:
    def __init__(self, path: str):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        self.size = self.tokenizer.get_vocab_size()
        names = [self.tokenizer.id_to_token(i) or "" for i in range(self.size)]
        self.spaced = np.array([n.startswith("Ġ") for n in names])
        self.line = names.index("Ċ")

    def _plain(self, pieces: list[str]) -> list[list[int]]:
        return [e.ids for e in self.tokenizer.encode_batch_fast(pieces, add_special_tokens=False)]

    def _joined(self, pieces: pa.Array, glue: bytes) -> tuple[np.ndarray, np.ndarray]:
        """Ids and lengths of pieces that may stand in one text: each starts with its space, or a line break ends them."""
        if not len(pieces):
            return np.zeros(0, np.uint32), np.zeros(0, np.int64)
        line = pc.binary_join_element_wise(pieces, pa.scalar(b"", pa.large_binary()), pa.scalar(glue, pa.large_binary())) if glue else pieces
        ends = np.frombuffer(line.buffers()[1], np.int64, len(line) + 1 + line.offset)[line.offset :]
        data = memoryview(line.buffers()[2])
        groups = range(0, len(line), _JOINED)
        ids, lengths = [], []
        for low, found in zip(groups, self._plain([str(data[ends[i] : ends[min(i + _JOINED, len(line))]], "utf-8") for i in groups])):
            found, n = np.array(found, np.uint32), min(_JOINED, len(line) - low)
            if glue:
                marks = np.flatnonzero(found == self.line)
                own, found = np.diff(marks, prepend=-1) - 1, np.delete(found, marks)
            else:
                own = np.diff(np.append(np.flatnonzero(self.spaced[found]), len(found)))
            if len(own) != n:  # a piece that looks like a mark itself
                found, own = self._each(pieces.slice(low, n))
            ids.append(found)
            lengths.append(own)
        return np.concatenate(ids), np.concatenate(lengths)

    def _each(self, pieces: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        each = self._plain(pieces.cast(pa.large_string()).to_pylist())
        return np.array([i for e in each for i in e], np.uint32), np.array([len(e) for e in each], np.int64)

    def _encode_pieces(self, pieces: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids of all pieces, and where each piece's ids start and how many they are."""
        ends = np.frombuffer(pieces.buffers()[1], np.int64, len(pieces) + 1)
        data = np.frombuffer(pieces.buffers()[2], np.uint8)[: ends[-1]]
        white = np.add.reduceat(_white(data).astype(np.int64), ends[:-1])
        first, long = data[ends[:-1]], np.diff(ends) > 1
        kind = np.where(white == 0, 1, np.where((white == 1) & (first == 32) & long, 0, 2))
        start, length, ids, total = np.zeros(len(pieces), np.int64), np.zeros(len(pieces), np.int64), [], 0
        for k in range(3):
            at = np.flatnonzero(kind == k)
            own = pieces.take(pa.array(at))
            found, n = self._each(own) if k == 2 else self._joined(own, b"\n" * k)
            start[at], length[at] = total + np.cumsum(n) - n, n
            ids.append(found)
            total += len(found)
        return np.concatenate(ids), start, length

    def encode(self, texts: pa.Array, end: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Ids (uint32) of the texts in order, ``end`` after each: number of the first text, ids, offsets of the texts."""
        texts = texts.cast(pa.large_binary())
        ends = np.frombuffer(texts.buffers()[1], np.int64, len(texts) + 1 + texts.offset)[texts.offset :]
        whole = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
        low = 0
        while low < len(texts):
            high = max(low + 1, int(np.searchsorted(ends, ends[low] + _SLICE_BYTES, "right")) - 1)
            yield from self._slice(whole[ends[low] : ends[high]], ends[low : high + 1] - ends[low], low, end)
            low = high

    def _slice(self, data: np.ndarray, ends: np.ndarray, number: int, end: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        n = len(ends) - 1
        if not len(data):
            yield number, np.full(n, end, np.uint32), np.arange(n + 1)
            return
        kind, white = _KIND[data], _white(data)
        cut = np.zeros(len(data), bool)
        cut[1:-1] = white[1:-1] & (kind[1:-1] == _SPACE) & ~white[:-2] & ~white[2:]
        cut[2:] |= (kind[1:-1] == _SPACE) & (data[1:-1] != 32) & ~white[:-2] & ~white[2:]
        cut[1:] |= (kind[1:] == _STOP) & (kind[:-1] == _ALNUM)
        cut[ends[:-1][np.diff(ends) > 0]] = True
        starts = np.append(np.flatnonzero(cut), len(data))
        del kind, white, cut
        pieces = pa.Array.from_buffers(pa.large_binary(), len(starts) - 1, [None, pa.py_buffer(starts.astype(np.int64)), pa.py_buffer(np.ascontiguousarray(data))]).dictionary_encode()
        ids, start, length = self._encode_pieces(pieces.dictionary)
        word, first = pieces.indices.to_numpy(), np.searchsorted(starts[:-1], ends)
        low = 0
        while low < n:
            high = max(low + 1, int(np.searchsorted(ends, ends[low] + _OUT_BYTES, "right")) - 1)
            own = word[first[low] : first[high]]
            counts = length[own]
            done = np.concatenate([[0], np.cumsum(counts)])
            offsets = done[first[low : high + 1] - first[low]] + np.arange(high - low + 1)
            out = np.full(offsets[-1], end, np.uint32)
            inner = np.ones(len(out), bool)
            inner[offsets[1:] - 1] = False
            out[inner] = ids[np.repeat(start[own] - done[:-1], counts) + np.arange(done[-1])]
            yield number + low, out, offsets
            low = high
