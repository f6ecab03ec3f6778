"""Word shingles of whole text columns, hashed in numpy."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_PRIME = np.uint64(0x9E3779B97F4A7C15)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finaliser of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _byte_hashes(words: pa.Array) -> np.ndarray:
    """64-bit hashes of the UTF-8 bytes of each word, eight bytes at a time."""
    words = words.cast(pa.large_binary())
    ends = np.frombuffer(words.buffers()[1], np.int64, len(words) + 1 + words.offset)[words.offset :]
    data = np.frombuffer(words.buffers()[2] or b"", np.uint8)
    start, left = ends[:-1].copy(), np.diff(ends)
    out = mix(left.astype(np.uint64) + _PRIME)
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    octets = np.lib.stride_tricks.sliding_window_view(padded, 8)
    live = np.flatnonzero(left > 0)
    masks = np.array([(1 << (8 * k)) - 1 for k in range(8)] + [2**64 - 1], np.uint64)
    while len(live):
        piece = np.ascontiguousarray(octets[start[live]]).view(np.uint64)[:, 0] & masks[np.minimum(left[live], 8)]
        out[live] = mix(out[live] * _PRIME ^ piece)
        start[live] += 8
        left[live] -= 8
        live = live[left[live] > 0]
    return out


def words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All words (runs without ASCII white space, A-Z in lower case) and each text's offset into them."""
    # Splitting at single characters is exact and fast; the empty strings between neighbouring ones go.
    plain = pc.replace_substring_regex(pc.ascii_lower(texts), pattern=r"[\t-\r]", replacement=" ")
    parts = pc.split_pattern(plain.cast(pa.large_string()), " ")
    flat = parts.flatten()
    full = pc.not_equal(pc.binary_length(flat), 0).to_numpy(zero_copy_only=False)
    before = np.concatenate([[0], np.cumsum(full)])
    ends = np.concatenate([[0], np.cumsum(pc.list_value_length(parts).to_numpy(zero_copy_only=False).astype(np.int64))])
    return flat.filter(pa.array(full)), before[ends]


def shingle_sets(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct hashed shingles of ``size`` words of each text, sorted within it, and each text's offset.

    A text with fewer words has its whole word sequence as its one shingle; a text without words has none.
    """
    flat, ends = words(texts)
    coded = flat.dictionary_encode()
    word = _byte_hashes(coded.dictionary)[coded.indices.to_numpy(zero_copy_only=False)] if len(flat) else np.zeros(0, np.uint64)
    n = np.diff(ends)
    made = np.where(n >= size, n - size + 1, np.minimum(n, 1))
    owner = np.repeat(np.arange(len(n)), made)
    offsets = np.concatenate([[0], np.cumsum(made)])
    at = np.arange(offsets[-1]) - np.repeat(offsets[:-1] - ends[:-1], made)
    length = np.minimum(n, size)[owner]
    h = mix(length.astype(np.uint64))
    for k in range(size):
        live = length > k
        if live.all():
            h = mix(h * _PRIME + word[at + k])
        else:
            h[live] = mix(h[live] * _PRIME + word[at[live] + k])
    return distinct_by_owner(owner, h, len(n))


def distinct_by_owner(owner: np.ndarray, values: np.ndarray, owners: int) -> tuple[np.ndarray, np.ndarray]:
    """Values without repeats inside each owner, sorted by owner and value, and each owner's offset."""
    order = np.argsort(values, kind="stable")
    order = order[np.argsort(owner[order].astype(np.int32), kind="stable")]
    owner, values = owner[order], values[order]
    new = np.ones(len(values), bool)
    new[1:] = (values[1:] != values[:-1]) | (owner[1:] != owner[:-1])
    return values[new], np.concatenate([[0], np.cumsum(np.bincount(owner[new], minlength=owners))])
