"""Words of Arrow text columns as numpy arrays, hashed without a Python loop over words.

Every function works on UTF-8 bytes, a bounded number of bytes at a time; only a single
text longer than that bound is held alone.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 1 << 20

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32

#: Bytes that belong to a word, after A-Z became a-z. All bytes of non-ASCII characters do.
NOT_SPACE = np.ones(256, bool)
NOT_SPACE[[0x20, *range(0x09, 0x0E)]] = False
LETTERS_AND_DIGITS = np.zeros(256, bool)
LETTERS_AND_DIGITS[[*range(0x30, 0x3A), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True

_BASE = 0x9E3779B97F4A7C15 | 1
_powers = {}


@dataclass
class Words:
    """Words of a run of texts: text i has words first[i] to first[i + 1].

    starts, ends and offsets (where each text begins) count bytes of the run.
    """

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray
    offsets: np.ndarray

    def text_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (the finaliser of splitmix64)."""
    x = x.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a text column and where each text begins; null counts as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.fill_null("").cast(pa.large_string())
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data, offsets


def chunks(offsets: np.ndarray, size: int = CHUNK_BYTES) -> Iterator[tuple[int, int]]:
    """Runs of texts of at most size bytes each, or of one longer text."""
    at = 0
    while at < len(offsets) - 1:
        end = max(at + 1, int(np.searchsorted(offsets, offsets[at] + size, "right")) - 1)
        yield at, end
        at = end


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    if n > len(_powers.get("up", ())):
        inverse = pow(_BASE, -1, 1 << 64)
        n = max(n, CHUNK_BYTES + 1)
        for name, base in (("up", _BASE), ("down", inverse)):
            steps = np.full(n, base, np.uint64)
            steps[0] = 1
            _powers[name] = np.cumprod(steps, dtype=np.uint64)
    return _powers["up"][:n], _powers["down"][:n]


def lower(data: np.ndarray) -> np.ndarray:
    return _LOWER[data]


def split(data: np.ndarray, offsets: np.ndarray, alphabet: np.ndarray) -> Words:
    """Words of lower-cased texts; offsets count from the start of data."""
    n = len(data)
    bounds = np.zeros(n + 1, bool)
    bounds[offsets] = True
    inside = alphabet[data]
    before = np.zeros(n, bool)
    before[1:] = inside[:-1]
    starts = np.flatnonzero(inside & (~before | bounds[:-1]))
    after = np.zeros(n, bool)
    after[:-1] = inside[1:]
    ends = np.flatnonzero(inside & (~after | bounds[1:])) + 1
    up, down = _power_tables(n + 1)
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * up[:n], out=sums[1:])
    hashes = mix((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(np.uint64))
    return Words(hashes, starts, ends, np.searchsorted(starts, offsets), offsets)


def word_chunks(
    column: pa.Array, alphabet: np.ndarray, size: int = CHUNK_BYTES
) -> Iterator[tuple[int, int, np.ndarray, Words]]:
    """For each run of texts: first row, end row, lower-cased bytes and words."""
    data, offsets = utf8(column)
    for at, end in chunks(offsets, size):
        part = lower(data[offsets[at] : offsets[end]])
        yield at, end, part, split(part, offsets[at : end + 1] - offsets[at], alphabet)


def sequences(hashes: np.ndarray, n: int) -> np.ndarray:
    """A hash for each run of n successive words; runs may span texts."""
    count = max(0, len(hashes) - n + 1)
    out = np.zeros(count, np.uint64)
    for i in range(n):
        out = out * np.uint64(0xD1342543DE82EF95) + hashes[i : i + count]
    return mix(out)


def shingle_sets(words: Words, n: int) -> list[np.ndarray]:
    """Sorted distinct hashes of n successive words of each text.

    A text of fewer words has its whole sequence as its only shingle, one without words has
    none.
    """
    runs, first = sequences(words.hashes, n), words.first
    out = []
    for a, b in zip(first[:-1].tolist(), first[1:].tolist(), strict=True):
        if b - a >= n:
            out.append(np.unique(runs[a : b - n + 1]))
        elif b > a:
            out.append(sequences(words.hashes[a:b], b - a) + np.uint64(b - a))
        else:
            out.append(runs[:0])
    return out
