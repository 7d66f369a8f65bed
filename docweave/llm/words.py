"""Hashed word shingles of whole texts, computed on Arrow buffers with NumPy.

A word is a run of characters other than the six ASCII white-space characters
(space, tab, line feed, vertical tab, form feed, carriage return); A-Z count as
a-z.  Every word gets a 64-bit polynomial hash of its UTF-8 bytes, so no Python
string is made per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

# Texts are hashed in runs of about this many bytes: the work arrays hold eight bytes per byte.
RUN_BYTES = 1 << 20
SPACE_BYTES = (0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D)

_BASE = 0x9E3779B97F4A7C15
_STEP = np.uint64(0xD6E8FEB86659FD93)


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective 64-bit scramble, so that close inputs give unrelated outputs."""
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xE7037ED1A0B428DB)
    x ^= x >> np.uint64(29)
    x *= np.uint64(0x8EBC6AF09C88C6E3)
    x ^= x >> np.uint64(32)
    return x


@lru_cache(maxsize=1)
def _byte_tables() -> tuple[np.ndarray, np.ndarray]:
    """Per byte: its random value (A-Z as a-z), and whether it separates words."""
    folded = np.arange(256)
    folded[65:91] += 32
    values = mix((folded + 1).astype(np.uint64) * _STEP)
    space = np.zeros(256, dtype=bool)
    space[list(SPACE_BYTES)] = True
    return values, space


_POWERS: list[np.ndarray] = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of the base and of its inverse modulo 2**64."""
    if len(_POWERS[0]) < n:
        for i, b in enumerate((_BASE, pow(_BASE, -1, 1 << 64))):
            steps = np.full(n, b, dtype=np.uint64)
            steps[0] = 1
            _POWERS[i] = np.cumprod(steps, dtype=np.uint64)
    return _POWERS[0][:n], _POWERS[1][:n]


def text_buffers(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and its ``n + 1`` text offsets; null counts as empty."""
    column = column.cast(pa.large_string()).fill_null("")
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    return (np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)), at


def runs(at: np.ndarray, size: int = RUN_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of whole texts of about ``size`` bytes; a longer text gets a range of its own."""
    first, n = 0, len(at) - 1
    while first < n:
        last = max(first + 1, int(np.searchsorted(at, at[first] + size, "right")) - 1)
        yield first, min(last, n)
        first = min(last, n)


def _hashed(data: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Where words start and end, running sums of the bytes' values, and the factors that make them hashes."""
    values, space = _byte_tables()
    gap = space[data]
    before, after = np.empty_like(gap), np.empty_like(gap)
    before[0] = after[-1] = True
    before[1:], after[:-1] = gap[:-1], gap[1:]
    inner = at[(at > 0) & (at < len(data))]
    before[inner] = True
    after[inner - 1] = True
    starts, ends = np.flatnonzero(~gap & before), np.flatnonzero(~gap & after) + 1
    up, down = powers(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(values[data] * up[: len(data)], dtype=np.uint64, out=sums[1:])
    return starts, ends, sums, down


def word_hashes(data: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every word in order, and per text the index of its first word (``n + 1`` values)."""
    data, at = data[at[0] : at[-1]], at - at[0]
    if not len(data):
        return np.zeros(0, np.uint64), np.zeros(len(at), np.int64)
    starts, ends, sums, down = _hashed(data, at)
    return mix((sums[ends] - sums[starts]) * down[starts]), np.searchsorted(starts, at)


def word_prefixes(
    data: np.ndarray, at: np.ndarray, sizes: tuple[int, ...]
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Hashes of whole words (as size 0) and of the first ``sizes`` bytes of longer ones, with their texts' indexes."""
    data, at = data[at[0] : at[-1]], at - at[0]
    if not len(data):
        yield 0, np.zeros(0, np.uint64), np.zeros(0, np.int64)
        return
    starts, ends, sums, down = _hashed(data, at)
    text = np.searchsorted(at, starts, "right") - 1
    yield 0, mix((sums[ends] - sums[starts]) * down[starts]), text
    for size in sizes:
        longer = np.flatnonzero(ends - starts >= size)
        first = starts[longer]
        yield size, mix((sums[first + size] - sums[first]) * down[first]), text[longer]


def _length_salt(words: int) -> np.uint64:
    return np.uint64(words * 0xA0761D6478BD642F % (1 << 64))


def shingle_sets(data: np.ndarray, at: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The sorted distinct shingle hashes of each text, end to end, and their ``n + 1`` offsets.

    A shingle is ``size`` successive words.  A text of fewer words is one
    shingle of all its words; a text without words has none.
    """
    words, first = word_hashes(data, at)
    counts = np.diff(first)
    rolled = np.zeros(max(0, len(words) - size + 1), np.uint64)
    for j in range(size):
        rolled = rolled * _STEP + words[j : j + len(rolled)]
    rolled = mix(rolled + _length_salt(size))
    sets = []
    for i, n in enumerate(counts):
        if n >= size:
            sets.append(np.unique(rolled[first[i] : first[i] + n - size + 1]))
        elif n:
            whole = np.zeros(1, np.uint64)
            for w in words[first[i] : first[i] + n]:
                whole = whole * _STEP + w
            sets.append(mix(whole + _length_salt(int(n))))
        else:
            sets.append(np.zeros(0, np.uint64))
    ends = np.zeros(len(sets) + 1, np.int64)
    np.cumsum([len(s) for s in sets], out=ends[1:])
    return (np.concatenate(sets) if sets else np.zeros(0, np.uint64)), ends
