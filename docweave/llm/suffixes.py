"""Order the suffixes of a byte array by two-stage sorting, as far as repeats of a fixed length need it."""

from __future__ import annotations

import numpy as np

from docweave.llm.words import mix, powers


def rolling(data: np.ndarray, size: int) -> np.ndarray:
    """A 64-bit hash of the ``size`` bytes that start at each place; places too near the end are left out."""
    if len(data) < size:
        return np.zeros(0, np.uint64)
    up, down = powers(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((mix(np.arange(1, 257, dtype=np.uint64)) | np.uint64(1))[data] * up[:-1], dtype=np.uint64, out=sums[1:])
    return mix((sums[size:] - sums[:-size]) * down[: len(data) - size + 1])


def _sorted_directly(places: np.ndarray, words: np.ndarray, window: np.ndarray, depth: int) -> np.ndarray:
    """``places`` in the order of their first ``depth`` bytes, eight bytes at a time.

    Places whose windows are equal are left as they are: no later byte matters.
    """
    order = places[np.argsort(words[places], kind="stable")]
    group = np.cumsum(np.r_[0, words[order[1:]] != words[order[:-1]]]) if len(order) else order
    open_at = np.arange(len(order))
    for at in range(8, depth, 8):
        if not len(open_at):
            break
        g, w = group[open_at], window[order[open_at]]
        first = np.flatnonzero(np.r_[True, g[1:] != g[:-1]])
        mixed = np.minimum.reduceat(w, first) != np.maximum.reduceat(w, first)
        open_at = open_at[np.repeat(mixed, np.diff(np.r_[first, len(g)]))]
        if not len(open_at):
            break
        part, g = order[open_at], group[open_at]
        key = words[np.minimum(part + at, len(words) - 1)]
        by = np.lexsort((key, g))
        part, g, key = part[by], g[by], key[by]
        order[open_at] = part
        # A new group starts where the key changes; its number is its first index, which keeps groups in order.
        new = np.r_[True, (g[1:] != g[:-1]) | (key[1:] != key[:-1])]
        group[open_at] = np.maximum.accumulate(np.where(new, open_at, 0)) + len(order)
    return order


def suffix_order(data: np.ndarray, wanted: np.ndarray, window: np.ndarray, depth: int) -> np.ndarray:
    """The places marked in ``wanted`` in the order of the ``depth`` bytes that follow them.

    A suffix smaller than its successor is sorted directly.  Any other one starts with
    a byte at least as large as its successor's, so its rank follows from that: scanning
    the buckets of first bytes in ascending order meets the successors in their order,
    and each one met puts its predecessor next into the bucket where that belongs.
    """
    n = len(data)
    step = np.sign(np.diff(data.astype(np.int16), append=-1))
    settled = np.where(step != 0, np.arange(n), n)
    smaller = step[np.minimum.accumulate(settled[::-1])[::-1]] > 0
    # Suffixes to be induced need their successors, up to the next one that is sorted directly.
    following = np.minimum.accumulate(np.where(smaller, np.arange(n), n)[::-1])[::-1]
    ends = np.bincount(np.minimum(following[wanted] + 1, n), minlength=n + 1)
    used = np.cumsum(wanted - ends[:n]) > 0

    padded = np.r_[data, np.zeros(8, np.uint8)].astype(np.uint64)
    words = np.zeros(n, np.uint64)
    for i in range(8):
        words = words << np.uint64(8) | padded[i : n + i]
    full = np.r_[window, mix(np.arange(n - len(window), dtype=np.uint64) + np.uint64(1))]
    direct = _sorted_directly(np.flatnonzero(used & smaller), words, full, depth)
    borders = np.searchsorted(data[direct], np.arange(257))

    buckets: list[list[np.ndarray]] = [[] for _ in range(256)]
    order = []
    # The empty suffix comes first of all and is the successor of the last place.
    if used[n - 1] and not smaller[n - 1]:
        buckets[data[n - 1]].append(np.array([n - 1]))
    for byte in range(256):
        scanned = 0
        while True:
            if scanned < len(buckets[byte]):
                met = buckets[byte][scanned]
            elif scanned == len(buckets[byte]):
                met = direct[borders[byte] : borders[byte + 1]]
            else:
                break
            last = scanned == len(buckets[byte])
            order.append(met)
            before = met[met > 0] - 1
            before = before[used[before] & ~smaller[before]]
            firsts = data[before]
            for value in np.unique(firsts):
                buckets[value].append(before[firsts == value])
            scanned += 1
            if last:
                break
    order = np.concatenate(order)
    return order[wanted[order]]


def repeated_starts(data: np.ndarray, wanted: np.ndarray, size: int) -> np.ndarray:
    """Which ``wanted`` places start ``size`` bytes that also start at another wanted place."""
    window = rolling(data, size)
    order = suffix_order(data, wanted, window, size)
    # Neighbours share a prefix of ``size`` bytes exactly where their windows are equal.
    same = window[order[1:]] == window[order[:-1]]
    repeated = np.zeros(len(data), bool)
    repeated[order[1:][same]] = True
    repeated[order[:-1][same]] = True
    return repeated
