"""SetSketch registers: truncated, exponentially spaced minima of a set's hashes.

For each register every set member draws an exponential value from its hash; the
register keeps ``floor(1 - log_b(minimum))``, cut to one byte.  Registers of a
union are the larger of the two, and two sets agree in a register about as often
as their Jaccard similarity, which makes register values usable both as band keys
and, jointly, for a likelihood estimate of the similarity.
"""

from __future__ import annotations

import numpy as np

from docweave.llm.words import mix

#: Ratio between successive register levels, and the rate of the exponential draws.
SPACING = 1.1
RATE = 20.0
TOP_LEVEL = 255
# Hashes worked on at a time, small enough for the processor's cache.
SLICE = 1 << 16


def registers(members: np.ndarray, ends: np.ndarray, count: int) -> np.ndarray:
    """One row of ``count`` registers for each set stored end to end in ``members``; an empty set's are 0."""
    n = len(ends) - 1
    lowest = np.full((n, count), np.iinfo(np.uint64).max, np.uint64)
    factors = mix(np.arange(1, count + 1, dtype=np.uint64) * np.uint64(0xD6E8FEB86659FD93)) | np.uint64(1)
    filled = np.flatnonzero(np.diff(ends))
    at = 0
    while at < len(filled):
        begin = ends[filled[at]]
        to = max(at + 1, int(np.searchsorted(ends[filled + 1], begin + SLICE, "right")))
        rows = filled[at:to]
        stop = ends[rows[-1] + 1]
        for low in range(begin, stop, SLICE * 4):
            part = members[low : min(stop, low + SLICE * 4)]
            inside = np.maximum(ends[rows], low) - low
            for i, f in enumerate(factors):
                drawn = np.minimum.reduceat(part * f, inside)
                lowest[rows, i] = np.minimum(lowest[rows, i], drawn)
        at = to
    uniform = (lowest >> np.uint64(11)).astype(np.float64) * 2.0**-53 + 2.0**-54
    levels = np.floor(1 - np.log(-np.log1p(-uniform) / RATE) / np.log(SPACING))
    levels[np.diff(ends) == 0] = 0
    return np.clip(levels, 0, TOP_LEVEL).astype(np.uint8)


def likeliest_similarity(
    left: np.ndarray, right: np.ndarray, left_size: np.ndarray, right_size: np.ndarray, steps: int = 100
) -> np.ndarray:
    """The Jaccard similarity that makes each pair's register comparison likeliest.

    ``left`` and ``right`` hold one row of registers per pair.  With the set sizes
    known, the chances that one register is above, below or equal to the other
    depend on the similarity alone; it is read off a grid of ``steps`` values.
    """
    above = (left > right).sum(axis=1)[:, None]
    below = (left < right).sum(axis=1)[:, None]
    equal = left.shape[1] - above - below
    u = (left_size / np.maximum(left_size + right_size, 1))[:, None]
    v = 1 - u
    most = np.minimum(u, v) / np.maximum(np.maximum(u, v), 1e-12)
    grid = most * np.linspace(0, 1, steps + 1)[None, :]
    chance = lambda x: np.clip(-np.log1p(-np.clip(x, 0, 1) * (SPACING - 1) / SPACING) / np.log(SPACING), 1e-9, 1)
    up, down = chance(u - v * grid), chance(v - u * grid)
    fit = above * np.log(up) + below * np.log(down) + equal * np.log(np.clip(1 - up - down, 1e-9, 1))
    return np.take_along_axis(grid, fit.argmax(axis=1)[:, None], axis=1)[:, 0]
