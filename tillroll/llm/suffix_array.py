"""Maximal repeats from an enhanced suffix array, with numpy."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np


# Bytes that the first ranking compares at once.
FIRST = 8


def suffix_array(data: np.ndarray, longest: int) -> tuple[np.ndarray, list[np.ndarray]]:
    """Order of all suffixes by at least their first ``longest`` bytes, and the ranks of their first 8, 16, 32 ... bytes."""
    padded = np.concatenate([data, np.zeros(FIRST, np.uint8)])
    key = np.zeros(len(data), np.uint64)
    for k in range(FIRST):
        key = key << np.uint64(8) | padded[k : k + len(data)]
    ranks, reach = [], FIRST
    while True:
        order = np.argsort(key)
        ordered = key[order]
        rank = np.zeros(len(key), np.int32)
        rank[order[1:]] = np.cumsum(ordered[1:] != ordered[:-1])
        ranks.append(rank)
        if reach >= longest or reach >= len(data):
            return order, ranks
        key = rank.astype(np.int64) << 32
        key[:-reach] |= rank[reach:].astype(np.int64) + 1
        reach *= 2


def common_prefixes(data: np.ndarray, order: np.ndarray, ranks: list[np.ndarray], left: np.ndarray) -> np.ndarray:
    """Length of the common prefix of each suffix in ``order`` and the next, within the ``left`` bytes of each."""
    a, b = order[:-1].copy(), order[1:].copy()
    most = np.minimum(left[a], left[b])
    length = np.zeros(len(a), np.int64)
    end = len(data) - 1

    def extend(level: np.ndarray, n: int, rows: np.ndarray) -> np.ndarray:
        same = (a <= end) & (b <= end) & rows
        same[same] = level[a[same]] == level[b[same]]
        for place in (a, b, length):
            place[same] += n
        return same

    every = np.ones(len(a), bool)
    for number in range(len(ranks) - 1, -1, -1):
        extend(ranks[number], FIRST << number, every)
    open_ = every
    for _ in range(FIRST - 1):
        open_ = extend(data, 1, open_)
    return np.minimum(length, most)


def maximal_repeats(prefixes: np.ndarray, before: np.ndarray, shortest: int) -> Iterator[tuple[int, int, int]]:
    """(length, first, last): places in the suffix array that share a repeat which can't be extended.

    ``prefixes[i]`` is the common prefix of suffixes i and i + 1 and ``before[i]``
    the byte ahead of suffix i (each negative value differs from all others).  A
    stack holds the open intervals of the common-prefix tree; an interval is a
    maximal repeat if more than one byte stands ahead of its suffixes.
    """
    close = np.flatnonzero(prefixes >= shortest)
    if not len(close):
        return
    differs = np.concatenate([[0], np.cumsum((before[1:] != before[:-1]) | (before[1:] < 0))])
    breaks = np.flatnonzero(np.diff(close) > 1)
    firsts = close[np.concatenate([[0], breaks + 1])]
    lasts = close[np.concatenate([breaks, [len(close) - 1]])] + 1
    # Runs with one and the same byte ahead hold no maximal repeat.
    diverse = differs[lasts] > differs[firsts]
    for first, last in zip(firsts[diverse].tolist(), lasts[diverse].tolist()):
        stack: list[tuple[int, int]] = []
        for place, length in enumerate([*prefixes[first:last].tolist(), 0], first):
            start = place
            while stack and stack[-1][0] > length:
                deep, start = stack.pop()
                if differs[place] > differs[start]:
                    yield deep, start, place
            if length and (not stack or stack[-1][0] < length):
                stack.append((length, start))
