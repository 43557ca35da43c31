"""Segment summaries for a resetting running total split across partitions.

The rule: ``total += amount``; when ``total > T`` emit an alert and set
``total = 0``.  When one key's ordered rows are spread over several
partitions, each partition's piece (a *segment*) is a function from the
total it starts with to the total it ends with.  For a segment with prefix
sums ``P`` and running maximum ``R`` of those prefix sums:

* if ``t + max(P) <= T`` nothing resets and the segment ends at ``t + P[-1]``;
* otherwise the first reset is at the first *record* (a position where
  ``R`` rises) with ``R > T - t``, and from there on the segment runs from 0,
  so it ends at a value that depends only on that record.

A start total is never above ``T`` and never below ``L``, a bound derived
from the key's earlier segments, so only records with ``R > 0`` and a
previous running maximum ``<= T - L`` can be first resets.  Their count is
bounded by ``T - L`` in cents whatever the segment length, and in practice
is a handful.  All values are integer cents.
"""

from __future__ import annotations

import bisect
from dataclasses import dataclass

import numpy as np


@dataclass
class SegmentFunction:
    total: int
    max_prefix: int
    record_max: list[int]
    record_end: list[int]

    def __call__(self, start: int, threshold: int) -> int:
        if start + self.max_prefix <= threshold:
            return start + self.total
        i = bisect.bisect_right(self.record_max, threshold - start)
        return self.record_end[i]


def prefix_stats(amounts: np.ndarray) -> tuple[int, int]:
    """(sum, largest prefix sum) of a segment."""
    p = np.cumsum(amounts, dtype="int64")
    return int(p[-1]), int(p.max())


def end_after_resets(amounts: np.ndarray, positions: np.ndarray, threshold: int) -> list[int]:
    """End total of the segment after a reset at each given position.

    Walks forward from each position; walks that reach a reset position
    already resolved stop there, since from a common reset on two walks are
    identical.
    """
    n = len(amounts)
    known: dict[int, int] = {}
    out = []
    for start in positions.tolist():
        path = [start]
        total = 0
        end = None
        pos = start + 1
        while pos < n:
            total += int(amounts[pos])
            if total > threshold:
                if pos in known:
                    end = known[pos]
                    break
                path.append(pos)
                total = 0
            pos += 1
        if end is None:
            end = total
        for p in path:
            known[p] = end
        out.append(end)
    return out


def segment_function(amounts: np.ndarray, threshold: int, lower: int) -> SegmentFunction:
    """The start-to-end function of a segment for starts in ``[lower, threshold]``."""
    p = np.cumsum(amounts, dtype="int64")
    r = np.maximum.accumulate(p)
    prev = np.empty_like(r)
    prev[0] = np.iinfo("int64").min
    prev[1:] = r[:-1]
    record = r > prev
    relevant = np.nonzero(record & (r > 0) & (prev <= threshold - lower))[0]
    ends = end_after_resets(amounts, relevant, threshold)
    return SegmentFunction(int(p[-1]), int(r[-1]), r[relevant].tolist(), ends)


def lower_bounds(segments: list[tuple]) -> dict[tuple[int, int], int]:
    """Lowest possible start total of each boundary segment.

    ``segments`` holds ``(partition, slot, key, sum, max_prefix)`` for the
    first (slot 0) and last (slot 1) segment of every partition, in
    partition order.  A key's segments are consecutive in that list.  A
    start total equals the key's prefix sum at the segment start minus the
    prefix sum at the last reset, and no earlier prefix sum exceeds the
    running maximum, so ``prefix - max(0, earlier maxima)`` bounds it from
    below (0 for a key's first segment).
    """
    bounds: dict[tuple[int, int], int] = {}
    current = object()
    prefix = best = 0
    for pid, slot, key, total, max_prefix in segments:
        if key != current:
            current, prefix, best = key, 0, 0
        bounds[(pid, slot)] = prefix - best
        best = max(best, prefix + max_prefix)
        prefix += total
    return bounds


def continued_starts(
    segments: list[tuple], functions: dict[tuple[int, int], SegmentFunction], threshold: int
) -> dict[int, tuple[object, int]]:
    """Start totals of partitions whose first segment continues a key from earlier partitions.

    ``functions`` maps (partition, slot) to the segment function of every
    boundary segment that is followed by another segment of its key.
    Returns ``partition -> (key, start total)``.
    """
    starts: dict[int, tuple[object, int]] = {}
    current = object()
    total = 0
    prev = None
    for pid, slot, key, _, _ in segments:
        if key != current:
            current, total = key, 0
        else:
            total = functions[prev](total, threshold)
            starts[pid] = (key, total)
        prev = (pid, slot)
    return starts
