"""Hashed word shingles of whole texts, computed with numpy for many texts at once."""

from __future__ import annotations

import numpy as np

from .common import mix64

WORDS_PER_SHINGLE = 5
# Texts are hashed together up to this size; longer ones alone.
CHUNK_BYTES = 1_000_000
_FACTOR = np.uint64(0x5851F42D4C957F2D)
_INVERSE = np.uint64(pow(0x5851F42D4C957F2D, -1, 2**64))
# Bytes with A-Z in lower case, and which bytes are white space.
_LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], np.uint8)
_SPACE = np.isin(np.arange(256), [32, 9, 10, 11, 12, 13])


def _powers(factor: np.uint64, n: int) -> np.ndarray:
    return np.concatenate([np.ones(1, np.uint64), np.cumprod(np.full(max(n - 1, 0), factor, np.uint64))])[:n]


def word_hashes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of all lower-cased words in order, and the number of words of each text."""
    raw = np.frombuffer(b" ".join([*texts, b""]), np.uint8)
    if not len(raw):
        return np.zeros(0, np.uint64), np.zeros(len(texts), np.int64)
    word = np.concatenate([[False], ~_SPACE[raw], [False]])
    edges = np.flatnonzero(word[1:] != word[:-1])
    starts, ends = edges[::2], edges[1::2]
    sums = np.zeros(len(raw) + 1, np.uint64)
    np.cumsum((_LOWER[raw].astype(np.uint64) + np.uint64(1)) * _powers(_FACTOR, len(raw)), out=sums[1:])
    hashes = (sums[ends] - sums[starts]) * _powers(_INVERSE, len(raw))[starts]
    text_ends = np.cumsum([len(t) + 1 for t in texts])
    return mix64(hashes), np.diff(np.searchsorted(starts, text_ends), prepend=0)


def shingle_sets(texts: list[bytes], n: int = WORDS_PER_SHINGLE) -> list[np.ndarray]:
    """Each text's distinct shingles of ``n`` words as ascending hashes; shorter texts are one shingle, empty ones none."""
    result, group, size = [], [], 0
    for text in texts:
        if group and size + len(text) > CHUNK_BYTES:
            result += _sets(group, n)
            group, size = [], 0
        group.append(text)
        size += len(text)
    return result + _sets(group, n)


def _sets(texts: list[bytes], n: int) -> list[np.ndarray]:
    words, counts = word_hashes(texts)
    whole = np.zeros(max(len(words) - n + 1, 0), np.uint64)
    for k in range(n):
        whole = mix64(whole ^ words[k : k + len(whole)], k)
    result, start = [], 0
    for count in counts.tolist():
        if count >= n:
            result.append(np.unique(whole[start : start + count - n + 1]))
        else:
            one = np.full(min(count, 1), count, np.uint64)
            for k in range(count):
                one = mix64(one ^ words[start + k], k)
            result.append(one)
        start += count
    return result
