"""Token ids of whole texts, computed once per distinct word.

Texts are cut before their spaces, and between a letter and the punctuation
after it, into pieces that a tokenizer treats independently.  Each distinct
piece is encoded once by the ``tokenizers`` library and remembered, and a text's
ids are gathered from the remembered ones.  This gives the same ids as encoding
the text in one call.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# UTF-8 bytes of Unicode white space, the set that \s stands for in tokenizer files: single bytes, and longer characters.
_SPACE = np.isin(np.arange(256), [*range(9, 14), 32])
_WIDE_SPACES = re.compile(rb"\xc2[\x85\xa0]|\xe1\x9a\x80|\xe2\x80[\x80-\x8a\xa8\xa9\xaf]|\xe2\x81\x9f|\xe3\x80\x80")
_LETTER = np.isin(np.arange(256), [*range(65, 91), *range(97, 123)])
# ASCII punctuation; an apostrophe may belong to a token with the letters after it, but never with those before.
_PUNCTUATION = np.isin(np.arange(256), [*range(33, 48), *range(58, 65), *range(91, 97), *range(123, 127)])

# Distinct pieces remembered by one Python worker; beyond it, it starts afresh.
MAX_REMEMBERED = 1_200_000
# Pieces that one call of the library encodes as one text.
JOINED = 100
# Bytes of text that are cut and looked up at once.
BATCH_BYTES = 1 << 22


def _piece_starts(data: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Where the pieces of texts start in their joined UTF-8 ``data``, given where each text but the last ends.

    A piece is a word with the one space before it, its trailing punctuation, all
    but the last character of a run of white space, or that last one if it is no space.
    """
    space = _SPACE[data]
    for wide in _WIDE_SPACES.finditer(data):
        space[wide.start() : wide.end()] = True
    cut = np.zeros(len(data), bool)
    cut[1:] = space[1:] != space[:-1]
    cut[ends] = False
    words = np.flatnonzero(cut & ~space)
    before = data[words - 1]
    cut[words[before == 32]] = False
    # A last white-space character of several bytes starts two or three bytes ahead of the word.
    cut[words - np.where(before < 128, 1, np.where(data[words - 2] == 0xC2, 2, 3))] = True
    cut[1:] |= _LETTER[data[:-1]] & _PUNCTUATION[data[1:]]
    cut[:1] = True
    cut[ends] = True
    return np.flatnonzero(cut)


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file in ``folder`` (by default the folder that TOKENIZER_DIR names)."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class WordEncoder:
    """Encodes texts with one tokenizer file, remembering the ids of each distinct piece."""

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        # Special tokens are found anywhere in a text, also across pieces, so such texts go to the library whole.
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        # What stands between joined pieces: a line feed, or a control character where white space gives no ids.
        self.separator = "\n" if self.tokenizer.encode("\n", add_special_tokens=False).ids else " \x01 "
        self.mark = self.tokenizer.encode(self.separator, add_special_tokens=False).ids
        self._forget()

    def _forget(self) -> None:
        self.index: dict[str, int] = {}
        self.ids = np.zeros(1 << 20, np.uint32)
        self.starts = np.zeros(1 << 17, np.int64)
        self.known = 0

    def _remember(self, pieces: list[str]) -> None:
        """Encode unseen ``pieces``, many in one call with a separator between them."""
        joined, alone = [], []
        for piece in pieces:
            (alone if len(self.mark) != 1 or "\x01" in piece or piece.isspace() else joined).append(piece)
        groups = [self.separator.join(joined[i : i + JOINED]) + self.separator for i in range(0, len(joined), JOINED)]
        for encoding in self.tokenizer.encode_batch_fast(groups, add_special_tokens=False):
            ids = np.array(encoding.ids, np.uint32)
            marks = ids == self.mark[0]
            self._append(ids[~marks], np.flatnonzero(marks) - np.arange(marks.sum()))
        for encoding in self.tokenizer.encode_batch_fast(alone, add_special_tokens=False):
            self._append(np.array(encoding.ids, np.uint32), np.array([len(encoding.ids)]))
        self.index.update(zip(joined + alone, range(len(self.index), len(self.index) + len(pieces))))

    def _append(self, ids: np.ndarray, ends: np.ndarray) -> None:
        used = self.starts[self.known]
        if used + len(ids) > len(self.ids):
            self.ids = np.concatenate([self.ids, np.zeros(max(len(self.ids), len(ids)), np.uint32)])
        if self.known + len(ends) >= len(self.starts):
            self.starts = np.concatenate([self.starts, np.zeros(max(len(self.starts), len(ends)), np.int64)])
        self.ids[used : used + len(ids)] = ids
        self.starts[self.known + 1 : self.known + 1 + len(ends)] = used + ends
        self.known += len(ends)

    def encode(self, texts: list[str | None] | pa.Array) -> Iterator[np.ndarray]:
        """The uint32 ids of each text (null: empty), without special tokens added."""
        texts = pc.fill_null(pa.array(texts, pa.large_string()) if isinstance(texts, list) else texts.cast(pa.large_string()), "")
        # Each run of texts starts where the bytes before it reach another multiple of the size.
        sizes = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False)) // BATCH_BYTES
        runs = [0, *(np.flatnonzero(np.diff(sizes)) + 1).tolist(), len(texts)]
        for start, end in zip(runs, runs[1:]):
            yield from self._encode(texts.slice(start, end - start))

    def _encode(self, texts: pa.Array) -> Iterator[np.ndarray]:
        whole = np.zeros(len(texts), bool)
        for token in self.special:
            whole |= pc.match_substring(texts, token).to_numpy(zero_copy_only=False)
        bounds = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
        data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[bounds[0] : bounds[-1]]
        bounds = bounds - bounds[0]
        starts = _piece_starts(data, bounds[1:-1][bounds[1:-1] < len(data)]) if len(data) else np.zeros(0, np.int64)
        offsets = pa.py_buffer(np.append(starts, len(data)).astype(np.int64))
        pieces = pa.Array.from_buffers(pa.large_string(), len(starts), [None, offsets, pa.py_buffer(data)]).dictionary_encode()
        words = pieces.dictionary.to_pylist()
        if len(self.index) + len(words) > MAX_REMEMBERED and len(self.index) > MAX_REMEMBERED // 2:
            self._forget()
        at = np.fromiter(map(self.index.get, words, repeat(-1)), np.int64, len(words))
        unseen = np.flatnonzero(at < 0)
        if len(unseen):
            fresh = [words[i] for i in unseen.tolist()]
            self._remember(fresh)
            at[unseen] = [self.index[w] for w in fresh]
        at = at[pieces.indices.to_numpy()]
        first = self.starts[at]
        lengths = self.starts[at + 1] - first
        ends = np.concatenate([[0], np.cumsum(lengths)])
        ids = self.ids[np.repeat(first - ends[:-1], lengths) + np.arange(ends[-1])]
        cuts = ends[np.searchsorted(starts, bounds)]
        for i, alone in enumerate(whole.tolist()):
            if alone:
                yield np.array(self.tokenizer.encode(texts[i].as_py(), add_special_tokens=False).ids, np.uint32)
            else:
                yield ids[cuts[i] : cuts[i + 1]]


_ENCODERS: dict[str, WordEncoder] = {}


def word_encoder(path: str) -> WordEncoder:
    """This Python worker's encoder for a tokenizer file, kept between tasks."""
    if path not in _ENCODERS:
        _ENCODERS.clear()
        _ENCODERS[path] = WordEncoder(path)
    return _ENCODERS[path]
