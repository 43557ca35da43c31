"""Count the tokens of greedy longest-match splitting without building the tokens.

The vocabulary is stored as a trie.  Each trie node also holds a failure link:
the node where matching goes on when no longer entry fits, together with the
number of tokens that are complete by then.  One pass over a word, following
children and failure links, adds up these numbers, in time linear in its length.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from ..session import ship_package
from .common import small_batches, texts

# Distinct words whose counts one Python worker remembers; beyond it, it starts afresh.
MAX_REMEMBERED = 600_000
NO_LINK = -1


class LongestMatchCounter:
    """Linear-time token counts of single words for one vocabulary of byte strings."""

    def __init__(self, vocabulary: Iterable[bytes]):
        self.child: dict[int, int] = {}
        self.link = [NO_LINK]
        self.popped = [0]
        ends = {0: False}
        for entry in vocabulary:
            node = 0
            for byte in entry:
                key = node << 8 | byte
                if key not in self.child:
                    self.child[key] = len(self.link)
                    ends[len(self.link)] = False
                    self.link.append(NO_LINK)
                    self.popped.append(0)
                node = self.child[key]
            ends[node] = node > 0
        self._link_nodes(ends)

    def _link_nodes(self, ends: dict[int, bool]) -> None:
        """Set failure links level by level: a node's link only depends on shorter strings."""
        depth = {0: 0}
        for key, node in self.child.items():
            depth[node] = depth[key >> 8] + 1
        for key, node in sorted(self.child.items(), key=lambda item: depth[item[1]]):
            if ends[node]:
                self.link[node], self.popped[node] = 0, 1
                continue
            at, popped = self.link[key >> 8], self.popped[key >> 8]
            while at != NO_LINK and (at << 8 | key & 255) not in self.child:
                popped += self.popped[at]
                at = self.link[at]
            if at != NO_LINK:
                self.link[node], self.popped[node] = self.child[at << 8 | key & 255], popped

    def count(self, word: bytes) -> int:
        """Tokens of ``word``; a word that the vocabulary cannot spell counts as one unknown token."""
        node, total = 0, 0
        child, link, popped = self.child, self.link, self.popped
        for byte in word:
            while (following := child.get(node << 8 | byte)) is None:
                total += popped[node]
                node = link[node]
                if node == NO_LINK:
                    return 1
            node = following
        while node:
            total += popped[node]
            node = link[node]
            if node == NO_LINK:
                return 1
        return total


def read_vocabulary(path: str) -> list[bytes]:
    """Entries of a rank file: one base64-coded byte string and its rank per line."""
    with open(path, "rb") as lines:
        return [base64.b64decode(line.split()[0]) for line in lines if line.strip()]


_COUNTERS: dict[str, tuple[LongestMatchCounter, dict[bytes, int]]] = {}


def count_tokens(docs: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """``doc_id``, ``n_words`` and ``n_tokens`` of every whole text.

    Words are runs of bytes other than ASCII white space.  Each is matched with
    one space ahead of it, the form in which rank files store the start of a word.
    Null and empty texts have no words; rows are counted one by one, repeated
    rows too.  ``vocabulary`` is a rank file's path, readable on every executor.
    """
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    ship_package(docs.sparkSession)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if path not in _COUNTERS:
            _COUNTERS[path] = (LongestMatchCounter(read_vocabulary(path)), {})
        counter, known = _COUNTERS[path]
        for batch in small_batches(batches):
            n_words, n_tokens = [], []
            for text in texts(batch.column("text")):
                words = text.split()
                found = list(map(known.get, words))
                if None in found:
                    if len(known) > MAX_REMEMBERED:
                        known.clear()
                    for word in words:
                        if word not in known:
                            known[word] = counter.count(b" " + word)
                    found = map(known.__getitem__, words)
                n_words.append(len(words))
                n_tokens.append(sum(found))
            columns = [batch.column("doc_id"), pa.array(n_words, pa.int64()), pa.array(n_tokens, pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_words", "n_tokens"])

    rows = docs.selectExpr("cast(doc_id as long) doc_id", "cast(text as string) text")
    return rows.mapInArrow(count, "doc_id long, n_words long, n_tokens long")
