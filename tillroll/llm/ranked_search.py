"""The best documents for each search text, by the Best Position Algorithm.

Every task turns its documents into impact lists: for each search term, the
documents that hold it, largest share of the score first.  All lists of a search
text are read from the top.  A document that turns up is looked up in the other
lists at once, which gives its whole score and its place in each of them.  The
best position of a list is the last one before its first unread place; no unread
document can have more than the shares at the best positions together.  Reading
stops once that sum lies strictly below the score of the last document wanted.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .common import WorkTables, small_batches, texts

# Terms are runs of ASCII letters and digits and of all other characters beyond ASCII; only A-Z are lower-cased.
TERM_BYTES = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()
TOP = 50
# Bytes of search texts that are answered in one pass over the documents.
ITEM_BYTES = 8 << 20
# Entries of the impact lists that a task holds at once, and places read from each list at first.
ENTRIES = 2_000_000
STEP = 64


def terms(text: bytes) -> list[bytes]:
    """Terms of a UTF-8 text in order, with repeats."""
    return text.translate(TERM_BYTES).split()


def _postings(batches: Iterator[pa.RecordBatch], number: dict[bytes, int]) -> Iterator[pa.RecordBatch]:
    """Length and search terms (with their counts) of every document that has any term."""
    for batch in small_batches(batches):
        ids, lengths, held, counts = [], [], [], []
        for doc, text in zip(batch.column("doc_id").to_pylist(), texts(batch.column("text"))):
            found = terms(text)
            if found:
                count = {number[t]: c for t, c in Counter(found).items() if t in number}
                ids.append(doc)
                lengths.append(len(found))
                held.append(list(count))
                counts.append(list(count.values()))
        columns = [pa.array(ids, pa.int64()), pa.array(lengths, pa.int64())]
        columns += [pa.array(x, pa.list_(pa.int32())) for x in (held, counts)]
        yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n", "terms", "counts"])


class ImpactLists:
    """Impact lists of a bounded number of documents, with direct access by document."""

    def __init__(self, docs: np.ndarray, doc: np.ndarray, term: np.ndarray, impact: np.ndarray):
        """``docs``: ids in ascending order; one entry for each ``doc`` (its place there) and ``term``."""
        self.docs = docs
        order = np.lexsort((doc, -impact, term))
        self.doc, self.impact, term = doc[order], impact[order], term[order]
        self.size = np.int64(len(docs))
        key = term * self.size + self.doc
        self.place = np.argsort(key)
        self.key = key[self.place]
        heads = np.flatnonzero(np.diff(term, prepend=-1))
        self.lists = dict(zip(term[heads].tolist(), zip(heads.tolist(), [*heads[1:].tolist(), len(term)])))

    def look_up(self, terms: np.ndarray, docs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Places of ``docs`` in the lists of ``terms``, and whether they are there (one row per term)."""
        key = terms[:, None] * self.size + docs
        at = np.minimum(np.searchsorted(self.key, key), len(self.key) - 1)
        return self.place[at], self.key[at] == key

    def best(self, wanted: list[int], k: int, floor: int, step: int = STEP) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of documents that hold the ``k`` best ones, leaving out those below ``floor``."""
        held = [t for t in wanted if t in self.lists]
        start, end = np.array([self.lists[t] for t in held], np.int64).reshape(-1, 2).T
        held = np.array(held, np.int64)
        # One flag for each place of the lists, which follow each other.
        offset = np.cumsum(end - start) - (end - start)
        read = np.zeros(int((end - start).sum()), bool)
        known = np.zeros(self.size, bool)
        best, depth = start.copy(), start.copy()
        docs, scores = np.zeros(0, np.int64), np.zeros(0, np.int64)
        while (best < end).any():
            new = np.concatenate([self.doc[a : min(a + step, b)] for a, b in zip(depth, end)])
            depth, step = np.minimum(depth + step, end), step * 2
            new = np.unique(new[~known[new]])
            known[new] = True
            place, there = self.look_up(held, new)
            docs = np.append(docs, new)
            scores = np.append(scores, np.where(there, self.impact[place], 0).sum(0))
            read[(place - start[:, None] + offset[:, None])[there]] = True
            for i in np.flatnonzero(best < end):
                unread = read[offset[i] + best[i] - start[i] : offset[i] + end[i] - start[i]]
                first = int(unread.argmin())
                best[i] = end[i] if unread[first] else best[i] + first
            last = floor if len(scores) < k else max(floor, int(np.partition(scores, -k)[-k]))
            # Lists read to their end hold no unread document.
            limit = self.impact[np.maximum(best - 1, start)[best < end]].sum()
            if limit < last:
                break
        keep = scores >= max(floor, 1)
        docs, scores = self.docs[docs[keep]], scores[keep]
        first = np.lexsort((docs, -scores))[:k]
        return docs[first], scores[first]


def _impacts(batches: Iterator[pa.RecordBatch], weights: np.ndarray, n_docs: int, n_terms: int) -> Iterator[ImpactLists]:
    """Impact lists over groups of documents with about ``ENTRIES`` entries."""
    parts, entries = [], 0

    def lists() -> ImpactLists:
        ids, n, sizes, term, count = (np.concatenate(x) for x in zip(*parts))
        order = np.argsort(ids, kind="stable")
        place = np.empty_like(order)
        place[order] = np.arange(len(order))
        doc, m = (np.repeat(x, sizes) for x in (place, 50 + 50 * n * n_docs // n_terms))
        count = count.astype(np.int64)
        impact = weights[term] * (1_000_000_000 * count // (1000 * count + 20 * m))
        some = impact > 0
        return ImpactLists(ids[order], doc[some], term[some].astype(np.int64), impact[some])

    for batch in small_batches(batches):
        held, counts = batch.column("terms"), batch.column("counts")
        sizes = held.value_lengths().to_numpy()
        ids, n = batch.column("doc_id").to_numpy(), batch.column("n").to_numpy()
        parts.append((ids, n, sizes, held.flatten().to_numpy(), counts.flatten().to_numpy()))
        entries += int(sizes.sum())
        if entries >= ENTRIES:
            yield lists()
            parts, entries = [], 0
    if entries:
        yield lists()


def _search(batches: Iterator[pa.RecordBatch], items: list[list[int]], k: int, *figures) -> Iterator[pa.RecordBatch]:
    """The ``k`` best documents of one task for each item, given by its position."""
    best = [(np.zeros(0, np.int64), np.zeros(0, np.int64))] * len(items)
    for lists in _impacts(batches, *figures):
        for i, wanted in enumerate(items):
            docs, scores = best[i]
            # A later document with the score of the last one can still have a smaller id.
            found = lists.best(wanted, k, int(scores[-1]) if len(scores) == k else 0) if len(lists.key) else (docs[:0], scores[:0])
            docs, scores = np.append(docs, found[0]), np.append(scores, found[1])
            first = np.lexsort((docs, -scores))[:k]
            best[i] = docs[first], scores[first]
    for i, (docs, scores) in enumerate(best):
        if len(docs):
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(docs), i, np.int32)), pa.array(docs), pa.array(scores)], ["item", "doc_id", "score"])


def _search_block(work: WorkTables, documents: DataFrame, items: dict[int | None, set[bytes]], k: int, name: str) -> DataFrame:
    """Best documents for items whose terms fit into every task."""
    number = {t: i for i, t in enumerate(sorted(set().union(*items.values())))}
    schema = "doc_id long, n long, terms array<int>, counts array<int>"
    postings = work.save(documents.mapInArrow(lambda b: _postings(b, number), schema), f"postings{name}")
    n_docs, n_terms = postings.agg(F.count("n"), F.coalesce(F.sum("n"), F.lit(1))).first()
    weights = np.zeros(len(number), np.int64)
    for term, held in postings.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        weights[term] = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * held + 1)))
    wanted = [[number[t] for t in found] for found in items.values()]
    search = lambda batches: _search(batches, wanted, k, weights, n_docs, n_terms)
    found = postings.mapInArrow(search, "item int, doc_id long, score long")
    names = documents.sparkSession.createDataFrame(list(enumerate(items)), "item int, item_id long")
    place = F.row_number().over(Window.partitionBy("item").orderBy(F.desc("score"), "doc_id"))
    top = found.withColumn("rank", place).where(F.col("rank") <= k)
    # As many rows as there are items in the block.
    return top.join(F.broadcast(names), "item").select("item_id", "rank", "doc_id", "score")


def search(documents: DataFrame, items: DataFrame, k: int = TOP) -> DataFrame:
    """The ``k`` highest-scoring ``documents`` (``doc_id``, ``text``) for each of ``items`` (``item_id``, ``text``).

    A document's score sums, over the distinct terms of the item, the term's
    rarity times a share that grows with the term's count in the document and
    falls with the document's length against the average.  Returns ``item_id``,
    ``rank`` (from 1), ``doc_id`` and ``score``; documents without a score above 0
    are left out, and equal scores are ranked by ascending id.

    Missing texts have no terms.  Rows of ``items`` with the same id, or without
    one, are one item.  Documents without id take no part; repeated ones are ranked
    each.  Other columns are ignored; without documents or items there is no result.
    """
    work = WorkTables(documents.sparkSession, "ranked-search")
    documents = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").where("doc_id is not null")
    items = items.select(F.col("item_id").cast("long").alias("item_id"), "text").where("text is not null")
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = total // ITEM_BYTES + 1
    result = None
    for block in range(blocks):
        wanted: dict[int | None, set[bytes]] = {}
        for item, text in items.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).toLocalIterator():
            wanted.setdefault(item, set()).update(terms(text.encode()))
        found = _search_block(work, documents, wanted, k, str(block))
        result = found if result is None else result.union(found)
    return result
