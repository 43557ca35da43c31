"""Pack documents into training sequences of fixed length.

Only the counts of piece lengths matter for a good packing, and there are no
more different lengths than a sequence has tokens.  Patterns of a few lengths
that fill a sequence are enumerated, non-negative least squares finds how often
to repeat each so that together they use up the counts, and the rest, such as
short pieces of which a sequence holds many, is packed by best fit.  Every piece then looks up its place from its rank
among the pieces of its length.
"""

from __future__ import annotations

import zlib
from bisect import bisect_right
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from .common import WorkTables, numbered, small_batches
from .encoding import tokenizer_path, word_encoder

CAPACITY = 2048
END_ID = 0
# Second lengths tried with each first length when patterns are enumerated, and steps of the least-squares fit.
PARTNERS = 48
FIT_STEPS = 400
# Patterns are fitted only if they fill at least this share of a sequence.
FULL = 0.99


def _best_fit(lengths: list[int], room: int) -> int:
    """The largest of the ascending ``lengths`` that fits into ``room``, or 0."""
    i = bisect_right(lengths, room)
    return lengths[i - 1] if i else 0


def _patterns(lengths: list[int], capacity: int) -> np.ndarray:
    """Patterns of up to four lengths (0: none) that leave next to nothing of a sequence empty."""
    found = set()
    for first in lengths:
        room = capacity - first
        fitting = bisect_right(lengths, min(first, room))
        tried = {lengths[int(i)] for i in np.linspace(0, fitting - 1, min(PARTNERS, fitting))} if fitting else set()
        tried |= {_best_fit(lengths, room)}
        for second in tried:
            third = _best_fit(lengths, room - second) if second else 0
            fourth = _best_fit(lengths, room - second - third) if third else 0
            if first + second + third + fourth >= FULL * capacity:
                found.add(tuple(sorted((first, second, third, fourth), reverse=True)))
    return np.array(sorted(found), np.int64).reshape(-1, 4)


def _fit(patterns: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Repeats x >= 0 of each pattern that minimise |A x - counts|, by accelerated projected gradient steps."""
    flat, used = patterns.ravel(), (patterns > 0).astype(float)
    apply = lambda x: np.bincount(flat, (x[:, None] * used).ravel(), len(counts))
    back = lambda r: (r[patterns] * used).sum(1)
    # The step follows each pattern's own curvature bound, the row sums of A^T A.
    step = 1.0 / np.maximum(back(apply(np.ones(len(patterns)))), 1.0)
    x = y = np.zeros(len(patterns))
    t = 1.0
    for _ in range(FIT_STEPS):
        new = np.maximum(y - step * back(apply(y) - counts), 0)
        t_new = (1 + (1 + 4 * t * t) ** 0.5) / 2
        y, x, t = new + (t - 1) / t_new * (new - x), new, t_new
    return x


def packing_plan(counts: dict[int, int], capacity: int) -> list[tuple[tuple[int, ...], int]]:
    """(lengths in a sequence, how many such sequences) that use up the counts of piece lengths exactly."""
    left = np.zeros(capacity + 1, np.int64)
    for length, n in counts.items():
        left[length] = n
    plan = []

    def take(pattern: list[int], most: float) -> None:
        need = np.bincount(pattern)
        at = np.flatnonzero(need)
        n = int(min(most, (left[at] // need[at]).min()))
        if n > 0:
            left[at] -= n * need[at]
            plan.append((tuple(pattern), n))

    take([capacity], float("inf"))
    lengths = np.flatnonzero(left).tolist()
    if lengths:
        patterns = _patterns(lengths, capacity)
        repeats = np.floor(_fit(patterns, left.astype(float)) + 1e-6)
        for i in np.argsort(-repeats, kind="stable"):
            if repeats[i] < 1:
                break
            take([x for x in patterns[i].tolist() if x], repeats[i])
    while (lengths := np.flatnonzero(left).tolist()):
        pattern, room = [lengths[-1]], capacity - lengths[-1]
        while (fits := _best_fit(lengths, room)):
            if left[fits] <= pattern.count(fits):
                lengths.remove(fits)
                continue
            pattern.append(fits)
            room -= fits
        take(pattern, float("inf"))
    return plan


def _slots(plan: list[tuple[tuple[int, ...], int]], counts: dict[int, int]) -> np.ndarray:
    """Rows (first position, first sequence, offset) for pieces numbered by length, ascending by position."""
    following, total = {}, 0
    for length in sorted(counts):
        following[length] = total
        total += counts[length]
    rows, sequence = [], 0
    for pattern, n in plan:
        offset = 0
        for length in pattern:
            rows.append((following[length], sequence, offset))
            following[length] += n
            offset += length
        sequence += n
    return np.array(sorted(rows), np.int64).reshape(-1, 3)


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY) -> DataFrame:
    """Encode each document, end it with id 0 and cut it into pieces of at most ``capacity`` tokens.

    Null texts count as empty.  Returns ``doc_id``, ``piece``, ``start``,
    ``length`` and ``ids_crc32`` (over the ids as little-endian 32-bit integers).
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(tokenizer)
        for batch in small_batches(batches):
            rows = []
            for doc_id, ids in zip(batch.column("doc_id").to_pylist(), encoder.encode(batch.column("text"))):
                ids = np.append(ids, END_ID).astype("<u4")
                for piece, start in enumerate(range(0, len(ids), capacity)):
                    part = ids[start : start + capacity]
                    rows.append((doc_id, piece, start, len(part), zlib.crc32(part.tobytes())))
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*rows), [pa.int64(), pa.int32()] + [pa.int64()] * 3)],
                ["doc_id", "piece", "start", "length", "ids_crc32"],
            )

    schema = "doc_id long, piece int, start long, length long, ids_crc32 long"
    return docs.selectExpr("cast(doc_id as long) doc_id", "cast(text as string) text").mapInArrow(encode, schema)


def pack(docs: DataFrame, tokenizer: str | None = None, capacity: int = CAPACITY) -> DataFrame:
    """Assign every document's tokens to sequences of at most ``capacity`` tokens.

    Returns the columns of ``token_pieces`` with ``sequence_id`` and ``offset``
    (place in the sequence, without gaps from 0).  Only documents longer than a
    sequence are cut.  Every row of ``docs`` is packed, repeated rows too; an
    empty table gives no rows.  The driver holds one count per piece length.
    """
    work = WorkTables(docs.sparkSession, "packing")
    pieces = work.save(token_pieces(docs, tokenizer or tokenizer_path("word_bpe_49k.json"), capacity), "pieces")
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    slots = _slots(packing_plan(counts, capacity), counts)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            position = batch.column("position").to_numpy()
            slot = slots[np.searchsorted(slots[:, 0], position, side="right") - 1]
            columns = batch.columns[:-1] + [pa.array(slot[:, 1] + position - slot[:, 0]), pa.array(slot[:, 2])]
            yield pa.RecordBatch.from_arrays(columns, batch.schema.names[:-1] + ["sequence_id", "offset"])

    ordered = numbered(work, pieces, ["length", "doc_id", "piece"], "ordered")
    names = ["doc_id", "piece", "start", "length", "ids_crc32"]
    schema = "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long"
    return ordered.select(*names, "position").mapInArrow(place, schema)
