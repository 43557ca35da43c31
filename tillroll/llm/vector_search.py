"""Nearest vectors by an inverted multi-index.

Each vector is cut into two halves, and each half is replaced by the nearest
centroid of its own codebook, so that few centroids span many cells.  A query goes
through the pairs of centroids by their summed distance, nearest first, with a
heap, and is compared with the entries of the cells that it meets.

It does so twice.  The first walk ends after a fixed number of entries and gives
every query some near vectors.  The second walk visits every other cell that can
still hold a nearer one, judged by the cell's distance and the spread of its
entries, so that it is short where vectors form groups and long where they don't.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .common import WorkTables, small_batches
from .vector_dedup import _packed as unit_vectors

NEIGHBOURS = 5
# Entries in a cell on average, and most centroids of a half.
CELL = 256
CENTROIDS = 512
# The codebooks are fitted on vectors of about as many bytes; all vectors are indexed.
SAMPLE_BYTES = 16 << 20
# Entries that the first walk of a query meets at least.
FIRST_WALK = 2048
# Vectors on either side of one comparison are about as many bytes.
BLOCK_BYTES = 8 << 20


def closest(x: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Number of the nearest centre for each row."""
    parts = [x[i : i + 4096] @ (-2 * centres.T) for i in range(0, len(x), 4096)]
    return np.concatenate([(p + (centres**2).sum(1)).argmin(1) for p in parts]) if parts else np.zeros(0, np.int64)


def codebook(x: np.ndarray, size: int, rounds: int = 12) -> np.ndarray:
    """``size`` centroids of the rows by Lloyd's rounds."""
    centres = x[np.random.default_rng(size).permutation(len(x))[:size]].copy()
    for _ in range(rounds):
        at = closest(x, centres)
        n = np.bincount(at, minlength=len(centres))
        sums = np.stack([np.bincount(at, column, len(centres)) for column in x.T], 1) if x.shape[1] else centres
        centres[n > 0] = sums[n > 0] / n[n > 0, None]
    return centres


class MultiIndex:
    """Codebooks of both halves, and size and spread of every cell."""

    def __init__(self, sample: np.ndarray, entries: int):
        self.half = sample.shape[1] // 2
        # An entry may lie nearer than its cell makes likely.  The nearest of n vectors in random directions do so by
        # sqrt(2 ln n) standard deviations; sqrt(length) of them is the most that is possible.
        self.spread = min(math.sqrt(2 * math.log(entries + 1) / sample.shape[1]), 1.0)
        size = min(max(int(math.sqrt(entries / CELL)), 1), CENTROIDS, len(sample))
        self.books = [codebook(x, size) for x in (sample[:, : self.half], sample[:, self.half :])]
        self.width = size

    def place(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Cell of each vector and its distance from the cell's centroids."""
        one, two = closest(x[:, : self.half], self.books[0]), closest(x[:, self.half :], self.books[1])
        rest = x - np.hstack([self.books[0][one], self.books[1][two]])
        return one * self.width + two, np.sqrt((rest**2).sum(1))

    def fill(self, cells: pa.Table, block: int) -> None:
        """Take over the cells' figures; entries lie one after the other in blocks of ``block``."""
        cell = cells.column("cell").to_numpy()
        self.count = np.zeros(self.width**2, np.int64)
        self.near, self.far = np.zeros(self.width**2), np.zeros(self.width**2)
        self.count[cell], self.near[cell], self.far[cell] = (cells.column(c).to_numpy() for c in ("n", "near", "far"))
        self.start = np.cumsum(self.count) - self.count
        self.block = block

    def walk(self, query: np.ndarray) -> Iterator[tuple[float, int]]:
        """Squared distance and number of every filled cell, nearest first."""
        one, two = (((b - q) ** 2).sum(1) for b, q in zip(self.books, (query[: self.half], query[self.half :])))
        order_one, order_two = one.argsort(), two.argsort()
        one, two = one[order_one].tolist(), two[order_two].tolist()
        order_one, order_two = (order_one * self.width).tolist(), order_two.tolist()
        heap = [(one[0] + two[0], 0, 0)]
        while heap:
            distance, i, j = heapq.heappop(heap)
            if j + 1 < len(two):
                heapq.heappush(heap, (one[i] + two[j + 1], i, j + 1))
            if j == 0 and i + 1 < len(one):
                heapq.heappush(heap, (one[i + 1] + two[0], i + 1, 0))
            cell = order_one[i] + order_two[j]
            if self.count[cell]:
                yield distance, cell

    def cells(self, query: np.ndarray, limit: float | None) -> list[int]:
        """Cells of the first walk; with ``limit``, all others that can hold a vector at less than that squared distance."""
        found, met = [], 0
        farthest = self.far.max()
        for distance, cell in self.walk(query):
            if met < FIRST_WALK:
                met += self.count[cell]
                if limit is None:
                    found.append(cell)
                continue
            if limit is None:
                break
            # Least value of distance + r^2 - 2 * slope * r over the distances r that entries have from their centroids.
            slope = self.spread * math.sqrt(distance)
            if slope >= farthest and distance + farthest * (farthest - 2 * slope) >= limit:
                break
            r = min(max(slope, self.near[cell]), self.far[cell])
            if distance + r * (r - 2 * slope) < limit:
                found.append(cell)
        return found


def _rows(raw: list[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(raw)).reshape(len(raw), -1)


def _compare(queries: pa.Table, entries: pa.Table, k: int) -> pa.Table:
    """The nearest entries of one block for each query, over the cells that the query visits."""
    q, x = (_rows(t.column("vector").to_pylist()) if t.num_rows else np.zeros((0, 0)) for t in (queries, entries))
    own, ids = queries.column("id").to_pylist(), entries.column("ids").to_pylist()
    cells = entries.column("cell").to_numpy()
    members = {c: np.flatnonzero(cells == c) for c in np.unique(cells).tolist()}
    visitors: dict[int, list[int]] = {}
    for i, visited in enumerate(queries.column("cells").to_pylist()):
        for cell in visited:
            visitors.setdefault(cell, []).append(i)
    found: list[list[tuple[float, int]]] = [[] for _ in own]
    for cell in visitors.keys() & members.keys():
        at = members[cell]
        for start in range(0, len(visitors[cell]), 256):
            who = visitors[cell][start : start + 256]
            scores = q[who] @ x[at].T
            # One more than wanted, as the query itself can be among them; equal scores stay together.
            last = np.partition(scores, -min(k + 1, len(at)), 1)[:, -min(k + 1, len(at))]
            for row, column in zip(*np.nonzero(scores >= last[:, None])):
                found[who[row]].append((-scores[row, column], at[column]))
    rows = []
    for query, near in zip(own, found):
        hits = sorted((score, i) for score, at in near for i in ids[at] if i != query)
        rows += [(query, i, -score) for score, i in hits[:k]]
    columns = zip(*rows) if rows else ([], [], [])
    return pa.table([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.float64()))], ["query_id", "vec_id", "score"])


def _walk_and_compare(work: WorkTables, index: MultiIndex, entries: DataFrame, queries: DataFrame, k: int, name: str) -> DataFrame:
    """Near vectors of each query (``id``, ``vector``, ``limit``) from one walk through the cells."""

    def visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            out = []
            for id_, raw, limit in zip(*(batch.column(c).to_pylist() for c in ("id", "vector", "limit"))):
                blocks: dict[int, list[int]] = {}
                for cell in index.cells(np.frombuffer(raw), limit):
                    start = index.start[cell]
                    for block in range(start // index.block, (start + index.count[cell] - 1) // index.block + 1):
                        blocks.setdefault(block, []).append(cell)
                out += [(b, id_, raw, cells) for b, cells in blocks.items()]
            if out:
                types = (pa.int64(), pa.int64(), pa.binary(), pa.list_(pa.int64()))
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), types)], ["block", "id", "vector", "cells"])

    visits = work.save(queries.mapInArrow(visit, "block long, id long, vector binary, cells array<long>"), f"visits{name}")
    # A block that many queries visit is compared with them in parts.
    parts = visits.groupBy("block").agg(F.ceil(F.count("id") / index.block).alias("parts"))
    visits = visits.join(parts, "block").withColumn("part", F.expr("pmod(xxhash64(id), parts)"))
    met = entries.join(parts, "block").withColumn("part", F.explode(F.expr("sequence(0L, parts - 1)")))
    pairs = visits.groupBy("block", "part").cogroup(met.select("block", "part", "cell", "vector", "ids").groupBy("block", "part"))
    near = pairs.applyInArrow(lambda a, b: _compare(a, b, k), "query_id long, vec_id long, score double")
    return work.save(near, f"near{name}")


def _best(near: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return near.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def _search_length(work: WorkTables, entries: DataFrame, queries: DataFrame, size: int, n: int, k: int) -> DataFrame:
    """Nearest vectors among ``n`` distinct ones of ``size`` bytes."""
    every = max(1, n * size // SAMPLE_BYTES)
    sample = entries.where(F.pmod(F.xxhash64("vector"), F.lit(every)) == 0).select("vector").toArrow()
    sample = sample if sample.num_rows else entries.limit(1).select("vector").toArrow()
    index = MultiIndex(_rows(sorted(sample.column("vector").to_pylist())), n)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            cell, distance = index.place(_rows(batch.column("vector").to_pylist()))
            yield pa.RecordBatch.from_arrays([pa.array(cell), pa.array(distance), *batch.columns], ["cell", "distance", *batch.schema.names])

    placed = work.save(entries.mapInArrow(place, "cell long, distance double, vector binary, ids array<long>"), f"placed{size}")
    figures = placed.groupBy("cell").agg(F.count("cell").alias("n"), F.min("distance").alias("near"), F.max("distance").alias("far"))
    # At most CENTROIDS * CENTROIDS rows.
    figures = figures.toArrow()
    index.fill(figures, max(BLOCK_BYTES // size, 1))
    starts = [(c, int(index.start[c]), int(index.count[c])) for c in figures.column("cell").to_pylist()]
    starts = work.spark.createDataFrame(starts, "cell long, start long, n long")
    block = F.floor((F.col("start") + F.pmod(F.xxhash64("vector"), F.col("n"))) / index.block)
    placed = placed.join(F.broadcast(starts), "cell").select("cell", "vector", "ids", block.alias("block"))

    first = _walk_and_compare(work, index, placed, queries.withColumn("limit", F.lit(None).cast("double")), k, f"{size}a")
    # The squared distance of the last vector wanted; without so many, every cell is visited.
    last = _best(first, k).where(F.col("rank") == k).select(F.col("query_id").alias("id"), (2 - 2 * F.col("score")).alias("limit"))
    again = queries.join(last, "id", "left").withColumn("limit", F.coalesce("limit", F.lit(math.inf)))
    return first.union(_walk_and_compare(work, index, placed, again, k, f"{size}b"))


def nearest(vectors: DataFrame, queries: DataFrame, k: int = NEIGHBOURS) -> DataFrame:
    """The ``k`` nearest of ``vectors`` for each of ``queries`` (both ``vec_id``, ``embedding``) by cosine.

    Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``, the cosine in
    double precision; equal scores are ranked by ascending id, and a vector with the
    query's own id is left out.  A few nearest vectors can be missed; cells are
    skipped only where a nearer entry is unlikely.

    Vectors that are null, empty, zero or hold null or non-finite components take no
    part, nor do rows without id; vectors of different lengths are not compared.
    Repeated rows count once.  Other columns are ignored; empty tables give no rows.
    """
    work = WorkTables(vectors.sparkSession, "vector-search")
    columns = [F.col("vec_id").cast("long").alias("id"), F.col("embedding").cast("array<double>").alias("v")]
    units = [df.select(*columns).mapInArrow(unit_vectors, "id long, vector binary").where("vector is not null") for df in (vectors, queries)]
    # Of equal vectors, only those with the smallest ids can be among the nearest.
    place = F.dense_rank().over(Window.partitionBy("vector").orderBy("id"))
    entries = units[0].withColumn("place", place).where(F.col("place") <= k + 1).groupBy("vector", "id").agg(F.lit(1))
    entries = work.save(entries.groupBy("vector").agg(F.sort_array(F.collect_list("id")).alias("ids")), "entries")
    queries = work.save(units[1].dropDuplicates(["id"]), "queries")
    near = None
    for size, n in sorted(entries.groupBy(F.octet_length("vector")).count().collect()):
        same = F.octet_length("vector") == size
        found = _search_length(work, entries.where(same), queries.where(same), size, n, k)
        near = found if near is None else near.union(found)
    if near is None:
        near = work.spark.createDataFrame([], "query_id long, vec_id long, score double")
    return _best(near, k).select("query_id", "rank", "vec_id", "score")
