"""Exact Jaccard join of documents on word shingles, by partition-enumeration signatures.

Two sets that are similar enough differ in few shingles.  If the shingle domain
is cut into more partitions than that, the two sets agree on a whole partition.
A document therefore emits the hashes of its first non-empty partitions, one more
than a partner may differ in, and linked documents share a signature.  Bounds on
set size keep apart documents that cannot be similar; each size band has its own
number of partitions, and documents also sign for the next larger band.

Partitions of very frequent shingles (shared passages, templates) come last in
the order, so that they are used only by documents that hold little else.
Documents with equal sets are one class from the start.  Candidates are verified
on their full sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import WorkTables, mix64, small_batches, texts
from .components import connected_components
from .shingles import shingle_sets

PERCENT = 75
# Partitions per shingle of a band's largest set; smaller bands have one partition per shingle, since
# in those one of two linked sets can fill too few partitions while the other fills enough.
PARTITIONS_PER_SHINGLE = 0.42
SMALL_BAND = 150
# Cells of the frequency sketch, and how it is cut into rows.
CELLS, CELL_ROWS = 1 << 18, 64
# Signatures handled in one group at most on average.
BUCKET_SIGNATURES = 2_000_000
# Signature groups up to this many classes are compared pair by pair, larger ones start from their first class.
SMALL_GROUP = 12
# Members of a large group compared in one task, and their shingles, are at most about twice as many as this.
BLOCK_MEMBERS = 5000
BLOCK_SHINGLES = 2_000_000
# Cells of a parity for each shingle, and most cells; those of longer texts rule out fewer pairs before verification.
FINE, PARITY_CELLS = 4, 1 << 15


def size_bands(largest: int) -> np.ndarray:
    """Largest set size of each band; linked sets lie in the same band or in neighbouring ones."""
    tops, low = [], 1
    while low <= largest:
        tops.append(low * 100 // PERCENT)
        low = tops[-1] + 1
    return np.array([*tops, low * 100 // PERCENT], np.int64)


def signatures(shingles: np.ndarray, frequent: np.ndarray, tops: np.ndarray) -> np.ndarray:
    """The signatures of one set of shingle hashes; sets that are similar enough share at least one."""
    size = len(shingles)
    own = int(np.searchsorted(tops, size))
    late = frequent[(shingles % np.uint64(CELLS)).astype(np.int64)].astype(np.uint64) << np.uint64(63)
    spread = mix64(shingles, 9)
    single = late | spread >> np.uint64(1)
    found = []
    for band in (own, own + 1):
        partner = min(int(tops[band]), size * 100 // PERCENT)
        if partner <= (0 if band == own else tops[own]):
            continue
        # Shingles in only one of two linked sets: at most this share of both sizes together.
        differ = (size + partner) * (100 - PERCENT) // (100 + PERCENT)
        if tops[band] >= SMALL_BAND:
            n = np.uint64(int(tops[band] * PARTITIONS_PER_SHINGLE))
            place = late | spread % n
            order = np.argsort(place)
            place = place[order]
            first = np.flatnonzero(np.concatenate([[True], place[1:] != place[:-1]]))
            if len(first) > differ:
                content = np.add.reduceat(spread[order], first) ^ place[first]
                found.append(mix64(content[: differ + 1], 2 * band))
                continue
        # Too few partitions are filled (or the band is small): every shingle is a partition.
        found.append(mix64(np.sort(single)[: differ + 1], 2 * band + 1))
    return np.concatenate(found)


def _profiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Size and class of each document's set, and at the end how often the task met each sketch cell."""
    names = ["doc_id", "n_shingles", "class", "parity", "cells", "counts"]
    counts = np.zeros(CELLS, np.int64)
    for batch in small_batches(batches):
        sets = shingle_sets(texts(batch.column("text")))
        counts += np.bincount((np.concatenate([*sets, np.zeros(0, np.uint64)]) % np.uint64(CELLS)).astype(np.int64), minlength=CELLS)
        size = pa.array([len(s) for s in sets], pa.int64())
        key = pa.array([_class(s) if len(s) else None for s in sets], pa.int64())
        parity = pa.array([_parity(s) for s in sets], pa.binary())
        blank = [pa.nulls(len(sets), pa.int32()), pa.nulls(len(sets), pa.binary())]
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), size, key, parity, *blank], names)
    rows = [r.tobytes() for r in counts.reshape(CELL_ROWS, -1)]
    blank = [pa.nulls(CELL_ROWS, pa.int64())] * 3 + [pa.nulls(CELL_ROWS, pa.binary())]
    yield pa.RecordBatch.from_arrays([*blank, pa.array(range(CELL_ROWS), pa.int32()), pa.array(rows, pa.binary())], names)


def _class(shingles: np.ndarray) -> int:
    return int((mix64(np.add.reduce(mix64(shingles, 5), keepdims=True) ^ np.uint64(len(shingles)), 6)).view(np.int64)[0])


def _parity(shingles: np.ndarray) -> bytes:
    """For each of about ``FINE`` times as many cells as there are shingles, whether an odd number of them falls into it."""
    cells = min(64 * FINE << (len(shingles) // 64).bit_length(), PARITY_CELLS)
    at = (mix64(shingles, 11) % np.uint64(cells)).astype(np.int64)
    return np.packbits(np.bincount(at, minlength=cells) & 1).tobytes()


def _plausible(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Drop pairs whose parities differ in more cells than linked sets can differ in shingles."""
    for batch in small_batches(batches):
        keep = []
        for x, y in zip(batch.column("x").to_pylist(), batch.column("y").to_pylist()):
            sizes = x["n_shingles"] + y["n_shingles"]
            x, y = sorted((np.frombuffer(v["parity"], np.uint8) for v in (x, y)), key=len)
            while len(y) > len(x):
                y = y[: len(y) // 2] ^ y[len(y) // 2 :]
            keep.append(int(np.unpackbits(x ^ y).sum()) <= sizes * (100 - PERCENT) // (100 + PERCENT))
        a, b = (pa.array([v["doc_id"] for v in batch.column(c).to_pylist()], pa.int64()) for c in ("x", "y"))
        yield pa.RecordBatch.from_arrays([a, b], ["a", "b"]).filter(pa.array(keep, pa.bool_()))


def _frequent(profiles: DataFrame) -> np.ndarray:
    """Which sketch cells are met far more often than an average cell."""

    def add(table: pa.Table) -> pa.Table:
        total = sum(np.frombuffer(c, np.int64) for c in table.column("counts").to_pylist())
        return pa.table({"cells": table.column("cells")[:1], "counts": pa.array([total.tobytes()], pa.binary())})

    rows = profiles.where("cells is not null").select("cells", "counts")
    rows = rows.groupBy("cells").applyInArrow(add, "cells int, counts binary").collect()
    counts = np.concatenate([np.frombuffer(r["counts"], np.int64) for r in sorted(rows)] or [np.zeros(CELLS, np.int64)])
    return counts > counts.mean() + 6 * np.sqrt(counts.mean()) + 100


def _candidates(table: pa.Table) -> pa.Table:
    """Pairs of classes that share a signature; of large groups the pairs with the first class, and the members."""
    parts = []
    for classes, owner, keys in zip(*(table.column(c).to_pylist() for c in ("classes", "owners", "signatures"))):
        parts.append((np.frombuffer(keys, np.uint32), np.frombuffer(classes, np.int64)[np.frombuffer(owner, np.uint16)]))
    key, member = (np.concatenate(x) for x in zip(*parts))
    order = np.lexsort((member, key))
    key, member = key[order], member[order]
    new = np.concatenate([[True], (key[1:] != key[:-1]) | (member[1:] != member[:-1])])
    key, member = key[new], member[new]
    start = np.flatnonzero(np.concatenate([[True], key[1:] != key[:-1]]))
    size = np.diff(np.append(start, len(key)))
    position = np.arange(len(key)) - np.repeat(start, size)
    size = np.repeat(size, size)
    pairs = []
    for step in range(1, SMALL_GROUP):
        at = np.flatnonzero((position >= step) & (size <= SMALL_GROUP))
        pairs.append(np.stack([member[at - step], member[at]]))
    large = np.flatnonzero((size > SMALL_GROUP) & (position > 0))
    pairs.append(np.stack([member[large - position[large]], member[large]]))
    a, b = np.unique(np.concatenate(pairs, 1), axis=1)
    every = np.flatnonzero(size > SMALL_GROUP)
    group = mix64(key[every].astype(np.uint64), table.column("bucket")[0].as_py()).view(np.int64)
    return pa.table({"a": np.append(a, group), "b": np.append(b, member[every]), "grouped": np.arange(len(a) + len(every)) >= len(a)})


def _shingle_sets(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """The shingle sets of the documents in ``ids``."""

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            found = [s.tobytes() for s in shingle_sets(texts(batch.column("text")))]
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(found, pa.binary())], ["id", "shingles"])

    rows = docs.join(ids, docs["doc_id"] == ids["id"]).select("id", "text")
    return rows.mapInArrow(sets, "id long, shingles binary").dropDuplicates(["id"])


def _verified(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Those ``pairs`` (``a``, ``b``) whose shingle sets are similar enough."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            keep = []
            for x, y in zip(batch.column("x").to_pylist(), batch.column("y").to_pylist()):
                x, y = np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64)
                both = len(np.intersect1d(x, y, assume_unique=True))
                keep.append(100 * both >= PERCENT * (len(x) + len(y) - both))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    joined = pairs.join(sets.toDF("a", "x"), "a").join(sets.toDF("b", "y"), "b")
    return joined.select("a", "b", "x", "y").mapInArrow(compare, "a long, b long")


def link_documents(docs: DataFrame) -> DataFrame:
    """Components of documents whose sets of five-word shingles have a Jaccard similarity of at least 0.75.

    Returns one row per row of ``docs``: ``doc_id``, ``n_shingles`` and
    ``component_id``, the smallest ``doc_id`` reachable over links.  Words are
    lower-cased (A-Z).  Texts of fewer than five words are one shingle; null and
    empty texts have none and link with nothing.  Rows without ``doc_id`` belong to
    the component of rows with an equal set, and link with no others.
    """
    spark = docs.sparkSession
    work = WorkTables(spark, "jaccard-join")
    docs = docs.selectExpr("cast(doc_id as long) doc_id", "cast(text as string) text")
    schema = "doc_id long, n_shingles long, class long, parity binary, cells int, counts binary"
    profiles = work.save(docs.mapInArrow(_profiles, schema), "profiles")
    frequent = _frequent(profiles)
    profiles = profiles.where("cells is null").drop("cells", "counts")
    totals = profiles.agg(F.max("n_shingles"), F.sum("n_shingles")).first()
    tops = size_bands(totals[0] or 1)
    buckets = max(int(spark.conf.get("spark.sql.shuffle.partitions")), int(totals[1] or 0) * 2 // 3 // BUCKET_SIGNATURES)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["bucket", "classes", "owners", "signatures"]
        for batch in small_batches(batches, 4000):
            sets = {_class(s): s for s in shingle_sets(texts(batch.column("text"))) if len(s)}
            if not sets:
                continue
            found = [signatures(s, frequent, tops) for s in sets.values()]
            owner = np.repeat(np.arange(len(sets), dtype=np.uint16), [len(f) for f in found])
            found = np.concatenate(found)
            bucket = (found >> np.uint64(32)) % np.uint64(buckets)
            order = np.argsort(bucket, kind="stable")
            edges = np.searchsorted(bucket[order], np.arange(buckets + 1))
            classes, rows = np.array(list(sets), np.int64), []
            for number in np.flatnonzero(np.diff(edges)):
                at = order[edges[number] : edges[number + 1]]
                used, local = np.unique(owner[at], return_inverse=True)
                keys = found[at].astype(np.uint32)
                rows.append((int(number), classes[used].tobytes(), local.astype(np.uint16).tobytes(), keys.tobytes()))
            types = [pa.int32(), pa.binary(), pa.binary(), pa.binary()]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

    signed = docs.select("text").mapInArrow(sign, "bucket int, classes binary, owners binary, signatures binary")
    shared = signed.groupBy("bucket").applyInArrow(_candidates, "a long, b long, grouped boolean")
    shared = work.save(shared, "shared")
    # Documents with equal sets are represented by the one with the smallest id.
    first = F.min(F.struct("doc_id", "n_shingles", "parity")).alias("first")
    classes = work.save(profiles.where("class is not null and doc_id is not null").groupBy("class").agg(first), "classes")
    left, right = classes.toDF("a", "x"), classes.toDF("b", "y")
    pairs = shared.where("not grouped").select("a", "b").distinct().join(left, "a").join(right, "b").select("x", "y")
    pairs = work.save(pairs.mapInArrow(_plausible, "a long, b long"), "pairs")
    members = shared.where("grouped").select(F.col("a").alias("group"), "b").join(right, "b")
    members = work.save(members.select("group", F.col("y.doc_id").alias("id"), "y.n_shingles"), "members")
    work.drop("shared")
    ids = pairs.select("a").union(pairs.select("b")).union(members.select("id")).distinct().toDF("id")
    sets = work.save(_shingle_sets(docs, work.save(ids, "ids")), "sets")

    # Each document is verified with one partner first; only pairs that this leaves in different components follow.
    tried = work.save(pairs.groupBy("b").agg(F.min("a").alias("a")).select("a", "b"), "tried")
    links = work.save(_verified(tried, sets), "links")
    component = connected_components(work, links, "first_components")
    figures = classes.select(F.col("first.doc_id").alias("id"), "first")

    def meetings(members: DataFrame) -> DataFrame:
        """Members of groups that span several components, once for each two blocks of the group that meet."""
        placed = members.join(component, "id", "left").withColumn("component_id", F.coalesce("component_id", "id"))
        low, high = F.min("component_id").alias("low"), F.max("component_id").alias("high")
        blocks = F.ceil(F.greatest(F.count(F.lit(1)) / BLOCK_MEMBERS, F.sum("n_shingles") / BLOCK_SHINGLES)).alias("blocks")
        mixed = placed.groupBy("group").agg(low, high, blocks).where("low <> high").select("group", "blocks")
        placed = placed.join(mixed, "group").join(figures, "id").withColumn("block", F.expr("pmod(xxhash64(id), blocks)"))
        # Each two blocks of a group meet in one task, so that no task holds a whole large group.
        others = "filter(sequence(0L, blocks - 1), x -> x <> block or blocks = 1)"
        meeting = F.expr(f"transform({others}, x -> struct(least(x, block) one, greatest(x, block) two))")
        placed = placed.withColumn("meeting", F.explode(meeting))
        return placed.select("group", "meeting.one", "meeting.two", "id", "component_id", "first.n_shingles", "first.parity")

    # Large groups grow together by each member's likeliest partner outside its component.
    likely = meetings(members).groupBy("group", "one", "two").applyInArrow(_likeliest, "a long, b long").distinct()
    likely = work.save(likely, "likely")
    found = work.save(_verified(likely, sets), "likely_links")
    component = connected_components(work, component.toDF("a", "b").union(found), "grown")
    apart = pairs.join(component.toDF("a", "ca"), "a", "left").join(component.toDF("b", "cb"), "b", "left")
    apart = apart.where(F.coalesce("ca", "a") != F.coalesce("cb", "b")).select("a", "b")
    apart = work.save(apart.join(tried, ["a", "b"], "left_anti"), "apart")
    # Members may still link with others than their likeliest partner; those without one have none at all.
    some = members.join(likely.select("a").union(likely.select("b")).distinct().toDF("id"), "id", "left_semi")
    schema = "group long, one long, two long, id long, component_id long, n_shingles long, parity binary"
    open_ = work.save(meetings(some).groupBy("group", "one", "two").applyInArrow(_undecided, schema), "undecided")
    met = open_.join(sets, "id").groupBy("group", "one", "two").applyInArrow(_links_within, "a long, b long")
    links = work.save(_verified(apart, sets).union(met), "more_links")
    component = connected_components(work, component.toDF("a", "b").union(links))
    classes = classes.select("class", F.col("first.doc_id").alias("id"))
    figures = classes.join(component, "id", "left").select("class", F.coalesce("component_id", "id").alias("component_id"))
    result = profiles.join(figures, "class", "left")
    return result.select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


class _Members:
    """Members of a signature group in ascending order of size, and which of them may link across components."""

    def __init__(self, table: pa.Table):
        self.table = table.take(pa.array(np.argsort(table.column("n_shingles").to_numpy(), kind="stable")))
        self.ids, self.component, self.size = (self.table.column(c).to_numpy() for c in ("id", "component_id", "n_shingles"))
        parities = [np.frombuffer(p, np.uint64) for p in self.table.column("parity").to_pylist()]
        words = min(len(p) for p in parities)
        self.parity = np.stack([np.bitwise_xor.reduce(p.reshape(-1, words), 0) for p in parities])
        # Fewer cells rule out most pairs already.
        self.coarse = np.bitwise_xor.reduce(self.parity.reshape(len(parities), FINE, -1), 1)

    def partners(self, number: int, component: np.ndarray, smaller: bool) -> tuple[np.ndarray, np.ndarray]:
        """Members that sizes and parities allow to link with member ``number``, and in how many cells they differ."""
        low = np.searchsorted(self.size, -(-self.size[number] * PERCENT // 100)) if smaller else number + 1
        near = slice(low, np.searchsorted(self.size, self.size[number] * 100 // PERCENT, "right"))
        apart = np.flatnonzero(component[near] != component[number]) + near.start
        for parity in (self.coarse, self.parity):
            differ = np.bitwise_count(parity[apart] ^ parity[number]).sum(1, dtype=np.int64)
            possible = differ <= (self.size[apart] + self.size[number]) * (100 - PERCENT) // (100 + PERCENT)
            apart, differ = apart[possible], differ[possible]
        return apart, differ


def _likeliest(table: pa.Table) -> pa.Table:
    """For each member, the one of another component whose parity differs least."""
    group, found = _Members(table), [np.zeros((2, 0), np.int64)]
    for number in range(len(group.ids)):
        at, differ = group.partners(number, group.component, True)
        if len(at):
            found.append(np.array([[group.ids[number]], [group.ids[at[differ.argmin()]]]]))
    pairs = np.concatenate(found, 1)
    return pa.table({"a": pairs.min(0), "b": pairs.max(0)})


def _undecided(table: pa.Table) -> pa.Table:
    """The members that may link with a member of another component."""
    group = _Members(table)
    keep = np.zeros(len(group.ids), bool)
    for number in range(len(group.ids)):
        at, _ = group.partners(number, group.component, False)
        keep[at] = True
        keep[number] |= len(at) > 0
    return group.table.filter(pa.array(keep))


def _links_within(table: pa.Table) -> pa.Table:
    """A forest of the links between members of different components, compared by their whole sets."""
    group, found = _Members(table), [np.zeros((2, 0), np.int64)]
    component = group.component.copy()
    sets = [np.frombuffer(s, np.uint64) for s in group.table.column("shingles").to_pylist()]
    for number, own in enumerate(sets):
        at, _ = group.partners(number, component, False)
        for start in range(0, len(at), 256):
            some = at[start : start + 256]
            some = some[component[some] != component[number]]
            if not len(some):
                continue
            shingles = np.concatenate([sets[i] for i in some])
            place = np.minimum(np.searchsorted(own, shingles), len(own) - 1)
            both = np.add.reduceat((own[place] == shingles).astype(np.int64), np.cumsum(group.size[some]) - group.size[some])
            linked = some[100 * both >= PERCENT * (len(own) + group.size[some] - both)]
            # One link for each component that joins this one.
            linked = linked[np.unique(component[linked], return_index=True)[1]]
            found.append(np.stack([np.full(len(linked), group.ids[number]), group.ids[linked]]))
            component[np.isin(component, component[linked])] = component[number]
    pairs = np.concatenate(found, 1)
    return pa.table({"a": pairs.min(0), "b": pairs.max(0)})
