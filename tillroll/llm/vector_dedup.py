"""Near-duplicate vectors by sorted projection passes.

A pass hashes each vector to the signs of its projections on random directions
and sorts all vectors by the concatenated signs, so that similar vectors come to
lie close to each other.  Every vector is compared with a bounded window of the
ones that follow.  Links that a pass misses are found by others, which use
directions of their own; the number of passes follows from the number of
vectors.

Windows cannot hold a cluster of many similar vectors.  Vectors with many links in
one window are therefore compared with everything near them: a few of them become
centres, each centre's cell gets all vectors that can link with its own ones, and
a cell is compared in pairs of bounded blocks.  Blocks return link counts and a
forest of links instead of all pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import WorkTables, numbered, small_batches
from .components import connected_components

SIMILARITY = 0.95
# Vectors that each one is compared with after it in every pass, and vectors compared in one group.
WINDOW = 1024
GROUP = 8192
# Share of links at exactly the threshold that the passes together should find.
RECALL = 0.9999
BITS = 60
# A vector is crowded when at least this share of a window links with it.
CROWDED = 1 / 16
# Vectors of a cell on either side of one block comparison are about as many bytes.
BLOCK_BYTES = 16 << 20
# Allowance for rounding when angles are compared.
SLACK = 1e-6


def passes_needed(n: int, similarity: float, window: int, recall: float) -> int:
    """Passes until a pair at the threshold shares a window with probability ``recall``.

    ``n`` vectors fall apart into windows after log2(n / window) signs, and a
    pair keeps a sign in common with probability 1 - angle / pi.
    """
    signs = max(math.log2(max(n, 2) / window), 0) + 1
    together = (1 - math.acos(similarity) / math.pi) ** signs
    return max(2, math.ceil(math.log(1 - recall) / math.log(1 - together)))


def _packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Vectors as bytes of doubles scaled to length 1; null where a vector can link with nothing."""
    for batch in batches:
        rows = []
        for id_, vector in zip(batch.column("id").to_pylist(), batch.column("v")):
            v = None
            if id_ is not None and vector.is_valid and vector.values.null_count == 0:
                v = np.asarray(vector.values, np.float64)
                top = np.abs(v).max() if len(v) else 0.0
                v = (v / top / np.linalg.norm(v / top)).tobytes() if 0 < top < np.inf else None
            rows.append(v)
        yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(rows, pa.binary())], ["id", "vector"])


def _apart(batches: Iterator[pa.RecordBatch], angle: float) -> Iterator[pa.RecordBatch]:
    """Vectors so chosen that they lie more than ``angle`` apart and every other one lies within it of one of them."""
    chosen: dict[int, np.ndarray] = {}
    for batch in small_batches(batches):
        for raw in batch.column("vector").to_pylist():
            v = np.frombuffer(raw)
            centres = chosen.get(len(v), np.zeros((0, len(v))))
            if not (centres @ v >= math.cos(angle)).any():
                chosen[len(v)] = np.vstack([centres, v])
    found = [c.tobytes() for centres in chosen.values() for c in centres]
    yield pa.RecordBatch.from_arrays([pa.array(found, pa.binary())], ["vector"])


def _meet(table: pa.Table, similarity: float) -> pa.Table:
    """Link counts (``a``, ``n``) of a block of crowded vectors and of others near them, and a forest of links (``a``, ``b``)."""
    own, near = table.filter(table.column("own")), table.filter(pc.invert(table.column("own")))
    if not own.num_rows or not near.num_rows:
        return pa.table({c: pa.array([], pa.int64()) for c in ("a", "b", "n")})
    x, y = (np.frombuffer(b"".join(t.column("vector").to_pylist())).reshape(t.num_rows, -1) for t in (own, near))
    (a, copies_a), (b, copies_b) = ((t.column("id").to_numpy(), t.column("copies").to_numpy()) for t in (own, near))
    n_a, n_b = np.zeros(len(a), np.int64), np.zeros(len(b), np.int64)
    # The first row that links with each column; rows that meet in a column are joined through it.
    owner = np.full(len(b), -1)
    forest = []
    for start in range(0, len(a), 256):
        part = slice(start, start + 256)
        close = (x[part] @ y.T >= similarity) & (a[part, None] != b)
        n_a[part] = close @ copies_b
        n_b += copies_a[part] @ close
        for row, links in enumerate(close, start):
            at = np.flatnonzero(links)
            new = at[owner[at] < 0]
            met = at[owner[at] >= 0]
            met = met[np.unique(owner[met], return_index=True)[1]]
            owner[new] = row
            at = np.append(new, met)
            forest.append(np.stack([np.full(len(at), a[row]), b[at]]))
    # Crowded vectors are counted in their own cell only.
    other = np.flatnonzero(~near.column("crowded").to_numpy() & (n_b > 0))
    links = np.concatenate(forest, 1)
    counted = np.concatenate([a, b[other]])
    return pa.table(
        {
            "a": np.concatenate([counted, links[0]]),
            "b": pa.array(np.concatenate([counted, links[1]]), mask=np.arange(len(counted) + links.shape[1]) < len(counted)),
            "n": np.concatenate([n_a, n_b[other], np.zeros(links.shape[1], np.int64)]),
        }
    )


def _crowded_links(work: WorkTables, classes: DataFrame, crowded: DataFrame, similarity: float) -> DataFrame:
    """All links of the ``crowded`` classes, as counts (``a``, ``n``) and a forest (``a``, ``b``).

    Crowded vectors belong to the nearest centre.  By the triangle inequality their
    partners lie within the cell's radius and the angle of a link from the centre.
    Centres lie so far apart that no two share a partner, so they are few.
    """
    link = math.acos(max(-1.0, min(1.0, similarity))) + SLACK
    marked = classes.join(crowded.select("id", F.lit(True).alias("crowded")), "id", "left")
    marked = work.save(marked.withColumn("crowded", F.coalesce("crowded", F.lit(False))), "marked")
    spread = min(2 * link, math.pi)
    choose = lambda batches: _apart(batches, spread)
    centres = marked.where("crowded").select("vector").mapInArrow(choose, "vector binary")
    centres = [np.frombuffer(r["vector"]) for r in centres.repartition(1).mapInArrow(choose, "vector binary").collect()]
    cells = {size: [i for i, c in enumerate(centres) if len(c) == size] for size in {len(c) for c in centres}}
    centres = {size: np.stack([centres[i] for i in at]) for size, at in cells.items()}

    def angles(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
        """Rows of equal vector length with the numbers of the cells and the angles to their centres."""
        for batch in small_batches(batches):
            raw = batch.column("vector").to_pylist()
            sizes = np.array([len(v) // 8 for v in raw])
            for size in set(sizes.tolist()) & set(cells):
                at = np.flatnonzero(sizes == size)
                v = np.frombuffer(b"".join(raw[i] for i in at)).reshape(len(at), -1)
                yield batch.take(pa.array(at)), np.array(cells[size]), np.arccos(np.clip(v @ centres[size].T, -1, 1))

    def farthest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, cell, angle in angles(batches):
            yield pa.RecordBatch.from_arrays([pa.array(cell[angle.argmin(1)]), pa.array(angle.min(1))], ["cell", "angle"])

    radius = marked.where("crowded").mapInArrow(farthest, "cell long, angle double").groupBy("cell").agg(F.max("angle"))
    radius = dict(radius.collect())

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, cell, angle in angles(batches):
            reach = np.array([radius.get(c, -math.pi) for c in cell.tolist()]) + link + SLACK
            row, at = np.nonzero(angle <= reach)
            own = batch.column("crowded").to_numpy(zero_copy_only=False)[row] & (angle.argmin(1)[row] == at)
            names = ["cell", "own", *batch.schema.names]
            yield pa.RecordBatch.from_arrays([pa.array(cell[at]), pa.array(own), *batch.take(pa.array(row)).columns], names)

    fields = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in marked.schema)
    placed = work.save(marked.mapInArrow(place, f"cell long, own boolean, {fields}"), "cells")
    size = F.octet_length("vector").cast("long")
    blocks = placed.groupBy("cell").agg(
        F.ceil(F.sum(F.when(F.col("own"), size)) / BLOCK_BYTES).alias("own_blocks"),
        F.ceil(F.sum(size) / BLOCK_BYTES).alias("near_blocks"),
    )
    placed = placed.join(F.broadcast(blocks), "cell")
    # Each block of a cell's own vectors meets each block of all its vectors once.
    own = placed.where("own").withColumn("one", F.expr("pmod(xxhash64(id), own_blocks)"))
    own = own.withColumn("two", F.explode(F.expr("sequence(0L, near_blocks - 1)")))
    near = placed.withColumn("two", F.expr("pmod(xxhash64(id), near_blocks)"))
    near = near.withColumn("one", F.explode(F.expr("sequence(0L, own_blocks - 1)")))
    columns = ["cell", "one", "two", "id", "copies", "crowded", "vector"]
    sides = own.select(*columns, F.lit(True).alias("own")).union(near.select(*columns, F.lit(False)))
    met = sides.groupBy("cell", "one", "two").applyInArrow(lambda t: _meet(t, similarity), "a long, b long, n long")
    return work.save(met, "crowded_links")


def link_vectors(
    vectors: DataFrame,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    similarity: float = SIMILARITY,
    window: int = WINDOW,
) -> DataFrame:
    """Links and components of vectors with a cosine of at least ``similarity``, computed in double precision.

    Returns one row per row of ``vectors``: ``vec_id``, ``n_links`` (other rows
    linked directly), ``component_id`` (smallest id reachable) and ``kept``
    (true for the row whose id that is).  Vectors that are null, empty, zero or
    hold null or non-finite components link with nothing, nor do vectors of
    different lengths.  Equal directions are compared once and counted as often as they occur.
    """
    work = WorkTables(vectors.sparkSession, "vector-links")
    rows = vectors.select(F.col(id_column).cast("long").alias("id"), F.col(vector_column).cast("array<double>").alias("v"))
    rows = work.save(rows.mapInArrow(_packed, "id long, vector binary"), "packed")
    usable = rows.where("vector is not null")
    classes = usable.groupBy("vector").agg(F.min("id").alias("id"), F.count(F.lit(1)).alias("copies"))
    classes = work.save(classes, "classes")
    n = classes.count()
    passes = passes_needed(n, similarity, window, RECALL)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        directions: dict[int, np.ndarray] = {}
        powers = 2 ** np.arange(BITS, dtype=np.int64)[::-1]
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                part = batch.slice(start, 500)
                keys = []
                for vector in part.column("vector").to_pylist():
                    v = np.frombuffer(vector)
                    if len(v) not in directions:
                        directions[len(v)] = np.random.default_rng(len(v)).normal(size=(len(v), passes * BITS))
                    keys.append(((v @ directions[len(v)]).reshape(passes, BITS) > 0) @ powers)
                keys = np.array(keys).T
                for number in range(passes):
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(part.num_rows, number, np.int32)), pa.array(keys[number]), *part.columns],
                        ["pass", "key", *part.schema.names],
                    )

    schema = "pass int, key long, vector binary, id long, copies long"
    ordered = numbered(work, classes.mapInArrow(project, schema), ["pass", "key", "id"], "ordered")
    # A group also gets the first rows of the next one, which its last rows are compared with.
    group = F.floor(F.col("position") / GROUP)
    head = (F.col("position") % GROUP < window) & (F.col("position") >= GROUP)
    groups = F.when(head, F.array(group, group - 1)).otherwise(F.array(group))
    grouped = ordered.select("position", "id", "copies", "vector", F.explode(groups).alias("group"))

    def compare(table: pa.Table) -> pa.Table:
        table = table.sort_by("position")
        raw = table.column("vector").to_pylist()
        ids, copies = table.column("id").to_numpy(), table.column("copies").to_numpy()
        own = int((table.column("position").to_numpy() // GROUP == table.column("group")[0].as_py()).sum())
        found = []
        sizes = np.array([len(v) for v in raw])
        for size in np.unique(sizes):
            at = np.flatnonzero(sizes == size)
            v = np.frombuffer(b"".join(raw[i] for i in at)).reshape(len(at), -1)
            for start in range(0, int((at < own).sum()), 256):
                a = slice(start, min(start + 256, int((at < own).sum())))
                close = v[a] @ v[start : start + 256 + window].T >= similarity
                i, j = np.nonzero(np.triu(close, 1))
                found.append(np.stack([at[i + start], at[j + start]]))
        i, j = np.concatenate(found, 1) if found else np.zeros((2, 0), int)
        # Where two passes meet, a vector can lie in its own window.
        i, j = i[ids[i] != ids[j]], j[ids[i] != ids[j]]
        # All links of crowded vectors are found later.
        full = np.bincount(np.append(i, j), minlength=len(ids)) >= max(window * CROWDED, 1)
        i, j = i[~full[i] & ~full[j]], j[~full[i] & ~full[j]]
        full = np.flatnonzero(full)
        i, j = np.where(ids[i] < ids[j], i, j), np.where(ids[i] < ids[j], j, i)
        keep = np.unique(ids[i] * np.int64(-7046029254386353131) + ids[j], return_index=True)[1]
        i, j = i[keep], j[keep]
        i, j = np.append(i, full), np.append(j, full)
        return pa.table({"a": ids[i], "b": ids[j], "copies_a": copies[i], "copies_b": copies[j]})

    schema = "a long, b long, copies_a long, copies_b long"
    # A row that names one vector twice marks it as crowded.
    links = work.save(grouped.groupBy("group").applyInArrow(compare, schema).distinct(), "links")
    crowded = work.save(links.where("a = b").select(F.col("a").alias("id")).distinct(), "crowded")
    links = links.where("a <> b")
    for end in ("a", "b"):
        links = links.join(crowded.withColumnRenamed("id", end), end, "left_anti")
    ends = links.select(F.col("a").alias("id"), F.col("copies_b").alias("n"))
    ends = ends.union(links.select(F.col("b").alias("id"), F.col("copies_a").alias("n")))
    links = links.select("a", "b")
    if not crowded.isEmpty():
        met = _crowded_links(work, classes, crowded, similarity)
        ends = ends.union(met.where("b is null").select("a", "n"))
        links = links.union(met.where("b is not null").select("a", "b"))
    component = connected_components(work, links)
    linked = ends.groupBy("id").agg(F.sum("n").alias("n"))
    figures = (
        classes.join(linked, "id", "left")
        .join(component, "id", "left")
        .select(
            F.sha2("vector", 256).alias("_class"),
            (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
            F.coalesce("component_id", "id").alias("component_id"),
        )
    )
    result = rows.withColumn("_class", F.sha2("vector", 256)).join(figures, "_class", "left")
    component_id = F.coalesce("component_id", "id")
    return result.select(
        F.col("id").alias("vec_id"),
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        component_id.alias("component_id"),
        F.coalesce(F.col("id") == component_id, F.lit(True)).alias("kept"),
    )
