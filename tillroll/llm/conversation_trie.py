"""Prefix trie of conversations: which openings are shared, by how many, and what that saves.

Every conversation becomes a path of turn digests.  Paths are sorted over range
partitions; the first path of each partition is a splitter.  Only a prefix of a
splitter can have members in several partitions, so the trie of the splitters,
the skeleton, goes to all tasks.  Each partition then finishes every other node
in one pass over its sorted paths.  Nodes of the skeleton get partial figures
from all partitions, which are summed up.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import WorkTables, as_text, small_batches

# Bytes of a turn's digest in a path.
DIGEST = 16
# Ids that travel together to the hash of a skeleton node's ends, and rows put out at once.
IDS = 1000
ROWS = 10_000

FIGURES = "conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, ends_sha256 string"
# ``node``: a skeleton node whose part this is; ``parent``: the skeleton node above a finished one.
SCANNED = f"{FIGURES}, node long, parent long, last_chars long, ids string"


class Skeleton:
    """The trie of the splitters; nodes are numbered from the root, parents first."""

    def __init__(self, splitters: list[bytes]):
        self.children: dict[tuple[int, bytes], int] = {}
        self.parents: list[int | None] = [None] if splitters else []
        for path in splitters:
            node = 0
            for at in range(0, len(path), DIGEST):
                key = (node, path[at : at + DIGEST])
                if key not in self.children:
                    self.children[key] = len(self.parents)
                    self.parents.append(node)
                node = self.children[key]

    def follow(self, nodes: list[int], path: list[bytes]) -> None:
        """Extend ``nodes``, which lead along the start of ``path``, as far as the skeleton goes."""
        while nodes and len(nodes) <= len(path):
            child = self.children.get((nodes[-1], path[len(nodes) - 1]))
            if child is None:
                return
            nodes.append(child)


class _Node:
    """An open node of the path being read; figures grow until its last member is read."""

    __slots__ = ("skeleton", "chars", "n", "low", "children", "leaves", "saved", "ends", "ids", "waiting")

    def __init__(self, skeleton: int | None, chars: int):
        self.skeleton, self.chars = skeleton, chars
        self.n = self.children = self.leaves = self.saved = 0
        self.low: int | None = None
        self.ends = None
        self.ids: list[int] = []
        # Finished children, which still lack this node's smallest member.
        self.waiting: list[tuple] = []


def _scan(batches: Iterator[pa.RecordBatch], skeleton: Skeleton) -> Iterator[pa.RecordBatch]:
    """Finished nodes and parts of skeleton nodes from paths sorted by partition, path and id."""
    schema = pa.schema([(x.split()[0], pa.string() if x.endswith("string") else pa.int64()) for x in SCANNED.split(", ")])
    out: list[tuple] = []
    stack: list[_Node] = []
    no_ends = hashlib.sha256().hexdigest()

    def send_ids(node: _Node) -> None:
        if node.ids:
            out.append((node.ids[0], *[None] * 7, node.skeleton, None, None, ",".join(map(str, node.ids))))
            node.ids = []

    def close(depth: int) -> None:
        while len(stack) > depth:
            node = stack.pop()
            parent = stack[-1] if stack else None
            at = len(stack)
            if node.skeleton is None:
                node.leaves = node.leaves or 1
                node.saved += (node.n - 1) * node.chars
                out.extend((*r[:2], node.low, *r[2:], *[None] * 4) for r in node.waiting)
                ends = node.ends.hexdigest() if node.ends else no_ends
                row = (node.low, at, node.n, node.children, node.leaves, node.saved, ends)
                if parent and parent.skeleton is None:
                    parent.waiting.append(row)
                else:
                    out.append((*row[:2], None, *row[2:], None, parent and parent.skeleton, None, None))
                if parent:
                    parent.children += 1
                    parent.leaves += node.leaves
                    parent.saved += node.saved
            else:
                send_ids(node)
                out.append((node.low, at, None, node.n, node.children, node.leaves, node.saved, None, node.skeleton, None, node.chars, None))
            if parent:
                parent.n += node.n
                parent.low = node.low if parent.low is None else min(parent.low, node.low)

    def ready() -> pa.RecordBatch:
        batch = pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*out), schema)], schema=schema)
        out.clear()
        return batch

    shard, before, nodes = None, [], []
    for batch in small_batches(batches):
        for number, raw, chars, conv in zip(*(batch.column(c).to_pylist() for c in ("shard", "path", "chars", "conv_id"))):
            path = [raw[i : i + DIGEST] for i in range(0, len(raw), DIGEST)]
            common = 0
            if number != shard:
                close(0)
                shard, nodes = number, [0] if skeleton.parents else []
                stack.append(_Node(nodes[0] if nodes else None, 0))
            else:
                while common < min(len(path), len(before)) and path[common] == before[common]:
                    common += 1
                close(common + 1)
            if common < len(nodes):
                del nodes[common + 1 :]
                skeleton.follow(nodes, path)
            for depth in range(common + 1, len(path) + 1):
                stack.append(_Node(nodes[depth] if depth < len(nodes) else None, chars[depth - 1]))
            end = stack[-1]
            end.n += 1
            end.low = conv if end.low is None else min(end.low, conv)
            if end.skeleton is None:
                text = str(conv).encode()
                if end.ends:
                    end.ends.update(b"," + text)
                else:
                    end.ends = hashlib.sha256(text)
            else:
                end.ids.append(conv)
                if len(end.ids) >= IDS:
                    send_ids(end)
            before = path
            if len(out) >= ROWS:
                yield ready()
    close(0)
    if out:
        yield ready()


def _hash_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each skeleton node's ids, read in order without holding them."""
    node, state, found = None, None, []
    for batch in small_batches(batches):
        for next_node, ids in zip(batch.column("node").to_pylist(), batch.column("ids").to_pylist()):
            if next_node == node:
                state.update(b"," + ids.encode())
                continue
            if state:
                found.append((node, state.hexdigest()))
            node, state = next_node, hashlib.sha256(ids.encode())
    if state:
        found.append((node, state.hexdigest()))
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*found)], ["node", "ends_sha256"])


def _finish_skeleton(skeleton: Skeleton, parts: list) -> list[tuple]:
    """Rows of the skeleton's nodes from their summed parts, children before parents."""
    sums = {r["node"]: r.asDict() for r in parts}
    for node in sorted(sums, reverse=True):
        own = sums[node]
        own["n_leaves"] = own["n_leaves"] or 1
        own["saved_tokens"] += (own["n_convs"] - 1) * own["last_chars"]
        if node:
            above = sums[skeleton.parents[node]]
            above["n_children"] += 1
            above["n_leaves"] += own["n_leaves"]
            above["saved_tokens"] += own["saved_tokens"]
    figures = ("n_convs", "n_children", "n_leaves", "saved_tokens")
    return [
        (k, r["conv_id"], r["depth"], sums[skeleton.parents[k]]["conv_id"] if k else None, *(r[f] for f in figures))
        for k, r in sums.items()
    ]


def prefix_trie(turns: DataFrame, conv_ids: DataFrame | None = None) -> DataFrame:
    """One row per node of the prefix trie of all conversations.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; turns follow each
    other by ``turn``, a missing number first, equal numbers in a fixed order of
    their own.  A missing role or text counts as empty.  ``conv_ids`` may name
    conversations without any turn.  Rows without ``conv_id`` belong to no
    conversation; repeated rows are turns of their own; other columns are ignored.

    A node is a distinct sequence of first turns, and its members are the
    conversations that start with it: ``conv_id`` (the smallest member), ``depth``
    (0 for the root), ``parent_conv_id``, ``n_convs`` (members), ``n_children``,
    ``n_leaves`` (childless nodes below it, itself included), ``saved_tokens``
    (characters that need not be read again when each node's last turn is read
    once, over the subtree) and ``ends_sha256`` (of the ids of the members that end
    here, ascending and joined by commas).  Without conversations there is no node.

    A conversation is held as 24 bytes a turn, however long its texts are.
    """
    work = WorkTables(turns.sparkSession, "conversation-trie")
    role, text = as_text("role"), as_text("text")
    digest = F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text))
    turn = F.struct("turn", digest.alias("digest"), F.length(text).cast("long").alias("chars"))
    rows = turns.select(F.col("conv_id").cast("long").alias("conv_id"), turn.alias("t"))
    if conv_ids is not None:
        rows = rows.unionByName(conv_ids.select(F.col("conv_id").cast("long")), allowMissingColumns=True)
    paths = rows.where("conv_id is not null").groupBy("conv_id").agg(F.sort_array(F.collect_list("t")).alias("t"))
    paths = paths.select("conv_id", F.unhex(F.array_join("t.digest", "")).alias("path"), F.col("t.chars").alias("chars"))
    ordered = work.save(paths.repartitionByRange("path", "conv_id").withColumn("shard", F.spark_partition_id()), "paths")

    # One path per partition.
    first = sorted(ordered.groupBy("shard").agg(F.min("path").alias("path")).collect())
    skeleton = Skeleton([bytes(r["path"]) for r in first[1:]])
    sorted_paths = ordered.repartition("shard").sortWithinPartitions("shard", "path", "conv_id")
    scanned = work.save(sorted_paths.mapInArrow(lambda b: _scan(b, skeleton), SCANNED), "scanned")
    finished = scanned.where("node is null")
    if not skeleton.parents:
        return finished.select(*[x.split()[0] for x in FIGURES.split(", ")])

    figures = ("n_convs", "n_children", "n_leaves", "saved_tokens")
    parts = scanned.where("node is not null and ids is null").groupBy("node")
    parts = parts.agg(*(F.min(c).alias(c) for c in ("conv_id", "depth", "last_chars")), *(F.sum(c).alias(c) for c in figures))
    schema = "node long, conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long"
    bones = turns.sparkSession.createDataFrame(_finish_skeleton(skeleton, parts.collect()), schema)
    ids = scanned.where("ids is not null").select("node", "conv_id", "ids")
    ends = ids.repartition("node").sortWithinPartitions("node", "conv_id").mapInArrow(_hash_ids, "node long, ends_sha256 string")
    none = F.lit(hashlib.sha256().hexdigest())
    whole = bones.join(ends, "node", "left").withColumn("ends_sha256", F.coalesce("ends_sha256", none)).drop("node")
    above = F.broadcast(bones.select(F.col("node").alias("parent"), F.col("conv_id").alias("_above")))
    local = finished.join(above, "parent", "left").withColumn("parent_conv_id", F.coalesce("parent_conv_id", "_above"))
    return whole.unionByName(local.select(*whole.columns))
