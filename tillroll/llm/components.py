"""Connected components of a graph of links, without gathering it anywhere."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import WorkTables


def _forest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace the links of one task by links from each node to the smallest one it reaches in the task."""
    parts = [(b.column("a").to_numpy(), b.column("b").to_numpy()) for b in batches if b.num_rows]
    if not parts:
        return
    nodes, at = np.unique(np.concatenate([np.concatenate(p) for p in zip(*parts)]), return_inverse=True)
    a, b = at.reshape(2, -1)
    root = np.arange(len(nodes))
    while True:
        low = np.minimum(root[a], root[b])
        new = root.copy()
        np.minimum.at(new, root[a], low)
        np.minimum.at(new, root[b], low)
        new = new[new]
        if (new == root).all():
            break
        root = new
    child = np.flatnonzero(root != np.arange(len(nodes)))
    yield pa.RecordBatch.from_arrays([pa.array(nodes[child]), pa.array(nodes[root[child]])], ["a", "b"])


def _settled(edges: DataFrame) -> bool:
    """Whether each node points at one smaller node at most, which itself points at none."""
    ends = edges.selectExpr("a n", "1 up", "0 down").union(edges.selectExpr("b", "0", "1"))
    ends = ends.groupBy("n").agg(F.sum("up").alias("up"), F.max("down").alias("down"))
    return ends.where("up + down > 1").isEmpty()


def connected_components(work: WorkTables, links: DataFrame, name: str = "components") -> DataFrame:
    """(``id``, ``component_id``) of every node that is linked to a smaller one; others are their own component.

    ``links`` has long columns ``a`` and ``b``.  Each round points every node and
    its neighbours at the smallest node among them; it takes about as many
    rounds as the logarithm of the longest chain, and ends when every node points
    straight at the smallest one of its component.  Hubs are reduced by partial
    aggregation and joins that Spark can split.
    """
    edges = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b")
    edges = work.save(edges.mapInArrow(_forest, "a long, b long").distinct(), f"{name}0")
    round_ = 0
    while not _settled(edges):
        round_ += 1
        # Larger neighbours of a node go to the smallest node around it.
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select(F.col("a").alias("n"), F.least("a", "m").alias("m"))
        large = edges.join(least, edges["b"] == least["n"]).select(edges["a"], F.col("m").alias("b"))
        # Smaller neighbours of a node, and the node itself, go to the smallest of them.
        least = large.groupBy("a").agg(F.min("b").alias("m")).withColumnRenamed("a", "n")
        joined = large.join(least, large["a"] == least["n"])
        small = joined.select(F.col("b").alias("a"), F.col("m").alias("b")).where("a <> b")
        own = joined.select("a", F.col("m").alias("b"))
        new = work.save(small.union(own).distinct(), f"{name}{round_}")
        work.drop(f"{name}{round_ - 1}")
        edges = new
    return edges.select(F.col("a").alias("id"), F.col("b").alias("component_id"))
