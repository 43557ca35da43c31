"""Mix sources to target weights by pivotal dependent rounding.

Every document of a source should be copied the same fractional number of
times.  Its whole part is kept as it is.  The fractions are rounded in pairs:
probability moves at random from one document to the other until one of them
is a whole copy or none, so that the expected number of copies never changes
and the sum of copies stays fixed.  Neighbours in size are paired, which keeps
a source's words close to its target too.  Each group of documents ends with
at most one fractional document; those meet in ever fewer groups until each
source is settled.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import WorkTables, as_text, mix64

WEIGHTS = (5, 2, 1)
TOTAL_SHARE = 1.5
MAX_COPIES = 2.0
# Documents rounded together in one group, and groups whose leftovers meet in the next round.
GROUP_ROWS = 2000
FAN_IN = 64


def targets(sizes: dict[str | None, int], weights: Sequence[float], share: float, most: float) -> dict:
    """Words to take of each source: ``share`` of all words, split by weight.

    Sources take the weights in turn, ordered by code point with null last.  No
    target exceeds ``most`` times its source; what is cut off goes to the other
    sources by weight until none is above.
    """
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    size = np.array([sizes[s] for s in order], float)
    weight = np.array([weights[i % len(weights)] for i in range(len(order))], float)
    result, open_ = np.zeros(len(order)), size > 0
    left = min(share, most) * size.sum()
    while open_.any():
        offer = left * weight / weight[open_].sum()
        over = open_ & (offer >= most * size)
        if not over.any():
            result[open_] = offer[open_]
            break
        result[over] = most * size[over]
        left -= result[over].sum()
        open_ &= ~over
    return dict(zip(order, result.tolist()))


def _settle(rows: pd.DataFrame) -> pd.DataFrame:
    """Round the fractions of one group, larger documents first; at most one stays fractional."""
    rows = rows.sort_values(["size", "_key"], ascending=[False, True])
    chance = rows["fraction"].to_numpy().copy()
    draws = mix64(rows["_key"].to_numpy().view(np.uint64), 1).astype(float) / 2.0**64
    copies = np.zeros(len(rows))
    held = -1
    for i in range(len(rows)):
        if not 1e-9 < chance[i] < 1 - 1e-9:
            copies[i], chance[i] = round(chance[i]), 0.0
            continue
        if held < 0:
            held = i
            continue
        both = chance[held] + chance[i]
        if both < 1:
            # One of the two ends with no copy, the other carries the chance of both.
            loser, held = (held, i) if draws[i] * both < chance[i] else (i, held)
            chance[loser], chance[held] = 0.0, both
        else:
            # One of the two becomes a whole copy, the other keeps the rest.
            winner, held = (i, held) if draws[i] * (2 - both) < 1 - chance[held] else (held, i)
            copies[winner], chance[winner], chance[held] = 1, 0.0, both - 1
        if not 1e-9 < chance[held] < 1 - 1e-9:
            copies[held] += round(chance[held])
            chance[held], held = 0.0, -1
    return rows.assign(copies=rows["copies"] + copies.astype("int64"), fraction=chance)


def mix(
    docs: DataFrame,
    weights: Sequence[float] = WEIGHTS,
    share: float = TOTAL_SHARE,
    most: float = MAX_COPIES,
) -> DataFrame:
    """How often the mix takes each document.

    Returns one row per row of ``docs``: ``doc_id``, ``source``, ``size``
    (words), ``source_size``, ``target`` (words wanted of the source),
    ``copies`` and ``taken`` (words taken, repeats counted).  Null and empty
    texts have size 0; documents without a source form a source of their own.
    Repeated rows are drawn apart from each other only by their id, and reruns
    agree.  The driver holds one row per source.
    """
    spark = docs.sparkSession
    work = WorkTables(spark, "mixing")
    words = F.regexp_count(as_text(), F.lit(r"[^\x20\x09-\x0D]+"))
    sized = docs.select("doc_id", F.col("source").cast("string").alias("source"), words.cast("long").alias("size"))
    sized = work.save(sized, "sized")
    totals = sized.groupBy("source").agg(F.sum("size").alias("size"), F.count(F.lit(1)).alias("rows")).collect()
    wanted = targets({r["source"]: r["size"] for r in totals}, weights, share, most)
    plan = [
        (r["source"], r["size"], wanted[r["source"]], wanted[r["source"]] / max(r["size"], 1), -(-r["rows"] // GROUP_ROWS))
        for r in totals
    ]
    schema = "_source string, source_size long, target double, _rate double, _groups long"
    plan = spark.createDataFrame(plan, schema)
    key = F.xxhash64("doc_id")
    open_ = (
        sized.join(F.broadcast(plan), F.col("source").eqNullSafe(F.col("_source")))
        .withColumn("_key", key)
        .withColumn("copies", F.floor("_rate").cast("long"))
        .withColumn("fraction", F.col("_rate") - F.col("copies"))
        .withColumn("_group", F.pmod(key, F.col("_groups")))
        .drop("_source", "_rate", "_groups")
    )
    groups = max([-(-r["rows"] // GROUP_ROWS) for r in totals], default=1)
    settled, round_ = [], 0
    while True:
        done = work.save(open_.groupBy("source", "_group").applyInPandas(_settle, open_.schema), f"round{round_}")
        if groups <= 1:
            # A source's last fractional document is kept when its chance is at least one half.
            settled.append(done.withColumn("copies", F.col("copies") + F.round("fraction").cast("long")))
            break
        settled.append(done.where("fraction = 0"))
        open_ = done.where("fraction > 0").withColumn("_group", F.floor(F.col("_group") / FAN_IN))
        groups, round_ = -(-groups // FAN_IN), round_ + 1
    result = settled[0]
    for part in settled[1:]:
        result = result.unionByName(part)
    return result.select(
        "doc_id", "source", "size", "source_size", "target", "copies", (F.col("copies") * F.col("size")).alias("taken")
    )
