"""Fraud alerts over payments: the resetting spend total and event-time windows.

Resetting total: per customer, in a given order, amounts are added to a
running total kept in whole cents; when the total goes strictly above the
threshold an alert is emitted with that total and the total restarts at 0
(the overshoot is discarded).  Each alert depends on the previous one, so
this is not a window sum; it runs as an ordered scan over rows sorted by
customer, split over range partitions with exact hand-over of each
customer's running total between partitions.

Window alerts: per customer and event-time window, the total of completed
payments; windows whose total is strictly above the threshold are alerts.
The sliding form first totals each customer's payments per minute and then
combines five minutes per window, so the five-fold copy that sliding
windows need is made of per-minute totals rather than of payments.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.columns import is_status
from ..functions.money import cents, cents_to_money
from ..session import checkpointed, ship_package
from .ordering import range_partitions

SPEND_THRESHOLD = 1000.0
WINDOW_THRESHOLD = 500.0


def resetting_total_scan(keys: np.ndarray, amounts: np.ndarray, threshold_cents: int, start: dict):
    """Run the reset rule over rows sorted by key; returns (alert row indexes, alert totals).

    ``start`` maps a key to the total it starts with (0 when absent) and is
    updated in place with each key's total after the last row.
    """
    idx: list[int] = []
    totals: list[int] = []
    current_key = None
    total = 0
    key_list = keys.tolist() if hasattr(keys, "tolist") else list(keys)
    amount_list = amounts.tolist() if hasattr(amounts, "tolist") else list(amounts)
    for i, (k, a) in enumerate(zip(key_list, amount_list)):
        if k != current_key:
            if current_key is not None:
                start[current_key] = total
            current_key = k
            total = start.get(k, 0)
        total += a
        if total > threshold_cents:
            idx.append(i)
            totals.append(total)
            total = 0
    if current_key is not None:
        start[current_key] = total
    return idx, totals


def _segments_of(batches: Iterator[pd.DataFrame], key: str):
    """Yield (key, cents array) for each run of equal keys in a sorted partition, across batches."""
    cur_key, parts = None, []
    for pdf in batches:
        if pdf.empty:
            continue
        keys = pdf[key].to_numpy()
        amts = pdf["_cents"].to_numpy(dtype="int64")
        cuts = np.nonzero(keys[1:] != keys[:-1])[0] + 1
        starts = np.concatenate([[0], cuts])
        ends = np.concatenate([cuts, [len(keys)]])
        for lo, hi in zip(starts.tolist(), ends.tolist()):
            k = keys[lo]
            if parts and k != cur_key:
                yield cur_key, np.concatenate(parts)
                parts = []
            cur_key = k
            parts.append(amts[lo:hi])
    if parts:
        yield cur_key, np.concatenate(parts)


def _boundary_segments(batches: Iterator[pd.DataFrame], key: str):
    """The first and last key segment of a partition as (slot, key, amounts); one when they coincide."""
    first = last = None
    for seg in _segments_of(batches, key):
        if first is None:
            first = seg
        else:
            last = seg
    if first is None:
        return []
    return [(0, *first)] if last is None else [(0, *first), (1, *last)]


def spend_alerts(
    df: DataFrame,
    key: str,
    order: Sequence[str],
    amount: str = "amount",
    keep: Sequence[str] = (),
    threshold: float = SPEND_THRESHOLD,
    partitions: int | None = None,
) -> DataFrame:
    """Resetting-total alerts over a stored table.

    Rows with a NULL key, NULL order value or unusable amount are skipped.
    Rows are range-partitioned and sorted on (key, order), so a key with
    very many rows is spread over several partitions instead of one task.
    Three light passes over the sorted rows follow: the first and last key
    segment of every partition are summarised (sum and largest prefix sum),
    segments continued by a later partition are turned into start-to-end
    functions (see ``operators.segments``), those functions give the exact
    total each continuing partition starts with, and a final scan applies
    the rule with those start totals.  Only per-partition summaries (at
    most two per partition) reach the driver.  Returns ``key``, the
    ``keep`` columns of the triggering row and ``total``.
    """
    from pyspark import TaskContext

    from . import segments as seg

    spark = df.sparkSession
    ship_package(spark)
    threshold_cents = int(round(threshold * 100))
    usable = df.where(F.col(key).isNotNull() & cents(amount).isNotNull())
    for c in order:
        usable = usable.where(F.col(c).isNotNull())
    cols = list(dict.fromkeys([key, *order, *keep]))
    slim = usable.select(*[F.col(c) for c in cols], cents(amount).alias("_cents"))
    n = partitions or range_partitions(slim)
    ordered = checkpointed(slim.repartitionByRange(n, key, *order).sortWithinPartitions(key, *order))
    key_type = slim.schema[key].dataType.simpleString()
    pairs = ordered.select(key, "_cents")

    def summarise(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pid = TaskContext.get().partitionId()
        rows = [(pid, slot, k, *seg.prefix_stats(a)) for slot, k, a in _boundary_segments(batches, key)]
        yield pd.DataFrame(rows, columns=["pid", "slot", "k", "s", "m"])

    summary = pairs.mapInPandas(summarise, f"pid int, slot int, k {key_type}, s long, m long").collect()
    segs = sorted(((r["pid"], r["slot"], r["k"], r["s"], r["m"]) for r in summary), key=lambda t: (t[0], t[1]))
    continued = {(a[0], a[1]) for a, b in zip(segs, segs[1:]) if a[2] == b[2]}
    starts: dict = {}
    if continued:
        bounds = seg.lower_bounds(segs)
        wanted = spark.sparkContext.broadcast({s: bounds[s] for s in continued})

        def functions(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            pid = TaskContext.get().partitionId()
            rows = []
            for slot, _, a in _boundary_segments(batches, key):
                if (pid, slot) in wanted.value:
                    f = seg.segment_function(a, threshold_cents, wanted.value[(pid, slot)])
                    rows.append((pid, slot, f.total, f.max_prefix, f.record_max, f.record_end))
            yield pd.DataFrame(rows, columns=["pid", "slot", "s", "m", "rmax", "rend"])

        fn_rows = pairs.mapInPandas(
            functions, "pid int, slot int, s long, m long, rmax array<long>, rend array<long>"
        ).collect()
        funcs = {
            (r["pid"], r["slot"]): seg.SegmentFunction(r["s"], r["m"], list(r["rmax"]), list(r["rend"]))
            for r in fn_rows
        }
        starts = seg.continued_starts(segs, funcs, threshold_cents)
    start_bc = spark.sparkContext.broadcast(starts)

    out_fields = [slim.schema[c] for c in [key, *keep]]
    out_schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in out_fields) + ", _total_cents long"
    out_cols = [key, *keep]

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pid = TaskContext.get().partitionId()
        state: dict = {}
        if pid in start_bc.value:
            k, t = start_bc.value[pid]
            state[k] = t
        for pdf in batches:
            if pdf.empty:
                continue
            idx, totals = resetting_total_scan(
                pdf[key].to_numpy(), pdf["_cents"].to_numpy(dtype="int64"), threshold_cents, state
            )
            if idx:
                hit = pdf.iloc[idx][out_cols].copy()
                hit["_total_cents"] = np.asarray(totals, dtype="int64")
                yield hit
            # only the last key of a batch can continue into the next batch
            last = pdf[key].iloc[-1]
            state = {last: state.get(last, 0)}

    alerts = ordered.mapInPandas(scan, out_schema)
    return alerts.select(*out_cols, cents_to_money("_total_cents").alias("total"))


def window_totals(
    events: DataFrame,
    size: str = "5 minutes",
    slide: str | None = None,
    status: str = "completed",
    time_col: str = "event_time",
) -> DataFrame:
    """Per (window, customer): completed cents and completed payment count.

    The status test is folded into the aggregates instead of filtering rows
    first, so the same plan works on a stream whose watermark must see every
    event.
    """
    done = is_status(status)
    w = F.window(time_col, size, slide) if slide else F.window(time_col, size)
    return (
        events.where(F.col(time_col).isNotNull())
        .groupBy(w.alias("window"), "customer_id")
        .agg(
            F.sum(F.when(done, cents("amount"))).alias("_cents"),
            F.count_if(done).cast("long").alias("transaction_count"),
        )
    )


def _alert_rows(totals: DataFrame, threshold: float) -> DataFrame:
    threshold_cents = int(round(threshold * 100))
    return totals.where(F.col("_cents") > F.lit(threshold_cents)).select(
        F.col("window.start").alias("window_start"),
        F.col("window.end").alias("window_end"),
        "customer_id",
        cents_to_money("_cents").alias("total_spent"),
        "transaction_count",
    )


def tumbling_spend_alerts(events: DataFrame, size: str = "5 minutes", threshold: float = WINDOW_THRESHOLD) -> DataFrame:
    """Customers whose completed payments in a tumbling window exceed ``threshold``."""
    return _alert_rows(window_totals(events, size), threshold)


def sliding_spend_alerts(
    events: DataFrame,
    size_minutes: int = 5,
    slide_minutes: int = 1,
    threshold: float = WINDOW_THRESHOLD,
    status: str = "completed",
) -> DataFrame:
    """Customers whose completed payments in any sliding window exceed ``threshold`` (batch).

    Payments are first totalled per (customer, slide-sized bucket); each
    bucket total then feeds the ``size/slide`` windows that contain it.
    """
    if size_minutes % slide_minutes:
        raise ValueError("window size must be a multiple of the slide")
    done = is_status(status)
    per_bucket = (
        events.where(F.col("event_time").isNotNull() & done)
        .groupBy(F.window("event_time", f"{slide_minutes} minutes").start.alias("_b"), "customer_id")
        .agg(F.sum(cents("amount")).alias("_c"), F.count(F.lit(1)).alias("_n"))
    )
    steps = size_minutes // slide_minutes
    starts = F.transform(
        F.sequence(F.lit(0), F.lit(steps - 1)),
        lambda i: F.timestamp_add("MINUTE", -i * slide_minutes, F.col("_b")),
    )
    spread = per_bucket.select("customer_id", "_c", "_n", F.explode(starts).alias("window_start"))
    totals = spread.groupBy("window_start", "customer_id").agg(
        F.sum("_c").alias("_cents"), F.sum("_n").cast("long").alias("transaction_count")
    )
    threshold_cents = int(round(threshold * 100))
    return totals.where(F.col("_cents") > F.lit(threshold_cents)).select(
        "window_start",
        F.timestamp_add("MINUTE", F.lit(size_minutes), F.col("window_start")).alias("window_end"),
        "customer_id",
        cents_to_money("_cents").alias("total_spent"),
        "transaction_count",
    )


def window_alerts_from_totals(totals: DataFrame, threshold: float) -> DataFrame:
    """Alert rows from ``window_totals`` output (used by the streaming forms)."""
    return _alert_rows(totals, threshold)


__all__ = [
    "spend_alerts",
    "tumbling_spend_alerts",
    "sliding_spend_alerts",
    "window_totals",
    "window_alerts_from_totals",
    "resetting_total_scan",
]
