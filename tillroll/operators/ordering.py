"""Sorts, positions, previews and top-k."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import checkpointed


def sort_by(df: DataFrame, *keys: Column) -> DataFrame:
    """Total order by the given column orderings (use asc/desc_nulls_* forms)."""
    return df.orderBy(*keys)


# Rows per range partition when a sort sizes its own partitions.
ROWS_PER_PARTITION = 2_000_000


def range_partitions(df: DataFrame, rows_per_partition: int = ROWS_PER_PARTITION) -> int:
    """Partitions for a range-partitioned pass: enough that none exceeds ``rows_per_partition``.

    Never fewer than the session's shuffle partitions; costs one count.
    """
    default = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return max(default, -(-df.count() // rows_per_partition))


def with_position(df: DataFrame, order: Sequence[Column], name: str = "position") -> DataFrame:
    """Number rows 1..n in a global order without moving them to one task.

    The rows are range-partitioned and sorted (a distributed sort); each row
    gets its index inside its sorted partition, and the partitions' row
    counts -- one small row per partition -- give each partition its start
    offset.  The sorted rows are checkpointed first so both uses see the same
    partitioning.
    """
    sorted_df = (
        df.repartitionByRange(range_partitions(df), *order)
        .sortWithinPartitions(*order)
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_mono", F.monotonically_increasing_id())
    )
    sorted_df = checkpointed(sorted_df)
    sizes = sorted_df.groupBy("_pid").agg(F.min("_mono").alias("_first"), F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    numbered = sorted_df.join(F.broadcast(offsets.select("_pid", "_first", "_offset")), "_pid")
    return numbered.withColumn(name, (F.col("_mono") - F.col("_first") + F.col("_offset") + 1).cast("long")).drop(
        "_pid", "_mono", "_first", "_offset"
    )


def preview(df: DataFrame, n: int = 5) -> DataFrame:
    """Any ``n`` rows, for inspection."""
    return df.limit(n)


def top_k(df: DataFrame, order: Sequence[Column], k: int, rank: str = "rank") -> DataFrame:
    """The first ``k`` rows in ``order`` with a 1-based rank (planned as a top-k)."""
    top = df.orderBy(*order).limit(k)
    return top.withColumn(rank, F.row_number().over(Window.orderBy(*order)).cast("int"))
