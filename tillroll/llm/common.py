"""Shared pieces of the training-data operators: column choice, work tables, Arrow batches."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import fresh_dir, ship_package
from ..sources.tables import read_table

# The white space that separates words: space, tab, line feed, vertical tab, form feed, carriage return.
SPACES = " \t\n\x0b\x0c\r"


def documents(spark: SparkSession, folder: str, *columns: str) -> DataFrame:
    """The ``documents`` table of ``folder`` (all columns when none are named)."""
    return read_table(spark, folder, "documents", columns or None)


class WorkTables:
    """Intermediate tables of one job run, written under the cluster's shared folder.

    A written table cuts lineage and survives the loss of executors.  ``drop``
    removes a table that this object wrote, once no later step reads it.
    """

    def __init__(self, spark: SparkSession, job: str):
        ship_package(spark)
        self.spark = spark
        self.folder = fresh_dir(spark, job)
        self._paths: dict[str, str] = {}

    def save(self, df: DataFrame, name: str) -> DataFrame:
        path = f"{self.folder}/{name}"
        df.write.option("compression", "zstd").parquet(path)
        self._paths[name] = path
        return self.spark.read.schema(df.schema).parquet(path)

    def drop(self, *names: str) -> None:
        jvm, conf = self.spark.sparkContext._jvm, self.spark.sparkContext._jsc.hadoopConfiguration()
        for name in names:
            path = jvm.org.apache.hadoop.fs.Path(self._paths.pop(name))
            path.getFileSystem(conf).delete(path, True)


def texts(column: pa.Array | pa.ChunkedArray) -> list[bytes]:
    """UTF-8 bytes of each text of an Arrow string column; null counts as empty."""
    return [x or b"" for x in column.cast(pa.binary()).to_pylist()]


def small_batches(batches: Iterable[pa.RecordBatch], rows: int = 1000) -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches so that each holds at most ``rows`` rows, whatever the session's batch size."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def mix64(x: np.ndarray, seed: int = 0) -> np.ndarray:
    """Spread 64-bit keys evenly over all 64 bits (xor-shift and multiply rounds)."""
    x = x.astype(np.uint64) + np.uint64((0x9E3779B97F4A7C15 * (seed + 1)) % 2**64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def as_text(column: str = "text"):
    """A text column with null read as the empty text."""
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def numbered(work: WorkTables, df: DataFrame, keys: list[str | Column], name: str) -> DataFrame:
    """``df`` with a ``position`` from 0 in the order of ``keys``, without gathering rows in one task.

    Rows are sorted over range partitions and written with their place inside
    the partition; each partition's row count, one small row, gives its offset.
    Ties are numbered in any order.
    """
    place = F.monotonically_increasing_id()
    ordered = df.repartitionByRange(*keys).sortWithinPartitions(*keys).withColumn("_place", place)
    ordered = work.save(ordered, name)
    part = F.shiftright("_place", 33)
    sizes = {r[0]: r[1] for r in ordered.groupBy(part).count().collect()}
    offsets, total = [], 0
    for key in sorted(sizes):
        offsets.append((key, total))
        total += sizes[key]
    table = df.sparkSession.createDataFrame(offsets, "_part long, _offset long")
    position = F.col("_offset") + F.col("_place").bitwiseAND(F.lit((1 << 33) - 1))
    joined = ordered.withColumn("_part", part).join(F.broadcast(table), "_part")
    return joined.withColumn("position", position).drop("_part", "_offset", "_place")
