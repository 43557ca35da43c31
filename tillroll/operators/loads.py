"""The sales data contract over loads that arrive one after the other.

Results of single loads are kept and added up, so a new load is checked alone.
Only repeated ids need more than sums: the ids of a new load are looked up among
the counts of earlier ones, which tells how many rows became repeated with it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .quality import transaction_row_checks

UNIQUE, ROW_COUNT = "unique_transaction_id", "row_count_between"


def id_counts(rows: DataFrame) -> DataFrame:
    """Rows of each transaction id in each load (``file_name``)."""
    return rows.where("transaction_id is not null").groupBy("transaction_id", "file_name").agg(F.count(F.lit(1)).alias("rows"))


def _repeated(rows: Column) -> Column:
    return F.when(rows > 1, rows).otherwise(0)


def _repeats(counts: DataFrame, earlier: DataFrame) -> DataFrame:
    """Per load, its own rows with repeated ids, and the rows that it turned into repeated ones over all loads."""
    known = earlier.join(counts, "transaction_id", "left_semi").groupBy("transaction_id").agg(F.sum("rows").alias("known"))
    loads = Window.partitionBy("transaction_id").orderBy("file_name").rowsBetween(Window.unboundedPreceding, -1)
    before = F.coalesce(F.sum("rows").over(loads), F.lit(0)) + F.coalesce("known", F.lit(0))
    placed = counts.join(known, "transaction_id", "left").withColumn("before", before)
    return placed.groupBy("file_name").agg(
        F.sum(_repeated(F.col("rows"))).alias("own"),
        F.sum(_repeated(F.col("before") + F.col("rows")) - _repeated(F.col("before"))).alias("gained"),
    )


def check_loads(
    rows: DataFrame, counts: DataFrame, earlier: DataFrame, totals: DataFrame, min_rows: int = 100, max_rows: int = 200_000
) -> DataFrame:
    """One row per new load and expectation, with its result and that over all loads up to it.

    ``rows`` are the new loads' sales with ``file_name``, ``counts`` their
    ``id_counts``, ``earlier`` those of earlier loads, and ``totals`` the report of the
    last earlier load.  Loads follow each other by file name.
    """
    checks = transaction_row_checks()
    found = rows.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("element_count"), *[F.count_if(c.bad).alias(c.name) for c in checks]
    )
    found = found.join(_repeats(counts, earlier), "file_name", "left")
    result = lambda name, column, own, gained: F.struct(
        F.lit(name).alias("check_name"), F.lit(column).cast("string").alias("column_name"),
        own.cast("long").alias("unexpected_count"), gained.cast("long").alias("gained"),
    )
    none = F.lit(None)
    results = [result(c.name, c.column, F.col(c.name), F.col(c.name)) for c in checks]
    results += [
        result(UNIQUE, "transaction_id", F.coalesce("own", F.lit(0)), F.coalesce("gained", F.lit(0))),
        result(ROW_COUNT, None, none, none),
    ]
    long = found.select("file_name", "element_count", F.inline(F.array(*results)))
    # A few rows per load.
    so_far = Window.partitionBy("check_name").orderBy("file_name")
    carried = totals.select("check_name", F.col("total_element_count").alias("_rows"), F.col("total_unexpected_count").alias("_unexpected"))
    long = long.join(carried, "check_name", "left")
    long = long.withColumn("total_element_count", F.sum("element_count").over(so_far) + F.coalesce("_rows", F.lit(0)))
    total = F.sum("gained").over(so_far) + F.coalesce("_unexpected", F.lit(0))
    long = long.withColumn("total_unexpected_count", total)
    passed = lambda n, bad: F.when(F.col("check_name") == ROW_COUNT, F.col(n).between(min_rows, max_rows)).otherwise(F.col(bad) == 0)
    return long.select(
        "file_name", "check_name", "column_name",
        passed("element_count", "unexpected_count").alias("success"), "element_count", "unexpected_count",
        passed("total_element_count", "total_unexpected_count").alias("total_success"),
        "total_element_count", "total_unexpected_count",
    )
