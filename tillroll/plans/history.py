"""Monthly loads into the versioned sales table, and reads of its history.

The build loads January to March 2025 as three appends, adds the
``discount_pct`` column without rewriting files, then loads April with a
discount.  Commit times are parameters; by default each month is committed
on the first day of the next month (UTC).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.columns import is_status
from ..functions.money import cents, cents_to_money
from ..operators import aggregates as agg
from ..operators import history, staging
from ..session import checkpointed, fresh_dir
from ..sources import tables

UTC = dt.timezone.utc
DEFAULT_COMMITS = (
    dt.datetime(2025, 2, 1, tzinfo=UTC),
    dt.datetime(2025, 3, 1, tzinfo=UTC),
    dt.datetime(2025, 4, 1, tzinfo=UTC),
    dt.datetime(2025, 5, 1, tzinfo=UTC),
)
# Read time used by the as-of-time report: after the March load, before April's.
DEFAULT_READ_TIME = dt.datetime(2025, 4, 15, tzinfo=UTC)


def build_monthly_history(
    spark: SparkSession,
    base_dir: str,
    root: str,
    commits: tuple[dt.datetime, ...] = DEFAULT_COMMITS,
    year: int = 2025,
) -> list[int]:
    """Four monthly loads into ``root``, with ``discount_pct`` added before the April load.

    Returns the row count of each load, in load order.
    """
    tx = tables.transactions(spark, base_dir)
    rows = [history.initial_load(staging.filter_month(tx, year, 1), root, commits[0])]
    rows.append(history.append_load(staging.filter_month(tx, year, 2), root, commits[1]))
    rows.append(history.append_load(staging.filter_month(tx, year, 3), root, commits[2]))
    history.add_column(spark, root, "discount_pct", "double", commits[2])
    rows.append(history.append_load(staging.with_discount(staging.filter_month(tx, year, 4)), root, commits[3]))
    return rows


def _built(spark: SparkSession, base_dir: str) -> str:
    root = fresh_dir(spark, "sales_history")
    build_monthly_history(spark, base_dir, root)
    return root


def monthly_history_loads(spark: SparkSession, base_dir: str) -> DataFrame:
    """Build the versioned table from four monthly loads and return its current rows."""
    return history.read_current(spark, _built(spark, base_dir))


MONTHLY_HISTORY_LOADS_SQL = """
SELECT transaction_id, customer_id, product_id, category, amount, quantity, "timestamp", status, country,
       payment_method, CAST(NULL AS DOUBLE) AS discount_pct, CAST(month("timestamp") AS INTEGER) AS load_id
FROM transactions
WHERE "timestamp" >= TIMESTAMP '2025-01-01' AND "timestamp" < TIMESTAMP '2025-04-01'
"""


def with_discount(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every sale with a repeatable discount percentage from 0.0 to 25.0."""
    return staging.with_discount(tables.transactions(spark, base_dir))


def load_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """The versions of the monthly-loaded table, oldest first."""
    return history.load_history(spark, _built(spark, base_dir))


LOAD_HISTORY_SQL = """
SELECT CAST(month("timestamp") AS INTEGER) AS load_id,
       make_timestamp(2025, month("timestamp") + 1, 1, 0, 0, 0) AS committed_at,
       'append' AS operation, COUNT(*) AS row_count
FROM transactions
WHERE "timestamp" >= TIMESTAMP '2025-01-01' AND "timestamp" < TIMESTAMP '2025-05-01'
GROUP BY 1, 2 ORDER BY 2
"""


def as_of_version_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Row count and rounded revenue each version held.

    Rows are reduced once per load, then accumulated over versions (four
    rows), instead of re-reading the table once per version.
    """
    root = _built(spark, base_dir)
    current = history.read_current(spark, root)
    per_load = current.groupBy("load_id").agg(
        F.count(F.lit(1)).alias("_rows"), F.coalesce(F.sum(cents("amount")), F.lit(0)).alias("_cents")
    )
    upto = Window.orderBy("load_id").rowsBetween(Window.unboundedPreceding, 0)
    return per_load.select(
        F.col("load_id").cast("int"),
        F.sum("_rows").over(upto).cast("long").alias("row_count"),
        F.round(cents_to_money(F.sum("_cents").over(upto)), 2).alias("revenue"),
    ).orderBy("load_id")


AS_OF_VERSION_SUMMARY_SQL = """
WITH l AS (SELECT CAST(month("timestamp") AS INTEGER) AS load_id, COUNT(*) AS n,
                  COALESCE(SUM(CAST(CASE WHEN isnan(amount) THEN NULL ELSE amount END AS DECIMAL(18,2))), 0) AS c
           FROM transactions
           WHERE "timestamp" >= TIMESTAMP '2025-01-01' AND "timestamp" < TIMESTAMP '2025-05-01' GROUP BY 1)
SELECT load_id, CAST(SUM(n) OVER (ORDER BY load_id) AS BIGINT) AS row_count,
       ROUND(CAST(SUM(c) OVER (ORDER BY load_id) AS DOUBLE), 2) AS revenue
FROM l ORDER BY load_id
"""


def as_of_time_read(spark: SparkSession, base_dir: str, at: dt.datetime = DEFAULT_READ_TIME) -> DataFrame:
    """The versioned table as it stood at commit time ``at`` (default: after the March load)."""
    root = _built(spark, base_dir)
    df = history.read_as_of_time(spark, root, at)
    if "discount_pct" not in df.columns:
        df = df.withColumn("discount_pct", F.lit(None).cast("double"))
    cols = [c for c in df.columns if c not in ("discount_pct", "load_id")] + ["discount_pct", "load_id"]
    return df.select(*cols)


AS_OF_TIME_READ_SQL = MONTHLY_HISTORY_LOADS_SQL


def discount_coverage_by_month(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows and rows carrying a discount per month of the current versioned table."""
    current = history.read_current(spark, _built(spark, base_dir))
    out = agg.monthly_column_coverage(current, "discount_pct")
    return out.select(F.col("mon").cast("int"), "rows", "rows_with_discount")


DISCOUNT_COVERAGE_BY_MONTH_SQL = """
SELECT CAST(month("timestamp") AS INTEGER) AS mon, COUNT(*) AS rows,
       COUNT(*) FILTER (WHERE month("timestamp") = 4) AS rows_with_discount
FROM transactions
WHERE "timestamp" >= TIMESTAMP '2025-01-01' AND "timestamp" < TIMESTAMP '2025-05-01'
GROUP BY 1 ORDER BY 1
"""


def table_data_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """Data files of the versioned table before and after the column add, with per-phase counts.

    The file list is taken after the March load, and again right after
    ``discount_pct`` is added: the two lists are the same because adding a
    column rewrites nothing.
    """
    tx = tables.transactions(spark, base_dir)
    root = fresh_dir(spark, "sales_history")
    history.initial_load(staging.filter_month(tx, 2025, 1), root, DEFAULT_COMMITS[0])
    history.append_load(staging.filter_month(tx, 2025, 2), root, DEFAULT_COMMITS[1])
    history.append_load(staging.filter_month(tx, 2025, 3), root, DEFAULT_COMMITS[2])
    before = history.data_files(spark, root).withColumn("phase", F.lit("before_add_column"))
    before = checkpointed(before)
    history.add_column(spark, root, "discount_pct", "double", DEFAULT_COMMITS[2])
    after = history.data_files(spark, root).withColumn("phase", F.lit("after_add_column"))
    both = before.unionByName(after)
    per_phase = Window.partitionBy("phase")
    return both.select(
        "phase",
        "load_id",
        "file_path",
        "file_size",
        F.count(F.lit(1)).over(per_phase).alias("files_in_phase"),
    ).orderBy(F.desc("phase"), "file_path")


def revenue_by_version(spark: SparkSession, base_dir: str) -> DataFrame:
    """Completed revenue per (category, country) as each version saw it.

    Partial totals are taken once per (load, category, country) and then
    added into every version at or after that load, so the table is read
    once rather than once per version.
    """
    root = _built(spark, base_dir)
    current = history.read_current(spark, root).where(is_status())
    last = history.load_history(spark, root).agg(F.max("load_id")).first()[0]
    partial = current.groupBy("load_id", "category", "country").agg(
        F.count(F.lit(1)).alias("_n"), F.sum(cents("amount")).alias("_c")
    )
    spread = partial.withColumn("v", F.explode(F.sequence(F.col("load_id"), F.lit(int(last)))))
    return spread.groupBy(F.col("v").cast("int").alias("load_id"), "category", "country").agg(
        cents_to_money(F.sum("_c")).alias("total_revenue"), F.sum("_n").cast("long").alias("order_count")
    )


REVENUE_BY_VERSION_SQL = """
WITH l AS (SELECT *, CAST(month("timestamp") AS INTEGER) AS load_id FROM transactions
           WHERE "timestamp" >= TIMESTAMP '2025-01-01' AND "timestamp" < TIMESTAMP '2025-05-01'
             AND status = 'completed'),
     v AS (SELECT unnest([1, 2, 3, 4]) AS v)
SELECT v.v AS load_id, category, country,
       CAST(SUM(CAST(CASE WHEN isnan(amount) THEN NULL ELSE amount END AS DECIMAL(18,2))) AS DOUBLE) AS total_revenue,
       COUNT(*) AS order_count
FROM v JOIN l ON l.load_id <= v.v
GROUP BY 1, 2, 3
"""

