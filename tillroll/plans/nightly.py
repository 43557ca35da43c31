"""The nightly revenue job: profile, clean, summarise, check, publish.

The daily summary is staged in a scratch folder first, so the four checks
and the final publish read the small staged summary instead of recomputing
it from raw sales.  Cleaned rows and the summary are published only when
every check passes; otherwise the job stops and earlier outputs stay as
they were.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ..operators import aggregates as agg
from ..operators import quality, staging
from ..session import fresh_dir
from ..sources import files, tables
from ._sql import EXACT_AMOUNT_SUM

_TX = 'transaction_id, customer_id, product_id, category, amount, quantity, "timestamp", status, country, payment_method'

CLEAN_WHERE = """status = 'completed' AND customer_id IS NOT NULL AND product_id IS NOT NULL
  AND amount IS NOT NULL AND NOT isnan(amount)"""


@dataclass
class NightlyRun:
    profile: dict
    rows_loaded: int
    rows_cleaned: int
    revenue_rows: int
    summary: DataFrame
    report: DataFrame
    failed: list[str]
    published: bool


def run_nightly(tx: DataFrame, out: str, scratch: str, raise_on_failure: bool = True) -> NightlyRun:
    """Profile, clean, summarise and check raw sales; publish under ``out`` only if checks pass.

    ``out/cleaned`` receives the cleaned rows and ``out/daily_revenue`` the
    summary.  ``scratch`` is a folder for the staged summary.
    """
    # The profile and the cleaned-row count are observed on the same pass
    # that builds the summary, so raw sales are read once before the gate.
    raw_obs = Observation("nightly_raw")
    clean_obs = Observation("nightly_cleaned")
    raw = tx.observe(
        raw_obs,
        F.count(F.lit(1)).alias("total_rows"),
        F.count_if(F.col("status") == F.lit("completed")).alias("completed_count"),
        F.count_if(F.col("customer_id").isNull()).alias("null_customer_count"),
        F.min("timestamp").alias("first_ts"),
        F.max("timestamp").alias("last_ts"),
    )
    cleaned = staging.clean_transactions(tx)
    observed = staging.clean_transactions(raw).observe(clean_obs, F.count(F.lit(1)).alias("rows_cleaned"))
    files.write_parquet(agg.daily_revenue_summary(observed), f"{scratch}/daily_revenue")
    profile = dict(raw_obs.get)
    rows_cleaned = int(clean_obs.get["rows_cleaned"])
    staged = tx.sparkSession.read.parquet(f"{scratch}/daily_revenue")
    revenue_rows = staged.count()
    report = quality.validate_daily_revenue(staged)
    failed = quality.failed_checks(report, quality.DAILY_CHECK_ORDER)
    published = not failed
    if published:
        files.write_parquet(cleaned, f"{out}/cleaned")
        files.write_parquet(staged, f"{out}/daily_revenue")
        spark = tx.sparkSession
        run_row = [(profile["total_rows"], rows_cleaned, revenue_rows, profile["first_ts"], profile["last_ts"])]
        spark.createDataFrame(
            run_row, "rows_loaded bigint, rows_cleaned bigint, revenue_rows bigint, first_ts timestamp_ntz, last_ts timestamp_ntz"
        ).write.mode("overwrite").parquet(f"{out}/run_summary")
    elif raise_on_failure:
        raise quality.GateFailed(failed)
    return NightlyRun(profile, profile["total_rows"], rows_cleaned, revenue_rows, staged, report, failed, published)


def profile_transactions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows, completed rows, rows without customer and the sale time range."""
    return agg.profile_transactions(tables.transactions(spark, base_dir, ["status", "customer_id", "timestamp"]))


PROFILE_TRANSACTIONS_SQL = """
SELECT COUNT(*) AS total_rows,
       COUNT(*) FILTER (WHERE status = 'completed') AS completed_count,
       COUNT(*) FILTER (WHERE customer_id IS NULL) AS null_customer_count,
       MIN("timestamp") AS first_ts, MAX("timestamp") AS last_ts
FROM transactions
"""


def clean_transactions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Completed sales that name a customer, a product and a usable amount."""
    return staging.clean_transactions(tables.transactions(spark, base_dir))


CLEAN_TRANSACTIONS_SQL = f"SELECT {_TX} FROM transactions WHERE {CLEAN_WHERE}"


def daily_revenue_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Unrounded daily revenue and orders per category and country of cleaned sales."""
    return agg.daily_revenue_summary(staging.clean_transactions(tables.transactions(spark, base_dir)))


DAILY_REVENUE_SUMMARY_SQL = f"""
SELECT CAST("timestamp" AS DATE) AS sale_date, category, country,
       {EXACT_AMOUNT_SUM} AS total_revenue, COUNT(*) AS order_count
FROM transactions
WHERE {CLEAN_WHERE} AND "timestamp" IS NOT NULL AND category IS NOT NULL AND country IS NOT NULL
GROUP BY 1, 2, 3
"""


def validate_daily_revenue(spark: SparkSession, base_dir: str) -> DataFrame:
    """The four checks on the daily revenue summary."""
    return quality.validate_daily_revenue(daily_revenue_summary(spark, base_dir))


VALIDATE_DAILY_REVENUE_SQL = f"""
WITH s AS ({DAILY_REVENUE_SUMMARY_SQL})
SELECT 'row_count_positive' AS check_name, COUNT(*) > 0 AS success,
       CAST(CASE WHEN COUNT(*) > 0 THEN 0 ELSE 1 END AS BIGINT) AS unexpected_count FROM s
UNION ALL
SELECT 'no_null_revenue', n = 0, n FROM (SELECT COUNT(*) FILTER (WHERE total_revenue IS NULL) AS n FROM s)
UNION ALL
SELECT 'non_negative_revenue', n = 0, n
FROM (SELECT COUNT(*) FILTER (WHERE total_revenue IS NULL OR total_revenue < 0) AS n FROM s)
UNION ALL
SELECT 'valid_categories', n = 0, n
FROM (SELECT COUNT(*) FILTER (WHERE category IS NULL OR category NOT IN
        ('Books', 'Clothing', 'Electronics', 'Home & Garden', 'Sports')) AS n FROM s)
"""


def publish_if_valid_frames(summary: DataFrame, report: DataFrame, path: str, raise_on_failure: bool = True) -> DataFrame:
    """Write ``summary`` to ``path`` only when every check in ``report`` passed.

    Returns one row (published, failed_checks).  When a check failed nothing
    is written and, unless ``raise_on_failure`` is false, ``GateFailed``
    names every failed check.
    """
    failed = quality.failed_checks(report, quality.DAILY_CHECK_ORDER)
    if not failed:
        files.write_parquet(summary, path)
    elif raise_on_failure:
        raise quality.GateFailed(failed)
    spark = summary.sparkSession
    return spark.createDataFrame([(not failed, failed)], "published boolean, failed_checks array<string>")


def publish_if_valid(spark: SparkSession, base_dir: str, out: str | None = None) -> DataFrame:
    """Gate the daily summary: publish it only when all four checks passed."""
    summary = daily_revenue_summary(spark, base_dir)
    staged_dir = fresh_dir(spark, "daily_summary_staged")
    files.write_parquet(summary, staged_dir)
    staged = spark.read.parquet(staged_dir)
    report = quality.validate_daily_revenue(staged)
    return publish_if_valid_frames(staged, report, out or fresh_dir(spark, "daily_summary"), raise_on_failure=False)


PUBLISH_IF_VALID_SQL = f"""
WITH r AS ({VALIDATE_DAILY_REVENUE_SQL})
SELECT bool_and(success) AS published,
       COALESCE(list(check_name ORDER BY CASE check_name WHEN 'row_count_positive' THEN 1
              WHEN 'no_null_revenue' THEN 2 WHEN 'non_negative_revenue' THEN 3 ELSE 4 END)
              FILTER (WHERE NOT success), []) AS failed_checks
FROM r
"""


def nightly_revenue_job(spark: SparkSession, base_dir: str, out: str | None = None) -> DataFrame:
    """Run the nightly job and return the daily summary as computed.

    Outputs are published under ``out`` only when every check passes; the
    summary is returned either way so a failed run can be inspected.
    """
    run = run_nightly(
        tables.transactions(spark, base_dir),
        out or fresh_dir(spark, "nightly"),
        fresh_dir(spark, "nightly_scratch"),
        raise_on_failure=False,
    )
    return run.summary.select("sale_date", "category", "country", "total_revenue", "order_count")


NIGHTLY_REVENUE_JOB_SQL = DAILY_REVENUE_SUMMARY_SQL


def nightly_run_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Run report of the nightly job: rows loaded, rows left after cleaning, summary rows."""
    run = run_nightly(
        tables.transactions(spark, base_dir),
        fresh_dir(spark, "nightly"),
        fresh_dir(spark, "nightly_scratch"),
        raise_on_failure=False,
    )
    return spark.createDataFrame(
        [(run.rows_loaded, run.rows_cleaned, run.revenue_rows)],
        "rows_loaded bigint, rows_cleaned bigint, revenue_rows bigint",
    )


NIGHTLY_RUN_SUMMARY_SQL = f"""
SELECT (SELECT COUNT(*) FROM transactions) AS rows_loaded,
       (SELECT COUNT(*) FROM transactions WHERE {CLEAN_WHERE}) AS rows_cleaned,
       (SELECT COUNT(*) FROM ({DAILY_REVENUE_SUMMARY_SQL})) AS revenue_rows
"""
