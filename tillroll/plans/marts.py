"""Staging views, staging tests, the daily fact, the customer dimension and the serving mart.

``build_marts`` is the nightly model build: raw tables are registered under
logical source names, staged as views, tested, and only when every test
passes are the fact, the dimension and the serving mart published (each
replacing its earlier table) and the mart reconciled with raw revenue.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.columns import is_status
from ..functions.money import cents, cents_to_money
from ..operators import aggregates as agg
from ..operators import quality, staging
from ..session import fresh_dir
from ..sources import catalog, tables
from ..sources.published import PublishedTables
from ._sql import EXACT_AMOUNT_SUM


def _stg_tx(spark: SparkSession, base_dir: str) -> DataFrame:
    return staging.stg_transactions(tables.transactions(spark, base_dir))


def _stg_c(spark: SparkSession, base_dir: str) -> DataFrame:
    return staging.stg_customers(tables.customers(spark, base_dir))


def stg_transactions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Completed sales, typed, time renamed to transaction_ts, status dropped."""
    return _stg_tx(spark, base_dir)


STG_TRANSACTIONS_SQL = """
SELECT transaction_id, customer_id, product_id, category, amount, quantity,
       "timestamp" AS transaction_ts, country, payment_method
FROM transactions WHERE status = 'completed'
"""


def stg_customers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Customers with name as customer_name and the signup as a date."""
    return _stg_c(spark, base_dir)


STG_CUSTOMERS_SQL = """
SELECT customer_id, name AS customer_name, email, country, CAST(signup_date AS DATE) AS signup_date
FROM customers
"""


def validate_staging(spark: SparkSession, base_dir: str) -> DataFrame:
    """The seven declared tests on the staging views."""
    return quality.validate_staging(_stg_tx(spark, base_dir), _stg_c(spark, base_dir))


VALIDATE_STAGING_SQL = """
WITH st AS (SELECT * FROM transactions WHERE status = 'completed')
SELECT 'stg_transactions' AS model_name, 'transaction_id' AS column_name, 'unique' AS check_name,
       n = 0 AS success, (SELECT COUNT(*) FROM st) AS element_count, n AS unexpected_count
FROM (SELECT COUNT(*) AS n FROM (SELECT transaction_id FROM st WHERE transaction_id IS NOT NULL
                                 GROUP BY transaction_id HAVING COUNT(*) > 1))
UNION ALL
SELECT 'stg_transactions', 'transaction_id', 'not_null', n = 0, total, n
FROM (SELECT COUNT(*) FILTER (WHERE transaction_id IS NULL) AS n, COUNT(*) AS total FROM st)
UNION ALL
SELECT 'stg_transactions', 'amount', 'not_null', n = 0, total, n
FROM (SELECT COUNT(*) FILTER (WHERE amount IS NULL) AS n, COUNT(*) AS total FROM st)
UNION ALL
SELECT 'stg_transactions', 'country', 'accepted_values', n = 0, total, n
FROM (SELECT COUNT(DISTINCT country) FILTER (WHERE country NOT IN ('USA', 'UK', 'Germany', 'Canada', 'France')) AS n, COUNT(*) AS total FROM st)
UNION ALL
SELECT 'stg_transactions', 'category', 'accepted_values', n = 0, total, n
FROM (SELECT COUNT(DISTINCT category) FILTER (WHERE category NOT IN ('Books', 'Clothing', 'Electronics', 'Home & Garden', 'Sports')) AS n,
             COUNT(*) AS total FROM st)
UNION ALL
SELECT 'stg_customers', 'customer_id', 'unique', n = 0, (SELECT COUNT(*) FROM customers), n
FROM (SELECT COUNT(*) AS n FROM (SELECT customer_id FROM customers WHERE customer_id IS NOT NULL
                                 GROUP BY customer_id HAVING COUNT(*) > 1))
UNION ALL
SELECT 'stg_customers', 'customer_id', 'not_null', n = 0, total, n
FROM (SELECT COUNT(*) FILTER (WHERE customer_id IS NULL) AS n, COUNT(*) AS total FROM customers)
"""


def fct_daily_revenue(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily fact: orders and revenue per (day, category, country), newest day first."""
    return agg.fct_daily_revenue(_stg_tx(spark, base_dir))


FCT_DAILY_REVENUE_SQL = f"""
SELECT CAST(CAST("timestamp" AS DATE) AS TIMESTAMP) AS sale_date, category, country,
       COUNT(*) AS order_count, {EXACT_AMOUNT_SUM} AS total_revenue
FROM transactions WHERE status = 'completed'
GROUP BY 1, 2, 3 ORDER BY 1 DESC NULLS LAST
"""


def dim_customers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Customer attributes with completed order count and lifetime value (0 without orders)."""
    return agg.dim_customers(_stg_c(spark, base_dir), _stg_tx(spark, base_dir))


DIM_CUSTOMERS_SQL = """
WITH c AS (SELECT customer_id, name AS customer_name, email, country, CAST(signup_date AS DATE) AS signup_date
           FROM customers),
     t AS (SELECT * FROM transactions WHERE status = 'completed')
SELECT c.customer_id, c.customer_name, c.email, c.country, c.signup_date,
       COUNT(t.transaction_id) AS total_orders,
       CAST(COALESCE(SUM(CAST(CASE WHEN isnan(t.amount) THEN NULL ELSE t.amount END AS DECIMAL(18,2))), 0) AS DOUBLE)
         AS lifetime_value
FROM c LEFT JOIN t ON c.customer_id = t.customer_id
GROUP BY c.customer_id, c.customer_name, c.email, c.country, c.signup_date
"""


def agg_daily_revenue(spark: SparkSession, base_dir: str) -> DataFrame:
    """Serving mart: completed orders and revenue per (date, category, country), oldest first."""
    return agg.agg_daily_revenue(agg.fct_daily_revenue(_stg_tx(spark, base_dir)))


AGG_DAILY_REVENUE_SQL = f"""
SELECT CAST("timestamp" AS DATE) AS sale_date, category, country,
       COUNT(*) AS order_count, {EXACT_AMOUNT_SUM} AS total_revenue
FROM transactions WHERE status = 'completed'
GROUP BY 1, 2, 3 ORDER BY 1 NULLS LAST
"""


def mart_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row: mart rows, first and last date, total revenue."""
    return agg.mart_summary(agg_daily_revenue(spark, base_dir))


MART_SUMMARY_SQL = f"""
WITH mart AS ({AGG_DAILY_REVENUE_SQL.replace("ORDER BY 1 NULLS LAST", "")})
SELECT COUNT(*) AS row_count, MIN(sale_date) AS first_date, MAX(sale_date) AS last_date,
       CAST(SUM(CAST(total_revenue AS DECIMAL(18,2))) AS DOUBLE) AS total_revenue
FROM mart
"""


def reconcile_mart_frames(mart: DataFrame, tx: DataFrame) -> DataFrame:
    """Mart revenue against completed raw revenue, to the cent, in one row.

    Both totals come from one aggregate over the union of the two inputs,
    so no join of one-row results is needed.
    """
    m = mart.select(cents("total_revenue").alias("_m"), F.lit(None).cast("long").alias("_r"))
    r = tx.where(is_status()).select(F.lit(None).cast("long").alias("_m"), cents("amount").alias("_r"))
    sums = m.unionByName(r).agg(
        F.coalesce(F.sum("_m"), F.lit(0)).alias("_m"), F.coalesce(F.sum("_r"), F.lit(0)).alias("_r")
    )
    return sums.select(
        cents_to_money("_m").alias("mart_revenue"),
        cents_to_money("_r").alias("raw_revenue"),
        cents_to_money(F.col("_m") - F.col("_r")).alias("difference"),
        (F.col("_m") == F.col("_r")).alias("matches"),
    )


def reconcile_mart(spark: SparkSession, base_dir: str) -> DataFrame:
    """Check that serving-mart revenue equals completed raw revenue to the cent."""
    tx = tables.transactions(spark, base_dir, ["amount", "status"])
    return reconcile_mart_frames(agg_daily_revenue(spark, base_dir), tx)


RECONCILE_MART_SQL = f"""
WITH mart AS ({AGG_DAILY_REVENUE_SQL.replace("ORDER BY 1 NULLS LAST", "")}),
     m AS (SELECT COALESCE(SUM(CAST(total_revenue AS DECIMAL(18,2))), 0) AS m FROM mart),
     r AS (SELECT COALESCE(SUM(CAST(CASE WHEN isnan(amount) THEN NULL ELSE amount END AS DECIMAL(18,2))), 0) AS r
           FROM transactions WHERE status = 'completed')
SELECT CAST(m AS DOUBLE) AS mart_revenue, CAST(r AS DOUBLE) AS raw_revenue, CAST(m - r AS DOUBLE) AS difference,
       m = r AS matches
FROM m, r
"""


@dataclass
class MartBuild:
    """Outcome of a model build: the test report and, when published, the marts."""

    report: DataFrame
    failed: list[str]
    published: dict[str, DataFrame]
    reconciliation: DataFrame | None


def build_marts_job(
    spark: SparkSession,
    sources: dict[str, DataFrame],
    out: str,
    raise_on_failure: bool = True,
) -> MartBuild:
    """Raw tables to staging views, tests, and (only if all pass) published marts.

    ``sources`` maps ``raw_transactions`` and ``raw_customers`` to DataFrames.
    Marts are tables of the published set in ``out``, together with
    ``mart_reconciliation``, which compares the mart's revenue with completed
    raw revenue.  All of them change at once, so readers never meet an old and a
    new one side by side.  When a test fails no mart is published and
    ``GateFailed`` names every failed test (unless ``raise_on_failure`` is false,
    in which case the outcome carries the failures).
    """
    catalog.register_sources(spark, sources)
    stg_tx = catalog.materialize(staging.stg_transactions(spark.table("raw_transactions")), "stg_transactions")
    stg_c = catalog.materialize(staging.stg_customers(spark.table("raw_customers")), "stg_customers")
    report = quality.validate_staging(stg_tx, stg_c)
    report = catalog.materialize(report, "staging_test_report", "table", out)
    failed = [f"{r['model_name']}.{r['column_name']}:{r['check_name']}" for r in report.where(~F.col("success")).collect()]
    if failed:
        if raise_on_failure:
            raise quality.GateFailed(failed)
        return MartBuild(report, failed, {}, None)
    change = PublishedTables(spark, out).change()
    change.replace("fct_daily_revenue", agg.fct_daily_revenue(stg_tx))
    change.replace("dim_customers", agg.dim_customers(stg_c, stg_tx))
    change.replace("agg_daily_revenue", agg.agg_daily_revenue(change.read("fct_daily_revenue")))
    recon = reconcile_mart_frames(change.read("agg_daily_revenue"), spark.table("raw_transactions"))
    change.replace("mart_reconciliation", recon)
    marts = change.publish()
    names = ("fct_daily_revenue", "dim_customers", "agg_daily_revenue")
    return MartBuild(report, [], {name: marts.read(name) for name in names}, marts.read("mart_reconciliation"))


def build_marts(spark: SparkSession, base_dir: str, out: str | None = None) -> DataFrame:
    """Run the model build over the raw tables and return its staging test report.

    Marts are published only when all seven tests pass; on dirty input the
    report shows which tests stopped the build.
    """
    sources = {
        "raw_transactions": tables.transactions(spark, base_dir),
        "raw_customers": tables.customers(spark, base_dir),
    }
    result = build_marts_job(spark, sources, out or fresh_dir(spark, "marts"), raise_on_failure=False)
    return result.report


BUILD_MARTS_SQL = VALIDATE_STAGING_SQL
