"""Revenue, product and dashboard reports over the raw sales tables.

Each public function takes a session and the folder holding the raw tables
and returns the report as a DataFrame.  Reports that publish files write
them into ``out`` (a fresh folder under the shared root when not given) and
return what was written, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import aggregates as agg
from ..operators import joins, ordering, staging
from ..session import fresh_dir
from ..sources import files, tables
from ..sources.tables import RAW_TABLES, TRANSACTION_COLUMNS
from ._sql import EXACT_AMOUNT_SUM, EXACT_AMOUNT_SUM_T

_TX_LIST = ", ".join(f'"{c}"' if c == "timestamp" else c for c in TRANSACTION_COLUMNS)


def revenue_by_category_country(spark: SparkSession, base_dir: str, out: str | None = None) -> DataFrame:
    """Completed revenue and orders per (category, country), written as ZSTD Parquet.

    Only the four needed columns are scanned and the status test is pushed to
    the scan.  The output folder is replaced; the written report is returned,
    largest revenue first.
    """
    tx = tables.transactions(spark, base_dir, ["category", "country", "amount", "status"])
    out = out or fresh_dir(spark, "revenue_by_category_country")
    files.write_parquet(agg.revenue_by_category_country(tx), out)
    return spark.read.parquet(out).orderBy(F.desc_nulls_last("total_revenue"))


REVENUE_BY_CATEGORY_COUNTRY_SQL = f"""
SELECT category, country,
       {EXACT_AMOUNT_SUM} AS total_revenue,
       COUNT(*) AS order_count
FROM transactions
WHERE status = 'completed'
GROUP BY category, country
ORDER BY total_revenue DESC NULLS LAST
"""


def product_revenue(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sales count and revenue per product name, all statuses, unknown products as NULL."""
    return agg.product_revenue(tables.transactions(spark, base_dir), tables.products(spark, base_dir))


PRODUCT_REVENUE_SQL = f"""
SELECT p.product_name, COUNT(*) AS num_sales,
       {EXACT_AMOUNT_SUM_T} AS total_revenue
FROM transactions t LEFT JOIN products p ON t.product_id = p.product_id
GROUP BY p.product_name
"""


def top_products_by_revenue(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` product names with the highest revenue over all sales."""
    return agg.top_products(tables.transactions(spark, base_dir), tables.products(spark, base_dir), k)


TOP_PRODUCTS_BY_REVENUE_SQL = f"""
WITH pr AS ({PRODUCT_REVENUE_SQL})
SELECT CAST(ROW_NUMBER() OVER (ORDER BY total_revenue DESC NULLS LAST, product_name ASC NULLS LAST) AS INTEGER) AS rank,
       product_name, num_sales, total_revenue
FROM pr
ORDER BY total_revenue DESC NULLS LAST, product_name ASC NULLS LAST
LIMIT 10
"""


def enrich_with_products(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every sale with catalogue name, category (as product_category) and price."""
    return joins.enrich_broadcast(
        tables.transactions(spark, base_dir),
        tables.products(spark, base_dir),
        ("product_name", "category", "price"),
    )


ENRICH_WITH_PRODUCTS_SQL = f"""
SELECT {", ".join("t." + c for c in _TX_LIST.split(", "))},
       p.product_name, p.category AS product_category, p.price
FROM transactions t LEFT JOIN products p ON t.product_id = p.product_id
"""


def write_daily_partitions(spark: SparkSession, base_dir: str, out: str | None = None) -> DataFrame:
    """Enrich sales with name and price, add ``sale_date`` and write one folder per day.

    The whole output folder is replaced on every run.  Returns the written
    rows read back with the declared column order and types.
    """
    enriched = joins.enrich_broadcast(
        tables.transactions(spark, base_dir), tables.products(spark, base_dir), ("product_name", "price")
    )
    dated = staging.with_sale_date(enriched)
    out = out or fresh_dir(spark, "daily_partitions")
    files.write_partitioned(dated, out, "sale_date")
    return spark.read.schema(dated.schema).parquet(out).select(*dated.columns)


WRITE_DAILY_PARTITIONS_SQL = f"""
SELECT {", ".join("t." + c for c in _TX_LIST.split(", "))},
       p.product_name, p.price, CAST(t."timestamp" AS DATE) AS sale_date
FROM transactions t LEFT JOIN products p ON t.product_id = p.product_id
"""


def sum_by_category(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact total amount per category over all sales."""
    return agg.sum_by(tables.transactions(spark, base_dir, ["category", "amount"]), "category", "amount")


SUM_BY_CATEGORY_SQL = f"""
SELECT category, {EXACT_AMOUNT_SUM} AS total_amount FROM transactions GROUP BY category
"""


def table_row_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Row count of every raw table (counts read little more than file footers)."""
    counts = [
        tables.read_table(spark, base_dir, name).agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count"
        )
        for name in RAW_TABLES
    ]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


TABLE_ROW_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS table_name, COUNT(*) AS row_count FROM {name}" for name in RAW_TABLES
)


def serving_mart(spark: SparkSession, base_dir: str) -> DataFrame:
    """The daily serving mart built from the raw sales (see ``plans.marts``)."""
    tx = tables.transactions(
        spark, base_dir, ["transaction_id", "customer_id", "product_id", "category", "amount", "quantity",
                          "timestamp", "status", "country", "payment_method"]
    )
    return agg.agg_daily_revenue(agg.fct_daily_revenue(staging.stg_transactions(tx)))


def revenue_by_country(spark: SparkSession, base_dir: str) -> DataFrame:
    """Dashboard split of completed revenue and orders by country, from the serving mart."""
    return agg.revenue_by_country(serving_mart(spark, base_dir))


def revenue_by_category(spark: SparkSession, base_dir: str) -> DataFrame:
    """Dashboard split of completed revenue and orders by category, from the serving mart."""
    return agg.revenue_by_category(serving_mart(spark, base_dir))


def revenue_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    """Dashboard trend of completed revenue and orders per day, oldest first."""
    return agg.revenue_trend(serving_mart(spark, base_dir), "day")


REVENUE_BY_COUNTRY_SQL = f"""
SELECT country, {EXACT_AMOUNT_SUM} AS total_revenue, COUNT(*) AS order_count
FROM transactions WHERE status = 'completed' GROUP BY country
"""

REVENUE_BY_CATEGORY_SQL = f"""
SELECT category, {EXACT_AMOUNT_SUM} AS total_revenue, COUNT(*) AS order_count
FROM transactions WHERE status = 'completed' GROUP BY category
"""

REVENUE_TREND_SQL = f"""
SELECT CAST("timestamp" AS DATE) AS sale_date, {EXACT_AMOUNT_SUM} AS total_revenue, COUNT(*) AS order_count
FROM transactions WHERE status = 'completed' GROUP BY 1 ORDER BY 1 NULLS LAST
"""


def segment_revenue(spark: SparkSession, base_dir: str, category: str = "Electronics", country: str = "USA") -> DataFrame:
    """Revenue and rows of one (category, country) segment over all statuses."""
    tx = tables.transactions(spark, base_dir, ["category", "country", "amount"])
    return agg.segment_revenue(tx, category, country)


SEGMENT_REVENUE_SQL = f"""
SELECT COALESCE({EXACT_AMOUNT_SUM}, 0.0) AS revenue, COUNT(*) AS rows
FROM transactions WHERE category = 'Electronics' AND country = 'USA'
"""


def filter_month(spark: SparkSession, base_dir: str, year: int = 2025, month: int = 4) -> DataFrame:
    """Sales of one calendar month (the range is pushed to the Parquet scan)."""
    return staging.filter_month(tables.transactions(spark, base_dir), year, month)


FILTER_MONTH_SQL = f"""
SELECT {_TX_LIST} FROM transactions
WHERE "timestamp" >= TIMESTAMP '2025-04-01 00:00:00' AND "timestamp" < TIMESTAMP '2025-05-01 00:00:00'
"""


def sort_transactions(spark: SparkSession, base_dir: str) -> DataFrame:
    """All sales numbered 1..n by time (NULL last), then transaction id.

    The remaining columns break any further tie, so the numbering is the
    same on every run.
    """
    rest = ["customer_id", "product_id", "category", "amount", "quantity", "status", "country", "payment_method"]
    order = [F.asc_nulls_last(c) for c in ["timestamp", "transaction_id", *rest]]
    return ordering.with_position(tables.transactions(spark, base_dir), order, "position")


SORT_TRANSACTIONS_SQL = f"""
SELECT {_TX_LIST},
       ROW_NUMBER() OVER (ORDER BY "timestamp" NULLS LAST, transaction_id NULLS LAST, customer_id NULLS LAST,
                          product_id NULLS LAST, category NULLS LAST, amount NULLS LAST, quantity NULLS LAST,
                          status NULLS LAST, country NULLS LAST, payment_method NULLS LAST) AS position
FROM transactions
"""


def preview_rows(spark: SparkSession, base_dir: str, n: int = 5) -> DataFrame:
    """A few sales rows for inspection."""
    return ordering.preview(tables.transactions(spark, base_dir), n)


def customer_transactions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every customer row paired with each of its completed sales, or once with NULLs."""
    return joins.customer_transactions(
        staging.stg_customers(tables.customers(spark, base_dir)),
        staging.stg_transactions(tables.transactions(spark, base_dir)),
    )


CUSTOMER_TRANSACTIONS_SQL = f"""
SELECT c.customer_id, c.name AS customer_name, c.email, c.country,
       CAST(c.signup_date AS DATE) AS signup_date,
       t.transaction_id, t.amount, t."timestamp" AS transaction_ts
FROM customers c
LEFT JOIN (SELECT * FROM transactions WHERE status = 'completed') t
  ON c.customer_id = t.customer_id
"""
