"""Revenue, product and customer aggregations.

Money totals are exact (see ``functions.money``).  All of these plan as a
partial aggregate before the shuffle and a final one after it, so a hot key
is collapsed on the map side before any data moves.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.columns import COMPLETED, is_status
from ..functions.money import cents, cents_sum, cents_to_money, money_sum, usable
from .joins import enrich_broadcast


def row_count(df: DataFrame) -> DataFrame:
    """Global ``COUNT(*)`` as one row."""
    return df.agg(F.count(F.lit(1)).alias("row_count"))


def sum_by(df: DataFrame, key: str = "category", value: str = "amount", alias: str = "total_amount") -> DataFrame:
    """Exact grouped sum of a money column; NULL is a group value."""
    return df.groupBy(key).agg(money_sum(value).alias(alias))


def segment_revenue(tx: DataFrame, category: str = "Electronics", country: str = "USA") -> DataFrame:
    """Sum and count of one (category, country) segment over every status; 0.0 when empty."""
    seg = tx.where((F.col("category") == category) & (F.col("country") == country))
    return seg.agg(
        F.coalesce(money_sum("amount"), F.lit(0.0)).alias("revenue"),
        F.count(F.lit(1)).alias("rows"),
    )


def revenue_by_category_country(tx: DataFrame, status: str = COMPLETED) -> DataFrame:
    """Completed revenue and order count per (category, country), largest revenue first."""
    return (
        tx.where(is_status(status))
        .groupBy("category", "country")
        .agg(money_sum("amount").alias("total_revenue"), F.count(F.lit(1)).alias("order_count"))
        .orderBy(F.desc_nulls_last("total_revenue"))
    )


def product_revenue(tx: DataFrame, products: DataFrame) -> DataFrame:
    """Sales count and revenue per product name over all statuses.

    Products with equal names merge; sales of unknown products form the NULL
    name group.
    """
    named = enrich_broadcast(tx.select("product_id", "amount"), products, ("product_name",))
    return named.groupBy("product_name").agg(
        F.count(F.lit(1)).alias("num_sales"), money_sum("amount").alias("total_revenue")
    )


def top_products(tx: DataFrame, products: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` product names with the highest revenue, ranked from 1.

    The limit runs as a top-k (no full sort); the rank is numbered on at
    most ``k`` rows.
    """
    order = [F.desc_nulls_last("total_revenue"), F.asc_nulls_last("product_name")]
    top = product_revenue(tx, products).orderBy(*order).limit(k)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return ranked.select("rank", "product_name", "num_sales", "total_revenue")


def roll_up_mart(mart: DataFrame, key: str) -> DataFrame:
    """Dashboard split of a daily mart by one key: exact revenue and summed orders."""
    return mart.groupBy(key).agg(
        money_sum("total_revenue").alias("total_revenue"),
        F.sum("order_count").cast("long").alias("order_count"),
    )


def revenue_by_country(mart: DataFrame) -> DataFrame:
    return roll_up_mart(mart, "country")


def revenue_by_category(mart: DataFrame) -> DataFrame:
    return roll_up_mart(mart, "category")


def revenue_trend(mart: DataFrame, grain: str = "day") -> DataFrame:
    """Revenue and orders over time from a daily mart, oldest first.

    ``grain`` may be day, week, month or year; coarser grains truncate the
    sale date before grouping.
    """
    if grain == "day":
        key = F.col("sale_date")
    else:
        key = F.to_date(F.date_trunc(grain, F.col("sale_date").cast("timestamp_ntz")))
    return roll_up_mart(mart.withColumn("sale_date", key), "sale_date").orderBy(F.asc_nulls_last("sale_date"))


def fct_daily_revenue(stg_tx: DataFrame) -> DataFrame:
    """Daily fact of staged completed sales, newest day first.

    ``sale_date`` is the sale time truncated to midnight (a zone-less
    timestamp); NULL values form their own groups.
    """
    day = F.to_date("transaction_ts").cast("timestamp_ntz")
    return (
        stg_tx.groupBy(day.alias("sale_date"), "category", "country")
        .agg(F.count(F.lit(1)).alias("order_count"), money_sum("amount").alias("total_revenue"))
        .orderBy(F.desc_nulls_last("sale_date"))
    )


def agg_daily_revenue(fct: DataFrame) -> DataFrame:
    """Serving mart: the daily fact re-keyed on a DATE, oldest first."""
    return (
        fct.groupBy(F.to_date("sale_date").alias("sale_date"), "category", "country")
        .agg(
            F.sum("order_count").cast("long").alias("order_count"),
            money_sum("total_revenue").alias("total_revenue"),
        )
        .orderBy(F.asc_nulls_last("sale_date"))
    )


def mart_summary(mart: DataFrame) -> DataFrame:
    """One row: mart rows, first and last date, total revenue."""
    return mart.agg(
        F.count(F.lit(1)).alias("row_count"),
        F.min("sale_date").alias("first_date"),
        F.max("sale_date").alias("last_date"),
        money_sum("total_revenue").alias("total_revenue"),
    )


def dim_customers(stg_customers: DataFrame, stg_tx: DataFrame) -> DataFrame:
    """Customer dimension with completed order count and lifetime value.

    Sales are first reduced to one row per customer (count and cent total),
    so a customer owning a large share of sales never lands in one join
    task.  A customer row listed ``n`` times joins each sale ``n`` times, as
    a plain left join would, so its totals are multiplied by ``n``.
    """
    per_customer = (
        stg_tx.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(F.count(F.lit(1)).alias("_orders"), F.coalesce(cents_sum("amount"), F.lit(0)).alias("_cents"))
    )
    attrs = ["customer_id", "customer_name", "email", "country", "signup_date"]
    copies = stg_customers.groupBy(*attrs).agg(F.count(F.lit(1)).alias("_copies"))
    joined = copies.join(per_customer, "customer_id", "left")
    return joined.select(
        *attrs,
        (F.col("_copies") * F.coalesce(F.col("_orders"), F.lit(0))).cast("long").alias("total_orders"),
        cents_to_money(F.col("_copies") * F.coalesce(F.col("_cents"), F.lit(0))).alias("lifetime_value"),
    )


def profile_transactions(tx: DataFrame) -> DataFrame:
    """One-row profile: rows, completed rows, rows without customer, time range."""
    return tx.agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_if(is_status(COMPLETED)).alias("completed_count"),
        F.count_if(F.col("customer_id").isNull()).alias("null_customer_count"),
        F.min("timestamp").alias("first_ts"),
        F.max("timestamp").alias("last_ts"),
    )


def daily_revenue_summary(cleaned: DataFrame) -> DataFrame:
    """Unrounded revenue and orders per (sale date, category, country).

    Groups with a NULL key are dropped.
    """
    keyed = cleaned.where(
        F.col("timestamp").isNotNull() & F.col("category").isNotNull() & F.col("country").isNotNull()
    )
    return keyed.groupBy(F.to_date("timestamp").alias("sale_date"), "category", "country").agg(
        money_sum("amount").alias("total_revenue"), F.count(F.lit(1)).alias("order_count")
    )


def monthly_column_coverage(df: DataFrame, column: str, ts: str = "timestamp") -> DataFrame:
    """Rows and rows with a non-NULL ``column`` per month number (years merged)."""
    return (
        df.groupBy(F.month(ts).alias("mon"))
        .agg(F.count(F.lit(1)).alias("rows"), F.count(column).alias("rows_with_discount"))
        .orderBy("mon")
    )


__all__ = [
    "row_count",
    "sum_by",
    "segment_revenue",
    "revenue_by_category_country",
    "product_revenue",
    "top_products",
    "revenue_by_country",
    "revenue_by_category",
    "revenue_trend",
    "fct_daily_revenue",
    "agg_daily_revenue",
    "mart_summary",
    "dim_customers",
    "profile_transactions",
    "daily_revenue_summary",
    "monthly_column_coverage",
    "cents",
    "usable",
]
