"""Bringing aggregates up to date from new rows alone."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.columns import is_status
from ..functions.money import cents, cents_to_money, money_sum

CUSTOMER_COLUMNS = ("name", "email", "country", "signup_date")


def daily_revenue(sales: DataFrame) -> DataFrame:
    """Completed orders and revenue of sales per (sale date, category, country)."""
    keys = [F.to_date("timestamp").alias("sale_date"), "category", "country"]
    return sales.where(is_status()).groupBy(*keys).agg(
        F.count(F.lit(1)).alias("order_count"), money_sum("amount").alias("total_revenue")
    )


def merge_daily_revenue(stored: DataFrame, new: DataFrame) -> DataFrame:
    """Two daily revenue tables as one; revenue stays NULL where neither has a usable amount."""
    return stored.unionByName(new).groupBy("sale_date", "category", "country").agg(
        F.sum("order_count").alias("order_count"), money_sum("total_revenue").alias("total_revenue")
    )


def customer_totals(sales: DataFrame) -> DataFrame:
    """Completed orders of every buyer and the cents that they paid."""
    named = sales.where(is_status() & F.col("customer_id").isNotNull())
    return named.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("orders"), F.coalesce(F.sum(cents("amount")), F.lit(0)).alias("cents")
    )


def merge_customer_totals(stored: DataFrame, new: DataFrame) -> DataFrame:
    """Totals of every buyer over both tables."""
    return stored.unionByName(new).groupBy("customer_id").agg(F.sum("orders").alias("orders"), F.sum("cents").alias("cents"))


def merge_customers(stored: DataFrame, exported: DataFrame) -> DataFrame:
    """Every customer once: the record of the newest export line, or the stored one.

    ``exported`` has the customer columns with ``file_name`` and ``line_no``; the
    greatest file name counts as newest, and in it the last line.  All attributes
    come from the same record, missing ones included.
    """
    record = F.struct(*CUSTOMER_COLUMNS).alias("record")
    # A missing place sorts before every export line.
    old = stored.select("customer_id", F.struct(F.lit(None).cast("string"), F.lit(None).cast("long")).alias("place"), record)
    new = exported.select("customer_id", F.struct("file_name", "line_no").alias("place"), record)
    newest = old.union(new).groupBy("customer_id").agg(F.max_by("record", "place").alias("record"))
    return newest.select("customer_id", "record.*")


def customer_dimension(customers: DataFrame, totals: DataFrame) -> DataFrame:
    """Attributes of each customer with completed orders and lifetime value, 0 for those without."""
    return customers.join(totals, "customer_id", "left").select(
        "customer_id",
        F.col("name").alias("customer_name"),
        "email",
        "country",
        F.to_date("signup_date").alias("signup_date"),
        F.coalesce("orders", F.lit(0)).cast("long").alias("total_orders"),
        cents_to_money(F.coalesce("cents", F.lit(0))).alias("lifetime_value"),
    )
