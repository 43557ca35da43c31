"""Projections, filters and staging views of the raw tables."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.columns import COMPLETED, is_status, month_range
from ..functions.money import usable


def project(df: DataFrame, columns: Sequence[str], renames: Mapping[str, str] | None = None) -> DataFrame:
    """Keep ``columns`` (in that order) and rename some of them."""
    out = df.select(*columns)
    return out.withColumnsRenamed(dict(renames)) if renames else out


def filter_status(tx: DataFrame, status: str = COMPLETED) -> DataFrame:
    """Rows whose status is exactly ``status``; NULL status is dropped."""
    return tx.where(is_status(status))


def filter_segment(df: DataFrame, **equals: object) -> DataFrame:
    """AND of exact equalities, e.g. ``filter_segment(tx, category="Books", country="UK")``."""
    cond: Column = F.lit(True)
    for name, value in equals.items():
        cond = cond & (F.col(name) == F.lit(value))
    return df.where(cond)


def filter_month(tx: DataFrame, year: int, month: int, ts: str = "timestamp") -> DataFrame:
    """Rows of one calendar month (half-open range; NULL times excluded)."""
    return tx.where(month_range(ts, year, month))


def clean_transactions(tx: DataFrame) -> DataFrame:
    """Completed sales naming a customer, a product and a usable (non-NaN) amount."""
    return tx.where(
        is_status(COMPLETED)
        & F.col("customer_id").isNotNull()
        & F.col("product_id").isNotNull()
        & usable("amount").isNotNull()
    )


def stg_transactions(raw: DataFrame) -> DataFrame:
    """Staging view of completed sales: typed, time renamed, status dropped, nothing cleaned."""
    return raw.where(is_status(COMPLETED)).select(
        F.col("transaction_id").cast("string"),
        F.col("customer_id").cast("string"),
        F.col("product_id").cast("string"),
        F.col("category").cast("string"),
        F.col("amount").cast("double"),
        F.col("quantity").cast("int"),
        F.col("timestamp").cast("timestamp_ntz").alias("transaction_ts"),
        F.col("country").cast("string"),
        F.col("payment_method").cast("string"),
    )


def stg_customers(raw: DataFrame) -> DataFrame:
    """Staging view of customers: ``name`` renamed, signup typed as a date."""
    return raw.select(
        F.col("customer_id"),
        F.col("name").alias("customer_name"),
        F.col("email"),
        F.col("country"),
        F.to_date("signup_date").alias("signup_date"),
    )


def with_sale_date(tx: DataFrame, ts: str = "timestamp") -> DataFrame:
    """Add ``sale_date``, the calendar date of the sale time."""
    return tx.withColumn("sale_date", F.to_date(ts))


def seeded_uniform(columns: Sequence[str], seed: int = 42) -> Column:
    """A repeatable pseudo-random number in [0, 1) from a row's own values.

    Unlike ``rand(seed)`` it does not depend on partitioning: the value is a
    64-bit xxHash of the seed and the listed columns, scaled to [0, 1).
    """
    h = F.xxhash64(F.lit(seed), *[F.col(c) for c in columns])
    return F.shiftrightunsigned(h, 11).cast("double") / F.lit(float(1 << 53))


def with_discount(tx: DataFrame, max_pct: float = 25.0, seed: int = 42, name: str = "discount_pct") -> DataFrame:
    """Add a repeatable discount from 0.0 to ``max_pct`` with one decimal place."""
    u = seeded_uniform(tx.columns, seed)
    return tx.withColumn(name, F.round(u * F.lit(max_pct), 1).cast("double"))
