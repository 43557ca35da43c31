"""Joins of sales to their dimensions.

Every join here is a single-key left outer equi-join.  Dimensions are slimmed to
the columns asked for; Spark broadcasts them when their bytes lie below its
threshold (``spark.sql.autoBroadcastJoinThreshold``) and shuffles otherwise.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def enrich_sort_merge(tx: DataFrame, products: DataFrame) -> DataFrame:
    """Add all product columns through a shuffle (sort-merge) join."""
    dim = products.withColumnRenamed("category", "product_category")
    return tx.join(dim.hint("merge"), "product_id", "left")


def enrich_broadcast(
    tx: DataFrame,
    products: DataFrame,
    columns: Sequence[str] = ("product_name", "price"),
) -> DataFrame:
    """Add the chosen catalogue columns; the slimmed catalogue is broadcast if its bytes allow.

    Sales keep their own columns and order; unknown or NULL product ids get
    NULLs.  ``category`` of the catalogue is exposed as ``product_category``.
    """
    renames = {"category": "product_category"}
    dim = products.select("product_id", *[F.col(c).alias(renames.get(c, c)) for c in columns])
    out_cols = [F.col(f"tx.{c}") for c in tx.columns] + [F.col(f"dim.{renames.get(c, c)}") for c in columns]
    joined = tx.alias("tx").join(
        dim.alias("dim"),
        F.col("tx.product_id") == F.col("dim.product_id"),
        "left",
    )
    return joined.select(*out_cols)


def customer_transactions(stg_customers: DataFrame, stg_tx: DataFrame) -> DataFrame:
    """Every customer row with each of its completed sales; customers without sales once.

    Written as an inner join plus the customers with no sale.  A left outer
    join cannot have its sale side split when one customer owns a large share
    of sales, while an inner join can be (adaptive skew-join handling), and
    the "no sale" part only needs the distinct customer ids of sales, which
    collapse before the shuffle.
    """
    sales = stg_tx.select("customer_id", "transaction_id", "amount", "transaction_ts").where(
        F.col("customer_id").isNotNull()
    )
    matched = stg_customers.join(sales, "customer_id", "inner")
    buyers = sales.select("customer_id").distinct()
    lonely = (
        stg_customers.join(buyers, "customer_id", "left_anti")
        .withColumn("transaction_id", F.lit(None).cast("string"))
        .withColumn("amount", F.lit(None).cast("double"))
        .withColumn("transaction_ts", F.lit(None).cast("timestamp_ntz"))
    )
    return matched.unionByName(lonely)
