"""Comparing charged amounts with catalogue prices."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Wide enough for prices and amounts with any usual number of decimals.
EXACT = "decimal(28,6)"


def with_list_price(sales: DataFrame, prices: DataFrame) -> DataFrame:
    """``sales`` with the latest price of their product on or before their day, and that price's day.

    ``prices`` has ``product_id``, ``day``, ``price`` and the place of the price
    (``file_name``, ``line_no``); of several prices of a day the last place counts.
    A product's prices, one a day, travel together, so that a product with very
    many sales needs no sort of its own.
    """
    daily = prices.groupBy("product_id", "day").agg(F.max_by("price", F.struct("file_name", "line_no")).alias("price"))
    history = daily.groupBy("product_id").agg(F.sort_array(F.collect_list(F.struct("day", "price"))).alias("_prices"))
    past = F.filter("_prices", lambda p: p["day"] <= F.to_date("timestamp"))
    priced = sales.join(history, "product_id", "left").withColumn("_price", F.try_element_at(past, F.lit(-1)))
    return priced.select(*sales.columns, F.col("_price.price").alias("list_price"), F.col("_price.day").alias("priced_on"))


def with_price_difference(sales: DataFrame) -> DataFrame:
    """``sales`` with the amount expected by ``list_price`` and ``quantity``, in cents, and what was charged beyond it."""
    expected = F.round(F.col("list_price").cast(EXACT) * F.col("quantity"), 2)
    difference = F.when(~F.isnan("amount"), F.col("amount")).cast(EXACT) - expected
    return sales.withColumns({"expected_amount": expected.cast("double"), "difference": difference.cast("double")})
