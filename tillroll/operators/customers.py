"""What customers buy again and buy together."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.columns import is_status
from ..functions.money import cents_sum, cents_to_money
from ..session import checkpointed
from .ordering import with_position


def cohort_retention(tx: DataFrame, status: str = "completed") -> DataFrame:
    """Per month of first purchase and later month: how many of those customers bought again.

    A customer is reduced to the set of months they bought in before the
    shuffle, so an account with very many sales costs as much as any other.
    """
    month = F.trunc(F.col("timestamp"), "month")
    months = (
        tx.where(is_status(status) & F.col("customer_id").isNotNull() & F.col("timestamp").isNotNull())
        .groupBy("customer_id")
        .agg(F.collect_set(month).alias("_months"))
    )
    active = (
        months.select(F.array_min("_months").alias("cohort_month"), F.explode("_months").alias("_month"))
        .groupBy("cohort_month", "_month")
        .agg(F.count(F.lit(1)).alias("active_customers"))
    )
    # Every customer is active in the month of their first purchase.
    size = F.max(F.when(F.col("_month") == F.col("cohort_month"), F.col("active_customers"))).over(
        Window.partitionBy("cohort_month")
    )
    return active.select(
        "cohort_month",
        F.months_between("_month", "cohort_month").cast("int").alias("months_since"),
        size.alias("cohort_size"),
        "active_customers",
        (F.col("active_customers") / size).alias("retention"),
    )


def also_bought(tx: DataFrame, top: int = 10, status: str = "completed") -> DataFrame:
    """For each product the ``top`` products sharing the largest part of their buyers with it.

    The score of two products is the number of customers who bought both over
    the number who bought either.  Sales are first reduced to one row per
    customer and product; a customer then adds one count per pair of their
    products, which the catalogue bounds however many sales they have.
    """
    bought = (
        tx.where(is_status(status) & F.col("customer_id").isNotNull() & F.col("product_id").isNotNull())
        .groupBy("customer_id")
        .agg(F.collect_set("product_id").alias("_all"))
        .select("_all", F.explode("_all").alias("product_id"))
    )
    buyers = bought.groupBy("product_id").agg(F.count(F.lit(1)).alias("_buyers"))
    shared = (
        bought.select("product_id", F.explode("_all").alias("also_bought"))
        .where("product_id <> also_bought")
        .groupBy("product_id", "also_bought")
        .agg(F.count(F.lit(1)).alias("shared_buyers"))
    )
    others = buyers.select(F.col("product_id").alias("also_bought"), F.col("_buyers").alias("_other_buyers"))
    either = F.col("_buyers") + F.col("_other_buyers") - F.col("shared_buyers")
    scored = shared.join(buyers, "product_id").join(others, "also_bought").withColumn("score", F.col("shared_buyers") / either)
    best = Window.partitionBy("product_id").orderBy(F.desc("score"), "also_bought")
    return (
        scored.withColumn("rank", F.row_number().over(best))
        .where(F.col("rank") <= top)
        .select("product_id", "rank", "also_bought", "shared_buyers", "score")
    )


def with_score(customers: DataFrame, column: str, name: str, steps: int = 5) -> DataFrame:
    """``customers`` with a score from 1 to ``steps`` by the share of them that have a lower value in ``column``.

    Equal values get equal scores.  Customers are numbered by a distributed sort;
    a value's first number tells how many lie below it.
    """
    placed = with_position(customers, [F.col(column)], "_place")
    lower = placed.groupBy(column).agg((F.min("_place") - 1).alias("_lower"))
    score = F.floor(steps * F.col("_lower") / F.lit(customers.count())) + 1
    return placed.join(lower, column).withColumn(name, score.cast("int")).drop("_place", "_lower")


def value_scores(sales: DataFrame) -> DataFrame:
    """Every buyer with scores from 1 to 5 for how recently, how often and for how much they bought.

    ``sales`` has ``customer_id``, ``sold_at``, ``amount`` and ``status``; completed
    sales with a customer and a time count.
    """
    done = sales.where(is_status() & F.col("customer_id").isNotNull() & F.col("sold_at").isNotNull())
    buyers = done.groupBy("customer_id").agg(
        F.to_date(F.max("sold_at")).alias("last_sale_date"),
        F.count(F.lit(1)).alias("sale_count"),
        F.coalesce(cents_sum("amount"), F.lit(0)).alias("_cents"),
    )
    scored = checkpointed(buyers)
    for column, name in (("last_sale_date", "recency_score"), ("sale_count", "frequency_score"), ("_cents", "monetary_score")):
        scored = with_score(scored, column, name)
    scores = ["recency_score", "frequency_score", "monetary_score"]
    return scored.select("customer_id", "last_sale_date", "sale_count", cents_to_money("_cents").alias("revenue"), *scores)
