"""Reports on customers: retention, recommendations and marketplace spending."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from ..operators import alerts, buyers, customers
from ..sources import tables


def customer_cohort_retention(spark: SparkSession, base_dir: str) -> DataFrame:
    """Of the customers who first bought in a month, how many bought again in each later month."""
    return customers.cohort_retention(tables.transactions(spark, base_dir, ["customer_id", "timestamp", "status"]))


CUSTOMER_COHORT_RETENTION_SQL = """
WITH s AS (SELECT DISTINCT customer_id, CAST(date_trunc('month', "timestamp") AS DATE) AS m
           FROM transactions
           WHERE status = 'completed' AND customer_id IS NOT NULL AND "timestamp" IS NOT NULL),
     f AS (SELECT customer_id, MIN(m) AS cohort_month FROM s GROUP BY 1),
     n AS (SELECT cohort_month, COUNT(*) AS cohort_size FROM f GROUP BY 1)
SELECT cohort_month, CAST(date_diff('month', cohort_month, m) AS INTEGER) AS months_since, cohort_size,
       COUNT(*) AS active_customers, COUNT(*) / cohort_size AS retention
FROM s JOIN f USING (customer_id) JOIN n USING (cohort_month)
GROUP BY cohort_month, m, cohort_size
"""


def also_bought_products(spark: SparkSession, base_dir: str) -> DataFrame:
    """For each product the ten others that share the largest part of their buyers with it."""
    return customers.also_bought(tables.transactions(spark, base_dir, ["customer_id", "product_id", "status"]))


ALSO_BOUGHT_PRODUCTS_SQL = """
WITH b AS (SELECT DISTINCT customer_id, product_id FROM transactions
           WHERE status = 'completed' AND customer_id IS NOT NULL AND product_id IS NOT NULL),
     n AS (SELECT product_id, COUNT(*) AS n FROM b GROUP BY 1),
     p AS (SELECT x.product_id, y.product_id AS also_bought, COUNT(*) AS shared_buyers
           FROM b x JOIN b y ON x.customer_id = y.customer_id AND x.product_id <> y.product_id GROUP BY 1, 2),
     s AS (SELECT p.*, shared_buyers / (nx.n + ny.n - shared_buyers) AS score
           FROM p JOIN n nx ON nx.product_id = p.product_id JOIN n ny ON ny.product_id = p.also_bought),
     r AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY product_id ORDER BY score DESC, also_bought) AS rank FROM s)
SELECT product_id, CAST(rank AS INTEGER) AS rank, also_bought, shared_buyers, score FROM r WHERE rank <= 10
"""


def spend_alerts_parallel_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """Running-spend alerts over marketplace sales; the largest customer's rows span many tasks."""
    sales = tables.read_table(spark, base_dir, "marketplace_sales", ["customer_id", "sale_id", "sold_at", "amount"])
    return alerts.spend_alerts(sales, "customer_id", ["sold_at", "sale_id"], "amount", ["sale_id", "sold_at"])


SPEND_ALERTS_PARALLEL_CHECK_SQL = """
WITH RECURSIVE t AS (
  SELECT customer_id, sale_id, sold_at, CAST(ROUND(amount * 100) AS BIGINT) AS c,
         ROW_NUMBER() OVER (PARTITION BY customer_id ORDER BY sold_at, sale_id) AS rn
  FROM marketplace_sales
  WHERE customer_id IS NOT NULL AND sold_at IS NOT NULL AND amount IS NOT NULL AND NOT isnan(amount)
),
r AS (
  SELECT customer_id, rn, sale_id, sold_at, c AS total FROM t WHERE rn = 1
  UNION ALL
  SELECT t.customer_id, t.rn, t.sale_id, t.sold_at, CASE WHEN r.total > 100000 THEN t.c ELSE r.total + t.c END
  FROM r JOIN t ON t.customer_id = r.customer_id AND t.rn = r.rn + 1
)
SELECT customer_id, sale_id, sold_at, total / 100.0 AS total FROM r WHERE total > 100000
"""


def customer_value_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Scores from 1 to 5 for how recently, how often and for how much each customer bought, in shop and marketplace."""
    columns = ["customer_id", "amount", "status"]
    shop = tables.transactions(spark, base_dir, [*columns, "timestamp"]).withColumnRenamed("timestamp", "sold_at")
    market = tables.read_table(spark, base_dir, "marketplace_sales", [*columns, "sold_at"])
    return customers.value_scores(shop.unionByName(market))


CUSTOMER_VALUE_SCORES_SQL = """
WITH s AS (
  SELECT customer_id, amount, "timestamp" AS sold_at, status FROM transactions
  UNION ALL
  SELECT customer_id, amount, sold_at, status FROM marketplace_sales
),
c AS (
  SELECT customer_id, CAST(MAX(sold_at) AS DATE) AS last_sale_date, COUNT(*) AS sale_count,
         COALESCE(SUM(CAST(CASE WHEN isnan(amount) THEN NULL ELSE amount END AS DECIMAL(18,2))), 0) AS revenue
  FROM s WHERE status = 'completed' AND customer_id IS NOT NULL AND sold_at IS NOT NULL GROUP BY 1
),
r AS (
  SELECT *, RANK() OVER (ORDER BY last_sale_date) - 1 AS r, RANK() OVER (ORDER BY sale_count) - 1 AS f,
         RANK() OVER (ORDER BY revenue) - 1 AS m, COUNT(*) OVER () AS n FROM c
)
SELECT customer_id, last_sale_date, sale_count, CAST(revenue AS DOUBLE) AS revenue,
       CAST(1 + 5 * r // n AS INTEGER) AS recency_score, CAST(1 + 5 * f // n AS INTEGER) AS frequency_score,
       CAST(1 + 5 * m // n AS INTEGER) AS monetary_score
FROM r
"""


def next_month_buyers(spark: SparkSession, base_dir: str, month: dt.date = dt.date(2025, 12, 1)) -> DataFrame:
    """How likely each customer is to buy in the coming month, and whether they did."""
    return buyers.purchase_probabilities(tables.transactions(spark, base_dir, ["customer_id", "timestamp", "status"]), month)
