"""The sales data contract and single-column checks as reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import quality
from ..sources import tables

_IN_COUNTRIES = "('USA', 'UK', 'Germany', 'Canada', 'France')"
_IN_CATEGORIES = "('Books', 'Clothing', 'Electronics', 'Home & Garden', 'Sports')"
_IN_STATUSES = "('completed', 'pending', 'refunded', 'failed')"


def validate_transactions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Eight expectations on raw sales, one result row each."""
    return quality.validate_transactions(tables.transactions(spark, base_dir))


VALIDATE_TRANSACTIONS_SQL = f"""
WITH dup AS (SELECT COALESCE(SUM(n), 0) AS n FROM (SELECT COUNT(*) AS n FROM transactions
             WHERE transaction_id IS NOT NULL GROUP BY transaction_id HAVING COUNT(*) > 1)),
     c AS (SELECT COUNT(*) AS total,
                  COUNT(*) FILTER (WHERE transaction_id IS NULL) AS tid_null,
                  COUNT(*) FILTER (WHERE customer_id IS NULL) AS cid_null,
                  COUNT(*) FILTER (WHERE amount IS NOT NULL AND NOT isnan(amount) AND amount <= 0) AS amt,
                  COUNT(*) FILTER (WHERE country IS NOT NULL AND country NOT IN {_IN_COUNTRIES}) AS ctry,
                  COUNT(*) FILTER (WHERE category IS NOT NULL AND category NOT IN {_IN_CATEGORIES}) AS cat,
                  COUNT(*) FILTER (WHERE status IS NOT NULL AND status NOT IN {_IN_STATUSES}) AS st
           FROM transactions)
SELECT 'unique_transaction_id' AS check_name, 'transaction_id' AS column_name, dup.n = 0 AS success,
       c.total AS element_count, CAST(dup.n AS BIGINT) AS unexpected_count FROM c, dup
UNION ALL SELECT 'not_null_transaction_id', 'transaction_id', tid_null = 0, total, tid_null FROM c
UNION ALL SELECT 'not_null_customer_id', 'customer_id', cid_null = 0, total, cid_null FROM c
UNION ALL SELECT 'amount_positive', 'amount', amt = 0, total, amt FROM c
UNION ALL SELECT 'country_in_set', 'country', ctry = 0, total, ctry FROM c
UNION ALL SELECT 'category_in_set', 'category', cat = 0, total, cat FROM c
UNION ALL SELECT 'status_in_set', 'status', st = 0, total, st FROM c
UNION ALL SELECT 'row_count_between', NULL, total BETWEEN 100 AND 200000, total, NULL FROM c
"""


def validation_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Overall verdict of the contract with evaluated, successful and failed counts."""
    return quality.validation_summary(validate_transactions(spark, base_dir))


VALIDATION_SUMMARY_SQL = f"""
WITH r AS ({VALIDATE_TRANSACTIONS_SQL})
SELECT bool_and(success) AS success, COUNT(*) AS evaluated,
       COUNT(*) FILTER (WHERE success) AS successful, COUNT(*) FILTER (WHERE NOT success) AS failed
FROM r
"""


def validation_failures(spark: SparkSession, base_dir: str) -> DataFrame:
    """Failed expectations with counts and up to twenty smallest offending values."""
    tx = tables.transactions(spark, base_dir)
    return quality.validation_failures(tx, quality.validate_transactions(tx))


def check_unique(spark: SparkSession, base_dir: str) -> DataFrame:
    """Repeated transaction ids: rows involved and distinct repeated values."""
    return quality.check_unique(tables.transactions(spark, base_dir, ["transaction_id"]), "transaction_id")


CHECK_UNIQUE_SQL = """
WITH g AS (SELECT transaction_id, COUNT(*) AS n FROM transactions GROUP BY transaction_id)
SELECT 'transaction_id' AS column_name, CAST(SUM(n) AS BIGINT) AS element_count,
       CAST(COALESCE(SUM(n) FILTER (WHERE transaction_id IS NOT NULL AND n > 1), 0) AS BIGINT) AS unexpected_rows,
       COUNT(*) FILTER (WHERE transaction_id IS NOT NULL AND n > 1) AS repeated_values,
       COUNT(*) FILTER (WHERE transaction_id IS NOT NULL AND n > 1) = 0 AS success
FROM g
"""


def check_not_null(spark: SparkSession, base_dir: str) -> DataFrame:
    """Missing amounts, NULL and NaN counted apart and together."""
    return quality.check_not_null(tables.transactions(spark, base_dir, ["amount"]), "amount")


CHECK_NOT_NULL_SQL = """
SELECT 'amount' AS column_name, COUNT(*) AS element_count,
       COUNT(*) FILTER (WHERE amount IS NULL) AS null_count,
       COUNT(*) FILTER (WHERE isnan(amount)) AS nan_count,
       COUNT(*) FILTER (WHERE amount IS NULL OR isnan(amount)) AS unexpected_count,
       COUNT(*) FILTER (WHERE amount IS NULL OR isnan(amount)) = 0 AS success
FROM transactions
"""


def check_between(spark: SparkSession, base_dir: str) -> DataFrame:
    """Amounts must be above 0; NULL and NaN are skipped."""
    return quality.check_between(tables.transactions(spark, base_dir, ["amount"]), "amount", 0, None, True)


CHECK_BETWEEN_SQL = """
SELECT 'amount' AS column_name, COUNT(*) AS element_count,
       COUNT(*) FILTER (WHERE amount IS NOT NULL AND NOT isnan(amount)) AS checked_count,
       COUNT(*) FILTER (WHERE amount IS NOT NULL AND NOT isnan(amount) AND amount <= 0) AS unexpected_count,
       COUNT(*) FILTER (WHERE amount IS NOT NULL AND NOT isnan(amount) AND amount <= 0) = 0 AS success
FROM transactions
"""


def check_in_set(spark: SparkSession, base_dir: str) -> DataFrame:
    """Countries outside the accepted set, one row per offending value."""
    return quality.check_in_set(tables.transactions(spark, base_dir, ["country"]), "country", quality.COUNTRIES)


CHECK_IN_SET_SQL = f"""
SELECT country AS value, COUNT(*) AS rows FROM transactions
WHERE country IS NOT NULL AND country NOT IN {_IN_COUNTRIES}
GROUP BY country
"""


def check_row_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Table size between 100 and 200,000 rows inclusive."""
    return quality.check_row_count(tables.transactions(spark, base_dir), 100, 200_000)


CHECK_ROW_COUNT_SQL = """
SELECT COUNT(*) AS row_count, COUNT(*) BETWEEN 100 AND 200000 AS success FROM transactions
"""


VALIDATION_FAILURES_SQL = f"""
WITH r AS ({VALIDATE_TRANSACTIONS_SQL}),
bad AS (
  SELECT 'not_null_transaction_id' AS check_name, NULL::DOUBLE AS num, NULL::VARCHAR AS txt
  FROM transactions WHERE transaction_id IS NULL
  UNION SELECT 'not_null_customer_id', NULL, NULL FROM transactions WHERE customer_id IS NULL
  UNION SELECT 'amount_positive', amount, CAST(amount AS VARCHAR) FROM transactions
        WHERE amount IS NOT NULL AND NOT isnan(amount) AND amount <= 0
  UNION SELECT 'country_in_set', NULL, country FROM transactions
        WHERE country IS NOT NULL AND country NOT IN {_IN_COUNTRIES}
  UNION SELECT 'category_in_set', NULL, category FROM transactions
        WHERE category IS NOT NULL AND category NOT IN {_IN_CATEGORIES}
  UNION SELECT 'status_in_set', NULL, status FROM transactions
        WHERE status IS NOT NULL AND status NOT IN {_IN_STATUSES}
  UNION SELECT 'unique_transaction_id', NULL, transaction_id FROM transactions
        WHERE transaction_id IS NOT NULL GROUP BY transaction_id HAVING COUNT(*) > 1
),
ranked AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY check_name ORDER BY num NULLS FIRST, txt NULLS FIRST) AS rk
           FROM bad),
samples AS (SELECT check_name, list(txt ORDER BY rk) AS sample_values FROM ranked WHERE rk <= 20 GROUP BY 1)
SELECT r.check_name, r.column_name, r.unexpected_count,
       COALESCE(samples.sample_values, CAST([] AS VARCHAR[])) AS sample_values
FROM r LEFT JOIN samples ON r.check_name = samples.check_name
WHERE NOT r.success
"""
