"""Landing CSV export drops and accounting for every line."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import prices
from ..session import fresh_dir
from ..sources import landing, master_exports, tables


def land_csv_exports(spark: SparkSession, base_dir: str, out: str | None = None) -> DataFrame:
    """Parse export lines with the declared schema, land valid rows, quarantine the rest.

    Returns the landed rows read back from the ZSTD Parquet output.
    """
    out = out or fresh_dir(spark, "landing")
    landing.land_exports(tables.read_table(spark, base_dir, "landing_lines"), out)
    return landing.read_landed(spark, out)


def landing_reconciliation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per export file: data lines, landed lines and rejected lines."""
    return landing.landing_counts(tables.read_table(spark, base_dir, "landing_lines"))


def _land_master_export(spark: SparkSession, base_dir: str, export: master_exports.Export, out: str | None) -> DataFrame:
    out = out or fresh_dir(spark, "landing")
    master_exports.land_export(tables.read_table(spark, base_dir, "master_lines"), export, out)
    return master_exports.read_landed_export(spark, out, export)


def land_customer_exports(spark: SparkSession, base_dir: str, out: str | None = None) -> DataFrame:
    """Land the daily customer exports as typed rows; lines that do not parse go to quarantine."""
    return _land_master_export(spark, base_dir, master_exports.CUSTOMER_EXPORT, out)


def land_product_exports(spark: SparkSession, base_dir: str, out: str | None = None) -> DataFrame:
    """Land the daily catalogue exports as typed rows; lines that do not parse go to quarantine."""
    return _land_master_export(spark, base_dir, master_exports.PRODUCT_EXPORT, out)


def charged_price_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """What each newly exported sale was charged against the catalogue price in force on its day."""
    listed = land_product_exports(spark, base_dir).where("price is not null")
    day = F.regexp_extract("file_name", r"^products_export_([0-9]{4}-[0-9]{2}-[0-9]{2})", 1).try_cast("date")
    priced = prices.with_list_price(land_csv_exports(spark, base_dir), listed.withColumn("day", day).where("day is not null"))
    columns = ["list_price", "priced_on", "expected_amount", "difference"]
    return prices.with_price_difference(priced).select("file_name", "line_no", "product_id", "quantity", "amount", *columns)


_PARSED_LINES = r"""
parsed AS (
  SELECT file_name, line_no, t,
         length(regexp_replace(t, '"[^"]*"', '', 'g')) - length(replace(regexp_replace(t, '"[^"]*"', '', 'g'), ',', '')) + 1
           AS n_fields,
         list_transform(regexp_extract_all(t, '(?:^|,)("[^"]*"|[^,]*)', 1),
                        lambda f: NULLIF(regexp_replace(f, '^"(.*)"$', '\1'), '')) AS f
  FROM (SELECT file_name, line_no, regexp_replace(line, '\r$', '') AS t FROM landing_lines)
  WHERE line_no <> 1 AND t <> ''
),
checked AS (
  SELECT *,
         n_fields = 10 AND f[1] IS NOT NULL
         AND (f[5] IS NULL OR regexp_full_match(f[5], '-?([0-9]+(\.[0-9]*)?|\.[0-9]+)'))
         AND (f[6] IS NULL OR (regexp_full_match(f[6], '-?[0-9]+') AND TRY_CAST(f[6] AS INTEGER) IS NOT NULL))
         AND (f[7] IS NULL OR (regexp_full_match(f[7], '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                               AND TRY_STRPTIME(f[7], '%Y-%m-%d %H:%M:%S') IS NOT NULL)) AS valid
  FROM parsed
)"""

LANDING_RECONCILIATION_SQL = f"""
WITH {_PARSED_LINES}
SELECT files.file_name, COALESCE(c.data_lines, 0) AS data_lines, COALESCE(c.landed, 0) AS landed,
       COALESCE(c.data_lines - c.landed, 0) AS rejected
FROM (SELECT DISTINCT file_name FROM landing_lines) files
LEFT JOIN (SELECT file_name, COUNT(*) AS data_lines, COUNT(*) FILTER (WHERE valid) AS landed
           FROM checked GROUP BY file_name) c
  ON files.file_name = c.file_name
"""

LAND_CSV_EXPORTS_SQL = f"""
WITH {_PARSED_LINES}
SELECT f[1] AS transaction_id, f[2] AS customer_id, f[3] AS product_id, f[4] AS category,
       CAST(f[5] AS DOUBLE) AS amount, CAST(f[6] AS INTEGER) AS quantity,
       CAST(STRPTIME(f[7], '%Y-%m-%d %H:%M:%S') AS TIMESTAMP) AS "timestamp",
       f[8] AS status, f[9] AS country, f[10] AS payment_method, file_name, line_no
FROM checked WHERE valid
"""
