"""Checking sales exports load by load, with a running verdict over all of them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import loads
from ..session import fresh_dir
from ..sources import landing, tables
from ..sources.published import PublishedTables
from .landing import LAND_CSV_EXPORTS_SQL

REPORT, IDS = "load_checks", "load_ids"


def check_new_loads(store: PublishedTables, lines: DataFrame) -> PublishedTables:
    """Land export ``lines``, check each file as one load, and publish the results beside those of earlier loads.

    Earlier loads are not read again, only the counts of their ids.  Loads must
    arrive in the order of their file names; a file that is known already, or
    that sorts before a known one, raises ``ValueError``.
    """
    spark, change = store.spark, store.change()
    out = change.new_folder("landing")
    landing.land_exports(lines, out)
    rows = landing.read_landed(spark, out)
    first = rows.agg(F.min("file_name")).first()[0]
    if first is None:
        return store
    known = REPORT in store.tables
    last = store.read(REPORT).agg(F.max("file_name")).first()[0] if known else None
    if known and first <= last:
        raise ValueError(f"load {first} does not follow {last}")
    part = f"{store.version + 1:012d}"
    change.append(IDS, loads.id_counts(rows), part)
    counts = change.read(IDS, [part])
    earlier = store.read(IDS) if known else counts.limit(0)
    if known:
        totals = store.read(REPORT).where(F.col("file_name") == last)
    else:
        totals = spark.createDataFrame([], "check_name string, total_element_count long, total_unexpected_count long")
    change.append(REPORT, loads.check_loads(rows, counts, earlier, totals), part)
    return change.publish()


def validate_export_loads(spark: SparkSession, base_dir: str, out: str | None = None) -> DataFrame:
    """Result of every expectation for each sales export, alone and over all exports up to it."""
    store = PublishedTables(spark, out or fresh_dir(spark, "load_checks"))
    lines = tables.read_table(spark, base_dir, "landing_lines")
    return check_new_loads(store, lines).read(REPORT)


VALIDATE_EXPORT_LOADS_SQL = f"""
WITH sales AS ({LAND_CSV_EXPORTS_SQL}),
loads AS (SELECT DISTINCT file_name FROM sales),
scoped AS (
  SELECT 'own' AS scope, file_name AS load, * FROM sales
  UNION ALL
  SELECT 'total', l.file_name, s.* FROM loads l JOIN sales s ON s.file_name <= l.file_name
),
repeats AS (
  SELECT scope, load, SUM(n) AS n FROM (SELECT scope, load, COUNT(*) AS n FROM scoped GROUP BY scope, load, transaction_id)
  WHERE n > 1 GROUP BY 1, 2
),
counted AS (
  SELECT scope, load, COUNT(*) AS total,
         COUNT(*) FILTER (WHERE customer_id IS NULL) AS no_customer,
         COUNT(*) FILTER (WHERE amount <= 0) AS amounts,
         COUNT(*) FILTER (WHERE country NOT IN ('USA', 'UK', 'Germany', 'Canada', 'France')) AS countries,
         COUNT(*) FILTER (WHERE category NOT IN ('Books', 'Clothing', 'Electronics', 'Home & Garden', 'Sports')) AS categories,
         COUNT(*) FILTER (WHERE status NOT IN ('completed', 'pending', 'refunded', 'failed')) AS statuses
  FROM scoped GROUP BY 1, 2
),
found AS (
  SELECT c.scope, c.load, c.total, unnest([
    {{'name': 'unique_transaction_id', 'col': 'transaction_id', 'bad': CAST(COALESCE(r.n, 0) AS BIGINT)}},
    {{'name': 'not_null_transaction_id', 'col': 'transaction_id', 'bad': 0}},
    {{'name': 'not_null_customer_id', 'col': 'customer_id', 'bad': no_customer}},
    {{'name': 'amount_positive', 'col': 'amount', 'bad': amounts}},
    {{'name': 'country_in_set', 'col': 'country', 'bad': countries}},
    {{'name': 'category_in_set', 'col': 'category', 'bad': categories}},
    {{'name': 'status_in_set', 'col': 'status', 'bad': statuses}},
    {{'name': 'row_count_between', 'col': NULL, 'bad': NULL}}]) AS x
  FROM counted c LEFT JOIN repeats r ON r.scope = c.scope AND r.load = c.load
),
judged AS (
  SELECT scope, load, total, x.name AS check_name, x.col AS column_name, x.bad AS bad,
         CASE WHEN x.name = 'row_count_between' THEN total BETWEEN 100 AND 200000 ELSE x.bad = 0 END AS success
  FROM found
)
SELECT o.load AS file_name, o.check_name, o.column_name, o.success, o.total AS element_count, o.bad AS unexpected_count,
       t.success AS total_success, t.total AS total_element_count, t.bad AS total_unexpected_count
FROM judged o JOIN judged t ON o.scope = 'own' AND t.scope = 'total' AND o.load = t.load AND o.check_name = t.check_name
"""
