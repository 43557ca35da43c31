"""Nightly refresh of stored tables from new exports.

The shop's tables live in one published set (``sources.published``).  A refresh
lands the new export lines, adds the sales as one more part, brings the serving
mart and the customer totals up to date from the new rows alone, checks the mart
against the sales, and publishes everything at once.  A load that is in the set
already is not added again, so a refresh can be repeated after a failure.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.columns import is_status
from ..functions.money import cents
from ..operators import refresh
from ..operators.quality import GateFailed
from ..session import checkpointed, fresh_dir
from ..sources import landing, master_exports, tables
from ..sources.published import Change, PublishedTables
from .landing import LAND_CSV_EXPORTS_SQL

SALES, MART, CONTROL = "sales", "agg_daily_revenue", "sales_control"
CUSTOMERS, TOTALS, DIMENSION = "customers", "customer_totals", "dim_customers"
REJECTED, REJECTED_CUSTOMERS = "rejected_sales_lines", "rejected_customer_lines"


def _add_to_mart(change: Change, load: str) -> None:
    """Add the sales of ``load`` to the days of the mart that they fall into, and note the load's revenue.

    The mart has one part per month; months without new sales stay as they are.
    """
    sales = change.read(SALES, [load])
    month = F.coalesce(F.date_format("sale_date", "yyyy-MM"), F.lit("none"))
    new = refresh.daily_revenue(sales)
    if MART in change.tables:
        new = checkpointed(new)
        months = [r[0] for r in new.select(month).distinct().collect()]
        new = refresh.merge_daily_revenue(change.read(MART, months), new)
    change.replace_parts(MART, new.repartition(month), month)
    completed = sales.where(is_status())
    control = completed.agg(F.count(F.lit(1)).alias("orders"), F.coalesce(F.sum(cents("amount")), F.lit(0)).alias("cents"))
    change.append(CONTROL, control, load)


def reconcile(change: Change) -> None:
    """Raise ``GateFailed`` unless the mart holds exactly the completed sales of all loads."""
    mart = change.read(MART).agg(F.sum("order_count"), F.sum(cents("total_revenue"))).first()
    control = change.read(CONTROL).agg(F.sum("orders"), F.sum("cents")).first()
    if [x or 0 for x in mart] != [x or 0 for x in control]:
        raise GateFailed([f"mart_reconciliation (mart {tuple(mart)}, sales {tuple(control)})"])


def _add_totals(change: Change, load: str) -> None:
    new = refresh.customer_totals(change.read(SALES, [load]))
    if TOTALS in change.tables:
        new = refresh.merge_customer_totals(change.read(TOTALS), new)
    change.replace(TOTALS, new)


def start(spark: SparkSession, root: str, sales: str, customers: str | None = None) -> PublishedTables:
    """Publish the first version of the set over stored sales and, if given, customers (Parquet paths).

    The sales are read where they are, not copied.
    """
    change = PublishedTables(spark, root).change()
    change.adopt(SALES, sales, "stored")
    _add_to_mart(change, "stored")
    if customers:
        _add_totals(change, "stored")
        change.replace(CUSTOMERS, spark.read.parquet(customers).dropDuplicates(["customer_id"]))
        change.replace(DIMENSION, refresh.customer_dimension(change.read(CUSTOMERS), change.read(TOTALS)))
    reconcile(change)
    return change.publish()


def add_exports(store: PublishedTables, load: str, sales: DataFrame, customers: DataFrame | None = None) -> PublishedTables:
    """Add new export lines to the set and publish the next version; returns it.

    ``sales`` are raw lines of sales exports, ``customers`` of customer exports.
    Invalid lines are kept in the set with file name, line number and raw text.
    """
    if load in store.parts(SALES):
        return store
    spark, change = store.spark, store.change()
    out = change.new_folder("landing")
    landing.land_exports(sales, out)
    change.append(REJECTED, landing.read_rejected(spark, out), load)
    change.append(SALES, landing.read_landed(spark, out).select(*tables.TRANSACTION_COLUMNS), load)
    _add_to_mart(change, load)
    if customers is not None:
        out, export = change.new_folder("landing"), master_exports.CUSTOMER_EXPORT
        master_exports.land_export(customers, export, out)
        change.append(REJECTED_CUSTOMERS, master_exports.read_rejected_export(spark, out, export), load)
        exported = master_exports.read_landed_export(spark, out, export)
        change.replace(CUSTOMERS, refresh.merge_customers(store.read(CUSTOMERS), exported))
    if DIMENSION in change.tables:
        _add_totals(change, load)
        change.replace(DIMENSION, refresh.customer_dimension(change.read(CUSTOMERS), change.read(TOTALS)))
    reconcile(change)
    return change.publish()


def refresh_mart_from_exports(spark: SparkSession, base_dir: str, out: str | None = None) -> DataFrame:
    """The daily serving mart after the new sales exports were added to the stored sales."""
    store = start(spark, out or fresh_dir(spark, "store"), tables.table_path(base_dir, "transactions"))
    return add_exports(store, "exports", tables.read_table(spark, base_dir, "landing_lines")).read(MART)


def refresh_customers_from_exports(spark: SparkSession, base_dir: str, out: str | None = None) -> DataFrame:
    """The customer dimension after new customer and sales exports were merged into the stored tables."""
    paths = [tables.table_path(base_dir, name) for name in ("transactions", "customers")]
    store = start(spark, out or fresh_dir(spark, "store"), *paths)
    lines = [tables.read_table(spark, base_dir, name) for name in ("landing_lines", "master_lines")]
    return add_exports(store, "exports", *lines).read(DIMENSION)


_ALL_SALES = f"""
sales AS (
  SELECT customer_id, category, country, amount, "timestamp", status FROM transactions
  UNION ALL
  SELECT customer_id, category, country, amount, "timestamp", status FROM ({LAND_CSV_EXPORTS_SQL})
)"""

REFRESH_MART_FROM_EXPORTS_SQL = f"""
WITH {_ALL_SALES}
SELECT CAST("timestamp" AS DATE) AS sale_date, category, country, COUNT(*) AS order_count,
       CAST(SUM(CAST(CASE WHEN isnan(amount) THEN NULL ELSE amount END AS DECIMAL(18,2))) AS DOUBLE) AS total_revenue
FROM sales WHERE status = 'completed' GROUP BY 1, 2, 3
"""
