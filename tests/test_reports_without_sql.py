"""Reports whose result is open or format-dependent, checked by laws and round trips."""

from pyspark.sql import functions as F

from conftest import data_dir
from tillroll.plans import history, revenue


def test_with_discount_range_and_repeatability(spark):
    base = data_dir("sf0.01")
    a = history.with_discount(spark, base)
    stats = a.agg(F.min("discount_pct"), F.max("discount_pct"), F.count("*"), F.countDistinct("discount_pct")).first()
    assert 0.0 <= stats[0] and stats[1] <= 25.0 and stats[3] > 200
    assert a.where(F.round("discount_pct", 1) != F.col("discount_pct")).count() == 0
    b = history.with_discount(spark, base).repartition(7)
    assert a.exceptAll(b).count() == 0
    cols = [c for c in a.columns if c != "discount_pct"]
    assert a.select(*cols).exceptAll(spark.read.parquet(f"{base}/transactions.parquet")).count() == 0


def test_monthly_loads_match_month_filters(spark):
    base = data_dir("sf0.01")
    cur = history.monthly_history_loads(spark, base)
    per_load = {r["load_id"]: r["count"] for r in cur.groupBy("load_id").count().collect()}
    for m in (1, 2, 3, 4):
        assert per_load[m] == revenue.filter_month(spark, base, 2025, m).count()
    assert cur.where("load_id < 4 AND discount_pct IS NOT NULL").count() == 0
    assert cur.where("load_id = 4 AND discount_pct IS NULL").count() == 0


def test_preview_rows_are_input_rows(spark):
    base = data_dir("sf0.01")
    p = revenue.preview_rows(spark, base)
    assert p.count() == 5
    assert p.exceptAll(spark.read.parquet(f"{base}/transactions.parquet")).count() == 0


def test_daily_partitions_layout_and_rerun_replaces(spark, scratch):
    import os

    base = data_dir("sf0.01")
    out = f"{scratch}/daily"
    first = revenue.write_daily_partitions(spark, base, out).count()
    second = revenue.write_daily_partitions(spark, base, out).count()
    assert first == second == spark.read.parquet(f"{base}/transactions.parquet").count()
    folders = [d for d in os.listdir(out) if d.startswith("sale_date=")]
    n_days = spark.read.parquet(f"{base}/transactions.parquet").selectExpr("to_date(timestamp) AS d").distinct().count()
    assert len(folders) == n_days
    assert "sale_date=__HIVE_DEFAULT_PARTITION__" in folders
