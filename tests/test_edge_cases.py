import datetime as dt

from pyspark.sql import functions as F

from edge_rows import SALES, customers_df, products_df, sales_df, ts
from tillroll.operators import aggregates as agg
from tillroll.operators import alerts, history, joins, staging


def rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_revenue_by_category_country_keeps_completed_only(spark):
    out = agg.revenue_by_category_country(sales_df(spark))
    assert [tuple(r) for r in out.collect()] == [
        ("Electronics", "UK", 1700.0, 2),
        ("Electronics", "USA", 600.0, 1),
        ("Books", "USA", 440.0, 2),
    ]


def test_product_revenue_values(spark):
    got = {r["product_name"]: (r["num_sales"], r["total_revenue"]) for r in agg.product_revenue(sales_df(spark), products_df(spark)).collect()}
    assert got == {"Laptop": (3, 2300.0), "Novel": (4, 460.01), None: (1, 300.01)}


def test_dim_customers_keeps_customer_without_orders(spark):
    out = agg.dim_customers(staging.stg_customers(customers_df(spark)), staging.stg_transactions(sales_df(spark)))
    got = {r["customer_id"]: (r["total_orders"], r["lifetime_value"]) for r in out.collect()}
    assert got == {"C1": (3, 1040.0), "C2": (2, 1700.0), "C3": (0, 0.0)}


def test_dim_customers_duplicate_customer_row_doubles(spark):
    c = customers_df(spark)
    doubled = c.unionByName(c.where("customer_id = 'C2'"))
    out = agg.dim_customers(staging.stg_customers(doubled), staging.stg_transactions(sales_df(spark)))
    got = {r["customer_id"]: (r["total_orders"], r["lifetime_value"]) for r in out.collect()}
    assert got["C2"] == (4, 3400.0)


def test_customer_transactions_left_join(spark):
    out = joins.customer_transactions(staging.stg_customers(customers_df(spark)), staging.stg_transactions(sales_df(spark)))
    got = rows(out, "customer_id", "transaction_id")
    assert got == sorted([("C1", "T1"), ("C1", "T2"), ("C1", "T8"), ("C2", "T4"), ("C2", "T5"), ("C3", None)], key=str)


def test_spend_alerts_reset_discards_overshoot(spark):
    out = alerts.spend_alerts(
        sales_df(spark), "customer_id", ["timestamp", "transaction_id"], "amount", ["transaction_id"]
    )
    assert rows(out, "transaction_id", "total") == [("T3", 1000.01), ("T5", 1700.0)]


def test_tumbling_window_alerts(spark):
    ev = sales_df(spark).withColumn("event_time", F.col("timestamp").cast("timestamp"))
    out = alerts.tumbling_spend_alerts(ev, "5 minutes", 500)
    got = rows(out, "customer_id", "window_start", "total_spent", "transaction_count")
    assert got == [
        ("C1", dt.datetime(2025, 1, 15, 10, 0), 1000.0, 2),
        ("C2", dt.datetime(2025, 2, 1, 0, 0), 1200.0, 1),
    ]


def test_sliding_window_alerts_five_windows_per_event(spark):
    ev = sales_df(spark).withColumn("event_time", F.col("timestamp").cast("timestamp"))
    out = alerts.sliding_spend_alerts(ev, 5, 1, 500)
    got = rows(out, "customer_id", "total_spent")
    assert len(got) == 10
    assert got.count(("C1", 600.0)) == 4 and got.count(("C1", 1000.0)) == 1
    assert got.count(("C2", 1700.0)) == 4 and got.count(("C2", 1200.0)) == 1


def test_sliding_equals_spark_window_expansion(spark):
    ev = sales_df(spark).withColumn("event_time", F.col("timestamp").cast("timestamp"))
    ours = alerts.sliding_spend_alerts(ev, 5, 1, 100)
    spark_way = alerts.window_alerts_from_totals(alerts.window_totals(ev, "5 minutes", "1 minute"), 100)
    cols = ["window_start", "window_end", "customer_id", "total_spent", "transaction_count"]
    assert rows(ours, *cols) == rows(spark_way, *cols)


def test_monthly_versions_accumulate(spark, scratch):
    tx = sales_df(spark)
    root = f"{scratch}/hist"
    commits = [dt.datetime(2025, m, 1, tzinfo=dt.timezone.utc) for m in (2, 3, 4, 5)]
    history.initial_load(staging.filter_month(tx, 2025, 1), root, commits[0])
    history.append_load(staging.filter_month(tx, 2025, 2), root, commits[1])
    history.append_load(staging.filter_month(tx, 2025, 3), root, commits[2])
    history.add_column(spark, root, "discount_pct", "double")
    history.append_load(staging.with_discount(staging.filter_month(tx, 2025, 4)), root, commits[3])
    counts = [history.read_as_of_version(spark, root, v).count() for v in (1, 2, 3, 4)]
    assert counts == [4, 5, 6, 8]
    first = history.read_as_of_version(spark, root, 1).agg(F.sum("amount")).first()[0]
    assert round(first, 2) == 1500.01
    assert "discount_pct" not in history.read_as_of_version(spark, root, 3).columns
    cur = history.read_current(spark, root)
    assert cur.where("load_id < 4 AND discount_pct IS NOT NULL").count() == 0
    assert cur.where("load_id = 4 AND discount_pct IS NULL").count() == 0


def test_edge_rows_match_fixture():
    assert len(SALES) == 8 and ts("2025-01-15 10:00:00").hour == 10


def _odd_sales(spark):
    extra = [
        ("T9", "C1", "P1", None, 10.0, "2025-05-01 10:00:00", "completed", "USA"),
        ("T10", "C1", "P1", "Books", 0.0, "2025-05-02 10:00:00", "completed", "USA"),
        ("T11", "C1", "P1", "Books", float("nan"), "2025-05-03 10:00:00", "completed", "USA"),
    ]
    return sales_df(spark, SALES + extra)


def test_null_category_kept_by_fact_dropped_by_summary(spark):
    tx = _odd_sales(spark)
    fct = agg.fct_daily_revenue(staging.stg_transactions(tx))
    assert fct.where("category IS NULL").count() == 1
    summary = agg.daily_revenue_summary(staging.clean_transactions(tx))
    assert summary.where("category IS NULL").count() == 0


def test_nan_amount_skipped_in_sums_and_cleaning(spark):
    tx = _odd_sales(spark)
    day = agg.fct_daily_revenue(staging.stg_transactions(tx)).where("sale_date = TIMESTAMP_NTZ'2025-05-03 00:00:00'")
    r = day.first()
    assert r["order_count"] == 1 and r["total_revenue"] is None
    assert staging.clean_transactions(tx).where("transaction_id = 'T11'").count() == 0


def test_checks_on_null_category_zero_and_nan(spark):
    from tillroll.operators import quality

    tx = _odd_sales(spark)
    report = {r["check_name"]: r for r in quality.validate_transactions(tx, min_rows=1).collect()}
    assert report["category_in_set"]["unexpected_count"] == 0  # NULL passes the set test
    assert report["amount_positive"]["unexpected_count"] == 1  # zero fails, NaN is skipped
    summary = agg.daily_revenue_summary(staging.clean_transactions(tx))
    daily = {r["check_name"]: r["unexpected_count"] for r in quality.validate_daily_revenue(summary).collect()}
    assert daily["non_negative_revenue"] == 0  # a zero-revenue day passes
    with_null = summary.unionByName(summary.limit(1).withColumn("category", F.lit(None).cast("string")))
    daily = {r["check_name"]: r["unexpected_count"] for r in quality.validate_daily_revenue(with_null).collect()}
    assert daily["valid_categories"] == 1  # NULL category fails the summary check


def test_empty_table(spark):
    tx = sales_df(spark, [])
    assert agg.revenue_by_category_country(tx).count() == 0
    assert agg.segment_revenue(tx).first()["revenue"] == 0.0
    assert alerts.spend_alerts(tx, "customer_id", ["timestamp", "transaction_id"]).count() == 0
