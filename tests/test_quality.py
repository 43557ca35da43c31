from pyspark.sql import functions as F

from tillroll.operators import quality
from tillroll.plans import nightly
from tillroll.sources.published import PublishedTables


def _clean(spark, base):
    """A clean copy of the shop's sales: only contract-conforming rows, ids made unique."""
    tx = spark.read.parquet(f"{base}/transactions.parquet")
    ok = (
        F.col("transaction_id").isNotNull()
        & F.col("customer_id").isNotNull()
        & (F.col("amount") > 0)
        & ~F.isnan("amount")
        & F.col("country").isin(*quality.COUNTRIES)
        & F.col("category").isin(*quality.CATEGORIES)
        & F.col("status").isin(*quality.STATUSES)
    )
    return tx.where(ok).dropDuplicates(["transaction_id"]).orderBy("transaction_id").limit(1000).cache()


def test_clean_sales_pass_all_eight(spark, sf001):
    report = quality.validate_transactions(_clean(spark, sf001))
    assert report.count() == 8
    assert report.where(~F.col("success")).count() == 0


def test_four_planted_defects_fail_exactly_four(spark, sf001):
    clean = _clean(spark, sf001)
    ids = [r[0] for r in clean.select("transaction_id").orderBy("transaction_id").limit(4).collect()]
    # made-up defects planted into otherwise clean rows for this test
    defective = clean.select(
        F.when(F.col("transaction_id") == ids[3], F.lit(ids[2])).otherwise(F.col("transaction_id")).alias("transaction_id"),
        F.when(F.col("transaction_id") == ids[1], F.lit(None)).otherwise(F.col("customer_id")).alias("customer_id"),
        "product_id",
        "category",
        F.when(F.col("transaction_id") == ids[0], F.lit(-50.0)).otherwise(F.col("amount")).alias("amount"),
        "quantity",
        "timestamp",
        "status",
        F.when(F.col("transaction_id") == ids[2], F.lit("Brazil")).otherwise(F.col("country")).alias("country"),
        "payment_method",
    )
    report = {r["check_name"]: r for r in quality.validate_transactions(defective).collect()}
    failed = sorted(n for n, r in report.items() if not r["success"])
    assert failed == ["amount_positive", "country_in_set", "not_null_customer_id", "unique_transaction_id"]
    assert report["amount_positive"]["unexpected_count"] == 1
    assert report["not_null_customer_id"]["unexpected_count"] == 1
    assert report["country_in_set"]["unexpected_count"] == 1
    assert report["unique_transaction_id"]["unexpected_count"] == 2
    summary = quality.validation_summary(quality.validate_transactions(defective)).first()
    assert (summary["success"], summary["evaluated"], summary["successful"], summary["failed"]) == (False, 8, 4, 4)
    failures = {r["check_name"]: r for r in quality.validation_failures(defective, quality.validate_transactions(defective)).collect()}
    assert failures["amount_positive"]["sample_values"] == ["-50.0"]
    assert failures["country_in_set"]["sample_values"] == ["Brazil"]
    assert failures["not_null_customer_id"]["sample_values"] == [None]
    assert failures["unique_transaction_id"]["sample_values"] == [ids[2]]


def test_validation_failures_samples_are_smallest_twenty(spark, sf001):
    tx = spark.read.parquet(f"{sf001}/transactions.parquet")
    out = {r["check_name"]: r for r in quality.validation_failures(tx, quality.validate_transactions(tx)).collect()}
    amounts = sorted(
        {r[0] for r in tx.where("amount <= 0 AND NOT isnan(amount)").select("amount").collect()}
    )[:20]
    assert out["amount_positive"]["sample_values"] == [str(a) if a != int(a) else f"{a:.1f}" for a in amounts]
    dup_ids = sorted(
        r[0] for r in tx.groupBy("transaction_id").count().where("count > 1 AND transaction_id IS NOT NULL").collect()
    )[:20]
    assert out["unique_transaction_id"]["sample_values"] == dup_ids
    assert "row_count_between" not in out or out["row_count_between"]["sample_values"] == []


def test_check_not_null_counts_nan(spark):
    df = spark.createDataFrame([(1.0,), (None,), (float("nan"),)], "amount double")
    r = quality.check_not_null(df, "amount").first()
    assert (r["null_count"], r["nan_count"], r["unexpected_count"], r["success"]) == (1, 1, 2, False)


def test_check_between_skips_null_and_nan(spark):
    df = spark.createDataFrame([(1.0,), (None,), (float("nan"),), (0.0,), (-2.0,)], "amount double")
    r = quality.check_between(df, "amount", 0, None, True).first()
    assert (r["element_count"], r["checked_count"], r["unexpected_count"]) == (5, 3, 2)


def test_daily_checks_null_category_fails(spark):
    df = spark.createDataFrame(
        [("2025-01-01", None, "USA", 1.0, 1), ("2025-01-01", "Books", "USA", None, 1), ("2025-01-02", "Books", "UK", 0.0, 1)],
        "sale_date string, category string, country string, total_revenue double, order_count long",
    )
    got = {r["check_name"]: r["unexpected_count"] for r in quality.validate_daily_revenue(df).collect()}
    assert got == {"row_count_positive": 0, "no_null_revenue": 1, "non_negative_revenue": 1, "valid_categories": 1}


def test_gate_blocks_publishing(spark, scratch):
    df = spark.createDataFrame([("2025-01-01", "toys", "USA", -1.0, 1)],
                               "sale_date string, category string, country string, total_revenue double, order_count long")
    report = quality.validate_daily_revenue(df)
    out = nightly.publish_if_valid_frames(df, report, f"{scratch}/pub", raise_on_failure=False).first()
    assert out["published"] is False
    assert out["failed_checks"] == ["non_negative_revenue", "valid_categories"]
    import os

    assert not os.path.exists(f"{scratch}/pub")
    try:
        nightly.publish_if_valid_frames(df, report, f"{scratch}/pub")
    except quality.GateFailed as e:
        assert "non_negative_revenue" in str(e) and "valid_categories" in str(e)
    else:
        raise AssertionError("gate did not raise")


def test_nightly_job_leaves_outputs_on_failed_gate(spark, sf001, scratch):
    tx = spark.read.parquet(f"{sf001}/transactions.parquet")
    good = tx.where("status = 'completed' AND category IN ('Books','Clothing','Electronics','Home & Garden','Sports') AND amount > 0")
    run = nightly.run_nightly(good, f"{scratch}/out", f"{scratch}/s1")
    assert run.published and run.rows_loaded == good.count()
    before = spark.read.parquet(f"{scratch}/out/daily_revenue").count()
    run2 = nightly.run_nightly(tx, f"{scratch}/out", f"{scratch}/s2", raise_on_failure=False)
    assert not run2.published and "valid_categories" in run2.failed
    assert spark.read.parquet(f"{scratch}/out/daily_revenue").count() == before


def test_build_marts_publishes_only_when_tests_pass(spark, scratch):
    from edge_rows import customers_df, sales_df
    from tillroll.plans import marts

    good = marts.build_marts_job(spark, {"raw_transactions": sales_df(spark), "raw_customers": customers_df(spark)},
                                 f"{scratch}/marts")
    assert good.failed == [] and set(good.published) == {"fct_daily_revenue", "dim_customers", "agg_daily_revenue"}
    recon = PublishedTables(spark, f"{scratch}/marts").read("mart_reconciliation").first()
    assert recon["matches"] and recon["mart_revenue"] == 2740.0
    before = PublishedTables(spark, f"{scratch}/marts").read("agg_daily_revenue").count()
    bad_sales = sales_df(spark).unionByName(sales_df(spark))  # repeated ids break the unique test
    try:
        marts.build_marts_job(spark, {"raw_transactions": bad_sales, "raw_customers": customers_df(spark)},
                              f"{scratch}/marts")
    except quality.GateFailed as e:
        assert "stg_transactions.transaction_id:unique" in str(e)
    else:
        raise AssertionError("build did not fail")
    assert PublishedTables(spark, f"{scratch}/marts").read("agg_daily_revenue").count() == before


def test_accepted_values_count_each_value_once(spark):
    from edge_rows import customers_df, sales_df

    sales = sales_df(spark).where("status = 'completed'")
    bad = sales.withColumn("country", F.lit("Atlantis")).unionByName(sales)
    report = quality.validate_staging(bad.withColumnRenamed("timestamp", "transaction_ts"), customers_df(spark))
    found = {(r.column_name, r.check_name): (r.unexpected_count, r.element_count) for r in report.where("model_name = 'stg_transactions'").collect()}
    assert found["country", "accepted_values"] == (1, bad.count()) and found["category", "accepted_values"][0] == 0
