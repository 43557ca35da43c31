"""Purchase probabilities: what they may depend on, and how well they fit."""

import numpy as np

from conftest import data_dir
from tillroll.operators import buyers
from tillroll.plans import customers


def test_probabilities_rank_and_fit_what_happened(spark):
    found = customers.next_month_buyers(spark, data_dir("sf0.1")).toPandas()
    assert found["customer_id"].is_unique and found["probability"].between(0, 1).all()
    order = found["probability"].rank().to_numpy()
    bought = found["bought"].to_numpy()
    n = bought.sum()
    ranked = (order[bought].sum() - n * (n + 1) / 2) / (n * (len(found) - n))
    assert ranked >= 0.75
    fifths = np.array_split(np.argsort(found["probability"].to_numpy(), kind="stable"), 5)
    off = [abs(found["probability"].to_numpy()[f].mean() - bought[f].mean()) for f in fifths]
    assert max(off) <= 0.05, (ranked, off)


def test_later_sales_change_no_probability(spark):
    import datetime as dt

    tx = spark.read.parquet(f"{data_dir('sf0.01')}/transactions.parquet")
    month = dt.date(2025, 12, 1)
    before = buyers.purchase_probabilities(tx.where("timestamp < '2025-12-01'"), month).drop("bought")
    after = buyers.purchase_probabilities(tx.repartition(5), month).drop("bought")
    assert sorted(before.collect()) == sorted(after.collect())
    assert buyers.purchase_probabilities(tx.limit(0), month).count() == 0


def test_scores_in_a_session_that_observed_a_query(spark):
    import datetime as dt

    from pyspark.sql import Observation
    from pyspark.sql import functions as F

    seen = Observation()
    spark.range(3).observe(seen, F.count(F.lit(1)).alias("n")).collect()
    assert seen.get == {"n": 3}
    sales = [(c, dt.datetime(2025, m, 3), "completed") for c in range(8) for m in range(5, 13) if c < 4 or m % 3 == c % 3]
    tx = spark.createDataFrame(sales, "customer_id string, timestamp timestamp_ntz, status string")
    found = {r["customer_id"]: r for r in buyers.purchase_probabilities(tx, dt.date(2025, 12, 1)).collect()}
    assert len(found) == 8 and found["0"]["bought"] and not found["4"]["bought"]
    assert all(0 <= r["probability"] <= 1 for r in found.values())
    assert found["0"]["probability"] > found["4"]["probability"]
    # Customers who always buy leave one outcome to learn from.
    always = buyers.purchase_probabilities(tx.where("customer_id < 4"), dt.date(2025, 12, 1)).collect()
    assert [r["probability"] for r in always] == [1.0] * 4
