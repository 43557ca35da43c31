"""Catalogue prices in force on the day of a sale, on made-up prices."""

import datetime as dt

from conftest import data_dir
from tillroll.operators import prices
from tillroll.plans import landing


def day(n):
    return dt.date(2026, 1, n)


def test_latest_price_on_or_before_the_day_counts(spark):
    listed = [("P1", day(2), 10.0, "a", 2), ("P1", day(2), 11.0, "a", 9), ("P1", day(4), 12.125, "b", 2), ("P2", day(1), 5.0, "a", 3)]
    listed = spark.createDataFrame(listed, "product_id string, day date, price double, file_name string, line_no long")
    at = lambda n: dt.datetime(2026, 1, n, 23, 59)
    sales = [(1, "P1", at(1), 1, 1.0), (2, "P1", at(3), 2, 21.99), (3, "P1", at(4), 1, 12.13), (4, "P3", at(4), 1, 1.0), (5, None, None, 1, 1.0), (6, "P2", at(9), None, None)]
    sales = spark.createDataFrame(sales, "n int, product_id string, timestamp timestamp_ntz, quantity int, amount double")
    found = prices.with_price_difference(prices.with_list_price(sales, listed)).orderBy("n").collect()
    assert [(r.list_price, r.priced_on, r.expected_amount, r.difference) for r in found] == [
        (None, None, None, None),
        (11.0, day(2), 22.0, -0.01),
        (12.125, day(4), 12.13, 0.0),
        (None, None, None, None),
        (None, None, None, None),
        (5.0, day(1), None, None),
    ]


def test_audit_holds_every_landed_sale_once(spark):
    for scale in ("sf0.01", "odd"):
        audit = landing.charged_price_audit(spark, data_dir(scale))
        landed = landing.land_csv_exports(spark, data_dir(scale)).select("file_name", "line_no")
        assert sorted(audit.select("file_name", "line_no").collect()) == sorted(landed.collect())
        assert audit.where("list_price is not null").count() > 0
