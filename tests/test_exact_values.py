"""Values that must survive conversions unchanged, and writes that must not lose earlier data."""

import datetime as dt

import pytest

from tillroll.operators import history
from tillroll.operators.quality import _plain_text
from tillroll.sources import messages


def test_large_amounts_are_written_without_exponent(spark):
    rows = spark.sql("SELECT stack(4, -12345678.9D, -50D, double('NaN'), 0.00001D) AS v")
    assert [r[0] for r in rows.select(_plain_text(rows.v)).collect()] == ["-12345678.9", "-50.0", "NaN", "0.00001"]


def test_quoted_nan_amount_is_null(spark):
    log = spark.sql("""SELECT '{"amount":"NaN","customer_id":"c"}' AS value, 0 AS partition, 0L AS offset, now() AS broker_time""")
    assert messages.decode_payment_messages(log).first()["amount"] is None


def test_publishing_again_keeps_earlier_messages(spark, scratch):
    for value in ("first", "second"):
        encoded = spark.createDataFrame([("k", value)], "key string, value string")
        messages.publish_messages(encoded, f"{scratch}/topic")
    published = messages.read_topic(spark, f"{scratch}/topic").orderBy("offset").collect()
    assert [(r["value"], r["offset"]) for r in published] == [("first", 0), ("second", 1)]
    assert len({r["partition"] for r in published}) == 1


def test_load_with_unknown_column_is_refused(spark, scratch):
    at = dt.datetime(2025, 1, 1)
    history.initial_load(spark.range(2), f"{scratch}/t", at)
    with pytest.raises(ValueError, match="extra"):
        history.append_load(spark.range(2).selectExpr("id", "1 AS extra"), f"{scratch}/t", at)
