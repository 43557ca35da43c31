"""Resetting spend alerts over a message stream, batch by batch.

Each micro-batch runs the stored-table rule (``operators.alerts.spend_alerts``),
which spreads a customer with very many payments over several tasks.  What
customers had spent before a batch enters it as one first payment each.  Alerts
and new totals are written under the batch's number, so a batch that is repeated
after a failure replaces its own output and changes nothing else.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.money import cents, cents_to_money
from ..operators.alerts import SPEND_THRESHOLD, spend_alerts
from ..session import checkpointed, ship_package
from ..sources.messages import decode_payment_messages

ARRIVAL = ("broker_time", "partition", "offset")
ALERTS = "customer_id string, total double, partition int, offset long, broker_time timestamp_ntz"
TOTALS = "customer_id string, cents long, batch long"
# Batches between two that store the totals of all customers; the others store those that changed.
FULL_TOTALS_EVERY = 20


def _totals_before(spark: SparkSession, out: str, number: int) -> DataFrame:
    """What each customer had spent since the last alert when batch ``number`` began."""
    if number == 0:
        return spark.createDataFrame([], "customer_id string, cents long")
    full = (number - 1) // FULL_TOTALS_EVERY * FULL_TOTALS_EVERY
    stored = spark.read.schema(TOTALS).parquet(f"{out}/totals").where(F.col("batch").between(full, number - 1))
    return stored.groupBy("customer_id").agg(F.max_by("cents", "batch").alias("cents"))


def alert_batch(payments: DataFrame, number: int, out: str, threshold: float = SPEND_THRESHOLD) -> None:
    """Write alerts and totals of one micro-batch of decoded ``payments``."""
    spark = payments.sparkSession
    new = payments.where("customer_id is not null").select("customer_id", "amount", *ARRIVAL)
    new = checkpointed(new.where(cents("amount").isNotNull()))
    before = _totals_before(spark, out, number)
    earliest = [F.lit("1700-01-01").cast("timestamp_ntz"), F.lit(-1), F.lit(-1).cast("long")]
    carried = before.join(new.select("customer_id").distinct(), "customer_id", "left_semi")
    carried = carried.select("customer_id", cents_to_money("cents").alias("amount"), *[v.alias(c) for c, v in zip(ARRIVAL, earliest)])
    rows = carried.union(new)
    alerts = spend_alerts(rows, "customer_id", ARRIVAL, "amount", ARRIVAL, threshold)
    folder = f"{out}/alerts/batch={number}"
    alerts.select("customer_id", "total", "partition", "offset", "broker_time").write.mode("overwrite").parquet(folder)

    place = F.struct(*ARRIVAL)
    last = spark.read.schema(ALERTS).parquet(folder).groupBy("customer_id").agg(F.max(place).alias("last"))
    # Payments up to the last alert no longer count.
    since = F.when(F.col("last").isNull() | (place > F.col("last")), cents("amount")).otherwise(0)
    totals = rows.join(last, "customer_id", "left").groupBy("customer_id").agg(F.sum(since).alias("cents"))
    if number % FULL_TOTALS_EVERY == 0:
        totals = totals.union(before.join(new, "customer_id", "left_anti"))
    totals.write.mode("overwrite").parquet(f"{out}/totals/batch={number}")


def read_alerts(spark: SparkSession, out: str) -> DataFrame:
    """All alerts stored under ``out``."""
    return spark.read.schema(ALERTS).parquet(f"{out}/alerts").drop("batch")


def run_spend_alerts(messages: DataFrame, out: str, threshold: float = SPEND_THRESHOLD) -> DataFrame:
    """Process the messages available now and return all alerts stored under ``out`` so far.

    Messages of one batch are taken in arrival order (broker time, partition,
    offset).  Totals never expire; a stopped run goes on where it was.
    """
    spark = messages.sparkSession
    ship_package(spark)
    writer = decode_payment_messages(messages).writeStream.option("checkpointLocation", f"{out}/checkpoint")
    step = lambda payments, number: alert_batch(payments, number, out, threshold)
    writer.foreachBatch(step).trigger(availableNow=True).start().awaitTermination()
    return read_alerts(spark, out)
