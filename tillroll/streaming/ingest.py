"""Streaming ingestion of payment messages into a sales table by day.

Of a payment that is delivered more than once, the first arrival counts, whatever
batches the messages come in.  A batch is compared with the stored payments of the
same ids only, and only days whose payments change are written again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import checkpointed
from ..sources.messages import EVENT_FIELDS, decode_payment_messages, decodes
from ..sources.published import PublishedTables
from .alerts import run_to_sink

ARRIVAL = ("broker_time", "partition", "offset", "topic")
SALES = "sales"


def as_sales(payments: DataFrame) -> DataFrame:
    """Decoded payments with a UTC sale time and date, and their place of arrival."""
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    timed = payments.withColumn("timestamp", F.timestamp_add("MILLISECOND", F.col("timestamp"), epoch))
    return timed.select(*EVENT_FIELDS, F.to_date("timestamp").alias("sale_date"), *ARRIVAL)


def store_batch(store: PublishedTables, payments: DataFrame) -> PublishedTables:
    """Add decoded ``payments`` to the sales table and publish it; returns the new version.

    The table has one part, a folder, for each sale date.  A batch that is stored
    again changes nothing.
    """
    change = store.change()
    new = checkpointed(as_sales(payments).withColumn("stored", F.lit(False)))
    rows = new
    if SALES in store.tables:
        known = store.read(SALES).join(new.select("transaction_id").distinct(), "transaction_id", "left_semi")
        rows = known.withColumn("stored", F.lit(True)).unionByName(new)
    # The stored copy of a message comes before the same message delivered by a repeated batch.
    order = Window.partitionBy("transaction_id").orderBy(*ARRIVAL, F.desc("stored"))
    ranked = checkpointed(rows.withColumn("first", F.row_number().over(order) == 1))
    changed = checkpointed(ranked.where("stored <> first"))
    day = F.coalesce(F.col("sale_date").cast("string"), F.lit("none"))
    # As many names as there are days in the batch.
    days = [r[0] for r in changed.select(day).distinct().collect()]
    if not days:
        return store
    sales = changed.where("first").drop("stored", "first")
    if SALES in store.tables:
        gone = changed.where("stored").select("transaction_id")
        sales = store.read(SALES, days).join(gone, "transaction_id", "left_anti").unionByName(sales)
    written = change.replace_parts(SALES, sales.repartition(day), day)
    change.drop_parts(SALES, set(days) - set(written))
    return change.publish()


def ingest_payments(messages: DataFrame, out: str) -> DataFrame:
    """Take in the messages available now and return the sales table under ``out``.

    Messages without a usable transaction id are appended to ``quarantine``.  Both
    streams keep their place in a checkpoint, so a restart neither loses nor
    repeats a message.
    """
    spark = messages.sparkSession
    decoded = decode_payment_messages(messages, ARRIVAL).where("transaction_id is not null")
    place = ["topic", "partition", "offset", "broker_time", "value"]
    unusable = messages.where(~F.coalesce(decodes() & F.get_json_object("value", "$.transaction_id").isNotNull(), F.lit(False)))
    run_to_sink(unusable.select(*place), f"{out}/quarantine", f"{out}/quarantine_checkpoint")
    writer = decoded.writeStream.option("checkpointLocation", f"{out}/sales_checkpoint").trigger(availableNow=True)
    writer.foreachBatch(lambda batch, _: store_batch(PublishedTables(spark, out), batch) and None).start().awaitTermination()
    store = PublishedTables(spark, out)
    if SALES not in store.tables:
        return spark.createDataFrame([], as_sales(decoded).schema).drop(*ARRIVAL)
    return store.read(SALES).drop(*ARRIVAL)
