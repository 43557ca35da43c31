"""Structured Streaming forms of the window alerts, and the replay of a stored log as a stream.

Sources are streaming DataFrames of raw messages (key, value, topic,
partition, offset, broker_time) -- from a message broker or a folder of
message files.  Every query keeps its offsets and state in a checkpoint
folder, so a stopped query restarts where it left off with no lost or
repeated output.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators.alerts import WINDOW_THRESHOLD, window_alerts_from_totals, window_totals
from ..operators.ordering import with_position
from ..sources.messages import BROKER_SCHEMA, decode_payment_messages, from_broker
from ..sources.paths import move
from ..sources.tables import PAYMENT_MESSAGES_SCHEMA


def read_message_stream(spark: SparkSession, path: str, fmt: str = "parquet", **options) -> DataFrame:
    """Stream a folder of stored messages (or, with ``fmt="kafka"``, a broker topic given in ``options``)."""
    reader = spark.readStream.format(fmt).options(**options)
    if fmt != "kafka":
        return reader.schema(PAYMENT_MESSAGES_SCHEMA).load(path)
    return from_broker(reader.load())


def read_topic_stream(spark: SparkSession, path: str, **options) -> DataFrame:
    """Stream the messages that ``publish_messages`` put into the folder ``path``, from the first offset."""
    return from_broker(spark.readStream.schema(BROKER_SCHEMA).options(**options).parquet(path))


def with_payment_watermark(events: DataFrame, delay: str = "5 seconds") -> DataFrame:
    """Event-time watermark trailing the latest decoded event time by ``delay``."""
    return events.withWatermark("event_time", delay)


def window_spend_alerts_stream(
    messages: DataFrame,
    size: str = "5 minutes",
    slide: str | None = None,
    delay: str = "5 seconds",
    threshold: float = WINDOW_THRESHOLD,
) -> DataFrame:
    """Tumbling (or, with ``slide``, sliding) spend alerts with an event-time watermark.

    Each window is appended once, after the watermark (latest event time
    minus ``delay``) passes its end; events for windows already closed are
    dropped.  The status test sits inside the aggregates so that every
    decoded event advances the watermark.

    Sliding windows are put together from totals per ``slide``, so the state
    holds one total for each of these and each window, not one per payment and
    window; an event is late once the ``slide`` that it falls into has closed.
    """
    events = with_payment_watermark(decode_payment_messages(messages), delay)
    totals = window_totals(events, slide or size)
    if slide:
        windows = F.window(F.window_time("window"), size, slide).alias("window")
        totals = totals.groupBy(windows, "customer_id").agg(
            F.sum("_cents").alias("_cents"), F.sum("transaction_count").alias("transaction_count")
        )
    return window_alerts_from_totals(totals, threshold)


def run_to_sink(
    stream: DataFrame, sink: str, checkpoint: str, query_name: str | None = None, fmt: str = "parquet"
) -> None:
    """Process everything available now, appending to a sink (Parquet by default, or console), then stop."""
    writer = stream.writeStream.format(fmt).outputMode("append").option("checkpointLocation", checkpoint)
    if query_name:
        writer = writer.queryName(query_name)
    writer = writer.trigger(availableNow=True)
    query = writer.start(sink) if fmt != "console" else writer.start()
    query.awaitTermination()


def in_slices(log: DataFrame, order: list[str | Column], slices: int) -> DataFrame:
    """A stored log with a column ``slice``: 0 for its oldest part by ``order``, then 1, and so on."""
    numbered = with_position(log, order, "_pos")
    size = max(1, -(-numbered.count() // slices))
    return numbered.withColumn("slice", F.floor((F.col("_pos") - 1) / size).cast("int")).drop("_pos")


def feed(sliced: DataFrame, slices: int, folder: str, run: Callable[[DataFrame], object]) -> None:
    """Publish a log from ``in_slices`` to a message folder, and ``run`` on its stream after each slice.

    The log is written once, by many tasks; a slice is published by moving its
    files.  A streaming query in ``run`` meets each slice as new input and
    restarts from its checkpoint.
    """
    spark = sliced.sparkSession
    sliced.write.partitionBy("slice").parquet(f"{folder}/log")
    for i in range(slices):
        if move(spark, f"{folder}/log/slice={i}", f"{folder}/messages/part{i}"):
            run(read_message_stream(spark, f"{folder}/messages", recursiveFileLookup="true"))


def replay(sliced: DataFrame, slices: int, query: Callable[[DataFrame], DataFrame], folder: str) -> DataFrame:
    """Run a streaming query over a log from ``in_slices``, slice by slice, and return what it wrote to its sink."""
    feed(sliced, slices, folder, lambda messages: run_to_sink(query(messages), f"{folder}/sink", f"{folder}/checkpoint"))
    return sliced.sparkSession.read.parquet(f"{folder}/sink")


def late_events(events: DataFrame, batch: str, size: str, slide: str | None = None, delay: str = "5 seconds") -> DataFrame:
    """Per micro-batch (column ``batch``), the number of events that a window had already closed without.

    A window is closed once the latest event time of earlier batches, less
    ``delay``, has reached its end.
    """
    newest = events.groupBy(batch).agg(F.max("event_time").alias("_newest"))
    earlier = Window.orderBy(batch).rowsBetween(Window.unboundedPreceding, -1)
    closed = newest.select(batch, (F.max("_newest").over(earlier) - F.expr(f"interval {delay}")).alias("_closed"))
    # The first window to close among those of an event ends with the slide that the event falls into.
    ends = events.select(batch, F.window("event_time", slide or size)["end"].alias("_end"))
    late = F.count_if(F.col("_end") <= F.col("_closed"))
    return ends.join(F.broadcast(closed), batch).groupBy(batch).agg(late.alias("late_events"))
