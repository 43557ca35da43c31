"""Payment messages: encoding sales as keyed JSON, decoding the message log, publishing.

A message is a (key, value) pair: the key is the customer id and the value
a JSON object with the ten sale fields, the sale time as epoch
milliseconds (UTC).  Decoding reads fields by name with a declared schema
(schema on read): unknown fields are ignored, missing ones are NULL, and a
value that is not a JSON object does not decode and is quarantined.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.columns import epoch_millis_utc
from .paths import path_exists
from .tables import PAYMENT_EVENT_SCHEMA, TRANSACTION_COLUMNS

EVENT_FIELDS = [f.name for f in PAYMENT_EVENT_SCHEMA.fields]
# Rows as a message broker delivers them.
BROKER_SCHEMA = "key binary, value binary, offset bigint, timestamp timestamp, topic string, partition int"
# Messages per topic partition that one publishing run aims at.
ROWS_PER_TOPIC_PARTITION = 2_000_000


def encode_payment_events(tx: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """One keyed message per sale row: key = customer id, value = JSON of the sale; ``keep`` names columns to carry on."""
    fields = [
        epoch_millis_utc("timestamp").alias("timestamp") if c == "timestamp" else F.col(c) for c in TRANSACTION_COLUMNS
    ]
    return tx.select(F.col("customer_id").alias("key"), F.to_json(F.struct(*fields)).alias("value"), *keep)


def decodes(value: str = "value"):
    """True when the value is a whole JSON object (truncated or non-object text is not)."""
    return F.json_object_keys(F.col(value)).isNotNull()


def decode_payment_messages(messages: DataFrame, keep: Sequence[str] = ("partition", "offset", "broker_time")) -> DataFrame:
    """Decode message values; keeps the message columns ``keep`` and derives ``event_time``.

    Rows whose value does not decode are dropped here; see ``undecodable``.
    """
    parsed = messages.where(decodes()).select(
        F.from_json("value", PAYMENT_EVENT_SCHEMA, {"allowNonNumericNumbers": "false"}).alias("e"), *keep
    )
    return parsed.select(
        *[F.col(f"e.{c}").alias(c) for c in EVENT_FIELDS],
        F.timestamp_millis(F.col("e.timestamp")).alias("event_time"),
        *keep,
    )


def undecodable(messages: DataFrame) -> DataFrame:
    """Messages whose value does not decode, with their log position and raw value."""
    return messages.where(~decodes()).select("topic", "partition", "offset", "broker_time", "value")


def from_broker(rows: DataFrame) -> DataFrame:
    """Broker rows (binary key and value, ``timestamp``) as messages with text and ``broker_time``."""
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return rows.select(
        F.col("key").cast("string").alias("key"),
        F.col("value").cast("string").alias("value"),
        "topic",
        "partition",
        "offset",
        F.timestamp_add("MICROSECOND", F.unix_micros("timestamp"), epoch).alias("broker_time"),
    )


def read_topic(spark: SparkSession, path: str) -> DataFrame:
    """Every message published to the folder ``path``."""
    return from_broker(spark.read.schema(BROKER_SCHEMA).parquet(path))


def publish_messages(
    encoded: DataFrame,
    path: str,
    topic: str = "payments",
    partitions: int | None = None,
    fmt: str = "folder",
    order: Sequence[str] = (),
    at: dt.datetime | None = None,
    **options,
) -> None:
    """Publish keyed messages: to a message folder, or with ``fmt="kafka"`` to a broker topic.

    A folder holds broker rows.  Messages published earlier stay, and offsets
    go on from the last one of each topic partition.  Equal keys share a
    partition; NULL keys spread by value.  Within a partition messages follow
    the columns ``order`` of ``encoded`` (NULL first), then their value.  The
    first run fixes the number of partitions: ``partitions``, or as many as
    its row count asks for.  Many tasks write one topic partition, so a hot
    key holds up no single task.  ``at`` is the arrival time (now if not given).

    For a broker, ``options`` carry the connection settings; the broker
    assigns partitions, offsets and times itself.
    """
    from ..operators.ordering import range_partitions, with_position

    spark = encoded.sparkSession
    if fmt == "kafka":
        encoded.select("key", "value").write.format("kafka").option("topic", topic).options(**options).save()
        return
    ends = []
    if path_exists(spark, path):
        earlier = spark.read.schema(BROKER_SCHEMA).parquet(path).where(F.col("topic") == topic)
        ends = earlier.groupBy("partition").agg(F.max("offset").alias("last")).collect()
    if ends:
        partitions = max(r["partition"] for r in ends) + 1
    elif partitions is None:
        partitions = max(3, range_partitions(encoded, ROWS_PER_TOPIC_PARTITION))
    part = F.pmod(F.xxhash64(F.coalesce(F.col("key"), F.col("value"))), F.lit(partitions)).cast("int")
    by = [F.asc("partition"), *[F.asc_nulls_first(f"_by{i}") for i in range(len(order))], F.asc("value")]
    rows = encoded.select("key", "value", part.alias("partition"), *[F.col(c).alias(f"_by{i}") for i, c in enumerate(order)])
    numbered = with_position(rows, by, "_position")
    last = spark.createDataFrame([(r["partition"], r["last"]) for r in ends], "partition int, _last bigint")
    first = numbered.groupBy("partition").agg(F.min("_position").alias("_first")).join(last, "partition", "left")
    placed = numbered.join(F.broadcast(first), "partition").select(
        F.col("key").cast("binary").alias("key"),
        F.col("value").cast("binary").alias("value"),
        (F.col("_position") - F.col("_first") + F.coalesce(F.col("_last") + 1, F.lit(0))).alias("offset"),
        F.lit(at or dt.datetime.now(dt.timezone.utc)).cast("timestamp").alias("timestamp"),
        F.lit(topic).alias("topic"),
        "partition",
    )
    placed.write.mode("append").partitionBy("topic", "partition").parquet(path)
