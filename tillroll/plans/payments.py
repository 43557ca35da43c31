"""Payment messages and fraud alerts as reports over the raw tables.

Batch reports read the stored message log or sales; streaming reports
publish the stored log into a message folder in arrival order and run the
streaming query over it in two parts, restarting from the checkpoint in
between, then return what the query appended to its sink.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import aggregates as agg
from ..operators import alerts, ordering, staging
from ..session import checkpointed, fresh_dir
from ..sources import messages, tables
from ..streaming import alerts as stream_alerts
from ..streaming import ingest, spend

ARRIVAL = ["broker_time", "partition", "offset"]


def _messages(spark: SparkSession, base_dir: str) -> DataFrame:
    return tables.read_table(spark, base_dir, "payment_messages")


def decode_payment_messages(spark: SparkSession, base_dir: str, quarantine: str | None = None) -> DataFrame:
    """Decode the message log with the declared schema and derive event time.

    Undecodable messages are written to ``quarantine`` (a fresh folder when
    not given) with their position and raw value.
    """
    log = _messages(spark, base_dir)
    messages.undecodable(log).write.mode("overwrite").parquet(quarantine or fresh_dir(spark, "payment_quarantine"))
    return messages.decode_payment_messages(log)


_DECODED_CTE = """
decoded AS (
  SELECT value ->> 'transaction_id' AS transaction_id,
         value ->> 'customer_id' AS customer_id,
         value ->> 'product_id' AS product_id,
         value ->> 'category' AS category,
         CASE WHEN json_type(value, '$.amount') IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'HUGEINT')
              THEN CAST(value ->> 'amount' AS DOUBLE) END AS amount,
         CASE WHEN json_type(value, '$.quantity') IN ('BIGINT', 'UBIGINT')
              THEN TRY_CAST(value ->> 'quantity' AS INTEGER) END AS quantity,
         CASE WHEN json_type(value, '$.timestamp') IN ('BIGINT', 'UBIGINT')
              THEN CAST(value ->> 'timestamp' AS BIGINT) END AS "timestamp",
         value ->> 'status' AS status,
         value ->> 'country' AS country,
         value ->> 'payment_method' AS payment_method,
         partition, "offset", broker_time
  FROM payment_messages
  WHERE json_valid(value) AND json_type(value) = 'OBJECT'
)"""

DECODE_PAYMENT_MESSAGES_SQL = f"""
WITH {_DECODED_CTE}
SELECT transaction_id, customer_id, product_id, category, amount, quantity, "timestamp", status, country,
       payment_method, epoch_ms("timestamp") AS event_time, partition, "offset", broker_time
FROM decoded
"""


def encode_payment_events(spark: SparkSession, base_dir: str, out: str | None = None) -> DataFrame:
    """Encode every sale as a keyed payment message and publish it to a message folder."""
    out = out or fresh_dir(spark, "payment_topic")
    messages.publish_messages(messages.encode_payment_events(tables.transactions(spark, base_dir)), out)
    return messages.read_topic(spark, out).select("key", "value")


def publish_then_consume_payments(spark: SparkSession, base_dir: str, out: str | None = None) -> DataFrame:
    """Publish stored sales as keyed messages in time order and consume them from the log as a stream."""
    out = out or fresh_dir(spark, "payment_replay")
    sales = tables.transactions(spark, base_dir)
    messages.publish_messages(messages.encode_payment_events(sales, keep=["timestamp"]), f"{out}/topic", order=["timestamp"])
    stream = messages.decode_payment_messages(stream_alerts.read_topic_stream(spark, f"{out}/topic"), ("partition", "offset", "key"))
    stream_alerts.run_to_sink(stream, f"{out}/consumed", f"{out}/checkpoint")
    consumed = spark.read.schema(stream.schema).parquet(f"{out}/consumed")
    return consumed.select("partition", "offset", "key", *messages.EVENT_FIELDS)


def payments_to_sales_table(spark: SparkSession, base_dir: str, out: str | None = None) -> DataFrame:
    """Stream the message log into a sales table by day that holds each payment once."""
    out = out or fresh_dir(spark, "payment_sales")
    _messages(spark, base_dir).write.parquet(f"{out}/feed")
    return ingest.ingest_payments(stream_alerts.read_message_stream(spark, f"{out}/feed"), out)


PAYMENTS_TO_SALES_TABLE_SQL = f"""
WITH {_DECODED_CTE}
SELECT transaction_id, customer_id, product_id, category, amount, quantity, epoch_ms("timestamp") AS "timestamp",
       status, country, payment_method, CAST(epoch_ms("timestamp") AS DATE) AS sale_date
FROM decoded WHERE transaction_id IS NOT NULL
QUALIFY ROW_NUMBER() OVER (PARTITION BY transaction_id ORDER BY broker_time, partition, "offset") = 1
"""


def spend_alerts_batch(spark: SparkSession, base_dir: str) -> DataFrame:
    """The resetting-spend rule replayed over stored sales in time order."""
    tx = tables.transactions(spark, base_dir, ["customer_id", "transaction_id", "timestamp", "amount"])
    return alerts.spend_alerts(tx, "customer_id", ["timestamp", "transaction_id"], "amount", ["transaction_id", "timestamp"])


SPEND_ALERTS_BATCH_SQL = """
WITH RECURSIVE t AS (
  SELECT customer_id, transaction_id, "timestamp", CAST(ROUND(amount * 100) AS BIGINT) AS c,
         ROW_NUMBER() OVER (PARTITION BY customer_id ORDER BY "timestamp", transaction_id) AS rn
  FROM transactions
  WHERE customer_id IS NOT NULL AND "timestamp" IS NOT NULL AND amount IS NOT NULL AND NOT isnan(amount)
),
r AS (
  SELECT customer_id, rn, transaction_id, "timestamp", c AS total FROM t WHERE rn = 1
  UNION ALL
  SELECT t.customer_id, t.rn, t.transaction_id, t."timestamp",
         CASE WHEN r.total > 100000 THEN t.c ELSE r.total + t.c END
  FROM r JOIN t ON t.customer_id = r.customer_id AND t.rn = r.rn + 1
)
SELECT customer_id, transaction_id, "timestamp", total / 100.0 AS total FROM r WHERE total > 100000
"""


def _decoded(spark: SparkSession, base_dir: str) -> DataFrame:
    return messages.decode_payment_messages(_messages(spark, base_dir))


def message_spend_alerts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Resetting-spend alerts over the stored message log in arrival order (batch twin of the stream)."""
    ev = _decoded(spark, base_dir).where(F.col("amount").isNotNull())
    return alerts.spend_alerts(
        ev, "customer_id", ["broker_time", "partition", "offset"], "amount", ["partition", "offset", "broker_time"]
    ).select("customer_id", "total", "partition", "offset", "broker_time")


MESSAGE_SPEND_ALERTS_SQL = f"""
WITH RECURSIVE {_DECODED_CTE},
t AS (
  SELECT customer_id, partition, "offset", broker_time, CAST(ROUND(amount * 100) AS BIGINT) AS c,
         ROW_NUMBER() OVER (PARTITION BY customer_id ORDER BY broker_time, partition, "offset") AS rn
  FROM decoded WHERE customer_id IS NOT NULL AND amount IS NOT NULL
),
r AS (
  SELECT customer_id, rn, partition, "offset", broker_time, c AS total FROM t WHERE rn = 1
  UNION ALL
  SELECT t.customer_id, t.rn, t.partition, t."offset", t.broker_time,
         CASE WHEN r.total > 100000 THEN t.c ELSE r.total + t.c END
  FROM r JOIN t ON t.customer_id = r.customer_id AND t.rn = r.rn + 1
)
SELECT customer_id, total / 100.0 AS total, partition, "offset", broker_time FROM r WHERE total > 100000
"""

SPEND_ALERTS_STREAM_SQL = MESSAGE_SPEND_ALERTS_SQL

FRAUD_REVIEW_CUSTOMERS_SQL = f"""
WITH alerts AS ({MESSAGE_SPEND_ALERTS_SQL}),
a AS (SELECT customer_id, COUNT(*) AS alert_count, MIN(broker_time) AS first_alert_at FROM alerts GROUP BY 1),
c AS (SELECT DISTINCT customer_id, name, email, country, signup_date FROM customers),
d AS (SELECT c.customer_id, COUNT(t.transaction_id) AS total_orders,
             CAST(COALESCE(SUM(CAST(CASE WHEN isnan(t.amount) THEN NULL ELSE t.amount END AS DECIMAL(18,2))), 0)
                  AS DOUBLE) AS lifetime_value
      FROM customers c LEFT JOIN (SELECT * FROM transactions WHERE status = 'completed') t
        ON c.customer_id = t.customer_id
      GROUP BY c.customer_id, c.name, c.email, c.country, c.signup_date)
SELECT a.customer_id, a.alert_count, a.first_alert_at, d.total_orders, d.lifetime_value
FROM a LEFT JOIN d ON a.customer_id = d.customer_id
"""


def tumbling_spend_alerts(spark: SparkSession, base_dir: str, threshold: float = alerts.WINDOW_THRESHOLD) -> DataFrame:
    """Customers whose completed payments in a 5-minute tumbling window exceed the threshold."""
    return alerts.tumbling_spend_alerts(_decoded(spark, base_dir), "5 minutes", threshold)


TUMBLING_SPEND_ALERTS_SQL = f"""
WITH {_DECODED_CTE},
b AS (SELECT epoch_ms(CAST(floor("timestamp" / 300000) AS BIGINT) * 300000) AS window_start, customer_id,
             SUM(CAST(amount AS DECIMAL(18,2))) AS spent, COUNT(*) AS n
      FROM decoded WHERE status = 'completed' AND "timestamp" IS NOT NULL GROUP BY 1, 2)
SELECT window_start, window_start + INTERVAL 5 MINUTE AS window_end, customer_id,
       CAST(spent AS DOUBLE) AS total_spent, n AS transaction_count
FROM b WHERE spent > 500
"""


# The streaming forms equal their batch twins when no event arrives after its window closed.
TUMBLING_SPEND_ALERTS_STREAM_SQL = TUMBLING_SPEND_ALERTS_SQL


def sliding_spend_alerts(spark: SparkSession, base_dir: str, threshold: float = alerts.WINDOW_THRESHOLD) -> DataFrame:
    """Customers whose completed payments in any 5-minute window sliding by 1 minute exceed the threshold."""
    return alerts.sliding_spend_alerts(_decoded(spark, base_dir), 5, 1, threshold)


SLIDING_SPEND_ALERTS_SQL = f"""
WITH {_DECODED_CTE},
e AS (SELECT CAST(floor("timestamp" / 60000) AS BIGINT) AS m, customer_id, amount
      FROM decoded WHERE status = 'completed' AND "timestamp" IS NOT NULL),
b AS (SELECT epoch_ms((m - k) * 60000) AS window_start, customer_id,
             SUM(CAST(amount AS DECIMAL(18,2))) AS spent, COUNT(*) AS n
      FROM e, (SELECT unnest([0, 1, 2, 3, 4]) AS k) GROUP BY 1, 2)
SELECT window_start, window_start + INTERVAL 5 MINUTE AS window_end, customer_id,
       CAST(spent AS DOUBLE) AS total_spent, n AS transaction_count
FROM b WHERE spent > 500
"""


SLIDING_SPEND_ALERTS_STREAM_SQL = SLIDING_SPEND_ALERTS_SQL


def order_by_event_time(spark: SparkSession, base_dir: str) -> DataFrame:
    """Decoded payments numbered 1..n by event time (NULL last), partition and offset."""
    order = [F.asc_nulls_last("event_time"), F.asc("partition"), F.asc("offset")]
    return ordering.with_position(_decoded(spark, base_dir), order, "position")


ORDER_BY_EVENT_TIME_SQL = f"""
WITH {_DECODED_CTE}
SELECT transaction_id, customer_id, product_id, category, amount, quantity, "timestamp", status, country,
       payment_method, epoch_ms("timestamp") AS event_time, partition, "offset", broker_time,
       ROW_NUMBER() OVER (ORDER BY "timestamp" NULLS LAST, partition, "offset") AS position
FROM decoded
"""


def _replay(spark: SparkSession, base_dir: str, query, *window: str, slices: int = 4) -> DataFrame:
    """Feed the stored log to ``query`` in arrival order, with a restart after each slice.

    The number of events that came too late for their ``window`` (size, and slide
    if any) is written per slice beside the sink as ``late_events``.
    """
    folder = fresh_dir(spark, "payment_stream")
    log = stream_alerts.in_slices(_messages(spark, base_dir), ARRIVAL, slices)
    events = messages.decode_payment_messages(log, keep=["slice"])
    stream_alerts.late_events(events, "slice", *window).write.parquet(f"{folder}/late_events")
    return stream_alerts.replay(log, slices, query, folder)


def spend_alerts_stream(spark: SparkSession, base_dir: str, slices: int = 4) -> DataFrame:
    """Streaming resetting-spend alerts over the message log, stopped and restarted on the way."""
    folder = fresh_dir(spark, "payment_stream")
    log = stream_alerts.in_slices(_messages(spark, base_dir), ARRIVAL, slices)
    stream_alerts.feed(log, slices, folder, lambda feed: spend.run_spend_alerts(feed, f"{folder}/spend"))
    return spend.read_alerts(spark, f"{folder}/spend")


def tumbling_spend_alerts_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Streaming 5-minute tumbling spend alerts with a 5-second watermark."""
    window = ("5 minutes",)
    return _replay(spark, base_dir, lambda s: stream_alerts.window_spend_alerts_stream(s, *window), *window)


def sliding_spend_alerts_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Streaming 5-minute, 1-minute-step spend alerts with a 5-second watermark."""
    window = ("5 minutes", "1 minute")
    return _replay(spark, base_dir, lambda s: stream_alerts.window_spend_alerts_stream(s, *window), *window)


def fraud_review_customers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Customers with running-spend alerts: alert count, first alert and dimension totals.

    Alerts are computed once and kept (checkpointed); customers and sales
    are narrowed to the alerted customers before the dimension totals are
    built, so the dimension is only aggregated where it is needed.
    """
    alerted = checkpointed(
        message_spend_alerts(spark, base_dir)
        .groupBy("customer_id")
        .agg(F.count(F.lit(1)).alias("alert_count"), F.min("broker_time").alias("first_alert_at"))
    )
    ids = alerted.select("customer_id")
    customers = staging.stg_customers(tables.customers(spark, base_dir)).join(ids, "customer_id", "left_semi")
    sales = staging.stg_transactions(tables.transactions(spark, base_dir)).join(ids, "customer_id", "left_semi")
    dim = agg.dim_customers(customers, sales).groupBy("customer_id").agg(
        F.max("total_orders").alias("total_orders"), F.max("lifetime_value").alias("lifetime_value")
    )
    return alerted.join(dim, "customer_id", "left").select(
        "customer_id", "alert_count", "first_alert_at", "total_orders", "lifetime_value"
    )
