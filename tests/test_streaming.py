import datetime as dt
import json

from pyspark.sql import functions as F

from tillroll.operators import alerts
from tillroll.sources import messages
from tillroll.sources.tables import PAYMENT_MESSAGES_SCHEMA
from tillroll.streaming import alerts as stream
from tillroll.streaming import spend

ARRIVAL = ["broker_time", "partition", "offset"]
T0 = dt.datetime(2025, 1, 15, 10, 0, 0)


def msg(offset, customer, amount, seconds, status="completed", partition=0, arrival=None):
    """A made-up payment message; event time is T0 + seconds, arrival defaults to the event time."""
    event = T0 + dt.timedelta(seconds=seconds)
    ms = int(event.replace(tzinfo=dt.timezone.utc).timestamp() * 1000)
    value = json.dumps({"transaction_id": f"t{offset}", "customer_id": customer, "amount": amount,
                        "timestamp": ms, "status": status, "quantity": 1})
    broker = arrival if arrival is not None else event
    return (customer, value, "payments", partition, offset, broker)


def _log(spark, rows):
    return spark.createDataFrame(rows, PAYMENT_MESSAGES_SCHEMA)


def _run(spark, scratch, rows, query, slices=2):
    return stream.replay(stream.in_slices(_log(spark, rows), ARRIVAL, slices), slices, query, str(scratch))


def test_spend_stream_equals_batch_across_restart(spark, scratch):
    rows = [msg(i, "C1" if i % 3 else "C2", 300.0 + i, i * 10) for i in range(40)]
    rows.append(("C9", "not json", "payments", 0, 99, T0))  # undecodable, skipped
    log = stream.in_slices(_log(spark, rows), ARRIVAL, 3)
    stream.feed(log, 3, scratch, lambda feed: spend.run_spend_alerts(feed, f"{scratch}/spend"))
    out = spend.read_alerts(spark, f"{scratch}/spend")
    ev = messages.decode_payment_messages(_log(spark, rows))
    batch = alerts.spend_alerts(ev, "customer_id", ARRIVAL, "amount", ["partition", "offset", "broker_time"])
    got = sorted((r["customer_id"], r["offset"], r["total"]) for r in out.collect())
    want = sorted((r["customer_id"], r["offset"], r["total"]) for r in batch.collect())
    assert got == want and len(got) > 5


def test_batches_carry_totals_and_can_be_repeated(spark, scratch, monkeypatch):
    monkeypatch.setattr(spend, "FULL_TOTALS_EVERY", 2)
    # One customer owns most payments; their rows are spread over several tasks.
    rows = [msg(i, "C1" if i % 5 else f"C{i % 4 + 2}", 90.0 + i % 7 - 40 * (i % 11 == 0), i) for i in range(400)]
    decoded = messages.decode_payment_messages(_log(spark, rows))
    want = alerts.spend_alerts(decoded, "customer_id", ARRIVAL, "amount", ["offset"], partitions=1)
    for number in range(5):
        part = decoded.where(F.col("offset").between(80 * number, 80 * number + 79))
        spend.alert_batch(part, number, scratch)
        if number in (1, 4):
            spend.alert_batch(part, number, scratch)
    got = spend.read_alerts(spark, scratch).select("customer_id", "offset", "total")
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.select("customer_id", "offset", "total").collect()))


def test_tumbling_stream_closed_windows_match_batch_and_late_event_dropped(spark, scratch):
    rows = [msg(i, "C1", 200.0, i * 30) for i in range(30)]
    # these arrive long after later events, for a window that is already closed
    rows += [msg(100 + i, "C1", 900.0, 5, arrival=T0 + dt.timedelta(seconds=901)) for i in range(4)]
    rows.append(msg(110, "C1", 0.0, 3600))  # a later event closes the earlier windows
    out = _run(spark, scratch, rows,
               lambda s: stream.window_spend_alerts_stream(s, "5 minutes", None, "5 seconds", 500))
    ev = messages.decode_payment_messages(_log(spark, rows[:30] + rows[34:]))
    batch = alerts.tumbling_spend_alerts(ev, "5 minutes", 500)
    cols = ["window_start", "customer_id", "total_spent", "transaction_count"]
    got = sorted(tuple(r[c] for c in cols) for r in out.collect())
    want = sorted(tuple(r[c] for c in cols) for r in batch.collect())
    assert got == want and len(got) >= 3
    events = messages.decode_payment_messages(stream.in_slices(_log(spark, rows), ARRIVAL, 2), keep=["slice"])
    late = stream.late_events(events, "slice", "5 minutes").collect()
    assert sorted(map(tuple, late)) == [(0, 0), (1, 4)]


def test_sliding_stream_matches_batch(spark, scratch):
    rows = [msg(i, "C1", 150.0, i * 20) for i in range(30)] + [msg(200, "C1", 0.0, 7200)]
    out = _run(spark, scratch, rows,
               lambda s: stream.window_spend_alerts_stream(s, "5 minutes", "1 minute", "5 seconds", 500))
    batch = alerts.sliding_spend_alerts(messages.decode_payment_messages(_log(spark, rows)), 5, 1, 500)
    cols = ["window_start", "window_end", "customer_id", "total_spent", "transaction_count"]
    got = sorted(tuple(r[c] for c in cols) for r in out.collect())
    want = sorted(tuple(r[c] for c in cols) for r in batch.collect())
    assert got == want


def test_encode_decode_round_trip(spark):
    from edge_rows import sales_df

    tx = sales_df(spark)
    enc = messages.encode_payment_events(tx).withColumn("topic", F.lit("payments")).withColumn(
        "partition", F.lit(0)
    ).withColumn("offset", F.monotonically_increasing_id()).withColumn("broker_time", F.lit(T0))
    dec = messages.decode_payment_messages(enc)
    back = dec.select(
        "transaction_id", "customer_id", "amount",
        F.timestamp_add("MILLISECOND", F.col("timestamp"), F.lit(dt.datetime(1970, 1, 1)).cast("timestamp_ntz")).alias("ts"),
    )
    want = sorted((r["transaction_id"], r["customer_id"], r["amount"], r["timestamp"]) for r in tx.collect())
    assert sorted(tuple(r) for r in back.collect()) == want


def test_alert_stream_accepts_published_messages(spark, scratch):
    from edge_rows import sales_df

    sales = sales_df(spark)
    encoded = messages.encode_payment_events(sales, keep=["timestamp"])
    messages.publish_messages(encoded, f"{scratch}/topic", order=["timestamp"])
    feed = stream.read_topic_stream(spark, f"{scratch}/topic")
    got = spend.run_spend_alerts(feed, f"{scratch}/spend").select("customer_id", "total")
    want = alerts.spend_alerts(sales, "customer_id", ["timestamp", "transaction_id"])
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.select("customer_id", "total").collect()))


def test_ingestion_stores_each_payment_once_across_restarts(spark, scratch):
    from tillroll.streaming.ingest import ingest_payments

    early, late = msg(1, "C1", 5.0, 0), msg(2, "C1", 7.0, 60)
    again = (*early[:4], 9, T0 + dt.timedelta(hours=1))  # the first payment, delivered a second time
    broken = ("C1", "{\"amount\": 3", "payments", 0, 3, T0)
    for rows in ([again, broken], [late, early]):
        _log(spark, rows).coalesce(1).write.mode("append").parquet(f"{scratch}/feed")
        table = ingest_payments(stream.read_message_stream(spark, f"{scratch}/feed"), f"{scratch}/out")
    assert sorted((r["transaction_id"], r["amount"], r["sale_date"]) for r in table.collect()) == [
        ("t1", 5.0, T0.date()), ("t2", 7.0, T0.date())
    ]
    assert [r["offset"] for r in spark.read.parquet(f"{scratch}/out/quarantine").collect()] == [3]


def test_ingestion_rewrites_changed_days_only(spark, scratch):
    from tillroll.sources.published import PublishedTables
    from tillroll.streaming import ingest

    day = 24 * 3600
    rows = [msg(1, "C1", 5.0, 0), msg(2, "C1", 6.0, day), msg(3, "C1", 7.0, 2 * day, arrival=T0 + dt.timedelta(days=9))]
    batch = lambda *found: messages.decode_payment_messages(_log(spark, list(found)), ingest.ARRIVAL)
    one = ingest.store_batch(PublishedTables(spark, scratch), batch(*rows))
    # A redelivery and the same batch again change nothing.
    again = (*rows[0][:4], 9, T0 + dt.timedelta(days=30))
    assert ingest.store_batch(one, batch(again, *rows)).version == one.version
    # An earlier arrival of the third payment names another day, which leaves its old day empty.
    earlier = (*msg(3, "C1", 8.0, day)[:4], 4, T0)
    two = ingest.store_batch(one, batch(earlier))
    found = {r.transaction_id: (r.amount, str(r.sale_date)) for r in two.read(ingest.SALES).collect()}
    assert found == {"t1": (5.0, "2025-01-15"), "t2": (6.0, "2025-01-16"), "t3": (8.0, "2025-01-16")}
    parts = [v.tables[ingest.SALES].parts for v in (one, two)]
    assert parts[1].keys() == {"2025-01-15", "2025-01-16"} and parts[0]["2025-01-15"] == parts[1]["2025-01-15"]
