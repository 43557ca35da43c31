from hypothesis import given, settings
from hypothesis import strategies as st

from tillroll.operators import alerts


def rule_by_row(rows, threshold_cents=100000):
    totals, out = {}, []
    for i, (key, cents) in enumerate(rows):
        t = totals.get(key, 0) + cents
        if t > threshold_cents:
            out.append((i, t))
            t = 0
        totals[key] = t
    return out


@settings(max_examples=200, deadline=None)
@given(st.lists(st.tuples(st.sampled_from("abc"), st.integers(-50000, 150000)), max_size=60))
def test_scan_matches_row_by_row_rule(rows):
    ordered = sorted(range(len(rows)), key=lambda i: (rows[i][0], i))
    keys = [rows[i][0] for i in ordered]
    cents = [rows[i][1] for i in ordered]
    idx, totals = alerts.resetting_total_scan(keys, cents, 100000, {})
    got = sorted((ordered[i], t) for i, t in zip(idx, totals))
    assert got == sorted(rule_by_row(rows))


@settings(max_examples=10, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["k1", "k2", None]), st.integers(-30000, 90000)), min_size=1, max_size=40))
def test_spark_operator_matches_rule(spark, rows):
    data = [(k, i, c / 100.0) for i, (k, c) in enumerate(rows)]
    df = spark.createDataFrame(data, "k string, seq long, amount double")
    got = sorted((r["seq"], r["total"]) for r in alerts.spend_alerts(df, "k", ["seq"], "amount", ["seq"], partitions=3).collect())
    # rows with a NULL key are skipped; other keys are independent of them
    want = sorted((i, t / 100.0) for i, t in rule_by_row(rows) if rows[i][0] is not None)
    assert got == want


def test_hot_key_split_over_partitions_matches_rule(spark):
    import random

    rnd = random.Random(11)
    rows = []
    for i in range(3000):
        key = "hot" if rnd.random() < 0.8 else rnd.choice(["a", "b", "c"])
        rows.append((key, rnd.randint(-40000, 120000)))
    data = [(k, i, c / 100.0) for i, (k, c) in enumerate(rows)]
    df = spark.createDataFrame(data, "k string, seq long, amount double")
    out = alerts.spend_alerts(df, "k", ["seq"], "amount", ["seq"], partitions=8)
    got = sorted((r["seq"], r["total"]) for r in out.collect())
    want = sorted((i, t / 100.0) for i, t in rule_by_row(rows))
    assert got == want
    spread = df.repartitionByRange(8, "k", "seq").where("k = 'hot'").rdd.glom().map(len).collect()
    assert sum(1 for n in spread if n) > 1
