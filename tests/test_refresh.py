"""Nightly refresh: published sets change at once, and new rows alone bring aggregates up to date."""

import datetime as dt

import pytest

from edge_rows import customers_df, sales_df
from tillroll.operators.quality import GateFailed
from tillroll.plans import loads, refresh
from tillroll.sources.published import PublishedTables, VersionConflict, publish_tables

HEADER = "transaction_id,customer_id,product_id,category,amount,quantity,timestamp,status,country,payment_method"


def sales_lines(spark, rows, name="tx_export_2026-01-01_n00.csv"):
    return spark.createDataFrame([(name, i, x) for i, x in enumerate([HEADER, *rows], 1)], "file_name string, line_no long, line string")


def sale(n, customer="C1", amount="10.50", day="2026-01-01", status="completed"):
    return f"n{n},{customer},P1,Books,{amount},1,{day} 10:00:00,{status},UK,credit_card"


@pytest.fixture()
def store(spark, scratch):
    sales_df(spark).write.parquet(f"{scratch}/sales")
    customers_df(spark).write.parquet(f"{scratch}/customers")
    return refresh.start(spark, f"{scratch}/store", f"{scratch}/sales", f"{scratch}/customers")


def test_set_changes_at_once(spark, scratch):
    one, two = spark.range(3).toDF("a"), spark.range(5).toDF("a")
    first = publish_tables(spark, f"{scratch}/set", {"x": one, "y": one})
    change = first.change()
    change.replace("x", two)
    # The job fails here, between two tables.
    seen = PublishedTables(spark, f"{scratch}/set")
    assert (seen.version, seen.read("x").count(), seen.read("y").count()) == (1, 3, 3)
    change.replace("y", two)
    other = first.change()
    change.publish()
    with pytest.raises(VersionConflict):
        other.publish()
    seen = PublishedTables(spark, f"{scratch}/set")
    assert (seen.version, seen.read("x").count(), seen.read("y").count()) == (2, 5, 5)
    assert first.read("x").count() == 3
    with pytest.raises(ValueError):
        seen.change().append("x", spark.range(1).toDF("b"), "more")


def test_refresh_equals_a_rebuild_and_rewrites_touched_months_only(spark, scratch, store):
    rows = [sale(1), sale(2, amount=""), sale(3, day="2025-01-15", amount="-1.25"), sale(4, status="failed"), "cut,short"]
    new = refresh.add_exports(store, "night1", sales_lines(spark, rows))
    everything = new.read(refresh.SALES)
    assert everything.count() == sales_df(spark).count() + 4
    rebuilt = refresh.refresh.daily_revenue(everything)
    key = lambda r: tuple(str(x) for x in r)
    assert sorted(new.read(refresh.MART).collect(), key=key) == sorted(rebuilt.collect(), key=key)
    before, after = (s.tables[refresh.MART].parts for s in (store, new))
    assert {m for m in after if after[m] != before.get(m)} == {"2025-01", "2026-01"} and len(before) > 1
    assert [(r.line_no, r.line) for r in new.read(refresh.REJECTED).collect()] == [(6, "cut,short")]
    # The same load again changes nothing.
    assert refresh.add_exports(new, "night1", sales_lines(spark, rows)).version == new.version


def test_refresh_that_does_not_reconcile_publishes_nothing(spark, scratch, store, monkeypatch):
    monkeypatch.setattr(refresh.refresh, "merge_daily_revenue", lambda stored, new: new)
    with pytest.raises(GateFailed, match="mart_reconciliation"):
        refresh.add_exports(store, "night1", sales_lines(spark, [sale(1, day="2025-01-15")]))
    assert PublishedTables(spark, store.root).version == store.version


def test_newest_export_line_replaces_the_stored_customer(spark, store):
    lines = [
        ("customers_export_2026-01-02_n00.csv", 2, "C1,New Name,,UK,2026-01-02"),
        ("customers_export_2026-01-01_n00.csv", 9, "C1,Old Name,old@shop.example,France,2026-01-01"),
        ("customers_export_2026-01-01_n00.csv", 3, "N1,First,,,"),
        ("customers_export_2026-01-01_n00.csv", 4, "N1,Second,,,"),
        ("customers_export_2026-01-01_n00.csv", 5, "N2,Bad,,,not a day"),
    ]
    customers = spark.createDataFrame(lines, "file_name string, line_no long, line string")
    rows = [sale(1), sale(2, "N1", "3.00"), sale(3, "N1", ""), sale(4, "unlisted")]
    new = refresh.add_exports(store, "night1", sales_lines(spark, rows), customers)
    before, after = ({r.customer_id: r for r in s.read(refresh.DIMENSION).collect()} for s in (store, new))
    assert after.keys() == before.keys() | {"N1"} and new.read(refresh.DIMENSION).count() == len(after)
    c1 = after["C1"]
    assert (c1.customer_name, c1.email, c1.country, c1.signup_date) == ("New Name", None, "UK", dt.date(2026, 1, 2))
    assert (c1.total_orders, c1.lifetime_value) == (before["C1"].total_orders + 1, before["C1"].lifetime_value + 10.5)
    assert (after["N1"].customer_name, after["N1"].total_orders, after["N1"].lifetime_value) == ("Second", 2, 3.0)
    assert all(after[c] == before[c] for c in before if c != "C1")
    assert new.read(refresh.REJECTED_CUSTOMERS).count() == 1
    again = refresh.add_exports(new, "night2", sales_lines(spark, []), customers)
    assert {r.customer_id: r for r in again.read(refresh.DIMENSION).collect()} == after


def test_loads_checked_one_by_one_equal_all_at_once(spark, scratch):
    days = {f"tx_export_2026-01-0{d}_n00.csv": rows for d, rows in enumerate([
        [sale(1), sale(2, customer="")],
        [sale(2, amount="-1.00"), sale(3), sale(3)],
        ["cut,short"],
        [sale(1), sale(3), sale(4, status="lost")],
    ], 1)}
    parts = [sales_lines(spark, rows, name) for name, rows in days.items()]
    store = PublishedTables(spark, f"{scratch}/nightly")
    for lines in parts:
        store = loads.check_new_loads(store, lines)
    with pytest.raises(ValueError, match="does not follow"):
        loads.check_new_loads(store, parts[0])
    whole = loads.check_new_loads(PublishedTables(spark, f"{scratch}/once"), parts[0].union(parts[1]).union(parts[2]).union(parts[3]))
    key = lambda r: (r.file_name, r.check_name)
    found = sorted(store.read(loads.REPORT).collect(), key=key)
    assert found == sorted(whole.read(loads.REPORT).collect(), key=key) and len(found) == 3 * 8
    repeats = [(r.unexpected_count, r.total_unexpected_count) for r in found if r.check_name == "unique_transaction_id"]
    assert repeats == [(0, 0), (2, 4), (0, 7)]
