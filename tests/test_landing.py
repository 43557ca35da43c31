import datetime as dt

from tillroll.sources import landing

HEADER = "﻿transaction_id,customer_id,product_id,category,amount,quantity,timestamp,status,country,payment_method"
# Made-up export lines covering each way a line can be valid or not.
LINES = [
    ("a.csv", 1, HEADER),
    ("a.csv", 2, "t1,C1,P1,Books,12.50,2,2026-01-01 00:01:38,completed,UK,credit_card"),
    ("a.csv", 3, "t2,C2,P2,Books,12.50,2,2026-01-01 00:01:38,completed,UK,credit_card\r"),
    ("a.csv", 4, ""),
    ("a.csv", 5, "\r"),
    ("a.csv", 6, 't3,C3,P3,Books,"-140.66",1,2026-01-01 02:59:08,completed,"Paris, FR",e_wallet'),
    ("a.csv", 7, "t4,C4,P4,Books,n/a,1,2026-01-01 02:59:08,completed,UK,e_wallet"),
    ("a.csv", 8, "t5,C5,P5,Books,1.00,two,2026-01-01 02:59:08,completed,UK,e_wallet"),
    ("a.csv", 9, "t6,C6,P6,Books,1.00,1,01/01/2026 23:40,completed,UK,e_wallet"),
    ("a.csv", 10, "t7,C7,P7,Books,1.00,1,2026-01-01 02:59:08,completed,UK,e_wallet,extra"),
    ("a.csv", 11, "t8,CUST-000"),
    ("a.csv", 12, "t9,,P9, Books ,,,,,,"),
    ("a.csv", 13, ",C10,P10,Books,1.00,1,2026-01-01 02:59:08,completed,UK,e_wallet"),
    ("a.csv", 14, "t1,C1,P1,Books,12.50,2,2026-01-01 00:01:38,completed,UK,credit_card"),
    ("b.csv", 1, HEADER),
]


def _lines(spark):
    return spark.createDataFrame(LINES, "file_name string, line_no long, line string")


def test_landed_rows_and_types(spark):
    parsed = landing.parse_lines(_lines(spark))
    landed = {r["line_no"]: r for r in parsed.where("_outcome = 'landed' AND file_name = 'a.csv'").collect()}
    assert sorted(landed) == [2, 3, 6, 12, 14]
    assert landed[3]["payment_method"] == "credit_card"
    assert landed[6]["amount"] == -140.66 and landed[6]["country"] == "Paris, FR"
    assert landed[2]["timestamp"] == dt.datetime(2026, 1, 1, 0, 1, 38) and landed[2]["quantity"] == 2
    assert landed[12]["customer_id"] is None and landed[12]["category"] == " Books " and landed[12]["amount"] is None


def test_reconciliation_counts(spark):
    got = {r["file_name"]: (r["data_lines"], r["landed"], r["rejected"]) for r in landing.landing_counts(_lines(spark)).collect()}
    assert got == {"a.csv": (11, 5, 6), "b.csv": (0, 0, 0)}


def test_land_writes_both_outcomes(spark, scratch):
    out = f"{scratch}/landing"
    counts = {r["file_name"]: (r["landed"], r["rejected"]) for r in landing.land_exports(_lines(spark), out).collect()}
    assert counts == {"a.csv": (5, 6)}
    assert landing.read_landed(spark, out).count() == 5
    rejected = landing.read_rejected(spark, out)
    assert sorted(r["line_no"] for r in rejected.collect()) == [7, 8, 9, 10, 11, 13]
    assert spark.read.parquet(out).inputFiles()[0].endswith(".zstd.parquet")


def _python_land(file_name, line_no, line):
    """Brute-force reading of one export line with Python's csv module."""
    import csv
    import re

    text = line[:-1] if line.endswith("\r") else line
    if line_no == 1 or text == "":
        return "skip", None
    fields = next(csv.reader([text]))
    if len(fields) != 10:
        return "rejected", None
    vals = [f if f != "" else None for f in fields]
    tid, cid, pid, cat, amount, qty, ts, status, country, pay = vals
    ok = tid is not None
    ok = ok and (amount is None or re.fullmatch(r"-?([0-9]+(\.[0-9]*)?|\.[0-9]+)", amount) is not None)
    ok = ok and (qty is None or (re.fullmatch(r"-?[0-9]+", qty) is not None and -2**31 <= int(qty) < 2**31))
    when = None
    if ts is not None:
        try:
            when = dt.datetime.strptime(ts, "%Y-%m-%d %H:%M:%S")
        except ValueError:
            ok = False
        ok = ok and re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}", ts) is not None
    if not ok:
        return "rejected", None
    row = (tid, cid, pid, cat, float(amount) if amount is not None else None,
           int(qty) if qty is not None else None, when, status, country, pay, file_name, line_no)
    return "landed", row


def test_landing_matches_python_csv_reading_on_export_lines(spark, sf001):
    lines = spark.read.parquet(f"{sf001}/landing_lines.parquet")
    want = [_python_land(*r) for r in lines.collect()]
    landed = sorted(row for kind, row in want if kind == "landed")
    got = sorted(tuple(r) for r in landing.parse_lines(lines).where("_outcome = 'landed'").drop("line", "_outcome").collect())
    assert got == landed
    rejected = sum(1 for kind, _ in want if kind == "rejected")
    counts = landing.landing_counts(lines).agg({"rejected": "sum"}).first()[0]
    assert counts == rejected


def test_only_one_carriage_return_ends_a_line(spark):
    row = "t1,c1,p1,Books,5.00,1,2026-01-01 10:00:00,completed,UK,credit_card"
    lines = spark.createDataFrame([("f.csv", 2, row + "\r"), ("f.csv", 3, row + "\r\r")], "file_name string, line_no long, line string")
    found = {r.line_no: r.payment_method for r in landing.parse_lines(lines).where("_outcome = 'landed'").collect()}
    assert found == {2: "credit_card", 3: "credit_card\r"}
