import datetime as dt

from tillroll.sources import landing, master_exports

# Made-up export lines: each with what should become of it.
CUSTOMER_LINES = [
    ("﻿customer_id,name,email,country,signup_date", None),
    ("C1,Ann Example,ann@example.test,USA,2024-02-29\r", ("C1", "Ann Example", "ann@example.test", "USA", dt.datetime(2024, 2, 29))),
    ('C2,"Example, ""Bo"" ",,"",', ("C2", 'Example, "Bo" ', None, None, None)),
    (" C3 , Cy ,CY@EXAMPLE.TEST ,UK,2024-01-05", (" C3 ", " Cy ", "CY@EXAMPLE.TEST ", "UK", dt.datetime(2024, 1, 5))),
    ("", None),
    ("C4,Di,di@example.test,UK,05/01/2024", "rejected"),
    ("C5,Ed,ed@example.test,UK,2023-02-30", "rejected"),
    ("C6,Fi,fi@example.test,UK", "rejected"),
    ("C7,Gus,gus@example.test,UK,2024-01-05,extra", "rejected"),
    ('C8,H"al,hal@example.test,UK,2024-01-05', "rejected"),
    ('C9,"Ida" Example,ida@example.test,UK,2024-01-05', "rejected"),
    ('"",Jo,jo@example.test,UK,2024-01-05', "rejected"),
]
PRODUCT_LINES = [
    ("product_id,product_name,category,price", None),
    ("P1,Blue Kettle ,Home & Garden,12.50", ("P1", "Blue Kettle ", "Home & Garden", 12.5)),
    ("P2,,Books,", ("P2", None, "Books", None)),
    ("P3,Red Lamp,Books,-3", ("P3", "Red Lamp", "Books", -3.0)),
    ("P4,Red Lamp,Books,n/a", "rejected"),
    ('P5,Red Lamp,Books,"12,50"', "rejected"),
    ("P6,Red Lamp,Books,1e3", "rejected"),
]


def _lines(spark, file_name, rows):
    data = [(file_name, i + 1, line) for i, (line, _) in enumerate(rows)]
    return spark.createDataFrame(data, "file_name string, line_no bigint, line string")


def _check(spark, scratch, export, file_name, rows):
    other = [("x", None), ("a line of another export", None)]
    lines = _lines(spark, file_name, rows).unionByName(_lines(spark, "other_export.csv", other))
    counts = master_exports.land_export(lines, export, scratch).collect()
    landed = {r[-1]: tuple(r)[:-2] for r in master_exports.read_landed_export(spark, scratch, export).collect()}
    rejected = {r["line_no"]: r["line"] for r in master_exports.read_rejected_export(spark, scratch, export).collect()}
    assert landed == {i + 1: want for i, (_, want) in enumerate(rows) if isinstance(want, tuple)}
    assert rejected == {i + 1: line for i, (line, want) in enumerate(rows) if want == "rejected"}
    assert [tuple(r) for r in counts] == [(file_name, len(landed), len(rejected))]


def test_customer_export_lines(spark, scratch):
    _check(spark, scratch, master_exports.CUSTOMER_EXPORT, "customers_export_2026-01-01_n00.csv", CUSTOMER_LINES)


def test_product_export_lines(spark, scratch):
    _check(spark, scratch, master_exports.PRODUCT_EXPORT, "products_export_2026-01-01_n00.csv", PRODUCT_LINES)


def test_exports_without_a_data_line_give_empty_tables(spark, scratch):
    header = _lines(spark, "customers_export_2026-01-02_n00.csv", CUSTOMER_LINES[:1])
    assert master_exports.land_export(header, master_exports.CUSTOMER_EXPORT, f"{scratch}/c").count() == 0
    assert master_exports.read_landed_export(spark, f"{scratch}/c", master_exports.CUSTOMER_EXPORT).count() == 0
    assert landing.land_exports(header, f"{scratch}/t").count() == 0
    assert landing.read_landed(spark, f"{scratch}/t").count() == 0
    assert landing.read_rejected(spark, f"{scratch}/t").count() == 0
