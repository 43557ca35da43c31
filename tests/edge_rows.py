"""Small hand-made shop tables with the edge cases the reports must handle.

All names, ids and amounts here are invented for the tests.
"""

import datetime as dt

from tillroll.sources.tables import CUSTOMERS_SCHEMA, PRODUCTS_SCHEMA, TRANSACTIONS_SCHEMA


def ts(s):
    return dt.datetime.strptime(s, "%Y-%m-%d %H:%M:%S")


# Rows arrive in id order; each has quantity 1 and payment method paypal.
SALES = [
    ("T1", "C1", "P1", "Electronics", 600.00, "2025-01-15 10:00:00", "completed", "USA"),
    ("T2", "C1", "P2", "Books", 400.00, "2025-01-15 10:04:59", "completed", "USA"),
    ("T3", "C1", "P2", "Books", 0.01, "2025-01-15 10:05:00", "failed", "USA"),
    ("T4", "C2", "P1", "Electronics", 500.00, "2025-01-31 23:59:59", "completed", "UK"),
    ("T5", "C2", "P1", "Electronics", 1200.00, "2025-02-01 00:00:00", "completed", "UK"),
    ("T6", "C2", "P9", "Sports", 300.01, "2025-03-10 12:00:00", "refunded", "UK"),
    ("T7", "C3", "P2", "Books", 20.00, "2025-04-01 08:00:00", "pending", "France"),
    ("T8", "C1", "P2", "Books", 40.00, "2025-04-02 09:00:00", "completed", "USA"),
]


def sales_df(spark, rows=SALES):
    data = [(t, c, p, cat, amt, 1, ts(when), st, ctry, "paypal") for (t, c, p, cat, amt, when, st, ctry) in rows]
    return spark.createDataFrame(data, TRANSACTIONS_SCHEMA)


def customers_df(spark):
    rows = [
        ("C1", "Ann Example", "ann@example.test", "USA", ts("2024-01-01 00:00:00")),
        ("C2", "Bo Example", "bo@example.test", "UK", ts("2024-02-01 00:00:00")),
        ("C3", "Cy Example", "cy@example.test", "France", None),
    ]
    return spark.createDataFrame(rows, CUSTOMERS_SCHEMA)


def products_df(spark):
    rows = [("P1", "Laptop", "Electronics", 600.0), ("P2", "Novel", "Books", 20.0)]
    return spark.createDataFrame(rows, PRODUCTS_SCHEMA)
