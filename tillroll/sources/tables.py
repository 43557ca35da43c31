"""Raw table names, declared schemas and readers.

The shop's raw tables are stored as one Parquet dataset per table inside a
folder (``<folder>/<name>.parquet``).  Readers return lazy DataFrames; a
``columns`` argument prunes the scan so only those columns are read.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# The raw tables of the shop, in the order reports list them.
RAW_TABLES = (
    "transactions",
    "customers",
    "products",
    "payment_messages",
    "landing_lines",
    "policy_documents",
    "policy_questions",
)

TRANSACTION_COLUMNS = (
    "transaction_id",
    "customer_id",
    "product_id",
    "category",
    "amount",
    "quantity",
    "timestamp",
    "status",
    "country",
    "payment_method",
)

TRANSACTIONS_SCHEMA = T.StructType(
    [
        T.StructField("transaction_id", T.StringType()),
        T.StructField("customer_id", T.StringType()),
        T.StructField("product_id", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("amount", T.DoubleType()),
        T.StructField("quantity", T.IntegerType()),
        T.StructField("timestamp", T.TimestampNTZType()),
        T.StructField("status", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("payment_method", T.StringType()),
    ]
)

CUSTOMERS_SCHEMA = T.StructType(
    [
        T.StructField("customer_id", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("email", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("signup_date", T.TimestampNTZType()),
    ]
)

PRODUCTS_SCHEMA = T.StructType(
    [
        T.StructField("product_id", T.StringType()),
        T.StructField("product_name", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("price", T.DoubleType()),
    ]
)

# Fields of a payment message value, read by name (schema on read).
PAYMENT_EVENT_SCHEMA = T.StructType(
    [
        T.StructField("transaction_id", T.StringType()),
        T.StructField("customer_id", T.StringType()),
        T.StructField("product_id", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("amount", T.DoubleType()),
        T.StructField("quantity", T.IntegerType()),
        T.StructField("timestamp", T.LongType()),
        T.StructField("status", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("payment_method", T.StringType()),
    ]
)

PAYMENT_MESSAGES_SCHEMA = T.StructType(
    [
        T.StructField("key", T.StringType()),
        T.StructField("value", T.StringType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("broker_time", T.TimestampNTZType()),
    ]
)


def table_path(base_dir: str, name: str) -> str:
    """Location of raw table ``name`` inside ``base_dir``."""
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str, columns: Sequence[str] | None = None) -> DataFrame:
    """Read one raw table; with ``columns`` only those columns are scanned."""
    df = spark.read.parquet(table_path(base_dir, name))
    if columns is not None:
        df = df.select(*columns)
    return df


def transactions(spark: SparkSession, base_dir: str, columns: Sequence[str] | None = None) -> DataFrame:
    return read_table(spark, base_dir, "transactions", columns)


def customers(spark: SparkSession, base_dir: str, columns: Sequence[str] | None = None) -> DataFrame:
    return read_table(spark, base_dir, "customers", columns)


def products(spark: SparkSession, base_dir: str, columns: Sequence[str] | None = None) -> DataFrame:
    return read_table(spark, base_dir, "products", columns)
