"""Landing of the daily customer and catalogue CSV exports.

A line either fits the export's declared columns and lands as a typed row, or
is quarantined with its file name, line number and raw text.  Fields may be
quoted: commas inside quotes are text and two quotes stand for one; a quote
anywhere else makes the line invalid.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# One field of a line, quoted or plain, and the comma before it.
FIELD = r',("(?:[^"]++|"")*+"|[^",]*+)'


@dataclass(frozen=True)
class Export:
    """An export's file-name prefix and its columns; the first one must not be empty.

    ``patterns`` holds what the text of a typed column must look like.
    """

    prefix: str
    columns: dict[str, str]
    patterns: dict[str, str]


CUSTOMER_EXPORT = Export(
    "customers_export_",
    {"customer_id": "string", "name": "string", "email": "string", "country": "string", "signup_date": "timestamp_ntz"},
    {"signup_date": r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"},
)
PRODUCT_EXPORT = Export(
    "products_export_",
    {"product_id": "string", "product_name": "string", "category": "string", "price": "double"},
    {"price": r"^-?[0-9]+(\.[0-9]+)?\z"},
)


def _unquoted(field: Column) -> Column:
    """The text of a field, NULL when empty."""
    inner = F.replace(F.substring(field, F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"'))
    text = F.when(field.startswith('"'), inner).otherwise(field)
    return F.when(text != "", text)


def parse_export(lines: DataFrame, export: Export) -> DataFrame:
    """The export's data lines with typed columns and ``outcome`` (``landed`` or ``rejected``)."""
    text = F.regexp_replace("line", "\r\\z", "")
    data = lines.where(F.col("file_name").startswith(export.prefix) & (F.col("line_no") != 1) & (text != ""))
    marked = F.concat(F.lit(","), text)
    split = data.select(
        "file_name",
        "line_no",
        "line",
        marked.rlike(f"^(?:{FIELD}){{{len(export.columns)}}}\\z").alias("_whole"),
        F.regexp_extract_all(marked, F.lit(FIELD), F.lit(1)).alias("_fields"),
    )
    raw = {name: _unquoted(F.get("_fields", F.lit(i))) for i, name in enumerate(export.columns)}
    typed = {name: raw[name].try_cast(kind) for name, kind in export.columns.items()}
    valid = F.col("_whole") & raw[next(iter(raw))].isNotNull()
    for name, pattern in export.patterns.items():
        valid = valid & (raw[name].isNull() | (raw[name].rlike(pattern) & typed[name].isNotNull()))
    return split.select(
        *[F.when(valid, typed[name]).alias(name) for name in export.columns],
        "file_name",
        "line_no",
        F.when(~valid, F.col("line")).alias("line"),
        F.when(valid, "landed").otherwise("rejected").alias("outcome"),
    )


def _read(spark: SparkSession, out: str, export: Export, outcome: str) -> DataFrame:
    columns = "".join(f"{name} {kind}, " for name, kind in export.columns.items())
    rows = spark.read.schema(f"{columns} file_name string, line_no bigint, line string, outcome string").parquet(out)
    return rows.where(F.col("outcome") == outcome)


def land_export(lines: DataFrame, export: Export, out: str) -> DataFrame:
    """Land one kind of export as ZSTD Parquet in ``out``, replacing what is there.

    Landed and rejected lines go to their own partitions straight from the
    scan.  Returns landed and rejected lines per file, also kept in
    ``out/_counts``.
    """
    spark = lines.sparkSession
    parsed = parse_export(lines, export)
    parsed.write.mode("overwrite").option("compression", "zstd").partitionBy("outcome").parquet(out)
    counts = (
        _read(spark, out, export, "landed").unionByName(_read(spark, out, export, "rejected"))
        .groupBy("file_name")
        .agg(
            F.count_if(F.col("outcome") == "landed").alias("landed"),
            F.count_if(F.col("outcome") == "rejected").alias("rejected"),
        )
    )
    counts.write.mode("overwrite").parquet(f"{out}/_counts")
    return spark.read.schema("file_name string, landed bigint, rejected bigint").parquet(f"{out}/_counts")


def read_landed_export(spark: SparkSession, out: str, export: Export) -> DataFrame:
    """Typed rows that landed, with file name and line number."""
    return _read(spark, out, export, "landed").select(*export.columns, "file_name", "line_no")


def read_rejected_export(spark: SparkSession, out: str, export: Export) -> DataFrame:
    """Lines in quarantine."""
    return _read(spark, out, export, "rejected").select("file_name", "line_no", "line")
