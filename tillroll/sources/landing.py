"""Landing of daily CSV export files, line by line, with a declared schema.

Export files arrive as raw lines (file name, line number, text).  A line is
parsed with the transactions column order and types, never with type
inference.  Valid lines land as typed rows; every other non-empty data line
is quarantined with its file name, line number and raw text.  Parsing and
both outcomes happen in one pass: the landed and quarantined rows are
written as two partitions of one Parquet dataset.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .tables import TRANSACTION_COLUMNS, TRANSACTIONS_SCHEMA

_FIELDS = ", ".join(f"f{i} string" for i in range(len(TRANSACTION_COLUMNS)))
# Patterns for typed fields: signed decimal, signed integer, and the export's timestamp layout.
DECIMAL_PATTERN = r"^-?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"
INTEGER_PATTERN = r"^-?[0-9]+$"
TIMESTAMP_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"


def _text(line: str = "line") -> Column:
    """The line with one trailing carriage return removed."""
    return F.regexp_replace(F.col(line), "\r\\z", "")


def _field_count(text: Column) -> Column:
    """Fields of a CSV line: commas outside double-quoted sections, plus one."""
    unquoted = F.regexp_replace(text, '"[^"]*"', "")
    return F.length(unquoted) - F.length(F.regexp_replace(unquoted, ",", "")) + 1


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse raw export lines; adds typed transaction columns and ``_outcome``.

    ``_outcome`` is ``header`` (line 1), ``empty``, ``landed`` or ``rejected``.
    """
    text = _text()
    parsed = lines.select(
        "file_name",
        "line_no",
        "line",
        text.alias("_text"),
        F.from_csv(text, _FIELDS, {"mode": "PERMISSIVE", "nullValue": ""}).alias("_f"),
    )
    raw = {name: F.col(f"_f.f{i}") for i, name in enumerate(TRANSACTION_COLUMNS)}
    raw = {name: F.when(c != "", c) for name, c in raw.items()}
    amount_ok = raw["amount"].isNull() | raw["amount"].rlike(DECIMAL_PATTERN)
    qty = raw["quantity"].try_cast("int")
    qty_ok = raw["quantity"].isNull() | (raw["quantity"].rlike(INTEGER_PATTERN) & qty.isNotNull())
    ts = raw["timestamp"].try_cast("timestamp_ntz")
    ts_ok = raw["timestamp"].isNull() | (raw["timestamp"].rlike(TIMESTAMP_PATTERN) & ts.isNotNull())
    valid = (
        (_field_count(F.col("_text")) == len(TRANSACTION_COLUMNS))
        & raw["transaction_id"].isNotNull()
        & amount_ok
        & qty_ok
        & ts_ok
    )
    outcome = (
        F.when(F.col("line_no") == 1, "header")
        .when(F.col("_text") == "", "empty")
        .when(F.coalesce(valid, F.lit(False)), "landed")
        .otherwise("rejected")
    )
    typed = {
        **raw,
        "amount": raw["amount"].try_cast("double"),
        "quantity": qty,
        "timestamp": ts,
    }
    return parsed.select(
        *[typed[c].alias(c) for c in TRANSACTION_COLUMNS],
        "file_name",
        "line_no",
        "line",
        outcome.alias("_outcome"),
    )


def land_exports(lines: DataFrame, out: str, codec: str = "zstd") -> DataFrame:
    """Parse export lines once and write ``out/outcome=landed`` and ``out/outcome=rejected``.

    Landed rows carry the ten typed columns plus file name and line number;
    rejected rows carry file name, line number and the raw line.  The landed
    and rejected count per file is taken from the written rows, written to
    ``out/_counts`` and returned.
    """
    # Header and empty lines are dropped on the raw columns first: a filter
    # on the parsed outcome would be pushed below the parse and repeat it.
    data_lines = lines.where((F.col("line_no") != 1) & (_text() != ""))
    parsed = parse_lines(data_lines)
    landed = F.col("_outcome") == "landed"
    cols = [F.when(landed, F.col(c)).alias(c) for c in TRANSACTION_COLUMNS]
    out_df = parsed.select(
        *cols,
        "file_name",
        "line_no",
        F.when(~landed, F.col("line")).alias("line"),
        F.col("_outcome").alias("outcome"),
    )
    # Written straight from the scan tasks: no shuffle, so one very large
    # export file is still parsed and written by many tasks.
    out_df.write.mode("overwrite").option("compression", codec).partitionBy("outcome").parquet(out)
    counts = _landing(lines.sparkSession, out).groupBy("file_name").agg(
        F.count_if(F.col("outcome") == "landed").cast("long").alias("landed"),
        F.count_if(F.col("outcome") == "rejected").cast("long").alias("rejected"),
    )
    counts.write.mode("overwrite").parquet(f"{out}/_counts")
    return lines.sparkSession.read.schema("file_name string, landed bigint, rejected bigint").parquet(f"{out}/_counts")


def _landing(spark, out: str) -> DataFrame:
    """All rows of a landing folder; the declared schema lets a folder without rows be read."""
    place = T.StructType.fromDDL("file_name string, line_no bigint, line string, outcome string")
    schema = T.StructType(TRANSACTIONS_SCHEMA.fields + place.fields)
    return spark.read.schema(schema).parquet(out)


def read_landed(spark, out: str) -> DataFrame:
    """Landed rows of a landing folder (typed, with file name and line number)."""
    return _landing(spark, out).where("outcome = 'landed'").select(*TRANSACTION_COLUMNS, "file_name", "line_no")


def read_rejected(spark, out: str) -> DataFrame:
    """Quarantined lines of a landing folder."""
    return _landing(spark, out).where("outcome = 'rejected'").select("file_name", "line_no", "line")


def landing_counts(lines: DataFrame) -> DataFrame:
    """Per export file: data lines, lines that land and lines rejected."""
    parsed = parse_lines(lines)
    o = F.col("_outcome")
    return (
        parsed.groupBy("file_name")
        .agg(
            F.count_if(o.isin("landed", "rejected")).cast("long").alias("data_lines"),
            F.count_if(o == "landed").cast("long").alias("landed"),
        )
        .withColumn("rejected", F.col("data_lines") - F.col("landed"))
    )
