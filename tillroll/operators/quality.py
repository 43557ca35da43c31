"""Data-quality checks, reports and the publishing gate.

Checks return small report DataFrames.  Row-level checks over one table are
computed together in a single aggregate (one scan); only uniqueness needs
its own grouping.  NaN amounts are treated as missing before any numeric
test, because Spark orders NaN above every number.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.money import usable

# Accepted values of the shop's data contract.
COUNTRIES = ("USA", "UK", "Germany", "Canada", "France")
CATEGORIES = ("Books", "Clothing", "Electronics", "Home & Garden", "Sports")
STATUSES = ("completed", "pending", "refunded", "failed")

REPORT_SCHEMA = "check_name string, column_name string, success boolean, element_count bigint, unexpected_count bigint"


class GateFailed(RuntimeError):
    """Raised when a quality gate stops publishing; names every failed check."""

    def __init__(self, failed: Sequence[str]):
        self.failed = list(failed)
        super().__init__("quality checks failed: " + ", ".join(self.failed))


def _outside(c: Column, values: Sequence[str]) -> Column:
    return c.isNotNull() & ~c.isin(*values)


def check_unique(df: DataFrame, column: str) -> DataFrame:
    """Repeats of a key: rows involved and distinct repeated values (NULL never repeats)."""
    groups = df.groupBy(column).agg(F.count(F.lit(1)).alias("_n"))
    repeated = F.col(column).isNotNull() & (F.col("_n") > 1)
    out = groups.agg(
        F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("element_count"),
        F.coalesce(F.sum(F.when(repeated, F.col("_n"))), F.lit(0)).cast("long").alias("unexpected_rows"),
        F.count_if(repeated).cast("long").alias("repeated_values"),
    )
    return out.select(
        F.lit(column).alias("column_name"),
        "element_count",
        "unexpected_rows",
        "repeated_values",
        (F.col("repeated_values") == 0).alias("success"),
    )


def check_not_null(df: DataFrame, column: str) -> DataFrame:
    """Missing values of a column; for floating columns NaN counts as missing too."""
    c = F.col(column)
    floating = isinstance(df.schema[column].dataType, (T.DoubleType, T.FloatType))
    nan = F.count_if(F.isnan(c)) if floating else F.lit(0)
    out = df.agg(
        F.count(F.lit(1)).alias("element_count"),
        F.count_if(c.isNull()).cast("long").alias("null_count"),
        nan.cast("long").alias("nan_count"),
    )
    return out.select(
        F.lit(column).alias("column_name"),
        "element_count",
        "null_count",
        "nan_count",
        (F.col("null_count") + F.col("nan_count")).alias("unexpected_count"),
        ((F.col("null_count") + F.col("nan_count")) == 0).alias("success"),
    )


def check_between(
    df: DataFrame,
    column: str,
    min_value: float | None = 0,
    max_value: float | None = None,
    strict_min: bool = True,
    strict_max: bool = False,
) -> DataFrame:
    """Range test; NULL and NaN are skipped, not failures."""
    v = usable(column)
    ok = F.lit(True)
    if min_value is not None:
        ok = ok & ((v > F.lit(min_value)) if strict_min else (v >= F.lit(min_value)))
    if max_value is not None:
        ok = ok & ((v < F.lit(max_value)) if strict_max else (v <= F.lit(max_value)))
    out = df.agg(
        F.count(F.lit(1)).alias("element_count"),
        F.count(v).alias("checked_count"),
        F.count_if(v.isNotNull() & ~ok).cast("long").alias("unexpected_count"),
    )
    return out.select(
        F.lit(column).alias("column_name"),
        "element_count",
        "checked_count",
        "unexpected_count",
        (F.col("unexpected_count") == 0).alias("success"),
    )


def check_in_set(df: DataFrame, column: str, values: Sequence[str]) -> DataFrame:
    """One row per offending non-NULL value with its row count (exact comparison)."""
    c = F.col(column)
    return df.where(_outside(c, values)).groupBy(c.alias("value")).agg(F.count(F.lit(1)).alias("rows"))


def check_row_count(df: DataFrame, min_rows: int = 100, max_rows: int = 200_000) -> DataFrame:
    """Table size within inclusive bounds."""
    out = df.agg(F.count(F.lit(1)).alias("row_count"))
    return out.select("row_count", F.col("row_count").between(min_rows, max_rows).alias("success"))


@dataclass(frozen=True)
class RowCheck:
    """A per-row expectation: a row is unexpected when ``bad`` is true."""

    name: str
    column: str | None
    bad: Column
    value: Column | None = None


def _row_checks_report(df: DataFrame, checks: Sequence[RowCheck], extra: Sequence[Column] = ()) -> DataFrame:
    """All row checks in one aggregate, turned into one report row per check."""
    aggs = [F.count(F.lit(1)).alias("_rows")] + [
        F.count_if(ch.bad).cast("long").alias(f"_c{i}") for i, ch in enumerate(checks)
    ]
    one = df.agg(*aggs)
    structs = [
        F.struct(
            F.lit(ch.name).alias("check_name"),
            F.lit(ch.column).cast("string").alias("column_name"),
            (F.col(f"_c{i}") == 0).alias("success"),
            F.col("_rows").alias("element_count"),
            F.col(f"_c{i}").alias("unexpected_count"),
        )
        for i, ch in enumerate(checks)
    ]
    structs += list(extra)
    return one.select(F.inline(F.array(*structs)))


def _unique_report(df: DataFrame, column: str, name: str) -> DataFrame:
    """Uniqueness as a report row, counting every row whose value repeats."""
    u = check_unique(df, column)
    return u.select(
        F.lit(name).alias("check_name"),
        F.lit(column).alias("column_name"),
        (F.col("unexpected_rows") == 0).alias("success"),
        "element_count",
        F.col("unexpected_rows").alias("unexpected_count"),
    )


def transaction_row_checks(
    countries: Sequence[str] = COUNTRIES,
    categories: Sequence[str] = CATEGORIES,
    statuses: Sequence[str] = STATUSES,
) -> list[RowCheck]:
    amount = usable("amount")
    return [
        RowCheck("not_null_transaction_id", "transaction_id", F.col("transaction_id").isNull(), F.lit(None)),
        RowCheck("not_null_customer_id", "customer_id", F.col("customer_id").isNull(), F.lit(None)),
        RowCheck("amount_positive", "amount", amount.isNotNull() & (amount <= 0), amount),
        RowCheck("country_in_set", "country", _outside(F.col("country"), countries), F.col("country")),
        RowCheck("category_in_set", "category", _outside(F.col("category"), categories), F.col("category")),
        RowCheck("status_in_set", "status", _outside(F.col("status"), statuses), F.col("status")),
    ]


def validate_transactions(
    tx: DataFrame,
    min_rows: int = 100,
    max_rows: int = 200_000,
    countries: Sequence[str] = COUNTRIES,
    categories: Sequence[str] = CATEGORIES,
    statuses: Sequence[str] = STATUSES,
) -> DataFrame:
    """The eight-expectation contract on raw sales, one report row per expectation."""
    row_count = F.struct(
        F.lit("row_count_between").alias("check_name"),
        F.lit(None).cast("string").alias("column_name"),
        F.col("_rows").between(min_rows, max_rows).alias("success"),
        F.col("_rows").alias("element_count"),
        F.lit(None).cast("long").alias("unexpected_count"),
    )
    rows = _row_checks_report(tx, transaction_row_checks(countries, categories, statuses), [row_count])
    return _unique_report(tx, "transaction_id", "unique_transaction_id").unionByName(rows)


def validation_summary(report: DataFrame) -> DataFrame:
    """Overall verdict with evaluated, successful and failed counts."""
    return report.agg(
        F.coalesce(F.bool_and("success"), F.lit(True)).alias("success"),
        F.count(F.lit(1)).alias("evaluated"),
        F.count_if(F.col("success")).cast("long").alias("successful"),
        F.count_if(~F.col("success")).cast("long").alias("failed"),
    )


def _plain_text(value: Column) -> Column:
    """A value as text, large and small numbers in plain decimal form instead of with an exponent."""
    text = value.cast("string")
    plain = F.regexp_replace(text.try_cast("decimal(38,6)").cast("string"), r"(\.\d+?)0+$", "$1")
    return F.when(text.rlike(r"^-?\d+\.\d+E-?\d+$"), F.coalesce(plain, text)).otherwise(text)


def validation_failures(
    tx: DataFrame,
    report: DataFrame,
    sample: int = 20,
    countries: Sequence[str] = COUNTRIES,
    categories: Sequence[str] = CATEGORIES,
    statuses: Sequence[str] = STATUSES,
) -> DataFrame:
    """Per failed check: column, unexpected count and up to ``sample`` smallest offending values.

    Offending values of all row checks come from one pass: each row emits a
    (check, value) pair per broken check, pairs are de-duplicated, and only
    the ``sample`` smallest per check survive (a per-group limit applied
    before the shuffle).  Numbers sort as numbers, text by byte order;
    values are reported as text.
    """
    checks = transaction_row_checks(countries, categories, statuses)
    pairs = F.array(
        *[
            F.when(
                ch.bad,
                F.struct(
                    F.lit(ch.name).alias("check_name"),
                    (ch.value.cast("double") if ch.name == "amount_positive" else F.lit(None).cast("double")).alias(
                        "num"
                    ),
                    _plain_text(ch.value).alias("text"),
                ),
            )
            for ch in checks
        ]
    )
    any_bad = F.lit(False)
    for ch in checks:
        any_bad = any_bad | F.coalesce(ch.bad, F.lit(False))
    # only rows breaking a check are expanded, and only into their broken checks
    row_bad = tx.where(any_bad).select(F.explode(F.filter(pairs, lambda p: p.isNotNull())).alias("p")).select("p.*")
    dup = (
        tx.groupBy("transaction_id")
        .agg(F.count(F.lit(1)).alias("_n"))
        .where(F.col("transaction_id").isNotNull() & (F.col("_n") > 1))
        .select(
            F.lit("unique_transaction_id").alias("check_name"),
            F.lit(None).cast("double").alias("num"),
            F.col("transaction_id").alias("text"),
        )
    )
    distinct_bad = row_bad.unionByName(dup).distinct()

    w = Window.partitionBy("check_name").orderBy(F.asc_nulls_first("num"), F.asc_nulls_first("text"))
    smallest = distinct_bad.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= sample)
    samples = smallest.groupBy("check_name").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("_r", "text"))), lambda s: s["text"]).alias("sample_values")
    )
    failed = report.where(~F.col("success")).select("check_name", "column_name", "unexpected_count")
    return failed.join(samples, "check_name", "left").select(
        "check_name",
        "column_name",
        "unexpected_count",
        F.coalesce(F.col("sample_values"), F.array().cast("array<string>")).alias("sample_values"),
    )


def validate_staging(
    stg_tx: DataFrame,
    stg_customers: DataFrame,
    countries: Sequence[str] = COUNTRIES,
    categories: Sequence[str] = CATEGORIES,
) -> DataFrame:
    """The seven declared tests on the staging views, one row per test.

    ``unique`` counts distinct non-NULL values occurring more than once;
    ``not_null`` counts NULL rows (NaN is a value); ``accepted_values``
    counts distinct non-NULL values outside the set.
    """

    def tests(df: DataFrame, model: str, not_null: Sequence[str], accepted: dict[str, Sequence[str]]):
        # One row per combination of accepted columns first, so that distinct values are counted over few rows.
        specs = [(col, "not_null") for col in not_null] + [(col, "accepted_values") for col in accepted]
        nulls = [F.count_if(F.col(col).isNull()).alias(f"_n{i}") for i, col in enumerate(not_null)]
        groups = df.groupBy(*accepted).agg(F.count(F.lit(1)).alias("_n"), *nulls)
        outside = [F.when(_outside(F.col(col), values), F.col(col)) for col, values in accepted.items()]
        counts = [F.coalesce(F.sum(f"_n{i}"), F.lit(0)) for i in range(len(not_null))] + [F.count_distinct(v) for v in outside]
        aggs = [F.coalesce(F.sum("_n"), F.lit(0)).alias("_rows")] + [c.alias(f"_c{i}") for i, c in enumerate(counts)]
        rows = groups.agg(*aggs).select(
            F.inline(
                F.array(
                    *[
                        F.struct(
                            F.lit(model).alias("model_name"),
                            F.lit(col).alias("column_name"),
                            F.lit(kind).alias("check_name"),
                            (F.col(f"_c{i}") == 0).alias("success"),
                            F.col("_rows").alias("element_count"),
                            F.col(f"_c{i}").alias("unexpected_count"),
                        )
                        for i, (col, kind) in enumerate(specs)
                    ]
                )
            )
        )
        return rows

    def unique(df: DataFrame, model: str, col: str) -> DataFrame:
        u = check_unique(df, col)
        return u.select(
            F.lit(model).alias("model_name"),
            F.lit(col).alias("column_name"),
            F.lit("unique").alias("check_name"),
            "success",
            "element_count",
            F.col("repeated_values").alias("unexpected_count"),
        )

    tx_tests = tests(
        stg_tx,
        "stg_transactions",
        ["transaction_id", "amount"],
        {"country": countries, "category": categories},
    )
    c_tests = tests(stg_customers, "stg_customers", ["customer_id"], {})
    return (
        unique(stg_tx, "stg_transactions", "transaction_id")
        .unionByName(tx_tests)
        .unionByName(unique(stg_customers, "stg_customers", "customer_id"))
        .unionByName(c_tests)
    )


DAILY_CHECK_ORDER = ("row_count_positive", "no_null_revenue", "non_negative_revenue", "valid_categories")


def validate_daily_revenue(summary: DataFrame, categories: Sequence[str] = CATEGORIES) -> DataFrame:
    """Four checks on the daily revenue summary; a NULL fails the last two."""
    rev = F.col("total_revenue")
    cat = F.col("category")
    one = summary.agg(
        F.count(F.lit(1)).alias("_rows"),
        F.count_if(rev.isNull()).cast("long").alias("_null"),
        F.count_if(rev.isNull() | (rev < 0)).cast("long").alias("_neg"),
        F.count_if(cat.isNull() | ~cat.isin(*categories)).cast("long").alias("_cat"),
    )
    counts = {
        "row_count_positive": F.when(F.col("_rows") > 0, 0).otherwise(1).cast("long"),
        "no_null_revenue": F.col("_null"),
        "non_negative_revenue": F.col("_neg"),
        "valid_categories": F.col("_cat"),
    }
    return one.select(
        F.inline(
            F.array(
                *[
                    F.struct(
                        F.lit(name).alias("check_name"),
                        (counts[name] == 0).alias("success"),
                        counts[name].alias("unexpected_count"),
                    )
                    for name in DAILY_CHECK_ORDER
                ]
            )
        )
    )


def failed_checks(report: DataFrame, order: Sequence[str] | None = None) -> list[str]:
    """Names of failed checks (a small report is collected to the driver)."""
    names = [r["check_name"] for r in report.where(~F.col("success")).select("check_name").collect()]
    if order:
        rank = {n: i for i, n in enumerate(order)}
        names.sort(key=lambda n: rank.get(n, len(rank)))
    return names


def gate(report: DataFrame, order: Sequence[str] | None = None) -> list[str]:
    """Raise ``GateFailed`` naming every failed check; return [] when all pass."""
    failed = failed_checks(report, order)
    if failed:
        raise GateFailed(failed)
    return failed
