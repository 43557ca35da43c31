"""Who will buy in a coming month, learned from who bought in the months before."""

from __future__ import annotations

import datetime as dt

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.columns import is_status
from ..session import checkpointed

# Days before a month over which a customer's sales are counted, and earlier months that are learned from.
SPANS = (14, 30, 60, 120, 180)
LEARNED_MONTHS = 3


def _months_before(month: dt.date, n: int) -> dt.date:
    at = month.year * 12 + month.month - 1 - n
    return dt.date(at // 12, at % 12 + 1, 1)


def profiles(tx: DataFrame, months: list[dt.date]) -> DataFrame:
    """For each month, every customer who bought before it: sales by span, time since the last one, and whether they bought in it.

    Each sale is counted once per month on the side of the scan, so a customer with
    very many sales costs as much as any other.
    """
    done = tx.where(is_status() & F.col("customer_id").isNotNull() & F.col("timestamp").isNotNull())
    starts = F.explode(F.array(*[F.lit(m).cast("timestamp_ntz") for m in months]))
    placed = done.select("customer_id", "timestamp", starts.alias("month"))
    past = F.col("timestamp") < F.col("month")
    within = lambda days: past & (F.col("timestamp") >= F.timestamp_add("DAY", F.lit(-days), F.col("month")))
    found = placed.groupBy("month", "customer_id").agg(
        *[F.count_if(within(days)).alias(f"sales_{days}") for days in SPANS],
        F.max(F.when(past, F.col("timestamp"))).alias("_last"),
        F.max(~past & (F.col("timestamp") < F.timestamp_add("MONTH", F.lit(1), F.col("month")))).alias("bought"),
    )
    return found.where("_last is not null").withColumn("days_since", F.timestamp_diff("DAY", "_last", "month")).drop("_last")


def purchase_probabilities(tx: DataFrame, month: dt.date) -> DataFrame:
    """Every customer who bought before ``month``: the probability that they buy in it, and whether they did.

    A logistic regression learns from the months before, each seen from its first
    day; sales from ``month`` on have no part in the probabilities.
    """
    months = [_months_before(month, n) for n in range(LEARNED_MONTHS + 1)]
    columns = [f"sales_{days}" for days in SPANS] + ["days_since"]
    logs = profiles(tx, months).withColumns({c: F.log1p(c) for c in columns})
    rows = checkpointed(logs)
    now = F.col("month") == F.lit(month).cast("timestamp_ntz")
    features = VectorAssembler(inputCols=columns, outputCol="features")
    known = features.transform(rows.where(~now)).select("features", F.col("bought").cast("double").alias("label"))
    if known.isEmpty():
        # Nothing to learn from: either outcome is as likely.
        return rows.where(now).select("customer_id", F.lit(0.5).alias("probability"), "bought")
    model = LogisticRegression(regParam=1e-4, maxIter=50).fit(known)
    # The model object keeps its training session, which cannot always be sent to tasks; its weights can.
    logit = sum((F.lit(w) * F.col(c) for c, w in zip(columns, model.coefficients.toArray().tolist())), F.lit(model.intercept))
    # Rounded, as sums of doubles depend on the order of rows in their last digits.
    return rows.where(now).select("customer_id", F.round(1 / (1 + F.exp(-logit)), 5).alias("probability"), "bought")
