"""Small column helpers shared by operators."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

COMPLETED = "completed"


def is_status(status: str = COMPLETED, column: str = "status") -> Column:
    """Exact, case-sensitive status test; NULL status never matches.

    A plain equality, so a filter on it is pushed down to the Parquet scan;
    as a filter or inside ``count_if``/``when`` a NULL result counts as false.
    """
    return F.col(column) == F.lit(status)


def month_range(column: str, year: int, month: int) -> Column:
    """Half-open range test for one calendar month.

    Written as two comparisons with constant bounds so the range is pushed
    down to the Parquet scan, which ``year()``/``month()`` tests are not.
    """
    start = f"{year:04d}-{month:02d}-01 00:00:00"
    ny, nm = (year + 1, 1) if month == 12 else (year, month + 1)
    end = f"{ny:04d}-{nm:02d}-01 00:00:00"
    c = F.col(column)
    return (c >= F.lit(start).cast("timestamp_ntz")) & (c < F.lit(end).cast("timestamp_ntz"))


def epoch_millis_utc(column: str | Column) -> Column:
    """Epoch milliseconds of a zone-less timestamp read as UTC (session zone ignored)."""
    c = F.col(column) if isinstance(column, str) else column
    return F.timestamp_diff("MILLISECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), c)
