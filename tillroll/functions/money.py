"""Exact money arithmetic.

Amounts are doubles holding whole cents.  Summing doubles in a distributed
aggregate depends on the order of additions, so every money total is taken
over integer cents (a 64-bit sum, which stays inside whole-stage codegen)
and turned back into a double once, at the end.  NaN amounts count as
missing, like NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def usable(c: str | Column) -> Column:
    """The amount, with NaN turned into NULL."""
    c = _col(c)
    return F.when(~F.isnan(c), c)


def cents(c: str | Column) -> Column:
    """Whole cents of an amount as a long; NULL for NULL or NaN."""
    return F.round(usable(c) * 100).cast("long")


def cents_to_money(c: str | Column) -> Column:
    """A cent count back to a double amount (exactly rounded)."""
    return (_col(c) / F.lit(100)).cast("double")


def money_sum(c: str | Column) -> Column:
    """Exact sum of an amount column; NULL when no value is usable."""
    return cents_to_money(F.sum(cents(c)))


def cents_sum(c: str | Column) -> Column:
    """Exact sum of an amount column, in cents."""
    return F.sum(cents(c))
