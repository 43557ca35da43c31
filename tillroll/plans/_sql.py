"""SQL fragments shared by the reference SQL of several reports.

Each report module keeps its reference SQL as a top-level constant next to
the code that computes the same result on Spark; these fragments spell the
exact cent total the same way in all of them.
"""

# Exact cent total of ``amount`` with NULL and NaN skipped, as a double.
EXACT_AMOUNT_SUM = (
    "CAST(SUM(CAST(CASE WHEN isnan(amount) THEN NULL ELSE amount END AS DECIMAL(18,2))) AS DOUBLE)"
)

# The same total over the ``amount`` column of a table aliased ``t``.
EXACT_AMOUNT_SUM_T = (
    "CAST(SUM(CAST(CASE WHEN isnan(t.amount) THEN NULL ELSE t.amount END AS DECIMAL(18,2))) AS DOUBLE)"
)
