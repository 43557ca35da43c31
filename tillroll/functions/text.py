"""Text helpers: policy file names, character chunking, stripping."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

POLICY_SUFFIX = "_policy.txt"

# White space removed by ``strip``: Unicode white space plus the ASCII
# separator controls and NEL, matching Python's str.strip().
_WS = r"[\s\p{Z}\x1c-\x1f\x85]"


def source_name(file_name: str | Column, suffix: str = POLICY_SUFFIX) -> Column:
    """File name with a trailing suffix (default ``_policy.txt``) removed."""
    c = F.col(file_name) if isinstance(file_name, str) else file_name
    pattern = "(?:" + suffix.replace(".", r"\.") + ")$"
    return F.regexp_replace(c, pattern, "")


def strip(c: str | Column) -> Column:
    """Leading and trailing white space removed (Unicode aware)."""
    c = F.col(c) if isinstance(c, str) else c
    return F.regexp_replace(c, rf"(?U)^{_WS}+|{_WS}+$", "")


def chunk_starts(text: str | Column, size: int, overlap: int) -> Column:
    """0-based start offsets of the chunks of a text: 0, step, 2*step, ... while below its length.

    Empty (or NULL) text has no chunk.  Lengths are in code points.
    """
    if overlap >= size or size <= 0 or overlap < 0:
        raise ValueError("need 0 <= overlap < size")
    c = F.col(text) if isinstance(text, str) else text
    step = size - overlap
    n = F.length(c)
    return F.when(n > 0, F.sequence(F.lit(0), n - 1, F.lit(step))).otherwise(F.array().cast("array<int>"))
