"""Phone keys.

A person is identified by a ten-digit mobile number.  Raw phone text arrives
with country prefixes, leading zeros, inner spaces, two numbers glued together
or junk; these helpers turn it into comparable keys.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A clean Indian mobile number: ten digits, the first one 6, 7, 8 or 9.
MOBILE_PATTERN = "^[6-9][0-9]{9}$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def phone_key(c) -> Column:
    """Ten-digit phone key or null.

    White space is removed, the last ten characters are kept (so ``+91``,
    ``91`` and ``0`` prefixes vanish) and the result must be ten digits with a
    first digit of 6-9.  The rule is idempotent.
    """
    squeezed = F.regexp_replace(_col(c), r"\s+", "")
    tail = F.right(squeezed, F.lit(10))
    return F.when(tail.rlike(MOBILE_PATTERN), tail)


def packed_phones(c) -> tuple[Column, Column]:
    """Split packed appointment phone text into (first, second) phones.

    Commas and white space are removed first; with L the remaining length:
    10-13 gives the last ten characters, 14-19 the first ten, and 20 or more
    both the first ten and the last ten.  Shorter text gives nothing.  No digit
    check is made, as the request system stores what the agent typed.
    """
    s = F.regexp_replace(_col(c), r"[,\s]", "")
    n = F.length(s)
    first = (F.when(n.between(10, 13), F.right(s, F.lit(10)))
             .when(n >= 14, F.left(s, F.lit(10))))
    second = F.when(n >= 20, F.right(s, F.lit(10)))
    return first, second


def with_packed_phones(df: DataFrame, raw_col: str, first: str = "phone1",
                       second: str = "phone2") -> DataFrame:
    """Add the two phones of ``packed_phones``; a repeated second phone is null."""
    p1, p2 = packed_phones(raw_col)
    return (df.withColumn(first, p1)
              .withColumn(second, F.when(p2 != F.col(first), p2)))


def phone_array(*cols) -> Column:
    """Distinct non-null phones of several columns as an array."""
    arr = F.array(*[_col(c) for c in cols])
    return F.array_distinct(F.filter(arr, lambda x: x.isNotNull()))
