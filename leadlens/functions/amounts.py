"""Money text.

Loan amounts arrive as text with Indian digit grouping (``4,42,101``),
decimals, blanks or ``NA``.  Money is carried as ``decimal(18,2)``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(18,2)"


def parse_money(c) -> Column:
    """Decimal amount with commas removed; unreadable text is null."""
    raw = F.col(c) if isinstance(c, str) else c
    return F.trim(F.replace(raw, F.lit(","), F.lit(""))).try_cast(MONEY)


def parse_number(c) -> Column:
    """Double amount with commas removed; unreadable text is null."""
    raw = F.col(c) if isinstance(c, str) else c
    return F.trim(F.replace(raw, F.lit(","), F.lit(""))).try_cast("double")
