"""Date keys and differences used by the reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def iso_week_key(c) -> Column:
    """ISO year * 100 + ISO week, so that weeks never collide across years."""
    d = _col(c)
    return (F.extract(F.lit("YEAROFWEEK"), d) * 100 + F.weekofyear(d)).cast("int")


def month_key(c) -> Column:
    """Calendar year * 100 + month."""
    d = _col(c)
    return (F.year(d) * 100 + F.month(d)).cast("int")


def week_start(c) -> Column:
    """Monday of the date's week."""
    return F.date_trunc("week", _col(c)).cast("date")


def weekday_sunday0(c) -> Column:
    """Day of week with Sunday 0 and Saturday 6."""
    return (F.dayofweek(_col(c)) - 1).cast("int")


def minutes_crossed(start, end) -> Column:
    """Minute boundaries crossed from start to end (both truncated first)."""
    return F.timestamp_diff("MINUTE", F.date_trunc("minute", _col(start)),
                            F.date_trunc("minute", _col(end)))


def seconds_between(start, end) -> Column:
    return F.timestamp_diff("SECOND", _col(start), _col(end))


def days_between(start, end) -> Column:
    """Whole days from start to end (end - start)."""
    return F.datediff(_col(end), _col(start))


def parse_day(c) -> Column:
    """Read yyyy-MM-dd or d/M/yyyy text; unreadable text is null."""
    s = F.trim(_col(c))
    return F.coalesce(
        F.when(s.rlike(r"^\d{4}-\d{1,2}-\d{1,2}$"), F.try_to_date(s, "yyyy-M-d")),
        F.when(s.rlike(r"^\d{1,2}/\d{1,2}/\d{4}$"), F.try_to_date(s, "d/M/yyyy")),
    )
