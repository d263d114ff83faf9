"""Joins for hot keys, and joins whose small side is broadcast only after its size was checked."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: 2 million keys of 8 bytes take about 32 MB on each executor.
BROADCAST_ROWS = 2_000_000


def with_size_checked(keys: DataFrame, rows: int = BROADCAST_ROWS) -> DataFrame:
    """``keys``, marked for broadcast if it has at most ``rows`` rows.

    ``keys`` must be a stored table with narrow columns: counting it reads
    only file footers.  A larger table is left to an ordinary shuffled join.
    """
    return F.broadcast(keys) if keys.count() <= rows else keys


def salted_left_join(rows: DataFrame, facts: DataFrame, key: str, salts: int = 16) -> DataFrame:
    """Left join of ``rows`` with one row of ``facts`` for each ``key``, in which no key is bound to a single task.

    The rows of a key are dealt over ``salts`` tasks, and its facts go to each of them.  ``rows`` must be a stored table,
    so that a task that is repeated deals them alike.
    """
    spread = facts.withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(salts - 1))))
    return rows.withColumn("salt", F.pmod(F.monotonically_increasing_id(), F.lit(salts)).cast("int")).join(
        spread, [key, "salt"], "left").drop("salt")
