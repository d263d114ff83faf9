"""As-of joins.

Spark has no as-of join, and an inequality join plans a pair for every
earlier row of the key, which grows quadratically.  Here both sides are
unioned into one timeline per key and a running ``last(..., ignorenulls)``
carries the latest right row forward to each left row.  Callers reduce both
sides to one row per key and day (or per key and time) before calling, so a
window partition holds at most one row per day of a key, however many raw
records the key has.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _c(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def asof_join(left: DataFrame, right: DataFrame, left_key: str, right_key: str,
              left_time: str | Column, right_time: str | Column,
              payload: Sequence[str | Column], out: str = "match",
              direction: str = "backward", strict: bool = False,
              right_order: Sequence[Column] | None = None) -> DataFrame:
    """Attach to each left row the nearest right row of the same key.

    ``backward`` finds the latest right row at or before the left time
    (strictly before when ``strict``); ``forward`` the earliest at or after.
    The right row's ``payload`` is returned as one struct column ``out``
    (null without a match), so its fields always come from the same row.
    Right rows at the same time are broken by ``right_order`` (the last one
    wins backward, the first one forward); give unique right times otherwise.
    Rows with a null key or time never match.
    """
    lcols = left.columns
    payload_cols = [_c(p) for p in payload]
    rsel = right.select(F.col(right_key).alias("_k"), _c(right_time).alias("_t"),
                        F.struct(*payload_cols).alias("_r"),
                        *[o.alias(f"_ro{i}") for i, o in enumerate(right_order or [])])
    rsel = rsel.filter(F.col("_t").isNotNull() & F.col("_k").isNotNull())
    rtype = rsel.schema["_r"].dataType
    lstruct = F.struct(*[F.col(c) for c in lcols])
    lsel = left.select(F.col(left_key).alias("_k"), _c(left_time).alias("_t"), lstruct.alias("_l"))
    ltype = lsel.schema["_l"].dataType
    # Inclusive: right rows sort before left rows at an equal time; strict: after.
    right_side = 2 if strict else 0
    nord = len(right_order or [])
    left_u = lsel.select("_k", "_t", F.lit(1).alias("_side"), "_l",
                         F.lit(None).cast(rtype).alias("_r"),
                         *[F.lit(None).alias(f"_ro{i}") for i in range(nord)])
    right_u = rsel.select("_k", "_t", F.lit(right_side).alias("_side"),
                          F.lit(None).cast(ltype).alias("_l"), "_r",
                          *[F.col(f"_ro{i}") for i in range(nord)])
    u = left_u.unionByName(right_u)
    ties = [F.col(f"_ro{i}").asc_nulls_first() for i in range(nord)]
    if direction == "backward":
        w = (Window.partitionBy("_k").orderBy(F.col("_t").asc(), F.col("_side").asc(), *ties)
             .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    elif direction == "forward":
        w = (Window.partitionBy("_k")
             .orderBy(F.col("_t").desc(), F.col("_side").asc(),
                      *[F.col(f"_ro{i}").desc_nulls_last() for i in range(nord)])
             .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    else:
        raise ValueError(f"direction must be backward or forward, not {direction!r}")
    # A left row without a time matches nothing, wherever its null sorts.
    match = F.when(F.col("_t").isNotNull(), F.last("_r", ignorenulls=True).over(w))
    return (u.withColumn(out, match)
             .filter(F.col("_side") == 1)
             .select(*[F.col(f"_l.{c}").alias(c) for c in lcols], F.col(out)))


def explode_keys(df: DataFrame, array_col: Column, name: str) -> DataFrame:
    """One row per element of ``array_col`` (rows with none vanish).

    Used for OR-joins on several phones: an OR condition makes Spark plan a
    nested-loop join, while exploded keys join by hash.
    """
    return df.withColumn(name, F.explode(array_col))
