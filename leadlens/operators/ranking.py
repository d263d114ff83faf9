"""Pick one row per key.

``first_per_key`` keeps, for every key, the row that sorts first under a
total order.  It is written as ``groupBy(keys).agg(min(struct(order...,
payload)))`` rather than ``row_number()`` over a window: an aggregate is
combined map-side before the shuffle, so a key that holds a large share of the
rows (a QA phone number, a bot) never lands in one task as a whole.  A window
is used only when an order column cannot be turned into an ascending key
(descending text).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

Order = Sequence[tuple[str | Column, str]]


def _as_col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def micros(col: Column, dtype: T.DataType) -> Column:
    """Microseconds since 1970 of a timestamp, independent of the session time zone."""
    if isinstance(dtype, T.TimestampNTZType):
        return F.timestamp_diff("MICROSECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), col)
    return F.unix_micros(col)


def _ascending_key(col: Column, dtype: T.DataType, descending: bool) -> Column | None:
    if not descending:
        return col
    if isinstance(dtype, (T.ByteType, T.ShortType, T.IntegerType, T.LongType,
                          T.FloatType, T.DoubleType, T.DecimalType)):
        return -col
    if isinstance(dtype, T.BooleanType):
        return -col.cast("int")
    if isinstance(dtype, T.DateType):
        return -F.unix_date(col)
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
        return -micros(col, dtype)
    return None


def first_per_key(df: DataFrame, keys: Sequence[str], order: Order,
                  cols: Sequence[str] | None = None) -> DataFrame:
    """One row per ``keys``: the first under ``order``.

    ``order`` is a list of ``(column, "asc" | "desc")``.  Nulls sort last when
    ascending and first when descending.  ``cols`` are the columns returned
    besides the keys (default: all).  End the order with a unique column to
    make the choice deterministic.
    """
    keys = list(keys)
    cols = [c for c in (cols if cols is not None else df.columns) if c not in keys]
    fields: list[Column] = []
    fallback = False
    for i, (c, direction) in enumerate(order):
        col = _as_col(c)
        desc = direction.lower() == "desc"
        dtype = df.select(col).schema.fields[0].dataType
        key = _ascending_key(col, dtype, desc)
        if key is None:
            fallback = True
            break
        flag = col.isNotNull() if desc else col.isNull()
        fields += [flag.alias(f"_n{i}"), key.alias(f"_o{i}")]
    if fallback:
        return _first_by_window(df, keys, order, cols)
    packed = F.struct(*fields, F.struct(*[F.col(c) for c in cols]).alias("_p"))
    return (df.groupBy(*keys).agg(F.min(packed).alias("_m"))
              .select(*keys, *[F.col(f"_m._p.{c}").alias(c) for c in cols]))


def _first_by_window(df: DataFrame, keys, order: Order, cols) -> DataFrame:
    spec = []
    for c, direction in order:
        col = _as_col(c)
        spec.append(col.desc_nulls_first() if direction.lower() == "desc" else col.asc_nulls_last())
    w = Window.partitionBy(*keys).orderBy(*spec)
    return (df.withColumn("_rn", F.row_number().over(w)).filter("_rn = 1")
              .select(*keys, *cols))


def flag(cond: Column) -> Column:
    """Boolean condition as a 0/1 integer (null counts as 0)."""
    return F.when(cond, F.lit(1)).otherwise(F.lit(0))
