"""Writers for the derived marts.

Marts live under a warehouse folder shared by the cluster, in a folder of their
own for each folder of input tables.  Three refresh styles are offered,
matching how each mart is maintained:

* ``full_refresh`` and ``publish``: write a whole new version, then make it the
  current one.  A reader of an earlier version keeps it, and a run that breaks
  off leaves the current one in place.  Versions are never deleted here;
* ``rolling_months``: replace the months from the start of last month on,
  leaving older months untouched.  Months are partitions (``yyyymm``), so the
  refresh rewrites only those partitions, and a month without new rows is
  emptied.

Reading a mart back from storage also cuts the lineage of the next step.
"""

from __future__ import annotations

import datetime as dt
import os
import time
import uuid
import zlib
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from leadlens.sources import scratch

WAREHOUSE_CONF = "spark.leadlens.warehouse"
#: File that marks a version as complete and current.
PUBLISHED = "_PUBLISHED"


def warehouse_dir(spark: SparkSession) -> str:
    """Folder for stored marts.

    ``spark.leadlens.warehouse`` wins; else a ``leadlens`` folder under the
    cluster's shared ``spark.checkpoint.dir``.
    """
    explicit = spark.conf.get(WAREHOUSE_CONF, None)
    if explicit:
        return explicit
    return os.path.join(scratch.shared_folder(spark), "leadlens")


def mart_path(spark: SparkSession, base: str, name: str) -> str:
    """Where the mart ``name`` of the input tables in ``base`` lies."""
    folder = f"{os.path.basename(os.path.normpath(base))}-{zlib.crc32(os.path.normpath(base).encode()):08x}"
    return os.path.join(warehouse_dir(spark), folder, name)


def side_by_side[T, R](spark: SparkSession, job: Callable[[T], R], items: Iterable[T]) -> list[R]:
    """Results of ``job`` for each item.  The jobs run together, so one takes the cores that another leaves idle."""
    with ThreadPoolExecutor() as pool:
        return [run.result() for run in [pool.submit(inheritable_thread_target(spark)(job), item) for item in items]]


def write_version(tables: Mapping[str, DataFrame], path: str) -> str:
    """Write ``tables`` as a new version of the marts at ``path`` and return its folder; readers don't see it yet."""
    version = os.path.join(path, f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}")
    spark = next(iter(tables.values())).sparkSession
    side_by_side(spark, lambda name: tables[name].write.parquet(os.path.join(version, name)), tables)
    return version


def switch_to(spark: SparkSession, version: str) -> None:
    """Make a version the current one, for all its tables at once."""
    system, mark = _hadoop(spark, os.path.join(version, PUBLISHED))
    system.create(mark).close()


def current_version(spark: SparkSession, path: str) -> str | None:
    """Folder of the version switched to last, by the time it was begun; null if there is none."""
    system, marks = _hadoop(spark, os.path.join(path, "*", PUBLISHED))
    found = system.globStatus(marks) or []
    return max((mark.getPath().getParent().toString() for mark in found), default=None)


def _hadoop(spark: SparkSession, path: str):
    location = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return location.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), location


def publish(tables: Mapping[str, DataFrame], path: str) -> dict[str, DataFrame]:
    """Store ``tables`` together as the current version at ``path`` and return the stored rows."""
    spark = next(iter(tables.values())).sparkSession
    version = write_version(tables, path)
    switch_to(spark, version)
    return {name: spark.read.schema(table.schema).parquet(os.path.join(version, name)) for name, table in tables.items()}


def full_refresh(df: DataFrame, path: str) -> DataFrame:
    """Replace the whole table at ``path`` with ``df`` and return the stored rows."""
    return publish({"rows": df}, path)["rows"]


def month_starts(first: dt.date, last: dt.date) -> list[dt.date]:
    out, d = [], first.replace(day=1)
    while d <= last:
        out.append(d)
        d = (d.replace(day=28) + dt.timedelta(days=4)).replace(day=1)
    return out


def rolling_window_start(as_of: dt.date) -> dt.date:
    """First day of the month before ``as_of``'s month."""
    return (as_of.replace(day=1) - dt.timedelta(days=1)).replace(day=1)


def rolling_months(df: DataFrame, path: str, table: str, as_of: dt.date,
                   month_col: str = "yyyymm") -> DataFrame:
    """Replace the months from the start of last month to ``as_of``.

    The mart is a partitioned Parquet table registered over ``path``, under
    ``table`` and a checksum of the path, so that marts of several folders keep
    apart within a session.  Each
    refreshed month is rewritten with a static-partition ``INSERT OVERWRITE``,
    so Spark replaces exactly that partition (emptying it when the month has
    no new rows) and leaves older months as they are.  ``df`` must hold only
    rows of the refreshed months.
    """
    spark = df.sparkSession
    table = f"{table}_{zlib.crc32(path.encode()):08x}"
    df = scratch.stage(df, table)
    cols = [c for c in df.columns if c != month_col]
    # An empty append creates the table folder on the first run and is a no-op later.
    df.limit(0).write.mode("append").partitionBy(month_col).parquet(path)
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema.fields if f.name != month_col)
    spark.sql(f"CREATE TABLE IF NOT EXISTS {table} ({schema}, `{month_col}` int) USING parquet "
              f"PARTITIONED BY (`{month_col}`) LOCATION '{path}'")
    spark.sql(f"ALTER TABLE {table} RECOVER PARTITIONS")
    view = f"_{table}_refresh"
    df.createOrReplaceTempView(view)
    select = ", ".join(f"`{c}`" for c in cols)
    for start in month_starts(rolling_window_start(as_of), as_of):
        key = start.year * 100 + start.month
        spark.sql(f"INSERT OVERWRITE TABLE {table} PARTITION (`{month_col}` = {key}) "
                  f"SELECT {select} FROM {view} WHERE `{month_col}` = {key}")
    spark.catalog.dropTempView(view)
    spark.catalog.refreshTable(table)
    return spark.read.schema(df.schema).parquet(path)
