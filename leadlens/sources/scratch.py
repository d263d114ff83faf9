"""Folders for intermediate tables on storage that the whole cluster shares.

They live under the session's ``spark.checkpoint.dir``.  A stored step cuts
lineage, survives lost executors and is read back with column pruning.  The
DataFrames built on it stay valid for as long as the session's process runs:
every folder made here is deleted when the process ends.
"""

from __future__ import annotations

import atexit
import os
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

_made: list[tuple[SparkSession, str]] = []


def shared_folder(spark: SparkSession) -> str:
    """The cluster's shared folder, ``spark.checkpoint.dir``.

    A local session that names none gets a fresh folder of its own, kept for
    the rest of the session.  Any other session must name one.
    """
    named = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if named:
        return named
    if not spark.sparkContext.master.startswith("local["):
        raise RuntimeError("set spark.checkpoint.dir to a folder that the whole cluster shares")
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="leadlens-"))
    return spark.sparkContext.getCheckpointDir()


def new_folder(spark: SparkSession, name: str) -> str:
    """A path of its own for this call; it is deleted when the process ends."""
    if not _made:
        atexit.register(_remove_made)
    path = os.path.join(shared_folder(spark), "leadlens-steps", f"{name}-{uuid.uuid4().hex}")
    _made.append((spark, path))
    return path


def stage(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to shared storage and read it back."""
    path = new_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def passing_stage(df: DataFrame, name: str) -> Iterator[DataFrame]:
    """Like ``stage``, but the stored rows are deleted when the block ends, as streams need that run for long."""
    stored = stage(df, name)
    made = _made[-1]
    try:
        yield stored
    finally:
        _made.remove(made)
        _delete(*made)


def _remove_made() -> None:
    while _made:
        _delete(*_made.pop())


def _delete(spark: SparkSession, path: str) -> None:
    if spark.sparkContext._jsc is None:
        return
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(target, True)
