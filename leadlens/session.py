"""Spark session defaults for the lead analytics jobs."""

from __future__ import annotations

from pyspark.sql import SparkSession

# Settings every job relies on: ANSI-safe parsing is done with try_* functions,
# times carry no zone, and adaptive execution re-plans joins and skewed
# partitions from runtime statistics.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # One phone can hold a tenth of all leads: split it even where that costs the next step a shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "leadlens", extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the package defaults."""
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(DEFAULT_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("WARN")
    return spark


def checkpoint_dir(spark: SparkSession, fallback: str | None = None) -> str | None:
    """Return the cluster's shared checkpoint folder.

    ``spark.checkpoint.dir`` is a static setting, so it is read from the
    session (or from the context, where a job set it there).  A fallback is
    only applied when neither names a folder (local runs and tests); it is
    never used to override what the cluster names.
    """
    current = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if current:
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(current)
        return current
    if fallback:
        spark.sparkContext.setCheckpointDir(fallback)
        return fallback
    return None
