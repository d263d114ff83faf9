"""Incremental intraday lead counts with Structured Streaming.

Form files landing in the feed folder are read as a file stream.  Each
micro-batch is merged into a stored table of daily leads (one row per phone
and day, partitioned by ``lead_date``): the batch's rows and the stored
winners of the days it touches compete again under the order the batch report
uses (earliest submission, then feed priority, then record id).  A late file
that holds an earlier submission therefore replaces the stored winner, and a
late row never adds a second lead for a phone-day.  The hourly counts of the
touched days are then rewritten from the stored winners.

Both writes replace only the ``lead_date`` partitions a batch touches, so
replaying a batch after a failure changes nothing and untouched days are never
rewritten.  The stream's progress lives in its checkpoint folder, which must be
on storage the cluster shares.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from leadlens.functions.cities import normalize_city
from leadlens.functions.dates import weekday_sunday0
from leadlens.operators import campaigns, leads
from leadlens.operators.ranking import first_per_key
from leadlens.sources import scratch

DAILY_COLUMNS = ("phone", "lead_date", "lead_ts", "priority", "record_id", "city", "channel_group", "sub_bucket")
WINNER_ORDER = [("lead_ts", "asc"), ("priority", "asc"), ("record_id", "asc")]


def candidate_leads(forms: DataFrame, installs: DataFrame, accounts: DataFrame,
                    campaign_dim: DataFrame) -> DataFrame:
    """Lead rows of a batch of form records with their priority and channel labels."""
    events = leads.parse_forms(forms)
    conformed = leads.conform_feeds(events, installs, accounts)
    labels = campaigns.record_buckets(events, campaign_dim).select("record_id", "channel_group", "sub_bucket")
    return conformed.join(labels, "record_id", "left").select(*DAILY_COLUMNS)


def merge_daily(stored: DataFrame | None, candidates: DataFrame) -> DataFrame:
    """One winner per phone and day among the stored winners and the new rows."""
    pool = candidates if stored is None else stored.select(*DAILY_COLUMNS).unionByName(candidates)
    return first_per_key(pool, ["phone", "lead_date"], WINNER_ORDER, list(DAILY_COLUMNS[2:]))


def hourly_counts(daily: DataFrame) -> DataFrame:
    """Leads by day, hour, weekday, channel group, sub-bucket and city."""
    return (daily.groupBy("lead_date", F.hour("lead_ts").alias("hour"), weekday_sunday0("lead_date").alias("weekday"),
                          "channel_group", "sub_bucket", normalize_city("city").alias("city"))
                 .agg(F.count(F.lit(1)).alias("leads")))


def _replace_days(df: DataFrame, path: str) -> None:
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
       .partitionBy("lead_date").parquet(path))


def _stored(spark: SparkSession, path: str, days: list[dt.date]) -> DataFrame | None:
    if not os.path.isdir(path) and not _exists(spark, path):
        return None
    return spark.read.parquet(path).filter(F.col("lead_date").isin(days))


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath)


def merge_batch(batch: DataFrame, installs: DataFrame, accounts: DataFrame, campaign_dim: DataFrame,
                store: str) -> None:
    """Fold one micro-batch of form records into the stored daily leads and counts."""
    spark = batch.sparkSession
    daily_path, counts_path = os.path.join(store, "daily"), os.path.join(store, "counts")
    candidates = candidate_leads(batch, installs, accounts, campaign_dim).filter(F.col("phone").isNotNull())
    with scratch.passing_stage(candidates, "intraday_candidates") as candidates:
        # The touched days are a handful of calendar dates; they select the partitions to rewrite.
        days = [r.lead_date for r in candidates.select("lead_date").distinct().collect()]
        if not days:
            return
        with scratch.passing_stage(merge_daily(_stored(spark, daily_path, days), candidates), "intraday_daily") as merged:
            _replace_days(merged, daily_path)
    winners = spark.read.parquet(daily_path).filter(F.col("lead_date").isin(days))
    _replace_days(hourly_counts(winners), counts_path)


def start_intraday_stream(spark: SparkSession, feed: str, installs: DataFrame, accounts: DataFrame,
                          campaign_dim: DataFrame, store: str, checkpoint: str,
                          available_now: bool = True, interval: str = "5 minutes") -> StreamingQuery:
    """Start the stream over the form files under ``feed`` (a folder or a glob).

    ``available_now`` processes what has landed and stops; otherwise the
    stream polls the folder every ``interval``.
    """
    schema = spark.read.parquet(feed).schema
    stream = spark.readStream.schema(schema).parquet(feed)
    writer = (stream.writeStream
                    .foreachBatch(lambda batch, _: merge_batch(batch, installs, accounts, campaign_dim, store))
                    .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)
    return writer.start()


def recent_counts(spark: SparkSession, store: str, as_of: dt.date, days: int = 36) -> DataFrame:
    """Stored counts of ``as_of`` and the ``days`` before it."""
    lo = as_of - dt.timedelta(days=days)
    counts = spark.read.parquet(os.path.join(store, "counts"))
    return counts.filter(F.col("lead_date").between(F.lit(lo), F.lit(as_of))).select(
        "lead_date", "hour", "weekday", "channel_group", "sub_bucket", "city", "leads")
