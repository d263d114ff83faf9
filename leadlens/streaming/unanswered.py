"""Leads that nobody called in time, followed as leads and calls stream in.

Form files and call files are read as one stream.  Each micro-batch is stored
in a folder of its own, so a batch that is replayed after a stop replaces itself.
Then the lead days that the batch can change are computed again from all
arrivals of those days: a late call answers its lead, and a late lead meets the
calls that came before it.  The order of arrival and the size of batches
therefore don't matter, and no wait has to be held open in memory.

Every lead stays in the stored table with a flag that says whether it was
answered.
"""

from __future__ import annotations

import datetime as dt
import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from leadlens.functions.phones import phone_key
from leadlens.operators import leads
from leadlens.operators.calls import TEST_NUMBERS
from leadlens.operators.ranking import flag

HOURS = 24
ARRIVALS = "phone string, ts timestamp_ntz, record_id long, feed string, lead_source string, is_lead boolean"
FOLLOWED = "record_id long, phone string, lead_ts timestamp_ntz, due_ts timestamp_ntz, feed string, lead_source string, answered int"


def arrivals(forms: DataFrame, calls: DataFrame, test_numbers: Sequence[str] = TEST_NUMBERS) -> DataFrame:
    """Leads and calls with a phone, in one layout; works on streams and on tables."""
    form_rows = leads.form_events(forms).select(
        "phone", F.col("lead_ts").alias("ts"), "record_id", "feed", "lead_source", F.lit(True).alias("is_lead"))
    none = F.lit(None)
    call_rows = calls.select(phone_key("phone").alias("phone"), F.col("call_ts").alias("ts"), none.cast("long").alias("record_id"),
                             none.cast("string").alias("feed"), none.cast("string").alias("lead_source"),
                             F.lit(False).alias("is_lead"))
    both = form_rows.unionByName(call_rows).where(F.col("phone").isNotNull() & ~F.col("phone").isin(*test_numbers))
    return both.withColumn("day", F.to_date("ts"))


def follow_leads(arrived: DataFrame, hours: int = HOURS) -> DataFrame:
    """Each lead once, with its due time and whether a call came by then.

    A call is copied to every lead day it can answer, so a window holds one
    phone's leads of one day and the calls in their reach, never a phone's
    whole history.
    """
    reach = F.sequence(F.lit(0), F.when(F.col("is_lead"), 0).otherwise(_days(hours)))
    spread = arrived.select("*", F.explode(reach).alias("back")).withColumn("lead_date", F.date_sub("day", F.col("back")))
    later = Window.partitionBy("phone", "lead_date").orderBy("ts").rangeBetween(Window.currentRow, Window.unboundedFollowing)
    due = F.col("ts") + F.expr(f"INTERVAL {int(hours)} HOURS")
    next_call = F.min(F.when(~F.col("is_lead"), F.col("ts"))).over(later)
    return (spread.withColumn("next_call", next_call).where("is_lead").dropDuplicates(["record_id"])
                  .select("record_id", "phone", F.col("ts").alias("lead_ts"), due.alias("due_ts"), "feed", "lead_source",
                          flag(F.coalesce(F.col("next_call") <= due, F.lit(False))).alias("answered"), "lead_date"))


def _days(hours: int) -> int:
    """Most midnights between a lead and its due time."""
    return -(-int(hours) // 24)


def merge_batch(batch: DataFrame, number: int, store: str, hours: int = HOURS) -> None:
    """Store a micro-batch of arrivals and bring the lead days it touches up to date."""
    spark = batch.sparkSession
    arrived = os.path.join(store, "arrivals")
    own = os.path.join(arrived, f"batch={number}")
    batch.hint("rebalance", "day").write.mode("overwrite").partitionBy("day").parquet(own)
    # Days are few; they select the partitions to read and to rewrite.
    stored = spark.read.schema(f"{ARRIVALS}, batch long, day date").parquet(arrived)
    new = stored.where(F.col("batch") == number).select("is_lead", "day").distinct().collect()
    touched = {row.day - dt.timedelta(back) for row in new for back in range(1 if row.is_lead else _days(hours) + 1)}
    if not touched:
        return
    needed = touched | {day + dt.timedelta(ahead) for day in touched for ahead in range(_days(hours) + 1)}
    followed = follow_leads(stored.where(F.col("day").isin(sorted(needed))), hours).where(F.col("lead_date").isin(sorted(touched)))
    (followed.hint("rebalance", "lead_date").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
             .partitionBy("lead_date").parquet(os.path.join(store, "leads")))


def start_unanswered_stream(spark: SparkSession, forms: str, calls: str, store: str, checkpoint: str, hours: int = HOURS,
                            test_numbers: Sequence[str] = TEST_NUMBERS, available_now: bool = True,
                            interval: str = "5 minutes", files_per_batch: int = 1000) -> StreamingQuery:
    """Start following the form files and call files under two folders or globs.

    ``available_now`` processes what has landed and stops; otherwise the stream
    looks for new files every ``interval``.  A stream started again with the
    same ``store`` and ``checkpoint`` goes on where it stopped.
    """
    def files(path: str) -> DataFrame:
        reader = spark.readStream.schema(spark.read.parquet(path).schema)
        return reader.option("maxFilesPerTrigger", files_per_batch).parquet(path)

    spark.createDataFrame([], f"{FOLLOWED}, lead_date date").write.mode("append").partitionBy("lead_date").parquet(
        os.path.join(store, "leads"))
    writer = (arrivals(files(forms), files(calls), test_numbers).writeStream
              .foreachBatch(lambda batch, number: merge_batch(batch, number, store, hours))
              .option("checkpointLocation", checkpoint))
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)).start()


def unanswered(spark: SparkSession, store: str) -> DataFrame:
    """Stored leads without a call in time."""
    followed = spark.read.schema(f"{FOLLOWED}, lead_date date").parquet(os.path.join(store, "leads"))
    return followed.where("answered = 0").drop("answered", "lead_date")
