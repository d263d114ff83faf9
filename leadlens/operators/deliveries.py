"""Daily deliveries of the lead feeds: what arrived, what is unusable, and which feed fell silent."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from leadlens.operators import leads
from leadlens.operators.ranking import flag

USUAL_DAYS = 28
LATE_HOURS = 24
COUNTS = ("records", "repeats", "late", "unreadable", "no_phone", "quarantined")


def delivered_records(forms: DataFrame, accounts: DataFrame) -> DataFrame:
    """One row per form record: its day of arrival, number of repeats, and what is wrong with it.

    ``reason`` is null for usable records.  A masked phone counts as a phone if
    an account resolves it.
    """
    events = leads.form_events(forms).groupBy("record_id").agg(
        F.min(F.struct("loaded_at", "feed", "lead_ts", "phone", "phone_token", "payload_ok")).alias("r"),
        (F.count(F.lit(1)) - 1).alias("repeats")).select("record_id", "repeats", "r.*")
    late = F.col("loaded_at") > F.col("lead_ts") + F.expr(f"INTERVAL {LATE_HOURS} HOURS")
    rows = leads.resolve_phones(events, accounts).select(
        "record_id", "feed", F.to_date("loaded_at").alias("load_date"), "repeats", flag(late).alias("late"),
        flag(~F.col("payload_ok")).alias("unreadable"), flag(F.col("phone").isNull()).alias("no_phone"))
    reason = F.concat_ws(", ", F.when(F.col("unreadable") == 1, "unreadable"), F.when(F.col("no_phone") == 1, "no phone"))
    return rows.withColumn("reason", F.nullif(reason, F.lit("")))


def daily_deliveries(records: DataFrame, usual_days: int = USUAL_DAYS) -> DataFrame:
    """Counts per feed and day, days without arrivals included, against the feed's usual number of records.

    The usual number is the median of the ``usual_days`` days before, null
    until there are that many.  Less than half of it raises an alert.
    """
    counts = records.groupBy("feed", "load_date").agg(
        F.count(F.lit(1)).alias("records"), *[F.sum(c).alias(c) for c in COUNTS[1:5]], F.count("reason").alias("quarantined"))
    days = counts.groupBy("feed").agg(F.sequence(F.min("load_date"), F.max("load_date")).alias("days")).select(
        "feed", F.explode("days").alias("load_date"))
    filled = days.join(counts, ["feed", "load_date"], "left").fillna(0, list(COUNTS))
    # A window holds one row per day of a feed.
    before = Window.partitionBy("feed").orderBy("load_date").rowsBetween(-usual_days, -1)
    ranked = F.array_sort(F.collect_list("records").over(before))
    middle = (F.get(ranked, F.lit((usual_days - 1) // 2)) + F.get(ranked, F.lit(usual_days // 2))) / 2
    return (filled.withColumn("usual", F.when(F.size(ranked) == usual_days, middle))
                  .withColumn("alert", flag(F.coalesce(F.col("records") < F.col("usual") / 2, F.lit(False))))
                  .select("feed", "load_date", *COUNTS, "usual", "alert"))
