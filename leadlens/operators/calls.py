"""Call-centre follow-up of leads.

Each daily lead owns a follow-up window that ends at the phone's next lead,
capped at 6 days for calls and 60 days for recorded outcomes.  Calls and
outcomes are first reduced to one row per phone and day (and, for calls, by
whether they came after that day's lead), then attached to the owning leads
with an as-of join.  A day can belong to two leads: the lead of that day and
the previous lead whose window ends on it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leadlens.functions.dates import minutes_crossed, seconds_between, week_start
from leadlens.functions.phones import phone_key
from leadlens.operators.ranking import first_per_key, flag
from leadlens.operators.temporal import asof_join

CALL_DAYS = 6
OUTCOME_DAYS = 60
OUTCOME_HORIZONS: tuple[int, ...] = (6, 13, 29, 59)
NO_DISPOSITION = "No Disposition"
TALK_COUNTS: tuple[str, ...] = ("days_called", "attempts", "successes", "band_under_30", "band_30_60", "band_60_120",
                                "band_over_120")

# Numbers that the teams use for trial submissions.
TEST_NUMBERS: tuple[str, ...] = ("9999999999",)

# Outcomes that do not show a usable conversation with the customer.
UNUSABLE_OUTCOMES: tuple[str, ...] = ("Busy", "Wrong No", "Switched Off", "Ringing", "DND", "Duplicate",
                                      "Out of Area", "Test Lead")


def lead_windows(daily: DataFrame, call_days: int = CALL_DAYS, outcome_days: int = OUTCOME_DAYS) -> DataFrame:
    """Follow-up window ends of each daily lead.

    The window per phone holds one row per lead day, so its size is bounded by
    the number of days, not by the phone's record count.
    """
    w = Window.partitionBy("phone").orderBy("lead_date")
    out = (daily.select("phone", "lead_date", "lead_ts")
                .withColumn("next_lead", F.lead("lead_date").over(w))
                .withColumn("prev_lead", F.lag("lead_date").over(w)))
    out = (out.withColumn("call_end", F.least("next_lead", F.date_add("lead_date", call_days)))
              .withColumn("outcome_end", F.least("next_lead", F.date_add("lead_date", outcome_days))))
    prev_end = F.lag("call_end").over(w)
    prev_oend = F.lag("outcome_end").over(w)
    return out.withColumn("prev_call_end", prev_end).withColumn("prev_outcome_end", prev_oend)


def unify_outcomes(outcomes: DataFrame, ranks: DataFrame) -> DataFrame:
    """Outcome records with priority and labels (case-insensitive match)."""
    o = outcomes.dropDuplicates(["outcome_id"]).withColumn("phone", phone_key("phone"))
    o = o.filter(F.col("phone").isNotNull()).withColumn("_key", F.lower(F.trim("outcome")))
    r = ranks.withColumn("_key", F.lower(F.trim("outcome")))
    r = first_per_key(r, ["_key"], [("priority", "desc"), ("sub_outcome", "asc")],
                      ["priority", "status", "sub_outcome"])
    r = r.select("_key", "priority", F.col("status").alias("rank_status"),
                 F.col("sub_outcome").alias("rank_sub_outcome"))
    out = o.join(r, "_key", "left")
    return out.select("outcome_id", "log", "phone", "call_ts", "outcome",
                      F.coalesce("priority", F.lit(0)).alias("priority"),
                      "rank_status", "rank_sub_outcome", "agent")


def _owners(windows: DataFrame, day_rows: DataFrame, end_col: str, prev_end_col: str,
            split_col: str | None = None) -> DataFrame:
    """Attach to each (phone, day) row the leads whose window holds that day.

    ``day_rows`` has ``phone`` and ``d``.  The latest lead on or before ``d``
    owns the day if ``d`` is within its window; when that lead is on ``d``
    itself, the previous lead also owns the day if its window reaches ``d``.
    With ``split_col`` (a boolean "after the day's lead"), rows before the
    day's lead go to the previous lead only.
    """
    keys = day_rows.select("phone", "d").distinct()
    m = asof_join(keys, windows, "phone", "phone", "d", "lead_date",
                  [F.col("lead_date"), F.col(end_col).alias("end"), F.col("prev_lead"),
                   F.col(prev_end_col).alias("prev_end")], out="w")
    j = day_rows.join(m, ["phone", "d"])
    on_lead_day = F.col("d") == F.col("w.lead_date")
    own_current = F.col("d") <= F.col("w.end")
    if split_col is not None:
        own_current = own_current & (~on_lead_day | F.col(split_col))
    own_prev = on_lead_day & F.col("w.prev_lead").isNotNull() & (F.col("d") <= F.col("w.prev_end"))
    owners = F.filter(F.array(F.when(own_current, F.col("w.lead_date")),
                              F.when(own_prev, F.col("w.prev_lead"))), lambda x: x.isNotNull())
    return j.withColumn("owner", F.explode(owners)).drop("w")


def best_outcome(windows: DataFrame, outcomes: DataFrame,
                 horizons: Sequence[int] = OUTCOME_HORIZONS) -> DataFrame:
    """Highest-priority outcome of each lead, overall and per horizon.

    Ties go to the latest call, then the largest outcome id.  Leads without
    outcomes keep a row with nulls.
    """
    s = F.struct("priority", "call_ts", "outcome_id", "outcome")
    daily = (outcomes.withColumn("d", F.to_date("call_ts"))
                     .groupBy("phone", "d").agg(F.max(s).alias("s")))
    owned = _owners(windows, daily, "outcome_end", "prev_outcome_end")
    lead = F.col("owner")
    aggs = [F.max("s").alias("best_s"),
            F.max(F.when(F.col("d") == lead, F.col("s"))).alias("day0_s"),
            F.max(F.when(week_start("d") == week_start(lead), F.col("s"))).alias("week_s")]
    aggs += [F.max(F.when(F.col("d") <= F.date_add(lead, n), F.col("s"))).alias(f"d{n}_s") for n in horizons]
    per_lead = owned.groupBy("phone", F.col("owner").alias("lead_date")).agg(*aggs)
    out = windows.select("phone", "lead_date").join(per_lead, ["phone", "lead_date"], "left")
    return out.select("phone", "lead_date", F.col("best_s.outcome").alias("best"),
                      F.col("best_s.priority").alias("best_priority"),
                      F.col("day0_s.outcome").alias("day0"), F.col("week_s.outcome").alias("week"),
                      *[F.col(f"d{n}_s.outcome").alias(f"d{n}") for n in horizons])


def normalized_calls(calls: DataFrame) -> DataFrame:
    return calls.withColumn("phone", phone_key("phone")).filter(F.col("phone").isNotNull())


def call_effort(windows: DataFrame, calls: DataFrame) -> DataFrame:
    """Calling effort from each lead's time to its call window end."""
    c = normalized_calls(calls).withColumn("d", F.to_date("call_ts"))
    today = windows.select("phone", F.col("lead_date").alias("d"), F.col("lead_ts").alias("_lts"))
    c = c.join(today, ["phone", "d"], "left").withColumn(
        "after", F.coalesce(F.col("call_ts") >= F.col("_lts"), F.lit(False)))
    per_day = c.groupBy("phone", "d", "after").agg(
        F.count(F.lit(1)).alias("n"), F.sum("attempts").alias("attempts"),
        F.sum("duration_s").alias("duration"), F.sum("talk_s").alias("talk"),
        F.sum(flag(F.lower(F.trim("status")) == "answered")).alias("connects"),
        F.min("call_ts").alias("first_call"), F.max("call_ts").alias("last_call"))
    owned = _owners(windows, per_day, "call_end", "prev_call_end", split_col="after")
    agg = owned.groupBy("phone", F.col("owner").alias("lead_date")).agg(
        F.sum("n").alias("calls"), F.sum("attempts").alias("attempts"),
        F.sum("duration").alias("duration"), F.sum("talk").alias("talk"),
        F.sum("connects").alias("connects"), F.min("first_call").alias("first_call"),
        F.max("last_call").alias("last_call"))
    out = agg.join(windows.select("phone", "lead_date", "lead_ts"), ["phone", "lead_date"])
    return out.select(
        "phone", "lead_date", "calls", F.col("attempts").cast("bigint").alias("attempts"),
        F.col("duration").cast("bigint").alias("duration"), F.col("talk").cast("bigint").alias("talk"),
        (F.col("talk") / F.col("calls")).cast("bigint").alias("mean_talk"),
        F.col("connects").cast("bigint").alias("connects"), "first_call", "last_call",
        seconds_between("lead_ts", "first_call").alias("tat_s"),
        flag(F.to_date("first_call") == F.col("lead_date")).alias("same_day"))


def first_response(daily: DataFrame, calls: DataFrame) -> DataFrame:
    """Minutes from each lead to the first call at or after it, without limit."""
    c = normalized_calls(calls).withColumn("d", F.to_date("call_ts"))
    leads = daily.select("phone", "lead_date", "lead_ts")
    same_day = (c.join(leads, (c.phone == leads.phone) & (c.d == leads.lead_date)
                       & (c.call_ts >= leads.lead_ts))
                  .groupBy(leads.phone, leads.lead_date).agg(F.min("call_ts").alias("_same")))
    later_days = c.groupBy("phone", "d").agg(F.min("call_ts").alias("first_ts"))
    nxt = asof_join(leads.select("phone", "lead_date"), later_days, "phone", "phone", "lead_date", "d",
                    [F.col("first_ts")], out="m", direction="forward", strict=True)
    out = (leads.join(same_day, ["phone", "lead_date"], "left")
                .join(nxt, ["phone", "lead_date"], "left"))
    fc = F.coalesce("_same", F.col("m.first_ts"))
    return out.select("phone", "lead_date", "lead_ts", fc.alias("first_call"),
                      minutes_crossed("lead_ts", fc).alias("tat_min"), flag(fc.isNotNull()).alias("called"))


def talk_profile(daily: DataFrame, calls: DataFrame, fast_seconds: int = 300) -> DataFrame:
    """Per phone with leads: days called, attempts, successes, talk bands, fast first call.

    The bands overlap at 60 and 120 seconds, matching how the call team has
    always counted them.
    """
    phones = daily.groupBy("phone").agg(F.min("lead_ts").alias("first_lead_ts"))
    per_day = _talk_by_day(normalized_calls(calls).join(phones.select("phone"), "phone", "left_semi"))
    out = per_day.groupBy("phone").agg(*_talk_totals()).join(phones, "phone")
    return out.select("phone", *[F.col(c).cast("bigint").alias(c) for c in TALK_COUNTS],
                      flag(seconds_between("first_lead_ts", "first_call") < fast_seconds).alias("fast_tat"))


def _talk_by_day(calls: DataFrame) -> DataFrame:
    t = F.col("talk_s")
    return calls.groupBy("phone", F.to_date("call_ts").alias("d")).agg(
        F.count(F.lit(1)).alias("n"), F.sum(flag(t > 0)).alias("ok"),
        F.sum(flag(t.between(1, 29))).alias("b1"), F.sum(flag(t.between(30, 60))).alias("b2"),
        F.sum(flag(t.between(60, 120))).alias("b3"), F.sum(flag(t > 120)).alias("b4"),
        F.min("call_ts").alias("first_call"))


def _talk_totals() -> list[Column]:
    sums = zip(TALK_COUNTS[1:], ("n", "ok", "b1", "b2", "b3", "b4"))
    return [F.count(F.lit(1)).alias("days_called"), *(F.sum(c).alias(name) for name, c in sums),
            F.min("first_call").alias("first_call")]


def unconverted_week(funnel: DataFrame, calls: DataFrame, test_numbers: Sequence[str] = TEST_NUMBERS,
                     fast_seconds: int = 300) -> DataFrame:
    """Calls in the Monday-to-Sunday week of each lead that has neither a schedule nor a loan.

    Shows which open leads were called too little or never.  Calls earlier in
    the week than the lead count too, so ``tat_s`` can be negative.
    """
    leads = funnel.filter((F.col("sch") == 0) & (F.col("txn") == 0) & ~F.col("phone").isin(*test_numbers)).select(
        "phone", "lead_date", "lead_ts", week_start("lead_date").alias("week"))
    weeks = _talk_by_day(normalized_calls(calls)).groupBy("phone", week_start("d").alias("week")).agg(*_talk_totals())
    out = leads.join(weeks, ["phone", "week"], "left").withColumn("tat_s", seconds_between("lead_ts", "first_call"))
    return out.select("phone", "lead_date", flag(F.col("days_called") > 0).alias("called"),
                      *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in TALK_COUNTS],
                      "first_call", "tat_s", flag(F.col("tat_s") < fast_seconds).alias("fast_tat"))


def latest_outcome(daily: DataFrame, outcomes: DataFrame, default: str = NO_DISPOSITION) -> DataFrame:
    """Latest recorded outcome per phone, attached to leads on or before it."""
    o = outcomes.filter(F.col("outcome").isNotNull())
    last = first_per_key(o, ["phone"], [("call_ts", "desc"), ("outcome_id", "desc")], ["outcome", "call_ts"])
    out = daily.select("phone", "lead_date").join(last, "phone", "left")
    ok = F.col("lead_date") <= F.to_date("call_ts")
    return out.select("phone", "lead_date",
                      F.when(ok, F.col("outcome")).otherwise(F.lit(default)).alias("outcome"),
                      F.when(ok, F.col("call_ts")).alias("outcome_ts"))


def funnel_with_calls(funnel: DataFrame, best: DataFrame, effort: DataFrame) -> DataFrame:
    """Lead funnel with best outcomes, effort and coverage flags."""
    b = best.select("phone", "lead_date", "best", "best_priority")
    e = effort.select("phone", "lead_date", "calls", "connects", "tat_s", "first_call",
                      F.lit(1).alias("_called"))
    out = funnel.join(b, ["phone", "lead_date"], "left").join(e, ["phone", "lead_date"], "left")
    has_outcome = flag(F.col("best").isNotNull())
    has_call = flag(F.col("_called").isNotNull())
    return out.withColumn("has_outcome", has_outcome).withColumn("has_call", has_call) \
              .withColumn("called", F.greatest("has_outcome", "has_call")).drop("_called")
