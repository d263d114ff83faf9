"""Conversions and their attribution to leads and touches.

Events are appointment requests (``requests``), schedules and completed loan
visits.  Several attribution rules coexist and are kept apart:

* last touch: a conversion goes to the phone's latest lead on or before it;
* priority first touch: the best-priority, oldest marketing touch in a
  look-back window, with a lifetime fallback;
* campaign as-of: the campaign of the latest lead on any of the event's phones.

Every as-of runs on one row per phone and day (see ``temporal``), so a phone
with very many records never forms one huge window partition.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from leadlens.functions.amounts import parse_money
from leadlens.functions.dates import iso_week_key
from leadlens.functions.phones import phone_array, phone_key, with_packed_phones
from leadlens.operators.ranking import first_per_key, flag
from leadlens.operators.temporal import asof_join

# Events credited to no lead get these stand-in dates in the funnel.
NO_EVENT_DATE = dt.date(2000, 1, 1)
NO_PREVIOUS_LOAN = dt.date(1900, 1, 1)
NOT_MAPPED = "not mapped"
MISSING_TRACKER_SOURCE = "missing in source tracker"

# Loan amounts at or above this are data-entry errors.
MAX_LOAN_AMOUNT = 100_000_000

# Touch sources that count as paid marketing (priority 1); all others are 2.
PRIORITY_SOURCE_PARTS: tuple[str, ...] = ("goog", "fb", "acebook", "web", "you", "generic", "brand")


def _norm(c: str):
    return F.lower(F.trim(F.col(c)))


def completed_visits(visits: DataFrame) -> DataFrame:
    """Completed loan visits with phone keys for both customer phones."""
    return (visits.filter(_norm("status") == "completed")
                  .withColumn("phone", phone_key("phone"))
                  .withColumn("alt_phone", phone_key("alt_phone")))


def clean_amounts(visits: DataFrame, max_amount=MAX_LOAN_AMOUNT) -> DataFrame:
    """Daily completed loan amounts per phone pair and loan type."""
    v = completed_visits(visits).filter(F.col("phone").isNotNull())
    v = v.withColumn("amount", parse_money("amount_raw"))
    v = v.filter(F.col("amount").isNotNull() & (F.col("amount") < F.lit(max_amount)))
    v = v.withColumn("loan_type", _norm("loan_type"))
    return (v.groupBy("phone", "alt_phone", "visit_date", "loan_type")
             .agg(F.sum("amount").cast("decimal(18,2)").alias("amount"),
                  F.count(F.lit(1)).alias("n_visits")))


def scheduled_requests(requests: DataFrame) -> DataFrame:
    """Requests in status scheduled with their phones and date."""
    s = requests.filter(_norm("status") == "scheduled")
    s = with_packed_phones(s, "phone_raw")
    return s.select("request_id", "phone1", "phone2", F.to_date("created_at").alias("sch_date"),
                    _norm("loan_type").alias("loan_type"), "source", "amount", "scheduled_for",
                    "created_at")


def request_phones(requests: DataFrame) -> DataFrame:
    """One row per request and extracted phone position."""
    r = with_packed_phones(requests, "phone_raw")
    one = r.select("request_id", F.lit(1).alias("position"), F.col("phone1").alias("phone"))
    two = r.select("request_id", F.lit(2).alias("position"), F.col("phone2").alias("phone"))
    return one.unionByName(two).filter(F.col("phone").isNotNull())


def last_touch(leads: DataFrame, events: DataFrame) -> DataFrame:
    """Credit events to the latest lead day on or before them, per phone.

    ``events`` has ``phone``, ``alt_phone``, ``event_date``, ``event_type`` and
    ``amount``.  Each distinct phone of an event credits that phone's latest
    lead on or before the event's date, so an event with two phones can
    credit two leads.  A lead keeps its earliest credited event (ties: phone,
    alt phone, type).  Events with no earlier lead vanish.
    """
    ev = events.withColumn("match_phone", F.explode(phone_array("phone", "alt_phone")))
    keys = ev.select(F.col("match_phone").alias("phone"), "event_date").distinct()
    lead_days = leads.select("phone", "lead_date").distinct()
    credited = asof_join(keys, lead_days, "phone", "phone", "event_date", "lead_date",
                         [F.col("lead_date")], out="m")
    credited = credited.select(F.col("phone").alias("match_phone"), "event_date",
                               F.col("m.lead_date").alias("lead_date")).filter(F.col("lead_date").isNotNull())
    joined = ev.join(credited, ["match_phone", "event_date"])
    best = first_per_key(joined, ["match_phone", "lead_date"],
                         [("event_date", "asc"), ("phone", "asc"), ("alt_phone", "asc"),
                          ("event_type", "asc")], ["event_date", "event_type", "amount"])
    return best.select(F.col("match_phone").alias("phone"), "lead_date",
                       F.col("event_date").alias("txn_date"), F.col("event_type").alias("txn_type"),
                       "amount")


def loan_events(daily_txns: DataFrame) -> DataFrame:
    return daily_txns.select("phone", "alt_phone", F.col("visit_date").alias("event_date"),
                             F.col("loan_type").alias("event_type"), "amount")


def schedule_events(requests: DataFrame) -> DataFrame:
    s = scheduled_requests(requests)
    return s.select(F.col("phone1").alias("phone"), F.col("phone2").alias("alt_phone"),
                    F.col("sch_date").alias("event_date"), F.col("loan_type").alias("event_type"),
                    F.col("amount").cast("decimal(18,2)").alias("amount")).filter(F.col("phone").isNotNull())


def funnel_lead_level(daily: DataFrame, sch_credit: DataFrame, txn_credit: DataFrame) -> DataFrame:
    """Each daily lead with its last-touch schedule and loan."""
    s = sch_credit.select("phone", "lead_date", F.col("txn_date").alias("_sch_date"))
    t = txn_credit.select("phone", "lead_date", F.col("txn_date").alias("_txn_date"),
                          F.col("txn_type").alias("txn_type"), "amount")
    out = daily.join(s, ["phone", "lead_date"], "left").join(t, ["phone", "lead_date"], "left")
    none = F.lit(NO_EVENT_DATE)
    return out.select(
        "phone", "lead_date", "lead_source",
        flag(F.col("_sch_date").isNotNull()).alias("sch"),
        F.coalesce("_sch_date", none).alias("sch_date"),
        flag(F.col("_txn_date").isNotNull()).alias("txn"),
        F.coalesce("_txn_date", none).alias("txn_date"),
        "txn_type", "amount",
        iso_week_key("lead_date").alias("lead_week"),
        *[c for c in daily.columns if c not in ("phone", "lead_date", "lead_source")])


def first_loans(visits: DataFrame) -> DataFrame:
    """Date of each phone's first completed loan."""
    return (completed_visits(visits).filter(F.col("phone").isNotNull())
            .groupBy("phone").agg(F.min("visit_date").alias("first_loan_date")))


def customer_new_repeat(daily: DataFrame, visits: DataFrame) -> DataFrame:
    """Repeat only if the phone's first completed loan is strictly before the lead."""
    out = daily.select("phone", "lead_date").join(first_loans(visits), "phone", "left")
    return out.withColumn("customer_type", F.when(F.col("first_loan_date") < F.col("lead_date"), "Repeat")
                          .otherwise("New"))


def funnel_staging(events: DataFrame, requests: DataFrame, visits: DataFrame,
                   carry: Sequence[str] = ()) -> DataFrame:
    """Every lead-to-request and request-to-loan path.

    A lead record pairs with every request of its phone made on or after its
    day, and a request with every completed loan of its phone on or after the
    request day.  Rows multiply by design: the output is the path table.
    The joins are equi-joins on the phone with a residual date condition.
    ``carry`` names lead columns passed through to every path of the lead.
    """
    e = events.filter(F.col("phone").isNotNull()).select("record_id", "phone", "lead_date", *carry)
    rp = request_phones(requests).join(
        requests.select("request_id", F.to_date("created_at").alias("request_date"),
                        F.col("status").alias("request_status"), "preferred_date"), "request_id")
    lr = e.join(rp.select("phone", "request_id", "request_date", "request_status", "preferred_date"),
                (e.phone == rp.phone) & (rp.request_date >= e.lead_date), "left").drop(rp.phone)
    loans = completed_visits(visits)
    lp = (loans.select("txn_id", "visit_date", F.explode(phone_array("phone", "alt_phone")).alias("phone"))
               .distinct())
    req_ph = rp.select("request_id", F.col("phone").alias("req_phone"), "request_date").distinct()
    rl = (req_ph.join(lp, (req_ph.req_phone == lp.phone) & (lp.visit_date >= req_ph.request_date))
                .select("request_id", "phone", "txn_id", "visit_date").distinct())
    out = lr.join(rl, ["request_id", "phone"], "left")
    return out.select("record_id", *carry, "phone", "lead_date", "request_id", "request_date",
                      "request_status", "txn_id", "visit_date", "preferred_date")


def latest_pushed_lead(events: DataFrame, requests: DataFrame) -> DataFrame:
    """Per phone, the latest request that follows a lead, and the latest lead on or before it.

    Picks the request first, so no lead-to-request paths are built.
    """
    e = events.filter(F.col("phone").isNotNull()).select("phone", "lead_date", "record_id")
    r = request_phones(requests).join(
        requests.select("request_id", F.to_date("created_at").alias("request_date"), "preferred_date"), "request_id")
    r = r.join(e.groupBy("phone").agg(F.min("lead_date").alias("_first")), "phone").filter("request_date >= _first")
    last = first_per_key(r, ["phone"], [("request_date", "desc"), ("request_id", "desc")],
                         ["request_id", "request_date", "preferred_date"])
    pushed = e.join(last, "phone").filter("lead_date <= request_date")
    return first_per_key(pushed, ["phone"], [("lead_date", "desc"), ("record_id", "desc")])


# ---------------------------------------------------------------- touches


def touch_pool(form_events: DataFrame, call_leads: DataFrame) -> DataFrame:
    """Marketing (form) and sales (call) touches with a source priority."""
    forms = form_events.filter(F.col("phone").isNotNull()).select(
        F.lit("form").alias("origin"), F.col("record_id").alias("touch_id"), "phone",
        F.col("lead_ts").alias("touch_ts"), F.lower(F.trim("lead_source")).alias("touch_source"))
    calls = call_leads.select(
        F.lit("call").alias("origin"), F.col("call_id").alias("touch_id"), "phone",
        F.col("lead_ts").alias("touch_ts"), F.lower(F.trim("lead_source")).alias("touch_source"))
    pool = forms.unionByName(calls)
    paid = None
    for part in PRIORITY_SOURCE_PARTS:
        hit = F.col("touch_source").contains(part)
        paid = hit if paid is None else (paid | hit)
    return pool.withColumn("priority", F.when(paid, 1).otherwise(2))


def _touch_struct():
    return F.struct("priority", "touch_ts", "origin", "touch_id", "touch_source")


def touch_candidates(event_keys: DataFrame, touches: DataFrame, days: int) -> DataFrame:
    """Best touch per (phone, event_date) within ``days`` and over all time.

    Touches are first reduced to the best one per phone and day (priority,
    then oldest time, origin, id).  A window over one row per phone-day then
    takes the minimum over the last ``days`` days (a bounded range frame) and
    over all earlier days (a running frame).
    """
    daily = (touches.withColumn("d", F.to_date("touch_ts"))
                    .groupBy("phone", "d").agg(F.min(_touch_struct()).alias("t")))
    keys = event_keys.select("phone", F.col("event_date").alias("d")).distinct()
    u = (daily.select("phone", "d", "t", F.lit(0).alias("_side"))
              .unionByName(keys.select("phone", "d", F.lit(None).cast(daily.schema["t"].dataType).alias("t"),
                                       F.lit(1).alias("_side"))))
    u = u.withColumn("_dn", F.unix_date("d"))
    base = Window.partitionBy("phone").orderBy("_dn")
    recent = base.rangeBetween(-days, 0)
    ever = base.rangeBetween(Window.unboundedPreceding, 0)
    return (u.withColumn("recent", F.min("t").over(recent))
             .withColumn("ever", F.min("t").over(ever))
             .filter(F.col("_side") == 1)
             .select("phone", F.col("d").alias("event_date"), "recent", "ever"))


def priority_first_touch(events: DataFrame, touches: DataFrame, days: int = 60,
                         id_col: str = "txn_id", date_col: str = "visit_date",
                         lifetime_phones: Sequence[str] | None = None) -> DataFrame:
    """Source of each event by best-priority, oldest touch.

    ``events`` has ``id_col``, ``date_col``, ``phones`` (array) and
    ``event_source``.  The window pass looks ``days`` back on all phones; the
    lifetime pass looks at all earlier touches of ``lifetime_phones`` (an
    array column name; default all phones).  Returns the window choice and the
    lifetime choice as structs, plus the OPS flag.
    """
    ev = events.select(id_col, date_col, "phones", "event_source",
                       F.col(lifetime_phones).alias("_lp") if lifetime_phones else F.col("phones").alias("_lp"))
    exploded = ev.select(id_col, date_col, "_lp", F.explode("phones").alias("phone"))
    keys = exploded.select("phone", F.col(date_col).alias("event_date"))
    cand = touch_candidates(keys, touches, days)
    j = exploded.join(cand, (exploded.phone == cand.phone) & (exploded[date_col] == cand.event_date))
    best = j.groupBy(id_col).agg(
        F.min("recent").alias("recent"),
        F.min(F.when(F.array_contains("_lp", exploded.phone), F.col("ever"))).alias("ever"))
    return ev.join(best, id_col, "left")


def window_source():
    """Source of the best in-window touch; ``OPS`` for an ops event with no touch at all."""
    ops = F.lower(F.trim("event_source")) == "ops"
    return F.when(F.col("recent").isNotNull(), F.col("recent.touch_source")).when(ops, F.lit("OPS"))


def attr_priority_first_touch(loans: DataFrame, touches: DataFrame, days: int = 60) -> DataFrame:
    """Each completed loan's source from its touches in the last ``days`` days."""
    scored = priority_first_touch(loans, touches, days)
    return scored.select(
        "txn_id", "visit_date", window_source().alias("lead_source"),
        F.col("recent.touch_ts").alias("touch_ts"),
        F.col("recent.priority").alias("touch_priority"),
        "ever")


def lifetime_fallback(scored: DataFrame, id_col: str, date_col: str,
                      allow: Sequence[str] = ()) -> DataFrame:
    """Give sourceless events their best touch of any age, if trusted."""
    has = F.col("lead_source").isNotNull()
    trusted = (F.col("ever.priority") == 1)
    if allow:
        trusted = trusted | F.col("ever.touch_source").isin(*allow)
    fallback = F.when(trusted, F.col("ever.touch_source"))
    return scored.select(id_col, date_col,
                         F.when(has, F.col("lead_source")).otherwise(fallback).alias("lead_source"),
                         flag(has).alias("in_window"))


def loan_touch_events(visits: DataFrame) -> DataFrame:
    """Completed loans as events for touch attribution (one per txn id)."""
    v = completed_visits(visits)
    return v.select("txn_id", "visit_date", phone_array("phone", "alt_phone").alias("phones"),
                    F.col("source").alias("event_source"))


def schedule_touch_events(requests: DataFrame) -> DataFrame:
    s = scheduled_requests(requests)
    return s.select("request_id", "sch_date", phone_array("phone1", "phone2").alias("phones"),
                    phone_array("phone1").alias("first_phone"), F.col("source").alias("event_source"))


def validated_source(visits: DataFrame, default: str = MISSING_TRACKER_SOURCE) -> DataFrame:
    """Alphabetically first tracker source of each loan (binary order)."""
    first = F.array_min(F.filter("tracker_sources", lambda x: x.isNotNull()))
    return visits.select("txn_id", F.coalesce(first, F.lit(default)).alias("validated_source")).dropDuplicates(["txn_id"])


# ---------------------------------------------------------------- campaigns of events


def schedule_cycle_dedup(requests: DataFrame, visits: DataFrame) -> DataFrame:
    """First schedule per phone, loan type and loan cycle.

    A cycle ends at a completed loan: each schedule's ``prev_loan`` is the
    phone's latest completed visit strictly before it.
    """
    s = scheduled_requests(requests).filter(F.col("phone1").isNotNull())
    s = s.select("request_id", F.col("phone1").alias("phone"), "loan_type", "sch_date")
    loans = completed_visits(visits).filter(F.col("phone").isNotNull()).select("phone", "visit_date").distinct()
    keys = s.select("phone", "sch_date").distinct()
    prev = asof_join(keys, loans, "phone", "phone", "sch_date", "visit_date",
                     [F.col("visit_date")], out="m", strict=True)
    prev = prev.select("phone", "sch_date", F.col("m.visit_date").alias("prev_loan"))
    s = s.join(prev, ["phone", "sch_date"])
    return first_per_key(s, ["phone", "loan_type", "prev_loan"], [("sch_date", "asc"), ("request_id", "asc")],
                         ["request_id", "sch_date"]).select("request_id", "phone", "loan_type", "sch_date", "prev_loan")


def latest_lead_on_phones(event_phones: DataFrame, leads: DataFrame, keys: Sequence[str],
                          payload: Sequence[str]) -> DataFrame:
    """Latest lead on or before each event on any of its phones.

    ``event_phones`` has ``keys``, ``match_phone`` and ``event_date``; ``leads``
    has ``phone``, ``lead_date`` and ``payload``.  Ties between phones go to
    the smallest phone.
    """
    lookup = event_phones.select(F.col("match_phone").alias("phone"), "event_date").distinct()
    lead_rows = leads.select("phone", "lead_date", *payload)
    m = asof_join(lookup, lead_rows, "phone", "phone", "event_date", "lead_date",
                  [F.col("lead_date"), F.col("phone").alias("lead_phone"), *[F.col(p) for p in payload]], out="m")
    m = m.select(F.col("phone").alias("match_phone"), "event_date", "m")
    j = event_phones.join(m, ["match_phone", "event_date"]).filter(F.col("m").isNotNull())
    j = j.select(*keys, F.col("m.lead_date").alias("lead_date"), F.col("m.lead_phone").alias("lead_phone"),
                 *[F.col(f"m.{p}").alias(p) for p in payload])
    return first_per_key(j, keys, [("lead_date", "desc"), ("lead_phone", "asc")],
                         ["lead_date", "lead_phone", *payload])


def attr_schedule_campaign(requests: DataFrame, leads_with_bucket: DataFrame) -> DataFrame:
    """Campaign of the latest lead on or before each schedule, on any of its phones."""
    s = scheduled_requests(requests).filter(F.col("phone1").isNotNull())
    ph = s.select(F.col("phone1").alias("phone"), "sch_date",
                  F.explode(phone_array("phone1", "phone2")).alias("match_phone"))
    ph = ph.withColumn("event_date", F.col("sch_date")).distinct()
    best = latest_lead_on_phones(ph, leads_with_bucket, ["phone", "sch_date"], ["campaign", "bucket"])
    keys = s.select(F.col("phone1").alias("phone"), "sch_date").distinct()
    out = keys.join(best, ["phone", "sch_date"], "left")
    mapped = F.col("lead_date").isNotNull()
    return out.select("phone", "sch_date", "lead_date",
                      F.when(mapped, F.col("campaign")).otherwise(F.lit(NOT_MAPPED)).alias("campaign"),
                      F.when(mapped, F.col("bucket")).otherwise(F.lit(NOT_MAPPED)).alias("bucket"),
                      flag(mapped).alias("mapped"))


def attr_txn_campaign(visits: DataFrame, leads_with_bucket: DataFrame) -> DataFrame:
    """Per completed loan: campaign of the latest lead, first lead, previous loan, week."""
    loans = completed_visits(visits).filter(F.col("phone").isNotNull()).dropDuplicates(["txn_id"])
    days = loans.select("phone", "visit_date").distinct()
    prev = days.withColumn("prev_loan", F.lag("visit_date").over(Window.partitionBy("phone").orderBy("visit_date")))
    ph = loans.select("txn_id", "visit_date", F.explode(phone_array("phone", "alt_phone")).alias("match_phone"))
    ph = ph.withColumn("event_date", F.col("visit_date"))
    best = latest_lead_on_phones(ph, leads_with_bucket, ["txn_id"], ["campaign", "bucket"])
    first_lead = leads_with_bucket.groupBy("phone").agg(F.min("lead_date").alias("_first"))
    fl = (ph.join(first_lead, ph.match_phone == first_lead.phone).groupBy("txn_id")
            .agg(F.min("_first").alias("first_lead")))
    out = (loans.select("txn_id", "phone", "visit_date")
                .join(prev, ["phone", "visit_date"], "left")
                .join(best.select("txn_id", "lead_date", "campaign", "bucket"), "txn_id", "left")
                .join(fl, "txn_id", "left"))
    mapped = F.col("lead_date").isNotNull()
    return out.select(
        "txn_id", "phone", "visit_date",
        F.coalesce("prev_loan", F.lit(NO_PREVIOUS_LOAN)).alias("prev_loan"),
        "lead_date", "first_lead",
        F.when(mapped, F.col("campaign")).otherwise(F.lit(NOT_MAPPED)).alias("campaign"),
        F.when(mapped, F.col("bucket")).otherwise(F.lit(NOT_MAPPED)).alias("bucket"),
        iso_week_key("visit_date").alias("txn_week"))
