"""Funnel, cohort, experiment and audience reports.

Reports aggregate lead-level tables.  Distinct counts of phones are written
as sums of per-lead flags wherever the grouping key already includes the
lead day (a phone has one lead per day), which avoids the row expansion
Spark needs for several distinct aggregates in one pass.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadlens.functions.cities import normalize_city
from leadlens.functions.dates import iso_week_key, month_key, week_start, weekday_sunday0
from leadlens.functions.phones import phone_key
from leadlens.operators.attribution import completed_visits, request_phones
from leadlens.operators.calls import UNUSABLE_OUTCOMES
from leadlens.operators.ranking import first_per_key, flag
from leadlens.operators.temporal import asof_join

# City codes that mean the lender does not serve the lead's city.
UNSERVED_CITY_CODES: tuple[str, ...] = ("others", "other", "oth", "0")


def _lit_date(d):
    return F.lit(d if isinstance(d, dt.date) else dt.date.fromisoformat(str(d)))


def affiliate_funnel(affiliates: DataFrame, funnel_calls: DataFrame,
                     unusable: Sequence[str] = UNUSABLE_OUTCOMES) -> DataFrame:
    """Affiliate funnel by source, campaign, day, month, week and city code."""
    a = affiliates.select("phone", "lead_date", "lead_source", "campaign", "city_code", "max_cta_id")
    f = funnel_calls.select("phone", "lead_date", "sch", "txn", "txn_type", "best", "called")
    j = a.join(f, ["phone", "lead_date"])
    intent2 = F.col("max_cta_id") == 2
    served = intent2 & F.col("city_code").isNotNull() & ~F.lower(F.col("city_code")).isin(*UNSERVED_CITY_CODES)
    usable = served & F.col("best").isNotNull() & ~F.lower(F.trim("best")).isin(*[u.lower() for u in unusable])
    t = F.lower(F.trim("txn_type"))
    out = j.groupBy("lead_source", "campaign", "lead_date", month_key("lead_date").alias("month"),
                    iso_week_key("lead_date").alias("lead_week"), "city_code").agg(
        F.count(F.lit(1)).alias("leads"), F.sum(flag(intent2)).alias("intent2"),
        F.sum(flag(served)).alias("served"), F.sum(flag(usable)).alias("usable"),
        F.sum(flag(F.col("called") == 1)).alias("called"), F.sum("sch").alias("sch"), F.sum("txn").alias("txn"),
        F.sum(flag((F.col("txn") == 1) & (t == "fresh"))).alias("txn_fresh"),
        F.sum(flag((F.col("txn") == 1) & (t == "takeover"))).alias("txn_takeover"))
    return out.select("lead_source", "campaign", "lead_date", "month", "lead_week", "city_code",
                      *[F.col(c).cast("bigint").alias(c) for c in
                        ("leads", "intent2", "served", "usable", "called", "sch", "txn", "txn_fresh", "txn_takeover")])


def cohort_calendar(funnel_bucket: DataFrame) -> DataFrame:
    """Conversions on the lead's date beside conversions on their own date."""
    f = funnel_bucket
    ce = f.groupBy("bucket", F.col("lead_date").alias("d")).agg(
        F.count_distinct("phone").alias("leads"), F.sum("sch").cast("bigint").alias("sch_ce"),
        F.sum("txn").cast("bigint").alias("txn_ce"))
    sch = f.filter(F.col("sch") == 1).groupBy("bucket", F.col("sch_date").alias("d")).agg(
        F.count(F.lit(1)).alias("sch_bd"))
    txn = f.filter(F.col("txn") == 1).groupBy("bucket", F.col("txn_date").alias("d")).agg(
        F.count(F.lit(1)).alias("txn_bd"))
    key = [ce.bucket.eqNullSafe(sch.bucket) & (ce.d == sch.d)]
    out = ce.join(sch, key, "left").select(ce["*"], sch.sch_bd)
    out = out.join(txn, out.bucket.eqNullSafe(txn.bucket) & (out.d == txn.d), "left").select(out["*"], txn.txn_bd)
    return out.select("bucket", "d", "leads", "sch_ce", "txn_ce",
                      F.coalesce("sch_bd", F.lit(0)).cast("bigint").alias("sch_bd"),
                      F.coalesce("txn_bd", F.lit(0)).cast("bigint").alias("txn_bd"))


def conversion_speed(funnel: DataFrame, customer_type: DataFrame) -> DataFrame:
    """Schedules and loans by city, source and day: calendar, cohort, same day, same week.

    A lead counts on its own day, and its schedule and loan on theirs.
    """
    f = (funnel.join(customer_type.select("phone", "lead_date", "customer_type"), ["phone", "lead_date"], "left")
               .withColumn("city_name", normalize_city("city")))
    sch, txn = F.col("sch") == 1, F.col("txn") == 1
    days = F.array_compact(F.array(
        F.struct(F.lit("lead").alias("kind"), F.col("lead_date").alias("d")),
        F.when(sch, F.struct(F.lit("sch").alias("kind"), F.col("sch_date").alias("d"))),
        F.when(txn, F.struct(F.lit("txn").alias("kind"), F.col("txn_date").alias("d")))))
    rows = f.withColumn("day", F.explode(days))
    lead = F.col("day.kind") == "lead"
    counts = {
        "leads": lead, "sch_on_date": F.col("day.kind") == "sch", "txn_on_date": F.col("day.kind") == "txn",
        "sch_cohort": lead & sch, "txn_cohort": lead & txn,
        "sch_same_day": lead & sch & (F.col("sch_date") == F.col("lead_date")),
        "txn_same_day": lead & txn & (F.col("txn_date") == F.col("lead_date")),
        "sch_same_week": lead & sch & (week_start("sch_date") == week_start("lead_date")),
        "txn_same_week": lead & txn & (week_start("txn_date") == week_start("lead_date")),
        "txn_new": lead & txn & (F.col("customer_type") == "New"),
        "txn_repeat": lead & txn & (F.col("customer_type") == "Repeat"),
    }
    return rows.groupBy(F.col("city_name").alias("city"), "lead_source", F.col("day.d").alias("d")).agg(
        *(F.count_if(counted).alias(name) for name, counted in counts.items()))


def brand_organic(daily_bucket: DataFrame, customer_type: DataFrame, funnel: DataFrame) -> DataFrame:
    """New leads and converters for app, website, organic and brand search by city and day."""
    src = F.lower(F.coalesce("lead_source", F.lit("")))
    bucket = F.lower(F.coalesce("bucket", F.lit("")))
    camp = F.lower(F.coalesce("campaign", F.lit("")))
    category = (F.when(bucket.contains("brand") | camp.contains("brand"), "Brand Search")
                 .when(src.contains("app"), "App").when(src.contains("website"), "Website")
                 .when(src.contains("organic"), "Organic"))
    d = (daily_bucket.withColumn("category", category).filter(F.col("category").isNotNull())
                     .join(customer_type.select("phone", "lead_date", "customer_type"), ["phone", "lead_date"], "left")
                     .join(funnel.select("phone", "lead_date", "txn"), ["phone", "lead_date"], "left"))
    new = F.col("customer_type") == "New"
    return d.groupBy("category", normalize_city("city").alias("city"), "lead_date").agg(
        F.count(F.lit(1)).alias("leads"), F.sum(flag(new)).cast("bigint").alias("new_leads"),
        F.sum(flag(new & (F.col("txn") == 1))).cast("bigint").alias("new_converters"),
        F.sum(flag(F.col("txn") == 1)).cast("bigint").alias("converters"))


def ad_spend(ads: DataFrame) -> DataFrame:
    """Impressions, clicks, spend and call completions per campaign and day."""
    a = ads.dropDuplicates(["ad_id", "date"])
    return a.groupBy("campaign_id", "date").agg(
        F.min(F.lower("campaign_name")).alias("campaign_name"), F.count_distinct("ad_id").alias("ads"),
        F.sum("impressions").alias("impressions"), F.sum("clicks").alias("clicks"),
        F.sum("spend").alias("spend"), F.sum("calls_completed").alias("calls_completed"))


def intraday(events_priority: DataFrame, buckets: DataFrame, as_of, days: int = 36) -> DataFrame:
    """Lead counts for ``as_of`` and the ``days`` before, by hour, channel and city."""
    end = _lit_date(as_of)
    e = events_priority.filter(F.col("phone").isNotNull()
                               & F.col("lead_date").between(F.date_sub(end, days), end))
    leads = first_per_key(e, ["phone", "lead_date"], [("lead_ts", "asc"), ("priority", "asc"), ("record_id", "asc")],
                          ["record_id", "lead_ts", "city"])
    j = leads.join(buckets.select("record_id", "channel_group", "sub_bucket"), "record_id", "left")
    return (j.groupBy("lead_date", F.hour("lead_ts").alias("hour"), weekday_sunday0("lead_date").alias("weekday"),
                      "channel_group", "sub_bucket", normalize_city("city").alias("city"))
             .agg(F.count(F.lit(1)).alias("leads")))


def latest_status(events: DataFrame, requests: DataFrame, visits: DataFrame, start, end) -> DataFrame:
    """Latest lead, schedule and loan per phone in a period, in any time order."""
    lo, hi = _lit_date(start), _lit_date(end)
    e = events.filter(F.col("phone").isNotNull() & F.col("lead_date").between(lo, hi))
    last = first_per_key(e, ["phone"], [("lead_ts", "desc"), ("record_id", "desc")], ["lead_source"])
    last = last.join(e.groupBy("phone").agg(F.max("lead_date").alias("last_lead")), "phone")
    rp = request_phones(requests).join(
        requests.filter(F.lower(F.trim("status")) == "scheduled")
                .select("request_id", F.to_date("created_at").alias("d")), "request_id")
    sch = rp.filter(F.col("d").between(lo, hi)).groupBy("phone").agg(F.max("d").alias("last_sch"))
    v = completed_visits(visits).filter(F.col("visit_date").between(lo, hi))
    vp = v.select(F.explode(F.array_distinct(F.filter(F.array("phone", "alt_phone"), lambda x: x.isNotNull())))
                  .alias("phone"), "visit_date")
    txn = vp.groupBy("phone").agg(F.max("visit_date").alias("last_txn"))
    out = last.join(sch, "phone", "left").join(txn, "phone", "left")
    return out.select("phone", "last_lead", "lead_source", "last_sch", "last_txn",
                      month_key("last_lead").alias("lead_month"), month_key("last_sch").alias("sch_month"),
                      month_key("last_txn").alias("txn_month"))


def converter_audience(requests: DataFrame, visits: DataFrame) -> DataFrame:
    """Phones with a schedule or a completed loan; the loan's type wins if it is known."""
    sched = requests.filter(F.lower(F.trim("status")) == "scheduled").select(
        "request_id", "created_at", F.lower(F.trim("loan_type")).alias("loan_type"))
    sp = request_phones(requests).join(sched, "request_id")
    s = first_per_key(sp, ["phone"], [("created_at", "desc"), ("request_id", "desc")], ["loan_type"])
    v = completed_visits(visits).filter(F.col("phone").isNotNull()).withColumn(
        "loan_type", F.lower(F.trim("loan_type")))
    t = first_per_key(v, ["phone"], [("visit_date", "desc"), ("txn_id", "desc")], ["loan_type"])
    out = (s.withColumnRenamed("loan_type", "s_type").withColumn("has_sch", F.lit(1))
            .join(t.withColumnRenamed("loan_type", "t_type").withColumn("has_txn", F.lit(1)), "phone", "full"))
    return out.select("phone", F.coalesce("has_sch", F.lit(0)).alias("has_sch"),
                      F.coalesce("has_txn", F.lit(0)).alias("has_txn"),
                      F.coalesce("t_type", "s_type").alias("loan_type"))


def conversion_delay(events: DataFrame, requests: DataFrame, visits: DataFrame) -> DataFrame:
    """Days from first lead to latest schedule and latest loan, with bands."""
    v = completed_visits(visits).filter(F.col("phone").isNotNull())
    txn = v.groupBy("phone").agg(F.max("visit_date").alias("last_txn"))
    first = events.filter(F.col("phone").isNotNull()).groupBy("phone").agg(F.min("lead_date").alias("first_lead"))
    rp = request_phones(requests).join(
        requests.filter(F.lower(F.trim("status")) == "scheduled")
                .select("request_id", F.to_date("created_at").alias("d")), "request_id")
    sch = rp.groupBy("phone").agg(F.max("d").alias("last_sch"))
    out = txn.join(first, "phone").join(sch, "phone", "left")
    lt = F.datediff("last_txn", "first_lead")
    band = F.when(lt < 0, "negative").when(lt <= 60, "0-60 days").otherwise("> 60 days")
    return out.select("phone", "first_lead", "last_sch", "last_txn",
                      F.datediff("last_sch", "first_lead").alias("lead_to_sch"), lt.alias("lead_to_txn"),
                      band.alias("band"))


def cancellations(visits: DataFrame, daily: DataFrame, cutoff, days: int = 60) -> DataFrame:
    """Latest cancellation within ``days`` after the phone's latest lead, for never-converted phones."""
    cp = _unconverted_cancellations(visits, cutoff)
    keys = cp.select("phone", "visit_date").distinct()
    m = asof_join(keys, daily.select("phone", "lead_date"), "phone", "phone", "visit_date", "lead_date",
                  [F.col("lead_date")], out="m")
    cp = cp.join(m, ["phone", "visit_date"]).withColumn("lead_date", F.col("m.lead_date")).drop("m")
    best = _latest_cancellation(cp, days, ["lead_date"])
    return best.select("phone", "txn_id", "visit_date", "lead_date", "cancel_reason", "cancelled_on_arrival",
                       *_audit_columns())


def pushed_cancellations(visits: DataFrame, pushed: DataFrame, cutoff, days: int = 60) -> DataFrame:
    """Latest cancellation within ``days`` after the phone's latest pushed lead, for never-converted phones.

    ``pushed`` has a row per phone with the lead and the request it was pushed
    with (``attribution.latest_pushed_lead``).
    """
    cp = _unconverted_cancellations(visits, cutoff).join(
        pushed.select("phone", "lead_date", F.col("request_date").alias("push_date"), "preferred_date"), "phone")
    best = _latest_cancellation(cp, days, ["lead_date", "push_date", "preferred_date"])
    return best.select("phone", "txn_id", "visit_date", "lead_date", "push_date", "preferred_date",
                       *_lag_bands("push_date"), "cancel_reason", "cancelled_on_arrival", *_audit_columns())


def _unconverted_cancellations(visits: DataFrame, cutoff) -> DataFrame:
    """Cancelled visits by phone, without phones that completed a loan from ``cutoff`` on."""
    c = visits.filter(F.lower(F.trim("status")) == "cancelled")
    cp = c.select("txn_id", "visit_date", "cancel_reason", "cancelled_on_arrival", "audit",
                  F.explode(F.array_distinct(F.filter(F.array(phone_key("phone"), phone_key("alt_phone")),
                                                      lambda x: x.isNotNull()))).alias("phone"))
    done = completed_visits(visits).filter(F.col("visit_date") >= _lit_date(cutoff))
    done = done.select(F.explode(F.array_distinct(F.filter(F.array("phone", "alt_phone"),
                                                           lambda x: x.isNotNull()))).alias("phone")).distinct()
    return cp.join(done, "phone", "left_anti")


def _latest_cancellation(cancelled: DataFrame, days: int, carry: list[str]) -> DataFrame:
    recent = cancelled.filter(F.datediff("visit_date", "lead_date").between(0, days))
    return first_per_key(recent, ["phone"], [("visit_date", "desc"), ("txn_id", "desc")],
                         ["txn_id", "visit_date", *carry, "cancel_reason", "cancelled_on_arrival", "audit"])


def _audit_columns() -> list[Column]:
    """The audit form, if it was filled in on the day of the visit."""
    same = F.col("audit.audit_date") == F.col("visit_date")
    return [F.when(same, F.col("audit.reason")).alias("audit_reason"),
            F.when(same, F.col("audit.customer_issue")).alias("customer_issue"),
            F.when(same, F.col("audit.auditor")).alias("auditor")]


def visit_lags(paths: DataFrame) -> DataFrame:
    """Band lead-to-push, push-to-preferred, push-to-visit and preferred-to-visit lags."""
    p = paths.filter(F.col("request_id").isNotNull() & F.col("txn_id").isNotNull())
    return p.select("record_id", "request_id", "txn_id", *_lag_bands("request_date"))


def _lag_bands(push: str) -> list[Column]:
    """Bands of the days between lead, push, preferred date and visit; ``push`` names the push date."""
    def short_band(a, b):
        g = F.datediff(b, a)
        return F.when(g == 0, "0").when(g == 1, "1").when(g >= 2, "2+")

    lp = F.datediff(push, "lead_date")
    return [F.when(lp == 0, "0").when(lp.between(1, 7), "1-7").when(lp > 7, ">7").alias("lead_push"),
            short_band(push, "preferred_date").alias("push_pref"),
            short_band(push, "visit_date").alias("push_visit"),
            short_band("preferred_date", "visit_date").alias("pref_visit")]


def campaign_return(ads: DataFrame, leads: DataFrame, loan_credit: DataFrame) -> DataFrame:
    """What each campaign cost and brought per month.

    ``leads`` are daily leads with ``qualified``; ``loan_credit`` has the loan of
    each lead that got one, which counts in the lead's month.  Costs and returns
    are stacked and summed once, so a null campaign is a group like any other.
    """
    def rows(table: DataFrame, campaign: str, day: str, **values: Column) -> DataFrame:
        name = F.lower(F.trim(campaign))
        return table.select(F.when(name != "", name).alias("campaign"), month_key(day).alias("month"), *(
            values.get(column, F.lit(0)).cast(kind).alias(column) for column, kind in kinds.items()))

    kinds = {"clicks": "bigint", "spend": "decimal(28,2)", "leads": "bigint", "qualified": "bigint", "loans": "bigint",
             "amount": "decimal(18,2)"}
    credited = leads.join(loan_credit.select("phone", "lead_date", "txn_date", "amount"), ["phone", "lead_date"], "left")
    both = rows(ads.dropDuplicates(["ad_id", "date"]), "campaign_name", "date", clicks=F.col("clicks"),
                spend=F.col("spend")).union(
        rows(credited, "campaign", "lead_date", leads=F.lit(1), qualified=F.col("qualified"),
             loans=flag(F.col("txn_date").isNotNull()), amount=F.col("amount")))
    sums = both.groupBy("campaign", "month").agg(*(F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in kinds))
    spend = F.col("spend").cast("double")
    return sums.select("campaign", "month", "clicks", F.col("spend").cast("decimal(38,2)").alias("spend"), "leads",
                       "qualified", "loans", F.col("amount").cast("decimal(28,2)").alias("amount"),
                       F.when(F.col("leads") > 0, spend / F.col("leads")).alias("cost_per_lead"),
                       F.when(F.col("loans") > 0, spend / F.col("loans")).alias("cost_per_loan"))


def app_campaigns(identity: DataFrame, funnel: DataFrame, credit: DataFrame, ads: DataFrame) -> DataFrame:
    """App-install campaigns by day, from spend to loans.

    A lead belongs to the campaign of its phone's latest install up to its day.
    Schedules and loans count on the lead's day (``_ce``) and on their own day
    (``_bd``).  All facts are stacked on one row of days and summed once.
    """
    installs = identity.select("phone", "device_id", F.lower("campaign_key").alias("campaign"), "first_install",
                               F.to_date("first_install").alias("d"))
    latest = first_per_key(installs, ["phone", "d"], [("first_install", "desc"), ("campaign", "asc")], ["campaign"])
    leads = asof_join(funnel.select("phone", "lead_date", "sch", "sch_date", "txn", "txn_date"), latest, "phone", "phone",
                      "lead_date", "d", ["campaign"], out="install").where("install is not null")
    app = credit.where("app_credit = 1").select("phone", F.lit(1).alias("app_lead"))
    leads = leads.join(app, "phone", "left").withColumn("campaign", F.col("install.campaign"))
    names = ("impressions", "clicks", "spend", "installs", "leads", "app_leads", "sch_ce", "txn_ce", "sch_bd", "txn_bd")

    def rows(table: DataFrame, day: str, **values: Column | str) -> DataFrame:
        kinds = {"spend": "decimal(28,2)"}
        return table.select("campaign", F.col(day).alias("d"), *(
            F.coalesce(values.get(name, F.lit(0)), F.lit(0)).cast(kinds.get(name, "bigint")).alias(name) for name in names))

    spent = ads.withColumnRenamed("campaign_name", "campaign").join(installs.select("campaign").distinct(), "campaign",
                                                                    "left_semi")
    stacked = (rows(spent, "date", impressions=F.col("impressions"), clicks=F.col("clicks"), spend=F.col("spend"))
               .union(rows(installs.select("campaign", "d", "device_id").distinct(), "d", installs=F.lit(1)))
               .union(rows(leads, "lead_date", leads=F.lit(1), app_leads=F.col("app_lead"), sch_ce=F.col("sch"),
                           txn_ce=F.col("txn")))
               .union(rows(leads.where("sch = 1"), "sch_date", sch_bd=F.lit(1)))
               .union(rows(leads.where("txn = 1"), "txn_date", txn_bd=F.lit(1))))
    return stacked.groupBy("campaign", "d").agg(*(
        F.sum(name).cast("decimal(38,2)" if name == "spend" else "bigint").alias(name) for name in names))


def day_reach(events: DataFrame, bits: int = 14) -> DataFrame:
    """Leads and a sketch of their phones for each day and source; a sketch takes at most ``2 ** bits`` bytes."""
    return events.where("phone is not null").groupBy(
        "lead_date", F.coalesce(F.lower(F.trim("lead_source")), F.lit("unknown")).alias("lead_source")).agg(
        F.count(F.lit(1)).alias("records"), F.hll_sketch_agg("phone", bits).alias("phones"))


def period_reach(days: DataFrame) -> DataFrame:
    """Leads and distinct phones per day, week, month and in all, from the summaries of ``day_reach``.

    A period's sketch is the union of its days' sketches, so no lead is read again.  Source ``ALL`` covers all sources.
    """
    first = days.agg(F.min("lead_date")).first()[0]
    periods = F.array(*(F.named_struct(F.lit("period"), F.lit(name), F.lit("start"), start) for name, start in (
        ("day", F.col("lead_date")), ("week", week_start("lead_date")), ("month", F.trunc("lead_date", "month")),
        ("all", F.lit(first).cast("date")))))
    spread = days.select(
        F.explode(periods).alias("p"), F.explode(F.array("lead_source", F.lit("ALL"))).alias("lead_source"), "records",
        "phones")
    return spread.groupBy("p.period", "p.start", "lead_source").agg(
        F.sum("records").alias("records"), F.hll_sketch_estimate(F.hll_union_agg("phones")).cast("double").alias("phones"))
