"""Lead cleaning, deduplication and audit reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadlens.functions.cities import normalize_city
from leadlens.functions.phones import with_packed_phones
from leadlens.operators import attribution as attr
from leadlens.operators import identity, installs, leads
from leadlens.operators.ranking import first_per_key
from leadlens.plans.context import LeadContext


def phone_normalize(spark: SparkSession, base: str) -> DataFrame:
    """Raw and cleaned phone of every form row."""
    return leads.phone_rows(LeadContext(spark, base).t.form_leads)


def phone_split(spark: SparkSession, base: str) -> DataFrame:
    """One or two phones extracted from each request's packed phone text."""
    return attr.request_phones(LeadContext(spark, base).t.visit_requests).select(
        "request_id", F.col("position").cast("int").alias("position"), "phone")


def city_normalize(spark: SparkSession, base: str) -> DataFrame:
    """Canonical city of each appointment request."""
    r = LeadContext(spark, base).t.visit_requests
    return r.select("request_id", F.col("city").alias("city_raw"), normalize_city("city").alias("city"))


def leads_parse_forms(spark: SparkSession, base: str) -> DataFrame:
    """Typed lead events, one per form record."""
    return LeadContext(spark, base).events.select(*leads.EVENT_COLUMNS)


def leads_max_intent(spark: SparkSession, base: str) -> DataFrame:
    """Highest intent per phone, day and source."""
    return leads.max_intent(LeadContext(spark, base).events)


def leads_dedup_daily(spark: SparkSession, base: str) -> DataFrame:
    """One lead per phone and day."""
    return LeadContext(spark, base).daily.select(*leads.DAILY_COLUMNS)


def identity_unmask(spark: SparkSession, base: str) -> DataFrame:
    """Clear phones for masked form records."""
    ctx = LeadContext(spark, base)
    return leads.identity_unmask(ctx.t.form_leads, ctx.t.app_accounts)


def leads_conform_feeds(spark: SparkSession, base: str) -> DataFrame:
    """All form feeds as one lead-event table with priorities."""
    c = LeadContext(spark, base).conformed
    return c.select("record_id", "feed", "phone", "lead_ts", "lead_date", "lead_source", "campaign", "city",
                    "cta_id", F.col("priority").cast("int").alias("priority"))


def leads_from_accounts(spark: SparkSession, base: str) -> DataFrame:
    """Leads from referrals and in-app loan requests."""
    ctx = LeadContext(spark, base)
    return leads.leads_from_accounts(ctx.t.form_leads, ctx.t.app_accounts)


def leads_from_calls(spark: SparkSession, base: str) -> DataFrame:
    """Leads from inbound sales calls to tracked numbers."""
    return LeadContext(spark, base).call_leads


def leads_stage(spark: SparkSession, base: str) -> DataFrame:
    """Furthest form step of each record."""
    return leads.lead_stage(LeadContext(spark, base).t.form_leads)


def leads_feed_precedence(spark: SparkSession, base: str) -> DataFrame:
    """Records of the strongest feed of each phone-day."""
    return leads.feed_precedence(LeadContext(spark, base).events)


def leads_dedup_channel(spark: SparkSession, base: str) -> DataFrame:
    """Lead master grain: phone, day and channel, paid app leads included."""
    ctx = LeadContext(spark, base)
    return leads.dedup_channel(lead_master_events(ctx), ctx.as_of).select(
        "phone", "lead_date", "channel", "lead_type", "record_id", "feed", "lead_ts", "lead_source",
        "campaign", "city", "cta_id", "priority")


def lead_master_events(ctx: LeadContext) -> DataFrame:
    """Conformed form leads plus call leads, with paid and unpaid app leads marked.

    Masked phones are resolved first, so app leads that carry only a token
    compete too.
    App leads whose phone-day has a campaign install on or before it take the
    install's campaign and source ``app-paid``; app leads without an install
    take the source ``app-unpaid``.  Both then compete for their phone-day.
    """
    events = leads.resolve_phones(ctx.events, ctx.t.app_accounts)
    conformed = leads.conform_feeds(events, ctx.t.app_installs, ctx.t.app_accounts)
    app = installs.paid_split(installs.app_leads(events), ctx.identity)
    paid = app.filter(F.col("paid") == 1).select("record_id", F.col("campaign").alias("_install_campaign"))
    conformed = conformed.join(paid, "record_id", "left")
    conformed = (conformed
                 .withColumn("lead_source", F.when(F.col("_install_campaign").isNotNull(), F.lit("app-paid"))
                             .when(F.col("priority") == 3, F.lit("app-unpaid")).otherwise(F.col("lead_source")))
                 .withColumn("campaign", F.coalesce("_install_campaign", "campaign"))
                 .drop("_install_campaign"))
    calls = ctx.call_leads.select(
        F.col("call_id").alias("record_id"), F.lit("call").alias("feed"), "phone", "lead_ts", "lead_date",
        "lead_source", *(F.lit(None).cast("string").alias(name) for name in ("campaign", "medium")), "city",
        F.lit(-1).alias("cta_id"), F.lit(2).alias("priority"))
    cols = ["record_id", "feed", "phone", "lead_ts", "lead_date", "lead_source", "campaign", "medium",
            "city", "cta_id", "priority"]
    return conformed.select(*cols).unionByName(calls.select(*cols))


def leads_first_seen(spark: SparkSession, base: str) -> DataFrame:
    """New on the phone's first lead date, else Repeat."""
    ctx = LeadContext(spark, base)
    return leads.first_seen(ctx.events, ctx.call_leads).select("phone", "lead_date", "first_seen", "lead_type")


def leads_journey_flags(spark: SparkSession, base: str) -> DataFrame:
    """Digital-journey progress of each daily lead."""
    ctx = LeadContext(spark, base)
    return leads.journey_flags(ctx.events, ctx.daily)


def leads_assignment_flags(spark: SparkSession, base: str) -> DataFrame:
    """Agent assignment on the lead day or the day before."""
    ctx = LeadContext(spark, base)
    return leads.assignment_flags(ctx.t.form_leads, ctx.daily)


def leads_repeat_profile(spark: SparkSession, base: str) -> DataFrame:
    """Per phone: first submission, lead days, requests, first schedule, loans."""
    ctx = LeadContext(spark, base)
    e = ctx.events.filter(F.col("phone").isNotNull())
    first = first_per_key(e, ["phone"], [("lead_date", "asc"), ("lead_ts", "desc"), ("record_id", "asc")],
                          ["record_id", "lead_source"])
    span = e.groupBy("phone").agg(F.min("lead_date").alias("first_date"), F.max("lead_date").alias("last_date"),
                                  F.count_distinct("lead_date").alias("lead_days"))
    req = ctx.t.visit_requests
    rp = attr.request_phones(req).join(
        with_packed_phones(req, "phone_raw").select(
            "request_id", F.when(F.lower(F.trim("status")) == "scheduled", F.col("scheduled_for")).alias("_sf")),
        "request_id")
    reqs = rp.groupBy("phone").agg(F.count_distinct("request_id").alias("requests"),
                                   F.min("_sf").alias("first_schedule"))
    loans = (ctx.completed.select("txn_id", F.explode(F.array_distinct(F.filter(F.array("phone", "alt_phone"),
                                                                               lambda x: x.isNotNull()))).alias("phone"))
             .groupBy("phone").agg(F.count_distinct("txn_id").alias("loans")))
    out = (first.join(span, "phone").join(reqs, "phone", "left").join(loans, "phone", "left"))
    return out.select("phone", F.col("record_id").alias("first_record_id"), F.col("lead_source").alias("first_source"),
                      "first_date", "last_date", "lead_days", F.coalesce("requests", F.lit(0)).alias("requests"),
                      "first_schedule", F.coalesce("loans", F.lit(0)).alias("loans"))


def audit_missing_leads(spark: SparkSession, base: str) -> DataFrame:
    """First lead per phone-day that the landing-page feed lacks."""
    return leads.audit_missing_leads(LeadContext(spark, base).events)


def audit_freshness(spark: SparkSession, base: str) -> DataFrame:
    """Latest submission and arrival, and today's leads, per feed."""
    ctx = LeadContext(spark, base)
    return leads.audit_freshness(ctx.t.form_leads, ctx.as_of)


def leads_merge_archive(spark: SparkSession, base: str) -> DataFrame:
    """Daily leads with the frozen archive's paid and web rows in their place, and the rest of the archive."""
    ctx = LeadContext(spark, base)
    live = ctx.daily.withColumnRenamed("record_id", "lead_id").select(
        "lead_id", "phone", "lead_date", "lead_source", "campaign", "city", "max_cta_id")
    return leads.merge_archive(live, leads.archived_leads(ctx.t.lead_archive))


def identity_graph(spark: SparkSession, base: str) -> DataFrame:
    """The phones, tokens, app users and devices of each person."""
    t = LeadContext(spark, base).t
    return identity.identity_graph(identity.identity_records(t.form_leads, t.app_accounts, t.app_installs, t.loan_visits))
