"""Funnel, cohort, experiment and audience reports."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadlens.functions.cities import normalize_city
from leadlens.functions.phones import phone_key
from leadlens.operators import attribution as attr
from leadlens.operators import campaigns, installs, reports
from leadlens.operators import leads as leads_ops
from leadlens.operators.ranking import flag
from leadlens.plans.context import LeadContext

PERIOD_START = dt.date(2023, 1, 1)
CANCEL_CUTOFF = dt.date(2023, 1, 1)


def affiliate_funnel_report(ctx: LeadContext, affiliates: DataFrame | None = None,
                            funnel_calls: DataFrame | None = None) -> DataFrame:
    aff = affiliates if affiliates is not None else campaigns.affiliate_map(ctx.daily)
    fc = funnel_calls if funnel_calls is not None else ctx.funnel_calls
    return reports.affiliate_funnel(aff, fc)


def report_affiliate_funnel(spark: SparkSession, base: str) -> DataFrame:
    """The affiliate funnel: leads, intent, served city, usable outcome, called, schedules and loans."""
    return affiliate_funnel_report(LeadContext(spark, base))


def report_cohort_calendar(spark: SparkSession, base: str) -> DataFrame:
    """Conversions by lead date beside conversions by their own date, per bucket."""
    ctx = LeadContext(spark, base)
    f = ctx.funnel.select("phone", "lead_date", "record_id", "sch", "sch_date", "txn", "txn_date")
    f = campaigns.with_bucket(f, ctx.buckets)
    return reports.cohort_calendar(f)


def report_conversion_speed(spark: SparkSession, base: str) -> DataFrame:
    """Schedules and loans by city, source and day, by calendar and by cohort."""
    ctx = LeadContext(spark, base)
    return reports.conversion_speed(ctx.funnel, ctx.customer_type)


def report_brand_organic(spark: SparkSession, base: str) -> DataFrame:
    """New leads and converters for app, website, organic and brand search."""
    ctx = LeadContext(spark, base)
    return reports.brand_organic(ctx.daily_bucket, ctx.customer_type, ctx.funnel)


def report_ad_spend(spark: SparkSession, base: str) -> DataFrame:
    """Ad delivery and spend per campaign and day."""
    return reports.ad_spend(LeadContext(spark, base).t.ad_daily)


def _experiment_calls(ctx: LeadContext) -> DataFrame:
    """Calls with the arm and city of the dialled experiment number."""
    arms = ctx.t.tracked_numbers.filter(F.col("arm").isNotNull()).select(
        "dialled_number", "arm", F.col("city").alias("arm_city"), F.col("campaign_id").alias("arm_campaign"))
    c = ctx.t.call_logs.withColumn("phone", phone_key("phone")).filter(F.col("phone").isNotNull())
    return c.join(arms, "dialled_number", "left")


def experiment_leads(ctx: LeadContext) -> DataFrame:
    """Per phone, day and city: experiment arm, inbound and outbound flags, conversions.

    Form leads and inbound calls take credit for conversions; a day with only outbound calls takes none.
    """
    c = _experiment_calls(ctx).withColumn("lead_date", F.to_date("call_ts"))
    inbound = F.lower(F.trim("direction")) == "inbound"
    per = c.groupBy("phone", "lead_date").agg(
        F.max(F.when(inbound & (F.col("arm") == "test"), 1).otherwise(0)).alias("test"),
        F.max(F.when(inbound & (F.col("arm") == "control"), 1).otherwise(0)).alias("control"),
        F.max(F.when(inbound, 1).otherwise(0)).alias("inbound"),
        F.max(F.when(~inbound, 1).otherwise(0)).alias("outbound"),
        F.min(F.when(inbound, F.col("arm_city"))).alias("arm_city"))
    leads = ctx.daily.select("phone", "lead_date", normalize_city("city").alias("form_city"), F.lit(1).alias("form_lead"))
    rows = per.join(leads, ["phone", "lead_date"], "full")
    rows = rows.withColumn("city", F.coalesce("arm_city", "form_city", F.lit("Other")))
    credit_leads = rows.where("inbound = 1 or form_lead = 1").select("phone", "lead_date")
    sch = attr.last_touch(credit_leads, attr.schedule_events(ctx.t.visit_requests))
    txn = attr.last_touch(credit_leads, attr.loan_events(ctx.daily_txns))
    out = (rows.join(sch.select("phone", "lead_date", F.lit(1).alias("sch")), ["phone", "lead_date"], "left")
               .join(txn.select("phone", "lead_date", F.lit(1).alias("txn")), ["phone", "lead_date"], "left"))
    z = [F.coalesce(F.col(c), F.lit(0)).alias(c) for c in ("test", "control", "inbound", "outbound", "sch", "txn", "form_lead")]
    return out.select("phone", "lead_date", "city", *z)


def report_experiment_leads(spark: SparkSession, base: str) -> DataFrame:
    """Per phone, day and city: experiment arm, inbound and outbound calls, and last-touch conversions."""
    return experiment_leads(LeadContext(spark, base))


def report_call_experiment(spark: SparkSession, base: str) -> DataFrame:
    """Click-to-call experiment scorecard by day, city and arm."""
    ctx = LeadContext(spark, base)
    arms = ctx.t.tracked_numbers.filter(F.col("arm").isNotNull() & F.col("campaign_id").isNotNull()).select(
        F.col("campaign_id").cast("bigint").alias("campaign_id"), "arm", "city").distinct()
    spend = (reports.ad_spend(ctx.t.ad_daily).join(arms, "campaign_id")
             .groupBy(F.col("date").alias("d"), "city", "arm")
             .agg(F.sum("spend").alias("spend"), F.sum("calls_completed").alias("calls_completed")))
    el = experiment_leads(ctx)
    arm = F.when(F.col("test") == 1, "test").when(F.col("control") == 1, "control")
    leads = (el.withColumn("arm", arm).filter(F.col("arm").isNotNull())
               .groupBy(F.col("lead_date").alias("d"), "city", "arm")
               .agg(F.sum("inbound").alias("inbound_leads"), F.sum("outbound").alias("outbound_leads"),
                    F.sum("sch").alias("sch"), F.sum("txn").alias("txn")))
    out = spend.join(leads, ["d", "city", "arm"], "full")
    counts = ["inbound_leads", "outbound_leads", "sch", "txn"]
    return out.select("d", "city", "arm", "spend", "calls_completed",
                      *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in counts])


def intraday_report(ctx: LeadContext, events: DataFrame | None = None) -> DataFrame:
    ev = events if events is not None else ctx.events
    pri = leads_ops.conform_feeds(ev, ctx.t.app_installs, ctx.t.app_accounts)
    return reports.intraday(pri, ctx.buckets, ctx.as_of)


def report_intraday(spark: SparkSession, base: str) -> DataFrame:
    """Lead counts for the last 37 days by day, hour, weekday, channel and city."""
    return intraday_report(LeadContext(spark, base))


def report_latest_status(spark: SparkSession, base: str) -> DataFrame:
    """Latest lead per phone in the period with its latest schedule and loan, and month keys."""
    ctx = LeadContext(spark, base)
    return reports.latest_status(ctx.events, ctx.t.visit_requests, ctx.t.loan_visits, PERIOD_START, ctx.as_of)


def report_converter_audience(spark: SparkSession, base: str) -> DataFrame:
    """Phones with a schedule or a completed loan, typed by the loan where there is one."""
    ctx = LeadContext(spark, base)
    return reports.converter_audience(ctx.t.visit_requests, ctx.t.loan_visits)


def report_conversion_delay(spark: SparkSession, base: str) -> DataFrame:
    """Days from each borrower's first lead to the latest schedule and loan, banded."""
    ctx = LeadContext(spark, base)
    return reports.conversion_delay(ctx.events, ctx.t.visit_requests, ctx.t.loan_visits)


def report_cancellations(spark: SparkSession, base: str) -> DataFrame:
    """Latest cancellation within 60 days of each never-converted phone's latest lead, with its audit."""
    ctx = LeadContext(spark, base)
    return reports.cancellations(ctx.t.loan_visits, ctx.daily, CANCEL_CUTOFF)


def report_pushed_cancellations(spark: SparkSession, base: str) -> DataFrame:
    """Latest cancellation after each never-converted phone's latest pushed lead, with the lags and the audit."""
    ctx = LeadContext(spark, base)
    pushed = attr.latest_pushed_lead(ctx.events, ctx.t.visit_requests)
    return reports.pushed_cancellations(ctx.t.loan_visits, pushed, CANCEL_CUTOFF)


def report_visit_lags(spark: SparkSession, base: str) -> DataFrame:
    """Banded lags from lead to push, push to preferred date, push to visit and preferred date to visit."""
    return reports.visit_lags(LeadContext(spark, base).staging)


def report_campaign_return(spark: SparkSession, base: str) -> DataFrame:
    """Spend, leads, loans and their cost per campaign and month."""
    ctx = LeadContext(spark, base)
    leads = ctx.daily_bucket.withColumn("qualified", flag(campaigns.is_qualified()))
    return reports.campaign_return(ctx.t.ad_daily, leads, ctx.txn_credit)


def report_app_campaigns(spark: SparkSession, base: str) -> DataFrame:
    """Spend, installs, leads, schedules and loans of app-install campaigns by day."""
    ctx = LeadContext(spark, base)
    return reports.app_campaigns(ctx.identity, ctx.funnel, installs.app_vs_other_credit(ctx.identity, ctx.events),
                                 reports.ad_spend(ctx.t.ad_daily))
