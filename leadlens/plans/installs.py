"""App-install attribution reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadlens.functions.phones import with_packed_phones
from leadlens.operators import attribution as attr
from leadlens.operators import calls, installs, leads
from leadlens.plans.context import LeadContext


def app_install_identity(spark: SparkSession, base: str) -> DataFrame:
    """First install per device, user, channel and campaign, with the phone."""
    return LeadContext(spark, base).identity


def _app_events(ctx: LeadContext) -> DataFrame:
    return installs.app_leads(leads.resolve_phones(ctx.events, ctx.t.app_accounts))


def app_paid_split(spark: SparkSession, base: str) -> DataFrame:
    """One app lead per phone-day, paid or not."""
    ctx = LeadContext(spark, base)
    return installs.paid_split(_app_events(ctx), ctx.identity).drop("lead_ts")


def app_vs_other_credit(spark: SparkSession, base: str) -> DataFrame:
    """Whether the app or another channel gets credit for each installing phone."""
    ctx = LeadContext(spark, base)
    return installs.app_vs_other_credit(ctx.identity, ctx.events)


def app_preinstall_touches(spark: SparkSession, base: str) -> DataFrame:
    """Touches in the 14 days before each install."""
    ctx = LeadContext(spark, base)
    return installs.preinstall_touches(ctx.identity, ctx.touches)


def _has(c: str):
    return F.when(F.col(c).isNotNull(), 1).otherwise(0)


def app_funnel(spark: SparkSession, base: str) -> DataFrame:
    """Last-touch pushes, schedules and loans of app leads, with calls made and connected.

    App leads are the paid/unpaid split (one per phone-day).  Requests of any
    status count as pushes; schedules and loans as in the lead funnel.  Calls
    are those in each app lead's follow-up window.
    """
    ctx = LeadContext(spark, base)
    app = installs.paid_split(_app_events(ctx), ctx.identity)
    req = ctx.t.visit_requests
    pushes = with_packed_phones(req, "phone_raw").select(
        F.col("phone1").alias("phone"), F.col("phone2").alias("alt_phone"),
        F.to_date("created_at").alias("event_date"), F.lower(F.trim("loan_type")).alias("event_type"),
        F.col("amount")).filter(F.col("phone").isNotNull())
    push = attr.last_touch(app, pushes)
    sch = attr.last_touch(app, attr.schedule_events(req))
    txn = attr.last_touch(app, attr.loan_events(ctx.daily_txns))
    effort = calls.call_effort(calls.lead_windows(app), ctx.t.call_logs)
    out = (app.join(push.select("phone", "lead_date", F.col("txn_date").alias("push_date")), ["phone", "lead_date"], "left")
              .join(sch.select("phone", "lead_date", F.col("txn_date").alias("sch_date")), ["phone", "lead_date"], "left")
              .join(txn.select("phone", "lead_date", "txn_date", "txn_type", "amount"), ["phone", "lead_date"], "left")
              .join(effort.select("phone", "lead_date", "calls", "connects"), ["phone", "lead_date"], "left"))
    return out.select("phone", "lead_date", "record_id", "paid", "campaign",
                      _has("push_date").alias("push"), "push_date",
                      F.greatest(_has("sch_date"), _has("txn_date")).alias("sch"), "sch_date",
                      _has("txn_date").alias("txn"), "txn_date", "txn_type", "amount",
                      F.coalesce("calls", F.lit(0)).alias("calls_made"),
                      F.coalesce("connects", F.lit(0)).alias("calls_connected"))
