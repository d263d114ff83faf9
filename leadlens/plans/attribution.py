"""Conversion attribution reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadlens.operators import attribution as attr
from leadlens.operators import journeys
from leadlens.plans.context import LeadContext


def txn_clean_amounts(spark: SparkSession, base: str) -> DataFrame:
    """Daily completed loan amounts per phone pair and type."""
    return LeadContext(spark, base).daily_txns


def attr_last_touch(spark: SparkSession, base: str) -> DataFrame:
    """Completed loans credited to the latest earlier lead day per phone."""
    return LeadContext(spark, base).txn_credit


def funnel_lead_level(spark: SparkSession, base: str) -> DataFrame:
    """Each daily lead with its last-touch schedule and loan."""
    return LeadContext(spark, base).funnel.select(
        "phone", "lead_date", "lead_source", "sch", "sch_date", "txn", "txn_date", "txn_type", "amount", "lead_week")


def funnel_staging(spark: SparkSession, base: str) -> DataFrame:
    """Every lead-request-loan path."""
    return LeadContext(spark, base).staging.drop("preferred_date")


def attr_touch_pool(spark: SparkSession, base: str) -> DataFrame:
    """Form and call touches with their source priority."""
    return LeadContext(spark, base).touches.select(
        "origin", "touch_id", "phone", "touch_ts", "touch_source", F.col("priority").cast("int").alias("priority"))


def _loan_sources(ctx: LeadContext, days: int = 60) -> DataFrame:
    return attr.attr_priority_first_touch(attr.loan_touch_events(ctx.t.loan_visits), ctx.touches, days)


def attr_priority_first_touch(spark: SparkSession, base: str) -> DataFrame:
    """Loan source from the best touch within 60 days."""
    return _loan_sources(LeadContext(spark, base)).drop("ever")


def attr_lifetime_fallback(spark: SparkSession, base: str) -> DataFrame:
    """Loan source with the lifetime fallback for loans without one."""
    return attr.lifetime_fallback(_loan_sources(LeadContext(spark, base)), "txn_id", "visit_date")


def txn_validated_source(spark: SparkSession, base: str) -> DataFrame:
    """First validated tracker source of each loan."""
    return attr.validated_source(LeadContext(spark, base).t.loan_visits)


def schedule_cycle_dedup(spark: SparkSession, base: str) -> DataFrame:
    """First schedule per phone, loan type and loan cycle."""
    ctx = LeadContext(spark, base)
    return attr.schedule_cycle_dedup(ctx.t.visit_requests, ctx.t.loan_visits)


def leads_with_bucket(ctx: LeadContext) -> DataFrame:
    return ctx.daily_bucket.select("phone", "lead_date", "campaign", "bucket")


def attr_schedule_campaign(spark: SparkSession, base: str) -> DataFrame:
    """Campaign of the latest lead before each schedule on any of its phones."""
    ctx = LeadContext(spark, base)
    return attr.attr_schedule_campaign(ctx.t.visit_requests, leads_with_bucket(ctx))


def attr_txn_campaign(spark: SparkSession, base: str) -> DataFrame:
    """Campaign, first lead, previous loan and week of each completed loan."""
    ctx = LeadContext(spark, base)
    return attr.attr_txn_campaign(ctx.t.loan_visits, leads_with_bucket(ctx))


def attr_removal_effect(spark: SparkSession, base: str) -> DataFrame:
    """Multi-touch credit of each lead source, by the loans that would be lost without it."""
    ctx = LeadContext(spark, base)
    return journeys.removal_credit(ctx.touches, ctx.completed)
