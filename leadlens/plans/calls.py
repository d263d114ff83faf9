"""Call-centre follow-up reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from leadlens.operators import calls
from leadlens.plans.context import LeadContext


def calls_lead_windows(spark: SparkSession, base: str) -> DataFrame:
    """Call and outcome window ends per daily lead."""
    return LeadContext(spark, base).windows.select("phone", "lead_date", "lead_ts", "next_lead", "call_end",
                                                   "outcome_end")


def calls_unify_outcomes(spark: SparkSession, base: str) -> DataFrame:
    """Outcome records with priority and labels."""
    return LeadContext(spark, base).outcomes


def calls_best_outcome(spark: SparkSession, base: str) -> DataFrame:
    """Best outcome per daily lead overall and per horizon."""
    return LeadContext(spark, base).best


def calls_effort(spark: SparkSession, base: str) -> DataFrame:
    """Calling effort per called lead."""
    return LeadContext(spark, base).effort


def calls_first_response(spark: SparkSession, base: str) -> DataFrame:
    """Minutes to the first call after each lead."""
    ctx = LeadContext(spark, base)
    return calls.first_response(ctx.daily, ctx.t.call_logs)


def calls_talk_profile(spark: SparkSession, base: str) -> DataFrame:
    """Calling profile per phone with leads."""
    ctx = LeadContext(spark, base)
    return calls.talk_profile(ctx.daily, ctx.t.call_logs)


def calls_unconverted_week(spark: SparkSession, base: str) -> DataFrame:
    """Calling effort in the lead's own week, for leads without a schedule or loan."""
    ctx = LeadContext(spark, base)
    return calls.unconverted_week(ctx.funnel, ctx.t.call_logs)


def calls_latest_outcome(spark: SparkSession, base: str) -> DataFrame:
    """Latest outcome per phone attached to its earlier leads."""
    ctx = LeadContext(spark, base)
    return calls.latest_outcome(ctx.daily, ctx.outcomes)


def funnel_with_calls(spark: SparkSession, base: str) -> DataFrame:
    """Lead funnel with outcomes, effort and coverage flags."""
    return LeadContext(spark, base).funnel_calls.select(
        "phone", "lead_date", "sch", "txn", "best", "best_priority", "calls", "connects", "tat_s", "first_call",
        "has_outcome", "has_call", "called")
