"""Credit-bureau segmentation reports (history model and flag model)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadlens.functions.cities import normalize_city
from leadlens.functions.dates import month_key
from leadlens.operators import bureau, calls
from leadlens.plans.context import LeadContext
from leadlens.sources import sinks
from leadlens.sources.scratch import stage


# Outcome tags and the report columns counting them.
OUTCOMES = (("Converted", "converted"), ("Rival Gold Loan", "rival_gold"), ("Other Loan", "other_loan"),
            ("Not Seeking", "not_seeking"))


def bureau_clean(spark: SparkSession, base: str) -> DataFrame:
    """Typed, deduplicated tradelines of people with leads."""
    return LeadContext(spark, base).bureau_clean


def bureau_renewals(spark: SparkSession, base: str) -> DataFrame:
    """Tradelines with gold renewals dropped and same-day gold loans merged."""
    return LeadContext(spark, base).bureau_renewed


def bureau_history(spark: SparkSession, base: str) -> DataFrame:
    """Credit history strictly before each daily lead."""
    return LeadContext(spark, base).bureau_history


def bureau_segment(spark: SparkSession, base: str) -> DataFrame:
    """Gold-share segment of each daily lead."""
    return bureau.segment(LeadContext(spark, base).bureau_history)


def bureau_lender_affinity(spark: SparkSession, base: str) -> DataFrame:
    """Dominant lender class of each lead's prior gold loans."""
    return bureau.lender_affinity(LeadContext(spark, base).bureau_history)


def bureau_post_lead_loans(spark: SparkSession, base: str) -> DataFrame:
    """Gold loans opened 1-30 days after each lead."""
    ctx = LeadContext(spark, base)
    return bureau.post_lead_loans(ctx.daily, ctx.bureau_renewed)


def history_report(ctx: LeadContext) -> DataFrame:
    """Per daily lead: history, segment, affinity, later loans and own-loan flags."""
    h = ctx.bureau_history
    seg = bureau.segment(h)
    aff = bureau.lender_affinity(h)
    post = bureau.post_lead_loans(ctx.daily, ctx.bureau_renewed)
    f = ctx.funnel.select("phone", "lead_date", "txn", "txn_type")
    ct = ctx.customer_type.select("phone", "lead_date", "customer_type")
    out = (ctx.daily.select("phone", "lead_date")
              .join(h.select("phone", "lead_date", "gold_dates", "substitutes"), ["phone", "lead_date"], "left")
              .join(seg, ["phone", "lead_date"], "left").join(aff, ["phone", "lead_date"], "left")
              .join(post.select("phone", "lead_date", "post_total"), ["phone", "lead_date"], "left")
              .join(f, ["phone", "lead_date"], "left").join(ct, ["phone", "lead_date"], "left"))
    loan = F.coalesce(F.col("txn"), F.lit(0))
    fresh = F.when((loan == 1) & (F.lower(F.trim("txn_type")) == "fresh"), 1).otherwise(0)
    return out.select("phone", "lead_date", "segment", "institute", "gold_dates", "substitutes", "post_total",
                      loan.alias("loan"), fresh.alias("fresh"),
                      F.when((fresh == 1) & (F.col("customer_type") == "New"), 1).otherwise(0).alias("fresh_new"))


def bureau_history_report(spark: SparkSession, base: str) -> DataFrame:
    """Per daily lead: prior credit history, segment, lender affinity, gold loans of the next 30 days, and
    whether the lead took a loan, a fresh one, and a fresh one as a new customer.  The report is stored as a
    snapshot, and the stored rows are returned.
    """
    return sinks.full_refresh(history_report(LeadContext(spark, base)), sinks.mart_path(spark, base, "bureau_history"))


def bureau_dominant_lender(spark: SparkSession, base: str) -> DataFrame:
    """Most frequent lender class per person."""
    return bureau.dominant_lender(LeadContext(spark, base).bureau_clean)


def bureau_prior_exposure(spark: SparkSession, base: str) -> DataFrame:
    """Prior gold and substitute principal of each lead, with own-loan, rival-gold and any-credit flags."""
    return LeadContext(spark, base).exposure


def bureau_gold_frequency(spark: SparkSession, base: str) -> DataFrame:
    """Light, Medium or Heavy band from the gold share of dated loans on or before each lead."""
    ctx = LeadContext(spark, base)
    return bureau.gold_frequency(ctx.daily, ctx.bureau_clean)


def bureau_affluence(spark: SparkSession, base: str) -> DataFrame:
    """Whether the person had affluent credit (certain types, or large loans of others) before each lead."""
    return LeadContext(spark, base).affluence


def bureau_next_loan(spark: SparkSession, base: str) -> DataFrame:
    """First rival gold loan and first loan of any type on or after each lead."""
    return LeadContext(spark, base).next_loan


def bureau_profile(spark: SparkSession, base: str) -> DataFrame:
    """Flag-model profile of each lead (NTC, NTGL affluent or not, Non NTGL) with a coverage flag."""
    return LeadContext(spark, base).bureau_profile


def bureau_outcome(spark: SparkSession, base: str) -> DataFrame:
    """What each lead did next: converted, a rival gold loan, another loan, or not seeking."""
    return LeadContext(spark, base).bureau_outcome


def flag_master(ctx: LeadContext) -> DataFrame:
    """All flag-model features per daily lead, one row each."""
    keys = ["phone", "lead_date"]
    # The profile and the outcome build on these two as well.
    ctx.exposure, ctx.next_loan = stage(ctx.exposure, "prior_exposure"), stage(ctx.next_loan, "next_loans")
    return (ctx.daily.select(*keys)
            .join(ctx.exposure, keys, "left")
            .join(ctx.affluence.select(*keys, "affluent"), keys, "left")
            .join(bureau.gold_frequency(ctx.daily, ctx.bureau_clean).select(*keys, "band"), keys, "left")
            .join(ctx.next_loan.select(*keys, "next_gold", "next_any"), keys, "left")
            .join(ctx.bureau_profile, keys, "left")
            .join(ctx.bureau_outcome.select(*keys, "outcome"), keys, "left")
            .select(*keys, "gold_amount", "sub_amount", "own_loan", "rival_gold", "any_credit", "affluent", "band",
                    "next_gold", "next_any", "profile", "scrubbed", "outcome"))


def bureau_call_report(spark: SparkSession, base: str) -> DataFrame:
    """Flag-model rows with campaign labels, best call outcome and talk profile."""
    ctx = LeadContext(spark, base)
    keys = ["phone", "lead_date"]
    talk = calls.talk_profile(ctx.daily, ctx.t.call_logs)
    return (flag_master(ctx)
            .join(ctx.daily_bucket.select(*keys, "campaign", "bucket", "channel_group"), keys, "left")
            .join(ctx.best.select(*keys, "best", "best_priority"), keys, "left")
            .join(talk, "phone", "left"))


def bureau_intent_report(spark: SparkSession, base: str) -> DataFrame:
    """Distinct new leads and outcomes by bucket, intent band, profile, month, city and coverage."""
    ctx = LeadContext(spark, base)
    keys = ["phone", "lead_date"]
    rows = (flag_master(ctx)
            .join(ctx.daily_bucket.select(*keys, "bucket", "max_cta_id", "city"), keys, "left")
            .join(ctx.customer_type.select(*keys, "customer_type"), keys, "left")
            .filter(F.col("customer_type") == "New"))
    cta = F.col("max_cta_id")
    intent_band = (F.when(cta == 2, "over 10 g").when(cta.isin(0, 1), "under 10 g").otherwise("not filled"))
    keys = ["bucket", "intent_band", "profile", "month", "city", "scrubbed"]
    per_phone = (rows.select("phone", "outcome", intent_band.alias("intent_band"), "bucket", "profile", "scrubbed",
                             month_key("lead_date").alias("month"), normalize_city("city").alias("city"))
                 .groupBy(*keys, "phone")
                 .agg(*[F.max(F.when(F.col("outcome") == o, 1).otherwise(0)).alias(name) for o, name in OUTCOMES]))
    return per_phone.groupBy(*keys).agg(F.count(F.lit(1)).alias("new_leads"),
                                        *[F.sum(name).cast("bigint").alias(name) for _, name in OUTCOMES])


def bureau_union_snapshots(spark: SparkSession, base: str) -> DataFrame:
    """Both suppliers' tradelines as one text table, whatever types they arrive in."""
    t = LeadContext(spark, base).t
    named = {"customer_no": "person_id", "open_date": "open_raw", "close_date": "close_raw", "amount": "amount_raw",
             "balance": "balance_raw", "arrears": "arrears_raw"}
    return bureau.union_snapshots(t.bureau_lines, t.bureau_extract.withColumnsRenamed(named))


def bureau_gold_propensity(spark: SparkSession, base: str, as_of: dt.date = dt.date(2023, 7, 1)) -> DataFrame:
    """Chance that each person's next loan is a gold loan, learned from credit history before ``as_of``."""
    return bureau.gold_propensity(LeadContext(spark, base).t.bureau_lines, as_of)
