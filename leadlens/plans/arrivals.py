"""Marts that follow newly arrived form files instead of being rebuilt.

Each mart is stored with the latest ``loaded_at`` it has seen.  A refresh looks
only for what rows loaded later can change; without such rows it changes
nothing.  Form files may grow, but rows that were there must stay.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadlens.operators import attribution as attr
from leadlens.operators import deliveries, leads, reports
from leadlens.operators.ranking import flag
from leadlens.plans.context import LeadContext
from leadlens.sources import sinks
from leadlens.sources.scratch import stage

LOADED_BEFORE = dt.datetime(2024, 1, 1)


def _store(rows: DataFrame, forms: DataFrame, path: str) -> DataFrame:
    return sinks.publish({"rows": rows, "seen": forms.agg(F.max("loaded_at").alias("loaded_at"))}, path)["rows"]


def _stored(spark: SparkSession, forms: DataFrame, path: str) -> tuple[DataFrame | None, DataFrame]:
    """The stored rows, if any, and the form rows that arrived since."""
    version = sinks.current_version(spark, path)
    if version is None:
        return None, forms
    seen = spark.read.parquet(os.path.join(version, "seen")).first()[0]
    new = forms if seen is None else forms.where(F.col("loaded_at") > F.lit(seen))
    return spark.read.parquet(os.path.join(version, "rows")), new


def refresh_loan_sources(ctx: LeadContext, forms: DataFrame, path: str, rebuild: bool = False) -> DataFrame:
    """Bring the stored source of each completed loan up to date with ``forms``.

    Only loans that are new or share a phone with a new form row are attributed
    again, and only touches of their phones are read for it.
    """
    stored, new = (None, forms) if rebuild else _stored(ctx.spark, forms, path)
    loans = attr.loan_touch_events(ctx.t.loan_visits)
    if stored is not None:
        if new.isEmpty():
            return stored
        phones = leads.parse_forms(new, distinct=False).select("phone").where("phone is not null").distinct()
        touched = loans.select("txn_id", F.explode("phones").alias("phone")).join(phones, "phone", "left_semi")
        unknown = loans.select("txn_id").join(stored, "txn_id", "left_anti")
        again = stage(touched.select("txn_id").union(unknown).distinct(), "loans_again")
        loans = loans.join(again, "txn_id", "left_semi")
    touches = attr.touch_pool(leads.parse_forms(forms), ctx.call_leads).join(
        loans.select(F.explode("phones").alias("phone")).distinct(), "phone", "left_semi")
    rows = attr.lifetime_fallback(attr.attr_priority_first_touch(loans, touches), "txn_id", "visit_date")
    if stored is not None:
        rows = stored.join(again, "txn_id", "left_anti").union(rows)
    return _store(rows, forms, path)


def txn_source_late_files(spark: SparkSession, base: str, loaded_before: dt.datetime = LOADED_BEFORE) -> DataFrame:
    """Attribute loans with the form rows loaded before a day, then with the rest as late files.

    Returns the stored state after the late files, with each loan's source before them and whether it changed.
    """
    ctx = LeadContext(spark, base)
    path = sinks.mart_path(spark, base, "loan_sources")
    early = refresh_loan_sources(ctx, ctx.t.form_leads.where(F.col("loaded_at") < F.lit(loaded_before)), path, rebuild=True)
    late = refresh_loan_sources(ctx, ctx.t.form_leads, path)
    both = late.join(early.select("txn_id", F.col("lead_source").alias("source_before")), "txn_id")
    return both.select("txn_id", "visit_date", "source_before", "lead_source", "in_window",
                       flag(~F.col("source_before").eqNullSafe(F.col("lead_source"))).alias("revised"))


def refresh_day_reach(spark: SparkSession, forms: DataFrame, path: str) -> DataFrame:
    """Bring the stored summaries of leads per day and source up to date; only days with new rows are read again."""
    stored, new = _stored(spark, forms, path)
    if stored is None:
        return _store(reports.day_reach(leads.parse_forms(forms)), forms, path)
    if new.isEmpty():
        return stored
    days = stage(new.select(F.to_date("created_at").alias("lead_date")).distinct(), "days_again")
    again = forms.withColumn("lead_date", F.to_date("created_at")).join(days, "lead_date", "left_semi").drop("lead_date")
    return _store(stored.join(days, "lead_date", "left_anti").select(stored.columns).union(
        reports.day_reach(leads.parse_forms(again))), forms, path)


def report_lead_reach(spark: SparkSession, base: str) -> DataFrame:
    """Distinct people each lead source reached per day, week, month and in all, from stored daily summaries."""
    forms = LeadContext(spark, base).t.form_leads
    return reports.period_reach(refresh_day_reach(spark, forms, sinks.mart_path(spark, base, "day_reach")))


def feeds_daily_check(spark: SparkSession, base: str) -> DataFrame:
    """Check each day's delivery of every feed and set unusable records aside.

    The daily counts and the quarantined records, whole and with the reason,
    are replaced together, so a rerun repeats no record.
    """
    t = LeadContext(spark, base).t
    records = stage(deliveries.delivered_records(t.form_leads, t.app_accounts), "delivered_records")
    unusable = t.form_leads.dropDuplicates(["record_id"]).join(
        records.where("reason is not null").select("record_id", "reason"), "record_id")
    return sinks.publish({"days": deliveries.daily_deliveries(records), "quarantine": unusable},
                         sinks.mart_path(spark, base, "feed_deliveries"))["days"]
