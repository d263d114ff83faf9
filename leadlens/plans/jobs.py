"""Whole jobs: build and store the lead, funnel, attribution and bureau marts.

Each job computes its marts from the input tables and stores them under the
warehouse folder (``leadlens.sources.sinks.warehouse_dir``).  Steps that feed
each other read the stored table of the previous step, which also cuts the
lineage between steps.  Reruns with unchanged input give identical tables.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadlens.functions.dates import month_key
from leadlens.operators import attribution as attr
from leadlens.operators import bureau, calls, campaigns, channels, leads
from leadlens.plans import bureau as bureau_plans
from leadlens.plans import reports as report_plans
from leadlens.plans.context import DEFAULT_AS_OF, LeadContext
from leadlens.plans.leads import lead_master_events
from leadlens.sources import sinks
from leadlens.sources.scratch import stage

SNAPSHOT_MONTHS = 8


def build_lead_master(ctx: LeadContext) -> DataFrame:
    master = leads.dedup_channel(lead_master_events(ctx), ctx.as_of)
    return sinks.full_refresh(master, sinks.mart_path(ctx.spark, ctx.base, "lead_master"))


def lead_master_build(spark: SparkSession, base: str) -> DataFrame:
    """Read all lead feeds, conform them, split paid app leads, add call leads,
    deduplicate to phone, day and channel, and store the lead master."""
    return build_lead_master(LeadContext(spark, base))


def lead_master_mapped(spark: SparkSession, base: str) -> DataFrame:
    """Enrich the stored lead master with journey, assignment and first-response
    data, map campaigns and channels, and store the mapped master."""
    ctx = LeadContext(spark, base)
    return sinks.full_refresh(mapped_master(ctx, build_lead_master(ctx)), sinks.mart_path(spark, base, "lead_master_mapped"))


def mapped_master(ctx: LeadContext, master: DataFrame) -> DataFrame:
    days = master.groupBy("phone", "lead_date").agg(F.min("lead_ts").alias("lead_ts"))
    journey = leads.journey_flags(ctx.events, days)
    assign = leads.assignment_flags(ctx.t.form_leads, days)
    response = calls.first_response(days, ctx.t.call_logs).select("phone", "lead_date", "first_call", "tat_min",
                                                                   "called")
    keys = ["phone", "lead_date"]
    enriched = (master.join(journey, keys, "left").join(assign, keys, "left").join(response, keys, "left"))
    return channels.channel_hierarchy(campaigns.campaign_fallback(
        campaigns.campaign_map(enriched, ctx.t.campaign_dim), drop_ungrouped=False))


def mapped_leads(ctx: LeadContext) -> DataFrame:
    return campaigns.map_with_archive(ctx.daily, leads.archived_leads(ctx.t.lead_archive), ctx.t.campaign_dim,
                                      attr.first_loans(ctx.t.loan_visits))


def mapped_leads_build(spark: SparkSession, base: str) -> DataFrame:
    """Merge the frozen archive into the daily leads, map campaigns, and store the mapped leads."""
    return sinks.full_refresh(mapped_leads(LeadContext(spark, base)), sinks.mart_path(spark, base, "mapped_leads"))


def marts_publish_nightly(spark: SparkSession, base: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Build the night's marts from one state of the input, and publish all of them or none.

    All tables are written as one version.  It becomes the current one only if
    no table repeats a key; until then, and if the run fails, readers keep the
    night before.  Returns each table's counts and whether the version was
    published.
    """
    ctx = LeadContext(spark, base, as_of)
    master = stage(leads.dedup_channel(lead_master_events(ctx), as_of), "lead_master")
    ctx.daily_bucket = stage(ctx.daily_bucket, "daily_labels")
    marts = {
        "lead_master_mapped": (mapped_master(ctx, master), ["feed", "record_id"]),
        "mapped_leads_build": (mapped_leads(ctx), ["origin", "lead_id"]),
        "funnel_with_calls": (ctx.funnel_calls, ["phone", "lead_date"]),
        "txn_campaign_refresh": (txn_campaigns(ctx), ["txn_id"]),
        "schedule_campaign_refresh": (schedule_campaigns(ctx), ["phone", "sch_date"]),
    }
    version = sinks.write_version({name: table for name, (table, _) in marts.items()}, sinks.mart_path(spark, base, "nightly"))

    def counted(name: str) -> tuple[str, int, int, int]:
        stored, key = spark.read.parquet(os.path.join(version, name)), marts[name][1]
        keys = stored.groupBy(*key).agg(F.count(F.lit(1)).alias("n")).agg(
            F.coalesce(F.sum("n"), F.lit(0)), F.count_if(F.col("n") > 1)).first()
        phones = stored.select(F.count_distinct("phone")).first()[0]
        return name, keys[0], phones, keys[1]

    counts = sinks.side_by_side(spark, counted, marts)
    sound = all(repeated == 0 for *_, repeated in counts)
    if sound:
        sinks.switch_to(spark, version)
    return spark.createDataFrame([(*row, int(sound)) for row in counts],
                                 "table_name string, n_rows long, n_phones long, repeated_keys long, published int")


def bureau_account_latest(spark: SparkSession, base: str) -> DataFrame:
    """Load both bureau suppliers' extracts, set unusable lines aside and store every account's latest state.

    The accounts and the quarantined lines, with the reason, are replaced together.
    """
    t = LeadContext(spark, base).t
    lines = bureau.typed_lines(t.bureau_lines).withColumn("supplier", F.lit("lines")).unionByName(
        bureau.typed_extract(t.bureau_extract).withColumn("supplier", F.lit("extract")))
    lines = stage(bureau.unusable(lines), "bureau_accounts")
    return sinks.publish({"accounts": bureau.latest_accounts(lines.where("reason is null").drop("reason")),
                          "quarantine": lines.where("reason is not null").distinct()},
                         sinks.mart_path(spark, base, "bureau_accounts"))["accounts"]


def affiliate_funnel_chain(spark: SparkSession, base: str) -> DataFrame:
    """Affiliate chain: raw daily leads, affiliate mapping, attribution, calls and
    the funnel report, each step stored and read back by the next."""
    ctx = LeadContext(spark, base)
    raw = sinks.full_refresh(ctx.daily, sinks.mart_path(spark, base, "affiliate_raw_leads"))
    mapped = sinks.full_refresh(campaigns.affiliate_map(raw), sinks.mart_path(spark, base, "affiliate_mapped_leads"))
    keys = ["phone", "lead_date"]
    sch = attr.last_touch(raw, attr.schedule_events(ctx.t.visit_requests))
    txn = attr.last_touch(raw, attr.loan_events(ctx.daily_txns))
    funnel = attr.funnel_lead_level(raw, sch, txn).join(mapped.select(*keys), keys, "left_semi")
    attributed = sinks.full_refresh(funnel, sinks.mart_path(spark, base, "affiliate_mid_low_funnel"))
    windows = calls.lead_windows(raw)
    best = calls.best_outcome(windows, ctx.outcomes)
    effort = calls.call_effort(windows, ctx.t.call_logs)
    enriched = sinks.full_refresh(calls.funnel_with_calls(attributed, best, effort),
                                  sinks.mart_path(spark, base, "affiliate_dispositions"))
    return report_plans.affiliate_funnel_report(ctx, mapped, enriched)


def snapshot_window(as_of: dt.date, months: int = SNAPSHOT_MONTHS) -> tuple[dt.date, dt.date]:
    start = as_of.replace(day=1)
    for _ in range(months - 1):
        start = (start - dt.timedelta(days=1)).replace(day=1)
    return start, as_of


def bureau_segment_snapshot(spark: SparkSession, base: str, start: dt.date | None = None,
                            end: dt.date | None = None) -> DataFrame:
    """Segment snapshot of the leads of the last eight months.

    Bureau lines are first reduced to the people of the cohort (a semi join),
    renewals are removed, history and later loans are computed, and the
    snapshot table is dropped and recreated with exactly the cohort's rows.
    """
    ctx = LeadContext(spark, base)
    lo, hi = snapshot_window(ctx.as_of)
    lo, hi = start or lo, end or hi
    cohort = ctx.daily.filter(F.col("lead_date").between(lo, hi))
    ctx.lead_phones = cohort.select("phone").distinct()
    report = bureau_plans.history_report(ctx).filter(F.col("lead_date").between(lo, hi))
    return sinks.full_refresh(report, sinks.mart_path(spark, base, "bureau_segment_snapshot"))


def bureau_flag_master(spark: SparkSession, base: str) -> DataFrame:
    """Flag-model bureau master for all channels, dropped and recreated."""
    ctx = LeadContext(spark, base)
    return sinks.full_refresh(bureau_plans.flag_master(ctx), sinks.mart_path(spark, base, "bureau_flag_master"))


def _refreshed(events: DataFrame, date_col: str, as_of: dt.date) -> DataFrame:
    """Events of the months that a refresh replaces; only these are attributed."""
    return events.filter(F.col(date_col).between(F.lit(sinks.rolling_window_start(as_of)), F.lit(as_of)))


def txn_source_refresh(spark: SparkSession, base: str) -> DataFrame:
    """Attribute completed loans of this and last month to touch sources and
    replace those months in the stored loan-source table."""
    ctx = LeadContext(spark, base)
    loans = _refreshed(attr.loan_touch_events(ctx.t.loan_visits), "visit_date", ctx.as_of)
    scored = attr.attr_priority_first_touch(loans, ctx.touches)
    rows = attr.lifetime_fallback(scored, "txn_id", "visit_date").join(
        attr.validated_source(ctx.t.loan_visits), "txn_id", "left")
    rows = rows.withColumn("yyyymm", month_key("visit_date"))
    stored = sinks.rolling_months(rows, sinks.mart_path(spark, base, "txn_sources"), "leadlens_txn_sources", ctx.as_of)
    start = sinks.rolling_window_start(ctx.as_of)
    return stored.filter(F.col("yyyymm") >= month_key(F.lit(start))).select(
        "txn_id", "visit_date", "lead_source", "in_window", "validated_source", "yyyymm")


def schedule_source_refresh(spark: SparkSession, base: str) -> DataFrame:
    """Attribute schedules of this and last month to touch sources and replace
    those months in the stored schedule-source table."""
    ctx = LeadContext(spark, base)
    ev = _refreshed(attr.schedule_touch_events(ctx.t.visit_requests), "sch_date", ctx.as_of)
    scored = attr.priority_first_touch(ev, ctx.touches, 60, id_col="request_id", date_col="sch_date",
                                       lifetime_phones="first_phone")
    scored = scored.withColumn("lead_source", attr.window_source())
    rows = attr.lifetime_fallback(scored, "request_id", "sch_date")
    rows = rows.withColumn("yyyymm", month_key("sch_date"))
    stored = sinks.rolling_months(rows, sinks.mart_path(spark, base, "schedule_sources"), "leadlens_schedule_sources",
                                  ctx.as_of)
    start = sinks.rolling_window_start(ctx.as_of)
    return stored.filter(F.col("yyyymm") >= month_key(F.lit(start))).select(
        "request_id", "sch_date", "lead_source", "in_window", "yyyymm")


def txn_campaigns(ctx: LeadContext) -> DataFrame:
    return attr.attr_txn_campaign(ctx.t.loan_visits, ctx.daily_bucket.select("phone", "lead_date", "campaign", "bucket"))


def txn_campaign_refresh(spark: SparkSession, base: str) -> DataFrame:
    """Map each completed loan to a campaign and replace the mapped loan table."""
    return sinks.full_refresh(txn_campaigns(LeadContext(spark, base)), sinks.mart_path(spark, base, "txn_campaigns"))


def schedule_campaigns(ctx: LeadContext) -> DataFrame:
    kept = attr.schedule_cycle_dedup(ctx.t.visit_requests, ctx.t.loan_visits).select("phone", "sch_date").distinct()
    rows = attr.attr_schedule_campaign(ctx.t.visit_requests, ctx.daily_bucket.select("phone", "lead_date",
                                                                                      "campaign", "bucket"))
    return rows.join(kept, ["phone", "sch_date"], "left_semi")


def schedule_campaign_refresh(spark: SparkSession, base: str) -> DataFrame:
    """Deduplicate schedules per loan cycle, map them to campaigns and replace the table."""
    return sinks.full_refresh(schedule_campaigns(LeadContext(spark, base)),
                              sinks.mart_path(spark, base, "schedule_campaigns"))


def staging_funnel_build(spark: SparkSession, base: str) -> DataFrame:
    """Pool form and call leads and store every lead-request-loan path.

    The missing-leads audit is derived from the same form records, so it is
    reported on its own and not fed back into the pool.
    """
    ctx = LeadContext(spark, base)
    forms = ctx.events.filter(F.col("phone").isNotNull()).select(
        F.lit("form").alias("origin"), "record_id", "phone", "lead_date")
    call_leads = ctx.call_leads.select(F.lit("call").alias("origin"), F.col("call_id").alias("record_id"),
                                       "phone", "lead_date")
    pool = forms.unionByName(call_leads)
    paths = attr.funnel_staging(pool, ctx.t.visit_requests, ctx.t.loan_visits, carry=("origin",))
    return sinks.full_refresh(paths, sinks.mart_path(spark, base, "staging_funnel"))


def lead_intraday_refresh(spark: SparkSession, base: str) -> DataFrame:
    """Recompute intraday lead counts from the rows that had arrived by the end of
    ``as_of`` and replace the stored intraday table."""
    ctx = LeadContext(spark, base)
    cutoff = dt.datetime.combine(ctx.as_of + dt.timedelta(days=1), dt.time())
    arrived = ctx.t.form_leads.filter(F.col("loaded_at") < F.lit(cutoff))
    events = leads.parse_forms(arrived)
    rows = report_plans.intraday_report(ctx, events)
    return sinks.full_refresh(rows, sinks.mart_path(spark, base, "intraday_leads"))
