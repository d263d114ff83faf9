"""Derived layers shared by the reports.

``LeadContext`` opens the input tables of one folder and builds each derived
layer (lead events, daily leads, credited conversions, call windows, bureau
lines, ...) at most once per context, as a lazy DataFrame.

The parsed lead events, the daily leads, their follow-up windows and the clean
bureau lines, which many branches of a job read, are written once per context
to the cluster's shared storage and read back.
"""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadlens.operators import attribution as attr
from leadlens.operators import bureau, calls, campaigns, installs, leads
from leadlens.sources.scratch import stage
from leadlens.sources.tables import TableSet

DEFAULT_AS_OF = dt.date(2024, 6, 30)
BUCKET_COLUMNS = ("bucket", "channel_group", "channel_grouping", "search_bucket", "type", "sub_bucket", "mapped")


class LeadContext:
    def __init__(self, spark: SparkSession, base: str, as_of: dt.date = DEFAULT_AS_OF):
        self.spark = spark
        self.base = base
        self.as_of = as_of
        self.t = TableSet(spark, base)

    # ------------------------------------------------------------ leads
    @cached_property
    def events(self) -> DataFrame:
        """Lead events, one per record id."""
        return stage(leads.parse_forms(self.t.form_leads), "lead_events")

    @cached_property
    def daily(self) -> DataFrame:
        return stage(leads.dedup_daily(self.events, self.as_of, extra=("record_source",)), "daily_leads")

    @cached_property
    def call_leads(self) -> DataFrame:
        return leads.leads_from_calls(self.t.call_logs, self.t.tracked_numbers)

    @cached_property
    def conformed(self) -> DataFrame:
        return leads.conform_feeds(self.events, self.t.app_installs, self.t.app_accounts)

    # ------------------------------------------------------------ campaigns
    @cached_property
    def buckets(self) -> DataFrame:
        return campaigns.record_buckets(self.events, self.t.campaign_dim)

    @cached_property
    def daily_bucket(self) -> DataFrame:
        return campaigns.with_bucket(self.daily, campaigns.record_buckets(self.daily, self.t.campaign_dim), BUCKET_COLUMNS)

    # ------------------------------------------------------------ conversions
    @cached_property
    def completed(self) -> DataFrame:
        return attr.completed_visits(self.t.loan_visits)

    @cached_property
    def daily_txns(self) -> DataFrame:
        return attr.clean_amounts(self.t.loan_visits)

    @cached_property
    def txn_credit(self) -> DataFrame:
        return attr.last_touch(self.daily, attr.loan_events(self.daily_txns))

    @cached_property
    def sch_credit(self) -> DataFrame:
        return attr.last_touch(self.daily, attr.schedule_events(self.t.visit_requests))

    @cached_property
    def funnel(self) -> DataFrame:
        return attr.funnel_lead_level(self.daily, self.sch_credit, self.txn_credit)

    @cached_property
    def customer_type(self) -> DataFrame:
        return attr.customer_new_repeat(self.daily, self.t.loan_visits)

    @cached_property
    def touches(self) -> DataFrame:
        return attr.touch_pool(self.events, self.call_leads)

    @cached_property
    def staging(self) -> DataFrame:
        return attr.funnel_staging(self.events, self.t.visit_requests, self.t.loan_visits)

    # ------------------------------------------------------------ calls
    @cached_property
    def windows(self) -> DataFrame:
        return stage(calls.lead_windows(self.daily), "lead_windows")

    @cached_property
    def outcomes(self) -> DataFrame:
        return calls.unify_outcomes(self.t.call_outcomes, self.t.outcome_ranks)

    @cached_property
    def best(self) -> DataFrame:
        return calls.best_outcome(self.windows, self.outcomes)

    @cached_property
    def effort(self) -> DataFrame:
        return calls.call_effort(self.windows, self.t.call_logs)

    @cached_property
    def funnel_calls(self) -> DataFrame:
        return calls.funnel_with_calls(self.funnel, self.best, self.effort)

    # ------------------------------------------------------------ installs
    @cached_property
    def identity(self) -> DataFrame:
        return installs.install_identity(self.t.app_installs, self.t.app_accounts)

    # ------------------------------------------------------------ bureau
    @cached_property
    def lead_phones(self) -> DataFrame:
        return self.events.filter(F.col("phone").isNotNull()).select("phone")

    @cached_property
    def bureau_clean(self) -> DataFrame:
        return stage(bureau.clean(self.t.bureau_lines, self.lead_phones), "bureau_lines")

    @cached_property
    def bureau_renewed(self) -> DataFrame:
        return bureau.renewals(self.bureau_clean)

    @cached_property
    def bureau_history(self) -> DataFrame:
        return bureau.history(self.daily, self.bureau_renewed, self.bureau_clean)

    @cached_property
    def exposure(self) -> DataFrame:
        return bureau.prior_exposure(self.daily, self.bureau_clean, self.completed)

    @cached_property
    def affluence(self) -> DataFrame:
        return bureau.affluence(self.daily, self.bureau_clean)

    @cached_property
    def next_loan(self) -> DataFrame:
        return bureau.next_loan(self.daily, self.bureau_clean)

    @cached_property
    def bureau_profile(self) -> DataFrame:
        return bureau.profile(self.exposure, self.affluence, bureau.scrubbed_people(self.bureau_clean))

    @cached_property
    def bureau_outcome(self) -> DataFrame:
        return bureau.outcome(self.funnel, self.next_loan, self.exposure)
