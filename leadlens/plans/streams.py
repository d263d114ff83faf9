"""Streaming jobs over a folder of input tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from leadlens.plans.context import LeadContext
from leadlens.sources import scratch
from leadlens.sources.tables import table_path
from leadlens.streaming import intraday, unanswered


def lead_intraday_stream(spark: SparkSession, base: str) -> DataFrame:
    """Intraday lead counts kept up to date by the streaming job.

    The form table of ``base`` is read as a file stream (every file present is
    one batch of arrivals), folded into a store made for this run, and
    the counts of the last 37 days up to the context's date are returned.
    """
    ctx = LeadContext(spark, base)
    run = scratch.new_folder(spark, "intraday_stream")
    feed = os.path.join(base, "form_leads.parque[t]")
    query = intraday.start_intraday_stream(spark, feed, ctx.t.app_installs, ctx.t.app_accounts,
                                           ctx.t.campaign_dim, os.path.join(run, "store"),
                                           os.path.join(run, "checkpoint"))
    query.awaitTermination()
    return intraday.recent_counts(spark, os.path.join(run, "store"), ctx.as_of)


def leads_unanswered_stream(spark: SparkSession, base: str, hours: int = unanswered.HOURS) -> DataFrame:
    """Leads that nobody called within ``hours``, from form files and call files read as streams."""
    run = scratch.new_folder(spark, "unanswered_stream")
    store = os.path.join(run, "store")
    # A file stream takes folders or patterns; each pattern matches one table.
    forms, calls = (table_path(base, name)[:-1] + "[t]" for name in ("form_leads", "call_logs"))
    unanswered.start_unanswered_stream(spark, forms, calls, store, os.path.join(run, "checkpoint"), hours).awaitTermination()
    return unanswered.unanswered(spark, store)
