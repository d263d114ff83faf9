"""Campaign mapping and lead enrichment reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadlens.operators import campaigns, channels
from leadlens.plans.context import LeadContext


def campaign_map(spark: SparkSession, base: str) -> DataFrame:
    """Dimension labels per lead record."""
    ctx = LeadContext(spark, base)
    m = campaigns.campaign_map(ctx.events.select("record_id", "campaign"), ctx.t.campaign_dim)
    return m.select("record_id", "campaign", "campaign_name", "bucket", "bucket1", "type", "city_group",
                    "channel_group", "channel_grouping", "sub_bucket", "search_bucket")


def campaign_fallback(spark: SparkSession, base: str) -> DataFrame:
    """Labels with source-based fallback; leads without a group dropped."""
    return LeadContext(spark, base).buckets.select(
        "record_id", "lead_source", "bucket", "channel_group", "channel_grouping", "search_bucket", "type", "mapped")


def channel_hierarchy(spark: SparkSession, base: str) -> DataFrame:
    """Channel source, channel and levels 2-4 for every mapped conformed lead."""
    ctx = LeadContext(spark, base)
    m = campaigns.campaign_map(ctx.conformed.select("record_id", "phone", "lead_date", "lead_source", "medium",
                                                    "campaign", "priority"), ctx.t.campaign_dim)
    h = channels.channel_hierarchy(m)
    return h.select("record_id", "phone", "lead_date", "lead_source", "campaign", "bucket", "channel_source",
                    "channel", "level2", "level3", "level4")


def affiliate_map(spark: SparkSession, base: str) -> DataFrame:
    """Affiliate daily leads with channel labels and a city code."""
    return campaigns.affiliate_map(LeadContext(spark, base).daily).select(
        "phone", "lead_date", "lead_source", "bucket", "channel_group", "channel", "sub_bucket", "city_code")


def leads_qualify(spark: SparkSession, base: str) -> DataFrame:
    """Qualified flag of each daily lead."""
    return campaigns.qualify(LeadContext(spark, base).daily_bucket)


def customer_new_repeat(spark: SparkSession, base: str) -> DataFrame:
    """New or Repeat customer at each daily lead."""
    return LeadContext(spark, base).customer_type
