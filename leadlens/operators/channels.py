"""Reporting channels of mapped leads, by ordered tables of rules.

Each table is tried from the top; the first condition that holds decides.
Conditions and values are SQL expressions over the lead's columns, so a report
can pass tables of its own.  ``source`` is the lead source in lower case.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadlens.operators.campaigns import AFFILIATES

PARTNERS = ", ".join(f"'{partner}'" for partner in AFFILIATES)

#: Where a lead comes from.  ``priority`` 3 marks app leads without a paid install, 1 those of referrals.
SOURCES = (
    ("trim(bucket) not in ('', '#N/A')", "bucket"),
    (f"source in ({PARTNERS}, 'affiliate')", "'Affiliate'"),
    ("priority = 3", "'Organic App'"),
    ("source like '%app%'", "'Paid App'"),
    ("source like '%google%'", "'SEM'"),
    ("source like '%website%'", "'Website'"),
    ("priority = 1", "'Referral'"),
    ("source like '%sms%'", "'sms'"),
)

#: Channels by a part of ``channel_source`` in lower case.  The campaign table spells affiliates "Affliate".
CHANNELS = (
    ("discovery", "Discovery"), ("yt", "Youtube"), ("youtube", "Youtube"), ("sem", "SEM"), ("gdn", "GDN"),
    ("facebook", "Facebook"), ("fb - rq", "Facebook"), ("affiliate", "Affiliate"), ("affliate", "Affiliate"),
)

#: Levels 2 to 4 of a lead; a level that is left out repeats the one above it.
LEVELS = (
    ("source = 'google-app'", "medium"),
    ("channel = 'SEM'", "channel_source", "search_bucket", "sub_bucket"),
    ("channel in ('Youtube', 'Discovery', 'GDN')", "channel_source"),
    ("channel = 'Facebook' and lower(channel_group) like '%atl%'", "'ATL'", "channel_source", "channel_group"),
    ("channel = 'Facebook' and lower(channel_group) like '%app%'", "'App'", "channel_source", "channel_group"),
    ("channel = 'Facebook'", "'Web'", "channel_source", "channel_group"),
    ("channel = 'Website' and source rlike 'blog|static|website'", "'SEO'"),
    ("channel = 'Website'", "'NonSEO'"),
    ("channel = 'Affiliate' and source = 'digitalatl'", "'ATL'", "medium"),
    ("channel = 'Affiliate'", "'DM'", "lead_source"),
    ("channel = 'Organic App' and source like '%exp%'", "'Experiment'"),
    ("channel = 'Organic App'", "'Regular'"),
)


def first_match(rules: Sequence[tuple[Column, Column]], default: Column) -> Column:
    """Value of the first rule whose condition holds."""
    found = default
    for condition, value in reversed(rules):
        found = F.when(condition, value).otherwise(found)
    return found


def channel_hierarchy(mapped: DataFrame, sources=SOURCES, channels=CHANNELS, levels=LEVELS) -> DataFrame:
    """Add ``channel_source``, ``channel`` and ``level2`` to ``level4`` to mapped leads.

    Leads have ``lead_source``, ``priority``, ``medium`` and the labels of the
    campaign table.  Without a matching rule the channel source is the lead
    source, the channel is the channel source, and all levels are the channel.
    """
    out = mapped.withColumn("source", F.lower(F.trim("lead_source")))
    out = out.withColumn("channel_source", first_match(
        [(F.expr(condition), F.expr(value)) for condition, value in sources], F.col("lead_source")))
    out = out.withColumn("_part", F.lower("channel_source")).withColumn("channel", first_match(
        [(F.col("_part").contains(part), F.lit(name)) for part, name in channels], F.col("channel_source")))
    # The levels of a rule are chosen together, so each condition is tested once per lead.
    rules = [(F.expr(condition), _levels(values)) for condition, *values in levels]
    return out.withColumn("_levels", first_match(rules, _levels(["channel"]))).withColumns(
        {f"level{i}": F.col(f"_levels.level{i}") for i in (2, 3, 4)}).drop("source", "_part", "_levels")


def _levels(values: Sequence[str]) -> Column:
    repeated = [*values, *values[-1:] * 2][:3]
    return F.struct(*(F.expr(value).alias(f"level{i}") for i, value in enumerate(repeated, 2)))
