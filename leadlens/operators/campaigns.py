"""Campaign mapping and lead enrichment.

Leads carry a UTM campaign; a campaign dimension maps it to a bucket, a
channel group and a type.  The dimension is small and fixed in size (one row
per campaign name), so Spark broadcasts it on its own size estimate; the
joins never multiply lead rows because the dimension is first reduced to one
row per key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadlens.functions.cities import city_code, normalize_city
from leadlens.operators.leads import merge_archive
from leadlens.operators.ranking import first_per_key, flag

DIM_COLUMNS: tuple[str, ...] = (
    "name", "bucket", "bucket1", "type", "city_group", "channel_group",
    "channel_grouping", "sub_bucket", "search_bucket",
)

# Fallback labels when the dimension gives no usable bucket, by lead source:
# (source substrings, exact sources, bucket, channel_group, channel_grouping,
#  search_bucket, type).  The first matching rule wins.
FALLBACK_RULES: tuple[tuple[tuple[str, ...], tuple[str, ...], str, str, str, str, str], ...] = (
    (("google",), (), "SEM - BAU", "BAU", "SEM - BAU", "0", "BAU"),
    (("facebook", "fb"), (), "Facebook - Reach", "Facebook - Reach", "Reach Channels", "Facebook", "Experiment"),
    (("website",), ("organic",), "Website", "Website", "Website", "Website", "Website"),
)

# Affiliate partners whose leads are reported in the affiliate funnel.
AFFILIATES: tuple[str, ...] = ("loanbazaar", "paisaplus", "digitalatl", "creditkart", "goldsetu",
                               "rupeeway", "finnest")

# Qualification by campaign bucket (case-sensitive substrings): always,
# with intent 1 or 2, and only with intent 2.
QUALIFY_ANY: tuple[str, ...] = ("YT - Remarketing", "GDN - Remarketing", "Facebook - Remarketing",
                                "Website", "SEM - RQ", "SEM - BAU")
QUALIFY_INTENT_1_2: tuple[str, ...] = ("GDN - RQ", "GDN - Reach", "Discovery - Reach")
QUALIFY_INTENT_2: tuple[str, ...] = ("Facebook - Reach", "Facebook - ATL", "FB - RQ", "YT - RQ",
                                     "YT - Performance", "YT - Reach", "SEM - EXP", "Digital Affliate")


def _any_contains(col, parts: Sequence[str]):
    cond = None
    for p in parts:
        hit = col.contains(p)
        cond = hit if cond is None else (cond | hit)
    return F.coalesce(cond, F.lit(False))


def campaign_lookup(campaigns: DataFrame) -> DataFrame:
    """One dimension row per cleaned campaign key."""
    d = campaigns.withColumn("campaign_key", F.lower(F.trim(F.replace("utm_campaign", F.lit(","), F.lit("")))))
    d = d.filter(F.col("campaign_key").isNotNull() & (F.col("campaign_key") != ""))
    return first_per_key(d, ["campaign_key"], [("channel_grouping", "asc"), ("name", "asc")],
                         list(DIM_COLUMNS))


def campaign_map(leads: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Attach the dimension's labels to each lead record (left join)."""
    dim = campaign_lookup(campaigns)
    out = leads.join(dim, F.lower(F.trim(leads.campaign)) == dim.campaign_key, "left").drop("campaign_key")
    return out.withColumnRenamed("name", "campaign_name")


def campaign_fallback(mapped: DataFrame, rules=FALLBACK_RULES, drop_ungrouped: bool = True) -> DataFrame:
    """Fill unusable buckets from the lead source; drop leads without a group.

    Whether the bucket is unusable is decided once, on the mapped row, and
    the first matching rule then sets all five labels together.
    """
    b = F.trim("bucket")
    missing = F.col("_missing")
    src = F.lower(F.col("lead_source"))
    targets = ("bucket", "channel_group", "channel_grouping", "search_bucket", "type")
    exprs = {t: None for t in targets}
    for parts, exact, *labels in rules:
        cond = missing & (_any_contains(src, parts) | (src.isin(*exact) if exact else F.lit(False)))
        for t, label in zip(targets, labels):
            exprs[t] = F.when(cond, F.lit(label)) if exprs[t] is None else exprs[t].when(cond, F.lit(label))
    out = mapped.withColumn("_missing", F.col("bucket").isNull() | (b == "") | (F.col("bucket") == "#N/A"))
    out = out.withColumns({"mapped": flag(~missing), **{t: exprs[t].otherwise(F.col(t)) for t in targets}})
    out = out.drop("_missing")
    if drop_ungrouped:
        out = out.filter(F.col("channel_group").isNotNull() & (F.trim("channel_group") != ""))
    return out


def record_buckets(events: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Fallback-filled labels per record id (records without a group are absent)."""
    m = campaign_map(events.select("record_id", "lead_source", "campaign"), campaigns)
    return campaign_fallback(m)


def with_bucket(daily: DataFrame, buckets: DataFrame, cols: Sequence[str] = ("bucket",)) -> DataFrame:
    """Daily leads with the labels of their kept record (null when dropped)."""
    return daily.join(buckets.select("record_id", *cols), "record_id", "left")


def affiliate_partner(affiliates: Sequence[str] = AFFILIATES):
    """Affiliate partner of a lead: its source if listed, else the record's own source if listed.

    Partner feeds deliver the partner's name in the record's source field, while the
    payload's UTM source is usually blank.
    """
    src = F.lower(F.trim("lead_source"))
    rec = F.lower(F.trim("record_source"))
    return F.when(src.isin(*affiliates), src).when(rec.isin(*affiliates), rec)


def affiliate_map(daily: DataFrame, affiliates: Sequence[str] = AFFILIATES) -> DataFrame:
    """Affiliate leads with constant channel labels and a city code."""
    partner = affiliate_partner(affiliates)
    a = daily.withColumn("_partner", partner).filter(F.col("_partner").isNotNull())
    rest = [c for c in daily.columns if c not in ("phone", "lead_date", "lead_source")]
    return a.select("phone", "lead_date", F.col("_partner").alias("lead_source"),
                    F.lit("Digital Affliate").alias("bucket"),
                    F.lit("Affiliate").alias("channel_group"),
                    F.lit("Affiliate").alias("channel"),
                    F.col("_partner").alias("sub_bucket"),
                    city_code(normalize_city("city")).alias("city_code"), *rest)


def is_qualified():
    """Whether a lead qualifies, from its ``bucket`` and the day's intent ``max_cta_id``."""
    b, cta = F.col("bucket"), F.col("max_cta_id")
    return (_any_contains(b, QUALIFY_ANY)
            | (cta.isin(1, 2) & _any_contains(b, QUALIFY_INTENT_1_2))
            | ((cta == 2) & _any_contains(b, QUALIFY_INTENT_2)))


def qualify(daily_with_bucket: DataFrame) -> DataFrame:
    """Qualified lead flag from the bucket and the day's intent."""
    return daily_with_bucket.select("phone", "lead_date", "bucket", "max_cta_id", flag(is_qualified()).alias("qualified"))


def map_with_archive(live: DataFrame, archive: DataFrame, campaigns: DataFrame, first_loans: DataFrame) -> DataFrame:
    """Live daily leads under today's campaign mapping beside archived leads under the one of their time.

    ``archive`` rows keep their labels, whatever ``campaigns`` says today.  Rows
    of both without a usable bucket take labels from their source, and rows
    without a channel group go.  ``first_loans`` has each phone's first
    completed loan, which tells new from repeat customers.
    """
    labels = ["bucket", "channel_group", "search_bucket"]
    live = campaign_map(live.withColumnRenamed("record_id", "lead_id").select(
        "lead_id", "phone", "lead_date", "lead_source", "campaign", "city", "max_cta_id"), campaigns)
    rows = merge_archive(live, archive).withColumns({"channel_grouping": F.lit(None).cast("string"),
                                                     "type": F.lit(None).cast("string")})
    rows = campaign_fallback(rows).join(first_loans, "phone", "left")
    return rows.select("origin", "lead_id", "phone", "lead_date", "lead_source", "campaign",
                       normalize_city("city").alias("city"), F.col("max_cta_id").cast("int").alias("max_cta_id"), *labels,
                       flag(is_qualified()).alias("qualified"),
                       F.when(F.col("first_loan_date") < F.col("lead_date"), "Repeat").otherwise("New").alias("customer_type"))
