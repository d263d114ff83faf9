"""DuckDB statements of what the campaign, funnel and call jobs return (see ``sql_parts``)."""

from __future__ import annotations

from leadlens.plans.sql_parts import (AFFILIATE_MAP, BEST, CALL_CHAIN, DAILY, EFFORT, EVENTS, FORMS, FUNNEL_CHAIN,
                                      LEAD_CHAIN, MAX_INTENT, OUTCOMES, TXNS, WINDOWS, last_touch, phone,
                                      with_ctes)

CAMPAIGN_DIM = """dim AS (
  SELECT lower(trim(replace(utm_campaign, ',', ''))) AS k, name AS campaign_name, bucket, bucket1, type,
         city_group, channel_group, channel_grouping, sub_bucket, search_bucket
  FROM campaign_dim
  WHERE lower(trim(replace(utm_campaign, ',', ''))) <> ''
  QUALIFY row_number() OVER (PARTITION BY lower(trim(replace(utm_campaign, ',', '')))
                             ORDER BY channel_grouping NULLS LAST, name NULLS LAST) = 1),
mapped AS (
  SELECT e.record_id, e.campaign, e.lead_source, d.*
  FROM events e LEFT JOIN dim d ON d.k = lower(trim(e.campaign)))"""


def _fallback(col: str, google: str, facebook: str, website: str) -> str:
    src = "lower(lead_source)"
    return (f"CASE WHEN NOT missing THEN {col} "
            f"WHEN contains({src}, 'google') THEN '{google}' "
            f"WHEN contains({src}, 'facebook') OR contains({src}, 'fb') THEN '{facebook}' "
            f"WHEN contains({src}, 'website') OR {src} = 'organic' THEN '{website}' "
            f"ELSE {col} END")


FALLBACK = f"""flagged AS (
  SELECT *, (bucket IS NULL OR trim(bucket) = '' OR bucket = '#N/A') AS missing FROM mapped),
filled AS (
  SELECT record_id, lead_source,
         {_fallback('bucket', 'SEM - BAU', 'Facebook - Reach', 'Website')} AS bucket,
         {_fallback('channel_group', 'BAU', 'Facebook - Reach', 'Website')} AS channel_group,
         {_fallback('channel_grouping', 'SEM - BAU', 'Reach Channels', 'Website')} AS channel_grouping,
         {_fallback('search_bucket', '0', 'Facebook', 'Website')} AS search_bucket,
         {_fallback('type', 'BAU', 'Experiment', 'Website')} AS type,
         CAST(NOT missing AS INTEGER) AS mapped, sub_bucket
  FROM flagged),
buckets AS (
  SELECT * FROM filled WHERE channel_group IS NOT NULL AND trim(channel_group) <> '')"""

CAMPAIGN_LABELS = with_ctes(FORMS, EVENTS, CAMPAIGN_DIM) + """
SELECT record_id, campaign, campaign_name, bucket, bucket1, type, city_group, channel_group, channel_grouping,
       sub_bucket, search_bucket
FROM mapped
"""

CAMPAIGN_FALLBACK = with_ctes(FORMS, EVENTS, CAMPAIGN_DIM, FALLBACK) + """
SELECT record_id, lead_source, bucket, channel_group, channel_grouping, search_bucket, type, mapped FROM buckets
"""

AFFILIATE_LEADS = with_ctes(*LEAD_CHAIN, AFFILIATE_MAP) + "SELECT * FROM aff\n"


def _contains_any(col: str, parts: tuple[str, ...]) -> str:
    return "(" + " OR ".join(f"contains({col}, '{p}')" for p in parts) + ")"


def qualified(bucket: str, cta: str) -> str:
    """Whether a lead qualifies, as 0 or 1."""
    any_intent = ("YT - Remarketing", "GDN - Remarketing", "Facebook - Remarketing", "Website", "SEM - RQ", "SEM - BAU")
    either = ("GDN - RQ", "GDN - Reach", "Discovery - Reach")
    highest = ("Facebook - Reach", "Facebook - ATL", "FB - RQ", "YT - RQ", "YT - Performance", "YT - Reach", "SEM - EXP",
               "Digital Affliate")
    return (f"CAST(coalesce({_contains_any(bucket, any_intent)} OR ({cta} IN (1, 2) AND {_contains_any(bucket, either)}) "
            f"OR ({cta} = 2 AND {_contains_any(bucket, highest)}), false) AS INTEGER)")


QUALIFIED_LEADS = with_ctes(*LEAD_CHAIN, CAMPAIGN_DIM, FALLBACK) + f"""
SELECT d.phone, d.lead_date, b.bucket, d.max_cta_id, {qualified('b.bucket', 'd.max_cta_id')} AS qualified
FROM daily d LEFT JOIN buckets b ON b.record_id = d.record_id
"""

NEW_OR_REPEAT = with_ctes(*LEAD_CHAIN, f"""first_loan AS (
  SELECT {phone('phone')} AS phone, min(visit_date) AS first_loan_date FROM loan_visits
  WHERE lower(trim(status)) = 'completed' AND {phone('phone')} IS NOT NULL GROUP BY 1)""") + """
SELECT d.phone, d.lead_date, f.first_loan_date,
       CASE WHEN f.first_loan_date < d.lead_date THEN 'Repeat' ELSE 'New' END AS customer_type
FROM daily d LEFT JOIN first_loan f ON f.phone = d.phone
"""

DAILY_LOAN_AMOUNTS = with_ctes(TXNS) + "SELECT * FROM txns\n"

LAST_TOUCH_LOANS = with_ctes(*LEAD_CHAIN, TXNS, """txn_ev AS (
  SELECT phone, alt_phone, visit_date AS ev_date, loan_type AS ev_type, amount FROM txns)""",
                             last_touch("txn_cr", "txn_ev")) + "SELECT * FROM txn_cr\n"

LEAD_FUNNEL = with_ctes(*FUNNEL_CHAIN) + """
SELECT phone, lead_date, lead_source, sch, sch_date, txn, txn_date, txn_type, amount, lead_week FROM funnel
"""

LEAD_WINDOWS = with_ctes(*LEAD_CHAIN, WINDOWS) + "SELECT * FROM win\n"

UNIFIED_OUTCOMES = with_ctes(OUTCOMES) + "SELECT * FROM disp\n"

BEST_OUTCOMES = with_ctes(*LEAD_CHAIN, WINDOWS, OUTCOMES, BEST) + "SELECT * FROM best\n"

CALL_EFFORT = with_ctes(*LEAD_CHAIN, WINDOWS, EFFORT) + "SELECT * FROM effort\n"

FUNNEL_WITH_CALLS = with_ctes(*CALL_CHAIN) + """
SELECT phone, lead_date, sch, txn, best, best_priority, calls, connects, tat_s, first_call, has_outcome,
       has_call, called
FROM funnel_calls
"""

FIRST_RESPONSE = with_ctes(*LEAD_CHAIN, f"""calls AS (
  SELECT {phone('phone')} AS phone, call_ts FROM call_logs WHERE {phone('phone')} IS NOT NULL),
firsts AS (
  SELECT d.phone, d.lead_date, d.lead_ts,
         (SELECT min(c.call_ts) FROM calls c WHERE c.phone = d.phone AND c.call_ts >= d.lead_ts) AS first_call
  FROM daily d)""") + """
SELECT phone, lead_date, lead_ts, first_call,
       date_diff('minute', date_trunc('minute', lead_ts), date_trunc('minute', first_call)) AS tat_min,
       CAST(first_call IS NOT NULL AS INTEGER) AS called
FROM firsts
"""

TALK_CTES = f"""talk_calls AS (
  SELECT {phone('phone')} AS phone, call_ts, talk_s FROM call_logs),
first_lead AS (SELECT phone, min(lead_ts) AS first_ts FROM daily GROUP BY phone),
talk AS (
  SELECT c.phone, count(DISTINCT CAST(c.call_ts AS DATE)) AS days_called, count(*) AS attempts,
         count(*) FILTER (WHERE c.talk_s > 0) AS successes,
         count(*) FILTER (WHERE c.talk_s BETWEEN 1 AND 29) AS band_under_30,
         count(*) FILTER (WHERE c.talk_s BETWEEN 30 AND 60) AS band_30_60,
         count(*) FILTER (WHERE c.talk_s BETWEEN 60 AND 120) AS band_60_120,
         count(*) FILTER (WHERE c.talk_s > 120) AS band_over_120,
         CAST((epoch_us(min(c.call_ts)) - epoch_us(min(f.first_ts))) / 1000000.0 < 300 AS INTEGER) AS fast_tat
  FROM talk_calls c JOIN first_lead f ON f.phone = c.phone
  GROUP BY c.phone)"""

TALK_PROFILE = with_ctes(*LEAD_CHAIN, TALK_CTES) + "SELECT * FROM talk\n"

UNCONVERTED_WEEK = with_ctes(*FUNNEL_CHAIN, f"""calls AS (
  SELECT {phone('phone')} AS phone, call_ts, talk_s, date_trunc('week', CAST(call_ts AS DATE)) AS week
  FROM call_logs WHERE {phone('phone')} IS NOT NULL),
per_lead AS (
  SELECT d.phone, d.lead_date, d.lead_ts, count(DISTINCT CAST(c.call_ts AS DATE)) AS days_called,
         count(c.call_ts) AS attempts,
         count(*) FILTER (WHERE c.talk_s > 0) AS successes,
         count(*) FILTER (WHERE c.talk_s > 0 AND c.talk_s < 30) AS band_under_30,
         count(*) FILTER (WHERE c.talk_s >= 30 AND c.talk_s <= 60) AS band_30_60,
         count(*) FILTER (WHERE c.talk_s >= 60 AND c.talk_s <= 120) AS band_60_120,
         count(*) FILTER (WHERE c.talk_s > 120) AS band_over_120, min(c.call_ts) AS first_call
  FROM funnel f JOIN daily d ON d.phone = f.phone AND d.lead_date = f.lead_date
  LEFT JOIN calls c ON c.phone = d.phone AND c.week = date_trunc('week', d.lead_date)
  WHERE f.sch = 0 AND f.txn = 0 AND f.phone <> '9999999999'
  GROUP BY d.phone, d.lead_date, d.lead_ts)""") + """
SELECT phone, lead_date, CAST(attempts > 0 AS INTEGER) AS called, days_called, attempts, successes, band_under_30,
       band_30_60, band_60_120, band_over_120, first_call, date_sub('second', lead_ts, first_call) AS tat_s,
       CAST(coalesce(date_sub('second', lead_ts, first_call) < 300, false) AS INTEGER) AS fast_tat
FROM per_lead
"""

LATEST_OUTCOME = with_ctes(*LEAD_CHAIN, OUTCOMES, """latest AS (
  SELECT phone, outcome, call_ts FROM disp WHERE outcome IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY phone ORDER BY call_ts DESC, outcome_id DESC) = 1)""") + """
SELECT d.phone, d.lead_date,
       CASE WHEN d.lead_date <= CAST(l.call_ts AS DATE) THEN l.outcome ELSE 'No Disposition' END AS outcome,
       CASE WHEN d.lead_date <= CAST(l.call_ts AS DATE) THEN l.call_ts END AS outcome_ts
FROM daily d LEFT JOIN latest l ON l.phone = d.phone
"""

UNUSABLE = ("busy", "wrong no", "switched off", "ringing", "dnd", "duplicate", "out of area", "test lead")

AFFILIATE_FUNNEL = with_ctes(*CALL_CHAIN, AFFILIATE_MAP, f"""rows AS (
  SELECT a.lead_source, f.campaign, f.lead_date, CAST(year(f.lead_date) * 100 + month(f.lead_date) AS INTEGER)
           AS month, f.lead_week, a.city_code, f.phone, f.max_cta_id, f.best, f.called, f.sch, f.txn, f.txn_type,
         (f.max_cta_id = 2) AS intent2,
         (f.max_cta_id = 2 AND a.city_code IS NOT NULL
          AND upper(a.city_code) NOT IN ('OTHERS', 'OTHER', 'OTH', '0')) AS served
  FROM funnel_calls f JOIN aff a ON a.phone = f.phone AND a.lead_date = f.lead_date)""") + f"""
SELECT lead_source, campaign, lead_date, month, lead_week, city_code,
       count(DISTINCT phone) AS leads,
       count(DISTINCT phone) FILTER (WHERE intent2) AS intent2,
       count(DISTINCT phone) FILTER (WHERE served) AS served,
       count(DISTINCT phone) FILTER (WHERE served AND best IS NOT NULL
                                     AND lower(trim(best)) NOT IN ({", ".join(f"'{u}'" for u in UNUSABLE)})) AS usable,
       count(DISTINCT phone) FILTER (WHERE called = 1) AS called,
       sum(sch) AS sch, sum(txn) AS txn,
       count(*) FILTER (WHERE txn = 1 AND txn_type = 'fresh') AS txn_fresh,
       count(*) FILTER (WHERE txn = 1 AND txn_type = 'takeover') AS txn_takeover
FROM rows
GROUP BY lead_source, campaign, lead_date, month, lead_week, city_code
"""
