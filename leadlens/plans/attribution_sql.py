"""DuckDB statements of what the attribution and app-install jobs return (see ``sql_parts``)."""

from __future__ import annotations

from leadlens.plans.funnel_sql import CAMPAIGN_DIM, FALLBACK
from leadlens.plans.leads_sql import ACCOUNT_BY_TOKEN, CALL_LEADS_CTE, RESOLVED_CTE
from leadlens.plans.sql_parts import (AS_OF, EVENTS, FORMS, LEAD_CHAIN, LOANS, REQS, SCH, iso_week, phone,
                                      with_ctes)

_PAID_PARTS = ("goog", "fb", "acebook", "web", "you", "generic", "brand")

TOUCH_POOL = CALL_LEADS_CTE + f""",
touch_rows AS (
  SELECT 'form' AS origin, record_id AS touch_id, phone, lead_ts AS touch_ts,
         lower(trim(lead_source)) AS touch_source
  FROM events WHERE phone IS NOT NULL
  UNION ALL
  SELECT 'call', call_id, phone, lead_ts, lower(trim(lead_source)) FROM call_leads),
pool AS (
  SELECT *, CASE WHEN {" OR ".join(f"contains(touch_source, '{p}')" for p in _PAID_PARTS)} THEN 1 ELSE 2 END
           AS priority
  FROM touch_rows)"""

TOUCHES = with_ctes(FORMS, EVENTS, TOUCH_POOL) + "SELECT * FROM pool\n"

LOAN_PHONES = """loan_ph AS (
  SELECT txn_id, visit_date, phone AS ph FROM loans WHERE phone IS NOT NULL
  UNION
  SELECT txn_id, visit_date, alt_phone FROM loans WHERE alt_phone IS NOT NULL)"""

WINDOW_PICK = """recent AS (
  SELECT lp.txn_id, t.touch_source, t.touch_ts, t.priority
  FROM loan_ph lp JOIN pool t ON t.phone = lp.ph
   AND CAST(t.touch_ts AS DATE) BETWEEN lp.visit_date - 60 AND lp.visit_date
  QUALIFY row_number() OVER (PARTITION BY lp.txn_id ORDER BY t.priority, t.touch_ts, t.origin, t.touch_id) = 1),
first_touch AS (
  SELECT l.txn_id, l.visit_date, l.source,
         CASE WHEN r.txn_id IS NOT NULL THEN r.touch_source
              WHEN lower(trim(l.source)) = 'ops' THEN 'OPS' END AS lead_source,
         r.touch_ts, r.priority AS touch_priority
  FROM loans l LEFT JOIN recent r ON r.txn_id = l.txn_id)"""

PRIORITY_FIRST_TOUCH = with_ctes(FORMS, EVENTS, TOUCH_POOL, LOANS, LOAN_PHONES, WINDOW_PICK) + """
SELECT txn_id, visit_date, lead_source, touch_ts, touch_priority FROM first_touch
"""

LIFETIME = """ever AS (
  SELECT lp.txn_id, t.touch_source, t.priority
  FROM loan_ph lp JOIN pool t ON t.phone = lp.ph AND CAST(t.touch_ts AS DATE) <= lp.visit_date
  QUALIFY row_number() OVER (PARTITION BY lp.txn_id ORDER BY t.priority, t.touch_ts, t.origin, t.touch_id) = 1),
fallback AS (
  SELECT f.txn_id, f.visit_date,
         CASE WHEN f.lead_source IS NOT NULL THEN f.lead_source
              WHEN e.priority = 1 THEN e.touch_source END AS lead_source,
         CAST(f.lead_source IS NOT NULL AS INTEGER) AS in_window
  FROM first_touch f LEFT JOIN ever e ON e.txn_id = f.txn_id)"""

LIFETIME_FALLBACK = with_ctes(FORMS, EVENTS, TOUCH_POOL, LOANS, LOAN_PHONES, WINDOW_PICK, LIFETIME) + \
    "SELECT * FROM fallback\n"

VALIDATED_SOURCE = """validated AS (
  SELECT txn_id, coalesce(list_min(list_filter(tracker_sources, lambda x: x IS NOT NULL)),
                          'missing in source tracker') AS validated_source
  FROM loan_visits)"""

TRACKER_SOURCE = with_ctes(VALIDATED_SOURCE) + "SELECT * FROM validated\n"

CYCLE_DEDUP = """cycles AS (
  SELECT s.request_id, s.phone1 AS phone, s.loan_type, s.sch_date,
         (SELECT max(l.visit_date) FROM loans l WHERE l.phone = s.phone1 AND l.visit_date < s.sch_date)
           AS prev_loan
  FROM sch s WHERE s.phone1 IS NOT NULL),
first_in_cycle AS (
  SELECT * FROM cycles
  QUALIFY row_number() OVER (PARTITION BY phone, loan_type, prev_loan ORDER BY sch_date, request_id) = 1)"""

SCHEDULE_CYCLES = with_ctes(REQS, SCH, LOANS, CYCLE_DEDUP) + "SELECT * FROM first_in_cycle\n"

LEADS_WITH_BUCKET = """lead_buckets AS (
  SELECT d.phone, d.lead_date, d.campaign, b.bucket
  FROM daily d LEFT JOIN buckets b ON b.record_id = d.record_id)"""

SCHEDULE_CAMPAIGN_CTE = """sch_keys AS (
  SELECT DISTINCT phone1 AS phone, sch_date FROM sch WHERE phone1 IS NOT NULL),
sch_match AS (
  SELECT DISTINCT phone1 AS phone, sch_date, phone1 AS mp FROM sch WHERE phone1 IS NOT NULL
  UNION
  SELECT DISTINCT phone1, sch_date, phone2 FROM sch WHERE phone1 IS NOT NULL AND phone2 IS NOT NULL),
sch_best AS (
  SELECT m.phone, m.sch_date, l.lead_date, l.campaign, l.bucket
  FROM sch_match m JOIN lead_buckets l ON l.phone = m.mp AND l.lead_date <= m.sch_date
  QUALIFY row_number() OVER (PARTITION BY m.phone, m.sch_date ORDER BY l.lead_date DESC, l.phone) = 1),
sch_campaign AS (
  SELECT k.phone, k.sch_date, b.lead_date,
         CASE WHEN b.lead_date IS NOT NULL THEN b.campaign ELSE 'not mapped' END AS campaign,
         CASE WHEN b.lead_date IS NOT NULL THEN b.bucket ELSE 'not mapped' END AS bucket,
         CAST(b.lead_date IS NOT NULL AS INTEGER) AS mapped
  FROM sch_keys k LEFT JOIN sch_best b ON b.phone = k.phone AND b.sch_date = k.sch_date)"""

SCHEDULE_CAMPAIGN = with_ctes(*LEAD_CHAIN, CAMPAIGN_DIM, FALLBACK, LEADS_WITH_BUCKET, REQS, SCH,
                              SCHEDULE_CAMPAIGN_CTE) + "SELECT * FROM sch_campaign\n"

TXN_CAMPAIGN_CTE = f"""txn_loans AS (SELECT * FROM loans WHERE phone IS NOT NULL),
txn_match AS (
  SELECT txn_id, visit_date, phone AS mp FROM txn_loans
  UNION
  SELECT txn_id, visit_date, alt_phone FROM txn_loans WHERE alt_phone IS NOT NULL),
txn_best AS (
  SELECT m.txn_id, l.lead_date, l.campaign, l.bucket
  FROM txn_match m JOIN lead_buckets l ON l.phone = m.mp AND l.lead_date <= m.visit_date
  QUALIFY row_number() OVER (PARTITION BY m.txn_id ORDER BY l.lead_date DESC, l.phone) = 1),
txn_first AS (
  SELECT m.txn_id, min(l.lead_date) AS first_lead
  FROM txn_match m JOIN lead_buckets l ON l.phone = m.mp GROUP BY m.txn_id),
txn_campaign AS (
  SELECT t.txn_id, t.phone, t.visit_date,
         coalesce((SELECT max(p.visit_date) FROM txn_loans p WHERE p.phone = t.phone AND p.visit_date < t.visit_date),
                  DATE '1900-01-01') AS prev_loan,
         b.lead_date, f.first_lead,
         CASE WHEN b.lead_date IS NOT NULL THEN b.campaign ELSE 'not mapped' END AS campaign,
         CASE WHEN b.lead_date IS NOT NULL THEN b.bucket ELSE 'not mapped' END AS bucket,
         {iso_week('t.visit_date')} AS txn_week
  FROM txn_loans t LEFT JOIN txn_best b ON b.txn_id = t.txn_id LEFT JOIN txn_first f ON f.txn_id = t.txn_id)"""

TXN_CAMPAIGN = with_ctes(*LEAD_CHAIN, CAMPAIGN_DIM, FALLBACK, LEADS_WITH_BUCKET, LOANS, TXN_CAMPAIGN_CTE) + \
    "SELECT * FROM txn_campaign\n"

def staging_cte(leads: str = "events", carry: tuple[str, ...] = ()) -> str:
    """Every lead-request-loan path of the lead rows in ``leads``."""
    extra = "".join(f"e.{c}, " for c in carry)
    return f"""req_ph AS (
  SELECT request_id, req_date, status, preferred_date, phone1 AS phone FROM reqs WHERE phone1 IS NOT NULL
  UNION ALL
  SELECT request_id, req_date, status, preferred_date, phone2 FROM reqs WHERE phone2 IS NOT NULL),
loan_ph AS (
  SELECT txn_id, visit_date, phone AS ph FROM loans WHERE phone IS NOT NULL
  UNION
  SELECT txn_id, visit_date, alt_phone FROM loans WHERE alt_phone IS NOT NULL),
req_loans AS (
  SELECT DISTINCT r.request_id, r.phone, l.txn_id, l.visit_date
  FROM req_ph r JOIN loan_ph l ON l.ph = r.phone AND l.visit_date >= r.req_date),
staging AS (
  SELECT e.record_id, {extra}e.phone, e.lead_date, r.request_id, r.req_date AS request_date,
         r.status AS request_status, rl.txn_id, rl.visit_date, r.preferred_date
  FROM {leads} e
  LEFT JOIN req_ph r ON r.phone = e.phone AND r.req_date >= e.lead_date
  LEFT JOIN req_loans rl ON rl.request_id = r.request_id AND rl.phone = e.phone
  WHERE e.phone IS NOT NULL)"""


STAGING_CTE = staging_cte()

FUNNEL_PATHS = with_ctes(FORMS, EVENTS, REQS, LOANS, STAGING_CTE) + """
SELECT record_id, phone, lead_date, request_id, request_date, request_status, txn_id, visit_date FROM staging
"""

IDENTITY = f"""inst AS (
  SELECT device_id, user_id, channel,
         CASE WHEN contains(lower(campaign), 'uac') THEN campaign_id ELSE campaign END AS campaign_key,
         install_ts, city
  FROM app_installs WHERE lower(trim(campaign)) <> 'organic'),
grp AS (
  SELECT device_id, user_id, channel, campaign_key, min(install_ts) AS first_install,
         coalesce(array_to_string(list_sort(list_distinct(list(city) FILTER (WHERE city IS NOT NULL))), ' / '), '')
           AS cities
  FROM inst GROUP BY device_id, user_id, channel, campaign_key),
identity AS (
  SELECT g.*, {phone('a.phone')} AS phone
  FROM grp g JOIN app_accounts a ON a.user_id = g.user_id
  WHERE {phone('a.phone')} IS NOT NULL)"""

INSTALL_IDENTITY = with_ctes(IDENTITY) + "SELECT * FROM identity\n"

PAID_CTES = """app_rows AS (
  SELECT e.record_id, coalesce(e.phone, a.account_phone) AS phone, e.lead_date, e.lead_ts
  FROM events e LEFT JOIN acc_with_phone a ON a.phone_token = e.phone_token
  WHERE e.feed = 'app' AND coalesce(json_extract_string(e.j, '$.duplicate'), '') <> '1'),
app_daily AS (
  SELECT * FROM app_rows WHERE phone IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY phone, lead_date ORDER BY lead_ts, record_id) = 1),
paid AS (
  SELECT d.phone, d.lead_date, i.campaign_key
  FROM app_daily d JOIN identity i ON i.phone = d.phone AND CAST(i.first_install AS DATE) <= d.lead_date
  QUALIFY row_number() OVER (PARTITION BY d.phone, d.lead_date ORDER BY i.first_install DESC, i.campaign_key) = 1)"""

PAID_SPLIT = with_ctes(FORMS, EVENTS, ACCOUNT_BY_TOKEN, IDENTITY, PAID_CTES) + """
SELECT d.phone, d.lead_date, d.record_id, CAST(p.phone IS NOT NULL AS INTEGER) AS paid, p.campaign_key AS campaign
FROM app_daily d LEFT JOIN paid p ON p.phone = d.phone AND p.lead_date = d.lead_date
"""

_SRC = "lower(lead_source)"

MASTER_CTES = f"""paid_records AS (
  SELECT d.record_id, p.campaign_key FROM app_daily d JOIN paid p ON p.phone = d.phone AND p.lead_date = d.lead_date),
master_events AS (
  SELECT c.record_id, c.feed, c.phone, c.lead_ts, c.lead_date,
         CASE WHEN pr.campaign_key IS NOT NULL THEN 'app-paid' WHEN c.priority = 3 THEN 'app-unpaid'
              ELSE c.lead_source END AS lead_source,
         coalesce(pr.campaign_key, c.campaign) AS campaign, ev.medium, c.city, c.cta_id, c.priority
  FROM conformed c LEFT JOIN paid_records pr ON pr.record_id = c.record_id
  JOIN events ev ON ev.record_id = c.record_id
  UNION ALL
  SELECT call_id, 'call', phone, lead_ts, lead_date, lead_source, NULL, NULL, city, -1, 2 FROM call_leads),
channelled AS (
  SELECT *, CASE WHEN contains({_SRC}, 'website') THEN 'website' WHEN priority = 1 THEN 'referral'
                 WHEN contains({_SRC}, 'sms') THEN 'sms' WHEN contains({_SRC}, 'google') THEN 'google'
                 ELSE {_SRC} END AS channel
  FROM master_events WHERE lead_date < {AS_OF}),
per_channel AS (
  SELECT *, coalesce(contains({_SRC}, 'app'), false) AS is_app,
         CASE WHEN coalesce(contains({_SRC}, 'app'), false) AND NOT contains({_SRC}, 'fb') THEN 'applead'
              ELSE {_SRC} END AS lead_type
  FROM channelled
  QUALIFY row_number() OVER (PARTITION BY phone, lead_date, channel ORDER BY priority, lead_ts, record_id) = 1),
app_winners AS (
  SELECT * FROM per_channel WHERE is_app
  QUALIFY row_number() OVER (PARTITION BY phone, lead_date, lead_type ORDER BY priority, lead_ts, record_id) = 1),
master AS (
  SELECT * FROM per_channel WHERE NOT is_app
  UNION ALL
  SELECT * FROM app_winners)"""

LEAD_MASTER = with_ctes(FORMS, EVENTS, ACCOUNT_BY_TOKEN, IDENTITY, PAID_CTES, RESOLVED_CTE, CALL_LEADS_CTE,
                        MASTER_CTES) + """
SELECT phone, lead_date, channel, lead_type, record_id, feed, lead_ts, lead_source, campaign, city, cta_id, priority
FROM master
"""

APP_CREDIT = with_ctes(FORMS, EVENTS, IDENTITY, """inst_phone AS (
  SELECT phone, min(first_install) AS install FROM identity GROUP BY phone),
lead_times AS (
  SELECT i.phone, i.install,
         max(e.lead_ts) FILTER (WHERE e.feed = 'app' AND e.lead_ts >= i.install) AS app_lead,
         max(e.lead_ts) FILTER (WHERE e.feed <> 'app') AS other_lead
  FROM inst_phone i LEFT JOIN events e ON e.phone = i.phone
  GROUP BY i.phone, i.install)""") + """
SELECT phone, install, app_lead, other_lead,
       CAST(app_lead IS NOT NULL AND (other_lead IS NULL OR app_lead < other_lead) AS INTEGER) AS app_credit
FROM lead_times
"""

PREINSTALL_TOUCHES = with_ctes(FORMS, EVENTS, TOUCH_POOL, IDENTITY, """win_touches AS (
  SELECT i.device_id, i.user_id, i.channel, i.campaign_key, t.touch_source, t.touch_ts
  FROM identity i JOIN pool t ON t.phone = i.phone
   AND t.touch_ts BETWEEN i.first_install - INTERVAL 14 DAY AND i.first_install
  WHERE NOT contains(t.touch_source, 'app')),
per_source AS (
  SELECT device_id, user_id, channel, campaign_key, touch_source, max(touch_ts) AS last_touch_ts
  FROM win_touches GROUP BY ALL),
overall AS (
  SELECT device_id, user_id, channel, campaign_key,
         first(touch_source ORDER BY last_touch_ts DESC, touch_source) AS latest_source,
         array_to_string(list_sort(list(DISTINCT touch_source)), ' > ') AS trail
  FROM per_source GROUP BY device_id, user_id, channel, campaign_key)""") + """
SELECT p.device_id, p.user_id, p.channel, p.campaign_key, p.touch_source, p.last_touch_ts,
       CAST(p.touch_source = o.latest_source AS INTEGER) AS is_latest, o.trail
FROM per_source p JOIN overall o
  ON o.device_id = p.device_id AND o.user_id = p.user_id AND o.channel = p.channel
 AND o.campaign_key IS NOT DISTINCT FROM p.campaign_key
"""
