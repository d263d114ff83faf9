"""DuckDB statements of what the lead jobs in ``leads`` return (see ``sql_parts``)."""

from __future__ import annotations

from leadlens.plans.sql_parts import (AS_OF, DAILY, EVENTS, FORMS, LEAD_CHAIN, MAX_INTENT, REQS, city_rule,
                                      jf, phone, with_ctes)

PHONE_KEYS = f"""
SELECT record_id, phone AS raw_phone, {phone('phone')} AS phone_clean FROM form_leads
"""

REQUEST_PHONES = with_ctes(REQS) + """
SELECT request_id, 1 AS position, phone1 AS phone FROM reqs WHERE phone1 IS NOT NULL
UNION ALL
SELECT request_id, 2 AS position, phone2 AS phone FROM reqs WHERE phone2 IS NOT NULL
"""

REQUEST_CITIES = f"""
SELECT request_id, city AS city_raw, {city_rule('city')} AS city FROM visit_requests
"""

LEAD_EVENTS = with_ctes(FORMS, EVENTS) + """
SELECT record_id, feed, phone, lead_ts, lead_date, lead_source, medium, campaign, city, cta_id, gclid,
       landing_url, applicant_name
FROM events
"""

MAX_INTENT_PER_DAY = with_ctes(FORMS, EVENTS, MAX_INTENT) + "SELECT * FROM max_intent\n"

DAILY_LEADS = with_ctes(*LEAD_CHAIN) + """
SELECT phone, lead_date, record_id, lead_ts, feed, lead_source, campaign, city, max_cta_id FROM daily
"""

ACCOUNT_BY_TOKEN = f"""acc AS (
  SELECT phone_token, user_id, city_id, {phone('phone')} AS account_phone FROM app_accounts
  WHERE phone_token IS NOT NULL),
acc_with_phone AS (
  SELECT * FROM acc WHERE account_phone IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY phone_token ORDER BY user_id) = 1),
acc_any AS (
  SELECT * FROM acc QUALIFY row_number() OVER (PARTITION BY phone_token ORDER BY user_id) = 1)"""

UNMASKED_PHONES = with_ctes(FORMS, ACCOUNT_BY_TOKEN) + f"""
SELECT f.record_id, f.phone_token, a.account_phone AS phone,
       CAST(a.account_phone IS NOT NULL AS INTEGER) AS matched
FROM forms f LEFT JOIN acc_with_phone a ON a.phone_token = f.phone_token
WHERE {phone('f.phone')} IS NULL AND f.phone_token IS NOT NULL
"""


def conformed_cte(events: str = "events") -> str:
    """The conformed feeds of the lead events in ``events``."""
    return f"""first_install AS (
  SELECT {phone('a.phone')} AS phone, min(CAST(i.install_ts AS DATE)) AS first_install
  FROM app_installs i JOIN app_accounts a ON a.user_id = i.user_id
  WHERE {phone('a.phone')} IS NOT NULL GROUP BY 1),
conformed AS (
  SELECT e.record_id, e.feed, e.phone, e.lead_ts, e.lead_date,
         CASE WHEN lower(trim(e.lead_source)) = 'digital-journey' THEN 'google' ELSE e.lead_source END
           AS lead_source,
         CASE WHEN lower(trim(e.lead_source)) = 'digital-journey' THEN 'digital-journey' ELSE e.campaign END
           AS campaign,
         e.city, e.cta_id,
         CASE WHEN e.feed = 'referral' THEN 1
              WHEN e.feed IN ('app', 'app_request')
                   AND (fi.first_install IS NULL OR fi.first_install > e.lead_date) THEN 3
              ELSE 2 END AS priority
  FROM {events} e LEFT JOIN first_install fi ON fi.phone = e.phone
  WHERE e.phone IS NOT NULL)"""


CONFORMED_CTE = conformed_cte()

# Conformed feeds whose masked phones were resolved through the account table.
RESOLVED_CTE = """resolved AS (
  SELECT e.* REPLACE (coalesce(e.phone, a.account_phone) AS phone)
  FROM events e LEFT JOIN acc_with_phone a ON a.phone_token = e.phone_token),
""" + conformed_cte("resolved")

CONFORMED_FEEDS = with_ctes(FORMS, EVENTS, CONFORMED_CTE) + "SELECT * FROM conformed\n"

ACCOUNT_LEADS = with_ctes(FORMS, ACCOUNT_BY_TOKEN) + f"""
SELECT f.record_id, coalesce({phone('f.phone')}, a.account_phone) AS phone, f.created_at AS lead_ts,
       CAST(f.created_at AS DATE) AS lead_date,
       CASE WHEN f.feed = 'referral' THEN 'Referral' ELSE 'app_request' END AS lead_source,
       a.city_id
FROM forms f LEFT JOIN acc_any a ON a.phone_token = f.phone_token
WHERE f.feed IN ('referral', 'app_request') AND coalesce({phone('f.phone')}, a.account_phone) IS NOT NULL
"""

CALL_LEADS_CTE = f"""call_leads AS (
  SELECT c.call_id, {phone('c.phone')} AS phone, c.call_ts AS lead_ts, CAST(c.call_ts AS DATE) AS lead_date,
         c.dialled_number, t.city, coalesce(t.source, 'support') AS lead_source
  FROM call_logs c LEFT JOIN tracked_numbers t ON t.dialled_number = c.dialled_number
  WHERE c.direction = 'inbound' AND c.queue = 'sales'
    AND (c.transferred_to IS NULL OR c.transferred_to <> 'support')
    AND (t.type = 'tracked' OR c.transferred_from = 'support')
    AND {phone('c.phone')} IS NOT NULL)"""

CALL_LEADS = with_ctes(CALL_LEADS_CTE) + "SELECT * FROM call_leads\n"


def _present(key: str) -> str:
    return f"coalesce(trim(json_extract_string(j, '$.{key}')) <> '', false)"


FORM_STAGES = with_ctes(FORMS) + f"""
SELECT record_id, feed,
       CASE WHEN feed IN ('app', 'app_request', 'referral') THEN
              CASE WHEN {_present('loan_amount')} THEN 'offer' WHEN {_present('google_address')} THEN 'address'
                   WHEN {_present('loanstartingtime')} THEN 'timeslot' ELSE 'phone' END
            ELSE
              CASE WHEN coalesce(lower(json_extract_string(j, '$.otp_verified')) = 'true', false) THEN 'OTP Verified'
                   WHEN {_present('loanstartingtime')} THEN 'Timeslot' WHEN {_present('google_address')} THEN 'Address'
                   WHEN {_present('scheme_name')} THEN 'Scheme' ELSE 'Phone' END
       END AS stage
FROM forms
"""

FEED_TIERS = with_ctes(FORMS, EVENTS, """tiered AS (
  SELECT record_id, phone, lead_date, feed,
         CASE feed WHEN 'landing_page' THEN 1 WHEN 'web_form' THEN 2 WHEN 'affiliate' THEN 3
                   WHEN 'journey' THEN 4 WHEN 'app' THEN 5 WHEN 'app_request' THEN 6
                   WHEN 'referral' THEN 7 END AS tier
  FROM events WHERE phone IS NOT NULL)""") + """
SELECT record_id, phone, lead_date, feed, tier FROM tiered
QUALIFY tier = min(tier) OVER (PARTITION BY phone, lead_date)
"""

MISSING_FROM_LANDING_FEED = with_ctes(FORMS, EVENTS) + """
SELECT phone, lead_date, record_id, lead_ts, feed, lead_source
FROM events e
WHERE phone IS NOT NULL AND feed <> 'landing_page'
  AND NOT EXISTS (SELECT 1 FROM events l WHERE l.feed = 'landing_page' AND l.phone = e.phone
                  AND l.lead_date = e.lead_date)
QUALIFY row_number() OVER (PARTITION BY phone, lead_date ORDER BY lead_ts, record_id) = 1
"""

FEED_FRESHNESS = f"""
SELECT feed, max(created_at) AS last_created, max(loaded_at) AS last_loaded,
       count(DISTINCT CASE WHEN CAST(created_at AS DATE) = {AS_OF} THEN {phone('phone')} END) AS today_leads,
       count(DISTINCT record_id) AS rows
FROM form_leads GROUP BY feed
"""

FIRST_SEEN = with_ctes(FORMS, EVENTS, CALL_LEADS_CTE, """pool AS (
  SELECT DISTINCT phone, lead_date FROM events WHERE phone IS NOT NULL
  UNION
  SELECT DISTINCT phone, lead_date FROM call_leads)""") + """
SELECT phone, lead_date, min(lead_date) OVER (PARTITION BY phone) AS first_seen,
       CASE WHEN lead_date = min(lead_date) OVER (PARTITION BY phone) THEN 'New' ELSE 'Repeat' END AS lead_type
FROM pool
"""

JOURNEYS_CTE = f"""journeys AS (
  SELECT {phone('phone')} AS phone, CAST(created_at AS DATE) AS d, created_at, record_id, j
  FROM forms WHERE feed = 'journey' AND {phone('phone')} IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY {phone('phone')}, CAST(created_at AS DATE)
                             ORDER BY created_at DESC, record_id DESC) = 1)"""

JOURNEY_FLAGS = with_ctes(*LEAD_CHAIN, JOURNEYS_CTE) + f"""
SELECT d.phone, d.lead_date, jr.record_id AS journey_record_id,
       CASE WHEN jr.j IS NOT NULL THEN lower(trim({jf('loan_type', 'jr.j')})) END
         AS loan_type,
       CASE WHEN jr.j IS NOT NULL THEN CAST(coalesce(lower(json_extract_string(jr.j, '$.is_digital')) = 'true', false)
         AS INTEGER) END AS is_digital,
       CASE WHEN jr.j IS NOT NULL THEN CAST(coalesce(lower(json_extract_string(jr.j, '$.address_done')) = 'true', false)
         AS INTEGER) END AS address_done,
       CASE WHEN jr.j IS NOT NULL THEN CAST(coalesce(lower(trim(json_extract_string(jr.j, '$.journey_status')))
         = 'completed', false) AS INTEGER) END AS journey_complete
FROM daily d LEFT JOIN journeys jr ON jr.phone = d.phone AND jr.d = d.lead_date
"""

ASSIGNED_CTE = f"""assigned AS (
  SELECT DISTINCT {phone('phone')} AS phone, CAST(created_at AS DATE) AS d FROM forms
  WHERE trim(assigned_to) <> '' AND {phone('phone')} IS NOT NULL)"""

ASSIGNMENT_FLAGS = with_ctes(*LEAD_CHAIN, ASSIGNED_CTE) + """
SELECT phone, lead_date, same_day_assign, adjacent_day_assign,
       greatest(same_day_assign, adjacent_day_assign) AS any_assign
FROM (
  SELECT d.phone, d.lead_date,
         CAST(EXISTS (SELECT 1 FROM assigned a WHERE a.phone = d.phone AND a.d = d.lead_date) AS INTEGER)
           AS same_day_assign,
         CAST(EXISTS (SELECT 1 FROM assigned a WHERE a.phone = d.phone AND a.d = d.lead_date - 1) AS INTEGER)
           AS adjacent_day_assign
  FROM daily d)
"""

REPEAT_PROFILE = with_ctes(FORMS, EVENTS, REQS, f"""lead_rows AS (SELECT * FROM events WHERE phone IS NOT NULL),
firsts AS (
  SELECT phone, record_id AS first_record_id, lead_source AS first_source FROM lead_rows
  QUALIFY row_number() OVER (PARTITION BY phone ORDER BY lead_date, lead_ts DESC, record_id) = 1),
spans AS (
  SELECT phone, min(lead_date) AS first_date, max(lead_date) AS last_date,
         count(DISTINCT lead_date) AS lead_days
  FROM lead_rows GROUP BY phone),
req_ph AS (
  SELECT request_id, phone1 AS phone, status, scheduled_for FROM reqs WHERE phone1 IS NOT NULL
  UNION
  SELECT request_id, phone2 AS phone, status, scheduled_for FROM reqs WHERE phone2 IS NOT NULL),
req_agg AS (
  SELECT phone, count(DISTINCT request_id) AS requests,
         min(scheduled_for) FILTER (WHERE lower(trim(status)) = 'scheduled') AS first_schedule
  FROM req_ph GROUP BY phone),
loan_ph AS (
  SELECT txn_id, {phone('phone')} AS phone FROM loan_visits WHERE lower(trim(status)) = 'completed'
  UNION
  SELECT txn_id, {phone('alt_phone')} AS phone FROM loan_visits WHERE lower(trim(status)) = 'completed'),
loan_agg AS (SELECT phone, count(DISTINCT txn_id) AS loans FROM loan_ph WHERE phone IS NOT NULL GROUP BY phone)""") + """
SELECT s.phone, f.first_record_id, f.first_source, s.first_date, s.last_date, s.lead_days,
       coalesce(r.requests, 0) AS requests, r.first_schedule, coalesce(l.loans, 0) AS loans
FROM spans s JOIN firsts f USING (phone)
LEFT JOIN req_agg r USING (phone) LEFT JOIN loan_agg l USING (phone)
"""

FEED_DELIVERIES = with_ctes(FORMS, EVENTS, f"""records AS (
  SELECT record_id, feed, CAST(loaded_at AS DATE) AS load_date, loaded_at > lead_ts + INTERVAL 24 HOUR AS late,
         j IS NULL AS unreadable,
         phone IS NULL AND NOT EXISTS (SELECT 1 FROM app_accounts a WHERE a.phone_token = events.phone_token
                                       AND {phone('a.phone')} IS NOT NULL) AS no_phone,
         (SELECT count(*) - 1 FROM form_leads f WHERE f.record_id = events.record_id) AS repeats
  FROM events)""", """days AS (
  SELECT feed, CAST(unnest(generate_series(min(load_date), max(load_date), INTERVAL 1 DAY)) AS DATE) AS load_date
  FROM records GROUP BY feed)""", """counts AS (
  SELECT d.feed, d.load_date, count(record_id) AS records, coalesce(sum(repeats), 0) AS repeats,
         count(*) FILTER (late) AS late, count(*) FILTER (unreadable) AS unreadable,
         count(*) FILTER (no_phone) AS no_phone, count(*) FILTER (unreadable OR no_phone) AS quarantined
  FROM days d LEFT JOIN records r ON r.feed = d.feed AND r.load_date = d.load_date
  GROUP BY d.feed, d.load_date)""", """usual AS (
  SELECT *, CASE WHEN count(*) OVER w = 28 THEN median(records) OVER w END AS usual
  FROM counts
  WINDOW w AS (PARTITION BY feed ORDER BY load_date ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING))""") + """
SELECT *, CASE WHEN records < usual / 2 THEN 1 ELSE 0 END AS alert FROM usual
"""

UNANSWERED_LEADS = with_ctes(FORMS, EVENTS) + f"""
SELECT record_id, phone, lead_ts, lead_ts + INTERVAL 24 HOUR AS due_ts, feed, lead_source
FROM events e
WHERE phone <> '9999999999' AND NOT EXISTS (
  SELECT 1 FROM call_logs c
  WHERE {phone('c.phone')} = e.phone AND c.call_ts BETWEEN e.lead_ts AND e.lead_ts + INTERVAL 24 HOUR)
"""
