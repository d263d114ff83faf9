"""Shared pieces of the DuckDB statements that state what the jobs return.

Each ``*_sql`` module beside the plan modules holds, per job, one DuckDB
statement over the raw input tables (registered as views under their table
names).  The statements are a second, deliberately plain account of the
rules: correlated subqueries and ``row_number`` where the Spark jobs use
as-of windows and map-side aggregates.  The test suite runs both and compares
the rows, so a slip in either shows up as a difference.

The helpers below return SQL text; ``with_ctes`` joins named common table
expressions into one ``WITH`` clause.
"""

from __future__ import annotations

AS_OF = "DATE '2024-06-30'"
NO_EVENT_DATE = "DATE '2000-01-01'"


def phone(x: str) -> str:
    """Ten-digit phone key of raw text ``x``, or NULL."""
    squeezed = f"regexp_replace({x}, '\\s', '', 'g')"
    tail = f"right({squeezed}, 10)"
    return f"(CASE WHEN regexp_full_match({tail}, '[6-9][0-9]{{9}}') THEN {tail} END)"


def jf(key: str, j: str = "j") -> str:
    """Text of one payload key of JSON column ``j``: '' when missing, NULL when unreadable."""
    return f"(CASE WHEN {j} IS NOT NULL THEN coalesce(json_extract_string({j}, '$.{key}'), '') END)"


def iso_week(d: str) -> str:
    return f"CAST(isoyear({d}) * 100 + week({d}) AS INTEGER)"


def month_key(d: str) -> str:
    return f"CAST(year({d}) * 100 + month({d}) AS INTEGER)"


def with_ctes(*ctes: str) -> str:
    return "WITH " + ",\n".join(ctes) + "\n"


FORMS = """forms AS (
  SELECT record_id, feed, phone, phone_token, created_at, loaded_at, source AS record_source,
         lead_source AS column_source, assigned_to, data,
         CASE WHEN json_valid(data) THEN data END AS j
  FROM form_leads
  QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY loaded_at) = 1)"""

EVENTS = f"""events AS (
  SELECT record_id, feed,
         coalesce({phone('phone')}, {phone(jf('otp_verified_phone'))}) AS phone,
         created_at AS lead_ts, CAST(created_at AS DATE) AS lead_date,
         CASE WHEN lower({jf('source')}) LIKE '%website%' AND NOT lower({jf('utm_source')}) LIKE '%google%'
                THEN {jf('source')}
              WHEN {jf('utm_source')} = '' AND NOT lower({jf('unbounce_url')}) LIKE '%goldloan.example%'
                THEN column_source
              ELSE {jf('utm_source')} END AS lead_source,
         {jf('utm_medium')} AS medium,
         lower(trim({jf('utm_campaign')})) AS campaign,
         CASE WHEN j IS NULL THEN NULL
              WHEN json_type(j, '$.city') = 'OBJECT' THEN coalesce(json_extract_string(j, '$.city.value'), '')
              ELSE coalesce(json_extract_string(j, '$.city'), '') END AS city,
         coalesce(TRY_CAST(trim({jf('cta_id')}) AS INTEGER), -1) AS cta_id,
         {jf('gclid')} AS gclid, {jf('unbounce_url')} AS landing_url, {jf('applicant_name')} AS applicant_name,
         phone_token, assigned_to, phone AS raw_phone, record_source, j, loaded_at
  FROM forms)"""

MAX_INTENT = """max_intent AS (
  SELECT phone, lead_date, lead_source, max(cta_id) AS max_cta_id, count(*) AS n_records
  FROM events WHERE phone IS NOT NULL
  GROUP BY phone, lead_date, lead_source)"""

DAILY = f"""daily AS (
  SELECT e.phone, e.lead_date, e.record_id, e.lead_ts, e.feed, e.lead_source, e.campaign, e.city,
         m.max_cta_id, e.record_source
  FROM events e JOIN max_intent m
    ON e.phone = m.phone AND e.lead_date = m.lead_date AND e.lead_source IS NOT DISTINCT FROM m.lead_source
  WHERE e.lead_date < {AS_OF}
  QUALIFY row_number() OVER (PARTITION BY e.phone, e.lead_date ORDER BY e.lead_ts, e.feed, e.record_id) = 1)"""

LEAD_CHAIN = (FORMS, EVENTS, MAX_INTENT, DAILY)

TXNS = f"""txns AS (
  SELECT phone, alt_phone, visit_date, loan_type, CAST(sum(amt) AS DECIMAL(18,2)) AS amount,
         count(*) AS n_visits
  FROM (SELECT {phone('phone')} AS phone, {phone('alt_phone')} AS alt_phone, visit_date,
               lower(trim(loan_type)) AS loan_type,
               TRY_CAST(trim(replace(amount_raw, ',', '')) AS DECIMAL(18,2)) AS amt
        FROM loan_visits WHERE lower(trim(status)) = 'completed')
  WHERE phone IS NOT NULL AND amt IS NOT NULL AND amt < 100000000
  GROUP BY phone, alt_phone, visit_date, loan_type)"""

LOANS = f"""loans AS (
  SELECT txn_id, {phone('phone')} AS phone, {phone('alt_phone')} AS alt_phone, visit_date, source,
         lower(trim(loan_type)) AS loan_type
  FROM loan_visits WHERE lower(trim(status)) = 'completed')"""

REQS = """reqs0 AS (
  SELECT *, regexp_replace(phone_raw, '[,\\s]', '', 'g') AS packed FROM visit_requests),
reqs AS (
  SELECT *, CAST(created_at AS DATE) AS req_date,
         CASE WHEN length(packed) BETWEEN 10 AND 13 THEN right(packed, 10)
              WHEN length(packed) >= 14 THEN left(packed, 10) END AS phone1,
         CASE WHEN length(packed) >= 20 AND right(packed, 10) <> left(packed, 10)
              THEN right(packed, 10) END AS phone2
  FROM reqs0)"""

SCH = """sch AS (
  SELECT request_id, phone1, phone2, req_date AS sch_date, lower(trim(loan_type)) AS loan_type, source,
         amount, scheduled_for
  FROM reqs WHERE lower(trim(status)) = 'scheduled')"""


def last_touch(name: str, events: str, leads: str = "daily") -> str:
    """Credit ``events`` (phone, alt_phone, ev_date, ev_type, amount) to the leads in ``leads``."""
    return f"""{name}_ph AS (
  SELECT phone AS mp, phone, alt_phone, ev_date, ev_type, amount FROM {events}
  UNION ALL
  SELECT alt_phone AS mp, phone, alt_phone, ev_date, ev_type, amount FROM {events}
  WHERE alt_phone IS NOT NULL AND alt_phone <> phone),
{name}_cr AS (
  SELECT e.*, (SELECT max(d.lead_date) FROM {leads} d WHERE d.phone = e.mp AND d.lead_date <= e.ev_date)
         AS lead_date
  FROM {name}_ph e),
{name} AS (
  SELECT mp AS phone, lead_date, ev_date AS txn_date, ev_type AS txn_type, amount
  FROM {name}_cr WHERE lead_date IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY mp, lead_date
                             ORDER BY ev_date, phone, alt_phone, ev_type) = 1)"""


SCH_EVENTS = """sch_ev AS (
  SELECT phone1 AS phone, phone2 AS alt_phone, sch_date AS ev_date, loan_type AS ev_type,
         CAST(amount AS DECIMAL(18,2)) AS amount
  FROM sch WHERE phone1 IS NOT NULL)"""

TXN_EVENTS = """txn_ev AS (
  SELECT phone, alt_phone, visit_date AS ev_date, loan_type AS ev_type, amount FROM txns)"""

FUNNEL = f"""funnel AS (
  SELECT d.phone, d.lead_date, d.lead_source,
         CAST(s.txn_date IS NOT NULL AS INTEGER) AS sch, coalesce(s.txn_date, {NO_EVENT_DATE}) AS sch_date,
         CAST(t.txn_date IS NOT NULL AS INTEGER) AS txn, coalesce(t.txn_date, {NO_EVENT_DATE}) AS txn_date,
         t.txn_type, t.amount, {iso_week('d.lead_date')} AS lead_week,
         d.campaign, d.city, d.max_cta_id, d.record_id
  FROM daily d
  LEFT JOIN sch_cr s ON s.phone = d.phone AND s.lead_date = d.lead_date
  LEFT JOIN txn_cr t ON t.phone = d.phone AND t.lead_date = d.lead_date)"""

FUNNEL_CHAIN = (*LEAD_CHAIN, TXNS, REQS, SCH, SCH_EVENTS, TXN_EVENTS,
                last_touch("sch_cr", "sch_ev"), last_touch("txn_cr", "txn_ev"), FUNNEL)

WINDOWS = """win AS (
  SELECT phone, lead_date, lead_ts, next_lead,
         CASE WHEN next_lead IS NOT NULL AND next_lead < lead_date + 6 THEN next_lead
              ELSE lead_date + 6 END AS call_end,
         CASE WHEN next_lead IS NOT NULL AND next_lead < lead_date + 60 THEN next_lead
              ELSE lead_date + 60 END AS outcome_end
  FROM (SELECT *, lead(lead_date) OVER (PARTITION BY phone ORDER BY lead_date) AS next_lead FROM daily))"""

OUTCOMES = f"""ranks AS (
  SELECT lower(trim(outcome)) AS k, priority, status AS rank_status, sub_outcome AS rank_sub_outcome
  FROM outcome_ranks
  QUALIFY row_number() OVER (PARTITION BY lower(trim(outcome)) ORDER BY priority DESC, sub_outcome) = 1),
outs AS (
  SELECT DISTINCT outcome_id, log, {phone('phone')} AS phone, call_ts, outcome, agent FROM call_outcomes),
disp AS (
  SELECT o.outcome_id, o.log, o.phone, o.call_ts, o.outcome, coalesce(r.priority, 0) AS priority,
         r.rank_status, r.rank_sub_outcome, o.agent
  FROM outs o LEFT JOIN ranks r ON lower(trim(o.outcome)) = r.k
  WHERE o.phone IS NOT NULL)"""


def _pick(cond: str) -> str:
    return (f"first(o.outcome ORDER BY o.priority DESC, o.call_ts DESC, o.outcome_id DESC) "
            f"FILTER (WHERE {cond})")


BEST = f"""best_pairs AS (
  SELECT w.phone, w.lead_date, o.*
  FROM win w JOIN disp o ON o.phone = w.phone AND o.call_ts >= CAST(w.lead_date AS TIMESTAMP)
   AND CAST(o.call_ts AS DATE) <= w.outcome_end),
best AS (
  SELECT w.phone, w.lead_date,
         {_pick('o.outcome_id IS NOT NULL')} AS best,
         max(o.priority) AS best_priority,
         {_pick('CAST(o.call_ts AS DATE) = w.lead_date')} AS day0,
         {_pick("date_trunc('week', o.call_ts) = date_trunc('week', w.lead_date)")} AS week,
         {_pick('CAST(o.call_ts AS DATE) <= w.lead_date + 6')} AS d6,
         {_pick('CAST(o.call_ts AS DATE) <= w.lead_date + 13')} AS d13,
         {_pick('CAST(o.call_ts AS DATE) <= w.lead_date + 29')} AS d29,
         {_pick('CAST(o.call_ts AS DATE) <= w.lead_date + 59')} AS d59
  FROM win w LEFT JOIN best_pairs o ON o.phone = w.phone AND o.lead_date = w.lead_date
  GROUP BY w.phone, w.lead_date)"""

EFFORT = f"""calls AS (
  SELECT call_id, {phone('phone')} AS phone, call_ts, status, attempts, duration_s, talk_s FROM call_logs),
effort AS (
  SELECT w.phone, w.lead_date, count(*) AS calls, sum(c.attempts) AS attempts,
         sum(c.duration_s) AS duration, sum(c.talk_s) AS talk, sum(c.talk_s) // count(*) AS mean_talk,
         count(*) FILTER (WHERE c.status = 'answered') AS connects,
         min(c.call_ts) AS first_call, max(c.call_ts) AS last_call,
         (epoch_us(min(c.call_ts)) - epoch_us(min(w.lead_ts))) // 1000000 AS tat_s,
         CAST(CAST(min(c.call_ts) AS DATE) = w.lead_date AS INTEGER) AS same_day
  FROM win w JOIN calls c ON c.phone = w.phone AND c.call_ts >= w.lead_ts
   AND CAST(c.call_ts AS DATE) <= w.call_end
  GROUP BY w.phone, w.lead_date)"""

FUNNEL_CALLS = """funnel_calls AS (
  SELECT f.*, b.best, b.best_priority, e.calls, e.connects, e.tat_s, e.first_call,
         CAST(b.best IS NOT NULL AS INTEGER) AS has_outcome,
         CAST(e.phone IS NOT NULL AS INTEGER) AS has_call,
         CAST(b.best IS NOT NULL OR e.phone IS NOT NULL AS INTEGER) AS called
  FROM funnel f
  LEFT JOIN best b ON b.phone = f.phone AND b.lead_date = f.lead_date
  LEFT JOIN effort e ON e.phone = f.phone AND e.lead_date = f.lead_date)"""

CALL_CHAIN = (*FUNNEL_CHAIN, WINDOWS, OUTCOMES, BEST, EFFORT, FUNNEL_CALLS)


def city_rule(x: str) -> str:
    """Canonical city of raw text ``x`` (ordered substring rules)."""
    low = f"lower(trim({x}))"
    rules = [
        (("bang", "beng", "blr"), "Bengaluru"), (("hyd", "secunder"), "Hyderabad"),
        (("chenn", "madras"), "Chennai"), (("mumb", "bomb", "thane"), "Mumbai"),
        (("pune", "poona"), "Pune"), (("delhi", "gurg", "noida"), "Delhi"),
        (("kolk", "calc"), "Kolkata"), (("ahmed", "amdavad"), "Ahmedabad"),
        (("coimb", "kovai"), "Coimbatore"), (("vijay", "bezaw"), "Vijayawada"),
    ]
    parts = [f"WHEN {x} IS NULL OR {low} IN ('', '#n/a', '0', 'others', 'other') THEN 'Other'"]
    for needles, city in rules:
        cond = " OR ".join(f"contains({low}, '{n}')" for n in needles)
        parts.append(f"WHEN {cond} THEN '{city}'")
    return "(CASE " + " ".join(parts) + f" ELSE trim({x}) END)"


AFFILIATES = ("loanbazaar", "paisaplus", "digitalatl", "creditkart", "goldsetu", "rupeeway", "finnest")

_PARTNERS = ", ".join(f"'{a}'" for a in AFFILIATES)

# The partner is the lead's source when that names a partner, else the
# record's own source column (partner feeds leave the UTM source blank).
AFFILIATE_MAP = f"""aff0 AS (
  SELECT *, CASE WHEN lower(trim(lead_source)) IN ({_PARTNERS}) THEN lower(trim(lead_source))
                 WHEN lower(trim(record_source)) IN ({_PARTNERS}) THEN lower(trim(record_source)) END AS partner
  FROM daily),
aff AS (
  SELECT phone, lead_date, partner AS lead_source, 'Digital Affliate' AS bucket, 'Affiliate' AS channel_group,
         'Affiliate' AS channel, partner AS sub_bucket,
         CASE WHEN {city_rule('city')} = 'Other' THEN 'OTH' ELSE upper(left({city_rule('city')}, 3)) END
           AS city_code
  FROM aff0 WHERE partner IS NOT NULL)"""
