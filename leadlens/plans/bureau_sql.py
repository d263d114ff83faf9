"""DuckDB statements of what the credit-bureau jobs return (see ``sql_parts``)."""

from __future__ import annotations

from leadlens.plans.sql_parts import FUNNEL_CHAIN, LEAD_CHAIN, phone, with_ctes

SUBSTITUTES = "('5', '121', '123', '175', '176', '177', '179', '184', '185', '187', '189', '220', '225', '228')"


def day(x: str) -> str:
    """yyyy-M-d or d/M/yyyy text as a date, else NULL."""
    s = f"trim({x})"
    return (f"(CASE WHEN regexp_full_match({s}, '\\d{{4}}-\\d{{1,2}}-\\d{{1,2}}') "
            f"THEN CAST(try_strptime({s}, '%Y-%m-%d') AS DATE) "
            f"WHEN regexp_full_match({s}, '\\d{{1,2}}/\\d{{1,2}}/\\d{{4}}') "
            f"THEN CAST(try_strptime({s}, '%d/%m/%Y') AS DATE) END)")


CLEAN = f"""bclean AS (
  SELECT DISTINCT trim(person_id) AS person, account_no, trim(account_type) AS account_type,
         CASE WHEN upper(trim(lender_class)) IN ('PVT', 'PUB', 'NBF') THEN upper(trim(lender_class))
              ELSE 'Others' END AS lender,
         {day('open_raw')} AS open_date,
         coalesce({day('close_raw')}, DATE '2030-01-01') AS close_date,
         CASE WHEN trim(amount_raw) = '' THEN 0.0
              WHEN contains(lower(amount_raw), 'e') THEN 1000000.0
              ELSE TRY_CAST(trim(replace(amount_raw, ',', '')) AS DOUBLE) END AS amount,
         CAST(trim(account_type) = '191' AS INTEGER) AS is_gold
  FROM bureau_lines
  WHERE trim(person_id) IN (SELECT phone FROM events WHERE phone IS NOT NULL))"""

RENEWALS = """tagged AS (
  SELECT c.*, CAST(EXISTS (SELECT 1 FROM bclean g WHERE g.person = c.person AND g.is_gold = 1
                           AND date_diff('day', g.close_date, c.open_date) BETWEEN 0 AND 3) AS INTEGER) AS renewal
  FROM bclean c),
renewed AS (
  SELECT person, '191' AS account_type, lender, open_date, max(close_date) AS close_date, sum(amount) AS amount,
         count(*) AS n_lines, 1 AS is_gold, 0 AS renewal
  FROM tagged WHERE is_gold = 1 AND open_date IS NOT NULL AND renewal = 0
  GROUP BY person, open_date, lender
  UNION ALL
  SELECT person, account_type, lender, open_date, close_date, amount, 1, is_gold, renewal
  FROM tagged WHERE NOT (is_gold = 1 AND open_date IS NOT NULL))"""


def _gold_dates(lender: str | None = None) -> str:
    cond = "r.is_gold = 1" + (f" AND r.lender = '{lender}'" if lender else "")
    return f"count(DISTINCT r.open_date) FILTER (WHERE {cond})"


HISTORY = f"""scrubbed AS (SELECT DISTINCT person FROM bclean),
hist AS (
  SELECT d.phone, d.lead_date, CAST(s.person IS NOT NULL AS INTEGER) AS scrubbed,
         min(r.open_date) AS first_credit, max(r.open_date) AS last_credit, count(r.person) AS lines,
         {_gold_dates()} AS gold_dates,
         count(*) FILTER (WHERE r.account_type IN {SUBSTITUTES}) AS substitutes,
         {_gold_dates('PVT')} AS gold_pvt, {_gold_dates('PUB')} AS gold_pub,
         {_gold_dates('NBF')} AS gold_nbf, {_gold_dates('Others')} AS gold_oth
  FROM daily d
  LEFT JOIN renewed r ON r.person = d.phone AND r.open_date < d.lead_date
  LEFT JOIN scrubbed s ON s.person = d.phone
  GROUP BY d.phone, d.lead_date, s.person)"""

SEGMENT = """seg AS (
  SELECT phone, lead_date,
         CASE WHEN gold_dates + substitutes > 0 THEN gold_dates / (gold_dates + substitutes) END AS gold_share,
         CASE WHEN scrubbed = 0 THEN 'Not Scrubbed' WHEN lines = 0 THEN 'NTC' WHEN gold_dates = 0 THEN 'NTGL'
              WHEN gold_dates / (gold_dates + substitutes) < 0.3 THEN 'LIGHT'
              WHEN gold_dates / (gold_dates + substitutes) < 0.7 THEN 'MEDIUM' ELSE 'HEAVY' END AS segment
  FROM hist)"""

AFFINITY = """affinity AS (
  SELECT phone, lead_date,
         CASE WHEN gold_dates = 0 THEN NULL
              WHEN gold_pvt / gold_dates > 0.7 THEN 'PVT' WHEN gold_pub / gold_dates > 0.7 THEN 'PUB'
              WHEN gold_nbf / gold_dates > 0.7 THEN 'NBF' WHEN gold_oth / gold_dates > 0.7 THEN 'Others'
              ELSE 'MIXED' END AS institute
  FROM hist)"""

POST = """post AS (
  SELECT d.phone, d.lead_date, count(r.person) AS post_total,
         count(r.person) FILTER (WHERE r.lender = 'PVT') AS post_pvt,
         count(r.person) FILTER (WHERE r.lender = 'PUB') AS post_pub,
         count(r.person) FILTER (WHERE r.lender = 'NBF') AS post_nbf,
         count(r.person) FILTER (WHERE r.lender = 'Others') AS post_oth
  FROM daily d LEFT JOIN renewed r ON r.person = d.phone AND r.is_gold = 1 AND r.renewal = 0
   AND r.open_date BETWEEN d.lead_date + 1 AND d.lead_date + 30
  GROUP BY d.phone, d.lead_date)"""

NEW_REPEAT = f"""first_loan AS (
  SELECT {phone('phone')} AS phone, min(visit_date) AS first_loan_date FROM loan_visits
  WHERE lower(trim(status)) = 'completed' AND {phone('phone')} IS NOT NULL GROUP BY 1)"""

HISTORY_CHAIN = (*LEAD_CHAIN, CLEAN, RENEWALS, HISTORY)

CLEAN_LINES = with_ctes(*LEAD_CHAIN, CLEAN) + "SELECT * FROM bclean\n"

RENEWED_LINES = with_ctes(*LEAD_CHAIN, CLEAN, RENEWALS) + "SELECT * FROM renewed\n"

CREDIT_HISTORY = with_ctes(*HISTORY_CHAIN) + "SELECT * FROM hist\n"

CREDIT_SEGMENT = with_ctes(*HISTORY_CHAIN, SEGMENT) + "SELECT * FROM seg\n"

LENDER_AFFINITY = with_ctes(*HISTORY_CHAIN, AFFINITY) + "SELECT * FROM affinity\n"

POST_LEAD_LOANS = with_ctes(*LEAD_CHAIN, CLEAN, RENEWALS, POST) + "SELECT * FROM post\n"

HISTORY_REPORT_CTE = """history_report AS (
  SELECT f.phone, f.lead_date, s.segment, a.institute, h.gold_dates, h.substitutes, p.post_total,
         f.txn AS loan, CAST(coalesce(f.txn = 1 AND f.txn_type = 'fresh', false) AS INTEGER) AS fresh,
         CAST(coalesce(f.txn = 1 AND f.txn_type = 'fresh', false)
              AND NOT coalesce(fl.first_loan_date < f.lead_date, false) AS INTEGER) AS fresh_new
  FROM funnel f
  JOIN hist h ON h.phone = f.phone AND h.lead_date = f.lead_date
  JOIN seg s ON s.phone = f.phone AND s.lead_date = f.lead_date
  JOIN affinity a ON a.phone = f.phone AND a.lead_date = f.lead_date
  JOIN post p ON p.phone = f.phone AND p.lead_date = f.lead_date
  LEFT JOIN first_loan fl ON fl.phone = f.phone)"""

HISTORY_REPORT = with_ctes(*FUNNEL_CHAIN, CLEAN, RENEWALS, HISTORY, SEGMENT, AFFINITY, POST, NEW_REPEAT,
                           HISTORY_REPORT_CTE) + "SELECT * FROM history_report\n"

DOMINANT_LENDER = with_ctes(*LEAD_CHAIN, CLEAN, """per AS (
  SELECT person, lender, count(*) AS lines, sum(count(*)) OVER (PARTITION BY person) AS total
  FROM bclean GROUP BY person, lender)""") + """
SELECT person, lender, lines, lines / total AS share FROM per
QUALIFY row_number() OVER (PARTITION BY person ORDER BY lines DESC, lender) = 1
"""

EXPOSURE = f"""own AS (
  SELECT {phone('phone')} AS phone, min(visit_date) AS first_loan FROM loan_visits
  WHERE lower(trim(status)) = 'completed' AND {phone('phone')} IS NOT NULL GROUP BY 1),
exposure AS (
  SELECT d.phone, d.lead_date,
         coalesce(sum(c.amount) FILTER (WHERE c.is_gold = 1), 0.0) AS gold_amount,
         coalesce(sum(c.amount) FILTER (WHERE c.account_type IN {SUBSTITUTES}), 0.0) AS sub_amount,
         CAST(coalesce(min(o.first_loan) < d.lead_date, false) AS INTEGER) AS own_loan,
         CAST(count(c.person) FILTER (WHERE c.is_gold = 1) > 0 AS INTEGER) AS rival_gold,
         CAST(count(c.person) > 0 AS INTEGER) AS any_credit
  FROM daily d
  LEFT JOIN bclean c ON c.person = d.phone AND c.open_date < d.lead_date
  LEFT JOIN own o ON o.phone = d.phone
  GROUP BY d.phone, d.lead_date)"""

PRIOR_EXPOSURE = with_ctes(*LEAD_CHAIN, CLEAN, EXPOSURE) + "SELECT * FROM exposure\n"

GOLD_FREQUENCY_CTE = """pairs AS (
  SELECT DISTINCT person, open_date, is_gold FROM bclean WHERE amount > 0 AND open_date IS NOT NULL),
freq AS (
  SELECT d.phone, d.lead_date, count(p.person) AS pairs, coalesce(sum(p.is_gold), 0) AS gold_pairs
  FROM daily d LEFT JOIN pairs p ON p.person = d.phone AND p.open_date <= d.lead_date
  GROUP BY d.phone, d.lead_date),
band AS (
  SELECT phone, lead_date, pairs, CAST(gold_pairs AS BIGINT) AS gold_pairs,
         CASE WHEN pairs = 0 THEN '0' WHEN gold_pairs = 0 THEN NULL
              WHEN gold_pairs / pairs <= 0.3 THEN 'Light' WHEN gold_pairs / pairs <= 0.7 THEN 'Medium'
              ELSE 'Heavy' END AS band
  FROM freq)"""

GOLD_FREQUENCY = with_ctes(*LEAD_CHAIN, CLEAN, GOLD_FREQUENCY_CTE) + "SELECT * FROM band\n"

AFFLUENCE_CTE = """first_affluent AS (
  SELECT person, min(open_date) AS first_affluent FROM bclean
  WHERE open_date IS NOT NULL
    AND (account_type IN ('213', '58', '187', '195', '221') OR (account_type = '47' AND amount > 100000)
         OR (account_type = '189' AND amount > 30000) OR (account_type = '123' AND amount > 500000))
  GROUP BY person),
affluence AS (
  SELECT d.phone, d.lead_date, f.first_affluent,
         CAST(coalesce(f.first_affluent < d.lead_date, false) AS INTEGER) AS affluent
  FROM daily d LEFT JOIN first_affluent f ON f.person = d.phone)"""

AFFLUENCE = with_ctes(*LEAD_CHAIN, CLEAN, AFFLUENCE_CTE) + "SELECT * FROM affluence\n"

NEXT_LOAN_CTE = """next_loan AS (
  SELECT d.phone, d.lead_date,
         min(c.open_date) FILTER (WHERE c.is_gold = 1) AS next_gold,
         first(c.lender ORDER BY c.open_date, c.lender) FILTER (WHERE c.is_gold = 1) AS next_gold_lender,
         min(c.open_date) AS next_any,
         first(c.account_type ORDER BY c.open_date, c.account_type) FILTER (WHERE c.person IS NOT NULL)
           AS next_any_type
  FROM daily d LEFT JOIN bclean c ON c.person = d.phone AND c.open_date >= d.lead_date
  GROUP BY d.phone, d.lead_date)"""

NEXT_LOAN = with_ctes(*LEAD_CHAIN, CLEAN, NEXT_LOAN_CTE) + "SELECT * FROM next_loan\n"

PROFILE_CTE = """profile AS (
  SELECT e.phone, e.lead_date,
         CASE WHEN e.own_loan = 0 AND e.rival_gold = 0 AND e.any_credit = 0 AND a.affluent = 0 THEN 'NTC'
              WHEN e.any_credit = 1 AND e.own_loan = 0 AND e.rival_gold = 0 THEN
                CASE WHEN a.affluent = 1 THEN 'NTGL - Affluent' ELSE 'NTGL - Non Affluent' END
              ELSE 'Non NTGL' END AS profile,
         CAST(EXISTS (SELECT 1 FROM bclean c WHERE c.person = e.phone) AS INTEGER) AS scrubbed
  FROM exposure e JOIN affluence a ON a.phone = e.phone AND a.lead_date = e.lead_date)"""

PROFILE = with_ctes(*LEAD_CHAIN, CLEAN, EXPOSURE, AFFLUENCE_CTE, PROFILE_CTE) + "SELECT * FROM profile\n"

OUTCOME_CTE = """lead_outcome AS (
  SELECT f.phone, f.lead_date, f.txn AS converted,
         CAST(n.next_gold IS NOT NULL AS INTEGER) AS rival_gold_after,
         CAST(n.next_any IS NOT NULL AND n.next_any_type <> '191' AS INTEGER) AS other_loan_after,
         e.own_loan AS other_flag
  FROM funnel f
  JOIN next_loan n ON n.phone = f.phone AND n.lead_date = f.lead_date
  JOIN exposure e ON e.phone = f.phone AND e.lead_date = f.lead_date),
outcome AS (
  SELECT *, CASE WHEN converted = 1 THEN 'Converted' WHEN rival_gold_after = 1 THEN 'Rival Gold Loan'
                 WHEN other_loan_after = 1 THEN 'Other Loan' ELSE 'Not Seeking' END AS outcome
  FROM lead_outcome)"""

OUTCOME = with_ctes(*FUNNEL_CHAIN, CLEAN, NEXT_LOAN_CTE, EXPOSURE, OUTCOME_CTE) + "SELECT * FROM outcome\n"

LATEST_ACCOUNTS = f"""
WITH all_lines AS (
  SELECT trim(person_id) AS person, account_no, trim(account_type) AS account_type, lender_class,
         {day('open_raw')} AS open_date, coalesce({day('close_raw')}, DATE '2030-01-01') AS close_date,
         CASE WHEN trim(amount_raw) = '' THEN 0 WHEN contains(lower(amount_raw), 'e') THEN 1000000
              ELSE TRY_CAST(trim(replace(amount_raw, ',', '')) AS DOUBLE) END AS amount, pulled_on, 'lines' AS supplier
  FROM bureau_lines
  UNION ALL
  SELECT right(CAST(CAST(customer_no AS BIGINT) AS VARCHAR), 10), account_no, CAST(account_type AS VARCHAR), lender_class,
         open_date, coalesce(close_date, DATE '2030-01-01'), coalesce(amount, 0), pulled_on, 'extract'
  FROM bureau_extract),
named AS (
  SELECT * REPLACE (CASE WHEN upper(trim(lender_class)) IN ('PVT', 'PUB', 'NBF') THEN upper(trim(lender_class))
                    ELSE 'Others' END AS lender_class)
  FROM all_lines WHERE {phone('person')} IS NOT NULL AND trim(account_no) <> '')
SELECT person, account_no, account_type, lender_class AS lender, open_date, close_date, amount, pulled_on, supplier,
       (SELECT count(DISTINCT o.pulled_on) FROM named o WHERE o.person = n.person AND o.account_no = n.account_no) AS pulls
FROM named n
QUALIFY row_number() OVER (PARTITION BY person, account_no ORDER BY pulled_on DESC, supplier, account_type, lender_class,
                           open_date, close_date, amount) = 1
"""
