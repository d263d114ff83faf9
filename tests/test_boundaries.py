"""Boundary cases with answers worked out by hand.

Each test writes a tiny table set and runs the same job a user runs.  All
phone numbers, names and payloads here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import Row

from leadlens.operators import bureau
from leadlens.plans import attribution, calls, campaigns, installs, leads, reports
from leadlens.sources import sinks
from tests.tables import at, day, form, write_tables

A, B, C = "9000000001", "9000000002", "9000000003"


@pytest.fixture
def tables(tmp_path, odd):
    def make(**t):
        return write_tables(str(tmp_path / "tables"), odd, **t)
    return make


def rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_phone_split_by_length(spark, tables):
    base = tables(visit_requests=[
        {"request_id": 1, "phone_raw": "900000001", "created_at": at(0), "updated_at": at(0)},
        {"request_id": 2, "phone_raw": "919000000002", "created_at": at(0), "updated_at": at(0)},
        {"request_id": 3, "phone_raw": "900000000312345", "created_at": at(0), "updated_at": at(0)},
        {"request_id": 4, "phone_raw": "9000000004x9000000005", "created_at": at(0), "updated_at": at(0)},
        {"request_id": 5, "phone_raw": "9000000006, 9000000006", "created_at": at(0), "updated_at": at(0)},
    ])
    got = rows(leads.phone_split(spark, base), "request_id", "position", "phone")
    assert got == [(2, 1, "9000000002"), (3, 1, "9000000003"), (4, 1, "9000000004"), (4, 2, "9000000005"),
                   (5, 1, "9000000006")]


def test_phone_key_rule(spark, tables):
    base = tables(form_leads=[
        form(1, "+91 90000 00001", at(0)), form(2, "09000000002", at(0)), form(3, "-", at(0)),
        form(4, "", at(0)), form(5, None, at(0)), form(6, "5000000006", at(0)), form(7, "900000007", at(0)),
    ])
    got = dict(rows(leads.phone_normalize(spark, base), "record_id", "phone_clean"))
    assert got == {1: "9000000001", 2: "9000000002", 3: None, 4: None, 5: None, 6: None, 7: None}


def test_payload_missing_key_and_broken_json(spark, tables):
    base = tables(form_leads=[
        form(1, A, at(0), payload="{}", lead_source="walk-in"),
        form(2, B, at(0), payload='{"source": "website", "cta_id": "-"'),
        form(3, C, at(0), payload={"source": "web", "utm_source": "google", "cta_id": "-",
                                   "city": {"value": "Banglore"}}),
    ])
    got = {r.record_id: r for r in leads.leads_parse_forms(spark, base).collect()}
    assert got[1].medium == "" and got[1].cta_id == -1 and got[1].lead_source == "walk-in"
    assert got[2].medium is None and got[2].city is None and got[2].lead_source is None
    assert got[3].city == "Banglore" and got[3].lead_source == "google" and got[3].cta_id == -1


def test_daily_lead_keeps_earliest_row_with_days_best_intent(spark, tables):
    base = tables(form_leads=[
        form(1, A, at(3, 9), payload={"source": "website", "utm_source": "google", "cta_id": "-"}),
        form(2, A, at(3, 10), payload={"source": "website", "utm_source": "google", "cta_id": "2"}),
        form(2, A, at(3, 10), payload={"source": "website", "utm_source": "google", "cta_id": "2"}),
    ])
    got = rows(leads.leads_dedup_daily(spark, base), "phone", "record_id", "max_cta_id")
    assert got == [(A, 1, 2)]


def test_new_or_repeat_customer(spark, tables):
    base = tables(form_leads=[form(1, A, at(5)), form(2, A, at(6))],
                  loan_visits=[{"txn_id": 1, "phone": A, "visit_date": day(5), "status": "Completed",
                                "source": "ops", "amount_raw": "1,000"}])
    got = rows(campaigns.customer_new_repeat(spark, base), "lead_date", "customer_type")
    assert got == [(day(5), "New"), (day(6), "Repeat")]


def _loan(txn_id, phone, n, alt=None, source="ops", status="completed", loan_type="fresh", **cols):
    row = {"txn_id": txn_id, "phone": phone, "alt_phone": alt, "visit_date": day(n), "status": status,
           "source": source, "amount_raw": "10,000", "loan_type": loan_type}
    row.update(cols)
    return row


def test_last_touch_credits_latest_earlier_lead(spark, tables):
    base = tables(form_leads=[form(1, A, at(1)), form(2, A, at(5))],
                  loan_visits=[_loan(1, A, 4), _loan(2, A, 5), _loan(3, A, 9)])
    got = rows(attribution.attr_last_touch(spark, base), "lead_date", "txn_date")
    assert got == [(day(1), day(4)), (day(5), day(5))]


def test_last_touch_loan_with_two_phones_credits_both(spark, tables):
    base = tables(form_leads=[form(1, A, at(1)), form(2, B, at(2))],
                  loan_visits=[_loan(1, A, 3, alt=B)])
    got = rows(attribution.attr_last_touch(spark, base), "phone", "lead_date")
    assert got == [(A, day(1)), (B, day(2))]


def _touch(record_id, phone, n, source):
    return form(record_id, phone, at(n), payload={"source": source, "utm_source": source, "cta_id": "1"})


def test_priority_first_touch_takes_oldest_best_touch_in_window(spark, tables):
    base = tables(form_leads=[_touch(1, A, 39, "google"), _touch(2, A, 40, "google"), _touch(3, A, 90, "google"),
                              _touch(4, A, 45, "vendorx")],
                  loan_visits=[_loan(1, A, 100, source="branch")])
    got = attribution.attr_priority_first_touch(spark, base).collect()
    assert [(r.lead_source, r.touch_ts) for r in got] == [("google", at(40))]


def test_lifetime_fallback_and_ops(spark, tables):
    base = tables(form_leads=[_touch(1, A, 10, "google"), _touch(2, B, 10, "google")],
                  loan_visits=[_loan(1, A, 100, source="branch"), _loan(2, B, 100, source="ops")])
    got = rows(attribution.attr_lifetime_fallback(spark, base), "txn_id", "lead_source", "in_window")
    assert got == [(1, "google", 0), (2, "OPS", 1)]


def test_schedule_cycles_end_at_a_loan(spark, tables):
    reqs = [{"request_id": i, "phone_raw": A, "created_at": at(n), "updated_at": at(n), "status": "scheduled",
             "loan_type": "fresh"} for i, n in ((1, 1), (2, 3), (3, 5), (4, 6))]
    base = tables(visit_requests=reqs, loan_visits=[_loan(1, A, 5)])
    got = rows(attribution.schedule_cycle_dedup(spark, base), "sch_date", "prev_loan")
    assert got == [(day(1), None), (day(6), day(5))]


def test_app_credit_against_other_channels(spark, tables):
    accounts = [{"user_id": i, "phone": p, "phone_token": f"t{i}", "created_at": at(0), "role": "customer"}
                for i, p in ((1, A), (2, B), (3, C))]
    inst = [{"device_id": f"d{i}", "user_id": i, "install_ts": at(1), "campaign": "uac_x", "campaign_id": "77",
             "channel": "google"} for i in (1, 2, 3)]
    forms = [form(1, A, at(3), feed="app"), form(2, A, at(2)), form(3, B, at(3), feed="app"), form(4, B, at(4)),
             form(5, C, at(3), feed="app")]
    base = tables(form_leads=forms, app_accounts=accounts, app_installs=inst)
    got = rows(installs.app_vs_other_credit(spark, base), "phone", "app_credit")
    assert got == [(A, 0), (B, 1), (C, 1)]


def test_follow_up_windows(spark, tables):
    base = tables(form_leads=[form(1, A, at(1)), form(2, A, at(4))])
    got = rows(calls.calls_lead_windows(spark, base), "lead_date", "call_end", "outcome_end")
    assert got == [(day(1), day(4), day(4)), (day(4), day(10), day(64))]


def _call(call_id, phone, ts, talk=0, status="answered"):
    return {"call_id": call_id, "phone": phone, "call_ts": ts, "direction": "outbound", "queue": "sales",
            "status": status, "attempts": 1, "duration_s": talk + 5, "talk_s": talk}


def test_first_response_counts_minute_boundaries(spark, tables):
    base = tables(form_leads=[form(1, A, at(1, 10, 0, 59))], call_logs=[_call(1, A, at(1, 10, 1, 1))])
    got = rows(calls.calls_first_response(spark, base), "tat_min", "called")
    assert got == [(1, 1)]


def test_talk_time_bands_overlap_at_the_edges(spark, tables):
    talks = (29, 30, 60, 120, 121)
    base = tables(form_leads=[form(1, A, at(1))],
                  call_logs=[_call(i, A, at(1, 11, i), talk=t) for i, t in enumerate(talks)])
    r = calls.calls_talk_profile(spark, base).collect()[0]
    assert (r.band_under_30, r.band_30_60, r.band_60_120, r.band_over_120) == (1, 2, 2, 1)


def _line(person, account, n_open, n_close=None, account_type="191", lender="PVT", amount="50000"):
    return {"person_id": person, "account_no": account, "lender_class": lender, "account_type": account_type,
            "open_raw": day(n_open).isoformat(), "close_raw": "" if n_close is None else day(n_close).isoformat(),
            "amount_raw": amount, "balance_raw": "0", "arrears_raw": "0", "pulled_on": day(200)}


def test_gold_renewals_within_three_days(spark, tables):
    base = tables(form_leads=[form(1, A, at(100))],
                  bureau_lines=[_line(A, "g0", 0, 10), _line(A, "x1", 10, account_type="5"),
                                _line(A, "x2", 13, account_type="5"), _line(A, "x3", 14, account_type="5")])
    from leadlens.plans import bureau as bureau_plans
    got = rows(bureau_plans.bureau_renewals(spark, base).filter("account_type = '5'"), "open_date", "renewal")
    assert got == [(day(10), 1), (day(13), 1), (day(14), 0)]


def test_segment_and_band_thresholds(spark):
    hist = spark.createDataFrame([
        Row(phone=A, lead_date=day(1), scrubbed=1, lines=10, gold_dates=3, substitutes=7),
        Row(phone=B, lead_date=day(1), scrubbed=1, lines=10, gold_dates=7, substitutes=3)])
    assert rows(bureau.segment(hist), "phone", "segment") == [(A, "MEDIUM"), (B, "HEAVY")]
    leads_df = spark.createDataFrame([Row(phone=A, lead_date=day(20)), Row(phone=B, lead_date=day(20))])
    lines = [Row(person=A, open_date=day(i), is_gold=int(i < 3), amount=1.0) for i in range(10)]
    lines += [Row(person=B, open_date=day(i), is_gold=int(i < 7), amount=1.0) for i in range(10)]
    got = rows(bureau.gold_frequency(leads_df, spark.createDataFrame(lines)), "phone", "band")
    assert got == [(A, "Light"), (B, "Medium")]


def test_gold_loans_counted_one_to_thirty_days_after(spark):
    leads_df = spark.createDataFrame([Row(phone=A, lead_date=day(0))])
    renewed = spark.createDataFrame([Row(person=A, open_date=day(n), is_gold=1, renewal=0, lender="PVT")
                                     for n in (0, 1, 30, 31)])
    assert rows(bureau.post_lead_loans(leads_df, renewed), "post_total") == [(2,)]


def test_cancellations_within_sixty_days(spark, tables):
    base = tables(form_leads=[form(1, A, at(0)), form(2, B, at(0))],
                  loan_visits=[_loan(1, A, 60, status="cancelled"), _loan(2, B, 61, status="cancelled")])
    assert rows(reports.report_cancellations(spark, base), "phone", "visit_date") == [(A, day(60))]


def test_rolling_refresh_empties_a_month_without_rows(spark, tmp_path):
    path, table = str(tmp_path / "mart"), "refresh_check"
    first = spark.createDataFrame([Row(id=1, yyyymm=202311), Row(id=2, yyyymm=202312)])
    sinks.rolling_months(first, path, table, dt.date(2023, 12, 20))
    jan = spark.createDataFrame([Row(id=3, yyyymm=202401)])
    stored = sinks.rolling_months(jan, path, table, dt.date(2024, 1, 15))
    assert rows(stored, "id", "yyyymm") == [(1, 202311), (3, 202401)]
    other = sinks.rolling_months(jan.limit(0), str(tmp_path / "other"), table, dt.date(2024, 1, 15))
    assert rows(other, "id", "yyyymm") == []
    again = sinks.rolling_months(jan, path, table, dt.date(2024, 1, 15))
    assert rows(again, "id", "yyyymm") == [(1, 202311), (3, 202401)]
    assert os.path.isdir(path)


def test_outbound_calls_take_no_credit_in_the_call_experiment(spark, tables):
    call = {"queue": "q", "status": "done", "attempts": 1, "duration_s": 9}
    base = tables(
        form_leads=[form(1, A, at(1)), form(2, C, at(1), payload="{broken")],
        call_logs=[{"call_id": 1, "phone": A, "call_ts": at(3), "direction": "outbound", **call},
                   {"call_id": 2, "phone": B, "call_ts": at(2), "direction": "Inbound", **call},
                   {"call_id": 3, "phone": B, "call_ts": at(4), "direction": "outbound", **call}],
        loan_visits=[{"txn_id": i, "phone": phone, "visit_date": day(5), "status": "Completed", "loan_type": "fresh",
                      "amount_raw": "1000", "source": "x"} for i, phone in enumerate((A, B, C))])
    got = rows(reports.report_experiment_leads(spark, base), "phone", "lead_date", "form_lead", "txn")
    assert got == [(A, day(1), 1, 1), (A, day(3), 0, 0), (B, day(2), 0, 1), (B, day(4), 0, 0), (C, day(1), 1, 1)]
