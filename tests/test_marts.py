"""Stored marts: versions, the nightly release, refreshes by late files, and channels; all rows are made up."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from leadlens.operators import channels, reports
from leadlens.plans import arrivals, jobs, leads
from leadlens.plans.context import LeadContext
from leadlens.sources import sinks
from tests.tables import at, form, write_tables

A, B = "9000000001", "9000000002"


def test_earlier_versions_and_other_folders_stay_readable(spark, sf001, odd):
    first = jobs.txn_campaign_refresh(spark, sf001)
    before = first.count()
    other = jobs.txn_campaign_refresh(spark, odd)
    again = jobs.txn_campaign_refresh(spark, sf001)
    assert first.count() == again.count() == before
    assert {row.txn_id for row in other.collect()} == {row.txn_id for row in jobs.txn_campaign_refresh(spark, odd).collect()}


def test_a_failed_run_leaves_the_current_version(spark, tmp_path):
    path = str(tmp_path / "mart")
    sinks.full_refresh(spark.range(5), path)
    current = sinks.current_version(spark, path)
    broken = spark.range(5).select(F.raise_error(F.lit("stop")).cast("long").alias("id"))
    with pytest.raises(Exception, match="stop"):
        sinks.full_refresh(broken, path)
    assert sinks.current_version(spark, path) == current
    assert spark.read.parquet(os.path.join(current, "rows")).count() == 5


def test_nightly_tables_are_published_together_or_not_at_all(spark, sf001, monkeypatch):
    rows = {row.table_name: row for row in jobs.marts_publish_nightly(spark, sf001).collect()}
    assert len(rows) == 5 and all(row.published == 1 and row.repeated_keys == 0 and row.n_rows for row in rows.values())
    assert rows["mapped_leads_build"].n_rows == jobs.mapped_leads_build(spark, sf001).count()
    path = sinks.mart_path(spark, sf001, "nightly")
    current = sinks.current_version(spark, path)
    campaigns = jobs.txn_campaigns
    monkeypatch.setattr(jobs, "txn_campaigns", lambda ctx: campaigns(ctx).unionAll(campaigns(ctx).limit(1)))
    rows = {row.table_name: row for row in jobs.marts_publish_nightly(spark, sf001).collect()}
    assert rows["txn_campaign_refresh"].repeated_keys == 1 and not any(row.published for row in rows.values())
    assert sinks.current_version(spark, path) == current


def test_late_files_only_reopen_loans_of_their_phones(spark, sf001):
    ctx = LeadContext(spark, sf001)
    path = sinks.mart_path(spark, sf001, "late_test")
    forms = ctx.t.form_leads
    late = forms.where("loaded_at >= timestamp'2024-06-20'")
    arrivals.refresh_loan_sources(ctx, forms.where("loaded_at < timestamp'2024-06-20'"), path, rebuild=True)
    refreshed = arrivals.refresh_loan_sources(ctx, forms, path)
    whole = arrivals.refresh_loan_sources(ctx, forms, path + "_whole", rebuild=True)
    assert late.count() and sorted(map(str, refreshed.collect())) == sorted(map(str, whole.collect()))
    version = sinks.current_version(spark, path)
    arrivals.refresh_loan_sources(ctx, forms, path)
    assert sinks.current_version(spark, path) == version


def test_reach_of_every_period(spark, sf001):
    ctx = LeadContext(spark, sf001)
    path = sinks.mart_path(spark, sf001, "reach_test")
    early = ctx.t.form_leads.where("loaded_at < timestamp'2024-03-01'")
    arrivals.refresh_day_reach(spark, early, path)
    found = reports.period_reach(arrivals.refresh_day_reach(spark, ctx.t.form_leads, path))
    events = ctx.events.where("phone is not null").select(
        "phone", "lead_date", F.coalesce(F.lower(F.trim("lead_source")), F.lit("unknown")).alias("source")).collect()
    exact: dict[tuple, list] = {}
    first = min(row.lead_date for row in events)
    for row in events:
        day = row.lead_date
        for period, start in (("day", day), ("week", day - dt.timedelta(days=day.weekday())), ("month", day.replace(day=1)),
                              ("all", first)):
            for source in (row.source, "ALL"):
                exact.setdefault((period, start, source), []).append(row.phone)
    rows = {(row.period, row.start, row.lead_source): row for row in found.collect()}
    assert rows.keys() == exact.keys()
    for key, phones in exact.items():
        assert rows[key].records == len(phones)
        assert abs(rows[key].phones - len(set(phones))) <= 0.05 * len(set(phones))


CHANNEL_CASES = [
    # source, priority, medium, bucket, group, search bucket, sub-bucket -> channel source, channel, levels 2 to 4
    (("google", 2, "cpc", "SEM - RQ", "BAU", "brand", "exact"), ("SEM - RQ", "SEM", "SEM - RQ", "brand", "exact")),
    (("google", 2, "cpc", None, None, None, None), ("SEM", "SEM", "SEM", None, None)),
    (("x", 2, None, "YT - Reach", None, None, None), ("YT - Reach", "Youtube", *["YT - Reach"] * 3)),
    (("youtube", 2, None, "#N/A", None, None, None), ("youtube", "Youtube", *["youtube"] * 3)),
    (("x", 2, None, "Discovery - Reach", None, None, None), ("Discovery - Reach", "Discovery", *["Discovery - Reach"] * 3)),
    (("x", 2, None, "GDN - RQ", None, None, None), ("GDN - RQ", "GDN", *["GDN - RQ"] * 3)),
    (("fb", 2, None, "FB - RQ", "Facebook - ATL", None, None), ("FB - RQ", "Facebook", "ATL", "FB - RQ", "Facebook - ATL")),
    (("fb", 2, None, "Facebook - Reach", "App installs", None, None),
     ("Facebook - Reach", "Facebook", "App", "Facebook - Reach", "App installs")),
    (("fb", 2, None, "Facebook - Reach", None, None, None), ("Facebook - Reach", "Facebook", "Web", "Facebook - Reach", None)),
    (("Website", 2, None, None, None, None, None), ("Website", "Website", *["SEO"] * 3)),
    (("organic", 2, None, "Website", None, None, None), ("Website", "Website", *["NonSEO"] * 3)),
    (("DigitalATL ", 2, "radio", "Digital Affliate", None, None, None), ("Digital Affliate", "Affiliate", "ATL", "radio", "radio")),
    (("loanbazaar", 2, "mail", " ", None, None, None), ("Affiliate", "Affiliate", "DM", "loanbazaar", "loanbazaar")),
    (("app-unpaid", 3, None, None, None, None, None), ("Organic App", "Organic App", *["Regular"] * 3)),
    (("app-exp", 3, None, None, None, None, None), ("Organic App", "Organic App", *["Experiment"] * 3)),
    (("app-paid", 2, None, None, None, None, None), ("Paid App", "Paid App", *["Paid App"] * 3)),
    (("google-app", 2, "uac", None, None, None, None), ("Paid App", "Paid App", *["uac"] * 3)),
    (("friend", 1, None, None, None, None, None), ("Referral", "Referral", *["Referral"] * 3)),
    (("SMS push", 2, None, None, None, None, None), ("sms", "sms", *["sms"] * 3)),
    (("walk-in", 2, None, None, None, None, None), ("walk-in", "walk-in", *["walk-in"] * 3)),
    ((None, None, None, None, None, None, None), (None,) * 5),
]


def test_every_channel_level(spark):
    schema = ("id int, lead_source string, priority int, medium string, bucket string, channel_group string, "
              "search_bucket string, sub_bucket string")
    mapped = spark.createDataFrame([(i, *lead) for i, (lead, _) in enumerate(CHANNEL_CASES)], schema)
    found = channels.channel_hierarchy(mapped).orderBy("id").select("channel_source", "channel", "level2", "level3", "level4")
    assert [tuple(row) for row in found.collect()] == [expected for _, expected in CHANNEL_CASES]
    own = channels.channel_hierarchy(mapped, levels=(("channel = 'SEM'", "'Search'"),)).where("channel = 'SEM'")
    assert {row.level4 for row in own.collect()} == {"Search"}


def test_unpaid_app_leads_compete_with_paid_ones(spark, tmp_path, odd):
    web = {"utm_source": "google", "utm_campaign": "c"}
    base = write_tables(
        str(tmp_path / "tables"), odd,
        form_leads=[form(1, A, at(5), "app", web), form(2, A, at(5, 12), "app_request", web), form(3, B, at(5), "app", web),
                    form(4, B, at(5, 11), "web_form", web)],
        app_accounts=[{"user_id": 7, "phone": A, "phone_token": "t", "created_at": at(1), "role": "customer"}],
        app_installs=[{"device_id": "d", "user_id": 7, "install_ts": at(2), "campaign": "install-now", "channel": "x"}])
    master = {(row.phone, row.channel, row.record_id) for row in leads.leads_dedup_channel(spark, base).collect()}
    # The paid lead of A stands alone as app lead; its later request came after the install too and keeps its own source.
    assert master == {(A, "app-paid", 1), (A, "google", 2), (B, "app-unpaid", 3), (B, "google", 4)}


def test_frozen_labels_outlive_the_campaign_table(spark, tmp_path, odd):
    archive = [{"archive_id": 1, "phone": "+91" + A, "lead_ts": at(5), "lead_date": at(5).date(), "lead_source": "Google",
                "campaign": "camp", "cta_id": "-", "bucket": "YT - Reach", "channel_group": "Old"}] * 2
    today = [{"utm_campaign": "camp", "name": "n", "bucket": "SEM - RQ", "channel_group": "New", "channel_grouping": "g",
              "city": "x", "city_group": "x", "search_bucket": "s"}]
    base = write_tables(str(tmp_path / "tables"), odd, form_leads=[form(1, A, at(5)), form(2, A, at(6))], lead_archive=archive,
                        campaign_dim=today)
    rows = {(row.origin, row.lead_id): (row.phone, row.bucket, row.channel_group, row.max_cta_id)
            for row in jobs.mapped_leads_build(spark, base).collect()}
    assert rows == {("archive", 1): (A, "YT - Reach", "Old", -1), ("live", 2): (A, "SEM - RQ", "New", 2)}
