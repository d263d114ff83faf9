"""The streaming intraday job against the batch computation over the same rows."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter

import pyarrow.compute as pc
import pyarrow.parquet as pq

from leadlens.operators import campaigns, leads, reports
from leadlens.streaming import intraday


def test_two_arrival_batches_equal_one_batch_run(spark, sf001, tmp_path):
    forms = pq.read_table(os.path.join(sf001, "form_leads.parquet"))
    cut = dt.datetime(2024, 1, 1)
    feed = tmp_path / "feed"
    feed.mkdir()
    pq.write_table(forms.filter(pc.less(forms["loaded_at"], cut)), feed / "early.parquet")
    late = forms.filter(pc.greater_equal(forms["loaded_at"], cut))
    # Some of the later files hold submissions made before the cut: late arrivals.
    assert pc.sum(pc.less(late["created_at"], cut)).as_py() > 0

    installs = spark.read.parquet(os.path.join(sf001, "app_installs.parquet"))
    accounts = spark.read.parquet(os.path.join(sf001, "app_accounts.parquet"))
    dim = spark.read.parquet(os.path.join(sf001, "campaign_dim.parquet"))
    store, checkpoint = str(tmp_path / "store"), str(tmp_path / "checkpoint")

    def run():
        intraday.start_intraday_stream(spark, str(feed), installs, accounts, dim, store, checkpoint)\
            .awaitTermination()

    run()
    pq.write_table(late, feed / "late.parquet")
    run()
    run()  # nothing new: a rerun changes nothing

    streamed = spark.read.parquet(os.path.join(store, "counts"))
    events = leads.parse_forms(spark.read.parquet(os.path.join(sf001, "form_leads.parquet")))
    batch = reports.intraday(leads.conform_feeds(events, installs, accounts), campaigns.record_buckets(events, dim),
                             dt.date(2024, 6, 30), days=10_000)
    cols = ["lead_date", "hour", "weekday", "channel_group", "sub_bucket", "city", "leads"]
    got = Counter(tuple(r) for r in streamed.select(*cols).collect())
    want = Counter(tuple(r) for r in batch.select(*cols).collect())
    assert got == want
