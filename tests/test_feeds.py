"""Feed deliveries, unanswered leads and gold-loan scores on rows made up for the tests."""

from __future__ import annotations

import datetime as dt
import os

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from leadlens.operators import bureau
from leadlens.plans import arrivals
from leadlens.sources import sinks
from leadlens.streaming import unanswered
from tests.tables import at, day, form, write_tables

A, B = "9000000001", "9000000002"


def test_deliveries_and_quarantine(spark, tmp_path, odd):
    usual = [form(100 * n + i, A, at(n)) for n in range(28) if n != 5 for i in range(4)]
    last = [form(9001, A, at(26), loaded_at=at(28)), form(9001, A, at(26), loaded_at=at(28)),
            form(9002, None, at(28), phone_token="known"), form(9003, None, at(29), phone_token="unknown"),
            form(9004, None, at(29), payload="{broken"), form(9005, A, at(29), payload="{broken")]
    accounts = [{"user_id": 1, "phone": B, "phone_token": "known", "created_at": at(1), "role": "customer"}]
    base = write_tables(str(tmp_path / "tables"), odd, form_leads=usual + last, app_accounts=accounts)
    for _ in range(2):
        rows = {row.load_date: tuple(row)[2:] for row in arrivals.feeds_daily_check(spark, base).collect()}
    assert len(rows) == 30 and rows[day(5)] == (0, 0, 0, 0, 0, 0, None, 0)
    assert rows[day(28)] == (2, 1, 1, 0, 0, 0, 4.0, 0)  # exactly half of the usual number
    assert rows[day(29)] == (3, 0, 0, 2, 2, 3, 4.0, 0)
    version = sinks.current_version(spark, sinks.mart_path(spark, base, "feed_deliveries"))
    kept = spark.read.parquet(os.path.join(version, "quarantine")).select("record_id", "reason", "data").collect()
    assert {(row.record_id, row.reason) for row in kept} == {(9003, "no phone"), (9004, "unreadable, no phone"), (9005, "unreadable")}
    assert len(kept) == 3 and {row.data for row in kept if row.record_id > 9003} == {"{broken"}


def test_a_silent_feed_raises_an_alert(spark, tmp_path, odd):
    rows = [form(100 * n + i, A, at(n)) for n in range(28) for i in range(4)] + [form(9001, A, at(28)), form(9002, A, at(30))]
    base = write_tables(str(tmp_path / "tables"), odd, form_leads=rows)
    alerts = {row.load_date for row in arrivals.feeds_daily_check(spark, base).where("alert = 1").collect()}
    assert alerts == {day(28), day(29), day(30)}


def test_late_calls_and_late_leads_in_small_batches(spark, tmp_path, odd):
    def land(folder: str, name: str, table: str, rows: list[dict]) -> None:
        os.makedirs(tmp_path / folder, exist_ok=True)
        schema = pq.read_schema(os.path.join(odd, f"{table}.parquet"))
        pq.write_table(pa.Table.from_pylist(rows, schema=schema), tmp_path / folder / f"{name}.parquet")

    def run() -> set[int]:
        unanswered.start_unanswered_stream(spark, str(tmp_path / "forms"), str(tmp_path / "calls"), str(tmp_path / "store"),
                                           str(tmp_path / "checkpoint"), files_per_batch=1).awaitTermination()
        found = [row.record_id for row in unanswered.unanswered(spark, str(tmp_path / "store")).collect()]
        assert len(found) == len(set(found))
        return set(found)

    land("forms", "a", "form_leads", [form(1, A, at(3, 10)), form(1, A, at(3, 10)), form(2, B, at(3, 10)),
                                      form(3, "9999999999", at(3)), form(4, None, at(3))])
    # The first call ends A's wait at its last moment; the second comes before B's lead.
    land("calls", "a", "call_logs", [{"call_id": 1, "phone": "+91" + A, "call_ts": at(4, 10)},
                                     {"call_id": 2, "phone": B, "call_ts": at(3, 9, 59)}])
    assert run() == {2}
    land("forms", "b", "form_leads", [form(5, B, at(3, 9)), form(6, A, at(4, 10, 0, 1)), form(1, A, at(3, 10))])
    assert run() == {2, 6}
    land("calls", "b", "call_logs", [{"call_id": 3, "phone": B, "call_ts": at(4, 9, 30)}])
    assert run() == {6}
    assert run() == {6}


def test_gold_scores_know_nothing_later(spark, data_root):
    as_of = dt.date(2023, 7, 1)
    lines = spark.read.parquet(os.path.join(data_root, "sf0.1", "bureau_lines.parquet"))
    rows = {row.person: row for row in bureau.gold_propensity(lines, as_of).collect()}
    later = bureau.parse_day("open_raw") >= F.lit(as_of)
    changed = lines.withColumn("account_type", F.when(later, "5").otherwise(F.col("account_type"))).withColumn(
        "close_raw", F.lit(""))
    again = {row.person: row.score for row in bureau.gold_propensity(changed, as_of).collect()}
    assert again == {person: row.score for person, row in rows.items()}
    assert all(0 <= score <= 1 for score in again.values())
    gold = sorted(row.score for row in rows.values() if row.next_gold == 1)
    other = sorted(row.score for row in rows.values() if row.next_gold == 0)
    wins = sum((one > two) + (one == two) / 2 for one in gold for two in other)
    assert wins / (len(gold) * len(other)) >= 0.65


def test_gold_scores_by_hand(spark, odd):
    def line(person: str, account: str, kind: str, opened: str) -> dict:
        return {"person_id": person, "account_no": account, "account_type": kind, "open_raw": opened, "close_raw": "",
                "amount_raw": "1", "lender_class": "PVT"}

    schema = spark.read.parquet(os.path.join(odd, "bureau_lines.parquet")).schema
    rows = [line("a", "1", "191", "2023-01-01"), line("a", "1", "191", "2023-01-01"), line("a", "2", "191", "2023-02-01"),
            line("a", "3", "5", "2023-07-01"), line("a", "4", "191", "2023-07-02"), line("b", "5", "5", "2023-01-01"),
            line("b", "6", "191", "2023-01-02"), line("c", "7", "5", "2023-08-01"), line("c", "8", "191", "2023-08-01"),
            line("d", "9", "191", "")]
    lines = spark.createDataFrame([tuple(row.get(name) for name in schema.names) for row in rows], schema.simpleString()[7:-1])
    found = {row.person: tuple(row)[1:] for row in bureau.gold_propensity(lines, dt.date(2023, 7, 1)).collect()}
    # Shares 1 and 1/2 average to 3/4; half of the pairs are gold twice, which is less than chance: the pull is at its most.
    assert {person: row[:3] for person, row in found.items()} == {"a": (2, 2, 0), "b": (2, 1, None), "c": (0, 0, 1)}
    assert [round(found[person][3], 4) for person in "abc"] == [round((2 + 99 * 0.75) / 101, 4), round((1 + 99 * 0.75) / 101, 4), 0.75]
    assert bureau.gold_propensity(lines.limit(0), dt.date(2023, 7, 1)).count() == 0
