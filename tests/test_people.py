"""Identity groups and multi-touch credit, worked by hand and against plain restatements; all rows are made up."""

from __future__ import annotations

import datetime as dt
import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from leadlens.operators import identity, journeys
from leadlens.plans import attribution, leads


def people_by_merging(records: list[list[str]]) -> dict[str, tuple[str, int]]:
    """Person and size of each identifier, by merging sets one record at a time."""
    group: dict[str, set[str]] = {}
    for ids in records:
        merged = set(ids).union(*(group.get(i, set()) for i in ids))
        for i in merged:
            group[i] = merged
    return {i: (min(members), len(members)) for i, members in group.items()}


def found(df) -> dict[str, tuple[str, int]]:
    rows = df.collect()
    assert len({(row.kind, row.id) for row in rows}) == len(rows)
    return {f"{row.kind}:{row.id}": (row.person, row.size) for row in rows}


def test_chains_hubs_and_loners(spark):
    chain = [[f"phone:{i:03}", f"token:{i:03}"] for i in range(50)] + [[f"token:{i:03}", f"phone:{i + 1:03}"] for i in range(50)]
    hub = [["phone:9999999999", f"token:hub{i}"] for i in range(3000)]
    records = chain + hub + [["device:a:b"], [], ["user:1", "phone:x", "token:y"]] + chain[:7]
    random.Random(3).shuffle(records)
    graph = identity.identity_graph(spark.createDataFrame([(ids,) for ids in records], "ids array<string>"))
    assert found(graph) == people_by_merging(records)
    assert identity.identity_graph(spark.createDataFrame([], "ids array<string>")).collect() == []


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_people_of_the_tables(spark, data_root, tables):
    base = os.path.join(data_root, tables)
    t = leads.LeadContext(spark, base).t
    records = identity.identity_records(t.form_leads, t.app_accounts, t.app_installs, t.loan_visits).collect()
    assert found(leads.identity_graph(spark, base)) == people_by_merging([row.ids for row in records])


TOUCHES = "origin string, touch_id long, phone string, touch_ts timestamp_ntz, touch_source string, priority int"
LOANS = "phone string, alt_phone string, visit_date date"


def chance_of_loan(paths: list[tuple[list[str], bool]], removed: str | None = None) -> float:
    """Chance of a loan in the chain of ``paths``, by repeated steps."""
    steps: dict[str, Counter] = defaultdict(Counter)
    for sources, won in paths:
        for before, after in zip(["^", *sources], [*sources, "loan" if won else "lost"]):
            steps[before][after] += 1
    states = [*steps, "loan", "lost"]
    move = np.zeros((len(states), len(states)))
    for before, counts in steps.items():
        for after, n in counts.items():
            move[states.index(before), states.index("lost" if after == removed else after)] += n / counts.total()
    move[-1, -1] = move[-2, -2] = 1
    return float(np.linalg.matrix_power(move, 2 ** 14)[0, -2])


def test_three_sources_with_a_loop(spark):
    paths = {"1": (["a", "b", "a", "c"], True), "2": (["a", "b"], False), "3": (["c"], True), "4": (["b", "b", None], False)}
    start = dt.datetime(2024, 1, 1)
    rows = [("form", i, phone, start + dt.timedelta(hours=9 * i), source, 1)
            for phone, (sources, _) in paths.items() for i, source in enumerate(sources)]
    rows.append(("form", 90, "1", start + dt.timedelta(days=40), "later", 1))  # after the loan, so no part of a journey
    loans = [("1", None, dt.date(2024, 1, 9)), ("1", None, dt.date(2024, 3, 9)), (None, "3", dt.date(2024, 1, 9)),
             ("5", None, dt.date(2024, 1, 9))]
    credit = {row.touch_source: row for row in journeys.removal_credit(
        spark.createDataFrame(rows, TOUCHES), spark.createDataFrame(loans, LOANS)).collect()}
    named = [([source or "unknown" for source in sources], won) for sources, won in paths.values()]
    whole = chance_of_loan(named)
    removal = {source: 1 - chance_of_loan(named, source) / whole for source in ("a", "b", "c", "unknown")}
    assert credit.keys() == removal.keys()
    assert [credit[source].journeys for source in ("a", "b", "c", "unknown")] == [2, 3, 2, 1]
    for source, row in credit.items():
        assert row.removal == pytest.approx(removal[source], abs=1e-9)
        assert row.credit == pytest.approx(2 * removal[source] / sum(removal.values()), abs=1e-9)


def test_no_loans_and_no_touches(spark):
    touches = spark.createDataFrame([("form", 1, "1", dt.datetime(2024, 1, 1), "a", 1)], TOUCHES)
    nobody = spark.createDataFrame([], LOANS)
    assert [tuple(row) for row in journeys.removal_credit(touches, nobody).collect()] == [("a", 1, None, None)]
    assert journeys.removal_credit(touches.limit(0), nobody).collect() == []


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_credits_of_the_tables(spark, data_root, tables):
    base = os.path.join(data_root, tables)
    ctx = attribution.LeadContext(spark, base)
    kept = journeys.journey_touches(ctx.touches, ctx.completed).collect()
    paths: dict[str, list] = defaultdict(list)
    for row in kept:
        paths[row.phone].append((tuple(row.place), row.source, row.won))
    named = [([source for _, source, _ in sorted(own)], own[0][2]) for own in paths.values()]
    whole = chance_of_loan(named)
    rows = attribution.attr_removal_effect(spark, base).collect()
    assert sum(row.credit for row in rows) == pytest.approx(sum(won for _, won in named))
    for row in rows[:5]:
        assert row.removal == pytest.approx(1 - chance_of_loan(named, row.touch_source) / whole, abs=1e-9)
        assert row.journeys == sum(row.touch_source in sources for sources, _ in named)
