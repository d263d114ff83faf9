"""Conversation repair against a search over all edit scripts; all turns are made up for the tests."""

from __future__ import annotations

import hashlib
import heapq
import random

import pytest

from leadlens.llm.conversation_repair import repair, repair_report

TURNS = "conv_id long, turn long, role string, text string, cost int"


def cheapest(turns: list[tuple[str, str]]) -> tuple[int, str, list[str]]:
    """Best-first search over edits, ordered by cost and script."""
    faults, seen = [], set()
    for role, text in turns:
        fault = "blank" if not text.strip() else "duplicate" if (role, text) in seen else (
            "truncated" if text.strip()[-1] not in ".!?" else None)
        faults.append(fault)
        seen.add((role, text))
    queue, done = [(0, "", 0, "", ())], set()
    while queue:
        cost, script, at, shape, lines = heapq.heappop(queue)
        body = shape[1:] if shape.startswith("s") else shape
        if at == len(turns) and (not shape or body and len(body) % 2 == 0):
            return cost, script, list(lines)
        if (at, shape[-1:], shape == "s") in done:
            continue
        done.add((at, shape[-1:], shape == "s"))
        follows = "a" if shape[-1:] == "u" else "u"
        name = {"u": "user", "a": "assistant"}[follows]
        heapq.heappush(queue, (cost + 3, script + "I", at, shape + follows, (*lines, f"{name}:")))
        if at < len(turns):
            role, text = turns[at]
            heapq.heappush(queue, (cost + 4, script + "D", at + 1, shape, lines))
            if faults[at] in (None, "truncated"):
                more = 3 if faults[at] else 0
                heapq.heappush(queue, (cost + 3 + more, script + "R", at + 1, shape + follows, (*lines, f"{name}:{text}")))
                if role[:1] == follows or role[:1] == "s" and not shape:
                    heapq.heappush(queue, (cost + more, script + "K", at + 1, shape + role[:1], (*lines, f"{role}:{text}")))
    raise AssertionError("the empty conversation is always reachable")


def conversations(seed: int, count: int, longest: int) -> dict[int, list[tuple[str, str]]]:
    pick = random.Random(seed)
    return {i: [(pick.choice(["user", "assistant", "user", "assistant", "system", "tool", ""]),
                 pick.choice(["", " \t", "Yes.", "No", f"Well {pick.random()}.", f"So {pick.random()}!", f"Cut {pick.random()}"]))
                for _ in range(pick.randint(1, longest))] for i in range(count)}


@pytest.mark.parametrize("batch", [10_000, 3])
def test_equals_search_over_all_edits(spark, batch):
    made = conversations(5, 150, 9) | {1000 + i: turns for i, turns in conversations(6, 3, 60).items()}
    rows = [(i, turn, role, text, -1) for i, turns in made.items() for turn, (role, text) in enumerate(turns)]
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch)  # conversations then span batches
    try:
        found = {row.conv_id: row for row in repair_report(repair(spark.createDataFrame(rows, TURNS))).collect()}
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert found.keys() == made.keys()
    for i, turns in made.items():
        cost, script, lines = cheapest(turns)
        assert (found[i].cost, found[i].audit) == (cost, script), turns
        assert found[i].repaired_sha256 == hashlib.sha256("\n".join(lines).encode()).hexdigest()


def test_report_of_a_worked_case(spark):
    turns = [(1, None, "system", "Be kind.", 0), (1, 2, "user", "Hi?", 0), (1, 2, "user", "Hi?", 0), (1, 5, "user", "Go on", 0),
             (1, 6, None, None, 0), (None, 1, "assistant", "Only me.", 0)]
    edits = repair(spark.createDataFrame(turns, TURNS))
    report = {row.conv_id: row for row in repair_report(edits).collect()}
    one = report[1]
    assert (one.gaps, one.blank, one.duplicate, one.truncated, one.illegal) == (2, 1, 1, 1, 3)
    # The unfinished turn becomes the assistant's (3 + 3), which is cheaper than deleting it and inserting one (4 + 3).
    assert (one.audit, one.cost) == ("KKDRD", 14)
    assert [row.role for row in edits.where("conv_id = 1 and edit != 'D'").collect()] == ["system", "user", "assistant"]
    assert (report[None].audit, report[None].cost) == ("IK", 3)


def test_empty_table(spark):
    assert repair_report(repair(spark.createDataFrame([], TURNS))).collect() == []
