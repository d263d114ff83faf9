"""Nearest vectors against a comparison of all pairs."""

from __future__ import annotations

import math
import random

import pytest

from leadlens.llm import nearest as search

ROWS = "vec_id long, embedding array<float>, score string"


def vectors(seed: int, count: int, length: int = 6) -> list[list[float]]:
    pick = random.Random(seed)
    # Halves and quarters multiply exactly, so equal products are equal in any order of adding.
    return [[pick.randint(-8, 8) / 4 for _ in range(length)] for _ in range(count)]


def brute_force(rows, k):
    usable = {}
    for i, vector, _ in rows:
        if i is not None and vector and any(vector) and all(x is not None and math.isfinite(x) for x in vector):
            usable[i, len(vector)] = max(vector, usable.get((i, len(vector)), vector))
    found = {}
    for (query, length), vector in usable.items():
        if query % 5 == 0:
            others = sorted((-sum(a * b for a, b in zip(vector, other)), i) for (i, size), other in usable.items()
                            if i != query and size == length)
            found |= {(query, rank): (i, -score) for rank, (score, i) in enumerate(others[:k], 1)}
    return found


def found_by_search(spark, rows, k):
    table = spark.createDataFrame(rows, ROWS)
    found = search.nearest(table.where("vec_id % 5 = 0"), table, k)
    assert found.columns == ["query_id", "rank", "vec_id", "score"]
    return {(row.query_id, row.rank): (row.vec_id, row.score) for row in found.collect()}


@pytest.mark.parametrize("strip", [100_000, 300])
def test_equals_all_pairs(spark, monkeypatch, strip):
    monkeypatch.setattr(search, "STRIP_COMPONENTS", strip)
    rows = [(i, vector, "") for i, vector in enumerate(vectors(1, 160))]
    rows += [(200 + i, rows[3][1], "") for i in range(40)]  # many equal vectors
    rows += [(300, None, ""), (301, [], ""), (305, [0.0] * 6, ""), (310, [float("nan")] + [1.0] * 5, ""),
             (315, [None] + [1.0] * 5, ""), (320, [float("inf")] + [1.0] * 5, ""), (None, [1.0] * 6, ""),
             (325, [1.0, 2.0], ""), (326, [2.0, 1.0], ""), (0, [2.0] * 6, ""), (7, [-2.0] * 6, "")]
    expected = brute_force(rows, 7)
    assert found_by_search(spark, rows, 7) == expected
    assert (325, 1) in expected and (325, 2) not in expected


def test_very_large_and_small_components(spark):
    rows = [(i, [x * scale for x in vector], "") for i, (vector, scale) in enumerate(
        zip(vectors(2, 60), [2.0 ** 120, 1.0, 2.0 ** -60] * 20))]
    assert found_by_search(spark, rows, 5) == brute_force(rows, 5)


def test_fewer_candidates_than_asked_for_and_none(spark):
    rows = [(i, vector, "") for i, vector in enumerate(vectors(3, 4))]
    assert found_by_search(spark, rows, 9) == brute_force(rows, 9)
    assert found_by_search(spark, [], 9) == {}
