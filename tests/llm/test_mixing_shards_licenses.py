"""Raking, slot tables and licence passages on small inputs."""

from __future__ import annotations

import numpy as np
import pytest

from leadlens.llm.licenses import TEMPLATES, Scanner, find_licenses
from leadlens.llm.mixing import draw, rake
from leadlens.llm.sharding import place, slot_table
from tests.llm.frames import DOCS, documents, words


CELLS = "source string, lang string, topic string, tokens long"


def test_raked_tokens_meet_all_targets(spark):
    cells = spark.createDataFrame([("a", "x", "t", 50), ("a", "y", "t", 30), ("b", "x", "t", 15), ("b", "y", "t", 5),
                                   ("c", "x", "t", 0)], CELLS)
    rows = rake(cells, {"source": {"a": 0.5, "b": 0.4, "c": 0.1}, "lang": {"x": 0.3, "y": 0.7}}).collect()
    fitted = {value: sum(row.weight * row.tokens / 100 for row in rows if value in tuple(row)) for value in "abcxy"}
    assert np.allclose([fitted[value] for value in "abc"], [5 / 9, 4 / 9, 0])
    assert np.allclose([fitted[value] for value in "xy"], [0.3, 0.7])


def test_every_small_source_is_raised(spark):
    cells = spark.range(6000).selectExpr("concat('s', id) source", "'en' lang", "'general' topic",
                                         "if(id < 2000, 10000L, 1000L) tokens")
    small, large = (rake(cells).where(f"tokens = {tokens}").agg({"weight": "avg"}).first()[0] for tokens in (1000, 10000))
    assert np.isclose(small / large, 10 ** 0.15)


def test_every_row_is_drawn_or_not_and_again_alike(spark):
    docs = documents(spark, [None, ""] + [" ".join(words(i, 40)) for i in range(400)])
    rows = draw(docs, {"source": {"s0": 0.2, "s1": 0.8}}).collect()
    assert len(rows) == 402 and all(0 <= row.chance <= 1 for row in rows)
    expected = {s: sum(row.tokens * row.chance for row in rows if row.source == s) for s in ("s0", "s1")}
    assert np.isclose(expected["s0"] / sum(expected.values()), 0.2)
    assert {r.doc_id for r in rows if r.drawn} == {r.doc_id for r in draw(docs, {"source": {"s0": 0.2, "s1": 0.8}}).where(
        "drawn").collect()}
    assert draw(spark.createDataFrame([], DOCS)).collect() == []


def test_a_rare_source_does_not_thin_out_the_rest(spark):
    docs = documents(spark, [" ".join(words(i, 400)) for i in range(300)])
    rare = docs.limit(1).selectExpr("-1L doc_id", "'one rare text' text", "'xx' lang", "'rare' source", "0 n_shingles")
    before, after = draw(docs).first().share_kept, draw(docs.union(rare)).collect()
    assert abs(after[0].share_kept - before) < 0.02
    assert np.isclose(sum(row.tokens * row.chance for row in after) / sum(row.tokens for row in after), after[0].share_kept)
    assert [row.chance for row in after if row.source == "rare"] == [1]


def test_slots_are_even_and_stay_when_a_shard_leaves():
    names = [f"n{i}" for i in range(7)]
    table = slot_table(names, 1009)
    assert np.ptp(np.bincount(table)) <= 1
    fewer = slot_table(names[:-1], 1009)
    kept = table < 6
    assert (table[kept] == fewer[kept]).mean() > 0.7
    with pytest.raises(ValueError):
        slot_table(names, 1000)


def test_rows_without_a_key_are_spread(spark):
    docs = documents(spark, [str(i) for i in range(300)]).selectExpr("if(doc_id < 200, null, doc_id) doc_id", "text",
                                                                     "'old' shard")
    rows = place(docs, ["a", "b", "c"], slots=101).collect()
    assert len(rows) == 300 and {row.shard for row in rows if row.doc_id is None} == {"a", "b", "c"}


def test_licences_are_found_inside_long_texts(spark):
    filler = " ".join(words(1, 3000))
    texts = [f"{filler} {text.upper()} {filler}" for text in TEMPLATES.values()]
    found = find_licenses(documents(spark, texts + [filler, None, "", "License"])).collect()
    assert {(row.doc_id, row.license) for row in found} == set(enumerate(TEMPLATES))
    assert all(row.similarity > 0.9 and 2990 < row.first_word <= 3000 for row in found)


def test_the_closest_version_of_a_licence_wins():
    scanner = Scanner(TEMPLATES)
    notice = ("This program is free software; you can redistribute it and/or modify it under the terms of the GNU General "
              "Public License as published by the Free Software Foundation; either version 2 of the License, or (at your "
              "option) any later version.")
    assert [found[0] for found in scanner.passages(notice.encode())] == ["GPL-2.0 notice"]
    clauses = TEMPLATES["BSD-3-Clause text"].replace("the copyright holder nor", "Example Ltd nor")
    assert [found[0] for found in scanner.passages(clauses.encode())] == ["BSD-3-Clause text"]
