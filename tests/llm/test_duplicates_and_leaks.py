"""Near-duplicate groups and benchmark leaks against brute force, odd rows included."""

from __future__ import annotations

import re

from leadlens.llm import decontamination
from leadlens.llm.decontamination import find_leaks, without_leaks
from leadlens.llm.near_duplicates import near_duplicate_groups, parity_bits
from leadlens.llm.text import shingle_set
from tests.llm.frames import DOCS, documents, words


def _set(text):
    found = re.findall("[^\x20\x09-\x0D]+", (text or "").lower())
    return {tuple(found[i:i + 5]) for i in range(max(1, len(found) - 4))} if found else set()


def _brute_groups(texts):
    sets, group = [_set(t) for t in texts], list(range(len(texts)))
    changed = True
    while changed:
        changed = False
        for i, a in enumerate(sets):
            for j in range(i):
                b = sets[j]
                if a and b and 100 * len(a & b) >= 80 * len(a | b) and group[i] != group[j]:
                    group[i] = group[j] = min(group[i], group[j])
                    changed = True
    return {i: (len(s), g) for i, (s, g) in enumerate(zip(sets, group))}


def test_groups_match_brute_force(spark):
    texts = [None, "", " \n ", "one", "one two", "ONE", "one two three four five"]
    for seed in range(12):
        base = words(seed, 30 + 40 * seed)
        texts.append(" ".join(base))
        for edits in (1, 2, 4, 8):
            changed = list(base)
            for at in range(edits):
                changed[(at * 13 + seed) % len(base)] = f"new{seed}x{edits}x{at}"
            texts.append("  ".join(changed).title())
    texts.append(" ".join(words(99, 20_000)))
    texts.append(texts[-1] + " end")
    got = near_duplicate_groups(documents(spark, texts)).collect()
    assert {row.doc_id: (row.n_shingles, row.component_id) for row in got} == _brute_groups(texts)


def test_variants_around_the_threshold_match_brute_force(spark):
    base, texts = words(5, 120), []
    for copy in range(40):
        changed = list(base)
        for at in range(1 + copy % 6):
            changed[(at * 17 + copy * 7) % len(base)] = f"v{copy}x{at}"
        texts.append(" ".join(changed))
    got = near_duplicate_groups(documents(spark, texts)).collect()
    assert {row.doc_id: (row.n_shingles, row.component_id) for row in got} == _brute_groups(texts)


def test_parity_bits_never_differ_more_than_the_sets():
    sets = [shingle_set(" ".join(words(7, 300)[start:start + size]).encode())
            for start in range(0, 60, 7) for size in (4, 40, 240)]
    for a in sets:
        for b in sets:
            bits = sum(int(x).bit_count() for x in parity_bits(a) ^ parity_bits(b))
            assert bits <= len({*a.tolist()} ^ {*b.tolist()})


def test_empty_table_has_no_groups(spark):
    assert near_duplicate_groups(spark.createDataFrame([], DOCS)).collect() == []


def test_leaks_match_brute_force(spark):
    items = [" ".join(words(seed, 20 + 15 * seed)) for seed in range(8)] + ["", None, "too short", " ".join(words(3, 65))]
    long = " ".join(words(50, 5000))
    texts = [long[:9000] + " " + item.upper() + " " + long[9000:] for item in items[:5]]
    half = items[6].split()
    texts += [" ".join(half[:len(half) // 2]), " ".join(half[:-4]), None, "", "too short", "this is too short"]
    benchmark = spark.createDataFrame([(i, t, "x") for i, t in enumerate(items)], "item_id long, text string, doc_id string")
    docs = documents(spark, texts)
    expected = {(d, i) for d, text in enumerate(texts) for i, item in enumerate(items)
                if _set(item) and len(_set(item) & _set(text)) >= 0.8 * len(_set(item))}
    assert expected
    assert {(row.doc_id, row.item_id) for row in find_leaks(docs, benchmark).collect()} == expected
    kept = without_leaks(docs, benchmark)
    assert kept.columns == docs.columns
    assert {row.doc_id for row in kept.collect()} == set(range(len(texts))) - {d for d, _ in expected}
    assert find_leaks(docs, benchmark.limit(0)).collect() == []


def test_items_of_any_length_are_found(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "ITEM_BYTES_TOGETHER", 50_000)
    items = [" ".join(words(1, 30_000)), " ".join(words(2, 30)), " ".join(words(3, 30))]
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    docs = documents(spark, [f"{item} more" for item in items] + [" ".join(words(4, 30))])
    assert {(row.doc_id, row.item_id) for row in find_leaks(docs, benchmark).collect()} == {(0, 0), (1, 1), (2, 2)}
    assert [row.doc_id for row in without_leaks(docs, benchmark).collect()] == [3]


def test_a_leak_without_id_takes_no_other_row_along(spark):
    item, clean = " ".join(words(1, 30)), " ".join(words(2, 30))
    docs = documents(spark, [item, clean]).selectExpr("cast(null as long) doc_id", "text", "lang")
    benchmark = spark.createDataFrame([(1, item)], "item_id long, text string")
    assert [row.text for row in without_leaks(docs, benchmark).collect()] == [clean]
